"""Tests for the passenger training jobs: invariants, side outputs and performance against a sex-only baseline."""

import json
import statistics
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from gangway.models.training import TrainingSchedule
from gangway.plans.training import (
    TrainingSettings,
    load_model,
    run_cross_validation,
    score_with_saved_model,
)
from gangway.queries import training
from gangway.queries.inputs import unlabelled
from tests.brute_force import roc_auc

FAST_TRAINING_SETTINGS = TrainingSettings(schedule=TrainingSchedule(max_rounds=2))


def test_training_history(spark, small_tables, train):
    history = (
        training.training_history(spark, small_tables)
        .toPandas()
        .sort_values("round_no")
    )
    assert np.isfinite(history[["loss", "accuracy", "roc_auc"]]).all(axis=None)
    assert set(history.groupby(["fold", "round_no"]).n.sum()) == {len(train)}
    best_round_aucs = []
    for _, fold_df in history.groupby("fold"):
        train_history, val_history = (
            fold_df[fold_df.split == split].set_index("round_no")
            for split in ("train", "valid")
        )
        assert list(val_history.index) == list(
            range(1, min(val_history.loss.idxmin() + 15, 100) + 1)
        )
        assert train_history.loss.iloc[-1] < train_history.loss.iloc[0]
        best_round_aucs.append(val_history.roc_auc[val_history.loss.idxmin()])
    assert len(best_round_aucs) == 5
    assert np.mean(best_round_aucs) > roc_auc(train.survived, train.sex == "female")


def test_weight_importance(spark, small_tables):
    rows = sorted(
        training.weight_importance(spark, small_tables).collect(),
        key=lambda row: row.place,
    )
    assert {np.shape(row.weights) for row in rows} == {(5, 64)}
    mean_abs_weights = [np.abs(row.weights).mean() for row in rows]
    assert [row.importance for row in rows] == pytest.approx(mean_abs_weights)
    assert mean_abs_weights == sorted(mean_abs_weights, reverse=True)
    assert {"num__age", "cat_onehot__sex_male", "bin__is_alone"} < {
        row.feature for row in rows
    }


def test_tuning_saves_best_architecture(spark, small_tables, train, tmp_path):
    rows = training.tune_network(spark, small_tables, str(tmp_path)).collect()
    assert [row.hidden_layers for row in rows] == ["64", "64-32", "128-64-32"]
    assert all(
        row.std_accuracy == pytest.approx(statistics.pstdev(row.fold_accuracies))
        for row in rows
    )
    (best,) = [row for row in rows if row.is_best]
    assert best.mean_accuracy == max(row.mean_accuracy for row in rows)
    assert (
        best.mean_accuracy >= train.survived.value_counts(normalize=True).max() + 0.05
    )
    networks = load_model(spark, str(tmp_path / "model")).stages[-1].networks
    assert [network.architecture.name for network in networks] == [
        best.hidden_layers
    ] * 5


def test_scoring_requires_trained_model(spark, small_tables, tmp_path):
    with pytest.raises(FileNotFoundError, match="holds no trained model"):
        score_with_saved_model(unlabelled(spark, small_tables), str(tmp_path))
