"""Tests for evaluation and ensemble operators against hand-computed scores."""

import math
from itertools import permutations

import pytest

from gangway.operators import ensemble, training_logs
from tests.support import assert_rows, column, physical_plan

LOGS_SCHEMA = (
    "model_id int, run_id int, fold int, metric string, epoch_values array<double>"
)


@pytest.fixture
def scored(frame):
    return frame(
        "label int, probability double",
        list(zip([1, 0, 1, 0, 1, 0], [0.9, 0.8, 0.8, math.nan, 0.3, 0.1])),
    )


def test_member_order_does_not_change_prediction_at_threshold(frame):
    orders = list(permutations([0.1, 0.9, 0.3, 0.7, 0.5]))
    rows = [
        (key, model_id, p)
        for key, order in enumerate(orders)
        for model_id, p in enumerate(order)
    ]
    predictions_df = ensemble.ensemble_predict(
        frame("key int, model_id int, probability double", rows), "key"
    )
    assert_rows(
        predictions_df.select("probability", "prediction").distinct(), [(0.5, 0)]
    )
    members_df = frame("members array<double>", [list(order) for order in orders])
    assert_rows(members_df.select(ensemble.member_mean("members")).distinct(), [(0.5,)])


def test_member_mean_is_null_for_empty_or_missing_scores(frame):
    members_df = frame("members array<double>", [[], [0.7, None], None])
    assert (
        column(members_df.select(ensemble.member_mean("members").alias("mean")), "mean")
        == [None] * 3
    )


def test_ensemble_uncertainty_with_disagreeing_members(frame):
    scores_df = frame(
        "key int, model_id int, probability double",
        [(1, 1, 0.25), (1, 2, 0.75), (1, 2, 0.75)],
    )
    assert_rows(
        ensemble.ensemble_uncertainty(scores_df, "key"), [(1, 2, 0.5, 0.25, 0, True)]
    )


def test_members_are_combined_in_one_shuffle(frame):
    scores_df = frame(
        "key int, model_id int, probability double", [(1, 1, 0.25), (2, 1, 0.75)]
    )
    assert (
        physical_plan(ensemble.ensemble_predict(scores_df, "key")).count("Exchange")
        == 1
    )


def test_probability_histogram_includes_empty_bins(frame):
    histogram_df = ensemble.probability_histogram(
        frame("probability double", []), [0.0, 0.5, 1.0]
    )
    assert_rows(histogram_df, [(1, 0.0, 0.5, 0, None), (2, 0.5, 1.0, 0, None)])


def test_learning_curves_ignore_numeric_metric_suffixes(frame):
    history = {
        "loss": [0.9, 0.7],
        "val_loss": [math.nan],
        "auc_2": [0.6],
        "val_auc_2": [0.5],
    }
    history |= {"recall_2": [1.0], "accuracy": None}
    curves_df = training_logs.learning_curves(
        frame(LOGS_SCHEMA, [(1, 2, 3, *entry) for entry in history.items()])
    )
    expected = [
        (1, "train", 0.9, None, 0.6),
        (2, "train", 0.7, None, None),
        (1, "valid", None, None, 0.5),
    ]
    assert_rows(curves_df.drop("model_id", "run_id", "fold"), expected)


def test_best_epoch_is_first_with_lowest_validation_loss(frame):
    history = {
        "val_loss": [math.nan, 0.4, 0.4, 0.6],
        "loss": [0.9, 0.5, 0.3, 0.2],
        "accuracy": [0.6, 0.8],
    }
    logs_df = frame(
        LOGS_SCHEMA,
        [*((1, 2, 3, *entry) for entry in history.items()), (7, 2, 4, "loss", [0.1])],
    )
    assert_rows(
        training_logs.best_epochs(logs_df), [(1, 2, 3, 4, 2, 0.5, 0.4, 0.8, None)]
    )
