"""Tests for neural networks, distributed training and the Spark ML classifiers."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import expr, udf

from gangway.models import mllib, shards, training
from gangway.models.classifier import NetworkClassifier, NetworkEnsemble
from gangway.models.monitoring import METRIC_TOTALS_SIZE
from gangway.models.network import Architecture, Network
from gangway.models.training import TrainingSchedule, Trial, train
from gangway.models.validation import (
    cross_fit,
    cross_validate,
    cross_validate_with_refit,
)
from gangway.operators import metrics
from gangway.operators.feature_encoder import ColumnRoles, FeatureEncoder
from gangway.operators.folds import class_weights
from tests.brute_force import roc_auc
from tests.support import assert_same_rows, collect_by_key

SMALL_ARCHITECTURE = Architecture.sequential(16)
SHORT_SCHEDULE = TrainingSchedule(max_rounds=3, batch_size=32)
ROLES = ColumnRoles("id", "label", numeric=["a", "b"], target=["quadrant"])


@pytest.fixture(scope="module")
def puzzle(spark):
    """Return a dataset that is not linearly separable: the label is 1 when both features have the same sign."""
    points_df = spark.range(4000).selectExpr(
        "id", "sin(id) AS a", "cos(id * id) AS b", "int(id % 4) + 1 AS fold"
    )
    derived = [
        "int(a * b > 0) AS label",
        "array(a, b) AS features",
        "concat(string(a > 0), string(b > 0)) AS quadrant",
    ]
    return points_df.selectExpr("*", *derived).checkpoint()


@pytest.mark.parametrize(
    "shape",
    [Architecture.sequential(4, 3), Architecture(((4, 3), (2,)), head=(3,))],
    ids=str,
)
def test_gradients_match_finite_differences(shape):
    rng = np.random.default_rng(0)
    initial_network = Network.initial(shape, 5, rng)
    network = replace(
        initial_network, weights=rng.normal(size=len(initial_network.weights))
    )
    features = rng.normal(size=(20, 5))
    targets = rng.random(20)
    sample_weights = rng.random(20)

    def objective(weights):
        perturbed = replace(network, weights=weights)
        logits = perturbed.logits(features)
        penalty = sum(
            0.3 * np.abs(kernel).sum() + 0.2 * (kernel**2).sum()
            for kernel, _ in perturbed.parameters()
        )
        return sample_weights @ (np.logaddexp(0, logits) - targets * logits) + penalty

    deltas = 1e-6 * np.eye(len(network.weights))
    expected = [
        (objective(network.weights + delta) - objective(network.weights - delta)) / 2e-6
        for delta in deltas
    ]
    assert network.gradient(
        features, targets, sample_weights, 0.3, 0.2
    ) == pytest.approx(expected, abs=1e-5)


def test_training_is_robust_to_extreme_feature_outliers(puzzle):
    outliers_df = puzzle.withColumn(
        "features", expr("array(a, b, if(id % 3 = 0, 1e11, 0), NULL)")
    )
    (run,) = train(
        outliers_df,
        "id",
        "label",
        [Trial(SMALL_ARCHITECTURE, holdout=1)],
        replace(SHORT_SCHEDULE, max_rounds=15),
    )
    assert run.best.valid.accuracy > 0.85


def test_run_is_independent_of_partitioning_and_other_trials(puzzle):
    (single_run,) = train(
        puzzle, "id", "label", [Trial(SMALL_ARCHITECTURE, 2)], SHORT_SCHEDULE
    )
    _, batched_run = train(
        puzzle.repartition(13),
        "id",
        "label",
        [Trial(SMALL_ARCHITECTURE, 1), Trial(SMALL_ARCHITECTURE, 2)],
        SHORT_SCHEDULE,
    )
    assert np.array_equal(single_run.network.weights, batched_run.network.weights)


def test_every_round_trains_on_and_reports_all_rows_of_large_table(spark, monkeypatch):
    df = spark.range(500_000).selectExpr(
        "id",
        "int(id % 5) AS fold",
        "int(sin(id) > 0) AS label",
        "array(sin(id)) AS features",
    )
    train_row_counts = []
    original_advance = training._advance

    def record_row_count_and_advance(run, network, totals):
        train_row_counts.append(totals[3 * METRIC_TOTALS_SIZE])
        return original_advance(run, network, totals)

    monkeypatch.setattr(training, "_advance", record_row_count_and_advance)
    runs = train(
        df,
        "id",
        "label",
        [
            Trial(SMALL_ARCHITECTURE, holdout=1),
            Trial(SMALL_ARCHITECTURE, holdout=2, blind=True),
        ],
        SHORT_SCHEDULE,
    )
    assert set(train_row_counts) == {400_000}
    assert [
        (entry.train.n, entry.valid.n) for run in runs for entry in run.history
    ] == [(400_000, 100_000)] * 6


def test_auxiliary_model_triggers_early_stopping_without_holdout(puzzle):
    noise_df = puzzle.withColumn("label", expr("int(xxhash64(id) > 0)"))
    schedule = TrainingSchedule(max_rounds=20, patience=3, step_size=0.002)
    (noise_run,), (signal_run,) = (
        train(df, "id", "label", [Trial(SMALL_ARCHITECTURE)], schedule)
        for df in (noise_df, puzzle)
    )
    assert noise_run.rounds == noise_run.best.number + 3 < signal_run.rounds == 20
    assert {entry.train.n for entry in noise_run.history} == {4000}
    assert all(entry.loss != entry.train.loss for entry in noise_run.history)


def test_history_roc_auc_is_exact_for_nearly_equal_probabilities(puzzle):
    df = puzzle.withColumn("features", expr("array(a * b / 1e4, b / 1e4)"))
    cv_result = cross_validate(
        df, "id", "label", 4, SMALL_ARCHITECTURE, SHORT_SCHEDULE, roc_history=True
    )
    scored = cv_result.ensemble.transform(df).toPandas()
    history = cv_result.history.toPandas()
    assert len(history) == 4 * 3 * 2 and history.roc_auc.notna().all()
    for row in history[history.is_best].itertuples():
        split = scored[(scored.fold == row.fold) == (row.split == "valid")]
        probabilities = np.stack(split.member_probabilities)[:, row.fold - 1]
        assert np.ptp(probabilities) < 1 / 4096
        assert row.roc_auc == pytest.approx(
            roc_auc(split.label, probabilities), abs=1e-9
        )


def test_training_is_unaffected_by_cache_eviction(spark, puzzle, monkeypatch):
    (baseline_run,) = train(
        puzzle, "id", "label", [Trial(SMALL_ARCHITECTURE, 1)], SHORT_SCHEDULE
    )
    original_advance = training._advance

    def clear_cache_and_advance(*args):
        spark.catalog.clearCache()
        return original_advance(*args)

    monkeypatch.setattr(training, "_advance", clear_cache_and_advance)
    (uncached_run,) = train(
        puzzle, "id", "label", [Trial(SMALL_ARCHITECTURE, 1)], SHORT_SCHEDULE
    )
    assert np.array_equal(baseline_run.network.weights, uncached_run.network.weights)


def test_held_out_scores_come_from_matching_fold_network(puzzle):
    string_id_df = puzzle.withColumn("id", expr("concat('row ', id)"))
    cv_result = cross_validate(
        string_id_df,
        "id",
        "label",
        folds=4,
        architecture=SMALL_ARCHITECTURE,
        schedule=SHORT_SCHEDULE,
    )
    expected_df = cv_result.ensemble.transform(string_id_df).selectExpr(
        "id", "fold", "label", "member_probabilities[fold - 1] AS probability"
    )
    assert_same_rows(cv_result.held_out.drop("prediction"), expected_df)


def test_tree_aggregation_matches_direct_sum(puzzle, monkeypatch):
    def compute_shard_totals(shard, chunks):
        labels = np.concatenate([[], *(chunk.unpack()[0] for chunk in chunks)])
        return [np.array([len(labels), labels.sum()]), np.array([shard])]

    monkeypatch.setattr(shards, "FAN_IN", 3)
    with shards.sharded(
        puzzle, "id", "label", seed=0, rows_per_shard=200
    ) as sharded_data:
        totals = [total.tolist() for total in sharded_data.sum(compute_shard_totals)]
    assert totals == [
        [4000, puzzle.where("label = 1").count()],
        [sum(range(sharded_data.count))],
    ]
    assert sharded_data.count > 3 * 3


def test_class_weights_balance_predictions_for_constant_features(spark):
    df = spark.range(4000).selectExpr(
        "id", "int(id % 5 = 0) AS label", "array(1D) AS features"
    )
    for weights, expected in (({}, 0.2 * 0.9 + 0.05), ({0: 1.0, 1: 4.0}, 0.5)):
        model = NetworkClassifier(
            "id",
            "label",
            SMALL_ARCHITECTURE,
            replace(SHORT_SCHEDULE, max_rounds=4, class_weights=weights),
        ).fit(df)
        assert model.transform(df).first().probability == pytest.approx(
            expected, abs=0.04
        )


def test_fold_labels_do_not_leak_into_own_scores(puzzle):
    def compute_scores(df):
        scored_df = cross_validate_with_refit(
            df, ROLES, folds=2, architecture=SMALL_ARCHITECTURE, schedule=SHORT_SCHEDULE
        )
        return collect_by_key(scored_df, "id", "probability")

    two_folds_df = puzzle.where("fold <= 2")
    before = compute_scores(two_folds_df)
    after = compute_scores(
        two_folds_df.withColumn("label", expr("if(fold = 1, 1 - label, label)"))
    )
    assert {key for key in before if before[key] == after[key]} == set(
        range(0, 4000, 4)
    )


def test_refit_handles_level_present_in_only_one_fold(puzzle):
    df = puzzle.where("fold <= 2").withColumn(
        "quadrant", expr("if(id = 0, 'origin', quadrant)")
    )
    roles = ColumnRoles("id", "label", one_hot=["quadrant"])
    scored_df = cross_validate_with_refit(
        df, roles, folds=2, architecture=SMALL_ARCHITECTURE, schedule=SHORT_SCHEDULE
    )
    assert tuple(metrics.accuracy(scored_df).first()) == (
        2000,
        pytest.approx(1, abs=0.02),
    )


def test_pipeline_cross_validates_saves_and_loads(puzzle, tmp_path):
    pipeline = Pipeline(
        stages=[
            FeatureEncoder(ROLES),
            NetworkClassifier("id", "label", SMALL_ARCHITECTURE, SHORT_SCHEDULE),
        ]
    )
    (model, _), held_out_df = cross_fit(puzzle.where("fold <= 2"), pipeline, folds=2)
    assert tuple(metrics.accuracy(held_out_df).first()) == (
        2000,
        pytest.approx(1, abs=0.02),
    )
    model.save(str(tmp_path / "model"))
    assert_same_rows(
        PipelineModel.load(str(tmp_path / "model")).transform(puzzle),
        model.transform(puzzle),
    )


def test_weighted_logistic_regression_minimises_objective(spark):
    features_expr = (
        "array(3 * sin(id), cos(id * id), sin(id * id * id) / 99) AS features"
    )
    df = class_weights(
        spark.range(600).selectExpr(
            features_expr, "int(sin(id) + cos(id * id) > 0.5) AS label"
        ),
        "label",
    )
    model = mllib.fit_weighted_logistic_regression(df, "label", "weight")
    scored = mllib.predict_proba(model, df).toPandas()
    residuals = (
        scored.weight * (scored.probability - (0.9 * scored.label + 0.05)) / len(scored)
    )
    coefficients = model.coefficients.toArray()
    gradient = (
        residuals.to_numpy() @ np.stack(scored.features)
        + 0.01 * np.sign(coefficients)
        + 0.02 * coefficients
    )
    assert [residuals.sum(), *gradient[:2], coefficients[2]] == pytest.approx(
        [0] * 4, abs=1e-3
    )


def test_random_forest_and_logistic_regression_share_one_encoding_pass(spark):
    encode_calls = spark.sparkContext.accumulator(0)

    @udf("array<double>")
    def encode(key):
        encode_calls.add(1)
        return [float(key % 2), float(key % 7)]

    df = (
        spark.range(200)
        .selectExpr("id", "int(id % 2) AS label")
        .withColumn("features", encode("id"))
    )
    ensemble = mllib.DiverseEnsemble.fit(df, "id", "label", SHORT_SCHEDULE)
    assert encode_calls.value == 2 * 200
    for model in ensemble.others:
        assert tuple(metrics.accuracy(mllib.predict_proba(model, df)).first()) == (
            200,
            1,
        )


def test_feature_importance_is_mean_absolute_first_layer_weight(spark):
    architecture = Architecture.sequential(2)
    networks = [
        Network(architecture, 2, np.float32([1, -1, weight, -weight, 9, 9, 9, 9, 9]))
        for weight in (2, 4)
    ]
    assert NetworkEnsemble(networks).weight_importance(spark, ["x", "y"]).collect() == [
        ("y", [[2, -2], [4, -4]], 3, 1),
        ("x", [[1, -1], [1, -1]], 1, 2),
    ]


def test_rejects_invalid_arguments(puzzle):
    with pytest.raises(ValueError, match="no trained models"):
        NetworkEnsemble([])
    ensemble = NetworkEnsemble(
        [Network.initial(SMALL_ARCHITECTURE, 2, np.random.default_rng(0))]
    )
    with pytest.raises(ValueError, match="not by 'median'"):
        ensemble.deciding_by("median")
    with pytest.raises(ValueError, match="a weight for each network"):
        ensemble.deciding_by("weighted")
    with pytest.raises(ValueError, match="at least one hidden layer"):
        Architecture.sequential()
    with pytest.raises(ValueError, match="must be positive"):
        TrainingSchedule(max_rounds=0)
    with pytest.raises(ValueError, match="no labelled rows"):
        train(puzzle.limit(0), "id", "label", [Trial()])
    with pytest.raises(ValueError, match="must be 0 or 1"):
        train(puzzle, "id", "fold", [Trial()])
    with pytest.raises(ValueError, match="a fold from 1 to 3"):
        cross_validate(puzzle, "id", "label", folds=3)
    with pytest.raises(ValueError, match="outside fold 1"):
        train(puzzle.where("fold = 1"), "id", "label", [Trial(holdout=1)])
