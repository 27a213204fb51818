"""Cross-validation of networks. Input DataFrames must already have a ``fold`` column; see ``assign_folds``."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from statistics import fmean, pstdev

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from gangway.functions.columns import as_column
from gangway.functions.losses import CROSS_ENTROPY_EPSILON
from gangway.models.classifier import WEIGHTED, NetworkEnsemble, with_prediction
from gangway.models.network import STANDARD_ARCHITECTURE, Architecture, Network
from gangway.models.roc_history import roc_areas_by_round
from gangway.models.shards import VIEW, sharded
from gangway.models.training import (
    Run,
    TrainingSchedule,
    Trial,
    train_to_completion,
    history_table,
    train,
)
from gangway.operators.ensemble import member_mean
from gangway.operators.feature_encoder import (
    FEATURES,
    ColumnRoles,
    FeatureEncoder,
    FeatureEncoderModel,
)
from gangway.operators.folds import FOLD, DEFAULT_NUM_FOLDS, fold_split
from gangway.operators.frames import union_all
from gangway.operators.metrics import threshold_sweep
from gangway.runtime import run_in_parallel, create_small_df


@dataclass(frozen=True)
class CrossValidation:
    """The result of a cross-validation.

    ``runs`` and ``ensemble`` are in fold order, and ``history`` has the metrics of every fold, round and split.
    ``held_out`` has each labelled row's key, fold and ``label``, and its out-of-fold ``probability`` and
    ``prediction``.
    """

    runs: Sequence[Run]
    ensemble: NetworkEnsemble
    history: DataFrame
    held_out: DataFrame
    label: str

    def with_tuned_decision(self) -> "CrossValidation":
        """Weight each network by its best validation accuracy, and tune the threshold on out-of-fold predictions."""
        weights = [
            max(
                (result.valid.accuracy for result in run.history if result.valid),
                default=0.0,
            )
            for run in self.runs
        ]
        scored_df = self.held_out.select(
            as_column(self.label).alias("label"), "probability"
        )
        threshold = threshold_sweep(scored_df).filter("is_best").first().threshold
        ensemble = replace(
            self.ensemble,
            member_weights=weights,
            combination=WEIGHTED,
            threshold=threshold,
        )
        return replace(
            self,
            ensemble=ensemble,
            held_out=with_prediction(self.held_out, col("probability"), threshold),
        )


def cross_validate(
    encoded_df: DataFrame,
    key: str,
    label: str,
    folds: int = DEFAULT_NUM_FOLDS,
    architecture: Architecture = STANDARD_ARCHITECTURE,
    schedule: TrainingSchedule = TrainingSchedule(),
    roc_history: bool = False,
) -> CrossValidation:
    """For each fold, train a new network on the other folds, with early stopping on the held-out fold's loss.

    ``roc_history`` adds the exact ``roc_auc`` of every round and split to the history.
    """
    fold_ids = range(1, folds + 1)
    networks_by_fold = defaultdict(list)
    with sharded(
        encoded_df, key, label, schedule.seed, schedule.rows_per_shard
    ) as dataset:
        if not dataset.folds <= set(fold_ids):
            raise ValueError(f"every labelled row needs a fold from 1 to {folds}")
        runs = [
            Run.start(Trial(architecture, fold), schedule, dataset) for fold in fold_ids
        ]
        train_to_completion(
            runs,
            dataset,
            lambda run, network: networks_by_fold[run.trial.holdout].append(network),
        )
        history_df = history_table(encoded_df.sparkSession, runs)
        if roc_history:
            history_df = history_df.join(
                roc_areas_by_round(dataset, networks_by_fold),
                [FOLD, "round_no", "split"],
            )
    ensemble = NetworkEnsemble([run.network for run in runs])
    scored_df = ensemble.score_held_out(dataset).toDF(key, FOLD, label, "probability")
    return CrossValidation(
        runs,
        ensemble,
        history_df,
        with_prediction(scored_df, col("probability")),
        label,
    )


def cross_fit(
    df: DataFrame, estimator: Estimator, folds: int = DEFAULT_NUM_FOLDS
) -> tuple[list[Model], DataFrame]:
    """Cross-validate any Spark ML estimator or pipeline.

    Returns one model per fold, fitted on the other folds, and every row transformed by its out-of-fold model.
    """
    train_dfs, valid_dfs = zip(*(fold_split(df, fold) for fold in range(1, folds + 1)))
    models = run_in_parallel(
        df.sparkSession, *(partial(estimator.fit, train_df) for train_df in train_dfs)
    )
    return models, union_all(
        model.transform(valid_df) for model, valid_df in zip(models, valid_dfs)
    )


@dataclass(frozen=True)
class RefittedFolds:
    """One encoder and one network per fold, each fitted only on the other folds.

    This prevents label leakage: a fold's labels affect neither its target encoding nor early stopping. ``extra``
    optionally names an array column with one additional feature for each fold's network.
    """

    encoders: Sequence[FeatureEncoderModel]
    networks: Sequence[Network]
    extra: str | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        roles: ColumnRoles,
        folds: int = DEFAULT_NUM_FOLDS,
        architecture: Architecture = STANDARD_ARCHITECTURE,
        schedule: TrainingSchedule = TrainingSchedule(),
        extra_col: str | None = None,
    ) -> "RefittedFolds":
        """Fit the encoders and networks, unioning the per-fold encodings so the networks still share Spark jobs."""
        fold_ids = range(1, folds + 1)
        untrained = cls(cross_fit(df, FeatureEncoder(roles), folds)[0], (), extra_col)
        views_df = union_all(
            untrained._encode(df, fold).select(
                roles.key, roles.label, FOLD, FEATURES, lit(fold).alias(VIEW)
            )
            for fold in fold_ids
        )
        trials = [
            Trial(architecture, holdout=fold, blind=True, view=fold)
            for fold in fold_ids
        ]
        runs = train(views_df, roles.key, roles.label, trials, schedule)
        return replace(untrained, networks=[run.network for run in runs])

    def held_out(self, df: DataFrame) -> DataFrame:
        """Encode and score every training row with its out-of-fold encoder and network."""
        encoded_df = union_all(
            self._encode(fold_split(df, fold)[1], fold)
            for fold in range(1, len(self.encoders) + 1)
        )
        return with_prediction(
            encoded_df, NetworkEnsemble(self.networks).member_probability(FOLD)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the networks' ``member_probabilities``, their mean ``probability`` and ``prediction``."""
        encoded_df, probability_cols = df, []
        for fold, network in enumerate(self.networks, 1):
            encoded_df = self._encode(encoded_df, fold).withColumnRenamed(
                FEATURES, f"_features_{fold}"
            )
            probability_cols.append(
                NetworkEnsemble([network]).member_probabilities(f"_features_{fold}")
            )
        scored_df = encoded_df.select(
            *map(as_column, df.columns),
            concat(*probability_cols).alias("member_probabilities"),
        )
        return with_prediction(scored_df, member_mean("member_probabilities"))

    def _encode(self, df: DataFrame, fold: int) -> DataFrame:
        encoded_df = self.encoders[fold - 1].transform(df)
        return (
            encoded_df.withColumn(
                FEATURES, concat(FEATURES, F.slice(self.extra, fold, 1))
            )
            if self.extra
            else encoded_df
        )


def cross_validate_with_refit(
    df: DataFrame,
    roles: ColumnRoles,
    folds: int = DEFAULT_NUM_FOLDS,
    architecture: Architecture = STANDARD_ARCHITECTURE,
    schedule: TrainingSchedule = TrainingSchedule(),
) -> DataFrame:
    """Encode and score every row with an encoder and a network fitted only on the other folds."""
    return RefittedFolds.fit(df, roles, folds, architecture, schedule).held_out(df)


@dataclass(frozen=True)
class TuningResult:
    """The per-fold runs of each candidate architecture."""

    runs: dict[Architecture, list[Run]]

    def accuracies(self, architecture: Architecture) -> list[float]:
        """Return the validation accuracy of each fold's best network."""
        return [
            run.best.valid.accuracy
            for run in self.runs[architecture]
            if run.best.valid is not None
        ]

    @property
    def best(self) -> Architecture:
        """The architecture with the highest mean accuracy, with ties broken by fewest layers."""
        return min(
            self.runs,
            key=lambda arch: (-fmean(self.accuracies(arch)), len(arch.layers())),
        )

    @property
    def best_ensemble(self) -> NetworkEnsemble:
        """The ensemble of the best architecture's per-fold networks."""
        return NetworkEnsemble([run.network for run in self.runs[self.best]])

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row of accuracy statistics per candidate architecture."""
        scores_by_arch = {arch: self.accuracies(arch) for arch in self.runs}
        rows = [
            (arch.name, scores, fmean(scores), pstdev(scores), arch == self.best)
            for arch, scores in scores_by_arch.items()
        ]
        schema = """hidden_layers string, fold_accuracies array<double>, mean_accuracy double, std_accuracy double,
            is_best boolean"""
        return create_small_df(spark, rows, schema)


def tune(
    encoded_df: DataFrame,
    key: str,
    label: str,
    candidates: Sequence[Architecture],
    folds: int = DEFAULT_NUM_FOLDS,
    schedule: TrainingSchedule = TrainingSchedule(),
) -> TuningResult:
    """Cross-validate several architectures on the same folds, sharing each pass over the data.

    Early stopping uses auxiliary models (see ``Trial``). Selecting the best round on the evaluation fold would bias
    the comparison in favour of the architecture with the highest variance.
    """
    trials = [
        Trial(arch, fold, blind=True)
        for arch in candidates
        for fold in range(1, folds + 1)
    ]
    runs = train(encoded_df, key, label, trials, schedule)
    return TuningResult(
        {
            arch: [run for run in runs if run.trial.architecture == arch]
            for arch in candidates
        }
    )


def early_stopping_report(spark: SparkSession, run: Run) -> DataFrame:
    """Return a run's losses per round, with the baseline validation loss of predicting the training positive rate."""
    train_metrics = run.history[0].train
    valid_metrics = run.history[0].valid
    if valid_metrics is None:
        raise ValueError("the run had no held-out rows")
    positive_rate = min(
        max(train_metrics.positives / train_metrics.n, CROSS_ENTROPY_EPSILON),
        1 - CROSS_ENTROPY_EPSILON,
    )
    mean_target = (
        valid_metrics.positives / valid_metrics.n * (1 - run.schedule.smoothing)
        + run.schedule.smoothing / 2
    )
    baseline_loss = -(
        mean_target * math.log(positive_rate)
        + (1 - mean_target) * math.log(1 - positive_rate)
    )
    rows = [
        (
            result.number,
            result.step_size,
            result.train.loss,
            result.valid.loss,
            baseline_loss,
            result is run.best,
        )
        for result in run.history
    ]
    schema = """round_no int, step_size double, train_loss double, valid_loss double, baseline_loss double,
        is_best boolean"""
    return create_small_df(spark, rows, schema)
