"""Jobs for cross-validation, training and prediction, and batch scoring with a saved model."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gangway.functions.columns import as_column
from gangway.models.classifier import NetworkEnsemble
from gangway.models.network import STANDARD_ARCHITECTURE, Architecture
from gangway.models.training import TrainingSchedule
from gangway.models.validation import CrossValidation, cross_validate
from gangway.operators.curves import cv_summary, evaluate
from gangway.operators.feature_selector import FeatureCount, FeatureSelection
from gangway.operators.folds import FOLD, DEFAULT_NUM_FOLDS
from gangway.operators.metrics import classification_report
from gangway.persistence import save_over
from gangway.plans.analysis import describe_ranked_features
from gangway.plans.features import TrainingData, stored_features
from gangway.plans.predictions import write_ensemble_report, write_submission
from gangway.runtime import run_in_parallel, store
from gangway.sources import files
from gangway.sources.tables import KEY

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSettings:
    """Configuration for a training job. The schedule's seed is also used for fold assignment.

    ``select`` is the number of features to keep, ranked by mutual information. ``tune_decision`` fits ensemble weights
    and a decision threshold on the held-out rows. ``roc_history`` adds exact ROC AUC to the history, which requires
    scoring every row once per fold and round.
    """

    folds: int = DEFAULT_NUM_FOLDS
    architecture: Architecture = STANDARD_ARCHITECTURE
    schedule: TrainingSchedule = TrainingSchedule()
    select: FeatureCount | None = None
    tune_decision: bool = False
    roc_history: bool = False


def train_folds(
    training_data: TrainingData,
    settings: TrainingSettings = TrainingSettings(),
    selector: FeatureSelection | None = None,
) -> CrossValidation:
    """Assign the encoded rows to folds and train one network per fold, on the selected features (all by default)."""
    roles = training_data.encoder.roles
    encoded = training_data.encoded_in_folds(settings.folds, settings.schedule.seed)
    validation = cross_validate(
        selector.transform(encoded) if selector else encoded,
        roles.key,
        roles.label,
        settings.folds,
        settings.architecture,
        settings.schedule,
        settings.roc_history,
    )
    validation = replace(
        validation, ensemble=replace(validation.ensemble, trained_with=asdict(settings))
    )
    return validation.with_tuned_decision() if settings.tune_decision else validation


def run_cross_validation(
    labelled: DataFrame, folder: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Cross-validate and return an out-of-fold probability for every labelled passenger.

    See ``write_validation`` for the outputs written to ``folder``.
    """
    return write_validation(
        *fit_stages(TrainingData.prepare(labelled), folder, settings), folder
    )


def train_and_predict(
    labelled: DataFrame,
    unlabelled: DataFrame,
    folder: str,
    settings: TrainingSettings = TrainingSettings(),
    single_file: bool = False,
) -> DataFrame:
    """Cross-validate, then score the unlabelled passengers with the ensemble of per-fold networks.

    Writes the outputs of ``fit_stages``, ``write_validation`` and ``write_predictions`` to ``folder``.
    """
    spark = labelled.sparkSession
    training_data, scoring_features = run_in_parallel(
        spark,
        partial(TrainingData.prepare, labelled),
        partial(stored_features, unlabelled),
    )
    stages, validation = fit_stages(training_data, folder, settings)
    model = PipelineModel([*stages, validation.ensemble])
    probabilities, _ = run_in_parallel(
        spark,
        partial(
            write_predictions, model.transform(scoring_features), folder, single_file
        ),
        partial(write_validation, stages, validation, folder),
    )
    return probabilities


def predict(
    unlabelled: DataFrame,
    model_path: str,
    folder: str,
    combination: str | None = None,
    threshold: float | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write predictions and the ``ensemble.json`` confidence report, using only the model at ``model_path``.

    ``combination`` (``mean`` or ``weighted``) and ``threshold`` override the values saved with the model.
    """
    scored = score_with_saved_model(unlabelled, model_path, combination, threshold)
    probabilities = write_predictions(scored, folder, single_file)
    write_ensemble_report(probabilities, folder)
    return probabilities


def fit_stages(
    training_data: TrainingData, folder: str, settings: TrainingSettings
) -> tuple[list[Model], CrossValidation]:
    """Train the networks and return the preprocessing stages and the cross-validation result.

    With feature selection enabled, also writes the top features' scores and statistics to ``folder/top_features``.
    """
    encoder = training_data.encoder
    if settings.select is None:
        return [encoder], train_folds(training_data, settings)
    histogram = encoder.histogram(training_data.encoded())
    selector = FeatureSelection.fit(histogram, encoder.feature_names, settings.select)
    store(
        describe_ranked_features(histogram, selector.scores), f"{folder}/top_features"
    )
    return [encoder, selector], train_folds(training_data, settings, selector)


def write_predictions(
    scored: DataFrame, folder: str, single_file: bool = False
) -> DataFrame:
    """Write the ``probabilities`` table and the submission file to ``folder``, and return the table."""
    predictions = scored.select(
        KEY, "member_probabilities", "probability", "prediction"
    )
    probabilities = store(predictions, f"{folder}/probabilities")
    write_submission(probabilities, folder, single_file)
    return probabilities


def write_validation(
    stages: Sequence[Model], validation: CrossValidation, folder: str
) -> DataFrame:
    """Write the ``model``, the ``history`` table and the ``write_held_out`` outputs; return the held-out scores."""
    spark = validation.held_out.sparkSession
    ensemble = validation.ensemble
    class_weights = {
        run.trial.holdout: [run.class_weights.get(label, 1.0) for label in (0, 1)]
        for run in validation.runs
    }
    details = {
        "columns": ensemble.networks[0].inputs,
        "class_weights": class_weights,
        "threshold": ensemble.threshold,
    }
    held_out, *_ = run_in_parallel(
        spark,
        partial(write_held_out, validation.held_out, validation.label, folder, details),
        lambda: store(validation.history.repartition(1), f"{folder}/history"),
        partial(save_over, PipelineModel([*stages, ensemble]), f"{folder}/model"),
    )
    return held_out


def write_held_out(
    scores: DataFrame, label: str, folder: str, details: Mapping[str, Any]
) -> DataFrame:
    """Write and return ``held_out``, and write ``fold_metrics`` and ``classification_report`` at a 0.5 threshold.

    Also writes ``validation.json`` with the row count, the ``details``, and the per-fold and overall metrics.
    """
    spark = scores.sparkSession
    held_out = store(scores, f"{folder}/held_out")
    scored = held_out.select(FOLD, as_column(label).alias("label"), col("probability"))
    metrics, _ = run_in_parallel(
        spark,
        lambda: store(evaluate(scored, [FOLD]), f"{folder}/fold_metrics"),
        lambda: store(
            classification_report(scored, [FOLD]), f"{folder}/classification_report"
        ),
    )
    by_fold, overall = run_in_parallel(
        spark, metrics.collect, cv_summary(metrics).first
    )
    report = {
        "rows": sum(row.n for row in by_fold),
        **details,
        "overall": overall.asDict(),
        "by_fold": [row.asDict() for row in sorted(by_fold)],
    }
    files.write_json(spark, f"{folder}/validation.json", report)
    log.info("cross-validated %d rows: %s", report["rows"], report["overall"])
    return held_out


def save_model(encoder: Model, ensemble: NetworkEnsemble, path: str) -> None:
    """Save the encoder and ensemble as one ``PipelineModel``, overwriting any existing model."""
    save_over(PipelineModel([encoder, ensemble]), path)


def load_model(
    spark: SparkSession,
    path: str,
    combination: str | None = None,
    threshold: float | None = None,
) -> PipelineModel:
    """Load a trained model, optionally overriding the ensemble's combination method or decision threshold."""
    if not files.is_complete(spark, path):
        raise FileNotFoundError(f"{path} holds no trained model; train one first")
    *stages, ensemble = PipelineModel.load(path).stages
    return PipelineModel([*stages, ensemble.deciding_by(combination, threshold)])


def score_with_saved_model(
    unlabelled: DataFrame,
    path: str,
    combination: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Score raw passengers with a saved model; the training table is not needed."""
    return load_model(unlabelled.sparkSession, path, combination, threshold).transform(
        stored_features(unlabelled)
    )
