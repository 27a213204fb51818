"""Queries that aggregate ensemble member scores into predictions and evaluate them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gangway.operators import ensemble
from gangway.operators.segments import compare_rates
from gangway.operators.training_logs import validation_weights
from gangway.plans import predictions
from gangway.plans.calibration import fit_calibration_curves, predict_calibrated
from gangway.plans.outcomes import current_outcomes
from gangway.queries.inputs import labelled, resolve_output_folder
from gangway.sources.tables import KEY, LABEL, read_table


def write_submission(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Aggregate member probabilities into one label per passenger and write the two-column submission file."""
    predictions_df = predictions.predict_from_scores(
        read_table(spark, tables, "passengers_past"), _read_member_scores(spark, tables)
    )
    return predictions.write_submission(
        predictions_df, resolve_output_folder(spark, output)
    ).rows


def detailed_predictions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a per-passenger report of segments, ensemble probability, uncertainty and predicted label."""
    passengers_df = read_table(spark, tables, "passengers_past")
    predictions_df = ensemble.ensemble_predict(_read_member_scores(spark, tables), KEY)
    return predictions.write_detailed_predictions(
        passengers_df, predictions_df, resolve_output_folder(spark, output)
    )


def ensemble_uncertainty(spark: SparkSession, tables: str) -> DataFrame:
    """Measure disagreement between ensemble members for each passenger and flag uncertain predictions."""
    return ensemble.ensemble_uncertainty(_read_member_scores(spark, tables), KEY)


def ensemble_weighted(spark: SparkSession, tables: str) -> DataFrame:
    """Average member probabilities, weighted by each member's best validation accuracy."""
    weights = validation_weights(read_table(spark, tables, "training_logs"))
    return ensemble.ensemble_weighted(_read_member_scores(spark, tables), KEY, weights)


def calibrate_ensemble(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    curves: str | None = None,
) -> DataFrame:
    """Calibrate ensemble probabilities with the curves saved at ``curves``, or fit new ones on the holdout scores."""
    output_folder = resolve_output_folder(spark, output)
    curves = curves or fit_calibration_curves(
        read_table(spark, tables, "holdout_scores"), f"{output_folder}/curves"
    )
    scores_df, logs_df = (
        read_table(spark, tables, name) for name in ("member_scores", "training_logs")
    )
    return predict_calibrated(scores_df, logs_df, curves, output_folder)


def probability_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise predicted survivors, uncertain predictions and the distribution of probabilities."""
    summary_df = ensemble.probability_summary(
        ensemble.ensemble_predict(_read_member_scores(spark, tables), KEY)
    )
    count_exprs = (
        "total",
        "undefined",
        "positives AS predicted_survivors",
        "positive_rate AS survival_rate",
    )
    return summary_df.selectExpr(*count_exprs, *summary_df.columns[len(count_exprs) :])


def probability_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Count the predictions in five probability bins."""
    return ensemble.probability_histogram(
        ensemble.ensemble_predict(_read_member_scores(spark, tables), KEY)
    )


def predicted_vs_observed_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the predicted survival rate with the one observed in training, overall and by class, sex and port."""
    passengers_df = read_table(spark, tables, "passengers_past")
    predictions_df = passengers_df.join(
        ensemble.ensemble_predict(_read_member_scores(spark, tables), KEY), KEY
    )
    dimensions = {
        "all": lit("all"),
        **{name: name for name in ("pclass", "sex", "embarked")},
    }
    return compare_rates(predictions_df, labelled(spark, tables), dimensions, LABEL)


def ensemble_vs_members(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the accuracy of the ensemble and each member on the same passengers with known outcomes."""
    outcomes_df = current_outcomes(read_table(spark, tables, "outcome_reports"))
    return ensemble.compare_with_members(
        _read_member_scores(spark, tables), KEY, outcomes_df, LABEL
    )


def _read_member_scores(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "member_scores")
