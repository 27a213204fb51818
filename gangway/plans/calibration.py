"""Calibrate an ensemble's probabilities using held-out predictions from its members' cross-validation runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, when

from gangway.functions.numeric import nan_to_null, threshold
from gangway.operators.calibration import calibrate, fit_calibration
from gangway.operators.lookup import Lookup, join_lookups
from gangway.plans.predictions import write_submission
from gangway.runtime import store
from gangway.sources import files
from gangway.sources.tables import KEY, LABEL

# Pooled rates often average to exactly 0.5. Round so floating-point error cannot push the mean above that threshold.
DECISION_DECIMALS = 9


def fit_calibration_curves(held_out: DataFrame, path: str) -> str:
    """Fit a calibration curve per ``run_id`` with its folds pooled, write the curves to ``path`` and return the path."""
    store(fit_calibration(held_out.withColumnRenamed(LABEL, "label"), ["run_id"]), path)
    files.mark_complete(held_out.sparkSession, path)
    return path


def predict_calibrated(
    scores: DataFrame, logs: DataFrame, curves_path: str, output_dir: str
) -> DataFrame:
    """Return each scored passenger's mean ensemble probability before and after applying the saved calibration curves.

    Each model uses the curve of its lowest logged ``run_id``, or stays uncalibrated if there is none. Both means are
    null if any member's probability is missing. Writes the result to ``output_dir`` as ``probabilities``, along with
    the submission file.
    """
    spark = scores.sparkSession
    if not files.is_complete(spark, curves_path):
        raise FileNotFoundError(
            f"there are no saved calibration curves at {curves_path}"
        )
    run_lookup = Lookup.build(
        logs.groupBy("model_id").agg(F.min("run_id").alias("run_id")), ["model_id"]
    )
    raw_scores = scores.select(
        KEY, "model_id", nan_to_null("probability").alias("probability")
    ).distinct()
    calibrated_scores = calibrate(
        join_lookups(raw_scores, run_lookup, row_key=KEY),
        spark.read.parquet(curves_path),
        KEY,
        ["run_id"],
    )

    def mean_if_no_nulls(name: str) -> Column:
        return when(count(name) == count("*"), avg(name))

    passengers = calibrated_scores.groupBy(KEY).agg(
        count("*").cast("int").alias("members"),
        count_if("has_curve").cast("int").alias("calibrated_members"),
        mean_if_no_nulls("probability").alias("raw_probability"),
        mean_if_no_nulls("calibrated").alias("probability"),
    )
    prediction = threshold(F.round("probability", DECISION_DECIMALS))
    predictions = store(
        passengers.withColumn("prediction", prediction), f"{output_dir}/probabilities"
    )
    write_submission(predictions, output_dir)
    return predictions
