"""Derive labels from outcome reports, handling late arrivals, duplicates and corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gangway.operators.groups import latest_non_null
from gangway.sources.tables import KEY, LABEL, LABELLED_PASSENGERS


def latest_outcome() -> Column:
    """Return an aggregate expression for the latest non-null outcome, ordered by report time and then report id."""
    return latest_non_null(LABEL, ["reported_at", "report_id"]).alias(LABEL)


def current_outcomes(reports: DataFrame) -> DataFrame:
    """Return the latest outcome for each passenger who has one. Supports batch and streaming input."""
    return reports.filter(col(LABEL).isNotNull()).groupBy(KEY).agg(latest_outcome())


def join_outcomes(passengers: DataFrame, reports: DataFrame) -> DataFrame:
    """Add each passenger's latest outcome, a deduplicated ``reports`` count and a ``conflicting`` flag."""
    outcomes = (
        reports.filter(col(LABEL).isNotNull())
        .distinct()
        .groupBy(KEY)
        .agg(
            latest_outcome(),
            count("*").alias("reports"),
            (F.min(LABEL) < F.max(LABEL)).alias("conflicting"),
        )
    )
    return passengers.join(outcomes, KEY, "left").fillna(
        {"reports": 0, "conflicting": False}
    )


def select_labelled_passengers(passengers: DataFrame) -> DataFrame:
    """Return the passengers with a non-null outcome, projected to the training table schema."""
    return passengers.filter(col(LABEL).isNotNull()).select(*LABELLED_PASSENGERS)
