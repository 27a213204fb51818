"""Imputation and feature engineering queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gangway.functions.categories import MISSING_LEVEL
from gangway.functions.numeric import nan_to_null
from gangway.operators import binning, groups, impute
from gangway.operators.frames import union_with_source, nans_to_nulls
from gangway.plans import features, passengers
from gangway.plans.cabins import cabin_locations
from gangway.plans.kinship import family_report
from gangway.queries.inputs import (
    apply_to_each_source,
    labelled,
    resolve_output_folder,
    unlabelled,
)
from gangway.sources.tables import KEY, LABEL

# Rounding fares to this step keeps every selected neighbour within 0.2 of the exact fifth-nearest distance.
FARE_STEP = 0.2


def impute_age_knn(
    spark: SparkSession, tables: str, fare_step: float | None = None
) -> DataFrame:
    """Impute each missing age from the five nearest neighbours, and include their ids."""
    discrete_cols = passengers.SIMILARITY_CELLS
    continuous_col = passengers.SIMILARITY_AXIS
    df = labelled(spark, tables).withColumn("was_missing", nan_to_null("age").isNull())
    imputed = impute.impute_knn(
        df, KEY, "age", discrete_cols, continuous_col, axis_step=fare_step
    )
    return imputed.filter("was_missing").select(KEY, "age", "donor_ids")


def approx_impute_age(spark: SparkSession, tables: str) -> DataFrame:
    """Impute each missing age from five approximate nearest neighbours, at a cost bounded by the range of fares."""
    return impute_age_knn(spark, tables, FARE_STEP)


def impute_fare_by_class(spark: SparkSession, tables: str) -> DataFrame:
    """Impute each missing fare with the exact median fare of the passenger's class."""
    df = labelled(spark, tables).withColumn("was_missing", nan_to_null("fare").isNull())
    imputed = impute.impute_group_median(df, KEY, "fare", ["pclass"])
    return imputed.select(
        KEY, "pclass", "fare", col("group_median").alias("class_median"), "was_missing"
    )


def impute_training_medians(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Impute the scoring table with training medians (numeric) and a constant (categorical), and save the medians."""
    numeric_cols = ["age", "fare", "fare_per_person"]
    categorical_cols = ["sex", "cabin", "embarked"]
    derived_features = {"fare_per_person": passengers.fare_per_person()}
    medians = impute.Medians.fit(
        labelled(spark, tables).withColumns(derived_features), numeric_cols
    )
    medians.save_over(f"{resolve_output_folder(spark, output)}/medians")
    imputed = medians.transform(unlabelled(spark, tables).withColumns(derived_features))
    return impute.impute_constant(imputed, categorical_cols, MISSING_LEVEL).select(
        KEY, *numeric_cols, *categorical_cols
    )


def clean_missing_values(spark: SparkSession, tables: str) -> DataFrame:
    """Impute missing ages, fares, cabins and ports in both passenger tables, using each table's own statistics."""
    cleaned = apply_to_each_source(spark, tables, features.clean_missing)
    return cleaned.select("source", KEY, "age", "fare", "cabin", "deck", "embarked")


def engineer_features(spark: SparkSession, tables: str) -> DataFrame:
    """Clean both passenger tables and derive their family, fare, age, title, ticket and crossed features."""
    return apply_to_each_source(spark, tables, features.engineer_features).select(
        *("source", KEY, "pclass", "sex", "age", "fare", "deck", "embarked"),
        *(
            "family_size",
            "family_type",
            "is_alone",
            "fare_per_person",
            "fare_range",
            "age_group",
        ),
        *("title", "ticket_number", "ticket_group_size", "pclass_sex", "age_pclass"),
    )


def fare_quantile_bins(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each fare to one of five equal-frequency bins with exact edges."""
    df = nans_to_nulls(labelled(spark, tables))
    bins = binning.quantile_bins(df, "fare", passengers.FARE_RANGES)
    binned = df.select(KEY, "fare", bins.label("fare").alias("fare_range"))
    return binned.withColumns(
        {"lower_edge": bins.lower_edge("fare"), "upper_edge": bins.upper_edge("fare")}
    )


def approx_fare_bins(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each fare to one of five approximate quantile bins, fitted in a single scan."""
    df = nans_to_nulls(labelled(spark, tables))
    bins = binning.approx_quantile_bins(df, "fare", passengers.FARE_RANGES)
    return df.select(
        KEY,
        "fare",
        bins.label("fare").alias("fare_range"),
        bins.upper_edge("fare").alias("upper_edge"),
    )


def ticket_group_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """For each passenger, count the passengers with the same ticket number."""
    ticket_numbers = labelled(spark, tables).select(
        KEY, passengers.ticket_number().alias("ticket_number")
    )
    return groups.group_size(ticket_numbers, KEY, "ticket_number", "ticket_group_size")


def ticket_prefixes(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each ticket's letter prefix, and collapse prefixes too rare in their table to model individually."""

    def collapse_rare_prefixes(df: DataFrame) -> DataFrame:
        prefixes = df.select(KEY, passengers.ticket_prefix().alias("raw_prefix"))
        return groups.collapse_rare_levels(
            prefixes,
            KEY,
            "raw_prefix",
            passengers.MIN_PREFIX_ROWS,
            passengers.RARE_PREFIX,
            "ticket_prefix",
        )

    return apply_to_each_source(
        spark, tables, collapse_rare_prefixes
    ).withColumnRenamed("group_size", "prefix_rows")


def family_survival_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each passenger's leave-one-out survival rate over labelled rows with the same surname and ticket."""
    combined = union_with_source(
        train=labelled(spark, tables), score=unlabelled(spark, tables)
    )
    with_surname = combined.withColumn("surname", passengers.surname())
    rates = groups.leave_one_out_rate(with_surname, KEY, ["surname", "ticket"], LABEL)
    return rates.selectExpr(
        "source",
        KEY,
        "surname",
        "labelled_peers AS labelled_relatives",
        "peer_rate AS family_survival_rate",
    )


def extended_family_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Link passengers into extended families by name, ticket and cabin, and report composition and survival."""
    return family_report(
        labelled(spark, tables),
        unlabelled(spark, tables),
        resolve_output_folder(spark, output),
    )


def cabin_location_features(spark: SparkSession, tables: str) -> DataFrame:
    """Derive each passenger's cabin features: deck, room, side, position along the deck and occupancy."""
    return apply_to_each_source(spark, tables, cabin_locations)
