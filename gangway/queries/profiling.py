"""Data profiling and exploratory analysis queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, isnotnull

from gangway.functions.categories import as_level
from gangway.operators import profile, segments
from gangway.operators.impute import impute_group_median
from gangway.plans import analysis, passengers
from gangway.queries.inputs import apply_to_each_source, labelled, unlabelled
from gangway.sources.tables import KEY, LABEL

CATEGORICAL_COLUMNS = ("pclass", "sex", "sibsp", "parch", "ticket", "cabin", "embarked")


def profile_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Report the shape of both passenger tables, with missing and distinct value counts per column."""
    return apply_to_each_source(spark, tables, profile.profile)


def approx_distinct_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each column's cardinality to help choose between one-hot and target encoding."""
    return profile.approx_distinct_counts(labelled(spark, tables))


def value_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count how often each value occurs in the categorical columns."""
    return profile.value_counts(labelled(spark, tables), CATEGORICAL_COLUMNS)


def approx_describe(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise the numeric columns in a single scan, with approximate quartiles."""
    derived = {
        "family_size": passengers.family_size(),
        "fare_per_person": passengers.fare_per_person(),
    }
    return profile.approx_describe(
        labelled(spark, tables), {"age": "age", "fare": "fare", **derived}
    )


def level_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Compare category levels between the training and scoring tables, and flag those unseen in training."""
    raw_columns = {name: name for name in ("sex", "embarked", "pclass")}
    columns = {
        **raw_columns,
        "cabin_letter": passengers.cabin_letter(),
        "title": passengers.title(),
    }
    return segments.level_coverage(
        labelled(spark, tables), unlabelled(spark, tables), columns
    )


def segment_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Report survival rates by sex, class, age group, port and fare range."""
    rates = segments.segment_rates(
        passengers.with_segments(labelled(spark, tables)), passengers.SEGMENTS, LABEL
    )
    return rates.withColumnsRenamed({"positives": "survivors", "rate": "survival_rate"})


def survival_crosstab(spark: SparkSession, tables: str) -> DataFrame:
    """Report death and survival percentages for each level of the first six low-cardinality columns."""
    candidates = {
        **{name: name for name in CATEGORICAL_COLUMNS},
        "family_size": passengers.family_size(),
        "is_alone": passengers.is_alone(),
        "has_cabin": isnotnull("cabin").cast("int"),
    }
    df = labelled(spark, tables)
    selected = {
        name: candidates[name]
        for name in profile.low_cardinality(df, candidates, n=analysis.CHART_PANELS)
    }
    return analysis.rename_survival_columns(
        segments.crosstab_percent(df, selected, LABEL)
    )


def class_sex_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Report the survival rate and the mean fare per person for each class and sex."""
    imputed = impute_group_median(labelled(spark, tables), KEY, "fare", ["pclass"])
    return imputed.groupBy(as_level(passengers.pclass_sex()).alias("pclass_sex")).agg(
        count("*").alias("n"),
        F.sum(LABEL).alias("survivors"),
        avg(LABEL).alias("survival_rate"),
        avg(passengers.fare_per_person()).alias("mean_fare_per_person"),
    )
