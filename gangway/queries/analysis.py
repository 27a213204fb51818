"""Feature analysis queries that measure each feature's association with survival."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.functions.categories import flag_equals
from gangway.functions.columns import ColumnLike
from gangway.operators import correlation, density, information
from gangway.operators.ranking import top_feature_names
from gangway.operators.summaries import Histogram
from gangway.plans import analysis, passengers
from gangway.plans.features import preprocess
from gangway.queries.inputs import (
    labelled,
    resolve_output_folder,
    load_training_data,
    unlabelled,
)
from gangway.runtime import checkpoint
from gangway.sources.tables import LABEL, read_table

RAW_NUMERIC_FEATURES = {
    name: name for name in ("pclass", "age", "sibsp", "parch", "fare")
}


def feature_analysis_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score and rank every encoded feature against survival, and write the source tables for the analysis charts."""
    display_names = read_table(spark, tables, "display_names")
    return analysis.analysis_report(
        load_training_data(spark, tables),
        display_names,
        resolve_output_folder(spark, output),
    )


def describe_top_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compute summary statistics for the top ten encoded features by mutual information with survival."""
    return analysis.describe_top_features(load_training_data(spark, tables))


def select_k_best(
    spark: SparkSession, tables: str, k: int | Literal["all"] = 10
) -> DataFrame:
    """Select the top ``k`` features from both encoded tables, ranked by mutual information on the training data."""
    return analysis.select_top_features(
        preprocess(labelled(spark, tables), unlabelled(spark, tables)), k
    )


def mutual_information(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mutual information between each raw numeric feature and survival."""
    return information.mutual_information(
        Histogram.of(labelled(spark, tables), _candidate_features(), LABEL)
    )


def approx_mutual_information(spark: SparkSession, tables: str) -> DataFrame:
    """Screen the raw numeric features using a cheaper approximation of their mutual information with survival."""
    return information.approx_mutual_information(
        labelled(spark, tables), _candidate_features(), LABEL
    )


def correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the correlation matrix of survival and its ten most correlated raw features, to reveal redundancy."""
    df = labelled(spark, tables)
    top_features = correlation.top_correlated_features(
        df,
        RAW_NUMERIC_FEATURES,
        _raw_categorical_features(),
        LABEL,
        analysis.TOP_N_BY_CORRELATION,
    )
    return correlation.correlation_matrix(
        df, {**top_features, LABEL: LABEL}, centred=True
    )


def correlation_extremes(spark: SparkSession, tables: str) -> DataFrame:
    """List the ten raw features most positively and the ten most negatively correlated with survival."""
    correlations = correlation.mixed_correlation(
        labelled(spark, tables),
        RAW_NUMERIC_FEATURES,
        _raw_categorical_features(),
        LABEL,
    )
    return correlation.correlation_extremes(
        checkpoint(correlations), analysis.TOP_N_BY_CORRELATION
    )


def level_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Rank individual levels of sex, title, class-by-sex and ticket prefix by absolute correlation with survival."""
    categorical_features = {
        "sex": "sex",
        "title": passengers.title(),
        "pclass_sex": passengers.pclass_sex(),
        "ticket_prefix": passengers.ticket_prefix(),
    }
    correlations = correlation.level_correlation(
        labelled(spark, tables), categorical_features, LABEL
    )
    return correlation.top_abs_correlation(
        correlations.drop("dimension", "level"), analysis.TOP_N_BY_CORRELATION
    )


def top_correlations_wide(spark: SparkSession, tables: str) -> DataFrame:
    """Find the ten most correlated features for each class in a wide feature matrix."""
    return correlation.top_vector_correlations(
        read_table(spark, tables, "embeddings"), "embedding", "label"
    )


def class_density(spark: SparkSession, tables: str) -> DataFrame:
    """Compute survivor and non-survivor density curves for the six numeric features most correlated with survival."""
    derived_features = {
        "family_size": passengers.family_size(),
        "fare_per_person": passengers.fare_per_person(),
    }
    histogram = Histogram.of(
        labelled(spark, tables), {**RAW_NUMERIC_FEATURES, **derived_features}, LABEL
    ).with_moments()
    correlations = correlation.histogram_correlation(histogram)
    top_features = top_feature_names(
        correlations, F.abs("correlation"), analysis.CHART_PANELS
    )
    return analysis.rename_survival_columns(
        density.class_density(histogram.only(top_features))
    )


def approx_class_density(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate the continuous features' density curves for plotting, without shuffling their distinct values."""
    features = {
        "age": "age",
        "fare": "fare",
        "fare_per_person": passengers.fare_per_person(),
    }
    return analysis.rename_survival_columns(
        density.approx_class_density(labelled(spark, tables), features, LABEL)
    )


def _candidate_features() -> dict[str, ColumnLike]:
    derived_features = {
        "fare_per_person": passengers.fare_per_person(),
        "is_female": flag_equals("sex", "female"),
    }
    return {**RAW_NUMERIC_FEATURES, **derived_features}


def _raw_categorical_features() -> dict[str, ColumnLike]:
    return {
        "sex": "sex",
        "embarked": "embarked",
        "cabin_letter": passengers.cabin_letter(),
    }
