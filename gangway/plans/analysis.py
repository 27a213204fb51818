"""Rank encoded features by their association with survival and build the tables used to chart the results."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, get, lit, when

from gangway.functions.columns import string_array_literal
from gangway.operators.correlation import (
    correlation_extremes,
    correlation_matrix,
    histogram_correlation,
)
from gangway.operators.density import class_density
from gangway.operators.feature_selector import FeatureCount
from gangway.operators.frames import union_with_source
from gangway.operators.information import mutual_information, select_k_best
from gangway.operators.profile import LOW_CARDINALITY, describe
from gangway.operators.ranking import ranking_order, rank_by_score, top_feature_names
from gangway.operators.segments import histogram_crosstab
from gangway.operators.summaries import Histogram
from gangway.plans.features import PreprocessedData, TrainingData, get_display_names
from gangway.runtime import checkpoint, run_in_parallel, store
from gangway.sources.tables import KEY, LABEL

TOP_N_BY_MUTUAL_INFO = 30
TOP_N_BY_CORRELATION = 10
TOP_N_TO_DESCRIBE = 10
CHART_PANELS = 6
# Statistics of scaled features within this tolerance of zero are floating-point noise.
NOISE_TOLERANCE = 1e-9


def analysis_report(
    training: TrainingData, display_names: DataFrame | None, output_dir: str
) -> DataFrame:
    """Return each feature's correlation and mutual information with survival, and its rank by each measure.

    Writes the result to ``output_dir`` as ``features``, along with ``top_information``, ``top_correlations``,
    ``correlation_extremes``, ``correlation_matrix``, ``densities``, ``survival_percentages`` and ``top_features``.
    """
    spark = training.engineered.sparkSession
    encoder = training.encoder
    encoded = training.encoded()
    histogram = encoder.histogram(encoded)

    def analyze_correlations() -> DataFrame:
        with_moments = histogram.with_moments()
        correlations = checkpoint(histogram_correlation(with_moments))
        top_features = top_feature_names(
            correlations, F.abs("correlation"), TOP_N_BY_CORRELATION
        )
        matrix_columns = {**encoder.feature_columns(top_features), LABEL: LABEL}
        run_in_parallel(
            spark,
            lambda: store(
                correlation_extremes(correlations, TOP_N_BY_CORRELATION),
                f"{output_dir}/correlation_extremes",
            ),
            lambda: store(
                correlation_matrix(encoded, matrix_columns),
                f"{output_dir}/correlation_matrix",
            ),
            lambda: store(
                rename_survival_columns(
                    class_density(with_moments.only(top_features[:CHART_PANELS]))
                ),
                f"{output_dir}/densities",
            ),
        )
        return correlations

    def write_survival_percentages() -> None:
        percentages = histogram_crosstab(
            histogram, encoder.feature_names, LOW_CARDINALITY, CHART_PANELS
        )
        store(
            rename_survival_columns(percentages), f"{output_dir}/survival_percentages"
        )

    def analyze_mutual_info() -> DataFrame:
        mutual_info = checkpoint(mutual_information(histogram))
        store(
            describe_ranked_features(
                histogram, _top_mutual_info_scores(mutual_info, TOP_N_TO_DESCRIBE)
            ),
            f"{output_dir}/top_features",
        )
        return mutual_info

    catalog, correlations, mutual_info, _ = run_in_parallel(
        spark,
        lambda: encoder.catalog(spark, get_display_names(encoder, display_names)),
        analyze_correlations,
        analyze_mutual_info,
        write_survival_percentages,
    )
    ranked = (
        catalog.join(correlations, "feature", "left")
        .join(mutual_info, "feature", "left")
        .select(
            "feature",
            "display_name",
            "correlation",
            _rank(F.abs("correlation")).alias("correlation_rank"),
            col("score").alias("mi_score"),
            _rank(col("score")).alias("mi_rank"),
        )
    )
    report = store(ranked, f"{output_dir}/features")
    run_in_parallel(
        spark,
        lambda: store(
            report.filter(col("mi_rank") <= TOP_N_BY_MUTUAL_INFO),
            f"{output_dir}/top_information",
        ),
        lambda: store(
            report.filter(col("correlation_rank") <= TOP_N_BY_CORRELATION),
            f"{output_dir}/top_correlations",
        ),
    )
    return report


def _rank(score: Column) -> Column:
    return when(score.isNotNull(), rank_by_score(score))


def rename_survival_columns(df: DataFrame) -> DataFrame:
    """Rename the generic class columns of a density or crosstab table to survival-specific names."""
    column_mapping = {
        "label": LABEL,
        "negative_percent": "died_percent",
        "positive_percent": "survived_percent",
    }
    return df.withColumnsRenamed(column_mapping)


def describe_top_features(
    training: TrainingData, n: int = TOP_N_TO_DESCRIBE
) -> DataFrame:
    """Return summary statistics and ``mi_rank`` for the top ``n`` features by mutual information."""
    histogram = training.encoder.histogram(training.encoded())
    return describe_ranked_features(
        histogram, _top_mutual_info_scores(mutual_information(histogram), n), n
    ).drop("mi_score")


def describe_ranked_features(
    histogram: Histogram, scores: Mapping[str, float | None], n: int = TOP_N_TO_DESCRIBE
) -> DataFrame:
    """Return ``mi_rank``, ``mi_score`` and summary statistics for the first ``n`` features with a non-null score.

    ``scores`` must be ordered from highest to lowest.
    """
    top_features = [name for name, score in scores.items() if score is not None][:n]
    summary = describe(histogram.only(top_features))
    statistics = (
        when(F.abs(name) <= NOISE_TOLERANCE, 0.0).otherwise(col(name)).alias(name)
        for name in summary.columns[2:]
    )
    rank = array_position(string_array_literal(top_features), col("feature")).cast(
        "int"
    )
    score = get(lit([scores[name] for name in top_features]), rank - 1).cast("double")
    return summary.select(
        rank.alias("mi_rank"), "feature", score.alias("mi_score"), "n", *statistics
    )


def _top_mutual_info_scores(mutual_info: DataFrame, n: int) -> dict[str, float | None]:
    return dict(
        mutual_info.select("feature", "score").orderBy(*ranking_order("score")).take(n)
    )


def select_top_features(tables: PreprocessedData, k: FeatureCount = 10) -> DataFrame:
    """Union both tables and select the top ``k`` features by mutual information on the training set, in model order."""
    selected_columns = tables.encoder.feature_columns(
        select_k_best(tables.encoder.histogram(tables.train), k)
    )
    values = array(*selected_columns.values()).cast("array<double>")
    return union_with_source(train=tables.train, score=tables.score).select(
        "source",
        KEY,
        string_array_literal(selected_columns).alias("features"),
        values.alias("feature_values"),
    )
