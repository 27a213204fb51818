"""Pearson correlation over pairwise-complete rows. The result is null, not NaN, if either column is constant."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnull,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from gangway.functions.categories import level_indicator
from gangway.functions.columns import (
    NamedColumns,
    as_column,
    name_at,
    resolve_named_columns,
)
from gangway.functions.numeric import finite_or_null
from gangway.operators.frames import index_range, unpivot_dimensions, union_all
from gangway.operators.ranking import rank_by_score, rank_features
from gangway.operators.summaries import (
    BINARY_LABEL_ERROR,
    Histogram,
    feature_values,
    compute_moments,
    explode_vector_values,
    with_feature_names,
)
from gangway.runtime import checkpoint, collect_at_most, create_small_df


def class_correlations(moments: DataFrame) -> DataFrame:
    """Compute the one-vs-rest ``correlation`` for each feature and label in a moments table.

    ``n`` is the feature's total row count. For a binary target, Pearson's r can be derived from the difference between
    the class mean and the overall mean.
    """
    window = Window.partitionBy("feature")
    pooled = moments.select(
        "*",
        F.sum("n").over(window).alias("rows"),
        (
            col("mean") - F.sum(expr("n * mean")).over(window) / F.sum("n").over(window)
        ).alias("shift"),
        (F.min("low").over(window) < F.max("high").over(window)).alias("varies"),
    )
    sum_of_squares = F.sum(expr("n * (variance + shift * shift)")).over(window)
    correlation = col("shift") * sqrt(
        try_divide(expr("try_divide(n, rows - n) * rows"), sum_of_squares)
    )
    return pooled.select(
        "feature",
        "label",
        col("rows").alias("n"),
        _null_if_constant(col("varies"), correlation),
    )


def target_correlation(df: DataFrame, features: NamedColumns, label: str) -> DataFrame:
    """Correlate numeric features with a 0/1 label, returning ``(feature, n, correlation)``.

    Features with no values in the positive class are omitted.
    """
    return _positive_class_correlations(
        compute_moments(feature_values(df, features, label)), features
    )


def histogram_correlation(histogram: Histogram) -> DataFrame:
    """Compute ``target_correlation`` from an existing histogram to avoid rescanning the data."""
    return _positive_class_correlations(histogram.moments(), histogram.names)


def _positive_class_correlations(
    moments: DataFrame, features: NamedColumns
) -> DataFrame:
    return with_feature_names(
        class_correlations(moments).filter("label = 1").drop("label"), features
    )


def level_correlation(
    df: DataFrame,
    categories: NamedColumns,
    label: str,
    totals: tuple[int, int] | None = None,
) -> DataFrame:
    """Return ``(feature, dimension, level, n, correlation)`` for each level's ``<column>_<level>`` indicator.

    Uses each level's row count ``n`` and positive count instead of indicator columns, so it scales to millions of
    levels. ``totals`` optionally supplies precomputed counts of labelled and positive rows.
    """
    labelled_df = df.filter(as_column(label).isNotNull())
    total, total_pos = (
        totals or labelled_df.agg(count("*"), count_if(as_column(label) == 1)).first()
    )
    counts = (
        unpivot_dimensions(labelled_df, categories, [label])
        .groupBy("dimension", "level")
        .agg(count("*").alias("n"), F.sum(label).alias("hits"))
    )
    n = col("n").cast("double")
    n_pos = col("hits").cast("double")
    correlation = try_divide(
        n_pos * total - n * total_pos,
        sqrt(n * (total - n) * total_pos * (total - total_pos)),
    )
    feature = concat_ws("_", "dimension", "level").alias("feature")
    return counts.select(
        feature, "dimension", "level", "n", correlation.alias("correlation")
    )


def mixed_correlation(
    df: DataFrame, numeric: NamedColumns, categories: NamedColumns, label: str
) -> DataFrame:
    """Union ``target_correlation`` and ``level_correlation``. Dimension and level are null for numeric features."""
    return _mixed_correlation_and_centers(df, numeric, categories, label)[0]


def _mixed_correlation_and_centers(
    df: DataFrame, numeric: NamedColumns, categories: NamedColumns, label: str
) -> tuple[DataFrame, dict[str, float]]:
    """Return the mixed correlations and a centring value for each numeric feature.

    The label is appended as the last feature so that the same aggregation also yields the class counts.
    """
    names = list(numeric)
    columns = [*resolve_named_columns(numeric).values(), as_column(label)]
    moments = compute_moments(
        explode_vector_values(df, array(*columns).cast("array<double>"), label)
    )
    rows = sorted(
        collect_at_most(moments, 2 * len(columns), BINARY_LABEL_ERROR),
        key=lambda row: row.n,
    )
    class_counts = {row.label: row.n for row in rows if row.feature == len(names)}
    rows = [row for row in rows if row.feature < len(names)]
    numeric_corr = _positive_class_correlations(
        create_small_df(df.sparkSession, rows, moments.schema), names
    )
    level_corr = level_correlation(
        df, categories, label, (sum(class_counts.values()), class_counts.get(1, 0))
    )
    return union_all([numeric_corr, level_corr]), {
        names[row.feature]: row.mean for row in rows
    }


def top_abs_correlation(correlations: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` features by absolute correlation, with their rank in ``place``."""
    return rank_features(correlations, F.abs("correlation"), n)


def top_correlated_features(
    df: DataFrame, numeric: NamedColumns, categories: NamedColumns, label: str, n: int
) -> dict[str, Column]:
    """Return expressions for the ``n`` numeric features and level indicators most correlated with the label.

    Numeric features are centred, which does not affect their correlations.
    """
    correlations, centres = _mixed_correlation_and_centers(
        df, numeric, categories, label
    )
    centred = {
        name: column - centres.get(name, 0.0)
        for name, column in resolve_named_columns(numeric).items()
    }
    levels = resolve_named_columns(categories)
    top_rows = top_abs_correlation(correlations, n).collect()
    return {
        row.feature: (
            centred[row.feature]
            if row.level is None
            else level_indicator(levels[row.dimension], row.level)
        )
        for row in top_rows
    }


def correlation_extremes(correlations: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` highest and ``n`` lowest signed correlations, ranked most extreme first on each side."""
    scores_by_side = {"highest": col("correlation"), "lowest": -col("correlation")}
    return union_all(
        rank_features(correlations, score, n).select(
            lit(side).alias("side"), "place", "feature", "correlation"
        )
        for side, score in scores_by_side.items()
    )


def top_vector_correlations(
    df: DataFrame, vector: str, label: str, n: int = 10
) -> DataFrame:
    """Return the top ``n`` positions of an array column for each label, by absolute one-vs-rest correlation."""
    valid_df = class_correlations(
        compute_moments(explode_vector_values(df, vector, label))
    ).filter("correlation IS NOT NULL")
    rank = rank_by_score(F.abs("correlation"), by=["label"]).alias("place")
    ranked_df = valid_df.select(
        "label", rank, (col("feature") + 1).alias("feature_no"), "n", "correlation"
    )
    return ranked_df.filter(col("place") <= n)


def correlation_matrix(
    df: DataFrame, features: NamedColumns, centred: bool = False
) -> DataFrame:
    """Return ``(feature_a, feature_b, n, correlation)`` for every ordered pair of features.

    Set ``centred`` to save a scan when all features are already centred around zero.
    """
    names = list(features)
    sums = _pairwise_sums(df, resolve_named_columns(features), centred)
    transposed = sums.selectExpr(
        "b AS a",
        "a AS b",
        "total AS total_b",
        "squares AS squares_b",
        "varies AS varies_b",
    )
    grid = index_range(df.sparkSession, len(names), "a").selectExpr(
        "a", f"explode(sequence(0, {len(names) - 1})) AS b"
    )
    pairs = grid.join(sums.join(transposed, ["a", "b"]), ["a", "b"], "left")
    correlation = expr(
        "try_divide(products - total * total_b / n, sqrt(squares * squares_b))"
    )
    return pairs.select(
        name_at(names, "a").alias("feature_a"),
        name_at(names, "b").alias("feature_b"),
        coalesce("n", lit(0)).alias("n"),
        _null_if_constant(expr("varies AND varies_b"), correlation),
    )


def _pairwise_sums(
    df: DataFrame, features: Mapping[str, Column], centred: bool
) -> DataFrame:
    """Sum feature ``a`` and its products with feature ``b`` over the rows where both are present.

    Rows are pre-aggregated by null pattern, then each pair is summed over the patterns that include both features.
    This avoids evaluating a masked copy of every sum for every pair on each row.
    """
    names = [f"x{index}" for index in range(len(features))]
    values = df.select(*map(finite_or_null, features.values())).toDF(*names)
    if not centred:
        # Centre first to avoid catastrophic cancellation in the sums of products.
        means = values.agg(*map(avg, names)).first()
        values = values.withColumns(
            {name: col(name) - lit(mean) for name, mean in zip(names, means)}
        )
    by_null_pattern = (
        values.select("*", posexplode(array(*names)).alias("a", "value"))
        .groupBy("a", *(isnull(name).alias(f"lacks_{name}") for name in names))
        .agg(
            count("*").alias("n"),
            F.sum("value").alias("total"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            array(*(expr(f"sum(value * {name})") for name in names)).alias("products"),
        )
    )
    return checkpoint(
        by_null_pattern.select("*", posexplode("products").alias("b", "product"))
        .filter("product IS NOT NULL")
        .groupBy("a", "b")
        .agg(
            expr("sum(n) AS n"),
            expr("sum(total) AS total"),
            expr("sum(product) AS products"),
            expr("sum(products[a]) - sum(total) * sum(total) / sum(n) AS squares"),
            expr("min(low) < max(high) AS varies"),
        )
    )


def _null_if_constant(has_variance: Column, correlation: Column) -> Column:
    """Return the correlation, or null for a constant column.

    Constant columns are detected by min and max, since rounding error can leave their computed variance above zero.
    """
    return when(has_variance, correlation).alias("correlation")
