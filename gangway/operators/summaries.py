"""Moments and histograms of features by label, from which all feature statistics are computed.

Both handle any number of features at once and use partial aggregation before the shuffle. The ``feature`` column holds
a zero-based index, which keeps downstream sort and join keys small.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    expr,
    lit,
    posexplode,
    var_pop,
    zip_with,
)

from gangway.functions.categories import as_level
from gangway.functions.columns import (
    ColumnLike,
    NamedColumns,
    as_column,
    name_at,
    resolve_named_columns,
    string_array_literal,
)
from gangway.functions.numeric import finite_or_null
from gangway.runtime import (
    broadcast_at_most,
    checkpoint_with_sums,
    collect_at_most,
    create_small_df,
)

BINARY_LABEL_ERROR = "the label must have at most two classes"


def feature_values(
    df: DataFrame, features: NamedColumns, label: ColumnLike
) -> DataFrame:
    """Unpivot features to ``(feature, label, value)`` rows, keeping only finite values with a non-null label."""
    return explode_vector_values(
        df,
        array(*resolve_named_columns(features).values()).cast("array<double>"),
        label,
    )


def explode_vector_values(
    df: DataFrame, vector: ColumnLike, label: ColumnLike
) -> DataFrame:
    """Explode an array column into the ``feature_values`` format. The arrays may differ in length."""
    exploded = df.select(
        posexplode(as_column(vector)).alias("feature", "value"),
        as_column(label).alias("label"),
    )
    return exploded.filter(
        col("label").isNotNull() & finite_or_null("value").isNotNull()
    )


def compute_moments(values: DataFrame) -> DataFrame:
    """Compute ``n``, ``mean``, population ``variance``, ``low`` and ``high`` of ``feature_values`` by feature and label."""
    return values.groupBy("feature", "label").agg(
        count("*").alias("n"),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def with_feature_names(summary: DataFrame, features: NamedColumns) -> DataFrame:
    """Replace the indices in ``feature`` with feature names."""
    return summary.withColumn("feature", name_at(list(features), "feature"))


@dataclass(frozen=True)
class Histogram:
    """The row count ``n`` per ``feature``, ``label`` and exact ``value``.

    All univariate statistics can be derived from these counts, so they share one read of the source rows. ``size``
    is an upper bound on the number of rows in ``counts``, and ``class_moments`` is set by ``with_moments``.
    """

    counts: DataFrame
    names: Sequence[str]
    size: int
    class_moments: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: NamedColumns,
        label: str | None = None,
        indicators: Mapping[str, tuple[str, str]] | None = None,
    ) -> "Histogram":
        """Count the finite values of numeric features, and of 0/1 ``indicators`` defined by ``(column, level)``.

        Indicators are evaluated once per combination of their columns' values, not once per row.
        """
        label_col = lit(0) if label is None else as_column(label)
        counts = (
            feature_values(df, features, label_col)
            .groupBy("feature", "label", "value")
            .agg(count("*").alias("n"))
        )
        if indicators:
            counts = counts.unionByName(
                _indicator_counts(
                    df, list(indicators.values()), label_col, len(features)
                )
            )
        checkpointed, sums = checkpoint_with_sums(counts)
        return cls(checkpointed, [*features, *(indicators or ())], sums["rows"])

    def with_moments(self) -> "Histogram":
        """Return a copy with per-class moments precomputed for reuse across statistics."""
        rows = collect_at_most(
            moments := self.moments(), 2 * len(self.names), BINARY_LABEL_ERROR
        )
        return replace(
            self,
            class_moments=create_small_df(moments.sparkSession, rows, moments.schema),
        )

    def only(self, names: Sequence[str]) -> "Histogram":
        """Return a histogram restricted to the named features."""
        indices = lit([self.names.index(name) for name in names]).cast("array<int>")

        def filter_and_reindex(df: DataFrame) -> DataFrame:
            new_index = array_position(indices, col("feature")).cast("int") - 1
            return df.withColumn("feature", new_index).filter("feature >= 0")

        moments = (
            None
            if self.class_moments is None
            else filter_and_reindex(self.class_moments)
        )
        return Histogram(filter_and_reindex(self.counts), names, self.size, moments)

    def moments(self, by: Sequence[str] = ("feature", "label")) -> DataFrame:
        """Return the ``compute_moments`` statistics, using two-pass variance to avoid catastrophic cancellation."""
        if self.class_moments is not None and "label" in by:
            return self.class_moments
        means = self.counts.groupBy(*by).agg(expr("sum(n * value) / sum(n) AS mean"))
        with_means = self.counts.join(
            broadcast_at_most(means, 2 * len(self.names), BINARY_LABEL_ERROR), list(by)
        )
        return with_means.groupBy(*by, "mean").agg(
            expr("sum(n) AS n"),
            expr("sum(n * (value - mean) * (value - mean)) / sum(n) AS variance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )


def _indicator_counts(
    df: DataFrame, indicators: Sequence[tuple[str, str]], label: Column, offset: int
) -> DataFrame:
    """Build histogram rows for ``(column, level)`` indicators, with feature indices starting at ``offset``."""
    columns, levels = zip(*indicators)
    aliases = {
        column: f"level_{index}" for index, column in enumerate(sorted(set(columns)))
    }
    rows = df.select(label, *map(as_level, aliases)).toDF("label", *aliases.values())
    combinations = rows.filter("label IS NOT NULL").groupBy(*rows.columns).count()
    row_levels = expr(f"array({', '.join(aliases[column] for column in columns)})")
    flags = zip_with(
        row_levels,
        string_array_literal(levels),
        lambda value, level: (value == level).cast("double"),
    )
    return (
        combinations.select("label", "count", posexplode(flags).alias("place", "value"))
        .groupBy((col("place") + offset).alias("feature"), "label", "value")
        .agg(F.sum("count").alias("n"))
    )
