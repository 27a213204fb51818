"""Per-row features that depend on the other rows of the same group.

Each is computed as an aggregate and joined back, because a window would send a whole group to one task.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
)

from gangway.functions.columns import ColumnLike, as_column
from gangway.functions.numeric import ratio
from gangway.operators.folds import FOLD
from gangway.operators.lookup import Lookup, join_lookups
from gangway.runtime import run_in_parallel


def group_size_lookup(df: DataFrame, column: str, output: str) -> Lookup:
    """Build a lookup of the row count for each value of ``column`` in ``df``; the count is null for a null value.

    Values that occur once, often the majority, are omitted from the table and default to 1.
    """
    value = as_column(column)
    counts = df.groupBy(value).agg(when(value.isNotNull(), count("*")).alias(output))
    non_singleton_counts = counts.filter(~as_column(output).eqNullSafe(1))
    return Lookup.build(
        non_singleton_counts,
        [column],
        demand=output,
        defaults={output: when(value.isNotNull(), 1)},
    )


def group_size(
    df: DataFrame, key: str, column: str, output: str = "group_size"
) -> DataFrame:
    """Add the number of rows that share the row's value, itself included; null for a null value."""
    return join_lookups(df, group_size_lookup(df, column, output), row_key=key)


def collapse_rare_levels(
    df: DataFrame, key: str, column: str, min_count: int, replacement: Any, output: str
) -> DataFrame:
    """Add ``group_size`` and ``output``: the original value, or ``replacement`` if it has fewer than ``min_count`` rows."""
    collapsed = when(col("group_size") < min_count, replacement).otherwise(
        as_column(column)
    )
    return group_size(df, key, column).withColumn(output, collapsed)


def leave_one_out_rate(
    df: DataFrame, key: str, group: Sequence[str], label: str
) -> DataFrame:
    """Add ``labelled_peers``, the count of other labelled rows in the group, and ``peer_rate``, their mean label.

    A row's own label is excluded to avoid target leakage. Rows with a null label receive a rate but never contribute to
    one. Rows with a null group key have no peers, and rows without peers fall back to the global label mean.
    """
    label_col = as_column(label)
    labelled_df = df.dropna(subset=[*group, label])
    totals = labelled_df.groupBy(*group).agg(
        count("*").alias("_rows"), F.sum(label_col).alias("_positives")
    )
    lookup, prior = run_in_parallel(
        df.sparkSession,
        lambda: Lookup.build(totals, group),
        lambda: df.agg(avg(label_col)).first()[0],
    )
    peer_count = coalesce(col("_rows") - label_col.isNotNull().cast("int"), lit(0))
    rate = coalesce(
        ratio(col("_positives") - coalesce(label_col, lit(0)), peer_count), lit(prior)
    )
    joined = join_lookups(df, lookup, row_key=key)
    return joined.withColumns({"labelled_peers": peer_count, "peer_rate": rate}).drop(
        "_rows", "_positives"
    )


def leave_one_out_rates_by_fold(
    df: DataFrame,
    key: str,
    group: Sequence[str],
    label: str,
    num_folds: int,
    output: str,
) -> DataFrame:
    """Add an array with one ``leave_one_out_rate`` per ``fold``, each computed with that fold's labels masked.

    All folds share one aggregation and one join.
    """
    masked_labels = [
        when(col(FOLD) != fold, as_column(label)) for fold in range(1, num_folds + 1)
    ]
    agg_exprs = array(*map(count, masked_labels)).alias("_rows"), array(
        *map(F.sum, masked_labels)
    ).alias("_positives")
    totals = df.dropna(subset=[*group, label]).groupBy(*group).agg(*agg_exprs)
    lookup, priors = run_in_parallel(
        df.sparkSession,
        lambda: Lookup.build(totals, group),
        df.agg(*map(avg, masked_labels)).first,
    )

    def compute_fold_rate(i: int, masked_label: Column) -> Column:
        peer_count = col("_rows")[i] - masked_label.isNotNull().cast("int")
        return coalesce(
            ratio(col("_positives")[i] - coalesce(masked_label, lit(0)), peer_count),
            lit(priors[i]),
        )

    rates = array(
        *(
            compute_fold_rate(i, masked_label)
            for i, masked_label in enumerate(masked_labels)
        )
    )
    return (
        join_lookups(df, lookup, row_key=key)
        .withColumn(output, rates)
        .drop("_rows", "_positives")
    )


def latest_non_null(value: ColumnLike, order: Sequence[str]) -> Column:
    """Return an aggregate expression for the last non-null value by ``order``. It supports map-side aggregation."""
    value = as_column(value)
    return max_by(value, when(value.isNotNull(), struct(*order)))
