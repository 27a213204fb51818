"""Exact order statistics of a column, computed without sorting or shuffling its rows.

The first scan groups values into narrow buckets by magnitude and records each bucket's count, minimum and maximum.
Cumulative counts then identify the bucket that contains a rank. If that does not resolve the value, another scan
subdivides only that bucket. Only aggregates are shuffled and collected, so data skew adds no cost. Most columns need
one or two scans, and none more than six.
"""

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    lit,
    log,
    posexplode,
    rint,
    when,
)

from gangway.functions.columns import NamedColumns, resolve_named_columns

# Initial buckets are 0.4% wide. Typical columns fill a few thousand; the full double range needs under a million.
BUCKETS_PER_LOG_UNIT = 256
# Number of sub-buckets per bucket in each subsequent scan.
BUCKETS_PER_DIVISION = 8192


@dataclass(frozen=True)
class OrderStatistics:
    """A column's non-null and null counts, and its non-null values at selected zero-based ranks."""

    present: int
    missing: int
    at: dict[int, float] = field(default_factory=dict)


class _Bucket(NamedTuple):
    """A range of column values from ``low`` to ``high``, covering ranks ``first`` through ``last``."""

    column: str
    low: float
    high: float
    first: int
    last: int

    def value_at(self, rank: int) -> float | None:
        """Return the value at a rank in this bucket, or None if it requires another scan."""
        if rank == self.first or self.low == self.high:
            return self.low
        return self.high if rank == self.last else None


def order_statistics(
    df: DataFrame,
    columns: NamedColumns,
    get_ranks: Callable[[int, int], Iterable[int]],
    weight: str | None = None,
) -> dict[str, OrderStatistics]:
    """Find each column's values at the ranks from ``get_ranks(non_null_count, null_count)``, using shared scans.

    The columns must be all integers or all doubles without NaN; null means missing. ``weight`` optionally names a
    column of frequency weights.
    """
    if not columns:
        return {}
    aliases = {name: f"value_{index}" for index, name in enumerate(columns)}
    values = df.select(*resolve_named_columns(columns).values(), weight or lit(1)).toDF(
        *aliases.values(), "weight"
    )

    column_stats: dict[str, OrderStatistics] = {}
    rank_buckets: list[tuple[int, _Bucket]] = []
    for column, counts in zip(aliases.values(), _count_by_magnitude(values)):
        non_null_count, null_count = (
            pc.sum(counts[name], min_count=0).as_py() for name in ("present", "missing")
        )
        column_stats[column] = OrderStatistics(non_null_count, null_count)
        rank_buckets += [
            (rank, _find_bucket_for_rank(rank, column, counts, first=0))
            for rank in get_ranks(non_null_count, null_count)
        ]

    while unresolved := sorted(
        {bucket for rank, bucket in rank_buckets if bucket.value_at(rank) is None}
    ):
        sub_buckets = dict(zip(unresolved, _count_sub_buckets(values, unresolved)))
        rank_buckets = [
            (
                rank,
                (
                    _find_bucket_for_rank(
                        rank, bucket.column, sub_buckets[bucket], bucket.first
                    )
                    if bucket in sub_buckets
                    else bucket
                ),
            )
            for rank, bucket in rank_buckets
        ]

    for rank, bucket in rank_buckets:
        column_stats[bucket.column].at[rank] = bucket.value_at(rank)
    return {name: column_stats[alias] for name, alias in aliases.items()}


def _count_by_magnitude(values: DataFrame) -> list[pa.Table]:
    """Count each column's values in the initial log-scale buckets. Zero has no logarithm, so it gets its own bucket."""
    value = col("value")
    columns = values.drop("weight").columns
    magnitude = rint(log(F.abs(value.cast("double"))) * BUCKETS_PER_LOG_UNIT)
    return _count(_unpivot_values(values, columns), len(columns), value < 0, magnitude)


def _count_sub_buckets(values: DataFrame, buckets: Sequence[_Bucket]) -> list[pa.Table]:
    """Split each bucket into equal-width sub-buckets and count their values."""
    range_filters = [
        col(bucket.column).between(bucket.low, bucket.high) for bucket in buckets
    ]
    masked = [
        when(in_range, col(bucket.column))
        for in_range, bucket in zip(range_filters, buckets)
    ]
    entries = _unpivot_values(
        values.filter(reduce(operator.or_, range_filters)), masked
    ).filter("value IS NOT NULL")
    low = get(lit([bucket.low for bucket in buckets]), "place")
    width = get(lit([bucket.high - bucket.low for bucket in buckets]), "place")
    return _count(
        entries, len(buckets), rint((col("value") - low) / width * BUCKETS_PER_DIVISION)
    )


def _unpivot_values(values: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    return values.select(posexplode(array(*columns)).alias("place", "value"), "weight")


def _count(entries: DataFrame, places: int, *bucket: Column) -> list[pa.Table]:
    """Collect bucket bounds and counts into one Arrow table per ``place``, sorted by ascending value."""
    counts = entries.groupBy("place", *bucket).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        expr("sum(if(value IS NULL, 0, weight)) AS present"),
        expr("sum(if(value IS NULL, weight, 0)) AS missing"),
    )
    sorted_counts = (
        counts.select("place", "low", "high", "present", "missing")
        .toArrow()
        .sort_by("low")
    )
    return [
        sorted_counts.filter(pc.equal(sorted_counts["place"], index))
        for index in range(places)
    ]


def _find_bucket_for_rank(
    rank: int, column: str, counts: pa.Table, first: int
) -> _Bucket:
    """Find the bucket containing ``rank`` among ascending buckets whose ranks start at ``first``."""
    start_ranks = first + np.append(0, counts["present"].to_numpy().cumsum())
    index = int(np.searchsorted(start_ranks, rank, side="right")) - 1
    low = counts["low"][index].as_py()
    high = counts["high"][index].as_py()
    return _Bucket(
        column, low, high, int(start_ranks[index]), int(start_ranks[index + 1]) - 1
    )
