"""Exact, linearly interpolated quantiles for datasets of any size.

Spark's ``percentile`` and ``median`` keep every distinct value in one task's memory. This module instead uses
``order_statistics`` for whole columns, and block-wise ranking with ``running_totals`` for groups.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile_approx, when

from gangway.functions.columns import ColumnLike, NamedColumns, resolve_named_columns
from gangway.functions.numeric import nan_to_null, double_array_literal
from gangway.operators.ordering import Blocks, running_totals
from gangway.operators.selection import OrderStatistics, order_statistics
from gangway.runtime import checkpoint_with_sums

MEDIAN = Fraction(1, 2)
QUARTILES = (Fraction(1, 4), MEDIAN, Fraction(3, 4))
# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4000


def quantile_ranks(count: int, fractions: Iterable[Fraction]) -> set[int]:
    """Return the zero-based ranks needed to interpolate the given quantiles of ``count`` values."""
    positions = [fraction * (count - 1) for fraction in fractions] if count else []
    return {
        rank
        for position in positions
        for rank in (math.floor(position), math.ceil(position))
    }


def interpolate_quantile(
    value_at: Callable[[int], float], count: int, fraction: Fraction
) -> float | None:
    """Interpolate a quantile of ``count`` sorted values. Exact fractions avoid rounding errors at integer positions."""
    if not count:
        return None
    position = fraction * (count - 1)
    low = value_at(math.floor(position))
    high = value_at(math.ceil(position))
    return low if low == high else low + (high - low) * float(position % 1)


def quantile_from_statistics(
    statistics: OrderStatistics, fraction: Fraction
) -> float | None:
    """Compute a quantile from the values at its ``quantile_ranks``, or return None if there are no non-null values."""
    return interpolate_quantile(statistics.at.__getitem__, statistics.present, fraction)


def quantiles(
    df: DataFrame,
    columns: NamedColumns,
    fractions: Sequence[Fraction],
    weight: str | None = None,
) -> dict[str, list[float | None]]:
    """Compute exact column quantiles in shared scans, ignoring null and NaN. Each row counts ``weight`` times."""
    values = {
        name: nan_to_null(column)
        for name, column in resolve_named_columns(columns).items()
    }
    column_stats = order_statistics(
        df,
        values,
        lambda non_null_count, _null_count: quantile_ranks(non_null_count, fractions),
        weight,
    )
    return {
        name: [quantile_from_statistics(stats, fraction) for fraction in fractions]
        for name, stats in column_stats.items()
    }


def approx_quantiles(column: ColumnLike, fractions: Sequence[Fraction]) -> Column:
    """Return an aggregate that approximates quantiles in one scan, with a relative rank error of at most 0.025%."""
    return percentile_approx(
        nan_to_null(column), double_array_literal(fractions), SKETCH_ACCURACY
    )


def group_quantiles(
    counts: DataFrame,
    by: Sequence[str],
    fractions: Mapping[str, Fraction],
    row_count: int | None = None,
) -> DataFrame:
    """Compute exact quantiles, one column per named fraction, for any number and size of groups.

    ``counts`` is a materialized table with the frequency ``n`` of each ``value`` per group. ``row_count`` is the
    number of rows in ``counts``, if known.
    """
    value = col("value")
    first_rank = expr("n_so_far - n")
    last_rank = expr("n_so_far - 1")

    def quantile_expr(fraction: Fraction) -> Column:
        # Scale ranks by the denominator so that the comparison with the position uses integers.
        scale = fraction.denominator
        position = fraction.numerator * (col("n_total") - 1)
        low = F.max(when(first_rank * scale <= position, value))
        high = F.min(when(last_rank * scale >= position, value))
        return when(low == high, low).otherwise(
            low + (high - low) * (F.max(position) % scale / scale)
        )

    ranked = running_totals(
        counts, by, ["value"], ["n"], Blocks.fit(counts, "value", rows=row_count)
    )
    return ranked.groupBy(*by).agg(
        *(quantile_expr(fraction).alias(name) for name, fraction in fractions.items())
    )


def group_medians(
    df: DataFrame, column: ColumnLike, by: Sequence[str], output: str = "median"
) -> DataFrame:
    """Compute the exact median per group, ignoring null and NaN. Groups with no remaining values are omitted."""
    group_keys = [f"group_{index}" for index in range(len(by))]
    values = (
        df.select(*by, nan_to_null(column))
        .toDF(*group_keys, "value")
        .filter("value IS NOT NULL")
    )
    counts, sums = checkpoint_with_sums(
        values.groupBy(*group_keys, "value").agg(F.count("*").alias("n"))
    )
    return group_quantiles(counts, group_keys, {output: MEDIAN}, sums["rows"]).toDF(
        *by, output
    )
