"""Numeric column expressions that treat NaN as missing.

Spark sorts NaN above every number, so an unhandled NaN would exceed any threshold and fall into the top bin.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    log,
    nanvl,
    split,
    try_divide,
    when,
)

from gangway.functions.columns import ColumnLike, as_column

DECISION_THRESHOLD = 0.5

_EULER_GAMMA = 0.5772156649015329
# Lookup table for digamma(1) to digamma(32). Above that, the asymptotic series is accurate to 1e-14.
_DIGAMMA_TABLE = list(accumulate((1 / n for n in range(1, 32)), initial=-_EULER_GAMMA))


def double_array_literal(values: Sequence[float]) -> Column:
    """Build a double array literal, passing it to the JVM in one call instead of one per element."""
    return split(lit(",".join(repr(float(value)) for value in values)), ",").cast(
        "array<double>"
    )


def nan_to_null(column: ColumnLike) -> Column:
    """Cast to double and replace NaN with null."""
    return nanvl(as_column(column).cast("double"), lit(None))


def finite_or_null(column: ColumnLike) -> Column:
    """Cast to double and replace NaN and infinite values with null."""
    value = as_column(column).cast("double")
    return when(F.abs(value) < math.inf, value)


def fill_null_or_nan(column: ColumnLike, fill_value: float | None) -> Column:
    """Replace null and NaN with ``fill_value``."""
    return coalesce(nan_to_null(column), lit(fill_value))


def clip(column: ColumnLike, low: float, high: float) -> Column:
    """Clip values to the range ``[low, high]``, preserving nulls."""
    value = as_column(column)
    return when(value < low, low).when(value > high, high).otherwise(value)


def row_sum(columns: Sequence[ColumnLike], offset: int = 0) -> Column:
    """Sum the columns row-wise and add ``offset``. Return null if any input is null."""
    return reduce(operator.add, map(as_column, columns)) + offset


def ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide two columns, returning null instead of raising on division by zero."""
    return try_divide(as_column(numerator), as_column(denominator))


def threshold(probability: ColumnLike, cutoff: float = DECISION_THRESHOLD) -> Column:
    """Return 1 if the probability is strictly above ``cutoff`` and 0 otherwise, including for missing values."""
    return when(nan_to_null(probability) > cutoff, 1).otherwise(0)


def digamma(count: ColumnLike) -> Column:
    """Compute the digamma function of a positive integer. Return null for non-positive input."""
    n = as_column(count)
    x = n.cast("double")
    inverse_square = 1 / (x * x)
    series = (
        log(x)
        - 0.5 / x
        - inverse_square * (1 / 12 - inverse_square * (1 / 120 - inverse_square / 252))
    )
    return when(n > len(_DIGAMMA_TABLE), series).otherwise(
        get(double_array_literal(_DIGAMMA_TABLE), (n - 1).cast("int"))
    )
