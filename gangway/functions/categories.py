"""Binning, recoding and crossing of categorical features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    lit,
    try_element_at,
    when,
)

from gangway.functions.columns import ColumnLike, as_column, replace_where
from gangway.functions.numeric import nan_to_null

MISSING_LEVEL = "missing"


def as_level(column: ColumnLike) -> Column:
    """Cast the column to string, mapping null to the regular level ``missing``."""
    return coalesce(as_column(column).cast("string"), lit(MISSING_LEVEL))


def flag_equals(column: ColumnLike, value: Any) -> Column:
    """Return 1 where the column equals ``value`` and 0 otherwise. The comparison is null-safe."""
    return as_column(column).eqNullSafe(value).cast("int")


def level_indicator(column: ColumnLike, level: str) -> Column:
    """Return a 0/1 indicator for one level, as produced by ``as_level``."""
    return flag_equals(as_level(column), level)


def collapse_values(
    column: ColumnLike, values: Sequence[Any], replacement: Any
) -> Column:
    """Replace the listed values with ``replacement``, leaving other values unchanged."""
    value = as_column(column)
    return replace_where(value, value.isin(list(values)), replacement)


def map_values(column: ColumnLike, mapping: Mapping[Any, Any]) -> Column:
    """Recode values using a small mapping. Unmapped values become null."""
    return try_element_at(
        create_map(*map(lit, chain.from_iterable(mapping.items()))), as_column(column)
    )


def cross_features(columns: Sequence[ColumnLike], separator: str = "_") -> Column:
    """Concatenate the columns into one category, such as ``3_male``. Return null if any input is null."""
    parts = [
        part
        for column in columns
        for part in (lit(separator), as_column(column).cast("string"))
    ]
    return concat(*parts[1:])


@dataclass(frozen=True)
class Bins:
    """Labelled right-inclusive bins. With duplicate edges, a value is assigned to the lowest matching bin.

    Missing and out-of-range values map to null. Edges fitted on no values are ``None``.
    """

    edges: tuple[float | None, ...]
    labels: tuple[str, ...]
    include_lowest: bool = False

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError(
                f"{len(self.labels)} labels need {len(self.labels) + 1} edges, not {len(self.edges)}"
            )

    def label(self, column: ColumnLike) -> Column:
        """Return the label of the value's bin."""
        return self._pick(column, self.labels)

    def lower_edge(self, column: ColumnLike) -> Column:
        """Return the lower edge of the value's bin."""
        return self._pick(column, self.edges[:-1]).cast("double")

    def upper_edge(self, column: ColumnLike) -> Column:
        """Return the upper edge of the value's bin."""
        return self._pick(column, self.edges[1:]).cast("double")

    def _pick(self, column: ColumnLike, bin_values: Sequence[Any]) -> Column:
        value = nan_to_null(column)
        lowest_edge = lit(self.edges[0])
        case_expr = when(
            value < lowest_edge if self.include_lowest else value <= lowest_edge, None
        )
        for edge, bin_value in zip(self.edges[1:], bin_values):
            case_expr = case_expr.when(value <= lit(edge), bin_value)
        return case_expr


def bin_fixed(
    column: ColumnLike, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the ``(lower, upper]`` bin that contains the value."""
    return Bins(tuple(edges), tuple(labels)).label(column)
