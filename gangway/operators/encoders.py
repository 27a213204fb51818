"""Scaling, one-hot encoding and target encoding models that are fitted on one DataFrame and can transform any other."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    exp,
    expr,
    from_json,
    get,
    lit,
)
from pyspark.sql.types import StringType

from gangway.functions.categories import as_level, flag_equals
from gangway.functions.columns import (
    ColumnLike,
    as_column,
    name_at,
    string_array_literal,
)
from gangway.functions.numeric import (
    finite_or_null,
    double_array_literal,
    ratio,
    row_sum,
)
from gangway.operators.frames import unpivot_dimensions
from gangway.operators.lookup import Lookup, join_lookups
from gangway.operators.quantiles import (
    MEDIAN,
    QUARTILES,
    interpolate_quantile,
    quantile_from_statistics,
    quantile_ranks,
)
from gangway.operators.selection import OrderStatistics, order_statistics
from gangway.persistence import PersistableModel, State, TableReader
from gangway.runtime import collect_at_most

# Each level adds a feature to every row, so use target encoding above this cardinality.
MAX_ONE_HOT_LEVELS = 10_000
# Up to this many levels, a column's indicators are read from a precomputed table, which grows quadratically.
MAX_INLINE_LEVELS = 64
# The level mean and the prior have equal weight at MIN_SAMPLES_LEAF rows; SMOOTHING sets how gradual the transition is.
MIN_SAMPLES_LEAF = 20
SMOOTHING = 10


@dataclass
class RobustScaler(PersistableModel):
    """Imputes missing values with the training median, subtracts it and divides by the interquartile range (IQR).

    The IQR is computed on the imputed training values and falls back to 1 if zero. Infinite values count as missing.
    """

    medians: dict[str, float | None]
    ranges: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "RobustScaler":
        """Compute exact medians and IQRs.

        Imputation only inserts copies of the median in the middle of the sorted values, so the imputed quartiles map to
        known ranks of the original column and need no extra scans.
        """

        def required_ranks(present: int, missing: int) -> set[int]:
            if not present:
                return set()
            shifted = {
                _rank_before_imputation(rank, present, missing)
                for rank in quantile_ranks(present + missing, QUARTILES)
            }
            return quantile_ranks(present, [MEDIAN]) | (shifted - {None})

        stats_by_column = order_statistics(
            df, {name: finite_or_null(name) for name in columns}, required_ranks
        )
        return cls(
            {
                name: quantile_from_statistics(stats, MEDIAN)
                for name, stats in stats_by_column.items()
            },
            {
                name: _imputed_iqr(stats) or 1.0
                for name, stats in stats_by_column.items()
            },
        )

    def scale(self, column: str) -> Column:
        """Return the scaled column, which is all null if it had no valid training values."""
        median = lit(self.medians[column]).cast("double")
        return (coalesce(finite_or_null(column), median) - median) / self.ranges[column]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({name: self.scale(name) for name in self.medians})


def _rank_before_imputation(rank: int, present: int, missing: int) -> int | None:
    """Map a rank in the median-imputed column to its rank among the non-missing values, or ``None`` if imputed."""
    midpoint = present // 2
    if rank < midpoint:
        return rank
    return rank - missing if rank >= midpoint + missing else None


def _imputed_iqr(stats: OrderStatistics) -> float | None:
    def value_at(rank: int) -> float:
        original_rank = _rank_before_imputation(rank, stats.present, stats.missing)
        return (
            quantile_from_statistics(stats, MEDIAN)
            if original_rank is None
            else stats.at[original_rank]
        )

    if not stats.present:
        return None
    q1, _, q3 = (
        interpolate_quantile(value_at, stats.present + stats.missing, quantile)
        for quantile in QUARTILES
    )
    return q3 - q1


@dataclass
class OneHotLevels(PersistableModel):
    """One-hot encoder that stores each column's training levels in code point order.

    ``transform`` adds ``indicators``, one 0/1 entry per column and level, and ``unseen_columns``, the number of columns
    in which the row's level was not seen in training and therefore sets no indicator.
    """

    levels: dict[str, list[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], max_levels: int = MAX_ONE_HOT_LEVELS
    ) -> "OneHotLevels":
        """Collect the distinct levels of all columns in one pass. Nulls map to the level ``missing``."""
        if not columns:
            return cls({})
        error_message = f"{', '.join(columns)} have more than {max_levels} levels; target-encode the largest of them"
        level_rows = collect_at_most(
            unpivot_dimensions(df, columns).distinct(), max_levels, error_message
        )
        return cls(
            {
                name: sorted(row.level for row in level_rows if row.dimension == name)
                for name in columns
            }
        )

    @property
    def pairs(self) -> list[tuple[str, str]]:
        """The ``(column, level)`` pair for each indicator, in order."""
        return [
            (name, level) for name, levels in self.levels.items() for level in levels
        ]

    def indicators(self, dtype: str) -> Column:
        """Return all indicators as a single array of the numeric type ``dtype``.

        Each column's one-hot vector is a row of a constant lookup table. For high-cardinality columns it is a slice of
        a constant array containing a single 1, offset by the level's position. This keeps the generated code small
        enough to compile for any number of levels.
        """

        def encode_column(column: str, size: int) -> Column:
            if size <= MAX_INLINE_LEVELS:
                vectors = [
                    [int(index == position) for index in range(1, size + 1)]
                    for position in range(size + 1)
                ]
                return get(
                    from_json(lit(json.dumps(vectors)), f"array<array<{dtype}>>"),
                    self._position(column),
                )
            padded_one_hot = double_array_literal(
                [*[0] * (size - 1), 1, *[0] * size]
            ).cast(f"array<{dtype}>")
            return F.slice(padded_one_hot, size + 1 - self._position(column), size)

        column_vectors = (
            encode_column(column, len(levels))
            for column, levels in self.levels.items()
            if levels
        )
        return concat(array().cast(f"array<{dtype}>"), *column_vectors)

    def active_names(self, format_name: Callable[[str, str], str]) -> Column:
        """Return the sparse representation: the non-empty ``format_name(column, level)`` of each active indicator."""
        names = (
            name_at(
                ["", *(format_name(column, level) for level in levels)],
                self._position(column),
            )
            for column, levels in self.levels.items()
        )
        return array_remove(array(*names).cast("array<string>"), "")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        unseen_count = row_sum(
            [flag_equals(self._position(name), 0) for name in self.levels]
        )
        return dataset.withColumns(
            {"indicators": self.indicators("int"), "unseen_columns": unseen_count}
        )

    def _position(self, column: str) -> Column:
        """Return the 1-based index of the row's level in the training levels, or 0 if it is unseen."""
        return array_position(
            string_array_literal(self.levels[column]), as_level(column)
        ).cast("int")


def smoothed_rate(
    row_count: ColumnLike,
    positive_count: ColumnLike,
    prior: ColumnLike,
    min_samples_leaf: float = MIN_SAMPLES_LEAF,
    smoothing: float = SMOOTHING,
) -> Column:
    """Shrink a level's mean label towards ``prior``, more strongly for rarer levels (Micci-Barreca, 2001).

    Returns ``prior`` for a level with no rows.
    """
    weight = 1 / (1 + exp((min_samples_leaf - as_column(row_count)) / smoothing))
    return coalesce(
        weight * ratio(positive_count, row_count) + (1 - weight) * as_column(prior),
        as_column(prior),
    )


@dataclass
class TargetCodes(PersistableModel):
    """Target encoder that maps each level of a column to its smoothed mean label.

    Levels are stored in a DataFrame, so the encoder scales to billions of them. ``transform`` adds the encoded value as
    ``output`` and, if ``rows_output`` is set, the level's training row count.
    """

    counts: Lookup
    prior: float | None
    key: str
    column: str
    output: str
    rows_output: str | None = None
    min_samples_leaf: float = MIN_SAMPLES_LEAF
    smoothing: float = SMOOTHING

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        column: str,
        label: str,
        output: str,
        **options: Any,
    ) -> "TargetCodes":
        """Count rows and positives per level, treating null as a level. ``options`` set the remaining fields."""
        level_counts = _aggregate_label_counts(
            df, label, _level(df, column).alias("_level")
        )
        counts = Lookup.build(
            level_counts, ["_level"], _label_count_columns(), popularity="_rows"
        )
        prior = (
            counts.sums["positives"] / counts.sums["labels"]
            if counts.sums["labels"]
            else None
        )
        return cls(counts, prior, key, column, output, **options)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prior = lit(self.prior).cast("double")
        output_cols = (
            {self.rows_output: coalesce("_rows", lit(0))} if self.rows_output else {}
        )
        output_cols[self.output] = smoothed_rate(
            "_rows", "_positives", prior, self.min_samples_leaf, self.smoothing
        )
        joined = join_lookups(
            dataset.withColumn("_level", _level(dataset, self.column)),
            self.counts,
            row_key=self.key,
        )
        return joined.withColumns(output_cols).drop("_level", "_rows", "_positives")

    def to_state(self) -> tuple[State, dict[str, DataFrame]]:
        settings = {
            field.name: getattr(self, field.name)
            for field in fields(self)
            if field.name != "counts"
        }
        return {"settings": settings, "size_in_bytes": self.counts.size_in_bytes}, {
            "counts": self.counts.table
        }

    @classmethod
    def from_state(cls, state: State, read_table: TableReader) -> Self:
        counts = Lookup(
            read_table("counts"),
            ("_level",),
            state["size_in_bytes"],
            popularity="_rows",
        )
        return cls(counts, **state["settings"])


def target_encode_out_of_fold(
    df: DataFrame, key: str, column: str, label: str, fold: str, output: str
) -> DataFrame:
    """Target-encode each row using only statistics from the other folds.

    Out-of-fold counts are the overall counts minus the in-fold counts, so all folds share one aggregation.
    """
    rows = df.withColumn("_level", _level(df, column))
    in_fold = Lookup.build(
        _aggregate_label_counts(rows, label, "_level", fold),
        ["_level", fold],
        _label_count_columns(),
    )

    def build_totals_lookup(group_col: str, prefix: str) -> Lookup:
        sums = (
            F.sum(f"_{name}").alias(f"{prefix}_{name}")
            for name in ("rows", "positives")
        )
        return Lookup.build(in_fold.table.groupBy(group_col).agg(*sums), [group_col])

    by_level = build_totals_lookup("_level", "_level")
    by_fold = build_totals_lookup(fold, "_fold")
    prior = ratio(
        in_fold.sums["positives"] - col("_fold_positives"),
        in_fold.sums["labels"] - col("_fold_rows"),
    )
    rate = smoothed_rate(
        expr("_level_rows - _rows"), expr("_level_positives - _positives"), prior
    )
    return join_lookups(rows, in_fold, by_level, by_fold, row_key=key).select(
        *map(as_column, df.columns), rate.alias(output)
    )


def _level(df: DataFrame, column: str) -> Column:
    return (
        as_level(column)
        if isinstance(df.schema[column].dataType, StringType)
        else as_column(column)
    )


def _aggregate_label_counts(
    df: DataFrame, label: str, *group_cols: ColumnLike
) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        count(label).alias("_rows"), F.sum(label).alias("_positives")
    )


def _label_count_columns() -> dict[str, Column]:
    return {"labels": col("_rows"), "positives": col("_positives")}
