"""Running totals and neighbouring values in groups too large for one task.

A plain window sorts a whole group in one task. Here the ordering column is first range-partitioned into blocks with
roughly equal row counts. Windows then run per group and block, and only a few rows per block are exchanged across
block boundaries. Callers pre-aggregate equal values, so a very frequent value cannot skew a block.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
)

from gangway.functions.columns import ColumnLike, as_column
from gangway.functions.numeric import finite_or_null, double_array_literal
from gangway.runtime import get_shuffle_partitions

BLOCK_COLUMN = "_block"
# Using several blocks per shuffle partition reduces the skew from hashing blocks to partitions.
BLOCKS_PER_PARTITION = 4
# Smaller blocks do not justify the overhead of a separate task.
MIN_ROWS_PER_BLOCK = 100_000
SAMPLED_ROWS_PER_BLOCK = 200
# Maximum number of blocks, or spans of blocks, whose boundary rows one task processes for a group.
FAN_IN = 1024


@dataclass(frozen=True)
class Blocks:
    """Consecutive ranges of a numeric column, numbered from 0. Split points affect only load balance, never results."""

    cuts: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        materialized_df: DataFrame,
        column: ColumnLike,
        rows_per_block: int | None = None,
        rows: int | None = None,
    ) -> "Blocks":
        """Split a materialized table into blocks of about ``rows_per_block`` rows, by default a few per shuffle partition.

        Split points come from a sample, as in Spark's range partitioning. Pass the row count as ``rows`` to skip a count.
        """
        rows = materialized_df.count() if rows is None else rows
        if rows_per_block is None:
            target_num_blocks = BLOCKS_PER_PARTITION * get_shuffle_partitions(
                materialized_df.sparkSession
            )
            rows_per_block = max(
                MIN_ROWS_PER_BLOCK, math.ceil(rows / target_num_blocks)
            )
        num_blocks = math.ceil(rows / rows_per_block)
        if num_blocks <= 1:
            return cls(())
        sample = materialized_df.sample(
            min(1.0, SAMPLED_ROWS_PER_BLOCK / rows_per_block), seed=0
        )
        probabilities = double_array_literal(
            [i / num_blocks for i in range(1, num_blocks)]
        )
        splits = sample.agg(
            percentile_approx(finite_or_null(column), probabilities, 20 * num_blocks)
        ).first()[0]
        return cls(tuple(sorted({split + 0.0 for split in splits or ()})))

    def assign(self, df: DataFrame, column: ColumnLike) -> DataFrame:
        """Add each row's block ID as ``BLOCK_COLUMN``; null for a null value."""
        # Adding zero normalizes -0.0 to 0.0, which Bucketizer would otherwise treat as distinct.
        value = as_column(column).cast("double") + 0.0
        if not self.cuts:
            return df.withColumn(BLOCK_COLUMN, when(value.isNotNull(), 0))
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol="_cut_value",
            outputCol="_bucket",
        )
        bucketed = bucketizer.transform(df.withColumn("_cut_value", value))
        return bucketed.withColumn(BLOCK_COLUMN, col("_bucket").cast("int")).drop(
            "_cut_value", "_bucket"
        )


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnLike],
    columns: Sequence[str],
    blocks: Blocks,
) -> DataFrame:
    """Add ``<column>_so_far``, the inclusive cumulative sum within each group, and ``<column>_total``.

    Rows are summed in ascending ``order``; ``blocks`` partitions the first sort column. Null is a valid group key.
    """
    # Structs with null fields compare equal, so the window and the join can share a single partitioning key.
    rows = blocks.assign(df, order[0]).withColumn("_part", struct(*by, BLOCK_COLUMN))
    block_window = Window.partitionBy("_part")
    cumulative_window = block_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    if blocks.cuts:
        rows = rows.join(_block_offsets(rows, by, columns), "_part")
        totals = {
            f"{name}_so_far": col(f"{name}_so_far")
            + F.sum(name).over(cumulative_window)
            for name in columns
        }
    else:
        totals = {
            f"{name}_so_far": F.sum(name).over(cumulative_window) for name in columns
        }
        totals |= {f"{name}_total": F.sum(name).over(block_window) for name in columns}
    return rows.withColumns(totals).drop("_part", BLOCK_COLUMN)


def _block_offsets(
    rows: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """For each group and block, compute the sums over the preceding blocks and over the whole group."""
    group_window = Window.partitionBy(*(col("_part")[name] for name in by)).orderBy(
        col("_part")[BLOCK_COLUMN]
    )
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_sums = rows.groupBy("_part").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    return block_sums.select(
        "_part",
        *(
            coalesce(F.sum(name).over(preceding_blocks), lit(0)).alias(f"{name}_so_far")
            for name in columns
        ),
        *(F.sum(name).over(all_blocks).alias(f"{name}_total") for name in columns),
    )


def replicate_boundary_rows(
    df: DataFrame, by: Sequence[str], value: str, overlap: int, last_block: int
) -> DataFrame:
    """Return row copies for other blocks, giving each block ``overlap`` extra values per group on either side.

    For a sparse group these may come from many blocks away. Duplicate values count once towards ``overlap``.

    Only a block's boundary rows, its ``overlap`` outermost values, can be needed elsewhere. They are merged as a tree:
    first in spans of ``FAN_IN`` blocks, then in wider spans. Rows per task therefore do not grow with the block count.
    """
    block_window = Window.partitionBy(*by, BLOCK_COLUMN)
    boundary_rank = least(
        dense_rank().over(block_window.orderBy(value)),
        dense_rank().over(block_window.orderBy(desc(value))),
    )
    null_bounds = dict.fromkeys(["_lowest", "_highest"], lit(None).cast("int"))
    boundary_rows = (
        df.withColumn("_depth", boundary_rank)
        .filter(col("_depth") <= overlap)
        .withColumns(null_bounds)
    )
    span_width = 1
    while span_width <= last_block:
        span_width *= FAN_IN
        boundary_rows = _with_block_bounds(
            boundary_rows,
            by,
            value,
            overlap,
            span_width,
            is_whole=span_width > last_block,
        )
    target_blocks = sequence(
        coalesce("_lowest", lit(0)), coalesce("_highest", lit(last_block))
    )
    targets_df = boundary_rows.withColumn(
        "_targets", array_remove(target_blocks, col(BLOCK_COLUMN))
    )
    return targets_df.withColumn(BLOCK_COLUMN, explode("_targets")).select(*df.columns)


def _with_block_bounds(
    boundary_rows: DataFrame,
    by: Sequence[str],
    value: str,
    overlap: int,
    span_width: int,
    is_whole: bool,
) -> DataFrame:
    """Fill ``_lowest`` and ``_highest`` with the blocks of the values ``overlap`` ranks away, per ``span_width`` blocks.

    Rows still missing either bound are the boundary rows of the narrower spans. All others stay in their own block.
    """
    span = expr(
        f"if(_lowest IS NULL OR _highest IS NULL, {BLOCK_COLUMN} DIV {span_width}, -1 - {BLOCK_COLUMN})"
    )
    span_window = Window.partitionBy(*by, "_span")
    ranked = boundary_rows.withColumn("_span", span).withColumn(
        "_place", dense_rank().over(span_window.orderBy(value))
    )
    rank_window = span_window.orderBy("_place")
    min_block = F.min(BLOCK_COLUMN).over(rank_window.rangeBetween(-overlap, -overlap))
    max_block = F.max(BLOCK_COLUMN).over(rank_window.rangeBetween(overlap, overlap))
    if not is_whole:
        # A span's first and last values may continue into an adjacent span, so their blocks are not final.
        min_block = when(col("_place") - overlap > 1, min_block)
        max_block = when(
            col("_place") + overlap < F.max("_place").over(span_window), max_block
        )
    return ranked.withColumns(
        {
            "_lowest": coalesce("_lowest", min_block),
            "_highest": coalesce("_highest", max_block),
        }
    )
