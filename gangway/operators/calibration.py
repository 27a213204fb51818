"""Isotonic calibration: map predicted probabilities to observed positive rates, for groups of any size.

The fit uses the pool adjacent violators algorithm (PAVA), which merges neighbouring probabilities until the pools'
positive rates are increasing. A pool formed within one probability range is never split again, so ranges are pooled in
parallel and only the resulting pools are merged, level by level. For ``n`` rows, typically about ``n^(1/3)`` pools
remain, and never more than about ``n^(2/3)``.

Spark ML's ``IsotonicRegression`` is not used because it fits one group at a time and finishes on a single machine.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
)

from gangway.functions.numeric import clip, nan_to_null
from gangway.operators.lookup import Lookup, join_lookups
from gangway.operators.metrics import prepare_scores
from gangway.operators.ordering import BLOCK_COLUMN, Blocks
from gangway.runtime import checkpoint_with_sums

BLOCKS_PER_MERGE = 32
# Number of equal-width probability bands used as the curve's join key, so each row joins only to nearby knots.
BANDS = 256


def fit_calibration(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the knots (``probability``, ``calibrated``) of each group's curve. Inputs follow ``operators.metrics``.

    Linear interpolation between the knots gives, at every observed probability, the non-decreasing fit that minimizes
    the squared error against the labels.
    """
    count_exprs = count("*").alias("n"), expr("count_if(label = 1) AS positives")
    counts_df, totals = checkpoint_with_sums(
        prepare_scores(scored, by).groupBy(*by, "probability").agg(*count_exprs)
    )
    blocks = Blocks.fit(counts_df, "probability", rows=totals["rows"])
    pools_df = blocks.assign(
        counts_df.withColumnRenamed("probability", "low"), "low"
    ).withColumn("high", col("low"))
    pools_df = pools_df.groupBy(*by, BLOCK_COLUMN).applyInArrow(
        _pool_adjacent_violators, pools_df.schema.toNullable()
    )
    num_blocks = len(blocks.cuts) + 1
    while num_blocks > 1:
        grouped = pools_df.withColumn(
            BLOCK_COLUMN, expr(f"int({BLOCK_COLUMN} DIV {BLOCKS_PER_MERGE})")
        ).groupBy(*by, BLOCK_COLUMN)
        pools_df = grouped.applyInArrow(_pool_adjacent_violators, pools_df.schema)
        num_blocks = math.ceil(num_blocks / BLOCKS_PER_MERGE)
    endpoints = explode(array_distinct(array("low", "high"))).alias("probability")
    return pools_df.select(*by, endpoints, expr("positives / n AS calibrated"))


def calibrate(
    scores_df: DataFrame, curves_df: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``has_curve`` and ``calibrated``, the group's curve interpolated at ``probability`` and clamped at its ends.

    Groups without a curve keep their original probability, and a missing probability yields null. ``key`` is used to
    spread the rows of skewed bands in the join.
    """
    window = Window.partitionBy(*by).orderBy("probability")
    probability = nan_to_null("probability")
    prev_probability = lag("probability", 1, 0.0).over(window)
    next_probability = lead("probability", 1, 1.0).over(window)
    banded_df = curves_df.withColumn(
        "bands", sequence(_band(prev_probability), _band(next_probability))
    )
    knots = collect_list(
        struct(col("probability").alias("x"), col("calibrated").alias("y"))
    )
    band_knots_df = (
        banded_df.withColumn("_band", explode("bands"))
        .groupBy(*by, "_band")
        .agg(knots.alias("_corners"))
    )
    joined_df = join_lookups(
        scores_df.withColumn("_band", _band(probability)),
        Lookup.build(band_knots_df, [*by, "_band"]),
        row_key=key,
    )
    neighbour_cols = {
        "_below": array_max(
            F.filter("_corners", lambda knot: knot["x"] <= probability)
        ),
        "_above": array_min(F.filter("_corners", lambda knot: knot["x"] > probability)),
    }
    interpolation_sql = "_below.y + (_above.y - _below.y) * ((probability - _below.x) / (_above.x - _below.x))"
    calibrated = coalesce(expr(interpolation_sql), "_below.y", "_above.y", probability)
    output_cols = {"has_curve": isnotnull("_corners"), "calibrated": calibrated}
    return (
        joined_df.withColumns(neighbour_cols)
        .withColumns(output_cols)
        .drop("_band", "_corners", *neighbour_cols)
    )


def _band(probability: Column) -> Column:
    return (coalesce(clip(probability, 0.0, 1.0), lit(0.0)) * BANDS).cast("int")


def _pool_adjacent_violators(pools: pa.Table) -> pa.Table:
    """Pool adjacent violators, comparing rates by integer cross-multiplication to avoid rounding errors."""
    pools, stack = pools.sort_by("low"), []
    for start, (n, positives) in enumerate(
        zip(pools["n"].to_numpy().tolist(), pools["positives"].to_numpy().tolist())
    ):
        while stack and stack[-1][2] * n >= positives * stack[-1][1]:
            start, prev_n, prev_positives = stack.pop()
            n = n + prev_n
            positives = positives + prev_positives
        stack.append((start, n, positives))
    starts, n, positives = np.array(stack).T
    merged_cols = {
        "n": n,
        "positives": positives,
        "high": pools["high"].take(np.append(starts[1:], len(pools)) - 1),
    }
    return pa.table(
        dict(zip(pools.column_names, pools.take(starts).columns)) | merged_cols
    )
