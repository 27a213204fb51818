"""Count rows with overlapping sets, without a row-level self-join.

Rows with identical sets are grouped, as are sets that differ only in elements found in no other set. A set's remaining
shared elements are its *core*. Overlaps between small cores are computed from subset counts by inclusion-exclusion.
Only cores with too many subsets to enumerate are joined with the cores they overlap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    size,
    sort_array,
)

from gangway.functions.columns import as_column
from gangway.operators.frames import union_all
from gangway.operators.lookup import Lookup, join_lookups
from gangway.scratch import ScratchFolder, scratch_space

MAX_ENUMERATED_ELEMENTS = 8


def count_sharers(df: DataFrame, key: str, elements: str, output: str) -> DataFrame:
    """Add the number of other rows sharing any of a row's ``elements``, each counted once; null for null or empty arrays."""
    rows = df.withColumn("_set", sort_array(array_distinct(as_column(elements))))
    has_elements = size("_set") > 0
    with scratch_space(df.sparkSession) as scratch:
        sets = _with_row_id(
            rows.filter(has_elements).groupBy("_set").agg(count("*").alias("n")),
            "set_no",
            scratch,
        )
        shared = scratch.shared(
            sets.select("set_no", "n", explode("_set").alias("element")), "element"
        )
        set_cores = scratch.keep(
            shared.groupBy("set_no", "n").agg(
                sort_array(collect_list("element")).alias("core")
            )
        )
        cores = _with_row_id(
            set_cores.groupBy("core").agg(F.sum("n").alias("n")), "core_no", scratch
        )
        cores = cores.withColumn("is_small", size("core") <= MAX_ENUMERATED_ELEMENTS)
        partial_counts = union_all(
            [
                _count_small_core_overlaps(cores, scratch),
                _count_large_core_overlaps(cores),
            ]
        )
        core_overlaps = scratch.keep(
            partial_counts.groupBy("core_no")
            .agg(F.sum("met").alias("met"))
            .join(cores, "core_no")
        )
        set_overlaps = sets.join(
            set_cores.join(core_overlaps, "core").select("set_no", "met"),
            "set_no",
            "left",
        )
        sharer_counts = set_overlaps.select(
            "_set", col("n").alias("_rows"), (coalesce("met", "n") - 1).alias(output)
        )
        lookup = Lookup.build(
            sharer_counts, ["_set"], needed=has_elements, demand="_rows"
        )
    return join_lookups(rows, lookup, row_key=key).drop("_set", "_rows")


def _with_row_id(df: DataFrame, name: str, scratch: ScratchFolder) -> DataFrame:
    return scratch.keep(df.withColumn(name, monotonically_increasing_id()))


def _count_small_core_overlaps(cores: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return inclusion-exclusion terms (``met``) that sum to the number of small-core rows overlapping each small core."""
    subsets_expr = "transform(sequence(1, shiftleft(1, size(core)) - 1), bits -> filter(core, (_, i) -> getbit(bits, i) = 1))"
    subsets = cores.filter("is_small").selectExpr(
        "core_no", "n", f"explode_outer({subsets_expr}) AS subset"
    )
    signed_counts = subsets.groupBy("subset").agg(
        expr("sum(n) * if(size(subset) % 2 = 1, 1, -1) AS met")
    )
    return subsets.join(scratch.keep(signed_counts), "subset").select("core_no", "met")


def _count_large_core_overlaps(cores: DataFrame) -> DataFrame:
    """Return each core's overlapping row counts (``met``) for pairs in which at least one core is large."""
    exploded = cores.select(
        explode("core").alias("element"), "core_no", "n", "is_small"
    )
    other_cores = exploded.toDF("element", "other", "other_n", "other_is_small")
    pairs = (
        exploded.filter("NOT is_small")
        .join(other_cores, "element")
        .drop("element")
        .distinct()
    )
    return pairs.selectExpr(
        "stack(2, core_no, other_n, other, if(other_is_small, n, 0)) AS (core_no, met)"
    )
