"""Exact deduplication with a two-pass Bloom filter, using only Spark built-ins.

The first pass adds each text's hash to a counting Bloom filter and keeps the bits that were set at least twice. The
second pass probes that filter. A row with any unset bit is guaranteed to be unique and skips the shuffle. Only the
remaining candidates are shuffled and compared by SHA-256 digest, which eliminates the false positives.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_sum,
    when,
    xxhash64,
)

from gangway.functions.columns import ColumnLike, as_column
from gangway.llm.rows import sanitize_text, unique_column_name
from gangway.operators.lookup import Lookup, join_lookups
from gangway.runtime import checkpoint, checkpoint_with_sums

# Each hash sets one bit in each quarter of a 64-bit block. With two rows per block, the false positive rate is about
# 0.1%, excluding rows that share a block with a text that has over a hundred copies.
BITS_PER_HASH = 4
ROWS_PER_BLOCK = 2
MAX_BLOOM_BLOCKS = 1 << 22

# Matches any whitespace run except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<! ))"
# Summing every eighth bit of the masks packs eight counters into one long. The sum cannot overflow below 128 rows.
_BYTE_LOW_BITS_MASK = 0x0101010101010101
_MAX_COUNTER_VALUE = 127


def text_digest(text: ColumnLike) -> Column:
    """Return the hex SHA-256 of ``text`` with ASCII whitespace runs collapsed to one space. Null counts as empty."""
    return sha2(
        regexp_replace(sanitize_text(text), _IRREGULAR_WHITESPACE_PATTERN, " "), 256
    )


@dataclass(frozen=True)
class RepeatFilter:
    """A blocked Bloom filter containing every duplicated value. ``table`` holds its non-empty blocks.

    Bits are counted in ``blocks`` blocks, which scales with the row count. These are then folded into at most
    ``max_blocks`` blocks of 16 bytes each, which caps the broadcast size. Folding adds false positives but never false
    negatives.
    """

    table: DataFrame
    blocks: int
    max_blocks: int

    @classmethod
    def fit(
        cls, df: DataFrame, value: Column, rows: int, max_blocks: int = MAX_BLOOM_BLOCKS
    ) -> "RepeatFilter":
        """Build the filter in one pass, given the approximate row count ``rows``.

        Only counters are shuffled, and those of hot keys are combined map-side first.
        """
        if max_blocks < 1:
            raise ValueError("the filter needs at least one block")
        num_blocks = max(1, math.ceil(rows / ROWS_PER_BLOCK))
        hashed = df.select(xxhash64(value).alias("hash"))
        masks = hashed.select(
            _block(col("hash"), num_blocks).alias("block"),
            _bloom_mask(col("hash")).alias("mask"),
        )
        repeated_bits = masks.groupBy("block").agg(
            _agg_repeated_bits(col("mask")).alias("bits")
        )
        folded = repeated_bits.filter(bit_count("bits") >= BITS_PER_HASH).groupBy(
            col("block") % max_blocks
        )
        return cls(
            checkpoint(folded.agg(bit_or("bits")).toDF("block", "bits")),
            num_blocks,
            max_blocks,
        )

    def split(self, df: DataFrame, value: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with a guaranteed unique value and candidate duplicates, without a shuffle."""
        hash_col = unique_column_name()
        block_col = unique_column_name()
        bits_col = unique_column_name()
        join_condition = _block(col(hash_col), self.blocks) % self.max_blocks == col(
            block_col
        )
        probed = df.withColumn(hash_col, xxhash64(value)).join(
            broadcast(self.table.toDF(block_col, bits_col)), join_condition, "left"
        )
        is_candidate = (
            bitwise_not(coalesce(bits_col, lit(0))).bitwiseAND(
                _bloom_mask(col(hash_col))
            )
            == 0
        )
        return probed.filter(~is_candidate).drop(
            hash_col, block_col, bits_col
        ), probed.filter(is_candidate).drop(hash_col, block_col, bits_col)


def find_exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    max_blocks: int = MAX_BLOOM_BLOCKS,
) -> DataFrame:
    """Return each row's key, the ``keep_id`` and ``group_size`` of its duplicate group, ``kept`` and ``text_sha256``.

    Texts of any length are compared in full using ``text_digest``, so null and empty texts are equal. Exactly one row
    is kept per group, even if rows are identical: one with the smallest key, with nulls ordered last. Other columns
    are ignored, and empty input gives empty output.
    """
    columns = as_column(key), text_digest(text), monotonically_increasing_id()
    rows, sums = checkpoint_with_sums(
        docs.select(*columns).toDF("id", "digest", "place")
    )
    digest = col("digest")
    unique_df, candidates_df = RepeatFilter.fit(
        rows, digest, sums["rows"], max_blocks
    ).split(rows, digest)

    first_row = F.min(struct(isnull("id").alias("unnamed"), "id", "place"))
    aggregates = (
        first_row["id"].alias("keep_id"),
        first_row["place"].alias("keep_place"),
        count("*").alias("size"),
    )
    group_lookup = Lookup.build(
        candidates_df.groupBy(digest).agg(*aggregates), ["digest"], demand="size"
    )
    joined_df = join_lookups(candidates_df, group_lookup, row_key="place")
    candidate_results = joined_df.select(
        "id", "keep_id", "size", expr("place = keep_place"), digest
    )
    unique_results = unique_df.select("id", "id", lit(1), lit(True), digest)
    return candidate_results.union(unique_results).toDF(
        key, "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    max_blocks: int = MAX_BLOOM_BLOCKS,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged regardless of their names.

    Only candidate duplicates are shuffled, and each task sends a single copy of a heavily duplicated text.
    """
    rows = docs.select(
        text_digest(text).alias("digest"),
        as_column(key).alias("id"),
        struct("*").alias("whole"),
    )
    digest = col("digest")
    unique_df, candidates_df = RepeatFilter.fit(
        rows, digest, docs.count(), max_blocks
    ).split(rows, digest)
    deduplicated_df = candidates_df.groupBy(digest).agg(
        min_by("whole", struct(isnull("id"), "id")).alias("whole")
    )
    return unique_df.select("whole.*").union(deduplicated_df.select("whole.*"))


def _block(hash_value: Column, num_blocks: int) -> Column:
    return shiftrightunsigned(hash_value, 4 * BITS_PER_HASH) % num_blocks


def _bloom_mask(hash_value: Column) -> Column:
    bit_positions = (
        shiftright(hash_value, 4 * quarter).bitwiseAND(15) + 16 * quarter
        for quarter in range(BITS_PER_HASH)
    )
    one = lit(1).cast("bigint")
    return _bitwise_or_all(
        call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )


def _agg_repeated_bits(mask: Column) -> Column:
    """Aggregate the bits set in at least two masks, falling back to all set bits if the counters could overflow."""
    lanes = []
    for lane in range(8):
        counters = try_sum(
            shiftrightunsigned(mask, lane).bitwiseAND(_BYTE_LOW_BITS_MASK)
        )
        repeated_bits = _bitwise_or_all(
            shiftright(counters, bit) for bit in range(1, 7)
        ).bitwiseAND(_BYTE_LOW_BITS_MASK)
        lanes.append(shiftleft(repeated_bits, lane))
    return when(count("*") > _MAX_COUNTER_VALUE, bit_or(mask)).otherwise(
        _bitwise_or_all(lanes)
    )


def _bitwise_or_all(masks: Iterable[Column]) -> Column:
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
