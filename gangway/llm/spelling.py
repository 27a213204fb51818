"""Group spelling variants under a canonical form, using Bloom filters to prune the edit neighbourhood search.

The hash of each edit of a word is computed in constant time and probed against broadcast Bloom filters of the
vocabulary. There is one filter per word length, blocked so that a probe reads a single 64-bit block (Putze et al.,
2007). Almost all edits are not in the vocabulary and are discarded at this stage. Only the positives are shuffled, to a
join that verifies the actual words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    least,
    levenshtein,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    stack,
    struct,
    when,
)

from gangway.functions.columns import as_column
from gangway.llm.batches import (
    to_python_list,
    flat_map_batches,
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
)
from gangway.llm.rows import ascii_lower, sanitize_text
from gangway.llm.words import combine_hashes
from gangway.operators.frames import union_all
from gangway.runtime import checkpoint
from gangway.scratch import ScratchFolder, scratch_space

LATIN_LETTERS = r"A-Za-zÀ-ÿ"

# Words of this length or longer share the last filter.
MAX_SHARD_WORD_LENGTH = 64
# Six bits per word at 2.5 words per block gives a false positive rate of about 0.1%.
BITS_PER_WORD = 6
WORDS_PER_BLOCK = 2.5
BLOCKS_PER_PAGE = 4096
# Size of the precomputed table from which each word's bit pattern is selected.
NUM_BIT_PATTERNS = 1 << 14


@dataclass(frozen=True)
class VariantConfig:
    """Thresholds and size limit for grouping spelling variants.

    Words need at least ``min_length`` code points and ``min_count`` occurrences. A canonical form must be at least
    ``ratio`` times as frequent as its variant.

    At most ``max_filter_bytes`` of Bloom filters are broadcast at once. A vocabulary that needs more is probed in
    multiple passes, with the same result.
    """

    min_length: int = 7
    min_count: int = 2
    ratio: int = 10
    max_filter_bytes: int = 64 << 20

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.ratio < 2 or self.max_filter_bytes < 8:
            raise ValueError(
                "a word needs a letter, a form twice its occurrences, and a filter eight bytes"
            )


def extract_words(
    docs: DataFrame,
    min_length: int = 1,
    letters: str = LATIN_LETTERS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the key and ``word`` for each maximal run of at least ``min_length`` ``letters``, with A-Z lowercased.

    Texts are never truncated, null and empty texts produce no rows, and duplicate rows are not deduplicated.
    """
    tokens = regexp_extract_all(
        sanitize_text(text), lit(f"[{letters}]{{{min_length},}}+"), 0
    )
    tokens_df = (
        docs.select(as_column(key), explode_outer(tokens))
        .toDF("id", "run")
        .filter("run IS NOT NULL")
    )
    return tokens_df.select(col("id").alias(key), ascii_lower(col("run")).alias("word"))


def group_variants(
    occurrences: DataFrame, rule: VariantConfig = VariantConfig(), word: str = "word"
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each distinct word.

    Two words are neighbours if their Levenshtein distance is one code point. A word's ``form`` is its most frequent
    neighbour, with ties going to the lowest in code-point order, or null if that neighbour is not frequent enough.
    Following forms transitively gives the ``root``. Words may have any length and script; the number of probes grows
    with the alphabet size. Null words and other columns are ignored, every row counts as an occurrence, and empty input
    gives an empty result.
    """
    word_counts = (
        occurrences.select(sanitize_text(word).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    # A single predicate is not pushed below the aggregation, so each occurrence's expression is evaluated only once.
    eligible_words = word_counts.filter(
        least(col("n") - rule.min_count, F.length("word") - rule.min_length) >= 0
    )
    with scratch_space(occurrences.sparkSession) as scratch:
        hashed_words = flat_map_batches(
            eligible_words, "word string, n bigint, hash bigint", _with_hashes
        )
        vocabulary = scratch.keep(
            hashed_words.withColumn("id", monotonically_increasing_id())
        )
        forms_df = scratch.keep(
            _with_canonical_forms(
                vocabulary, _find_near_pairs(vocabulary, rule, scratch), rule.ratio
            )
        )
        resolved_df = forms_df.join(
            _resolve_roots(forms_df, scratch), "word", "left"
        ).withColumn("root", coalesce("root", "word"))
        return checkpoint(
            resolved_df.select("word", "form", "root", "n", "n_near", "form_n")
        )


class _WordBatch:
    """A batch of words stored as a flat array of code points.

    A word's hash is the sum, over its code points, of a letter factor multiplied by a position factor.
    """

    def __init__(self, words: pa.Array) -> None:
        self.lengths = pc.utf8_length(words).to_numpy()
        self._bounds, self._owner = sizes_to_offsets(
            self.lengths
        ), sizes_to_segment_ids(self.lengths)
        self._letters = np.frombuffer(
            "".join(to_python_list(words)).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        self._places = ranges(0, self.lengths).view(np.uint64)
        self._place_factors, self._letter_factors = _hash_factors(
            self._places, 1
        ), _hash_factors(self._letters, 2)
        self._sums = _prefix_sums(self._place_factors * self._letter_factors)
        self.hashes = np.diff(self._sums[self._bounds])

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash of each distinct single-letter deletion."""
        shifted_sums = _prefix_sums(
            _hash_factors(self._places - np.uint64(1), 1) * self._letter_factors
        )
        deleted_idx = np.flatnonzero(
            (self._places == 0) | (self._letters != np.roll(self._letters, 1))
        )
        word_idx = self._owner[deleted_idx]
        prefix_hashes = self._sums[deleted_idx] - self._sums[self._bounds[word_idx]]
        return (
            word_idx,
            prefix_hashes
            + shifted_sums[self._bounds[word_idx + 1]]
            - shifted_sums[deleted_idx + 1],
        )

    def replacements(
        self, alphabet: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word index and hash of each substitution of a letter by a higher code point.

        The opposite direction is covered by the other word in the pair.
        """
        order = np.argsort(self._letters, kind="stable")
        word_idx = self._owner[order]
        position_factors = self._place_factors[order]
        partial_hashes = (
            self.hashes[word_idx] - position_factors * self._letter_factors[order]
        )
        for letter_factor, num_lower in zip(
            _hash_factors(alphabet, 2), np.searchsorted(self._letters[order], alphabet)
        ):
            yield word_idx[:num_lower], partial_hashes[:num_lower] + position_factors[
                :num_lower
            ] * letter_factor


@dataclass(frozen=True)
class _Shards:
    """Layout of the concatenated Bloom filters, one per word length. ``offsets`` delimit each filter's blocks."""

    offsets: np.ndarray
    patterns: np.ndarray

    @classmethod
    def sized_for(cls, vocabulary: DataFrame) -> "_Shards":
        counts_by_length = np.zeros(MAX_SHARD_WORD_LENGTH + 1)
        for length, count in (
            vocabulary.groupBy(least(F.length("word"), lit(MAX_SHARD_WORD_LENGTH)))
            .count()
            .collect()
        ):
            counts_by_length[length] = count
        bits = (
            np.random.default_rng(0)
            .random((NUM_BIT_PATTERNS, 64))
            .argsort()[:, :BITS_PER_WORD]
            .astype(np.uint64)
        )
        return cls(
            sizes_to_offsets(
                (counts_by_length // WORDS_PER_BLOCK).astype(np.int64) + 1
            ),
            (np.uint64(1) << bits).sum(axis=1),
        )

    def extents(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first block index and the block count for each word length."""
        shard = np.minimum(lengths, MAX_SHARD_WORD_LENGTH)
        return self.offsets[shard], np.diff(self.offsets)[shard]

    def locate(
        self, hashes: np.ndarray, first: np.ndarray, num_blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each hash to a block index within the given extents and a bit mask for that block."""
        pattern_idx = (hashes >> 16).view(np.int64) & (NUM_BIT_PATTERNS - 1)
        return (
            first + ((hashes >> 33).view(np.int64) * num_blocks >> 31),
            self.patterns[pattern_idx],
        )

    def words_near(self, vocabulary: DataFrame, block_range: range) -> DataFrame:
        """Filter to the words that can map to ``block_range``, either directly or after one deletion."""
        shortest, longest = (
            np.searchsorted(self.offsets, [block_range[0], block_range[-1]], "right")
            - 1
        ).tolist()
        return vocabulary.filter(
            least(F.length("word"), lit(MAX_SHARD_WORD_LENGTH)).between(
                shortest, longest + 1
            )
        )


def _find_near_pairs(
    vocabulary: DataFrame, rule: VariantConfig, scratch: ScratchFolder
) -> DataFrame:
    """Return each pair of words at edit distance one exactly once, as ``word``, ``n``, ``other`` and ``other_n``."""
    edit_targets = vocabulary.selectExpr(
        "hash AS edit", "word AS other", "n AS other_n"
    )
    candidate_pairs = (
        _positives(vocabulary, rule, scratch)
        .join(edit_targets, "edit")
        .join(vocabulary, "id")
    )
    return candidate_pairs.filter(levenshtein("word", "other", 1) == 1)


def _positives(
    vocabulary: DataFrame, rule: VariantConfig, scratch: ScratchFolder
) -> DataFrame:
    """Return the word ``id`` and ``edit`` hash of every edit that passes the Bloom filters."""
    shards = _Shards.sized_for(vocabulary)
    blocks_per_pass = rule.max_filter_bytes // 8
    pass_results = []
    letters = flat_map_batches(
        vocabulary.select("word"),
        "letter string",
        lambda words: [list(set("".join(to_python_list(words))))],
    )
    # Safe to collect: the alphabet is bounded by the number of Unicode code points.
    alphabet = np.array(
        sorted(ord(letter) for (letter,) in letters.distinct().collect()), np.uint64
    )
    for first_block in range(0, shards.offsets[-1], blocks_per_pass):
        block_range = range(
            first_block, min(first_block + blocks_per_pass, shards.offsets[-1])
        )
        words = shards.words_near(vocabulary, block_range)
        broadcast_blocks = words.sparkSession.sparkContext.broadcast(
            _build_bloom_blocks(words, shards, block_range)
        )
        pass_results.append(
            scratch.keep(
                _probe_bloom_filter(
                    words, alphabet, shards, block_range, broadcast_blocks
                )
            )
        )
        broadcast_blocks.destroy()
    return union_all(pass_results)


def _build_bloom_blocks(
    words: DataFrame, shards: _Shards, block_range: range
) -> np.ndarray:
    """Build the Bloom filter blocks for one pass, page by page on the executors.

    An empty sentinel block at each end stands in for all blocks outside ``block_range``.
    """

    def locate_entries(word_array: pa.Array, hashes: pa.Array) -> list:
        extents = shards.extents(pc.utf8_length(word_array).to_numpy())
        block, mask = shards.locate(hashes.to_numpy().view(np.uint64), *extents)
        in_range = (block_range.start <= block) & (block < block_range.stop)
        return [
            *np.divmod(block[in_range] - block_range.start + 1, BLOCKS_PER_PAGE),
            mask[in_range].view(np.int64),
        ]

    def build_page(entries: pa.Table) -> pa.Table:
        page = np.zeros(BLOCKS_PER_PAGE, np.int64)
        np.bitwise_or.at(page, entries["block"].to_numpy(), entries["mask"].to_numpy())
        return pa.table({"page": entries["page"][:1], "bits": [page.tobytes()]})

    entries = flat_map_batches(
        words.select("word", "hash"), "page int, block int, mask bigint", locate_entries
    )
    pages = np.zeros(
        ((len(block_range) + 1) // BLOCKS_PER_PAGE + 1, BLOCKS_PER_PAGE), np.uint64
    )
    for page, bits in (
        entries.groupBy("page")
        .applyInArrow(build_page, "page int, bits binary")
        .collect()
    ):
        pages[page] = np.frombuffer(bits, np.uint64)
    return pages.ravel()[: len(block_range) + 2]


def _probe_bloom_filter(
    words: DataFrame,
    alphabet: np.ndarray,
    shards: _Shards,
    block_range: range,
    blocks: Broadcast,
) -> DataFrame:
    def probe_batch(word_array: pa.Array, ids: pa.Array) -> list:
        batch, positives = _WordBatch(word_array), []
        for edits, length_delta in ([batch.deletions()], -1), (
            batch.replacements(alphabet),
            0,
        ):
            first_block, num_blocks = shards.extents(batch.lengths + length_delta)
            first_block = first_block - block_range.start + 1
            for word_idx, hashes in edits:
                block, mask = shards.locate(
                    hashes, first_block[word_idx], num_blocks[word_idx]
                )
                hit_idx = np.flatnonzero(
                    blocks.value.take(block, mode="clip") & mask == mask
                )
                positives.append((word_idx[hit_idx], hashes[hit_idx].view(np.int64)))
        word_idx, hashes = map(np.concatenate, zip(*positives))
        return [ids.take(word_idx), hashes]

    return flat_map_batches(
        words.select("word", "id"), "id bigint, edit bigint", probe_batch
    )


def _with_canonical_forms(
    vocabulary: DataFrame, pairs: DataFrame, ratio: int
) -> DataFrame:
    symmetric_pairs = stack(
        lit(2), *map(col, ("word", "other", "other_n", "other", "word", "n"))
    )
    top_neighbour = F.min(struct(-col("near_n"), "near", "near_n")).alias("best")
    neighbour_stats = (
        pairs.select(symmetric_pairs.alias("word", "near", "near_n"))
        .groupBy("word")
        .agg(F.count("*").alias("all"), top_neighbour)
    )
    form = when(col("best.near_n") >= ratio * col("n"), col("best"))
    output_cols = {
        "n_near": coalesce("all", lit(0)),
        "form": form["near"],
        "form_n": form["near_n"],
    }
    return (
        vocabulary.join(neighbour_stats, "word", "left")
        .withColumns(output_cols)
        .select("word", "n", *output_cols)
    )


def _resolve_roots(forms_df: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Resolve the ``root`` of each word that has a form by pointer jumping.

    Few iterations are needed: counts grow geometrically along a chain, and each join halves the chain's length.
    """
    pointers = forms_df.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_pointers = pointers.join(pointers.toDF("root", "beyond"), "root", "left")
        next_pointers = scratch.keep(
            next_pointers.selectExpr(
                "word", "coalesce(beyond, root) AS root", "isnotnull(beyond) AS moved"
            )
        )
        pointers = next_pointers.drop("moved")
        if next_pointers.filter("moved").isEmpty():
            return pointers


def _with_hashes(words: pa.Array, counts: pa.Array) -> list:
    return [words, counts, _WordBatch(words).hashes.view(np.int64)]


def _hash_factors(values: np.ndarray, salt: int) -> np.ndarray:
    return combine_hashes(combine_hashes(values, salt), 0) | 1


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.append(np.uint64(0), values.cumsum())
