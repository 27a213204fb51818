"""Detect benchmark contamination in training documents with spaced seeds, using only built-in Spark functions.

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions, so it tolerates substitutions
there. Together, the masks hit every window within the substitution limit (Kucherov et al., 2005). Each hit is then
verified word by word, so the result equals an exhaustive comparison of all alignments.

Many items can share a seed, such as questions generated from one template. A hit on such a *common* seed is first
extended, in every possible way, to the number of words an overlap requires. It then joins only to the items it
actually overlaps.
"""

import json
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    flatten,
    from_json,
    get,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gangway.functions.columns import as_column
from gangway.llm.rows import row_fingerprint, sanitize_text, with_lookup_columns
from gangway.llm.spans import bind_once
from gangway.operators.frames import union_all
from gangway.operators.lookup import broadcast_if_small
from gangway.runtime import checkpoint
from gangway.scratch import ScratchFolder, scratch_space

# Generate seeds from short overlapping chunks so that no query plan can copy a long document once per word.
WORDS_PER_CHUNK = 256
# A seed with more occurrences than this across benchmark items is treated as common.
MAX_HOLDERS = 16

# Unicode blocks of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, and Han.
_UNSPACED_SCRIPT_PATTERN = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def _set_bit_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria: ``window`` aligned words of a document and an item differ in at most ``substitutions`` positions.

    Positions past the end of either text count as mismatches. An item too short to meet this threshold must match in
    full, with no minimum length. Words are runs of letters and digits, compared in lowercase; in scripts without
    spaces, each character is a word.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")

    def __post_init__(self) -> None:
        shifted_masks = [
            {shift + pos for pos in _set_bit_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(mismatches) for positions in shifted_masks):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatches}"
                )
        if any(mask.strip("0") != mask for mask in self.masks):
            raise ValueError("masks must begin and end with a one")

    @property
    def needed(self) -> int:
        """Minimum number of matching words in an overlap."""
        return self.window - self.substitutions

    def completions(self, mask: str) -> list[list[int]]:
        """Return every set of extra positions, relative to the start of ``mask``, that extends it to a full overlap."""
        set_bits = _set_bit_positions(mask)
        windows = (
            range(start, start + self.window)
            for start in range(len(mask) - self.window, 1)
        )
        free_positions = (
            [pos for pos in window if pos not in set_bits] for window in windows
        )
        extensions = {
            extra
            for positions in free_positions
            for extra in combinations(positions, max(self.needed - len(set_bits), 0))
        }
        return sorted(map(list, extensions))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Return one row per overlapping document, benchmark item and alignment.

    The output columns are ``row`` (see ``rows.row_fingerprint``), both keys, ``start_word`` and ``end_word`` in the
    document (zero-based, end-exclusive), ``n_matched`` (the matching words in that range), and ``n_item_words``. Texts
    are never truncated, and texts with no words never match. Keys may be null or non-unique, and duplicate rows count
    once. The result is empty if either input is empty.
    """
    rows = docs.select(
        row_fingerprint(key, text).alias("row"),
        as_column(key).alias("id"),
        sanitize_text(text).alias("text"),
    )
    item_cols = (
        row_fingerprint(item_key, item_text),
        as_column(item_key),
        _words(sanitize_text(item_text)),
    )
    items = (
        benchmark.select(*item_cols).toDF("item", "item_id", "item_words").distinct()
    )
    with scratch_space(docs.sparkSession) as scratch:
        items = scratch.keep(items.filter(size("item_words") > 0))
        masks, index = _build_seed_index(items, config, scratch)
        hits = scratch.keep(_hits(rows, index, masks))
        candidate_docs = rows.join(
            broadcast_if_small(hits.select("row").distinct()), "row", "left_semi"
        )
        tokenized_docs = _materialize_words(candidate_docs, scratch)
        alignments, common_hits = hits.filter("item IS NOT NULL").drop(
            "mask"
        ), hits.filter("item IS NULL")
        if not common_hits.isEmpty():
            doc_seeds = _extend_seeds(
                common_hits.selectExpr("row", "shift AS position", "mask"),
                tokenized_docs,
                "words",
                config,
            )
            item_seeds = _extend_seeds(
                index.filter("is_common").select("item", "place", "mask"),
                items,
                "item_words",
                config,
            )
            extended_hits = doc_seeds.join(item_seeds, "seed").selectExpr(
                "row", "item", "position - place", "place", "place"
            )
            extent_aggs = F.min("first").alias("first"), F.max("last").alias("last")
            alignments = scratch.keep(
                alignments.union(extended_hits)
                .groupBy("row", "item", "shift")
                .agg(*extent_aggs)
            )
        candidate_pairs = alignments.join(broadcast_if_small(items), "item").join(
            tokenized_docs, "row"
        )
        overlaps = candidate_pairs.select(
            "row", "id", "item_id", inline(_verify_overlap(config))
        )
        return checkpoint(overlaps.toDF("row", key, item_key, *overlaps.columns[3:]))


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag, the overlapping ``item_ids`` and ``most_matched_words`` to every row of ``docs``.

    Edge cases are handled as in ``find_overlaps``. An item with a null key sets the flag but is omitted from
    ``item_ids``. Existing columns with the output names are replaced.
    """
    overlaps = find_overlaps(docs, benchmark, config, key, text, item_key, item_text)
    overlaps = overlaps.toDF("row", "id", "item_id", *overlaps.columns[3:])
    summary_aggs = sort_array(collect_set("item_id")).alias("item_ids"), F.max(
        "n_matched"
    ).alias("most_matched_words")
    doc_summaries = broadcast_if_small(overlaps.groupBy("row").agg(*summary_aggs))
    return with_lookup_columns(
        docs, row_fingerprint(key, text), doc_summaries
    ).withColumns(
        {
            "contaminated": isnotnull("item_ids"),
            "item_ids": coalesce("item_ids", array()),
            "most_matched_words": coalesce("most_matched_words", lit(0)),
        }
    )


def _words(text: Column) -> Column:
    spaced_text = regexp_replace(
        lower(text), rf"[\u0E00-\x{{3FFFF}}&&{_UNSPACED_SCRIPT_PATTERN}]", " $0 "
    )
    return array_remove(split(spaced_text, r"[^\p{L}\p{M}\p{N}]+"), "")


def _materialize_words(rows: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Tokenize and materialize each distinct row so that it is not re-tokenized for every candidate item."""
    return scratch.keep(
        rows.dropDuplicates(["row"]).select(
            "row", "id", _words(col("text")).alias("words")
        )
    )


def _generate_seeds(
    df: DataFrame, id_col: str, words: Column, masks: tuple[str, ...]
) -> DataFrame:
    """Return ``id_col``, ``position``, the ``mask`` index and the ``seed`` for each mask at every position where it fits."""

    def split_into_chunks(hashes: Column) -> Column:
        starts = sequence(lit(0), size(hashes), lit(WORDS_PER_CHUNK))
        return transform(
            starts,
            lambda start: F.slice(
                hashes, start + 1, WORDS_PER_CHUNK + max(map(len, masks))
            ),
        )

    hashes = transform(words, lambda word: xxhash64(word))
    chunks_df = df.select(
        id_col,
        posexplode(bind_once(hashes, split_into_chunks)).alias("number", "stretch"),
    )
    chunk, offset = col("stretch"), col("offset")
    offsets_df = chunks_df.select(
        "*", posexplode(F.slice(chunk, 1, WORDS_PER_CHUNK)).alias("offset", "word")
    )
    seeds = [
        when(
            offset + len(mask) <= size(chunk),
            xxhash64(
                lit(mask_index),
                *(get(chunk, offset + pos) for pos in _set_bit_positions(mask)),
            ),
        )
        for mask_index, mask in enumerate(masks)
    ]
    position = (col("number") * WORDS_PER_CHUNK + offset).alias("position")
    exploded_seeds = posexplode(array(*seeds)).alias("mask", "seed")
    return offsets_df.select(id_col, position, exploded_seeds).filter(
        "seed IS NOT NULL"
    )


def _build_seed_index(
    items: DataFrame, config: OverlapConfig, scratch: ScratchFolder
) -> tuple[tuple[str, ...], DataFrame]:
    """Return the masks in use and an index with the ``place``, ``mask``, ``seed`` and ``is_common`` of each item's seeds.

    A short item that must match in full gets a single seed, from an extra all-ones mask of the item's length.
    """
    word_count = size("item_words")
    short_lengths = sorted(
        length
        for (length,) in items.filter(word_count < config.needed)
        .select(word_count)
        .distinct()
        .collect()
    )
    masks = (*config.masks, *("1" * length for length in short_lengths))
    seeds = _generate_seeds(
        items.withColumn("owner", struct("item", word_count.alias("size"))),
        "owner",
        col("item_words"),
        masks,
    )
    full_match_length = get(
        lit(short_lengths).cast("array<int>"), col("mask") - len(config.masks)
    )
    mask_applies = coalesce(
        full_match_length == col("owner.size"), col("owner.size") >= config.needed
    )
    seeds = scratch.keep(
        seeds.filter(mask_applies).selectExpr(
            "owner.item", "position AS place", "mask", "seed"
        )
    )
    is_common = (count("*") > MAX_HOLDERS) & (col("mask") < len(config.masks))
    seed_flags = scratch.keep(
        seeds.groupBy("mask", "seed").agg(is_common.alias("is_common"))
    )
    return masks, seeds.join(seed_flags, ["mask", "seed"])


def _hits(rows: DataFrame, index: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """Return the ``first`` and ``last`` hit position in the item for each document, item and alignment ``shift``.

    A common seed produces one hit for all of its items, with a null item, its document position as the shift, and its
    ``mask``.
    """
    common_seeds = (
        index.filter("is_common").selectExpr("seed", "mask", "0 AS place").distinct()
    )
    seed_lookup = broadcast_if_small(
        union_all(
            [
                index.filter("NOT is_common").select("seed", "item", "place"),
                common_seeds,
            ]
        )
    )
    hits = (
        _generate_seeds(rows, "row", _words(col("text")), masks)
        .drop("mask")
        .join(seed_lookup, "seed")
    )
    shift = (col("position") - col("place")).alias("shift")
    return hits.groupBy("row", "item", shift, "mask").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )


def _extend_seeds(
    seeds: DataFrame, tokenized_df: DataFrame, words_col: str, config: OverlapConfig
) -> DataFrame:
    """Expand each (ID, position, mask) row of ``seeds`` into one (ID, position, ``seed``) row per mask extension."""
    id_col, position_col, _ = seeds.columns
    patterns = [
        [sorted(_set_bit_positions(mask) + extra) for extra in config.completions(mask)]
        for mask in config.masks
    ]
    patterns_by_mask = from_json(lit(json.dumps(patterns)), "array<array<array<int>>>")

    def extend_hit(hit: Column) -> Column:
        def hash_pattern(offsets: Column) -> Column:
            selected_words = transform(
                offsets, lambda offset: get(words_col, hit[position_col] + offset)
            )
            in_bounds = (hit[position_col] + offsets[0] >= 0) & (
                hit[position_col] + element_at(offsets, -1) < size(words_col)
            )
            return struct(
                hit[position_col].alias(position_col),
                when(in_bounds, xxhash64(offsets, selected_words)).alias("seed"),
            )

        return transform(patterns_by_mask[hit["mask"]], hash_pattern)

    grouped_hits = (
        seeds.groupBy(id_col)
        .agg(collect_list(struct(position_col, "mask")).alias("hits"))
        .join(tokenized_df, id_col)
    )
    return grouped_hits.select(id_col, inline(flatten(transform("hits", extend_hit))))


def _verify_overlap(config: OverlapConfig) -> Column:
    """Return an array with the alignment's overlap, or an empty one if no window around its hits has enough matches."""
    item_words = col("item_words")
    shift = col("shift")
    min_matches = least(lit(config.needed), size(item_words))

    def build_overlap(matches: Column) -> Column:
        first = array_min(
            F.filter(
                matches,
                lambda pos, i: get(matches, i + min_matches - 1) - pos < config.window,
            )
        )
        last = array_max(
            F.filter(
                matches,
                lambda pos, i: pos - get(matches, i - min_matches + 1) < config.window,
            )
        )
        overlap = struct(
            (first + shift).alias("start_word"),
            (last + shift + 1).alias("end_word"),
            (array_position(matches, last) - array_position(matches, first) + 1).alias(
                "n_matched"
            ),
            size(item_words).alias("n_item_words"),
        )
        return F.filter(array(overlap), lambda x: x["start_word"].isNotNull())

    search_range = sequence(col("first") - config.window, col("last") + config.window)
    return bind_once(
        F.filter(
            search_range, lambda pos: get(item_words, pos) == get("words", pos + shift)
        ),
        build_overlap,
    )
