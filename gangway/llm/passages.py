"""Detect passages that are near-duplicates of part of an earlier document, regardless of line boundaries.

Each sliding window of words is bucketed by LSH banding, like a paragraph. The earliest window in a bucket is its
representative, and the other windows are compared only with it, so comparisons are linear in the bucket size. Only the
excerpts around colliding windows are shuffled, and ``gangway.llm.alignment`` verifies the full passage within them.

Two documents may overlap more with each other than with their representative. So where a match ends in text that would
be retained, the words past that edge form additional buckets, and the context around the edges is compared the same way.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnull, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gangway.llm.alignment import Alignments
from gangway.llm.banding import Banding
from gangway.llm.batches import (
    flat_map_batches,
    sizes_to_segment_ids,
    ranges,
    to_record_batch,
)
from gangway.llm.linking import SimilarityConfig
from gangway.llm.words import Words, hash_ngrams
from gangway.scratch import ScratchFolder

# Excerpt boundaries are aligned to multiples of this many words, so that a representative has few distinct excerpts.
STRIDE_WORDS = 8
# Collisions between two documents are merged into one comparison if they fall in the same section of each. This roughly
# caps the excerpt length; longer passages are verified in overlapping chunks.
SECTION_BYTES = 4096

SPAN_COLUMNS = ("row", "start", "end")
PARTNER_SPAN_COLUMNS = ("partner", "partner_start", "partner_end")


@dataclass(frozen=True)
class WindowConfig:
    """Settings for sliding windows of ``words`` words, whose collisions are extended to passages of at least ``min_words``."""

    similarity: SimilarityConfig
    banding: Banding
    words: int
    min_words: int

    @property
    def margin(self) -> int:
        """Number of context words an excerpt includes on each side of a collision."""
        return 2 * self.words

    def postings(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each new bucket key with the first and last word index of its surrounding excerpt, in text order."""
        shingles_per_window = self.words - self.similarity.shingle_words + 1
        window_counts = np.maximum(words.counts - self.words + 1, 0)
        text_index = sizes_to_segment_ids(window_counts)
        position = ranges(0, window_counts)
        keys = self.banding.window_keys(
            hash_ngrams(hashes, self.similarity.shingle_words), shingles_per_window
        )
        keys = keys[words.offsets[text_index] + position]
        is_new = (keys != np.roll(keys, 1, axis=0)) | (position == 0)[:, None]
        # A key persists beyond one window length only in periodic text. Re-emit it so that the excerpts cover the whole run.
        should_reemit = (keys == np.roll(keys, shingles_per_window, axis=0)) & (
            position % STRIDE_WORDS == 0
        )[:, None]
        window, band = np.nonzero(is_new | should_reemit)
        text_start = words.offsets[text_index[window]]
        text_end = words.offsets[text_index[window] + 1]
        stride_start = text_start + position[window] // STRIDE_WORDS * STRIDE_WORDS
        last_word = (
            np.minimum(stride_start + STRIDE_WORDS + self.words + self.margin, text_end)
            - 1
        )
        return (
            keys[window, band],
            np.maximum(stride_start - self.margin, text_start),
            last_word,
        )


def document_sort_key(*tiebreakers: str) -> Column:
    """Return a key that sorts documents by ``id`` (nulls last), then by ``row``, then by the ``tiebreakers`` columns."""
    return struct(isnull("id").alias("unnamed"), "id", "row", *tiebreakers)


def build_window_comparisons(postings: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return the excerpt pairs to compare, as ``SPAN_COLUMNS`` and ``PARTNER_SPAN_COLUMNS``.

    ``postings`` contains the ``key``, ``id`` and ``SPAN_COLUMNS`` of each window.
    """
    sections = (
        expr(f"{name} DIV {SECTION_BYTES}") for name in ("start", "partner_start")
    )
    starts = (F.min(name).alias(name) for name in ("start", "partner_start"))
    ends = (F.max(name).alias(name) for name in ("end", "partner_end"))
    collisions = _pair_with_representatives(
        scratch.keep(scratch.shared(postings, "key")), scratch
    )
    return (
        collisions.groupBy("row", "partner", *sections)
        .agg(*starts, *ends)
        .select(*SPAN_COLUMNS, *PARTNER_SPAN_COLUMNS)
    )


def find_similar_passages(
    comparisons: DataFrame,
    excerpts: DataFrame,
    windows: WindowConfig,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return one row for each side of every verified passage pair.

    Each row has ``id``, ``SPAN_COLUMNS``, ``set_id``, and the other side's ``set_id`` as ``similar``.
    ``excerpts`` must contain the ``id`` and ``text`` of every span in ``comparisons``.
    """
    alignments = scratch.keep(_aligned(comparisons, excerpts, windows))
    passages = alignments.where("edge IS NULL")
    edges = scratch.keep(_find_uncovered_edges(alignments))
    edge_postings = scratch.keep(
        scratch.shared(
            edges.select("id", *SPAN_COLUMNS, explode("sequels").alias("key")), "key"
        )
    )
    comparisons = scratch.keep(
        _pair_with_representatives(edge_postings, scratch).distinct()
    )
    if not comparisons.isEmpty():
        candidate_edges = edges.join(
            get_comparison_spans(comparisons), list(SPAN_COLUMNS), "semi"
        ).dropDuplicates(list(SPAN_COLUMNS))
        source_excerpts = excerpts.select(
            "row", struct("start", "end").alias("excerpt"), "text"
        )
        text = expr(
            "string(substr(binary(text), start - excerpt.start + 1, end - start)) AS text"
        )
        edge_contexts = scratch.keep(
            candidate_edges.join(source_excerpts, ["row", "excerpt"]).select(
                "id", *SPAN_COLUMNS, text
            )
        )
        passages = passages.union(
            _aligned(comparisons, edge_contexts, windows).where("edge IS NULL")
        )
    return passages.select("id", *SPAN_COLUMNS, "set_id", "similar")


def get_comparison_spans(comparisons: DataFrame) -> DataFrame:
    """Return the spans from both sides of each comparison as ``SPAN_COLUMNS``."""
    return comparisons.select(*SPAN_COLUMNS).union(
        comparisons.select(*PARTNER_SPAN_COLUMNS)
    )


def _pair_with_representatives(
    postings: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    representatives = scratch.keep(
        postings.groupBy("key").agg(
            F.min(document_sort_key("start", "end")).alias("first")
        )
    )
    pairs = postings.join(representatives, "key").where("row != first.row")
    return pairs.select(
        *SPAN_COLUMNS,
        *(
            col("first")[field].alias(name)
            for field, name in zip(SPAN_COLUMNS, PARTNER_SPAN_COLUMNS)
        ),
    )


def _find_uncovered_edges(found: DataFrame) -> DataFrame:
    """Return the match edges whose next word is not inside a passage already due for removal from its document."""
    sections = f"explode(sequence(start DIV {SECTION_BYTES}, end DIV {SECTION_BYTES})) AS section"
    removed_spans = found.where("is_later").selectExpr(
        "row AS loser", "start AS low", "end AS high", sections
    )
    covers_edge = expr(
        f"row = loser AND edge DIV {SECTION_BYTES} = section AND edge >= low AND edge < high"
    )
    return (
        found.where("edge IS NOT NULL")
        .join(removed_spans, covers_edge, "anti")
        .select("id", *SPAN_COLUMNS, "excerpt", "sequels")
    )


def _aligned(
    comparisons: DataFrame, excerpts: DataFrame, windows: WindowConfig
) -> DataFrame:
    """Align each excerpt pair and return rows for the matched passages and for the context around their edges.

    Both row types have ``id`` and ``SPAN_COLUMNS``; columns specific to the other type are null.
    """
    id_type = excerpts.schema["id"].dataType.simpleString()
    schema = f"""id {id_type}, row binary, start int, end int, set_id binary, similar binary, is_later boolean,
        edge int, excerpt struct<start: int, end: int>, sequels array<bigint>"""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def align_batch(
        texts: pa.Array, partner_texts: pa.Array, *side_locations: pa.Array
    ) -> list:
        alignments = Alignments(
            texts, partner_texts, windows.similarity, windows.min_words
        )
        locations = pa.concat_arrays(side_locations)

        def to_document_spans(spans: np.ndarray) -> list:
            excerpt_index, starts, ends = alignments.locate(spans)
            ids, rows, *excerpt_bounds = locations.take(excerpt_index).flatten()
            offsets = excerpt_bounds[0].to_numpy()
            return [
                ids,
                rows,
                offsets + starts,
                offsets + ends,
                pa.StructArray.from_arrays(excerpt_bounds, ["start", "end"]),
            ]

        spans = alignments.passages.reshape(-1, 2)
        digests = pa.array(alignments.digests(spans), pa.binary())
        span_index = np.arange(len(spans))
        passages = [
            *to_document_spans(spans)[:4],
            digests,
            digests.take(span_index ^ 1),
            span_index % 2 == 0,
            *[pa.nulls(len(span_index))] * 3,
        ]
        edge_words, context_spans, continuation_keys = alignments.edges(
            windows.words - windows.similarity.shingle_words, windows.margin
        )
        *context_columns, excerpt = to_document_spans(context_spans)
        edges = [
            *context_columns,
            *[pa.nulls(len(edge_words))] * 3,
            to_document_spans(edge_words)[2],
            excerpt,
            continuation_keys,
        ]
        return pa.concat_batches(
            [
                to_record_batch(passages, arrow_schema),
                to_record_batch(edges, arrow_schema),
            ]
        ).columns

    excerpt_lookup = excerpts.select(*SPAN_COLUMNS, "text", struct("id", *SPAN_COLUMNS))
    paired = comparisons.join(
        excerpt_lookup.toDF(*SPAN_COLUMNS, "ours", "our_place"), list(SPAN_COLUMNS)
    )
    paired = paired.join(
        excerpt_lookup.toDF(*PARTNER_SPAN_COLUMNS, "theirs", "their_place"),
        list(PARTNER_SPAN_COLUMNS),
    )
    return flat_map_batches(
        paired.select("ours", "theirs", "our_place", "their_place"), schema, align_batch
    )
