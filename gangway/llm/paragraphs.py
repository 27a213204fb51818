"""Remove paragraphs that are near-duplicates of those in an earlier document, using MinHash LSH.

A paragraph is any line with at least one word. Line-level matching would miss text pasted into the middle of a line, so
sliding windows over each text are hashed too, and the passages around their collisions are treated as extra paragraphs.
"""

from dataclasses import dataclass
from string import whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    ltrim,
    md5,
    octet_length,
    rtrim,
    struct,
    unhex,
    when,
)

from gangway.functions.columns import as_column
from gangway.llm import spans
from gangway.llm.banding import Banding
from gangway.llm.batches import (
    to_list_array,
    flat_map_batches,
    flatten_text_bytes,
    sizes_to_segment_ids,
)
from gangway.llm.linking import SimilarityConfig, link_buckets
from gangway.llm.passages import (
    SPAN_COLUMNS,
    WindowConfig,
    get_comparison_spans,
    document_sort_key,
    find_similar_passages,
    build_window_comparisons,
)
from gangway.llm.rows import row_fingerprint, sanitize_text, with_lookup_columns
from gangway.llm.words import ShingleSets, Words, hash_shingles
from gangway.operators.components import connected_components, with_component_root
from gangway.operators.frames import union_with_source, union_all
from gangway.operators.lookup import broadcast_if_small
from gangway.runtime import checkpoint
from gangway.scratch import ScratchFolder, scratch_space

# The fraction of the false-negative budget that is allocated to the prefilter.
PREFILTER_MISS_RATE = 0.1


@dataclass(frozen=True)
class ParagraphDedupConfig:
    """Settings that determine which paragraphs count as duplicates.

    Lines of any length are considered, but one shorter than a shingle only matches the same words. ``recall`` is the
    probability of detecting two lines exactly at the threshold; it rises quickly above it, and identical lines are
    always detected. A passage within or across lines needs at least ``min_words`` words, and a copied passage of
    ``passage_words`` words still has an intact window after one edit.
    """

    similarity: SimilarityConfig = SimilarityConfig()
    min_words: int = 30
    passage_words: int = 50
    recall: float = 0.99
    max_hashes: int = 64
    window_hashes: int = 2

    def __post_init__(self) -> None:
        if not self.similarity.shingle_words <= self.min_words <= self.passage_words:
            raise ValueError(
                "a paragraph must hold a shingle, and a passage a paragraph"
            )

    @property
    def banding(self) -> Banding:
        """The LSH banding that achieves ``recall`` in combination with the ``screen`` prefilter."""
        return Banding.tuned(
            self.similarity.threshold,
            1 - (1 - self.recall) * (1 - PREFILTER_MISS_RATE),
            self.max_hashes,
        )

    @property
    def screen(self) -> Banding:
        """A prefilter of a few single-hash bands that cheaply discards the many lines with no similar line."""
        return Banding.tuned(
            self.similarity.threshold,
            1 - (1 - self.recall) * PREFILTER_MISS_RATE,
            self.max_hashes,
            1,
        )

    @property
    def windows(self) -> WindowConfig:
        """The sliding-window settings for passage detection.

        By default a window has 25 words, since any single edit to a 50-word passage leaves that many intact. The bands
        are therefore tuned for identical windows, and matches between the edited windows nearby only add recall.
        """
        window_words = (
            self.passage_words - self.min_words + self.similarity.shingle_words
        )
        return WindowConfig(
            self.similarity,
            Banding.tuned(1, self.recall, self.window_hashes),
            window_words,
            self.min_words,
        )


def dedup_paragraphs(
    docs: DataFrame,
    config: ParagraphDedupConfig = ParagraphDedupConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``removed_spans``, the byte ranges of duplicate paragraphs, and ``kept_text``, the remaining text.

    Lines or passages that share a bucket are linked if their exact Jaccard index meets the threshold. In each connected
    component, the document with the smallest key keeps its paragraphs and they are removed from all others, so a later
    copy of a whole text loses all its words. Duplicates that occur only within one document are kept.

    Texts are never truncated, and runtime grows with their length. A null text is treated as empty and stays null. Null
    keys sort last, and ties between equal keys are broken by hash. Duplicate rows count as one document, and each gets
    that document's result. Existing columns with the output names are overwritten, and empty input gives empty output.
    """
    spark = docs.sparkSession
    rows = docs.select(
        sanitize_text(text).alias("text"),
        row_fingerprint(key, text).alias("row"),
        as_column(key).alias("id"),
    )
    with scratch_space(spark) as scratch:
        exact_duplicates = scratch.keep(_find_duplicate_document_spans(rows, scratch))
        unique_docs = rows.join(
            broadcast_if_small(exact_duplicates.select("row")), "row", "anti"
        )
        with scratch_space(spark) as lsh_scratch:
            bucket_keys = lsh_scratch.keep(_compute_bucket_keys(unique_docs, config))
            lines, windows = (
                bucket_keys.select("row", "id", inline(name))
                for name in ("lines", "windows")
            )
            candidate_lines = scratch.keep(
                lsh_scratch.shared(lines, "key").select(*SPAN_COLUMNS).distinct()
            )
            comparisons = scratch.keep(build_window_comparisons(windows, lsh_scratch))
        with scratch_space(spark) as compare_scratch:
            candidate_spans = union_with_source(
                line=candidate_lines, excerpt=get_comparison_spans(comparisons)
            )
            span_texts = compare_scratch.keep(
                _join_span_texts(candidate_spans, rows, compare_scratch)
            )
            lines = span_texts.filter("source = 'line'").withColumn(
                "set_id", unhex(md5("text"))
            )
            passages = find_similar_passages(
                comparisons,
                span_texts.filter("source = 'excerpt'"),
                config.windows,
                compare_scratch,
            )
            occurrences = scratch.keep(
                union_all([lines.drop("source", "text"), passages.distinct()])
            )
            banded_lines = scratch.keep(_compute_distinct_lsh_bands(lines, config))
        links = occurrences.filter("set_id < similar").selectExpr(
            "set_id AS left", "similar AS right"
        )
        roots = _cluster_paragraphs(banded_lines, config, scratch).union(
            connected_components(links, scratch)
        )
        clustered = scratch.keep(
            with_component_root(
                occurrences.drop("similar"), "set_id", roots, "component"
            )
        )
        canonical_docs = scratch.keep(
            clustered.groupBy("component").agg(
                F.min(document_sort_key())["row"].alias("keeper")
            )
        )
        duplicates = (
            clustered.join(canonical_docs, "component")
            .filter("row != keeper")
            .select(*SPAN_COLUMNS)
            .union(exact_duplicates)
        )
        merged_spans = spans.merge_spans(
            collect_set(spans.make_span(col("start"), col("end")))
        )
        removals = checkpoint(
            duplicates.groupBy("row").agg(merged_spans.alias("removed_spans"))
        )
    removed_spans = coalesce("removed_spans", spans.empty_spans())
    kept_text = when(
        as_column(text).isNotNull(),
        spans.remove_span_text(sanitize_text(text), removed_spans),
    )
    return with_lookup_columns(docs, row_fingerprint(key, text), removals).withColumns(
        {"removed_spans": removed_spans, "kept_text": kept_text}
    )


def _find_duplicate_document_spans(
    rows: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Return the byte range from the first word to the last of each exact duplicate of an earlier document."""
    text = col("text")
    trim_chars = lit(whitespace)
    start = octet_length(text) - octet_length(ltrim(text, trim_chars))
    end = octet_length(rtrim(text, trim_chars))
    digests = scratch.keep(
        rows.withColumns({"start": start, "end": end, "digest": unhex(md5(text))}).drop(
            "text"
        )
    )
    groups = digests.groupBy("digest").agg(
        F.min(document_sort_key())["row"].alias("keeper"), count("*").alias("members")
    )
    members = digests.join(scratch.keep(groups.filter("members > 1")), "digest")
    return (
        members.filter("row != keeper AND start < end").select(*SPAN_COLUMNS).distinct()
    )


def _compute_bucket_keys(rows: DataFrame, config: ParagraphDedupConfig) -> DataFrame:
    """Compute each document's bucket keys, with byte ranges, for its ``lines`` (prefilter bands) and ``windows``."""
    prefilter = config.screen
    windows = config.windows
    shingle_size = config.similarity.shingle_words

    def compute_keys(texts: pa.Array, fingerprints: pa.Array, ids: pa.Array) -> list:
        (data, offsets), words = flatten_text_bytes(texts), Words.split(
            pc.ascii_lower(texts)
        )
        hashes = words.hashes()
        doc_index = sizes_to_segment_ids(words.counts)

        def group_by_document(
            keys: np.ndarray, first: np.ndarray, last: np.ndarray
        ) -> pa.Array:
            fields = (
                keys,
                words.starts[first] - offsets[doc_index[first]],
                words.ends[last] - offsets[doc_index[first]],
            )
            entries = pa.StructArray.from_arrays(fields, ["key", "start", "end"])
            return to_list_array(
                entries, np.searchsorted(doc_index[first], np.arange(len(offsets)))
            )

        line_breaks = np.union1d(
            np.searchsorted(words.starts, np.flatnonzero(data == ord("\n"))),
            words.offsets,
        )
        keys = prefilter.keys(
            *hash_shingles(hashes, line_breaks, shingle_size), np.zeros(1, np.uint64)
        )
        lines = group_by_document(
            keys.ravel(),
            line_breaks[:-1].repeat(prefilter.bands),
            line_breaks[1:].repeat(prefilter.bands) - 1,
        )
        return [
            fingerprints,
            ids,
            lines,
            group_by_document(*windows.postings(words, hashes)),
        ]

    keys_type = "array<struct<key: bigint, start: int, end: int>>"
    id_type = rows.schema["id"].dataType.simpleString()
    return flat_map_batches(
        rows.select("text", "row", "id"),
        f"row binary, id {id_type}, lines {keys_type}, windows {keys_type}",
        compute_keys,
    )


def _join_span_texts(
    candidate_spans: DataFrame, rows: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Return each distinct span with its ``text`` and its document's ``id``. Each document is joined only once."""
    doc_spans = scratch.keep(
        candidate_spans.groupBy("row").agg(
            collect_set(struct("source", "start", "end")).alias("places")
        )
    )
    span_texts = arrays_zip(
        col("places").alias("place"),
        spans.extract_span_texts(col("text"), col("places")).alias("text"),
    )
    joined = rows.join(doc_spans, "row").dropDuplicates(["row"])
    return joined.select("row", "id", inline(span_texts)).select(
        "row", "id", "place.*", "text"
    )


def _compute_distinct_lsh_bands(
    paragraphs: DataFrame, config: ParagraphDedupConfig
) -> DataFrame:
    banding = config.banding

    def compute_bands(texts: pa.Array, set_id: pa.Array) -> list:
        sets = ShingleSets.of(texts, config.similarity.shingle_words)
        keys = banding.keys(sets.values, sets.offsets, np.zeros(len(texts), np.uint64))
        return [
            set_id,
            texts,
            to_list_array(keys.ravel(), np.arange(len(texts) + 1) * banding.bands),
        ]

    deduped = paragraphs.select("text", "set_id").distinct()
    return flat_map_batches(
        deduped, "set_id binary, text string, buckets array<bigint>", compute_bands
    )


def _cluster_paragraphs(
    paragraphs: DataFrame, config: ParagraphDedupConfig, scratch: ScratchFolder
) -> DataFrame:
    """Cluster the distinct paragraphs by similarity and return their connected component roots."""
    collisions = scratch.shared(
        paragraphs.select("set_id", explode("buckets").alias("bucket")), "bucket"
    )
    postings = scratch.keep(
        collisions.withColumn(
            "centrality", F.sum("frequency").over(Window.partitionBy("set_id"))
        )
    )
    return link_buckets(
        postings,
        lambda set_ids: paragraphs.join(set_ids, "set_id"),
        config.similarity,
        scratch,
    )[1]
