"""Exact substring deduplication using a sparse suffix array built in buckets.

A *window* is a substring of the minimum length. Its *anchor* is the start of its minimizer (the k-gram with the lowest
hash), so equal windows have equal anchors. Consecutive windows that share an anchor form a *piece*. Pieces are bucketed
by the text at their anchor, and text is only fetched for buckets with multiple pieces.

For each block of buckets, the suffixes starting at the anchors and the reversed prefixes before them are both sorted.
Two windows are equal if and only if the longest common prefix (LCP) arrays show that they match far enough on both
sides of the anchor.

A skewed bucket is salted across several tasks. Each task emits one copy of every distinct window, in narrower pieces
that are bucketed by more of their text, and the search repeats on those until no bucket is skewed.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    first,
    flatten,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gangway.functions.columns import as_column
from gangway.llm import spans
from gangway.llm.batches import (
    to_python_list,
    flat_map_batches,
    flatten_text_bytes,
    ranges,
    to_record_batch,
    find_run_starts,
)
from gangway.llm.deep_shallow import sort_suffixes
from gangway.llm.rows import (
    row_fingerprint,
    prefilter_rows,
    sanitize_text,
    with_lookup_columns,
)
from gangway.llm.words import GOLDEN_RATIO_64, minimizer_positions
from gangway.operators.frames import union_all
from gangway.runtime import checkpoint
from gangway.scratch import ScratchFolder, scratch_space

PIECES_PER_BUCKET = 512
PIECES_PER_BLOCK = 4096
WINDOWS_PER_SCAN = 1 << 16
MAX_WINDOWS_PER_PIECE = 256
NARROWING_FACTOR = 16
# Fifty words of prose exceed this many bytes, so this threshold removes every repeated 50-word passage.
PASSAGE_BYTES = 200

# ``lead`` is the offset of the anchor within a piece. A row with a null bucket is a confirmed repeated span.
_PIECE_LOCATION_SCHEMA = "row binary, start int, end int, lead int, bucket bigint"


def dedup_substrings(
    docs: DataFrame, min_bytes: int = 400, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Mark and remove every substring of at least ``min_bytes`` bytes that occurs more than once in ``docs``.

    All occurrences count, including overlapping ones within a document; matches never cross document boundaries. Adds
    ``removed_spans`` (the merged byte ranges), ``kept_bytes`` (the remaining bytes) and ``kept_text`` (which also drops
    partially removed characters).

    Texts are never truncated. A null text is treated as empty, and its ``kept_text`` is null. Keys may be null or
    non-unique. Identical rows count as duplicates of each other. Existing columns with the output names are replaced,
    and empty input gives an empty result.
    """
    removed_spans = col("removed_spans")
    return mark_repeated_spans(
        docs, {"removed_spans": min_bytes}, key, text
    ).withColumns(
        {
            "kept_bytes": spans.remove_span_bytes(sanitize_text(text), removed_spans),
            "kept_text": when(
                as_column(text).isNotNull(),
                spans.remove_span_text(sanitize_text(text), removed_spans),
            ),
        }
    )


def mark_repeated_spans(
    docs: DataFrame,
    min_lengths: Mapping[str, int],
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add a column per entry in ``min_lengths`` with the spans that ``dedup_substrings`` would remove at that length.

    A long repeat consists of shorter ones, so each pass can skip documents where the previous pass found no span that
    is long enough.
    """
    if min(min_lengths.values(), default=0) < 1:
        raise ValueError("a repeat needs at least one byte")
    rows = docs.select(
        sanitize_text(text).cast("binary").alias("data"),
        row_fingerprint(key, text).alias("row"),
    )
    shortest_col, *longer_cols = sorted(min_lengths, key=min_lengths.get)
    spans_df = _find_repeated_spans(rows, min_lengths[shortest_col])
    lookup_df = spans_df.toDF("row", shortest_col)
    for name in longer_cols:
        candidate_docs = spans_df.where(
            f"exists(spans, own -> own.end - own.start >= {min_lengths[name]})"
        )
        spans_df = _find_repeated_spans(
            prefilter_rows(rows, candidate_docs), min_lengths[name]
        )
        lookup_df = checkpoint(
            lookup_df.join(spans_df.toDF("row", name), "row", "left")
        )
    marked_df = with_lookup_columns(docs, row_fingerprint(key, text), lookup_df)
    return marked_df.withColumns(
        {name: coalesce(as_column(name), spans.empty_spans()) for name in min_lengths}
    )


def _find_repeated_spans(rows: DataFrame, length: int) -> DataFrame:
    """Return ``row`` and ``spans`` for each document that contains a repeated span."""
    width = max(1, min(MAX_WINDOWS_PER_PIECE, 2 * length // 3))
    with scratch_space(rows.sparkSession) as scratch:
        round_results = [
            scratch.keep(
                flat_map_batches(
                    rows.select("data", "row"),
                    _PIECE_LOCATION_SCHEMA,
                    _AnchorChunker(length, width).places,
                )
            )
        ]
        pieces = _join_piece_bytes(
            scratch.shared(round_results[0].where("bucket IS NOT NULL"), "bucket"),
            rows,
            scratch,
        )
        while True:
            round_results.append(
                scratch.keep(
                    _search(pieces, length, width := max(1, width // NARROWING_FACTOR))
                )
            )
            pending_pieces = round_results[-1].where("bucket IS NOT NULL")
            if pending_pieces.isEmpty():
                break
            pieces = scratch.shared(pending_pieces, "bucket")
        repeats = union_all(
            [
                result.where("bucket IS NULL").select("row", "start", "end")
                for result in round_results
            ]
        )
        merged_spans = spans.merge_spans(
            collect_set(spans.make_span(col("start"), col("end")))
        )
        return checkpoint(repeats.groupBy("row").agg(merged_spans.alias("spans")))


@dataclass(frozen=True)
class _AnchorChunker:
    """Splits texts into pieces of at most ``width`` windows of ``length`` bytes, using a polynomial rolling hash."""

    length: int
    width: int

    def places(self, texts: pa.Array, fingerprints: pa.Array) -> list:
        """Return the piece locations for a batch of texts, without the piece bytes."""
        data, offsets = flatten_text_bytes(texts)
        num_powers = min(WINDOWS_PER_SCAN, len(data)) + self.length
        powers = [
            np.full(num_powers, base, np.uint64).cumprod()
            for base in (pow(int(GOLDEN_RATIO_64), -1, 2**64), GOLDEN_RATIO_64)
        ]
        scans = [
            self._scan(data, offsets, scan_start, *powers)
            for scan_start in range(0, len(data) + 1, WINDOWS_PER_SCAN)
        ]
        start, end, anchor_offset, bucket, is_span = map(np.concatenate, zip(*scans))
        doc_idx = np.searchsorted(offsets, start, "right") - 1
        buckets = pa.array(bucket.view(np.int64), mask=is_span)
        return [
            fingerprints.take(doc_idx),
            start - offsets[doc_idx],
            end - offsets[doc_idx],
            anchor_offset,
            buckets,
        ]

    def _scan(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        scan_start: int,
        inverse_powers: np.ndarray,
        powers: np.ndarray,
    ) -> tuple:
        segment = data[scan_start : scan_start + WINDOWS_PER_SCAN + self.length - 1]
        kgram_length = self.length - self.width + 1
        prefix_sums = np.append(
            np.uint64(0), (segment * inverse_powers[1 : len(segment) + 1]).cumsum()
        )
        hashes = prefix_sums[kgram_length:] - prefix_sums[:-kgram_length]
        hashes *= powers[: len(hashes)]

        doc_starts = np.clip(offsets[:-1] - scan_start, 0, WINDOWS_PER_SCAN)
        windows = ranges(
            doc_starts,
            np.clip(
                offsets[1:] - scan_start - self.length + 1, doc_starts, WINDOWS_PER_SCAN
            )
            - doc_starts,
        )
        anchors = minimizer_positions(hashes, self.width)[windows]
        piece_starts = find_run_starts(anchors)
        start = windows[piece_starts]
        anchor = anchors[piece_starts]
        end = start + np.diff(piece_starts, append=len(windows)) + self.length - 1
        bucket = hashes[anchor]

        # Text with a short period yields one piece per period. Keep one per run and emit the run as a repeated span.
        segment_bytes = segment.tobytes()
        is_duplicate = np.zeros(len(start), bool)
        for i in (
            np.flatnonzero((bucket[1:] == bucket[:-1]) & (start[1:] < end[:-1])) + 1
        ).tolist():
            is_duplicate[i] = (
                segment_bytes[start[i] : end[i]]
                == segment_bytes[start[i - 1] : end[i - 1]]
            )
        run_first = np.flatnonzero(~is_duplicate)
        run_last = run_first + np.diff(run_first, append=len(start)) - 1
        first_idx = np.append(run_first, run_first[run_last > run_first])
        last_idx = np.append(run_first, run_last[run_last > run_first])
        is_span = np.arange(len(first_idx)) >= len(run_first)
        return (
            scan_start + start[first_idx],
            scan_start + end[last_idx],
            (anchor - start)[first_idx],
            bucket[first_idx],
            is_span,
        )


def _join_piece_bytes(
    locations: DataFrame, rows: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Attach each piece's bytes as ``data``. Duplicate rows are capped at two copies, as salting cannot separate them."""
    location = struct("start", "end", "lead", "bucket", "frequency")
    locations_by_doc = scratch.keep(
        locations.groupBy("row").agg(collect_set(location).alias("places"))
    )
    candidate_docs = prefilter_rows(rows, locations_by_doc)
    distinct_docs = candidate_docs.groupBy("row").agg(
        first("data").alias("data"), least(count("*"), lit(2)).alias("copies")
    )
    doc_pieces = arrays_zip(
        col("places").alias("place"),
        spans.extract_span_texts(col("data"), col("places")).alias("data"),
    )
    replicated_pieces = flatten(array_repeat(doc_pieces, col("copies").cast("int")))
    pieces = distinct_docs.join(locations_by_doc, "row").select(
        "row", inline(replicated_pieces)
    )
    return pieces.select("row", "place.*", col("data").cast("binary"))


def _search(pieces: DataFrame, length: int, next_width: int) -> DataFrame:
    """Return the repeated spans within each bucket, plus the pieces that skewed buckets forward to the next round."""
    schema = StructType.fromDDL(f"{_PIECE_LOCATION_SCHEMA}, data binary")
    arrow_schema = to_arrow_schema(schema)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            for columns in _search_block(block, length, next_width):
                yield to_record_batch(columns, arrow_schema)

    num_salts = ceil(col("frequency") / PIECES_PER_BUCKET)
    salted_key = xxhash64("bucket", pmod(xxhash64("row", "start"), num_salts)).alias(
        "share"
    )
    salted_df = pieces.select(
        salted_key, "row", "start", "lead", "data", (num_salts > 1).alias("crowded")
    )
    return (
        salted_df.repartition("share")
        .sortWithinPartitions("share")
        .mapInArrow(search_partition, schema)
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted pieces into blocks of about ``PIECES_PER_BLOCK`` rows without splitting a salted key (``share``)."""
    buffer = None
    for batch in batches:
        for start in range(0, len(batch), PIECES_PER_BLOCK):
            batch_slice = batch.slice(start, PIECES_PER_BLOCK)
            buffer = (
                batch_slice
                if buffer is None
                else pa.concat_batches([buffer, batch_slice])
            )
            if last_group_start := find_run_starts(buffer["share"].to_numpy())[-1]:
                yield buffer[:last_group_start]
                buffer = buffer[last_group_start:]
    if buffer is not None:
        yield buffer


def _search_block(
    block: pa.RecordBatch, length: int, next_width: int
) -> Iterator[list]:
    pieces = to_python_list(block["data"])
    start = block["start"].to_numpy()
    anchor_offsets = block["lead"].to_numpy()
    is_repeated, is_first = _compare_windows(pieces, anchor_offsets, length)

    repeated_idx, min_dist, max_dist = _find_flag_extents(is_repeated)
    anchor = (start + anchor_offsets)[repeated_idx]
    nulls = pa.nulls(len(repeated_idx))
    yield [
        block["row"].take(repeated_idx),
        anchor - max_dist,
        anchor - min_dist + length,
        nulls,
        nulls,
        nulls,
    ]

    skewed_idx = np.flatnonzero(block["crowded"].to_numpy(zero_copy_only=False))
    for base_dist in range(0, is_first.shape[1] if len(skewed_idx) else 0, next_width):
        selected_idx, min_dist, max_dist = _find_flag_extents(
            is_first[skewed_idx, base_dist : base_dist + next_width]
        )
        piece_idx = skewed_idx[selected_idx]
        begin, end = (
            anchor_offsets[piece_idx] - base_dist - max_dist,
            anchor_offsets[piece_idx] - base_dist - min_dist + length,
        )
        subpieces = [
            pieces[i][low:high]
            for i, low, high in zip(piece_idx.tolist(), begin.tolist(), end.tolist())
        ]
        # Rebucket by the bytes shared by all windows in this range of distances from the anchor.
        kgrams = (
            subpiece[offset : offset + length - next_width + 1]
            for subpiece, offset in zip(subpieces, max_dist.tolist())
        )
        buckets = np.array(
            [xxhash.xxh3_64_intdigest(kgram, base_dist) for kgram in kgrams], np.uint64
        ).view(np.int64)
        yield [
            block["row"].take(piece_idx),
            start[piece_idx] + begin,
            start[piece_idx] + end,
            base_dist + max_dist,
            buckets,
            subpieces,
        ]


def _compare_windows(
    pieces: list[bytes], anchor_offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Flag the windows that have a duplicate, and the first window in each group of equal windows.

    Both result matrices are indexed by piece and by the distance from the window's start to the anchor.
    """
    suffix_order, suffix_lcp = sort_suffixes(
        [piece[offset:] for piece, offset in zip(pieces, anchor_offsets.tolist())]
    )
    prefix_order, prefix_lcp = sort_suffixes(
        [piece[:offset][::-1] for piece, offset in zip(pieces, anchor_offsets.tolist())]
    )
    prefix_rank = np.argsort(prefix_order)[suffix_order]
    max_dist = anchor_offsets[suffix_order]
    min_dist = max_dist + length - np.fromiter(map(len, pieces), np.int64)[suffix_order]

    is_repeated, is_first = np.zeros((2, len(pieces), anchor_offsets.max() + 1), bool)
    for distance in range(min_dist.min(), max_dist.max() + 1):
        active_idx = np.flatnonzero((min_dist <= distance) & (distance <= max_dist))
        suffix_group = np.cumsum(suffix_lcp < length - distance)[active_idx]
        prefix_group = np.cumsum(prefix_lcp < distance)[prefix_rank[active_idx]]
        group_ids = suffix_group * (len(pieces) + 1) + prefix_group
        order = np.argsort(group_ids, kind="stable")
        group_starts = find_run_starts(group_ids[order])
        piece_idx = suffix_order[active_idx[order]]
        group_sizes = np.diff(group_starts, append=len(order))
        is_repeated[piece_idx, distance] = np.repeat(group_sizes > 1, group_sizes)
        is_first[piece_idx[group_starts], distance] = True
    return is_repeated, is_first


def _find_flag_extents(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of rows with any flag set, and the first and last flagged column of each."""
    row_idx = np.flatnonzero(flags.any(axis=1))
    return (
        row_idx,
        flags[row_idx].argmax(axis=1),
        flags.shape[1] - 1 - flags[row_idx, ::-1].argmax(axis=1),
    )
