"""Column expressions for arrays of byte ranges. A span is a zero-based, half-open (``start``, ``end``) struct."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it for each element."""
    return transform(array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    Uses recursive doubling because appending one element at a time takes quadratic time.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(merge(acc[i - stride], x))
        )

    def scan(items: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(items) + 1))), items, scan_step
        )

    return bind_once(values, scan)


def make_span(start: Column, end: Column) -> Column:
    """Build a span struct from ``start`` and ``end`` offsets."""
    return struct(start.cast("bigint").alias("start"), end.cast("bigint").alias("end"))


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return array().cast(SPANS_SCHEMA)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into a sorted array of disjoint spans."""

    def build_merged_spans(sorted_spans: Column, max_ends: Column) -> Column:
        opening_spans = F.filter(
            sorted_spans,
            lambda span, i: coalesce(span["start"] > get(max_ends, i - 1), lit(True)),
        )
        ends = F.filter(
            max_ends,
            lambda end, i: coalesce(get(sorted_spans, i + 1)["start"] > end, lit(True)),
        )
        return zip_with(
            opening_spans, ends, lambda span, end: make_span(span["start"], end)
        )

    def merge_sorted(sorted_spans: Column) -> Column:
        return bind_once(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: build_merged_spans(sorted_spans, max_ends),
        )

    return bind_once(sort_array(spans), merge_sorted)


def total_length(spans: Column) -> Column:
    """Sum the byte lengths of ``spans``."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the substring of ``text`` covered by each span."""
    return bind_once(
        text.cast("binary"),
        lambda data: transform(
            spans, lambda span: _part(data, span["start"], span["end"])
        ),
    )


def remove_span_bytes(text: Column, spans: Column) -> Column:
    """Return the bytes of ``text`` outside the sorted, disjoint ``spans``. The result may not be valid UTF-8."""
    return _remove_spans(text, spans, _part).cast("binary")


def remove_span_text(text: Column, spans: Column) -> Column:
    """Remove the sorted, disjoint ``spans`` from ``text``. Partially covered characters are removed entirely."""

    def slice_whole_chars(data: Column, start: Column, end: Column) -> Column:
        return _part(
            data,
            _snap_to_char_boundary(data, start, +1),
            _snap_to_char_boundary(data, end, -1),
        )

    return _remove_spans(text, spans, slice_whole_chars)


def _remove_spans(
    text: Column, spans: Column, slice_func: Callable[[Column, Column, Column], Column]
) -> Column:
    def concat_gaps(data: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(length(data)))
        return array_join(
            zip_with(starts, ends, lambda start, end: slice_func(data, start, end)), ""
        )

    return bind_once(text.cast("binary"), concat_gaps)


def _part(data: Column, start: Column, end: Column) -> Column:
    return substr(data, start + 1, greatest(end - start, lit(0))).cast("string")


def _snap_to_char_boundary(data: Column, position: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary in the given direction. A character has at most four bytes."""
    boundary = position + 3 * direction
    for step in (2, 1, 0):
        candidate = position + step * direction
        is_continuation_byte = substr(data, candidate + 1, lit(1)).between(
            lit(b"\x80"), lit(b"\xbf")
        )
        boundary = when(is_continuation_byte, boundary).otherwise(candidate)
    return boundary
