"""Load and validate raw passenger CSV files that may contain malformed lines.

Spark's CSV reader silently repairs invalid quoting, accepts numbers such as ``1e3`` and cannot report line numbers.
This module validates each line with regular expressions, so invalid lines can be quarantined with their location and
a reason. Input rows are ``(file_id, line_no, labelled, line_text)``; a record never spans multiple lines.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    col,
    concat,
    count,
    count_if,
    expr,
    first,
    get,
    inline,
    isnull,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    struct,
    substring,
    transform,
    when,
)

from gangway.functions.numeric import finite_or_null
from gangway.operators.frames import union_with_source
from gangway.operators.lookup import Lookup, join_lookups
from gangway.runtime import run_in_parallel, repartition_if_needed, store
from gangway.sources.passengers import CSV_HEADER
from gangway.sources.tables import (
    KEY,
    LABEL,
    LABELLED_PASSENGERS,
    PASSENGER_RECORD,
    PASSENGERS,
)

SKIPPED, GOOD, BAD = "skipped", "good", "bad"

# One RFC 4180 field, quoted or unquoted. Possessive quantifiers keep matching linear in the field length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_NEXT_FIELD_PATTERN = rf"\G({_FIELD_PATTERN}),"
# Fields guaranteed to be valid for each type, such as empty fields and unquoted numbers too short to overflow.
_SIMPLE_FIELD_PATTERNS = {
    "int": "(?:-?[0-9]{1,9})?",
    "bigint": "(?:-?[0-9]{1,18})?",
    "double": r"(?:-?[0-9]{1,18}(?:\.[0-9]+)?)?",
    "string": _FIELD_PATTERN,
}
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_SAFE_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_HEADER_PREFIX = f"{CSV_HEADER[KEY]},"


class LoadedManifests(NamedTuple):
    """The output tables of ``load_manifests``."""

    passengers: DataFrame
    quarantine: DataFrame


def read_manifest_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with LF or CRLF endings as one row per line. ``file_id`` is a hash of the added ``file_path``.

    Large files are read in multiple splits. A line number is the position within the split plus the line count of
    earlier splits, so the text itself is never shuffled. The scan is materialized first, because a second scan may be
    split differently after the cluster loses or gains an executor.
    """
    scanned_df = spark.read.text(path, lineSep="\n").select(
        col("value").alias("line_text"),
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
    )
    lines_df = store(scanned_df)
    split_stats_df = lines_df.groupBy("file_path", "split").agg(
        count("*").alias("lines"),
        F.min("serial").alias("first_serial"),
        min_by(
            col("line_text").startswith(f"{_HEADER_PREFIX}{CSV_HEADER[LABEL]},"),
            "serial",
        ).alias("has_label"),
    )
    file_window = Window.partitionBy("file_path").orderBy("split")
    offset = F.sum("lines").over(file_window) - col("lines") - col("first_serial") + 1
    is_labelled = first("has_label").over(file_window)
    offsets_df = split_stats_df.select(
        "file_path", "split", offset.alias("shift"), is_labelled.alias("labelled")
    )
    joined_df = join_lookups(
        lines_df, Lookup.build(offsets_df, ["file_path", "split"]), row_key="serial"
    )
    return joined_df.selectExpr(
        "xxhash64(file_path) AS file_id",
        "serial + shift AS line_no",
        "labelled",
        "line_text",
        "file_path",
    )


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate each line, adding the typed passenger columns, a failure ``reason`` and a ``status``."""
    is_labelled = col("labelled")
    positions = {KEY: lit(0), LABEL: when(is_labelled, 1)}
    positions |= {
        name: is_labelled.cast("int") + pos
        for pos, name in enumerate(PASSENGER_RECORD, 1)
    }

    df = _split_fields(lines_df)
    df = _add_columns_without_inlining(
        df, {f"written_{name}": get("fields", pos) for name, pos in positions.items()}
    )
    df = _add_columns_without_inlining(
        df, {f"raw_{name}": _unquote(col(f"written_{name}")) for name in positions}
    )
    raw_fields = {name: col(f"raw_{name}") for name in positions}
    df = _add_columns_without_inlining(
        df,
        {
            name: _parse_field(raw_fields[name], dtype)
            for name, dtype in LABELLED_PASSENGERS.items()
        },
    )

    is_skipped = isnull("text") | col("text").startswith(_HEADER_PREFIX)
    status = when(is_skipped, SKIPPED).when(isnull("reason"), GOOD).otherwise(BAD)
    df = df.withColumn("reason", _first_validation_error(raw_fields)).withColumn(
        "status", status
    )
    return df.select(*lines_df.columns, *LABELLED_PASSENGERS, "reason", "status")


def _first_validation_error(raw_fields: Mapping[str, Column]) -> Column:
    """Return a line's first validation error given its unquoted fields, or null if the line is valid."""
    is_labelled = col("labelled")
    expected_field_count = when(is_labelled, len(LABELLED_PASSENGERS)).otherwise(
        len(PASSENGERS)
    )
    error = (
        when(isnull("fields"), "wrong quoting")
        .when(size("fields") != expected_field_count, "wrong number of fields")
        .when(raw_fields[KEY] == "", f"{KEY} is empty")
        .when(is_labelled & ~raw_fields[LABEL].isin("0", "1"), f"{LABEL} is not 0 or 1")
    )
    for name, dtype in PASSENGERS.items():
        if dtype != "string":
            error = error.when(
                (raw_fields[name] != "") & isnull(name), f"{name} does not fit {dtype}"
            )
    return error


def select_valid_records(lines_df: DataFrame) -> DataFrame:
    """Return the valid, typed records with their file ID and line number. Duplicates are preserved."""
    return (
        classify_lines(lines_df)
        .filter(col("status") == GOOD)
        .select("file_id", "line_no", *LABELLED_PASSENGERS)
    )


def bad_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that fail validation, with their file, line number, text and reason."""
    file_columns = [
        name for name in ("file_id", "file_path") if name in lines_df.columns
    ]
    candidates_df = classify_lines(lines_df.filter(~_is_valid_fast_path()))
    return candidates_df.filter(col("status") == BAD).select(
        *file_columns, "line_no", "line_text", "reason"
    )


def _is_valid_fast_path() -> Column:
    """Return a cheap regex check that accepts most valid lines without parsing, and never accepts an invalid one."""
    key_pattern = rf"\A(?!,){_SIMPLE_FIELD_PATTERNS[PASSENGERS[KEY]]}"
    record_pattern = (
        ",".join(_SIMPLE_FIELD_PATTERNS[dtype] for dtype in PASSENGER_RECORD.values())
        + r"\r?\z"
    )
    line = col("line_text")
    return when(
        col("labelled"), line.rlike(f"{key_pattern},[01],{record_pattern}")
    ).otherwise(line.rlike(f"{key_pattern},{record_pattern}"))


def load_manifests(
    lines_df: DataFrame, folder: str, partition: str | None = None
) -> LoadedManifests:
    """Write valid records to ``passengers`` and invalid lines to ``quarantine`` under ``folder``.

    Given a ``partition`` such as ``batch=3``, only that partition of each table is written and returned.
    """
    partition_suffix = f"/{partition}" if partition else ""
    passengers_df, quarantine_df = run_in_parallel(
        lines_df.sparkSession,
        lambda: store(
            select_valid_records(repartition_if_needed(lines_df)),
            f"{folder}/passengers{partition_suffix}",
        ),
        lambda: store(bad_lines(lines_df), f"{folder}/quarantine{partition_suffix}"),
    )
    return LoadedManifests(passengers_df, quarantine_df)


def count_lines_by_status(lines_df: DataFrame, loaded: LoadedManifests) -> DataFrame:
    """Count the total, skipped, good and bad lines per file by reconciling the input with the written tables."""
    tables = {"read": lines_df, GOOD: loaded.passengers, BAD: loaded.quarantine}
    total_count, good_count, bad_count = (
        count_if(col("source") == name) for name in tables
    )
    return (
        union_with_source(**{name: df.select("file_id") for name, df in tables.items()})
        .groupBy("file_id")
        .agg(
            total_count.alias("lines"),
            (total_count - good_count - bad_count).alias("skipped_lines"),
            good_count.alias("good_lines"),
            bad_count.alias("bad_lines"),
        )
    )


def infer_schemas(lines_df: DataFrame) -> DataFrame:
    """Infer each file's schema, returning the name, narrowest compatible type and empty count of every column.

    A line counts as a record if it differs from the file's first line and has the same number of fields. As in
    dataframe libraries, integer columns with missing values are inferred as doubles.
    """
    headers_df = _split_fields(lines_df.filter("line_no = 1")).filter(
        "fields IS NOT NULL"
    )
    header_lookup = Lookup.build(
        headers_df.selectExpr("file_id", "text AS header", "fields AS names"),
        ["file_id"],
    )
    fields = when(expr("text != header AND size(fields) = size(names)"), col("fields"))
    records_df = _split_fields(
        join_lookups(repartition_if_needed(lines_df), header_lookup, row_key="line_no")
    )
    value = col("value")
    values_df = records_df.select("file_id", posexplode(fields).alias("place", "value"))
    values_df = values_df.withColumn("value", _unquote(value))
    column_stats_df = values_df.groupBy("file_id", "place").agg(
        count("*").alias("records"),
        count_if(value == "").alias("empty_fields"),
        bool_and(value.rlike(_SAFE_INTEGER_PATTERN)).alias("whole"),
        bool_and((value == "") | value.rlike(_DECIMAL_PATTERN)).alias("numeric"),
    )
    column_names = transform("names", _unquote)
    header_columns_df = header_lookup.table.select(
        "file_id", posexplode(column_names).alias("place", "column_name")
    )
    return header_columns_df.join(
        column_stats_df, ["file_id", "place"], "left"
    ).selectExpr(
        "file_id",
        "place + 1 AS field_no",
        "column_name",
        "CASE WHEN whole THEN 'bigint' WHEN numeric THEN 'double' ELSE 'string' END AS inferred_type",
        "coalesce(records, 0) AS records",
        "coalesce(empty_fields, 0) AS empty_fields",
    )


def _split_fields(lines_df: DataFrame) -> DataFrame:
    """Add ``text`` (null for an empty line) and its ``fields`` with quotes intact (null unless all the text parses)."""
    line = col("line_text")
    text = col("text")
    matches = col("found")
    trimmed = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    df = _add_columns_without_inlining(
        lines_df, {"text": when(~line.isin("", "\r"), trimmed)}
    )
    df = _add_columns_without_inlining(
        df,
        {
            "found": regexp_extract_all(
                concat(text, lit(",")), lit(_NEXT_FIELD_PATTERN), 1
            )
        },
    )
    df = _add_columns_without_inlining(
        df, {"fields": when(array_join(matches, ",") == text, matches)}
    )
    return df.drop("found")


def _add_columns_without_inlining(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns via a single-row generator, as Spark would inline a plain projection into every downstream filter."""
    return df.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _parse_field(field: Column, dtype: str) -> Column:
    """Parse ``field`` as ``dtype``, returning null if it is empty or invalid for that type."""
    if dtype == "string":
        return nullif(field, lit(""))
    if dtype == "double":
        return when(
            field.rlike(_DECIMAL_PATTERN), finite_or_null(field.try_cast(dtype))
        )
    return when(field.rlike(_INTEGER_PATTERN), field.try_cast(dtype))
