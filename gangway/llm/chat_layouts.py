"""Normalize chat and instruction records from various JSON layouts into canonical turns, using only Spark built-ins.

A record's schema fingerprint is the hash of its nested field paths. A catalog maps each distinct fingerprint to one of
the declared layouts, which locates the role and text fields. Supporting a new source only takes a layout declaration.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    isnull,
    length,
    lit,
    map_entries,
    md5,
    nullif,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from gangway.functions.columns import as_column
from gangway.llm.rows import unique_column_name, with_lookup_columns
from gangway.llm.spans import bind_once
from gangway.operators.lookup import broadcast_if_small

TURNS_SCHEMA = "array<struct<role: string, text: string>>"
# Deep enough for ``messages[].content[].text``. Deeper fields do not affect the fingerprint.
MAX_PATH_DEPTH = 5
# Spark's JSON parser rejects strings over 20 million characters, so longer ones are rewritten as an object of chunks.
LONGEST_STRING = 19_000_000
STRING_PARTS_KEY = "__parts__"

# The first pattern matches a JSON string or the text between two strings. The second matches a chunk of up to a
# million characters without splitting an escape sequence.
_JSON_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.?)*+"?|[^"]++'
_STRING_PART_PATTERN = (
    r"(?s)(?:[^\\]{1,1000}+|\\u[dD][89abAB]..\\u....|\\u....|\\.){1,1000}+"
)


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed role, whose text is read from ``path``.

    The field at ``extra``, if any, is appended after a blank line. An ``optional`` turn is omitted when its field is
    missing or null.
    """

    role: str
    path: str
    extra: str | None = None
    optional: bool = False

    def required(self) -> list[str]:
        """Return the field paths that a record must contain."""
        return [] if self.optional else [self.path]

    def extract(self, record: Column) -> Column:
        """Extract an array of at most one turn from ``record``."""
        main_text = _get_text(record, self.path)
        parts = [coalesce(main_text, lit(""))]
        if self.extra:
            parts.append(nullif(_get_text(record, self.extra), lit("")))
        turns = array(_make_turn(lit(self.role), concat_ws("\n\n", *parts)))
        return (
            when(main_text.isNull(), array()).otherwise(turns)
            if self.optional
            else turns
        )


@dataclass(frozen=True)
class TurnList:
    """An array of messages at ``path``, each with a ``role`` and a ``text`` field.

    ``aliases`` maps source roles to canonical ones. If the text is itself an array, the ``part`` fields of its
    elements are concatenated.
    """

    path: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)
    part: str = "text"

    def required(self) -> list[str]:
        """Return the field paths that a record must contain."""
        return [self.path, f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"]

    def extract(self, record: Column) -> Column:
        """Extract the array of turns from ``record``."""

        def to_turn(message: Column) -> Column:
            role = raw_role = _get_field(message, self.role, "string")
            for alias, canonical in self.aliases.items():
                role = when(raw_role == alias, canonical).otherwise(role)
            parts = _get_field(message, self.text, "array<variant>")
            joined_text = array_join(
                transform(parts, lambda part: _get_text(part, self.part)), ""
            )
            return _make_turn(
                role, coalesce(joined_text, _get_text(message, self.text))
            )

        return coalesce(
            transform(_get_field(record, self.path, "array<variant>"), to_turn), array()
        )


Layouts = Mapping[str, Sequence[Turn | TurnList]]

_SYSTEM_TURN = Turn("system", "system", optional=True)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}

# Layouts of widely used public chat and instruction datasets.
COMMON_LAYOUTS: Layouts = {
    "messages": [_SYSTEM_TURN, TurnList("messages", "role", "content")],
    "speakers": [
        _SYSTEM_TURN,
        TurnList("conversations", "from", "value", _ROLE_ALIASES),
    ],
    "contents": [TurnList("contents", "role", "parts", {"model": "assistant"})],
    "prompt_messages": [
        TurnList("prompt", "role", "content"),
        TurnList("completion", "role", "content"),
    ],
    "instruction_output": [
        _SYSTEM_TURN,
        Turn("user", "instruction", extra="input"),
        Turn("assistant", "output"),
    ],
    "instruction_response": [
        _SYSTEM_TURN,
        Turn("user", "instruction", extra="context"),
        Turn("assistant", "response"),
    ],
    "prompt_completion": [
        _SYSTEM_TURN,
        Turn("user", "prompt"),
        Turn("assistant", "completion"),
    ],
    "prompt_response": [
        _SYSTEM_TURN,
        Turn("user", "prompt"),
        Turn("assistant", "response"),
    ],
    "question_answer": [
        _SYSTEM_TURN,
        Turn("user", "question"),
        Turn("assistant", "answer"),
    ],
}


def parse_record(record: Column) -> Column:
    """Parse JSON into a variant, chunking oversized strings. Return null if it is invalid or exceeds 128 MiB."""

    def chunk_long_string(token: Column) -> Column:
        chunks = regexp_extract_all(
            substr(token, lit(2), length(token) - 2), lit(_STRING_PART_PATTERN), 0
        )
        rewritten = concat(
            lit(f'{{"{STRING_PARTS_KEY}": ["'), array_join(chunks, '", "'), lit('"]}')
        )
        return when(
            (octet_length(token) > LONGEST_STRING) & token.startswith('"'), rewritten
        ).otherwise(token)

    chunked_json = array_join(
        transform(
            regexp_extract_all(record, lit(_JSON_TOKEN_PATTERN), 0), chunk_long_string
        ),
        "",
    )
    return try_parse_json(
        when(octet_length(record) > LONGEST_STRING, chunked_json).otherwise(record)
    )


def extract_field_paths(record: Column) -> Column:
    """Return a variant's sorted, distinct field paths, such as ``$.messages[].role``, ignoring values and order."""

    def collect_paths(node: Column, path: Column, remaining_depth: int) -> Column:
        if remaining_depth == 0:
            return array(path)
        field_paths = transform(
            F.filter(
                map_entries(node.try_cast("map<string, variant>")),
                lambda entry: entry["key"] != STRING_PARTS_KEY,
            ),
            lambda entry: collect_paths(
                entry["value"],
                concat(path, lit("."), entry["key"]),
                remaining_depth - 1,
            ),
        )
        item_paths = transform(
            node.try_cast("array<variant>"),
            lambda item: collect_paths(
                item, concat(path, lit("[]")), remaining_depth - 1
            ),
        )
        return array_union(
            array(path), coalesce(flatten(field_paths), flatten(item_paths), array())
        )

    return bind_once(
        record, lambda root: sort_array(collect_paths(root, lit("$"), MAX_PATH_DEPTH))
    )


def build_schema_catalog(
    records: DataFrame, layouts: Layouts = COMMON_LAYOUTS, record: str = "record"
) -> DataFrame:
    """Return each schema ``fingerprint`` in the JSON column ``record``, with ``paths``, ``n_records`` and ``layout``.

    A layout matches if all its required paths are present. The match with the most required paths is selected, with
    ties broken by declaration order. ``layout`` is null if nothing matches, which shows the layouts left to declare.
    """
    record_count = count("*").alias("n_records")
    schemas = records.groupBy(
        extract_field_paths(parse_record(as_column(record))).alias("paths")
    ).agg(record_count)
    required_paths = {
        name: sorted({f"$.{path}" for spec in specs for path in spec.required()})
        for name, specs in layouts.items()
    }
    layout_matches = [
        when(size(array_except(lit(paths), "paths")) == 0, name)
        for name, paths in sorted(
            required_paths.items(), key=lambda entry: -len(entry[1])
        )
    ]
    layout = coalesce(*layout_matches, lit(None).cast("string")).alias("layout")
    return schemas.select(
        _schema_fingerprint(col("paths")).alias("fingerprint"),
        "paths",
        "n_records",
        layout,
    )


def normalize_turns(
    records: DataFrame, layouts: Layouts = COMMON_LAYOUTS, record: str = "record"
) -> DataFrame:
    """Add ``fingerprint``, ``layout``, ``turns`` (an array of ``role`` and ``text`` structs) and ``problem`` columns.

    Null roles and texts become empty strings, and a single text may be as large as its record. If a record is null,
    cannot be read by ``parse_record`` or matches no layout, ``layout`` and ``turns`` are null and ``problem`` gives the
    reason. All rows are preserved, existing columns with these names are overwritten, and empty input gives empty
    output.
    """
    catalog = broadcast_if_small(
        build_schema_catalog(records, layouts, record).select("fingerprint", "layout")
    )
    parsed_col = unique_column_name()
    parsed_df = records.withColumn(parsed_col, parse_record(as_column(record)))
    parsed_df = parsed_df.withColumn(
        "fingerprint", _schema_fingerprint(extract_field_paths(col(parsed_col)))
    )
    turns = lit(None).cast(TURNS_SCHEMA)
    for name, specs in layouts.items():
        extracted = concat(*(spec.extract(col(parsed_col)) for spec in specs))
        turns = when(col("layout") == name, extracted).otherwise(turns)
    error_reason = (
        when(as_column(record).isNull(), "no record")
        .when(isnull(parsed_col), "not JSON, or over 128 MiB")
        .when(isnull("layout"), "no layout fits")
    )
    joined_df = with_lookup_columns(parsed_df, col("fingerprint"), catalog)
    return joined_df.withColumns({"turns": turns, "problem": error_reason}).drop(
        parsed_col
    )


def _schema_fingerprint(paths: Column) -> Column:
    return md5(to_json(paths))


def _get_field(node: Column, path: str, kind: str) -> Column:
    return try_variant_get(node, f"$.{path}", kind)


def _get_text(node: Column, path: str) -> Column:
    return coalesce(
        array_join(_get_field(node, f"{path}.{STRING_PARTS_KEY}", "array<string>"), ""),
        _get_field(node, path, "string"),
    )


def _make_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )
