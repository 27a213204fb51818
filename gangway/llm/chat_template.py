"""Render turns as a single training text with a loss mask, and parse it back, using only Spark built-ins."""

import operator
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    collect_list,
    concat,
    get,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from gangway.functions.columns import as_column
from gangway.llm import spans
from gangway.llm.rows import sanitize_text, with_struct_fields
from gangway.llm.spans import bind_once

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening``, role, ``separator``, text and ``closing``.

    Only texts of ``trained_role`` contribute to the loss. Within roles and texts, the markers and ``reserved`` strings
    are escaped with a backslash after their first character, and backslashes are doubled. This prevents a text from
    injecting another turn and keeps the encoding reversible.
    """

    opening: str = "<s>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<unk>",
        "<|endoftext|>",
    )
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        markers = (self.opening, self.separator, self.closing)
        if len(set(markers)) < 3 or any(
            len(control) < 2 or ESCAPE in control for control in self._controls
        ):
            raise ValueError(
                "markers must differ, and control strings have two or more characters and no backslash"
            )
        for marker in markers:
            for control in self._controls:
                if _can_overlap(marker, control) or _can_overlap(control, marker):
                    raise ValueError(
                        f"a text beside {marker!r} could complete {control!r}"
                    )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.opening, self.separator, self.closing, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape all control strings and backslashes in ``text``."""
        control_pattern = "|".join(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self._controls
        )
        return regexp_replace(text, rf"\\|{control_pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def format(self, conversations: DataFrame, turns: str = "turns") -> DataFrame:
        """Add the ``formatted`` text and ``loss_spans``, the byte range of each trained-role text within it.

        Null roles and texts are rendered as empty strings. An empty turn array gives an empty string, and a null array
        gives nulls. Runtime is roughly linear in conversation length. Rows are formatted independently, existing
        columns with these names are overwritten, and empty input gives empty output.
        """

        def escape_turn(turn: Column) -> Column:
            header = concat(
                lit(self.opening),
                self.escape(sanitize_text(turn["role"])),
                lit(self.separator),
            )
            body = self.escape(sanitize_text(turn["text"]))
            is_trained = turn["role"] == self.trained_role
            return struct(
                header.alias("head"), body.alias("body"), is_trained.alias("trained")
            )

        def get_loss_span(part: Column, turn_end: Column) -> Column:
            body_end = turn_end - len(self.closing.encode())
            return when(
                part["trained"],
                spans.make_span(body_end - octet_length(part["body"]), body_end),
            )

        def assemble(parts: Column) -> Column:
            rendered = transform(
                parts,
                lambda part: concat(part["head"], part["body"], lit(self.closing)),
            )
            end_offsets = spans.prefix_scan(
                transform(rendered, lambda turn: octet_length(turn)), operator.add
            )
            loss_spans = array_compact(zip_with(parts, end_offsets, get_loss_span))
            return struct(
                array_join(rendered, "").alias("formatted"),
                loss_spans.alias("loss_spans"),
            )

        assembled = bind_once(transform(as_column(turns), escape_turn), assemble)
        return with_struct_fields(conversations, assembled, ["formatted", "loss_spans"])

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted text back into its turns."""

        def parse_turn(parts: Column) -> Column:
            role = substr(get(parts, 0), lit(len(self.opening) + 1))
            return struct(
                self.unescape(role).alias("role"),
                self.unescape(get(parts, 1)).alias("text"),
            )

        rendered = array_remove(split(formatted, re.escape(self.closing)), "")
        return transform(
            rendered,
            lambda turn: bind_once(split(turn, re.escape(self.separator)), parse_turn),
        )

    def trained_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of each loss span."""
        return transform(
            spans.extract_span_texts(formatted, loss_spans),
            lambda text: self.unescape(text),
        )


def collect_turns(
    df: DataFrame,
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Aggregate one row per turn into one row per conversation, with columns ``key`` and ``turns``.

    Null roles and texts become empty strings. Turns are sorted by ``order`` with nulls last, then by role and text.
    Duplicate rows are kept as repeated turns, and rows with a null key form one conversation. Each conversation
    becomes a single training text, so it must fit in one row.
    """
    position = as_column(order)
    turn = struct(
        sanitize_text(role).alias("role"), sanitize_text(text).alias("text")
    ).alias("turn")
    sorted_turns = sort_array(
        collect_list(
            struct(position.isNull().alias("unplaced"), position.alias("place"), turn)
        )
    )
    return df.groupBy(as_column(key)).agg(sorted_turns["turn"].alias("turns"))


def _can_overlap(first: str, second: str) -> bool:
    """Return whether ``second`` is a proper substring of ``first`` or starts with a proper suffix of it."""
    return (first != second and second in first) or any(
        second.startswith(first[i:]) for i in range(1, len(first))
    )
