"""Helpers for resolving column references and building column expressions."""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, get, lit, when

ColumnLike = Column | str
# Either column names or a mapping from alias to expression.
NamedColumns = Sequence[str] | Mapping[str, ColumnLike]


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnLike) -> Column:
    """Return a ``Column`` unchanged, or resolve a name literally, even if it contains dots or backticks."""
    return col(quote_identifier(column)) if isinstance(column, str) else column


def resolve_named_columns(columns: NamedColumns) -> dict[str, Column]:
    """Map each name to its column expression, preserving order."""
    if isinstance(columns, Mapping):
        return {name: as_column(column) for name, column in columns.items()}
    return {name: as_column(name) for name in columns}


def replace_where(value: Column, condition: Column, replacement: Any) -> Column:
    """Replace non-null ``value`` with ``replacement`` where ``condition``, a predicate on ``value``, is true.

    Spark applies subexpression elimination across ``when`` branches only if the first condition uses the expression
    twice. The null check provides that second use, so expensive values such as regex matches are not recomputed.
    """
    return when(value.isNotNull() & condition, replacement).otherwise(value)


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal, passing it to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def name_at(names: Sequence[str], index: ColumnLike) -> Column:
    """Look up a name by zero-based index. Aggregating by index and adding names afterwards keeps hash keys short."""
    return get(string_array_literal(names), as_column(index))
