"""String extraction expressions. A failed match returns null rather than Spark's default empty string."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_extract,
    substring,
    substring_index,
    trim,
    when,
)

from gangway.functions.columns import ColumnLike, as_column, replace_where


def extract_token(column: ColumnLike, pattern: str) -> Column:
    """Extract the first capture group from the first match of ``pattern``."""
    token = regexp_extract(as_column(column), pattern, 1)
    return replace_where(token, token == "", None)


def extract_number(column: ColumnLike, pattern: str = "([0-9]+)") -> Column:
    """Extract the first digit sequence as the nearest double, so values that overflow 64 bits still parse."""
    return extract_token(column, pattern).try_cast("double")


def extract_prefix(column: ColumnLike, default: str) -> Column:
    """Extract the first sequence of ASCII letters, or return ``default`` if there is none."""
    return coalesce(extract_token(column, "([A-Za-z]+)"), lit(default))


def first_char(column: ColumnLike) -> Column:
    """Return the first character, without trimming whitespace."""
    return nullif(substring(as_column(column), 1, 1), lit(""))


def text_before(column: ColumnLike, separator: str) -> Column:
    """Return the trimmed text before the first separator, or null if there is no separator or the result is empty."""
    text = as_column(column)
    return when(
        text.contains(separator),
        nullif(trim(substring_index(text, separator, 1)), lit("")),
    )
