"""Helpers for joining results onto documents, safe against column name collisions and non-unique keys."""

import uuid
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    inline,
    length,
    lit,
    lower,
    make_valid_utf8,
    md5,
    octet_length,
    translate,
    unhex,
    when,
    xxhash64,
)

from gangway.functions.columns import ColumnLike, as_column
from gangway.operators.lookup import Lookup


def sanitize_text(column: ColumnLike) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(column), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z in ``text``. ``lower`` is much faster, but is only correct for pure ASCII input."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def row_fingerprint(key: ColumnLike, text: ColumnLike) -> Column:
    """Return a 16-byte document hash that works with null or non-unique keys. Only duplicate rows share a hash."""
    encoded_key = coalesce(F.hex(as_column(key).cast("string")), lit("null"))
    return unhex(md5(concat(encoded_key, lit(" "), sanitize_text(text))))


def prefilter_rows(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the rows of ``df`` whose ``row`` fingerprint is in ``keys_df``.

    Uses a semi join on hashed fingerprints if they are small enough to broadcast; otherwise returns ``df`` unfiltered.
    """
    hash_lookup = Lookup.build(
        keys_df.select(xxhash64("row").alias("row_hash")), ["row_hash"]
    )
    if not hash_lookup.fits_broadcast:
        return df
    return df.join(
        broadcast(hash_lookup.table), xxhash64("row") == col("row_hash"), "semi"
    )


def literal_table(
    spark: SparkSession, rows: Sequence[tuple], *column_names: str
) -> DataFrame:
    """Build a DataFrame from a small number of literal rows."""
    literals = array(*(F.struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(inline(literals)).toDF(*column_names)


def unique_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the given fields of ``struct`` as top-level columns, replacing existing columns of the same name."""
    struct_col = unique_column_name()
    return (
        df.withColumn(struct_col, struct)
        .withColumns({name: col(struct_col)[name] for name in field_names})
        .drop(struct_col)
    )


def with_lookup_columns(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df`` by matching its first column to ``key``, and add its remaining columns to ``df``.

    Existing columns of the same name are replaced. Pass a materialized ``lookup_df`` so that adaptive query execution
    can split skewed partitions, which it does not do when the join is fed directly by an aggregation.
    """
    key_col, *value_cols = lookup_df.columns
    left_key = unique_column_name()
    right_key = unique_column_name()
    struct_col = unique_column_name()
    right_df = lookup_df.select(
        col(key_col).alias(right_key), F.struct(*value_cols).alias(struct_col)
    )
    joined_df = df.withColumn(left_key, key).join(
        right_df, col(left_key) == col(right_key), "left"
    )
    return with_struct_fields(joined_df, col(struct_col), value_cols).drop(
        left_key, right_key, struct_col
    )
