"""DataFrame helpers for column selection, validation, renaming, unions and unpivoting."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, stack
from pyspark.sql.types import DoubleType, FloatType

from gangway.functions.categories import as_level
from gangway.functions.columns import NamedColumns, as_column, resolve_named_columns
from gangway.functions.numeric import nan_to_null


def require_columns(
    df: DataFrame, required: Iterable[str], description: str = "the table"
) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from ``df``."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(
            f"{description} lacks the column(s) {', '.join(missing)}; it has {', '.join(df.columns)}"
        )


def float_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns, which can contain NaN."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns({name: nan_to_null(name) for name in float_columns(df)})


def index_range(spark: SparkSession, count: int, name: str) -> DataFrame:
    """Return the indices 0 to ``count - 1``, used to give features with no values a row in an aggregation."""
    return spark.range(count, numPartitions=1).select(col("id").cast("int").alias(name))


def drop_raw_columns(
    df: DataFrame, key: str, label: str, columns: Iterable[str]
) -> DataFrame:
    """Drop the given raw columns, ignoring any that do not exist. The key and label are never dropped."""
    return df.drop(*(name for name in columns if name not in (key, label)))


def make_names_unique(names: Iterable[str]) -> list[str]:
    """Suffix duplicate names with ``~2``, ``~3``, etc. Matching is case-insensitive, like Spark's column resolution."""
    unique_names: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.casefold() in unique_names:
            suffix += 1
            candidate = f"{name}~{suffix}"
        unique_names[candidate.casefold()] = candidate
    return list(unique_names.values())


def rename_features(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by exact, case-sensitive match in ``mapping``. Unmapped columns keep their names."""
    return df.toDF(*make_names_unique(mapping.get(name, name) for name in df.columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(**tables: DataFrame) -> DataFrame:
    """Union the tables, adding a leading ``source`` column with each row's table name."""
    return union_all(
        df.select(lit(name).alias("source"), "*") for name, df in tables.items()
    )


def unpivot_dimensions(
    df: DataFrame, dimensions: NamedColumns, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one ``(*keep, dimension, level)`` row per input row and dimension. Nulls map to ``missing``."""
    columns = resolve_named_columns(dimensions)
    aliases = {name: f"_level_{index}" for index, name in enumerate(columns)}
    # Compute the levels in a separate projection, since Spark does not eliminate common subexpressions in a generator.
    levels = df.select(
        *map(as_column, keep),
        *(as_level(columns[name]).alias(aliases[name]) for name in columns),
    )
    stack_args = [
        arg for name, alias in aliases.items() for arg in (lit(name), col(alias))
    ]
    return levels.select(
        *map(as_column, keep),
        stack(lit(len(columns)), *stack_args).alias("dimension", "level"),
    )


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows ordered by ``key``."""
    return df.orderBy(key).limit(n)
