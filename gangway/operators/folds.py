"""Deterministic cross-validation folds and balanced class weights."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from gangway.functions.categories import map_values
from gangway.functions.columns import as_column
from gangway.operators.selection import order_statistics
from gangway.runtime import collect_at_most

FOLD = "fold"
DEFAULT_NUM_FOLDS = 5
SEED = 42
MAX_CLASSES = 1000


def assign_folds(
    df: DataFrame, key: str, folds: int = DEFAULT_NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold`` column by splitting rows evenly into ranges of a seeded hash of their unique key.

    Fold sizes differ by at most one, with the larger folds first. Assignment depends only on the seed and the set of
    keys. No rows are sorted or shuffled: once the boundaries are known, the fold is a pure function of the key.
    """
    if folds < 2:
        raise ValueError(f"at least two folds are needed, not {folds}")

    def boundary_ranks(row_count: int, _missing: int) -> list[int]:
        fold_size, remainder = divmod(row_count, folds)
        return [
            index * fold_size + min(index, remainder)
            for index in range(1, min(folds, row_count))
        ]

    key_hash = xxhash64(lit(seed).cast("bigint"), as_column(key))
    boundaries = order_statistics(df, {"draw": key_hash}, boundary_ranks)[
        "draw"
    ].at.values()
    return df.withColumn(
        FOLD,
        sum(((key_hash >= boundary).cast("int") for boundary in boundaries), lit(1)),
    )


def fold_split(df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation sets for the given fold."""
    return df.filter(col(FOLD) != fold), df.filter(col(FOLD) == fold)


def balanced_class_weights(df: DataFrame, label: str) -> dict[int, float]:
    """Weight each class by ``n_samples / (n_classes * class_count)`` so that all classes contribute equally."""
    counts_df = df.filter(as_column(label).isNotNull()).groupBy(label).count()
    class_counts = dict(
        collect_at_most(
            counts_df, MAX_CLASSES, f"{label} has too many values to be a class label"
        )
    )
    return class_weights_from_counts(class_counts)


def class_weights_from_counts(class_counts: Mapping[int, int]) -> dict[int, float]:
    """Compute ``balanced_class_weights`` from per-class row counts."""
    return {
        label: sum(class_counts.values()) / (len(class_counts) * count)
        for label, count in class_counts.items()
    }


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Add a ``weight`` column with each row's balanced class weight."""
    weights = balanced_class_weights(df, label)
    return df.withColumn(
        "weight", map_values(label, weights) if weights else lit(None).cast("double")
    )
