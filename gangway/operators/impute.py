"""Missing value imputation. Null and NaN both count as missing, and non-missing values are never modified."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, desc, isnull, lit, rint

from gangway.functions.columns import as_column
from gangway.functions.numeric import fill_null_or_nan, nan_to_null
from gangway.operators.frames import float_columns, nans_to_nulls
from gangway.operators.lookup import Lookup, join_lookups
from gangway.operators.neighbours import find_nearest_donors
from gangway.operators.quantiles import MEDIAN, group_medians, quantiles
from gangway.persistence import PersistableModel


def impute_constant(df: DataFrame, columns: Sequence[str], value: Any) -> DataFrame:
    """Fill missing values in ``columns`` with a constant."""
    float_cols = float_columns(df)
    cleaned_cols = {
        name: nan_to_null(name) if name in float_cols else as_column(name)
        for name in columns
    }
    return df.withColumns(
        {name: coalesce(column, lit(value)) for name, column in cleaned_cols.items()}
    )


def most_frequent(df: DataFrame, column: str) -> Any:
    """Return the most frequent non-missing value (the smallest on ties), or ``None`` if there is none."""
    counts = (
        nans_to_nulls(df.select(as_column(column).alias("value")))
        .dropna()
        .groupBy("value")
        .count()
    )
    mode_row = counts.orderBy(desc("count"), "value").first()
    return None if mode_row is None else mode_row["value"]


def impute_mode(df: DataFrame, column: str) -> DataFrame:
    """Fill missing values in ``column`` with its mode."""
    return impute_constant(df, [column], most_frequent(df, column))


@dataclass
class Medians(PersistableModel):
    """Exact medians fitted on one DataFrame and used to impute missing values in any DataFrame."""

    values: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Medians":
        """Compute the median of each column's non-missing values."""
        return cls(
            {
                name: median
                for name, (median,) in quantiles(df, columns, [MEDIAN]).items()
            }
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                name: fill_null_or_nan(name, median)
                for name, median in self.values.items()
            }
        )


def group_median_lookup(df: DataFrame, column: str, by: Sequence[str]) -> Lookup:
    """Build a lookup of the ``group_median`` of ``column`` per group, excluding rows with a missing group key."""
    return Lookup.build(
        group_medians(df.dropna(subset=list(by)), column, by, "group_median"), by
    )


def impute_group_median(
    df: DataFrame, key: str, column: str, by: Sequence[str]
) -> DataFrame:
    """Fill missing values in ``column`` with the exact median of the row's group, also added as ``group_median``."""
    joined = join_lookups(df, group_median_lookup(df, column, by), row_key=key)
    return joined.withColumn(column, coalesce(nan_to_null(column), "group_median"))


def build_knn_lookup(
    df: DataFrame,
    key: str,
    target: str,
    cells: Sequence[str],
    axis: str,
    k: int = 5,
    with_donors: bool = False,
) -> Lookup:
    """Build a lookup of ``estimate``, and optionally ``donor_ids``, for rows where ``target`` is missing.

    See ``find_nearest_donors``. A row that shares no coordinate with any donor falls back to the global mean.
    """
    estimates = find_nearest_donors(df, key, target, cells, axis, k)
    if not with_donors:
        estimates = estimates.drop("donor_ids")
    sum_exprs = {"unanswered": isnull("estimate").cast("int")}
    lookup = Lookup.build(
        estimates, [*cells, axis], sum_exprs, needed=nan_to_null(target).isNull()
    )
    if not lookup.sums["unanswered"]:
        return lookup
    mean = df.agg(avg(nan_to_null(target))).first()[0]
    return replace(lookup, table=impute_constant(lookup.table, ["estimate"], mean))


def impute_knn(
    df: DataFrame,
    key: str,
    target: str,
    cells: Sequence[str],
    axis: str,
    k: int = 5,
    axis_step: float | None = None,
) -> DataFrame:
    """Impute ``target`` from the ``k`` nearest neighbours. ``donor_ids`` lists their keys; null for non-imputed rows.

    ``axis_step`` trades accuracy for speed by rounding the axis first. The search then scales with the range of the
    axis rather than the row count, and differences along the axis are off by at most one step.
    """
    position = (
        nan_to_null(axis)
        if axis_step is None
        else rint(nan_to_null(axis) / axis_step) * axis_step
    )
    prepared_df = nans_to_nulls(df).withColumn("_position", position)
    joined = join_lookups(
        prepared_df,
        build_knn_lookup(
            prepared_df, key, target, cells, "_position", k, with_donors=True
        ),
        row_key=key,
    )
    return joined.withColumn(target, coalesce(as_column(target), "estimate")).drop(
        "estimate", "_position"
    )
