"""Per-class Gaussian kernel density estimation (KDE) for numeric features.

Each class's bandwidth follows Scott's rule. Its curve extends three bandwidths beyond its min and max and integrates to
the class's share of the feature's values. Classes with fewer than two distinct values are omitted.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from gangway.functions.columns import NamedColumns
from gangway.operators.summaries import (
    BINARY_LABEL_ERROR,
    Histogram,
    feature_values,
    compute_moments,
    with_feature_names,
)
from gangway.runtime import broadcast_at_most

GRID_POINTS = 200
GRID_PADDING_BANDWIDTHS = 3
# Beyond this many bandwidths a kernel is below 1e-36 of its peak, far below the minimum reported density.
KERNEL_CUTOFF_BANDWIDTHS = 13
MIN_DENSITY = 1e-12
# Binning values at 1/64 of a bandwidth changes any kernel within the cutoff by at most 0.6%.
CELLS_PER_BANDWIDTH = 64

_CURVE_KEYS = ["feature", "label"]


def class_density(histogram: Histogram, num_points: int = GRID_POINTS) -> DataFrame:
    """Compute ``(feature, label, point_no, x, density)`` from exact kernel sums over the distinct values."""
    kde_params = _kde_parameters(histogram.moments(), len(histogram.names), num_points)
    return with_feature_names(
        _kernel_sums(histogram.counts, kde_params, num_points), histogram.names
    )


def approx_class_density(
    df: DataFrame, features: NamedColumns, label: str, num_points: int = GRID_POINTS
) -> DataFrame:
    """Approximate ``class_density`` by binning values before the shuffle instead of building an exact histogram."""
    values = feature_values(df, features, label)
    kde_params = _kde_parameters(compute_moments(values), len(features), num_points)
    binned_df = (
        values.join(kde_params, _CURVE_KEYS)
        .groupBy(
            *_CURVE_KEYS,
            expr(f"floor((value - start) / h * {CELLS_PER_BANDWIDTH}) AS cell"),
        )
        .agg(avg("value").alias("value"), count("*").alias("n"))
    )
    return with_feature_names(_kernel_sums(binned_df, kde_params, num_points), features)


def _kde_parameters(
    moments: DataFrame, num_features: int, num_points: int
) -> DataFrame:
    """Compute each curve's bandwidth ``h``, grid and normalising row count.

    The result has at most two rows per feature and is marked for broadcast.
    """
    kde_params = (
        moments.withColumn("rows", F.sum("n").over(Window.partitionBy("feature")))
        .filter("low < high")
        .selectExpr("*", "sqrt(variance * n / (n - 1)) * pow(n, -0.2D) AS h")
        .selectExpr(
            *_CURVE_KEYS,
            "rows",
            "h",
            f"low - {GRID_PADDING_BANDWIDTHS} * h AS start",
            f"(high - low + {2 * GRID_PADDING_BANDWIDTHS} * h) / {num_points - 1} AS spacing",
        )
    )
    return broadcast_at_most(kde_params, 2 * num_features, BINARY_LABEL_ERROR)


def _kernel_sums(
    histogram: DataFrame, kde_params: DataFrame, num_points: int
) -> DataFrame:
    """Sum the kernel contributions at each grid point. Points beyond every kernel's cutoff get zero density."""
    first_point = f"greatest(int(floor((value - {KERNEL_CUTOFF_BANDWIDTHS} * h - start) / spacing)), 0)"
    last_point = f"least(int(ceil((value + {KERNEL_CUTOFF_BANDWIDTHS} * h - start) / spacing)), {num_points - 1})"
    kernel = f"n * exp(-pow((start + point * spacing - value) / h, 2) / 2) / (h * {math.sqrt(2 * math.pi)}D * rows)"
    contributions = (
        histogram.join(kde_params, _CURVE_KEYS)
        .selectExpr("*", f"explode(sequence({first_point}, {last_point})) AS point")
        .selectExpr(*_CURVE_KEYS, "point", f"{kernel} AS density")
    )
    zero_grid = kde_params.selectExpr(
        *_CURVE_KEYS,
        f"explode(sequence(0, {num_points - 1})) AS point",
        "0D AS density",
    )
    sums = (
        contributions.unionByName(zero_grid)
        .groupBy(*_CURVE_KEYS, "point")
        .agg(F.sum("density").alias("density"))
    )
    return sums.join(kde_params, _CURVE_KEYS).selectExpr(
        *_CURVE_KEYS,
        "point + 1 AS point_no",
        "start + point * spacing AS x",
        f"if(density < {MIN_DENSITY}, 0D, density) AS density",
    )
