"""Ensembling of predicted probabilities from multiple models.

Scores have the schema ``(key, model_id, probability)`` and are deduplicated. Probabilities are averaged before
thresholding, and a single missing probability makes the result for that key null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    avg,
    col,
    collect_set,
    count,
    count_if,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    rint,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    when,
    zip_with,
)

from gangway.functions.columns import ColumnLike, as_column
from gangway.functions.numeric import (
    DECISION_THRESHOLD,
    nan_to_null,
    double_array_literal,
    ratio,
    threshold,
)
from gangway.operators.lookup import Lookup, join_lookups
from gangway.runtime import create_small_df

UNCERTAINTY_THRESHOLD = 0.15
CONSERVATIVE_THRESHOLD = 0.6
WEIGHTED_THRESHOLD = 0.3
PROBABILITY_BIN_EDGES = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)
# Spark uses codegen for an unrolled sum, but interprets a higher-order function over an array.
MAX_UNROLLED_MEMBERS = 16


def member_scores() -> Column:
    """Aggregate into ``scores``, a sorted array of one ``(model_id, probability)`` per model, with NaN as null.

    Duplicates are removed before the shuffle, so the array size depends on the ensemble size, not the rows per key.
    """
    score = struct("model_id", nan_to_null("probability").alias("probability"))
    return sort_array(collect_set(when(isnotnull("model_id"), score))).alias("scores")


def member_mean(probabilities: ColumnLike) -> Column:
    """Return the mean of an array of member probabilities, or null if it is empty or contains a null."""
    probs = as_column(probabilities)
    return _stabilize_mean(
        ratio(_total(probs), size(probs)), array_min(probs), array_max(probs)
    )


def weighted_member_mean(
    probabilities: ColumnLike, weights: Column | Sequence[float]
) -> Column:
    """Compute ``member_mean`` with one weight per member. The result is also null if the weights sum to 0."""
    probs = as_column(probabilities)
    weights = weights if isinstance(weights, Column) else double_array_literal(weights)
    mean = ratio(
        _total(zip_with(probs, weights, lambda p, weight: p * weight)), _total(weights)
    )
    return _stabilize_mean(mean, array_min(probs), array_max(probs))


def unrolled_member_mean(probabilities: ColumnLike, weights: Sequence[float]) -> Column:
    """Unroll ``weighted_member_mean`` for codegen. Every array must have exactly one probability per weight."""
    if len(weights) > MAX_UNROLLED_MEMBERS:
        return weighted_member_mean(probabilities, weights)
    probs = as_column(probabilities)
    weight_cols = [lit(float(weight)) for weight in weights]
    weighted_sum = sum(
        (
            get(probs, index) * weight_col
            for index, weight_col in enumerate(weight_cols)
        ),
        lit(0.0),
    )
    return _stabilize_mean(
        ratio(weighted_sum, sum(weight_cols, lit(0.0))),
        array_min(probs),
        array_max(probs),
    )


def member_stddev(probabilities: ColumnLike) -> Column:
    """Return the population standard deviation of a probability array, or null if it is empty or contains a null."""
    probs = as_column(probabilities)
    # Compute the mean outside the lambda, or Spark would re-evaluate it for every element.
    means = array_repeat(ratio(_total(probs), size(probs)), size(probs))
    return sqrt(
        ratio(
            _total(zip_with(probs, means, lambda p, mean: (p - mean) ** 2)), size(probs)
        )
    )


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _stabilize_mean(mean: Column, min_value: Column, max_value: Column) -> Column:
    """Round off floating-point summation error so that row order cannot push the mean across a threshold."""
    return when(mean.isNotNull() & (min_value == max_value), min_value).otherwise(
        rint(mean * 1e15) / 1e15
    )


def ensemble_predict(
    scores: DataFrame, key: str, cutoff: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return the ``members`` count, mean ``probability``, ``uncertainty`` and ``prediction`` for each key.

    ``uncertainty`` is the population standard deviation of the member probabilities.
    """
    probs = col("scores.probability")
    ensemble_df = (
        scores.groupBy(key)
        .agg(member_scores())
        .select(
            key,
            size(probs).alias("members"),
            member_mean(probs).alias("probability"),
            member_stddev(probs).alias("uncertainty"),
        )
    )
    return ensemble_df.withColumn("prediction", threshold("probability", cutoff))


def ensemble_uncertainty(
    scores: DataFrame,
    key: str,
    max_stddev: float = UNCERTAINTY_THRESHOLD,
    cutoff: float = CONSERVATIVE_THRESHOLD,
) -> DataFrame:
    """Run ``ensemble_predict`` and flag rows as ``uncertain`` where ``uncertainty`` exceeds ``max_stddev``."""
    return ensemble_predict(scores, key, cutoff).withColumn(
        "uncertain", threshold("uncertainty", max_stddev) == 1
    )


def ensemble_weighted(
    scores: DataFrame, key: str, weights: DataFrame, cutoff: float = WEIGHTED_THRESHOLD
) -> DataFrame:
    """Predict from a weighted mean using a ``(model_id, weight)`` table. Unlisted models default to weight 1."""
    weighted = join_lookups(
        scores,
        Lookup.build(weights, ["model_id"], defaults={"weight": lit(1.0)}),
        row_key=key,
    )
    score = struct(
        "model_id", nan_to_null("probability").alias("probability"), "weight"
    )
    ensemble_df = (
        weighted.groupBy(key)
        .agg(sort_array(collect_set(score)).alias("scores"))
        .select(
            key,
            size("scores").alias("members"),
            _total(col("scores.weight")).alias("weight_sum"),
            weighted_member_mean(col("scores.probability"), col("scores.weight")).alias(
                "probability"
            ),
        )
    )
    return ensemble_df.withColumn("prediction", threshold("probability", cutoff))


def compare_with_members(
    scores: DataFrame, key: str, labels_df: DataFrame, label: str
) -> DataFrame:
    """Return each model's accuracy, the ensemble's accuracy and their agreement rate on that model's labelled rows."""
    labelled_df = (
        scores.groupBy(key).agg(member_scores()).join(labels_df.select(key, label), key)
    )
    predictions = labelled_df.withColumn(
        "ensemble", threshold(member_mean(col("scores.probability")))
    )
    exploded_df = predictions.select(as_column(label), "ensemble", inline("scores"))
    member_pred = threshold("probability")
    ensemble_pred = col("ensemble")
    actual = as_column(label)
    return exploded_df.groupBy("model_id").agg(
        count("*").alias("n"),
        avg((member_pred == actual).cast("int")).alias("member_accuracy"),
        avg((ensemble_pred == actual).cast("int")).alias("ensemble_accuracy"),
        avg((member_pred == ensemble_pred).cast("int")).alias("agreement"),
    )


def prediction_summary(
    predictions: DataFrame, prediction_col: str = "prediction"
) -> DataFrame:
    """Return a single row with the ``total`` row count, the predicted ``positives`` and the ``positive_rate``."""
    return predictions.agg(*_prediction_counts(prediction_col))


def probability_summary(
    predictions: DataFrame, max_stddev: float = UNCERTAINTY_THRESHOLD
) -> DataFrame:
    """Return ``prediction_summary`` for ``ensemble_predict`` output, plus uncertainty and probability statistics."""
    is_uncertain = threshold("uncertainty", max_stddev)
    return predictions.agg(
        *_prediction_counts("prediction"),
        expr("count_if(probability IS NULL) AS undefined"),
        count_if(is_uncertain == 1).alias("uncertain"),
        avg(is_uncertain).alias("uncertain_rate"),
        avg("probability").alias("mean_probability"),
        stddev_pop("probability").alias("std_probability"),
        F.min("probability").alias("min_probability"),
        F.max("probability").alias("max_probability"),
    )


def _prediction_counts(prediction_col: str) -> list[Column]:
    positives = count_if(as_column(prediction_col) == 1)
    return [
        count("*").alias("total"),
        positives.alias("positives"),
        avg(prediction_col).alias("positive_rate"),
    ]


def probability_histogram(
    predictions: DataFrame, edges: Sequence[float] = PROBABILITY_BIN_EDGES
) -> DataFrame:
    """Return the count ``n`` and ``share`` of all rows in each probability bin ``[lower, upper)``.

    The last bin includes its upper edge, and empty bins are retained.
    """
    probability = nan_to_null("probability")
    lower_edge_count = sum((probability >= edge).cast("int") for edge in edges[:-1])
    bin_index = when(probability.between(edges[0], edges[-1]), lower_edge_count)
    bins = create_small_df(
        predictions.sparkSession,
        [
            (index, lower, upper, 0)
            for index, (lower, upper) in enumerate(zip(edges, edges[1:]), 1)
        ],
        "band int, lower_edge double, upper_edge double, n bigint",
    )
    counts = (
        bins.unionByName(
            predictions.select(bin_index.alias("band"), lit(1).alias("n")),
            allowMissingColumns=True,
        )
        .groupBy("band")
        .agg(
            F.max("lower_edge").alias("lower_edge"),
            F.max("upper_edge").alias("upper_edge"),
            F.sum("n").alias("n"),
        )
    )
    return counts.withColumn(
        "share", ratio("n", F.sum("n").over(Window.partitionBy()))
    ).filter("band IS NOT NULL")
