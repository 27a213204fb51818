"""Outcome rates per level of multiple columns, computed in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    expr,
    lit,
    posexplode,
    when,
)

from gangway.functions.columns import NamedColumns, as_column, resolve_named_columns
from gangway.functions.numeric import ratio
from gangway.operators.frames import unpivot_dimensions, union_with_source
from gangway.operators.summaries import Histogram, with_feature_names
from gangway.runtime import run_in_parallel


def segment_rates(df: DataFrame, dimensions: NamedColumns, label: str) -> DataFrame:
    """Return ``(dimension, level, n, positives, rate)`` per segment. Nulls are grouped under the level ``missing``."""
    counts = (
        unpivot_dimensions(df, dimensions, [label])
        .groupBy("dimension", "level")
        .agg(count("*").alias("n"), F.sum(label).alias("positives"))
    )
    return counts.withColumn("rate", ratio("positives", "n"))


def crosstab_percent(df: DataFrame, features: NamedColumns, label: str) -> DataFrame:
    """Return ``(feature, level, n, negative_percent, positive_percent)`` for each distinct non-null value."""
    string_values = array(
        *(column.cast("string") for column in resolve_named_columns(features).values())
    ).cast("array<string>")
    unpivoted = df.select(
        posexplode(string_values).alias("feature", "value"),
        as_column(label).alias("label"),
    )
    return _to_class_percentages(unpivoted.dropna().withColumn("n", lit(1)), features)


def histogram_crosstab(
    histogram: Histogram, candidates: Sequence[str], below: int, n: int
) -> DataFrame:
    """Compute ``crosstab_percent`` for the first ``n`` candidates with fewer than ``below`` distinct histogram values."""
    distinct_counts = dict(
        histogram.counts.groupBy("feature").agg(count_distinct("value")).collect()
    )
    selected = [
        name
        for name in candidates
        if distinct_counts.get(histogram.names.index(name), 0) < below
    ][:n]
    int_value = col("value").try_cast("bigint")
    level = when(int_value == col("value"), int_value.cast("string")).otherwise(
        col("value").cast("string")
    )
    return _to_class_percentages(
        histogram.only(selected).counts.withColumn("value", level), selected
    )


def _to_class_percentages(counts: DataFrame, features: NamedColumns) -> DataFrame:
    percentages = counts.groupBy("feature", col("value").alias("level")).agg(
        expr("sum(n) AS n"),
        expr("100D * sum(n * (1 - label)) / sum(n) AS negative_percent"),
        expr("100D * sum(n * label) / sum(n) AS positive_percent"),
    )
    return with_feature_names(percentages, features)


def level_coverage(
    train: DataFrame, score: DataFrame, columns: NamedColumns
) -> DataFrame:
    """Return each level's row count and share in both tables. ``unseen`` flags levels absent from training."""
    train_total, score_total = run_in_parallel(
        train.sparkSession, train.count, score.count
    )
    levels = union_with_source(
        train=unpivot_dimensions(train, columns),
        score=unpivot_dimensions(score, columns),
    )
    counts = levels.groupBy(col("dimension").alias("column_name"), "level").agg(
        expr("count_if(source = 'train') AS train_rows"),
        expr("count_if(source = 'score') AS score_rows"),
    )
    return counts.withColumns(
        {
            "train_share": ratio("train_rows", lit(train_total)),
            "score_share": ratio("score_rows", lit(score_total)),
            "unseen": col("train_rows") == 0,
        }
    )


def compare_rates(
    predicted: DataFrame, observed: DataFrame, dimensions: NamedColumns, label: str
) -> DataFrame:
    """Compare the mean ``prediction`` with the mean observed label per level, reporting the difference as ``gap``."""
    levels = union_with_source(
        predicted=unpivot_dimensions(predicted, dimensions, ["prediction"]),
        observed=unpivot_dimensions(observed, dimensions, [label]),
    )
    rates = levels.groupBy("dimension", "level").agg(
        count("prediction").alias("scored_rows"),
        avg("prediction").alias("predicted_rate"),
        count(label).alias("train_rows"),
        avg(label).alias("observed_rate"),
    )
    return rates.withColumn("gap", col("predicted_rate") - col("observed_rate"))
