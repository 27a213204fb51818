"""Threshold-based classification metrics and losses.

Every function takes rows with a 0/1 ``label`` and a ``probability``, and reports results grouped by the ``by`` columns.
A missing probability defaults to 0.5, and a row is predicted positive strictly above the threshold.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    rint,
    row_number,
    sequence,
    struct,
    when,
)

from gangway.functions.losses import LABEL_SMOOTHING, cross_entropy_loss, focal
from gangway.functions.numeric import (
    DECISION_THRESHOLD,
    clip,
    fill_null_or_nan,
    ratio,
    threshold,
)

DEFAULT_PROBABILITY = 0.5
EPSILON = 1e-7


def prepare_scores(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the ``by`` columns, ``label`` and ``probability`` from labelled rows, filling missing probabilities."""
    probability = fill_null_or_nan("probability", DEFAULT_PROBABILITY)
    return scored.filter("label IS NOT NULL").select(
        *by, "label", probability.alias("probability")
    )


def confusion_conditions(label: Column, prediction: Column) -> dict[str, Column]:
    """Return a predicate for each confusion matrix cell; none is true for a null label."""
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return {
        name: label.eqNullSafe(actual) & (prediction == predicted)
        for name, (actual, predicted) in cells.items()
    }


def confusion_counts(
    scored: DataFrame, by: Sequence[str] = (), cutoff: float = DECISION_THRESHOLD
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group."""
    conditions = confusion_conditions(col("label"), threshold("probability", cutoff))
    return (
        prepare_scores(scored, by)
        .groupBy(*by)
        .agg(*(count_if(cond).alias(name) for name, cond in conditions.items()))
    )


def accuracy(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the row count ``n`` and the fraction of correct predictions."""
    counts = confusion_counts(scored, by).withColumn("n", expr("tp + fp + fn + tn"))
    return counts.select(*by, "n", expr("try_divide(tp + tn, n) AS accuracy"))


def confusion_matrix(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return four ``(actual, predicted, n)`` rows per group, including zero counts."""
    stack_expr = (
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n)"
    )
    return confusion_counts(scored, by).select(*by, expr(stack_expr))


def precision_recall_f1(
    scored: DataFrame, by: Sequence[str] = (), epsilon: float = EPSILON
) -> DataFrame:
    """Compute positive-class precision, recall and F1. ``epsilon`` in each denominator makes undefined ratios zero."""
    precision = col("tp") / (expr("tp + fp") + epsilon)
    recall = col("tp") / (expr("tp + fn") + epsilon)
    f1 = 2 * precision * recall / (precision + recall + epsilon)
    counts = confusion_counts(scored, by)
    return counts.select(
        *by, precision.alias("precision"), recall.alias("recall"), f1.alias("f1")
    )


def classification_report(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report precision, recall, F1 and support per observed or predicted class, plus macro and weighted averages."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    row_count = tp + fp + fn + tn
    negative = _ClassScores.of(tn, fn, fp)
    positive = _ClassScores.of(tp, fp, fn)

    def average_scores(
        negative_weight: Column, positive_weight: Column
    ) -> _ClassScores:
        total = negative_weight + positive_weight
        pairs = zip(negative.scores, positive.scores)
        return _ClassScores(
            [ratio(a * negative_weight + b * positive_weight, total) for a, b in pairs],
            row_count,
            row_count > 0,
        )

    entries = {
        "0": negative,
        "1": positive,
        "macro avg": average_scores(
            negative.occurs.cast("int"), positive.occurs.cast("int")
        ),
        "weighted avg": average_scores(negative.support, positive.support),
    }
    report = inline(
        array(*(scores.as_struct(name) for name, scores in entries.items()))
    )
    counts = confusion_counts(scored, by)
    return (
        counts.select(*by, report, ratio(tp + tn, row_count).alias("accuracy"))
        .filter("occurs")
        .drop("occurs")
    )


class _ClassScores(NamedTuple):
    """One row of the classification report: precision, recall and F1, each 0 where undefined."""

    scores: Sequence[Column]
    support: Column
    occurs: Column

    @classmethod
    def of(cls, tp: Column, fp: Column, fn: Column) -> "_ClassScores":
        predicted, actual = tp + fp, tp + fn
        scores = [
            ratio(tp, predicted),
            ratio(tp, actual),
            ratio(2 * tp, predicted + actual),
        ]
        return cls(
            [coalesce(score, lit(0.0)) for score in scores],
            actual,
            predicted + actual > 0,
        )

    def as_struct(self, entry: str) -> Column:
        names = ("entry", "precision", "recall", "f1", "support", "occurs")
        values = (lit(entry), *self.scores, self.support, self.occurs)
        return struct(*(value.alias(name) for name, value in zip(names, values)))


def log_loss(
    scored: DataFrame, by: Sequence[str] = (), smoothing: float = LABEL_SMOOTHING
) -> DataFrame:
    """Compute the row count ``n`` and the mean cross-entropy with label smoothing."""
    return _mean_loss(
        scored, by, cross_entropy_loss("label", "probability", smoothing), "log_loss"
    )


def focal_loss(
    scored: DataFrame, by: Sequence[str] = (), gamma: float = 2.0, alpha: float = 0.25
) -> DataFrame:
    """Compute the row count ``n`` and the mean focal loss."""
    return _mean_loss(
        scored, by, focal("label", "probability", gamma, alpha), "focal_loss"
    )


def _mean_loss(
    scored: DataFrame, by: Sequence[str], loss: Column, name: str
) -> DataFrame:
    return (
        prepare_scores(scored, by)
        .groupBy(*by)
        .agg(count("*").alias("n"), avg(loss).alias(name))
    )


def threshold_sweep(
    scored: DataFrame, by: Sequence[str] = (), steps: int = 100
) -> DataFrame:
    """Compute confusion counts, accuracy and F1 at each threshold ``step / steps`` in (0, 1); flag the most accurate.

    Each row is counted once, in the highest step it exceeds; cumulative sums then give the counts at every threshold.
    """
    counts = _counts_by_threshold(scored, by, steps)
    group_window = Window.partitionBy(*by)
    cumulative_window = group_window.orderBy(desc("step"))
    positives = col("positives")
    negatives = col("negatives")
    confusion_df = counts.select(
        *by,
        "step",
        (col("step") / steps).alias("threshold"),
        F.sum(positives).over(cumulative_window).alias("tp"),
        F.sum(negatives).over(cumulative_window).alias("fp"),
        (
            F.sum(positives).over(group_window)
            - F.sum(positives).over(cumulative_window)
        ).alias("fn"),
        (
            F.sum(negatives).over(group_window)
            - F.sum(negatives).over(cumulative_window)
        ).alias("tn"),
    )
    return confusion_df.filter("step > 0").withColumns(
        {
            "accuracy": expr("try_divide(tp + tn, tp + fp + fn + tn)"),
            "f1": expr("coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0)"),
            "is_best": row_number().over(
                group_window.orderBy(expr("tp + tn").desc(), "step")
            )
            == 1,
        }
    )


def _counts_by_threshold(scored: DataFrame, by: Sequence[str], steps: int) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and step (from 0), binning rows by the highest step exceeded."""
    probability = col("probability")
    nearest_step = rint(probability * steps)
    exceeded_step = when(probability > nearest_step / steps, nearest_step).otherwise(
        nearest_step - 1
    )
    sparse_counts = (
        prepare_scores(scored, by)
        .groupBy(*by, clip(exceeded_step, 0, steps - 1).alias("exceeded"))
        .agg(
            expr("count_if(label = 1) AS positives"),
            expr("count_if(label = 0) AS negatives"),
        )
    )
    # The collected list is bounded: at most one entry per step, regardless of group size.
    entries = collect_list(
        struct(col("exceeded").cast("int"), struct("positives", "negatives"))
    )
    counts_by_step = sparse_counts.groupBy(*by).agg(
        map_from_entries(entries).alias("by_step")
    )
    all_steps = counts_by_step.withColumn(
        "step", explode(sequence(lit(0), lit(steps - 1)))
    )
    filled_counts = (
        expr(f"coalesce(by_step[step].{name}, 0) AS {name}")
        for name in ("positives", "negatives")
    )
    return all_steps.select(*by, "step", *filled_counts)
