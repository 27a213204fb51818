"""Summaries of training histories stored as one ``epoch_values`` array per ``model_id`` and ``metric``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    isnotnull,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    struct,
    transform,
    when,
)

from gangway.functions.numeric import nan_to_null

VALIDATION_PREFIX = "val_"


def validation_weights(logs: DataFrame, metric: str = "val_accuracy") -> DataFrame:
    """Return ``(model_id, weight)``, where the weight is the model's maximum ``metric`` value, or 0 if it has none."""
    max_value = array_max(transform("epoch_values", lambda value: nan_to_null(value)))
    weight = coalesce(F.max(when(col("metric") == metric, max_value)), lit(0.0))
    return logs.groupBy("model_id").agg(weight.alias("weight"))


def learning_curves(logs: DataFrame) -> DataFrame:
    """Return ``loss``, ``accuracy`` and ``auc`` per model, epoch and split, to plot training against validation.

    Training libraries add a numeric suffix to repeated metrics, as in ``auc_2``; that suffix is ignored. If a model
    has several variants of a metric, the one whose name sorts first is used.
    """
    metrics = ("loss", "accuracy", "auc")
    base_name = regexp_extract(
        "metric", rf"\A(?:{VALIDATION_PREFIX})?({'|'.join(metrics)})(?:_[0-9]+)?\z", 1
    )
    split = when(col("metric").startswith(VALIDATION_PREFIX), "valid").otherwise(
        "train"
    )
    epochs = logs.filter(base_name != "").select(
        "*",
        base_name.alias("name"),
        split.alias("split"),
        posexplode("epoch_values").alias("place", "value"),
    )

    def pivot_metric(metric: str) -> Column:
        return min_by(
            nan_to_null("value"), when(col("name") == metric, col("metric"))
        ).alias(metric)

    epoch = (col("place") + 1).alias("epoch")
    return epochs.groupBy("model_id", "run_id", "fold", epoch, "split").agg(
        *map(pivot_metric, metrics)
    )


def best_epochs(logs: DataFrame) -> DataFrame:
    """Return each model's earliest epoch with the lowest validation loss, as selected by early stopping.

    The result includes ``best_epoch``, its loss and accuracy on both splits, and the number of ``epochs`` trained.
    Models with no logged validation loss are omitted.
    """
    metrics = {
        f"{split}_{metric}": F.max(when(col("split") == split, col(metric)))
        for metric in ("loss", "accuracy")
        for split in ("train", "valid")
    }
    model_keys = ("model_id", "run_id", "fold")
    epochs = (
        learning_curves(logs)
        .groupBy(*model_keys, "epoch")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    sort_key = when(isnotnull("valid_loss"), struct("valid_loss", "epoch"))
    best_epoch = min_by(struct(col("epoch").alias("best_epoch"), *metrics), sort_key)
    models = epochs.groupBy(*model_keys).agg(
        F.max("epoch").alias("epochs"), best_epoch.alias("best")
    )
    return models.filter("best IS NOT NULL").select(*model_keys, "epochs", "best.*")
