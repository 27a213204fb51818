"""Queries that evaluate holdout scores from previous cross-validation runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from gangway.operators import curves, metrics
from gangway.operators.frames import unpivot_dimensions
from gangway.operators.ranking import rank_by_score
from gangway.operators.training_logs import best_epochs
from gangway.sources.tables import KEY, LABEL, read_table

RUN_KEYS = ("run_id",)
RUN_FOLD_KEYS = ("run_id", "fold")


def fold_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute confusion counts, accuracy, and exact ROC AUC and PR AUC for each fold."""
    return curves.evaluate(_read_holdout_scores(spark, tables), RUN_FOLD_KEYS)


def cv_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise each run with the mean and standard deviation of fold accuracy, and mean ROC AUC and PR AUC."""
    return curves.cv_summary(fold_metrics(spark, tables), RUN_KEYS)


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Count the passengers in each fold by actual and predicted label."""
    return metrics.confusion_matrix(_read_holdout_scores(spark, tables), RUN_FOLD_KEYS)


def classification_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support for each fold, with macro and weighted averages."""
    return metrics.classification_report(
        _read_holdout_scores(spark, tables), RUN_FOLD_KEYS
    )


def precision_recall_f1(spark: SparkSession, tables: str) -> DataFrame:
    """Compute positive-class precision, recall and F1 for each fold, guarding against division by zero."""
    return metrics.precision_recall_f1(
        _read_holdout_scores(spark, tables), RUN_FOLD_KEYS
    )


def pooled_curve_areas(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact ROC AUC and PR AUC over each run's pooled folds, and rank the runs by ROC AUC."""
    pooled_df = curves.evaluate(_read_holdout_scores(spark, tables), RUN_KEYS)
    rank = rank_by_score("roc_auc", tie_break="run_id").alias("place")
    return pooled_df.select(
        *RUN_KEYS, "n", expr("tp + fn AS survivors"), "roc_auc", "pr_auc", rank
    )


def pr_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the full precision-recall curve for each fold, with one point per distinct score."""
    return curves.pr_curve(_read_holdout_scores(spark, tables), RUN_FOLD_KEYS)


def approx_roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate ROC AUC for each fold in a single scan, using 200 thresholds."""
    return curves.approx_roc_auc(
        _read_holdout_scores(spark, tables), RUN_FOLD_KEYS
    ).withColumnRenamed("positives", "survivors")


def smoothed_log_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Compute cross-entropy with label smoothing (the training objective) for each fold."""
    return metrics.log_loss(_read_holdout_scores(spark, tables), RUN_FOLD_KEYS)


def focal_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Compute focal loss, which down-weights easy examples, for each fold."""
    return metrics.focal_loss(_read_holdout_scores(spark, tables), RUN_FOLD_KEYS)


def threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate decision thresholds from 0.01 to 0.99 and flag the most accurate one for each run."""
    return metrics.threshold_sweep(_read_holdout_scores(spark, tables), RUN_KEYS)


def segment_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each run's observed and predicted survival rates, accuracy and ROC AUC by class, sex and port."""
    scored_df = _read_holdout_scores(spark, tables).join(
        read_table(spark, tables, "passengers_past"), KEY, "left"
    )
    unpivoted_df = unpivot_dimensions(
        scored_df,
        ["pclass", "sex", "embarked"],
        keep=[*RUN_KEYS, "label", "probability"],
    )
    segment_keys = [*RUN_KEYS, "dimension", "level"]
    return curves.evaluate(unpivoted_df, segment_keys).selectExpr(
        *segment_keys,
        "n",
        "(tp + fn) / n AS observed_rate",
        "(tp + fp) / n AS predicted_rate",
        "accuracy",
        "roc_auc"
    )


def overfitting_report(spark: SparkSession, tables: str) -> DataFrame:
    """Measure overfitting as the gap between each model's best-epoch training accuracy and its holdout accuracy."""
    accuracy_df = metrics.accuracy(_read_holdout_scores(spark, tables), RUN_FOLD_KEYS)
    models_df = accuracy_df.join(
        best_epochs(read_table(spark, tables, "training_logs")),
        list(RUN_FOLD_KEYS),
        "left",
    )
    report_df = models_df.withColumn(
        "accuracy_gap", col("train_accuracy") - col("accuracy")
    )
    return report_df.withColumnRenamed("accuracy", "held_out_accuracy")


def _read_holdout_scores(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "holdout_scores").withColumnRenamed(LABEL, "label")
