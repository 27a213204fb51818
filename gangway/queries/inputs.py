"""Shared query helpers for reading input tables and resolving the output folder."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gangway.operators.frames import union_with_source
from gangway.plans.features import TrainingData
from gangway.runtime import run_in_parallel, new_scratch_path
from gangway.sources import files
from gangway.sources.tables import read_table


def labelled(spark: SparkSession, tables: str) -> DataFrame:
    """Read the labelled passengers used for training."""
    return read_table(spark, tables, "passengers_train")


def unlabelled(spark: SparkSession, tables: str) -> DataFrame:
    """Read the unlabelled passengers to be scored."""
    return read_table(spark, tables, "passengers_score")


def load_training_data(spark: SparkSession, tables: str) -> TrainingData:
    """Return the labelled passengers with engineered features and a fitted encoder."""
    return TrainingData.prepare(labelled(spark, tables))


def apply_to_each_source(
    spark: SparkSession, tables: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each passenger table and union the results, with ``source`` set to train or score."""
    jobs = (partial(transform, read(spark, tables)) for read in (labelled, unlabelled))
    train_df, score_df = run_in_parallel(spark, *jobs)
    return union_with_source(train=train_df, score=score_df)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Claim and return the query's output folder, defaulting to a new scratch path in the cluster's shared folder."""
    return files.claim_output_folder(spark, output or new_scratch_path(spark, "output"))
