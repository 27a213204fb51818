"""Helpers for materialising intermediate results, running concurrent jobs and collecting with row limits."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gangway.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_SKETCH_TASKS = 10_000

# Scratch paths generated by ``store``, one list per active ``discarding_intermediates`` block.
_intermediate_paths: list[list[str]] = []


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Falls back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="gangway-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_sums(
    df: DataFrame, **summands: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Checkpoint ``df``, computing its row count (``rows``) and the sums of integer expressions in the same job."""
    sums = (
        coalesce(F.sum(expr), lit(0)).alias(name) for name, expr in summands.items()
    )
    observed = df.observe("sums", count("*").alias("rows"), *sums)
    checkpointed = checkpoint(observed)
    # Read the metrics directly: an ``Observation`` blocks on a listener event, which a busy cluster may drop.
    return checkpointed, json.loads(
        observed._jdf.queryExecution().observedMetrics().apply("sums").json()
    )


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet, by default to a new scratch path, and read it back.

    Prefer this to ``checkpoint`` for wide tables whose downstream scans benefit from column pruning.
    """
    spark = df.sparkSession
    if path is None:
        path = new_scratch_path(spark, "table")
        if _intermediate_paths:
            _intermediate_paths[-1].append(path)
    files.require_safe_to_overwrite(spark, path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``df`` for the duration of the block, so that Spark plans joins using its actual size."""
    df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that any thread wrote within the block by calling ``store`` without a path.

    Wrap the entire job, because DataFrames created inside the block may depend on those tables.
    """
    _intermediate_paths.append([])
    try:
        yield
    finally:
        for path in _intermediate_paths.pop():
            fs, hadoop_path = files.locate(spark, path)
            fs.delete(hadoop_path, True)


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent sequences of Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def collect_at_most(df: DataFrame, limit: int, error_message: str) -> list[Row]:
    """Collect ``df``, raising ``ValueError(error_message)`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(error_message)
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from small local data, such as fitted state. Uses Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def broadcast_at_most(df: DataFrame, limit: int, error_message: str) -> DataFrame:
    """Materialise ``df`` with a broadcast hint, raising ``ValueError`` if it has more than ``limit`` rows."""
    return create_small_df(
        df.sparkSession, collect_at_most(df, limit, error_message), df.schema
    ).hint("broadcast")


def coalesce_for_sketch(df: DataFrame) -> DataFrame:
    """Cap the partition count, because each partition produces a sketch and a single task merges them all."""
    return df.coalesce(MAX_SKETCH_TASKS)


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Rebalance ``df`` if its partition count would leave most cores idle, as with a single unsplittable file."""
    if 2 * df.rdd.getNumPartitions() > df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.hint("rebalance")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
