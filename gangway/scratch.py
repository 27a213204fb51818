"""Scratch storage for intermediate tables that survive executor loss and are deleted when their operator finishes."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.runtime import new_scratch_path
from gangway.session import SHUFFLE_CLEANUP_SETTING
from gangway.sources import files


class ScratchFolder:
    """A unique folder for intermediate tables inside the cluster's shared folder."""

    def __init__(self, spark: SparkSession) -> None:
        self.folder = new_scratch_path(spark, "scratch")
        self._numbers = count()

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back to truncate its lineage."""
        path = f"{self.folder}/{next(self._numbers)}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def shared(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows with a duplicate ``key``, adding the key's count as ``frequency``. Scans ``df`` twice.

        Counts are partially aggregated before the shuffle, and adaptive query execution handles skewed join keys.
        """
        counts = (
            df.groupBy(key).agg(F.count("*").alias("frequency")).filter("frequency > 1")
        )
        return df.join(self.keep(counts), key)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchFolder]:
    """Yield a scratch folder that is deleted on exit. Results must be checkpointed or collected inside the block.

    Within the block, Spark deletes a query's shuffle files as soon as the query ends instead of deferring cleanup.
    """
    scratch = ScratchFolder(spark)
    try:
        with _shuffle_cleanup_enabled(spark):
            yield scratch
    finally:
        fs, hadoop_path = files.locate(spark, scratch.folder)
        fs.delete(hadoop_path, True)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup until the last active block exits. No-op if preconfigured, as in ``build_session``."""
    # Stored on the session, because module globals are serialised with every task whose code references this function.
    lock, active_blocks = vars(spark).setdefault("_scratch_blocks", (Lock(), []))
    with lock:
        if (
            overridden := bool(active_blocks)
            or spark.conf.get(SHUFFLE_CLEANUP_SETTING).lower() != "true"
        ):
            active_blocks.append(None)
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if overridden:
            with lock:
                active_blocks.pop()
                if not active_blocks:
                    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "false")
