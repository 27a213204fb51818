"""Streaming ingestion of passenger CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gangway.runtime import create_small_df, store
from gangway.sources import files, manifests
from gangway.sources.tables import to_ddl
from gangway.streaming.runner import for_each_batch

_COUNT_COLUMNS = ("lines", "skipped_lines", "good_lines", "bad_lines")


def load_manifests(
    lines_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> DataFrame:
    """Append to the ``passengers``, ``quarantine`` and ``accounts`` tables, and return the line counts per file.

    The tables are partitioned by ``batch``. A replayed batch overwrites its own partitions, keeping them consistent.
    """
    spark = lines_df.sparkSession
    counts_path = f"{folder}/accounts"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition = f"batch={batch_id}"
        loaded = manifests.load_manifests(batch_df, folder, partition)
        store(
            manifests.count_lines_by_status(batch_df, loaded),
            f"{counts_path}/{partition}",
        )

    for_each_batch(lines_df, write_batch, folder, trigger_interval)
    schema = to_ddl(dict.fromkeys(["file_id", *_COUNT_COLUMNS], "bigint"))
    counts_df = (
        spark.read.schema(schema).parquet(counts_path)
        if files.exists(spark, counts_path)
        else create_small_df(spark, [], schema)
    )
    return counts_df.groupBy("file_id").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
