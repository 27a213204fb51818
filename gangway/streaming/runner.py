"""Helpers for reading Parquet streams, deduplicating them and running streaming queries."""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gangway.runtime import cached, create_small_df, store
from gangway.sources import files
from gangway.sources.tables import SCHEMAS, Schema, to_ddl, table_path

# Caps the micro-batch size when processing a backlog.
MAX_BYTES_PER_BATCH = 64 * 1024**3

# State grows with the number of keys, so keep it on disk in RocksDB, not on the heap, unless the session overrides it.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Read existing and newly arriving Parquet files at ``path`` as a stream with the given schema."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so convert a single file path to a glob.
        path = re.sub(r"(.)$", r"[\1]", path)
    # The default maxFileAge ignores files more than a week older than the newest one.
    return (
        spark.readStream.schema(to_ddl(schema))
        .options(maxFileAge="36500d", **rate_limit)
        .parquet(path)
    )


def read_table_stream(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table from ``folder`` as a stream, using its schema in ``SCHEMAS``."""
    return read_stream(spark, table_path(folder, table_name), SCHEMAS[table_name])


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on the non-null ``key``, regardless of how late duplicates arrive."""
    return deduplicate_locally(stream_df, key).dropDuplicates([key])


def deduplicate_locally(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on ``key`` within each Arrow batch of a few thousand rows.

    Streaming ``dropDuplicates`` shuffles every row, so without this step all rows of a hot key would go to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema)


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None = None,
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` with the new or updated rows of each micro-batch.

    A batch may be replayed after a restart. Without a ``trigger_interval`` such as ``"1 minute"``, this returns once
    all currently available data has been processed.
    """
    spark = stream_df.sparkSession
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        query = (
            writer.option("checkpointLocation", f"{folder}/progress")
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_table(
    stream_df: DataFrame,
    folder: str,
    table_name: str,
    trigger_interval: str | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Append each row exactly once to the Parquet table ``table_name`` under ``folder``, and return the table.

    ``transform`` receives each micro-batch as a static DataFrame, so its joins can detect and handle skewed keys per
    batch. The table is partitioned by ``batch``, and a replayed batch overwrites its own partition.
    """
    spark = stream_df.sparkSession
    path = f"{folder}/{table_name}"
    empty_df = transform(create_small_df(spark, [], stream_df.schema))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            store(transform(batch_df), f"{path}/batch={batch_id}")

    for_each_batch(stream_df, write_batch, folder, trigger_interval)
    return (
        spark.read.schema(empty_df.schema).parquet(path).drop("batch")
        if files.exists(spark, path)
        else empty_df
    )
