"""Streaming upserts into plain Parquet tables.

Each table is partitioned by ``bucket``, a hash of its key, and stores only current rows, so any Parquet reader can open
it. A micro-batch rewrites the affected partitions using dynamic partition overwrite. The new rows are staged first, so
a batch replayed after a crash republishes the same rows and never reads a partially written table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import IntegerType, StructField, StructType

from gangway.runtime import (
    run_in_parallel,
    get_shuffle_partitions,
    create_small_df,
    store,
)
from gangway.scratch import scratch_space
from gangway.sources import files
from gangway.streaming.runner import for_each_batch

BUCKET = "bucket"

_BUCKET_COUNT_FILE = "_buckets.json"


@dataclass(frozen=True)
class CurrentTable:
    """A hash-partitioned table ``name`` under a job's ``folder``, with one row per non-null ``key``."""

    spark: SparkSession
    folder: str
    name: str
    key: str
    schema: StructType
    buckets: int

    @classmethod
    def open(
        cls,
        folder: str,
        name: str,
        template_df: DataFrame,
        key: str,
        buckets: int | None = None,
    ) -> "CurrentTable":
        """Open or create a table with the schema of ``template_df``.

        ``buckets`` is fixed at creation and, like the state store, defaults to the number of shuffle partitions.
        """
        spark = template_df.sparkSession
        path = f"{folder}/{name}"
        files.require_safe_to_overwrite(
            spark, path, [f"{BUCKET}=*", _BUCKET_COUNT_FILE, ".spark-staging-*"]
        )
        if (
            num_buckets := files.read_json(spark, f"{path}/{_BUCKET_COUNT_FILE}")
        ) is None:
            files.write_json(
                spark,
                f"{path}/{_BUCKET_COUNT_FILE}",
                num_buckets := buckets or get_shuffle_partitions(spark),
            )
        return cls(
            spark, folder, name, key, template_df.schema.toNullable(), num_buckets
        )

    @property
    def path(self) -> str:
        """The path of the published table."""
        return f"{self.folder}/{self.name}"

    def start_with(self, initial_df: DataFrame) -> None:
        """Write the table's initial rows before the first batch, unless it is already initialized."""
        if not files.is_complete(self.spark, self.path):
            _write_buckets(self._dealt(initial_df), self.path, "dynamic")
            files.mark_complete(self.spark, self.path)

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to ``buckets`` through partition pruning."""
        df = self._load(self.path)
        return (df if buckets is None else df.filter(col(BUCKET).isin(buckets))).drop(
            BUCKET
        )

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the buckets that may contain the keys in ``df``."""
        return (
            [bucket for (bucket,) in df.select(self._bucket()).distinct().collect()]
            if self.buckets > 1
            else [0]
        )

    def upserted(self, updates_df: DataFrame) -> "Revision":
        """Build the revision that upserts ``updates_df``, which must have at most one row per key."""
        buckets = self.buckets_of(updates_df)
        return Revision(
            self,
            buckets,
            self.read(buckets)
            .join(updates_df, self.key, "anti")
            .unionByName(updates_df),
        )

    def stage(self, df: DataFrame) -> None:
        """Write the new contents of the affected buckets to the staging directory."""
        _write_buckets(self._dealt(df), self._staging, "static")

    def publish(self, buckets: Sequence[int]) -> None:
        """Overwrite ``buckets`` with their staged rows. This operation is idempotent."""
        _write_buckets(self._load(self._staging), self.path, "dynamic")
        staged_buckets = {
            int(path.rpartition("=")[2])
            for path in files.glob(self.spark, f"{self._staging}/{BUCKET}=*")
        }
        # Dynamic partition overwrite skips partitions that receive no rows, so clear those explicitly.
        for empty_bucket in set(buckets) - staged_buckets:
            store(
                create_small_df(self.spark, [], self.schema),
                f"{self.path}/{BUCKET}={empty_bucket}",
            )

    @property
    def _staging(self) -> str:
        return f"{self.folder}/staging/{self.name}"

    def _bucket(self) -> Column:
        return pmod(
            xxhash64(col(self.key).cast(self.schema[self.key].dataType)),
            lit(self.buckets),
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names, self._bucket().alias(BUCKET)).hint(
            "rebalance", BUCKET
        )

    def _load(self, path: str) -> DataFrame:
        return self.spark.read.schema(
            StructType([*self.schema, StructField(BUCKET, IntegerType())])
        ).parquet(path)


class Revision(NamedTuple):
    """The complete replacement ``rows`` for the ``buckets`` of a table that a batch affects."""

    table: CurrentTable
    buckets: list[int]
    rows: DataFrame


def apply_stream_updates(
    stream_df: DataFrame,
    tables: Sequence[CurrentTable],
    build_revisions: Callable[[DataFrame], Sequence[Revision]],
    trigger_interval: str | None = None,
) -> None:
    """Call ``build_revisions`` on each batch's updated rows and apply the result exactly once to a job's ``tables``."""
    spark = stream_df.sparkSession
    folder = tables[0].folder
    metadata_path = f"{folder}/staging/batch.json"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(spark) as scratch:
            # Consume the batch even if it is already staged, otherwise Spark will not commit its state.
            updates_df, metadata = scratch.keep(batch_df), files.read_json(
                spark, metadata_path
            )
            if metadata is None or metadata["batch"] != batch_id:
                revisions = build_revisions(updates_df)
                run_in_parallel(
                    spark, *(partial(table.stage, df) for table, _, df in revisions)
                )
                metadata = {
                    "batch": batch_id,
                    "buckets": {table.name: buckets for table, buckets, _ in revisions},
                }
                files.write_json(spark, metadata_path, metadata)
        run_in_parallel(
            spark,
            *(
                partial(table.publish, metadata["buckets"][table.name])
                for table in tables
            ),
        )

    for_each_batch(stream_df, process_batch, folder, trigger_interval)


def upsert_stream(
    stream_df: DataFrame, table: CurrentTable, trigger_interval: str | None = None
) -> DataFrame:
    """Upsert every row of the stream into ``table`` and return the table's contents."""
    apply_stream_updates(
        stream_df,
        [table],
        lambda updates_df: [table.upserted(updates_df)],
        trigger_interval,
    )
    return table.read()


class GroupTotals(NamedTuple):
    """Incrementally maintained sums per group, where members can change values or move between groups.

    An update subtracts the member's previous row and adds its new row, so groups never need a full recomputation.
    """

    members: CurrentTable
    totals: CurrentTable

    @classmethod
    def open(
        cls,
        folder: str,
        name: str,
        template_df: DataFrame,
        key: str,
        group_key: str,
        buckets: int | None = None,
    ) -> "GroupTotals":
        """Open the ``members`` table and the totals table ``name`` under ``folder``. ``buckets`` applies to the latter.

        All columns of ``template_df`` other than ``key`` and ``group_key`` are integer measures. The first must be 1 in
        every row, as it counts a group's members. Null group keys are excluded from totals, and empty groups have no row.
        """
        totals_template_df = template_df.select(
            group_key,
            *(
                col(column).cast("bigint")
                for column in template_df.columns
                if column not in (key, group_key)
            ),
        )
        members_table = CurrentTable.open(folder, "members", template_df, key)
        return cls(
            members_table,
            CurrentTable.open(folder, name, totals_template_df, group_key, buckets),
        )

    def revised(self, updates_df: DataFrame) -> tuple[Revision, Revision]:
        """Build the members and totals revisions for one batch of updated members."""
        group_key, *measures = self.totals.schema.names

        def sum_by_group(df: DataFrame) -> DataFrame:
            return (
                df.filter(col(group_key).isNotNull())
                .groupBy(group_key)
                .agg(*(F.sum(m).alias(m) for m in measures))
            )

        members_revision = self.members.upserted(updates_df)
        previous_df = self.members.read(members_revision.buckets).join(
            updates_df, self.members.key, "semi"
        )
        deltas_df = sum_by_group(
            updates_df.unionByName(
                previous_df.withColumns({m: -col(m) for m in measures})
            )
        )
        buckets = self.totals.buckets_of(deltas_df)
        totals_df = sum_by_group(
            deltas_df.unionByName(self.totals.read(buckets))
        ).filter(col(measures[0]) > 0)
        return members_revision, Revision(self.totals, buckets, totals_df)


def _write_buckets(df: DataFrame, path: str, overwrite_mode: str) -> None:
    df.write.partitionBy(BUCKET).option(
        "partitionOverwriteMode", overwrite_mode
    ).parquet(path, mode="overwrite")
