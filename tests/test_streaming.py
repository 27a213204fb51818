"""Final streaming results match batch results regardless of arrival order, micro-batch boundaries and crashes."""

import os
import random
import re
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from gangway.operators.encoders import TargetCodes
from gangway.queries import streams_sql
from gangway.sources.tables import SCHEMAS, table_path
from gangway.streaming.monitoring import combine_scores
from gangway.streaming.runner import append_to_table, read_stream, deduplicate_locally
from gangway.streaming.tables import CurrentTable, GroupTotals, Revision
from tests.awkward_tables import write_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    assert_same_rows,
    column,
    physical_plan,
)

STREAMING_TABLES = (
    "manifest_lines",
    "passenger_feed",
    "member_scores",
    "outcome_reports",
)
STATIC_TABLES = ("passengers_train", "passengers_score", "passengers_past")
QUERIES_WITH_SQL = [
    name.lower() for name in vars(streams_sql) if name.startswith("STREAM_")
]


class StreamSourceSimulator:
    """Simulate file stream sources by writing each streaming table's rows in random order over several batches."""

    def __init__(self, source: str, folder: Path, count: int) -> None:
        self.folder = folder
        self.count = count
        self.delivered = 0
        self.rows = {
            name: pq.read_table(table_path(source, name)).to_pylist()
            for name in (*STREAMING_TABLES, *STATIC_TABLES)
        }
        for name in STREAMING_TABLES:
            random.Random(0).shuffle(self.rows[name])
            write_table(folder, name, [])
        for name in STATIC_TABLES:
            write_table(folder, name, [self.rows[name]])

    def deliver(self) -> str:
        for name in STREAMING_TABLES:
            write_table(
                self.folder, name, [self.rows[name][self.delivered :: self.count]]
            )
        self.delivered += 1
        return str(self.folder)


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch's output and committing it."""
    commits_dir = output_dir / "progress" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def test_single_run_processes_multiple_batches_regardless_of_file_age(
    spark, awkward_tables, tmp_path
):
    simulator = StreamSourceSimulator(awkward_tables, tmp_path / "tables", count=4)
    path = table_path(simulator.deliver(), "member_scores")

    def run_stream():
        return combine_scores(
            read_stream(spark, path, SCHEMAS["member_scores"], files_per_batch=1),
            str(tmp_path),
        )

    run_stream()
    for part in range(1, 4):
        simulator.deliver()
        os.utime(f"{path}/part-{part}.parquet", (1e9, 1e9))
    assert_matches_sql(
        run_stream(), awkward_tables, streams_sql.STREAM_ENSEMBLE_PREDICTIONS
    )
    assert len(list(tmp_path.glob("progress/commits/[0-9]"))) == 4


def test_hot_key_is_deduplicated_before_shuffle(spark):
    messages = spark.range(60_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, -1, id) AS message_id"
    )
    deduplicated_df = deduplicate_locally(messages, "message_id")
    assert 1 <= deduplicated_df.where("message_id = -1").count() <= 8
    assert_same_rows(deduplicated_df.distinct(), messages.distinct())


def apply(*revisions: Revision) -> None:
    for table, _, df in revisions:
        table.stage(df)
    for table, buckets, _ in revisions:
        table.publish(buckets)


def test_external_reader_sees_only_current_rows_after_upserts(frame, tmp_path):
    initial_df = frame("key string, n int", [("a", 1), ("b", 1)])
    for update, num_buckets in [(("a", 2), 3), (("c", 1), 50), (("a", 3), 1)]:
        table = CurrentTable.open(
            str(tmp_path), "table", initial_df, "key", num_buckets
        )
        table.start_with(initial_df)
        apply(table.upserted(frame("key string, n int", [update])))
    assert table.buckets == 3
    assert sorted(
        pd.read_parquet(table.path, columns=["key", "n"]).values.tolist()
    ) == [["a", 3], ["b", 1], ["c", 1]]


def test_empty_group_is_deleted_even_when_last_in_bucket(frame, tmp_path):
    schema = "id bigint, ticket bigint, size int"
    groups = GroupTotals.open(
        str(tmp_path), "groups", frame(schema, []), "id", "ticket"
    )
    apply(*groups.revised(frame(schema, [(1, 10, 1), (2, 11, 1)])))
    apply(*groups.revised(frame(schema, [(1, None, 1), (2, 12, 1)])))
    assert_rows(groups.totals.read(), [(12, 1)])


def test_small_batch_reads_and_rewrites_only_affected_buckets(spark, frame, tmp_path):
    members = spark.range(30_000).selectExpr("id", "id DIV 2 AS ticket", "1 AS size")
    groups = GroupTotals.open(str(tmp_path), "groups", members, "id", "ticket")
    apply(*groups.revised(members))
    files_before = set(tmp_path.glob("*/bucket=*/*.parquet"))

    revisions = groups.revised(
        frame("id bigint, ticket bigint, size int", [(7, 9000, 1)])
    )
    assert all(
        re.search(r"PartitionFilters: \[[^]]*bucket", physical_plan(df))
        for *_, df in revisions
    )
    apply(*revisions)
    assert (
        len(files_before) == 16
        and len(files_before - set(tmp_path.glob("*/bucket=*/*.parquet"))) <= 3
    )
    assert_rows(groups.totals.read().where("size != 2"), [(3, 1), (9000, 3)])
    assert groups.totals.read().count() == 15_000


def test_open_rejects_folder_with_unrelated_files(frame, tmp_path):
    df = frame("key string", ["a"])
    df.write.parquet(str(tmp_path / "table"))
    with pytest.raises(FileExistsError):
        CurrentTable.open(str(tmp_path), "table", df, "key")


@pytest.mark.usefixtures("as_if_huge")
def test_streaming_lookup_avoids_skew_on_hot_key(spark, tmp_path):
    df = spark.range(30_000).selectExpr(
        "id", "if(id % 2 = 0, 'Mr', string(id)) AS title", "int(id % 3 = 0) AS y"
    )
    df.write.parquet(str(tmp_path / "rows"))
    stream = read_stream(
        spark, str(tmp_path / "rows"), {"id": "bigint", "title": "string"}
    )
    encoded_df = TargetCodes.fit(df, "id", "title", "y", "code").transform(stream)
    output_df = append_to_table(
        encoded_df.selectExpr("spark_partition_id() AS task", "code"),
        str(tmp_path),
        "encoded",
    )
    partition_sizes = column(output_df.groupBy("task").count(), "count")
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 0.25 * 30_000


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "flood", ["Dona", "29999"], ids=["unseen in training", "rare in training"]
)
def test_lookup_avoids_skew_when_key_is_hot_only_in_stream(spark, tmp_path, flood):
    train_df = spark.range(30_000).selectExpr(
        "id", "string(if(id < 4000, id DIV 2, id)) AS title", "int(id % 2) AS y"
    )
    encoder = TargetCodes.fit(train_df, "id", "title", "y", "code")
    path = str(tmp_path / "rows")
    train_df.selectExpr(
        "id", f"if(id % 2 = 0, '{flood}', title) AS title"
    ).write.parquet(path)

    def encode(batch_df):
        return encoder.transform(batch_df).selectExpr(
            "*", "spark_partition_id() AS task"
        )

    stream = read_stream(spark, path, {"id": "bigint", "title": "string"})
    encoded_df = append_to_table(stream, str(tmp_path), "encoded", transform=encode)
    assert max(column(encoded_df.groupBy("task").count(), "count")) < 0.25 * 30_000
    assert_same_rows(
        encoded_df.drop("task"), encoder.transform(spark.read.parquet(path))
    )
