"""Tests for lookup joins and group statistics, with and without key skew."""

import pytest
from pyspark.sql.functions import spark_partition_id

from gangway.operators.groups import (
    collapse_rare_levels,
    leave_one_out_rate,
    group_size,
)
from gangway.operators.lookup import BROADCAST_BYTES_CONF_KEY, Lookup, join_lookups
from tests.support import assert_rows, collect_by_key, column, physical_plan, settings


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "hot_key", ["7", "NULL", "-1"], ids=["known", "null", "absent from the lookup"]
)
def test_lookup_join_spreads_hot_key_across_partitions(spark, hot_key):
    df = spark.range(60_000).selectExpr(
        "id", f"int(if(id % 3 = 0, {hot_key}, id)) AS key"
    )
    lookup = Lookup.build(
        spark.range(60_000).selectExpr("id AS key", "2 * id AS twice"), ["key"]
    )
    joined_df = join_lookups(df, lookup, row_key="id")
    partition_sizes = column(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 0.22 * 60_000
    assert joined_df.filter("NOT twice <=> if(key >= 0, 2 * key, NULL)").isEmpty()


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(("hot_key", "size"), [("-1", 20_000), ("NULL", None)])
def test_group_size_spreads_hot_key_across_partitions(spark, hot_key, size):
    sizes_df = group_size(
        spark.range(60_000).selectExpr("id", f"if(id % 3 = 0, {hot_key}, id) AS key"),
        "id",
        "key",
    )
    assert (
        max(column(sizes_df.groupBy(spark_partition_id()).count(), "count"))
        < 0.22 * 60_000
    )
    assert_rows(sizes_df.groupBy("group_size").count(), [(1, 40_000), (size, 20_000)])


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "ShuffledHashJoin"), (1000, "SortMergeJoin")]
)
def test_large_lookup_uses_hash_join_only_if_partitions_fit_in_memory(
    spark, limit, join
):
    lookup = Lookup.build(spark.range(1000).selectExpr("id", "2 * id AS twice"), ["id"])
    with settings(spark, {BROADCAST_BYTES_CONF_KEY: str(limit)}):
        joined_df = join_lookups(spark.range(2000), lookup, row_key="id")
        assert join in physical_plan(joined_df)
        assert_rows(
            joined_df, [(key, 2 * key if key < 1000 else None) for key in range(2000)]
        )


def test_broadcast_threshold_uses_bytes_not_row_count(spark, frame):
    df = spark.range(10).selectExpr("id", "string(id) AS key")
    with settings(spark, {BROADCAST_BYTES_CONF_KEY: "1000"}):
        for text, should_broadcast in (("short", True), ("x" * 1000, False)):
            lookup = Lookup.build(
                frame("key string, text string", [("a", text)]), ["key"]
            )
            assert (
                "BroadcastHashJoin"
                in physical_plan(join_lookups(df, lookup, row_key="id"))
            ) == should_broadcast


def test_group_sizes(frame):
    sizes_df = group_size(
        frame("key int, ticket int", list(enumerate([4, 4, 9, None, None]))),
        "key",
        "ticket",
    )
    assert collect_by_key(sizes_df, "key", "group_size") == {
        0: 2,
        1: 2,
        2: 1,
        3: None,
        4: None,
    }


def test_levels_below_min_count_are_collapsed(frame):
    df = frame(
        "key int, prefix string", list(enumerate(["A"] * 19 + ["B"] * 20 + [None]))
    )
    collapsed_df = collapse_rare_levels(df, "key", "prefix", 20, "RARE", "kept")
    assert_rows(
        collapsed_df.drop("key").distinct(),
        [("A", 19, "RARE"), ("B", 20, "B"), (None, None, None)],
    )


def test_leave_one_out_rate_excludes_own_label(frame):
    rows = [
        (1, "a", 1),
        (2, "a", 0),
        (3, "a", 0),
        (4, "a", None),
        (5, "b", 1),
        (6, None, 0),
        (7, None, None),
    ]
    rates_df = leave_one_out_rate(
        frame("key int, family string, y int", rows), "key", ["family"], "y"
    )
    expected = [
        (1, 2, 0.0),
        (2, 2, 0.5),
        (3, 2, 0.5),
        (4, 3, 1 / 3),
        (5, 0, 0.4),
        (6, 0, 0.4),
        (7, 0, 0.4),
    ]
    assert_rows(rates_df.drop("family", "y"), expected)
