"""Tests that exact deduplication is correct regardless of the Bloom filter's false positive rate."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, create_map, lit, spark_partition_id

from gangway.llm.exact_dedup import (
    MAX_BLOOM_BLOCKS,
    RepeatFilter,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.brute_force import generate_text
from tests.support import assert_rows, column, physical_plan

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \r\n\x0b\x0c b",
    " a b",
    "\na b",
    "a b ",
    "A b",
    "a b",
    "a\x1cb",
    " ",
]


def get_duplicate_groups(rows: list[tuple]) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for key, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[
            sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()
        ].append((key, text))
    return groups


@pytest.fixture(scope="module")
def rows(odd_rows) -> list[tuple]:
    duplicates = [
        (-key, generate_text(key % 150 if key % 3 else "hot", 9))
        for key in range(1, 250)
    ]
    return [
        *enumerate(WHITESPACE_VARIANTS),
        *duplicates,
        *odd_rows,
        (9100, odd_rows[4][1]),
        (9101, odd_rows[4][1] + "."),
    ]


@pytest.mark.parametrize("max_blocks", [1, 16, MAX_BLOOM_BLOCKS])
def test_duplicate_groups_match_brute_force_for_any_filter_size(
    documents, rows, max_blocks
):
    expected = [
        (key, members[0][0], len(members), i == 0, digest)
        for digest, members in get_duplicate_groups(rows).items()
        for i, (key, _) in enumerate(members)
    ]
    result_df = find_exact_duplicates(documents(rows), max_blocks=max_blocks)
    assert_rows(result_df, expected)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))


def test_dedup_preserves_schema_and_row_values(documents, rows):
    docs_df = documents(rows).withColumn("tags", create_map(lit("a"), lit(1)))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows(
        deduped_df.select("doc_id", "text", "digest"),
        [(*members[0], "mine") for members in get_duplicate_groups(rows).values()],
    )


def test_filter_has_no_false_negatives_and_most_unique_rows_skip_shuffle(spark):
    df = spark.range(200_000).selectExpr(
        "id", "if(id < 20000, floor(sqrt(id + 2)) + id % 7 * 1000, id) AS value"
    )
    repeat_filter = RepeatFilter.fit(df, col("value"), 200_000)
    unique_df, candidates_df = repeat_filter.split(df, col("value"))
    assert unique_df.count() + candidates_df.count() == 200_000
    assert unique_df.join(
        df.groupBy("value").count().where("count > 1"), "value"
    ).isEmpty()
    assert candidates_df.where("id >= 20000").count() < 0.003 * 180_000
    assert "Exchange hash" not in physical_plan(unique_df)
    assert (
        RepeatFilter.fit(df, col("value"), 200_000, max_blocks=64).table.count() == 64
    )


@pytest.mark.usefixtures("as_if_huge")
def test_skewed_key_is_spread_across_partitions(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, -1, id)) AS text"
    )
    result_df = (
        find_exact_duplicates(docs_df)
        .withColumn("task", spark_partition_id())
        .checkpoint()
    )
    partition_sizes = column(
        result_df.where("keep_id = 0 AND group_size = 10000").groupBy("task").count(),
        "count",
    )
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 3000


def test_filter_counters_do_not_overflow(spark):
    df = spark.range(2, 600).selectExpr("explode(array_repeat(id, int(id))) AS value")
    unique_df, _ = RepeatFilter.fit(df, col("value"), df.count()).split(
        df, col("value")
    )
    assert unique_df.isEmpty()


def test_handles_empty_input(documents):
    assert (
        find_exact_duplicates(documents([])).collect()
        == drop_exact_duplicates(documents([])).collect()
        == []
    )
