"""Grouping multiple shards per task does not change the chunks processed or the resulting sums."""

import numpy as np
import pyarrow as pa
import pytest

from gangway.models import shards


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(40).selectExpr(
        "id",
        "int(id % 3) AS fold",
        "int(id % 2) AS label",
        "array(sin(id)) AS features",
    )


def test_small_shards_are_grouped_into_fewer_tasks(spark):
    num_shards = 8 * spark.sparkContext.defaultParallelism
    df = spark.range(num_shards).selectExpr(
        "id", "int(id % 2) AS label", "array(sin(id)) AS features"
    )
    with shards.sharded(df, "id", "label", seed=0, rows_per_shard=1) as dataset:
        assert dataset.count == num_shards
        assert (
            dataset.chunks.rdd.getNumPartitions()
            == spark.sparkContext.defaultParallelism
        )


def test_sums_are_independent_of_shards_per_task(rows, monkeypatch):
    def process_shard(shard, chunks):
        values = np.concatenate([[], *(chunk.unpack()[1][:, 0] for chunk in chunks)])
        mask = np.arange(40) == shard
        return [
            mask,
            mask * len(values),
            mask * values.cumsum().sum(),
            np.random.default_rng(shard).normal(size=50),
        ]

    monkeypatch.setattr(shards, "FAN_IN", 8)
    sums = []
    for per_task in 1, 4:
        monkeypatch.setattr(shards, "SHARDS_PER_TASK", (per_task,))
        with shards.sharded(rows, "id", "label", seed=0, rows_per_shard=1) as dataset:
            sums.append([total.tolist() for total in dataset.sum(process_shard)])
    call_counts, sizes, *_ = sums[0]
    assert call_counts == [1] * 40 and sum(sizes) == 40 and min(sizes) == 0
    assert sums[0] == sums[1]


@pytest.mark.parametrize("cores, expected", [(8, 14), (12, 10)])
def test_shards_fit_in_a_single_task_wave(cores, expected):
    assert shards._shards_per_task(112, cores) == expected


@pytest.mark.parametrize("per_task, fan_in", [(7, 64), (13, 4)])
def test_sum_matches_fixed_tree_reduction_when_tasks_span_subtrees(
    rows, monkeypatch, per_task, fan_in
):
    def process_shard(shard, _chunks):
        return [np.random.default_rng(shard).normal(size=200)]

    partial_sums = [process_shard(shard, ())[0] for shard in range(40)]
    while len(partial_sums) > 1:
        partial_sums = [
            sum(partial_sums[start : start + 2])
            for start in range(0, len(partial_sums), 2)
        ]
    monkeypatch.setattr(shards, "FAN_IN", fan_in)
    monkeypatch.setattr(shards, "SHARDS_PER_TASK", (per_task,))
    with shards.sharded(rows, "id", "label", seed=0, rows_per_shard=1) as dataset:
        np.testing.assert_array_equal(dataset.sum(process_shard), partial_sums)


def test_features_are_filled_only_when_null_or_non_finite(monkeypatch):
    arrow_type = pa.list_(pa.float32())
    float32_max = np.finfo(np.float32).max
    filled = np.float32([[0, 0, 2], [float32_max, -float32_max, -3]])
    actual = shards.to_feature_matrix(
        pa.array([[None, np.nan, 2], [np.inf, -np.inf, -3]], arrow_type)
    )
    monkeypatch.setattr(
        np, "nan_to_num", lambda *_: pytest.fail("there was nothing to fill")
    )
    np.testing.assert_array_equal(
        shards.to_feature_matrix(pa.array(filled.tolist(), arrow_type)), actual
    )
    np.testing.assert_array_equal(actual, np.arcsinh(filled))
