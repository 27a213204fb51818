"""Tests for fold assignment and class weights."""

from collections import Counter
from itertools import pairwise

import pytest

from gangway.operators import selection
from gangway.operators.folds import assign_folds, class_weights, fold_split
from gangway.queries import training
from tests.support import (
    assert_rows,
    assert_same_rows,
    collect_by_key,
    column,
    physical_plan,
    settings,
)


@pytest.mark.parametrize(
    ("rows", "sizes"),
    [(891, [179, 178, 178, 178, 178]), (3, [1, 1, 1, 0, 0]), (0, [0] * 5)],
)
def test_fold_sizes_differ_by_at_most_one(spark, rows, sizes):
    fold_counts = Counter(
        collect_by_key(assign_folds(spark.range(rows), "id"), "id", "fold").values()
    )
    assert [fold_counts[fold] for fold in range(1, 6)] == sizes


def test_fold_assignment_depends_only_on_seed_and_keys(spark):
    keys_df = spark.range(-500, 500)
    fold_by_key = collect_by_key(assign_folds(keys_df, "id"), "id", "fold")
    with settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert (
            collect_by_key(assign_folds(keys_df.repartition(11), "id"), "id", "fold")
            == fold_by_key
        )
    assert (
        collect_by_key(assign_folds(keys_df, "id", seed=1), "id", "fold") != fold_by_key
    )


@pytest.mark.parametrize("buckets", [3, 256])
def test_folds_are_balanced_hash_ranges_and_need_no_shuffle(
    spark, monkeypatch, buckets
):
    monkeypatch.setattr(selection, "BUCKETS_PER_LOG_UNIT", buckets)
    monkeypatch.setattr(selection, "BUCKETS_PER_DIVISION", buckets)
    folds_df = assign_folds(
        spark.range(703).selectExpr("concat('key ', id) AS key"), "key", folds=7, seed=3
    )
    assert "Exchange" not in physical_plan(folds_df)
    hash_sorted_df = folds_df.selectExpr("fold", "xxhash64(3L, key) AS draw").orderBy(
        "draw"
    )
    assert column(hash_sorted_df, "fold") == [
        fold for fold in range(1, 8) for _ in range(101 if fold <= 3 else 100)
    ]


def test_duplicate_keys_get_the_same_fold(spark):
    folds_df = assign_folds(
        spark.range(300).selectExpr("if(id % 3 = 0, -1, id) AS key"), "key"
    )
    assert folds_df.count() == 300
    assert len(collect_by_key(folds_df.distinct(), "key", "fold")) == 201


def test_fold_assignment_is_independent_of_key_order(spark, medium_tables):
    fold_by_key = collect_by_key(
        training.assign_folds(spark, medium_tables), "passenger_id", "fold"
    )
    same_fold = [
        fold_by_key[key] == fold_by_key[next_key]
        for key, next_key in pairwise(sorted(fold_by_key))
    ]
    assert sum(same_fold) / len(same_fold) == pytest.approx(0.2, abs=0.02)


def test_fold_split_is_disjoint_and_complete(spark):
    folds_df = assign_folds(spark.range(30), "id", folds=3)
    train_df, validation_df = fold_split(folds_df, 2)
    assert validation_df.count() == 10
    assert_same_rows(train_df.union(validation_df), folds_df)


def test_rejects_single_fold(spark):
    with pytest.raises(ValueError, match="at least two folds"):
        assign_folds(spark.range(5), "id", folds=1)


def test_class_weights(frame):
    assert_rows(
        class_weights(frame("y int", [0] * 6 + [1] * 2), "y").distinct(),
        [(0, 2 / 3), (1, 2.0)],
    )
    assert_rows(class_weights(frame("y int", [1, 1]), "y"), [(1, 1.0)] * 2)
    assert_rows(class_weights(frame("y int", []), "y"), [])
