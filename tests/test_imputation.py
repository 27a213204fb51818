"""Tests for missing value imputation, with the nearest-neighbour search checked against brute force."""

import math
import random
import re

import pytest

from gangway.operators import neighbours
from gangway.operators.impute import (
    Medians,
    impute_constant,
    impute_group_median,
    impute_knn,
    impute_mode,
)
from tests import brute_force
from tests.support import assert_rows, collect_by_key, column

POINTS_SCHEMA = "key bigint, value double, a double, b double, axis double"


def random_points(
    seed: int, size: int, axis, cell=lambda rng: float(rng.choice([0, 0, 0, 1, 2, 9]))
) -> list[tuple]:
    rng = random.Random(seed)
    keys = rng.sample(range(-size, size), size)
    return [
        (
            key,
            rng.choice([None, math.nan, *[rng.random()] * 4]),
            cell(rng),
            cell(rng),
            axis(rng),
        )
        for key in keys
    ]


POINT_DISTRIBUTIONS = {
    "long tail": random_points(
        1, 600, lambda rng: round(rng.lognormvariate(2, 1.5), 2)
    ),
    "ties after rounding": random_points(
        2, 600, lambda rng: rng.choice([5, 5, 5.3]) + rng.random() * 4e-3
    ),
    "long runs of ties": random_points(8, 900, lambda rng: 5 + rng.random() * 3e-4),
    "one crowded point": random_points(
        3, 600, lambda rng: rng.choice([8.0, 8.0, float(rng.randrange(16))])
    ),
    "gaps on the axis": random_points(
        4, 400, lambda rng: rng.choice([None, math.nan, *[rng.random() * 30] * 9])
    ),
    "no axis at all": random_points(5, 100, lambda rng: None),
    "fractional cells with gaps": random_points(
        seed=6,
        size=300,
        axis=lambda rng: rng.choice([None, *[rng.random()] * 9]),
        cell=lambda rng: rng.choice([None, rng.randrange(9) / 8]),
    ),
    "fewer donors than wanted": random_points(7, 4, lambda rng: rng.random()),
}


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("layout", "k"),
    [*((layout, 5) for layout in POINT_DISTRIBUTIONS), ("ties after rounding", 1)],
)
def test_knn_imputation_matches_brute_force(frame, layout, k):
    rows = POINT_DISTRIBUTIONS[layout]
    donors = brute_force.nearest_donors(rows, k)
    values = {row[0]: row[1] for row in rows}
    observed_keys = [key for key in values if key not in donors]

    def estimate(key: int) -> float:
        donor_keys = donors[key] or observed_keys
        return sum(values[donor] for donor in donor_keys) / len(donor_keys)

    imputed_df = impute_knn(
        frame(POINTS_SCHEMA, rows), "key", "value", ["a", "b"], "axis", k
    ).select("key", "value", "donor_ids")
    assert_rows(
        imputed_df,
        [
            (key, estimate(key) if key in donors else values[key], donors.get(key))
            for key in values
        ],
    )


def test_knn_avoids_pairwise_comparison_of_distinct_points_with_tied_distances(spark):
    df = spark.range(200_000).selectExpr(
        "id", "if(id % 2 = 0, double(id), NULL) AS value", "1 AS a"
    )
    imputed_df = impute_knn(
        df.selectExpr("*", "sin(id) * 1e-6 AS axis"), "id", "value", ["a"], "axis"
    )
    assert_rows(
        imputed_df.filter("id % 2 = 1").groupBy("value", "donor_ids").count(),
        [(4.0, [0, 2, 4, 6, 8], 100_000)],
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("keys", ["shuffled", "rising along the axis"])
def test_dense_axis_range_is_searched_in_bounded_blocks(frame, monkeypatch, keys):
    rows = random_points(
        9,
        900,
        lambda rng: 5 + rng.random() * 3e-4,
        cell=lambda rng: float(rng.random() < 0.1),
    )
    if keys != "shuffled":
        rows = [
            (key, *row[1:])
            for key, row in enumerate(sorted(rows, key=lambda row: row[-1]))
        ]
    original_search = neighbours._search

    def search_with_size_limit(block, *args):
        # Besides its own points, a block receives six donors per cell (four cells) from each side.
        if len(block) > 50 + 6 * 4 * 2:
            raise MemoryError(f"a block has {len(block)} points")
        return original_search(block, *args)

    monkeypatch.setattr(neighbours, "_search", search_with_size_limit)
    monkeypatch.setattr(neighbours, "POINTS_PER_BLOCK", 50)
    imputed_df = impute_knn(
        frame(POINTS_SCHEMA, rows), "key", "value", ["a", "b"], "axis"
    ).filter("donor_ids IS NOT NULL")
    assert collect_by_key(imputed_df, "key", "donor_ids") == brute_force.nearest_donors(
        rows, 5
    )


def test_donor_with_null_axis_value_has_zero_distance(frame):
    donors = [
        (None, 60.0),
        (8.0, 20.0),
        (9.0, 30.0),
        (10.0, 40.0),
        (11.0, 50.0),
        (12.0, 70.0),
    ]
    rows = [
        (f"p{key}", age, 3, fare)
        for key, (fare, age) in enumerate([*donors, (8.0, None)])
    ]
    imputed_df = impute_knn(
        frame("key string, age double, class int, fare double", rows),
        "key",
        "age",
        ["class"],
        "fare",
    )
    assert_rows(
        imputed_df.filter("key = 'p6'"),
        [("p6", 40.0, 3, 8.0, ["p0", "p1", "p2", "p3", "p4"])],
    )


@pytest.mark.parametrize(("value", "donors"), [(None, []), (3.0, None)])
def test_knn_handles_no_donors_or_no_missing_values(frame, value, donors):
    imputed_df = impute_knn(
        frame(POINTS_SCHEMA, [(1, value, 0.0, 0.0, 1.0)]),
        "key",
        "value",
        ["a", "b"],
        "axis",
    )
    assert_rows(imputed_df.select("value", "donor_ids"), [(value, donors)])


def test_group_median_imputation_skips_observed_values_and_null_groups(frame):
    rows = [
        (1, "a", 1.0),
        (2, "a", 4.0),
        (3, "a", math.nan),
        (4, "b", None),
        (5, None, 9.0),
        (6, None, None),
    ]
    imputed_df = impute_group_median(
        frame("key int, group string, x double", rows), "key", "x", ["group"]
    )
    assert collect_by_key(imputed_df, "key", "x") == {
        1: 1.0,
        2: 4.0,
        3: 2.5,
        4: None,
        5: 9.0,
        6: None,
    }


def test_mode_imputation_breaks_ties_by_lowest_value(frame):
    assert column(
        impute_mode(frame("x string", ["S", "S", "C", "C", None, None, None]), "x"), "x"
    ) == list("SSCCCCC")
    assert (
        column(impute_mode(frame("x double", [math.nan, math.nan, 2.0]), "x"), "x")
        == [2.0] * 3
    )
    assert column(impute_mode(frame("x string", [None]), "x"), "x") == [None]


def test_constant_imputation_preserves_empty_strings(frame):
    assert column(
        impute_constant(frame("x string", ["", None]), ["x"], "missing"), "x"
    ) == ["", "missing"]


def test_saved_medians_impute_new_data(frame, tmp_path):
    train_df = frame("x double, y double", [(1.0, None), (2.0, None), (math.nan, None)])
    Medians.fit(train_df, ["x", "y"]).save_over(str(tmp_path / "medians"))
    imputed_df = Medians.load(str(tmp_path / "medians")).transform(
        frame("x double, y double", [(None, None), (9.0, 9.0)])
    )
    assert_rows(imputed_df, [(1.5, None), (9.0, 9.0)])


def test_point_grouping_sorts_by_axis_first(frame, monkeypatch):
    plans = []
    original_checkpoint = neighbours.checkpoint_with_sums

    def record_plan_and_checkpoint(df, **summands):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df, **summands)

    monkeypatch.setattr(neighbours, "checkpoint_with_sums", record_plan_and_checkpoint)
    points = [
        (1, 1, 5.0, None),
        (2, 1, 6.0, 30.0),
        (3, 1, 6.0, 40.0),
        (4, 3, 5.0, 50.0),
    ]
    points_df = frame("id bigint, class int, fare double, age double", points)
    (result,) = neighbours.find_nearest_donors(
        points_df, "id", "age", ["class"], "fare", k=1
    ).collect()
    assert (result.estimate, result.donor_ids) == (30.0, [2])
    assert set(re.findall(r"Sort \[[^#]*?(\w+)#", plans[0])) == {"axis"}
