"""Block-wise running totals and exact quantiles match single-machine reference implementations."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gangway.operators import ordering, selection
from gangway.operators.binning import approx_quantile_bins, quantile_bins
from gangway.operators.ordering import (
    BLOCK_COLUMN,
    Blocks,
    replicate_boundary_rows,
    running_totals,
)
from gangway.operators.quantiles import group_medians, quantiles
from tests.support import assert_rows, assert_same_rows, collect_by_key, column

FRACTIONS = [
    Fraction(0),
    Fraction(1, 5),
    Fraction(1, 3),
    Fraction(1, 2),
    Fraction(999, 1000),
    Fraction(1),
]


def test_blocks_are_balanced_for_narrow_value_range(spark):
    df = spark.range(20_000).select((0.5 + col("id") * 1e-15).alias("x"))
    sizes = column(
        Blocks.fit(df, "x", 2000).assign(df, "x").groupBy(BLOCK_COLUMN).count(), "count"
    )
    assert len(sizes) == 10
    assert max(sizes) < 2500


def test_positive_and_negative_zero_share_a_block(frame):
    blocked_df = Blocks((0.0,)).assign(
        frame("x double", [-1.0, -0.0, 0.0, math.inf, None]), "x"
    )
    assert column(blocked_df, BLOCK_COLUMN) == [0, 1, 1, 1, None]


@pytest.mark.parametrize("by", [[], ["group"]])
@pytest.mark.parametrize("rows_per_block", [15, 500])
def test_running_totals_match_window_functions(spark, by, rows_per_block):
    df = spark.range(500).selectExpr(
        "nullif(id % 3, 0) AS group", "sin(id) AS x", "id % 7 AS n"
    )
    result = running_totals(df, by, ["x"], ["n"], Blocks.fit(df, "x", rows_per_block))
    window = Window.partitionBy(*by)
    expected_columns = {
        "n_so_far": F.sum("n").over(window.orderBy("x")),
        "n_total": F.sum("n").over(window),
    }
    assert_same_rows(result, df.withColumns(expected_columns))


def test_boundary_rows_are_replicated_across_empty_blocks(frame):
    blocks = Blocks((10.0, 20.0, 30.0))
    df = blocks.assign(frame("x int", [1, 2, 3, 31]), "x")
    forward_copies = [(x, block) for x in (2, 3) for block in (1, 2, 3)]
    assert_rows(
        replicate_boundary_rows(df, [], "x", 2, last_block=3),
        [*forward_copies, (31, 0), (31, 1), (31, 2)],
    )


@pytest.mark.parametrize(("fan_in", "reach"), [(2, 1), (3, 3), (5, 2), (1024, 3)])
def test_boundary_rows_are_independent_of_fan_in(frame, monkeypatch, fan_in, reach):
    """Cover dense, sparse, null-key and single-row groups, tied values, and empty first and last blocks."""
    monkeypatch.setattr(ordering, "FAN_IN", fan_in)
    rng = np.random.default_rng(fan_in)
    sizes = {"dense": 400, "sparse": 12, None: 40, "lone": 1}
    samples = [
        (group, int(x))
        for group, size in sizes.items()
        for x in rng.integers(10, 250, size)
    ]
    rows = [(key, group, x, x // 10) for key, (group, x) in enumerate(samples)]
    expected = []
    for group in sizes:
        values = sorted({x for row_group, x in samples if row_group == group})
        for block in range(26):
            nearest = [x for x in values if x // 10 < block][-reach:] + [
                x for x in values if x // 10 > block
            ][:reach]
            expected += [
                (key, row_group, x, block)
                for key, row_group, x, _ in rows
                if row_group == group and x in nearest
            ]
    df = frame(f"key int, g string, x int, {BLOCK_COLUMN} int", rows)
    assert_rows(replicate_boundary_rows(df, ["g"], "x", reach, last_block=25), expected)


def test_boundary_rows_are_independent_of_fan_in_when_ties_cross_blocks(
    frame, monkeypatch
):
    values = sorted(
        [*np.random.default_rng(0).integers(0, 40, 70).tolist(), *[20] * 38]
    )
    df = frame(
        f"key int, g int, x int, {BLOCK_COLUMN} int",
        [(key, key % 2, x, key // 4) for key, x in enumerate(values)],
    )
    single_span_df = replicate_boundary_rows(df, ["g"], "x", 2, last_block=26)
    monkeypatch.setattr(ordering, "FAN_IN", 3)
    assert sorted(
        replicate_boundary_rows(df, ["g"], "x", 2, last_block=26).collect()
    ) == sorted(single_span_df.collect())


@pytest.mark.parametrize("size", [1, 2, 7, 3000])
@pytest.mark.usefixtures("as_if_huge")
def test_quantiles_match_numpy(frame, size):
    rng = random.Random(size)
    rows = [
        (
            rng.lognormvariate(0, 5),
            float(rng.randrange(3)),
            rng.choice([7.0, rng.gauss(7, 1)]),
            None,
        )
        for _ in range(size)
    ]
    df = frame(
        "tail double, few double, hot double, none double",
        [*rows, (math.nan, None, math.nan, None)],
    )
    actual = quantiles(df.repartition(5), df.columns, FRACTIONS)
    assert actual["none"] == [None] * len(FRACTIONS)
    for index, name in enumerate(["tail", "few", "hot"]):
        expected = np.quantile(
            [row[index] for row in rows], [float(fraction) for fraction in FRACTIONS]
        )
        assert actual[name] == pytest.approx(expected, rel=1e-11)


def test_quantiles_collect_a_bounded_number_of_values(spark, monkeypatch):
    collected_sizes = []
    original_count = selection._count

    def count_spy(*args):
        result = original_count(*args)
        collected_sizes.extend(map(len, result))
        return result

    monkeypatch.setattr(selection, "_count", count_spy)
    monkeypatch.setattr(selection, "BUCKETS_PER_LOG_UNIT", 7)
    monkeypatch.setattr(selection, "BUCKETS_PER_DIVISION", 100)
    assert quantiles(spark.range(1_000_000), ["id"], [Fraction(1, 2)]) == {
        "id": [499_999.5]
    }
    assert 0 < max(collected_sizes) <= 102


EXTREME_VALUES = {
    "double": [
        *(
            sign * magnitude
            for sign in (-1, 1)
            for magnitude in (
                0.0,
                5e-324,
                1e-323,
                1e-300,
                1.797e308,
                1.7976e308,
                math.inf,
            )
        ),
        *(1 + step * 2**-52 for step in range(9)),
        *(1 + 2**-power for power in range(9, 50, 5)),
    ],
    "bigint": [
        *(-(2**63) + step for step in range(4)),
        -1,
        0,
        0,
        *(2**63 - 3**power for power in range(0, 36, 4)),
    ],
}


@pytest.mark.parametrize("kind", EXTREME_VALUES)
def test_order_statistics_handle_extreme_and_nearly_equal_values(frame, kind):
    df = frame(f"x {kind}", [None, *EXTREME_VALUES[kind]])
    stats = selection.order_statistics(
        df, ["x"], lambda valid_count, _missing_count: range(valid_count)
    )["x"]
    assert (stats.present, stats.missing) == (len(EXTREME_VALUES[kind]), 1)
    assert stats.at == dict(enumerate(sorted(EXTREME_VALUES[kind])))


def test_quantiles_handle_infinite_values(frame):
    actual = quantiles(
        frame("x double", [math.inf, 1.0, -math.inf]),
        ["x"],
        [Fraction(0), Fraction(1, 2), Fraction(1)],
    )
    assert actual == {"x": [-math.inf, 1.0, math.inf]}


def test_group_medians_match_numpy(frame):
    rng = random.Random(1)
    rows = [
        (rng.choice([0, rng.randrange(300)]), float(rng.randrange(40)))
        for _ in range(1500)
    ]
    medians = group_medians(
        frame("n int, value double", [*rows, (0, None), (999, math.nan)]),
        "value",
        ["n"],
    )
    groups = {group for group, _ in rows}
    assert collect_by_key(medians, "n", "median") == {
        g: np.median([x for group, x in rows if group == g]) for g in groups
    }


def test_quantile_bins(frame):
    df = frame("x int", list(range(1, 12)))
    bins = quantile_bins(df, "x", "abcde")
    assert bins.edges == (1, 3, 5, 7, 9, 11)
    assert (
        "".join(column(df.select(bins.label("x").alias("bin")), "bin")) == "aaabbccddee"
    )


def test_duplicate_bin_edges_raise_unless_allowed(frame):
    df = frame("x int", [1, 1, 1, 1, 2])
    with pytest.raises(ValueError, match="too many equal values"):
        quantile_bins(df, "x", "ab")
    assert quantile_bins(df, "x", "ab", allow_equal_edges=True).edges == (1, 1, 2)


@pytest.mark.parametrize("learn", [quantile_bins, approx_quantile_bins])
def test_bins_fitted_on_all_null_column_return_null(frame, learn):
    bins = learn(frame("x double", [None]), "x", "abc")
    assert_rows(
        frame("x double", [1.0]).select(
            bins.label("x"), bins.upper_edge("x").alias("edge")
        ),
        [(None, None)],
    )
