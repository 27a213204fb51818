"""Tests for correlation, mutual information, density and profiles against NumPy, pandas and brute force."""

import math
import random

import pandas as pd
import pytest

from gangway.operators import correlation
from gangway.operators.density import class_density
from gangway.operators.ranking import rank_features
from gangway.operators.segments import histogram_crosstab
from gangway.operators.summaries import Histogram
from tests.support import assert_rows, assert_same_rows, collect_by_key

FEATURE_GENERATORS = {
    "smooth": lambda rng, y: rng.gauss(y, 1),
    "tied": lambda rng, y: float(rng.randrange(3) + y),
    "mixed": lambda rng, y: rng.choice(
        [0.3, 0.1 + 0.2, rng.random() + y / 2, None, math.nan]
    ),
    "separated": lambda rng, y: rng.random() + 100 * y,
    "far_from_zero": lambda rng, y: 1e6 + rng.gauss(y, 1),
    "wide": lambda rng, y: rng.gauss(y, 1) * 1e12,
    "constant": lambda rng, y: 0.1,
    "one_class": lambda rng, y: rng.random() if y else None,
    "absent": lambda rng, y: None,
}


@pytest.fixture(scope="module")
def data() -> pd.DataFrame:
    rng = random.Random(3)
    labels = [int(rng.random() < 0.3) for _ in range(200)]
    columns = {
        name: [generate(rng, y) for y in labels]
        for name, generate in FEATURE_GENERATORS.items()
    }
    return pd.DataFrame(columns, dtype=float).assign(y=labels)


@pytest.fixture
def table(frame, data):
    schema = ", ".join(f"{name} double" for name in FEATURE_GENERATORS) + ", y int"
    return frame(schema, list(data.itertuples(index=False, name=None))).repartition(7)


def test_indicator_counts_by_level_match_counts_by_row(table):
    by_level = Histogram.of(
        table, {}, "y", {"one": ("tied", "1.0"), "gap": ("one_class", "NaN")}
    )
    by_row = Histogram.of(
        table.selectExpr("y", "int(tied = 1) one", "int(isnan(one_class)) gap"),
        ["one", "gap"],
        "y",
    )
    assert_same_rows(by_level.counts, by_row.counts)


def test_correlations_match_pandas(table, data):
    expected = data.corr().astype(object).where(data.corr().notna(), None)
    expected.loc["constant", :] = expected.loc[:, "constant"] = None
    pairs = [
        (a, b, int(data[[a, b]].notna().all(axis=1).sum()), expected[a][b])
        for a in data
        for b in data
    ]
    assert_rows(correlation.correlation_matrix(table, table.columns), pairs)

    target_corr = pytest.approx(expected.y.drop(["y", "absent"]).to_dict())
    assert (
        collect_by_key(
            correlation.target_correlation(table, list(FEATURE_GENERATORS), "y"),
            "feature",
            "correlation",
        )
        == target_corr
    )
    histogram_corr_df = correlation.histogram_correlation(
        Histogram.of(table, list(FEATURE_GENERATORS), "y")
    )
    assert collect_by_key(histogram_corr_df, "feature", "correlation") == target_corr


def test_nearly_equal_scores_rank_by_name(frame):
    scores_df = frame(
        "feature string, score double",
        [("b", 0.3 + 1e-9), ("a", 0.3), ("c", None), ("d", 0.4)],
    )
    assert_rows(
        rank_features(scores_df, "score", 9).drop("score"),
        [(1, "d"), (2, "a"), (3, "b")],
    )


def test_density_integrates_to_class_proportion(table, data):
    curves = class_density(
        Histogram.of(table, ["smooth", "constant", "absent"], "y")
    ).toPandas()
    assert set(curves.feature) == {"smooth"}
    for label, curve in curves.groupby("label"):
        area = curve.density.sum() * (curve.x.max() - curve.x.min()) / (len(curve) - 1)
        assert area == pytest.approx((data.y == label).mean(), abs=1e-3)


def test_histogram_crosstab_matches_pandas(table, data):
    crosstab_df = histogram_crosstab(
        Histogram.of(table, list(FEATURE_GENERATORS), "y"),
        list(FEATURE_GENERATORS),
        below=10,
        n=1,
    )
    expected = pd.crosstab(data.tied, data.y, normalize="index") * 100
    counts = data.tied.value_counts()
    rows = [
        ("tied", str(int(level)), int(counts[level]), *percents)
        for level, *percents in expected.itertuples()
    ]
    assert_rows(crosstab_df, rows)
