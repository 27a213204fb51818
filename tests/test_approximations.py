"""Test that approximate queries match the exact results within their documented error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from gangway.operators import density
from gangway.operators.class_sketch import ClassSketch
from gangway.operators.summaries import Histogram
from gangway.plans import passengers
from gangway.queries import analysis, cleaning, evaluation, profiling
from gangway.queries.inputs import labelled
from tests.support import collect_by_key


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def train(tables) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{tables}/passengers_train.parquet")
    family_size = pdf.sibsp + pdf.parch + 1
    return pdf.assign(
        family_size=family_size, fare_per_person=pdf.fare / family_size
    ).set_index("passenger_id", drop=False)


def assert_near_quantile(values: pd.Series, estimate: float, quantile: float) -> None:
    assert (values < estimate).sum() <= (quantile + 0.001) * values.count() + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * values.count() - 1


def test_describe(spark, tables, train):
    rows = profiling.approx_describe(spark, tables).collect()
    assert len(rows) == 4
    for row in rows:
        values = train[row.feature]
        expected = [
            values.count(),
            values.mean(),
            values.std(),
            values.min(),
            values.max(),
        ]
        assert [row.n, row.mean, row.std, row.min, row.max] == pytest.approx(expected)
        for estimate, quantile in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert_near_quantile(values, estimate, quantile)


def test_fare_bins(spark, tables, train):
    binned = cleaning.approx_fare_bins(spark, tables).toPandas()
    assert len(binned) == len(train)
    assert binned.fare.isna().equals(binned.fare_range.isna())
    lower = -math.inf
    for bin_number, label in enumerate(passengers.FARE_RANGES, 1):
        bin_rows = binned[binned.fare_range == label]
        for upper in bin_rows.upper_edge.unique():
            assert bin_rows.fare.between(lower, upper, inclusive="right").all()
            assert_near_quantile(train.fare, upper, bin_number / 5)
            lower = upper
    assert lower == train.fare.max()


def test_distinct_counts(spark, tables, train):
    rows = profiling.approx_distinct_counts(spark, tables).collect()
    assert len(rows) == 12
    for row in rows:
        values = train[row.column_name]
        distinct_count = values.nunique() + values.isna().any()
        assert (row.missing, row.low_cardinality) == (
            values.isna().sum(),
            distinct_count < 10,
        )
        assert row.distinct_estimate == pytest.approx(distinct_count, rel=0.05)


def test_roc_auc(spark, tables):
    scores = (
        pd.read_parquet(f"{tables}/holdout_scores.parquet")
        .fillna(0.5)
        .groupby(["run_id", "fold"])
    )
    rows = evaluation.approx_roc_auc(spark, tables).collect()
    assert len(rows) == scores.ngroups
    for row in rows:
        fold = scores.get_group((row.run_id, row.fold))
        score_diffs = np.subtract.outer(
            *(fold.probability[fold.survived == label].to_numpy() for label in (1, 0))
        )
        assert (row.n, row.survivors) == (len(fold), fold.survived.sum())
        if score_diffs.size:
            tolerance = (
                1e-6 + ((score_diffs != 0) & (abs(score_diffs) <= 1 / 199)).mean() / 2
            )
            assert row.roc_auc == pytest.approx(
                (np.sign(score_diffs).mean() + 1) / 2, abs=tolerance
            )
        else:
            assert row.roc_auc is None


def test_imputed_ages(spark, tables, train):
    feature_cols = ["pclass", "sibsp", "parch", "fare"]
    donors = train[train.age.notna()]
    donor_points = donors[feature_cols].to_numpy()
    missing_age_rows = train.loc[train.age.isna(), feature_cols]
    imputed = {
        row.passenger_id: row
        for row in cleaning.approx_impute_age(spark, tables).collect()
    }
    assert sorted(imputed) == sorted(missing_age_rows.index)
    for key, point in zip(missing_age_rows.index, missing_age_rows.to_numpy()):
        distances = np.sqrt(np.nanmean((donor_points - point) ** 2, axis=1))
        donor_indices = donors.index.get_indexer(imputed[key].donor_ids)
        assert len(set(donor_indices) - {-1}) == 5
        assert (
            distances[donor_indices].max()
            <= np.partition(distances, 4)[4] + cleaning.FARE_STEP + 1e-3
        )
        assert imputed[key].age == pytest.approx(
            donors.age.to_numpy()[donor_indices].mean()
        )


def test_densities(spark, tables):
    features = {
        "age": "age",
        "fare": "fare",
        "fare_per_person": passengers.fare_per_person(),
    }
    exact = density.class_density(
        Histogram.of(labelled(spark, tables), features, "survived")
    ).toPandas()
    estimated = (
        analysis.approx_class_density(spark, tables)
        .withColumnRenamed("survived", "label")
        .toPandas()
    )
    merged = exact.merge(
        estimated, on=["feature", "label", "point_no"], suffixes=("", "_estimated")
    )
    assert len(merged) == len(estimated) == 1200
    for _, curve in merged.groupby(["feature", "label"]):
        assert curve.x_estimated.to_numpy() == pytest.approx(curve.x.to_numpy())
        assert (
            curve.density_estimated - curve.density
        ).abs().max() <= 0.01 * curve.density.max()


def test_mutual_information(spark, tables):
    exact_df = analysis.mutual_information(spark, tables).checkpoint()
    estimated_df = analysis.approx_mutual_information(spark, tables).checkpoint()
    assert collect_by_key(estimated_df, "feature", "n") == collect_by_key(
        exact_df, "feature", "n"
    )
    assert collect_by_key(estimated_df, "feature", "score") == pytest.approx(
        collect_by_key(exact_df, "feature", "score"), abs=0.002
    )


def test_sketch_has_bounded_size_and_exact_total_and_sampled_value_counts(spark):
    df = spark.range(400_000, numPartitions=2).selectExpr(
        "int(id % 3 = 0) AS label", "hash(id) % 50000 AS value"
    )
    sketch = ClassSketch(cells=8, kept_values=10).of(df, ["value"], "label").toPandas()
    counts = df.toPandas().value_counts()
    sampled = sketch.dropna()
    assert (
        len(sketch) <= 8 * 11 * 2
        and sampled.groupby("cell").value.nunique().eq(10).all()
    )
    assert sketch.groupby("label").n.sum().equals(counts.groupby("label").sum())
    assert list(sampled.n) == [counts[key] for key in zip(sampled.label, sampled.value)]
