"""Scoring matches the reference calculations and avoids redundant work."""

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col

from gangway.models import classifier
from gangway.models.network import (
    DEEP_AND_SHALLOW_ARCHITECTURE,
    STANDARD_ARCHITECTURE,
    Network,
    Workspace,
    add_bias_column,
)
from gangway.models.shards import sharded
from gangway.operators.ensemble import member_stddev, member_mean, weighted_member_mean


@pytest.fixture(scope="module")
def rows(spark):
    columns = (
        "id",
        "int(id % 5 + 1) AS fold",
        "int(sin(id) > 0) AS label",
        "array(sin(id), cos(id)) AS features",
    )
    return spark.range(0, 200, numPartitions=1).selectExpr(*columns)


@pytest.fixture(scope="module")
def networks():
    rng = np.random.default_rng(0)
    return [
        Network.initial(architecture, 2, rng)
        for architecture in (
            STANDARD_ARCHITECTURE,
            DEEP_AND_SHALLOW_ARCHITECTURE,
            STANDARD_ARCHITECTURE,
            STANDARD_ARCHITECTURE,
            STANDARD_ARCHITECTURE,
        )
    ]


def uses_higher_order_functions(df) -> bool:
    return "lambdafunction" in df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("copies", [1, 4])
def test_weighted_mean_is_exact_and_unrolled_for_small_ensembles(
    rows, networks, copies
):
    weights = [0.81, 0.79, 0.1, 0.0, 0.83] * copies
    ensemble = classifier.NetworkEnsemble(networks * copies)
    scored_df = replace(
        ensemble, member_weights=weights, combination=classifier.WEIGHTED
    ).transform(rows)
    assert (
        scored_df.filter(
            col("probability") == weighted_member_mean("member_probabilities", weights)
        ).count()
        == 200
    )
    assert uses_higher_order_functions(scored_df) == (copies > 1)


def test_member_stddev_is_null_for_empty_or_null_scores(frame):
    df = frame("members array<double>", [[0.1, 0.2, 0.9], [0.4], [], [0.5, None], None])
    stddevs = [value for (value,) in df.select(member_stddev("members")).collect()]
    assert stddevs == [pytest.approx(np.std([0.1, 0.2, 0.9])), 0.0, None, None, None]


def test_members_share_buffers_without_overwriting_probabilities(networks, monkeypatch):
    features = np.float32(np.random.default_rng(0).normal(size=(501, 2)))
    networks = [replace(networks[0], weights=networks[0].weights * np.nan), *networks]
    expected = [
        classifier.predict_probabilities(network, features.astype(np.float64))
        for network in networks
    ]
    scorer = classifier._EnsembleScorer(networks)
    inputs = add_bias_column(features)
    scorer.probabilities(0, inputs[:7])
    monkeypatch.setattr(
        Workspace, "__init__", lambda *_: pytest.fail("the buffers were made again")
    )
    np.testing.assert_array_equal(
        [scorer.probabilities(index, inputs) for index in range(len(networks))],
        expected,
    )


@pytest.mark.parametrize("copies", [1, 4])
def test_mean_is_exact_and_unrolled_for_small_ensembles(rows, networks, copies):
    scored_df = classifier.NetworkEnsemble(networks * copies).transform(rows)
    assert (
        scored_df.filter(
            col("probability") == member_mean("member_probabilities")
        ).count()
        == 200
    )
    assert uses_higher_order_functions(scored_df) == (copies > 1)


def test_held_out_scoring_reuses_buffers_across_chunks(networks, monkeypatch):
    features = np.float32(np.random.default_rng(0).normal(size=(300, 2)))
    expected = [
        classifier.predict_probabilities(network, features.astype(np.float64))
        for network in networks
    ]
    score_chunk = classifier.NetworkEnsemble(networks).score_held_out(
        SimpleNamespace(score=lambda func: func)
    )
    score_chunk(1, features)
    monkeypatch.setattr(
        Workspace, "__init__", lambda *_: pytest.fail("the buffers were made again")
    )
    np.testing.assert_array_equal(
        [score_chunk(fold, features) for fold in range(1, 6)], expected
    )
