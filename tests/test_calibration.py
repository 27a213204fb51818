"""Test that calibration matches exact isotonic regression regardless of partitioning, using only the saved curves."""

import numpy as np
import pandas as pd
import pytest
from gangway.operators import calibration
from gangway.queries.ensembles import calibrate_ensemble
from tests.support import assert_rows


def reference_isotonic_fit(scored: pd.DataFrame) -> tuple[np.ndarray, list[float]]:
    """Return the distinct probabilities and their isotonic regression values, computed with the max-min formula."""
    label_stats = scored.groupby("probability").label.agg(["size", "sum"])
    n, positives = np.vstack([[0, 0], label_stats.to_numpy().cumsum(axis=0)]).T
    interval_means = (
        (positives[i:] - positives[:i, None]) / (n[i:] - n[:i, None])
        for i in range(1, len(n))
    )
    return label_stats.index.to_numpy(), [
        means.min(axis=1).max() for means in interval_means
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_multi_level_curve_merge_matches_brute_force(spark, frame, monkeypatch):
    monkeypatch.setattr(calibration, "BLOCKS_PER_MERGE", 4)
    rng = np.random.default_rng(0)
    x = rng.uniform(0.1, 0.9, 400).round(3)
    true_curves = {
        "rising": x**2,
        "falling": 1 - x,
        "wavy": np.sin(9 * x) ** 2,
        "constant": 0 * x,
    }
    run_scores = [
        pd.DataFrame({"run": run, "probability": x, "label": rng.binomial(1, y)})
        for run, y in true_curves.items()
    ]
    scored = pd.concat(
        [*run_scores, pd.DataFrame({"run": ["single"], "probability": 0.3, "label": 1})]
    )
    query_probs = np.concatenate([x[:50], rng.random(50), [0, 1]])
    expected = [("unknown", key, p, False, p) for key, p in enumerate(query_probs)] + [
        ("rising", -1, None, True, None)
    ]
    for run, rows in scored.groupby("run"):
        expected += zip(
            [run] * 102,
            range(102),
            query_probs,
            [True] * 102,
            np.interp(query_probs, *reference_isotonic_fit(rows)),
        )

    curves = calibration.fit_calibration(spark.createDataFrame(scored), ["run"])
    scores_df = frame(
        "run string, key int, probability double", [row[:3] for row in expected]
    )
    assert_rows(calibration.calibrate(scores_df, curves, "key", ["run"]), expected)
