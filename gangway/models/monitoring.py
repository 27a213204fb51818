"""Metrics recorded after each training round, computed from totals that can be summed across shards."""

from typing import NamedTuple

import numpy as np

METRIC_TOTALS_SIZE = 5


class SplitMetrics(NamedTuple):
    """A network's metrics on its training or held-out split."""

    n: int
    positives: int
    loss: float
    accuracy: float
    precision: float
    recall: float
    f1: float


def compute_metric_totals(
    logits: np.ndarray, labels: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the total loss and confusion matrix counts as ``[loss, tn, fp, fn, tp]``, one row per network if there are several."""
    predicted_positive = logits > 0
    actual_positive = labels > 0
    logits = logits.astype(np.float64)
    losses = (
        np.maximum(logits, 0) + np.log1p(np.exp(-np.abs(logits))) - targets * logits
    )
    tp = (predicted_positive & actual_positive).sum(axis=-1)
    n_positives = np.count_nonzero(actual_positive)
    fp = predicted_positive.sum(axis=-1) - tp
    return np.array(
        [losses.sum(axis=-1), len(labels) - n_positives - fp, fp, n_positives - tp, tp]
    ).T


def read_tally(totals: np.ndarray) -> SplitMetrics | None:
    """Compute metrics from aggregated totals, or return ``None`` if there are no rows."""
    total_loss, tn, fp, fn, tp = totals.tolist()
    if not (n := tp + fp + fn + tn):
        return None
    return SplitMetrics(
        n=int(n),
        positives=int(tp + fn),
        loss=total_loss / n,
        accuracy=(tp + tn) / n,
        precision=tp / max(tp + fp, 1),
        recall=tp / max(tp + fn, 1),
        f1=2 * tp / max(2 * tp + fp + fn, 1),
    )
