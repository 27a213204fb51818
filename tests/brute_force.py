"""Brute-force reference implementations of the more complex operators, for small inputs."""

import math

import numpy as np


def nearest_donors(rows: list[tuple], k: int) -> dict[int, list[int]]:
    """Return the ``k`` nearest donor keys for each row with a missing value. Rows are ``(key, value, *coordinates)``."""
    donors = [row for row in rows if not is_missing(row[1])]
    ranked_donors = {
        key: sorted(
            (distance, donor[0])
            for donor in donors
            if (distance := mean_squared_distance(point, donor[2:])) is not None
        )
        for key, value, *point in rows
        if is_missing(value)
    }
    return {
        key: [donor_key for _, donor_key in candidates[:k]]
        for key, candidates in ranked_donors.items()
    }


def mean_squared_distance(left: list, right: tuple) -> float | None:
    squared_diffs = [
        (a - b) ** 2
        for a, b in zip(left, right)
        if not is_missing(a) and not is_missing(b)
    ]
    return (
        float(np.round(sum(squared_diffs) / len(squared_diffs), 8))
        if squared_diffs
        else None
    )


def is_missing(value: float | None) -> bool:
    return value is None or math.isnan(value)


def digamma(n: int) -> float:
    return math.fsum(1 / i for i in range(1, n)) - np.euler_gamma


def mutual_information(
    values: list, labels: list[int], k: int = 3
) -> tuple[int, float | None]:
    x, y = np.array(values, dtype=float), np.array(labels)
    x, y = x[~np.isnan(x)], y[~np.isnan(x)]
    non_singleton_mask = np.array([(y == label).sum() > 1 for label in y], dtype=bool)
    x, y = x[non_singleton_mask], y[non_singleton_mask]
    terms = []
    for i in range(len(x)):
        distances = np.delete(np.abs(x - x[i]), i)
        same_label = np.delete(y == y[i], i)
        in_radius = distances <= np.sort(distances[same_label])[:k][-1] + 1e-9
        terms.append(
            digamma((in_radius & same_label).sum())
            - digamma(same_label.sum() + 1)
            - digamma(in_radius.sum())
        )
    return len(x), max(0.0, float(digamma(len(x)) + np.mean(terms))) if terms else None


def roc_auc(labels: list[int], scores: list[float]) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores, dtype=float)
    return float(
        np.mean(
            [
                (np.sign(score - scores[labels == 0]).mean() + 1) / 2
                for score in scores[labels == 1]
            ]
        )
    )
