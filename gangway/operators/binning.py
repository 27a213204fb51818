"""Equal-frequency binning. Equal values always share a bin, which ``ntile`` does not guarantee."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gangway.functions.categories import Bins
from gangway.functions.numeric import nan_to_null
from gangway.operators.quantiles import approx_quantiles, quantiles
from gangway.runtime import coalesce_for_sketch


def quantile_bins(
    df: DataFrame,
    column: str,
    labels: Sequence[str],
    allow_equal_edges: bool = False,
    weight: str | None = None,
) -> Bins:
    """Compute bins from the exact quantiles of ``column``. Duplicate edges leave a bin empty and raise by default."""
    fractions = [Fraction(i, len(labels)) for i in range(len(labels) + 1)]
    edges = quantiles(df, [column], fractions, weight)[column]
    if not allow_equal_edges and edges[0] is not None and len(set(edges)) < len(edges):
        raise ValueError(
            f"{column} has too many equal values for {len(labels)} bins: the edges {edges} repeat"
        )
    return Bins(tuple(edges), tuple(labels), include_lowest=True)


def approx_quantile_bins(df: DataFrame, column: str, labels: Sequence[str]) -> Bins:
    """Compute bins in a single scan, with exact outer edges and approximate inner edges."""
    value = nan_to_null(column)
    fractions = [Fraction(i, len(labels)) for i in range(1, len(labels))]
    min_value, inner_edges, max_value = (
        coalesce_for_sketch(df)
        .agg(F.min(value), approx_quantiles(column, fractions), F.max(value))
        .first()
    )
    return Bins(
        (min_value, *(inner_edges or [None] * len(fractions)), max_value),
        tuple(labels),
        include_lowest=True,
    )
