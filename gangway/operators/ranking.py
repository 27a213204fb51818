"""Deterministic feature ranking. Scores are rounded to six decimals so floating-point noise cannot reorder ties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, row_number

from gangway.functions.columns import ColumnLike, as_column

SCORE_DECIMALS = 6


def ranking_order(score: ColumnLike, tie_break: str = "feature") -> list[Column]:
    """Return the sort order for all rankings: descending score, nulls last, then ascending ``tie_break``."""
    return [F.round(as_column(score), SCORE_DECIMALS).desc_nulls_last(), asc(tie_break)]


def rank_by_score(
    score: ColumnLike, tie_break: str = "feature", by: Sequence[str] = ()
) -> Column:
    """Return each row's one-based rank. Intended for summary tables with one row per feature or model run."""
    return row_number().over(
        Window.partitionBy(*by).orderBy(*ranking_order(score, tie_break))
    )


def rank_features(scores: DataFrame, score: ColumnLike, n: int) -> DataFrame:
    """Return the top ``n`` features by non-null score, ranked in ``place``. Scales to any number of features."""
    top = (
        scores.filter(as_column(score).isNotNull())
        .orderBy(*ranking_order(score))
        .limit(n)
    )
    return top.select(rank_by_score(score).alias("place"), "*")


def top_feature_names(scores: DataFrame, score: ColumnLike, n: int) -> list[str]:
    """Return the names of the top ``n`` features by non-null score, highest first."""
    top = (
        scores.filter(as_column(score).isNotNull())
        .orderBy(*ranking_order(score))
        .select("feature")
        .take(n)
    )
    return [row.feature for row in top]
