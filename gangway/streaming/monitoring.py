"""Streaming jobs over member scores and outcome reports: current predictions, daily accuracy and survival by title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, size, to_date

from gangway.functions.categories import as_level
from gangway.functions.numeric import ratio, threshold
from gangway.operators.encoders import smoothed_rate
from gangway.operators.ensemble import member_mean, member_scores
from gangway.operators.folds import DEFAULT_NUM_FOLDS
from gangway.operators.frames import union_all
from gangway.operators.metrics import confusion_conditions
from gangway.plans.outcomes import current_outcomes, latest_outcome
from gangway.plans.passengers import title
from gangway.sources.tables import KEY, LABEL
from gangway.streaming.tables import (
    CurrentTable,
    GroupTotals,
    Revision,
    apply_stream_updates,
    upsert_stream,
)


def combine_scores(
    scores_df: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    ensemble_size: int = DEFAULT_NUM_FOLDS,
) -> DataFrame:
    """Maintain the ``predictions`` table: each passenger's mean over the ensemble member scores received so far."""
    member_count = size("scores")
    probability = member_mean(col("scores.probability"))
    passenger_scores_df = scores_df.groupBy(KEY).agg(member_scores())
    predictions_df = passenger_scores_df.select(
        KEY,
        member_count.alias("members"),
        (member_count >= ensemble_size).alias("complete"),
        probability.alias("probability"),
    ).withColumn("prediction", threshold("probability"))
    return upsert_stream(
        predictions_df,
        CurrentTable.open(folder, "predictions", predictions_df, KEY),
        trigger_interval,
    )


def track_daily_confusion(
    scores_df: DataFrame,
    reports_df: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain the ``days`` table: confusion matrix counts by the date each passenger was first scored.

    The streams are unioned and aggregated into one state row per passenger, because a stream-stream join would retain
    every event indefinitely. Earlier days are updated whenever a score or outcome arrives late or changes.
    """
    passenger_state_df = (
        union_all([scores_df, reports_df])
        .groupBy(KEY)
        .agg(
            member_scores(), to_date(F.min("scored_at")).alias("day"), latest_outcome()
        )
        .withColumn("prediction", threshold(member_mean(col("scores.probability"))))
    )
    conditions = {
        "scored": lit(True),
        "pending": isnull(LABEL),
        **confusion_conditions(col(LABEL), col("prediction")),
    }
    indicators_df = passenger_state_df.select(
        KEY,
        "day",
        *(condition.cast("int").alias(name) for name, condition in conditions.items())
    )
    daily_counts = GroupTotals.open(
        folder, "days", indicators_df, KEY, "day", buckets=1
    )
    apply_stream_updates(
        indicators_df, daily_counts, daily_counts.revised, trigger_interval
    )
    return daily_counts.totals.read().withColumn(
        "accuracy", expr("try_divide(tp + tn, scored - pending)")
    )


def track_title_codes(
    reports_df: DataFrame,
    passengers_df: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain the ``title_codes`` table: labelled passenger count, survivors and smoothed survival rate per title.

    The ``titles`` lookup table is written on the first run only, so each batch reads just the buckets it needs.
    """
    passenger_titles_df = passengers_df.select(KEY, as_level(title()).alias("title"))
    titles_table = CurrentTable.open(folder, "titles", passenger_titles_df, KEY)
    titles_table.start_with(passenger_titles_df)

    def join_titles(df: DataFrame, titles_df: DataFrame) -> DataFrame:
        return df.join(titles_df, KEY).select(
            KEY, "title", lit(1).alias("n"), col(LABEL).alias("survivors")
        )

    outcomes_df = current_outcomes(reports_df)
    # Every target encoding depends on the global survival rate, so each batch rewrites all of them.
    title_counts = GroupTotals.open(
        folder,
        "title_counts",
        join_titles(outcomes_df, passenger_titles_df),
        KEY,
        "title",
        buckets=1,
    )
    codes_table = CurrentTable.open(
        folder,
        "title_codes",
        _add_title_codes(title_counts.totals.read(), None),
        "title",
        buckets=1,
    )

    def build_revisions(updates_df: DataFrame) -> list[Revision]:
        members_revision, totals_revision = title_counts.revised(
            join_titles(
                updates_df, titles_table.read(titles_table.buckets_of(updates_df))
            )
        )
        prior = totals_revision.rows.agg(ratio(F.sum("survivors"), F.sum("n"))).first()[
            0
        ]
        return [
            members_revision,
            totals_revision,
            Revision(
                codes_table,
                totals_revision.buckets,
                _add_title_codes(totals_revision.rows, prior),
            ),
        ]

    apply_stream_updates(
        outcomes_df, [*title_counts, codes_table], build_revisions, trigger_interval
    )
    return codes_table.read()


def _add_title_codes(counts_df: DataFrame, prior: float | None) -> DataFrame:
    return counts_df.withColumn(
        "title_code", smoothed_rate("n", "survivors", lit(prior).cast("double"))
    )
