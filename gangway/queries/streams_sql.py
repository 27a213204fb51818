"""DuckDB batch queries that reproduce the final results of ``gangway.queries.streams``."""

from gangway.queries.evaluation_sql import CONFUSION_COUNTS
from gangway.queries.ingest_sql import CLASSIFIED_LINES
from gangway.queries.inputs_sql import (
    ENSEMBLE,
    FAMILY_SIZE,
    OUTCOMES,
    SCORE,
    TICKET_NUMBER,
    TITLE,
    TRAIN,
    known_indicator_names,
    robust_scale,
    smoothed_target_mean,
    target_encode,
    nan_to_null,
)

_MESSAGES = f"(SELECT DISTINCT * FROM {nan_to_null('passenger_feed')})"
_LATEST_FIRST = (
    "PARTITION BY passenger_id ORDER BY changed_at DESC NULLS LAST, message_id DESC"
)

STREAM_LOAD_MANIFESTS = f"""
SELECT file_id, count(*) AS lines, count(*) FILTER (skipped) AS skipped_lines,
    count(*) FILTER (NOT skipped AND reason IS NULL) AS good_lines,
    count(*) FILTER (NOT skipped AND reason IS NOT NULL) AS bad_lines
FROM {CLASSIFIED_LINES} GROUP BY file_id"""

STREAM_UPSERT_PASSENGERS = f"""
SELECT * EXCLUDE (changed_at) FROM (SELECT * FROM {SCORE} UNION ALL BY NAME SELECT * FROM {_MESSAGES})
QUALIFY row_number() OVER ({_LATEST_FIRST}) = 1"""

STREAM_TICKET_GROUPS = f"""
SELECT ticket_number, count(*) AS ticket_group_size
FROM (SELECT {TICKET_NUMBER} AS ticket_number FROM passenger_feed QUALIFY row_number() OVER ({_LATEST_FIRST}) = 1)
WHERE ticket_number IS NOT NULL GROUP BY ticket_number"""

STREAM_ENCODE_PASSENGERS = f"""
WITH training AS {TRAIN}
SELECT message_id, passenger_id, {robust_scale("age", "training")} AS num__age,
    {robust_scale("fare", "training")} AS num__fare, {robust_scale(FAMILY_SIZE, "training")} AS num__family_size,
    {known_indicator_names(("sex", "embarked"), "training")} AS indicators,
    {target_encode(f"coalesce({TITLE}, 'missing')")} AS cat_target__title
FROM (SELECT * FROM training UNION ALL BY NAME SELECT * FROM {_MESSAGES}) QUALIFY message_id IS NOT NULL"""

STREAM_ENSEMBLE_PREDICTIONS = f"""
SELECT passenger_id, members, members >= 5 AS complete, probability, prediction FROM {ENSEMBLE}"""

STREAM_DAILY_CONFUSION = f"""
SELECT first_scored_at::DATE AS day, count(*) AS scored, count(*) - count(survived) AS pending, {CONFUSION_COUNTS},
    avg((survived = predicted)::INT) AS accuracy
FROM (SELECT *, prediction AS predicted FROM {ENSEMBLE}) LEFT JOIN {OUTCOMES} USING (passenger_id) GROUP BY 1"""

STREAM_TARGET_STATISTICS = f"""
SELECT *, {smoothed_target_mean("n", "survivors / n", "sum(survivors) OVER () / sum(n) OVER ()")} AS title_code
FROM (
    SELECT coalesce({TITLE}, 'missing') AS title, count(*) AS n, sum(survived)::BIGINT AS survivors
    FROM passengers_past JOIN {OUTCOMES} USING (passenger_id) GROUP BY 1)"""
