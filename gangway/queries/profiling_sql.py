"""DuckDB SQL equivalents of the queries in ``gangway.queries.profiling``."""

from gangway.queries.inputs_sql import (
    AGE_GROUP,
    TRAIN_AND_SCORE,
    CABIN_LETTER,
    FAMILY_SIZE,
    FARE_EDGES,
    FARE_RANGE,
    PCLASS_SEX,
    SCORE,
    TITLE,
    TRAIN,
    plain,
    unpivot_columns,
)
from gangway.sources.tables import LABELLED_PASSENGERS, PASSENGERS

_CATEGORICAL = plain("pclass", "sex", "sibsp", "parch", "ticket", "cabin", "embarked")

PROFILE_TABLES = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, '{name}' AS column_name, {position} AS column_no, count(*) AS row_count,
        {len(columns)} AS column_count, count(*) - count({name}) AS missing,
        count(DISTINCT {name}) + (missing > 0)::INT AS distinct_values, distinct_values < 10 AS low_cardinality
    FROM {table}"""
    for source, table, columns in (
        ("train", TRAIN, LABELLED_PASSENGERS),
        ("score", SCORE, PASSENGERS),
    )
    for position, name in enumerate(columns, 1)
)

VALUE_COUNTS = f"""
SELECT name AS column_name, value AS level, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY name) AS share
FROM {unpivot_columns(TRAIN, _CATEGORICAL, "VARCHAR")} WHERE value IS NOT NULL GROUP BY name, value"""

_COVERAGE_COLUMNS = {
    **plain("sex", "embarked", "pclass"),
    "cabin_letter": CABIN_LETTER,
    "title": TITLE,
}

LEVEL_COVERAGE = f"""
SELECT name AS column_name, coalesce(value, 'missing') AS level,
    count(*) FILTER (source = 'train') AS train_rows, count(*) FILTER (source = 'score') AS score_rows,
    train_rows / (SELECT nullif(count(*), 0) FROM passengers_train) AS train_share,
    score_rows / (SELECT nullif(count(*), 0) FROM passengers_score) AS score_share, train_rows = 0 AS unseen
FROM {unpivot_columns(TRAIN_AND_SCORE, _COVERAGE_COLUMNS, "VARCHAR")} GROUP BY 1, 2"""

_SEGMENTS = {
    **plain("sex", "pclass", "embarked"),
    "age_group": AGE_GROUP,
    "fare_range": FARE_RANGE,
}

SEGMENT_RATES = f"""
WITH with_edges AS (SELECT *, (SELECT {FARE_EDGES} FROM {TRAIN}) AS edges FROM {TRAIN})
SELECT name AS dimension, coalesce(value, 'missing') AS level, count(*) AS n, sum(survived)::BIGINT AS survivors,
    avg(survived) AS survival_rate
FROM {unpivot_columns("with_edges", _SEGMENTS, "VARCHAR")} GROUP BY 1, 2"""

_CROSSTAB_CANDIDATES = {
    **_CATEGORICAL,
    "family_size": FAMILY_SIZE,
    "is_alone": f"({FAMILY_SIZE} = 1)::INT",
    "has_cabin": "(cabin IS NOT NULL)::INT",
}

SURVIVAL_CROSSTAB = f"""
WITH cells AS {unpivot_columns(TRAIN, _CROSSTAB_CANDIDATES, "VARCHAR")},
kept AS (
    SELECT name FROM (SELECT DISTINCT name, value FROM cells) GROUP BY name HAVING count(*) < 10
    ORDER BY list_position({list(_CROSSTAB_CANDIDATES)}, name) LIMIT 6)
SELECT name AS feature, value AS level, count(*) AS n, 100 * avg(1 - survived) AS died_percent,
    100 * avg(survived) AS survived_percent
FROM cells JOIN kept USING (name) WHERE value IS NOT NULL GROUP BY name, value"""

CLASS_SEX_SUMMARY = f"""
SELECT coalesce({PCLASS_SEX}, 'missing') AS pclass_sex, count(*) AS n, sum(survived)::BIGINT AS survivors,
    avg(survived) AS survival_rate, avg(filled / {FAMILY_SIZE}) AS mean_fare_per_person
FROM (SELECT *, coalesce(fare, median(fare) OVER (PARTITION BY pclass)) AS filled FROM {TRAIN}) GROUP BY 1"""
