"""DuckDB reference SQL for ``gangway.queries.encoding``."""

from gangway.queries.cleaning_sql import ENGINEERED
from gangway.queries.inputs_sql import (
    TRAIN_AND_SCORE,
    CABIN_LETTER,
    FARE_PER_PERSON,
    PCLASS_SEX,
    TICKET_NUMBER,
    TITLE,
    TRAIN,
    known_indicator_names,
    plain,
    robust_scale,
    smoothed_target_mean,
    unpivot_columns,
    target_encode,
)

_NUMERIC = ("age", "fare", "family_size", "fare_per_person", "ticket_group_size")
_ONE_HOT = (
    "sex",
    "embarked",
    "deck",
    "family_type",
    "fare_range",
    "age_group",
    "age_pclass",
)
_SCALED_COLUMNS = {
    **plain("age", "fare", "sibsp", "parch"),
    "fare_per_person": FARE_PER_PERSON,
}
_INDICATOR_COLUMNS = {
    **plain("sex", "embarked"),
    "cabin_letter": CABIN_LETTER,
    **plain("pclass"),
}

ROBUST_SCALE = f"""
WITH training AS {TRAIN}
SELECT source, passenger_id,
    {", ".join(f"{robust_scale(expression, 'training')} AS {name}" for name, expression in _SCALED_COLUMNS.items())}
FROM {TRAIN_AND_SCORE}"""

ONE_HOT_ENCODE = f"""
WITH cells AS (SELECT source, passenger_id, name, coalesce(value, 'missing') AS level
    FROM {unpivot_columns(TRAIN_AND_SCORE, _INDICATOR_COLUMNS, "VARCHAR")})
SELECT source, passenger_id,
    list((c.level = l.level)::INT ORDER BY list_position({list(_INDICATOR_COLUMNS)}, name), l.level) AS indicators,
    (4 - count(*) FILTER (c.level = l.level))::INT AS unseen_columns
FROM cells c JOIN (SELECT DISTINCT name, level FROM cells WHERE source = 'train') l USING (name)
GROUP BY source, passenger_id"""

TARGET_ENCODE = f"""
SELECT source, passenger_id, title, {target_encode("title")} AS title_code,
    pclass_sex, {target_encode("pclass_sex")} AS pclass_sex_code
FROM (SELECT *, coalesce({TITLE}, 'missing') AS title, coalesce({PCLASS_SEX}, 'missing') AS pclass_sex FROM {TRAIN_AND_SCORE})"""

TARGET_ENCODE_TICKETS = f"""
SELECT source, passenger_id, ticket_number, count(survived) OVER (PARTITION BY ticket_number) AS train_rows,
    {target_encode("ticket_number")} AS ticket_code
FROM (SELECT *, {TICKET_NUMBER} AS ticket_number FROM {TRAIN_AND_SCORE})"""

TARGET_ENCODE_OUT_OF_FOLD = f"""
WITH folded AS (
    SELECT passenger_id, survived, ((passenger_id % 5 + 5) % 5 + 1)::INT AS fold, coalesce({TITLE}, 'missing') AS title
    FROM passengers_train),
outside AS (
    SELECT p.fold, p.title, count(*) FILTER (o.title = p.title) AS n,
        avg(o.survived) FILTER (o.title = p.title) AS mean,
        avg(o.survived) AS prior
    FROM (SELECT DISTINCT fold, title FROM folded) p JOIN folded o ON o.fold != p.fold GROUP BY p.fold, p.title)
SELECT passenger_id, fold, title, {smoothed_target_mean("n", "mean", "prior")} AS title_code
FROM folded LEFT JOIN outside USING (fold, title)"""

ENCODE_BY_COLUMN_ROLES = f"""
WITH prepared AS (
    SELECT o_orderkey, o_custkey, coalesce(o_orderstatus = 'F', false)::INT AS label,
        CASE WHEN isfinite(o_totalprice) THEN o_totalprice END AS price,
        coalesce(o_orderpriority, 'missing') AS priority
    FROM orders)
SELECT o_orderkey, label, {robust_scale("price", "prepared")} AS num__o_totalprice,
    list_transform(levels, lambda level: (level = priority)::INT) AS indicators,
    {target_encode("o_custkey", "label")} AS cat_target__o_custkey
FROM (SELECT *, (SELECT list_sort(list(DISTINCT priority)) FROM prepared) AS levels FROM prepared)"""

# Shared CTEs that define `encoded` (the encoded training and scoring rows) and `catalog` (their feature metadata).
ENCODED_TABLES_CTES = f"""
engineered AS MATERIALIZED {ENGINEERED},
training AS MATERIALIZED (SELECT * FROM engineered WHERE source = 'train'),
encoded AS (
    SELECT source, passenger_id, survived,
        {", ".join(f"{robust_scale(name, 'training')} AS num__{name}" for name in _NUMERIC)},
        {known_indicator_names(_ONE_HOT, "training")} AS indicators,
        {target_encode("coalesce(title, 'missing')")} AS cat_target__title,
        {target_encode("coalesce(pclass_sex, 'missing')")} AS cat_target__pclass_sex,
        is_alone AS bin__is_alone
    FROM engineered),
origins AS (
    SELECT 1 AS part, 'num' AS kind, unnest({list(_NUMERIC)}) AS source_column, NULL AS level
    UNION SELECT 2, 'cat_onehot', name, coalesce(value, 'missing')
        FROM {unpivot_columns("training", plain(*_ONE_HOT), "VARCHAR")}
    UNION VALUES (3, 'cat_target', 'title', NULL), (4, 'cat_target', 'pclass_sex', NULL), (5, 'bin', 'is_alone', NULL)),
catalog AS (
    SELECT row_number() OVER (ORDER BY part, list_position({[*_NUMERIC, *_ONE_HOT]}, source_column), level)::INT
            AS feature_no,
        feature, kind, source_column, level, coalesce(display_name, feature) AS display_name
    FROM (SELECT *, kind || '__' || source_column || coalesce('_' || level, '') AS feature FROM origins)
    LEFT JOIN display_names USING (feature))"""

PREPROCESS_FEATURES = f"WITH {ENCODED_TABLES_CTES} SELECT * FROM encoded"

FEATURE_CATALOG = f"WITH {ENCODED_TABLES_CTES} SELECT * FROM catalog"
