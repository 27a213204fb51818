"""DuckDB reference SQL for ``gangway.queries.analysis``. Mutual information compares all pairs of values."""

from gangway.queries.encoding_sql import ENCODED_TABLES_CTES
from gangway.queries.inputs_sql import (
    CABIN_LETTER,
    FAMILY_SIZE,
    FARE_PER_PERSON,
    PCLASS_SEX,
    TICKET_PREFIX,
    TITLE,
    TRAIN,
    plain,
    unpivot_columns,
)

_RAW_NUMERIC_FEATURES = plain("pclass", "age", "sibsp", "parch", "fare")


def _pearson(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def _numbers(columns: dict[str, str]) -> str:
    return f"""SELECT passenger_id, survived, name AS feature, value FROM {unpivot_columns(TRAIN, columns, "DOUBLE")}
        WHERE value IS NOT NULL"""


def _indicators(columns: dict[str, str]) -> str:
    unpivoted = f"(SELECT *, coalesce(value, 'missing') AS level FROM {unpivot_columns(TRAIN, columns, 'VARCHAR')})"
    return f"""SELECT passenger_id, survived, name || '_' || l.level AS feature, (c.level = l.level)::DOUBLE AS value
        FROM {unpivoted} c JOIN (SELECT DISTINCT name, level FROM {unpivoted}) l USING (name)"""


# Both fragments read `observed`, the non-null feature values. Harmonic numbers replace digamma, as constants cancel.
_CORRELATIONS_CTE = f"""correlations AS (
    SELECT feature, {_pearson("value", "survived")} AS correlation FROM observed GROUP BY feature
    HAVING correlation IS NOT NULL)"""
_MUTUAL_INFO_CTES = """
points AS MATERIALIZED (
    SELECT feature, survived, value, count(*) AS copies,
        sum(count(*)) OVER (PARTITION BY feature, survived) AS class_size
    FROM observed GROUP BY feature, survived, value QUALIFY class_size > 1),
others AS NOT MATERIALIZED (
    SELECT a.*, b.survived = a.survived AS same_class, abs(a.value - b.value) AS distance,
        b.copies - (b.survived = a.survived AND b.value = a.value)::INT AS weight
    FROM points a JOIN points b USING (feature)),
radii AS (
    SELECT feature, survived, value, list_max(min(distance, 3)) AS radius
    FROM (SELECT *, unnest(range(least(weight, 3))) FROM others WHERE same_class) GROUP BY ALL),
within AS (
    SELECT feature, survived, value, copies, class_size, sum(weight) FILTER (same_class) AS same, sum(weight) AS near
    FROM others JOIN radii USING (feature, survived, value) WHERE distance <= radius + 1e-9 GROUP BY ALL),
harmonic AS (
    SELECT i, sum(1 / i) OVER (ORDER BY i) - 1 / i AS psi
    FROM (SELECT row_number() OVER () AS i FROM passengers_train)),
information AS (
    SELECT feature, n, greatest(psi + mean_term, 0) AS score
    FROM (
        SELECT feature, sum(copies)::BIGINT AS n, sum(copies * (k.psi - c.psi - m.psi)) / sum(copies) AS mean_term
        FROM within JOIN harmonic k ON k.i = same JOIN harmonic c ON c.i = class_size JOIN harmonic m ON m.i = near
        GROUP BY feature)
    JOIN harmonic ON i = n)"""

_UNENCODED_FEATURES_CTES = f"""observed AS MATERIALIZED (
    {_numbers(_RAW_NUMERIC_FEATURES)} UNION ALL {_indicators({**plain("sex", "embarked"), "cabin_letter": CABIN_LETTER})})"""

_ENCODED_FEATURES_CTES = f"""{ENCODED_TABLES_CTES},
feature_values AS MATERIALIZED (
    SELECT source, passenger_id, survived, feature, value::DOUBLE AS value
    FROM encoded UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('__')))
    UNION ALL
    SELECT source, passenger_id, survived, feature, list_contains(indicators, feature)::DOUBLE
    FROM (SELECT *, unnest((SELECT list(feature) FROM catalog WHERE kind = 'cat_onehot')) AS feature FROM encoded)),
observed AS (SELECT * FROM feature_values WHERE source = 'train' AND value IS NOT NULL),
{_MUTUAL_INFO_CTES},
by_information AS (
    SELECT *, row_number() OVER (ORDER BY round(score, 6) DESC NULLS LAST, feature)::INT AS mi_rank
    FROM catalog LEFT JOIN information USING (feature))"""

FEATURE_ANALYSIS_REPORT = f"""
WITH {_ENCODED_FEATURES_CTES}, {_CORRELATIONS_CTE}
SELECT feature, display_name, correlation,
    CASE WHEN correlation IS NOT NULL
        THEN row_number() OVER (ORDER BY round(abs(correlation), 6) DESC NULLS LAST, feature)::INT
    END AS correlation_rank,
    score AS mi_score, CASE WHEN score IS NOT NULL THEN mi_rank END AS mi_rank
FROM by_information LEFT JOIN correlations USING (feature)"""

_STATISTICS = {
    "mean": "avg(value)",
    "std": "stddev_samp(value)",
    "min": "min(value)",
    "q1": "quantile_cont(value, 0.25)",
    "median": "median(value)",
    "q3": "quantile_cont(value, 0.75)",
    "max": "max(value)",
}

DESCRIBE_TOP_FEATURES = f"""
WITH {_ENCODED_FEATURES_CTES}
SELECT mi_rank, feature, count(*) AS n,
    {", ".join(f"if(abs({expr}) <= 1e-9, 0, {expr}) AS {name}" for name, expr in _STATISTICS.items())}
FROM observed JOIN by_information USING (feature) WHERE mi_rank <= 10 AND score IS NOT NULL GROUP BY mi_rank, feature"""

SELECT_K_BEST = f"""
WITH {_ENCODED_FEATURES_CTES}
SELECT source, passenger_id, list(feature ORDER BY feature_no) AS features,
    list(value ORDER BY feature_no) AS feature_values
FROM feature_values JOIN by_information USING (feature) WHERE mi_rank <= 10 GROUP BY source, passenger_id"""

_CANDIDATE_FEATURES = {
    **_RAW_NUMERIC_FEATURES,
    "fare_per_person": FARE_PER_PERSON,
    "is_female": "coalesce(sex = 'female', false)",
}

MUTUAL_INFORMATION = f"""
WITH observed AS ({_numbers(_CANDIDATE_FEATURES)}), {_MUTUAL_INFO_CTES}
SELECT feature, coalesce(n, 0) AS n, score
FROM (SELECT unnest({list(_CANDIDATE_FEATURES)}) AS feature) LEFT JOIN information USING (feature)"""

CORRELATION_MATRIX = f"""
WITH {_UNENCODED_FEATURES_CTES}, {_CORRELATIONS_CTE},
kept AS (
    SELECT passenger_id, feature, value FROM observed
    WHERE feature IN (SELECT feature FROM correlations ORDER BY round(abs(correlation), 6) DESC, feature LIMIT 10)
    UNION ALL SELECT passenger_id, 'survived', survived FROM passengers_train)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n, {_pearson("a.value", "b.value")} AS correlation
FROM kept a JOIN kept b USING (passenger_id) GROUP BY a.feature, b.feature"""

CORRELATION_EXTREMES = f"""
WITH {_UNENCODED_FEATURES_CTES}, {_CORRELATIONS_CTE}
SELECT side,
    row_number() OVER (PARTITION BY side
        ORDER BY round(correlation, 6) * if(side = 'highest', -1, 1), feature)::INT AS place,
    feature, correlation
FROM (SELECT *, unnest(['highest', 'lowest']) AS side FROM correlations) QUALIFY place <= 10"""

_CATEGORICAL_FEATURES = {
    "sex": "sex",
    "title": TITLE,
    "pclass_sex": PCLASS_SEX,
    "ticket_prefix": TICKET_PREFIX,
}

LEVEL_CORRELATIONS = f"""
WITH observed AS ({_indicators(_CATEGORICAL_FEATURES)})
SELECT row_number() OVER (ORDER BY round(abs(correlation), 6) DESC, feature)::INT AS place, *
FROM (SELECT feature, sum(value)::BIGINT AS n, {_pearson("value", "survived")} AS correlation
    FROM observed GROUP BY feature)
WHERE correlation IS NOT NULL QUALIFY place <= 10"""

TOP_CORRELATIONS_WIDE = f"""
WITH entries AS (
    SELECT label AS own, generate_subscripts(embedding, 1)::INT AS feature_no, unnest(embedding)::DOUBLE AS value
    FROM embeddings WHERE label IS NOT NULL),
pairs AS (
    SELECT label, feature_no, count(*) AS n, {_pearson("value", "(own = label)::INT")} AS correlation
    FROM (SELECT *, unnest((SELECT list(DISTINCT own) FROM entries)) AS label FROM entries WHERE isfinite(value))
    GROUP BY label, feature_no)
SELECT label, row_number() OVER (PARTITION BY label ORDER BY round(abs(correlation), 6) DESC, feature_no)::INT AS place,
    feature_no, n, correlation
FROM pairs WHERE correlation IS NOT NULL QUALIFY place <= 10"""

CLASS_DENSITY = f"""
WITH observed AS ({_numbers({**_RAW_NUMERIC_FEATURES, "family_size": FAMILY_SIZE, "fare_per_person": FARE_PER_PERSON})}),
{_CORRELATIONS_CTE},
curves AS (
    SELECT feature, survived, stddev_samp(value) * count(*) ** (-1 / 5) AS h, min(value) - 3 * h AS low,
        max(value) + 3 * h AS high, sum(count(*)) OVER (PARTITION BY feature) AS total
    FROM observed
    WHERE feature IN (SELECT feature FROM correlations ORDER BY round(abs(correlation), 6) DESC, feature LIMIT 6)
    GROUP BY feature, survived QUALIFY min(value) < max(value)),
grid AS (
    SELECT *, low + (high - low) * (point_no - 1) / 199 AS x
    FROM (SELECT *, unnest(range(1, 201))::INT AS point_no FROM curves))
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density)
FROM (
    SELECT feature, survived, point_no, x,
        sum(exp(-(((x - value) / h) ** 2) / 2) / (h * sqrt(2 * pi()) * total)) AS density
    FROM grid JOIN observed USING (feature, survived) GROUP BY ALL)"""
