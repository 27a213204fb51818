"""Shared DuckDB SQL expressions and subqueries."""

from gangway.plans.passengers import RARE_TITLES

_RAW_TITLE = r"nullif(regexp_extract(full_name, ' ([A-Za-z]+)\.', 1), '')"
TITLE = f"(CASE WHEN {_RAW_TITLE} IN {RARE_TITLES} THEN 'Rare' ELSE {_RAW_TITLE} END)"
TICKET_NUMBER = "nullif(regexp_extract(ticket, '[0-9]+'), '')::DOUBLE"
TICKET_PREFIX = "coalesce(nullif(regexp_extract(ticket, '[A-Za-z]+'), ''), 'NUM')"
CABIN_LETTER = "nullif(substr(cabin, 1, 1), '')"
PCLASS_SEX = "(pclass || '_' || sex)"
FAMILY_SIZE = "(sibsp + parch + 1)"
FARE_PER_PERSON = f"(fare / {FAMILY_SIZE})"
AGE_GROUP = """(CASE WHEN age <= 0 THEN NULL WHEN age <= 12 THEN 'Child' WHEN age <= 20 THEN 'Teen'
    WHEN age <= 30 THEN 'Young_Adult' WHEN age <= 50 THEN 'Adult' WHEN age > 50 THEN 'Senior' END)"""

# An aggregate for the six fare bin edges, and a fare's bin index and label given those `edges`.
FARE_EDGES = "quantile_cont(fare, [0, 0.2, 0.4, 0.6, 0.8, 1])"
FARE_RANGE_INDEX = """(
    1 + (fare > edges[2])::INT + (fare > edges[3])::INT + (fare > edges[4])::INT + (fare > edges[5])::INT)"""
FARE_RANGE = f"['Very_Low', 'Low', 'Medium', 'High', 'Very_High'][{FARE_RANGE_INDEX}]"


def nan_to_null(table: str) -> str:
    """Return a subquery that replaces NaN ages and fares in ``table`` with null."""
    return f"(SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare) FROM {table})"


TRAIN = nan_to_null("passengers_train")
SCORE = nan_to_null("passengers_score")
PAST = nan_to_null("passengers_past")
TRAIN_AND_SCORE = f"(SELECT 'train' AS source, * FROM {TRAIN} UNION ALL BY NAME SELECT 'score' AS source, * FROM {SCORE})"

MEMBER_SCORES = """(
    SELECT DISTINCT passenger_id, model_id, if(isnan(probability), NULL, probability) AS p, scored_at
    FROM member_scores)"""
ENSEMBLE = f"""(
    SELECT *, coalesce(probability > 0.5, false)::INT AS prediction
    FROM (
        SELECT passenger_id, count(*)::INT AS members, min(scored_at) AS first_scored_at,
            CASE WHEN count(p) = count(*) THEN round(favg(p), 15) END AS probability,
            CASE WHEN count(p) = count(*) THEN stddev_pop(p) END AS uncertainty
        FROM {MEMBER_SCORES} GROUP BY passenger_id))"""
OUTCOMES = """(
    SELECT passenger_id, survived FROM outcome_reports WHERE survived IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY reported_at DESC, report_id DESC) = 1)"""


def unpivot_columns(table: str, columns: dict[str, str], sql_type: str) -> str:
    """Return a subquery that unpivots ``columns`` into ``name``/``value`` rows, casting values to ``sql_type``."""
    structs = ", ".join(
        f"{{'name': '{name}', 'value': ({expr})::{sql_type}}}"
        for name, expr in columns.items()
    )
    return f"(SELECT *, unnest([{structs}], recursive := true) FROM {table})"


def plain(*names: str) -> dict[str, str]:
    """Map each column name to itself, for use with ``unpivot_columns``."""
    return {name: name for name in names}


def smoothed_target_mean(row_count: str, mean: str, prior: str) -> str:
    """Return an expression for a category's target mean, smoothed towards ``prior``."""
    weight = f"(1 / (1 + exp((20 - {row_count}) / 10)))"
    return f"coalesce({weight} * {mean} + (1 - {weight}) * {prior}, {prior})"


def target_encode(level: str, label: str = "survived") -> str:
    """Return a window expression that target-encodes ``level``. Unlabelled rows must have a null label."""
    window = f"OVER (PARTITION BY {level})"
    return smoothed_target_mean(
        f"count({label}) {window}", f"avg({label}) {window}", f"avg({label}) OVER ()"
    )


def robust_scale(expr: str, train_table: str) -> str:
    """Return an expression that imputes, centres and scales ``expr`` using its median and IQR in ``train_table``."""
    median = f"(SELECT median(({expr})::DOUBLE) FROM {train_table})"
    imputed = f"coalesce({expr}, {median})"
    iqr = f"(SELECT quantile_cont({imputed}, 0.75) - quantile_cont({imputed}, 0.25) FROM {train_table})"
    return f"({imputed} - {median}) / coalesce(nullif({iqr}, 0), 1)"


def known_indicator_names(columns: tuple[str, ...], train_table: str) -> str:
    """Return an expression listing a row's active one-hot features, omitting categories unseen in ``train_table``."""
    name_exprs = (
        f"""CASE WHEN coalesce({name}, 'missing') IN (SELECT coalesce({name}, 'missing') FROM {train_table})
            THEN 'cat_onehot__{name}_' || coalesce({name}, 'missing') END"""
        for name in columns
    )
    return f"list_filter([{', '.join(name_exprs)}], lambda name: name IS NOT NULL)"
