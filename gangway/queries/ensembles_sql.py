"""DuckDB reference SQL for ``gangway.queries.ensembles``."""

from gangway.queries.inputs_sql import (
    AGE_GROUP,
    ENSEMBLE,
    FARE_EDGES,
    FARE_RANGE,
    MEMBER_SCORES,
    OUTCOMES,
    PAST,
    plain,
    unpivot_columns,
)

WRITE_SUBMISSION = f"""
SELECT passenger_id, coalesce(prediction, 0) AS survived
FROM passengers_past LEFT JOIN {ENSEMBLE} USING (passenger_id)"""

DETAILED_PREDICTIONS = f"""
SELECT passenger_id, sex, pclass, {AGE_GROUP} AS age_group, embarked, {FARE_RANGE} AS fare_range, probability,
    uncertainty, prediction
FROM (SELECT *, (SELECT {FARE_EDGES} FROM {PAST}) AS edges FROM {PAST}) JOIN {ENSEMBLE} USING (passenger_id)"""

ENSEMBLE_UNCERTAINTY = f"""
SELECT passenger_id, members, probability, uncertainty, coalesce(probability > 0.6, false)::INT AS prediction,
    coalesce(uncertainty > 0.15, false) AS uncertain
FROM {ENSEMBLE}"""

ENSEMBLE_WEIGHTED = f"""
WITH weights AS (
    SELECT model_id,
        coalesce(max(list_max(list_filter(epoch_values, lambda v: NOT isnan(v))))
            FILTER (metric = 'val_accuracy'), 0) AS best
    FROM training_logs GROUP BY model_id)
SELECT passenger_id, count(*)::INT AS members, sum(weight) AS weight_sum,
    CASE WHEN count(p) = count(*) THEN round(fsum(weight * p) / nullif(weight_sum, 0), 15) END AS probability,
    coalesce(probability > 0.3, false)::INT AS prediction
FROM (SELECT *, coalesce(best, 1) AS weight FROM {MEMBER_SCORES} LEFT JOIN weights USING (model_id))
GROUP BY passenger_id"""

PROBABILITY_SUMMARY = f"""
SELECT count(*) AS total, count(*) - count(probability) AS undefined,
    count(*) FILTER (probability > 0.5) AS predicted_survivors, predicted_survivors / nullif(total, 0) AS survival_rate,
    count(*) FILTER (uncertainty > 0.15) AS uncertain, uncertain / nullif(total, 0) AS uncertain_rate,
    avg(probability) AS mean_probability, stddev_pop(probability) AS std_probability,
    min(probability) AS min_probability, max(probability) AS max_probability
FROM {ENSEMBLE}"""

PROBABILITY_HISTOGRAM = f"""
SELECT band::INT AS band, (band - 1) / 5 AS lower_edge, band / 5 AS upper_edge, count(probability) AS n,
    n / (SELECT nullif(count(DISTINCT passenger_id), 0) FROM member_scores) AS share
FROM range(1, 6) bands(band)
LEFT JOIN {ENSEMBLE} ON probability >= (band - 1) / 5 AND (probability < band / 5 OR band = 5) GROUP BY bands.band"""

PREDICTED_VS_OBSERVED_RATES = f"""
WITH everyone AS (
    SELECT * FROM passengers_past JOIN {ENSEMBLE} USING (passenger_id) UNION ALL BY NAME SELECT * FROM passengers_train)
SELECT name AS dimension, coalesce(value, 'missing') AS level, count(prediction) AS scored_rows,
    avg(prediction) AS predicted_rate, count(survived) AS train_rows, avg(survived) AS observed_rate,
    predicted_rate - observed_rate AS gap
FROM {unpivot_columns("everyone", {"all": "'all'", **plain("pclass", "sex", "embarked")}, "VARCHAR")} GROUP BY 1, 2"""

ENSEMBLE_VS_MEMBERS = f"""
SELECT model_id, count(*) AS n, avg((own = survived)::INT) AS member_accuracy,
    avg((prediction = survived)::INT) AS ensemble_accuracy, avg((own = prediction)::INT) AS agreement
FROM (SELECT *, coalesce(p > 0.5, false)::INT AS own FROM {MEMBER_SCORES})
JOIN {ENSEMBLE} USING (passenger_id) JOIN {OUTCOMES} USING (passenger_id) GROUP BY model_id"""

# Isotonic regression by the max-min formula: fit[i] = max over start <= i of min over end >= i of mean(start..end).
CALIBRATE_ENSEMBLE = """
WITH points AS (
    SELECT run_id, if(NOT isnan(probability), probability, 5e-1) AS x, count(*) AS n, sum(survived) AS positives
    FROM holdout_scores GROUP BY ALL
), means AS (
    SELECT a.run_id, a.x AS start, b.x, sum(b.positives) OVER upwards / sum(b.n) OVER upwards AS mean
    FROM points a JOIN points b ON a.run_id = b.run_id AND a.x <= b.x
    WINDOW upwards AS (PARTITION BY a.run_id, a.x ORDER BY b.x)
), curves AS MATERIALIZED (
    SELECT run_id, x, max(lowest) AS y
    FROM (SELECT *, min(mean) OVER (PARTITION BY run_id, start ORDER BY x DESC) AS lowest FROM means) GROUP BY ALL
), given AS (
    SELECT DISTINCT passenger_id, model_id, run_id, if(isnan(probability), NULL, probability) AS raw
    FROM member_scores LEFT JOIN (SELECT model_id, min(run_id) AS run_id FROM training_logs GROUP BY 1) USING (model_id)
), corrected AS (
    SELECT passenger_id, raw, given.run_id IN (SELECT run_id FROM curves) AS has_curve,
        coalesce(a.y + (b.y - a.y) * (raw - a.x) / (b.x - a.x), a.y, b.y, raw) AS calibrated
    FROM given
    ASOF LEFT JOIN curves a ON given.run_id = a.run_id AND raw >= a.x
    ASOF LEFT JOIN curves b ON given.run_id = b.run_id AND raw < b.x
)
SELECT passenger_id, count(*)::INT AS members, (count(*) FILTER (has_curve))::INT AS calibrated_members,
    if(count(raw) = count(*), avg(raw), NULL) AS raw_probability,
    if(count(raw) = count(*), avg(calibrated), NULL) AS probability,
    if(round(probability, 9) > 5e-1, 1, 0) AS prediction
FROM corrected GROUP BY passenger_id
"""
