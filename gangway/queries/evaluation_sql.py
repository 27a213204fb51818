"""DuckDB reference SQL for ``gangway.queries.evaluation``. ROC AUC is computed from rank sums."""

from gangway.queries.inputs_sql import plain, unpivot_columns

_SCORED = """(
    SELECT *, (p > 0.5)::INT AS predicted
    FROM (SELECT *, if(isfinite(probability), probability, 0.5) AS p FROM holdout_scores))"""

CONFUSION_COUNTS = """
    count(*) FILTER (survived = 1 AND predicted = 1) AS tp, count(*) FILTER (survived = 0 AND predicted = 1) AS fp,
    count(*) FILTER (survived = 1 AND predicted = 0) AS fn, count(*) FILTER (survived = 0 AND predicted = 0) AS tn"""


def _counts_and_roc(table: str, keys: str) -> str:
    return f"""(
        SELECT {keys}, count(*) AS n, {CONFUSION_COUNTS}, (tp + tn) / n AS accuracy,
            (sum(midrank * survived) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS roc_auc
        FROM (
            SELECT *,
                rank() OVER (PARTITION BY {keys} ORDER BY p) + (count(*) OVER (PARTITION BY {keys}, p) - 1) / 2 AS midrank
            FROM {table})
        GROUP BY {keys})"""


def _pr_points(keys: str) -> str:
    return f"""(
        SELECT *, tp / (tp + fp) AS "precision", tp / nullif(max(tp) OVER (PARTITION BY {keys}), 0) AS recall
        FROM (
            SELECT DISTINCT {keys}, dense_rank() OVER above AS point_no, p AS threshold,
                (sum(survived) OVER above)::BIGINT AS tp, (sum(1 - survived) OVER above)::BIGINT AS fp
            FROM {_SCORED} WINDOW above AS (PARTITION BY {keys} ORDER BY p DESC)))"""


def _all_metrics(keys: str) -> str:
    return f"""(
        SELECT * FROM {_counts_and_roc(_SCORED, keys)} JOIN (
            SELECT {keys}, sum(area) AS pr_auc
            FROM (
                SELECT *,
                    (recall - lag(recall, 1, 0) OVER w) * ("precision" + lag("precision", 1, 1) OVER w) / 2 AS area
                FROM {_pr_points(keys)} WINDOW w AS (PARTITION BY {keys} ORDER BY point_no))
            GROUP BY {keys}) USING ({keys}))"""


FOLD_METRICS = f"SELECT * FROM {_all_metrics('run_id, fold')}"

CV_SUMMARY = f"""
SELECT run_id, count(*)::INT AS folds, avg(accuracy) AS mean_accuracy, stddev_pop(accuracy) AS std_accuracy,
    avg(roc_auc) AS mean_roc_auc, avg(pr_auc) AS mean_pr_auc
FROM ({FOLD_METRICS}) GROUP BY run_id"""

CONFUSION_MATRIX = f"""
SELECT run_id, fold, (cell // 2)::INT AS actual, (cell % 2)::INT AS predicted, count(*) FILTER (own_cell = cell) AS n
FROM (SELECT run_id, fold, 2 * survived + predicted AS own_cell, unnest(range(4)) AS cell FROM {_SCORED})
GROUP BY run_id, fold, cell"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT run_id, fold, c::VARCHAR AS entry,
        coalesce(avg((survived = c)::INT) FILTER (predicted = c), 0) AS "precision",
        coalesce(avg((predicted = c)::INT) FILTER (survived = c), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
        count(*) FILTER (survived = c) AS support, avg((survived = predicted)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS c FROM {_SCORED})
    GROUP BY run_id, fold, c HAVING bool_or(c IN (survived, predicted)))
SELECT * FROM classes
UNION ALL
SELECT run_id, fold, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY run_id, fold
UNION ALL
SELECT run_id, fold, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY run_id, fold"""

PRECISION_RECALL_F1 = f"""
SELECT run_id, fold, tp / (tp + fp + 1e-7) AS "precision", tp / (tp + fn + 1e-7) AS recall,
    2 * "precision" * recall / ("precision" + recall + 1e-7) AS f1
FROM (SELECT run_id, fold, {CONFUSION_COUNTS} FROM {_SCORED} GROUP BY run_id, fold)"""

POOLED_CURVE_AREAS = f"""
SELECT run_id, n, tp + fn AS survivors, roc_auc, pr_auc,
    row_number() OVER (ORDER BY round(roc_auc, 6) DESC NULLS LAST, run_id)::INT AS place
FROM {_all_metrics("run_id")}"""

PR_CURVE = f"SELECT * FROM {_pr_points('run_id, fold')}"

SMOOTHED_LOG_LOSS = f"""
SELECT run_id, fold, count(*) AS n, avg(-(t * ln(q) + (1 - t) * ln(1 - q))) AS log_loss
FROM (SELECT *, least(greatest(p, 1e-7), 1 - 1e-7) AS q, 9e-1 * survived + 5e-2 AS t FROM {_SCORED}) GROUP BY ALL"""

FOCAL_LOSS = f"""
SELECT run_id, fold, count(*) AS n,
    avg(if(survived = 1, -0.25 * (1 - q) * (1 - q) * ln(q), -0.75 * q * q * ln(1 - q))) AS focal_loss
FROM (SELECT *, least(greatest(p, 1e-9), 1 - 1e-9) AS q FROM {_SCORED}) GROUP BY ALL"""

THRESHOLD_SWEEP = f"""
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    row_number() OVER (PARTITION BY run_id ORDER BY tp + tn DESC, step) = 1 AS is_best
FROM (
    SELECT run_id, step, step / 1e2 AS threshold, {CONFUSION_COUNTS}
    FROM (
        SELECT *, (p > step / 1e2)::INT AS predicted
        FROM (SELECT run_id, survived, p, unnest(range(1, 100))::INT AS step FROM {_SCORED}))
    GROUP BY run_id, step)"""

SEGMENT_METRICS = f"""
WITH known AS (SELECT * FROM {_SCORED} LEFT JOIN passengers_past USING (passenger_id)),
levels AS (
    SELECT *, name AS dimension, coalesce(value, 'missing') AS level
    FROM {unpivot_columns("known", plain("pclass", "sex", "embarked"), "VARCHAR")})
SELECT run_id, dimension, level, n, (tp + fn) / n AS observed_rate, (tp + fp) / n AS predicted_rate, accuracy, roc_auc
FROM {_counts_and_roc("levels", "run_id, dimension, level")}"""

OVERFITTING_REPORT = f"""
WITH lists AS (
    SELECT *, regexp_replace(metric, '_[0-9]+$', '') AS name FROM training_logs
    WHERE regexp_full_match(metric, '(val_)?(loss|accuracy|auc)(_[0-9]+)?')),
cells AS (
    SELECT model_id, run_id, fold, name, epoch, nullif(value, 'NaN'::DOUBLE) AS value
    FROM (SELECT *, unnest(epoch_values) AS value, generate_subscripts(epoch_values, 1)::INT AS epoch FROM lists)
    QUALIFY row_number() OVER (PARTITION BY model_id, run_id, fold, name, epoch ORDER BY metric) = 1),
by_epoch AS (
    SELECT model_id, run_id, fold, max(epoch) OVER (PARTITION BY model_id, run_id, fold) AS epochs, epoch AS best_epoch,
        max(value) FILTER (name = 'loss') AS train_loss, max(value) FILTER (name = 'val_loss') AS valid_loss,
        max(value) FILTER (name = 'accuracy') AS train_accuracy,
        max(value) FILTER (name = 'val_accuracy') AS valid_accuracy
    FROM cells GROUP BY model_id, run_id, fold, epoch),
best AS (
    SELECT * FROM by_epoch WHERE valid_loss IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_id, run_id, fold ORDER BY valid_loss, best_epoch) = 1),
measured AS (
    SELECT run_id, fold, count(*) AS n, avg((predicted = survived)::INT) AS held_out_accuracy
    FROM {_SCORED} GROUP BY run_id, fold)
SELECT *, train_accuracy - held_out_accuracy AS accuracy_gap FROM measured LEFT JOIN best USING (run_id, fold)"""
