"""DuckDB reference queries for the evaluation jobs."""

from riskloom.plans.inputs_sql import (
    SERVED_PROBABILITY,
    expand_template,
    nullif_nan,
    safe_divide,
)

_LABELLED_PREDICTIONS = f"""(SELECT * REPLACE ({nullif_nan("y_proba")} AS y_proba) FROM model_predictions
    WHERE y_true IN (0, 1))"""
_RATES = ("precision", "recall", "f1_score")


def build_confusion_query(predictions: str = _LABELLED_PREDICTIONS) -> str:
    """Build a subquery of confusion matrix counts and derived rates per run and split."""
    return f"""(
    SELECT run_id, data_split,
        count(*) FILTER (y_true = 0 AND y_pred = 0) AS tn,
        count(*) FILTER (y_true = 0 AND y_pred = 1) AS fp,
        count(*) FILTER (y_true = 1 AND y_pred = 0) AS fn,
        count(*) FILTER (y_true = 1 AND y_pred = 1) AS tp,
        {safe_divide("tp + tn", "count(*)")} AS accuracy, {safe_divide("tp", "tp + fp")} AS precision,
        {safe_divide("tp", "tp + fn")} AS recall, {safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1_score,
        {safe_divide("tn", "tn + fp")} AS specificity
    FROM {predictions} WHERE y_pred IN (0, 1) GROUP BY 1, 2)"""


def _build_thresholds_query(predictions: str) -> str:
    return f"""(
    SELECT *, (sum(pos) OVER so_far)::BIGINT AS tp, (sum(neg) OVER so_far)::BIGINT AS fp,
        sum(pos) OVER run AS positives, sum(neg) OVER run AS negatives,
        row_number() OVER so_far AS place,
        lead(pos) OVER so_far IS DISTINCT FROM pos
            OR lead(neg) OVER so_far IS DISTINCT FROM neg AS bends
    FROM (
        SELECT run_id, data_split, y_proba AS threshold, sum(y_true) AS pos, sum(1 - y_true) AS neg
        FROM {predictions} WHERE y_proba IS NOT NULL GROUP BY ALL)
    WINDOW run AS (PARTITION BY run_id, data_split),
        so_far AS (PARTITION BY run_id, data_split ORDER BY threshold DESC))"""


def _build_metrics_query(predictions: str) -> str:
    return f"""(SELECT * FROM {build_confusion_query(predictions)} LEFT JOIN (
        SELECT run_id, data_split,
            if(sum(pos) * sum(neg) = 0, 0.5,
                sum(neg * (2 * tp - pos)) / (2 * sum(pos) * sum(neg))) AS roc_auc,
            if(sum(pos) * sum(neg) = 0, 0.5, sum(pos * tp / (tp + fp)) / sum(pos))
                AS average_precision
        FROM {_build_thresholds_query(predictions)} GROUP BY 1, 2) USING (run_id, data_split))"""


_SERVED_PREDICTIONS = f"""(
    SELECT *, (y_proba > 0.5)::INT AS y_pred FROM (
        SELECT 0 AS run_id, 'all' AS data_split, is_high_risk AS y_true,
            {SERVED_PROBABILITY} AS y_proba
        FROM training_profiles WHERE is_high_risk IN (0, 1)))"""

STORED_MODEL_METRICS = f"""
SELECT * EXCLUDE (run_id, data_split) FROM {_build_metrics_query(_SERVED_PREDICTIONS)}"""

HOLDOUT_METRICS = f"""
SELECT * EXCLUDE (data_split) FROM {_build_metrics_query(_LABELLED_PREDICTIONS)} WHERE data_split = 'test'"""

RUN_METRICS = f"""
SELECT run_id, data_split, model_name, search_type, params, {nullif_nan("cv_score")} AS cv_score,
    tn + fp + fn + tp AS row_count, accuracy, precision, recall, f1_score,
    coalesce(roc_auc, 0.5) AS roc_auc
FROM {_build_metrics_query(_LABELLED_PREDICTIONS)} JOIN model_runs USING (run_id) WHERE run_status = 'finished'"""

LEADERBOARD = f"""
SELECT * EXCLUDE (started_at),
    (row_number() OVER (PARTITION BY experiment ORDER BY roc_auc DESC, started_at, run_id))::INT
        AS run_rank,
    run_rank = 1 AS is_best
FROM (
    SELECT run_id, experiment, model_name, search_type, started_at,
        if(tn IS NULL, 0, coalesce(roc_auc, 0.5)) AS roc_auc,
        {expand_template("coalesce(@, 0) AS @", ["accuracy", *_RATES])}
    FROM model_runs LEFT JOIN ({HOLDOUT_METRICS}) USING (run_id) WHERE run_status = 'finished')"""

CONFUSION_MATRICES = f"SELECT * FROM {build_confusion_query()}"

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT run_id, data_split, '1' AS report_line, precision, recall, f1_score,
        tp + fn AS support, accuracy
    FROM {build_confusion_query()}
    UNION ALL
    SELECT run_id, data_split, '0', {safe_divide("tn", "tn + fn")}, specificity,
        {safe_divide("2 * tn", "2 * tn + fp + fn")}, tn + fp, accuracy
    FROM {build_confusion_query()})
SELECT * FROM classes
UNION ALL
SELECT run_id, data_split, 'macro avg', {expand_template("avg(@)", _RATES)}, sum(support)::BIGINT, accuracy
FROM classes GROUP BY ALL
UNION ALL
SELECT run_id, data_split, 'weighted avg', {expand_template("sum(@ * support) / sum(support)", _RATES)},
    sum(support)::BIGINT, accuracy
FROM classes GROUP BY ALL"""

ROC_CURVES = f"""
WITH points AS (
    SELECT run_id, data_split,
        row_number() OVER (PARTITION BY run_id, data_split ORDER BY place) AS point_no,
        threshold, fp, tp, negatives, positives
    FROM {_build_thresholds_query(_LABELLED_PREDICTIONS)} WHERE place = 1 OR bends)
SELECT * EXCLUDE (negatives, positives), fp / nullif(negatives, 0) AS fpr,
    tp / nullif(positives, 0) AS tpr
FROM (
    SELECT * FROM points
    UNION ALL
    SELECT DISTINCT run_id, data_split, 0, NULL, 0, 0, negatives, positives FROM points)"""

PRECISION_RECALL_CURVES = f"""
WITH points AS {_build_thresholds_query(_LABELLED_PREDICTIONS)}
SELECT run_id, data_split, place AS point_no, threshold, tp / (tp + fp) AS precision,
    if(positives = 0, 1, tp / positives) AS recall
FROM points
UNION ALL
SELECT DISTINCT run_id, data_split, 0, NULL, 1, 0 FROM points"""
