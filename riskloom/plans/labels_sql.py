"""DuckDB reference queries for the label jobs with deterministic results."""

from riskloom.plans.inputs_sql import (
    NET_RFM,
    PAYMENTS,
    box_stats,
    cents,
    nullif_nan,
    union_from_template,
)
from riskloom.schema import RFM

_MEASURES = union_from_template(
    f"""SELECT is_high_risk, '@' AS measure, @::DOUBLE AS x
    FROM {NET_RFM} JOIN customer_labels USING (customer_id)
    WHERE is_high_risk IN (0, 1) AND @ IS NOT NULL""",
    RFM,
)

QUANTILE_LABELS = f"""
SELECT *, coalesce(amount_sum > threshold, FALSE)::INT AS is_high_risk FROM (
    SELECT *, quantile_cont(amount_sum, 0.75) OVER () AS threshold
    FROM (SELECT customer_id, {nullif_nan("amount_sum")} AS amount_sum FROM training_profiles))"""

LABELLED_PAYMENTS = f"""
SELECT transaction_id, loaded_at, customer_id, amount, is_high_risk
FROM {PAYMENTS} LEFT JOIN customer_labels USING (customer_id)"""

LABELLED_PARTNER_CLIENTS = """
SELECT client_ref, partner_rows, segment, coalesce(l.is_high_risk, 0) AS is_high_risk,
    l.is_high_risk IS NULL AS label_missing
FROM (
    SELECT client_ref, count(*) AS partner_rows
    FROM partner_feed WHERE client_ref IS NOT NULL GROUP BY 1)
LEFT JOIN customer_segments s ON s.customer_id = client_ref
LEFT JOIN customer_labels l ON l.customer_id = client_ref"""

RISK_GROUP_COMPARISON = f"""
SELECT is_high_risk, measure, count(*) AS customer_count, {cents("avg(x)")} AS mean_value,
    {cents("stddev_samp(x)")} AS std_value, {cents("median(x)")} AS median_value
FROM {_MEASURES} GROUP BY 1, 2"""

RISK_BOX_STATS = box_stats(_MEASURES, "is_high_risk, measure")
