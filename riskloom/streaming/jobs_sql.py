"""DuckDB SQL reference queries for the streaming jobs' output after all input is processed."""

from riskloom.plans.evaluation_sql import build_confusion_query
from riskloom.plans.inputs_sql import NET_RFM
from riskloom.plans.scoring_sql import RESPONSES

REQUEST_RESPONSES = f"SELECT * EXCLUDE (received_at) FROM {RESPONSES}"

CURRENT_RFM = f"""
SELECT customer_id, last_time, recency, frequency, monetary FROM {NET_RFM} JOIN (
    SELECT customer_id, max(transaction_start_time) AS last_time FROM payments GROUP BY 1)
USING (customer_id)"""

DAILY_FRAUD_COUNTS = """
SELECT transaction_start_time::DATE AS transaction_date, count(*) AS payment_count,
    count(*) FILTER (fraud_result = 1) AS fraud_count, 100 * fraud_count / count(*) AS fraud_pct
FROM payments WHERE transaction_start_time IS NOT NULL GROUP BY 1"""

CONFUSION_PER_RUN = f"SELECT * FROM {build_confusion_query()}"
