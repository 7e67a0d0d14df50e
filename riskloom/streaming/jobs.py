"""Structured Streaming jobs.

By default, a job processes all available files and returns its result. Rerunning with the same
``output_dir`` processes only new files. If ``every`` is set to a trigger interval, such as
"1 minute", the job runs until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.learning.ensemble import needs_batches
from riskloom.learning.scoring import SCORE_COLUMNS, score_requests
from riskloom.learning.store import load_model
from riskloom.operators.customers import customer_totals, net_rfm, with_recency
from riskloom.operators.metrics import confusion_matrix, with_rates
from riskloom.operators.profiling import daily_volume
from riskloom.schema import (
    CUSTOMER,
    MODEL_PREDICTIONS,
    PAYMENTS,
    RUN_AND_SPLIT,
    SCORE_REQUESTS,
)
from riskloom.sources.tables import table_path
from riskloom.sources.workspace import resolve_output_dir
from riskloom.streaming.runner import (
    append_by_batch,
    append_to_table,
    upsert_to_table,
    stream_table,
)


def score_requests_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_path: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score incoming requests, appending a score or a rejection for each to ``replies``.

    For a forest stored as a table, results go to ``batch_replies``, with a separate checkpoint.
    """
    job_dir = resolve_output_dir(spark, "score_requests_stream", output_dir)
    model = load_model(spark, model_path or table_path(data_dir, "model_weights"))
    requests_df = stream_table(spark, data_dir, "score_requests", SCORE_REQUESTS)

    def build_responses(df: DataFrame) -> DataFrame:
        return score_requests(model, df).drop("payload")

    if needs_batches(model):
        responses_df = append_by_batch(
            requests_df, build_responses, job_dir, "batch_replies", every
        )
    else:
        responses_df = append_to_table(
            build_responses(requests_df), job_dir, "replies", every
        )
    return responses_df.select("request_id", "accepted", *SCORE_COLUMNS)


def customer_rfm_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Upsert each customer's last payment time, frequency and net amount into ``customer_rfm``.

    Recency is computed on read because each new payment can change it for every customer.
    """
    job_dir = resolve_output_dir(spark, "customer_rfm_stream", output_dir)
    payments_df = stream_table(spark, data_dir, "payments", PAYMENTS)
    totals_df = customer_totals(payments_df).select(
        CUSTOMER, "last_time", "frequency", "total_amount"
    )
    stored_df = upsert_to_table(totals_df, [CUSTOMER], job_dir, "customer_rfm", every)
    return net_rfm(with_recency(stored_df), "last_time")


def daily_volume_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Upsert daily payment and fraud counts into ``daily_volume``, including late-arriving rows."""
    job_dir = resolve_output_dir(spark, "daily_volume_stream", output_dir)
    fraud_count = F.count_if(F.col("fraud_result") == 1)
    daily_df = daily_volume(
        stream_table(spark, data_dir, "payments", PAYMENTS),
        fraud_count=fraud_count,
        fraud_pct=100.0 * fraud_count / F.count("*"),
    )
    return upsert_to_table(
        daily_df, ["transaction_date"], job_dir, "daily_volume", every
    )


def prediction_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Upsert the confusion matrix and its rates per run and split into ``prediction_metrics``."""
    job_dir = resolve_output_dir(spark, "prediction_metrics_stream", output_dir)
    predictions_df = stream_table(
        spark, data_dir, "model_predictions", MODEL_PREDICTIONS
    )
    metrics_df = with_rates(confusion_matrix(predictions_df, RUN_AND_SPLIT))
    return upsert_to_table(
        metrics_df, RUN_AND_SPLIT, job_dir, "prediction_metrics", every
    )
