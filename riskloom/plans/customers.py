"""Customer-level tables aggregated from the payments table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numeric import log_scale, round_half_even, sum_or_zero
from riskloom.functions.temporal import time_literal
from riskloom.operators import customers
from riskloom.operators.columns import numbers, stack
from riskloom.operators.distributions import Distributions, histograms
from riskloom.operators.frequencies import mode_from_counts
from riskloom.operators.incremental import (
    batch_totals,
    features_from_totals,
    merge_totals,
)
from riskloom.operators.joins import merge_feature_tables
from riskloom.operators.ordering import rank_all
from riskloom.operators.rhythm import compute_payment_intervals
from riskloom.plans.inputs import load_rfm_features, load_or_build_customer_summary
from riskloom.schema import CUSTOMER, RFM
from riskloom.sources.snapshots import SnapshotTable
from riskloom.sources.tables import read_table, write_csv, write_table
from riskloom.sources.workspace import resolve_output_dir, materialize, scratch_dir


def build_customer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute recency, frequency, monetary value and amount statistics per customer.

    Writes the features to ``customer_features.csv`` for the labelling job.
    """
    job_dir = resolve_output_dir(spark, "build_customer_features", output_dir)
    totals = customers.customer_totals(read_table(spark, data_dir, "payments"))
    features = customers.with_recency(materialize(totals)).drop("last_time")
    write_csv(features, f"{job_dir}/customer_features.csv")
    return features


def net_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer recency, frequency and net value as of the day after the last payment."""
    return customers.net_rfm(load_rfm_features(spark, data_dir))


def refresh_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute recency for labelled customers, defaulting to 180 days if they have no payments."""
    labelled_customers = read_table(spark, data_dir, "customer_labels").select(CUSTOMER)
    return customers.refresh_recency(
        labelled_customers, read_table(spark, data_dir, "payments")
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount statistics, date statistics and most frequent categories per customer."""
    profiles = customers.customer_profile(read_table(spark, data_dir, "payments"))
    return customers.with_rounded_amounts(profiles)


def build_rhythm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tenure and payment interval statistics per customer."""
    return compute_payment_intervals(read_table(spark, data_dir, "payments"))


def load_or_build_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ensure the customer summary is persisted, then read it back as downstream jobs would."""
    job_dir = resolve_output_dir(spark, "load_or_build_summary", output_dir)
    load_or_build_customer_summary(spark, data_dir, job_dir)
    return load_or_build_customer_summary(spark, data_dir, job_dir)


def rank_customers_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by descending net amount, with nulls last."""
    net_amounts = (
        read_table(spark, data_dir, "payments")
        .dropna(subset=CUSTOMER)
        .groupBy(CUSTOMER)
        .agg(round_half_even(F.sum("amount")).alias("net_amount"))
    )
    return rank_all(
        net_amounts, [F.desc_nulls_last("net_amount"), CUSTOMER], "sort_position"
    )


def describe_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of each net RFM measure."""
    rfm = customers.net_rfm(load_rfm_features(spark, data_dir))
    return Distributions.of(rfm, numbers(RFM), ["measure"]).describe()


def rfm_histograms(spark: SparkSession, data_dir: str, *, bins: int = 50) -> DataFrame:
    """Compute net RFM histograms, plus log-scale versions for frequency and net value."""
    log_columns = {f"{name}_log": log_scale(name) for name in ("frequency", "monetary")}
    rfm = customers.net_rfm(load_rfm_features(spark, data_dir))
    values = stack(rfm, numbers(RFM) | log_columns, "measure")
    return histograms(values, "measure", bins=bins, count_name="customer_count")


def merge_feature_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine debit, credit and partner features with a full outer join on customer ID."""
    amount = F.col("amount")
    payment_features = (
        read_table(spark, data_dir, "payments")
        .filter(F.col(CUSTOMER).isNotNull() & (amount != 0))
        .groupBy(CUSTOMER)
        .agg(
            F.count_if(amount > 0).alias("debit_count"),
            sum_or_zero(F.when(amount > 0, amount)).alias("debit_sum"),
            F.count_if(amount < 0).alias("credit_count"),
            sum_or_zero(F.when(amount < 0, amount)).alias("credit_sum"),
        )
    )
    partner_features = (
        read_table(spark, data_dir, "partner_feed")
        .dropna(subset="client_ref")
        .groupBy(
            F.col("client_ref").alias(CUSTOMER),
            F.col("merchant_category").alias("category"),
        )
        .agg(F.count("*").alias("row_count"))
        .groupBy(CUSTOMER)
        .agg(
            F.sum("row_count").alias("partner_rows"),
            mode_from_counts(F.isnotnull("category")).alias("top_merchant_category"),
        )
    )
    return merge_feature_tables([payment_features, partner_features], CUSTOMER)


def customer_features_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    today: str | None = None,
) -> DataFrame:
    """Upsert each newly loaded month of payments into the persisted customer totals.

    A month is closed once a later one has been loaded. It is then merged into ``customer_totals``
    exactly once and filtered out of later scans. The latest month may still receive rows, so every
    run recomputes it as ``open_month``. Returns features over the closed and open months combined
    or, if ``today`` is set, over the months before the one containing that date.
    """
    job_dir = resolve_output_dir(spark, "customer_features_upsert", output_dir)
    payments = read_table(spark, data_dir, "payments")
    load_month = F.trunc(F.col("loaded_at").cast("date"), "month")
    schema = batch_totals(payments, load_month).schema
    table = SnapshotTable(spark, f"{job_dir}/customer_totals", schema, merge_totals)
    if (last_batch := table.last_batch()) is not None:
        payments = payments.filter(
            F.col("loaded_at") >= time_literal(_from_month_index(last_batch + 1))
        )
    if today:
        payments = payments.filter(
            load_month < date.fromisoformat(today).replace(day=1)
        )

    # Aggregate all pending months in one pass; each upsert then reads only its month's partition.
    with scratch_dir(spark, "pending_months") as staging_dir:
        pending = write_table(
            batch_totals(payments, load_month), staging_dir, "last_batch"
        )
        months = sorted(
            month for [month] in pending.select("last_batch").distinct().collect()
        )
        for month in months[:-1]:
            table.upsert(
                _to_month_index(month), pending.filter(F.col("last_batch") == month)
            )
        latest_totals = pending.filter(F.col("last_batch").isin(months[-1:]))
        open_month = write_table(latest_totals, f"{job_dir}/open_month")
    return features_from_totals(merge_totals(table.read(), open_month))


def _to_month_index(day: date) -> int:
    return 12 * day.year + day.month - 1


def _from_month_index(number: int) -> date:
    return date(number // 12, number % 12 + 1, 1)
