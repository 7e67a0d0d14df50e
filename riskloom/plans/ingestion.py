"""Ingestion and export jobs for payment CSV files and the partner feed."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.parsing import parse_number, parse_timestamp
from riskloom.operators import customers
from riskloom.operators.columns import detect_roles
from riskloom.operators.csv_lines import number_lines, parse_csv_lines
from riskloom.operators.ordering import top_rows
from riskloom.plans.feeds import profile_feed, parse_time_and_amount
from riskloom.schema import CUSTOMER, PAYMENT_RECORD, PAYMENT_TIME
from riskloom.sources.tables import (
    read_table,
    read_text,
    write_csv,
    write_reports,
    write_table,
)
from riskloom.sources.workspace import resolve_output_dir, create_local_dataframe

log = logging.getLogger(__name__)


def ingest_payment_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files: str | None = None,
    header: str | None = None,
) -> DataFrame:
    """Parse raw CSV lines into a typed table and quarantine malformed records.

    Reads the CSV ``files`` if given, otherwise the ``payment_lines`` table. Pass the ``header``
    line if its column names differ from the schema. One pass writes both partitions of ``lines``:
    ``outcome=accepted`` holds the typed payments, and ``outcome=quarantined`` identifies the file
    and line number for the sender to fix. Returns all non-header lines.
    """
    job_dir = resolve_output_dir(spark, "ingest_payment_csv", output_dir)
    if files:
        lines = number_lines(read_text(spark, files))
    else:
        lines = read_table(spark, data_dir, "payment_lines")
    is_valid = F.col("refusal").isNull()
    records = parse_csv_lines(lines, PAYMENT_RECORD, header).select(
        "line_id",
        "file_name",
        "line_no",
        *PAYMENT_RECORD.names,
        F.col("refusal").alias("reason"),
        F.when(~is_valid, F.col("line_text")).alias("line_text"),
        F.when(is_valid, "accepted").otherwise("quarantined").alias("outcome"),
    )
    return write_table(records, f"{job_dir}/lines", "outcome").select(
        "line_id",
        (F.col("outcome") == "accepted").alias("accepted"),
        *PAYMENT_RECORD.names,
    )


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the payments to CSV, then read them back as downstream jobs would."""
    job_dir = resolve_output_dir(spark, "csv_round_trip", output_dir)
    return write_csv(read_table(spark, data_dir, "payments"), f"{job_dir}/payments.csv")


def first_loaded_payments(
    spark: SparkSession, data_dir: str, *, count: int = 10_000
) -> DataFrame:
    """Return the first ``count`` payments in load order, independent of the storage layout."""
    columns = ["loaded_at", "transaction_id", CUSTOMER, PAYMENT_TIME]
    payments = read_table(spark, data_dir, "payments").select(columns)
    return top_rows(
        payments, [F.asc_nulls_last(name) for name in columns], count, "load_rank"
    )


def parse_partner_feed(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse the partner feed's timestamp and amount strings and flag unparseable values.

    With ``strict``, an unparseable timestamp fails the job instead.
    """
    feed = read_table(spark, data_dir, "partner_feed").withColumns(
        {
            "txn_time": parse_timestamp("txn_date", strict=strict),
            "amount": parse_number("txn_amt"),
        }
    )
    return feed.select(
        "txn_id",
        "client_ref",
        "txn_time",
        "amount",
        (F.isnotnull("txn_date") & F.isnull("txn_time")).alias("bad_time"),
        (F.isnotnull("txn_amt") & F.isnull("amount")).alias("bad_amount"),
    )


def partner_rfm_by_roles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute recency, frequency and net value per partner customer, detecting columns by name.

    Detection is heuristic, so the role-to-column mapping is written as a report.
    """
    job_dir = resolve_output_dir(spark, "partner_rfm_by_roles", output_dir)
    feed = read_table(spark, data_dir, "partner_feed")
    roles = detect_roles(feed.columns)
    roles_df = create_local_dataframe(
        spark, asdict(roles).items(), "role string, column_name string"
    )
    write_reports(spark, job_dir, roles=roles_df)
    return customers.net_rfm(
        customers.customer_features(parse_time_and_amount(feed, roles), roles)
    )


def partner_profile_by_roles(
    spark: SparkSession, data_dir: str, *, max_categories: int = 5
) -> DataFrame:
    """Build partner customer profiles, detecting column roles and categorical columns."""
    feed = read_table(spark, data_dir, "partner_feed")
    roles = detect_roles(feed.columns, optional=["time", "amount"])
    log.info("Reading the partner feed with %s", roles)
    return profile_feed(feed, roles, max_categories)
