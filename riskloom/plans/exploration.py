"""Exploratory analysis of payments: individual profiling reports and a combined reporting job."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.functions.numeric import signed_log1p
from riskloom.functions.temporal import calendar_columns
from riskloom.operators import distributions, estimates, frequencies, profiling
from riskloom.operators.columns import aliased, columns_of_kind, numbers, stack
from riskloom.operators.distributions import Distributions
from riskloom.schema import CUSTOMER, LABEL, PAYMENT_TIME, PROFILE_CATEGORIES
from riskloom.sources.tables import read_table, write_csv, write_reports
from riskloom.sources.workspace import resolve_output_dir, materialize

# The quartiles, plus the percentiles at which the preprocessing job caps values.
PERCENTILES = (1, 25, 50, 75, 99)


def explore_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the payments and export them with calendar columns.

    Writes ``payments_with_calendar.csv`` and ``reports``. Returns each payment's calendar columns.
    """
    job_dir = resolve_output_dir(spark, "explore_payments", output_dir)
    payments = read_table(spark, data_dir, "payments")
    calendar_exprs = calendar_columns(PAYMENT_TIME)
    enriched_payments = payments.withColumns(calendar_exprs)

    def write_column_reports() -> None:
        numeric_distributions = _compute_numeric_distributions(payments)
        report_exprs = {
            "overview": profiling.overview_structs(payments),
            "fraud": profiling.class_balance_structs("fraud_result"),
            "numeric": numeric_distributions.description_lines(),
            "outliers": numeric_distributions.box_lines(),
            "correlations": distributions.correlation_structs(
                list(numeric_distributions.series)
            ),
        }
        aggregates = materialize(payments.agg(*aliased(report_exprs)))
        reports = {name: aggregates.select(F.inline(name)) for name in report_exprs}
        missing = profiling.missing_report(reports["overview"])
        write_reports(spark, job_dir, **reports, missing=missing)

    def write_count_reports() -> None:
        daily, hourly = profiling.compute_daily_and_hourly_volume(payments)
        top_values = frequencies.top_values(payments, columns_of_kind(payments, "text"))
        write_reports(
            spark,
            job_dir,
            top_categories=top_values,
            daily_volume=daily,
            hourly_volume=hourly,
        )

    def write_customer_reports() -> None:
        payment_counts = materialize(profiling.count_payments_per_customer(payments))
        write_reports(
            spark,
            job_dir,
            activity=profiling.compute_activity_stats(payment_counts),
            top_customers=profiling.top_customers(payment_counts),
        )

    run_concurrently(
        spark,
        lambda: write_csv(enriched_payments, f"{job_dir}/payments_with_calendar.csv"),
        write_column_reports,
        write_count_reports,
        write_customer_reports,
    )
    return enriched_payments.select(
        "transaction_id", "loaded_at", CUSTOMER, PAYMENT_TIME, *calendar_exprs
    )


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input table's dimensions and each column's type and non-null count."""
    table_names = ("payments", "partner_feed", "training_profiles")
    return _union_table_reports(spark, data_dir, table_names, profiling.table_overview)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in payments and the partner feed, excluding first occurrences."""
    return _union_table_reports(
        spark, data_dir, ("payments", "partner_feed"), profiling.duplicate_count
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payments: size, date range, customers, accounts, fraud rate and missing values."""
    return profiling.payment_summary(read_table(spark, data_dir, "payments"))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values for each affected payment column and for the whole table."""
    overview = profiling.table_overview(read_table(spark, data_dir, "payments"))
    return profiling.missing_report(overview)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of each numeric payment column."""
    return _compute_numeric_distributions(
        read_table(spark, data_dir, "payments")
    ).describe()


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, IQR fences, whiskers and outlier rate of each numeric payment column."""
    payments = read_table(spark, data_dir, "payments")
    return _compute_numeric_distributions(payments).box_stats().drop("median_value")


def trimmed_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 50
) -> DataFrame:
    """Compute a histogram per numeric payment column, excluding outliers that would distort it."""
    payments = read_table(spark, data_dir, "payments")
    inliers = stack(
        payments,
        _compute_numeric_distributions(payments).without_outliers(),
        "column_name",
    )
    return distributions.histograms(inliers, "column_name", bins=bins)


def amount_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 50
) -> DataFrame:
    """Compute raw and signed-log histograms of all amounts, including outliers and refunds."""
    scales = {"amount": F.col("amount"), "amount_log": signed_log1p("amount")}
    amounts = stack(read_table(spark, data_dir, "payments"), scales, "measure")
    return distributions.histograms(amounts, "measure", bins=bins)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for every pair of numeric payment columns."""
    payments = read_table(spark, data_dir, "payments")
    return distributions.correlation_matrix(
        payments, columns_of_kind(payments, "number")
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts per string column and flag low-cardinality columns."""
    payments = read_table(spark, data_dir, "payments")
    return frequencies.distinct_counts(payments, columns_of_kind(payments, "text"))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent values per string column, or all if it has at most 20."""
    payments = read_table(spark, data_dir, "payments")
    return frequencies.top_values(payments, columns_of_kind(payments, "text"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and proportion of every value in the categorical payment columns."""
    return frequencies.value_shares(
        read_table(spark, data_dir, "payments"), PROFILE_CATEGORIES
    )


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments by transaction start date."""
    return profiling.daily_volume(read_table(spark, data_dir, "payments"))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments by hour of day."""
    return profiling.hourly_volume(read_table(spark, data_dir, "payments"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the binary class distributions of the fraud flag and the risk label."""
    fraud = profiling.class_balance(
        read_table(spark, data_dir, "payments"), "fraud_result"
    )
    risk = profiling.class_balance(
        read_table(spark, data_dir, "customer_labels"), LABEL
    )
    return fraud.union(risk)


def activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median, stddev, min and max of the number of payments per customer."""
    payment_counts = profiling.count_payments_per_customer(
        read_table(spark, data_dir, "payments")
    )
    return profiling.compute_activity_stats(
        materialize(payment_counts.select("payment_count"))
    )


def top_customers(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the customers with the most payments."""
    payment_counts = profiling.count_payments_per_customer(
        read_table(spark, data_dir, "payments")
    )
    return profiling.top_customers(payment_counts, count)


def estimate_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per string column, using sketches to avoid shuffling every ID."""
    payments = read_table(spark, data_dir, "payments")
    return estimates.estimate_distinct_counts(
        payments, columns_of_kind(payments, "text")
    )


def estimate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and capping limits of numeric columns in a single pass using sketches."""
    payments = read_table(spark, data_dir, "payments")
    numeric_columns = columns_of_kind(payments, "number")
    return estimates.estimate_quantiles(payments, numeric_columns, PERCENTILES)


def _compute_numeric_distributions(rows: DataFrame) -> Distributions:
    return Distributions.of(rows, numbers(columns_of_kind(rows, "number")))


def _union_table_reports(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    report: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    reports = (
        report(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in names
    )
    return reduce(DataFrame.union, reports)
