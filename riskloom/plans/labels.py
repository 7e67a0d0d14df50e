"""Jobs that derive proxy risk labels, join labels to other tables and compare risk classes."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.learning import proxy_labels
from riskloom.learning.proxy_labels import CLUSTER, LABELLERS
from riskloom.operators import comparison, risk
from riskloom.operators.columns import numbers_by_group
from riskloom.operators.customers import net_rfm
from riskloom.operators.distributions import Distributions
from riskloom.operators.joins import join_lookup
from riskloom.operators.profiling import class_balance
from riskloom.operators.splits import filter_labelled_rows
from riskloom.plans.inputs import (
    load_payment_features,
    load_rfm_features,
    load_or_build_customer_summary,
)
from riskloom.schema import CLASSES, CUSTOMER, DEFAULT_SEED, LABEL, RFM
from riskloom.sources.tables import (
    read_dataset,
    read_table,
    write_csv,
    write_reports,
    write_table,
)
from riskloom.sources.workspace import resolve_output_dir, materialize


def proxy_target_ratio(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    features_path: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster the customers, label the riskiest cluster as high risk and rebalance the classes.

    This is the main labelling job. Reads customer features from ``features_path`` if given;
    otherwise computes them and writes ``customer_features`` first. Writes ``target.csv`` and a
    nested summary report.
    """
    job_dir = resolve_output_dir(spark, "proxy_target_ratio", output_dir)
    if features_path:
        features = materialize(read_dataset(spark, features_path))
    else:
        features = write_table(
            load_payment_features(spark, data_dir), f"{job_dir}/customer_features"
        )
    labels = proxy_labels.label_by_ratio(features, seed)
    run_concurrently(
        spark,
        lambda: write_csv(labels.customers, f"{job_dir}/target.csv"),
        lambda: write_reports(spark, job_dir, summary=labels.summary()),
    )
    return labels.customers


def proxy_target_recency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster the customers and label the most dormant cluster as high risk.

    Writes ``labelled_payments`` and a report of the cluster means.
    """
    job_dir = resolve_output_dir(spark, "proxy_target_recency", output_dir)
    labels = proxy_labels.label_by_recency(load_rfm_features(spark, data_dir), seed)
    payments = read_table(spark, data_dir, "payments")
    customer_labels = labels.customers.select(CUSTOMER, LABEL)
    labelled_payments = join_lookup(
        payments, customer_labels, [CUSTOMER], ["transaction_id"]
    )
    run_concurrently(
        spark,
        lambda: write_table(labelled_payments, f"{job_dir}/labelled_payments"),
        lambda: write_reports(spark, job_dir, clusters=labels.clusters),
    )
    return labels.customers


def proxy_target_zscore(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Label customers by clustering on log-scaled features and ranking the clusters by z-score.

    Joins the label to the stored ``customer_summary`` and writes it as ``labelled_customers``,
    along with reports on the clusters and the differences between the two classes.
    """
    job_dir = resolve_output_dir(spark, "proxy_target_zscore", output_dir)
    labels, summary = run_concurrently(
        spark,
        lambda: proxy_labels.label_by_zscore(load_rfm_features(spark, data_dir), seed),
        lambda: load_or_build_customer_summary(spark, data_dir, job_dir),
    )

    def write_labelled_customers() -> None:
        labelled_summary = risk.attach_target(summary, CUSTOMER, labels.customers)
        saved_summary = write_table(labelled_summary, f"{job_dir}/labelled_customers")
        write_reports(
            spark, job_dir, coverage=risk.compute_label_coverage(saved_summary)
        )

    def write_cluster_reports() -> None:
        write_reports(
            spark,
            job_dir,
            clusters=labels.clusters,
            cluster_statistics=risk.compute_segment_profile(labels.customers, CLUSTER),
            class_differences=comparison.mann_whitney(labels.customers, RFM),
        )

    run_concurrently(spark, write_labelled_customers, write_cluster_reports)
    return labels.customers


def quantile_target(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label profiles with a total amount above the 75th percentile as high risk.

    Writes ``labelled_profiles.csv`` and a report of the threshold and class balance.
    """
    job_dir = resolve_output_dir(spark, "quantile_target", output_dir)
    labelled = risk.label_by_quantile(read_table(spark, data_dir, "training_profiles"))
    threshold = labelled.select("threshold").limit(1).scalar()
    balance_report = class_balance(labelled, LABEL).withColumn("threshold", threshold)
    run_concurrently(
        spark,
        lambda: write_csv(
            labelled.drop("threshold"), f"{job_dir}/labelled_profiles.csv"
        ),
        lambda: write_reports(spark, job_dir, classes=balance_report),
    )
    return labelled.select(CUSTOMER, "amount_sum", "threshold", LABEL)


def labeller_agreement(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute pairwise agreement among the three clustering labellers and the quantile rule.

    Low agreement suggests that a proxy label reflects its method more than customer behaviour.
    """
    features = load_rfm_features(spark, data_dir)
    results = run_concurrently(
        spark, *(partial(labeller, features, seed) for labeller in LABELLERS.values())
    )
    labels_by_method = {
        name: result.customers for name, result in zip(LABELLERS, results)
    }
    labels_by_method["quantile"] = risk.label_by_quantile(features, "total_amount")
    label_dfs = (
        df.select(CUSTOMER, F.col(LABEL).alias(name))
        for name, df in labels_by_method.items()
    )
    joined_labels = reduce(lambda left, right: left.join(right, CUSTOMER), label_dfs)
    return comparison.label_agreement(joined_labels, list(labels_by_method))


def label_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join customer risk labels to the payments. Unmatched payments get a null label."""
    columns = ["transaction_id", "loaded_at", CUSTOMER, "amount"]
    payments = read_table(spark, data_dir, "payments").select(columns)
    customer_labels = read_table(spark, data_dir, "customer_labels")
    return join_lookup(payments, customer_labels, [CUSTOMER], ["transaction_id"])


def attach_target(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join segments and risk labels to the partner's clients, defaulting to low risk.

    Writes ``clients`` and a coverage report of how many clients had no label.
    """
    job_dir = resolve_output_dir(spark, "attach_target", output_dir)
    feed = read_table(spark, data_dir, "partner_feed").dropna(subset="client_ref")
    labelled_clients = risk.attach_target(
        feed.groupBy("client_ref").agg(F.count("*").alias("partner_rows")),
        "client_ref",
        read_table(spark, data_dir, "customer_segments"),
        read_table(spark, data_dir, "customer_labels"),
    )
    saved_clients = write_table(labelled_clients, f"{job_dir}/clients")
    write_reports(spark, job_dir, coverage=risk.compute_label_coverage(saved_clients))
    return saved_clients


def compare_risk_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, stddev and median of recency, frequency and net value per risk class."""
    return comparison.compare_classes(_load_labelled_rfm(spark, data_dir), RFM)


def risk_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for recency, frequency and net value per risk class."""
    customers = _load_labelled_rfm(spark, data_dir)
    distributions = Distributions.of(
        customers, numbers_by_group(RFM, LABEL, CLASSES), (LABEL, "measure")
    )
    box_stats = distributions.box_stats().dropna(subset="median_value")
    return box_stats.drop("iqr", "lower_fence", "upper_fence", "outlier_pct")


def mann_whitney_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Mann-Whitney U tests between the risk classes on recency, frequency and net value."""
    return comparison.mann_whitney(_load_labelled_rfm(spark, data_dir), RFM)


def _load_labelled_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled_rows(
        net_rfm(load_rfm_features(spark, data_dir, "customer_labels"), LABEL)
    )
