"""Evaluation jobs for saved models and the predictions logged by training runs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.learning.scoring import as_predictions, score
from riskloom.learning.store import load_model
from riskloom.operators import curves, estimates, metrics
from riskloom.operators.metrics import HEADLINE_METRICS
from riskloom.operators.splits import TEST, filter_labelled_rows
from riskloom.schema import LABEL, RUN_AND_SPLIT
from riskloom.sources.tables import (
    read_dataset,
    read_table,
    overwrite_partitions,
    table_path,
    write_csv,
    write_json,
    write_table,
)
from riskloom.sources.workspace import resolve_output_dir, materialize


def evaluate_stored_model(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    data_path: str | None = None,
    target: str = LABEL,
) -> DataFrame:
    """Score a labelled table with a saved model and compute evaluation metrics.

    Defaults to the production model and the training profiles.
    """
    dataset = read_dataset(
        spark, data_path or table_path(data_dir, "training_profiles")
    )
    model = load_model(spark, model_path or table_path(data_dir, "model_weights"))
    scored = score(model, filter_labelled_rows(dataset, target))
    return metrics.evaluate(materialize(as_predictions(scored, label=target)))


def evaluation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an evaluation report for each run's test predictions and return the metrics.

    Every call writes one JSON file per run, plus the ROC and precision-recall curves, to a new
    timestamped directory under ``evaluations``, so earlier reports are not overwritten.
    """
    now = datetime.now(UTC)
    report_dir = resolve_output_dir(spark, "evaluation_report", output_dir)
    report_dir = f"{report_dir}/evaluations/{now:%Y%m%dT%H%M%S.%f}"
    predictions = metrics.decided_cases(_read_test_predictions(spark, data_dir))
    ranked_scores = curves.rank_scores(predictions, ["run_id"])

    def write_run_reports() -> DataFrame:
        metrics_df = materialize(
            metrics.evaluate(predictions, ["run_id"], ranked_scores)
        )
        run_name = F.concat(F.lit("run-"), "run_id").alias("name")
        metadata_columns = [
            "run_id",
            run_name,
            F.lit(now.isoformat()).alias("created_at"),
        ]
        reports = metrics.nested_report(metrics_df, metadata_columns)
        write_json(
            reports.withColumn("run", F.col("run_id")), f"{report_dir}/runs", "run"
        )
        return metrics_df

    metrics_df, *_ = run_concurrently(
        spark,
        write_run_reports,
        lambda: write_table(curves.roc_curve(ranked_scores), f"{report_dir}/roc_curve"),
        lambda: write_table(
            curves.precision_recall_curve(ranked_scores),
            f"{report_dir}/precision_recall",
        ),
    )
    return metrics_df


def run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record each finished run's parameters, cross-validation score, and train and test metrics.

    The ``run_metrics`` table is partitioned by run: recording a run again overwrites only that
    run's partition.
    """
    job_dir = resolve_output_dir(spark, "run_metrics", output_dir)
    metrics_df = metrics.headline_metrics(
        _read_predictions(spark, data_dir), RUN_AND_SPLIT
    )
    run_columns = ["model_name", "search_type", "params", "cv_score"]
    records = metrics_df.join(_read_finished_runs(spark, data_dir), "run_id")
    records = materialize(
        records.select(*RUN_AND_SPLIT, *run_columns, "row_count", *HEADLINE_METRICS)
    )
    overwrite_partitions(records, f"{job_dir}/run_metrics", "run_id")
    return records


def leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    metric: str = "roc_auc",
) -> DataFrame:
    """Rank each experiment's finished runs by a test metric or ``cv_score`` and flag the best.

    Test metrics default to 0 without test predictions. Writes ``comparison.csv`` in rank order.
    """
    job_dir = resolve_output_dir(spark, "leaderboard", output_dir)
    metrics_df = metrics.headline_metrics(
        _read_test_predictions(spark, data_dir), ["run_id"]
    )
    runs = _read_finished_runs(spark, data_dir).join(metrics_df, "run_id", "left")
    ranked_runs = materialize(
        metrics.rank_runs(runs.fillna(0.0, list(HEADLINE_METRICS)), metric).select(
            "run_id",
            "experiment",
            "model_name",
            "search_type",
            "roc_auc",
            "accuracy",
            "precision",
            "recall",
            "f1_score",
            "run_rank",
            "is_best",
        )
    )
    write_csv(
        ranked_runs.orderBy("experiment", "run_rank"), f"{job_dir}/comparison.csv"
    )
    return ranked_runs


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and derived rates per run and split, including failed runs."""
    confusion = metrics.confusion_matrix(
        _read_predictions(spark, data_dir), RUN_AND_SPLIT
    )
    return metrics.with_rates(confusion)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with averages, per run and split."""
    return metrics.classification_report(
        _read_predictions(spark, data_dir), RUN_AND_SPLIT
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve per run and split, dropping redundant intermediate points."""
    return curves.roc_curve(
        curves.rank_scores(_read_predictions(spark, data_dir), RUN_AND_SPLIT)
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every threshold, per run and split."""
    ranked_scores = curves.rank_scores(
        _read_predictions(spark, data_dir), RUN_AND_SPLIT
    )
    return curves.precision_recall_curve(ranked_scores)


def estimate_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC per run and split to within 0.003, in a single pass without sorting."""
    return estimates.estimate_roc_auc(_read_predictions(spark, data_dir), RUN_AND_SPLIT)


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_predictions")


def _read_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_predictions(spark, data_dir).filter(F.col("data_split") == TEST)


def _read_finished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs").filter(
        F.col("run_status") == "finished"
    )
