"""Check that every job expressible in SQL matches its reference query on edge-case datasets."""

import pytest

from riskloom.plans import (
    customers,
    customers_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    ingestion,
    ingestion_sql,
    labels,
    labels_sql,
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
    segments,
    segments_sql,
    training,
    training_sql,
)
from riskloom.streaming import jobs as streams
from riskloom.streaming import jobs_sql as streams_sql
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    ingestion.ingest_payment_csv: ingestion_sql.INGESTED_LINES,
    ingestion.csv_round_trip: ingestion_sql.CSV_ROUND_TRIP_PAYMENTS,
    ingestion.first_loaded_payments: ingestion_sql.FIRST_LOADED_PAYMENTS,
    ingestion.parse_partner_feed: ingestion_sql.PARSED_PARTNER_FEED,
    ingestion.partner_rfm_by_roles: ingestion_sql.PARTNER_RFM,
    ingestion.partner_profile_by_roles: ingestion_sql.PARTNER_PROFILES,
    exploration.explore_payments: exploration_sql.PAYMENT_CALENDAR,
    exploration.table_overview: exploration_sql.TABLE_OVERVIEW,
    exploration.duplicate_count: exploration_sql.DUPLICATE_COUNTS,
    exploration.dataset_summary: exploration_sql.DATASET_SUMMARY,
    exploration.missing_report: exploration_sql.MISSING_VALUES,
    exploration.describe_numeric: exploration_sql.NUMERIC_DESCRIPTIONS,
    exploration.outlier_report: exploration_sql.OUTLIERS,
    exploration.trimmed_histograms: exploration_sql.TRIMMED_HISTOGRAMS,
    exploration.amount_histograms: exploration_sql.AMOUNT_HISTOGRAMS,
    exploration.correlation_matrix: exploration_sql.CORRELATIONS,
    exploration.distinct_counts: exploration_sql.DISTINCT_COUNTS,
    exploration.top_categories: exploration_sql.TOP_CATEGORIES,
    exploration.value_counts: exploration_sql.VALUE_SHARES,
    exploration.daily_volume: exploration_sql.DAILY_VOLUME,
    exploration.hourly_volume: exploration_sql.HOURLY_VOLUME,
    exploration.class_balance: exploration_sql.CLASS_BALANCE,
    exploration.activity_stats: exploration_sql.ACTIVITY_STATS,
    exploration.top_customers: exploration_sql.TOP_CUSTOMERS,
    preparation.impute_payments: preparation_sql.IMPUTED_PAYMENTS,
    preparation.trim_amount_outliers: preparation_sql.PAYMENTS_WITHIN_FENCES,
    preparation.clipping_report: preparation_sql.CLIPPED_VALUES,
    preparation.preprocess_customers: preparation_sql.PREPROCESSED_CUSTOMERS,
    preparation.build_feature_matrix: preparation_sql.FEATURE_MATRIX,
    preparation.feature_names: preparation_sql.FEATURE_NAMES,
    preparation.encode_new_payments: preparation_sql.NEWLY_ENCODED_PAYMENTS,
    customers.build_customer_features: customers_sql.CUSTOMER_FEATURES,
    customers.net_rfm: customers_sql.NET_RFM,
    customers.refresh_recency: customers_sql.REFRESHED_RECENCY,
    customers.customer_profile: customers_sql.CUSTOMER_PROFILES,
    customers.load_or_build_summary: customers_sql.CUSTOMER_SUMMARY,
    customers.rank_customers_by_value: customers_sql.CUSTOMERS_BY_VALUE,
    customers.describe_rfm: customers_sql.RFM_DESCRIPTIONS,
    customers.rfm_histograms: customers_sql.RFM_HISTOGRAMS,
    customers.merge_feature_blocks: customers_sql.MERGED_FEATURE_BLOCKS,
    customers.customer_features_upsert: customers_sql.FEATURES_AFTER_ALL_MONTHS,
    segments.capped_rfm_points: segments_sql.CAPPED_POINTS,
    segments.segment_inertia: segments_sql.SEGMENT_INERTIA,
    segments.segment_profile: segments_sql.SEGMENT_PROFILES,
    segments.segment_risk_ratio: segments_sql.SEGMENT_RISK_BY_RATIO,
    segments.segment_risk_zscore: segments_sql.SEGMENT_RISK_BY_ZSCORE,
    segments.segment_labels_rebalanced: segments_sql.REBALANCED_SEGMENT_LABELS,
    segments.segment_box_stats: segments_sql.SEGMENT_BOX_STATS,
    segments.segment_density_grids: segments_sql.SEGMENT_DENSITY_GRIDS,
    segments.segment_recency_histograms: segments_sql.SEGMENT_RECENCY_HISTOGRAMS,
    labels.quantile_target: labels_sql.QUANTILE_LABELS,
    labels.label_payments: labels_sql.LABELLED_PAYMENTS,
    labels.attach_target: labels_sql.LABELLED_PARTNER_CLIENTS,
    labels.compare_risk_groups: labels_sql.RISK_GROUP_COMPARISON,
    labels.risk_box_stats: labels_sql.RISK_BOX_STATS,
    evaluation.evaluate_stored_model: evaluation_sql.STORED_MODEL_METRICS,
    evaluation.evaluation_report: evaluation_sql.HOLDOUT_METRICS,
    evaluation.run_metrics: evaluation_sql.RUN_METRICS,
    evaluation.leaderboard: evaluation_sql.LEADERBOARD,
    evaluation.confusion_matrices: evaluation_sql.CONFUSION_MATRICES,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.roc_curve: evaluation_sql.ROC_CURVES,
    evaluation.precision_recall_curve: evaluation_sql.PRECISION_RECALL_CURVES,
    scoring.validate_requests: scoring_sql.REQUEST_VALIDATION_RESULTS,
    scoring.score_requests_batch: scoring_sql.REQUEST_SCORES,
    scoring.score_customer_book: scoring_sql.CUSTOMER_SCORES,
    streams.score_requests_stream: streams_sql.REQUEST_RESPONSES,
    streams.customer_rfm_stream: streams_sql.CURRENT_RFM,
    streams.daily_volume_stream: streams_sql.DAILY_FRAUD_COUNTS,
    streams.prediction_metrics_stream: streams_sql.CONFUSION_PER_RUN,
    preparation.build_context_features: preparation_sql.CONTEXT_FEATURES,
    customers.build_rhythm_features: customers_sql.PAYMENT_INTERVAL_STATS,
    training.balanced_weights: training_sql.BALANCED_WEIGHTS,
}


@pytest.mark.parametrize("tables", ["odd_dir", "blank_dir"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(request, job_result, job, tables):
    assert_matches_sql(job_result, SQL_BY_JOB[job], request.getfixturevalue(tables))
