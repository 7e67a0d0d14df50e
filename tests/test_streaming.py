"""Check that streaming results match batch results after each input batch, restart and replay."""

import pyarrow.parquet as pq
import pytest

from riskloom.streaming import jobs, jobs_sql
from tests.support import add_rows, assert_matches_sql

STREAMS = [
    (jobs.score_requests_stream, "score_requests", jobs_sql.REQUEST_RESPONSES),
    (jobs.customer_rfm_stream, "payments", jobs_sql.CURRENT_RFM),
    (jobs.daily_volume_stream, "payments", jobs_sql.DAILY_FRAUD_COUNTS),
    (jobs.prediction_metrics_stream, "model_predictions", jobs_sql.CONFUSION_PER_RUN),
]


@pytest.mark.parametrize(
    "job, table, statement", STREAMS, ids=[s[0].__name__ for s in STREAMS]
)
def test_stream_matches_batch_after_late_data_restarts_and_replays(
    spark, odd_dir, tmp_path, job, table, statement
):
    rows = pq.read_table(f"{odd_dir}/{table}.parquet")
    add_rows(
        tmp_path, "model_weights", pq.read_table(f"{odd_dir}/model_weights.parquet")
    )

    def run_and_check():
        assert_matches_sql(
            job(spark, str(tmp_path), str(tmp_path / "out")), statement, tmp_path
        )

    # Write the newest rows first, so the second batch arrives months late.
    midpoint = len(rows) // 2
    for batch in (rows.slice(midpoint), rows.slice(0, midpoint)):
        add_rows(tmp_path, table, batch)
        run_and_check()

    # Simulate a failure between writing a micro-batch and committing it, so Spark replays it.
    commit_files = list(tmp_path.glob("out/checkpoints/*/commits/*1*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    add_rows(tmp_path, table, rows.slice(0, 10))
    run_and_check()
