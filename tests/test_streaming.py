"""Tests that each stream matches its batch result across micro-batches and a failure and restart."""

import os
import time
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from kinfold.sources.tables import read_table, stream_table
from kinfold.streaming import feeds, mail_metrics
from tests.support import SqlResults, assert_same_rows, stopped_at

ARRIVAL_ORDER = {
    "api_payloads": ["fetched_at", "fetch_id"],
    "mail_metrics": ["exported_at"],
}
NUM_BATCHES = 3


@pytest.fixture(scope="module")
def sample_dir(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def stated(sample_dir):
    return SqlResults(sample_dir)


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def in_batches(spark, sample_dir, tmp_path):
    """Return a factory that streams a raw table one file per batch, oldest first unless `backwards`."""

    def create_stream(table_name, *, backwards=False):
        direction = "descending" if backwards else "ascending"
        arrow_table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        arrow_table = arrow_table.sort_by(
            [(column, direction) for column in ARRIVAL_ORDER[table_name]]
        )
        table_dir = tmp_path / "input" / f"{table_name}.parquet"
        table_dir.mkdir(parents=True)
        offsets = [
            len(arrow_table) * batch_no // NUM_BATCHES
            for batch_no in range(NUM_BATCHES + 1)
        ]
        for batch_no, (start, end) in enumerate(pairwise(offsets)):
            pq.write_table(arrow_table[start:end], table_dir / f"{batch_no}.parquet")
            os.utime(
                table_dir / f"{batch_no}.parquet", (time.time() - 100 + batch_no,) * 2
            )
        return stream_table(spark, str(table_dir.parent), table_name, files_per_batch=1)

    return create_stream


def assert_matches_expected(actual_df, expected):
    assert_same_rows(actual_df.select(expected.column_names), expected)


def test_metrics_ingestion_is_idempotent_on_batch_replay(
    spark, in_batches, stated, tmp_path
):
    metrics_df = in_batches("mail_metrics")
    bronze_path = str(tmp_path / "bronze")
    checkpoint = tmp_path / "checkpoint"
    mail_metrics.ingest_metrics(
        metrics_df, bronze_path, str(checkpoint), "first"
    ).awaitTermination()
    # Simulate a crash between writing the last batch and committing it to the checkpoint.
    for commit_file in (checkpoint / "commits").glob(f"*{NUM_BATCHES - 1}*"):
        commit_file.unlink()
    mail_metrics.ingest_metrics(
        metrics_df, bronze_path, str(checkpoint), "second"
    ).awaitTermination()

    bronze_df = mail_metrics.read_bronze_metrics(spark, bronze_path)
    assert_matches_expected(
        mail_metrics.summarize_exports(bronze_df), stated["stream_metrics_to_bronze"]
    )
    assert bronze_df.select("load_source", "load_id").distinct().count() == NUM_BATCHES


def test_daily_engagement_includes_late_events(
    spark, sample_dir, in_batches, table, checkpoint, stated
):
    inputs = in_batches("mail_metrics"), read_table(
        spark, sample_dir, "mail_deliveries"
    )
    with stopped_at("table", write_no=2):
        mail_metrics.upsert_daily_engagement(
            *inputs, table, checkpoint
        ).awaitTermination()
    mail_metrics.upsert_daily_engagement(*inputs, table, checkpoint).awaitTermination()
    assert_matches_expected(table.read(), stated["stream_daily_engagement"])


@pytest.mark.parametrize("backwards", [False, True])
def test_payment_upsert_keeps_latest_fetch_in_any_arrival_order(
    in_batches, table, checkpoint, stated, backwards
):
    payloads_df = in_batches("api_payloads", backwards=backwards)
    with stopped_at("table", write_no=2):
        feeds.upsert_payments(payloads_df, table, checkpoint).awaitTermination()
    feeds.upsert_payments(payloads_df, table, checkpoint).awaitTermination()
    assert_matches_expected(table.read(), stated["stream_payment_upsert"])


def test_survey_responses_are_appended_exactly_once(
    in_batches, table, checkpoint, stated
):
    payloads_df = in_batches("api_payloads")
    with stopped_at("table", write_no=2):
        feeds.append_responses(payloads_df, table, checkpoint).awaitTermination()
    feeds.append_responses(payloads_df, table, checkpoint).awaitTermination()
    assert_matches_expected(table.read(), stated["stream_survey_dedup"])
    assert len(table.version().writes) == NUM_BATCHES
