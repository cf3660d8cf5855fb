"""Run the API feed loaders on each micro-batch of a payload stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kinfold.functions.dates import utc_month
from kinfold.ingest import payments, surveys
from kinfold.ingest.audit import LoadRun
from kinfold.storage.table import TableLayout, Table
from kinfold.streaming.triggers import foreach_batch_with_cleanup, start

CREATED_MONTH_LAYOUT = TableLayout(("created_month",), gathered=True)


def upsert_payments(
    payloads: DataFrame,
    table: Table,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest state of each payment. Payloads may arrive out of order.

    Each batch rewrites only the `created_month` partitions that contain its payments.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = payments.current_payments(batch_df)
        latest_df = latest_df.withColumn("created_month", utc_month("created_at"))
        payments.merge(
            table, latest_df, LoadRun(f"batch-{batch_id}"), CREATED_MONTH_LAYOUT
        )

    return start(
        foreach_batch_with_cleanup(payloads, upsert_batch),
        checkpoint_dir,
        trigger_interval,
    )


def append_responses(
    payloads: DataFrame,
    table: Table,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the first copy of each survey response, dropping duplicates however late they arrive."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        surveys.append_new(
            table, surveys.first_responses(batch_df), LoadRun(f"batch-{batch_id}")
        )

    return start(
        foreach_batch_with_cleanup(payloads, append_batch),
        checkpoint_dir,
        trigger_interval,
    )
