"""Streaming jobs for the metrics files that the email platform exports every ten minutes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    date_sub,
    lit,
    pmod,
    unix_date,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from kinfold.functions.dates import utc_date
from kinfold.models.touchpoints import OUTCOMES, messages, outcome_flags
from kinfold.operators.increments import merge_changed_flags, filter_keys_in_batch
from kinfold.operators.joins import lookup
from kinfold.sources.tables import SCHEMAS
from kinfold.storage.scratch import stage
from kinfold.storage.table import TableLayout, Table
from kinfold.streaming.triggers import foreach_batch_with_cleanup, start

DAILY_KEY = ["internal_customer_id", "campaign_name", "channel", "activity_date"]
PERIOD_LAYOUT = TableLayout(("period",), gathered=True)
LATE_AFTER_HOURS = 24

_BRONZE_SCHEMA = (
    SCHEMAS["mail_metrics"]
    + ", load_source string, load_id string, loaded_at timestamp, load_date date"
)


def ingest_metrics(
    metrics: DataFrame,
    bronze_path: str,
    checkpoint_dir: str,
    run_id: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append every row of a file stream to bronze exactly once, using Spark's file sink."""
    bronze_df = metrics.withColumns(
        {
            "load_source": col("_metadata.file_path"),
            "load_id": lit(run_id),
            "loaded_at": current_timestamp(),
            "load_date": utc_date(current_timestamp()),
        }
    )
    writer = bronze_df.writeStream.format("parquet").partitionBy("load_date")
    return start(writer.option("path", bronze_path), checkpoint_dir, trigger_interval)


def read_bronze_metrics(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Read all batches committed by `ingest_metrics`."""
    return spark.read.schema(_BRONZE_SCHEMA).parquet(bronze_path)


def summarize_exports(bronze_df: DataFrame) -> DataFrame:
    """Count rows, distinct events and late rows per workspace and export date."""
    delay_micros = unix_micros("exported_at") - unix_micros("created_at")
    return bronze_df.groupBy(
        "workspace", utc_date("exported_at").alias("export_date")
    ).agg(
        count("*").alias("row_count"),
        count_distinct("event_id").alias("distinct_events"),
        count_if(delay_micros > LATE_AFTER_HOURS * 3600 * 1_000_000).alias("late_rows"),
    )


def upsert_daily_engagement(
    metrics: DataFrame,
    mail_deliveries: DataFrame,
    table: Table,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    days_per_partition: int = 7,
) -> StreamingQuery:
    """Upsert outcome flags per person, campaign, channel and day, however late events arrive.

    The table is partitioned by `period`, which spans `days_per_partition` days. Each batch reads
    only its events' date range and rewrites only the partitions in which a flag changes.
    """
    customer_messages = messages(mail_deliveries).filter(
        "internal_customer_id IS NOT NULL"
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        deliveries = filter_keys_in_batch(
            customer_messages, batch_df, ["delivery_id"]
        ).dropDuplicates(["delivery_id"])
        daily_df = (
            lookup(batch_df, deliveries, "delivery_id", how="inner")
            .withColumn("activity_date", utc_date("created_at"))
            .groupBy(DAILY_KEY)
            .agg(*outcome_flags())
        )
        day_offset = pmod(unix_date("activity_date"), days_per_partition)
        daily_df = daily_df.withColumn("period", date_sub("activity_date", day_offset))
        key_cols = ["period", *DAILY_KEY]
        if table.exists():
            daily_df = merge_changed_flags(
                stage(daily_df, "days"), table.read(), key_cols, OUTCOMES
            )
        table.merge(daily_df, key_cols, layout=PERIOD_LAYOUT)

    return start(
        foreach_batch_with_cleanup(metrics, upsert_batch),
        checkpoint_dir,
        trigger_interval,
    )
