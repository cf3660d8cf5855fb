"""Message deliveries and their outcome flags."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_micros, unix_micros

from kinfold.functions.dates import date_key, utc_date, utc_month
from kinfold.operators.frames import create_local_dataframe, union_all
from kinfold.operators.increments import merge_changed_flags
from kinfold.operators.joins import lookup
from kinfold.storage.scratch import stage
from kinfold.storage.table import TableLayout, Table

OUTCOMES = (
    "sent",
    "delivered",
    "opened",
    "clicked",
    "bounced",
    "unsubscribed",
    "dropped",
)
BY_SENT_MONTH = TableLayout(("sent_month",), gathered=True)

_WATERMARK_SCHEMA = "run_no int, deliveries_micros bigint, metrics_micros bigint"


def outcome_flags() -> list[Column]:
    """Return one aggregate per outcome: 1 if the group has a row with that `metric`, else 0."""
    return [
        expr(f"max(int(metric <=> '{outcome}')) AS {outcome}") for outcome in OUTCOMES
    ]


def messages(mail_deliveries: DataFrame) -> DataFrame:
    """Return deliveries labeled by campaign or newsletter issue, without deduplicating."""
    return mail_deliveries.selectExpr(
        "delivery_id",
        "internal_customer_id",
        "coalesce(campaign_name, string(newsletter_id)) AS campaign_name",
        "delivery_type AS channel",
        "created_at AS sent_at",
    )


def delivery_outcomes(mail_deliveries: DataFrame, mail_metrics: DataFrame) -> DataFrame:
    """Return one row per delivery with its flags. Metrics are aggregated before the join."""
    flags_df = mail_metrics.groupBy("delivery_id").agg(*outcome_flags())
    return (
        messages(mail_deliveries)
        .dropDuplicates(["delivery_id"])
        .join(flags_df, "delivery_id", "left")
        .fillna(0, OUTCOMES)
        .withColumn("activity_day", utc_date("sent_at"))
        .withColumn("activity_date_key", date_key("activity_day"))
    )


def touchpoint_facts(
    outcomes: DataFrame, resolved: DataFrame, contact_keys: DataFrame
) -> DataFrame:
    """Add the recipient's resolved `contact_key` to each row."""
    mail_records_df = resolved.filter("source_system = 'mail'").selectExpr(
        "source_id AS internal_customer_id", "unified_contact_id"
    )
    recipients_df = lookup(
        mail_records_df, contact_keys, "unified_contact_id", how="inner"
    )
    key_map_df = recipients_df.select("internal_customer_id", "contact_key")
    return lookup(outcomes, key_map_df, "internal_customer_id")


def update_flags(
    mail_deliveries: DataFrame,
    mail_metrics: DataFrame,
    flags_table: Table,
    watermark_table: Table,
    before: datetime | None = None,
) -> None:
    """Upsert deliveries created and metrics exported since the last run into the flags table.

    Only month partitions with new or changed deliveries are written. Metrics that arrive before
    their delivery are stored with a null `sent_month`. Flags only change from 0 to 1, so
    reprocessing a row is idempotent: each run resumes from the previous watermark (inclusive),
    and the new watermark is written last.
    """
    run_no, deliveries_watermark, metrics_watermark = (
        watermark_table.read().first() if watermark_table.exists() else (0, None, None)
    )
    run_no += 1
    incremental_df = union_all(
        [
            _filter_time_range(
                mail_deliveries, "created_at", deliveries_watermark, before
            ).select("delivery_id", "created_at"),
            _filter_time_range(
                mail_metrics, "exported_at", metrics_watermark, before
            ).select("delivery_id", "metric", "exported_at"),
        ]
    )
    changes_df = (
        incremental_df.filter("delivery_id IS NOT NULL")
        .groupBy("delivery_id")
        .agg(*outcome_flags(), F.max(utc_month("created_at")).alias("sent_month"))
    )
    if flags_table.exists():
        monotonic_cols = [*OUTCOMES, "sent_month"]
        changes_df = merge_changed_flags(
            stage(changes_df, "flags"),
            flags_table.read(),
            ["delivery_id"],
            monotonic_cols,
        )
    changes_df = changes_df.withColumn("changed_in_run", lit(run_no))
    flags_table.merge(changes_df, ["delivery_id"], layout=BY_SENT_MONTH)

    max_timestamps_df = incremental_df.agg(
        *[F.max(unix_micros(name)) for name in ("created_at", "exported_at")]
    )
    max_created_micros, max_exported_micros = max_timestamps_df.first()
    watermark_row = (
        run_no,
        max_created_micros or deliveries_watermark,
        max_exported_micros or metrics_watermark,
    )
    watermark_table.replace(
        create_local_dataframe(
            incremental_df.sparkSession, [watermark_row], _WATERMARK_SCHEMA
        )
    )


def current_flags(flags_table: Table) -> DataFrame:
    """Return the stored flags, excluding rows whose delivery record has not been ingested yet."""
    ingested_df = flags_table.read().filter("sent_month IS NOT NULL")
    return ingested_df.select("delivery_id", *OUTCOMES, "changed_in_run")


def _filter_time_range(
    df: DataFrame, timestamp_col: str, start_micros: int | None, end: datetime | None
) -> DataFrame:
    if start_micros is not None:
        df = df.filter(col(timestamp_col) >= timestamp_micros(lit(start_micros)))
    return df if end is None else df.filter(col(timestamp_col) < end)
