"""Queries that run a streaming job over all available input and return its output.

Rerunning with the same `output_dir` resumes from the checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from kinfold.ingest.audit import LoadRun
from kinfold.plans.catalog import BRONZE, SILVER
from kinfold.queries.building import get_or_create_warehouse
from kinfold.sources.tables import read_table, stream_table
from kinfold.streaming import feeds, lead_alerts, mail_metrics

CHECKPOINT_DIR = "_checkpoints"


def stream_metrics_to_bronze(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest mail metrics exactly once and return counts per workspace and day."""
    warehouse = get_or_create_warehouse(spark, output_dir)
    path = warehouse.path(BRONZE, "streamed_mail_metrics")
    mail_metrics.ingest_metrics(
        stream_table(spark, input_dir, "mail_metrics"),
        path,
        warehouse.path(CHECKPOINT_DIR, "mail_metrics"),
        LoadRun().run_id,
    ).awaitTermination()
    return mail_metrics.summarize_exports(mail_metrics.read_bronze_metrics(spark, path))


def stream_daily_engagement(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert outcome flags per person, campaign, channel and day from the metrics stream."""
    warehouse = get_or_create_warehouse(spark, output_dir)
    table = warehouse.table("daily_engagement", SILVER)
    mail_metrics.upsert_daily_engagement(
        stream_table(spark, input_dir, "mail_metrics"),
        read_table(spark, input_dir, "mail_deliveries"),
        table,
        warehouse.path(CHECKPOINT_DIR, "daily_engagement"),
    ).awaitTermination()
    return table.read().drop("period")


def stream_payment_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each payment's latest state from the payload stream, including late refunds."""
    warehouse = get_or_create_warehouse(spark, output_dir)
    table = warehouse.table("streamed_payments", BRONZE)
    checkpoint = warehouse.path(CHECKPOINT_DIR, "payments")
    payloads = stream_table(spark, input_dir, "api_payloads")
    feeds.upsert_payments(payloads, table, checkpoint).awaitTermination()
    return table.read().select(
        "payment_id",
        "fetch_id",
        "created_at",
        "amount_inr",
        "refunded_inr",
        "status",
        "captured",
        "email",
        "notes_email",
        "shop_order_id",
    )


def stream_survey_dedup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and append streamed survey responses, keeping the first occurrence of each."""
    warehouse = get_or_create_warehouse(spark, output_dir)
    table = warehouse.table("streamed_survey_responses", BRONZE)
    checkpoint = warehouse.path(CHECKPOINT_DIR, "survey_responses")
    payloads = stream_table(spark, input_dir, "api_payloads")
    feeds.append_responses(payloads, table, checkpoint).awaitTermination()
    return table.read().select(
        "response_id", "fetch_id", "fetched_at", "form_id", "submitted_at"
    )


def stream_hot_lead_alerts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a sales alert each time a CRM contact's lead score rises above 70."""
    warehouse = get_or_create_warehouse(spark, output_dir)
    outbox = warehouse.outbox("lead_alerts")
    checkpoint = warehouse.path(CHECKPOINT_DIR, "lead_alerts")
    payloads = stream_table(spark, input_dir, "api_payloads")
    lead_alerts.alert_hot_leads(payloads, outbox, checkpoint).awaitTermination()
    return lead_alerts.read_published_alerts(outbox)
