"""Marketing queries for messages, newsletters and channels."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.insights import contacts, marketing
from kinfold.models import app_usage, mail_people, touchpoints
from kinfold.operators.joins import join_one_to_one
from kinfold.plans.catalog import GOLD
from kinfold.queries.building import (
    SECOND_RUN_START,
    model,
    models,
    stored,
    get_or_create_warehouse,
)
from kinfold.sources.tables import read_table


def fact_marketing_touchpoints(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each delivery with its outcome flags and contact key."""
    return stored(spark, input_dir, output_dir, "fact_marketing_touchpoints").select(
        "delivery_id",
        "contact_key",
        "activity_date_key",
        "campaign_name",
        "channel",
        *touchpoints.OUTCOMES,
    )


def fact_newsletter_engagement(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write engagement per recipient and newsletter issue."""
    return stored(spark, input_dir, output_dir, "fact_newsletter_engagement")


def fact_property_interactions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write interaction dates, counts and spend per contact and product, event or content."""
    return stored(spark, input_dir, output_dir, "fact_property_interactions")


def touchpoints_incremental(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update delivery flags in two incremental runs, each reading only new data."""
    warehouse = get_or_create_warehouse(spark, output_dir)
    flags_table = warehouse.table("delivery_flags", GOLD)
    cursor_table = warehouse.table("delivery_flags_position", GOLD)
    deliveries, metrics = _read_mail_tables(spark, input_dir)
    touchpoints.update_flags(
        deliveries, metrics, flags_table, cursor_table, before=SECOND_RUN_START
    )
    touchpoints.update_flags(deliveries, metrics, flags_table, cursor_table)
    return touchpoints.current_flags(flags_table)


def email_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count sent, delivered, opened, clicked and bounced messages, overall and per campaign."""
    return marketing.email_funnel(model(spark, input_dir, "delivery_outcomes"))


def campaign_reach_estimate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate recipients, openers and time to open for each campaign, by month and overall."""
    return marketing.campaign_reach(*_read_mail_tables(spark, input_dir))


def newsletter_subscriptions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalize the mail tool's overlapping status fields to one row per person and newsletter."""
    return mail_people.newsletter_subscriptions(
        read_table(spark, input_dir, "mail_people")
    )


def newsletter_conversion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the subscriber count and paid conversion rate for each newsletter."""
    subscriptions, orders = models(
        spark, input_dir, "contact_subscriptions", "contact_order_rollup"
    )
    return contacts.newsletter_conversion(
        join_one_to_one(subscriptions, "contact_key", orders)
    )


def app_engagement_snapshot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the most recently active app profile and its usage metrics for each email."""
    return model(spark, input_dir, "app_engagement_snapshot").select(
        "email",
        "profile_id",
        "file_id",
        "record_no",
        "last_seen_date",
        "app_ltv",
        "app_sessions",
    )


def channel_reachability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the reachable channels and the preferred channel for each email."""
    return model(spark, input_dir, "app_engagement_snapshot").select(
        "email", *app_usage.CHANNEL_FLAGS, "reachable_channels", "preferred_channel"
    )


def _read_mail_tables(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, input_dir, name)
        for name in ("mail_deliveries", "mail_metrics")
    ]
