"""Newsletter engagement metrics per issue and recipient."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from kinfold.models.touchpoints import touchpoint_facts
from kinfold.operators.joins import lookup

KEY = ["newsletter_id", "internal_customer_id"]

_OPENED = "FILTER (WHERE metric = 'opened')"
_CLICKED = "FILTER (WHERE metric = 'clicked')"
# Count distinct event IDs to ignore duplicate exports while still counting repeat opens.
_ENGAGEMENT_AGGS = {
    "opens": f"count(DISTINCT event_id) {_OPENED}",
    "clicks": f"count(DISTINCT event_id) {_CLICKED}",
    "links_clicked": f"count(DISTINCT link_url) {_CLICKED}",
    "first_open_at": f"min(created_at) {_OPENED}",
    "last_open_at": f"max(created_at) {_OPENED}",
    "last_click_at": f"max(created_at) {_CLICKED}",
}
_FLAGS = ("delivered", "bounced", "unsubscribed", "spammed")


def newsletter_facts(
    mail_deliveries: DataFrame,
    mail_metrics: DataFrame,
    resolved: DataFrame,
    contact_keys: DataFrame,
) -> DataFrame:
    """Return one row per issue and recipient, with `contact_key` where a contact matches."""
    deliveries_df = (
        mail_deliveries.dropna(subset=KEY)
        .select("delivery_id", *KEY, "created_at")
        .distinct()
    )
    sends_df = deliveries_df.groupBy(KEY).agg(
        count("*").alias("deliveries"), F.min("created_at").alias("first_sent_at")
    )
    metrics_df = mail_metrics.filter(col("metric").isin("opened", "clicked", *_FLAGS))
    events_df = lookup(
        metrics_df, deliveries_df.drop("created_at"), "delivery_id", how="inner"
    )
    measures = _ENGAGEMENT_AGGS | {
        flag: f"max(int(metric = '{flag}'))" for flag in _FLAGS
    }
    engagement_df = events_df.groupBy(KEY).agg(
        *[expr(sql).alias(name) for name, sql in measures.items()]
    )
    facts_df = touchpoint_facts(
        sends_df.join(engagement_df, KEY, "left").fillna(0), resolved, contact_keys
    )
    return facts_df.select(
        *KEY, "contact_key", "deliveries", "first_sent_at", *measures
    )
