"""Contact activity events sent to the marketing platform as campaign triggers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, md5

from kinfold.activation.outbox import Outbox, build_payloads, parse_payloads
from kinfold.operators.frames import union_all
from kinfold.operators.joins import lookup


def tracked_events(
    contactable: DataFrame,
    fact_orders: DataFrame,
    fact_event_attendance: DataFrame,
    fact_touchpoints: DataFrame,
) -> DataFrame:
    """Return dated purchase, registration and bounce events for contacts who have not opted out.

    Event IDs are derived from the source record, so they are stable, unlike contact keys.
    """
    purchases = fact_orders.filter("is_completed = 1").selectExpr(
        "contact_key",
        "IF(product_type = 'membership', 'membership_purchased', 'order_placed') AS event_type",
        "order_day AS event_date",
        "product_name AS subject",
        "concat_ws('|', origin, source_order_id, order_date_key, product_name) AS record",
    )
    registrations = fact_event_attendance.selectExpr(
        "contact_key",
        "'event_registered' AS event_type",
        "reg_day AS event_date",
        "event_name AS subject",
        "concat_ws('|', source_system, registration_id) AS record",
    )
    bounces = fact_touchpoints.filter("bounced = 1").selectExpr(
        "contact_key",
        "'message_bounced' AS event_type",
        "activity_day AS event_date",
        "campaign_name AS subject",
        "delivery_id AS record",
    )
    dated_events = union_all([purchases.distinct(), registrations, bounces]).dropna(
        subset="event_date"
    )
    event_id = md5(concat_ws("|", "unified_contact_id", "event_type", "record"))
    return lookup(dated_events, contactable, "contact_key", how="inner").select(
        event_id.alias("event_id"),
        "unified_contact_id",
        "email",
        "event_type",
        "event_date",
        "subject",
    )


def publish_new(events: DataFrame, outbox: Outbox) -> DataFrame:
    """Publish unsent events and return those delivered. Sent events are immutable."""
    sent_table = outbox.table("sent_events")
    published_events = events.limit(0)

    def get_pending() -> DataFrame:
        new_events = (
            events.join(sent_table.read(), "event_id", "left_anti")
            if sent_table.exists()
            else events
        )
        return build_payloads(new_events, "email", "*")

    for batch_id, _ in outbox.publish_pending(get_pending, "events", sent_table):
        delivered = parse_payloads(
            outbox.delivered(batch_id), events.schema.simpleString()
        )
        sent_table.append(delivered.select("event_id"), batch_id)
        published_events = published_events.union(delivered)
    return published_events


def publish_renewals(renewal_events: DataFrame, outbox: Outbox) -> DataFrame:
    """Publish unsent renewal and expiry events flagged for export, and return those delivered."""
    event_id = md5(concat_ws("|", "unified_contact_id", "event_name", "event_date"))
    eligible = renewal_events.filter("is_exported").drop("contact_key", "is_exported")
    return publish_new(eligible.select(event_id.alias("event_id"), "*"), outbox)
