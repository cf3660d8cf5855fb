"""Build the audience for each destination and sync membership changes incrementally."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, collect_set, exists, lit

from kinfold.activation.outbox import Outbox, build_payloads, parse_payloads
from kinfold.functions.dates import utc_date
from kinfold.functions.rules import case_when
from kinfold.operators.joins import join_one_to_one, lookup

# Lookback windows, in months, within which each activity type qualifies a contact for an audience.
OPEN_MONTHS = 18
REGISTRATION_MONTHS = 12
SALES_TOUCH_MONTHS = 24

# CRM lifecycle stages that qualify a contact for the sales audience.
QUALIFIED_STAGES = (
    "marketingqualifiedlead",
    "salesqualifiedlead",
    "opportunity",
    "customer",
)
# Activity types that count as a direct sales touch.
DIRECT_ACTIVITIES = ("email", "call", "meeting")

MEMBER_COLUMNS = ["unified_contact_id", "email"]
SNAPSHOT_NAME = "audience"

_CHANGE_SCHEMA = "unified_contact_id string, email string, sync_action string"


def marketing_candidates(
    contact_360: DataFrame,
    fact_touchpoints: DataFrame,
    fact_event_attendance: DataFrame,
) -> DataFrame:
    """Return contacts eligible for marketing, with their open and registration dates."""
    opens = _collect_distinct_dates(
        fact_touchpoints.filter("opened = 1"), "activity_day", "open_days"
    )
    registrations = _collect_distinct_dates(
        fact_event_attendance, "reg_day", "event_days"
    )
    eligible = contact_360.filter(
        "email_reachability = 'reachable'"
        " OR (email_reachability != 'unsubscribed' AND phone IS NOT NULL)"
    )
    subscription_status = eligible.select(
        "contact_key", *MEMBER_COLUMNS, "newsletters_subscribed", "plus_expiry_date"
    )
    return join_one_to_one(subscription_status, "contact_key", opens, registrations)


def marketing_audience(candidates: DataFrame, day: date) -> DataFrame:
    """Return candidates who are subscribers, members or recently active as of `day`."""

    def is_active_within(dates_col: str, months: int) -> Column:
        return exists(
            dates_col, lambda d: d.between(add_months(lit(day), -months), day)
        )

    return candidates.filter(
        (col("newsletters_subscribed") > 0)
        | (col("plus_expiry_date") >= day)
        | is_active_within("open_days", OPEN_MONTHS)
        | is_active_within("event_days", REGISTRATION_MONTHS)
    ).select(MEMBER_COLUMNS)


def sales_audience(
    contactable: DataFrame,
    subscriptions: DataFrame,
    sales_status: DataFrame,
    employers: DataFrame,
    targets: DataFrame,
    activities: DataFrame,
    day: date,
) -> DataFrame:
    """Return contactable people who qualify for the CRM, with the first matching `reason`."""
    is_recent = utc_date("occurred_at").between(
        add_months(lit(day), -SALES_TOUCH_MONTHS), day
    )
    recent_touches = activities.filter(
        col("activity_type").isin(*DIRECT_ACTIVITIES) & is_recent
    )
    touched_emails = recent_touches.selectExpr(
        "email", "true AS was_touched"
    ).distinct()
    accounts = lookup(employers, targets, "company_uuid")
    reason = case_when(
        [
            ("qualified_lead", col("crm_lifecycle_stage").isin(*QUALIFIED_STAGES)),
            ("member", col("plus_expiry_date") >= day),
            ("target_account", col("is_target_account")),
            ("sales_touch", col("was_touched")),
        ]
    )
    contacts = join_one_to_one(contactable, "email", touched_emails)
    contacts = join_one_to_one(
        contacts, "contact_key", subscriptions, sales_status, accounts
    )
    return contacts.filter(reason.isNotNull()).select(
        "contact_key", *MEMBER_COLUMNS, reason.alias("reason")
    )


def diff_audiences(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return every member of either audience with a `sync_action` of add, keep or suppress."""
    action_expr = (
        "CASE WHEN was_in IS NULL THEN 'add' WHEN is_in THEN 'keep' ELSE 'suppress' END"
    )
    return (
        current.selectExpr(*MEMBER_COLUMNS, "true AS is_in")
        .join(
            previous.selectExpr(*MEMBER_COLUMNS, "true AS was_in"),
            MEMBER_COLUMNS,
            "full",
        )
        .selectExpr(*MEMBER_COLUMNS, f"{action_expr} AS sync_action")
    )


def sync(audience: DataFrame, outbox: Outbox, day: date | None = None) -> int:
    """Publish audience additions and removals since the last sync, and return their count.

    If `day` precedes the last synced date, the audience is stale and nothing is published.
    Removed members are suppressed, never deleted, so the destination retains their history. The
    snapshot only records delivered changes, so dead-lettered payloads are retried on the next sync.
    """
    snapshot = outbox.table(SNAPSHOT_NAME)
    published_count = 0
    label = day.isoformat() if day else snapshot.label()
    if label and label < (snapshot.label() or ""):
        return 0

    def read_snapshot() -> DataFrame:
        return (
            snapshot.read()
            if snapshot.exists()
            else audience.select(MEMBER_COLUMNS).limit(0)
        )

    def get_pending() -> DataFrame:
        return build_payloads(
            diff_audiences(read_snapshot(), audience).filter("sync_action != 'keep'"),
            "email",
            "*",
        )

    for batch_id, count in outbox.publish_pending(get_pending, "sync", snapshot):
        delivered = parse_payloads(outbox.delivered(batch_id), _CHANGE_SCHEMA)
        added = delivered.filter("sync_action = 'add'").select(MEMBER_COLUMNS)
        snapshot.replace(
            read_snapshot().join(delivered, MEMBER_COLUMNS, "left_anti").union(added),
            label,
        )
        published_count += count
    return published_count


def roll_back(outbox: Outbox) -> int:
    """Roll back the last sync by syncing to the previous snapshot."""
    return sync(outbox.previous_snapshot(SNAPSHOT_NAME), outbox)


def _collect_distinct_dates(facts: DataFrame, day: str, name: str) -> DataFrame:
    """Collect distinct dates per contact. Array size is bounded by the number of calendar days."""
    return facts.groupBy("contact_key").agg(collect_set(day).alias(name))
