"""Contact engagement scores and tiers, based on activity weighted by recency."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, expr, greatest, least, lit

from kinfold.functions.dates import month_index
from kinfold.functions.rules import case_when
from kinfold.models.events import franchise_calendar
from kinfold.operators.joins import join_one_to_one

# Points for each unit of activity.
PAID_POINTS = {"membership_orders": 50.0, "paid_event_tickets": 30.0}
UNPAID_POINTS = {
    "newsletters_subscribed": 10.0,
    "free_event_registrations": 8.0,
    "form_submissions": 3.0,
    "emails_opened": 0.5,
    "emails_clicked": 2.0,
}
PAID_WEIGHT = 2

# Minimum (paid, unpaid) scores for each tier. Meeting either threshold is enough.
TIER_THRESHOLDS = {"hot": (50, 100), "engaged": (5, 20)}

# Scores decay to 1/e of their value over this many months.
DECAY_MONTHS = 12

# Decay anchor for contacts with no dated activity. Their points decay to just above 0.
DEFAULT_ANCHOR_DATE = date(1900, 1, 1)

_EVENT_YEAR_COLUMNS = ("first_event_year", "last_event_year")


def contact_engagement(
    contact_keys: DataFrame,
    app_snapshot: DataFrame,
    subscriptions: DataFrame,
    activity_rollup: DataFrame,
    order_rollup: DataFrame,
    event_rollup: DataFrame,
    event_participation: DataFrame,
    as_of: date,
) -> DataFrame:
    """Join each contact's activity from all sources and add decay anchors, scores and a tier.

    The rollups are already partitioned by contact after aggregation, so they join without a shuffle.
    """
    app_activity = app_snapshot.drop("profile_id", "file_id", "record_no")
    contacts = join_one_to_one(
        contact_keys.select("contact_key", "email"), "email", app_activity
    ).drop("email")
    rollups = (
        activity_rollup,
        order_rollup,
        event_rollup,
        event_expiries(event_participation),
    )
    activity = join_one_to_one(contacts, "contact_key", subscriptions, *rollups)
    measures = {*order_rollup.columns, *event_rollup.columns} - {
        "contact_key",
        *_EVENT_YEAR_COLUMNS,
    }
    return with_scores(with_decay_anchors(activity.fillna(0, sorted(measures))), as_of)


def event_expiries(event_participation: DataFrame) -> DataFrame:
    """Return each contact's latest expiry dates for paid and free events.

    An event keeps full weight until its franchise's next edition starts, or for a year if there
    is no next edition.
    """
    calendar = broadcast(franchise_calendar(event_participation))
    expiry = "coalesce(next_edition_date, add_months(interaction_date, 12))"
    return (
        event_participation.filter("contact_key IS NOT NULL")
        .join(calendar, ["franchise", "edition"], "left")
        .groupBy("contact_key")
        .agg(
            expr(f"max({expiry}) FILTER (WHERE is_paid) AS paid_event_expiry"),
            expr(f"max({expiry}) FILTER (WHERE NOT is_paid) AS free_event_expiry"),
        )
    )


def with_decay_anchors(activity: DataFrame) -> DataFrame:
    """Add the dates when paid and unpaid scores start to decay. These may be in the future."""
    paid_date_columns = ("paid_event_expiry", "plus_expiry_date", "last_purchase_date")
    unpaid_date_columns = (
        "free_event_expiry",
        "last_form_date",
        "last_open_date",
        "last_seen_date",
    )
    anchors = {
        "paid_anchor": greatest(*paid_date_columns, lit(DEFAULT_ANCHOR_DATE)),
        "nonpaid_anchor": greatest(*unpaid_date_columns, lit(DEFAULT_ANCHOR_DATE)),
    }
    return activity.withColumns(anchors).drop("paid_event_expiry", "free_event_expiry")


def with_scores(activity: DataFrame, as_of: date) -> DataFrame:
    """Add raw scores, normalized scores (0 to 100) and a tier based on the unrounded scores."""
    decayed = activity.withColumns(
        {
            "_paid": _weighted_score(PAID_POINTS)
            * _recency_decay("paid_anchor", as_of),
            "_unpaid": _weighted_score(UNPAID_POINTS)
            * _recency_decay("nonpaid_anchor", as_of),
        }
    )
    paid, unpaid = col("_paid"), col("_unpaid")
    paid_capped = least(PAID_WEIGHT * paid, lit(100.0))
    unpaid_capped = least(unpaid, lit(100.0))
    scores = {
        "paid_score": paid,
        "nonpaid_score": unpaid,
        "combined_score": PAID_WEIGHT * paid + unpaid,
        "paid_normalized": paid_capped,
        "nonpaid_normalized": unpaid_capped,
        "combined_normalized": (PAID_WEIGHT * paid_capped + unpaid_capped)
        / (PAID_WEIGHT + 1),
    }
    tier_rules = [
        (tier, (paid >= min_paid) | (unpaid >= min_unpaid))
        for tier, (min_paid, min_unpaid) in TIER_THRESHOLDS.items()
    ]
    tier = case_when([*tier_rules, ("passive", paid + unpaid > 0)], default="dormant")
    rounded_scores = {name: F.round(score, 1) for name, score in scores.items()}
    return decayed.withColumns({**rounded_scores, "engagement_tier": tier}).drop(
        "_paid", "_unpaid"
    )


def _weighted_score(weights: Mapping[str, float]) -> Column:
    return expr(
        " + ".join(f"{weight}D * {measure}" for measure, weight in weights.items())
    )


def _recency_decay(anchor_column: str, as_of: date) -> Column:
    months_since = greatest(
        month_index(lit(as_of)) - month_index(anchor_column), lit(0)
    )
    return exp(-months_since / DECAY_MONTHS)
