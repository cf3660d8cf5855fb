"""Registration outcomes and attendance rates from event guest lists."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, datediff, expr, when

from kinfold.functions.dates import utc_date
from kinfold.functions.numbers import percent
from kinfold.functions.rules import case_when
from kinfold.functions.text import fold
from kinfold.operators.joins import lookup

EVENT = ("event_name", "event_date")
# Precedence order for guests listed under several types. Guests matching none default to free.
GUEST_TYPES = ("speaker", "cohort", "paid")

_LATEST_STATUS_ACTION = """
    max(array_max(transform(
        filter(actions, a -> a.action IN ('cancelled', 'reinstated')),
        a -> struct(a.action_at AS at, a.action_id, a.action = 'cancelled' AS cancels, a.reason))))
"""


def guest_outcomes(event_guests: DataFrame, as_of: date) -> DataFrame:
    """Return one status per event and email: attended, cancelled, no_show or registered.

    A check-in takes precedence, even after a cancellation. Otherwise the latest cancellation or
    reinstatement applies. Each row's actions array is reduced before rows are aggregated.
    """
    guests = event_guests.withColumn("email", fold("email")).filter("email != ''")
    type_rules = [
        (guest_type, bool_or(col("guest_type") == guest_type))
        for guest_type in GUEST_TYPES
    ]
    registrations = guests.groupBy(*EVENT, "email").agg(
        case_when(type_rules, "free").alias("registration_type"),
        F.min("registered_at").alias("registered_at"),
        expr("any(array_contains(actions.action, 'checked_in')) AS came"),
        expr(f"{_LATEST_STATUS_ACTION} AS last"),
    )
    status_rules = [
        ("attended", col("came")),
        ("cancelled", col("last.cancels")),
        ("no_show", col("event_date") < as_of),
    ]
    cancellation = when(col("status") == "cancelled", col("last"))
    return registrations.withColumn(
        "status", case_when(status_rules, "registered")
    ).select(
        *EVENT,
        "email",
        "registration_type",
        "registered_at",
        "status",
        utc_date(cancellation["at"]).alias("cancellation_date"),
        cancellation["reason"].alias("cancellation_reason"),
        datediff("event_date", utc_date(cancellation["at"])).alias("days_before_event"),
    )


def registration_lifecycle(outcomes: DataFrame, contact_keys: DataFrame) -> DataFrame:
    """Add `contact_key` to the guest outcomes, joining on email."""
    joined = lookup(outcomes, contact_keys, "email")
    return joined.select(
        *EVENT, "email", "contact_key", *outcomes.drop(*EVENT, "email").columns
    )


def attendance_rates(outcomes: DataFrame, as_of: date) -> DataFrame:
    """Count each event's registrations by type and outcome.

    Attendance and no-show rates are computed only for past events.
    """
    events = outcomes.groupBy(*EVENT).agg(
        count("*").alias("registrations"),
        expr("count_if(registration_type = 'paid') AS paid"),
        expr("count_if(registration_type = 'free') AS free"),
        expr("count_if(registration_type = 'speaker') AS speakers"),
        expr("count_if(status = 'cancelled') AS cancelled"),
        expr("count_if(status != 'cancelled') AS expected"),
        expr("count_if(status = 'attended') AS attended"),
        expr("count_if(status = 'no_show') AS no_shows"),
        avg("days_before_event").alias("notice"),
    )
    is_past = col("event_date") < as_of
    rates = {
        "cancellation_pct": percent("cancelled", "registrations"),
        "attendance_pct": when(is_past, percent("attended", "expected")),
        "no_show_pct": when(is_past, percent("no_shows", "expected")),
        "avg_days_before_event": col("notice"),
    }
    return events.withColumns(rates).drop("notice")
