"""Usage metrics and channel reachability from the app engagement platform."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, substring

from kinfold.functions.dates import iso_date
from kinfold.functions.numbers import amount, integer
from kinfold.functions.rules import case_when
from kinfold.operators.dedup import dedup_by_max

# SQL reachability predicate for each channel, in order of preference.
CHANNELS = {
    "email": "NOT (lower(hard_bounce) <=> 'true' OR lower(unsubscribe) <=> 'true')",
    "push": "lower(reachability_push) <=> 'true'",
    "whatsapp": "lower(whatsapp_subscription_status) <=> 'subscribed'",
    "sms": "lower(sms_subscription_status) <=> 'subscribed'",
}
CHANNEL_FLAGS = tuple(f"{channel}_reachable" for channel in CHANNELS)


def snapshot(app_profiles: DataFrame) -> DataFrame:
    """Return the last active profile per email, with typed usage metrics and reachability flags."""
    profiles_with_email = app_profiles.filter("email IS NOT NULL").selectExpr(
        "email",
        "profile_id",
        "file_id",
        "record_no",
        "last_seen",
        "ltv",
        "no_of_sessions",
        "city",
        *[
            f"{predicate} AS {channel}_reachable"
            for channel, predicate in CHANNELS.items()
        ],
    )
    latest = dedup_by_max(
        profiles_with_email, ["email"], ["last_seen", "file_id", "record_no"]
    )
    return latest.select(
        "email",
        "profile_id",
        "file_id",
        "record_no",
        iso_date(substring("last_seen", 1, len("yyyy-MM-dd"))).alias("last_seen_date"),
        amount("ltv").alias("app_ltv"),
        integer("no_of_sessions").alias("app_sessions"),
        col("city").alias("app_city"),
        *CHANNEL_FLAGS,
        expr(" + ".join(f"int({flag})" for flag in CHANNEL_FLAGS)).alias(
            "reachable_channels"
        ),
        case_when(zip(CHANNELS, map(col, CHANNEL_FLAGS))).alias("preferred_channel"),
    )
