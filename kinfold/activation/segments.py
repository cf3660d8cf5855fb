"""Contact segments that trigger campaigns and sales alerts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    datediff,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    when,
)

EXPIRY_WARNING_DAYS = 30
HOT_LEAD_SCORE = 70
POWER_USER_FRACTION_DENOMINATOR = 10

SEGMENT_INPUT_COLUMNS = (
    "contact_key",
    "email",
    "phone",
    "plus_expiry_date",
    "engagement_tier",
    "emails_bounced",
    "whatsapp_optin",
    "lead_score",
    "combined_score",
)


def is_churn_risk(as_of: date) -> Column:
    """Return whether a contact's membership expires within `EXPIRY_WARNING_DAYS`."""
    return datediff("plus_expiry_date", lit(as_of)).between(0, EXPIRY_WARNING_DAYS)


def is_member(as_of: date) -> Column:
    """Return whether a contact has an active membership. Never null."""
    return (col("plus_expiry_date") >= as_of).eqNullSafe(True)


def is_upsell_candidate(as_of: date) -> Column:
    """Return whether a contact is in the hot or engaged tier and has no active membership."""
    return col("engagement_tier").isin("hot", "engaged") & ~is_member(as_of)


def is_power_user(contact_360: DataFrame) -> Column:
    """Return whether a contact's score is in the top decile of `contact_360`. Never null."""
    return (
        col("combined_score") >= _compute_power_user_threshold(contact_360)
    ).eqNullSafe(True)


def build_automation_segments(contact_360: DataFrame, as_of: date) -> DataFrame:
    """Build one row per contact and matching segment."""
    rules = {
        "churn_risk": is_churn_risk(as_of),
        "upsell": is_upsell_candidate(as_of),
        "channel_switch": expr("emails_bounced > 0 AND whatsapp_optin = 'Yes'")
        & isnotnull("phone"),
        "hot_lead": col("lead_score") > HOT_LEAD_SCORE,
        "power_user": is_power_user(contact_360),
    }
    segments = array_compact(
        array(*[when(condition, name) for name, condition in rules.items()])
    )
    return contact_360.withColumn("segments", segments).select(
        explode("segments").alias("segment"), "contact_key", "email"
    )


def _compute_power_user_threshold(contact_360: DataFrame) -> Column:
    """Return the lowest positive score exceeded by fewer than 10% of contacts.

    Scores have one decimal place, so their histogram is small enough to rank in a single partition.
    """
    histogram = contact_360.groupBy("combined_score").agg(count("*").alias("contacts"))
    score_window = Window.orderBy(desc("combined_score"))
    higher_count = F.sum("contacts").over(score_window) - col("contacts")
    total_count = F.sum("contacts").over(Window.partitionBy())
    ranked = histogram.withColumn(
        "is_top", higher_count * POWER_USER_FRACTION_DENOMINATOR < total_count
    )
    return (
        ranked.filter("is_top AND combined_score > 0")
        .agg(F.min("combined_score"))
        .scalar()
    )
