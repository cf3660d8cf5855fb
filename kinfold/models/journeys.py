"""Contact journeys: first-touch attribution, last activity and content topics."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, isnotnull, lit, when

from kinfold.functions.dates import utc_date
from kinfold.functions.lists import meta_value, sorted_set
from kinfold.functions.text import fold
from kinfold.operators.frames import union_all
from kinfold.operators.joins import join_one_to_one, lookup

# A contact is high intent if active on at least two distinct days in this lookback window.
INTENT_DAYS = 30
RECENT_TOPIC_DAYS = 90


def contact_journeys(
    contact_keys: DataFrame,
    site_users: DataFrame,
    fact_form_submissions: DataFrame,
    fact_orders: DataFrame,
    fact_touchpoints: DataFrame,
    as_of: date,
) -> DataFrame:
    """Aggregate dated touchpoints up to `as_of` into one row per contact.

    A touchpoint is an account registration, a form submission, an order of any status, or a
    message open or click. Same-day ties for the first touch are broken in that order.
    """
    accounts = site_users.select(
        fold("user_email").alias("email"),
        utc_date("user_registered").alias("day"),
        meta_value("signup_source").alias("detail"),
    )
    touchpoints_by_source = {
        "account": lookup(accounts, contact_keys, "email").select(
            "contact_key", "day", "detail"
        ),
        "form": fact_form_submissions.selectExpr(
            "contact_key",
            "submit_day AS day",
            "form_name AS detail",
            "IF(form_category = 'Report Download', form_subcategory, NULL) AS topic",
        ),
        "order": fact_orders.selectExpr(
            "contact_key", "order_day AS day", "product_name AS detail"
        ),
        "mail": fact_touchpoints.filter("opened = 1 OR clicked = 1").selectExpr(
            "contact_key", "activity_day AS day", "campaign_name AS detail"
        ),
    }
    touchpoints = union_all(
        df.withColumns({"place": lit(priority), "source": lit(source)})
        for priority, (source, df) in enumerate(touchpoints_by_source.items())
    )
    day = col("day")
    recent_day = when(day >= as_of - timedelta(INTENT_DAYS), day)
    recent_topic = when(day >= as_of - timedelta(RECENT_TOPIC_DAYS), col("topic"))
    touchpoints_to_date = touchpoints.filter(isnotnull("contact_key") & (day <= as_of))
    journeys = touchpoints_to_date.groupBy("contact_key").agg(
        expr("min(struct(day, place, detail IS NULL, detail, source)) AS first"),
        F.max(day).alias("last_active_date"),
        (F.min(recent_day) < F.max(recent_day)).alias("came_again"),
        collect_set("topic").alias("topics"),
        collect_set(recent_topic).alias("recent_topics"),
    )
    return join_one_to_one(contact_keys, "contact_key", journeys).select(
        "contact_key",
        col("first.day").alias("first_seen_date"),
        col("first.source").alias("first_source"),
        col("first.detail").alias("first_source_detail"),
        "last_active_date",
        expr("came_again IS TRUE AS is_high_intent"),
        sorted_set("topics").alias("content_topics"),
        sorted_set("recent_topics").alias(f"content_topics_{RECENT_TOPIC_DAYS}d"),
    )
