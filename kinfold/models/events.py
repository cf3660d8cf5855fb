"""Event participation models combining free registrations and paid tickets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lead,
    lit,
    min_by,
    struct,
    when,
    year,
)

from kinfold.functions import events
from kinfold.functions.numbers import sum_amounts
from kinfold.functions.text import trim
from kinfold.operators.frames import union_all

# Form categories that count as event or program registrations.
PAID_CATEGORIES = ("Summit", "AI Workshop")
FREE_CATEGORIES = ("Webinar",)
PROGRAM_CATEGORIES = ("Launchpad", "Startup Program")

GRAIN = ("contact_key", "franchise", "edition", "event_role")

_TICKET_STATUS = """
    CASE WHEN is_completed = 1 THEN 'paid'
         WHEN is_refunded = 1 THEN 'refunded'
         WHEN is_cancelled = 1 THEN 'cancelled'
         ELSE 'pending' END
"""

# Prefer paid interactions, then the latest date, with name and status as tiebreakers.
_PRIMARY_INTERACTION = """
    min(struct(status != 'paid', day IS NULL, -unix_date(day), event_name, status, day)) AS leading
"""


def classify_event_names(form_defs: DataFrame, shop_posts: DataFrame) -> DataFrame:
    """Derive event attributes from each distinct form title and order line name."""
    titles = form_defs.selectExpr("title AS event_name")
    line_names = shop_posts.select(explode("order_items.order_item_name"))
    return (
        titles.union(line_names)
        .distinct()
        .filter(trim("event_name") != "")
        .select(
            "event_name",
            events.franchise("event_name").alias("franchise"),
            events.event_format("event_name").alias("event_format"),
            events.event_role("event_name").alias("event_role"),
            events.pass_tier("event_name").alias("pass_tier"),
            events.edition("event_name").alias("name_edition"),
        )
    )


def registration_facts(fact_form_submissions: DataFrame) -> DataFrame:
    """Return the form submissions that are event registrations or program applications."""
    category = col("form_category")
    is_registration = category.isin(
        *PAID_CATEGORIES, *FREE_CATEGORIES, *PROGRAM_CATEGORIES
    )
    event_type = when(category.isin(*PROGRAM_CATEGORIES), "program").otherwise("event")
    return fact_form_submissions.filter(is_registration).select(
        "source_system",
        col("submission_id").alias("registration_id"),
        "contact_key",
        col("submit_date_key").alias("reg_date_key"),
        col("form_name").alias("event_name"),
        category.alias("event_category"),
        lit("registered").alias("registration_status"),
        category.isin(*PAID_CATEGORIES).cast("int").alias("is_paid_event"),
        event_type.alias("event_type"),
        col("submit_day").alias("reg_day"),
    )


def participation(
    fact_event_attendance: DataFrame, fact_orders: DataFrame
) -> DataFrame:
    """Return one row per contact, franchise, year and role, with ticket revenue and refunds.

    Rows with no matching contact share the null key. That key is heavily skewed, so this uses a
    single aggregation instead of a window.
    """
    registrations = fact_event_attendance.selectExpr(
        "contact_key", "event_name", "registration_status AS status", "reg_day AS day"
    ).withColumn("event_role", events.event_role("event_name"))
    tickets = fact_orders.filter("product_type = 'event'").selectExpr(
        "contact_key",
        "product_name AS event_name",
        f"{_TICKET_STATUS} AS status",
        "order_day AS day",
        "'attendee' AS event_role",
        "net_revenue",
    )
    interactions = union_all([registrations, tickets]).withColumns(
        {"franchise": events.franchise("event_name"), "edition": year("day")}
    )
    grouped = interactions.groupBy(*GRAIN).agg(
        expr(_PRIMARY_INTERACTION),
        sum_amounts("net_revenue", "status = 'paid'").alias("net_revenue"),
        sum_amounts("net_revenue", "status = 'refunded'").alias("refund_amount"),
    )
    return grouped.withColumn(
        "event_format", events.event_format("leading.event_name")
    ).selectExpr(
        *GRAIN,
        "md5(contact_key || '|' || franchise || '|' || coalesce(string(edition), '') || '|'"
        " || event_role) AS event_key",
        "leading.event_name",
        "event_format",
        "leading.status AS attendance_status",
        "leading.day AS interaction_date",
        "leading.status = 'paid' AS is_paid",
        "net_revenue",
        "refund_amount",
    )


def pass_tiers(fact_orders: DataFrame) -> DataFrame:
    """Return the top-ranked ticket line per contact, franchise and year.

    Paid lines rank first, with ties broken by pass tier and then by the latest order date.
    """
    tickets = fact_orders.filter(
        "product_type = 'event' AND contact_key IS NOT NULL"
    ).withColumns(
        {
            "franchise": events.franchise("product_name"),
            "edition": year("order_day"),
            "pass_tier": events.pass_tier("product_name"),
            "is_paid": col("is_completed") == 1,
        }
    )
    sort_keys = "NOT is_paid, rank, order_day IS NULL, -unix_date(order_day), product_name AS pass_name"
    ranked = tickets.withColumn("rank", events.pass_rank("pass_tier"))
    editions = ranked.groupBy("contact_key", "franchise", "edition").agg(
        expr(f"min(struct({sort_keys}, pass_tier, is_paid)) AS best"),
        count("*").alias("ticket_lines"),
        count_if("is_paid").alias("paid_lines"),
    )
    return editions.select(
        "contact_key",
        "franchise",
        "edition",
        "best.pass_tier",
        "best.pass_name",
        "best.is_paid",
        "ticket_lines",
        "paid_lines",
    )


def top_pass_tier(tiers: DataFrame) -> DataFrame:
    """Return the highest pass tier that each contact has paid for."""
    paid_tiers = tiers.filter("is_paid AND pass_tier IS NOT NULL")
    top_tier = min_by("pass_tier", struct(events.pass_rank("pass_tier"), "pass_tier"))
    return paid_tiers.groupBy("contact_key").agg(top_tier.alias("top_pass_tier"))


def franchise_calendar(event_participation: DataFrame) -> DataFrame:
    """Return each franchise's paid editions with their first ticket date and next edition date.

    The result has at most one row per franchise rule and year, regardless of input size.
    """
    editions = (
        event_participation.filter("is_paid AND edition IS NOT NULL")
        .groupBy("franchise", "edition")
        .agg(F.min("interaction_date").alias("edition_date"))
    )
    next_date = lead("edition_date").over(
        Window.partitionBy("franchise").orderBy("edition")
    )
    return editions.withColumn("next_edition_date", next_date)
