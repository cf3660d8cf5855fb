"""Per-contact aggregations of the fact tables.

The collected arrays hold franchise, product and form names, so their size is bounded by the
publisher's catalog regardless of how many rows a contact has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    asc_nulls_last,
    col,
    collect_set,
    count,
    count_if,
    expr,
    row_number,
    size,
)

from kinfold.functions.lists import join_sorted, string_agg_distinct
from kinfold.functions.numbers import TOTAL_TYPE, sum_amounts
from kinfold.operators.frames import union_all
from kinfold.operators.joins import join_one_to_one

CONTENT_CATEGORIES = ("Newsletter", "Report Download", "Giveaway")
PROPERTY_TYPES = ("membership", "event", "program", "content")
PROPERTY_COUNTS = (
    "properties",
    *[f"{kind}_properties" for kind in (*PROPERTY_TYPES, "paid")],
)


def order_rollup(fact_orders: DataFrame) -> DataFrame:
    """Aggregate order attempts, revenue and refunds per contact. Each line counts as an order."""
    is_completed = "is_completed = 1"
    is_refunded = "is_refunded = 1"
    is_completed_membership = f"{is_completed} AND product_type = 'membership'"
    revenue = sum_amounts("net_revenue", is_completed)
    refunds = sum_amounts("net_revenue", is_refunded)
    return _aggregate_by_contact(
        fact_orders,
        total_orders=f"count_if({is_completed})",
        attempted_orders="count(*)",
        abandoned_orders=f"count_if(NOT ({is_completed} OR {is_refunded}))",
        refunded_orders=f"count_if({is_refunded})",
        cancelled_orders="count_if(is_cancelled = 1)",
        membership_orders=f"count_if({is_completed_membership})",
        addon_orders=f"count_if({is_completed} AND product_type = 'addon')",
        total_revenue=revenue,
        total_refunds=refunds,
        net_ltv=(revenue - refunds).cast(TOTAL_TYPE),
        membership_revenue=sum_amounts("net_revenue", is_completed_membership),
        last_order_date="max(order_day)",
        last_purchase_date=f"max(order_day) FILTER (WHERE {is_completed})",
    )


def event_rollup(event_participation: DataFrame) -> DataFrame:
    """Aggregate event and program participation per contact. Any payment marks an edition paid."""
    is_event = "event_format != 'program'"
    is_program = "event_format = 'program'"
    edition_name = "franchise || ' ' || coalesce(string(edition), '')"
    all_editions = _collect_set_where(edition_name, is_event)
    paid_editions = _collect_set_where(edition_name, f"{is_event} AND is_paid")
    return _aggregate_by_contact(
        event_participation,
        paid_event_tickets=f"count_if({is_event} AND is_paid)",
        free_event_registrations=f"count_if({is_event} AND NOT is_paid)",
        event_franchises=join_sorted(_collect_set_where("franchise", is_event)),
        first_event_year=f"min(edition) FILTER (WHERE {is_event})",
        last_event_year=f"max(edition) FILTER (WHERE {is_event})",
        years_as_paid_attendee=_array_size(
            _collect_set_where("edition", f"{is_event} AND is_paid")
        ),
        event_revenue=sum_amounts("net_revenue", is_event),
        event_refunds=sum_amounts("refund_amount", is_event),
        paid_event_names=join_sorted(paid_editions),
        registered_event_names=join_sorted(array_except(all_editions, paid_editions)),
        events_engaged=_array_size(all_editions),
        programs_joined=f"count_if({is_program})",
        program_franchises=join_sorted(_collect_set_where("franchise", is_program)),
        event_franchise_count=_array_size(_collect_set_where("franchise", is_event)),
        paid_events=_array_size(paid_editions),
        registered_events=_array_size(all_editions) - _array_size(paid_editions),
        last_event_date=f"max(interaction_date) FILTER (WHERE {is_event})",
    )


def activity_rollup(
    contact_keys: DataFrame,
    fact_form_submissions: DataFrame,
    fact_touchpoints: DataFrame,
) -> DataFrame:
    """Aggregate form submissions and message engagement for every contact."""
    form_stats_df = _aggregate_by_contact(
        fact_form_submissions,
        form_submissions="count(*)",
        unique_forms="count(DISTINCT form_name)",
        last_form_date="max(submit_day)",
    )
    mail_stats_df = _aggregate_by_contact(
        fact_touchpoints,
        touchpoints="count(*)",
        emails_opened="sum(opened)",
        emails_clicked="sum(clicked)",
        emails_bounced="sum(bounced)",
        unsubscribes="sum(unsubscribed)",
        last_open_date="max(activity_day) FILTER (WHERE opened = 1)",
        last_click_date="max(activity_day) FILTER (WHERE clicked = 1)",
    )
    return join_one_to_one(
        contact_keys.select("contact_key"), "contact_key", form_stats_df, mail_stats_df
    ).fillna(0)


def property_touches(
    fact_orders: DataFrame,
    event_participation: DataFrame,
    fact_form_submissions: DataFrame,
) -> DataFrame:
    """Return one row per contact interaction with a membership, event, program or content item."""
    memberships_df = fact_orders.filter(
        "product_type = 'membership' AND is_successful = 1"
    ).selectExpr(
        "contact_key",
        "product_name AS name",
        "'membership' AS kind",
        "true AS is_paid",
        "order_day AS day",
        "net_revenue",
    )
    events_df = event_participation.selectExpr(
        "contact_key",
        "franchise AS name",
        "IF(event_format = 'program', 'program', 'event') AS kind",
        "is_paid",
        "interaction_date AS day",
        "net_revenue",
    )
    submissions_df = fact_form_submissions.filter(
        col("form_category").isin(*CONTENT_CATEGORIES)
    )
    content_df = submissions_df.selectExpr(
        "contact_key",
        "form_name AS name",
        "'content' AS kind",
        "false AS is_paid",
        "submit_day AS day",
    )
    return union_all([memberships_df, events_df, content_df]).filter(
        "contact_key IS NOT NULL"
    )


def property_facts(touches: DataFrame) -> DataFrame:
    """Aggregate interactions, dates and revenue per contact and property, ranked by first use."""
    group_cols = (
        "contact_key",
        expr("kind AS property_type"),
        expr("name AS property_name"),
    )
    usage_df = touches.groupBy(*group_cols).agg(
        count("*").alias("interactions"),
        count_if("is_paid").alias("paid_interactions"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        sum_amounts("net_revenue", "is_paid").alias("revenue"),
    )
    first_use_window = Window.partitionBy("contact_key").orderBy(
        asc_nulls_last("first_date"), "property_type", "property_name"
    )
    return usage_df.withColumn("discovery_order", row_number().over(first_use_window))


def property_rollup(touches: DataFrame) -> DataFrame:
    """Count and list the memberships, events, programs and content each contact interacted with."""
    names_by_type = {
        kind: _collect_set_where("name", f"kind = '{kind}'") for kind in PROPERTY_TYPES
    }
    return _aggregate_by_contact(
        touches,
        properties=_array_size(collect_set("name")),
        property_names=string_agg_distinct("name"),
        **{
            f"{kind}_properties": _array_size(names)
            for kind, names in names_by_type.items()
        },
        paid_properties=_array_size(_collect_set_where("name", "is_paid")),
        paid_property_names=join_sorted(_collect_set_where("name", "is_paid")),
        property_types=string_agg_distinct("kind"),
        **{
            f"{kind}_names": join_sorted(names) for kind, names in names_by_type.items()
        },
    )


def _aggregate_by_contact(df: DataFrame, **measures: str | Column) -> DataFrame:
    agg_exprs = [
        (
            expr(f"{measure} AS {name}")
            if isinstance(measure, str)
            else measure.alias(name)
        )
        for name, measure in measures.items()
    ]
    return df.filter("contact_key IS NOT NULL").groupBy("contact_key").agg(*agg_exprs)


def _collect_set_where(value_expr: str, condition: str) -> Column:
    return expr(f"collect_set({value_expr}) FILTER (WHERE {condition})")


def _array_size(values: Column) -> Column:
    return size(values).cast("bigint")
