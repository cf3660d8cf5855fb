"""Order and revenue metrics by status, product, day and event. Order counts are at line grain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    try_divide,
)

from kinfold.functions.numbers import percent, sum_amounts, round_to_rupees
from kinfold.operators.frames import explode_breakdowns

CONVERSION_WINDOW_DAYS = 30

_COMPLETED_FILTER = "is_completed = 1"


def revenue_kpis(order_lines: DataFrame) -> DataFrame:
    """Compute order counts, revenue and average order value.

    Results are reported overall and by status, product and membership duration.
    """
    breakdowns = {
        "total": lit("all"),
        "order_status": col("order_status"),
        "product_name": col("product_name"),
        "membership_duration": col("membership_duration"),
    }
    revenue_line_count = expr(f"count(net_revenue) FILTER (WHERE {_COMPLETED_FILTER})")
    avg_order_value = try_divide(
        sum_amounts("net_revenue", _COMPLETED_FILTER), revenue_line_count
    )
    return (
        explode_breakdowns(order_lines, "breakdown", breakdowns, "*")
        .filter("breakdown != 'membership_duration' OR label IS NOT NULL")
        .groupBy("breakdown", "label")
        .agg(*_order_measures(), round_to_rupees(avg_order_value).alias("avg_order"))
    )


def product_performance(order_lines: DataFrame) -> DataFrame:
    """Aggregate order counts, status counts and revenue per product and membership duration."""
    return order_lines.groupBy(
        "product_name", "product_type", "membership_duration"
    ).agg(*_order_measures())


def daily_revenue(dim_date: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return the order line count and revenue for every date in `dim_date`, zero-filling gaps."""
    daily_totals = order_lines.groupBy(col("order_date_key").alias("date_key")).agg(
        count("*").alias("order_lines"),
        sum_amounts("net_revenue", _COMPLETED_FILTER).alias("revenue"),
    )
    return dim_date.join(daily_totals, "date_key", "left").fillna(
        0, ["order_lines", "revenue"]
    )


def event_conversion_funnel(
    event_participation: DataFrame, fact_orders: DataFrame
) -> DataFrame:
    """Aggregate participants, payments, cancellations and member conversions per event edition."""
    participants = (
        event_participation.filter("contact_key IS NOT NULL AND edition IS NOT NULL")
        .groupBy("contact_key", "franchise", "edition")
        .agg(
            F.min("interaction_date").alias("first_day"),
            F.max("is_paid").alias("has_paid"),
            F.max(col("attendance_status").isin("cancelled", "refunded")).alias(
                "has_cancelled"
            ),
            sum_amounts("net_revenue").alias("net_revenue"),
            sum_amounts("refund_amount").alias("refund_amount"),
        )
    )
    # Collect dates per contact to avoid a join fan-out between orders and editions.
    # Each set is bounded by the number of calendar days.
    purchase_days = (
        fact_orders.filter(f"product_type = 'membership' AND {_COMPLETED_FILTER}")
        .groupBy("contact_key")
        .agg(collect_set("order_day").alias("purchase_days"))
    )
    has_converted = expr(
        f"exists(purchase_days, d -> datediff(d, first_day) BETWEEN 0 AND {CONVERSION_WINDOW_DAYS})"
    )
    return (
        participants.join(purchase_days, "contact_key", "left")
        .groupBy("franchise", "edition")
        .agg(
            count("*").alias("people"),
            count_if("has_paid").alias("paid_people"),
            expr("count_if(has_cancelled AND NOT has_paid) AS cancelled_people"),
            sum_amounts("net_revenue").alias("ticket_revenue"),
            sum_amounts("refund_amount").alias("refunds"),
            count_if(has_converted).alias("conversions"),
        )
        .withColumn("conversion_pct", percent("conversions", "people"))
    )


def _order_measures() -> list[Column]:
    return [
        count("*").alias("order_lines"),
        F.sum("is_completed").alias("completed"),
        F.sum("is_refunded").alias("refunded"),
        F.sum("is_cancelled").alias("cancelled"),
        round_to_rupees(sum_amounts("net_revenue", _COMPLETED_FILTER)).alias("revenue"),
    ]
