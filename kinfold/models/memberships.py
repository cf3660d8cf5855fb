"""Paid membership revenue, churn and lifetime value. Each renewal is a separate order."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit, sequence

from kinfold.functions.dates import month_index, utc_date
from kinfold.functions.numbers import percent, sum_amounts
from kinfold.functions.products import PLAN_MONTHS

# Scale factor divisible by every plan length, so scaled monthly revenue stays an exact decimal.
_PARTS = 72


def purchases(shop_order_lines: DataFrame) -> DataFrame:
    """Return completed membership order lines that have a date and email, adding `plan_months`."""
    completed_df = shop_order_lines.filter(
        "product_type = 'membership' AND order_status = 'wc-completed'"
        " AND order_date IS NOT NULL AND email != ''"
    )
    return completed_df.withColumns(
        {"order_day": utc_date("order_date"), "plan_months": plan_months()}
    )


def member_months(shop_order_lines: DataFrame) -> DataFrame:
    """Return one row per member and month with coverage in that month or the previous one.

    A purchase covers whole calendar months and its revenue is amortized evenly across them. It
    also flags the month after each one, so month-over-month comparisons need no window function.
    """
    purchases_df = purchases(shop_order_lines).filter("plan_months IS NOT NULL")
    amortized_df = purchases_df.select(
        "email",
        "plan_months",
        expr(f"net_revenue * int({_PARTS} / plan_months) AS share"),
        month_index("order_day").alias("first_month"),
        explode(sequence(lit(0), "plan_months")).alias("elapsed"),
    )
    is_covered = "elapsed < plan_months"
    return amortized_df.groupBy("email", expr("first_month + elapsed AS month")).agg(
        expr(f"max({is_covered}) AS is_covered"),
        expr("max(elapsed > 0) AS was_covered"),
        expr(f"sum(share) FILTER (WHERE {is_covered}) AS parts"),
        expr(
            f"sum(share) FILTER (WHERE {is_covered} AND plan_months >= 12) AS annual_parts"
        ),
    )


def revenue_trend(
    shop_order_lines: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute MRR, active members and churn for each month from `start_date` to `end_date`."""
    totals_df = (
        member_months(shop_order_lines)
        .groupBy("month")
        .agg(
            F.sum("parts").alias("parts"),
            F.sum("annual_parts").alias("annual_parts"),
            count_if("is_covered").alias("active"),
            count_if("was_covered").alias("active_before"),
            expr("count_if(NOT is_covered) AS churned"),
        )
    )
    prev_month_df = totals_df.selectExpr("month + 1 AS month", "parts AS parts_before")
    months_df = shop_order_lines.sparkSession.range(1).select(
        explode(
            sequence(month_index(lit(start_date)), month_index(lit(end_date)))
        ).alias("month")
    )
    trend_df = (
        months_df.join(totals_df, "month", "left")
        .join(prev_month_df, "month", "left")
        .fillna(0)
    )
    scaled_mrr_change = col("parts") - col("parts_before")
    return trend_df.select(
        _month_start(),
        (col("parts").cast("double") / _PARTS).alias("mrr"),
        (col("annual_parts").cast("double") / _PARTS).alias("annual_mrr"),
        col("active").alias("active_members"),
        col("churned").alias("churned_members"),
        percent("churned", "active_before").alias("churn_pct"),
        F.round(percent(scaled_mrr_change, "parts_before"), 4).alias("mrr_growth_pct"),
    )


def lifecycle_events(shop_order_lines: DataFrame, as_of: date) -> DataFrame:
    """Return each member's start, churn and reactivation events through the month of `as_of`."""
    history_df = member_months(shop_order_lines).filter(
        col("month") <= month_index(lit(as_of))
    )
    transitions_df = history_df.filter("is_covered != was_covered")
    event_expr = """
        CASE WHEN was_covered THEN 'churned'
             WHEN month = min(month) OVER (PARTITION BY email) THEN 'started'
             ELSE 'reactivated' END
    """
    return transitions_df.select(
        "email", _month_start(), expr(event_expr).alias("lifecycle_event")
    )


def lifetime_value_by_plan(shop_order_lines: DataFrame) -> DataFrame:
    """Compute renewal rate and lifetime value, grouped by each member's first plan.

    An order with multiple memberships counts as one purchase; its revenue repeats on each line.
    """
    orders_df = (
        purchases(shop_order_lines)
        .groupBy("email", "order_id", "order_date")
        .agg(
            expr(
                "min(struct(membership_duration)).membership_duration AS membership_duration"
            ),
            F.max("net_revenue").alias("net_revenue"),
        )
    )
    members_df = orders_df.groupBy("email").agg(
        expr(
            "min(struct(order_date, membership_duration)).membership_duration AS first_plan"
        ),
        count("*").alias("purchases"),
        sum_amounts("net_revenue").alias("paid"),
    )
    plans_df = members_df.groupBy("first_plan").agg(
        count("*").alias("members"),
        count_if(col("purchases") > 1).alias("renewed_members"),
        sum_amounts("paid").alias("revenue"),
    )
    return plans_df.withColumns(
        {
            "renewal_pct": percent("renewed_members", "members"),
            "mean_lifetime_value": col("revenue").cast("double") / col("members"),
        }
    )


def plan_months() -> Column:
    """Convert `membership_duration` to months; null for trials and non-membership lines."""
    map_entries = ", ".join(
        f"'{plan}', {months}" for plan, months in PLAN_MONTHS.items()
    )
    return expr(f"try_element_at(map({map_entries}), membership_duration)")


def _month_start() -> Column:
    return expr("make_date(int(month / 12), month % 12 + 1, 1) AS month_start")
