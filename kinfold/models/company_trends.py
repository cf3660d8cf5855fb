"""Company time series. Each series is an array on the company row, so no shuffle is needed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    expr,
    sort_array,
    struct,
    transform,
    trunc,
    when,
)

from kinfold.functions.company import headcount_band, revenue_band
from kinfold.functions.dates import fiscal_year
from kinfold.functions.numbers import growth_percent, percent
from kinfold.operators.frames import with_non_inlined_column


def financial_trends(company_master: DataFrame) -> DataFrame:
    """Return revenue, net margin, year-over-year growth and revenue band per fiscal year.

    Consolidated statements take precedence when available.
    """
    readings = transform(
        "statements",
        lambda statement: struct(
            fiscal_year(statement.as_of_date).alias("period"),
            statement.financial_type.eqNullSafe("Consolidated").alias("consolidated"),
            statement.as_of_date.alias("day"),
            statement.total_revenue.alias("revenue"),
            statement.profit_loss_for_the_period.alias("profit"),
        ),
    )
    is_consecutive = col("before.period") == col("now.period") - 1
    previous_revenue = when(is_consecutive, col("before.revenue"))
    return _max_reading_per_period(company_master, readings).select(
        "company_uuid",
        col("now.period").alias("fiscal_year"),
        col("now.revenue").alias("total_revenue"),
        col("now.profit").alias("profit"),
        percent("now.profit", "now.revenue").alias("net_margin_pct"),
        growth_percent(col("now.revenue"), previous_revenue).alias(
            "revenue_growth_pct"
        ),
        revenue_band("now.revenue").alias("revenue_bucket"),
    )


def headcount_growth(company_master: DataFrame) -> DataFrame:
    """Return the latest headcount per quarter, with quarter-over-quarter growth and size band."""
    readings = transform(
        F.filter(
            "headcounts", lambda reading: reading.employee_count_number.isNotNull()
        ),
        lambda reading: struct(
            trunc(reading.as_of_date, "quarter").alias("period"),
            reading.as_of_date.alias("day"),
            reading.employee_count_number.alias("employees"),
        ),
    )
    headcount = col("now.employees")
    is_consecutive = col("before.period") == add_months("now.period", -3)
    previous_headcount = when(is_consecutive, col("before.employees"))
    return _max_reading_per_period(company_master, readings).select(
        "company_uuid",
        col("now.period").alias("quarter_start"),
        headcount.alias("employee_count"),
        previous_headcount.alias("previous_count"),
        growth_percent(headcount, previous_headcount).alias("growth_pct"),
        headcount_band(headcount).alias("employee_bucket"),
    )


def _max_reading_per_period(company_master: DataFrame, readings: Column) -> DataFrame:
    """Return one row per company and period, with the period's maximum reading as `now`.

    `before` holds the maximum reading of the previous available period.
    """
    ranked = sort_array(F.filter(readings, lambda reading: reading.period.isNotNull()))
    period_max = expr(
        "filter(ranked, (r, i) -> r.period IS DISTINCT FROM get(ranked, i + 1).period)"
    )
    series = with_non_inlined_column(
        with_non_inlined_column(company_master, "ranked", ranked), "best", period_max
    )
    return series.selectExpr(
        "company_uuid",
        "inline(transform(best, (r, i) -> named_struct('now', r, 'before', get(best, i - 1))))",
    )
