"""Email campaign performance metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from kinfold.functions.dates import utc_date
from kinfold.functions.numbers import percent
from kinfold.operators.frames import union_all

FUNNEL_STAGES = ("sent", "delivered", "opened", "clicked", "bounced")
RATES = {
    "open_rate": ("opened", "delivered"),
    "click_rate": ("clicked", "delivered"),
    "bounce_rate": ("bounced", "sent"),
}

# 2^14 HLL registers give a standard error of 0.8%; the median's rank error is at most 1/1000.
HLL_PRECISION = 14
MEDIAN_ACCURACY = 1000


def email_funnel(touchpoints: DataFrame) -> DataFrame:
    """Compute message counts and rates for the funnel stages, overall and per campaign."""
    stage_sums = [
        expr(f"coalesce(sum({stage}), 0) AS {stage}") for stage in FUNNEL_STAGES
    ]
    campaign_counts = touchpoints.groupBy("campaign_name").agg(*stage_sums)
    funnel_counts = union_all(
        [
            campaign_counts.withColumn("scope", lit("campaign")),
            campaign_counts.agg(*stage_sums).withColumn("scope", lit("total")),
        ]
    )
    rates = [
        coalesce(percent(*ratio), lit(0.0)).alias(name) for name, ratio in RATES.items()
    ]
    return funnel_counts.select("scope", "campaign_name", *FUNNEL_STAGES, *rates)


def campaign_reach(mail_deliveries: DataFrame, mail_metrics: DataFrame) -> DataFrame:
    """Estimate recipients, openers and median time to open per campaign, by month and overall.

    Sketch size is bounded, so the state shuffled per group does not grow with campaign size.
    """
    first_opens = (
        mail_metrics.filter("metric = 'opened'")
        .groupBy("delivery_id")
        .agg(F.min("created_at").alias("opened_at"))
    )
    periods = array(date_format(utc_date("created_at"), "yyyy-MM"), lit("all"))
    recipient_id = col("internal_customer_id")
    seconds_to_open = expr(
        "(unix_micros(opened_at) - unix_micros(created_at)) DIV 1000000"
    )
    return (
        mail_deliveries.filter("campaign_id IS NOT NULL")
        .dropDuplicates(["delivery_id"])
        .join(first_opens, "delivery_id", "left")
        .withColumn("period", explode(periods))
        .groupBy("campaign_id", "period")
        .agg(
            count("*").alias("deliveries"),
            _estimate_distinct_count(recipient_id).alias("recipients"),
            _estimate_distinct_count(when(isnotnull("opened_at"), recipient_id)).alias(
                "openers"
            ),
            percentile_approx(seconds_to_open, 0.5, MEDIAN_ACCURACY).alias(
                "median_open_seconds"
            ),
        )
    )


def _estimate_distinct_count(column: Column) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(column, HLL_PRECISION))
