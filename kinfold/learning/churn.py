"""Predict membership churn with a model trained on the previous year's renewals."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, expr, lit

from kinfold.functions.dates import utc_date
from kinfold.functions.text import fold
from kinfold.models.memberships import purchases
from kinfold.operators.joins import lookup
from kinfold.storage.scratch import stage

logger = logging.getLogger(__name__)

HORIZON_DAYS = 365
GRACE_DAYS = 14

# `days_left` is the number of days from the cutoff until the latest purchased plan expires.
FEATURES = {
    "has_lapsed": f"days_left < -{GRACE_DAYS}",
    "is_paid_past_horizon": f"days_left >= {HORIZON_DAYS}",
    "is_trial": "plan_months = 0",
    "is_short_plan": "plan_months BETWEEN 1 AND 11",
    "loyalty": "ln(purchases)",
    "years_since_purchase": f"days_since_purchase / {HORIZON_DAYS}",
    "open_rate": "(opens + 1) / (messages + 3)",
}


def churn_scores(
    shop_order_lines: DataFrame,
    mail_people: DataFrame,
    mail_deliveries: DataFrame,
    mail_metrics: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Return each member's purchase count and `churn_risk_score` (0 to 1) as of `cutoff`.

    A member has a purchase within the horizon before a cutoff, and churns if they have none within
    the horizon starting at it. The model is trained one horizon earlier, at the latest cutoff with
    fully observed labels, so no data dated on or after `cutoff` is used. If the training set has
    fewer than two classes, a warning is logged and every member gets the smoothed base rate.
    """
    cutoffs = (cutoff - timedelta(days=HORIZON_DAYS), cutoff)
    member_purchases = purchases(shop_order_lines).filter(col("order_day") < cutoff)
    engagement = _aggregate_mail_engagement(
        mail_people, mail_deliveries, mail_metrics, cutoffs
    )
    feature_inputs = (
        _build_member_history(member_purchases, cutoffs)
        .join(engagement, ["email", "cutoff"], "left")
        .fillna(0)
    )
    feature_array = array(
        *[expr(f"double({feature})") for feature in FEATURES.values()]
    )
    members = stage(feature_inputs, "members").withColumn(
        "features", array_to_vector(feature_array)
    )

    train_df, scoring_df = (members.filter(col("cutoff") == day) for day in cutoffs)
    train_count, churn_count = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if 0 < churn_count < train_count:
        scoring_df = (
            LogisticRegression(regParam=0.01, maxIter=20)
            .fit(train_df)
            .transform(scoring_df)
        )
        risk = vector_to_array(col("probability"))[1]
    else:
        logger.warning(
            "%d of %d past members churned: all get that base rate",
            churn_count,
            train_count,
        )
        risk = lit((churn_count + 1) / (train_count + 2))
    # Round off floating-point noise caused by the nondeterministic order of gradient aggregation.
    return scoring_df.select(
        "email", "purchases", F.round(risk, 6).alias("churn_risk_score")
    )


def _build_member_history(
    member_purchases: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    is_before_cutoff = "order_day < cutoff"
    is_renewal = f"datediff(order_day, cutoff) BETWEEN 0 AND {HORIZON_DAYS - 1}"
    histories = (
        member_purchases.withColumn("cutoff", _explode_dates(cutoffs))
        .fillna(0, "plan_months")
        .groupBy("email", "cutoff")
        .agg(
            expr(f"count_if({is_before_cutoff}) AS purchases"),
            expr(
                f"max(struct(order_day, plan_months)) FILTER (WHERE {is_before_cutoff}) AS latest"
            ),
            expr(f"int(count_if({is_renewal}) = 0) AS label"),
        )
    )
    return histories.selectExpr(
        "email",
        "cutoff",
        "purchases",
        "label",
        "latest.plan_months",
        "datediff(cutoff, latest.order_day) AS days_since_purchase",
        "datediff(add_months(latest.order_day, latest.plan_months), cutoff) AS days_left",
    ).filter(f"days_since_purchase <= {HORIZON_DAYS}")


def _aggregate_mail_engagement(
    mail_people: DataFrame,
    mail_deliveries: DataFrame,
    mail_metrics: DataFrame,
    cutoffs: Sequence[date],
) -> DataFrame:
    """Count messages sent and opened before each cutoff, per email address."""
    first_opens = (
        mail_metrics.filter("metric = 'opened'")
        .groupBy("delivery_id")
        .agg(utc_date(F.min("created_at")).alias("open_day"))
    )
    recipient_counts = (
        mail_deliveries.dropDuplicates(["delivery_id"])
        .join(first_opens, "delivery_id", "left")
        .withColumn("cutoff", _explode_dates(cutoffs))
        .filter(utc_date("created_at") < col("cutoff"))
        .groupBy("internal_customer_id", "cutoff")
        .agg(count("*").alias("messages"), expr("count_if(open_day < cutoff) AS opens"))
    )
    email_lookup = mail_people.groupBy("internal_customer_id").agg(
        fold(F.max("email_addr")).alias("email")
    )
    return (
        lookup(recipient_counts, email_lookup, "internal_customer_id", how="inner")
        .groupBy("email", "cutoff")
        .agg(F.sum("messages").alias("messages"), F.sum("opens").alias("opens"))
    )


def _explode_dates(dates: Sequence[date]) -> Column:
    return explode(array(*map(lit, dates)))
