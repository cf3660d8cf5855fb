"""Membership status and customer lifecycle stage, derived from purchase history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    datediff,
    expr,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from kinfold.models.mail_people import membership_lifecycle
from kinfold.models.memberships import plan_months
from kinfold.operators.joins import join_one_to_one, lookup

# A membership expires once it has been unpaid for longer than this grace period.
GRACE_DAYS = 7
AT_RISK_DAYS = 30

_RENEWAL_STATUS = f"""
    CASE WHEN last IS NULL THEN NULL
         WHEN last.expired THEN 'expired'
         WHEN days_left <= {AT_RISK_DAYS} OR is_cancelling THEN 'at-risk'
         ELSE 'renewing' END
"""
_LIFECYCLE_STAGE = """
    CASE WHEN is_plus_member THEN 'customer'
         WHEN churned_date IS NOT NULL THEN 'churned'
         WHEN total_orders > 0 OR crm_lifecycle_stage = 'customer' THEN 'customer'
         WHEN crm_lifecycle_stage IN ('salesqualifiedlead', 'opportunity') THEN 'SQL'
         WHEN crm_lifecycle_stage = 'marketingqualifiedlead' THEN 'MQL'
         WHEN crm_lifecycle_stage = 'lead' THEN 'lead'
         WHEN crm_lifecycle_stage = 'subscriber' OR newsletters_subscribed > 0 THEN 'subscriber'
         ELSE 'anonymous' END
"""


def paid_periods(fact_orders: DataFrame, as_of: date) -> DataFrame:
    """Return one row per contact and membership purchase date, using that day's longest plan.

    `paid_until` is the running maximum end date. A period is `expired` if its grace period passes
    without a purchase, and the next purchase is then flagged `after_lapse`. Window partitions are
    bounded because each contact has at most one row per day.
    """
    membership_orders = fact_orders.filter(
        "product_type = 'membership' AND is_completed = 1"
    )
    daily_purchases = (
        membership_orders.filter(col("order_day") <= as_of)
        .groupBy("contact_key", "order_day")
        .agg(F.max(plan_months()).alias("months"))
        .dropna()
    )
    window = Window.partitionBy("contact_key").orderBy("order_day")
    next_order_day = coalesce(lead("order_day").over(window), lit(as_of))
    return (
        daily_purchases.withColumn(
            "paid_until", F.max(add_months("order_day", "months")).over(window)
        )
        .withColumn("expired", datediff(next_order_day, "paid_until") > GRACE_DAYS)
        .withColumn("is_renewal", row_number().over(window) > 1)
        .withColumn("after_lapse", lag("expired", default=False).over(window))
    )


def renewal_events(
    periods: DataFrame, contact_keys: DataFrame, opt_outs: DataFrame
) -> DataFrame:
    """Return renewal and expiry events, flagging those eligible for export to the marketing tool."""
    renewals = periods.filter("is_renewal").selectExpr(
        "contact_key",
        "'plus_renewed' AS event_name",
        "order_day AS event_date",
        "paid_until",
        "after_lapse",
    )
    expiries = periods.filter("expired").selectExpr(
        "contact_key",
        "'plus_expired'",
        "paid_until AS event_date",
        "paid_until",
        "false",
    )
    contacts = join_one_to_one(contact_keys, "contact_key", opt_outs).selectExpr(
        *contact_keys.columns, "opt_out_reason IS NULL AS is_exported"
    )
    return lookup(renewals.union(expiries), contacts, "contact_key", how="inner")


def contact_lifecycle(
    subscriptions: DataFrame,
    periods: DataFrame,
    mail_profiles: DataFrame,
    order_rollup: DataFrame,
    sales_status: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return each contact's membership status and lifecycle stage.

    Includes the membership tier, renewal status, and churn and reactivation dates.
    """
    memberships = periods.groupBy("contact_key").agg(
        F.max(struct("order_day", "months", "paid_until", "expired")).alias("last"),
        F.min("order_day").alias("plus_started_date"),
        expr("max(paid_until) FILTER (WHERE expired) AS churned_date"),
        expr("max(order_day) FILTER (WHERE after_lapse) AS reactivated_date"),
    )
    cancellation_flags = membership_lifecycle(mail_profiles, as_of).selectExpr(
        "internal_customer_id AS mail_person_id",
        "status = 'active_cancelling' AS is_cancelling",
    )
    contacts = lookup(
        subscriptions, cancellation_flags, "mail_person_id", spread_by="contact_key"
    )
    enriched = join_one_to_one(
        contacts, "contact_key", memberships, order_rollup, sales_status
    ).withColumns(
        {
            "is_plus_member": expr("last.expired IS FALSE"),
            "days_left": datediff("last.paid_until", lit(as_of)),
        }
    )
    return enriched.selectExpr(
        "contact_key",
        "is_plus_member",
        "IF(is_plus_member, IF(last.months < 12, 'monthly', 'annual'), 'none') AS plus_tier",
        "plus_started_date",
        f"{_RENEWAL_STATUS} AS renewal_status",
        "churned_date IS NOT NULL AS has_churned",
        "churned_date",
        "reactivated_date",
        f"{_LIFECYCLE_STAGE} AS lifecycle_stage",
    )
