"""Order, payment and membership queries."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from kinfold.insights import revenue
from kinfold.learning import churn
from kinfold.models import mail_people, memberships, reconciliation
from kinfold.queries.building import AS_OF, model, models, stored

FIRST_SHOP_MONTH = date(2021, 1, 1)


def shop_order_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return live shop order lines classified by product, excluding test and staff orders."""
    return model(spark, input_dir, "shop_order_lines").select(
        "order_id",
        "order_item_id",
        "order_date",
        "order_status",
        "email",
        "product_name",
        "product_type",
        "membership_duration",
        "order_total",
        "net_revenue",
    )


def fact_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write order lines from the live shop, historical ticket sales and secondary stores."""
    return stored(spark, input_dir, output_dir, "fact_orders").select(
        "origin",
        "source_order_id",
        "order_id",
        "email",
        "contact_key",
        "order_date_key",
        "order_status",
        "product_name",
        "product_type",
        "membership_duration",
        "order_total",
        "net_revenue",
        "is_completed",
        "is_refunded",
        "is_cancelled",
        "is_successful",
    )


def payment_order_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each store order against the payment gateway's captures and refunds."""
    return reconciliation.reconcile_payments(
        *models(spark, input_dir, "store_orders", "payments")
    )


def revenue_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return order count, revenue and average value, overall and by status, product and term."""
    return revenue.revenue_kpis(model(spark, input_dir, "order_lines"))


def product_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate orders, completions, refunds, cancellations and revenue per product."""
    return revenue.product_performance(model(spark, input_dir, "order_lines"))


def dim_date_revenue(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the date dimension and return it with daily order line counts and revenue."""
    dim_date = stored(spark, input_dir, output_dir, "dim_date")
    return revenue.daily_revenue(dim_date, model(spark, input_dir, "order_lines"))


def membership_lifecycle(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each member's days to expiry and whether they are active, churning or churned."""
    return mail_people.membership_lifecycle(
        model(spark, input_dir, "mail_profiles"), as_of
    )


def membership_revenue_trend(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return recurring revenue, active members and churn per month since the shop opened."""
    order_lines = model(spark, input_dir, "shop_order_lines")
    return memberships.revenue_trend(order_lines, FIRST_SHOP_MONTH, as_of)


def membership_lifecycle_events(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the months in which each member joined, lapsed or reactivated."""
    return memberships.lifecycle_events(
        model(spark, input_dir, "shop_order_lines"), as_of
    )


def membership_plan_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return member counts, renewals and mean lifetime value by initial plan."""
    return memberships.lifetime_value_by_plan(
        model(spark, input_dir, "shop_order_lines")
    )


def membership_churn_model(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score each member's churn risk with a cutoff one year before `as_of`, for backtesting."""
    inputs = models(
        spark,
        input_dir,
        "shop_order_lines",
        "mail_people",
        "mail_deliveries",
        "mail_metrics",
    )
    return churn.churn_scores(
        *inputs, cutoff=as_of - timedelta(days=churn.HORIZON_DAYS)
    )
