"""Reconciliation of store orders against payments captured by the gateway."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from kinfold.functions.numbers import sum_amounts
from kinfold.operators.joins import lookup

_RECONCILIATION_STATUS = """
    CASE WHEN payments = 0 THEN 'unpaid'
         WHEN refunded_inr > 0 THEN 'refunded'
         WHEN paid_inr = order_total THEN 'matched'
         ELSE 'mismatch' END
"""


def reconcile_payments(store_orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each store order with its payment totals and reconciliation status.

    Order IDs are not unique across stores, so the join key also includes the buyer's email.
    """
    orders_df = store_orders.groupBy("source_store", "order_id").agg(
        F.max("order_total").alias("order_total"), F.max("email").alias("email")
    )
    captured_df = (
        payments.filter("captured")
        .groupBy(
            col("shop_order_id").alias("order_id"),
            coalesce("email", "notes_email").alias("email"),
        )
        .agg(
            count("*").alias("payments"),
            sum_amounts("amount_inr").alias("paid_inr"),
            sum_amounts("refunded_inr").alias("refunded_inr"),
        )
    )
    joined_df = lookup(orders_df, captured_df, "order_id", "email").drop("email")
    filled_df = joined_df.fillna(0, ["payments", "paid_inr", "refunded_inr"])
    return filled_df.withColumn("outcome", expr(_RECONCILIATION_STATUS))
