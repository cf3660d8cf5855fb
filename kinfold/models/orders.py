"""Order line fact table combining the live shop, historical ticket sales and secondary stores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    transform,
    when,
)

from kinfold.functions import products
from kinfold.functions.contact import is_staff_email
from kinfold.functions.dates import date_key, utc_date
from kinfold.functions.events import pass_tier
from kinfold.functions.lists import meta_value, meta_values
from kinfold.functions.numbers import AMOUNT_TYPE, amount, integer
from kinfold.functions.text import fold, trim
from kinfold.operators.frames import union_all
from kinfold.operators.joins import lookup

# Maps each descriptive column of a live order to its source meta key.
_ORDER_META_KEYS = {
    "currency": "_order_currency",
    "payment_method": "_payment_method_title",
    "billing_company": "_billing_company",
    "billing_city": "_billing_city",
    "billing_state": "_billing_state",
    "billing_country": "_billing_country",
}

# Secondary stores leave paid orders in "processing", and historical exports record partial
# refunds only as an amount.
_FLAGS = {
    "is_completed": """
        order_status = 'wc-completed' OR (origin = 'store' AND order_status = 'wc-processing')
    """,
    "is_refunded": "order_status = 'wc-refunded' OR refund_total > 0",
    "is_cancelled": "order_status = 'wc-cancelled'",
    "is_successful": "order_status IN ('wc-processing', 'wc-completed')",
}

_STORE_PRODUCT = """
    IF(startswith(lower(product_name), 'academy'), product_name,
       concat('Academy ', source_store, ': ', product_name))
"""


def shop_lines(shop_posts: DataFrame) -> DataFrame:
    """Extract and classify the live shop's order lines, excluding test and staff orders.

    The shop has no line-level amounts, so the order total and revenue repeat on each line.
    """
    orders_df = shop_posts.filter("post_type = 'shop_order'").select(
        col("post_id").alias("order_id"),
        col("post_date").alias("order_date"),
        col("post_status").alias("order_status"),
        array_max(transform(meta_values("_billing_email"), fold)).alias("email"),
        _meta_amount("_order_total").alias("order_total"),
        _meta_amount("_order_tax").alias("tax_total"),
        _meta_amount("_cart_discount").alias("discount_amount"),
        *[meta_value(key).alias(name) for name, key in _ORDER_META_KEYS.items()],
        "order_items",
    )
    is_internal = col("email").contains("test").eqNullSafe(True) | is_staff_email(
        "email"
    )
    item_name = col("order_item_name")
    lines_df = (
        orders_df.filter(~is_internal)
        .select("*", inline("order_items"))
        .filter((col("order_item_type") == "line_item") & (trim(item_name) != ""))
    )
    classified_df = lines_df.withColumns(
        {
            "raw_product_name": item_name,
            "product_name": products.product_name(item_name),
            "product_type": products.product_type(item_name),
            "membership_duration": products.membership_duration(item_name),
            "net_revenue": expr("greatest(order_total - discount_amount, 0)").try_cast(
                AMOUNT_TYPE
            ),
        }
    )
    return classified_df.filter("product_type != 'test'").drop(
        "order_items", "order_item_name", "order_item_type"
    )


def all_lines(
    live: DataFrame, history_orders: DataFrame, store_orders: DataFrame
) -> DataFrame:
    """Union the order lines from all three sources, adding date keys and status flags."""
    history_df = _normalize_exported_lines(
        history_orders, "history", "currency", "refund_total"
    ).withColumn("product_type", products.ticket_type("product_name"))
    valid_store_df = store_orders.filter("product_name IS NOT NULL")
    store_df = (
        _normalize_exported_lines(
            valid_store_df, "store", "source_store", "city AS billing_city"
        )
        .withColumn("product_name", expr(_STORE_PRODUCT))
        .withColumn("product_type", lit("event"))
    )
    live = live.selectExpr(
        "'live' AS origin", "string(order_id) AS source_order_id", "*"
    )
    lines_df = union_all([live, history_df, store_df]).withColumn(
        "order_day", utc_date("order_date")
    )

    # Non-numeric IDs fall back to a 60-bit hash that any SQL engine can reproduce.
    surrogate_id = expr(
        "bigint(conv(left(md5(origin || '|' || source_order_id), 15), 16, 10))"
    )
    is_ticket = col("product_type") == "event"
    return lines_df.withColumns(
        {
            "order_id": coalesce("order_id", integer("source_order_id"), surrogate_id),
            "order_date_key": date_key("order_day"),
            "pass_tier": when(is_ticket, pass_tier("raw_product_name")),
            **{
                flag: expr(f"int(({condition}) IS TRUE)")
                for flag, condition in _FLAGS.items()
            },
        }
    )


def order_facts(order_lines: DataFrame, contact_keys: DataFrame) -> DataFrame:
    """Add `contact_key` to the order lines by joining on email."""
    return lookup(order_lines, contact_keys.select("email", "contact_key"), "email")


def _meta_amount(key: str) -> Column:
    return coalesce(array_max(transform(meta_values(key), amount)), lit(0))


def _normalize_exported_lines(
    orders: DataFrame, origin: str, *extra_exprs: str
) -> DataFrame:
    return orders.filter(isnotnull("order_id") & ~is_staff_email("email")).selectExpr(
        f"'{origin}' AS origin",
        "order_id AS source_order_id",
        "order_date",
        "order_status",
        "email",
        "product_name AS raw_product_name",
        "product_name",
        "order_total",
        "IF(item_total < 0, 0, item_total) AS net_revenue",
        "company_name AS billing_company",
        *extra_exprs,
    )
