"""Upsert gateway payments by ID, since a refund arrives as an update to the original payment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json

from kinfold.functions.dates import utc_date
from kinfold.functions.numbers import AMOUNT_TYPE
from kinfold.ingest.audit import LoadRun
from kinfold.operators.dedup import dedup_by_max
from kinfold.operators.increments import filter_new_or_updated_rows
from kinfold.sources.payloads import FETCH_ORDER, parse_feed_payloads
from kinfold.storage.scratch import stage
from kinfold.storage.table import TableLayout, Table

FEED = "payments"
MERGE_KEY = ("payment_id",)
LAYOUT = TableLayout(partition_by=("created_date",), cluster_by=("email", "status"))

# 2000-01-01 UTC in epoch seconds, which predates all payments.
INITIAL_HIGH_WATER_MARK = 946_684_800

_SECONDS_AT_YEAR_10000 = 253_402_300_800

# `notes` is a JSON object, or an empty array when there are no notes, so it is parsed separately.
_PAYMENT_SCHEMA = """
    id: string, created_at: bigint, amount: decimal(22,2), amount_refunded: decimal(22,2),
    fee: decimal(22,2), currency: string, status: string, method: string, captured: boolean,
    email: string, contact: string, description: string, error_code: string,
    card: struct<last4: string, network: string>, notes: string
"""
_NOTES_SCHEMA = "email string, first_name string, phone string, shop_order_id string, shop_order_number string"


def flatten(api_payloads: DataFrame) -> DataFrame:
    """Flatten each payment payload, converting amounts to rupees and preserving the raw payload."""
    parsed_df = (
        parse_feed_payloads(api_payloads, FEED, _PAYMENT_SCHEMA)
        .select(*FETCH_ORDER, "payload", "body.*")
        .filter("id IS NOT NULL AND created_at IS NOT NULL")
        .withColumn("notes", from_json("notes", _NOTES_SCHEMA))
    )
    in_range_sql = f"created_at BETWEEN 0 AND {_SECONDS_AT_YEAR_10000 - 1}"
    flattened_df = parsed_df.selectExpr(
        "id AS payment_id",
        *FETCH_ORDER,
        "created_at AS created_seconds",
        f"timestamp_seconds(IF({in_range_sql}, created_at, NULL)) AS created_at",
        f"try_cast(coalesce(amount, 0) / 100 AS {AMOUNT_TYPE}) AS amount_inr",
        f"try_cast(coalesce(amount_refunded, 0) / 100 AS {AMOUNT_TYPE}) AS refunded_inr",
        f"try_cast(nullif(fee, 0) / 100 AS {AMOUNT_TYPE}) AS fee_inr",
        "currency",
        "status",
        "method",
        "captured IS TRUE AS captured",
        "lower(nullif(email, '')) AS email",
        "contact AS phone",
        "lower(nullif(notes.email, '')) AS notes_email",
        "notes.first_name AS notes_first_name",
        "notes.phone AS notes_phone",
        "coalesce(nullif(notes.shop_order_id, ''), nullif(notes.shop_order_number, ''))"
        " AS shop_order_id",
        "card.last4 AS card_last4",
        "card.network AS card_network",
        "description",
        "error_code",
        "payload AS raw_payload",
    )
    return flattened_df.withColumn("created_date", utc_date("created_at"))


def get_latest_payments(payments: DataFrame) -> DataFrame:
    """Deduplicate flattened payments, keeping the most recently fetched row per payment."""
    return dedup_by_max(payments, MERGE_KEY, FETCH_ORDER)


def current_payments(api_payloads: DataFrame) -> DataFrame:
    """Return the current state of each payment from its most recently fetched payload."""
    return get_latest_payments(flatten(api_payloads))


def merge(
    table: Table, payments: DataFrame, load: LoadRun, layout: TableLayout = LAYOUT
) -> None:
    """Upsert payments, never overwriting a stored row with an older fetch."""
    payments = stage(payments, FEED)
    if table.exists():
        payments = filter_new_or_updated_rows(
            payments, table.read(), MERGE_KEY, FETCH_ORDER
        )
    table.merge(load.stamp(payments, FEED), MERGE_KEY, load.run_id, layout)


def merge_from_high_water_mark(table: Table, fetches: DataFrame, load: LoadRun) -> None:
    """Upsert flattened payments created at or after the latest stored creation time.

    Refunds of older payments fall below this high-water mark and are handled by the payment stream.
    """
    high_water_mark = (
        table.read().agg(F.max("created_seconds")).first()[0]
        if table.exists()
        else None
    )
    is_recent = col("created_seconds") >= (
        INITIAL_HIGH_WATER_MARK if high_water_mark is None else high_water_mark
    )
    merge(table, get_latest_payments(fetches.filter(is_recent)), load)
