"""Backfill historical ticket orders from manually maintained CSV exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lower, translate

from kinfold.functions.contact import is_real_email
from kinfold.functions.dates import DATE_PATTERN, parse_iso_timestamp
from kinfold.functions.numbers import amount
from kinfold.ingest.audit import LoadRun
from kinfold.operators.frames import union_all
from kinfold.sources.csv_files import CsvExports, coalesce_cells, read_exports
from kinfold.storage.table import Table

FILE_KIND = "history"

# Header aliases for each column, in priority order. Headers vary by export year.
HEADERS = {
    "order_id": ("Order ID",),
    "order_date": ("Order Date",),
    "order_status": ("Order Status",),
    "email": ("Billing Email Address",),
    "first_name": ("Billing First Name",),
    "company_name": ("Billing Company", "_billing_company_name"),
    "designation": ("_billing_designation", "billing_designation"),
    "product_name": ("Product Name",),
    "quantity": ("Quantity",),
    "currency": ("Order Currency",),
    "order_total": ("Order Total",),
    "item_total": ("Item Total",),
    "refund_total": ("Refund Total",),
    "refund_reason": ("Refund Reason",),
}

# Older exports leave the refund total empty for fully refunded orders.
_REFUND_SQL = """
    CASE WHEN refund_total > 0 THEN refund_total
         WHEN order_status = 'wc-refunded' THEN coalesce(order_total, 0)
         ELSE 0 END
"""


def real_orders(exports: CsvExports) -> DataFrame:
    """Parse historical export records into typed rows, excluding test orders and invalid emails."""
    records_df = exports.records.select(
        "file_id",
        "file_name",
        "record_no",
        *[coalesce_cells(*headers).alias(name) for name, headers in HEADERS.items()],
    )
    amount_cols = ("order_total", "item_total", "refund_total")
    typed_df = records_df.withColumns(
        {
            "email": lower("email"),
            "order_date": parse_iso_timestamp(
                "order_date", DATE_PATTERN + r"(?: \d\d:\d\d(?::\d\d)?)?"
            ),
            **{name: amount(translate(name, ",", "")) for name in amount_cols},
        }
    )
    is_test = lower("designation").eqNullSafe("test")
    valid_df = typed_df.filter(is_real_email("email") & ~is_test)
    return valid_df.withColumn("refund_total", expr(_REFUND_SQL))


def replace(table: Table, orders_df: DataFrame, load: LoadRun) -> None:
    """Overwrite the table with the orders, recording each row's source file."""
    table.replace(load.stamp(orders_df, col("file_name")), load.run_id)


def backfill(
    exports: CsvExports, table: Table, report_table: Table, load: LoadRun
) -> None:
    """Overwrite the table from the exports and report records read, kept and dropped per file."""
    replace(table, real_orders(exports), load)
    source_df = exports.records.selectExpr("file_id", "1 AS read")
    loaded_df = table.read().selectExpr("file_id", "1 AS kept")
    combined_df = union_all(
        [exports.files.select("file_id", "file_name"), source_df, loaded_df]
    )
    file_counts_df = combined_df.groupBy("file_id").agg(
        F.max("file_name").alias("file_name"),
        count("read").alias("records_read"),
        count("kept").alias("records_kept"),
        (count("read") - count("kept")).alias("records_dropped"),
    )
    report_table.replace(file_counts_df, load.run_id)


def backfill_paths(
    spark: SparkSession,
    paths: Sequence[str],
    table: Table,
    report_table: Table,
    load: LoadRun,
) -> None:
    """Backfill from CSV files. Nothing is written if any file is missing."""
    backfill(read_exports(spark, paths, FILE_KIND), table, report_table, load)
