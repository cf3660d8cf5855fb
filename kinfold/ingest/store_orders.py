"""Ingest secondary stores' order lines from CSV exports, which repeat orders on status changes."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, year

from kinfold.functions.dates import (
    DATE_PATTERN,
    parse_iso_timestamp,
    utc_date,
    utc_month,
)
from kinfold.functions.numbers import amount, whole_part
from kinfold.ingest.audit import LoadRun
from kinfold.operators.dedup import dedup_by_max
from kinfold.operators.increments import filter_new_or_updated_rows
from kinfold.sources.csv_files import (
    CsvExports,
    coalesce_cells,
    find_missing_columns,
    read_exports,
)
from kinfold.storage.scratch import stage
from kinfold.storage.table import TableLayout, Table

logger = logging.getLogger(__name__)

FILE_KIND = "store"
MERGE_KEY = ("source_store", "order_id", "product_id")
ARRIVAL_ORDER = ("received_at", "file_id", "record_no")
LAYOUT = TableLayout(
    partition_by=("order_month",), cluster_by=("source_store", "email")
)

# Maps each column name to its CSV header.
HEADERS = {
    "order_id": "Order ID",
    "product_id": "Product ID",
    "order_date": "Order Date",
    "order_status": "Order Status",
    "order_total": "Order Total",
    "email": "Billing Email Address",
    "first_name": "Billing First Name",
    "phone": "Billing Phone",
    "company_name": "Billing Company",
    "city": "Billing City",
    "product_name": "Product Name",
    "quantity": "Quantity",
    "item_total": "Item Total",
    "coupon_code": "Coupon Code",
    "customer_note": "Customer Note",
}


def latest_lines(exports: CsvExports) -> DataFrame:
    """Return the last received record per store, order and product, with typed columns."""
    records = (
        exports.records.filter("source_store IS NOT NULL AND NOT is_short")
        .select(
            "source_store",
            *[coalesce_cells(header).alias(name) for name, header in HEADERS.items()],
            *ARRIVAL_ORDER,
            "file_name",
        )
        .filter("order_id IS NOT NULL")
    )
    typed_lines = dedup_by_max(records, MERGE_KEY, ARRIVAL_ORDER).withColumns(
        {
            "order_date": parse_iso_timestamp(
                "order_date", DATE_PATTERN + r" \d\d:\d\d:\d\d"
            ),
            "order_total": amount("order_total"),
            "email": lower("email"),
            "quantity": whole_part("quantity"),
            "item_total": amount("item_total"),
        }
    )
    return typed_lines.withColumn(
        "edition", year(utc_date("order_date")).cast("string")
    )


def merge(table: Table, lines: DataFrame, load: LoadRun) -> None:
    """Upsert order lines, skipping updates that were received before the stored row."""
    lines = stage(
        lines.withColumn("order_month", utc_month("order_date")), "store-lines"
    )
    if table.exists():
        lines = filter_new_or_updated_rows(
            lines, table.read(), MERGE_KEY, ARRIVAL_ORDER
        )
    table.merge(load.stamp(lines, col("file_name")), MERGE_KEY, load.run_id, LAYOUT)


def merge_exports(exports: CsvExports, table: Table, load: LoadRun) -> None:
    """Merge store exports into the table, logging a warning for each missing column."""
    for column_name, file_count, example_file in sorted(
        find_missing_columns(exports, HEADERS.values()).collect()
    ):
        logger.warning(
            "%d store exports lack the column %r, e.g. %s",
            file_count,
            column_name,
            example_file,
        )
    merge(table, latest_lines(exports), load)


def merge_folder(
    spark: SparkSession, input_dir: str, table: Table, load: LoadRun
) -> None:
    """Merge the exports from a directory with one subdirectory per store."""
    merge_exports(read_exports(spark, [input_dir], FILE_KIND), table, load)
