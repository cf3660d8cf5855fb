"""Queries that ingest a source into the bronze layer and report what was written."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kinfold.ingest import (
    app,
    crm,
    databases,
    history_orders,
    payments,
    received_files,
    store_orders,
)
from kinfold.ingest.audit import LoadRun
from kinfold.operators.frames import union_all
from kinfold.plans.catalog import BRONZE
from kinfold.queries.building import (
    SECOND_RUN_START,
    payloads_per_run,
    stored,
    get_or_create_warehouse,
)
from kinfold.sources.csv_files import CsvExports, parse_exports
from kinfold.sources.tables import read_table


def source_db_full_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the user, form and research databases to bronze and return row counts per table."""
    read_source = partial(read_table, spark, input_dir)
    bronze_path = get_or_create_warehouse(spark, output_dir).path(
        BRONZE, databases.FOLDER
    )
    return databases.refresh_databases(
        spark, databases.DATABASE_TABLES, read_source, bronze_path
    )


def shop_db_extract(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split shop posts into five bronze tables and return their union in a common schema."""
    posts = read_table(spark, input_dir, "shop_posts")
    tables = databases.extract_shop(
        posts, get_or_create_warehouse(spark, output_dir).path(BRONZE)
    )
    columns_by_table = {
        "orders": ("post_type", "post_status"),
        "order_meta": ("meta_key", "meta_value"),
        "order_items": ("order_item_type", "order_item_name"),
        "products": ("post_type", "post_status"),
        "product_meta": ("meta_key", "meta_value"),
    }
    return union_all(
        tables[name]
        .select(lit(name), "post_id", *columns)
        .toDF("bronze_table", "post_id", "field_name", "field_value")
        for name, columns in columns_by_table.items()
    )


def survey_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new survey responses to bronze and return the contact columns."""
    return stored(spark, input_dir, output_dir, "survey_responses").select(
        "response_id",
        "form_id",
        "form_name",
        "submitted_at",
        "first_name",
        "last_name",
        "email",
        "phone",
        "company_name",
        "designation",
        "city",
        "linkedin_url",
    )


def crm_incremental_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CRM changes in two runs from a saved cursor and return each with its run number."""
    bronze_path = get_or_create_warehouse(spark, output_dir).path(BRONZE)
    initial_cursor = SECOND_RUN_START - crm.INITIAL_LOOKBACK
    for run_no, payloads in payloads_per_run(spark, input_dir).items():
        versions = crm.ingest_changes(
            payloads, bronze_path, LoadRun(str(run_no)), initial_cursor
        )
    return versions.withColumn("run_no", col("load_id").try_cast("int")).select(
        "fetch_id",
        "feed",
        "object_id",
        "run_no",
        "created_at",
        "modified_at",
        "archived",
    )


def payments_merge_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert payments into bronze in two runs, each starting from the high-water mark."""
    table = get_or_create_warehouse(spark, output_dir).table("payments")
    for payloads in payloads_per_run(spark, input_dir).values():
        payments.merge_from_high_water_mark(
            table, payments.flatten(payloads), LoadRun()
        )
    return table.read().select(
        "payment_id",
        "created_at",
        "amount_inr",
        "refunded_inr",
        "fee_inr",
        "status",
        "method",
        "captured",
        "email",
        "notes_email",
        "shop_order_id",
        "card_last4",
    )


def store_orders_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the secondary stores' CSV exports, keyed by store, order and product."""
    table = get_or_create_warehouse(spark, output_dir).table("store_orders")
    store_orders.merge_exports(
        _load_exports(spark, input_dir, store_orders.FILE_KIND), table, LoadRun()
    )
    return table.read().select(
        "source_store",
        "order_id",
        "product_id",
        "order_date",
        "order_status",
        "order_total",
        "email",
        "product_name",
        "quantity",
        "item_total",
        "edition",
    )


def history_orders_backfill(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite historical ticket orders from CSV exports, including refunds but not test rows."""
    warehouse = get_or_create_warehouse(spark, output_dir)
    table = warehouse.table("history_orders")
    report = warehouse.table("history_files", BRONZE)
    exports = _load_exports(spark, input_dir, history_orders.FILE_KIND)
    history_orders.backfill(exports, table, report, LoadRun())
    return table.read().select(
        "file_id",
        "record_no",
        "order_id",
        "order_date",
        "order_status",
        "email",
        "company_name",
        "designation",
        "product_name",
        "order_total",
        "item_total",
        "refund_total",
    )


def app_export_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite app profiles from CSV exports and return their contact details."""
    table = get_or_create_warehouse(spark, output_dir).table("app_profiles")
    app.replace(
        table, app.profiles(_load_exports(spark, input_dir, app.FILE_KIND)), LoadRun()
    )
    return table.read().select(
        "file_id",
        "record_no",
        "profile_id",
        "email",
        "phone",
        "linkedin_url",
        "city",
        "first_name",
        "last_name",
        "company_name",
        "designation",
        "last_seen",
    )


def duplicate_file_detection(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest export files, deduplicated by content, and map each file to its original."""
    warehouse = get_or_create_warehouse(spark, output_dir)
    files_table = warehouse.table("original_files", BRONZE)
    log_table = warehouse.table("file_log", BRONZE)
    received_files.land_unique_files(
        read_table(spark, input_dir, "export_files"), files_table, log_table, LoadRun()
    )
    return log_table.read().select(
        "file_id", "original_file_id", "is_duplicate", "content_length"
    )


def _load_exports(spark: SparkSession, input_dir: str, file_kind: str) -> CsvExports:
    return parse_exports(read_table(spark, input_dir, "export_files"), file_kind)
