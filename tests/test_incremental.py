"""Incremental runs against one warehouse: ingestion, idempotency and propagation to gold."""

from datetime import timedelta
from urllib.parse import urlparse

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from kinfold.ingest import databases, history_orders, mail
from kinfold.ingest.audit import LoadRun
from kinfold.ingest.landing import APPEND_ONLY_TABLES, RawTableCatalog, ArrivalWindow
from kinfold.plans import daily
from kinfold.plans.catalog import SILVER, Model
from kinfold.plans.run import PipelineRun
from kinfold.plans.warehouse import Warehouse
from kinfold.queries.building import AS_OF
from kinfold.queries.operations import incremental_warehouse_load
from tests import expected
from tests.support import (
    SqlResults,
    assert_same_rows,
    parse_utc,
    make_attributes,
    make_export_file,
    make_meta,
    create_raw_df,
    create_raw_arrow_table,
    collect_sorted_rows,
    stopped_at,
    write_input,
)

LAST_WEEK = parse_utc("2026-06-08")
# A synthetic order from a customer who appears in no other source.
BACKFILL_CSV = "Order ID,Billing Email Address,Product Name\nold-1,ada@past.invalid,Retail Summit\n"


@pytest.fixture(scope="module")
def sample_dir(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def loaded(spark, sample_dir, tmp_path_factory):
    """Run two loads with a backfill in between. The first is interrupted once and retried."""
    base_dir = tmp_path_factory.mktemp("increments")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    first_run_args = (
        AS_OF,
        f"{AS_OF}-1",
        ArrivalWindow(before=LAST_WEEK),
        parse_utc("2026-01-01") - timedelta(3650),
    )
    with stopped_at("_cursors/crm_contacts"):
        daily.load_increment(
            warehouse, sample_dir, *first_run_args, retry_pause_seconds=0
        )
    daily.load_increment(warehouse, sample_dir, *first_run_args)

    (base_dir / "old.csv").write_text(BACKFILL_CSV)
    tables = warehouse.table("history_orders"), warehouse.table(
        "history_files", "bronze"
    )
    history_orders.backfill_paths(
        spark, [str(base_dir / "old.csv")], *tables, LoadRun()
    )
    report = collect_sorted_rows(
        incremental_warehouse_load(spark, sample_dir, warehouse.folder)
    )
    return warehouse, report


def get_expected_counts(run_number, sample_dir):
    """Return reference SQL row counts for the input so far, excluding CRM versions behind the cursor."""
    arrival_filters = {
        name: f"{spec.arrival} < '{LAST_WEEK}' OR {run_number} = 2"
        for name, spec in APPEND_ONLY_TABLES.items()
    }
    database = SqlResults(sample_dir, arrival_filters).database

    def run_sql_with_cutoff(name):
        query = expected.sql(name).replace(
            "< DATE '2026-01-01'", f"< DATE '{LAST_WEEK.date()}'"
        )
        return database.sql(query).fetchall()

    ingested_ids = [row[0] for row in run_sql_with_cutoff("crm_incremental_ingest")]
    payload_filter = f"({arrival_filters['api_payloads']}) AND (feed NOT LIKE 'crm%' OR fetch_id IN {ingested_ids})"
    reference_results = SqlResults(
        sample_dir, arrival_filters | {"api_payloads": payload_filter}
    )
    counts = dict(
        collect_sorted_rows(
            reference_results["daily_warehouse_build"], "model", "row_count"
        )
    )
    counts |= {
        name: len(database.table(name)) for name in ("mail_deliveries", "mail_metrics")
    }
    counts |= {
        name: len(run_sql_with_cutoff(name))
        for name in daily.LOADERS.keys() - counts.keys()
    }
    return counts


def test_backfill_reaches_gold_and_second_run_ingests_only_new_rows(loaded, sample_dir):
    warehouse, _ = loaded
    assert (
        warehouse.read("fact_orders").filter("source_order_id = 'old-1'").count() == 1
    )
    for name, spec in APPEND_ONLY_TABLES.items():
        arrival_times = pq.read_table(f"{sample_dir}/{name}.parquet")[spec.arrival]
        new_row_count = pc.sum(pc.greater_equal(arrival_times, LAST_WEEK)).as_py()
        assert (
            warehouse.table(name).written_after(f"{AS_OF}-1").count() == new_row_count
        )


def test_completed_runs_are_skipped(spark, loaded, sample_dir):
    warehouse, report = loaded
    assert (
        collect_sorted_rows(
            incremental_warehouse_load(spark, sample_dir, warehouse.folder)
        )
        == report
    )
    assert warehouse.table("contact_360").version().number == 2


def test_deduplicates_redelivered_rows_and_loads_rows_from_abandoned_run(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    files = [make_export_file(file_id, "history", BACKFILL_CSV) for file_id in range(3)]

    def run_pipeline(day, *model_names):
        input_dir = write_input(tmp_path / str(day), export_files=files[:day])
        return PipelineRun(warehouse, input_dir, AS_OF, LoadRun(str(day))).store(
            "export_files", *model_names
        )

    run_pipeline(1, "history_orders")
    run_pipeline(2)
    landed_df, orders_df = run_pipeline(3, "history_orders")
    assert collect_sorted_rows(landed_df, "file_id", "load_id") == [
        (0, "1"),
        (1, "2"),
        (2, "3"),
    ]
    assert collect_sorted_rows(orders_df, "file_id", "load_id") == [
        (0, "1"),
        (1, "3"),
        (2, "3"),
    ]


def test_missing_input_table_falls_back_to_bronze(spark, tmp_path):
    bronze_dir = str(tmp_path / "bronze")
    drop_dir = tmp_path / "drop" / "workspace-main"
    users_df = create_raw_df(
        spark,
        "site_users",
        [{"user_id": 1, "meta": make_meta(a="1", b="2")}, {"user_id": 2}],
    )
    databases.refresh_databases(
        spark, ["site_users"], lambda _: users_df, f"{bronze_dir}/databases"
    )

    person = {
        "internal_customer_id": "p",
        "workspace": "main",
        "attributes": make_attributes(a="1"),
    }
    people_df = create_raw_df(spark, "mail_people", [person])
    people_df.select("internal_customer_id").write.parquet(f"{drop_dir}/people_v5_1")
    attributes_df = people_df.selectExpr("internal_customer_id", "inline(attributes)")
    attributes_df.write.parquet(f"{drop_dir}/attributes_v5_1")
    mail.load_snapshots(spark, str(drop_dir.parent), f"{bronze_dir}/mail")

    catalog = RawTableCatalog(spark, str(tmp_path / "no-input"), bronze_dir)
    assert_same_rows(catalog.read("site_users"), users_df)
    assert collect_sorted_rows(catalog.read("mail_people")) == collect_sorted_rows(
        create_raw_arrow_table("mail_people", [person])
    )
    assert catalog.read("event_guests").isEmpty()
    with pytest.raises(FileNotFoundError, match="shop_posts is neither in"):
        catalog.read("shop_posts")


@pytest.mark.parametrize("kept", ["stored", "staged"])
def test_high_cardinality_ids_are_not_dictionary_encoded(spark, tmp_path, kept):
    df = spark.range(0, 60_000, 1, 1).selectExpr(
        "md5(string(id DIV 3)) AS id", "'new' AS status"
    )
    models = {"contacts": Model(lambda: df, (), SILVER)}
    run = PipelineRun(Warehouse(spark, str(tmp_path)), None, AS_OF, models=models)
    written_df, *_ = (
        run.store("contacts")
        if kept == "stored"
        else run.compute("contacts", "contacts")
    )
    assert collect_sorted_rows(written_df) == collect_sorted_rows(df)

    (file_uri,) = written_df.inputFiles()
    id_metadata, status_metadata = map(
        pq.read_metadata(urlparse(file_uri).path).row_group(0).column, (0, 1)
    )
    assert status_metadata.has_dictionary_page and not id_metadata.has_dictionary_page
