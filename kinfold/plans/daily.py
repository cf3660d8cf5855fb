"""Daily pipeline: ingest raw sources, build and validate gold tables, and sync destinations."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kinfold.activation import (
    audiences,
    company_sync,
    crm_writeback,
    derived_fields,
    tracked_events,
)
from kinfold.concurrency import run_concurrently
from kinfold.ingest import crm
from kinfold.ingest.audit import LoadRun
from kinfold.ingest.landing import ArrivalWindow
from kinfold.operators.frames import row_counts, union_all
from kinfold.plans.catalog import BRONZE, MODELS, build_incremental_catalog
from kinfold.plans.run import PipelineRun
from kinfold.plans.warehouse import Warehouse
from kinfold.quality import gate
from kinfold.storage.lock import exclusive_run
from kinfold.storage.scratch import scratch_scope

MAX_RETRIES = 3

SOURCES = tuple(name for name in MODELS if MODELS[name].layer == BRONZE)
DAILY_MODELS = (
    "identity_resolution",
    "unified_contacts",
    "form_field_map",
    "crm_contacts_latest",
    "crm_companies_latest",
    "crm_deals_latest",
    "event_participation",
    "dim_contact",
    "dim_company",
    "dim_date",
    "fact_orders",
    "fact_form_submissions",
    "fact_event_attendance",
    "fact_marketing_touchpoints",
    "fact_crm_deals",
    "contact_360",
    "company_360",
)
# Persisted with the daily models because they hold the detail that contact_360 only summarizes.
DETAIL_MODELS = ("contact_addresses", "contact_source_fallbacks", "event_pass_tiers")
# Built by `enrich` from the tables of a completed build.
ENRICHMENT_MODELS = (
    "company_resolution",
    "contact_lifecycle",
    "contact_journeys",
    "profile_careers",
    "company_key_people",
    "company_funding_profile",
    "company_account_status",
    "event_registration_lifecycle",
    "fact_newsletter_engagement",
    "fact_property_interactions",
    "fact_investments",
)

# Bronze tables maintained by each loader.
LOADERS = {
    "crm_incremental_ingest": tuple(feed.name for feed in crm.FEEDS),
    "payments_merge_ingest": ("payments",),
    "survey_ingest": ("survey_responses",),
    "store_orders_merge": ("store_orders",),
    "history_orders_backfill": ("history_orders",),
    "app_export_load": ("app_profiles",),
    "mail_deliveries": ("mail_deliveries",),
    "mail_metrics": ("mail_metrics",),
}

_LEASE_DIR = "_runs"


def build_warehouse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: date,
    run_id: str | None = None,
    retry_pause_seconds: float = 10,
) -> DataFrame:
    """Ingest new data, build and validate the daily models, and return their row counts.

    `run_id` defaults to the as-of date. Rerunning with the same ID skips completed tables; a new
    ID rebuilds the models. Only one run may be active per warehouse.
    """
    warehouse = Warehouse(spark, output_dir)
    load = LoadRun(run_id or as_of.isoformat())
    with _exclusive_run_scope(warehouse):
        return _build(
            PipelineRun(
                warehouse, input_dir, as_of, load, MAX_RETRIES, retry_pause_seconds
            ),
            {},
        )


def load_increment(
    warehouse: Warehouse,
    input_dir: str,
    as_of: date,
    run_id: str | None = None,
    period: ArrivalWindow = ArrivalWindow(),
    first_cursor: datetime | None = None,
    retry_pause_seconds: float = 10,
) -> DataFrame:
    """Like `build_warehouse`, but load CRM changes and payments incrementally.

    Versions modified before the CRM cursor and payments made before the high-water mark are
    landed but not loaded. The returned row counts also cover the loaders' tables. They are
    persisted, so a completed run is never repeated, even after later runs.
    """
    load = LoadRun(run_id or as_of.isoformat())
    audit_table = warehouse.table("row_counts", "quality")
    models = build_incremental_catalog(first_cursor)
    run = PipelineRun(
        warehouse,
        input_dir,
        as_of,
        load,
        MAX_RETRIES,
        retry_pause_seconds,
        period,
        models,
    )
    is_current_run = col("run_id") == load.run_id
    with _exclusive_run_scope(warehouse):
        if (
            not audit_table.exists()
            or audit_table.read().filter(is_current_run).isEmpty()
        ):
            audit_table.append(
                _build(run, LOADERS).withColumn("run_id", lit(load.run_id)), load.run_id
            )
    return audit_table.read().filter(is_current_run).drop("run_id")


def enrich(warehouse: Warehouse, as_of: date, run_id: str | None = None) -> DataFrame:
    """Build the enrichment models from a validated run and return their row counts."""
    with _exclusive_run_scope(warehouse):
        _resume_validated_run(warehouse, as_of, run_id).store(*ENRICHMENT_MODELS)
    return _row_counts(warehouse, {name: (name,) for name in ENRICHMENT_MODELS})


def activate(warehouse: Warehouse, as_of: date, run_id: str | None = None) -> None:
    """Publish changes to each destination. The run must have passed its quality checks."""
    # Destination -> (publisher, *model names). A publisher takes those models, then the outbox.
    destinations = {
        "marketing": (partial(audiences.sync, day=as_of), "marketing_audience"),
        "marketing_attributes": (
            derived_fields.publish_fields,
            "derived_fields",
            "contactable",
        ),
        "marketing_events": (tracked_events.publish_new, "tracked_events"),
        "membership_events": (tracked_events.publish_renewals, "renewal_events"),
        "sales": (partial(audiences.sync, day=as_of), "sales_audience"),
        "crm": (crm_writeback.publish_updates, "crm_updates"),
        "crm_companies": (
            company_sync.publish,
            "crm_company_records",
            "audience_employers",
        ),
    }
    with _exclusive_run_scope(warehouse):
        required_models = [
            name for _, *names in destinations.values() for name in names
        ]
        run = _resume_validated_run(warehouse, as_of, run_id)
        model_dfs = dict(
            zip(required_models, run.compute(*required_models), strict=True)
        )

        def publish(destination: str) -> None:
            publisher, *names = destinations[destination]
            publisher(
                *[model_dfs[name] for name in names], warehouse.outbox(destination)
            )

        run_concurrently(warehouse.spark, publish, destinations)


@contextmanager
def _exclusive_run_scope(warehouse: Warehouse) -> Iterator[None]:
    with exclusive_run(warehouse.spark, warehouse.path(_LEASE_DIR)), scratch_scope(
        warehouse.spark
    ):
        yield


def _build(
    run: PipelineRun, extra_tables_to_count: Mapping[str, Sequence[str]]
) -> DataFrame:
    warehouse = run.warehouse
    run.store(*SOURCES)
    run.store(*DAILY_MODELS, *DETAIL_MODELS)
    gate.enforce_checks(warehouse.read, warehouse.test_results(), run.load.run_id)
    return _row_counts(
        warehouse, {**extra_tables_to_count, **{name: (name,) for name in DAILY_MODELS}}
    )


def _resume_validated_run(
    warehouse: Warehouse, as_of: date, run_id: str | None
) -> PipelineRun:
    """Resume a validated run. Its tables are already persisted, so it needs no input directory."""
    load = LoadRun(run_id or as_of.isoformat())
    gate.require_passed(warehouse.test_results(), load.run_id)
    return PipelineRun(warehouse, None, as_of, load)


def _row_counts(
    warehouse: Warehouse, tables_by_label: Mapping[str, Sequence[str]]
) -> DataFrame:
    dfs_to_count = {
        (label, MODELS[names[0]].layer): union_all(
            warehouse.read(name).select() for name in names
        )
        for label, names in tables_by_label.items()
    }
    return row_counts(dfs_to_count, "model", "layer")
