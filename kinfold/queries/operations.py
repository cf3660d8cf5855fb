"""Warehouse orchestration and monitoring queries."""

import logging
from datetime import UTC, date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kinfold.ingest import crm, payments
from kinfold.ingest.landing import ArrivalWindow
from kinfold.operators.frames import union_all
from kinfold.plans import daily
from kinfold.quality import gate, profiling, sources
from kinfold.queries.building import (
    AS_OF,
    SECOND_RUN_START,
    new_run,
    get_or_create_warehouse,
)
from kinfold.sources.tables import read_table

logger = logging.getLogger(__name__)


def daily_warehouse_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run the daily job from raw sources to validated gold tables and return model row counts."""
    return daily.build_warehouse(
        spark, input_dir, get_or_create_warehouse(spark, output_dir).folder, as_of
    )


def incremental_warehouse_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Load data older than a week, then the last week, and return table row counts per run."""
    warehouse = get_or_create_warehouse(spark, output_dir)
    cutoff = datetime.combine(as_of - timedelta(weeks=1), time(), UTC)
    initial_cursor = SECOND_RUN_START - crm.INITIAL_LOOKBACK
    reports = []
    for run_no, window in enumerate(
        [ArrivalWindow(before=cutoff), ArrivalWindow(since=cutoff)], 1
    ):
        run_id = f"{as_of}-{run_no}"
        counts = daily.load_increment(
            warehouse, input_dir, as_of, run_id, window, initial_cursor
        )
        reports.append(counts.select(lit(run_no).alias("run_no"), "*"))
    return union_all(reports)


def warehouse_quality_gate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the models that have key constraint checks, run the checks, and raise if any fail."""
    run = new_run(spark, input_dir, output_dir, as_of)
    run.store(*gate.TESTED_MODELS)
    return gate.enforce_checks(
        run.warehouse.read, run.warehouse.test_results(), run.load.run_id
    )


def source_integrity_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write a report on duplicate keys, completeness, orphans and freshness in the raw sources."""
    report = get_or_create_warehouse(spark, output_dir).table("source_tests", "quality")
    report.replace(
        sources.integrity_report(partial(read_table, spark, input_dir), as_of)
    )
    return report.read()


def payment_field_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the fill rate of each payment field and note key, and log sample payloads."""
    payloads = read_table(spark, input_dir, "api_payloads")
    for sample in profiling.sample_payloads(
        payloads, payments.FEED, "description"
    ).collect():
        logger.info("sample %s: %s", *sample)
    return profiling.profile_fields(payloads, payments.FEED, nested="notes")
