"""Test each query against its reference SQL on deliberately corrupted sample data."""

from unittest import mock

import pytest

from kinfold.concurrency import JobPool
from kinfold.ingest.audit import LoadRun
from kinfold.plans import daily
from kinfold.plans.run import PipelineRun
from kinfold.plans.warehouse import Warehouse
from kinfold.queries import building
from kinfold.queries.registry import QUERIES
from tests import expected
from tests.rough_data import write_corrupted_copy
from tests.support import SqlResults, assert_same_rows

QUERIES_WITH_REFERENCE_SQL = sorted(QUERIES.keys() & expected.names())

# Queries with approximate, ML-based or open-ended results are tested separately.
QUERIES_WITHOUT_REFERENCE_SQL = {
    "campaign_reach_estimate",
    "catalog_derived_fields",
    "contact_360",
    "first_name_labelling",
    "form_program_breakdown",
    "form_subcategory_editions",
    "fuzzy_contact_match",
    "incremental_warehouse_load",
    "membership_churn_model",
}
EXPORT_QUERIES = (
    "audience_sync",
    "catalog_derived_fields",
    "crm_company_sync",
    "crm_writeback",
    "first_name_labelling",
    "form_breakdown_export",
    "lead_discovery",
    "renewal_event_export",
    "tier_cohort_export",
    "tracked_event_export",
)


@pytest.fixture(scope="module")
def rough_dir(spark, data_dir, tmp_path_factory):
    return write_corrupted_copy(f"{data_dir}/sf0.01", tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="module")
def stated(rough_dir):
    return SqlResults(rough_dir)


@pytest.fixture(scope="module")
def output_root(tmp_path_factory):
    return tmp_path_factory.mktemp("exports")


@pytest.fixture(scope="module")
def result_of(spark, rough_dir, request, tmp_path_factory, output_root):
    """Return a function that gets a query's result, building the daily models once for all queries.

    Planning takes most of the remaining time, so the selected queries run concurrently. Export
    queries run twice against the same output directory.
    """
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    build_report = daily.build_warehouse(
        spark, rough_dir, warehouse_dir, building.AS_OF, "shared"
    ).toArrow()
    shared_run = PipelineRun(
        Warehouse(spark, warehouse_dir), rough_dir, building.AS_OF, LoadRun("shared")
    )
    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if "result_of" in item.fixturenames and hasattr(item, "callspec")
    }

    def run_query(name):
        if name == "daily_warehouse_build":
            return [build_report]
        kwargs_per_run = (
            [{"output_dir": str(output_root / name)}] * 2
            if name in EXPORT_QUERIES
            else [{}]
        )
        return [
            QUERIES[name](spark, rough_dir, **kwargs).toArrow()
            for kwargs in kwargs_per_run
        ]

    with mock.patch.object(building, "new_run", return_value=shared_run), JobPool(
        spark
    ) as pool:
        futures = {name: pool.submit(run_query, name) for name in selected_queries}

    def get_result(name, *, again=False):
        return (futures[name].result() if name in futures else run_query(name))[again]

    return get_result


@pytest.mark.parametrize("name", EXPORT_QUERIES)
def test_export_rerun_publishes_no_duplicates(name, result_of, output_root):
    first_result = result_of(name)
    returns_only_new_rows = name == "tracked_event_export"
    assert_same_rows(
        result_of(name, again=True),
        first_result[:0] if returns_only_new_rows else first_result,
    )
    published_records = [
        line
        for part_file in (output_root / name).glob("activation/*/outbox/*/*.json")
        for line in part_file.read_text().splitlines()
    ]
    export_paths = list((output_root / name).glob("exports/*/*"))
    assert len(export_paths) == 2 or 0 < len(published_records) == len(
        set(published_records)
    )


def test_every_query_has_reference_sql_or_is_exempt():
    assert QUERIES.keys() - expected.names() == QUERIES_WITHOUT_REFERENCE_SQL
