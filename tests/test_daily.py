"""Tests for the daily job's retries, restart and quality gate, and for related CLI commands."""

import json
import re
from dataclasses import replace
from functools import cache
from unittest import mock

import pytest

from kinfold import cli
from kinfold.ingest.landing import RawTableCatalog
from kinfold.operators.frames import create_local_dataframe
from kinfold.plans import daily
from kinfold.plans.catalog import MODELS
from kinfold.plans.run import PipelineRun
from kinfold.plans.warehouse import Warehouse
from kinfold.quality import gate
from kinfold.quality.checks import NotNull, Unique
from kinfold.queries.building import AS_OF
from kinfold.storage.lock import RunInProgress, exclusive_run
from tests.support import (
    SqlResults,
    assert_same_rows,
    collect_sorted_rows,
    stopped_at,
    write_input,
)


@pytest.fixture(scope="module")
def sample_dir(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def stated(sample_dir):
    return SqlResults(sample_dir)


@pytest.fixture(scope="module")
def built(spark, sample_dir, tmp_path_factory):
    """Return a warehouse whose build was interrupted midway and then restarted."""
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    with stopped_at("fact_orders"):
        daily.build_warehouse(
            spark, sample_dir, warehouse_dir, AS_OF, retry_pause_seconds=0
        )
    warehouse = Warehouse(spark, warehouse_dir)
    assert warehouse.table("unified_contacts").exists()
    assert not warehouse.table("contact_360").exists()
    daily.build_warehouse(spark, sample_dir, warehouse_dir, AS_OF)
    return warehouse


@pytest.fixture
def command(spark, built, capsys):
    """Provide a CLI runner that uses the built warehouse and test SparkSession and returns stdout."""

    def run_command(*args):
        with mock.patch.object(cli, "session_builder") as mock_builder:
            mock_builder.return_value.getOrCreate.return_value = spark
            cli.main([*args, "--warehouse", built.folder])
        return capsys.readouterr().out

    return run_command


def test_concurrent_run_is_rejected(spark, sample_dir, built):
    with exclusive_run(spark, built.path("_runs")), pytest.raises(RunInProgress):
        daily.build_warehouse(spark, sample_dir, built.folder, AS_OF)


def test_empty_source_falls_back_to_previous_snapshot(spark, sample_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    _, previous_df = PipelineRun(warehouse, sample_dir, AS_OF).store(
        "form_defs", "form_field_map"
    )
    next_run = PipelineRun(warehouse, write_input(tmp_path / "empty"), AS_OF)
    next_run.store("form_defs")
    assert_same_rows(*next_run.store("form_field_map"), previous_df)


def test_failing_model_is_retried_three_times(spark, sample_dir, tmp_path, monkeypatch):
    flaky_build = mock.Mock(side_effect=[OSError] * 7 + [spark.range(1)])
    monkeypatch.setitem(
        MODELS, "dim_date", replace(MODELS["dim_date"], build=flaky_build)
    )
    run = PipelineRun(
        Warehouse(spark, str(tmp_path)), sample_dir, AS_OF, retries=daily.MAX_RETRIES
    )
    with pytest.raises(OSError):
        run.store("dim_date")
    assert flaky_build.call_count == 4
    assert run.store("dim_date")[0].count() == 1


def test_quality_gate_records_all_checks_and_blocks_exports(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    df = create_local_dataframe(
        spark, [(1, 1), (1, 2), (None, 3), (None, 4)], "key int, id int"
    )
    checks = [Unique("t", "key"), NotNull("t", "key"), Unique("t", "id")]
    with pytest.raises(gate.QualityError, match="has not been tested"):
        daily.activate(warehouse, AS_OF, "run")
    with pytest.raises(
        gate.QualityError, match=r"t.key not_null \(2\), t.key unique \(1\)"
    ):
        gate.enforce_checks(lambda _: df, warehouse.test_results(), "run", checks)
    assert collect_sorted_rows(warehouse.test_results().read(), "failures") == [
        (0,),
        (1,),
        (2,),
    ]
    with pytest.raises(gate.QualityError, match="failed tests"):
        daily.activate(warehouse, AS_OF, "run")
    assert not (tmp_path / "activation").exists()


def test_model_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, sample_dir, built
):
    run_context = {
        "spark": spark,
        "offer": RawTableCatalog(spark, sample_dir, ""),
        "as_of": AS_OF,
    }

    @cache
    def build_model(name):
        return MODELS[name].build(*map(resolve_input, MODELS[name].inputs))

    def resolve_input(name):
        if name in run_context:
            return run_context[name]
        return (
            built.read(name)
            if name in daily.SOURCES + daily.DAILY_MODELS
            else build_model(name)
        )

    # Churn model fitting and power user ranking run eagerly while their plans are built.
    for name in MODELS.keys() - {"churn_risk", "derived_fields"}:
        plan = build_model(name)._jdf.queryExecution().executedPlan().toString()
        assert not re.search(
            "Cartesian|NestedLoop|SinglePartition|Python|Pandas", plan
        ), name


def test_load_database_ingests_tables_listed_in_config(spark, command, built, tmp_path):
    config_path = tmp_path / "site.toml"
    config_path.write_text(
        'url = "jdbc:mysql://db.invalid/site"\n[tables]\ncomments = "id"\n'
    )
    with mock.patch.object(
        cli, "read_jdbc_table", return_value=spark.range(3)
    ) as mock_read:
        command("load-database", str(config_path))
    mock_read.assert_called_once_with(
        spark, "jdbc:mysql://db.invalid/site", "comments", "id", None
    )
    assert built.table("comments", "bronze/databases").read().count() == 3


def test_command_exits_with_clear_message_on_missing_file(command):
    with pytest.raises(SystemExit, match="missing CSV exports: /no/such.csv"):
        command("load-history", "/no/such.csv")
