"""Tests for table storage, scratch space, CSV exports and the run lease."""

import csv
import os
import time
from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from kinfold.concurrency import run_concurrently
from kinfold.operators.frames import create_local_dataframe
from kinfold.storage import files
from kinfold.storage.exports import export_csv
from kinfold.storage.lock import RunInProgress, exclusive_run
from kinfold.storage.scratch import create_scratch_folder, scratch_scope, stage
from kinfold.storage.table import TableLayout
from tests.support import get_executed_plan, collect_sorted_rows, stopped_at

DAILY_LAYOUT = TableLayout(("day",), gathered=True)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_dataframe(spark, rows, "key string, value int")


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_from_same_table_preserves_version_history(table, pairs):
    table.replace(pairs(("a", 1)))
    table.replace(table.read().selectExpr("key", "value + 1 AS value"), label="second")
    assert collect_sorted_rows(table.read()) == [("a", 2)]
    assert collect_sorted_rows(table.read(1)) == [("a", 1)]
    assert table.version().label == "second"


def test_interrupted_write_is_not_visible_to_readers(table, pairs):
    table.append(pairs(("a", 1)))
    with stopped_at("table"):
        table.append(pairs(("b", 2)))
    assert collect_sorted_rows(table.read()) == [("a", 1)]

    table.append(pairs(("b", 2)))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]
    assert len(table.unused_folders()) == 1


def test_empty_replace_clears_table_unless_keep_if_empty(table, pairs):
    table.replace(pairs(("a", 1)))
    table.replace(pairs(), keep_if_empty=True)
    assert table.read().count() == 1
    table.replace(pairs())
    assert table.read().count() == 0


def test_append_supports_schema_evolution(table, pairs):
    key_layout = TableLayout(partition_by=("key",))
    table.append(pairs(), layout=key_layout)
    table.append(pairs(("007", 1)), layout=key_layout)
    table.append(pairs((None, 2)).selectExpr("*", "'x' AS note"), layout=key_layout)
    assert collect_sorted_rows(table.read()) == [(None, 2, "x"), ("007", 1, None)]


def test_merge_updates_inserts_and_matches_null_keys(table, pairs):
    table.merge(pairs(("a", 1), ("a", 2), ("b", 1), (None, 1)), ["key"])
    table.merge(pairs(("a", 3), (None, 3), ("c", 3)), ["key"])
    table.merge(pairs(("c", 4), ("c", 5)), ["key"])
    assert collect_sorted_rows(table.read()) == [
        (None, 3),
        ("a", 3),
        ("b", 1),
        ("c", 4),
        ("c", 5),
    ]


def test_merge_rewrites_only_affected_partitions(spark, table):
    def merge_and_list_files(*rows):
        dated_rows = [(key, day and date(2026, 1, day)) for key, day in rows]
        table.merge(
            create_local_dataframe(spark, dated_rows, "key string, day date"),
            ["key"],
            layout=DAILY_LAYOUT,
        )
        return set(table.read().inputFiles())

    files_before = merge_and_list_files(
        ("stays", 1), ("moves", 2), ("neighbour", 3), ("undated", None)
    )
    files_after = merge_and_list_files(("moves", 3), ("new", None))
    assert [path.split("/")[-2] for path in files_before & files_after] == [
        "day=2026-01-01"
    ]
    assert [
        (key, day and day.day) for key, day in collect_sorted_rows(table.read())
    ] == [
        ("moves", 3),
        ("neighbour", 3),
        ("new", None),
        ("stays", 1),
        ("undated", None),
    ]
    assert merge_and_list_files() == files_after
    assert len(table.unused_folders()) == 3

    plan = get_executed_plan(table.read())
    assert plan.count("Scan") == 1 and "Join" not in plan and "Aggregate" not in plan


def test_appended_data_is_rewritten_only_by_compaction(table, pairs):
    for value in range(3):
        table.append(pairs(("a", value)), label=f"load {value}")
    assert len(table.version().writes) == 3
    assert collect_sorted_rows(table.written_after("load 1")) == [("a", 2)]
    assert table.written_after("unknown").count() == 3
    table.compact()
    assert (table.read().count(), len(table.version().writes), table.label()) == (
        3,
        1,
        "load 2",
    )


def test_skewed_clustering_key_is_written_by_multiple_tasks(spark, table):
    table.replace(
        spark.range(5_000).selectExpr("'hot' AS key", "id"),
        layout=TableLayout((), ("key",)),
    )
    assert len(table.read().inputFiles()) > 1


def test_stage_writes_to_shared_checkpoint_dir(spark, pairs):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in path for path in stage(pairs(("a", 1))).inputFiles())


def test_scratch_scope_removes_only_its_own_folders(spark, tmp_path):
    retained_dirs = [create_scratch_folder(spark, "before"), str(tmp_path)]
    with scratch_scope(spark):
        scoped_dirs = run_concurrently(
            spark, lambda purpose: create_scratch_folder(spark, purpose), "ab"
        )
        retained_dirs.append(create_scratch_folder(spark, "kept", lasting=True))
    files.remove_temporary_folder(spark, str(tmp_path))
    assert [
        folder for folder in scoped_dirs + retained_dirs if files.exists(spark, folder)
    ] == retained_dirs


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext.configure_mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "test")


def test_csv_export_round_trips(spark, tmp_path):
    special_chars_text = ' say "hi",\nthen\\leave '
    df = create_local_dataframe(
        spark, [(special_chars_text, ["a", "b"])], "text string, tags array<string>"
    )
    export_csv(df, str(tmp_path / "export"))
    (part_file,) = (tmp_path / "export").glob("*.csv")
    with part_file.open(newline="") as file:
        assert list(csv.DictReader(file)) == [
            {"text": special_chars_text, "tags": '["a","b"]'}
        ]


def test_lease_stays_exclusive_when_run_exceeds_lease_duration(spark, tmp_path):
    with exclusive_run(spark, str(tmp_path), lease_seconds=2):
        time.sleep(2.5)
        with pytest.raises(RunInProgress), exclusive_run(
            spark, str(tmp_path), lease_seconds=2
        ):
            pass
    with exclusive_run(spark, str(tmp_path)):
        pass


def test_lease_of_killed_run_expires(spark, tmp_path: Path):
    lease_file = tmp_path / "other-app"
    lease_file.touch()
    with pytest.raises(RunInProgress, match="other-app"), exclusive_run(
        spark, str(tmp_path)
    ):
        pass
    os.utime(lease_file, (time.time() - 600,) * 2)
    with exclusive_run(spark, str(tmp_path)):
        pass
