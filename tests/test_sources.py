"""Tests for the CSV, JSON and JDBC sources. Malformed inputs are synthetic."""

import csv
import io
import random
from unittest import mock

import pytest

from kinfold.operators.frames import create_local_dataframe
from kinfold.sources.csv_files import (
    coalesce_cells,
    parse_exports,
    other_cells,
    read_exports,
)
from kinfold.sources.jdbc import read_jdbc_table
from kinfold.sources.payloads import parse_feed_payloads, with_json_object
from kinfold.sources.tables import read_table
from tests.support import (
    make_export_file,
    get_executed_plan,
    create_raw_df,
    collect_sorted_rows,
)


def parse_csv_records(spark, *csv_texts):
    files = [
        make_export_file(file_id, "app", text) for file_id, text in enumerate(csv_texts)
    ]
    return parse_exports(create_raw_df(spark, "export_files", files), "app").records


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(3)
    csv_texts, expected = [], []
    for file_id in range(40):
        records = [
            ["".join(rng.choices('ab ,"\r\né\\', k=rng.randrange(6))) for _ in range(3)]
            for _ in range(rng.randrange(5))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting).writerows([["x", "y", "z"], *records])
        csv_texts.append(buffer.getvalue())
        expected += [
            (file_id, record_no, [value.strip() or None for value in record])
            for record_no, record in enumerate(records, 1)
        ]
    assert (
        collect_sorted_rows(
            parse_csv_records(spark, *csv_texts), "file_id", "record_no", "cells"
        )
        == expected
    )


def test_cells_are_resolved_by_per_file_header(spark):
    records_df = parse_csv_records(
        spark, "\ufeffa,b\0\r\n1,2\r\n\r\n3\r\n", "\nc,b\n4,5,6", "a,b\n", "", None
    )
    result_df = records_df.select(
        "file_id",
        "record_no",
        "is_short",
        coalesce_cells("a", "c"),
        coalesce_cells("b"),
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, False, "1", "2"),
        (0, 2, True, "3", None),
        (1, 1, False, "4", "5"),
    ]
    unmapped_df = records_df.filter("file_id = 1").select(other_cells(["a", "b"]))
    assert collect_sorted_rows(unmapped_df) == [([{"name": "c", "value": "4"}],)]


def test_large_quoted_cell_is_not_truncated(spark):
    note = 'a "quoted" line,\n' * 50_000 + "end"
    escaped = note.replace('"', '""')
    assert parse_csv_records(spark, f'id,note\n1,"{escaped}"\n').first().cells == [
        "1",
        note,
    ]


def test_read_exports_tags_source_store_and_rejects_missing_files(
    spark, tmp_path, caplog
):
    (tmp_path / "ai").mkdir()
    (tmp_path / "ai" / "orders [1].Csv").write_bytes(b"Order ID\ncaf\xe9\n")
    (tmp_path / "ai" / "notes.txt").write_text("not an export")
    records_df = read_exports(spark, [str(tmp_path)], "store").records
    assert collect_sorted_rows(records_df, "source_store", "cells") == [
        ("ai", ["caf\N{REPLACEMENT CHARACTER}"])
    ]
    assert "notes.txt: not a CSV file" in caplog.text
    with pytest.raises(FileNotFoundError, match="lost.csv"):
        read_exports(spark, [str(tmp_path), str(tmp_path / "lost.csv")], "history")


def test_read_exports_reads_explicit_paths_and_rejects_folders_without_csv(
    spark, tmp_path
):
    file_names = ["a.csv", "b.Csv", "notes/c.txt"]
    (tmp_path / "notes").mkdir()
    for name in [*file_names, "_d.csv"]:
        (tmp_path / name).write_text(f"name\n{name}\n")
    records_df = read_exports(
        spark, [str(tmp_path / name) for name in file_names], "app"
    ).records
    assert collect_sorted_rows(records_df.select(coalesce_cells("name"))) == [
        (name,) for name in file_names
    ]
    with pytest.raises(FileNotFoundError, match="no CSV exports in"):
        read_exports(spark, [str(tmp_path / "notes")], "app")
    with pytest.raises(ValueError, match="hidden"):
        read_exports(spark, [str(tmp_path / "_d.csv")], "app")


def test_read_exports_matches_parse_exports(spark, data_dir, tmp_path):
    sample_df = read_table(spark, f"{data_dir}/sf0.01", "export_files").selectExpr(
        "file_id", "'app' AS file_kind", "string(file_id) AS file_name", "csv_text"
    )
    for row in sample_df.collect():
        (tmp_path / f"{row.file_id}.csv").write_bytes((row.csv_text or "").encode())
    select_exprs = (
        r"regexp_extract(file_name, r'(\d+)\D*$')",
        "record_no",
        "is_short",
        "header",
        "cells",
    )
    actual_df = read_exports(spark, [str(tmp_path)], "app").records.selectExpr(
        *select_exprs
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        parse_exports(sample_df, "app").records.selectExpr(*select_exprs)
    )


def test_only_valid_json_objects_are_parsed(spark):
    expected = {
        '{"id": "a", "size": 1}': {"id": "a", "size": 1},
        ' {"id": 7, "size": []}\n': {"id": "7", "size": None},
        "{}": {"id": None, "size": None},
    }
    invalid_inputs = [
        '{"id": "a"',
        '{"id": "a"} x',
        '{"id": "a"}}',
        '[{"id": "a"}]',
        "{'id': 1}",
        "",
        None,
    ]
    expected |= dict.fromkeys(invalid_inputs)
    input_df = create_local_dataframe(
        spark, [(text,) for text in expected], "text string"
    )
    assert (
        dict(
            collect_sorted_rows(
                with_json_object(input_df, "text", "id: string, size: int", "body")
            )
        )
        == expected
    )


def test_feed_filter_is_pushed_down_and_json_is_parsed_once(spark, data_dir):
    payloads_df = read_table(spark, f"{data_dir}/sf0.001", "api_payloads")
    parsed_df = parse_feed_payloads(
        payloads_df, "payments", "id: string, status: string"
    )
    plan = get_executed_plan(
        parsed_df.filter("body.id IS NOT NULL AND body.status != ''").select("body.*")
    )
    assert "EqualTo(feed,payments)" in plan
    assert plan.count("from_json") == 1


@pytest.mark.parametrize(
    ("extremes", "ranges"),
    [
        ((3, 90), {"partitionColumn": "id", "lowerBound": "3", "upperBound": "90"}),
        ((None, None), {}),
    ],
)
def test_jdbc_read_is_partitioned_unless_table_is_empty(extremes, ranges):
    mock_spark = mock.Mock()
    mock_load = mock_spark.read.format.return_value.load
    mock_load.return_value.first.return_value = extremes
    read_jdbc_table(mock_spark, "jdbc:mysql://db.invalid/site", "users", "id")
    options = mock_load.call_args.kwargs
    assert options["dbtable"] == "users"
    assert {
        name: options[name] for name in options if name.endswith(("Column", "Bound"))
    } == ranges
