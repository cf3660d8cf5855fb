"""Tests for loader output, idempotency and recovery from interruption. All personal data is synthetic."""

import json
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kinfold.ingest import (
    app,
    crm,
    databases,
    history_orders,
    mail,
    payments,
    received_files,
    store_orders,
    surveys,
)
from kinfold.ingest.audit import LoadRun
from kinfold.models.survey_answers import explode_answers, startup_applications
from kinfold.quality.profiling import profile_fields
from kinfold.sources.csv_files import parse_exports
from tests.support import (
    parse_utc,
    make_crm_contact,
    make_export_file,
    make_meta,
    payload,
    create_raw_df,
    collect_sorted_rows,
    stopped_at,
)


def test_refresh_keeps_previous_snapshot_when_source_is_empty(spark, tmp_path):
    def refresh(*users):
        source_df = create_raw_df(spark, "site_users", users)
        counts_df = databases.refresh_databases(
            spark, ["users"], lambda _: source_df, str(tmp_path)
        )
        return collect_sorted_rows(counts_df)

    users = [
        {"user_id": 1, "meta": [*make_meta(a="1"), *make_meta(a="1"), None]},
        {"user_id": 2},
    ]
    assert refresh() == [("users", 0), ("users__meta", 0)]
    assert (
        refresh(*users)
        == refresh(*users)
        == refresh()
        == [("users", 2), ("users__meta", 3)]
    )
    assert refresh({"user_id": 2}) == [("users", 1), ("users__meta", 0)]


def test_array_of_scalars_becomes_child_table(spark):
    tables = databases.split_array_columns(
        "posts", spark.range(1).selectExpr("id", "array('a') AS tags")
    )
    assert collect_sorted_rows(tables["posts__tags"], "id", "value") == [(0, "a")]


def test_failed_extract_does_not_block_other_extracts(spark, tmp_path, new_table):
    extracts = {
        "bad": spark.range(1).filter("raise_error('gone') IS NULL"),
        "good": spark.range(2),
    }
    with pytest.raises(ExceptionGroup):
        databases.replace_tables(spark, {"source": extracts}, str(tmp_path))
    assert new_table("good").read().count() == 2
    assert not new_table("bad").exists()


def test_mail_snapshots_load_per_workspace_and_isolate_corrupt_files(
    spark, tmp_path, new_table
):
    drop_dir = tmp_path / "drop"
    for workspace in ("main", "R&D/2"):
        workspace_dir = drop_dir / mail.workspace_folder(workspace)
        workspace_dir.mkdir(parents=True)
        pq.write_table(
            pa.table({"id": [1, 1]}), workspace_dir / "campaigns_v5_1.parquet"
        )
        pq.write_table(
            pa.table({"id": [2], "name": ["x"]}),
            workspace_dir / "campaigns_v5_2.parquet",
        )
        pq.write_table(
            pa.table({"id": [3]}), workspace_dir / "campaign_actions_v5_1.parquet"
        )

    report_df = mail.load_snapshots(
        spark, str(drop_dir), str(tmp_path), workspace="R&D/2"
    )
    assert report_df.count() == len(mail.FILE_TYPES)
    loaded_counts = collect_sorted_rows(report_df.filter("row_count > 0"))
    assert loaded_counts == [
        ("R&D/2", "campaign_actions", 1),
        ("R&D/2", "campaigns", 3),
    ]

    (drop_dir / "workspace-main" / "people_v5_1.parquet").write_text(
        "deliberately not Parquet"
    )
    with pytest.raises(ExceptionGroup, match="1 of"):
        mail.load_snapshots(spark, str(drop_dir), str(tmp_path))
    assert new_table("workspace-main/campaigns").read().columns == ["id", "name"]


def test_survey_load_labels_answers_and_keeps_first_version(spark, table):
    response = {
        "id": "r1",
        "questions": [{"id": f"q{n}", "title": "Email"} for n in (1, 2)]
        + [{"id": "q3", "title": "Work Email"}],
        "responses": [
            {"questionId": "q1", "answer": "replaced@a.invalid"},
            {"questionId": "q2", "answer": ""},
            {"questionId": "q3", "answer": "raw", "formattedAnswer": "work@a.invalid"},
            {"questionId": "removed", "answer": ["é", 2], "formattedAnswer": ""},
            None,
            "a stray element",
        ],
    }
    batches = [
        [
            payload(1, "surveys", "2026-01-01", response),
            payload(2, "surveys", "2026-01-01", {"id": "r2", "formStatus": "DRAFT"}),
            payload(3, "surveys", "2026-01-01", {"id": "r3", "isCompleted": False}),
        ],
        [payload(4, "surveys", "2026-02-01", {"id": "r1"})],
    ]
    for batch in [*batches, *batches]:
        responses_df = surveys.first_responses(
            create_raw_df(spark, "api_payloads", batch)
        )
        surveys.append_new(
            table, responses_df, LoadRun(started_at=parse_utc("2026-03-01 23:00"))
        )

    ((email, answers_json),) = collect_sorted_rows(
        table.read(), "email", "answers_json"
    )
    assert email == "work@a.invalid"
    assert json.loads(answers_json) == {
        "Email": "",
        "Work Email": email,
        "removed": '["é",2]',
    }
    assert all("load_date=2026-03-01" in path for path in table.read().inputFiles())


def test_numeric_survey_answers_preserve_precision_and_format(spark):
    answers = {
        "Revenue FY25": "12500000.5",
        "Share": "0.0005",
        "Round": "2.50",
        "List": '[-1.0e3,7,"1.5 \\" 2.5",{"a":12345678.25}]',
    }
    responses = ",".join(
        f'{{"questionId":"{k}","answer": {v}}}' for k, v in answers.items()
    )
    body = f'{{"id":"r","formName":"Application","isCompleted":true,"responses":[{responses}]}}'
    payloads_df = create_raw_df(
        spark, "api_payloads", [payload(1, "surveys", "2026-01-01", body)]
    )
    responses_df = surveys.first_responses(payloads_df)
    assert (
        dict(
            collect_sorted_rows(
                explode_answers(responses_df), "question", "response_text"
            )
        )
        == answers
    )
    assert collect_sorted_rows(
        startup_applications(responses_df), "reported_revenue"
    ) == [(Decimal("12500000.50"),)]


def test_profiling_handles_duplicate_json_keys(spark):
    bodies = [
        '{"id": "a", "id": "b", "fee": null, "tags": [], "notes": {"k": 1, "k": null}}',
        "{}",
    ]
    rows = [
        payload(fetch_id, "payments", "2026-01-01", body)
        for fetch_id, body in enumerate(bodies)
    ]
    assert collect_sorted_rows(
        profile_fields(create_raw_df(spark, "api_payloads", rows), "payments", "notes")
    ) == [
        ("field", "id", 1, 2),
        ("field", "notes", 1, 2),
        ("notes", "k", 1, 2),
    ]


def test_interrupted_crm_backfill_resumes_from_last_window(spark, tmp_path, new_table):
    def ingest(run_id, *versions):
        payloads_df = create_raw_df(spark, "api_payloads", versions)
        stored_df = crm.ingest_changes(
            payloads_df, str(tmp_path), LoadRun(run_id), parse_utc("2025-01-02"), 2
        )
        return collect_sorted_rows(stored_df, "fetch_id", "load_id")

    backlog = [
        make_crm_contact(day, "2026-01-01", f"2025-01-0{day}") for day in range(1, 7)
    ]
    with stopped_at("_cursors/crm_contacts", write_no=2):
        ingest("first", *backlog)
    cursor = new_table("_cursors/crm_contacts").read().first().cursor_micros
    assert cursor == parse_utc("2025-01-03").timestamp() * 1e6

    expected = [(2, "first"), (3, "first"), (4, "first"), (5, "first"), (6, "second")]
    assert ingest("second", *backlog) == expected
    stale = make_crm_contact(7, "2026-02-01", "2025-01-05")
    undated = make_crm_contact(8, "2026-02-01", None)
    at_cursor = make_crm_contact(9, "2026-02-01", "2025-01-06")
    assert ingest("third", stale, undated, at_cursor) == [*expected, (9, "third")]


def test_payments_merge_from_high_water_mark(spark, table):
    def ingest(*fetches):
        rows = [
            payload(
                fetch_id,
                "payments",
                "2026-01-01",
                {"amount": 4990, "notes": [], **fields},
            )
            for fetch_id, fields in fetches
        ]
        fetches = payments.flatten(create_raw_df(spark, "api_payloads", rows))
        payments.merge_from_high_water_mark(table, fetches, LoadRun())
        return collect_sorted_rows(table.read(), "payment_id", "amount_inr", "status")

    older = {"id": "a", "created_at": 1_700_000_000}
    latest = {"id": "b", "created_at": 1_700_100_000}
    ingest((1, older), (2, latest), (3, {"id": "unreadable", "created_at": "soon"}))
    refunds = [
        (4, older | {"status": "refunded"}),
        (5, latest | {"status": "refunded"}),
    ]
    expected = [("a", Decimal("49.90"), None), ("b", Decimal("49.90"), "refunded")]
    assert ingest(*refunds) == ingest(*refunds) == ingest((2, latest)) == expected
    assert any("created_date=2023-11-14" in path for path in table.read().inputFiles())


def test_store_exports_merge_by_store_order_and_product(
    spark, table, tmp_path: Path, caplog
):
    def merge_export(file_id, received_at, csv_rows):
        csv_text = "Order ID,Product ID,Order Status\n" + csv_rows
        files_df = create_raw_df(
            spark,
            "export_files",
            [make_export_file(file_id, "store", csv_text, received_at, "ai")],
        )
        store_orders.merge_exports(parse_exports(files_df, "store"), table, LoadRun())

    merge_export(2, "2026-02-01", "1,10,pending\n1,,pending\n,10,no id\n2,short\n")
    merge_export(3, "2026-03-01", "1,,paid\n1,,refunded\n3,10,paid\n")
    merge_export(1, "2026-01-01", "1,10,outdated\n")
    (tmp_path / "drop" / "foundations").mkdir(parents=True)
    (tmp_path / "drop" / "foundations" / "a.csv").write_text(
        "Order Status,Order ID\npaid,1\n"
    )
    store_orders.merge_folder(spark, str(tmp_path / "drop"), table, LoadRun())

    assert collect_sorted_rows(
        table.read(), *store_orders.MERGE_KEY, "order_status"
    ) == [
        ("ai", "1", None, "refunded"),
        ("ai", "1", "10", "pending"),
        ("ai", "3", "10", "paid"),
        ("foundations", "1", None, "paid"),
    ]
    assert "lack the column 'Item Total'" in caplog.text


def test_history_backfill_derives_refunds_and_reports_per_file(
    spark, new_table, tmp_path
):
    (tmp_path / "empty.csv").write_text("Order ID\n")
    (tmp_path / "old.csv").write_text(
        "Order ID,Billing Email Address,Order Status,Order Total,Refund Total,billing_designation\n"
        '1,A@b.invalid,wc-refunded,"1,200.50",,\n'
        "2,a@b.invalid,wc-completed,900,100\n"
        "3,a@b.invalid,wc-completed,900,,TEST\n"
        "4,sample@b.invalid\n"
    )
    orders_table = new_table("orders")
    report_table = new_table("report")
    paths = [str(tmp_path / name) for name in ("empty.csv", "old.csv")]
    history_orders.backfill_paths(spark, paths, orders_table, report_table, LoadRun())

    refunds = collect_sorted_rows(orders_table.read(), "order_id", "refund_total")
    assert refunds == [("1", Decimal("1200.5")), ("2", 100)]
    assert orders_table.read().first().load_source.endswith("old.csv")
    record_counts = collect_sorted_rows(
        report_table.read(), "records_read", "records_kept", "records_dropped"
    )
    assert record_counts == [(0, 0, 0), (4, 2, 2)]


def test_app_profiles_coalesce_fields_and_keep_unmapped_columns(spark, table, tmp_path):
    export_path = tmp_path / "app.csv"
    export_path.write_text(
        "uid,id,email_standard,work_email,plan\nu1,None,nan, Ada@Work.invalid ,gold"
    )
    app.load_paths(spark, [str(export_path)], table, LoadRun())
    assert collect_sorted_rows(table.read(), "profile_id", "email", "other_cells") == [
        ("u1", "ada@work.invalid", [{"name": "plan", "value": "gold"}])
    ]


def test_files_are_deduplicated_by_content_across_runs_and_interruptions(
    spark, new_table
):
    landing_table = new_table("landed")
    log_table = new_table("log")

    def ingest(*files):
        received_files.land_unique_files(
            create_raw_df(spark, "export_files", files),
            landing_table,
            log_table,
            LoadRun(),
        )

    first_batch = [
        make_export_file(1, "app", "x", "2026-01-02"),
        make_export_file(2, "app", "x", "2026-01-01"),
        make_export_file(3, "history", "x"),
        make_export_file(4, "app", None),
    ]
    with stopped_at("log"):
        ingest(*first_batch)
    ingest(*first_batch)
    ingest(
        *first_batch,
        make_export_file(5, "app", "x", "2020-01-01"),
        make_export_file(6, "app", ""),
    )

    assert collect_sorted_rows(landing_table.read(), "file_id") == [(2,), (3,), (4,)]
    log_entries = collect_sorted_rows(log_table.read(), "file_id", "original_file_id")
    assert log_entries == [(1, 2), (2, 2), (3, 3), (4, 4), (5, 2), (6, 4)]
