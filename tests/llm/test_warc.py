"""Tests for lossless WARC round trips and assembly of handwritten records. Pages are synthetic."""

import gzip
import hashlib
import re
import zlib

import duckdb
import pytest

from kinfold.llm import queries, warc
from kinfold.llm.captures import assemble_captures, metadata_field
from kinfold.operators.frames import create_local_dataframe
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns
from tests.support import assert_same_rows, parse_utc, collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
HTML_WITH_WARC_HEADER = (
    "<p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nWARC/1."
)
ROWS = [
    (7, "https://a.invalid/x?y=1#z", "é" * 50),
    (3, "https://a.invalid/é b\r\nWARC-Type: forged", "é" * 50),
    (9, None, "é" * 50),
    (10, "https://a.invalid/WARC/1.0", "s" * 99),
    (11, "", "s" * 99),
    (12, "https://a.invalid/", None),
    (13, "https://a.invalid/", HTML_WITH_WARC_HEADER),
    (14, "https://a.invalid/", "\x00\r\n\r\n" + LONG_TEXT),
]


def make_warc_record(record_type, name, block=b"", *concurrent_ids, refers_to=None):
    headers = ["WARC/1.0", f"warc-type: {record_type}", f"content-length: {len(block)}"]
    headers += [f"WARC-Record-ID: <{name}>"] if name else []
    headers += [f"WARC-Concurrent-To: <{record_id}>" for record_id in concurrent_ids]
    headers += [f"WARC-Refers-To: <{refers_to}>"] if refers_to else []
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("crawl") / "archives"
    pages_df = create_local_dataframe(
        spark, [*ROWS, ROWS[0], (None, None, "é" * 50)], PAGE_SCHEMA
    )
    pages_df = with_conflicting_columns(pages_df, "digest", "first", "payload")
    warc.write_archives(pages_df, str(archive_dir), parse_utc("2026-01-02 03:04:05"))
    return archive_dir


def test_each_page_round_trips_as_one_capture(spark, archives):
    captures_df = assemble_captures(warc.read_records(spark, str(archives)))
    captures_table = captures_df.withColumn(
        "page", metadata_field("page-id").cast("long")
    ).toArrow()
    captures_by_page = {row["page"]: row for row in captures_table.to_pylist()}
    assert len(captures_table) == len(captures_by_page) == len(ROWS) + 1
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        payload_metadata = {
            "bytes": len(payload),
            "digest": hashlib.sha256(payload).hexdigest(),
        }
        assert captures_by_page[page_id]["content"] == payload_metadata | {
            "payload": payload
        }
        assert (
            len(captures_by_page[page_id]["requests"]),
            len(captures_by_page[page_id]["metadata"]),
        ) == (1, 1)

    original_ids = {
        page_id: row["response"]["refers_to"]
        for page_id, row in captures_by_page.items()
    }
    assert {
        page_id for page_id, original_id in original_ids.items() if original_id
    } == {7, 9}
    assert original_ids[7] == original_ids[9] == captures_by_page[3]["capture_id"]
    assert (
        captures_by_page[7]["requests"][0]["http_head"]
        == "GET /x?y=1 HTTP/1.1\r\nHost: a.invalid"
    )
    assert captures_by_page[3]["response"]["target_uri"].endswith(
        "/é%20b%0D%0AWARC-Type:%20forged"
    )
    assert captures_by_page[3]["response"]["date"] == parse_utc("2026-01-02 03:04:05")


def test_each_record_is_a_gzip_member_with_correct_content_length(archives):
    member_count = 0
    for path in archives.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, body = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n") and decompressor.eof
            assert (
                body[int(re.search(rb"Content-Length: (\d+)", header)[1]) :]
                == b"\r\n\r\n"
            )
            remaining = decompressor.unused_data
            member_count = member_count + 1
    assert member_count == 3 * (len(ROWS) + 2)


def test_resolves_bidirectional_transitive_and_cross_file_links(spark, tmp_path):
    file_a_records = [
        make_warc_record("warcinfo", None, b"software: none"),
        make_warc_record("request", "q1"),
        make_warc_record("metadata", "m1", b"", "q1"),
        make_warc_record("revisit", "r2", refers_to="r1"),
        make_warc_record("revisit", "r3", refers_to="lost"),
        make_warc_record("request", "q4", b"", "lost"),
        make_warc_record("metadata", "m2", b"", "r3", "r2"),
    ]
    file_b_records = [
        make_warc_record("response", "r1", b"\xff\x00", "q1"),
        make_warc_record("conversion", "c1", b"", "m1"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, file_a_records)))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(file_b_records * 2)))

    captures_df = assemble_captures(warc.read_records(spark, str(tmp_path)))
    id_exprs = [
        f"{column}.record_id AS {column}"
        for column in ("response", "requests", "metadata", "others")
    ]
    assert captures_df.count() == 5
    explicit_id_df = captures_df.filter("length(capture_id) = 2")
    assert collect_sorted_rows(
        explicit_id_df.selectExpr(*id_exprs, "content.payload")
    ) == [
        (None, ["q4"], [], [], None),
        ("r1", ["q1"], ["m1"], ["c1"], b"\xff\x00"),
        ("r2", [], ["m2"], [], b"\xff\x00"),
        ("r3", [], [], [], None),
    ]


def test_splits_oversized_capture_across_rows(spark, tmp_path):
    metadata_records = [
        make_warc_record("metadata", f"m{i}", b"", "r") for i in range(99)
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(b"".join([make_warc_record("response", "r"), *metadata_records]))
    )
    captures_df = assemble_captures(
        warc.read_records(spark, str(tmp_path)), records_per_row=25
    )
    sizes = [
        size
        for (size,) in collect_sorted_rows(captures_df.selectExpr("size(metadata)"))
    ]
    assert (len(sizes), sum(sizes)) == (4, 99)


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        (make_warc_record("response", "r", b"0123456789")[:-9], "ends within a record"),
        (
            make_warc_record("response", "r") + b"stray",
            "longer than its Content-Length",
        ),
        (b"deliberately not an archive", "not a gzip-compressed WARC"),
    ],
)
def test_raises_on_corrupt_file(spark, tmp_path, content, problem):
    (tmp_path / "broken.warc.gz").write_bytes(gzip.compress(content))
    with pytest.raises(Exception, match=f"broken.warc.gz .*{problem}"):
        warc.read_records(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_archived_pages_matches_reference_sql(spark, tmp_path, rows):
    pages_df = create_local_dataframe(spark, rows, PAGE_SCHEMA)
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    connection = duckdb.connect()
    connection.register("pages", pages_df.toArrow())
    expected = connection.sql(queries.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)
