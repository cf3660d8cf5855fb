"""Write pages to web archives (WARC 1.1, ISO 28500) and read WARC records into DataFrames.

All I/O goes through Spark's text format, so any file system that Spark supports works, a failed
task leaves no partial file, and no file is ever fully loaded into memory.
"""

import itertools
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    struct,
    transform,
    try_to_timestamp,
    when,
)

from kinfold.llm import arrays
from kinfold.llm.columns import text_or_empty
from kinfold.llm.runtime import clean_up_shuffles, ship_code
from kinfold.operators.joins import lookup
from kinfold.storage import files
from kinfold.storage.scratch import stage

MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGES_PER_FILE = 50_000

_MAGIC = b"WARC/1."
_HEADER_TERMINATOR = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_BATCH_BYTES = 8 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write a request, response and metadata record for each (`page_id`, `url`, `html`) row.

    `folder` must not already exist. Output is `.warc.gz` files with one gzip member per record.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest ID
    gets the response record and the others get revisit records that refer to it. A page with a null
    ID always gets a response record. Record IDs are derived from the row, so duplicate rows produce
    identical records.

    A null `html` becomes an empty payload and a null `url` becomes `about:blank`. Whitespace and
    control characters in URLs are percent-encoded. Pages are never truncated, extra columns are
    ignored, and empty input produces no records.
    """
    spark = pages.sparkSession
    ship_code(spark)
    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        "page_id",
        _safe_uri(coalesce("url", lit("about:blank"))).alias("uri"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    ).withColumn("name", concat_ws(" ", "page_id", "uri", "digest"))
    dedup_candidates = captures.filter(length("payload") >= min_revisit_bytes).dropna(
        subset="page_id"
    )
    duplicates = dedup_candidates.groupBy("digest").agg(
        F.min(struct("page_id", "name", "uri")).alias("first"),
        count("*").alias("pages"),
    )
    duplicates = stage(duplicates.filter("pages > 1").drop("pages"), "payloads")

    @arrow_udf("binary")
    def compress(*parts: pa.Array) -> pa.Array:
        return pa.array(
            map(_gzip_members, zip(*map(arrays.as_bytes, parts))), pa.binary()
        )

    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    members = lookup(captures, duplicates, "digest").select(
        compress(*_build_record_parts(date)).cast("string")
    )
    members.write.option("maxRecordsPerFile", PAGES_PER_FILE).text(
        folder, "none", lineSep="\0"
    )
    for name in files.list_names(spark, folder):
        files.publish(
            spark, f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}.warc.gz"
        )
    clean_up_shuffles(spark)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the gzip-compressed WARC 1.0 or 1.1 files at a path.

    Gives the `file`, the usual headers as columns, `concurrent_to` as a list, the `http_head` if
    the block is an HTTP message, and the `payload` after it, as transferred. A file that is cut
    off, is no archive or is not compressed stops the job with its name; nothing is skipped.
    """
    ship_code(spark)
    chunks = spark.read.text(path, lineSep=_MAGIC.decode()).select(
        col("_metadata.file_path").alias("file"),
        col("value").cast("binary").alias("piece"),
    )
    schema = "file string, head string, http_head string, payload binary"

    def header_pattern(name: str) -> str:
        return rf"\n(?i:WARC-{name}):[ \t]*<?([^\r]*?)>?[ \t]*(?:\r|\z)"

    def extract_header(name: str) -> Column:
        return nullif(regexp_extract("head", header_pattern(name), 1), lit(""))

    return chunks.mapInArrow(_parse_batches, schema).select(
        "file",
        extract_header("Record-ID").alias("record_id"),
        extract_header("Type").alias("type"),
        extract_header("Target-URI").alias("target_uri"),
        try_to_timestamp(extract_header("Date")).alias("date"),
        regexp_extract_all("head", lit(header_pattern("Concurrent-To")), 1).alias(
            "concurrent_to"
        ),
        extract_header("Refers-To").alias("refers_to"),
        "http_head",
        "payload",
    )


def _safe_uri(url: Column) -> Column:
    unsafe_pattern = r"[\x00-\x20\x7F<>]"

    def percent_encode(character: Column) -> Column:
        escaped = concat(lit("%"), F.hex(character))
        return when(character.rlike(unsafe_pattern), escaped).otherwise(character)

    encoded = array_join(transform(split(url, ""), percent_encode), "")
    return when(url.rlike(unsafe_pattern), encoded).otherwise(url)


def _record_id(name: str, record_type: str) -> Column:
    """Build a deterministic UUID URN from the `name` column and the record type."""
    digest = md5(concat_ws(" ", name, lit(record_type)))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _lines(
    fields: dict[str, Column | str], start_line: Column | str | None = None
) -> Column:
    """Format the optional start line and the non-null fields as CRLF-terminated lines."""
    lines = [
        concat(lit(f"{name}: "), lit(fields[name]).cast("string")) for name in fields
    ]
    return concat_ws("\r\n", lit(start_line), *lines, lit("")).cast("binary")


def _build_record_parts(date: str) -> list[Column]:
    """Build alternating header and content block columns for a page's three records.

    Each record's Content-Length header is added later by `_gzip_members`.
    """
    is_revisit = coalesce(col("first.page_id") < col("page_id"), lit(False))
    common_headers = {"WARC-Date": date, "WARC-Target-URI": col("uri")}
    crlf = lit(b"\r\n")

    def format_concurrent_headers(record_type: str, content_type: str) -> Column:
        record_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id("name", record_type),
        }
        extra_headers = {
            "WARC-Concurrent-To": _record_id("name", "response"),
            "Content-Type": content_type,
        }
        return _lines(record_headers | common_headers | extra_headers, "WARC/1.1")

    response_headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("name", "response"),
        **common_headers,
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("first.name", "response")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("first.uri")),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": length("payload"),
    }
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    host, path = (
        regexp_extract("uri", "^[^:/]+://([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    request_line = concat(lit("GET /"), path, lit(" HTTP/1.1"))
    return [
        format_concurrent_headers("request", "application/http; msgtype=request"),
        concat(_lines({"Host": host}, request_line), crlf),
        _lines(response_headers, "WARC/1.1"),
        concat(_lines(http_headers, "HTTP/1.1 200 OK"), crlf, body),
        format_concurrent_headers("metadata", "application/warc-fields"),
        _lines({"page-id": col("page_id")}),
    ]


def _gzip_members(parts: tuple[bytes, ...]) -> bytes:
    """Compress the records into concatenated gzip members, omitting the final byte.

    Spark restores that byte when it writes the NUL line separator. It is the most significant byte
    of the metadata record's size, which is always zero because that record is small.
    """
    records = (
        b"%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (header, len(block), block)
        for header, block in itertools.batched(parts, 2)
    )
    return b"".join(zlib.compress(record, level=1, wbits=31) for record in records)[:-1]


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    column_names = ("file", "head", "http_head", "payload")
    schema = pa.schema(zip(column_names, [pa.string()] * 3 + [pa.binary()]))
    chunks = itertools.chain.from_iterable(
        zip(
            batch["file"].to_numpy(zero_copy_only=False),
            arrays.as_bytes(batch["piece"]),
        )
        for batch in batches
    )
    rows, buffered_bytes = [], 0
    for file, file_chunks in itertools.groupby(chunks, key=lambda row: row[0]):
        for header, block in _iter_records(file, (chunk for _, chunk in file_chunks)):
            http_header, payload = None, block
            if _HTTP_CONTENT_TYPE.search(header):
                raw_http_header, _, payload = block.partition(_HEADER_TERMINATOR)
                http_header = raw_http_header.decode(errors="replace")
            rows.append((file, header.decode(errors="replace"), http_header, payload))
            buffered_bytes += len(header) + len(block)
            if buffered_bytes > _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=schema)


def _iter_records(file: str, chunks: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's header and content block from a file split on the WARC magic bytes.

    The magic bytes can also occur inside a payload, so chunks are reassembled until the block
    reaches its declared Content-Length.
    """
    chunks = iter(chunks)
    if not file.endswith(".gz") or next(chunks).strip():
        raise ValueError(f"{file} is not a gzip-compressed WARC file")

    def read_next_chunk() -> bytes:
        if (chunk := next(chunks, None)) is None:
            raise ValueError(f"{file} ends within a record")
        return _MAGIC + chunk

    for chunk in chunks:
        record = bytearray(chunk)
        while (header_end := record.find(_HEADER_TERMINATOR)) < 0:
            record += read_next_chunk()
        if not (length_match := _CONTENT_LENGTH.search(record, 0, header_end)):
            raise ValueError(f"{file} has a record without a Content-Length")
        block_start = header_end + len(_HEADER_TERMINATOR)
        block_end = block_start + int(length_match[1])
        while len(record) < block_end:
            record += read_next_chunk()
        if record[block_end:].strip():
            raise ValueError(
                f"{file} has a record that is longer than its Content-Length"
            )
        yield bytes(record[:header_end]), bytes(record[block_start:block_end])
