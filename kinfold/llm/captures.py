"""Assemble web archive (WARC) records into one nested row per capture."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    length,
    lit,
    md5,
    pmod,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from kinfold.operators.joins import lookup
from kinfold.storage.scratch import stage

# Record types that contain or reference the captured content.
CONTENT_TYPES = ("response", "revisit", "resource")
RECORDS_PER_ROW = 10_000


def assemble_captures(
    records: DataFrame,
    with_payload: bool = True,
    records_per_row: int = RECORDS_PER_ROW,
) -> DataFrame:
    """Group the rows of `warc.read_records` into captures by `concurrent_to` id, across files.

    Each content record defines a capture: it becomes the `response`, and its id the `capture_id`.
    Other records are attached by following links transitively in either direction, and are listed
    in `requests`, `metadata` or `others`. A record linked to two captures is assigned to the
    nearest, with ties broken by the lowest id. A record that reaches no content record becomes its
    own capture, without a response.

    `content` holds the size in `bytes`, the SHA-256 `digest` and, if `with_payload` is set, the
    `payload`. For a revisit it comes from the referenced response, and is null if that is missing.
    Records are deduplicated by id, and a missing id is replaced by a hash of the record. A capture
    with more than `records_per_row` records is split across multiple rows, numbered by `part`.
    """
    is_content = coalesce(col("type").isin(*CONTENT_TYPES), lit(False))
    content = struct(
        length("payload").cast("long").alias("bytes"),
        sha2("payload", 256).alias("digest"),
        *(["payload"] if with_payload else []),
    )
    header_columns = ["type", "target_uri", "date", "refers_to", "http_head"]
    fallback_id = md5(to_json(struct(*header_columns, "concurrent_to", "payload")))
    nodes = records.select(
        coalesce("record_id", fallback_id).alias("record_id"),
        *header_columns,
        when(~is_content, col("payload")).alias("body"),
        when(is_content & (col("type") != "revisit"), content).alias("content"),
        "concurrent_to",
    )
    nodes = stage(nodes, "records")

    assignments = _assign_records_to_captures(
        nodes.withColumn("founds", is_content), records_per_row
    )
    record = struct("record_id", *header_columns, "body")
    assigned_records = lookup(
        nodes.select("record_id", record.alias("record")), assignments, "record_id"
    )
    grouped = assigned_records.groupBy("capture_id", "part").agg(
        sort_array(collect_list("record")).alias("records")
    )
    captures = grouped.withColumn("records", _deduplicate_by_id(col("records"))).select(
        "capture_id",
        "part",
        get(_filter_records_by_type(*CONTENT_TYPES), 0).alias("response"),
        _filter_records_by_type("request").alias("requests"),
        _filter_records_by_type("metadata").alias("metadata"),
        _filter_records_by_type(
            *CONTENT_TYPES, "request", "metadata", wanted=False
        ).alias("others"),
    )
    content_record_id = expr(
        "IF(response.type = 'revisit', response.refers_to, response.record_id)"
    )
    contents = nodes.filter("content IS NOT NULL").groupBy(
        col("record_id").alias("holder")
    )
    contents = contents.agg(F.min("content").alias("content"))
    return lookup(
        captures.withColumn("holder", content_record_id), contents, "holder"
    ).drop("holder")


def metadata_field(name: str) -> Column:
    """Return the first value of a field in a capture's metadata records, or null if absent."""
    metadata_text = array_join(col("metadata.body").cast("array<string>"), "\n")
    return get(
        regexp_extract_all(metadata_text, lit(rf"(?im)^\Q{name}\E:[ \t]*(.*)$"), 1), 0
    )


def _assign_records_to_captures(nodes: DataFrame, records_per_row: int) -> DataFrame:
    """Assign each `record_id` a `capture_id` and `part`, propagating capture ids breadth-first."""
    edges = nodes.selectExpr("record_id AS one", "explode(concurrent_to) AS other")
    edges = edges.selectExpr(
        "stack(2, one, other, other, one) AS (record_id, neighbour)"
    )
    assignments = nodes.selectExpr(
        "record_id", "IF(founds, record_id, NULL) AS capture_id"
    )
    unassigned_count = None
    while True:
        propagated = lookup(edges, assignments.dropna(), "record_id", how="inner")
        candidates = assignments.selectExpr(
            "record_id", "capture_id AS held", "NULL AS offer", "TRUE AS real"
        )
        candidates = candidates.union(
            propagated.selectExpr("neighbour", "NULL", "capture_id", "FALSE")
        )
        assignments = candidates.groupBy("record_id").agg(
            coalesce(F.min("held"), F.min("offer")).alias("capture_id"),
            F.max("real").alias("real"),
        )
        assignments = stage(assignments.filter("real").drop("real"), "seats")
        unassigned_count, previous_count = (
            assignments.filter("capture_id IS NULL").count(),
            unassigned_count,
        )
        if unassigned_count in (0, previous_count):
            break

    n_parts = ceil(count("*") / records_per_row).alias("parts")
    oversized_captures = (
        assignments.dropna().groupBy("capture_id").agg(n_parts).filter("parts > 1")
    )
    part = when(expr("record_id != capture_id"), pmod(xxhash64("record_id"), "parts"))
    return lookup(
        assignments, stage(oversized_captures, "crowded"), "capture_id"
    ).select(
        "record_id",
        coalesce("capture_id", "record_id").alias("capture_id"),
        coalesce(part, lit(0)).alias("part"),
    )


def _deduplicate_by_id(sorted_records: Column) -> Column:
    def is_first_occurrence(record: Column, index: Column) -> Column:
        return ~record["record_id"].eqNullSafe(
            get(sorted_records, index - 1)["record_id"]
        )

    return F.filter(sorted_records, is_first_occurrence)


def _filter_records_by_type(*types: str, wanted: bool = True) -> Column:
    return F.filter(
        "records", lambda r: coalesce(r["type"].isin(*types), lit(False)) == wanted
    )
