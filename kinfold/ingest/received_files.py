"""Ingest export files into the landing table, deduplicated by content regardless of file name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    length,
    lit,
    min_by,
    sha2,
    struct,
    to_json,
)

from kinfold.ingest.audit import BY_LOAD_DAY, LoadRun
from kinfold.operators.increments import filter_new_rows
from kinfold.operators.joins import lookup
from kinfold.storage.scratch import stage
from kinfold.storage.table import Table


def land_unique_files(
    export_files: DataFrame, landing_table: Table, log_table: Table, load: LoadRun
) -> None:
    """Append files with new content to `landing_table` and record every new file in `log_table`.

    Files are compared by a SHA-256 of kind, store and text, so the comparison shuffles no text.
    The first file loaded remains the original, even if an older copy arrives later.
    """
    logged_files = log_table.read() if log_table.exists() else None
    new_files = (
        export_files
        if logged_files is None
        else filter_new_rows(export_files, logged_files, "file_id")
    )
    log_entries = _flag_duplicates(
        stage(_compute_content_hashes(new_files), "fingerprints"), logged_files
    )

    unique_files = new_files.join(
        log_entries.filter("is_duplicate"), "file_id", "left_anti"
    )
    if landing_table.exists():
        # A run that failed between the two appends leaves landed files missing from the log.
        unique_files = filter_new_rows(unique_files, landing_table.read(), "file_id")
    landing_table.append(
        load.stamp(unique_files, col("file_name")), load.run_id, BY_LOAD_DAY
    )
    log_table.append(load.stamp(log_entries, col("file_name")), load.run_id)


def append_new_files(table: Table, records: DataFrame, load: LoadRun) -> None:
    """Append file records that are not yet in the table, leaving backfilled records unchanged."""
    if table.exists():
        records = filter_new_rows(
            stage(records, "records"), table.read(), "file_id", "record_no"
        )
    table.append(load.stamp(records, col("file_name")), load.run_id)


def _compute_content_hashes(export_files: DataFrame) -> DataFrame:
    text = coalesce("csv_text", lit(""))
    source_key = to_json(array("file_kind", "source_store"))
    return export_files.select(
        "file_id",
        "file_name",
        "received_at",
        sha2(concat(source_key, text), 256).alias("content_hash"),
        length(text).cast("bigint").alias("content_length"),
    )


def _flag_duplicates(
    file_hashes: DataFrame, logged_files: DataFrame | None
) -> DataFrame:
    columns = ("content_hash", "received_at", "file_id")
    candidates = file_hashes.selectExpr(*columns, "true AS is_new")
    if logged_files is not None:
        loaded_files = logged_files.filter("NOT is_duplicate").selectExpr(
            *columns, "false AS is_new"
        )
        candidates = candidates.unionByName(loaded_files)
    first_file_id = min_by("file_id", struct("is_new", "received_at", "file_id"))
    originals = candidates.groupBy("content_hash").agg(
        first_file_id.alias("original_file_id")
    )
    return lookup(file_hashes, originals, "content_hash").withColumn(
        "is_duplicate", col("file_id") != col("original_file_id")
    )
