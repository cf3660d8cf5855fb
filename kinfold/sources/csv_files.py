"""Readers for CSV exports whose schema varies between files.

Spark's CSV reader applies one header to all files, by position. Here each record includes its own
file's header, so cells are resolved by column name. Exports are read either from the raw
export_files table, with their full content in `csv_text`, or directly from files of any size.
"""

import csv
import io
import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
    xxhash64,
)

from kinfold.concurrency import run_concurrently
from kinfold.functions import ColumnOrName
from kinfold.functions.rules import to_sql_literals
from kinfold.functions.text import WHITE_SPACE, null_if_in, trim
from kinfold.operators.frames import (
    create_local_dataframe,
    union_all,
    with_non_inlined_column,
)
from kinfold.operators.joins import lookup
from kinfold.storage import files
from kinfold.storage.scratch import stage

logger = logging.getLogger(__name__)

# Possessive quantifiers keep matching linear and avoid stack overflows on long quoted cells.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_READER_OPTIONS = {
    "multiLine": "true",
    "escape": '"',
    "columnNameOfCorruptRecord": "uneven",
}
_HEADER_BYTES = 1 << 20


@dataclass(frozen=True)
class CsvExports:
    """Parsed CSV exports of one kind, with one row per file and one row per RFC 4180 record.

    Both DataFrames have the file's `header` and all export_files columns except `csv_text`.
    `records` adds a 1-based `record_no`, the trimmed `cells` (read with `coalesce_cells`), and
    `is_short`, which flags records with fewer cells than the header. Empty cells are null. NUL
    characters, a byte order mark and empty lines are ignored.
    """

    files: DataFrame
    records: DataFrame


def parse_exports(export_files: DataFrame, file_kind: str) -> CsvExports:
    """Parse the CSV text of the `export_files` rows that match `file_kind`."""
    exports_df = export_files.filter(col("file_kind") == file_kind)
    metadata_cols = [name for name in exports_df.columns if name != "csv_text"]
    text = regexp_replace(_remove_nul_chars("csv_text"), rf"\A{_BYTE_ORDER_MARK}", "")
    records = (
        with_non_inlined_column(
            exports_df, "records", regexp_extract_all(text, lit(_RECORD_PATTERN), 0)
        )
        .withColumn("header", _split_cells(get("records", 0)))
        .select(
            *metadata_cols, "header", posexplode("records").alias("record_no", "record")
        )
    )
    header = _split_cells(regexp_extract(text, _RECORD_PATTERN, 0)).alias("header")
    return CsvExports(
        exports_df.select(*metadata_cols, header),
        _build_records(records, _split_cells("record"), metadata_cols),
    )


def read_exports(
    spark: SparkSession, paths: Sequence[str], file_kind: str
) -> CsvExports:
    """Read CSV exports from the given files and directories.

    An explicit file path is read regardless of its extension. In a directory, files not matching
    *.csv (case-insensitive) are skipped with a warning. A path that is missing or has no exports
    raises an error, because a load that overwrites a table would otherwise silently lose rows.
    For store exports, `source_store` is the parent directory name. Files are streamed, so there
    is no size limit.
    """
    export_files = list(
        {
            file.uri: file for path in paths for file in _list_export_files(spark, path)
        }.values()
    )
    headers = run_concurrently(
        spark, lambda file: _read_header(spark, file.path), export_files
    )
    files_df = create_local_dataframe(
        spark,
        [(*file, header) for file, header in zip(export_files, headers, strict=True)],
        "file_name string, uri string, received_at timestamp, header array<string>",
    )
    parent_folder = regexp_extract("file_name", r"([^/]+)/[^/]+\z", 1)
    files_df = files_df.withColumns(
        {
            "uri": _normalize_uri("uri"),
            "file_id": xxhash64("file_name"),
            "file_kind": lit(file_kind),
            "source_store": when(lit(file_kind == "store"), parent_folder),
        }
    )

    paths_by_column_count = defaultdict(list)
    for file, header in zip(export_files, headers, strict=True):
        paths_by_column_count[max(len(header), 1)].append(files.escape_glob(file.path))
    raw_df = stage(
        union_all(_lines(spark, *group) for group in paths_by_column_count.items()),
        "exports",
    )
    # Each file is read by a single task, so its line IDs are consecutive.
    file_offsets = lookup(
        raw_df.groupBy("uri").agg(F.min("line").alias("first_line")), files_df, "uri"
    )
    if unmatched_file := file_offsets.filter("file_id IS NULL").first():
        raise FileNotFoundError(
            f"{unmatched_file.uri} was read, but is none of the listed exports"
        )
    numbered_df = lookup(raw_df, file_offsets, "uri").withColumn(
        "record_no", F.expr("line - first_line")
    )
    metadata_cols = files_df.drop("uri", "header").columns
    return CsvExports(
        files_df.drop("uri"), _build_records(numbered_df, col("texts"), metadata_cols)
    )


def coalesce_cells(*names: str, null_if: Sequence[str] = ()) -> Column:
    """Return the first cell in the named CSV columns that is not null, empty or in `null_if`."""
    cell_exprs = [
        f"get(cells, int(array_position(header, {to_sql_literals([n])})) - 1)"
        for n in names
    ]
    return coalesce(*[null_if_in(F.expr(expr), "", *null_if) for expr in cell_exprs])


def other_cells(mapped_cols: Iterable[str]) -> Column:
    """Return a record's cells as (name, value) structs, excluding those in `mapped_cols`."""
    entries_expr = "zip_with(header, cells, (name, value) -> named_struct('name', name, 'value', value))"
    return F.expr(
        f"filter({entries_expr}, entry -> entry.name NOT IN ({to_sql_literals(mapped_cols)}))"
    )


def find_missing_columns(
    exports: CsvExports, expected_cols: Iterable[str]
) -> DataFrame:
    """Return each missing column with the number of affected `files` and an `example` file."""
    missing_cols = array_except(
        F.expr(f"array({to_sql_literals(expected_cols)})"), "header"
    )
    return (
        exports.files.select("file_name", explode(missing_cols).alias("column_name"))
        .groupBy("column_name")
        .agg(count("*").alias("files"), F.min("file_name").alias("example"))
    )


def _list_export_files(spark: SparkSession, path: str) -> list[files.FileInfo]:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"missing CSV exports: {path}")
    all_files = files.list_files_recursive(spark, path)
    if not files.is_folder(spark, path):
        if path.rsplit("/", 1)[-1].startswith(("_", ".")):
            raise ValueError(f"Spark does not read hidden files: rename {path}")
        return all_files
    csv_files = [file for file in all_files if file.path.lower().endswith(".csv")]
    for file in sorted(set(all_files) - set(csv_files)):
        logger.warning("skipped %s: not a CSV file", file.path)
    if not csv_files:
        raise FileNotFoundError(f"no CSV exports in {path}")
    return csv_files


def _read_header(spark: SparkSession, path: str) -> list[str]:
    head = files.read_first_bytes(spark, path, _HEADER_BYTES).decode(errors="replace")
    buffer = io.StringIO(
        head.replace("\0", "").removeprefix(_BYTE_ORDER_MARK), newline=""
    )
    return [
        name.strip(WHITE_SPACE) for name in next(filter(None, csv.reader(buffer)), [])
    ]


def _lines(spark: SparkSession, column_count: int, paths: list[str]) -> DataFrame:
    """Read all records, including headers.

    Records with a different column count are parsed from Spark's corrupt record column.
    """
    columns = [f"c{i}" for i in range(column_count)]
    schema = ", ".join(f"{name} string" for name in (*columns, "uneven"))
    parsed_cells = transform(
        array(*columns), lambda value: trim(_remove_nul_chars(value))
    )
    recovered_cells = _split_cells(
        regexp_extract(_remove_nul_chars("uneven"), _RECORD_PATTERN, 0)
    )
    return (
        spark.read.options(**_READER_OPTIONS)
        .csv(paths, schema)
        .select(
            _normalize_uri("_metadata.file_path").alias("uri"),
            monotonically_increasing_id().alias("line"),
            when(isnull("uneven"), parsed_cells)
            .otherwise(recovered_cells)
            .alias("texts"),
        )
    )


def _build_records(
    numbered_df: DataFrame, raw_cells: Column, metadata_cols: Sequence[str]
) -> DataFrame:
    cells = transform(raw_cells, lambda value: null_if_in(value, ""))
    return with_non_inlined_column(
        numbered_df.filter("record_no > 0"), "cells", cells
    ).selectExpr(
        *metadata_cols,
        "CAST(record_no AS bigint) AS record_no",
        "size(cells) < size(header) AS is_short",
        "header",
        "cells",
    )


def _normalize_uri(uri: ColumnOrName) -> Column:
    return regexp_replace(uri, r"\A(\w+):///", "$1:/")


def _remove_nul_chars(text: ColumnOrName) -> Column:
    return replace(text, lit("\0"), lit(""))


def _split_cells(record: ColumnOrName) -> Column:
    raw_cells = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_CELL_PATTERN}),"), 1
    )
    return transform(raw_cells, lambda value: trim(_unquote(value)))


def _unquote(value: Column) -> Column:
    unquoted = replace(regexp_replace(value, r'\A"|"\s*\z', ""), lit('""'), lit('"'))
    return when(value.startswith('"'), unquoted).otherwise(value)
