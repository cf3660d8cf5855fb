"""Ingest mail tool snapshots: one folder per workspace, with Parquet files named <type>_v<n>_..."""

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from kinfold.concurrency import run_concurrently
from kinfold.operators.frames import (
    conform_to_schema,
    create_local_dataframe,
    union_all,
    with_children,
)
from kinfold.storage import files
from kinfold.storage.table import Table

FOLDER = "mail"
FILE_TYPES = (
    "people",
    "attributes",
    "deliveries",
    "metrics",
    "events",
    "delivery_contents",
    "campaigns",
    "campaign_actions",
    "broadcasts",
    "outputs",
    "subjects",
)

# Maps each raw table to its source file type.
RAW_TABLES = {
    "mail_people": "people",
    "mail_deliveries": "deliveries",
    "mail_metrics": "metrics",
}

_FOLDER_PREFIX = "workspace-"


def workspace_folder(workspace: str) -> str:
    """Return the workspace's folder name, used in both the drop and bronze directories."""
    return _FOLDER_PREFIX + quote(workspace, safe="")


def load_snapshots(
    spark: SparkSession, drop_dir: str, bronze_dir: str, workspace: str | None = None
) -> DataFrame:
    """Overwrite one bronze table per workspace and file type, for one or all workspaces.

    The drop directory is cumulative, so each load is a full refresh. Types with no files are
    skipped, and a failed type does not block the others. Returns the `row_count` per workspace and
    file type.
    """
    if workspace is None:
        entries = files.list_names(spark, drop_dir)
        folders = [folder for folder in entries if folder.startswith(_FOLDER_PREFIX)]
    else:
        folders = [workspace_folder(workspace)]
    files_by_folder = {
        folder: files.list_names(spark, f"{drop_dir}/{folder}") for folder in folders
    }

    def load_snapshot(target: tuple[str, str]) -> tuple[str, str, int]:
        folder, file_type = target
        file_names = [
            name
            for name in files_by_folder[folder]
            if name.startswith(f"{file_type}_v")
        ]
        row_count = 0
        if file_names:
            paths = [f"{drop_dir}/{folder}/{name}" for name in file_names]
            table = Table(spark, f"{bronze_dir}/{folder}/{file_type}")
            table.replace(spark.read.parquet(*paths, mergeSchema=True))
            row_count = table.read().count()
        return unquote(folder.removeprefix(_FOLDER_PREFIX)), file_type, row_count

    targets = [(folder, file_type) for folder in folders for file_type in FILE_TYPES]
    report_rows = run_concurrently(spark, load_snapshot, targets)
    return create_local_dataframe(
        spark, report_rows, "workspace string, file_type string, row_count bigint"
    )


def as_raw_table(
    spark: SparkSession, bronze_dir: str, name: str, schema: StructType
) -> DataFrame | None:
    """Union all workspaces' bronze snapshots into a raw table, or return None if none exist."""

    def read_file_type(file_type: str) -> DataFrame | None:
        workspace_dfs = []
        for folder in files.list_names(spark, bronze_dir):
            if (table := Table(spark, f"{bronze_dir}/{folder}/{file_type}")).exists():
                workspace = unquote(folder.removeprefix(_FOLDER_PREFIX))
                workspace_dfs.append(
                    table.read().withColumn("workspace", lit(workspace))
                )
        return union_all(workspace_dfs) if workspace_dfs else None

    if (df := read_file_type(RAW_TABLES[name])) is None:
        return None
    if (
        "attributes" in schema.names
        and (attributes_df := read_file_type("attributes")) is not None
    ):
        join_keys = ["workspace", "internal_customer_id"]
        array_type = schema["attributes"].dataType
        df = with_children(
            df, attributes_df, join_keys, "attributes", array_type.elementType
        )
    return conform_to_schema(df, schema)
