"""Read a run's raw input tables and load them into bronze.

Append-only tables are loaded incrementally. All other tables are fully refreshed.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from kinfold.ingest import databases, mail
from kinfold.ingest.audit import LoadRun
from kinfold.operators.frames import create_local_dataframe
from kinfold.operators.increments import filter_new_rows
from kinfold.sources.tables import OPTIONAL_TABLES, SCHEMAS, read_table
from kinfold.storage import files
from kinfold.storage.table import TableLayout, Table


@dataclass(frozen=True)
class AppendOnlyTable:
    """Config for a raw table with immutable rows: its ID, arrival time and partition columns."""

    id: str
    arrival: str
    kinds: tuple[str, ...] = ()


APPEND_ONLY_TABLES = {
    "api_payloads": AppendOnlyTable("fetch_id", "fetched_at", ("feed",)),
    "export_files": AppendOnlyTable("file_id", "received_at", ("file_kind",)),
    "mail_deliveries": AppendOnlyTable("delivery_id", "created_at"),
    "mail_metrics": AppendOnlyTable("event_id", "exported_at"),
}


@dataclass(frozen=True)
class ArrivalWindow:
    """The arrival time range `[since, before)` that a run processes. None means unbounded."""

    since: datetime | None = None
    before: datetime | None = None

    def of(self, rows: DataFrame, arrival_col: str) -> DataFrame:
        """Filter to rows whose arrival time falls within the window."""
        if self.since:
            rows = rows.filter(col(arrival_col) >= self.since)
        return rows.filter(col(arrival_col) < self.before) if self.before else rows


@dataclass(frozen=True)
class RawTableCatalog:
    """Catalog of the raw tables for a single run.

    Tables missing from the input directory fall back to the bronze copies written by the database
    and mail ingestion jobs.
    """

    spark: SparkSession
    input_dir: str
    bronze_dir: str
    period: ArrivalWindow = ArrivalWindow()

    def read(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema, filtering append-only tables to `period`."""
        if files.exists(self.spark, f"{self.input_dir}/{name}.parquet"):
            df = read_table(self.spark, self.input_dir, name)
        else:
            df = self._loaded(name)
        return (
            self.period.of(df, APPEND_ONLY_TABLES[name].arrival)
            if name in APPEND_ONLY_TABLES
            else df
        )

    def _loaded(self, name: str) -> DataFrame:
        source = mail if name in mail.RAW_TABLES else databases
        schema = StructType.fromDDL(SCHEMAS[name])
        df = source.as_raw_table(
            self.spark, f"{self.bronze_dir}/{source.FOLDER}", name, schema
        )
        if df is None and name not in OPTIONAL_TABLES:
            raise FileNotFoundError(f"{name} is neither in {self.input_dir} nor loaded")
        return (
            create_local_dataframe(self.spark, [], SCHEMAS[name]) if df is None else df
        )


def land(name: str, table: Table, rows: DataFrame, load: LoadRun) -> None:
    """Write a batch of raw rows to its bronze table.

    Duplicates within the batch are preserved. An empty batch leaves existing data unchanged.
    """
    if name not in APPEND_ONLY_TABLES:
        table.replace(load.stamp(rows, name), load.run_id, keep_if_empty=True)
        return
    config = APPEND_ONLY_TABLES[name]
    if table.exists():
        rows = filter_new_rows(rows, table.read(), config.arrival, config.id)
    table.append(
        load.stamp(rows, name), load.run_id, TableLayout((*config.kinds, "load_date"))
    )
