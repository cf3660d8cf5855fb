"""Versioned Parquet tables with atomic overwrite, append and upsert.

Each write goes to a new folder and is committed by creating a small manifest listing the table's
folders, which are read in a single scan. Incomplete writes are never listed, concurrent readers
are unaffected, and earlier versions remain readable. Nothing is deleted here; `unused_folders`
lists the folders eligible for cleanup.
"""

import dataclasses
import json
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from kinfold.operators.increments import filter_keys_in_batch, exclude_keys_in_batch
from kinfold.storage import files
from kinfold.storage.scratch import stage

# Parquet uses dictionary encoding until the dictionary exceeds its limit (default 1 MB per column).
# IDs, emails and timestamps fill it with no benefit; statuses, names and locations need far less.
WRITE_OPTIONS = {"parquet.dictionary.page.size": str(64 * 1024)}

_WRITE_ID_COLUMN = "write_id"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclasses.dataclass(frozen=True)
class TableLayout:
    """Physical layout: partitioned by `partition_by`, with files split and sorted by `cluster_by`.

    Set `gathered` to rebalance data that spans many partitions, so tasks do not each write a small
    file to every partition. Spark still splits skewed partitions across multiple tasks.
    """

    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    gathered: bool = False

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition and sort for writing. The row hash spreads skewed keys across tasks."""
        if not self.cluster_by:
            return df.hint("rebalance", *self.partition_by) if self.gathered else df
        sort_cols = [*self.partition_by, *self.cluster_by]
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        repartitioned_df = df.repartitionByRange(
            num_partitions, *sort_cols, xxhash64(*df.columns)
        )
        return repartitioned_df.sortWithinPartitions(*sort_cols)


@dataclasses.dataclass(frozen=True)
class Version:
    """A table snapshot. `writes` lists its data folders: whole writes or individual partitions."""

    number: int
    label: str | None
    schema: dict
    layout: dict
    writes: Sequence[str]


@dataclasses.dataclass(frozen=True)
class Table:
    """A single-writer Parquet table. Each write's label identifies its producer."""

    spark: SparkSession
    path: str

    def version(self, version_number: int | None = None) -> Version | None:
        """Return the given version (default: current), or None if nothing has been committed."""
        if version_number is None:
            latest_manifest = files.last_name(
                self.spark, f"{self.path}/_versions/*.json"
            )
            if latest_manifest is None:
                return None
            version_number = int(latest_manifest.removesuffix(".json"))
        return Version(
            **json.loads(files.read_text(self.spark, self._pointer(version_number)))
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version() is not None

    def label(self) -> str | None:
        """Return the current version's label, if any."""
        current = self.version()
        return current and current.label

    def next_number(self) -> int:
        """Return the version number for the next write."""
        current = self.version()
        return current.number + 1 if current else 1

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read the table at the given version (default: current)."""
        version = self.version(version_number)
        if version is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._scan(version.writes, version.schema)

    def written_after(self, label: str | None) -> DataFrame:
        """Read rows written since the last version with this label, or all rows if none has it."""
        current = baseline = self.version()
        while label and baseline.label != label and baseline.number > 1:
            baseline = self.version(baseline.number - 1)
        seen = set(baseline.writes) if label and baseline.label == label else set()
        return self._scan(
            [name for name in current.writes if name not in seen], current.schema
        )

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        layout: TableLayout = TableLayout(),
        *,
        keep_if_empty: bool = False,
    ) -> None:
        """Overwrite the table with `df`.

        With `keep_if_empty`, an empty input keeps the existing rows and only updates the label.
        """
        new_version = self._write(df, label, layout)
        if (
            keep_if_empty
            and self.exists()
            and self._scan(new_version.writes, new_version.schema).isEmpty()
        ):
            self.relabel(label)
        else:
            self._commit(new_version)

    def append(
        self,
        df: DataFrame,
        label: str | None = None,
        layout: TableLayout = TableLayout(),
    ) -> None:
        """Append `df`. New columns are added to the schema and are null in existing rows."""
        current = self.version()
        new_version = self._write(df, label, layout)
        self._commit(
            _merge_versions(current, current.writes, new_version)
            if current
            else new_version
        )

    def merge(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        label: str | None = None,
        layout: TableLayout = TableLayout(),
    ) -> None:
        """Upsert `df`, replacing all existing rows with a matching key (null-safe).

        Only affected partitions are rewritten. An unpartitioned table is treated as a single
        partition.
        """
        current = self.version()
        if current is None:
            self.replace(df, label, layout)
            return
        batch_df = stage(df, "merge")
        partition_cols = list(layout.partition_by)
        matched_df = filter_keys_in_batch(self.read(), batch_df, key_cols)
        affected_partitions = {
            "/".join(map(_format_partition_name, partition_cols, values))
            for values in batch_df.select(partition_cols)
            .union(matched_df.select(partition_cols))
            .distinct()
            .collect()
        }
        to_rewrite, to_retain = [], []
        for folder in self._partitions(current.writes, len(partition_cols)):
            (
                to_rewrite
                if unquote(folder.partition("/")[2]) in affected_partitions
                else to_retain
            ).append(folder)
        unmatched_df = exclude_keys_in_batch(
            self._scan(to_rewrite, current.schema), batch_df, key_cols
        )
        new_version = self._write(
            unmatched_df.unionByName(batch_df, allowMissingColumns=True), label, layout
        )
        self._commit(_merge_versions(current, to_retain, new_version))

    def relabel(self, label: str | None) -> None:
        """Commit a new version with the same data and the given label."""
        current = self.version()
        self._commit(
            dataclasses.replace(current, number=current.number + 1, label=label)
        )

    def compact(self) -> None:
        """Compact the table into a single write. For maintenance only; loads never call this."""
        df, current = self.read(), self.version()
        self.replace(df, current.label, TableLayout(**current.layout))

    def unused_folders(self) -> list[str]:
        """List folders unreferenced by the current version: replaced data and incomplete writes."""
        current = self.version()
        referenced = set(current.writes) if current else set()
        partly_referenced = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        write_folders = [
            name
            for name in files.list_names(self.spark, self.path)
            if name not in partly_referenced
        ]
        depth = len(current.layout["partition_by"]) if current else 0
        folders = write_folders + self._partitions(sorted(partly_referenced), depth)
        return [
            f"{self.path}/{folder}" for folder in folders if folder not in referenced
        ]

    def _partitions(self, folders: Sequence[str], depth: int) -> list[str]:
        """Expand write folders into their leaf partition folders."""
        partitions = []
        for folder in folders:
            if folder.count("/") >= depth:
                partitions.append(folder)
            else:
                names = files.list_names(self.spark, f"{self.path}/{folder}")
                partitions += self._partitions(
                    [f"{folder}/{name}" for name in names], depth
                )
        return partitions

    def _write(self, df: DataFrame, label: str | None, layout: TableLayout) -> Version:
        version_number = self.next_number()
        folder = f"{_WRITE_ID_COLUMN}={version_number:08d}-{uuid.uuid4().hex[:8]}"
        writer = layout.arrange(df).write.partitionBy(*layout.partition_by)
        writer.options(**WRITE_OPTIONS).parquet(f"{self.path}/{folder}")
        return Version(
            version_number,
            label,
            df.schema.jsonValue(),
            dataclasses.asdict(layout),
            [folder],
        )

    def _scan(self, folders: Sequence[str], schema_json: dict) -> DataFrame:
        schema = StructType.fromJson(schema_json)
        reader = self.spark.read.schema(
            StructType([*schema, StructField(_WRITE_ID_COLUMN, StringType())])
        )
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (
            reader.option("basePath", self.path).parquet(*paths).select(*schema.names)
        )

    def _commit(self, version: Version) -> None:
        manifest = json.dumps(dataclasses.asdict(version))
        files.create_text(self.spark, self._pointer(version.number), manifest)

    def _pointer(self, version_number: int) -> str:
        return f"{self.path}/_versions/{version_number:08d}.json"


def _merge_versions(
    current: Version, retained_folders: Sequence[str], new_version: Version
) -> Version:
    old_schema = StructType.fromJson(current.schema)
    new_fields = [
        field
        for field in StructType.fromJson(new_version.schema)
        if field.name not in old_schema.names
    ]
    schema = StructType([*old_schema, *new_fields]).jsonValue()
    return dataclasses.replace(
        new_version, schema=schema, writes=[*retained_folders, *new_version.writes]
    )


def _format_partition_name(column: str, value: object) -> str:
    """Return Spark's unescaped partition folder name for a date, integer or string value."""
    return f"{column}={_NULL_PARTITION if value in (None, '') else value}"
