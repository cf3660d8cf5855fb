"""Audit columns that record the load time, source and run ID of each bronze row."""

import uuid
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from kinfold.storage.table import TableLayout

BY_LOAD_DAY = TableLayout(partition_by=("load_date",))


@dataclass(frozen=True)
class LoadRun:
    """A single ingestion run. Its timestamp is fixed so retried tasks write the same audit values."""

    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    def stamp(self, df: DataFrame, source: str | Column) -> DataFrame:
        """Add the audit columns. `source` is a source system name or a file name column."""
        return df.withColumns(
            {
                "load_source": lit(source),
                "load_id": lit(self.run_id),
                "loaded_at": lit(self.started_at),
                "load_date": lit(self.started_at.astimezone(UTC).date()),
            }
        )
