"""Storage layout for a warehouse's tables, quality check results and outboxes."""

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from kinfold.activation.outbox import Outbox
from kinfold.plans.catalog import MODELS
from kinfold.storage.table import Table


@dataclass(frozen=True)
class Warehouse:
    """A warehouse rooted at `folder`. Model tables are stored at <folder>/<layer>/<model>."""

    spark: SparkSession
    folder: str

    def path(self, *parts: str) -> str:
        """Return a path under the warehouse root."""
        return "/".join([self.folder.rstrip("/"), *parts])

    def table(self, name: str, layer: str | None = None) -> Table:
        """Return a model's table or, if `layer` is given, a job-managed table in that layer."""
        layer = layer or MODELS[name].layer
        if layer is None:
            raise ValueError(f"{name} is an intermediate step and has no table")
        return Table(self.spark, self.path(layer, name))

    def read(self, name: str) -> DataFrame:
        """Read a persisted model."""
        return self.table(name).read()

    def test_results(self) -> Table:
        """Return the table holding the latest quality check results for the persisted models."""
        return self.table("model_tests", "quality")

    def new_export(self, name: str) -> str:
        """Return a unique directory path for an export run. Paths sort chronologically."""
        timestamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%fZ")
        return self.path("exports", name, f"{timestamp}-{uuid.uuid4().hex[:6]}")

    def outbox(self, destination: str) -> Outbox:
        """Return the outbox for an activation destination."""
        return Outbox(self.spark, self.path("activation"), destination)
