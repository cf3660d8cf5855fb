"""Data quality checks. Each aggregates to one row, so any number can run as a single query."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from kinfold.operators.frames import union_all

ReadTable = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Check:
    """Base class for a data quality check on a single table column."""

    test_name: ClassVar[str]
    table: str
    column: str

    def measure(self, read_table: ReadTable) -> DataFrame:
        """Return one row with the table's row count and the failure count."""
        raise NotImplementedError

    def _values(self, read_table: ReadTable) -> DataFrame:
        return read_table(self.table).select(col(self.column).alias("value"))


@dataclass(frozen=True)
class NotNull(Check):
    """Counts one failure per row with a null value."""

    test_name = "not_null"

    def measure(self, read_table: ReadTable) -> DataFrame:
        return self._values(read_table).selectExpr(
            "count(*)", "count(*) - count(value)"
        )


@dataclass(frozen=True)
class Unique(Check):
    """Counts one failure per non-null value that occurs in more than one row."""

    test_name = "unique"

    def measure(self, read_table: ReadTable) -> DataFrame:
        value_counts = (
            self._values(read_table).groupBy("value").agg(count("*").alias("rows"))
        )
        return value_counts.selectExpr(
            "sum(rows)", "count_if(rows > 1 AND value IS NOT NULL)"
        )


@dataclass(frozen=True)
class Relationship(Check):
    """Counts one failure per row whose non-null key is not in the same column of `parent`."""

    test_name = "relationship"
    parent: str

    def measure(self, read_table: ReadTable) -> DataFrame:
        child_keys = self._values(read_table).selectExpr("value", "true AS is_child")
        parent_keys = read_table(self.parent).selectExpr(self.column, "false")
        key_counts = (
            child_keys.union(parent_keys)
            .groupBy("value")
            .agg(
                count_if("is_child").alias("rows"), F.min("is_child").alias("is_orphan")
            )
        )
        return key_counts.selectExpr(
            "sum(rows)", "sum(IF(is_orphan AND value IS NOT NULL, rows, 0))"
        )


@dataclass(frozen=True)
class Freshness(Check):
    """Counts a single failure if no row has a timestamp at or after `since`."""

    test_name = "freshness"
    since: datetime

    def measure(self, read_table: ReadTable) -> DataFrame:
        recent_count = count_if(col("value") >= self.since)
        return self._values(read_table).agg(
            count("*"), (recent_count == 0).cast("bigint")
        )


def run_checks(checks: Iterable[Check], read_table: ReadTable) -> DataFrame:
    """Return one result row per check, passed or failed. `read_table` loads a table by name."""
    return union_all(
        check.measure(read_table)
        .toDF("rows_checked", "failures")
        .selectExpr(
            f"'{check.table}' AS model",
            f"'{check.column}' AS column_name",
            f"'{check.test_name}' AS test_name",
            "coalesce(rows_checked, 0) AS rows_checked",
            "coalesce(failures, 0) AS failures",
        )
        for check in checks
    ).withColumn("passed", col("failures") == 0)
