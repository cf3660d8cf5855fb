"""Build small inputs, and compare results regardless of row order."""

import json
import math
import traceback
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinfold.operators.frames import create_local_dataframe
from kinfold.sources.tables import SCHEMAS
from kinfold.storage.table import Table, Version
from tests import expected


def parse_utc(text: str) -> datetime:
    """A UTC moment."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_meta(**values: str | None) -> list[dict]:
    """The meta list of an account or a post."""
    return [{"meta_key": key, "meta_value": value} for key, value in values.items()]


def make_attributes(**values: str | None) -> list[dict]:
    """The attribute list of a person in the mail tool."""
    return [
        {"attribute_name": name, "attribute_value": value}
        for name, value in values.items()
    ]


def payload(fetch_id: int, feed: str, fetched: str, body: dict | str | None) -> dict:
    """A row of api_payloads."""
    text = json.dumps(body) if isinstance(body, dict) else body
    return {
        "fetch_id": fetch_id,
        "feed": feed,
        "fetched_at": parse_utc(fetched),
        "payload": text,
    }


def make_crm_contact(
    fetch_id: int, fetched: str, modified: str | None, **properties: str
) -> dict:
    """A row of api_payloads with a version of a CRM contact, by default the one with id 1."""
    described = {"hs_object_id": "1", "lastmodifieddate": modified, **properties}
    return payload(fetch_id, "crm_contacts", fetched, {"properties": described})


def make_export_file(
    file_id: int,
    kind: str,
    text: str | None,
    received="2026-01-01",
    store: str | None = None,
) -> dict:
    """A row of export_files."""
    return {
        "file_id": file_id,
        "file_kind": kind,
        "source_store": store,
        "file_name": f"{kind}-{file_id}.csv",
        "received_at": parse_utc(received),
        "csv_text": text,
    }


def create_raw_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Rows of a raw table; columns that they leave out are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def create_raw_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Rows of a raw table, as a DataFrame."""
    return spark.createDataFrame(create_raw_arrow_table(name, rows))


def write_input(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write an input folder with the given rows; the other raw tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_raw_arrow_table(name, tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """The rows as tuples, in a fixed order; timestamps are in UTC."""
    if columns:
        result = result.select(list(columns))
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows,
        key=lambda row: [(value is not None, _to_sortable(value)) for value in row],
    )


def apply_column_function(
    spark: SparkSession, function: Callable[[Column], Column], texts: Iterable
) -> dict:
    """What a column function makes of each text."""
    inputs = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(
        collect_sorted_rows(
            inputs.select("text", function(col("text")).alias("result"))
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, wanted: DataFrame | pa.Table
) -> None:
    """Fail unless both have the same columns, types and rows; floats need only be close."""
    actual, wanted = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, wanted)
    )
    assert _describe_schema(actual) == _describe_schema(wanted)
    for got, want in zip(
        collect_sorted_rows(actual), collect_sorted_rows(wanted), strict=False
    ):
        assert got == want or all(map(_close, got, want)), f"\n got {got}\nwant {want}"
    assert actual.num_rows == wanted.num_rows


def edit_distance(left: str, right: str) -> int:
    """The Levenshtein distance, computed the plain way."""
    costs = list(range(len(right) + 1))
    for row, a in enumerate(left, 1):
        above, costs = costs, [row]
        for column, b in enumerate(right):
            costs.append(
                min(above[column] + (a != b), above[column + 1] + 1, costs[column] + 1)
            )
    return costs[-1]


class Stopped(Exception):
    """Stands for a job being killed."""


@contextmanager
def stopped_at(table_name: str, write_no: int = 1) -> Iterator[None]:
    """Run a block that is killed just before its n-th write to a table takes effect."""
    commit, writes = Table._commit, count(1)

    def stop_or_commit(table: Table, version: Version) -> None:
        if table.path.endswith(f"/{table_name}") and next(writes) >= write_no:
            raise Stopped(table_name)
        commit(table, version)

    with mock.patch.object(Table, "_commit", stop_or_commit), pytest.raises(
        Exception
    ) as ended:
        yield
    assert Stopped.__name__ in "".join(traceback.format_exception(ended.value))


def get_executed_plan(rows: DataFrame) -> str:
    """The physical plan as it really ran."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class SqlResults:
    """The results stated in SQL for one input folder, each computed once by DuckDB."""

    def __init__(self, input_dir: str, only: Mapping[str, str] | None = None):
        self.database = duckdb.connect()
        self._built = set()
        for name in SCHEMAS:
            rows = self.database.read_parquet(f"{input_dir}/{name}.parquet")
            rows.filter((only or {}).get(name, "true")).create_view(name)

    def __getitem__(self, name: str) -> pa.Table:
        for step in expected.resolve_lineage(name):
            if step not in self._built:
                self.database.execute(f"CREATE TABLE {step} AS {expected.select(step)}")
                self._built.add(step)
        return self.database.table(name).to_arrow_table()


def _to_sortable(value: object) -> object:
    if isinstance(value, float):
        return round(value, 6)
    return repr(value) if isinstance(value, list | dict) else value


def _close(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want


def _describe_schema(table: pa.Table) -> list[tuple[str, str]]:
    def kind(of: pa.DataType) -> str:
        if pa.types.is_list(of):
            return f"list of {kind(of.value_type)}"
        return "timestamp" if pa.types.is_timestamp(of) else str(of)

    return [(column.name, kind(column.type)) for column in table.schema]
