"""Helpers for creating, combining and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the plan with no Python task."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns and cast them to its types, filling missing ones with null."""
    return df.select(*_cast_to_schema(df, schema))


def with_children(
    parents: DataFrame,
    children: DataFrame,
    key: Sequence[str],
    name: str,
    child_schema: StructType,
) -> DataFrame:
    """Add each parent's child rows as a sorted array of structs, or null if it has none."""
    child_array = sort_array(
        collect_list(struct(*_cast_to_schema(children, child_schema)))
    )
    return parents.join(
        children.groupBy(*key).agg(child_array.alias(name)), list(key), "left"
    )


def with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    The optimizer inlines a regular column's expression into every filter that references it, which
    would parse the same JSON or CSV record repeatedly. It never inlines through a generator.
    """
    return df.withColumn(name, explode(array(value)))


def explode_breakdowns(
    df: DataFrame, group_col: str, labels: Mapping[str, Column], *keep_cols: str
) -> DataFrame:
    """Repeat each row once per breakdown, with its name in `group_col` and its value in `label`.

    Grouping the result by both columns computes all breakdowns in one scan and one shuffle.
    """
    breakdowns = [
        struct(lit(name).alias(group_col), label.cast("string").alias("label"))
        for name, label in labels.items()
    ]
    return df.select(inline(array(*breakdowns)), *keep_cols)


def row_counts(dfs: Mapping[tuple[str, ...], DataFrame], *key_cols: str) -> DataFrame:
    """Return one row per DataFrame, with its mapping key in `key_cols` and its `row_count`."""
    return union_all(
        df.agg(*map(lit, key), count("*")).toDF(*key_cols, "row_count")
        for key, df in dfs.items()
    )


def _cast_to_schema(df: DataFrame, schema: StructType) -> list[Column]:
    columns = {name: col(name) for name in df.columns}
    return [
        columns.get(f.name, lit(None)).cast(f.dataType).alias(f.name) for f in schema
    ]
