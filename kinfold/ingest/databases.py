"""Full-refresh ingestion of the user, form, research and shop databases."""

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, inline
from pyspark.sql.types import ArrayType, DataType, StructType

from kinfold.concurrency import run_concurrently
from kinfold.operators.frames import conform_to_schema, row_counts, with_children
from kinfold.storage.table import Table

FOLDER = "databases"
DATABASE_TABLES = (
    "site_users",
    "form_defs",
    "form_entries",
    "form_entry_meta",
    "company_master",
    "people_profiles",
)


def refresh_databases(
    spark: SparkSession,
    tables: Sequence[str],
    read: Callable[[str], DataFrame],
    bronze_dir: str,
) -> DataFrame:
    """Overwrite the bronze copy of each source table and return row counts per `bronze_table`.

    `read` loads a source table by name, from files or over JDBC.
    """
    extracts = {name: split_array_columns(name, read(name)) for name in tables}
    bronze_dfs = replace_tables(spark, extracts, bronze_dir)
    return row_counts({(name,): df for name, df in bronze_dfs.items()}, "bronze_table")


def split_array_columns(name: str, rows: DataFrame) -> dict[str, DataFrame]:
    """Split a table into a parent without array columns and one child table per array column.

    Child tables include the parent key. Non-struct elements are exploded into a `value` column.
    """
    parent_key = rows.columns[0]
    tables = {name: rows.drop(*_get_array_element_types(rows.schema))}
    for column, element_type in _get_array_element_types(rows.schema).items():
        value_col = explode(column).alias("value")
        explode_expr = (
            inline(column) if isinstance(element_type, StructType) else value_col
        )
        tables[f"{name}__{column}"] = rows.select(parent_key, explode_expr)
    return tables


def as_raw_table(
    spark: SparkSession, bronze_dir: str, name: str, schema: StructType
) -> DataFrame | None:
    """Read a bronze table with its child tables nested as arrays, or return None if it is missing."""
    parent = Table(spark, f"{bronze_dir}/{name}")
    if not parent.exists():
        return None
    df, parent_key = parent.read(), schema.names[0]
    for column, element_type in _get_array_element_types(schema).items():
        if (child := Table(spark, f"{parent.path}__{column}")).exists():
            df = with_children(df, child.read(), [parent_key], column, element_type)
    return conform_to_schema(df, schema)


def extract_shop(shop_posts: DataFrame, bronze_dir: str) -> dict[str, DataFrame]:
    """Overwrite and return the bronze tables for orders, products and their child rows.

    The source table also contains blog posts and coupons, which are excluded.
    """
    orders_df = shop_posts.filter("post_type = 'shop_order'")
    products_df = shop_posts.filter("post_type IN ('product', 'product_variation')")
    extracts = {
        "orders": orders_df.drop("meta", "order_items"),
        "order_meta": orders_df.select("post_id", inline("meta")),
        "order_items": shop_posts.select("post_id", inline("order_items")),
        "products": products_df.drop("meta", "order_items"),
        "product_meta": products_df.select("post_id", inline("meta")),
    }
    return replace_tables(shop_posts.sparkSession, {"shop_posts": extracts}, bronze_dir)


def replace_tables(
    spark: SparkSession,
    extracts: Mapping[str, Mapping[str, DataFrame]],
    bronze_dir: str,
) -> dict[str, DataFrame]:
    """Overwrite the bronze tables extracted from each source and return their resulting contents.

    An entirely empty source usually indicates an upstream failure, so its existing tables are kept.
    Otherwise all its tables are overwritten, even with empty extracts, to avoid orphaned child
    rows. A failed table does not block the others; the job fails after they finish.
    """

    def refresh_source(source: str) -> dict[str, DataFrame]:
        tables = {
            name: Table(spark, f"{bronze_dir}/{name}") for name in extracts[source]
        }
        all_tables_exist = all(table.exists() for table in tables.values())
        if not (
            all_tables_exist and all(df.isEmpty() for df in extracts[source].values())
        ):
            run_concurrently(
                spark, lambda name: tables[name].replace(extracts[source][name]), tables
            )
        return {name: table.read() for name, table in tables.items()}

    return dict(ChainMap(*run_concurrently(spark, refresh_source, extracts)))


def _get_array_element_types(schema: StructType) -> dict[str, DataType]:
    return {
        c.name: c.dataType.elementType
        for c in schema
        if isinstance(c.dataType, ArrayType)
    }
