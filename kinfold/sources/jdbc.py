"""Full-table JDBC reads from source databases."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

FETCH_SIZE = 100_000


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    properties: Mapping[str, str] | None = None,
    num_partitions: int = 16,
) -> DataFrame:
    """Read a full table over parallel connections, range-partitioned on a numeric or date column.

    The bounds are computed in the database. The outermost partitions are open-ended and cover
    nulls, so no rows are missed if the table changes after the bounds query. Pass credentials in
    `properties`.
    """
    options = {"url": url, "fetchsize": str(FETCH_SIZE), **(properties or {})}
    bounds_query = f"SELECT MIN({partition_column}) AS low, MAX({partition_column}) AS high FROM {table}"
    lower_bound, upper_bound = (
        spark.read.format("jdbc").load(query=bounds_query, **options).first()
    )
    if lower_bound is not None:
        options |= {
            "partitionColumn": partition_column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(num_partitions),
        }
    return spark.read.format("jdbc").load(dbtable=table, **options)
