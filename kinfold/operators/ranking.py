"""Top-N ranking and dense surrogate keys without sorting a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from kinfold.functions import ColumnOrName
from kinfold.storage.scratch import stage


def top_rows(
    df: DataFrame, order: Sequence[ColumnOrName], n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows in the given order, numbered from 1 in `rank_col`.

    Each task keeps only its local top rows, and the window processes at most `n` rows.
    """
    top_df = df.orderBy(*order).limit(n)
    return top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_rows_per_group(
    df: DataFrame, group_col: str, order: Sequence[ColumnOrName], n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `rank_col`.

    Groups are first limited within each input partition, so even a skewed group shuffles at most
    `n` rows per partition to the task that ranks it. This holds for any `n`.
    """
    for partition_cols in ([group_col, spark_partition_id()], [group_col]):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        df = df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
    return df


def with_dense_key(df: DataFrame, order_by: str, name: str) -> DataFrame:
    """Add a gapless surrogate key starting at 1, ordered by the unique column `order_by`.

    Rows are range-partitioned, numbered within each partition and offset by the row count of the
    preceding partitions. They are staged so that counting and numbering see the same partitions.
    """
    sorted_df = df.orderBy(order_by).withColumns(
        {"_range": spark_partition_id(), "_position": monotonically_increasing_id()}
    )
    staged = stage(sorted_df, name)
    partition_stats = (
        staged.groupBy("_range").agg(F.min("_position"), count("*")).collect()
    )

    offsets, next_key = {}, 1
    for partition_id, first_position, row_count in sorted(partition_stats):
        offsets[partition_id] = next_key - first_position
        next_key += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    return staged.selectExpr(
        f"_position + array({offsets_sql})[_range] AS {name}", *df.columns
    )
