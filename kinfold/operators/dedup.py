"""Deduplicate DataFrames to one row per key.

These functions use aggregations instead of windows. Partial aggregation reduces each task's rows
to one per key before the shuffle, so a skewed key costs no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, max_by, min_by, struct, unix_micros

from kinfold.functions import ColumnOrName


def dedup_by_max(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the row with the largest `order_by` tuple for each key. Nulls sort lowest."""
    return _deduplicate(df, key, order_by, max_by)


def dedup_by_min(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the row with the smallest `order_by` tuple for each key. Nulls sort lowest."""
    return _deduplicate(df, key, order_by, min_by)


def dedup_by_latest(
    df: DataFrame, key: Sequence[str], ts_col: str, tiebreaker: str
) -> DataFrame:
    """Keep the latest row per key, null timestamps last. Break ties by smallest `tiebreaker`."""
    return dedup_by_min(df, key, [isnull(ts_col), -unix_micros(ts_col), tiebreaker])


def _deduplicate(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    columns = df.columns
    values = struct(*[name for name in columns if name not in key])
    deduped = df.groupBy(*key).agg(agg_fn(values, struct(*order_by)).alias("_row"))
    return deduped.select(
        *[name if name in key else f"_row.{name}" for name in columns]
    )
