"""Skew-resistant lag, lead and look-ahead minimum over each key's history.

A regular window sorts all rows for a key in one task. Here, windows first run per key and minute.
Only one or two rows per minute feed the day-level window, and only one or two per day feed the
key-level window. Timestamps must be unique per key, so the time buckets bound the size of every
window, even if a third of all rows belong to one key on one day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    floor,
    lag,
    lead,
    least,
    lit,
    struct,
    unix_seconds,
    when,
)

# Sizes of the time buckets that partition the windows, in seconds. Each divides the next.
_TIME_BUCKET_SECONDS = (60, 86_400)


def with_previous(
    df: DataFrame, key: str, ts_col: str, value: Column, name: str
) -> DataFrame:
    """Add `value` from the key's previous row (lag), or null for its first row."""
    return _with_adjacent_value(df, key, ts_col, asc(ts_col), value, name)


def with_next(
    df: DataFrame, key: str, ts_col: str, value: Column, name: str
) -> DataFrame:
    """Add `value` from the key's next row (lead), or null for its last row."""
    return _with_adjacent_value(df, key, ts_col, desc(ts_col), value, name)


def with_min_following(
    df: DataFrame, key: str, ts_col: str, value: Column, name: str
) -> DataFrame:
    """Add the minimum `value` over the key's later rows, or null for its last row."""
    result = _min_following(
        df.withColumn("_value", value), key, ts_col, _TIME_BUCKET_SECONDS
    )
    return result.select(*df.columns, col("_later").alias(name))


def _min_following(
    df: DataFrame, key: str, ts_col: str, bucket_sizes: Sequence[int]
) -> DataFrame:
    def running_min(*partition_cols: str) -> Column:
        latest_first = Window.partitionBy(*partition_cols).orderBy(desc(ts_col))
        return F.min("_value").over(
            latest_first.rowsBetween(Window.unboundedPreceding, -1)
        )

    if not bucket_sizes:
        return df.withColumn("_later", running_min(key))
    bucketed = df.withColumn("_span", _time_bucket(ts_col, bucket_sizes[0]))
    bucket_mins = bucketed.groupBy(key, "_span").agg(
        F.min(ts_col).alias(ts_col), F.min("_value").alias("_value")
    )
    later_mins = _min_following(
        bucket_mins.drop("_span"), key, ts_col, bucket_sizes[1:]
    ).select(key, _time_bucket(ts_col, bucket_sizes[0]).alias("_span"), "_later")
    min_value = least(running_min(key, "_span"), "_later")
    return bucketed.join(later_mins, [key, "_span"]).select(
        *df.columns, min_value.alias("_later")
    )


def _with_adjacent_value(
    df: DataFrame, key: str, ts_col: str, order: Column, value: Column, name: str
) -> DataFrame:
    window = Window.partitionBy(key, "_group").orderBy(order)
    is_first = col("_opens")
    is_last = col("_closes")
    initial_state = {"_opens": True, "_closes": True, "_group": None, "_found": None}
    state_df = df.withColumns(
        {column: lit(initial) for column, initial in initial_state.items()}
    )
    for level, bucket in enumerate(
        [*(_time_bucket(ts_col, seconds) for seconds in _TIME_BUCKET_SECONDS), lit(0)]
    ):
        # Only the first and last rows of each group are promoted to the next, coarser level.
        parent_group = struct(
            lit(level).alias("level"), bucket.cast("long").alias("span")
        )
        group = when(is_first | is_last, parent_group).otherwise(col("_group"))
        state_df = state_df.withColumn("_group", group).withColumns(
            {
                "_found": when(is_first, lag(value).over(window)).otherwise(
                    col("_found")
                ),
                "_opens": is_first & lag(ts_col).over(window).isNull(),
                "_closes": is_last & lead(ts_col).over(window).isNull(),
            }
        )
    return state_df.select(*df.columns, col("_found").alias(name))


def _time_bucket(ts_col: str, seconds: int) -> Column:
    return floor(unix_seconds(ts_col) / seconds)
