"""Compare an incremental batch with a much larger target table.

Spark can only broadcast the right side of a left join, which here would be the target. The target
is therefore first filtered to the batch's keys with a semi-join. If the batch is small at runtime,
its keys are broadcast and the target is never shuffled. The key range is pushed down to the scan to
prune partitions and row groups. Key comparisons are null-safe. The batch is read more than once,
so stage it if it is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, isnull, lit, struct

from kinfold.operators.joins import lookup


def filter_keys_in_batch(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key is in the batch."""
    bounds_template = (
        "struct(min({0}) AS low, max({0}) AS high, any({0} IS NULL) AS gaps) AS {0}"
    )
    key_bounds = batch.selectExpr(*map(bounds_template.format, key))
    for name, bounds in key_bounds.toArrow().to_pylist()[0].items():
        in_range = col(name).between(lit(bounds["low"]), lit(bounds["high"]))
        target = target.filter(in_range | isnull(name) if bounds["gaps"] else in_range)
    return _filter_by_batch_keys(target, batch, key, "left_semi")


def exclude_keys_in_batch(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key is not in the batch."""
    return _filter_by_batch_keys(target, batch, key, "left_anti")


def filter_new_rows(batch: DataFrame, target: DataFrame, *key: str) -> DataFrame:
    """Return the batch rows whose key is not in the target."""
    return (
        _with_stored_values(batch, target, key, key)
        .filter("_stored IS NULL")
        .select(batch.columns)
    )


def filter_new_or_updated_rows(
    batch: DataFrame, target: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the batch rows with a new key or a larger `order_by` tuple than the target row."""
    is_newer = isnull("_stored") | (struct(*order_by) > col("_stored"))
    return (
        _with_stored_values(batch, target, key, order_by)
        .filter(is_newer)
        .select(batch.columns)
    )


def merge_changed_flags(
    batch: DataFrame, target: DataFrame, key: Sequence[str], flags: Sequence[str]
) -> DataFrame:
    """OR the batch's flags with the target's and return the rows that are new or changed."""
    merged = _with_stored_values(batch, target, key, flags).withColumns(
        {flag: greatest(flag, f"_stored.{flag}") for flag in flags}
    )
    return merged.filter(~struct(*flags).eqNullSafe(col("_stored"))).select(
        batch.columns
    )


def _with_stored_values(
    batch: DataFrame, target: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add the matching target row's values as the struct `_stored`. Target keys must be unique."""
    existing = filter_keys_in_batch(target, batch, key).select(
        struct(*key).alias("_key"), struct(*value_cols).alias("_stored")
    )
    return _with_join_key(batch, key).join(existing, "_key", "left")


def _filter_by_batch_keys(
    target: DataFrame, batch: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    batch_keys = batch.select(struct(*key).alias("_key")).distinct()
    return lookup(_with_join_key(target, key), batch_keys, "_key", how=how).drop("_key")


def _with_join_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.withColumn("_key", struct(*key))
