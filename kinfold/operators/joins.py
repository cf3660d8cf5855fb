"""Many-to-one and one-to-one join helpers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import equal_null, isnull, struct, when, xxhash64


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    *key: str,
    how: str = "left",
    spread_by: str | None = None,
) -> DataFrame:
    """Join `df` many-to-one to a lookup table on `key`. Null keys never match.

    No join hint is used, so Spark broadcasts the lookup table only if its runtime size allows.
    Otherwise adaptive query execution (AQE) splits the partitions of skewed keys, such as a shared
    front-desk address, across tasks. That requires both sides to come directly from a shuffle,
    which is not the case if `lookup_df` was just aggregated by the same key. A null-safe comparison
    is hashed differently from a grouping, so it always forces the shuffles that AQE needs.

    AQE only splits partitions of hundreds of megabytes. If many rows have a null key, set
    `spread_by` to a salt column, such as their id, to distribute them over all partitions up front.
    """
    if how in ("inner", "left_semi"):
        df = df.dropna(subset=list(key))
    key_aliases = {name: f"_lookup_{name}" for name in key}
    right_df = lookup_df.dropna(subset=list(key)).withColumnsRenamed(key_aliases)
    join_conditions = [equal_null(name, alias) for name, alias in key_aliases.items()]
    if spread_by:
        # Both sides are 0 for non-null keys, so the salt changes partitioning but not the result.
        salt = when(isnull(key[0]), xxhash64(spread_by)).otherwise(0)
        join_conditions.append(salt == isnull(key_aliases[key[0]]).cast("bigint"))
    return df.join(right_df, join_conditions, how).drop(*key_aliases.values())


def join_one_to_one(df: DataFrame, key: str, *others: DataFrame) -> DataFrame:
    """Left join `others` to `df`. Every input must have at most one row per key.

    The other inputs grow with `df`, so they are sort-merge joined and never broadcast, however
    small their compressed files are. All the joins then share one partitioning and sort order.

    Each join copies the accumulated row column by column. For chained joins, each input is
    therefore packed into a struct, which is copied as a unit, and the widest is joined last. Spark
    still prunes unused fields.
    """
    if len(others) < 2:
        return _merge_join_all(key, df, *others)
    packed, output_cols = [], []
    for index, input_df in enumerate((df, *others)):
        struct_col, columns = f"_attached_{index}", input_df.columns
        values = struct(*[name for name in columns if name != key])
        packed.append(input_df.select(key, values.alias(struct_col)))
        output_cols += [f"{struct_col}.{name}" for name in columns if name != key]
    output_cols.insert(df.columns.index(key), key)
    by_width = sorted(
        zip(others, packed[1:], strict=True), key=lambda pair: len(pair[0].columns)
    )
    return _merge_join_all(key, packed[0], *[other for _, other in by_width]).select(
        output_cols
    )


def _merge_join_all(key: str, df: DataFrame, *others: DataFrame) -> DataFrame:
    for other in others:
        df = df.join(other.hint("merge"), key, "left")
    return df
