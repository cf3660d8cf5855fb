"""Functions for nested key-value arrays and delimited strings."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    collect_set,
    greatest,
    size,
    sort_array,
    split,
    when,
)

from kinfold.functions import ColumnOrName
from kinfold.functions.rules import to_sql_literals

SEPARATOR = ", "


def meta_values(key: str) -> Column:
    """Return all values for a key in the `meta` array."""
    return F.expr(
        f"filter(meta, entry -> entry.meta_key = {to_sql_literals([key])}).meta_value"
    )


def meta_value(key: str) -> Column:
    """Return the maximum value for a key in the `meta` array.

    The array is nested in the parent row, so this pivot needs neither an explode nor a shuffle.
    """
    return _max_value_for_key(key, "meta", "meta_key", "meta_value")


def attribute_value(*names: str) -> Column:
    """Return the maximum value across the given names in the `attributes` array."""
    max_values = [
        _max_value_for_key(n, "attributes", "attribute_name", "attribute_value")
        for n in names
    ]
    return reduce(greatest, max_values)


def sorted_set(values: ColumnOrName) -> Column:
    """Deduplicate an array, drop nulls and sort ascending; empty for a null array."""
    return coalesce(sort_array(array_distinct(array_compact(values))), array())


def join_sorted(values: ColumnOrName) -> Column:
    """Sort an array and join it into a comma-separated string; null if it is empty."""
    return when(size(values) > 0, array_join(sort_array(values), SEPARATOR))


def string_agg_distinct(value: ColumnOrName) -> Column:
    """Aggregate distinct non-null values into a sorted, comma-separated string; null if none."""
    return join_sorted(collect_set(value))


def split_list_string(text: ColumnOrName) -> Column:
    """Split a string delimited by `SEPARATOR` into an array."""
    return split(text, SEPARATOR)


def _max_value_for_key(
    key: str, array_col: str, key_field: str, value_field: str
) -> Column:
    """Return the maximum value for a key in an array of key-value structs.

    Spark interprets lambdas element by element, so `filter` is only used for duplicate keys.
    """
    keys_expr = f"{array_col}.{key_field}"
    key_literal = to_sql_literals([key])
    first_pos, reverse_pos = (
        f"array_position({expr}, {key_literal})"
        for expr in (keys_expr, f"reverse({keys_expr})")
    )
    single_value = f"element_at({array_col}, int({first_pos})).{value_field}"
    matching_values = (
        f"filter({array_col}, entry -> entry.{key_field} = {key_literal}).{value_field}"
    )
    return F.expr(
        f"CASE WHEN {first_pos} = 0 THEN NULL WHEN {first_pos} + {reverse_pos} > size({array_col}) THEN {single_value}"
        f" ELSE array_max({matching_values}) END"
    )
