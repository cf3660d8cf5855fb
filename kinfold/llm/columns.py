"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    lit,
    regexp_count,
    regexp_extract_all,
    transform,
)

from kinfold.functions import ColumnOrName

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Return the text, replacing null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column) -> Column:
    """Split a text into an array of words, preserving their order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: ColumnOrName = "text") -> Column:
    """Return the number of words in a text, or 0 if it is null."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark does not eliminate common subexpressions inside higher-order array functions. Without
    this, a sorted array indexed in a lambda would be sorted again for every element.
    """
    return transform(array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, replacing columns with the same names.

    The struct is passed through a generator so that downstream filters do not recompute it.
    """
    temp_name = unique_column_name(df, "fields")
    exploded = df.withColumn(temp_name, explode_outer(array(struct)))
    field_names = exploded.schema[temp_name].dataType.names
    return exploded.withColumns(
        {field: col(temp_name)[field] for field in field_names}
    ).drop(temp_name)
