"""Parse JSON string columns and API feed payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    regexp_replace,
    transform,
)

from kinfold.functions import ColumnOrName
from kinfold.operators.frames import with_non_inlined_column

FETCH_ORDER = ("fetched_at", "fetch_id")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# From the previous match, group 1 skips strings and other non-decimals; group 2 is the next decimal.
_NEXT_DECIMAL_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE])|[^"\d-]++)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"
)
_DECIMAL_MARKER = chr(0xFDD0)  # Unicode noncharacter reserved for internal use.


def with_json_object(
    df: DataFrame, json_col: str, fields_ddl: str, name: str
) -> DataFrame:
    """Parse a JSON column into the struct column `name`, which is null unless it is a valid object.

    A field with an unexpected type becomes null without affecting the other fields.
    """
    # from_json ignores trailing content after the first value. Append a sentinel field, which is
    # only parsed if the input is exactly one complete value.
    wrapped = concat(lit('{"body":'), json_col, lit(',"complete":true}'))
    parsed = from_json(
        wrapped, f"body struct<{fields_ddl}>, complete boolean", _STRICT_JSON_OPTIONS
    )
    body = expr(f"IF({name}.complete, {name}.body, NULL)")
    return with_non_inlined_column(df, name, parsed).withColumn(name, body)


def parse_json_array(json_col: ColumnOrName, fields_ddl: str) -> Column:
    """Parse a JSON array into an array of structs with the given fields.

    A single invalid element makes from_json reject the array, so fall back to per-element parsing.
    """
    parsed_elements = transform(
        from_json(json_col, "array<string>"),
        lambda element: from_json(element, f"struct<{fields_ddl}>"),
    )
    return coalesce(
        from_json(json_col, f"array<struct<{fields_ddl}>>"), parsed_elements
    )


def quote_decimals(json_col: ColumnOrName) -> Column:
    """Convert JSON numbers with a fraction or exponent to marker-delimited strings.

    Spark parses them as doubles, which loses precision and turns 12500000.5 into 1.25000005E7.
    """
    return regexp_replace(
        json_col, _NEXT_DECIMAL_PATTERN, f'$1"{_DECIMAL_MARKER}$2{_DECIMAL_MARKER}"'
    )


def unquote_decimals(column: ColumnOrName) -> Column:
    """Restore the original number literals in a value parsed from `quote_decimals` output."""
    return regexp_replace(
        column, f'"?{_DECIMAL_MARKER}([^{_DECIMAL_MARKER}]*){_DECIMAL_MARKER}"?', "$1"
    )


def parse_feed_payloads(
    api_payloads: DataFrame, feed: str, fields_ddl: str
) -> DataFrame:
    """Parse a feed's payloads into a `body` struct, dropping any that are not valid JSON objects."""
    feed_df = api_payloads.filter(col("feed") == feed)
    return with_json_object(feed_df, "payload", fields_ddl, "body").filter(
        "body IS NOT NULL"
    )
