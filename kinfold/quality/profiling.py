"""Exploratory profiling for feeds with an unknown schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, desc, explode

from kinfold.operators.frames import union_all
from kinfold.sources.payloads import FETCH_ORDER, parse_feed_payloads
from kinfold.storage.scratch import stage

_EMPTY_JSON_VALUES = """('null', '""', '[]', '{}')"""
# Key-value entries with JSON-encoded values. VARIANT rejects duplicate object keys at any depth,
# so those payloads fall back to map<string, string>, which tolerates them.
_ENTRIES = """
    coalesce(
        map_entries(transform_values(
            try_variant_get(try_parse_json(payload), '$', 'map<string, variant>'),
            (key, value) -> to_json(value))),
        map_entries(from_json(payload, 'map<string, string>')))
"""
_POPULATED_KEYS = f"filter(entries, entry -> entry.value != '' AND entry.value NOT IN {_EMPTY_JSON_VALUES}).key"


def profile_fields(
    api_payloads: DataFrame, feed: str, nested: str, top_n: int = 40
) -> DataFrame:
    """Count the feed's payloads per populated top-level field and per key of the `nested` object.

    Top-level fields are limited to the `top_n` most frequently populated.
    """
    nested_expr = (
        f"try_element_at(filter(entries, entry -> entry.key = '{nested}'), -1).value"
    )
    scopes_expr = f"map('total', array(''), 'field', {_POPULATED_KEYS}, '{nested}', json_object_keys({nested_expr}))"
    counts = stage(
        parse_feed_payloads(api_payloads, feed, "id: string")
        .selectExpr(f"{_ENTRIES} AS entries")
        .selectExpr(f"explode({scopes_expr}) AS (scope, names)")
        .select("scope", explode(array_distinct("names")).alias("field_name"))
        .groupBy("scope", "field_name")
        .agg(count("*").alias("payloads")),
        "profile",
    )
    total = counts.filter("scope = 'total'").agg(F.max("payloads")).scalar()
    top_fields = (
        counts.filter("scope = 'field'")
        .orderBy(desc("payloads"), "field_name")
        .limit(top_n)
    )
    return top_fields.union(counts.filter(col("scope") == nested)).withColumn(
        "total", total
    )


def sample_payloads(
    api_payloads: DataFrame, feed: str, field: str, sample_size: int = 10
) -> DataFrame:
    """Return a field's latest non-empty values and the latest full payload for manual review."""
    parsed_df = parse_feed_payloads(api_payloads, feed, f"{field}: string")
    newest_first = [desc(column) for column in FETCH_ORDER]
    latest_values = (
        parsed_df.filter(f"body.{field} != ''").orderBy(newest_first).limit(sample_size)
    )
    latest_payload = parsed_df.orderBy(newest_first).limit(1)
    return union_all(
        [
            latest_values.selectExpr(
                f"'{field}' AS sample_of", f"body.{field} AS text"
            ),
            latest_payload.selectExpr("'payload' AS sample_of", "payload AS text"),
        ]
    )
