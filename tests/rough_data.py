"""Generate a deliberately corrupted copy of an input directory as synthetic test data.

Randomly sets nullable values to null at any nesting depth, duplicates list elements and rows, and
introduces skew by turning one email address, one recipient and one CRM contact into hot keys.
"""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq

from kinfold.sources.tables import SCHEMAS
from tests.support import write_input

NON_NULL_COLUMNS = {
    "shop_posts": ("post_status", "post_type"),
    "form_entries": ("form_id", "status"),
    "form_entry_meta": ("entry_id", "form_id"),
    "mail_people": ("workspace",),
    "mail_deliveries": ("created_at", "workspace"),
    "mail_metrics": ("created_at", "exported_at", "metric", "workspace"),
    "api_payloads": ("feed", "fetched_at"),
    "export_files": ("file_kind", "file_name", "received_at"),
    "career_periods": ("kind", "person_uuid"),
    "company_records": ("kind",),
    "event_guests": ("event_date", "event_name"),
}
TABLES_ALLOWING_DUPLICATES = ("mail_people", "mail_deliveries", "mail_metrics")

# Maps each column to a (regex, hot key) substitution applied to about a third of its values.
HOT_KEYS = {
    "meta_value": (r"\S+@\S+", "desk@shared.invalid"),
    "internal_customer_id": (r".+", "busy"),
    "payload": (r'"hs_object_id":"\d+"', '"hs_object_id":"1"'),
}

_CORRUPTION_RATE = 0.03


def write_corrupted_copy(input_dir: str, output_dir: Path) -> str:
    """Write a corrupted copy of the input tables and return its path."""
    tables = {table_name: [] for table_name in SCHEMAS}
    for table_name, rows in tables.items():
        source_table = pq.read_table(f"{input_dir}/{table_name}.parquet")
        key_column = source_table.column_names[0]
        non_null_columns = (key_column, *NON_NULL_COLUMNS.get(table_name, ()))
        for row in source_table.to_pylist():
            # Seed by key so that duplicate rows are corrupted identically.
            rng = random.Random(f"{table_name} {row[key_column]}")
            for column in HOT_KEYS.keys() & row.keys():
                if row[column] and rng.random() < 1 / 3:
                    row[column] = re.sub(*HOT_KEYS[column], row[column])
            corrupted_row = row | {
                c: _corrupt_value(value, rng)
                for c, value in row.items()
                if c not in non_null_columns
            }
            rows += [corrupted_row] * (
                2
                if table_name in TABLES_ALLOWING_DUPLICATES
                and rng.random() < _CORRUPTION_RATE
                else 1
            )
    return write_input(output_dir, **tables)


def _corrupt_value(value: object, rng: random.Random) -> object:
    if rng.random() < _CORRUPTION_RATE:
        return None
    if isinstance(value, dict):
        return {
            field: _corrupt_value(field_value, rng)
            for field, field_value in value.items()
        }
    if isinstance(value, list):
        duplicates = [element for element in value if rng.random() < _CORRUPTION_RATE]
        return [_corrupt_value(element, rng) for element in value + duplicates]
    return value
