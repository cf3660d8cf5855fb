"""Raw source quality checks. Dirty data is expected, so failures are reported but never raised."""

from datetime import UTC, date, datetime, time, timedelta
from functools import cache

from pyspark.sql import DataFrame

from kinfold.quality.checks import (
    Freshness,
    NotNull,
    ReadTable,
    Relationship,
    Unique,
    run_checks,
)

FRESHNESS_THRESHOLD = timedelta(days=1)


def integrity_report(read_table: ReadTable, as_of: date) -> DataFrame:
    """Report duplicate keys, nulls, orphaned rows and stale feeds, with one row per check."""
    freshness_cutoff = datetime.combine(as_of, time(), UTC) - FRESHNESS_THRESHOLD
    checks = (
        Unique("mail_people", "internal_customer_id"),
        Unique("mail_deliveries", "delivery_id"),
        Unique("mail_metrics", "event_id"),
        NotNull("form_entries", "date_created"),
        NotNull("mail_people", "email_addr"),
        NotNull("mail_metrics", "delivery_id"),
        Relationship("form_entries", "form_id", parent="form_defs"),
        Relationship("form_entry_meta", "entry_id", parent="form_entries"),
        Relationship("mail_deliveries", "internal_customer_id", parent="mail_people"),
        Relationship("mail_metrics", "delivery_id", parent="mail_deliveries"),
        Freshness("mail_metrics", "exported_at", freshness_cutoff),
        Freshness("api_payloads", "fetched_at", freshness_cutoff),
        Freshness("form_entries", "date_created", freshness_cutoff),
    )
    return run_checks(checks, cache(read_table)).selectExpr(
        "test_name", "model || '.' || column_name AS target", "failures", "passed"
    )
