"""Data quality checks that the warehouse must pass before any data is exported."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame

from kinfold.quality.checks import Check, NotNull, ReadTable, Unique, run_checks
from kinfold.storage.table import Table

KEYS = (
    ("dim_contact", "unified_contact_id"),
    ("dim_contact", "contact_key"),
    ("crm_contacts_latest", "crm_contact_id"),
    ("crm_companies_latest", "crm_company_id"),
    ("crm_deals_latest", "crm_deal_id"),
    ("fact_crm_deals", "crm_deal_id"),
    ("contact_360", "contact_key"),
)

MODEL_CHECKS = (
    *[
        check_cls(model, column)
        for model, column in KEYS
        for check_cls in (Unique, NotNull)
    ],
    NotNull("dim_contact", "email"),
    NotNull("fact_orders", "order_id"),
)

TESTED_MODELS = tuple(dict.fromkeys(check.table for check in MODEL_CHECKS))


class QualityError(RuntimeError):
    """The warehouse failed a test, or has not been tested."""


def enforce_checks(
    read_table: ReadTable,
    results_table: Table,
    run_id: str,
    checks: Sequence[Check] = MODEL_CHECKS,
) -> DataFrame:
    """Run all checks and persist the results before raising `QualityError` on any failure."""
    results_table.replace(run_checks(checks, cache(read_table)), run_id)
    require_passed(results_table, run_id)
    return results_table.read()


def require_passed(results_table: Table, run_id: str) -> None:
    """Raise `QualityError` unless the stored results belong to `run_id` and all checks passed."""
    version = results_table.version()
    if version is None or version.label != run_id:
        raise QualityError(f"run {run_id} has not been tested")
    failures = results_table.read().filter("NOT passed").collect()
    if failures:
        messages = (
            f"{r.model}.{r.column_name} {r.test_name} ({r.failures})" for r in failures
        )
        raise QualityError(f"failed tests: {', '.join(sorted(messages))}")
