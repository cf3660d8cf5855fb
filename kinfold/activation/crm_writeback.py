"""CRM updates that fill missing values and normalize formatting without overriding sales input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    expr,
    when,
)

from kinfold.activation.changes import publish_changes
from kinfold.activation.outbox import Outbox, build_payloads
from kinfold.functions.contact import mobile_number
from kinfold.functions.text import fold, trim
from kinfold.operators.joins import lookup

# The source of truth is the warehouse for authoritative fields and the CRM for upgrade-only fields.
AUTHORITATIVE_FIELDS = ("unified_contact_id", "engagement_tier")
UPGRADE_ONLY_FIELDS = (
    "first_name",
    "last_name",
    "company_name",
    "designation",
    "city",
    "phone",
)


def crm_updates(crm_contacts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return target values and `changed` fields for each CRM contact matched in the warehouse."""
    warehouse_df = contacts.selectExpr(
        "email",
        *AUTHORITATIVE_FIELDS,
        *[f"{field} AS our_{field}" for field in UPGRADE_ONLY_FIELDS],
    )
    crm_df = crm_contacts.select("crm_contact_id", "email", *UPGRADE_ONLY_FIELDS)
    upgraded = lookup(crm_df, warehouse_df, "email", how="inner").withColumns(
        {f"new_{field}": _upgrade_field(field) for field in UPGRADE_ONLY_FIELDS}
    )
    changed_fields = [
        when(expr(f"new_{c} IS DISTINCT FROM {c}"), c) for c in UPGRADE_ONLY_FIELDS
    ]
    return upgraded.withColumn(
        "changed", array_compact(array(*changed_fields))
    ).selectExpr(
        "crm_contact_id",
        "email",
        *AUTHORITATIVE_FIELDS,
        *[f"new_{field} AS {field}" for field in UPGRADE_ONLY_FIELDS],
        "size(changed) AS fields_changed",
        "changed",
    )


def publish_updates(updates: DataFrame, outbox: Outbox) -> int:
    """Publish updates not yet delivered to the CRM, keyed by CRM contact ID.

    Unchanged CRM values are omitted to avoid overwriting edits made since the extract.
    """
    changed_values = [
        when(array_contains("changed", c), col(c)).alias(c) for c in UPGRADE_ONLY_FIELDS
    ]
    payloads = build_payloads(
        updates, "crm_contact_id", *AUTHORITATIVE_FIELDS, *changed_values
    )
    return publish_changes(payloads, outbox, "updates")


def _upgrade_field(field: str) -> Column:
    crm_value = col(field)
    warehouse_value = col(f"our_{field}")
    normalize = mobile_number if field == "phone" else fold
    can_overwrite = (
        crm_value.isNull()
        | (trim(crm_value) == "")
        | (normalize(crm_value) == normalize(warehouse_value))
    )
    return coalesce(when(can_overwrite, warehouse_value), crm_value)
