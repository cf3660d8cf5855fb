"""Activation queries that feed the marketing tool and the CRM."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kinfold.activation import (
    audiences,
    cohorts,
    company_sync,
    derived_fields,
    segments,
    tracked_events,
)
from kinfold.activation.crm_writeback import publish_updates
from kinfold.operators.joins import join_one_to_one
from kinfold.queries.building import (
    AS_OF,
    contact_view,
    model,
    models,
    get_or_create_warehouse,
)
from kinfold.storage.scratch import stage

PREVIOUS_SYNC = date(2026, 3, 15)


def tier_cohort_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    *,
    dry_run: bool = False,
) -> DataFrame:
    """Select five contacts per engagement tier and publish their tiers to the marketing outbox."""
    keys, engagement = models(
        spark, input_dir, "contact_keys", "contact_engagement", as_of=as_of
    )
    cohort = stage(
        cohorts.build_tier_cohort(join_one_to_one(keys, "contact_key", engagement)),
        "cohort",
    )
    outbox = get_or_create_warehouse(spark, output_dir).outbox("marketing")
    cohorts.export_cohort(cohort, outbox, dry_run=dry_run)
    return cohort


def automation_segments(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return campaign segment memberships, with one row per contact and segment."""
    view = contact_view(
        spark, input_dir, "contact_engagement", "contact_sales_status", as_of=as_of
    )
    contacts = stage(view.select(*segments.SEGMENT_INPUT_COLUMNS), "contacts")
    return segments.build_automation_segments(contacts, as_of)


def audience_sync(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    previous_sync: date = PREVIOUS_SYNC,
) -> DataFrame:
    """Sync the marketing audience for two dates and return added, retained and removed contacts."""
    candidates = stage(model(spark, input_dir, "marketing_candidates"), "audience")
    outbox = get_or_create_warehouse(spark, output_dir).outbox("marketing")
    previous_df, current_df = (
        audiences.marketing_audience(candidates, d) for d in (previous_sync, as_of)
    )
    audiences.sync(previous_df, outbox, previous_sync)
    audiences.sync(current_df, outbox, as_of)
    return audiences.diff_audiences(previous_df, current_df)


def sales_audience(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the contacts who qualify for the CRM, each with the qualifying reason."""
    return model(spark, input_dir, "sales_audience", as_of).drop("contact_key")


def crm_writeback(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish CRM updates that fill empty fields and set the tier, preserving values from sales."""
    updates = stage(model(spark, input_dir, "crm_updates", as_of), "updates")
    publish_updates(updates, get_or_create_warehouse(spark, output_dir).outbox("crm"))
    return updates.drop("changed")


def crm_company_sync(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish enriched CRM company records and any audience employers missing from the CRM."""
    model_names = "crm_company_records", "audience_employers"
    records, associations = models(spark, input_dir, *model_names, as_of=as_of)
    records = stage(records, "companies")
    outbox = get_or_create_warehouse(spark, output_dir).outbox("crm_companies")
    company_sync.publish(records, associations, outbox)
    return records


def tracked_event_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish purchase, registration and bounce events not yet sent to the marketing tool."""
    outbox = get_or_create_warehouse(spark, output_dir).outbox("marketing_events")
    return tracked_events.publish_new(model(spark, input_dir, "tracked_events"), outbox)


def renewal_event_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return all membership renewal and expiry events, and publish each eligible event once."""
    events = stage(model(spark, input_dir, "renewal_events", as_of), "renewals")
    outbox = get_or_create_warehouse(spark, output_dir).outbox("membership_events")
    tracked_events.publish_renewals(events, outbox)
    return events.select(
        "contact_key",
        "event_name",
        "event_date",
        "email",
        "paid_until",
        "after_lapse",
        "is_exported",
    )


def contact_opt_outs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return contacts suppressed from exports: staff and anyone who opted out in any system."""
    return model(spark, input_dir, "opt_outs")


def catalog_derived_fields(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Derive each contact's targeting fields and publish the changes to the marketing tool."""
    fields, contactable = models(
        spark, input_dir, "derived_fields", "contactable", as_of=as_of
    )
    fields = stage(fields, "fields")
    outbox = get_or_create_warehouse(spark, output_dir).outbox("marketing_attributes")
    derived_fields.publish_fields(fields, contactable, outbox)
    return fields
