"""Queries for CRM contacts, companies and deals."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.ingest import crm
from kinfold.models import crm_history
from kinfold.plans.catalog import SILVER
from kinfold.queries.building import (
    model,
    payloads_per_run,
    stored,
    get_or_create_warehouse,
)

_DEAL_COLUMNS = (
    "crm_deal_id",
    "deal_name",
    "deal_stage",
    "amount_inr",
    "is_closed",
    "is_closed_won",
    "close_date",
)


def crm_contacts_latest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist the latest version of each non-archived CRM contact."""
    return stored(spark, input_dir, output_dir, "crm_contacts_latest").select(
        "crm_contact_id",
        "email",
        "first_name",
        "last_name",
        "phone",
        "phone_e164",
        "designation",
        "company_name",
        "city",
        "linkedin_url",
        "lifecycle_stage",
        "lead_score",
        "company_ids",
        "modified_at",
    )


def crm_companies_latest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist the latest version of each non-archived CRM company."""
    return stored(spark, input_dir, output_dir, "crm_companies_latest").select(
        "crm_company_id",
        "company_name",
        "name_lower",
        "domain",
        "industry",
        "lifecycle_stage",
        "employee_count",
        "founded_year",
        "annual_revenue",
        "modified_at",
    )


def crm_deals_latest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist the latest version of each non-archived CRM deal."""
    deals = stored(spark, input_dir, output_dir, "crm_deals_latest")
    return deals.select(*_DEAL_COLUMNS, "modified_at", "contact_ids", "company_ids")


def fact_crm_deals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist deals with the surrogate keys of their first associated contact and company."""
    return stored(spark, input_dir, output_dir, "fact_crm_deals").select(
        *_DEAL_COLUMNS,
        "contact_ids",
        "company_ids",
        "primary_crm_contact_id",
        "primary_contact_key",
        "primary_crm_company_id",
        "primary_company_key",
    )


def crm_contact_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge two batches of CRM contact versions into an SCD Type 2 history table."""
    warehouse = get_or_create_warehouse(spark, output_dir)
    history_table = warehouse.table("crm_contact_history", SILVER)
    versions_table = warehouse.table("crm_contact_versions", SILVER)
    for payloads in payloads_per_run(spark, input_dir).values():
        crm_history.merge_history(
            crm.versions(payloads, crm.CONTACTS), history_table, versions_table
        )
    return history_table.read().drop("start_month")


def lead_stage_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return CRM contact lifecycle stage transitions, with the days spent in the previous stage."""
    return crm_history.stage_transitions(model(spark, input_dir, "crm_contacts"))
