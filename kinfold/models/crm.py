"""Current CRM contacts, companies and deals, and their mapping to warehouse keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, get_json_object

from kinfold.functions.contact import mobile_number, profile_slug
from kinfold.functions.dates import api_timestamp
from kinfold.functions.numbers import amount, boolean, integer
from kinfold.functions.text import fold, trim
from kinfold.models.companies import latest_by_name
from kinfold.operators.dedup import dedup_by_max, dedup_by_latest
from kinfold.operators.joins import lookup
from kinfold.sources.payloads import FETCH_ORDER, parse_json_array


def latest_contacts(contact_versions: DataFrame) -> DataFrame:
    """Return the latest version of each non-archived CRM contact, with cleaned columns."""
    passthrough_cols = (
        "first_name",
        "last_name",
        "phone",
        "designation",
        "company_name",
        "city",
        "linkedin_url",
        "lifecycle_stage",
        "owner_id",
    )
    latest = _latest_active_versions(
        contact_versions, *passthrough_cols, "email", "lead_score", "associations_json"
    )
    return latest.select(
        col("object_id").alias("crm_contact_id"),
        fold("email").alias("email"),
        *passthrough_cols,
        mobile_number("phone", leading_zeros=False).alias("phone_e164"),
        profile_slug("linkedin_url").alias("linkedin_slug"),
        amount(trim("lead_score")).alias("lead_score"),
        _associated_ids("companies").alias("company_ids"),
        "created_at",
        "modified_at",
    )


def latest_companies(company_versions: DataFrame) -> DataFrame:
    """Return the latest version of each non-archived CRM company, with typed columns."""
    passthrough_cols = ("industry", "lifecycle_stage", "description", "owner_id")
    cols_to_parse = (
        "company_name",
        "domain",
        "employee_count",
        "founded_year",
        "annual_revenue",
    )
    return _latest_active_versions(
        company_versions, *passthrough_cols, *cols_to_parse
    ).select(
        col("object_id").alias("crm_company_id"),
        trim("company_name").alias("company_name"),
        fold("company_name").alias("name_lower"),
        fold("domain").alias("domain"),
        *passthrough_cols,
        integer(trim("employee_count")).alias("employee_count"),
        integer(trim("founded_year")).alias("founded_year"),
        amount(trim("annual_revenue")).alias("annual_revenue"),
        "created_at",
        "modified_at",
    )


def latest_deals(deal_versions: DataFrame) -> DataFrame:
    """Return the latest typed row per non-archived CRM deal, with its contact and company IDs."""
    passthrough_cols = ("deal_name", "deal_stage", "owner_id")
    cols_to_parse = (
        "amount",
        "is_closed",
        "is_closed_won",
        "close_date",
        "associations_json",
    )
    return _latest_active_versions(
        deal_versions, *passthrough_cols, *cols_to_parse
    ).select(
        col("object_id").alias("crm_deal_id"),
        *passthrough_cols,
        amount(trim("amount")).alias("amount_inr"),
        boolean("is_closed").alias("is_closed"),
        boolean("is_closed_won").alias("is_closed_won"),
        api_timestamp("close_date").alias("close_date"),
        _associated_ids("contacts").alias("contact_ids"),
        _associated_ids("companies").alias("company_ids"),
        "created_at",
        "modified_at",
    )


def deal_facts(
    deals: DataFrame,
    crm_contacts: DataFrame,
    crm_companies: DataFrame,
    contact_keys: DataFrame,
    dim_company: DataFrame,
) -> DataFrame:
    """Add the surrogate keys of each deal's primary (first associated) contact and company."""
    contacts = lookup(
        crm_contacts.selectExpr("crm_contact_id AS primary_crm_contact_id", "email"),
        contact_keys.selectExpr("email", "contact_key AS primary_contact_key"),
        "email",
        how="inner",
    )
    companies = lookup(
        crm_companies.selectExpr(
            "crm_company_id AS primary_crm_company_id", "name_lower"
        ),
        latest_by_name(dim_company, "company_key AS primary_company_key"),
        "name_lower",
        how="inner",
    )
    facts = deals.selectExpr(
        "*",
        "get(contact_ids, 0) AS primary_crm_contact_id",
        "get(company_ids, 0) AS primary_crm_company_id",
    )
    facts = lookup(facts, contacts.drop("email"), "primary_crm_contact_id")
    return lookup(
        facts, companies.drop("name_lower", "company_uuid"), "primary_crm_company_id"
    )


def contact_sales_status(contact_keys: DataFrame, crm_contacts: DataFrame) -> DataFrame:
    """Return each contact's sales attributes from the last modified CRM record with their email.

    Contacts with no CRM match are excluded.
    """
    latest = dedup_by_latest(
        crm_contacts.selectExpr(
            "email",
            "crm_contact_id",
            "lifecycle_stage AS crm_lifecycle_stage",
            "lead_score",
            "owner_id AS crm_owner_id",
            "company_ids AS crm_company_ids",
            "created_at AS crm_created_at",
            "modified_at AS crm_modified_at",
        ),
        ["email"],
        "crm_modified_at",
        "crm_contact_id",
    )
    return (
        contact_keys.select("contact_key", "email").join(latest, "email").drop("email")
    )


def _latest_active_versions(versions: DataFrame, *columns: str) -> DataFrame:
    """Return each object's latest version, excluding objects whose latest version is archived."""
    projected = versions.select(
        "object_id", "archived", "created_at", "modified_at", *FETCH_ORDER, *columns
    )
    return dedup_by_max(projected, ["object_id"], ["modified_at", *FETCH_ORDER]).filter(
        "NOT archived"
    )


def _associated_ids(object_type: str) -> Column:
    results = get_json_object("associations_json", f"$.{object_type}.results")
    return coalesce(
        array_compact(parse_json_array(results, "id: string")["id"]), array()
    )
