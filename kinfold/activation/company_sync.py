"""Upsert CRM companies: enrich existing records and create the sales audience's employers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, lower

from kinfold.activation.changes import publish_changes
from kinfold.activation.outbox import Outbox, build_payloads
from kinfold.functions.company import host
from kinfold.functions.numbers import TOTAL_TYPE
from kinfold.functions.text import null_if_in
from kinfold.models.companies import latest_by_name
from kinfold.operators.frames import union_all
from kinfold.operators.joins import join_one_to_one, lookup

# Fields where a non-null warehouse value overwrites the CRM value.
ENRICHED_FIELDS = ("domain", "industry", "employee_count", "annual_revenue")
ADDED_FIELDS = (
    "city",
    "country",
    "last_funding_stage",
    "last_funding_date",
    "total_funding_usd",
    "lead_investor",
    "tags",
    "audience_contacts",
)


def audience_employers(sales_audience: DataFrame, employers: DataFrame) -> DataFrame:
    """Return audience members who have a known employer, with its `company_uuid`."""
    matched = join_one_to_one(sales_audience, "contact_key", employers).dropna(
        subset="company_uuid"
    )
    return matched.select("unified_contact_id", "email", "company_uuid")


def company_records(
    companies: DataFrame,
    company_master: DataFrame,
    funding_profile: DataFrame,
    crm_companies: DataFrame,
    associations: DataFrame,
) -> DataFrame:
    """Build one row per company record to upsert into the CRM, with its `sync_action`.

    The action is `update` for CRM companies that match a warehouse company by name, and `create`
    for audience employers with no CRM match on either name or domain.
    """
    hosts = company_master.select(
        "company_uuid", null_if_in(host("website"), "").alias("host")
    )
    contact_counts = associations.groupBy("company_uuid").agg(
        count("*").alias("audience_contacts")
    )
    warehouse_df = join_one_to_one(
        companies, "company_uuid", hosts, contact_counts, funding_profile
    ).withColumns(
        {
            "name_lower": lower("company_name"),
            "domain": col("host"),
            "industry": col("sectors"),
            "annual_revenue": col("total_revenue").cast(TOTAL_TYPE),
            "audience_contacts": coalesce("audience_contacts", lit(0)),
        }
    )
    updates = _build_updates(warehouse_df, latest_by_name(companies), crm_companies)
    return union_all([updates, _build_creates(warehouse_df, crm_companies)]).select(
        "company_uuid",
        "crm_company_id",
        "sync_action",
        "company_name",
        *ENRICHED_FIELDS,
        *ADDED_FIELDS,
        "fields_changed",
    )


def publish(records: DataFrame, associations: DataFrame, outbox: Outbox) -> int:
    """Publish changed companies, then contact associations, and return the company count.

    Updates are keyed by CRM ID and omit the company name. Creates are keyed by `company_uuid`.
    """
    keyed_records = records.withColumns(
        {
            "record": coalesce("crm_company_id", "company_uuid"),
            "company_name": expr("IF(sync_action = 'create', company_name, NULL)"),
        }
    )
    fields = (
        "company_uuid",
        "sync_action",
        "company_name",
        *ENRICHED_FIELDS,
        *ADDED_FIELDS,
    )
    published_count = publish_changes(
        build_payloads(keyed_records, "record", *fields), outbox, "companies"
    )
    publish_changes(build_payloads(associations, "email", "*"), outbox, "employment")
    return published_count


def _build_updates(
    warehouse_df: DataFrame, name_lookup: DataFrame, crm_companies: DataFrame
) -> DataFrame:
    crm_df = lookup(crm_companies, name_lookup, "name_lower", how="inner").selectExpr(
        "company_uuid",
        "crm_company_id",
        "company_name",
        *[f"{c} AS crm_{c}" for c in ENRICHED_FIELDS],
    )
    matched = lookup(
        crm_df,
        warehouse_df.select("company_uuid", *ENRICHED_FIELDS, *ADDED_FIELDS),
        "company_uuid",
    )
    change_count_expr = " + ".join(
        f"int({c} IS DISTINCT FROM crm_{c})" for c in ENRICHED_FIELDS
    )
    return matched.withColumns(
        {c: coalesce(c, f"crm_{c}") for c in ENRICHED_FIELDS}
    ).selectExpr(
        "*", "'update' AS sync_action", f"{change_count_expr} AS fields_changed"
    )


def _build_creates(warehouse_df: DataFrame, crm_companies: DataFrame) -> DataFrame:
    unmatched = warehouse_df.filter(
        "audience_contacts > 0 AND company_name IS NOT NULL"
    )
    for join_key in ("name_lower", "domain"):
        unmatched = lookup(
            unmatched,
            crm_companies.select(join_key).distinct(),
            join_key,
            how="left_anti",
        )
    return unmatched.selectExpr(
        "company_uuid",
        "'create' AS sync_action",
        "company_name",
        *ENRICHED_FIELDS,
        *ADDED_FIELDS,
    )
