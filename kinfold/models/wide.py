"""Denormalized 360 tables with one row per contact or company."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lower

from kinfold.functions.numbers import sum_amounts
from kinfold.models.rollups import PROPERTY_COUNTS
from kinfold.operators.dedup import dedup_by_latest
from kinfold.operators.joins import join_one_to_one, lookup

_BEST_VALUE_PREFIX = "best_"
_COMPANY_TOTALS = [
    "contacts_in_warehouse",
    "orders_from_company",
    "revenue_from_company",
]


def contact_360(dim_contact: DataFrame, *sections: DataFrame) -> DataFrame:
    """Join the contact dimension to sections that have at most one row per `contact_key`.

    The persisted table includes all sections; a report can pass only those it needs.
    Sections are computed on narrow rows, so the wide row is assembled once, on a unique join key.
    A section's best_<name> column overrides the contact's <name> column.
    """
    full_name = expr("coalesce(first_name, '') || ' ' || coalesce(last_name, '')")
    contacts_df = dim_contact.withColumn("full_name", full_name)
    rename_map = {
        name: name.removeprefix(_BEST_VALUE_PREFIX)
        for section in sections
        for name in section.columns
        if name.startswith(_BEST_VALUE_PREFIX)
    }
    # Even one unused column would make Spark carry each contact column through the joins separately.
    wide_df = join_one_to_one(
        contacts_df.drop(*rename_map.values()), "contact_key", *sections
    )
    wide_df = wide_df.withColumnsRenamed(rename_map)
    columns = list(dict.fromkeys([*contacts_df.columns, *wide_df.columns]))
    return wide_df.select(columns).fillna(
        0, [name for name in PROPERTY_COUNTS if name in columns]
    )


def company_360(
    dim_company: DataFrame,
    dim_contact: DataFrame,
    order_rollup: DataFrame,
    crm_companies: DataFrame,
) -> DataFrame:
    """Enrich companies with contact counts, those contacts' order totals and the latest CRM record.

    The join key is the lowercased name, so companies that share a name get the same values.
    """
    totals_df = (
        join_one_to_one(dim_contact, "contact_key", order_rollup)
        .groupBy(lower("company_name").alias("name_lower"))
        .agg(
            count("*").alias("contacts_in_warehouse"),
            F.sum("attempted_orders").alias("orders_from_company"),
            sum_amounts("total_revenue").alias("revenue_from_company"),
        )
    )
    crm_df = crm_companies.selectExpr(
        "name_lower",
        "crm_company_id",
        "lifecycle_stage AS crm_lifecycle_stage",
        "owner_id AS crm_owner_id",
        "modified_at AS crm_modified_at",
    )
    latest_crm_df = dedup_by_latest(
        crm_df, ["name_lower"], "crm_modified_at", "crm_company_id"
    )
    companies_df = dim_company.withColumn("name_lower", lower("company_name"))
    wide_df = lookup(
        companies_df, totals_df.join(latest_crm_df, "name_lower", "full"), "name_lower"
    )
    return wide_df.drop("name_lower").fillna(0, _COMPANY_TOTALS)
