"""Dashboard KPIs and saved searches."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kinfold.concurrency import run_concurrently
from kinfold.insights import companies, contacts, search
from kinfold.insights.search import CompanyFilter, LeadFilter
from kinfold.operators.frames import union_all
from kinfold.queries.building import AS_OF, contact_view, model, get_or_create_warehouse
from kinfold.storage.exports import export_csv
from kinfold.storage.scratch import stage

logger = logging.getLogger(__name__)

LEAD_SEARCHES = {
    "everyone": LeadFilter(),
    "local_tech": LeadFilter(
        min_score=10, min_sources=2, sector="tech", city="bengaluru", reachable=True
    ),
    "unicorn_buyers": LeadFilter(has_orders=True, at_unicorn=True),
    "alumni": LeadFilter(premier_alumni=True),
}
COMPANY_SEARCHES = {
    "everything": CompanyFilter(),
    "funded_tech": CompanyFilter(sector="tech", min_funding_usd=1_000_000),
    "unicorns": CompanyFilter(tag="Unicorn"),
}
LOOKUP_TERMS = ("LABS", "avi", "kar_")

LEAD_COLUMNS = (
    "email",
    "first_name",
    "last_name",
    "company_name",
    "designation",
    "city",
    "phone",
    "combined_score",
    "total_orders",
    "total_revenue",
)
LEAD_EXPORT_COLUMNS = (
    *LEAD_COLUMNS,
    "seniority",
    "state",
    "country",
    "linkedin_url",
    "company_sectors",
    "company_sub_sectors",
    "company_total_funding_usd",
    "company_last_funding_stage",
    "company_employee_count",
    "company_investors",
    "company_is_unicorn",
    "company_tags",
    "education_institution",
    "is_premier_alumni",
    "engagement_tier",
    "form_submissions",
    "free_event_registrations",
    "emails_opened",
    "newsletters_subscribed",
    "whatsapp_optin",
    "email_reachability",
    "source_count",
    "found_in_systems",
)
LOOKUP_COLUMNS = (
    "contact_key",
    "email",
    "full_name",
    "company_name",
    "combined_score",
    "engagement_tier",
)
COMPANY_COLUMNS = (
    "company_key",
    "company_name",
    "sectors",
    "city",
    "total_funding_usd",
    "last_funding_stage",
    "investor_count",
    "employee_count",
    "tags",
    "contacts_in_warehouse",
    "revenue_from_company",
)

_SCORE_AND_ENRICHMENT_MODELS = (
    "contact_engagement",
    "contact_company_enrichment",
    "contact_person_enrichment",
)


def executive_kpis(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top-level contact KPIs as a single row."""
    contacts_df = contact_view(
        spark, input_dir, *_SCORE_AND_ENRICHMENT_MODELS, as_of=as_of
    )
    return contacts.executive_kpis(contacts_df)


def contact_distributions(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count contacts by record count, reachability, newsletters, score, city and sector."""
    model_names = ("contact_engagement", "contact_company_enrichment")
    return contacts.distributions(
        contact_view(spark, input_dir, *model_names, as_of=as_of)
    )


def top_spenders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 20 contacts by total spend."""
    contacts_df = contact_view(
        spark, input_dir, "contact_order_rollup", "contact_company_enrichment"
    )
    return contacts.top_spenders(contacts_df)


def lead_discovery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    searches: Mapping[str, LeadFilter] = LEAD_SEARCHES,
) -> DataFrame:
    """For each search, export all matches to CSV, then summarize and return the top 1,000."""
    contacts_df = contact_view(
        spark, input_dir, *_SCORE_AND_ENRICHMENT_MODELS, as_of=as_of
    )
    leads = stage(contacts_df.select(*LEAD_EXPORT_COLUMNS), "leads")
    matches = {name: lead_filter.apply(leads) for name, lead_filter in searches.items()}
    export_dir = get_or_create_warehouse(spark, output_dir).new_export("leads")
    run_concurrently(
        spark, lambda name: export_csv(matches[name], f"{export_dir}/{name}"), matches
    )

    top_leads = union_all(
        search.get_top_leads(matched_df).select(
            lit(name).alias("search_name"), "lead_rank", "total_matches", *LEAD_COLUMNS
        )
        for name, matched_df in matches.items()
    )
    staged_leads = stage(top_leads, "best-leads")
    for row in sorted(search.summarize_leads(staged_leads, "search_name").collect()):
        logger.info(
            "%s: %d leads shown, %d with a phone, mean score %.1f, revenue %s", *row
        )
    return staged_leads


def contact_lookup(
    spark: SparkSession,
    input_dir: str,
    as_of: date = AS_OF,
    terms: Sequence[str] = LOOKUP_TERMS,
) -> DataFrame:
    """For each term, return the top 50 contacts whose email, name or company contains it."""
    contacts_df = contact_view(spark, input_dir, "contact_engagement", as_of=as_of)
    lookup_df = stage(contacts_df.select(*LOOKUP_COLUMNS), "contacts")
    return union_all(
        search.find_contacts(lookup_df, term).select(
            lit(term).alias("term"), "match_rank", *LOOKUP_COLUMNS
        )
        for term in terms
    )


def company_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top-level company KPIs as a single row."""
    return companies.company_kpis(model(spark, input_dir, "companies"))


def company_search(
    spark: SparkSession,
    input_dir: str,
    searches: Mapping[str, CompanyFilter] = COMPANY_SEARCHES,
) -> DataFrame:
    """For each search, return the top 500 matching companies by funding."""
    company_360 = stage(model(spark, input_dir, "company_360"), "companies")
    return union_all(
        search.get_top_funded_companies(company_filter.apply(company_360)).select(
            lit(name).alias("search_name"),
            "funding_rank",
            "total_matches",
            *COMPANY_COLUMNS,
        )
        for name, company_filter in searches.items()
    )


def company_rankings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank sectors by funding and companies by number of known contacts."""
    companies_df = model(spark, input_dir, "company_360").select(
        "company_key",
        "company_name",
        "sectors",
        "total_funding_usd",
        "contacts_in_warehouse",
    )
    return companies.rankings(stage(companies_df, "companies"))
