"""Contact enrichment with employer, career and investment data from the research database."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    isnotnull,
    lit,
    lower,
    substr,
    substring_index,
    when,
)

from kinfold.functions.contact import email_domain, usable_slug
from kinfold.functions.lists import string_agg_distinct
from kinfold.functions.roles import seniority
from kinfold.models.companies import TAG_FLAGS, latest_by_name
from kinfold.models.funding import investments
from kinfold.operators.dedup import dedup_by_latest
from kinfold.operators.joins import lookup

PERSON_INVESTOR_PREFIX = "P-"

# Each alumni flag is set when a school name contains its phrase.
PREMIER_SCHOOLS = {
    "is_technology_alumni": "institute of technology",
    "is_management_alumni": "institute of management",
    "is_business_school_alumni": "school of business",
}

_COMPANY_COUNTS = ("total_funding_usd", "total_funding_rounds", "investor_count")
_COMPANY_FLAGS = (*TAG_FLAGS, "is_tracked")
_COMPANY_ATTRIBUTES = (
    "sectors",
    "sub_sectors",
    "domain",
    "founded_year",
    "last_funding_date",
    "last_funding_stage",
    "total_revenue",
    "profit",
    "is_profitable",
    "employee_count",
    "monthly_visits",
    "investors",
    "tags",
)

# Rank with array_max: nulls sort lowest, and the negated index breaks ties toward earlier elements.
CURRENT_JOB = """
    array_max(transform(jobs, (job, i) ->
        struct(job.primary_organisation <=> '1', job.start_date, -i, job AS job))).job
"""
_LATEST_EDUCATION = """
    array_max(transform(education, (study, i) ->
        struct(study.start_date, -i, study AS study))).study
"""


def company_enrichment(dim_contact: DataFrame, companies: DataFrame) -> DataFrame:
    """Enrich each contact with company attributes, joining on the lowercased employer name."""
    company_columns = (*_COMPANY_ATTRIBUTES, *_COMPANY_COUNTS, *_COMPANY_FLAGS)
    employers = latest_by_name(
        companies, *[f"{name} AS company_{name}" for name in company_columns]
    )
    contacts = dim_contact.selectExpr(
        "contact_key", "lower(company_name) AS name_lower"
    )
    return (
        lookup(contacts, employers, "name_lower", spread_by="contact_key")
        .drop("name_lower")
        .fillna(0, [f"company_{name}" for name in _COMPANY_COUNTS])
        .fillna(False, [f"company_{name}" for name in _COMPANY_FLAGS])
    )


def person_enrichment(
    dim_contact: DataFrame, people_profiles: DataFrame, company_master: DataFrame
) -> DataFrame:
    """Enrich each contact with career and investment data, joining on the LinkedIn slug.

    Some people enter their employer's name as their title; the profile's job title replaces it.
    """
    investment_count = count_distinct("funding_uuid").alias("investments_made")
    investors = _personal_investments(company_master).agg(investment_count)
    profiles = _latest_career_profiles(people_profiles).join(
        investors, "person_uuid", "left"
    )
    contact_columns = ("email", "designation", "seniority", "linkedin_slug")
    domain_label = substring_index(email_domain("email"), ".", 1)
    valid_title = when(lower("designation") != domain_label, col("designation"))
    contacts = dim_contact.select("contact_key", *contact_columns)
    return (
        lookup(contacts, profiles, "linkedin_slug", spread_by="contact_key")
        .withColumns(
            {
                "is_investor": isnotnull("investments_made"),
                "best_designation": coalesce(valid_title, "job_title"),
                "best_seniority": coalesce("seniority", seniority("job_title")),
            }
        )
        .drop(*contact_columns)
        .fillna(False)
    )


def with_portfolio_lists(
    enriched_contacts: DataFrame, company_master: DataFrame
) -> DataFrame:
    """Add each contact's portfolio companies as a sorted, delimited string for display.

    Stored tables omit this column because its size is unbounded. `fact_investments` holds the
    same data as rows.
    """
    portfolio = string_agg_distinct("company_name").alias("portfolio_companies")
    return lookup(
        enriched_contacts,
        _personal_investments(company_master).agg(portfolio),
        "person_uuid",
    )


def _latest_career_profiles(people_profiles: DataFrame) -> DataFrame:
    """Return the current job and education from the last modified profile per LinkedIn slug."""
    profiles = people_profiles.withColumns(
        {
            "linkedin_slug": usable_slug("linkedin"),
            "job": expr(CURRENT_JOB),
            "study": expr(_LATEST_EDUCATION),
            **{
                flag: expr(
                    f"exists(education, e -> e.education_details ILIKE '%{phrase}%')"
                )
                for flag, phrase in PREMIER_SCHOOLS.items()
            },
        }
    )
    careers = profiles.selectExpr(
        "linkedin_slug",
        "last_modified_date",
        "person_uuid",
        "long_description AS person_description",
        "job.name AS current_company",
        "job.job_title",
        "study.education_details AS education_institution",
        "study.degree_details AS education_degree",
        *PREMIER_SCHOOLS,
        f"{' OR '.join(PREMIER_SCHOOLS)} AS is_premier_alumni",
    )
    latest = dedup_by_latest(
        careers, ["linkedin_slug"], "last_modified_date", "person_uuid"
    )
    return latest.drop("last_modified_date")


def _personal_investments(company_master: DataFrame) -> GroupedData:
    is_person = col("investor_uuid").startswith(PERSON_INVESTOR_PREFIX)
    person_uuid = substr("investor_uuid", lit(len(PERSON_INVESTOR_PREFIX) + 1))
    personal_deals = investments(company_master).filter(
        is_person & isnotnull("funding_uuid")
    )
    return personal_deals.groupBy(person_uuid.alias("person_uuid"))
