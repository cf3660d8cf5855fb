"""Queries about companies and their investors."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kinfold.models import company_standing, company_trends, funding
from kinfold.queries.building import AS_OF, model, models, stored
from kinfold.sources.tables import read_table

_COMPANY_DIMENSION_COLUMNS = (
    "company_key",
    "company_uuid",
    "company_name",
    "domain",
    "city",
    "country",
    "total_funding_usd",
    "total_funding_rounds",
    "last_funding_date",
    "last_funding_stage",
    "total_revenue",
    "profit",
    "is_profitable",
    "employee_count",
    "monthly_visits",
)


def dim_company(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist the company dimension with funding, latest metrics and a dense surrogate key."""
    return stored(spark, input_dir, output_dir, "companies", "dim_company").select(
        *_COMPANY_DIMENSION_COLUMNS
    )


def company_360(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist each company with its sectors, tags, investors, known contacts and CRM record."""
    return stored(spark, input_dir, output_dir, "company_360").select(
        *_COMPANY_DIMENSION_COLUMNS,
        "sectors",
        "sub_sectors",
        "tags",
        "is_unicorn",
        "is_soonicorn",
        "is_minicorn",
        "is_launchpad_winner",
        "is_tracked",
        "investors",
        "investor_count",
        "contacts_in_warehouse",
        "orders_from_company",
        "revenue_from_company",
        "crm_company_id",
        "crm_lifecycle_stage",
    )


def company_financial_trends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each company's revenue, margin, growth and revenue band per fiscal year."""
    return company_trends.financial_trends(
        read_table(spark, input_dir, "company_master")
    )


def company_headcount_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each company's headcount, growth and size band per quarter."""
    return company_trends.headcount_growth(
        read_table(spark, input_dir, "company_master")
    )


def company_funding_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return key and lead investors, latest valuation, listing and lifecycle stage per company."""
    return model(spark, input_dir, "company_funding_profile")


def company_peer_benchmarks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each company's revenue and rank among peers in the same sector and funding stage."""
    sources = models(spark, input_dir, "companies", "company_master")
    return company_standing.peer_benchmarks(*sources)


def company_account_status(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each company's sales status: target tier, sponsorship, members and decision makers."""
    return model(spark, input_dir, "company_account_status", as_of)


def company_key_people(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist each company's founders, officers, board and advisors, with any matching contacts."""
    return stored(spark, input_dir, output_dir, "company_key_people")


def fact_investments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist one row per funding round and investor."""
    return stored(spark, input_dir, output_dir, "fact_investments")


def investor_portfolios(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each investor's deals, capital, portfolio and top three sectors."""
    return funding.investor_portfolios(read_table(spark, input_dir, "company_master"))


def funding_by_category(
    spark: SparkSession, input_dir: str, taxonomy_path: str | None = None
) -> DataFrame:
    """Aggregate funding by year and category, using the bundled taxonomy or a custom CSV file."""
    taxonomy = funding.funding_taxonomy(spark, taxonomy_path)
    return funding.funding_by_category(
        read_table(spark, input_dir, "company_master"), taxonomy
    )
