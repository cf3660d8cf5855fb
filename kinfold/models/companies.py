"""The company dimension.

Funding rounds, statements, headcounts and tags are array columns on each company row, so they are
aggregated with array functions in a single scan, without a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from kinfold.functions import places
from kinfold.functions.company import company_name, strip_url_scheme
from kinfold.functions.lists import join_sorted, sorted_set
from kinfold.operators.dedup import dedup_by_latest
from kinfold.operators.ranking import with_dense_key

# Maps each flag column to the editorial tag that sets it.
TAG_FLAGS = {
    "is_unicorn": "Unicorn",
    "is_soonicorn": "Soonicorn",
    "is_minicorn": "Minicorn",
    "is_launchpad_winner": "Launchpad",
    "is_on_watchlist": "Watchlist",
}

# Structs compare field by field with nulls lowest, so field order sets each array_max's priority.
_INTERMEDIATE_EXPRS = {
    "funded": "filter(funding_rounds, r -> r.amount_raised_in_usd IS NOT NULL)",
    "statement": """
        array_max(transform(statements, s -> struct(
            s.financial_type <=> 'Consolidated' AS consolidated, s.as_of_date AS day,
            s.total_revenue AS revenue, s.profit_loss_for_the_period AS profit)))
    """,
    "headcount": "array_max(filter(headcounts, h -> h.employee_count_number IS NOT NULL))",
    "traffic": "array_max(web_traffic)",
    "active_tags": "filter(company_tags, t -> t.status = 'active')",
    "backers": "flatten(array_compact(funding_rounds.investors))",
}
_LAST_FUNDING = (
    "array_max(transform(funded, r -> struct(r.funding_date, r.funding_stage)))"
)


def company_profiles(company_master: DataFrame) -> DataFrame:
    """Summarize funding, latest metrics, sectors, tags and investors for each named company."""
    enriched = (
        company_master.filter("name IS NOT NULL")
        .withColumns({name: F.expr(expr) for name, expr in _INTERMEDIATE_EXPRS.items()})
        .withColumn("last_funding", F.expr(_LAST_FUNDING))
    )
    array_columns = {
        "sectors": col("sector_tags.sector"),
        "sub_sectors": col("sector_tags.sub_sector"),
        "tags": F.expr(
            "transform(active_tags, t -> concat(t.tag_name, ' (', t.category, ')'))"
        ),
        "investors": col("backers.name"),
    }
    cleaned = enriched.withColumns(
        {
            "company_name": company_name("name"),
            "domain": strip_url_scheme("website"),
            "city": places.city("city"),
            "country": places.country("country"),
            "investor_count": size(sorted_set("backers.investor_uuid")).cast("bigint"),
            **{
                name: join_sorted(sorted_set(values))
                for name, values in array_columns.items()
            },
        }
    )
    return cleaned.selectExpr(
        "company_uuid",
        "company_name",
        "domain",
        "city",
        "country",
        "coalesce(aggregate(funded, 0L, (total, r) -> total + r.amount_raised_in_usd), 0)"
        " AS total_funding_usd",
        "bigint(coalesce(array_size(funded), 0)) AS total_funding_rounds",
        "last_funding.funding_date AS last_funding_date",
        "nvl2(last_funding.funding_date, last_funding.funding_stage, NULL) AS last_funding_stage",
        "statement.revenue AS total_revenue",
        "statement.profit AS profit",
        "(statement.profit > 0) IS TRUE AS is_profitable",
        "headcount.employee_count_number AS employee_count",
        "traffic.monthly_visits AS monthly_visits",
        *array_columns,
        "investor_count",
        *[
            f"array_contains(active_tags.tag_name, '{tag}') IS TRUE AS {flag}"
            for flag, tag in TAG_FLAGS.items()
        ],
        "array_contains(active_tags.category, 'Tracker') IS TRUE AS is_tracked",
        "founded_year",
        "last_modified_date",
    )


def dim_company(companies: DataFrame) -> DataFrame:
    """Assign each company a dense surrogate key, `company_key`."""
    return with_dense_key(companies, "company_uuid", "company_key")


def latest_by_name(companies: DataFrame, *columns: str) -> DataFrame:
    """Return the ID and given columns of the most recently modified company per `name_lower`."""
    normalized = companies.selectExpr(
        "lower(company_name) AS name_lower",
        "company_uuid",
        "last_modified_date",
        *columns,
    )
    latest = dedup_by_latest(
        normalized, ["name_lower"], "last_modified_date", "company_uuid"
    )
    return latest.drop("last_modified_date")
