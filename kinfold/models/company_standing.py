"""Company funding profiles, peer benchmarks and sales account status."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, inline, lit, struct

from kinfold.operators.joins import join_one_to_one, lookup
from kinfold.operators.ranking import with_dense_key

WELL_FUNDED_USD = 6_000_000
KEY_INVESTORS = 5
DECISION_MAKERS = ("Founder", "C-Suite", "VP/Director")

# Investor names across all rounds, largest round first. Bitwise NOT (`~`) sorts amounts descending.
_INVESTORS_BY_ROUND_SIZE = """
    sort_array(flatten(array_compact(transform(funding_rounds, r -> transform(r.investors, i ->
        struct(r.amount_raised_in_usd IS NULL, ~r.amount_raised_in_usd, i.name AS name)))))).name
"""
_LIFECYCLE_STAGE = """
    CASE WHEN has_exited THEN 'exited'
         WHEN is_listed THEN 'public'
         WHEN array_contains(stages, 'Late Stage') THEN 'mature'
         WHEN array_contains(stages, 'Growth Stage') THEN 'growth'
         ELSE 'early' END
"""
_ACCOUNT_STATUS = """
    CASE WHEN won_deals > 0 OR has_plus_member THEN 'customer'
         WHEN has_engaged THEN 'engaged'
         WHEN all_dormant THEN 'dormant'
         ELSE 'prospect' END
"""


def funding_profile(
    companies: DataFrame, company_master: DataFrame, company_records: DataFrame
) -> DataFrame:
    """Return each company's key and lead investors, latest valuation, IPO status and lifecycle stage."""
    rounds = company_master.selectExpr(
        "company_uuid",
        f"array_distinct(array_compact({_INVESTORS_BY_ROUND_SIZE})) AS backers",
        "exists(funding_rounds.funding_type, kind -> kind RLIKE '^Series [B-Z]') AS past_series_a",
        "funding_rounds.funding_stage AS stages",
    )
    completed_exits = company_records.filter("kind = 'exit' AND status = 'completed'")
    exits = completed_exits.groupBy("company_uuid").agg(
        expr("any(exit_type IN ('acquisition', 'shutdown')) AS has_exited"),
        expr("any(exit_type = 'ipo') AS is_listed"),
        expr("min(exit_date) FILTER (WHERE exit_type = 'ipo') AS ipo_date"),
    )
    funding_totals = companies.select("company_uuid", "total_funding_usd")
    terms = _latest_funding_terms(company_master, company_records)
    return join_one_to_one(
        funding_totals, "company_uuid", rounds, exits, *terms
    ).selectExpr(
        "company_uuid",
        f"coalesce(slice(backers, 1, {KEY_INVESTORS}), array()) AS key_investors",
        "lead_investor",
        "valuation_inr",
        f"(total_funding_usd > {WELL_FUNDED_USD} OR past_series_a) IS TRUE AS is_well_funded",
        "is_listed IS TRUE AS is_listed",
        "ipo_date",
        f"{_LIFECYCLE_STAGE} AS lifecycle_stage",
    )


def peer_benchmarks(companies: DataFrame, company_master: DataFrame) -> DataFrame:
    """Compare each company's revenue with the exact median for its sector and funding stage.

    Ranks and medians come from a single range-partitioned sort, so a skewed sector, such as one
    with a third of all companies, never ends up in a single task.
    """
    sectors = company_master.selectExpr(
        "company_uuid",
        "explode(array_distinct(array_compact(sector_tags.sector))) AS sector",
    )
    revenues = (
        companies.filter("total_revenue IS NOT NULL")
        .join(sectors, "company_uuid")
        .selectExpr(
            "company_uuid",
            "struct(sector, last_funding_stage) AS peers",
            "total_revenue",
        )
    )
    ranked = with_dense_key(
        revenues.selectExpr("*", "struct(peers, ~total_revenue) AS by"), "by", "at"
    )
    ties = ranked.groupBy("peers", "total_revenue").agg(
        F.min("at").alias("tie_from"), F.max("at").alias("tie_to")
    )
    group_bounds = ties.groupBy("peers").agg(
        F.min("tie_from").alias("top"), F.max("tie_to").alias("end")
    )

    def middle_revenue_sql(offset: int) -> str:
        contains_midpoint = f"(top + end + {offset}) DIV 2 BETWEEN tie_from AND tie_to"
        return f"CAST(max(total_revenue) FILTER (WHERE {contains_midpoint}) AS decimal(20, 0))"

    medians = (
        lookup(ties, group_bounds, "peers")
        .groupBy("peers", "top", "end")
        .agg(expr(f"({middle_revenue_sql(0)} + {middle_revenue_sql(1)}) / 2 AS median"))
    )
    return lookup(
        lookup(ranked, ties, "peers", "total_revenue"), medians, "peers"
    ).selectExpr(
        "company_uuid",
        "peers.*",
        "total_revenue",
        "end - top + 1 AS peer_count",
        "double(median) AS median_revenue",
        "IF(total_revenue = median, 'at', IF(total_revenue > median, 'above', 'below'))"
        " AS versus_median",
        "tie_from - top + 1 AS revenue_rank",
    )


def target_accounts(company_records: DataFrame, as_of: date) -> DataFrame:
    """Return the sales target accounts active on `as_of`, each with its highest `priority_tier`."""
    is_active = (col("added_on") <= as_of) & ~(col("removed_on") <= as_of).eqNullSafe(
        True
    )
    listings = company_records.filter((col("kind") == "listing") & is_active)
    return listings.groupBy("company_uuid").agg(
        lit(True).alias("is_target_account"),
        F.min("priority_tier").alias("priority_tier"),
    )


def account_status(
    dim_company: DataFrame,
    employers: DataFrame,
    dim_contact: DataFrame,
    engagement: DataFrame,
    lifecycle: DataFrame,
    fact_crm_deals: DataFrame,
    targets: DataFrame,
) -> DataFrame:
    """Derive each company's account status from contacts and won deals, and flag sales targets."""
    contacts = join_one_to_one(
        employers,
        "contact_key",
        dim_contact.select("contact_key", "seniority"),
        engagement.select("contact_key", "engagement_tier"),
        lifecycle.select("contact_key", "is_plus_member"),
    )
    contact_stats = contacts.groupBy("company_uuid").agg(
        count("*").alias("contacts_count"),
        bool_or("is_plus_member").alias("has_plus_member"),
        bool_or(col("seniority").isin(*DECISION_MAKERS)).alias(
            "decision_maker_captured"
        ),
        expr("any(engagement_tier IN ('hot', 'engaged')) AS has_engaged"),
        expr("every(engagement_tier = 'dormant') AS all_dormant"),
    )
    won_deals = fact_crm_deals.filter("is_closed_won")
    deal_stats = won_deals.groupBy(col("primary_company_key").alias("company_key")).agg(
        count("*").alias("won_deals"),
        expr("any(deal_name ILIKE '%sponsor%') AS is_sponsor"),
    )
    accounts = join_one_to_one(
        dim_company.select("company_uuid", "company_key"), "company_key", deal_stats
    )
    flags = (
        "has_plus_member",
        "decision_maker_captured",
        "is_sponsor",
        "is_target_account",
    )
    return join_one_to_one(accounts, "company_uuid", contact_stats, targets).selectExpr(
        "company_uuid",
        "coalesce(contacts_count, 0) AS contacts_count",
        *[f"{flag} IS TRUE AS {flag}" for flag in flags],
        "priority_tier",
        f"{_ACCOUNT_STATUS} AS account_status",
    )


def _latest_funding_terms(
    company_master: DataFrame, company_records: DataFrame
) -> list[DataFrame]:
    """Return DataFrames with each company's latest reported valuation and lead investor.

    The lead must be one of the round's investors. Before the joins to funding rounds, reports are
    deduplicated to the latest per round (valuations) and per round and lead investor (leads).
    """
    reports = company_records.filter("kind = 'terms'")
    latest_report = F.max(struct("reported_at", "record_id", "valuation_inr")).alias(
        "report"
    )
    rounds = company_master.select("company_uuid", inline("funding_rounds"))

    valuation_reports = (
        reports.filter("valuation_inr > 0").groupBy("funding_uuid").agg(latest_report)
    )
    valuations = (
        lookup(rounds, valuation_reports, "funding_uuid", how="inner")
        .groupBy("company_uuid")
        .agg(
            expr(
                "max(struct(funding_date, report)).report.valuation_inr AS valuation_inr"
            )
        )
    )
    lead_uuid = col("lead_investor_uuid").alias("investor_uuid")
    lead_reports = reports.groupBy("funding_uuid", lead_uuid).agg(latest_report)
    investors = rounds.select("*", inline("investors")).filter("name IS NOT NULL")
    round_leads = lookup(
        investors, lead_reports, "funding_uuid", "investor_uuid", how="inner"
    )
    lead_investors = round_leads.groupBy("company_uuid").agg(
        expr("max(struct(funding_date, report, name)).name AS lead_investor")
    )
    return [valuations, lead_investors]
