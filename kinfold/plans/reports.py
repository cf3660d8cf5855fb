"""Dashboard reports, computed from a built warehouse without reading the raw tables."""

from pyspark.sql import DataFrame

from kinfold.identity import clusters, fuzzy, resolution
from kinfold.insights import companies, contacts, forms, marketing, revenue
from kinfold.models import company_standing, events
from kinfold.plans.warehouse import Warehouse

# Report name -> (report function, *names of its persisted input models).
REPORTS = {
    "executive_kpis": (contacts.executive_kpis, "contact_360"),
    "contact_distributions": (contacts.distributions, "contact_360"),
    "top_spenders": (contacts.top_spenders, "contact_360"),
    "newsletter_conversion": (contacts.newsletter_conversion, "contact_360"),
    "revenue_kpis": (revenue.revenue_kpis, "fact_orders"),
    "product_performance": (revenue.product_performance, "fact_orders"),
    "dim_date_revenue": (revenue.daily_revenue, "dim_date", "fact_orders"),
    "franchise_calendar": (events.franchise_calendar, "event_participation"),
    "event_conversion_funnel": (
        revenue.event_conversion_funnel,
        "event_participation",
        "fact_orders",
    ),
    "email_funnel": (marketing.email_funnel, "fact_marketing_touchpoints"),
    "form_breakdown_export": (forms.form_breakdown, "fact_form_submissions"),
    "form_program_breakdown": (forms.program_breakdown, "fact_form_submissions"),
    "company_kpis": (companies.company_kpis, "company_360"),
    "company_rankings": (companies.rankings, "company_360"),
    "company_peer_benchmarks": (
        company_standing.peer_benchmarks,
        "dim_company",
        "company_master",
    ),
    "most_merged_people": (resolution.most_merged, "unified_contacts"),
    "identity_coverage_report": (resolution.coverage_report, "identity_resolution"),
    "identity_graph_clusters": (clusters.identity_clusters, "identity_resolution"),
    "fuzzy_contact_match": (fuzzy.fuzzy_matches, "unified_contacts"),
}


def build_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Build the named report from the warehouse's current tables."""
    report_fn, *model_names = REPORTS[name]
    return report_fn(*map(warehouse.read, model_names))
