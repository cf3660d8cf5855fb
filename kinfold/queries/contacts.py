"""Contact-level queries: the contact dimension, the wide table and its sections."""

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from kinfold.learning import first_names
from kinfold.models.enrichment import with_portfolio_lists
from kinfold.models.mail_people import NEWSLETTER_TOPICS
from kinfold.queries.building import (
    AS_OF,
    model,
    models,
    stored,
    get_or_create_warehouse,
)
from kinfold.sources.tables import read_table
from kinfold.storage.exports import export_csv
from kinfold.storage.scratch import stage

logger = logging.getLogger(__name__)

# Self-reported values from this date onward are held out of training to evaluate the predictions.
HOLDOUT_START = datetime(2025, 6, 15, tzinfo=UTC)


def dim_contact(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist one cleaned row per real person, with a dense surrogate key."""
    return stored(spark, input_dir, output_dir, "contacts", "dim_contact").select(
        "contact_key",
        "unified_contact_id",
        "email",
        "first_name",
        "last_name",
        "phone",
        "company_name",
        "designation",
        "seniority",
        "city",
        "state",
        "country",
        "linkedin_slug",
        "source_count",
        "found_in_systems",
    )


def contact_360(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Persist the wide contact table, with all of a contact's attributes in one row."""
    return stored(spark, input_dir, output_dir, "contact_360", as_of=as_of)


def contact_subscriptions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each contact's newsletter preferences, email reachability and membership expiry."""
    return model(spark, input_dir, "contact_subscriptions").select(
        "contact_key",
        *[f"{topic}_newsletter" for topic in NEWSLETTER_TOPICS],
        "newsletters_subscribed",
        "email_reachability",
        "whatsapp_optin",
        "plus_expiry_date",
    )


def contact_order_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate orders, revenue, refunds and lifetime value per contact with a purchase attempt."""
    return model(spark, input_dir, "contact_order_rollup")


def contact_event_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate events and programs for each participating contact."""
    return model(spark, input_dir, "contact_event_rollup").select(
        "contact_key",
        "paid_event_tickets",
        "free_event_registrations",
        "event_franchises",
        "first_event_year",
        "last_event_year",
        "years_as_paid_attendee",
        "event_revenue",
        "event_refunds",
        "paid_event_names",
        "registered_event_names",
        "events_engaged",
        "programs_joined",
        "program_franchises",
    )


def contact_activity_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate form submissions and message responses per contact, with the latest of each."""
    return model(spark, input_dir, "contact_activity_rollup").drop("last_click_date")


def contact_properties(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return memberships, events, programs and content for contacts who interacted with any."""
    return model(spark, input_dir, "contact_properties").select(
        "contact_key",
        "properties",
        "property_names",
        "membership_properties",
        "event_properties",
        "program_properties",
        "content_properties",
        "paid_properties",
        "paid_property_names",
        "property_types",
    )


def contact_interest_tags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer each contact's interest tags from their forms, events, newsletters and employer."""
    return model(spark, input_dir, "contact_interest_tags")


def recency_anchors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the anchor dates from which each contact's paid and unpaid engagement scores decay."""
    engagement = model(spark, input_dir, "contact_engagement")
    return engagement.select("contact_key", "paid_anchor", "nonpaid_anchor")


def engagement_scores(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each contact's recency-weighted scores and engagement tier."""
    return model(spark, input_dir, "contact_engagement", as_of).select(
        "contact_key",
        "paid_score",
        "nonpaid_score",
        "combined_score",
        "paid_normalized",
        "nonpaid_normalized",
        "combined_normalized",
        "engagement_tier",
    )


def contact_company_enrichment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the sector, funding, size, investors and tags of each contact's employer."""
    return model(spark, input_dir, "contact_company_enrichment").select(
        "contact_key",
        "company_uuid",
        "company_sectors",
        "company_sub_sectors",
        "company_total_funding_usd",
        "company_last_funding_stage",
        "company_total_revenue",
        "company_employee_count",
        "company_investors",
        "company_is_unicorn",
        "company_is_soonicorn",
        "company_is_launchpad_winner",
    )


def contact_person_enrichment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each contact's current job, education and investments, matched by profile URL."""
    sources = models(spark, input_dir, "contact_person_enrichment", "company_master")
    return with_portfolio_lists(*sources).select(
        "contact_key",
        "person_uuid",
        "current_company",
        "job_title",
        "education_institution",
        "education_degree",
        "is_premier_alumni",
        "is_investor",
        "investments_made",
        "portfolio_companies",
        "best_designation",
    )


def contact_source_fallbacks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist contact profile URL, industry, seniority and location, coalesced across sources."""
    return stored(spark, input_dir, output_dir, "contact_source_fallbacks")


def contact_lifecycle(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each contact's stage, membership tier, renewal status and churn/reactivation dates."""
    return model(spark, input_dir, "contact_lifecycle", as_of)


def contact_journeys(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each contact's first-touch source, last activity date and topics read."""
    return model(spark, input_dir, "contact_journeys", as_of)


def profile_careers(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return experience, past employers, ventures, exits and top degree per researched profile."""
    return model(spark, input_dir, "profile_careers", as_of)


def first_name_labelling(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label each account with a predicted gender, export the labels as CSV and log their counts."""
    users = read_table(spark, input_dir, "site_users")
    labelled_users = stage(first_names.label_users(users, HOLDOUT_START), "labels")
    export_csv(
        labelled_users,
        get_or_create_warehouse(spark, output_dir).new_export("first_name_labels"),
    )
    for row in sorted(first_names.count_labels(labelled_users).collect()):
        logger.info("%s with %s confidence: %d users", *row)
    return labelled_users
