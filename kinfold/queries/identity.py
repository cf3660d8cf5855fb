"""Identity resolution queries."""

import logging

from pyspark.sql import DataFrame, SparkSession

from kinfold.identity import clusters, fuzzy, resolution
from kinfold.queries.building import model, new_run, stored

logger = logging.getLogger(__name__)


def contact_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return contact records from all seven source systems in a common schema."""
    return model(spark, input_dir, "contact_records")


def identity_resolution(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each record's unified contact ID and the unified contacts, and log match coverage."""
    run = new_run(spark, input_dir, output_dir)
    resolved_df, _ = run.store("identity_resolution", "unified_contacts")
    for row in sorted(resolution.coverage_report(resolved_df).collect()):
        logger.info("%s %s: %d records, %d people", *row)
    return resolved_df.select(
        "unified_contact_id",
        "source_system",
        "source_id",
        "email",
        "phone",
        "matched_by",
    )


def unified_contacts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one golden record per person, using the best source value for each field."""
    run = new_run(spark, input_dir, output_dir)
    return resolution.with_address_lists(
        *run.store("unified_contacts", "contact_addresses")
    )


def contact_addresses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per person and email address or phone number."""
    return stored(spark, input_dir, output_dir, "contact_addresses")


def most_merged_people(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 100 contacts by number of merged records, for manual review."""
    return resolution.most_merged(model(spark, input_dir, "unified_contacts"))


def identity_coverage_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count records and people by source, match type and number of records per person."""
    return resolution.coverage_report(model(spark, input_dir, "identity_resolution"))


def identity_graph_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find connected components of identities linked by shared phones and profile links."""
    return clusters.identity_clusters(model(spark, input_dir, "identity_resolution"))


def fuzzy_contact_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fuzzy-match each contact without a usable email or phone to the closest known contact."""
    return fuzzy.fuzzy_matches(model(spark, input_dir, "unified_contacts"))


def company_resolution(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each contact's matched company from the research database and the match method."""
    return stored(spark, input_dir, output_dir, "company_resolution")
