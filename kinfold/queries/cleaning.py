"""Queries that apply the cleaning rules to site accounts and event names."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.models import accounts, events
from kinfold.sources.tables import read_table


def normalize_contact_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalize each account's email, phone and profile handle into match keys."""
    return accounts.normalize_match_keys(read_table(spark, input_dir, "site_users"))


def clean_names_companies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each account's title-cased name and its company, with placeholder values removed."""
    return accounts.names(read_table(spark, input_dir, "site_users"))


def normalize_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalize each account's city, state and country by resolving aliases and codes."""
    return accounts.locations(read_table(spark, input_dir, "site_users"))


def normalize_seniority(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each account's seniority from its self-reported value, falling back to job title."""
    return accounts.classify_seniority(read_table(spark, input_dir, "site_users"))


def normalize_job_function(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each account's job function and employer type."""
    return accounts.classify_job_functions(read_table(spark, input_dir, "site_users"))


def normalize_designation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalize each account's job title to its canonical spelling."""
    return accounts.normalize_designations(read_table(spark, input_dir, "site_users"))


def event_name_classification(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify form titles and ticket names by franchise, format, role, pass tier and edition."""
    return events.classify_event_names(
        read_table(spark, input_dir, "form_defs"),
        read_table(spark, input_dir, "shop_posts"),
    )
