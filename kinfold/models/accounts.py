"""Site account models that flatten key-value metadata into cleaned columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from kinfold.functions import contact, places, roles
from kinfold.functions.company import company_name
from kinfold.functions.lists import meta_value
from kinfold.functions.text import fold
from kinfold.operators.dedup import dedup_by_max


def with_meta_columns(site_users: DataFrame, *meta_keys: str) -> DataFrame:
    """Replace the `meta` array with one column per given meta key."""
    return site_users.withColumns({key: meta_value(key) for key in meta_keys}).drop(
        "meta"
    )


def latest_by_email(site_users: DataFrame, *meta_keys: str) -> DataFrame:
    """Return the most recently registered account per email, with `meta_keys` as columns."""
    accounts = with_meta_columns(site_users, *meta_keys).withColumn(
        "email", fold("user_email")
    )
    return dedup_by_max(
        accounts.drop("user_email"), ["email"], ["user_registered", "user_id"]
    )


def normalize_match_keys(site_users: DataFrame) -> DataFrame:
    """Normalize each account's email, phone and LinkedIn slug for identity resolution."""
    email = fold("user_email")
    match_keys = with_meta_columns(site_users, "billing_phone", "linkedin").select(
        "user_id",
        when(contact.is_valid_email(email), email).alias("email"),
        contact.mobile_number("billing_phone").alias("phone"),
        contact.profile_slug("linkedin").alias("linkedin_slug"),
    )
    is_fake = contact.is_fake_phone(col("phone")).alias("is_fake_phone")
    return match_keys.select("user_id", "email", "phone", is_fake, "linkedin_slug")


def names(site_users: DataFrame) -> DataFrame:
    """Return each account's first, last and company name, with placeholder values removed."""
    return with_meta_columns(
        site_users, "first_name", "last_name", "billing_company"
    ).select(
        "user_id",
        contact.person_name("first_name").alias("first_name"),
        contact.person_name("last_name").alias("last_name"),
        company_name("billing_company").alias("company_name"),
    )


def locations(site_users: DataFrame) -> DataFrame:
    """Map each account's city, state and country to their canonical names."""
    return with_meta_columns(
        site_users, "billing_city", "billing_state", "billing_country"
    ).select(
        "user_id",
        places.city("billing_city").alias("city"),
        places.state("billing_state").alias("state"),
        places.country("billing_country").alias("country"),
    )


def classify_seniority(site_users: DataFrame) -> DataFrame:
    """Bucket each account by self-reported seniority, falling back to its job title."""
    keys = ("billing_seniority", "billing_designation")
    return with_meta_columns(site_users, *keys).select(
        "user_id", roles.seniority(*keys).alias("seniority")
    )


def classify_job_functions(site_users: DataFrame) -> DataFrame:
    """Classify each account's job function and employer type."""
    return with_meta_columns(site_users, "company_function", "company_type").select(
        "user_id",
        roles.job_function("company_function").alias("job_function"),
        roles.employer_type("company_type").alias("user_type"),
    )


def normalize_designations(site_users: DataFrame) -> DataFrame:
    """Standardize the spelling of each account's job title."""
    return with_meta_columns(site_users, "billing_designation").select(
        "user_id", roles.designation("billing_designation").alias("designation")
    )
