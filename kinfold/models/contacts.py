"""The contact dimension: valid contacts, cleaned and assigned surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from kinfold.functions import contact, places, roles
from kinfold.functions.company import company_name
from kinfold.functions.text import scrub
from kinfold.models import accounts
from kinfold.operators.joins import join_one_to_one
from kinfold.operators.ranking import with_dense_key

# Meta keys for attributes that are only available from site accounts.
_ACCOUNT_KEYS = (
    "billing_seniority",
    "billing_state",
    "billing_country",
    "company_function",
    "company_type",
    "industry",
    "signup_source",
)


def real_people(unified_contacts: DataFrame) -> DataFrame:
    """Return the unified contacts that have a usable email, excluding test records."""
    is_test_name = col("first_name").contains("test").eqNullSafe(True)
    valid_contacts = unified_contacts.filter(
        contact.is_real_email("primary_email") & ~is_test_name
    )
    return valid_contacts.withColumnsRenamed(
        {"primary_email": "email", "primary_phone": "phone"}
    )


def contact_keys(people: DataFrame) -> DataFrame:
    """Build the key lookup for fact tables: dense `contact_key`, unified contact ID and email."""
    identifiers = people.select("unified_contact_id", "email")
    return with_dense_key(identifiers, "unified_contact_id", "contact_key")


def clean_contacts(people: DataFrame, site_users: DataFrame) -> DataFrame:
    """Clean each contact's golden record and enrich it from their latest site account."""
    phone = col("phone")
    return join_one_to_one(
        people, "email", accounts.latest_by_email(site_users, *_ACCOUNT_KEYS)
    ).select(
        "unified_contact_id",
        "email",
        contact.person_name("first_name").alias("first_name"),
        contact.person_name("last_name").alias("last_name"),
        when(~contact.is_fake_phone(phone), phone).alias("phone"),
        company_name("company_name").alias("company_name"),
        roles.designation("designation").alias("designation"),
        roles.seniority("billing_seniority", "designation").alias("seniority"),
        places.city("city").alias("city"),
        places.state("billing_state").alias("state"),
        places.country("billing_country").alias("country"),
        contact.profile_slug("linkedin_url").alias("linkedin_slug"),
        "source_count",
        "found_in_systems",
        scrub("linkedin_url").alias("linkedin_url"),
        roles.job_function("company_function").alias("job_function"),
        roles.employer_type("company_type").alias("user_type"),
        scrub("industry").alias("industry"),
        scrub("signup_source").alias("signup_source"),
        col("user_registered").alias("registered_at"),
    )


def dim_contact(keys: DataFrame, contacts: DataFrame) -> DataFrame:
    """Join surrogate keys to the cleaned contacts, which are already partitioned by email."""
    joined = join_one_to_one(contacts, "email", keys.select("email", "contact_key"))
    return joined.select("contact_key", *contacts.columns)


def jobs(contacts: DataFrame) -> DataFrame:
    """Select each contact's employer and seniority, the only attributes account models need."""
    return contacts.select("contact_key", "email", "company_name", "seniority")
