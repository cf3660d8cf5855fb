"""Multi-source fallbacks for contact fields that the dimension reads from a single system."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    get_json_object,
    isnotnull,
    length,
    lit,
    struct,
    when,
)

from kinfold.functions import ColumnOrName, contact, places, roles
from kinfold.functions.lists import meta_value
from kinfold.functions.text import scrub
from kinfold.identity.records import normalize_record_email
from kinfold.operators.frames import union_all
from kinfold.operators.joins import join_one_to_one

MIN_INDUSTRY_LENGTH = 3


def _clean_industry(text: Column) -> Column:
    return when(length(scrub(text)) >= MIN_INDUSTRY_LENGTH, scrub(text))


# Each field's cleaning function and its sources, highest priority first.
FIELDS: dict[str, tuple[Callable[[Column], Column], tuple[str, ...]]] = {
    "linkedin_slug": (
        contact.profile_slug,
        ("users", "mail", "surveys", "crm", "forms", "app"),
    ),
    "industry": (_clean_industry, ("users", "forms", "surveys")),
    "seniority": (roles.seniority, ("users", "mail", "forms")),
    "state": (places.state, ("users", "shop")),
    "country": (places.country, ("users", "mail", "shop")),
}


def stated_values(
    contact_records: DataFrame,
    site_users: DataFrame,
    mail_profiles: DataFrame,
    shop_posts: DataFrame,
    form_entry_contacts: DataFrame,
    form_profile_links: DataFrame,
    survey_responses: DataFrame,
) -> DataFrame:
    """Return the top-ranked raw `value` and its `source` for each email and field.

    Candidates are ranked by source priority, then by recency, then by greatest value.
    """
    linkedin_records = contact_records.filter(
        "source_system != 'forms' AND linkedin_url IS NOT NULL"
    )
    # Most entries and profiles have none of these fields, so drop them before sorting by email.
    entries = form_entry_contacts.filter("industry != '' OR seniority != ''")
    profiles = mail_profiles.filter("seniority != '' OR country != ''")
    candidates = [
        linkedin_records.selectExpr(
            "source_system AS source",
            "email",
            "seen_at",
            "linkedin_url AS linkedin_slug",
        ),
        _select_source_candidates(
            "forms",
            form_profile_links,
            "email",
            "date_created",
            linkedin_slug="linkedin_url",
        ),
        _select_source_candidates(
            "users",
            site_users,
            "user_email",
            "user_registered",
            industry=meta_value("industry"),
            seniority=meta_value("billing_seniority"),
            state=meta_value("billing_state"),
            country=meta_value("billing_country"),
        ),
        _select_source_candidates(
            "mail", profiles, "email", "NULL", seniority="seniority", country="country"
        ),
        _select_source_candidates(
            "shop",
            shop_posts.filter("post_type = 'shop_order'"),
            meta_value("_billing_email"),
            "post_date",
            state=meta_value("_billing_state"),
            country=meta_value("_billing_country"),
        ),
        _select_source_candidates(
            "forms",
            entries,
            "email",
            "date_created",
            industry="industry",
            seniority="seniority",
        ),
        _select_source_candidates(
            "surveys",
            survey_responses,
            "email",
            "submitted_at",
            industry=get_json_object("answers_json", "$.Sector"),
        ),
    ]
    return union_all(candidates).groupBy("email").agg(*map(_top_ranked_value, FIELDS))


def source_fallbacks(dim_contact: DataFrame, stated: DataFrame) -> DataFrame:
    """Return each contact's five cleaned fallback fields and their sources.

    Values are cleaned after ranking, so an invalid value from a high-priority source yields null
    rather than the next source's value. Only seniority has a further fallback: the value that the
    dimension derived from the job title.
    """
    contacts = dim_contact.selectExpr("contact_key", "email", "seniority AS from_title")
    columns = {}
    for name, (clean, _) in FIELDS.items():
        columns[name] = clean(col(f"{name}.value"))
        columns[f"{name}_source"] = col(f"{name}.source")
    cleaned = join_one_to_one(contacts, "email", stated).withColumns(columns)

    sources = {f"{n}_source": when(isnotnull(n), col(f"{n}_source")) for n in FIELDS}
    fallback_source = when(isnotnull("from_title"), "dimension")
    sources["seniority_source"] = coalesce(sources["seniority_source"], fallback_source)
    filled = cleaned.withColumns(
        sources | {"seniority": coalesce("seniority", "from_title")}
    )
    return filled.select("contact_key", *columns)


def beside_the_dimension(fallbacks: DataFrame) -> DataFrame:
    """Alias the fields as filled_<name> to avoid dimension column collisions in the wide table."""
    return fallbacks.selectExpr(
        "contact_key", *[f"{name} AS filled_{name}" for name in FIELDS]
    )


def _select_source_candidates(
    source: str,
    df: DataFrame,
    email: ColumnOrName,
    seen_at: str,
    **fields: ColumnOrName,
) -> DataFrame:
    base_columns = (
        lit(source),
        normalize_record_email(email),
        expr(f"CAST({seen_at} AS timestamp)"),
    )
    return df.select(*base_columns, *fields.values()).toDF(
        "source", "email", "seen_at", *fields
    )


def _top_ranked_value(field: str) -> Column:
    value = col(field)
    sources_ascending = list(reversed(FIELDS[field][1]))
    priority = array_position(lit(sources_ascending), col("source"))
    candidate = struct(
        priority.alias("trust"), "seen_at", value.alias("value"), "source"
    )
    return F.max(when(value != "", candidate)).alias(field)
