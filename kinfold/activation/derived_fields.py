"""Campaign targeting fields derived from contact, career and employer data."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, lit, months_between, when

from kinfold.activation import segments
from kinfold.activation.changes import publish_changes
from kinfold.activation.outbox import Outbox, build_payloads
from kinfold.functions.company import headcount_band, revenue_band
from kinfold.functions.contact import is_staff_email
from kinfold.functions.dates import month_index
from kinfold.functions.numbers import CRORE
from kinfold.functions.rules import bucketize, case_when
from kinfold.models.enrichment import PERSON_INVESTOR_PREFIX
from kinfold.models.funding import investments, top_sectors
from kinfold.models.mail_people import NEWSLETTER_TOPICS
from kinfold.operators.joins import join_one_to_one, lookup
from kinfold.storage.scratch import stage

# Exclusive upper bounds, in INR, for contact lifetime value and company valuation buckets.
VALUE_BANDS = {"none": 0.01, "low": 5_000, "mid": 25_000}
VALUATION_BANDS = {
    "<100Cr": 100 * CRORE,
    "100-1000Cr": 1000 * CRORE,
    "1000-8000Cr": 8000 * CRORE,
}

RECENT_FUNDING_MONTHS = 12

# Fields synced to the marketing platform. Those that change daily are excluded because they would
# trigger a full resync every day.
SYNCED_FIELDS = (
    "lifecycle_stage",
    "plus_tier",
    "renewal_status",
    "has_churned",
    "is_upsell_candidate",
    "is_power_user",
    "is_high_intent",
    "ltv_bucket",
    "channel_preference",
    "content_topics",
    "first_source",
    "is_founder",
    "is_speaker",
    "is_program_alumni",
    "company_lifecycle_stage",
    "company_employee_bucket",
    "company_account_status",
)

# Input columns selected from the wide `contact_360` table.
_KEY_COLUMNS = (
    "email",
    "contact_key",
    "unified_contact_id",
    "person_uuid",
    "company_uuid",
)
_FACT_COLUMNS = (
    "phone",
    "seniority",
    "filled_country",
    "education_institution",
    "is_premier_alumni",
    *[f"{name}_newsletter" for name in NEWSLETTER_TOPICS],
    "email_reachability",
    "whatsapp_optin",
    "plus_expiry_date",
    "engagement_tier",
    "combined_score",
    "net_ltv",
    "company_employee_count",
    "company_total_revenue",
    "company_profit",
    "company_founded_year",
    "company_last_funding_date",
)


def derived_fields(
    contact_360: DataFrame,
    lifecycle: DataFrame,
    journeys: DataFrame,
    registrations: DataFrame,
    churn_risk: DataFrame,
    people: DataFrame,
    employers: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build one row per contact with status, history, career and employer fields.

    Unknown values stay null: for example, `is_abroad` is null when the country is missing.
    Career and employer lookups use only the contact's key columns and drop unmatched contacts, so
    the wide row is assembled only once.
    """
    contacts = stage(contact_360.select(*_KEY_COLUMNS, *_FACT_COLUMNS), "contacts")

    def rekey_by_contact(df: DataFrame, join_key: str) -> DataFrame:
        return lookup(
            contacts.select("contact_key", join_key), df, join_key, how="inner"
        ).drop(join_key)

    joined = join_one_to_one(
        _derive_contact_fields(contacts, as_of),
        "contact_key",
        rekey_by_contact(churn_risk.drop("purchases"), "email"),
        lifecycle,
        journeys,
        _derive_event_roles(registrations),
        rekey_by_contact(people, "person_uuid"),
        rekey_by_contact(employers, "company_uuid"),
    )
    return joined.fillna(False, ["is_speaker", "is_program_alumni"]).withColumns(
        {
            "is_founder": F.expr("(is_founder OR ventures_founded > 0) IS TRUE"),
            "is_upsell_candidate": F.expr("is_upsell_candidate AND NOT is_plus_member"),
            "years_known": _years_since("first_seen_date", as_of),
        }
    )


def person_fields(careers: DataFrame, company_master: DataFrame) -> DataFrame:
    """Return each enriched person's career fields and, for investors, their top sectors."""
    individual_investments = investments(company_master).filter(
        col("investor_uuid").startswith(PERSON_INVESTOR_PREFIX)
    )
    investor_sectors = top_sectors(individual_investments).selectExpr(
        f"substr(investor_uuid, {len(PERSON_INVESTOR_PREFIX) + 1}) AS person_uuid",
        "top_sectors AS thesis_sectors",
    )
    return join_one_to_one(careers, "person_uuid", investor_sectors)


def employer_fields(funding_profile: DataFrame, account_status: DataFrame) -> DataFrame:
    """Return each company's funding and account fields, prefixed with `company_`."""
    valuation_bucket = bucketize("valuation_inr", VALUATION_BANDS, top="8000Cr+")
    funding = funding_profile.withColumn("valuation_bucket", valuation_bucket)
    joined = join_one_to_one(funding, "company_uuid", account_status)
    fields = joined.drop("company_uuid").columns
    return joined.withColumnsRenamed({name: f"company_{name}" for name in fields})


def publish_fields(fields: DataFrame, contactable: DataFrame, outbox: Outbox) -> int:
    """Publish field changes for contacts who have not opted out, and return the contact count."""
    eligible = fields.join(contactable, "contact_key", "left_semi")
    return publish_changes(
        build_payloads(eligible, "email", *SYNCED_FIELDS), outbox, "attributes"
    )


def _derive_contact_fields(contact_360: DataFrame, as_of: date) -> DataFrame:
    subscriptions = [
        when(col(f"{name}_newsletter") == "subscribed", name)
        for name in NEWSLETTER_TOPICS
    ]
    months_since_funding = month_index(lit(as_of)) - month_index(
        "company_last_funding_date"
    )
    fields = {
        "is_founder": col("seniority") == "Founder",
        "is_staff": is_staff_email("email"),
        "is_abroad": col("filled_country") != "India",
        "alma_mater": col("education_institution"),
        "alma_mater_tier": _case_when(
            premier="is_premier_alumni", other="education_institution IS NOT NULL"
        ),
        "newsletter_subscriptions": array_compact(array(*subscriptions)),
        "channel_preference": _case_when(
            "none",
            email="email_reachability = 'reachable'",
            whatsapp="phone IS NOT NULL AND whatsapp_optin = 'Yes'",
            phone="phone IS NOT NULL",
        ),
        "is_upsell_candidate": segments.is_upsell_candidate(as_of),
        "is_power_user": segments.is_power_user(contact_360),
        "ltv_bucket": bucketize("net_ltv", VALUE_BANDS, top="high"),
        "company_employee_bucket": headcount_band(col("company_employee_count")),
        "company_revenue_bucket": revenue_band("company_total_revenue"),
        "company_profitability_status": _case_when(
            "unknown",
            profitable="company_profit > 0",
            breakeven="company_profit = 0",
            loss_making="company_profit < 0",
        ),
        "company_years_since_founded": as_of.year - col("company_founded_year"),
        "company_years_since_last_funding": _years_since(
            "company_last_funding_date", as_of
        ),
        "company_fundraising_momentum": bucketize(
            months_since_funding,
            {"raised_recently": RECENT_FUNDING_MONTHS},
            top="stale",
        ),
    }
    return contact_360.select(
        *_KEY_COLUMNS, *[expr.alias(name) for name, expr in fields.items()]
    )


def _derive_event_roles(registrations: DataFrame) -> DataFrame:
    """Flag speakers and program alumni. Attendance is required; registration is not enough."""
    return (
        registrations.filter("status = 'attended'")
        .groupBy("contact_key")
        .agg(
            F.expr("any(registration_type = 'speaker') AS is_speaker"),
            F.expr("any(registration_type = 'cohort') AS is_program_alumni"),
        )
    )


def _case_when(default: str | None = None, **conditions: str) -> Column:
    return case_when(
        ((label, F.expr(condition)) for label, condition in conditions.items()), default
    )


def _years_since(day: Column | str, as_of: date) -> Column:
    years = F.round(months_between(lit(as_of), day) / 12, 1)
    return when(years >= 0, years)
