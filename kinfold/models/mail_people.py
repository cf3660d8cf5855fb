"""Email platform profiles, newsletter subscriptions, reachability and membership status."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, datediff, expr, inline, lit

from kinfold.functions.dates import iso_date
from kinfold.functions.lists import attribute_value
from kinfold.functions.text import fold
from kinfold.identity.records import normalize_record_email
from kinfold.operators.dedup import dedup_by_max
from kinfold.operators.frames import create_local_dataframe
from kinfold.operators.joins import join_one_to_one
from kinfold.sources.payloads import with_json_object

# Maps each profile column to its source attribute names.
PROFILE_ATTRIBUTES = {
    "first_name": ("First_Name",),
    "last_name": ("Last_Name",),
    "phone": ("Phone Number",),
    "company_name": ("Company_Name", "Company Name"),
    "designation": ("Designation",),
    "seniority": ("Seniority",),
    "city": ("cio_city",),
    "country": ("cio_country",),
    "linkedin_url": ("LinkedIn_Profile_URL",),
    "work_email": ("Work_Email",),
    "preferences": ("cio_subscription_preferences",),
    "unsubscribed": ("unsubscribed",),
    "whatsapp_optin": ("Whatsapp_Optin",),
    "membership_type": ("Plus_Membership_Type",),
    "start_date": ("Plus_Membership_Start_Date",),
    "expiry_date": ("Plus_Membership_Expiry_Date",),
    "cancellation_state": ("Plus_Cancellation_State",),
}

# Maps each newsletter to its topic key in the subscription preferences.
NEWSLETTER_TOPICS = {
    "daily": "topic_1",
    "weekly": "topic_2",
    "indepth": "topic_3",
    "deals": "topic_4",
    "outlook": "topic_5",
    "markets": "topic_6",
}

# Legacy status attributes (predating topics) for each newsletter, in priority order.
STATUS_ATTRIBUTES = {
    "daily": ("Daily_Newsletter_Status", "daily_newsletter_status"),
    "weekly": ("Weekly_Newsletter_Status",),
    "indepth": ("Indepth_Newsletter_Status", "InDepth_Newsletter_Status"),
    "markets": ("Market_Newsletter_Status",),
    "marketing": ("Marketing_Email_Status",),
    "lead_magnet": ("Lead_Magnet_Status", "Lead_Magnet2_Status"),
}

_REACHABILITY = """
    CASE WHEN unsubscribed = 'true' THEN 'unsubscribed'
         WHEN suppressed THEN 'suppressed'
         WHEN internal_customer_id IS NOT NULL THEN 'reachable'
         ELSE 'not_in_source' END
"""

_MEMBERSHIP_STATUS = """
    CASE WHEN cancellation_state != '' AND days_to_expiry > 0 THEN 'active_cancelling'
         WHEN days_to_expiry < 0 THEN 'churned'
         ELSE 'active' END
"""


def profiles(mail_people: DataFrame) -> DataFrame:
    """Return one row per person, taking the maximum of each attribute across all exports."""
    attributes_df = mail_people.select(
        "internal_customer_id",
        col("email_addr").alias("email"),
        "suppressed",
        *[
            attribute_value(*names).alias(column)
            for column, names in PROFILE_ATTRIBUTES.items()
        ],
    )
    agg_exprs = [expr(f"max({name}) AS {name}") for name in attributes_df.columns[1:]]
    return attributes_df.groupBy("internal_customer_id").agg(*agg_exprs)


def contact_subscriptions(
    contact_keys: DataFrame, mail_profiles: DataFrame
) -> DataFrame:
    """Derive each contact's subscriptions, reachability and membership from their mail profile."""
    normalized_df = mail_profiles.select(
        normalize_record_email("email").alias("email"),
        "internal_customer_id",
        "preferences",
        "unsubscribed",
        "suppressed",
        "whatsapp_optin",
        "membership_type",
        "start_date",
        "expiry_date",
        "work_email",
    )
    deduped_df = dedup_by_max(normalized_df, ["email"], ["internal_customer_id"])
    topic_fields = ", ".join(f"{topic}: string" for topic in NEWSLETTER_TOPICS.values())
    parsed_df = with_json_object(
        deduped_df, "preferences", f"topics: struct<{topic_fields}>", "choices"
    )

    topic_paths = {
        name: f"choices.topics.{topic}" for name, topic in NEWSLETTER_TOPICS.items()
    }
    status_exprs = [
        f"decode({path}, 'true', 'subscribed', 'false', 'unsubscribed', 'unknown')"
        f" AS {name}_newsletter"
        for name, path in topic_paths.items()
    ]
    subscribed_count = " + ".join(
        f"int({path} <=> 'true')" for path in topic_paths.values()
    )
    subscriptions_df = join_one_to_one(contact_keys, "email", parsed_df).selectExpr(
        "contact_key",
        *status_exprs,
        f"{subscribed_count} AS newsletters_subscribed",
        f"{_REACHABILITY} AS email_reachability",
        "coalesce(whatsapp_optin, 'No') AS whatsapp_optin",
        "expiry_date AS plus_expiry_date",
        "start_date AS plus_start_date",
        "nullif(membership_type, '') AS plus_membership_type",
        "unsubscribed <=> 'true' AS is_globally_unsubscribed",
        "suppressed IS TRUE AS is_suppressed",
        "work_email",
        "internal_customer_id AS mail_person_id",
    )
    return subscriptions_df.withColumns(
        {name: iso_date(name) for name in ("plus_start_date", "plus_expiry_date")}
    )


def newsletter_subscriptions(mail_people: DataFrame) -> DataFrame:
    """Return the highest-priority non-empty status attribute per person and newsletter."""
    attribute_map_df = create_local_dataframe(
        mail_people.sparkSession,
        [
            (attribute, newsletter, -rank)
            for newsletter, attributes in STATUS_ATTRIBUTES.items()
            for rank, attribute in enumerate(attributes)
        ],
        "source_field string, newsletter string, preference int",
    )
    statuses_df = (
        mail_people.select("internal_customer_id", inline("attributes"))
        .select(
            "internal_customer_id",
            col("attribute_name").alias("source_field"),
            fold("attribute_value").alias("status"),
        )
        .join(broadcast(attribute_map_df), "source_field")
        .filter("status != ''")
    )
    key_cols = ["internal_customer_id", "newsletter"]
    deduped_df = dedup_by_max(statuses_df, key_cols, ["preference", "status"])
    return deduped_df.select(*key_cols, "status", "source_field")


def membership_lifecycle(mail_profiles: DataFrame, as_of: date) -> DataFrame:
    """Return each member's dates, days to expiry and status (active, cancelling or churned)."""
    members_df = mail_profiles.filter("membership_type != ''").withColumns(
        {name: iso_date(name) for name in ("start_date", "expiry_date")}
    )
    return members_df.withColumn(
        "days_to_expiry", datediff("expiry_date", lit(as_of))
    ).selectExpr(
        "internal_customer_id",
        "membership_type",
        "start_date",
        "expiry_date",
        "days_to_expiry",
        f"{_MEMBERSHIP_STATUS} AS status",
    )
