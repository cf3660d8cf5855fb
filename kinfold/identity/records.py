"""Standardize contact records from all seven source systems into a common schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from kinfold.functions import ColumnOrName
from kinfold.functions.lists import meta_value
from kinfold.functions.text import EXPORTED_NULLS, fold, null_if_in
from kinfold.operators.frames import union_all

# Source systems in priority order, most trusted first.
SOURCE_SYSTEMS = ("users", "mail", "shop", "surveys", "forms", "crm", "app")

CONTACT_FIELDS = (
    "first_name",
    "last_name",
    "phone",
    "company_name",
    "designation",
    "city",
    "linkedin_url",
)

# Mappings from contact field to meta key, for accounts and orders.
ACCOUNT_META_KEYS = {
    "first_name": "first_name",
    "last_name": "last_name",
    "phone": "billing_phone",
    "company_name": "billing_company",
    "designation": "billing_designation",
    "city": "billing_city",
    "linkedin_url": "linkedin",
}
ORDER_META_KEYS = {
    "email": "_billing_email",
    "first_name": "_billing_first_name",
    "last_name": "_billing_last_name",
    "phone": "_billing_phone",
    "company_name": "_billing_company",
    "city": "_billing_city",
}


def contact_records(
    site_users: DataFrame,
    mail_profiles: DataFrame,
    shop_posts: DataFrame,
    survey_responses: DataFrame,
    form_entry_contacts: DataFrame,
    crm_contacts: DataFrame,
    app_profiles: DataFrame,
) -> DataFrame:
    """Union all source records that have an email. Only emails are normalized; duplicates remain."""
    accounts_df = _with_meta_columns(site_users, ACCOUNT_META_KEYS).withColumnRenamed(
        "user_email", "email"
    )
    orders_df = _with_meta_columns(
        shop_posts.filter("post_type = 'shop_order'"), ORDER_META_KEYS
    )
    # Form and CRM email fields can also contain unrelated answers and notes.
    has_at_sign = col("email").contains("@")
    records_df = union_all(
        [
            _to_contact_records("users", accounts_df, "user_id", "user_registered"),
            _to_contact_records("mail", mail_profiles, "internal_customer_id"),
            _to_contact_records("shop", orders_df, "post_id", "post_date"),
            _to_contact_records(
                "surveys", survey_responses, "response_id", "submitted_at"
            ),
            _to_contact_records(
                "forms",
                form_entry_contacts.filter(has_at_sign),
                "entry_id",
                "date_created",
            ),
            _to_contact_records(
                "crm", crm_contacts.filter(has_at_sign), "crm_contact_id", "modified_at"
            ),
            _to_contact_records("app", app_profiles, "profile_id"),
        ]
    )
    return records_df.select(
        "source_system",
        "source_id",
        normalize_record_email("email").alias("email"),
        *[null_if_in(name, *EXPORTED_NULLS).alias(name) for name in CONTACT_FIELDS],
        "seen_at",
    ).filter("email != ''")


def normalize_record_email(text: ColumnOrName) -> Column:
    """Trim and lowercase a contact record's email without validating it."""
    return fold(null_if_in(text, *EXPORTED_NULLS))


def _with_meta_columns(df: DataFrame, meta_keys: dict[str, str]) -> DataFrame:
    return df.withColumns({name: meta_value(key) for name, key in meta_keys.items()})


def _to_contact_records(
    source_system: str, df: DataFrame, id_col: str, seen_at_expr: str = "NULL"
) -> DataFrame:
    source_columns = df.columns
    return df.selectExpr(
        f"'{source_system}' AS source_system",
        f"CAST({id_col} AS string) AS source_id",
        f"CAST({seen_at_expr} AS timestamp) AS seen_at",
        "email",
        *[name for name in CONTACT_FIELDS if name in source_columns],
    )
