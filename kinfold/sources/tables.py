"""Schemas and readers for raw tables, each a <table>.parquet file or folder in the input folder."""

from pyspark.sql import DataFrame, SparkSession

_META_TYPE = "array<struct<meta_key: string, meta_value: string>>"

SCHEMAS = {
    "site_users": f"user_id bigint, user_email string, user_registered timestamp, meta {_META_TYPE}",
    "shop_posts": f"""
        post_id bigint, post_type string, post_status string, post_date timestamp, meta {_META_TYPE},
        order_items array<struct<
            order_item_id: bigint, order_item_name: string, order_item_type: string>>
    """,
    "form_defs": "form_id bigint, title string, display_meta string",
    "form_entries": """
        entry_id bigint, form_id bigint, status string, date_created timestamp, source_url string
    """,
    "form_entry_meta": """
        meta_id bigint, form_id bigint, entry_id bigint, meta_key string, meta_value string
    """,
    "mail_people": """
        internal_customer_id string, workspace string, email_addr string, suppressed boolean,
        attributes array<struct<attribute_name: string, attribute_value: string>>
    """,
    "mail_deliveries": """
        delivery_id string, workspace string, internal_customer_id string, delivery_type string,
        campaign_id bigint, campaign_name string, newsletter_id bigint, created_at timestamp
    """,
    "mail_metrics": """
        event_id string, workspace string, delivery_id string, metric string,
        created_at timestamp, link_url string, exported_at timestamp
    """,
    "api_payloads": "fetch_id bigint, feed string, fetched_at timestamp, payload string",
    "export_files": """
        file_id bigint, file_kind string, source_store string, file_name string,
        received_at timestamp, csv_text string
    """,
    "company_master": """
        company_uuid string, name string, website string, city string, country string,
        founded_year int, last_modified_date timestamp,
        funding_rounds array<struct<
            funding_uuid: string, funding_date: date, funding_stage: string, funding_type: string,
            amount_raised_in_usd: bigint,
            investors: array<struct<investor_uuid: string, name: string>>>>,
        statements array<struct<
            financial_type: string, as_of_date: date, total_revenue: bigint,
            profit_loss_for_the_period: bigint>>,
        headcounts array<struct<as_of_date: date, employee_count_number: bigint>>,
        web_traffic array<struct<as_of_date: date, monthly_visits: bigint>>,
        sector_tags array<struct<sector: string, sub_sector: string>>,
        company_tags array<struct<tag_name: string, category: string, status: string>>
    """,
    "people_profiles": """
        person_uuid string, name string, linkedin string, long_description string,
        last_modified_date timestamp,
        jobs array<struct<
            company_uuid: string, name: string, job_title: string, primary_organisation: string,
            start_date: date>>,
        education array<struct<
            education_details: string, degree_details: string, start_date: date>>
    """,
    "career_periods": """
        period_id bigint, person_uuid string, kind string, company_uuid string,
        organisation string, title string, start_date date, end_date date
    """,
    "company_records": """
        record_id bigint, kind string, company_uuid string, exit_type string, status string,
        exit_date date, acquirer_uuid string, funding_uuid string, valuation_inr bigint,
        lead_investor_uuid string, reported_at timestamp, priority_tier string, added_on date,
        removed_on date
    """,
    "event_guests": """
        guest_id bigint, event_name string, event_date date, email string, guest_type string,
        registered_at timestamp,
        actions array<struct<
            action_id: bigint, action: string, action_at: timestamp, reason: string>>
    """,
    "sales_activities": """
        activity_id bigint, crm_contact_id string, activity_type string, occurred_at timestamp,
        outcome string, owner_id string
    """,
}

# These tables are treated as empty if missing.
OPTIONAL_TABLES = (
    "career_periods",
    "company_records",
    "event_guests",
    "sales_activities",
)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a raw table's files, oldest first. By default, all new files form one micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File streams require a folder or glob; the braces make this a glob so a single file works too.
    return reader.parquet(f"{input_dir}/{{{name}}}.parquet")
