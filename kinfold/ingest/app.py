"""Ingest profiles from the app engagement tool's CSV export, keeping values as strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinfold.functions.text import EXPORTED_NULLS
from kinfold.ingest.audit import LoadRun
from kinfold.sources.csv_files import (
    CsvExports,
    coalesce_cells,
    other_cells,
    read_exports,
)
from kinfold.storage.table import Table

FILE_KIND = "app"

# Expected export columns. Unmapped columns are preserved in the `other_cells` array.
HEADERS = (
    "id",
    "uid",
    "email_standard",
    "work_email",
    "personal_email",
    "first_name",
    "last_name",
    "phone_number",
    "mobile_number_standard",
    "company_name",
    "designation",
    "linkedin_profile_url",
    "linkedinurl",
    "last_known_city",
    "last_seen",
    "ltv",
    "no_of_sessions",
    "reachability_push",
    "hard_bounce",
    "unsubscribe",
    "sms_subscription_status",
    "whatsapp_subscription_status",
)


def profiles(exports: CsvExports) -> DataFrame:
    """Return one row per complete record, coalescing the ID, email, phone and LinkedIn columns."""
    raw_profiles_df = exports.records.filter("NOT is_short").select(
        "file_id",
        "file_name",
        "record_no",
        *[
            coalesce_cells(header, null_if=EXPORTED_NULLS).alias(header)
            for header in HEADERS
        ],
        other_cells(HEADERS).alias("other_cells"),
    )
    return raw_profiles_df.selectExpr(
        "*",
        "coalesce(id, uid) AS profile_id",
        "lower(coalesce(email_standard, work_email, personal_email)) AS email",
        "coalesce(phone_number, mobile_number_standard) AS phone",
        "coalesce(linkedin_profile_url, linkedinurl) AS linkedin_url",
        "last_known_city AS city",
    )


def replace(table: Table, profiles_df: DataFrame, load: LoadRun) -> None:
    """Overwrite the table with the profiles, recording each row's source file."""
    table.replace(load.stamp(profiles_df, col("file_name")), load.run_id)


def load_paths(
    spark: SparkSession, paths: Sequence[str], table: Table, load: LoadRun
) -> None:
    """Overwrite the table from CSV files or directories. Headers may differ between files."""
    replace(table, profiles(read_exports(spark, paths, FILE_KIND)), load)
