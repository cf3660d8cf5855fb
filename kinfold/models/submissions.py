"""Submission fact table combining web form entries and survey responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from kinfold.functions import forms
from kinfold.functions.dates import date_key, utc_date
from kinfold.functions.text import fold
from kinfold.operators.joins import lookup


def counted_forms(form_defs: DataFrame, detected: DataFrame) -> DataFrame:
    """Return names and categories of web forms with an email field, excluding test forms."""
    email_forms_df = (
        detected.filter("kind = 'email'")
        .join(form_defs, "form_id", "left")
        .selectExpr("form_id", "coalesce(title, string(form_id)) AS form_name")
    )
    return _with_form_categories(email_forms_df)


def all_submissions(
    form_entry_contacts: DataFrame, web_forms: DataFrame, survey_responses: DataFrame
) -> DataFrame:
    """Union web form and survey submissions with their form categories, excluding test forms."""
    web_df = lookup(form_entry_contacts, web_forms, "form_id", how="inner").selectExpr(
        "'forms' AS source_system",
        "string(entry_id) AS submission_id",
        "email",
        "date_created AS submitted_at",
        "string(form_id) AS form_id",
        "form_name",
        "form_category",
        "form_subcategory",
        "edition",
    )
    surveys_df = _with_form_categories(survey_responses).withColumns(
        {
            "source_system": lit("surveys"),
            "submission_id": col("response_id"),
            "email": fold("email"),
        }
    )
    combined_df = web_df.union(surveys_df.select(web_df.columns)).withColumn(
        "submit_day", utc_date("submitted_at")
    )
    return combined_df.withColumn("submit_date_key", date_key("submit_day"))


def submission_facts(submissions: DataFrame, contact_keys: DataFrame) -> DataFrame:
    """Replace each submission's email with the matching `contact_key`."""
    return lookup(
        submissions, contact_keys.select("email", "contact_key"), "email"
    ).drop("email")


def _with_form_categories(df: DataFrame) -> DataFrame:
    category = col("form_category")
    return (
        df.withColumn("form_category", forms.category("form_name"))
        .filter(category != "Test")
        .withColumns(
            {
                "form_subcategory": forms.subcategory("form_name", category),
                "edition": forms.edition("form_name", category),
            }
        )
    )
