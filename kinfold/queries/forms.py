"""Web form and survey queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from kinfold.insights import forms
from kinfold.models import survey_answers
from kinfold.queries.building import model, stored, get_or_create_warehouse
from kinfold.storage.exports import export_csv
from kinfold.storage.scratch import stage


def form_field_detection(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer each web form's email and profile link fields from the submitted values."""
    return model(spark, input_dir, "form_field_detection")


def form_field_map(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mapping from each web form field to its contact attribute."""
    return stored(spark, input_dir, output_dir, "form_field_map")


def form_entry_contacts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot each active web form entry's answers into one row of contact fields."""
    return model(spark, input_dir, "form_entry_contacts")


def form_profile_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest profile link submitted in a web form for each email address."""
    return model(spark, input_dir, "form_profile_links")


def fact_form_submissions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write submissions from both form tools with their category and contact key."""
    return stored(spark, input_dir, output_dir, "fact_form_submissions").select(
        "source_system",
        "submission_id",
        "contact_key",
        "submit_date_key",
        "form_id",
        "form_name",
        "form_category",
    )


def form_subcategory_editions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return submissions with the subcategory and edition derived from the form name."""
    return model(spark, input_dir, "submissions").select(
        "source_system",
        "submission_id",
        "submit_date_key",
        "form_id",
        "form_name",
        "form_category",
        "form_subcategory",
        "edition",
    )


def form_program_breakdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count forms and submissions per category, subcategory and edition."""
    return forms.program_breakdown(model(spark, input_dir, "submissions"))


def form_breakdown_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count submissions per source and form, and export the counts to CSV in descending order."""
    counts = stage(
        forms.form_breakdown(model(spark, input_dir, "submissions")), "form-counts"
    )
    sorted_counts = counts.orderBy(desc("submissions"), "source_system", "form_name")
    export_csv(
        sorted_counts,
        get_or_create_warehouse(spark, output_dir).new_export("form_breakdown"),
    )
    return counts


def survey_answers_long(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode survey answers into one row per response and question."""
    return survey_answers.explode_answers(model(spark, input_dir, "survey_responses"))


def startup_applications(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return program applications with revenue, funding and valuation parsed into INR."""
    return survey_answers.startup_applications(
        model(spark, input_dir, "survey_responses")
    )
