"""Form submission reports, computed from submission counts pre-aggregated by form."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from kinfold.functions.events import edition


def form_breakdown(submissions: DataFrame) -> DataFrame:
    """Count submissions per source system and form, alongside the form category's total."""
    category_total = F.sum("submissions").over(Window.partitionBy("form_category"))
    return _count_submissions_by_form(submissions).select(
        "source_system",
        "form_name",
        "form_category",
        edition("form_name").alias("name_edition"),
        "submissions",
        category_total.alias("category_submissions"),
    )


def program_breakdown(submissions: DataFrame) -> DataFrame:
    """Count forms and submissions per category, subcategory and edition."""
    return (
        _count_submissions_by_form(submissions)
        .groupBy("form_category", "form_subcategory", "edition")
        .agg(count("*").alias("forms"), F.sum("submissions").alias("submissions"))
    )


def _count_submissions_by_form(submissions: DataFrame) -> DataFrame:
    group_columns = (
        "source_system",
        "form_name",
        "form_category",
        "form_subcategory",
        "edition",
    )
    return submissions.groupBy(*group_columns).agg(count("*").alias("submissions"))
