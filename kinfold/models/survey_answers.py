"""Parse survey answers beyond the respondent's contact details."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, explode, from_json, lit, lower

from kinfold.functions.events import season_number
from kinfold.functions.numbers import rupees
from kinfold.functions.text import extract
from kinfold.ingest.surveys import first_answer

# Maps each amount column to its application form question labels, in priority order.
REPORTED_AMOUNTS = {
    "reported_revenue": ("Revenue FY25",),
    "reported_funding": ("Funding", "Total Funding Raised"),
    "reported_valuation": ("Valuation", "Current Valuation"),
}


def explode_answers(survey_responses: DataFrame) -> DataFrame:
    """Return one row per response and question, with the answer text and numeric value, if any."""
    answers_df = _with_parsed_answers(survey_responses).select(
        "*", explode("answers").alias("question", "response_text")
    )
    numeric_value = extract("response_text", r"\A(-?\d+(?:\.\d+)?)\z").cast("double")
    return answers_df.select(
        "response_id",
        "question",
        "form_name",
        "submitted_at",
        "response_text",
        numeric_value.alias("response_numeric"),
    )


def startup_applications(survey_responses: DataFrame) -> DataFrame:
    """Return program applications with self-reported amounts parsed into rupees."""
    applications_df = survey_responses.filter(
        lower("form_name").contains("application")
    )
    question_labels = {**REPORTED_AMOUNTS, "team_size": ("Team Size",)}
    raw_answers_df = _with_parsed_answers(applications_df).withColumns(
        {name: first_answer(*labels) for name, labels in question_labels.items()}
    )
    return raw_answers_df.select(
        "response_id",
        "form_name",
        "company_name",
        concat(lit("S"), season_number("form_name")).alias("season"),
        *[rupees(name).alias(name) for name in REPORTED_AMOUNTS],
        extract("team_size", r"\A(\d+)\z").try_cast("bigint").alias("team_size"),
    )


def _with_parsed_answers(survey_responses: DataFrame) -> DataFrame:
    return survey_responses.withColumn(
        "answers", from_json("answers_json", "map<string,string>")
    )
