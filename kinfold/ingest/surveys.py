"""Ingest survey submissions and flatten them into contact columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct, to_json, transform

from kinfold.functions.dates import parse_iso_timestamp
from kinfold.functions.rules import to_sql_literals
from kinfold.ingest.audit import BY_LOAD_DAY, LoadRun
from kinfold.operators.dedup import dedup_by_min
from kinfold.operators.frames import with_non_inlined_column
from kinfold.operators.increments import filter_new_rows
from kinfold.sources.payloads import (
    FETCH_ORDER,
    parse_feed_payloads,
    parse_json_array,
    quote_decimals,
    unquote_decimals,
)
from kinfold.storage.scratch import stage
from kinfold.storage.table import Table

FEED = "surveys"

# Question titles that map to each contact column, in priority order.
CONTACT_LABELS = {
    "first_name": ("First Name", "Name"),
    "last_name": ("Last Name",),
    "email": ("Email", "Work Email", "Email Address"),
    "phone": ("Phone", "Phone Number", "Mobile", "WhatsApp Number"),
    "company_name": ("Company Name", "Startup Name", "Company"),
    "designation": ("Designation", "Job Title"),
    "city": ("City", "Location"),
    "linkedin_url": ("LinkedIn", "LinkedIn URL"),
    "sector": ("Sector", "Industry"),
}

_SUBMISSION_SCHEMA = """
    id: string, formId: string, formName: string, formStatus: string, isCompleted: boolean,
    submittedAt: string, questions: string, responses: string
"""
_QUESTION_SCHEMA = "id: string, title: string"
# Parsing an answer as a string preserves text and serializes other types as compact JSON.
_RESPONSE_SCHEMA = "questionId: string, answer: string, formattedAnswer: string"

_LABELLED_ANSWERS_SQL = """
    transform(responses, response -> named_struct(
        'label', coalesce(
            try_element_at(filter(questions, q -> q.id = response.questionId), -1).title,
            response.questionId),
        'text', IF(response.formattedAnswer != '', response.formattedAnswer, response.answer)))
"""

_LAST_ANSWER_PER_LABEL_SQL = """
    map_from_entries(filter(labelled, (answer, i) ->
        answer.label IS NOT NULL
        AND array_position(reverse(labelled.label), answer.label) = size(labelled) - i))
"""


def first_responses(api_payloads: DataFrame) -> DataFrame:
    """Flatten the earliest fetched version of each completed response to a published form."""
    quoted_payloads = api_payloads.withColumn("payload", quote_decimals("payload"))
    completed = parse_feed_payloads(quoted_payloads, FEED, _SUBMISSION_SCHEMA).filter(
        "body.id IS NOT NULL AND body.formStatus IS DISTINCT FROM 'DRAFT'"
        " AND body.isCompleted IS NOT FALSE"
    )
    with_questions = with_non_inlined_column(
        completed, "questions", parse_json_array("body.questions", _QUESTION_SCHEMA)
    )
    versions = with_questions.withColumn(
        "responses", parse_json_array("body.responses", _RESPONSE_SCHEMA)
    ).selectExpr(
        "body.id AS response_id",
        *FETCH_ORDER,
        "body.formId AS form_id",
        "body.formName AS form_name",
        "body.submittedAt AS submitted_at",
        f"{_LABELLED_ANSWERS_SQL} AS labelled",
    )
    unquoted_columns = {
        name: unquote_decimals(name) for name in ("response_id", "form_id", "form_name")
    }
    unquoted_columns["labelled"] = transform("labelled", _unquote_answer_fractions)
    deduplicated = dedup_by_min(
        versions.withColumns(unquoted_columns), ["response_id"], FETCH_ORDER
    )
    return with_non_inlined_column(
        deduplicated, "answers", expr(_LAST_ANSWER_PER_LABEL_SQL)
    ).select(
        "response_id",
        *FETCH_ORDER,
        "form_id",
        "form_name",
        parse_iso_timestamp("submitted_at").alias("submitted_at"),
        *[first_answer(*labels).alias(name) for name, labels in CONTACT_LABELS.items()],
        to_json("answers").alias("answers_json"),
    )


def first_answer(*labels: str) -> Column:
    """Return the first non-empty value for `labels` in the `answers` map column."""
    answers_sql = f"transform(array({to_sql_literals(labels)}), label -> try_element_at(answers, label))"
    return expr(f"get(filter({answers_sql}, answer -> answer != ''), 0)")


def append_new(table: Table, responses: DataFrame, load: LoadRun) -> None:
    """Append only responses with a new ID, so later edits never overwrite the original."""
    if table.exists():
        responses = filter_new_rows(stage(responses, FEED), table.read(), "response_id")
    table.append(load.stamp(responses, FEED), load.run_id, BY_LOAD_DAY)


def _unquote_answer_fractions(answer: Column) -> Column:
    return struct(
        *[unquote_decimals(answer[field]).alias(field) for field in ("label", "text")]
    )
