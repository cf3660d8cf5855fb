"""Extract contact details from web form entries, whose field IDs vary by form."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lower,
    when,
)

from kinfold.functions.contact import has_profile_link
from kinfold.functions.forms import canonical_field
from kinfold.functions.text import fold, matches
from kinfold.operators.dedup import dedup_by_max, dedup_by_min
from kinfold.operators.joins import lookup
from kinfold.sources.payloads import parse_json_array, with_json_object

ENTRY_KEY = ["entry_id", "form_id"]
MAPPED_FIELDS = (
    "first_name",
    "last_name",
    "phone",
    "company_name",
    "designation",
    "seniority",
    "industry",
    "city",
    "linkedin_url",
)

# Thresholds for classifying a meta key as an email or LinkedIn field. System keys such as
# notified_to also contain email addresses, so an email field's key must be a numeric field ID.
_DETECTION_CONDITION = r"""
    CASE kind
        WHEN 'email' THEN total > 50 AND 2 * hits > total
                          AND replace(meta_key, '.', '') RLIKE r'\A[0-9]+\z'
        WHEN 'linkedin' THEN total > 20 AND 10 * hits >= 7 * total
    END
"""

_FIELD_SCHEMA = "id: string, type: string, label: string, adminLabel: string, inputName: string, inputs: string"
_INPUT_SCHEMA = "id: string, label: string, customLabel: string, name: string"
_FIELD_AND_INPUTS = """
    array_prepend(
        transform(coalesce(inputs, array()), box -> named_struct(
            'field_id', box.id, 'is_input', true,
            'caption', coalesce(box.customLabel, box.label, box.name, ''))),
        named_struct(
            'field_id', id, 'is_input', false,
            'caption', coalesce(adminLabel, label, inputName, '')))
"""


def field_map(form_defs: DataFrame) -> DataFrame:
    """Map each form's fields and inputs to canonical contact fields."""
    fields_df = (
        with_json_object(form_defs, "display_meta", "fields: string", "form")
        .select("form_id", inline(parse_json_array("form.fields", _FIELD_SCHEMA)))
        .withColumn("inputs", parse_json_array("inputs", _INPUT_SCHEMA))
        .selectExpr("form_id", "type AS field_type", f"inline({_FIELD_AND_INPUTS})")
        .filter("field_id IS NOT NULL")
        .withColumn("label", lower("caption"))
    )
    canonical_name = canonical_field(
        *map(col, ("field_id", "field_type", "is_input", "label"))
    )
    return fields_df.select(
        "form_id",
        "field_id",
        "field_type",
        "label",
        canonical_name.alias("canonical_field"),
    )


def detect_fields(form_entry_meta: DataFrame) -> DataFrame:
    """Infer each form's email and LinkedIn URL fields from the submitted values."""
    is_email = col("meta_value").contains("@") & matches(
        "meta_value", r"@[a-zA-Z0-9.-]+\."
    )
    counts_df = (
        form_entry_meta.filter("meta_key IS NOT NULL")
        .groupBy("form_id", "meta_key")
        .agg(
            count("*").alias("total"),
            count_if(is_email).alias("email"),
            count_if(has_profile_link("meta_value")).alias("linkedin"),
        )
    )
    candidates_df = (
        counts_df.unpivot(
            ["form_id", "meta_key", "total"], ["email", "linkedin"], "kind", "hits"
        )
        .filter(_DETECTION_CONDITION)
        .select("form_id", "kind", "meta_key", "hits", "total")
    )
    return dedup_by_min(candidates_df, ["form_id", "kind"], [-col("hits"), "meta_key"])


def entry_contacts(
    form_entries: DataFrame,
    form_entry_meta: DataFrame,
    detected: DataFrame,
    mapped: DataFrame,
) -> DataFrame:
    """Pivot contact fields into one row per active entry that has answers."""
    field_map_df = (
        mapped.filter(col("canonical_field").isin(*MAPPED_FIELDS))
        .selectExpr("form_id", "field_id AS meta_key", "canonical_field AS meaning")
        .union(detected.filter("kind = 'email'").select("form_id", "meta_key", "kind"))
    )
    # Unmapped answers only indicate that the entry is non-empty, so null out their text early.
    value = when(col("meaning") == "email", fold("meta_value")).when(
        isnotnull("meaning"), col("meta_value")
    )
    answers_df = lookup(
        form_entry_meta, field_map_df, "form_id", "meta_key"
    ).withColumn("value", value)
    pivoted_df = answers_df.groupBy(ENTRY_KEY).agg(
        *[
            expr(f"max(IF(meaning = '{name}', value, NULL)) AS {name}")
            for name in ("email", *MAPPED_FIELDS)
        ]
    )
    active_df = form_entries.filter("status = 'active'").select(
        *ENTRY_KEY, "date_created"
    )
    return active_df.join(pivoted_df, ENTRY_KEY)


def profile_links(
    form_entries: DataFrame, form_entry_meta: DataFrame, detected: DataFrame
) -> DataFrame:
    """Return the latest LinkedIn URL for each email address across all forms."""
    # Few forms have a LinkedIn field; filter early to avoid shuffling emails from the rest.
    kind_count = count("*").over(Window.partitionBy("form_id"))
    fields_df = detected.select(
        "form_id", "meta_key", "kind", kind_count.alias("kinds")
    ).filter("kinds = 2")
    answers_df = lookup(form_entry_meta, fields_df, "form_id", "meta_key", how="inner")
    emails_df = answers_df.filter(
        "kind = 'email' AND contains(meta_value, '@')"
    ).select(*ENTRY_KEY, fold("meta_value").alias("email"))
    # Only an entry's max URL can survive deduplication, so pre-aggregate to avoid join fan-out.
    links_df = (
        answers_df.filter((col("kind") == "linkedin") & has_profile_link("meta_value"))
        .groupBy(ENTRY_KEY)
        .agg(F.max("meta_value").alias("linkedin_url"))
        .join(form_entries.select(*ENTRY_KEY, "date_created"), ENTRY_KEY)
    )
    email_links_df = lookup(emails_df, links_df, *ENTRY_KEY, how="inner").select(
        "email", "linkedin_url", "entry_id", "date_created"
    )
    return dedup_by_max(
        email_links_df, ["email"], ["date_created", "entry_id", "linkedin_url"]
    )
