"""Career summaries for researched profiles, and key people per company."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count_distinct,
    datediff,
    isnull,
    least,
    lit,
    lower,
    translate,
    unix_date,
    when,
    year,
)

from kinfold.functions.dates import month_index
from kinfold.functions.lists import sorted_set
from kinfold.functions.rules import (
    Rules,
    to_ascii_word_boundaries,
    first_match,
    case_when,
)
from kinfold.operators.dedup import dedup_by_min
from kinfold.operators.joins import join_one_to_one, lookup

DAYS_PER_YEAR = 365.25

# Patterns for lowercased degree names with dots removed, highest degree first.
DEGREE_RULES: Rules = (
    ("PhD", r"\Aphd"),
    ("MBA", r"\Amba"),
    ("Masters", r"\Am"),
    ("CA", r"\Aca\z"),
    ("Bachelors", r"\Ab"),
)
# Job title patterns that identify a key person.
KEY_PERSON_RULES: Rules = (
    ("founder", r"founder"),
    ("cxo", r"\b(ceo|cfo|cto|coo|cmo|cpo|chro|cxo)\b|chief"),
    ("board_member", r"\bboard\b"),
    ("advisor", r"advisor"),
)


def profile_careers(
    people_profiles: DataFrame,
    career_periods: DataFrame,
    company_records: DataFrame,
    as_of: date,
) -> DataFrame:
    """Summarize each profile's experience, past employers, ventures, exits and completed education.

    Duplicate periods count once, and periods that end before they start are dropped. Overlapping
    jobs each count towards total experience.
    """
    periods = career_periods.drop("period_id").filter(
        "(end_date < start_date) IS NOT TRUE"
    )
    periods = periods.withColumn(
        "has_ended", (col("end_date") <= as_of).eqNullSafe(True)
    )
    jobs = periods.filter(
        (col("kind") == "job") & (col("start_date") <= as_of)
    ).distinct()
    education = periods.filter("kind = 'study' AND has_ended")
    summaries = _summarize_employment(
        jobs, company_records, as_of
    ), _summarize_education(education)
    return join_one_to_one(
        people_profiles.select("person_uuid"), "person_uuid", *summaries
    ).select(
        "person_uuid",
        "years_experience",
        "months_in_role",
        sorted_set("previous_companies").alias("previous_companies"),
        *[
            coalesce(name, lit(0)).alias(name)
            for name in ("ventures_founded", "exits_count")
        ],
        "highest_degree",
        "graduation_year",
    )


def key_people(
    people_profiles: DataFrame, companies: DataFrame, enriched: DataFrame
) -> DataFrame:
    """Return one row per company, person and leadership role type, with the matching `contact_key`.

    Staff titles such as "Founder's Office" are excluded. Jobs of the same role type are
    deduplicated, preferring the current job, then the latest start date.
    """
    is_staff_role = lower("job_title").rlike(to_ascii_word_boundaries(r"\boffice\b"))
    jobs = people_profiles.selectExpr(
        "person_uuid", "name AS person_name", "inline(jobs)"
    )
    roles = jobs.filter(~is_staff_role).select(
        "company_uuid",
        "person_uuid",
        first_match("job_title", KEY_PERSON_RULES).alias("person_type"),
        "person_name",
        "job_title",
        "start_date",
        col("primary_organisation").eqNullSafe("1").alias("is_current"),
    )
    order_by = [~col("is_current"), isnull("start_date"), -unix_date("start_date")]
    dedup_keys = ["company_uuid", "person_uuid", "person_type"]
    leaders = dedup_by_min(
        roles.dropna(subset=dedup_keys), dedup_keys, [*order_by, "job_title"]
    )
    matched_leaders = lookup(
        leaders, companies.select("company_uuid"), "company_uuid", how="left_semi"
    )
    contact_keys = enriched.groupBy("person_uuid").agg(
        F.min("contact_key").alias("contact_key")
    )
    return lookup(matched_leaders, contact_keys, "person_uuid")


def _summarize_employment(
    jobs: DataFrame, company_records: DataFrame, as_of: date
) -> DataFrame:
    exits = company_records.filter(
        "kind = 'exit' AND status = 'completed' AND exit_type IN ('acquisition', 'ipo')"
    ).selectExpr("company_uuid", "true AS has_exited")
    has_ended = col("has_ended")
    title = lower("title")
    founded_company = when(
        title.contains("founder") & ~title.contains("office"), col("company_uuid")
    )
    tenure_days = datediff(least("end_date", lit(as_of)), "start_date")
    current_role_start = F.max(when(~has_ended, col("start_date")))
    return (
        lookup(jobs, exits.distinct(), "company_uuid")
        .groupBy("person_uuid")
        .agg(
            (F.sum(tenure_days) / DAYS_PER_YEAR).alias("years_experience"),
            (month_index(lit(as_of)) - month_index(current_role_start)).alias(
                "months_in_role"
            ),
            collect_set(when(has_ended, col("organisation"))).alias(
                "previous_companies"
            ),
            count_distinct(founded_company).alias("ventures_founded"),
            count_distinct(when(col("has_exited"), founded_company)).alias(
                "exits_count"
            ),
        )
    )


def _summarize_education(education: DataFrame) -> DataFrame:
    degree = lower(translate("title", ".", ""))
    degree_cases = [
        (name, bool_or(degree.rlike(pattern))) for name, pattern in DEGREE_RULES
    ]
    return education.groupBy("person_uuid").agg(
        case_when(degree_cases).alias("highest_degree"),
        year(F.max("end_date")).alias("graduation_year"),
    )
