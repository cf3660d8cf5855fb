"""Suggest fuzzy matches on name and company for contacts without a usable email or phone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from kinfold.functions.company import company_name
from kinfold.functions.contact import is_valid_email, person_name
from kinfold.identity.resolution import UNMATCHED_PREFIX
from kinfold.operators.dedup import dedup_by_min
from kinfold.operators.joins import lookup
from kinfold.operators.similarity import edit_distance_join
from kinfold.storage.scratch import stage

MAX_NAME_EDITS = 2
MAX_COMPANY_EDITS = 3

_MATCH_COLUMNS = ["name", "company"]


def fuzzy_matches(unified_contacts: DataFrame) -> DataFrame:
    """Return each unmatched contact's closest known contact within the edit distance limits, if any.

    The search is exact, not approximate. Contacts are first deduplicated on (name, company), so
    each pair is processed once, and pairs that exactly match a known contact skip the fuzzy search.
    """
    normalized_df = unified_contacts.select(
        "unified_contact_id",
        lower(person_name("first_name")).alias("name"),
        lower(company_name("company_name")).alias("company"),
        is_valid_email("primary_email").alias("is_known"),
    )
    contacts_df = stage(normalized_df, "spellings").dropna(subset=_MATCH_COLUMNS)
    unmatched_df = contacts_df.filter(
        col("unified_contact_id").startswith(UNMATCHED_PREFIX)
    )
    known_df = (
        contacts_df.filter("is_known")
        .groupBy(_MATCH_COLUMNS)
        .agg(F.min("unified_contact_id").alias("matched_id"))
    )

    search_keys_df = stage(
        unmatched_df.select(_MATCH_COLUMNS)
        .distinct()
        .join(known_df, _MATCH_COLUMNS, "left"),
        "sought",
    )
    exact_matches_df = search_keys_df.filter("matched_id IS NOT NULL").selectExpr(
        "*", "0 AS name_distance", "0 AS company_distance"
    )
    fuzzy_matches_df = _find_closest_matches(
        search_keys_df.filter("matched_id IS NULL").select(_MATCH_COLUMNS), known_df
    )
    return lookup(
        unmatched_df,
        exact_matches_df.unionByName(fuzzy_matches_df),
        *_MATCH_COLUMNS,
        how="inner"
    ).select("unified_contact_id", "matched_id", "name_distance", "company_distance")


def _find_closest_matches(unmatched_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Return the match with the lowest total edit distance for each (name, company) pair.

    Few name pairs are similar, so blocking on them limits the number of company comparisons.
    """
    known_df = known_df.selectExpr(
        "name AS known_name", "company AS known_company", "matched_id"
    )
    similar_names_df = edit_distance_join(
        unmatched_df.select("name").distinct(),
        known_df.select("known_name").distinct(),
        ("name", "known_name"),
        MAX_NAME_EDITS,
        "name_distance",
    )
    candidates_df = edit_distance_join(
        unmatched_df.join(similar_names_df, "name"),
        known_df,
        ("company", "known_company"),
        MAX_COMPANY_EDITS,
        "company_distance",
        same=["known_name"],
    ).select(*_MATCH_COLUMNS, "matched_id", "name_distance", "company_distance")
    total_distance = col("name_distance") + col("company_distance")
    return dedup_by_min(candidates_df, _MATCH_COLUMNS, [total_distance, "matched_id"])
