"""Assign a unified contact ID to every record and merge each contact's records into one row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, desc, expr, lit, md5, when

from kinfold.functions.contact import is_valid_email, mobile_number
from kinfold.functions.lists import join_sorted, string_agg_distinct
from kinfold.functions.rules import to_sql_literals
from kinfold.identity.records import CONTACT_FIELDS, SOURCE_SYSTEMS
from kinfold.operators.frames import explode_breakdowns
from kinfold.operators.joins import join_one_to_one, lookup
from kinfold.operators.ranking import top_rows

EMAIL_PREFIX = "uc-"
PHONE_PREFIX = "uc-ph-"
UNMATCHED_PREFIX = "uc-unk-"


def with_match_keys(contact_records: DataFrame) -> DataFrame:
    """Normalize phones and assign a `unified_contact_id` to records with a valid email.

    IDs are deterministic hashes, so they are stable across runs and nearly all records are
    assigned one here without a shuffle.
    """
    email_id = when(
        is_valid_email("email"), _build_contact_id(EMAIL_PREFIX, col("email"))
    )
    keyed_df = contact_records.select(email_id.alias("unified_contact_id"), "*")
    return keyed_df.withColumn("phone", mobile_number("phone"))


def resolve_identities(keyed_records: DataFrame) -> DataFrame:
    """Build the cross-reference of every record to its `unified_contact_id` and match type.

    Each valid email identifies one contact. Other records are matched to an existing contact by
    phone, falling back to a new phone-based ID, then to a per-record ID. Distinct valid emails are
    never merged.
    """
    email_matched_df = keyed_records.filter("unified_contact_id IS NOT NULL")
    unmatched_df = keyed_records.filter("unified_contact_id IS NULL")
    candidates_df = lookup(
        email_matched_df,
        unmatched_df.select("phone").distinct(),
        "phone",
        how="left_semi",
    )
    phone_owners_df = candidates_df.groupBy("phone").agg(
        F.min("unified_contact_id").alias("owner")
    )
    source_key = concat("source_system", lit("-"), coalesce("source_id", lit("")))
    fallback_df = lookup(unmatched_df, phone_owners_df, "phone").withColumns(
        {
            "unified_contact_id": coalesce(
                "owner",
                _build_contact_id(PHONE_PREFIX, col("phone")),
                _build_contact_id(UNMATCHED_PREFIX, source_key),
            ),
            "matched_by": expr(
                "nvl2(owner, 'phone', nvl2(phone, 'new_phone', 'none'))"
            ),
        }
    )
    return email_matched_df.withColumn("matched_by", lit("email")).unionByName(
        fallback_df.drop("owner")
    )


def unify_contacts(resolved: DataFrame) -> DataFrame:
    """Build one golden record per contact from the highest-ranked non-null value of each field.

    Values are ranked by source priority, then recency. All aggregates support partial aggregation,
    so a skewed contact with millions of records is reduced map-side before the shuffle.
    """
    systems_sql = f"array({to_sql_literals(reversed(SOURCE_SYSTEMS))})"
    ranked_df = resolved.selectExpr(
        "*",
        f"int(array_position({systems_sql}, source_system)) - 1 AS trust",
        "matched_by = 'email' AS is_valid",
    )
    contacts_df = ranked_df.groupBy("unified_contact_id").agg(
        _select_best_value("email", "is_valid").alias("primary_email"),
        _select_best_value("phone").alias("primary_phone"),
        *[
            _select_best_value(name).alias(name)
            for name in CONTACT_FIELDS
            if name != "phone"
        ],
        F.count("*").alias("source_count"),
        expr("bit_or(shiftleft(1, trust)) AS found_in_systems"),
    )
    system_names = expr(
        f"filter({systems_sql}, (system, trust) -> getbit(found_in_systems, trust) = 1)"
    )
    return contacts_df.withColumn("found_in_systems", join_sorted(system_names))


def person_addresses(resolved: DataFrame) -> DataFrame:
    """Return the record count and last-seen time per contact, `kind` (email or phone) and `value`.

    A shared email can have an unbounded number of phones, so they are stored as rows, not an array.
    """
    unpivoted_df = resolved.unpivot(
        ["unified_contact_id", "seen_at"], ["email", "phone"], "kind", "value"
    )
    return (
        unpivoted_df.filter("value IS NOT NULL")
        .groupBy("unified_contact_id", "kind", "value")
        .agg(F.count("*").alias("records"), F.max("seen_at").alias("last_seen_at"))
    )


def with_address_lists(people: DataFrame, addresses_df: DataFrame) -> DataFrame:
    """Add `all_emails` and `all_phones` as sorted, delimited strings for display."""
    emails, phones = (
        when(col("kind") == kind, col("value")) for kind in ("email", "phone")
    )
    address_lists_df = addresses_df.groupBy("unified_contact_id").agg(
        string_agg_distinct(emails).alias("all_emails"),
        coalesce(string_agg_distinct(phones), lit("")).alias("all_phones"),
    )
    return join_one_to_one(people, "unified_contact_id", address_lists_df)


def most_merged(people: DataFrame, count: int = 100, min_records: int = 3) -> DataFrame:
    """Return the top contacts by record count, where false merges are most likely and visible."""
    candidates_df = people.filter(col("source_count") >= min_records).select(
        "unified_contact_id",
        "primary_email",
        "first_name",
        "last_name",
        "source_count",
        "found_in_systems",
    )
    return top_rows(
        candidates_df, [desc("source_count"), "unified_contact_id"], count, "merge_rank"
    )


def coverage_report(resolved: DataFrame) -> DataFrame:
    """Count records and contacts by source, by match type, by records per contact, and in total."""
    sections = {
        "source": col("source_system"),
        "matched_by": col("matched_by"),
        "records_per_person": lit(None),
        "total": lit("all"),
    }
    record_counts_df = (
        explode_breakdowns(resolved, "section", sections, "unified_contact_id")
        .groupBy("section", "label", "unified_contact_id")
        .agg(F.count("*").alias("records"))
    )
    label = coalesce("label", col("records").cast("string")).alias("label")
    return record_counts_df.groupBy("section", label).agg(
        F.sum("records").alias("records"), F.count("*").alias("people")
    )


def _build_contact_id(prefix: str, key: Column) -> Column:
    return concat(lit(prefix), md5(key))


def _select_best_value(field: str, *priority_cols: str) -> Column:
    sort_keys = ", ".join([*priority_cols, "trust", "seen_at", "source_id", field])
    return expr(f"max(IF({field} IS NULL, NULL, struct({sort_keys}))).{field}")
