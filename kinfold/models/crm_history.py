"""SCD Type 2 history and lifecycle stage transitions for CRM contacts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, struct

from kinfold.functions.dates import utc_date, utc_month
from kinfold.functions.numbers import amount
from kinfold.functions.text import fold, trim
from kinfold.operators.dedup import dedup_by_max
from kinfold.operators.increments import filter_new_rows, filter_keys_in_batch
from kinfold.operators.sequences import with_next, with_previous
from kinfold.sources.payloads import FETCH_ORDER
from kinfold.storage.scratch import stage
from kinfold.storage.table import TableLayout, Table

KEY = "crm_contact_id"
TRACKED = ("email", "designation", "lifecycle_stage", "archived")
BY_START_MONTH = TableLayout(("start_month",), gathered=True)


def select_tracked_values(contact_versions: DataFrame) -> DataFrame:
    """Select the tracked columns from contact versions that have a modification timestamp."""
    return (
        contact_versions.filter("modified_at IS NOT NULL")
        .withColumn("email", fold("email"))
        .selectExpr(f"object_id AS {KEY}", "modified_at", *FETCH_ORDER, *TRACKED)
    )


def build_scd2_history(tracked_versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per tracked change, valid until the next one."""
    state = struct(*TRACKED)
    timeline = with_previous(
        _deduplicate_versions(tracked_versions), KEY, "modified_at", state, "before"
    )
    changes = timeline.filter(~state.eqNullSafe(col("before"))).drop(
        "before", *FETCH_ORDER
    )
    return with_next(
        changes, KEY, "modified_at", col("modified_at"), "valid_to"
    ).selectExpr(
        KEY,
        "modified_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        *TRACKED,
    )


def merge_history(
    contact_versions: DataFrame, history: Table, version_log: Table
) -> None:
    """Merge a batch into the stored history, recomputing only contacts with new versions.

    Only the `start_month` partitions containing those contacts are rewritten.
    `version_log` stores every version, including unchanged ones: a late-arriving version can fall
    between two identical versions and turn the second into a change. The log is written last, so
    a partially failed load can safely be retried.
    """
    new_versions = select_tracked_values(contact_versions)
    existing_versions = version_log.read() if version_log.exists() else None
    if existing_versions is not None:
        new_versions = filter_new_rows(new_versions, existing_versions, "fetch_id")
    new_versions = affected_versions = stage(new_versions, "crm-versions")
    if existing_versions is not None:
        affected_versions = new_versions.unionByName(
            filter_keys_in_batch(existing_versions, new_versions, [KEY])
        )
    periods = build_scd2_history(affected_versions).withColumn(
        "start_month", utc_month("valid_from")
    )
    history.merge(periods, [KEY], layout=BY_START_MONTH)
    version_log.append(new_versions)


def stage_transitions(contact_versions: DataFrame) -> DataFrame:
    """Return one row per lifecycle stage transition, with the days spent in the previous stage."""
    stage_versions = contact_versions.filter(
        "modified_at IS NOT NULL AND lifecycle_stage != ''"
    ).selectExpr(
        f"object_id AS {KEY}",
        "modified_at",
        *FETCH_ORDER,
        "lifecycle_stage AS to_stage",
        "lead_score",
    )
    timeline = with_previous(
        _deduplicate_versions(stage_versions),
        KEY,
        "modified_at",
        col("to_stage"),
        "from_stage",
    )
    transitions = timeline.filter("from_stage IS DISTINCT FROM to_stage")
    transition_date = utc_date("modified_at")
    return with_previous(
        transitions, KEY, "modified_at", transition_date, "entered_on"
    ).select(
        KEY,
        col("modified_at").alias("transition_at"),
        "from_stage",
        "to_stage",
        datediff(transition_date, "entered_on").alias("days_in_previous_stage"),
        amount(trim("lead_score")).alias("lead_score"),
    )


def _deduplicate_versions(versions: DataFrame) -> DataFrame:
    return dedup_by_max(versions, [KEY, "modified_at"], FETCH_ORDER)
