"""Alert sales when a CRM contact's lead score rises above the hot-lead threshold."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from kinfold.activation.outbox import Outbox, build_payloads, parse_payloads
from kinfold.activation.segments import HOT_LEAD_SCORE
from kinfold.functions.numbers import AMOUNT_TYPE, amount
from kinfold.functions.text import trim
from kinfold.ingest import crm
from kinfold.operators.dedup import dedup_by_max, dedup_by_min
from kinfold.operators.increments import filter_keys_in_batch
from kinfold.operators.joins import lookup
from kinfold.operators.sequences import with_min_following, with_previous
from kinfold.sources.payloads import FETCH_ORDER
from kinfold.storage.scratch import stage
from kinfold.streaming.triggers import foreach_batch_with_cleanup, start

CONTACT_KEY = "crm_contact_id"

_ALERT_SCHEMA = (
    f"{CONTACT_KEY} string, modified_at timestamp, fetch_id bigint, lead_score {AMOUNT_TYPE},"
    f" previous_score {AMOUNT_TYPE}"
)


def alert_hot_leads(
    payloads: DataFrame,
    outbox: Outbox,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Publish an alert for each upward threshold crossing. Batches must arrive in fetch order.

    Alerts are keyed by the scores table's next version number, so replays are idempotent: before
    the scores are committed, the alerts already exist; afterwards, all contact versions are stale.
    The scores table is append-only, and each batch looks up only its own contacts.
    """
    scores_table = outbox.table("lead_scores")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        new_versions = _get_newer_versions(
            batch_df, scores_table.read() if scores_table.exists() else None
        )
        alerts = build_payloads(
            _detect_threshold_crossings(new_versions), CONTACT_KEY, "*"
        )
        outbox.publish(alerts, f"alerts-{scores_table.next_number():08d}")
        latest_df = dedup_by_max(new_versions, [CONTACT_KEY], ["modified_at"])
        scores_table.append(
            latest_df.select(
                CONTACT_KEY, "modified_at", "lead_score"
            ).sortWithinPartitions(CONTACT_KEY)
        )

    return start(
        foreach_batch_with_cleanup(payloads, process_batch),
        checkpoint_dir,
        trigger_interval,
    )


def read_published_alerts(outbox: Outbox) -> DataFrame:
    """Read all alerts from the outbox and parse them into columns."""
    return parse_payloads(outbox.read(), _ALERT_SCHEMA)


def _get_newer_versions(payloads: DataFrame, scores: DataFrame | None) -> DataFrame:
    """Return the first fetch of each scored version newer than the stored one, with `stored_score`."""
    scored_df = (
        crm.versions(payloads, crm.CONTACTS)
        .withColumns(
            {CONTACT_KEY: col("object_id"), "lead_score": amount(trim("lead_score"))}
        )
        .filter("modified_at IS NOT NULL AND lead_score IS NOT NULL AND NOT archived")
        .select(CONTACT_KEY, "modified_at", *FETCH_ORDER, "lead_score")
    )
    first_fetches = stage(
        dedup_by_min(scored_df, [CONTACT_KEY, "modified_at"], FETCH_ORDER), "scores"
    )
    if scores is None:
        return first_fetches.withColumn("stored_score", lit(None).cast(AMOUNT_TYPE))
    latest_df = dedup_by_max(
        filter_keys_in_batch(scores, first_fetches, [CONTACT_KEY]),
        [CONTACT_KEY],
        ["modified_at"],
    )
    stored_df = latest_df.selectExpr(
        CONTACT_KEY, "modified_at AS stored_at", "lead_score AS stored_score"
    )
    return lookup(first_fetches, stored_df, CONTACT_KEY).filter(
        "stored_at IS NULL OR modified_at > stored_at"
    )


def _detect_threshold_crossings(versions: DataFrame) -> DataFrame:
    # Drop out-of-order versions that arrived after a more recently modified one.
    arrival_order = struct(*FETCH_ORDER)
    in_order_df = with_min_following(
        versions, CONTACT_KEY, "modified_at", arrival_order, "overtaken"
    ).filter(isnull("overtaken") | (arrival_order < col("overtaken")))
    return (
        with_previous(
            in_order_df, CONTACT_KEY, "modified_at", col("lead_score"), "previous_score"
        )
        .withColumn("previous_score", coalesce("previous_score", "stored_score"))
        .filter(
            f"lead_score > {HOT_LEAD_SCORE} AND (previous_score > {HOT_LEAD_SCORE}) IS NOT TRUE"
        )
        .select(CONTACT_KEY, "modified_at", "fetch_id", "lead_score", "previous_score")
    )
