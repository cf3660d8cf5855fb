"""Small cohorts per engagement tier for testing a sync before full rollout."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kinfold.activation.changes import publish_changes
from kinfold.activation.outbox import Outbox, to_json_payload
from kinfold.functions.text import matches
from kinfold.operators.ranking import top_rows_per_group

logger = logging.getLogger(__name__)

# Stricter than email validation: also rejects unrendered template variables such as %email%@...
_PLAIN_EMAIL_PATTERN = r"\A[a-z0-9][a-z0-9._-]*@[a-z0-9][a-z0-9.-]*\.[a-z]{2,}\z"


def build_tier_cohort(
    contacts: DataFrame, attribute: str = "engagement_tier_test", per_tier: int = 5
) -> DataFrame:
    """Select each tier's first `per_tier` contacts by email, with a payload setting `attribute`."""
    eligible = contacts.filter(matches("email", _PLAIN_EMAIL_PATTERN))
    cohort = top_rows_per_group(
        eligible, "engagement_tier", ["email"], per_tier, "rank_in_tier"
    )
    payload = to_json_payload(col("engagement_tier").alias(attribute))
    return cohort.select("engagement_tier", "rank_in_tier", "email", payload)


def export_cohort(cohort: DataFrame, outbox: Outbox, *, dry_run: bool = False) -> int:
    """Publish new and changed payloads and return their count. A dry run writes nothing."""
    if dry_run:
        logger.info(
            "dry run: %d payloads would go to %s", cohort.count(), outbox.destination
        )
        return 0
    published_count = publish_changes(
        cohort.selectExpr("email AS address", "payload"), outbox, "cohort"
    )
    logger.info("wrote %d payloads for %s", published_count, outbox.destination)
    return published_count
