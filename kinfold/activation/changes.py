"""Incrementally sync a destination's records by publishing only changed payloads.

A snapshot stores the last payload delivered to each address. Unchanged input therefore publishes
nothing, corrections are published even on a same-day rerun, and dead-lettered payloads are retried
on the next sync.
"""

from pyspark.sql import DataFrame

from kinfold.activation.outbox import Outbox


def publish_changes(payloads: DataFrame, outbox: Outbox, snapshot_name: str) -> int:
    """Publish new and changed payloads, one per address, and return their count."""
    snapshot = outbox.table(snapshot_name)
    published_count = 0

    def read_snapshot() -> DataFrame:
        return snapshot.read() if snapshot.exists() else payloads.limit(0)

    def get_pending() -> DataFrame:
        return payloads.join(read_snapshot(), ["address", "payload"], "left_anti")

    for batch_id, count in outbox.publish_pending(get_pending, snapshot_name, snapshot):
        delivered = outbox.delivered(batch_id)
        snapshot.replace(
            read_snapshot()
            .join(delivered, "address", "left_anti")
            .unionByName(delivered),
            batch_id,
        )
        published_count += count
    return published_count


def roll_back(outbox: Outbox, snapshot_name: str) -> int:
    """Restore the previous snapshot's payloads. Records created by the last sync are retained."""
    return publish_changes(
        outbox.previous_snapshot(snapshot_name), outbox, snapshot_name
    )
