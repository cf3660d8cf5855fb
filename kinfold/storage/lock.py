"""Lease-based lock that prevents concurrent runs from writing to the same warehouse."""

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from kinfold.storage import files

_RELEASED_SUFFIX = ".ended"


class RunInProgress(RuntimeError):
    """Raised when another run holds the lease."""


@contextmanager
def exclusive_run(
    spark: SparkSession, folder: str, lease_seconds: float = 120
) -> Iterator[None]:
    """Hold the folder's lease while the block runs, or raise RunInProgress.

    Each run writes its lease file before checking for others, so at least one of two concurrent
    runs detects the conflict. A background thread renews the lease. If a run is killed, its lease
    expires after `lease_seconds` and needs no manual cleanup.
    """
    lease_id = f"{spark.sparkContext.applicationId}-{uuid.uuid4().hex[:8]}"
    files.touch(spark, f"{folder}/{lease_id}")
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / 4):
            files.touch(spark, f"{folder}/{lease_id}")

    threading.Thread(target=renew_lease, name="kinfold-lease", daemon=True).start()
    try:
        for other_id in _list_unreleased_leases(spark, folder) - {lease_id}:
            ttl = (
                files.get_modification_time(spark, f"{folder}/{other_id}")
                + lease_seconds
                - time.time()
            )
            if ttl > 0:
                raise RunInProgress(
                    f"run {other_id} is active; if it was killed, wait {ttl:.0f} s"
                )
        yield
    finally:
        stop_event.set()
        files.touch(spark, f"{folder}/{lease_id}{_RELEASED_SUFFIX}")


def _list_unreleased_leases(spark: SparkSession, folder: str) -> set[str]:
    names = set(files.list_names(spark, folder))
    return {
        name
        for name in names
        if not name.endswith(_RELEASED_SUFFIX) and name + _RELEASED_SUFFIX not in names
    }
