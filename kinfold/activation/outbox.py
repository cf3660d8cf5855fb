"""Per-destination outbox with numbered JSON Lines batches, dead letters and an audit table."""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    md5,
    struct,
    to_json,
    xxhash64,
)

from kinfold.functions import ColumnOrName
from kinfold.operators.frames import create_local_dataframe
from kinfold.storage import files
from kinfold.storage.scratch import stage
from kinfold.storage.table import Table

Message = tuple[str, str]
"""An `(address, payload)` pair."""

Sender = Callable[[Sequence[Message]], Mapping[Message, str] | None]
"""Sends messages in a single request and returns a mapping of rejected messages to errors.

An exception fails the whole request. Runs in Spark tasks and may receive a message more than once.
"""

_PAYLOAD_SCHEMA = "address string, payload string"
_DEAD_LETTER_SCHEMA = _PAYLOAD_SCHEMA + ", error string"
_AUDIT_SCHEMA = (
    "destination string, batch string, row_count bigint, payload_hash string, error string,"
    " finished_at timestamp"
)
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def build_payloads(df: DataFrame, address_col: str, *fields: ColumnOrName) -> DataFrame:
    """Convert each row to a target `address` and a JSON `payload` of the given fields."""
    return df.select(col(address_col).alias("address"), to_json_payload(*fields))


def to_json_payload(*fields: ColumnOrName) -> Column:
    """Serialize the fields to a JSON `payload` column, omitting nulls."""
    return to_json(struct(*fields), _JSON_OPTIONS).alias("payload")


def parse_payloads(payloads: DataFrame, schema: str) -> DataFrame:
    """Deserialize JSON payloads into columns using the given schema."""
    return payloads.select(inline(array(from_json("payload", schema, _JSON_OPTIONS))))


@dataclass(frozen=True)
class Outbox:
    """File-based outbox for one destination. Without `send`, a downstream consumer delivers it."""

    spark: SparkSession
    folder: str
    destination: str
    send: Sender | None = None
    attempts: int = 3
    first_pause_seconds: float = 1.0
    messages_per_request: int = 100

    def table(self, name: str) -> Table:
        """Return a table stored in this destination's directory, such as `audit`."""
        return Table(self.spark, self._path(name))

    def publish_pending(
        self, get_pending: Callable[[], DataFrame], prefix: str, snapshot: Table
    ) -> Iterator[tuple[str, int]]:
        """Publish payloads not yet in the snapshot, yielding each batch's ID and row count.

        The caller must commit each batch to the snapshot, whose version determines the batch ID.
        Pending payloads form a single batch; if there are none, only an audit record is written.
        A batch that an interrupted job wrote but did not commit is resumed first, unchanged.
        """

        def next_batch_id() -> str:
            return f"{prefix}-{snapshot.next_number():08d}"

        if resumed := files.exists(self.spark, self._path(f"outbox/{next_batch_id()}")):
            yield next_batch_id(), self.publish(
                self.read(next_batch_id()), next_batch_id()
            )
        payloads = stage(get_pending(), "payloads")
        if not payloads.isEmpty():
            yield next_batch_id(), self.publish(payloads, next_batch_id())
        elif not resumed:
            self._audit(
                f"{prefix}-unchanged",
                0,
                _count_and_hash_payloads(payloads)[1],
                None,
                label=None,
            )

    def previous_snapshot(self, name: str) -> DataFrame:
        """Read the previous snapshot version, or an empty DataFrame if only one version exists."""
        snapshot = self.table(name)
        latest = snapshot.version()
        if latest is None:
            raise FileNotFoundError(
                f"{name} of {self.destination} has never been synced"
            )
        return (
            snapshot.read(latest.number - 1)
            if latest.number > 1
            else snapshot.read().limit(0)
        )

    def publish(self, payloads: DataFrame, batch_id: str) -> int:
        """Write, send and audit a batch, and return its payload count.

        Writes are idempotent per batch ID, so an interrupted job can safely retry.
        """
        audit_version = self.table("audit").version()
        try:
            self._write_once(payloads, f"outbox/{batch_id}")
            count, payload_hash = _count_and_hash_payloads(self.read(batch_id))
            failed_count = self._deliver(batch_id) if self.send else 0
        except Exception as exc:
            self._audit(
                batch_id, None, None, f"{type(exc).__name__}: {exc}", label=None
            )
            raise
        if audit_version is None or audit_version.label != batch_id:
            error = f"{failed_count} payloads kept failing" if failed_count else None
            self._audit(batch_id, count, payload_hash, error, label=batch_id)
        return count

    def read(self, batch_id: str | None = None) -> DataFrame:
        """Read the payloads of one batch, or of all batches by default."""
        return self._read("outbox", _PAYLOAD_SCHEMA, batch_id)

    def dead_letters(self, batch_id: str | None = None) -> DataFrame:
        """Read undeliverable payloads with their last error, for one batch or all batches."""
        return self._read("dead_letter", _DEAD_LETTER_SCHEMA, batch_id)

    def delivered(self, batch_id: str) -> DataFrame:
        """Return a batch's payloads, excluding dead letters."""
        return self.read(batch_id).join(
            self.dead_letters(batch_id), ["address", "payload"], "left_anti"
        )

    def _deliver(self, batch_id: str) -> int:
        send = self.send
        max_attempts = self.attempts
        initial_backoff = self.first_pause_seconds
        request_size = self.messages_per_request

        def send_with_retries(messages: Sequence[Message]) -> Mapping[Message, str]:
            for attempt in range(max_attempts):
                time.sleep(initial_backoff * 2 ** (attempt - 1) if attempt else 0)
                try:
                    errors = send(messages) or {}
                except Exception as exc:
                    errors = dict.fromkeys(messages, repr(exc))
                if not (messages := list(errors)):
                    break
            return errors

        def send_partition(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for chunk in chunks:
                for messages in batched(
                    zip(chunk.address, chunk.payload), request_size
                ):
                    if failed_rows := [
                        (*msg, error)
                        for msg, error in send_with_retries(messages).items()
                    ]:
                        yield pd.DataFrame(
                            failed_rows, columns=["address", "payload", "error"]
                        )

        failures = self.read(batch_id).mapInPandas(send_partition, _DEAD_LETTER_SCHEMA)
        self._write_once(failures, f"dead_letter/{batch_id}")
        return self.dead_letters(batch_id).count()

    def _audit(
        self,
        batch_id: str,
        count: int | None,
        payload_hash: str | None,
        error: str | None,
        label: str | None,
    ) -> None:
        row = (
            self.destination,
            batch_id,
            count,
            payload_hash,
            error,
            datetime.now(UTC),
        )
        self.table("audit").append(
            create_local_dataframe(self.spark, [row], _AUDIT_SCHEMA), label
        )

    def _write_once(self, df: DataFrame, name: str) -> None:
        path = self._path(name)
        if not files.exists(self.spark, path):
            staging_path = files.make_staging_path(path)
            df.write.json(staging_path)
            files.publish(self.spark, staging_path, path)

    def _read(self, subdir: str, schema: str, batch_id: str | None) -> DataFrame:
        names = files.list_names(self.spark, self._path(subdir))
        paths = [
            self._path(f"{subdir}/{name}") for name in names if batch_id in (None, name)
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).json(paths)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{self.destination}/{name}"


def _count_and_hash_payloads(payloads: DataFrame) -> tuple[int, str]:
    """Return the payload count and an order-independent checksum."""
    hash_sum = F.sum(xxhash64("address", "payload").cast("decimal(20,0)"))
    return payloads.agg(
        F.count("*"), md5(coalesce(hash_sum, lit(0)).cast("string"))
    ).first()
