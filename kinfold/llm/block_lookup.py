"""Look up the tokens of each document in a table that is too large to broadcast.

A token-level join would shuffle many times the size of the corpus. Instead, documents are
hash-partitioned into blocks of bounded size. Each block requests its distinct keys once, each
shard of the table resolves the requests for its keys, and the block then sums the returned values
per document. A key that occurs in every document costs only one request per block, so frequent
keys do not cause shard skew.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, pmod, xxhash64

from kinfold.llm import arrays
from kinfold.llm.columns import text_or_empty
from kinfold.llm.runtime import estimate_partition_count, materialize, ship_code

# Returns the 64-bit keys of all texts in order, and the key count per text (at least one each).
Tokenize = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

SLICE_BYTES = 2 << 20
BLOCK_BYTES = 16 << 20
KEYS_PER_SHARD = 500_000
# A task flushes its partial counts once it has buffered more than this many.
COUNTS_PER_FLUSH = 2_000_000


def count_keys(docs: DataFrame, tokenize: Tokenize) -> DataFrame:
    """Return each distinct `key` with its `count` across all texts."""
    ship_code(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for row_slice in arrays.iter_batch_slices(batch["text"], SLICE_BYTES):
                buffer.append(np.unique_counts(tokenize(batch["text"][row_slice])[0]))
                if sum(len(keys) for keys, _ in buffer) > COUNTS_PER_FLUSH:
                    yield _merge_counts(buffer)
                    buffer = []
        if buffer:
            yield _merge_counts(buffer)

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "key long, count long"
    )
    return materialize(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count")), "counts"
    )


class BlockLookup:
    """Block-wise token lookup for a set of documents. Tokenizers must have disjoint key spaces."""

    def __init__(
        self,
        docs: DataFrame,
        tokenizers: Mapping[str, Tokenize],
        block_bytes: int = BLOCK_BYTES,
    ) -> None:
        ship_code(docs.sparkSession)
        texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        self.tokenizers = tokenizers
        self.n_blocks = estimate_partition_count(texts, block_bytes)
        self.blocks = texts.withColumn(
            "block", pmod(xxhash64("doc_id", "text"), self.n_blocks)
        )

        def build_requests(block: pa.Table) -> pa.Table:
            keys = _distinct_keys(block["text"].combine_chunks(), tokenizers)
            key_chunks = pa.ListArray.from_arrays(
                [*range(0, len(keys), 1024), len(keys)], keys
            )
            return pa.table(
                {
                    "block": pa.repeat(block["block"][0], len(key_chunks)),
                    "keys": key_chunks,
                }
            )

        requests = self.blocks.groupBy("block").applyInArrow(
            build_requests, "block long, keys array<long>"
        )
        self.requests = materialize(requests, "requests")

    def keys(self) -> DataFrame:
        """Return each requested `key`, once per block that requests it."""
        return self.requests.select(explode("keys").alias("key"))

    def sums(self, lookup_table: DataFrame) -> DataFrame:
        """Sum token values per document, using a lookup table of unique `key` and its `value`.

        Returns `doc_id` and one struct column named after each tokenizer, holding the number of
        `tokens`, how many were `found`, and the `total` of their values.
        """
        tokenizers = self.tokenizers

        def sum_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            return _sum_block_values(block, responses, tokenizers)

        fields = (
            f"{name} struct<tokens: long, found: long, total: double>"
            for name in tokenizers
        )
        cogrouped = self.blocks.groupBy("block").cogroup(
            self._answers(lookup_table).groupBy("block")
        )
        return cogrouped.applyInArrow(sum_block, f"doc_id long, {', '.join(fields)}")

    def _answers(self, lookup_table: DataFrame) -> DataFrame:
        n_shards = max(self.n_blocks, lookup_table.count() // KEYS_PER_SHARD + 1)

        def shard_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block_ids = batch["block"].to_numpy()
                starts = arrays.find_run_starts(block_ids)
                for start, end in zip(starts, [*starts[1:], len(block_ids)]):
                    packed = _pack_by_shard(
                        n_shards, keys=batch["keys"][start:end].flatten().to_numpy()
                    )
                    yield packed.append_column(
                        "block", pa.repeat(block_ids[start], len(packed))
                    )

        def shard_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch["key"].to_numpy()
                values = batch["value"].to_numpy()
                yield _pack_by_shard(n_shards, keys=keys, values=values)

        requests = self.requests.mapInArrow(
            shard_requests, "shard long, keys binary, block long"
        )
        entries = lookup_table.mapInArrow(
            shard_entries, "shard long, keys binary, values binary"
        )
        cogrouped = requests.groupBy("shard").cogroup(entries.groupBy("shard"))
        return cogrouped.applyInArrow(
            _resolve_requests, "block long, keys binary, values binary"
        )


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    starts = arrays.find_run_starts(keys[order])
    return pa.record_batch(
        {"key": keys[order[starts]], "count": np.add.reduceat(counts[order], starts)}
    )


def _distinct_keys(texts: pa.Array, tokenizers: Mapping[str, Tokenize]) -> np.ndarray:
    key_chunks = [
        arrays.distinct(tokenize(texts[row_slice])[0])
        for row_slice in arrays.iter_batch_slices(texts, SLICE_BYTES)
        for tokenize in tokenizers.values()
    ]
    return arrays.distinct(np.concatenate(key_chunks))


def _pack_by_shard(n_shards: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Hash-partition by `keys` into one row per shard, packing each column into a binary cell."""
    shard_ids = (
        arrays.combine_hashes([columns["keys"].view(np.uint64)]) % n_shards
    ).astype(np.int64)
    order = np.sort(shard_ids << 32 | np.arange(len(shard_ids))) & 0xFFFFFFFF
    starts = arrays.find_run_starts(shard_ids[order])
    offsets = np.append(starts, len(order))
    packed = {
        name: arrays.pack(column[order], offsets) for name, column in columns.items()
    }
    return pa.record_batch({"shard": shard_ids[order[starts]], **packed})


def _unpack_sorted_entries(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = arrays.unpack(packed["keys"], np.int64)
    order = np.argsort(keys)
    return keys[order], arrays.unpack(packed["values"], np.float64)[order]


def _resolve_requests(requests: pa.Table, entries: pa.Table) -> pa.Table:
    requested_keys = arrays.unpack(requests["keys"], np.int64)
    values = arrays.find(*_unpack_sorted_entries(entries), requested_keys, np.nan)
    offsets = arrays.get_cell_offsets(requests["keys"], np.int64)
    return requests.select(["block", "keys"]).append_column(
        "values", arrays.pack(values, offsets)
    )


def _sum_block_values(
    block: pa.Table, responses: pa.Table, tokenizers: Mapping[str, Tokenize]
) -> pa.Table:
    texts = block["text"].combine_chunks()
    entries = _unpack_sorted_entries(responses)

    def sum_slice(tokenize: Tokenize, row_slice: slice) -> pa.StructArray:
        keys, counts = tokenize(texts[row_slice])
        encoded = pa.array(keys).dictionary_encode()
        unique_keys = encoded.dictionary.to_numpy()
        order = np.argsort(unique_keys)  # Search in ascending order for cache locality.
        values = np.empty(len(unique_keys))
        values[order] = arrays.find(*entries, unique_keys[order], np.nan)
        key_indices = encoded.indices.to_numpy()
        starts = arrays.offsets(counts)[:-1]
        found = np.add.reduceat(
            np.isfinite(values).take(key_indices), starts, dtype=np.int64
        )
        total = np.add.reduceat(np.nan_to_num(values).take(key_indices), starts)
        return pa.StructArray.from_arrays(
            [counts, found, total], ["tokens", "found", "total"]
        )

    columns = {
        name: pa.chunked_array(
            sum_slice(tokenize, row_slice)
            for row_slice in arrays.iter_batch_slices(texts, SLICE_BYTES)
        )
        for name, tokenize in tokenizers.items()
    }
    return pa.table({"doc_id": block["doc_id"], **columns})
