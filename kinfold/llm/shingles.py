"""Build word shingle sets and count the shingles unique to each document."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kinfold.llm import arrays
from kinfold.llm.columns import text_or_empty
from kinfold.llm.runtime import estimate_partition_count, ship_code

SLICE_BYTES = 4 << 20
TEXT_BYTES_PER_BUCKET = 12 << 20

_SET_SCHEMA = "doc_id: long, digest: struct<high: long, low: long>, n_shingles: long"
_PROFILE_SCHEMA = f"{_SET_SCHEMA}, n_private: long"
_SLICE_SCHEMA = f"slice binary, documents array<struct<{_PROFILE_SCHEMA}>>"


class _ShingleBatch(NamedTuple):
    """Each text's sorted shingle hashes, concatenated, with per-document metadata columns."""

    shingles: np.ndarray
    sizes: np.ndarray
    columns: dict[str, pa.Array]


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return `doc_id`, a 128-bit set `digest`, `n_shingles` and the packed 64-bit `shingles`."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_shingle_batches(batches, width):
            packed = arrays.pack(batch.shingles, arrays.offsets(batch.sizes))
            yield pa.record_batch({**batch.columns, "shingles": packed})

    return _select_texts(docs).mapInArrow(
        pack_batches, f"struct<{_SET_SCHEMA}, shingles: binary>"
    )


def profile_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return `doc_id`, `digest`, `n_shingles` and `n_private` for each document.

    `n_private` is a lower bound on the number of shingles found in no other document. Each slice of
    documents shuffles its locally unique shingles (`claimed`) and their document indices
    (`claimants`), six bytes per pair, into hash buckets of bounded size. The buckets report those
    that also occur in another slice. They compare only 32 bits of each hash; a collision makes a
    shingle look shared, which can only lower `n_private`. Shingles are deduplicated within each
    slice, so frequent ones do not skew the buckets.
    """
    texts = _select_texts(docs)
    num_buckets = estimate_partition_count(texts, TEXT_BYTES_PER_BUCKET)

    def bucket_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_shingle_batches(batches, width):
            yield _bucket_shingles(batch, num_buckets)

    bucketed = texts.mapInArrow(
        bucket_batches,
        f"{_SLICE_SCHEMA}, bucket long, shared binary, claimed binary, claimants binary",
    )
    duplicates = bucketed.groupBy("bucket").applyInArrow(
        _find_cross_slice_duplicates, f"{_SLICE_SCHEMA}, claimants binary"
    )
    return duplicates.groupBy("slice").applyInArrow(
        _count_private_shingles, f"struct<{_PROFILE_SCHEMA}>"
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    ship_code(docs.sparkSession)
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def _iter_shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[_ShingleBatch]:
    for batch in batches:
        for row_slice in arrays.iter_batch_slices(batch["text"], SLICE_BYTES):
            yield _build_shingle_batch(
                batch["doc_id"][row_slice], batch["text"][row_slice], width
            )


def _build_shingle_batch(
    doc_ids: pa.Array, texts: pa.Array, width: int
) -> _ShingleBatch:
    hashes, counts = arrays.hash_words(texts)
    # Zero-pad texts with fewer than `width` words so that they form a single shingle.
    offsets = arrays.offsets(np.maximum(counts, width))
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[arrays.expand_ranges(offsets[:-1], counts)] = hashes
    shingle_hashes = arrays.combine_hashes(
        padded[i : offsets[-1] + i] for i in range(width)
    )
    ends = np.where(counts > 0, offsets[1:] - width + 1, offsets[:-1])
    sets = [
        arrays.distinct(shingle_hashes[start:end]) for start, end in zip(offsets, ends)
    ]

    sizes = np.fromiter(map(len, sets), np.int64)
    halves = np.frombuffer(
        b"".join(xxhash.xxh3_128_digest(s.tobytes()) for s in sets), "<i8"
    )
    digests = pa.StructArray.from_arrays([halves[::2], halves[1::2]], ["high", "low"])
    columns = {"doc_id": doc_ids, "digest": digests, "n_shingles": pa.array(sizes)}
    return _ShingleBatch(np.concatenate(sets), sizes, columns)


def _bucket_shingles(batch: _ShingleBatch, num_buckets: int) -> pa.RecordBatch:
    """Return one row per hash bucket with the slice's shared and locally unique shingles.

    One row also holds the slice's document metadata, including locally unique shingle counts.
    """
    bucket = (batch.shingles >> 32) * num_buckets >> 32
    keys = (bucket << 32 | batch.shingles & 0xFFFFFFFF).astype(np.int64)
    order = np.argsort(keys)
    starts = arrays.find_run_starts(keys[order])
    is_unique = np.diff(starts, append=len(order)) == 1
    shared_keys = keys[order[starts[~is_unique]]]
    unique_keys = keys[order[starts[is_unique]]]
    doc_indices = np.repeat(np.arange(len(batch.sizes), dtype=np.uint16), batch.sizes)
    doc_indices = doc_indices[order[starts[is_unique]]]

    columns = {
        **batch.columns,
        "n_private": np.bincount(doc_indices, minlength=len(batch.sizes)),
    }
    documents = pa.record_batch(columns)
    slice_hash = xxhash.xxh3_128(documents.serialize())
    metadata_bucket = slice_hash.intdigest() % num_buckets
    bucket_ids = arrays.distinct(np.append(keys[order[starts]] >> 32, metadata_bucket))
    doc_offsets = arrays.offsets(
        np.where(bucket_ids == metadata_bucket, len(documents), 0)
    )

    def pack_by_bucket(values: np.ndarray, sorted_keys: np.ndarray) -> pa.Array:
        return arrays.pack(
            values,
            np.append(np.searchsorted(sorted_keys, bucket_ids << 32), len(values)),
        )

    return pa.record_batch(
        {
            "slice": pa.repeat(slice_hash.digest(), len(bucket_ids)),
            "documents": pa.ListArray.from_arrays(
                doc_offsets, documents.to_struct_array()
            ),
            "bucket": bucket_ids,
            "shared": pack_by_bucket(shared_keys.astype(np.uint32), shared_keys),
            "claimed": pack_by_bucket(unique_keys.astype(np.uint32), unique_keys),
            "claimants": pack_by_bucket(doc_indices, unique_keys),
        }
    )


def _find_cross_slice_duplicates(bucket: pa.Table) -> pa.Table:
    """Return, per row, the document indices of locally unique shingles found in another slice."""
    unique_keys = arrays.unpack(bucket["claimed"], np.uint32)
    keys = np.concatenate([unique_keys, arrays.unpack(bucket["shared"], np.uint32)])
    sorted_keys = np.sort(keys.astype(np.int64) << 31 | np.arange(len(keys)))
    duplicates = np.flatnonzero(np.diff(sorted_keys >> 31) == 0)
    positions = arrays.distinct(
        np.append(sorted_keys[duplicates], sorted_keys[duplicates + 1]) & 0x7FFFFFFF
    )
    positions = positions[positions < len(unique_keys)]

    offsets = np.searchsorted(
        positions, arrays.get_cell_offsets(bucket["claimed"], np.uint32)
    )
    doc_indices = arrays.pack(
        arrays.unpack(bucket["claimants"], np.uint16)[positions], offsets
    )
    return bucket.select(["slice", "documents"]).append_column("claimants", doc_indices)


def _count_private_shingles(replies: pa.Table) -> pa.Table:
    """Subtract cross-slice duplicates from `n_private`. Slices with the same hash are identical."""
    documents = pa.Table.from_struct_array(
        replies["documents"].combine_chunks().flatten()
    )
    num_docs = max(map(len, replies["documents"]))
    n_duplicates = np.bincount(
        arrays.unpack(replies["claimants"], np.uint16), minlength=num_docs
    )
    n_private = np.maximum(
        documents["n_private"].to_numpy().reshape(-1, num_docs) - n_duplicates, 0
    )
    return documents.drop_columns("n_private").append_column(
        "n_private", [n_private.ravel()]
    )
