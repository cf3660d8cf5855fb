"""NumPy and Arrow helpers for processing batches of text as flat arrays."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Per-row overhead added to the text size, so a byte limit also bounds the row count.
ROW_BYTES = 128
# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def iter_batch_slices(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Iterate over consecutive row slices of about `batch_bytes` each, never splitting a text."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    )
    split_indices = np.flatnonzero(np.diff(cumulative_bytes // batch_bytes)) + 1
    bounds = [0, *split_indices.tolist(), len(texts)] if len(texts) else []
    return itertools.starmap(slice, itertools.pairwise(bounds))


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert texts to an object array of UTF-8 `bytes`."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def find(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float
) -> np.ndarray:
    """Look up the value of each `wanted` key in sorted `keys`, defaulting to `missing`."""
    if not len(keys):
        return np.full(len(wanted), missing)
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[indices] == wanted, values[indices], missing)


def pack(values: np.ndarray, cell_offsets: np.ndarray) -> pa.Array:
    """Pack the values between each pair of adjacent offsets into one binary cell.

    Spark shuffles each cell as a single value, avoiding per-row and per-element overhead.
    """
    offsets_buffer = pa.array(cell_offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(cell_offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def unpack(cells: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack binary cells into one flat array of `dtype`."""
    return np.frombuffer(b"".join(as_bytes(cells)), dtype)


def get_cell_offsets(cells: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Return each cell's start offset in the unpacked array, followed by the final end offset."""
    return offsets(pc.binary_length(cells).to_numpy()) // np.dtype(dtype).itemsize


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words in order as a dictionary-encoded array, and the word count per text."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_empty = (
        pc.binary_length(tokens).to_numpy() == 0
    )  # Caused by leading or trailing whitespace.
    token_counts = pc.list_value_length(token_lists).to_numpy()
    text_indices = np.searchsorted(
        np.cumsum(token_counts), np.flatnonzero(is_empty), side="right"
    )
    word_counts = token_counts - np.bincount(text_indices, minlength=len(texts))
    return tokens.filter(~is_empty).dictionary_encode(), word_counts


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and the word count per text."""
    words, word_counts = split_words(pc.ascii_lower(texts))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(words.dictionary)), np.uint64
    )
    return hashes[words.indices.to_numpy()], word_counts


def combine_hashes(hash_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine uint64 arrays element-wise into well-mixed, order-sensitive 64-bit hashes."""
    combined = np.uint64(_HASH_MULTIPLIER)
    for hashes in hash_arrays:
        combined = combined ^ hashes
        for _ in range(2):
            combined *= np.uint64(_HASH_MULTIPLIER)
            combined ^= combined >> np.uint64(32)
    return combined
