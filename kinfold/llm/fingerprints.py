"""Similarity digests built from a text's statistically improbable features.

The method follows Roussev, "Data Fingerprinting with Similarity Digests" (2010), with half the
window size because documents are shorter than files:

1. Each 32-byte window is assigned an entropy class. Classes that are rarer in the corpus rank
   better.
2. Each run of 32 consecutive windows votes for its best-ranked window. Windows with enough votes
   are selected as features, so an edit only affects nearby features.
3. The features are inserted, in text order, into a sequence of small Bloom filters.
4. The similarity of two digests is the overlap of their filters beyond that expected by chance.

Fingerprinting and comparison are both column functions: they need no shuffle, and texts of any
length are processed in segments.
"""

import base64
import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from kinfold.functions import ColumnOrName
from kinfold.llm import arrays
from kinfold.llm.columns import text_or_empty
from kinfold.llm.runtime import ship_code

WINDOW_SIZE = 32
MIN_VOTES = 8
MAX_ENTROPY_CLASS = 1000
# Windows below this class are runs of one or two byte values. They are rare but not distinctive.
LOW_ENTROPY_CLASSES = 200

FILTER_BITS = 2048
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 160
# Overlap cutoff, as a fraction of the range from chance overlap to the maximum possible overlap.
NOISE_MARGIN = 0.12
DIGEST_PREFIX = "ifd1:"

_SEGMENT = 1 << 16
_OUT_OF_BOUNDS_CLASS = (
    MAX_ENTROPY_CLASS + 1
)  # Sentinel class and rank for windows not contained in one text.
# n * log2(n) in fixed point, so that cumulative sums over a text are exact.
_N_LOG_N = np.round(
    [n * np.log2(max(n, 1)) * 4096 for n in range(WINDOW_SIZE + 1)]
).astype(np.int32)
_N_LOG_N_DELTA = np.diff(_N_LOG_N)


@dataclasses.dataclass(frozen=True)
class RarityRanking:
    """The rank of each entropy class (0 is rarest). Digests must share a ranking to be compared."""

    ranks: tuple[int, ...]


def fit_rarity_ranking(docs: DataFrame) -> RarityRanking:
    """Rank the entropy classes by their window count across the corpus, rarest first.

    Ties are broken by descending entropy, which also determines the full order for an empty
    corpus. Only `text` is read, and rows are not deduplicated.
    """
    ship_code(docs.sparkSession)

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(_OUT_OF_BOUNDS_CLASS + 1, np.int64)
        for batch in batches:
            for row_slice in arrays.iter_batch_slices(batch["text"], 16 * _SEGMENT):
                for _, classes in _iter_entropy_segments(
                    *_concatenate(batch["text"][row_slice])
                ):
                    histogram += np.bincount(
                        classes[WINDOW_SIZE:-WINDOW_SIZE], minlength=len(histogram)
                    )
        yield pa.record_batch(
            {
                "entropy": np.arange(_OUT_OF_BOUNDS_CLASS),
                "windows": histogram[:_OUT_OF_BOUNDS_CLASS],
            }
        )

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_windows, "entropy long, windows long"
    )
    class_counts = dict(partial_counts.groupBy("entropy").sum("windows").collect())
    order = sorted(
        range(_OUT_OF_BOUNDS_CLASS),
        key=lambda c: (c < LOW_ENTROPY_CLASSES, class_counts.get(c, 0), -c),
    )
    return RarityRanking(tuple(np.argsort(order).tolist()))


def fingerprint(text: ColumnOrName, ranking: RarityRanking) -> Column:
    """Compute the digest of a full text: a format prefix followed by base64-encoded Bloom filters.

    The digest depends only on the text and the ranking. A null or empty text has no filters, a text
    shorter than a window is a single feature, and a long text has roughly one filter per 5 KB. Ties
    between equally ranked windows in a run go to the earliest.
    """
    ship_code(SparkSession.active())
    ranks = np.array([*ranking.ranks, _OUT_OF_BOUNDS_CLASS], np.int32)

    @arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        batches = (
            _compute_digests(texts[row_slice], ranks)
            for row_slice in arrays.iter_batch_slices(texts, 16 * _SEGMENT)
        )
        return pa.array([value for batch in batches for value in batch], pa.string())

    return digest(text_or_empty(text))


def digest_similarity(one: ColumnOrName, other: ColumnOrName) -> Column:
    """Score the similarity of two digests, from 0 (no overlap beyond chance) to 1 (identical).

    The score is the fraction of both digests' set bits found in the other, so it is symmetric. Two
    empty texts score 1, an empty and a non-empty text score 0, and a null digest returns null.
    """
    ship_code(SparkSession.active())

    @arrow_udf("double")
    def overlap(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(_compute_similarity, left.to_pylist(), right.to_pylist()), pa.float64()
        )

    return overlap(one, other)


def _concatenate(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one byte buffer, zero-padded at both ends, and their offsets.

    Non-empty texts shorter than a window are padded to `WINDOW_SIZE`.
    """
    padded = [
        text and text.ljust(WINDOW_SIZE, b"\xff") for text in arrays.as_bytes(texts)
    ]
    buffer = np.frombuffer(
        b"".join([bytes(WINDOW_SIZE), *padded, bytes(2 * WINDOW_SIZE)]), np.uint8
    )
    return buffer, WINDOW_SIZE + arrays.offsets([len(text) for text in padded])


def _iter_entropy_segments(
    buffer: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (start offset, entropy classes) per segment, extended by `WINDOW_SIZE` on each side."""
    out_of_bounds = np.zeros(len(buffer), bool)
    out_of_bounds[(offsets[:, None] - np.arange(1, WINDOW_SIZE)).ravel()] = True
    out_of_bounds[0] = out_of_bounds[offsets[-1] :] = True
    for segment_start in range(offsets[0], offsets[-1], _SEGMENT):
        start = segment_start - WINDOW_SIZE
        end = min(segment_start + _SEGMENT, offsets[-1]) + WINDOW_SIZE
        classes = _compute_entropy_classes(buffer[start : end + WINDOW_SIZE - 1])
        classes[out_of_bounds[start:end]] = _OUT_OF_BOUNDS_CLASS
        yield start, classes


def _compute_entropy_classes(buffer: np.ndarray) -> np.ndarray:
    """Compute the entropy of each sliding window, scaled from 0 to `MAX_ENTROPY_CLASS`.

    When a byte enters or leaves a window, the change in entropy depends only on that byte's count
    in the window, so a single cumulative sum covers all windows.
    """
    equal_before, equal_after = np.zeros((2, len(buffer)), np.uint8)
    for distance in range(1, WINDOW_SIZE):
        is_equal = (buffer[distance:] == buffer[:-distance]).view(np.uint8)
        equal_before[distance:] += is_equal
        equal_after[:-distance] += is_equal
    deltas = _N_LOG_N_DELTA.take(equal_before)
    deltas[WINDOW_SIZE:] -= _N_LOG_N_DELTA.take(equal_after[:-WINDOW_SIZE])
    n_log_n_sums = np.cumsum(deltas, dtype=np.int32)[WINDOW_SIZE - 1 :]
    return MAX_ENTROPY_CLASS - n_log_n_sums * MAX_ENTROPY_CLASS // _N_LOG_N[-1]


def _select_features(
    buffer: np.ndarray, offsets: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the positions of the windows with at least `MIN_VOTES` votes."""
    feature_positions = [np.empty(0, np.int64)]
    position_bits = _SEGMENT.bit_length()
    for start, classes in _iter_entropy_segments(buffer, offsets):
        minima = ranks.take(classes) << position_bits | np.arange(
            len(classes), dtype=np.int32
        )
        for level in range(WINDOW_SIZE.bit_length() - 1):
            minima = np.minimum(minima[: -(1 << level)], minima[1 << level :])
        run_starts = arrays.find_run_starts(minima)
        selected = minima[
            run_starts[np.diff(run_starts, append=len(minima)) >= MIN_VOTES]
        ]
        positions = selected[selected >> position_bits != _OUT_OF_BOUNDS_CLASS] & (
            (1 << position_bits) - 1
        )
        segment_positions = positions[
            (positions >= WINDOW_SIZE) & (positions < len(classes) - WINDOW_SIZE)
        ]
        feature_positions.append(start + segment_positions.astype(np.int64))
    return np.concatenate(feature_positions)


def _compute_digests(texts: pa.Array, ranks: np.ndarray) -> Iterator[str]:
    buffer, offsets = _concatenate(texts)
    positions = _select_features(buffer, offsets, ranks)
    windows = np.lib.stride_tricks.sliding_window_view(buffer, WINDOW_SIZE)[positions]
    hashes = arrays.combine_hashes(windows.view("<u8").T)
    text_indices = np.searchsorted(offsets, positions, side="right") - 1

    hash_order = np.argsort(hashes, kind="stable")
    first_occurrences = np.sort(
        hash_order[arrays.find_run_starts(hashes[hash_order], text_indices[hash_order])]
    )
    hashes = hashes[first_occurrences]
    text_indices = text_indices[first_occurrences]

    feature_counts = np.bincount(text_indices, minlength=len(texts))
    filter_offsets = arrays.offsets(-(-feature_counts // FEATURES_PER_FILTER))
    filter_indices = (
        arrays.expand_ranges(np.zeros_like(feature_counts), feature_counts)
        // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, np.uint64(FILTER_BITS))
        bits[filter_offsets[text_indices] + filter_indices, bit_indices] = True
    filters = np.packbits(bits, axis=1)
    for start, end in zip(filter_offsets, filter_offsets[1:]):
        yield DIGEST_PREFIX + base64.b64encode(filters[start:end].tobytes()).decode()


def _decode_bloom_filters(digest: str) -> np.ndarray:
    """Decode a digest into one row of 64-bit words per Bloom filter."""
    if not digest.startswith(DIGEST_PREFIX):
        raise ValueError(f"not a fingerprint: {digest[:20]!r}")
    buffer = base64.b64decode(digest.removeprefix(DIGEST_PREFIX))
    return np.frombuffer(buffer, np.uint64).reshape(-1, FILTER_BITS // 64)


def _compute_similarity(one: str | None, other: str | None) -> float | None:
    if one is None or other is None:
        return None
    left_filters = _decode_bloom_filters(one)
    right_filters = _decode_bloom_filters(other)
    if one == other or not len(left_filters) or not len(right_filters):
        return float(one == other)
    shorter, longer = sorted(
        (left_filters, right_filters),
        key=lambda filters: (len(filters), filters.tobytes()),
    )
    return _compute_bit_overlap(shorter, longer)


def _compute_bit_overlap(filters: np.ndarray, other: np.ndarray) -> float:
    """Return the fraction of set bits that two filter sequences share, in one pass over the first.

    Each filter is matched against pairs of adjacent filters, since an insertion in the text shifts
    the filter boundaries.
    """
    sizes = _bit_counts(filters)
    other_sizes = _bit_counts(other)
    matched_bits = 0.0
    previous_overlaps = 0.0
    other_matched_bits = 0.0
    for bloom_filter, size in zip(filters, sizes):
        overlaps = _chance_adjusted_overlaps(
            _bit_counts(bloom_filter & other), size, other_sizes
        )
        matched_bits += min(
            (overlaps[1:] + overlaps[:-1]).max(initial=overlaps[0]), size
        )
        other_matched_bits = np.maximum(
            other_matched_bits, overlaps + previous_overlaps
        )
        previous_overlaps = overlaps
    matched_bits += np.minimum(other_matched_bits, other_sizes).sum()
    return matched_bits / (sizes.sum() + other_sizes.sum())


def _bit_counts(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=1)


def _chance_adjusted_overlaps(
    overlaps: np.ndarray, size: int, other_sizes: np.ndarray
) -> np.ndarray:
    """Rescale a filter's overlaps so that chance overlap is 0 and full containment is unchanged."""
    max_overlap = np.minimum(size, other_sizes)
    expected_overlap = size * other_sizes / FILTER_BITS
    cutoff = expected_overlap + NOISE_MARGIN * (max_overlap - expected_overlap)
    return max_overlap * np.maximum(overlaps - cutoff, 0) / (max_overlap - cutoff)
