"""Byte-level prediction by partial matching (PPM), with escape method C and symbol exclusion.

See Cleary and Witten (1984) and Moffat (1990). Each byte is predicted from its longest context. If
it was never seen in that context, the model codes an escape and backs off to the next shorter one,
excluding the symbols the longer context would have predicted. After the empty context, it falls
back to a uniform distribution over unseen bytes.

The trie is stored as a table of counts keyed by node path and symbol. Paths run backwards from the
most recent byte, so all contexts of a prediction lie on one path. Subtrees below depth two are
partitioned across tasks; only the levels above them, at most 65,536 counts, are broadcast.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pmod, shiftright, xxhash64

from kinfold.llm import arrays

# Sentinel bytes that never occur in UTF-8: the initial context padding and the end-of-text symbol.
START_OF_TEXT = b"\xff"
END_OF_TEXT = b"\xfe"
ORDERS = range(2, 7)
KEYS_PER_TASK = 500_000


def context_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed key for each byte and end-of-text marker, and the key count per text.

    A key's lowest byte is the symbol. The context lies above it, with the most recent byte highest.
    """
    contents = arrays.as_bytes(texts)
    padding = START_OF_TEXT * order
    buffer = b"".join(
        [padding, (END_OF_TEXT + padding).join(contents), END_OF_TEXT, bytes(8)]
    )
    counts = np.fromiter(map(len, contents), np.int64) + 1
    end_offsets = np.cumsum(counts + order)
    is_valid = np.ones(end_offsets[-1], bool)
    is_valid[(end_offsets[:, None] - np.arange(1, order + 1)).ravel()] = False
    windows = np.ndarray(end_offsets[-1], "<i8", buffer, strides=(1,))[is_valid]
    symbols = windows.view(np.uint8)[order::8].copy()
    windows &= (1 << 8 * order) - 1
    windows <<= 8
    windows |= symbols
    return windows, counts


def log_probabilities(trie: DataFrame, queries: DataFrame, order: int) -> DataFrame:
    """Compute the log10 probability (`value`) of each distinct query `key` from the trie counts."""
    context_bits = 8 * order
    bigram_key = expr(f"shiftleft(shiftright(key, {context_bits}), 8) + (key & 255)")
    bigram_counts = np.zeros(1 << 16, np.int64)
    for key, count in trie.groupBy(bigram_key).sum("count").collect():
        bigram_counts[key] = count
    broadcast_bigrams = trie.sparkSession.sparkContext.broadcast(bigram_counts)

    def predict_group(trie_table: pa.Table, query_table: pa.Table) -> pa.Table:
        keys = query_table["key"].to_numpy()
        subtree_counts = (trie_table["key"].to_numpy(), trie_table["count"].to_numpy())
        return pa.table(
            {
                "key": keys,
                "value": _predict(keys, subtree_counts, broadcast_bigrams.value, order),
            }
        )

    n_tasks = (trie.count() + queries.count()) // KEYS_PER_TASK + 1
    task_id = pmod(xxhash64(shiftright("key", context_bits - 8)), n_tasks)
    trie_groups, query_groups = (
        df.withColumn("task", task_id).groupBy("task") for df in (trie, queries)
    )
    return trie_groups.cogroup(query_groups).applyInArrow(
        predict_group, "key long, value double"
    )


def _parent_keys(keys: np.ndarray) -> np.ndarray:
    """Return the keys one level up the trie by dropping the oldest context byte."""
    return keys >> 16 << 8 | keys & 255


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, values, len(unique_keys))


def _predict(
    query_keys: np.ndarray,
    subtree_counts: tuple[np.ndarray, np.ndarray],
    bigram_counts: np.ndarray,
    order: int,
) -> np.ndarray:
    """Compute log10 probabilities for all query keys in one vectorized pass up the trie.

    A context contains every symbol seen in its extensions, so the symbols excluded at each level
    are exactly those of the next longer context.
    """
    lookup = functools.partial(arrays.find, missing=0)
    probability = np.ones(len(query_keys))
    pending = np.ones(len(query_keys), bool)
    excluded_count = n_excluded_symbols = np.zeros(len(query_keys))
    keys, counts = _sum_by_key(*subtree_counts)
    for level in range(order, -1, -1):
        context = query_keys >> 8
        total = lookup(*_sum_by_key(keys >> 8, counts), context) - excluded_count
        n_seen_symbols = lookup(*_sum_by_key(keys >> 8, np.ones(len(keys))), context)
        n_symbols = n_seen_symbols - n_excluded_symbols
        count = lookup(keys, counts, query_keys)

        coded = pending & (n_symbols > 0)
        probability[coded] *= (
            np.where(count > 0, count, n_symbols)[coded] / (total + n_symbols)[coded]
        )
        pending &= count == 0

        n_excluded_symbols = n_seen_symbols
        if level:
            parent_counts = (
                (np.flatnonzero(bigram_counts), bigram_counts[bigram_counts > 0])
                if level == 2
                else None
            )
            parent_counts = parent_counts or _sum_by_key(_parent_keys(keys), counts)
            excluded_count = lookup(
                *_sum_by_key(keys >> 8, lookup(*parent_counts, _parent_keys(keys))),
                context,
            )
            (keys, counts), query_keys = parent_counts, _parent_keys(query_keys)
    probability[pending] /= 256 - n_excluded_symbols[pending]
    return np.log10(probability)
