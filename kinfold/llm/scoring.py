"""Score documents with a byte-level model (`ppm`) and a word unigram baseline.

Both models are tables of exact counts over all training texts. They grow with the corpus, stay in
shared storage, and are neither pruned nor broadcast.
"""

import dataclasses
import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from kinfold.llm import arrays, ppm
from kinfold.llm.block_lookup import BLOCK_BYTES, BlockLookup, count_keys
from kinfold.llm.runtime import materialize

# Word keys are negative and context keys are non-negative, so one lookup serves both models.
_SIGN_BIT = np.int64(-1 << 63)
_END_TOKEN = -1


@dataclasses.dataclass(frozen=True)
class CorpusModel:
    """Count tables (`key`, `count`) for bytes following `order`-byte contexts and hashed words."""

    order: int
    trie: DataFrame
    vocabulary: DataFrame


def train_model(docs: DataFrame, order: int = 4) -> CorpusModel:
    """Count the byte contexts and words in `text`, without truncation or deduplication."""
    if order not in ppm.ORDERS:
        raise ValueError(f"the order must be from {ppm.ORDERS[0]} to {ppm.ORDERS[-1]}")
    context_key_fn = functools.partial(ppm.context_keys, order=order)
    return CorpusModel(
        order, count_keys(docs, context_key_fn), count_keys(docs, _word_keys)
    )


def score_documents(
    docs: DataFrame, model: CorpusModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row of scores per input row. Only `doc_id` and `text` are read.

    - `score`: the byte model's log10 probability of the text's UTF-8 bytes and end marker;
    - `bits_per_byte`: the score as a per-byte code length, comparable across text lengths;
    - `n_tokens`, `n_known`: the number of tokens (ASCII-lowercased words plus one end token), and
      how many of them are in the training vocabulary;
    - `base_score`: their log10 probability with add-one smoothing and one out-of-vocabulary entry;
    - `train_tokens`: the number of such tokens in the training data.

    A null or empty text consists of the end marker only. Identical texts get the same score for any
    ID, including null, and texts are never truncated. A model trained on no data assigns every byte
    a probability of 1/256. Empty input yields empty output.
    """
    context_key_fn = functools.partial(ppm.context_keys, order=model.order)
    lookup = BlockLookup(
        docs, {"bytes": context_key_fn, "words": _word_keys}, block_bytes
    )
    context_keys = materialize(lookup.keys().filter("key >= 0").distinct(), "contexts")
    byte_log_probs = materialize(
        ppm.log_probabilities(model.trie, context_keys, model.order), "predictions"
    )
    smoothed_log_counts = model.vocabulary.selectExpr(
        "key", "log10(count + 1) AS value"
    )

    vocab_size, train_tokens = model.vocabulary.selectExpr(
        "count(*)", "ifnull(sum(count), 0)"
    ).first()
    log_total = math.log10(train_tokens + vocab_size + 1)
    return lookup.sums(byte_log_probs.union(smoothed_log_counts)).select(
        "doc_id",
        col("words.tokens").alias("n_tokens"),
        col("words.found").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("words.total") - col("words.tokens") * log_total).alias("base_score"),
        col("bytes.total").alias("score"),
        (col("bytes.total") / col("bytes.tokens") / -math.log10(2)).alias(
            "bits_per_byte"
        ),
    )


def _word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = arrays.hash_words(texts)
    return (
        np.insert(hashes.view(np.int64) | _SIGN_BIT, np.cumsum(counts), _END_TOKEN),
        counts + 1,
    )
