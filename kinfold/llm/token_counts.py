"""Exact token statistics from a histogram of document lengths.

The corpus is tokenized once. Statistics for any quantile or context limit are then computed from
the histogram alone, whose row count is bounded by about sqrt(2 * total_tokens).
"""

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, desc, explode, expr, lit, when

from kinfold.llm import encoding
from kinfold.llm.runtime import ship_code
from kinfold.storage.scratch import stage

# Suffix sums are computed within length bands of this width, then across the band totals.
BAND_WIDTH = 4096


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add `n_tokens`, the full text's token count excluding special tokens (0 for null)."""
    ship_code(docs.sparkSession)
    tokenizer_definition = encoding.read_tokenizer(tokenizer_path)

    @arrow_udf("long")
    def encoded_length(texts: pa.Array) -> pa.Array:
        counts = [
            counts for _, _, counts in encoding.encode(tokenizer_definition, texts)
        ]
        return pa.array(np.concatenate([np.empty(0, np.int64), *counts]))

    return docs.withColumn("n_tokens", encoded_length(encoding.encodable_text()))


def length_histogram(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return one row per distinct document length `n_tokens`, with its suffix sums.

    - `documents`: the number of documents of this length;
    - `documents_from`, `tokens_from`: the count and token total of documents at least this long;
    - `truncated_tokens`: the corpus size if every document is truncated to this length;
    - `quantile`: the fraction of documents of this length or shorter;
    - `total_documents`, `total_tokens`: corpus totals, repeated in every row.

    Only `text` is read. Null and empty texts have length 0, long texts are tokenized in full, and
    duplicate rows are counted separately. Empty input yields empty output.
    """
    lengths = count_tokens(docs.select("text"), tokenizer_path)
    counts = stage(
        lengths.groupBy("n_tokens").agg(count("*").alias("documents")), "lengths"
    )
    banded = counts.selectExpr(
        "*", "n_tokens * documents AS tokens", f"n_tokens DIV {BAND_WIDTH} AS band"
    )
    band_totals = banded.groupBy("band").agg(
        F.sum("documents").alias("d"), F.sum("tokens").alias("t")
    )
    band_totals = band_totals.selectExpr(
        "band",
        "sum(d) OVER (ORDER BY band DESC) - d AS documents_above",
        "sum(t) OVER (ORDER BY band DESC) - t AS tokens_above",
        "sum(d) OVER () AS total_documents",
        "sum(t) OVER () AS total_tokens",
    )
    suffix_window = Window.partitionBy("band").orderBy(desc("n_tokens"))
    suffix_sums = banded.join(band_totals, "band").withColumns(
        {
            f"{metric}_from": F.sum(metric).over(suffix_window) + col(f"{metric}_above")
            for metric in ("documents", "tokens")
        }
    )
    return suffix_sums.selectExpr(
        "n_tokens",
        "documents",
        "documents_from",
        "tokens_from",
        "total_tokens - tokens_from + n_tokens * documents_from AS truncated_tokens",
        "(total_documents - documents_from + documents) / total_documents AS quantile",
        "total_documents",
        "total_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the exact nearest-rank quantile of `n_tokens` for each probability (`share`)."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("a share lies between 0 and 1")
    decimal_probs = lit([Decimal(str(p)) for p in probabilities]).cast(
        "array<decimal(13, 12)>"
    )
    return (
        histogram.withColumn("share", explode(decimal_probs))
        .withColumn("rank", expr("greatest(ceil(share * total_documents), 1)"))
        .filter("rank - (total_documents - documents_from) BETWEEN 1 AND documents")
        .select(col("share").cast("double"), "n_tokens")
    )


def truncation_report(histogram: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """Count truncated documents, retained tokens and dropped tokens for each `context_limit`."""
    exploded = histogram.withColumn("context_limit", explode(lit(list(context_limits))))
    over_limit = col("n_tokens") > col("context_limit")
    # Suffix sums decrease with length, so the max is the value at the first length over the limit.
    totals = exploded.groupBy("context_limit", "total_tokens").agg(
        F.max(when(over_limit, col("documents_from")).otherwise(0)).alias(
            "documents_cut"
        ),
        F.max(when(over_limit, col("tokens_from")).otherwise(0)).alias("their_tokens"),
    )
    lost_tokens = col("their_tokens") - col("context_limit") * col("documents_cut")
    return totals.select(
        "context_limit",
        "documents_cut",
        (col("total_tokens") - lost_tokens).alias("truncated_tokens"),
        lost_tokens.alias("lost_tokens"),
    )
