"""Compression-based language identification.

Each language has a raw-content Zstandard dictionary made of sample text in that language. A text
compresses best against the dictionary that shares most of its words and syllables.
"""

import dataclasses
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    count,
    greatest,
    length,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from kinfold.llm import arrays
from kinfold.llm.columns import with_struct_fields
from kinfold.llm.runtime import ship_code
from kinfold.operators.joins import lookup
from kinfold.storage.scratch import stage

UNDETERMINED = "und"
LETTER = r"\p{L}"
# Every task holds all dictionaries, so their total size is checked before they are collected.
MAX_MODEL_BYTES = 64 << 20
COMPRESSION_LEVEL = 6


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    """Raw-content dictionaries keyed by language, most frequent language first."""

    dictionaries: Mapping[str, bytes]


def fit_language_model(
    labelled_docs: DataFrame, rows_per_language: int = 1000, excerpt_chars: int = 128
) -> LanguageModel:
    """Build the dictionaries from the `text` and `lang` of labelled documents.

    Each dictionary holds one excerpt of `excerpt_chars` characters from each of at most
    `rows_per_language` documents. Documents and excerpts are sampled by content hash, so the model
    is independent of ids and row order, and duplicates are included once. Rows with a null label
    or no letters are ignored.
    """
    n_positions = greatest(length("text") - excerpt_chars + 1, lit(1))
    start = (pmod(xxhash64("text"), n_positions) + 1).cast("int")
    excerpts = (
        labelled_docs.filter(col("lang").isNotNull() & col("text").rlike(LETTER))
        .groupBy("lang", substring("text", start, excerpt_chars).alias("excerpt"))
        .count()
    )
    excerpts = stage(excerpts, "excerpts")
    counts = excerpts.groupBy("lang").agg(
        F.sum("count").alias("documents"), count("*").alias("n")
    )
    # Prefilter to each language's smallest hashes so task size stays bounded for any input size.
    sample_hash = shiftrightunsigned(xxhash64("excerpt"), 1) / 2.0**63
    oversample_size = 1.25 * rows_per_language + 50
    candidates = lookup(excerpts, counts, "lang").filter(
        sample_hash * col("n") < oversample_size
    )
    sorted_excerpts = sort_array(collect_list(struct(sample_hash, "excerpt")))[
        "excerpt"
    ]
    content = array_join(F.slice(sorted_excerpts, 1, rows_per_language), " ").cast(
        "binary"
    )
    dictionaries = candidates.groupBy("lang", "documents").agg(content.alias("content"))
    dictionaries = stage(dictionaries, "languages")
    if (dictionaries.agg(F.sum(length("content"))).first()[0] or 0) > MAX_MODEL_BYTES:
        raise ValueError("the dictionaries are too large: lower rows_per_language")
    ranked = sorted(dictionaries.collect(), key=lambda row: (-row.documents, row.lang))
    return LanguageModel({row.lang: bytes(row.content) for row in ranked})


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Compress each full text with every dictionary and add language prediction columns.

    - `best_lang`: the language with the smallest compressed size; ties go to the more frequent one.
    - `margin`: the relative size reduction compared with the second-best language.
    - `score`: the best language's normalized weight (0 to 1), where each extra byte halves a weight.
    - `accepted_lang`: `best_lang`, or `und` if the margin is below `min_margin`.

    The result is `und` with margin and score 0 if the text is null, has no letters, or the model is
    empty. A single-language model has margin 1. Only `text` is read, so identical texts get
    identical results. Empty input produces empty output. Existing columns are preserved unless an
    added column of the same name overwrites them.
    """
    ship_code(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("best_lang string, margin double, score double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        dictionaries = broadcast_model.value.dictionaries.items()
        compressors = {
            lang: _build_compressor(content) for lang, content in dictionaries
        }
        for texts in batches:
            yield _score_languages(texts, compressors)

    scored = with_struct_fields(
        docs, score_batches(when(col("text").rlike(LETTER), col("text")))
    )
    accepted = when(col("margin") >= min_margin, col("best_lang")).otherwise(
        UNDETERMINED
    )
    return scored.withColumn("accepted_lang", accepted)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dictionary, write_content_size=False
    )


def _compressed_size(
    text: bytes, compressor: zstandard.ZstdCompressor, frame_size: int = 4096
) -> int:
    """Return the total size of the text when compressed in independent frames.

    Short frames keep matches in the dictionary; a long text would mostly back-reference itself.
    """
    return sum(
        len(compressor.compress(text[i : i + frame_size]))
        for i in range(0, len(text), frame_size)
    )


def _score_languages(
    texts: pa.Array, compressors: Mapping[str, zstandard.ZstdCompressor]
) -> pa.Array:
    best_lang = np.full(len(texts), UNDETERMINED, object)
    margin = np.zeros(len(texts))
    score = np.zeros(len(texts))
    is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
    if compressors and is_valid.any():
        contents = arrays.as_bytes(texts)[is_valid]
        sizes = np.array(
            [
                [_compressed_size(text, compressor) for text in contents]
                for compressor in compressors.values()
            ]
        )
        sorted_sizes = np.sort(sizes, axis=0)
        best_lang[is_valid] = np.array(list(compressors), object)[sizes.argmin(axis=0)]
        margin[is_valid] = (
            1 - sorted_sizes[0] / sorted_sizes[1] if len(compressors) > 1 else 1
        )
        score[is_valid] = 1 / np.exp2(sorted_sizes[0] - sorted_sizes).sum(axis=0)
    fields = [pa.array(best_lang, pa.string()), pa.array(margin), pa.array(score)]
    return pa.StructArray.from_arrays(fields, ["best_lang", "margin", "score"])
