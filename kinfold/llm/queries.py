"""The corpus operators with their production settings, as functions of `(spark, input_dir)`."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from kinfold.llm import (
    captures,
    fingerprints,
    language,
    mixing,
    packing,
    quality,
    scoring,
    surrogates,
    token_counts,
    warc,
)
from kinfold.llm.jaccard import JaccardJoin
from kinfold.operators.joins import lookup
from kinfold.storage.scratch import create_scratch_folder, stage

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
SECRET_CONF_KEY = "spark.kinfold.surrogate.secret"

# DuckDB reference query for the expected output of `archived_pages`.
ARCHIVED_PAGES_SQL = """
WITH described AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), linked AS (
    SELECT *, IF(payload_bytes >= 100,
                 nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS original
    FROM described
)
SELECT page_id, payload_bytes, payload_digest,
       IF(original IS NULL, 'response', 'revisit') AS record_type, original AS refers_to
FROM linked
"""


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the corpus, with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's similarity digest, ranking features by rarity in this corpus."""
    docs = read_documents(spark, input_dir)
    digest = fingerprints.fingerprint("text", fingerprints.fit_rarity_ranking(docs))
    return docs.select("doc_id", digest.alias("fingerprint"))


def near_duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 over 5-word shingles."""
    return JaccardJoin().classes(read_documents(spark, input_dir))


def archived_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, deduplicating payloads, and list the archived captures."""
    archive_dir = f"{output_dir or create_scratch_folder(spark, 'crawl')}/archives"
    warc.write_archives(
        spark.read.parquet(f"{input_dir}/pages.parquet"), archive_dir, datetime.now(UTC)
    )
    captures_df = captures.assemble_captures(
        warc.read_records(spark, archive_dir), with_payload=False
    )
    manifest = captures_df.select(
        "capture_id",
        captures.metadata_field("page-id").cast("long").alias("page_id"),
        col("content.bytes").alias("payload_bytes"),
        col("content.digest").alias("payload_digest"),
        col("response.type").alias("record_type"),
        col("response.refers_to").alias("original"),
    )
    manifest = stage(manifest, "captures")
    originals = manifest.selectExpr("capture_id AS original", "page_id AS refers_to")
    return lookup(manifest.drop("capture_id"), originals, "original").drop("original")


def token_length_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the document count, quantile and truncated corpus size for each token length."""
    return token_counts.length_histogram(read_documents(spark, input_dir))


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the labelled documents."""
    docs = read_documents(spark, input_dir).withColumn("held_out", _fold_id(5) == 0)
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).selectExpr(
        "doc_id",
        "held_out",
        "best_lang AS lang_pred",
        "score",
        "margin",
        "accepted_lang",
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return their positions and checksums."""
    chunks = packing.tokenize_and_chunk(read_documents(spark, input_dir))
    return packing.pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def pseudonymized_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace the PII in each text with surrogates and count the replacements."""
    docs = read_documents(spark, input_dir).select("doc_id", "text")
    return surrogates.pseudonymize(docs, spark.conf.get(SECRET_CONF_KEY, None))


def document_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each text's log probability under models trained on six of seven folds."""
    docs = read_documents(spark, input_dir)
    held_out = _fold_id(7) == 2
    scores = scoring.score_documents(docs, scoring.train_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the words sampled from each document for a reweighted corpus of the same size."""
    docs = read_documents(spark, input_dir)
    return mixing.mix_sources(docs, mixing.cyclic_weights(SOURCE_WEIGHTS)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and `kept` flag."""
    return quality.clean_documents(read_documents(spark, input_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *[f"n_{rule}_lines" for rule in (*quality.LINE_RULES, "repeated")],
        "lost_share",
    )


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
