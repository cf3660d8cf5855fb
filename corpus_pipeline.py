"""Transform raw documents into packed training sequences.

    spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR

Each stage takes `(spark, docs, sf_dir)`. Its output is checkpointed to Parquet and read by the next
stage, so losing an executor recomputes at most part of one stage. Every stage except the last
preserves the document schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from kinfold.llm import mixing, packing, quality, queries, surrogates
from kinfold.llm.jaccard import JaccardJoin
from kinfold.llm.runtime import clean_up_shuffles
from kinfold.session import session_builder
from kinfold.storage.scratch import create_scratch_folder, scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null and empty ones.

    Lines that fail the rules are removed from the remaining documents.
    """
    return _replace_text(quality.clean_documents(docs).filter("kept"), "clean_text")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per cluster."""
    return JaccardJoin().deduplicate(docs.select(*DOCUMENT_COLUMNS))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values. All rows are preserved and null text stays null."""
    secret = spark.conf.get(queries.SECRET_CONF_KEY, None)
    return _replace_text(surrogates.pseudonymize(docs, secret), "text")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting zero to three rows per document with its original ID."""
    mixed = mixing.mix_sources(docs, mixing.cyclic_weights(queries.SOURCE_WEIGHTS))
    return mixing.explode_copies(mixed).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk every row, including duplicates, and pack the chunks into sequences."""
    return packing.pack_chunks(packing.tokenize_and_chunk(docs))


STAGES = [
    ("quality_rules", keep_good_prose),
    ("jaccard_join", drop_near_duplicates),
    ("pii_surrogates", replace_personal_data),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, ignoring columns outside the document schema."""
    docs = queries.read_documents(spark, sf_dir)
    for stage_name, transform in STAGES:
        stage_path = f"{create_scratch_folder(spark, stage_name)}/rows"
        with scratch_scope(spark):
            transform(spark, docs, sf_dir).write.parquet(stage_path)
        clean_up_shuffles(spark)
        docs = spark.read.parquet(stage_path)
    return docs


def _replace_text(docs: DataFrame, text_col: str) -> DataFrame:
    updated_cols = {"text": col(text_col), "n_chars": length(text_col).cast("long")}
    return docs.withColumns(updated_cols).select(*DOCUMENT_COLUMNS)


def main() -> None:
    """Run the pipeline and write one row per sequence to a new directory."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("input_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the result")
    args = parser.parse_args()
    spark = session_builder("corpus-pipeline").getOrCreate()
    packing.assemble_sequences(run(spark, args.input_dir)).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
