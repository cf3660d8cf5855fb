"""Pack documents into fixed-capacity training sequences, splitting only oversized documents.

Spark tokenizes and chunks the documents, then builds a histogram of chunk lengths. The packing plan
(`packing_plan`) is computed from that histogram alone. Spark then ranks the chunks by length and
derives each chunk's sequence from its rank.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from kinfold.llm import arrays, encoding
from kinfold.llm.columns import unique_column_name
from kinfold.llm.packing_plan import plan_sequences
from kinfold.llm.runtime import ship_code
from kinfold.operators.joins import join_one_to_one
from kinfold.operators.ranking import with_dense_key
from kinfold.storage.scratch import stage

CAPACITY = 4096
END_ID = 1
# Maximum number of distinct lengths in the plan. Larger capacities round lengths up into buckets.
MAX_PLAN_ROWS = 4096


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: int = CAPACITY,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split into chunks of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length` and `ids` (little-endian uint32). Only a document's last chunk can be shorter than the
    capacity. A null or empty text yields one chunk containing only `end_id`. Every row is treated
    as a document, even if its id is null or duplicated. Other columns are ignored, and empty input
    produces empty output.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    ship_code(docs.sparkSession)
    tokenizer_spec = encoding.read_tokenizer(tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, token_ids, counts in encoding.encode(
                tokenizer_spec, batch["text"]
            ):
                ids_with_eos = np.insert(token_ids, np.cumsum(counts), end_id)
                yield _build_chunk_batch(
                    batch["doc_id"][rows], ids_with_eos, counts + 1, capacity
                )

    texts = docs.select(col("doc_id").cast("long"), encoding.encodable_text())
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence.

    Requires `doc_id`, `piece` and a `length` from 1 to `capacity`; other lengths raise ValueError.
    Sequence ids start at 0, and offsets are contiguous from 0. `by_pattern` is false for sequences
    holding the chunks left over after pattern fitting. Chunks of equal length are assigned in
    `doc_id`, `piece` order, and duplicate rows each get their own position. Placements are computed
    on a narrow projection, so the token ids are shuffled only once.
    """
    bucket_width = -(-capacity // MAX_PLAN_ROWS)
    n_buckets = capacity // bucket_width
    length = col("length")
    length_bucket = when(
        length.between(1, capacity), least(ceil(length / bucket_width), lit(n_buckets))
    )

    row_id_col = unique_column_name(chunks, "row")
    chunks = chunks.drop("sequence_id", "offset", "by_pattern")
    chunks = stage(
        chunks.withColumn(row_id_col, monotonically_increasing_id()), "pieces"
    )
    histogram = np.zeros(n_buckets + 1, np.int64)
    for bucket, count in chunks.groupBy(length_bucket).count().collect():
        if bucket is None:
            raise ValueError(f"every piece needs a length from 1 to {capacity}")
        histogram[bucket] = count

    sort_key = struct(length_bucket.alias("size"), "doc_id", "piece").alias("order")
    placements = _assign_placements(
        chunks.select(col(row_id_col).alias("row"), sort_key, "length"), histogram
    )
    return join_one_to_one(
        chunks, row_id_col, placements.withColumnRenamed("row", row_id_col)
    ).drop(row_id_col)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its chunks' ordered `doc_ids` and `offsets`."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), chunks)
        .select(
            "sequence_id",
            "length",
            token_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunks_per_doc = -(-token_counts // capacity)
    doc_idx = np.repeat(np.arange(len(token_counts)), chunks_per_doc)
    chunk_idx = arrays.expand_ranges(np.zeros_like(token_counts), chunks_per_doc)
    length = np.minimum(token_counts[doc_idx] - chunk_idx * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": chunk_idx * capacity,
            "length": length,
            "ids": arrays.pack(token_ids, arrays.offsets(length)),
        }
    )


def _assign_placements(chunks: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Compute `sequence_id`, `offset` and `by_pattern` for each `row`."""
    runs = broadcast(_plan_runs_by_size(chunks.sparkSession, histogram))
    run = element_at(
        F.filter("runs", lambda run: run["first_number"] <= col("number")), -1
    )
    sequence_id = expr("run.first_sequence + (number - run.first_number) DIV run.times")
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("number"))
    )
    return (
        with_dense_key(chunks, "order", "number")
        .join(runs, col("order.size") == col("size"))
        .withColumn("run", run)
        .select(
            "row",
            "number",
            "length",
            sequence_id.alias("sequence_id"),
            "run.by_pattern",
        )
        .select(
            "row",
            "sequence_id",
            (end_offset - col("length")).alias("offset"),
            "by_pattern",
        )
    )


def _plan_runs_by_size(spark: SparkSession, histogram: np.ndarray) -> DataFrame:
    """Build the packing plan as a DataFrame of at most `MAX_PLAN_ROWS` rows, one per chunk size.

    A run maps consecutive chunk ranks to consecutive sequences, with `times` chunks per sequence.
    """
    fitted, residual = plan_sequences(histogram)
    allocations, sequence_id = defaultdict(list), 0
    for index, (contents, repeats) in enumerate(fitted + residual):
        for size, chunks_per_seq in contents:
            allocations[size].append(
                (sequence_id, chunks_per_seq, repeats, index < len(fitted))
            )
        sequence_id += repeats

    rows, chunk_rank = [], 1
    for size in sorted(allocations):
        runs = []
        for first_sequence, chunks_per_seq, repeats, by_pattern in allocations[size]:
            runs.append((chunk_rank, first_sequence, chunks_per_seq, by_pattern))
            chunk_rank += chunks_per_seq * repeats
        rows.append({"size": size, "runs": runs})
    int_fields = [
        (name, pa.int64()) for name in ("first_number", "first_sequence", "times")
    ]
    run_type = pa.struct([*int_fields, ("by_pattern", pa.bool_())])
    schema = pa.schema({"size": pa.int64(), "runs": pa.list_(run_type)})
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))
