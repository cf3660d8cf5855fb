"""Tests for token counts and sequence packing, using full-text tokenization as the reference."""

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kinfold.llm import encoding, packing, packing_plan, queries, token_counts
from kinfold.operators.frames import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

ROWS = make_edge_case_rows() + [
    (100 + n, generate_text(n % 40, 1 + n * n % 700), "xx", "web") for n in range(120)
]


@pytest.fixture(scope="module")
def definition():
    return encoding.read_tokenizer()


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(definition, texts):
    return [
        text_token_ids.tolist()
        for _, token_ids, counts in encoding.encode(
            definition, pa.array(texts, pa.string())
        )
        for text_token_ids in np.split(token_ids, np.cumsum(counts)[:-1])
    ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" \n'sΣ\u0301\xa0"))
    )
)
def test_word_cache_preserves_token_ids(definition, ids_of, texts):
    assert encode_texts(definition, texts) == [ids_of(text) for text in texts]


def test_resetting_full_cache_preserves_token_ids(definition, ids_of, monkeypatch):
    monkeypatch.setattr(encoding, "MEMO_BYTES", 1_000)
    monkeypatch.setattr(encoding, "SLICE_BYTES", 1_000)
    texts = [generate_text(seed % 3) for seed in range(9)]
    assert encode_texts(definition, texts) == [ids_of(text) for text in texts]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    definition = encoding.read_tokenizer(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    tokenizer = Tokenizer.from_str(definition)
    texts = list(EDGE_CASE_TEXTS[1:-1])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_texts(definition, texts) == expected


def test_histogram_statistics_match_raw_lengths(spark, ids_of):
    lengths = sorted(len(ids_of(text)) for _, text, *_ in ROWS)
    docs_df = with_conflicting_columns(
        create_documents_df(spark, ROWS), "n_tokens", "documents", "band"
    )
    histogram_df = token_counts.length_histogram(docs_df)
    assert collect_sorted_rows(histogram_df) == [
        (
            limit,
            lengths.count(limit),
            sum(n >= limit for n in lengths),
            sum(n for n in lengths if n >= limit),
            sum(min(n, limit) for n in lengths),
            sum(n <= limit for n in lengths) / len(lengths),
            len(lengths),
            sum(lengths),
        )
        for limit in sorted(set(lengths))
    ]
    quantiles = [0, 0.25, 0.5, 0.99, 1]
    limits = [0, 7, 512, lengths[-1], 10**7]
    assert collect_sorted_rows(
        token_counts.length_quantiles(histogram_df, quantiles)
    ) == [
        (quantile, lengths[max(math.ceil(quantile * len(lengths)) - 1, 0)])
        for quantile in quantiles
    ]
    assert collect_sorted_rows(
        token_counts.truncation_report(histogram_df, limits)
    ) == [
        (
            limit,
            sum(n > limit for n in lengths),
            sum(min(n, limit) for n in lengths),
            sum(max(n - limit, 0) for n in lengths),
        )
        for limit in limits
    ]


def assert_gapless(packed_chunks, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_chunks, "sequence_id", "offset", "length"
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    assert max(map(sum, sequences.values())) <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def test_packs_each_chunk_once_with_its_token_ids(spark, ids_of, tmp_path):
    expected = []
    for doc_id, text, *_ in ROWS:
        token_ids = np.array([*ids_of(text), 1], "<u4")
        for chunk_index, start in enumerate(range(0, len(token_ids), 4096)):
            chunk = token_ids[start : start + 4096]
            expected.append(
                (doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )
    docs_df = with_conflicting_columns(
        create_documents_df(spark, ROWS), "piece", "length", "ids"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    packed_table = queries.packed_pieces(spark, str(tmp_path)).toArrow()
    actual = collect_sorted_rows(
        packed_table, "doc_id", "piece", "start", "length", "ids_crc32"
    )
    assert Counter(actual) == Counter(expected)
    assert (
        assert_gapless(packed_table, 4096) <= sum(row[3] for row in expected) / 4096 + 2
    )


def test_sequences_contain_document_tokens_at_recorded_offsets(spark, ids_of):
    texts = [generate_text(seed, seed % 5 + 1) for seed in range(60)]
    packed_df = packing.pack_chunks(
        packing.tokenize_and_chunk(documents(spark, texts), 48), 48
    )
    actual = {}
    for row in packing.assemble_sequences(packed_df).collect():
        chunks = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual.update(zip(row.doc_ids, (chunk.tolist() for chunk in chunks)))
    assert actual == {doc_id: [*ids_of(text), 1] for doc_id, text in enumerate(texts)}


@pytest.mark.parametrize("capacity", [100, 10_001])
def test_packing_handles_skewed_lengths_and_preserves_columns(spark, capacity):
    lengths = (
        [capacity // 3] * 300 + [n * 37 % capacity + 1 for n in range(600)] + [capacity]
    )
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    chunks_df = create_local_dataframe(
        spark, rows, "doc_id bigint, piece int, length bigint"
    )
    packed_table = packing.pack_chunks(
        with_conflicting_columns(chunks_df, "row", "size", "offset"), capacity
    ).toArrow()
    assert collect_sorted_rows(packed_table, "doc_id", "piece", "length") == rows
    assert set(collect_sorted_rows(packed_table, "row", "size", "odd.name")) == {
        ("mine",) * 3
    }
    assert assert_gapless(packed_table, capacity) < 1.03 * sum(lengths) / capacity
    with pytest.raises(ValueError, match="length from 1"):
        packing.pack_chunks(chunks_df, capacity - 1)


def test_empty_input_returns_empty_histogram_and_no_chunks(spark):
    assert token_counts.length_histogram(documents(spark, [])).isEmpty()
    assert packing.pack_chunks(
        packing.tokenize_and_chunk(documents(spark, []))
    ).isEmpty()


def count_sequences(patterns):
    return sum(repeats for _, repeats in patterns)


@pytest.mark.parametrize("times", [1, 10**7])
def test_plan_packs_all_chunks_with_near_optimal_sequence_count(times):
    lengths = np.random.default_rng(0).lognormal(4.6, 0.8, 20_000).astype(int) % 512 + 1
    length_counts = np.bincount(lengths, minlength=513) * times
    fitted_patterns, residual_patterns = packing_plan.plan_sequences(length_counts)
    packed_counts = np.zeros_like(length_counts)
    for pattern, repeats in fitted_patterns + residual_patterns:
        assert sum(length * count for length, count in pattern) <= 512
        for length, count in pattern:
            packed_counts[length] += count * repeats
    assert packed_counts.tolist() == length_counts.tolist()
    assert (
        count_sequences(fitted_patterns + residual_patterns)
        < 1.003 * times * lengths.sum() / 512
    )
    assert count_sequences(fitted_patterns) > 5 * count_sequences(residual_patterns)


def test_fitted_patterns_use_fewer_sequences_than_greedy_packing():
    length_counts = np.bincount([51, 26, 23] * 600 + [27, 27, 46] * 300, minlength=101)
    fitted_patterns, residual_patterns = packing_plan.plan_sequences(length_counts)
    assert (count_sequences(fitted_patterns), residual_patterns) == (900, [])
    assert count_sequences(packing_plan.best_fit_decreasing(length_counts)) > 950
