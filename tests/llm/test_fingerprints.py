"""Tests for similarity digests, using a reference implementation and edited texts."""

import base64
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from kinfold.llm import fingerprints
from kinfold.llm.fingerprints import (
    DIGEST_PREFIX,
    WINDOW_SIZE,
    fingerprint,
    fit_rarity_ranking,
    digest_similarity,
)
from kinfold.operators.frames import create_local_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    create_documents_df,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def rarity(spark):
    return fit_rarity_ranking(
        documents(spark, [generate_text(seed, 300) for seed in range(20)])
    )


def get_entropy_classes(text):
    return fingerprints._compute_entropy_classes(
        np.frombuffer(text.encode(), np.uint8)
    ).tolist()


def test_rolling_entropy_matches_direct_calculation():
    content = (generate_text(1) + "z" * 50 + "".join(map(chr, range(40, 100)))).encode()
    for start, actual in enumerate(get_entropy_classes(content.decode())):
        probabilities = [
            n / WINDOW_SIZE
            for n in Counter(content[start : start + WINDOW_SIZE]).values()
        ]
        entropy = -sum(p * math.log2(p) for p in probabilities)
        assert actual == pytest.approx(
            1000 * entropy / math.log2(WINDOW_SIZE), abs=1.01
        )


def test_rarer_entropy_classes_rank_first(rarity):
    class_counts = Counter(
        class_id
        for seed in range(20)
        for class_id in get_entropy_classes(generate_text(seed, 300))
    )
    counts_by_rank = [
        class_counts[class_id]
        for class_id in sorted(class_counts, key=rarity.ranks.__getitem__)
    ]
    assert counts_by_rank == sorted(counts_by_rank)


@pytest.mark.parametrize("segment", [128, 1 << 16])
def test_selects_windows_meeting_vote_threshold(rarity, monkeypatch, segment):
    monkeypatch.setattr(fingerprints, "_SEGMENT", segment)
    texts = [generate_text(seed, 60) for seed in range(4)]
    content, offsets = fingerprints._concatenate(pa.array(texts))
    expected = []
    for start, text in zip(offsets, texts):
        ranked = [
            (rarity.ranks[class_id], pos)
            for pos, class_id in enumerate(get_entropy_classes(text))
        ]
        voting_windows = (
            ranked[max(pos, 0) : pos + WINDOW_SIZE]
            for pos in range(1 - WINDOW_SIZE, len(ranked))
        )
        votes = Counter(min(window)[1] for window in voting_windows)
        expected += sorted(
            start + pos for pos, n in votes.items() if n >= fingerprints.MIN_VOTES
        )
    ranks = np.int32([*rarity.ranks, 1001])
    assert fingerprints._select_features(content, offsets, ranks).tolist() == expected


def test_similarity_reflects_text_overlap(spark, rarity):
    text = generate_text("a", 3000)
    other_text = generate_text("b", 3000)
    cases = {
        "equal": (text, text, 1, 1),
        "shifted": (text, other_text[:2000] + text, 0.75, 0.99),
        "half": (
            text,
            text[: len(text) // 2] + other_text[len(other_text) // 2 :],
            0.35,
            0.6,
        ),
        "unrelated": (text, other_text, 0, 0.02),
        "last words of a long text": (
            LONG_TEXT,
            LONG_TEXT[:-400] + other_text[:400],
            0.98,
            0.9999,
        ),
        "both empty": (None, "", 1, 1),
        "one empty": (text, "", 0, 0),
        "tiny": ("yes", "no", 0, 0),
    }
    pairs = [
        (name, left_text, right_text)
        for name, (left_text, right_text, _, _) in cases.items()
    ]
    left, right = (fingerprint(name, rarity) for name in ("one", "two"))
    similarity_df = create_local_dataframe(
        spark, pairs, "name string, one string, two string"
    ).select(
        "name",
        digest_similarity(left, right),
        digest_similarity(right, left),
        digest_similarity(left, lit(None).cast("string")),
    )
    for name, score, reverse_score, null_score in similarity_df.collect():
        assert cases[name][2] <= score <= cases[name][3], name
        assert (reverse_score, null_score) == (pytest.approx(score), None)


def test_long_filter_chain_similarity_to_slice_matches_dice_coefficient():
    bits = np.random.default_rng(0).random((1200, fingerprints.FILTER_BITS)) < 0.05
    full_digest, slice_digest = (
        DIGEST_PREFIX + base64.b64encode(np.packbits(chain, axis=1)).decode()
        for chain in (bits, bits[300:900])
    )
    shared_bits = bits[300:900].sum()
    expected = pytest.approx(2 * shared_bits / (bits.sum() + shared_bits), abs=1e-3)
    assert (
        fingerprints._compute_similarity(full_digest, slice_digest)
        == fingerprints._compute_similarity(slice_digest, full_digest)
        == expected
    )


def test_digest_is_independent_of_other_rows(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows()), "entropy", "windows"
    ).coalesce(1)
    ranking = fit_rarity_ranking(docs_df)
    ranks = np.int32([*ranking.ranks, 1001])
    for text, digest in docs_df.select("text", fingerprint("text", ranking)).collect():
        assert [digest] == list(
            fingerprints._compute_digests(pa.array([text or ""]), ranks)
        )
        assert (digest == DIGEST_PREFIX) == (not text)


def test_empty_input_returns_ranking_and_no_digests(spark):
    docs_df = documents(spark, [])
    ranking = fit_rarity_ranking(docs_df)
    assert ranking.ranks[-1] == 0
    assert docs_df.select(fingerprint("text", ranking)).isEmpty()
