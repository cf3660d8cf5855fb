"""Tests for the unigram and PPM language models against reference implementations."""

import math
from collections import Counter, defaultdict

import pytest

from kinfold.llm.scoring import score_documents, train_model
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)

TRAINING_TEXTS = [generate_text(seed % 25, 120) for seed in range(30)] + [
    None,
    "Two words",
    "abracadabra",
]
SCORING_ROWS = [
    (100 + n, text, None, None) for n, text in enumerate(TRAINING_TEXTS[-6:])
] + make_edge_case_rows()


class ReferencePpm:
    """Reference PPM model using escape method C and an explicit set of excluded symbols."""

    def __init__(self, texts, order):
        self.order = order
        self.following = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.events(text):
                for start in range(order + 1):
                    self.following[context[start:]][symbol] += 1

    def events(self, text):
        padded = b"\xff" * self.order + (text or "").encode() + b"\xfe"
        positions = range(self.order, len(padded))
        return [(padded[pos - self.order : pos], padded[pos]) for pos in positions]

    def probability(self, context, symbol):
        probability, excluded = 1, set()
        for start in range(self.order + 1):
            context_counts = self.following.get(context[start:], {})
            counts = {
                candidate: count
                for candidate, count in context_counts.items()
                if candidate not in excluded
            }
            if escape_count := len(counts):
                probability *= counts.get(symbol, escape_count) / (
                    sum(counts.values()) + escape_count
                )
            if symbol in counts:
                return probability
            excluded.update(counts)
        return probability / (256 - len(excluded))

    def score(self, text):
        event_counts = Counter(self.events(text)).items()
        return sum(
            count * math.log10(self.probability(*event))
            for event, count in event_counts
        )


def tokenize(text):
    return [*split_words(ascii_lower(text)), None]


@pytest.mark.parametrize("context", [b"abra", b"\xff" * 4, b"zzka", b"????"])
def test_reference_probabilities_sum_to_one(context):
    model = ReferencePpm(TRAINING_TEXTS, 4)
    assert sum(
        model.probability(context, symbol) for symbol in range(256)
    ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "training"),
    [(2, TRAINING_TEXTS), (4, TRAINING_TEXTS), (6, TRAINING_TEXTS), (4, [])],
)
def test_scores_match_reference_models(spark, order, training):
    reference_model = ReferencePpm(training, order)
    token_counts = Counter(token for text in training for token in tokenize(text))
    smoothed_total = token_counts.total() + len(token_counts) + 1
    expected = [
        (
            -1 if doc_id is None else doc_id,
            len(tokenize(text)),
            sum(token in token_counts for token in tokenize(text)),
            token_counts.total(),
            sum(
                math.log10((token_counts[token] + 1) / smoothed_total)
                for token in tokenize(text)
            ),
            reference_model.score(text),
        )
        for doc_id, text, *_ in SCORING_ROWS
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, SCORING_ROWS), "block", "key", "score"
    )
    scores_df = score_documents(
        docs_df, train_model(documents(spark, training), order), 40_000
    )
    actual = scores_df.drop("bits_per_byte").fillna(-1).collect()
    for actual_row, expected_row in zip(sorted(actual), sorted(expected), strict=True):
        assert tuple(actual_row) == pytest.approx(expected_row, rel=1e-9, abs=1e-9)


def test_in_domain_text_has_fewer_bits_per_byte_and_empty_input_returns_no_rows(spark):
    model = train_model(documents(spark, TRAINING_TEXTS))
    held_out_text = generate_text("held out")
    scores = score_documents(
        documents(spark, [held_out_text, held_out_text[::-1]]), model
    ).collect()
    in_domain_bpb, reversed_bpb = (row.bits_per_byte for row in sorted(scores))
    assert in_domain_bpb < 3 < reversed_bpb
    assert score_documents(documents(spark, []), model).isEmpty()
