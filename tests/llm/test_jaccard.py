"""Tests for the Jaccard similarity join against a brute-force implementation."""

import random
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from kinfold.llm.jaccard import JaccardJoin
from kinfold.llm.set_join import SetIndex
from kinfold.llm.shingles import profile_sets
from tests.llm.corpus import (
    LONG_TEXT,
    ascii_lower,
    create_documents_df,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def get_shingles(text):
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def are_near_duplicates(left, right):
    return bool(left) and 100 * len(left & right) >= 75 * len(left | right)


def apply_random_edits(text, n_edits, rng):
    words = split_words(text)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    """Build a near-duplicate cluster with outliers, an edit chain, boilerplate and threshold cases."""
    rng = random.Random(0)
    base_text = generate_text("crowd", 120)
    boilerplate = generate_text("notice", 60)
    words = split_words(generate_text("plain", 44))
    texts = [
        apply_random_edits(base_text, rng.choice([1, 1, 2, 3, 4, 5]), rng)
        for _ in range(150)
    ]
    texts.append(generate_text("chain", 100))
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [
        f"{boilerplate} {generate_text(seed, rng.randint(5, 40))}" for seed in range(40)
    ]
    texts += [
        " ".join(words[:length]) for length in (44, 34, 26)
    ]  # Jaccard is exactly 30/40, then 22/30.
    texts += (
        [generate_text(seed) for seed in range(20)]
        + [generate_text(0)] * 30
        + [generate_text(1).replace("k", "K")]
    )
    texts += [
        "Two WORDS",
        "two words three",
        "x",
        "é",
        "É",
        "",
        LONG_TEXT + " more",
        "a " * 20,
    ]
    doc_ids = rng.sample(range(100, 10**12), len(texts))
    return [
        (doc_id, text, "xx", "web") for doc_id, text in zip(doc_ids, texts)
    ] + make_edge_case_rows()


def cluster_by_brute_force(rows):
    shingle_sets = {
        doc_id: get_shingles(text) for doc_id, text, *_ in rows if doc_id is not None
    }
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id in combinations(shingle_sets, 2):
        if (
            are_near_duplicates(shingle_sets[left_id], shingle_sets[right_id])
            and right_id not in clusters[left_id]
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: min(cluster) for doc_id, cluster in clusters.items()}


@pytest.mark.parametrize("part_shingles", [500_000, 700])
def test_clusters_match_brute_force(spark, corpus, part_shingles):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, corpus), "digest", "n_shingles", "component_id"
    )
    cluster_ids = cluster_by_brute_force(corpus)
    expected = [
        (doc_id, len(get_shingles(text)), cluster_ids.get(doc_id))
        for doc_id, text, *_ in corpus
    ]
    actual = collect_sorted_rows(
        JaccardJoin(part_shingles=part_shingles).classes(docs_df)
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_links_each_similar_pair_of_distinct_sets_once(spark, corpus):
    canonical_ids = {}
    for doc_id, text, *_ in sorted(row for row in corpus if row[0] is not None):
        canonical_ids.setdefault(get_shingles(text), doc_id)
    expected = [
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for (left, left_id), (right, right_id) in combinations(canonical_ids.items(), 2)
        if are_near_duplicates(left, right)
    ]
    pairs_df, members_df = JaccardJoin(part_shingles=5_000).links(
        create_documents_df(spark, corpus)
    )
    assert collect_sorted_rows(pairs_df) == expected
    assert 0.75 in [pair[-1] for pair in expected]
    assert collect_sorted_rows(members_df) == sorted(
        (doc_id, canonical_ids[get_shingles(text)])
        for doc_id, text, *_ in corpus
        if doc_id is not None and split_words(text)
    )


def test_large_near_duplicate_cluster_skips_pairwise_partition_comparison(spark):
    rng = random.Random(1)
    docs_df = documents(
        spark,
        [apply_random_edits(generate_text("crowd", 200), 1, rng) for _ in range(600)],
    )
    join = JaccardJoin(part_shingles=4_000)
    tile_row_counts = []
    original_merge = JaccardJoin._merge_classes

    def merge_spy(self, tiles, sets):
        tile_row_counts.append(tiles.count())
        return original_merge(self, tiles, sets)

    with mock.patch.object(JaccardJoin, "_merge_classes", merge_spy):
        assert set(collect_sorted_rows(join.classes(docs_df), "component_id")) == {(0,)}
    assert tile_row_counts[0] < 4 * 600 and tile_row_counts[1] == 0


def test_deduplicate_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (1, generate_text(1)),
        (2, generate_text(1) + " again"),
        (3, "b"),
        (3, "b"),
        (3, "c"),
        (4, None),
    ]
    rows += [(5, None), (None, generate_text(2))]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(*row, None, None) for row in rows]),
        "rows",
        "place",
    )
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, generate_text(1)),
        (3, "b"),
        (4, None),
        (5, None),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert JaccardJoin().classes(documents(spark, [])).isEmpty()


def test_n_private_counts_shingles_unique_to_each_row(spark, corpus):
    shingle_sets = [get_shingles(text) for _, text, *_ in corpus]
    seen, shared = set(), set()
    for shingles in shingle_sets:
        shared |= seen & shingles
        seen |= shingles
    expected = [
        (row[0], len(shingles - shared)) for row, shingles in zip(corpus, shingle_sets)
    ]
    actual = collect_sorted_rows(
        profile_sets(create_documents_df(spark, corpus), 5), "doc_id", "n_private"
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def build_index(sets, threshold_percent):
    sizes = np.array([len(elements) for elements in sets])
    return SetIndex(
        np.concatenate([sorted(elements) for elements in sets]),
        sizes,
        threshold_percent,
    )


def find_all_matches(index):
    all_sets_mask = np.ones(len(index.sizes), bool)
    return sorted(
        (*sorted((probe_id, match_id)), overlap)
        for probe_id, match_ids, overlaps in index.answers(
            all_sets_mask, lambda _: all_sets_mask
        )
        for match_id, overlap in zip(match_ids, overlaps)
    )


@pytest.mark.parametrize("percent", [30, 75, 90, 100])
def test_task_local_join_matches_brute_force(percent):
    rng = random.Random(percent)
    sets = [set(rng.sample(range(16), rng.randint(1, 16))) for _ in range(200)]
    assert find_all_matches(build_index(sets, percent)) == [
        (i, j, len(left & right))
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if 100 * len(left & right) >= percent * len(left | right)
    ]


def test_near_duplicates_reuse_overlap_counts_from_one_set():
    index = build_index([set(range(100)) - {n} | {1000 + n} for n in range(50)], 75)
    with mock.patch.object(
        index, "count_overlaps", wraps=index.count_overlaps
    ) as count_overlaps_spy:
        assert len(find_all_matches(index)) == 50 * 49 // 2
    assert sum(len(call.args[1]) for call in count_overlaps_spy.call_args_list) == 49


def test_positional_filter_prunes_candidates():
    index = build_index(
        [set(range(80)) | set(range(n * 100, n * 100 + 20)) for n in (1, 2, 3)], 75
    )
    assert index.candidates(0).tolist() == [True, False, False]
