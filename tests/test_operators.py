"""Test the shared operators against brute-force references and under data skew."""

import random
import re
import string
from collections import defaultdict
from datetime import timedelta
from itertools import product

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lag, lead, lit, spark_partition_id

from kinfold.concurrency import run_concurrently
from kinfold.operators import similarity
from kinfold.operators.batches import score_in_batches
from kinfold.operators.components import connected_components
from kinfold.operators.dedup import dedup_by_max, dedup_by_latest
from kinfold.operators.frames import create_local_dataframe
from kinfold.operators.increments import filter_new_or_updated_rows, filter_new_rows
from kinfold.operators.joins import join_one_to_one, lookup
from kinfold.operators.ranking import top_rows, top_rows_per_group, with_dense_key
from kinfold.operators.sequences import with_min_following, with_next, with_previous
from kinfold.operators.similarity import edit_distance_join, generate_candidate_pairs
from kinfold.storage.scratch import stage
from tests.support import (
    assert_same_rows,
    parse_utc,
    edit_distance,
    get_executed_plan,
    collect_sorted_rows,
)

# Thresholds low enough for a few thousand rows to count as a skewed partition.
SMALL_CLUSTER_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0."""
    df = spark.range(60_000, numPartitions=8)
    return df.selectExpr("id", "IF(id % 3 = 0, 0, id % 997) AS key")


def test_dedup_by_max_ranks_nulls_last_and_groups_null_keys(spark):
    rows = [("a", None, 1), ("a", 1, 2), ("b", None, 3), (None, 1, 4), (None, 2, 5)]
    df = create_local_dataframe(spark, rows, "key string, rank int, id int")
    assert collect_sorted_rows(dedup_by_max(df, ["key"], ["rank"]), "id") == [
        (2,),
        (3,),
        (5,),
    ]


def test_dedup_by_latest_breaks_ties_by_smallest_id(spark):
    rows = [
        ("a", None),
        ("b", parse_utc("2020-01-01")),
        ("c", parse_utc("2024-01-01")),
        ("d", parse_utc("2024-01-01")),
    ]
    df = create_local_dataframe(spark, rows, "id string, time timestamp").withColumn(
        "key", lit(1)
    )
    assert collect_sorted_rows(dedup_by_latest(df, ["key"], "time", "id"), "id") == [
        ("c",)
    ]


def test_incremental_filter_keeps_only_new_or_updated_rows(spark):
    schema = "key string, version int"
    existing_df = create_local_dataframe(spark, [("a", 2), ("b", 2), (None, 2)], schema)
    incoming_df = create_local_dataframe(
        spark, [("a", 3), ("b", 2), (None, 1), ("c", 1)], schema
    )
    assert collect_sorted_rows(
        filter_new_or_updated_rows(incoming_df, existing_df, ["key"], ["version"])
    ) == [("a", 3), ("c", 1)]


def test_small_batch_does_not_shuffle_existing_table(spark, skewed, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    batch_df = create_local_dataframe(spark, [(59_999,), (60_000,)], "id bigint")
    new_rows_df = filter_new_rows(batch_df, skewed, "id")
    assert re.search("BroadcastHashJoin.*LeftSemi", get_executed_plan(new_rows_df))
    assert collect_sorted_rows(new_rows_df) == [(60_000,)]


def test_lookup_never_matches_null_keys(spark):
    df = create_local_dataframe(spark, [("a",), ("b",), (None,)], "key string")
    lookup_df = create_local_dataframe(
        spark, [("a", 1), (None, 2)], "key string, value int"
    )
    assert collect_sorted_rows(lookup(df, lookup_df, "key")) == [
        (None, None),
        ("a", 1),
        ("b", None),
    ]


def test_lookup_splits_skewed_partition_where_plain_join_cannot(skewed, settings):
    settings(SMALL_CLUSTER_CONFIG)
    counts_df = skewed.groupBy("key").count()
    plain_join_df = skewed.join(counts_df, "key", "left")
    skew_join_df = lookup(skewed, counts_df, "key")
    assert "skew=true" not in get_executed_plan(plain_join_df)
    assert "skew=true" in get_executed_plan(skew_join_df)
    assert_same_rows(skew_join_df, plain_join_df.select(skew_join_df.columns))


def test_join_one_to_one_adds_no_shuffle_or_broadcast_for_aggregates(skewed):
    agg_dfs = [
        skewed.groupBy("key").agg(agg_func("id")) for agg_func in (F.min, F.max, F.sum)
    ]
    plan = get_executed_plan(join_one_to_one(agg_dfs[0], "key", *agg_dfs[1:]))
    assert plan.count("Exchange") == len(agg_dfs)
    assert "Broadcast" not in plan


def test_join_one_to_one_matches_chained_left_joins(spark):
    left_df = create_local_dataframe(
        spark, [("a", 1), ("b", 2), (None, 3), ("d", None)], "name string, key int"
    )
    sizes_df = create_local_dataframe(
        spark, [(1, 5, None), (3, None, 7), (None, 1, 1)], "key int, x int, y int"
    )
    tags_df = create_local_dataframe(spark, [(2, "t"), (9, "u")], "key int, tag string")
    right_dfs = [
        sizes_df,
        tags_df.select("key", array("tag").alias("tags")),
        tags_df.select("key"),
    ]
    joined_df = join_one_to_one(left_df, "key", *right_dfs)
    assert joined_df.columns == ["name", "key", "x", "y", "tags"]
    assert collect_sorted_rows(joined_df) == [
        (None, 3, None, 7, None),
        ("a", 1, 5, None, None),
        ("b", 2, None, None, ["t"]),
        ("d", None, None, None, None),
    ]


def test_join_one_to_one_allows_column_pruning_and_predicate_pushdown(spark):
    staged_dfs = [
        stage(
            spark.range(5).selectExpr(
                "id AS key", f"id AS {name}", f"id AS unread_{name}"
            )
        )
        for name in "abc"
    ]
    joined_df = join_one_to_one(staged_dfs[0], "key", *staged_dfs[1:])
    assert get_executed_plan(joined_df).count("AS _attached_") == len(staged_dfs)
    pruned_plan = get_executed_plan(joined_df.where("b > 2").select("a", "c"))
    assert "unread" not in pruned_plan and "GreaterThan(b,2)" in pruned_plan


def test_top_rows_applies_limit_before_shuffle(skewed):
    overall_df = top_rows(skewed, [desc("id")], 2, "rank")
    assert "TakeOrderedAndProject" in get_executed_plan(overall_df)
    assert collect_sorted_rows(overall_df, "rank", "id") == [(1, 59_999), (2, 59_998)]

    per_group_df = top_rows_per_group(skewed, "key", ["id"], 2, "rank")
    assert "2, Partial" in get_executed_plan(per_group_df)
    large_limit_df = top_rows_per_group(skewed, "key", ["id"], 5_000, "rank").where(
        "key = 0"
    )
    expected_ids = [
        row_id for row_id in range(60_000) if row_id % 3 == 0 or row_id % 997 == 0
    ]
    assert collect_sorted_rows(large_limit_df, "rank", "id") == list(
        enumerate(expected_ids[:5_000], 1)
    )


@pytest.mark.parametrize("size", [0, 1, 5_000])
def test_dense_key_is_sequential_across_range_partitions(spark, settings, size):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(size).selectExpr(
        "concat(IF(id % 3 = 0, 'é', ''), md5(string(id))) AS name"
    )
    sorted_names = sorted(name for (name,) in df.collect())
    assert collect_sorted_rows(with_dense_key(df, "name", "key")) == list(
        enumerate(sorted_names, 1)
    )


def test_time_bucketed_windows_match_standard_windows(spark):
    rng = random.Random(1)
    history = [
        (
            key,
            parse_utc("2026-01-01") + timedelta(minutes=minute),
            rng.choice([None, *range(50)]),
        )
        for key, row_count in (("hot", 400), ("sparse", 12), ("single", 1))
        for minute in rng.sample(range(30_000), row_count)
    ]
    df = create_local_dataframe(spark, history, "key string, time timestamp, value int")
    value = col("value")
    window = Window.partitionBy("key").orderBy("time")
    cases = [
        (with_previous(df, "key", "time", value, "found"), lag(value).over(window)),
        (with_next(df, "key", "time", value, "found"), lead(value).over(window)),
        (
            with_min_following(df, "key", "time", value, "found"),
            F.min(value).over(window.rowsBetween(1, Window.unboundedFollowing)),
        ),
    ]
    for actual_df, expected_col in cases:
        assert_same_rows(actual_df, df.withColumn("found", expected_col))


def test_single_day_hot_key_is_spread_across_partitions(skewed, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = skewed.selectExpr("key", "id", "timestamp_seconds(id) AS time")
    actual_df = with_previous(df, "key", "time", col("id"), "found")
    partition_counts_df = (
        actual_df.where("key = 0 AND found >= 0").groupBy(spark_partition_id()).count()
    )
    assert max(count for _, count in collect_sorted_rows(partition_counts_df)) < 6_000
    expected_col = lag("id").over(Window.partitionBy("key").orderBy("time"))
    assert actual_df.exceptAll(df.withColumn("found", expected_col)).isEmpty()


def test_connected_components_handles_long_chain_clique_and_random_links(spark):
    rng = random.Random(2)
    chain = rng.sample(range(150), 150)
    memberships = [
        (node, f"c{n + step}") for n, node in enumerate(chain) for step in (0, 1)
    ]
    memberships += [(node, "crowd") for node in range(1_000, 1_500)]
    memberships += [
        (rng.randint(1_490, 1_699), f"r{rng.randrange(150)}") for _ in range(250)
    ]

    components = {node: {node} for node, _ in memberships}
    nodes_by_link = defaultdict(list)
    for node, link in memberships:
        nodes_by_link[link].append(node)
    for nodes in nodes_by_link.values():
        merged = set().union(*(components[node] for node in nodes))
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )

    df = create_local_dataframe(spark, memberships, "node int, link string")
    assert collect_sorted_rows(connected_components(df)) == expected


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    left, right = (
        {"".join(rng.choices("abé😀", k=rng.randrange(12))) for _ in range(130)}
        for _ in range(2)
    )
    distances = ((a, b, edit_distance(a, b)) for a, b in product(left, right))
    matches_df = edit_distance_join(
        create_local_dataframe(spark, [(word,) for word in left], "probe string"),
        create_local_dataframe(spark, [(word,) for word in right], "candidate string"),
        ("probe", "candidate"),
        max_edits,
        "distance",
    )
    assert collect_sorted_rows(matches_df) == sorted(
        pair for pair in distances if pair[2] <= max_edits
    )


@pytest.mark.parametrize("shape", ["{} private limited", "institute of {}"])
def test_common_prefix_or_suffix_does_not_cause_quadratic_candidate_pairs(spark, shape):
    def count_candidate_pairs(name_count):
        rng = random.Random(name_count)
        stems = [
            "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(name_count)
        ]
        reference_df, probe_df = (
            create_local_dataframe(
                spark,
                [(shape.format(stem[:length]),) for stem in stems],
                f"{name} string",
            )
            for name, length in (("known", 9), ("typed", 8))
        )
        return generate_candidate_pairs(
            probe_df, reference_df, ("typed", "known"), 3
        ).count()

    small_count = count_candidate_pairs(500)
    large_count = count_candidate_pairs(2_000)
    assert 500 <= small_count < 750 and large_count < 5.5 * small_count


def test_edit_distance_join_does_not_shuffle_cross_block_pairs(spark, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    companies = [(block, f"acme {block:03}") for block in range(200)]
    probe_df, reference_df = (
        create_local_dataframe(spark, companies, f"block int, {name} string")
        for name in ("typed", "known")
    )
    matches_df = edit_distance_join(
        probe_df, reference_df, ("typed", "known"), 3, "distance", same=["block"]
    )
    assert len(matches_df.collect()) == len(companies)
    matches_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) <= len(companies)


def test_small_tiled_and_large_blocks_return_each_match_once(spark, monkeypatch):
    monkeypatch.setattr(similarity, "SHORT_SIDE", 40)
    monkeypatch.setattr(similarity, "_TILE_CANDIDATES", 15)
    rng = random.Random(7)

    def generate_rows(block_sizes):
        return [
            (block, "".join(rng.choices("abAé😀", k=rng.randrange(12))))
            for block, size in block_sizes.items()
            for _ in range(size)
        ]

    left = generate_rows({"small": 10, "tiled": 20, "crowded": 70, "alone": 5, None: 5})
    right = generate_rows({"small": 10, "tiled": 70, "crowded": 70, None: 5})
    pairs = [
        (x, a, b, edit_distance(a, b))
        for (x, a), (y, b) in product(left, right)
        if x == y
    ]
    matches_df = edit_distance_join(
        create_local_dataframe(
            spark, [*left, ("small", None)], "block string, probe string"
        ),
        create_local_dataframe(
            spark, [*right, ("small", None)], "block string, candidate string"
        ),
        ("probe", "candidate"),
        3,
        "distance",
        same=["block"],
    )
    expected = sorted(pair for pair in pairs if pair[0] and pair[3] <= 3)
    assert (
        collect_sorted_rows(matches_df, "block", "probe", "candidate", "distance")
        == expected
    )


def test_failed_batch_uses_fallback_without_affecting_other_batches(spark):
    def score_batch(batch):
        if 250 in batch.id.values:
            raise TimeoutError
        return pd.DataFrame({"label": [f"one of {len(batch)}"] * len(batch)})

    scored_df = score_in_batches(
        spark.range(450, numPartitions=1), "id", score_batch, {"label": "?"}, 200
    )
    counts = dict(collect_sorted_rows(scored_df.groupBy("label").count()))
    assert counts == {"one of 200": 200, "?": 200, "one of 50": 50}


def test_failed_job_does_not_block_other_jobs(spark):
    results = []
    with pytest.raises(ExceptionGroup, match="1 of 3 jobs failed"):
        run_concurrently(spark, lambda divisor: results.append(6 // divisor), [2, 0, 3])
    assert sorted(results) == [2, 3]
