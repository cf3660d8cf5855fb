"""Mix sources to target weights using hash-based sampling with histogram-derived thresholds.

Each source contributes as many full passes as fit in its target. The remainder is sampled from
documents whose hash is below a threshold. The threshold is found by summing sizes per hash bucket
and repeatedly refining the bucket that contains the target, so documents are never sorted and a
skewed source costs only one histogram per task. All budgets use the same hash, so the mix for a
smaller budget is a subset of the mix for a larger one.
"""

import functools
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from kinfold.llm.columns import unique_column_name, with_struct_fields, word_count
from kinfold.operators.joins import lookup
from kinfold.operators.ranking import with_dense_key
from kinfold.storage.scratch import stage

HASH_BITS = 60
BUCKET_BITS = 12

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources get a weight of 0."""
    _validate_weights(list(weights.values()))
    cases = [
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    _validate_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        ordered = sources.withColumn(
            "order", struct(isnull("source").alias("last"), "source")
        )
        weight_idx = ((col("place") - 1) % len(weights)).cast("int")
        weight = lit([float(weight) for weight in weights])[weight_idx].alias("weight")
        return with_dense_key(ordered, "order", "place").select(
            *sources.columns, weight
        )

    return assign_weights


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budgets: Sequence[float] = (1.0,),
    max_passes: float = 3.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of `copies` of each document to include for each budget.

    A budget is a fraction of the total corpus size, split among sources by weight; `size` defaults
    to the word count. Each target is capped at `max_passes` times the source size, and the excess
    is redistributed. Each source ends up within half a document of its target.
    Adds `size`, `budget`, `source_size`, `target` and `copies`, overwriting any existing columns
    with those names.

    A null source is treated as its own source. Documents of size 0, such as null texts, are never
    sampled. Sampling is deterministic on `doc_id` and `seed`: within a source, rows with the same
    id (including null) are counted individually but included or excluded together. A boundary
    document is included if that overshoots the target by as much as excluding it would undershoot.
    Long texts count in full, and empty input produces empty output.
    """
    if not budgets or min(budgets) < 0 or max_passes <= 0:
        raise ValueError(
            "give at least one budget, none negative, and a positive max_passes"
        )
    size = word_count() if size is None else greatest(size.cast("long"), lit(0))
    sized_docs = with_struct_fields(docs, struct(size.alias("size")))
    source_key = struct("source")  # Wrap in a struct to make the join key null-safe.
    sample_hash = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 64 - HASH_BITS)

    doc_hashes = stage(
        sized_docs.select(source_key.alias("key"), sample_hash.alias("draw"), "size"),
        "draws",
    )
    source_sizes = doc_hashes.groupBy("key.source").agg(
        F.sum("size").alias("source_size")
    )
    sources = weighting(stage(source_sizes, "sources"))
    targets = [
        _allocate_budget(sources, budget, max_passes) for budget in sorted(set(budgets))
    ]
    plans = _compute_sampling_thresholds(
        doc_hashes, functools.reduce(DataFrame.unionByName, targets)
    )

    key_col = unique_column_name(sized_docs, "key")
    plan_col = unique_column_name(sized_docs, "plan")
    plans = stage(
        plans.select(col("key").alias(key_col), struct("*").alias(plan_col)), "mix"
    )
    plan = col(plan_col)
    copies = plan["passes"] + (sample_hash < plan["threshold"]).cast("long")
    new_columns = {name: plan[name] for name in ("budget", "source_size", "target")}
    new_columns["copies"] = when(col("size") > 0, copies).otherwise(0)
    return (
        lookup(sized_docs.withColumn(key_col, source_key), plans, key_col)
        .withColumns(new_columns)
        .drop(key_col, plan_col)
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a zero-based `copy` index."""
    sampled = mixed_docs.filter("copies > 0")
    return sampled.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))


def _validate_weights(weights: Sequence[float]) -> None:
    if not any(weights) or min(weights) < 0:
        raise ValueError("give at least one positive weight and no negative one")


def _allocate_budget(sources: DataFrame, budget: float, max_passes: float) -> DataFrame:
    """Set targets by weighted water-filling until the budget is spent or all sources are capped."""
    weight = col("weight")
    cap = col("source_size") * float(max_passes)
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * size_per_weight >= cap
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * budget - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        size_per_weight = remaining_budget / uncapped_weight
        prev_n_capped = n_capped
    return sources.select(
        struct("source").alias("key"),
        lit(float(budget)).alias("budget"),
        "source_size",
        least(weight * size_per_weight, cap).alias("target"),
    )


def _compute_sampling_thresholds(
    doc_hashes: DataFrame, targets: DataFrame
) -> DataFrame:
    """Add each target's number of full `passes` and the hash `threshold` for its partial pass."""
    target_sql = "CAST(round(target) AS BIGINT)"
    boundaries = targets.filter("source_size > 0").selectExpr(
        "key", "budget", "0L AS bucket", f"{target_sql} % source_size AS needed"
    )
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries = stage(
            _refine_boundary_buckets(doc_hashes, boundaries, shift), "boundaries"
        )
        if boundaries.filter("lowest < highest").isEmpty():
            break
    thresholds = boundaries.selectExpr(
        "key", "budget", "lowest + IF(2 * needed >= size, 1, 0) AS threshold"
    )
    passes = expr(f"{target_sql} DIV greatest(source_size, 1)")
    return targets.withColumn("passes", passes).join(
        thresholds, ["key", "budget"], "left"
    )


def _refine_boundary_buckets(
    doc_hashes: DataFrame, boundaries: DataFrame, shift: int
) -> DataFrame:
    """Narrow each boundary bucket to the first sub-bucket whose running total exceeds `needed`."""
    parents = boundaries.selectExpr("key", "budget", "bucket AS parent", "needed")
    bucketed = doc_hashes.withColumn("parent", shiftright("draw", shift + BUCKET_BITS))
    if shift + BUCKET_BITS < HASH_BITS:
        bucketed = lookup(
            bucketed, parents.select("key", "parent"), "key", "parent", how="left_semi"
        )
    histogram = bucketed.groupBy(
        "key", "parent", shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("size"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    running_total = F.sum("size").over(
        Window.partitionBy("key", "parent").orderBy("bucket")
    )
    return (
        histogram.withColumn("before", running_total - col("size"))
        .join(parents, ["key", "parent"])
        .withColumn("needed", col("needed") - col("before"))
        .filter("needed >= 0 AND needed < size")
        .drop("parent", "before")
    )
