"""Exact Jaccard similarity self-join of documents over word shingles.

1. Deduplicate documents with identical shingle sets.
2. Prune sets whose prefix (the rarest quarter, by default) occurs in no other set, since they
   cannot reach the threshold. This removes most sets.
3. Build an inverted index on the remaining prefixes; two similar sets always share a posting list.
   Each list picks its most typical set as its head, and lists with the same head merge into a
   neighbourhood. Each set is therefore shuffled a few times rather than once per shingle.
4. Join the sets of each neighbourhood in one task (`set_join`), splitting oversized neighbourhoods
   into tiles. When only connected components are needed, join within each partition first, then
   compare only the sets outside the largest component across partitions. This keeps the runtime
   linear in the size of a large near-duplicate cluster.

Candidates are never capped or sampled. Shingles are compared by 64-bit hashes.
"""

import dataclasses

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kinfold.llm import arrays, shingles
from kinfold.llm.columns import unique_column_name
from kinfold.llm.runtime import materialize
from kinfold.llm.set_join import SetIndex
from kinfold.operators.components import connected_components
from kinfold.operators.joins import lookup
from kinfold.operators.ranking import top_rows_per_group
from kinfold.storage.scratch import stage

# Determines the minimum weight of a set, which bounds the number of sets per tile.
_MAX_SETS_PER_PART = 1000
_OVERLAP_SAMPLE_MODULUS = 8


@dataclasses.dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least `percent` percent.

    A document's set holds its distinct `width`-word shingles, with A-Z lowercased. A shorter text
    forms a single shingle. A text that is null or has no words has an empty set and matches
    nothing, not even its duplicates. Texts are never truncated, and the threshold is inclusive.
    Rows with a null `doc_id` are excluded from the join. Only `doc_id` and `text` are read, and
    empty input produces empty output. `part_shingles` bounds per-task memory and does not affect
    the results.
    """

    width: int = 5
    percent: int = 75
    part_shingles: int = 500_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100 or self.part_shingles < 1:
            raise ValueError(
                "width and part_shingles must be positive, and percent from 1 to 100"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` for each input row.

        `component_id` is the minimum id in the document's connected component, or null if `doc_id`
        is null. Duplicate rows each get the same result.
        """
        profiles, canonical_ids, sets = self._prepare(docs)
        memberships = self._neighbourhoods(sets)
        labels = _resolve_transitive_labels(
            self._merge_classes(_assign_overlapping_tiles(memberships), sets)
        )

        multipart = lookup(memberships.filter("parts > 1"), labels, "set_id")
        multipart = stage(
            multipart.withColumn("label", coalesce("label", "set_id")), "spanning"
        )
        if not multipart.isEmpty():
            cross_part_merges = self._merge_classes(
                self._tiles(_mark_probe_sets(multipart)), sets
            )
            if not cross_part_merges.isEmpty():
                labels = _resolve_transitive_labels(
                    labels.unionByName(cross_part_merges)
                )

        labelled = lookup(sets.drop("shingles"), labels, "set_id")
        labelled = labelled.withColumn("label", coalesce("label", "set_id"))
        min_ids = labelled.groupBy("label").agg(F.min("doc_id").alias("least"))
        by_digest = (
            lookup(labelled, min_ids, "label").select("digest", "least").distinct()
        )
        component = expr(
            "IF(n_shingles > 0 AND doc_id IS NOT NULL, coalesce(least, original_id), doc_id)"
        )
        return lookup(
            profiles, canonical_ids.join(by_digest, "digest", "left"), "digest"
        ).select("doc_id", "n_shingles", component.alias("component_id"))

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct sets, and the document-to-set mapping.

        The first DataFrame has `left_id` < `right_id`, `n_shared` and `jaccard`. Each set is
        identified by its minimum document id; the second DataFrame maps each `doc_id` to that
        `original_id`. Unlike `classes`, the output is quadratic in near-duplicate cluster size.
        """
        profiles, canonical_ids, sets = self._prepare(docs)
        percent = self.percent

        def find_pairs(tile: pa.Table) -> pa.Table:
            return _find_similar_pairs(tile, percent)

        memberships = self._neighbourhoods(sets).select(
            "*", col("set_id").alias("label"), _probe_flag(True)
        )
        tiles = lookup(self._tiles(memberships), sets, "set_id", how="inner").groupBy(
            "tile"
        )
        schema = "left_id long, right_id long, n_shared long, jaccard double"
        pairs = (
            tiles.applyInArrow(find_pairs, schema)
            .filter("left_id < right_id")
            .distinct()
        )
        doc_mapping = lookup(profiles.filter("n_shingles > 0"), canonical_ids, "digest")
        return pairs, doc_mapping.select("doc_id", "original_id").dropna()

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the minimum id in each component, preserving all columns.

        Ties on id are broken by ascending text. Rows with a null id are dropped.
        """
        canonical_ids = self.classes(docs).filter("doc_id = component_id")
        count_col = unique_column_name(docs, "rows")
        rank_col = unique_column_name(docs, "place")
        id_counts = docs.groupBy("doc_id").agg(count("*").alias(count_col))
        canonical_ids = materialize(
            lookup(
                id_counts, canonical_ids.select("doc_id"), "doc_id", how="left_semi"
            ),
            "kept",
        )
        # The number of retained ids grows with the corpus, so never broadcast them.
        unique_docs = lookup(
            docs,
            canonical_ids.filter(col(count_col) == 1).hint("merge"),
            "doc_id",
            how="left_semi",
        )
        duplicate_ids = canonical_ids.filter(col(count_col) > 1)
        if duplicate_ids.isEmpty():
            return unique_docs
        tied_docs = lookup(docs, duplicate_ids, "doc_id", how="left_semi")
        return unique_docs.union(
            top_rows_per_group(tied_docs, "doc_id", ["text"], 1, rank_col).drop(
                rank_col
            )
        )

    def _prepare(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return per-row digests, the minimum id per digest, and the candidate shingle sets."""
        profiles = materialize(shingles.profile_sets(docs, self.width), "profiles")
        canonical_ids = profiles.groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("original_id"), F.max("n_private").alias("n_private")
        )
        candidate_ids = canonical_ids.filter(
            (col("n_shingles") > 0) & (col("n_private") < self._prefix("n_shingles"))
        ).selectExpr("original_id AS doc_id")
        texts = lookup(
            docs.select("doc_id", "text"), candidate_ids, "doc_id", how="left_semi"
        )
        sets = shingles.shingle_sets(texts, self.width)
        sets = materialize(
            sets.withColumn("set_id", monotonically_increasing_id()), "sets"
        )
        return profiles, canonical_ids.select("digest", "original_id"), sets

    def _neighbourhoods(self, sets: DataFrame) -> DataFrame:
        """Return memberships (`head`, `set_id`, `weight`) with each neighbourhood's `parts`."""

        @arrow_udf("array<long>")
        def unpack_shingles(cells: pa.Array) -> pa.Array:
            offsets = arrays.get_cell_offsets(cells, np.int64)
            return pa.ListArray.from_arrays(offsets, arrays.unpack(cells, np.int64))

        postings = sets.select(
            "set_id", explode_outer(unpack_shingles("shingles")).alias("shingle")
        )
        shared = materialize(
            postings.groupBy("shingle").count().filter("count > 1"), "shared"
        )
        by_frequency = sort_array(collect_list(struct("count", "shingle")))["shingle"]
        ranked = (
            lookup(postings, shared, "shingle", how="inner")
            .groupBy("set_id")
            .agg(by_frequency.alias("shared"))
        )
        n_private = col("n_shingles") - size("shared")
        n_indexed = greatest(self._prefix("n_shingles") - n_private, lit(0)).cast("int")
        min_weight = lit(self.part_shingles // _MAX_SETS_PER_PART)
        prefixes = ranked.join(sets.select("set_id", "n_shingles"), "set_id").select(
            "set_id",
            (n_private / col("n_shingles")).alias("oddity"),
            greatest("n_shingles", min_weight).alias("weight"),
            F.slice("shared", 1, n_indexed).alias("prefix"),
        )
        entries = materialize(prefixes, "prefixes").withColumn(
            "shingle", explode("prefix")
        )
        heads = entries.groupBy("shingle").agg(
            F.min(struct("oddity", "set_id"))["set_id"].alias("head"),
            count("*").alias("sets"),
        )
        memberships = lookup(entries, heads.filter("sets > 1"), "shingle", how="inner")
        memberships = stage(
            memberships.select("head", "set_id", "weight").distinct(), "seats"
        )
        part_counts = memberships.groupBy("head").agg(
            self._parts(col("weight")).alias("parts")
        )
        return materialize(lookup(memberships, part_counts, "head"), "neighbourhoods")

    def _tiles(self, memberships: DataFrame) -> DataFrame:
        """Build bounded-size tiles that pair each probe set with every set in its neighbourhood."""
        row_counts = memberships.groupBy("head").agg(
            self._parts(when(col("probes"), col("weight"))).alias("rows")
        )
        members = lookup(
            memberships, row_counts.filter("rows > 0"), "head", how="inner"
        )

        def explode_range(count_col: str) -> Column:
            return explode(sequence(lit(0).cast("long"), col(count_col) - 1))

        def assign_tiles(
            df: DataFrame, row: Column, part: Column, is_probe: bool
        ) -> DataFrame:
            coordinates = (row.alias("row"), part.alias("part"))
            return df.select(
                "head", *coordinates, "set_id", "label", _probe_flag(is_probe)
            )

        probe_side = assign_tiles(
            members.filter("probes"),
            _hash_partition_id("rows"),
            explode_range("parts"),
            True,
        )
        build_side = assign_tiles(
            members, explode_range("rows"), _hash_partition_id("parts"), False
        )
        tile = struct("head", "row", "part").alias("tile")
        return (
            probe_side.union(build_side)
            .groupBy(tile, "set_id", "label")
            .agg(F.max("probes").alias("probes"))
        )

    def _merge_classes(self, tiles: DataFrame, sets: DataFrame) -> DataFrame:
        percent = self.percent

        def merge_labels(tile: pa.Table) -> pa.Table:
            return _compute_label_updates(tile, percent)

        grouped = lookup(tiles, sets.drop("digest"), "set_id", how="inner").groupBy(
            "tile"
        )
        return materialize(
            grouped.applyInArrow(merge_labels, "set_id long, label long"), "merges"
        )

    def _prefix(self, size_col: str) -> Column:
        return expr(f"{size_col} * {100 - self.percent} DIV 100 + 1")

    def _parts(self, weight: Column) -> Column:
        return ceil(F.sum(weight) / self.part_shingles)


def _hash_partition_id(num_partitions: str | int, draw: int = 0) -> Column:
    return pmod(xxhash64("head", "set_id", lit(draw)), num_partitions)


def _assign_overlapping_tiles(memberships: DataFrame) -> DataFrame:
    """Assign sets to tiles, with one tile per partition.

    The head is replicated to every tile and a sample of sets to two, linking clusters across tiles.
    """
    part_ids = (
        when(expr("set_id = head"), expr("sequence(0L, parts - 1)"))
        .when(
            _hash_partition_id(_OVERLAP_SAMPLE_MODULUS, draw=1) == 0,
            array(_hash_partition_id("parts"), _hash_partition_id("parts", draw=2)),
        )
        .otherwise(array(_hash_partition_id("parts")))
    )
    return memberships.withColumn("part", explode(array_distinct(part_ids))).selectExpr(
        "struct(head, part) AS tile", "set_id", "set_id AS label", "true AS probes"
    )


def _probe_flag(is_probe: bool) -> Column:
    return lit(is_probe).alias("probes")


def _resolve_transitive_labels(merges: DataFrame) -> DataFrame:
    """Resolve (`set_id`, `label`) pairs transitively to one label per connected component."""
    endpoints = merges.selectExpr(
        "explode(array(set_id, label)) AS node", "label AS link"
    )
    return connected_components(endpoints).toDF("set_id", "label")


def _mark_probe_sets(memberships: DataFrame) -> DataFrame:
    """Flag the sets outside each neighbourhood's largest component as probes.

    Sets inside that component are already connected to each other, so they need not probe.
    """
    sizes = memberships.groupBy("head", "label").agg(F.sum("weight").alias("weight"))
    largest = sizes.groupBy("head").agg(
        F.max(struct("weight", "label"))["label"].alias("main")
    )
    flagged = lookup(memberships, largest, "head").withColumn(
        "probes", expr("label != main")
    )
    return stage(flagged, "outsiders")


def _build_index(tile: pa.Table, percent: int) -> tuple[SetIndex, np.ndarray]:
    elements = arrays.unpack(tile["shingles"], np.int64)
    return (
        SetIndex(elements, tile["n_shingles"].to_numpy(), percent),
        tile["probes"].to_numpy(),
    )


def _compute_label_updates(tile: pa.Table, percent: int) -> pa.Table:
    """Self-join a tile, skipping already connected pairs, and return the labels that changed."""
    index, probe_mask = _build_index(tile, percent)
    initial_labels = tile["label"].to_numpy()
    labels = initial_labels.copy()
    for probe, matches, _ in index.answers(
        probe_mask, lambda probe: labels != labels[probe]
    ):
        if len(matches):
            merged = labels[np.append(matches, probe)]
            labels[np.isin(labels, merged)] = merged.min()
    old_labels, first_idx = np.unique(initial_labels, return_index=True)
    changed = old_labels != labels[first_idx]
    return pa.table(
        {"set_id": old_labels[changed], "label": labels[first_idx][changed]}
    )


def _find_similar_pairs(tile: pa.Table, percent: int) -> pa.Table:
    index, probe_mask = _build_index(tile, percent)
    matches = index.answers(probe_mask, lambda _: np.ones(len(probe_mask), bool))
    pairs = [np.array(np.broadcast_arrays(*match)) for match in matches]
    left, right, n_shared = np.concatenate([np.empty((3, 0), np.int64), *pairs], axis=1)
    ids = tile["doc_id"].to_numpy()
    return pa.table(
        {
            "left_id": np.minimum(ids[left], ids[right]),
            "right_id": np.maximum(ids[left], ids[right]),
            "n_shared": n_shared,
            "jaccard": n_shared / (index.sizes[left] + index.sizes[right] - n_shared),
        }
    )
