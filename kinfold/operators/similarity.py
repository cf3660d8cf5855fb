"""An exact edit-distance join implemented with equi-joins.

If two strings are at most k edits apart, their windows (fixed-width substrings) at the same offset
can be made equal by deleting k characters from each. Any single window of a probe therefore finds
all of its matches, and each probe uses its most selective one. A common substring, such as
"private limited", is never used as the blocking key if the probe has a rarer one.

Neither string can have more than k characters that the other lacks. This signature check takes a
few machine instructions, so it is part of the join condition and failing pairs are never shuffled.
If the exact-match columns already produce blocks with one small side, no other filter is needed.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    isnotnull,
    least,
    length,
    levenshtein,
    pmod,
    xxhash64,
)

from kinfold.operators.dedup import dedup_by_min
from kinfold.operators.frames import with_non_inlined_column
from kinfold.operators.joins import lookup
from kinfold.storage.scratch import stage

WINDOW_WIDTH = 8

# This many signature checks per row cost about as much as shuffling the row's deletion variants.
SHORT_SIDE = 20_000

_TILE_CANDIDATES = 4_000
_SUFFIX_WINDOW = -1


def edit_distance_join(
    probes: DataFrame,
    candidates: DataFrame,
    texts: tuple[str, str],
    max_edits: int,
    distance_col: str,
    same: Sequence[str] = (),
) -> DataFrame:
    """Join rows whose strings are at most `max_edits` apart and whose `same` columns are equal.

    `texts` names the probe and candidate text columns. Each pair is returned once, with its
    Levenshtein distance in `distance_col`.
    """
    pairs = generate_candidate_pairs(probes, candidates, texts, max_edits, same)
    # As a regular column, the distance would be pushed into the join, ahead of the cheap filters.
    scored_pairs = with_non_inlined_column(
        pairs, distance_col, levenshtein(*texts, max_edits)
    )
    return scored_pairs.filter(col(distance_col) >= 0)


def generate_candidate_pairs(
    probes: DataFrame,
    candidates: DataFrame,
    texts: tuple[str, str],
    max_edits: int,
    same: Sequence[str] = (),
) -> DataFrame:
    """Pair each probe with the candidates in its block that pass the similarity prefilters."""
    probe_text, candidate_text = texts
    columns = list(dict.fromkeys([*same, *probes.columns, *candidates.columns]))
    # Rebalance, or probes fanned out by a join would stay in the few partitions of its small input.
    rebalanced = probes.hint("rebalance", probe_text)
    probes = stage(
        _with_letter_signature(rebalanced, probe_text, same, "_probe"), "probes"
    )
    candidates = stage(
        _with_letter_signature(candidates, candidate_text, same, "_candidate"),
        "candidates",
    )
    generate_pairs = _pairs_by_block if same else _pairs_by_window
    return generate_pairs(probes, candidates, texts, max_edits, same).select(columns)


def _pairs_by_block(
    probes: DataFrame,
    candidates: DataFrame,
    texts: tuple[str, str],
    max_edits: int,
    same: Sequence[str],
) -> DataFrame:
    """Compare blocks with one small side pairwise, in tiles; match oversized blocks by window."""
    sizes = candidates.groupBy(*same).agg(count("*").alias("_candidates"))
    sizes = sizes.filter(col("_candidates") > min(_TILE_CANDIDATES, SHORT_SIDE))
    large_blocks = sizes.join(
        probes.groupBy(*same).agg(count("*").alias("_probes")), list(same)
    ).select(
        *same,
        ceil(col("_candidates") / _TILE_CANDIDATES).alias("_tiles"),
        (least("_probes", "_candidates") > SHORT_SIDE).alias("_is_crowded"),
    )
    large_blocks = stage(large_blocks, "blocks")

    def assign_tiles(rows: DataFrame, tile: Column) -> DataFrame:
        eligible = (
            lookup(rows, large_blocks, *same)
            .filter("_is_crowded IS NOT TRUE")
            .fillna(1, "_tiles")
        )
        return eligible.select(*rows.columns, tile.alias("_tile"))

    tiled_probes = assign_tiles(probes, explode(expr("sequence(0L, _tiles - 1)")))
    tiled_candidates = assign_tiles(candidates, pmod(xxhash64(texts[1]), "_tiles"))
    pairs = (
        tiled_probes.join(tiled_candidates, [*same, "_tile"])
        .filter(_signatures_compatible(max_edits))
        .drop("_tile")
    )

    oversized = large_blocks.filter("_is_crowded")
    if oversized.isEmpty():
        return pairs
    sides = [
        lookup(rows, oversized, *same, how="left_semi") for rows in (probes, candidates)
    ]
    return pairs.unionByName(_pairs_by_window(*sides, texts, max_edits, same))


def _pairs_by_window(
    probes: DataFrame,
    candidates: DataFrame,
    texts: tuple[str, str],
    max_edits: int,
    same: Sequence[str],
) -> DataFrame:
    """Pair a block's distinct strings on deletion variants of the probe's most selective window."""
    probe_text, candidate_text = texts
    probe_windows = (
        probes.select(probe_text)
        .distinct()
        .withColumn("_window", _explode_windows(probe_text, 0))
    )
    candidate_windows = candidates.select(
        *same, candidate_text, *_signature_columns("_candidate")
    ).distinct()
    candidate_windows = candidate_windows.withColumn(
        "_held", _explode_windows(candidate_text, max_edits)
    )
    candidate_variants = _explode_deletion_variants(
        candidate_windows.groupBy("_held").agg(count("*").alias("_reach")),
        "_held",
        max_edits,
    )

    # Estimate selectivity from counts alone; only the selected windows are used to generate pairs.
    variant_counts = candidate_variants.groupBy("_remnant").agg(
        F.sum("_reach").alias("_reach")
    )
    window_variants = _explode_deletion_variants(
        probe_windows.select("_window").distinct(), "_window", max_edits
    )
    fanout = (
        lookup(window_variants, variant_counts, "_remnant")
        .groupBy("_window")
        .sum("_reach")
    )
    fanout = lookup(probe_windows, fanout.toDF("_window", "_reach"), "_window").fillna(
        0, "_reach"
    )
    selected_windows = stage(
        dedup_by_min(fanout, [probe_text], ["_reach", "_window"]).drop("_reach"),
        "windows",
    )

    distinct_probes = probes.select(
        *same, probe_text, *_signature_columns("_probe")
    ).distinct()
    probe_variants = _explode_deletion_variants(
        lookup(distinct_probes, selected_windows, probe_text, how="inner"),
        "_window",
        max_edits,
    )
    matches = probe_variants.join(
        _explode_deletion_variants(candidate_windows, "_held", max_edits),
        [*same, "_remnant"],
    )
    text_pairs = (
        matches.filter(_signatures_compatible(max_edits))
        .select(*same, *texts)
        .distinct()
    )
    return probes.join(text_pairs, [*same, probe_text]).join(
        candidates, [*same, candidate_text]
    )


def _signature_columns(side: str) -> tuple[str, str]:
    return f"{side}_length", f"{side}_letters"


def _with_letter_signature(
    rows: DataFrame, text: str, same: Sequence[str], side: str
) -> DataFrame:
    """Drop rows with a null text or blocking key, and add the text's length and letter bitmask.

    Characters map to 32 buckets, each with one bit for a first occurrence and one for a second.
    """
    bit_sql = "shiftleft(1L, ascii(letter) & 31)"
    merge_sql = f"(seen, letter) -> seen | {bit_sql} | shiftleft(seen & {bit_sql}, 32)"
    bitmask = expr(f"aggregate(split({text}, ''), 0L, {merge_sql})")
    signature = dict(
        zip(_signature_columns(side), (length(text), bitmask), strict=True)
    )
    for name in (text, *same):
        rows = rows.filter(isnotnull(name))
    return rows.withColumns(signature)


def _signatures_compatible(max_edits: int) -> Column:
    """Build a predicate for pairs whose signatures could be within `max_edits` edits.

    One edit changes the length by at most one, sets at most one bit and clears at most one.
    """
    return expr(
        f"bit_count(_probe_letters & ~_candidate_letters) <= {max_edits}"
        f" AND bit_count(_candidate_letters & ~_probe_letters) <= {max_edits}"
        f" AND abs(_probe_length - _candidate_length) <= {max_edits}"
    )


def _explode_windows(text: str, max_padding: int) -> Column:
    """Explode a string into fixed-width windows.

    Emits the prefix and suffix windows, plus each further window that needs at most `max_padding`
    characters of padding.
    """

    def build_window_sql(position: str, source: str, start: str) -> str:
        content = (
            f"rpad(substr({source}, {start} + 1, {WINDOW_WIDTH}), {WINDOW_WIDTH}, ' ')"
        )
        return f"named_struct('place', {position}, 'content', {content})"

    offsets = f"sequence(0, greatest(length({text}) + {max_padding - WINDOW_WIDTH}, 0), {WINDOW_WIDTH})"
    forward_windows = (
        f"transform({offsets}, start -> {build_window_sql('start', text, 'start')})"
    )
    suffix_window = build_window_sql(str(_SUFFIX_WINDOW), f"reverse({text})", "0")
    return explode(expr(f"array_append({forward_windows}, {suffix_window})"))


def _explode_deletion_variants(
    rows: DataFrame, window_col: str, num_deletions: int
) -> DataFrame:
    """Repeat each row once per distinct deletion variant of its window, hashed into `_remnant`."""
    variant_length = max(WINDOW_WIDTH - num_deletions, 0)
    codes = [
        f"ascii(substr({window_col}.content, {pos}, 1))"
        for pos in range(1, WINDOW_WIDTH + 1)
    ]
    encoded = rows.selectExpr(
        "*", f"array({window_col}.place, {', '.join(codes)}) AS _codes"
    )
    # Pass the indices as data: one hash expression per variant generates a method too large to JIT.
    index_arrays = [
        f"array({', '.join(map(str, (0, *indices)))})"
        for indices in combinations(range(1, WINDOW_WIDTH + 1), variant_length)
    ]
    hash_sql = f"xxhash64({', '.join(f'_codes[kept[{n}]]' for n in range(variant_length + 1))})"
    hashes = f"transform(array({', '.join(index_arrays)}), kept -> {hash_sql})"
    return encoded.selectExpr(
        *rows.columns, f"explode_outer(array_distinct({hashes})) AS _remnant"
    )
