"""Replace PII with synthetic values of the same type, using only built-in functions.

Unlike masking, surrogates keep the text natural: addresses remain addresses, card numbers still
pass their checksum, and given names keep their gender and script. Each entity maps to one surrogate
regardless of where it appears or how it is formatted, and no two entities share a surrogate.
"""

import hashlib
import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode_outer,
    get,
    left,
    lit,
    log2,
    map_from_arrays,
    regexp_extract_all,
    regexp_like,
    repeat,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from kinfold.llm import entities
from kinfold.llm.columns import evaluate_once, unique_column_name, with_struct_fields
from kinfold.operators.joins import lookup
from kinfold.storage.scratch import stage

# After this many collisions, treat the format's value space as exhausted and use longer surrogates.
MAX_FORMAT_PRESERVING_ATTEMPTS = 4


def pseudonymize(docs: DataFrame, secret: str | None = None) -> DataFrame:
    """Replace the PII in `text` and count the replacements in `n_surrogates`.

    Detects the types in `entities.ENTITY_TYPES`. Surrogates are deterministic for a given `secret`,
    except on collisions. Without a secret, the key is a hash of all detected entities, which can
    only be computed from the full original corpus. The key derived from a secret appears in the
    query plan, so Spark's logs must also be treated as confidential.

    Null texts and texts without PII are unchanged, and texts are never truncated. Identical texts
    get the same output whether their IDs are distinct, duplicated or null. Empty input yields empty
    output. Other columns pass through, except an existing `n_surrogates`. Only texts with a
    candidate mention are shuffled.
    """
    text = col("text")
    join_key = unique_column_name(docs, "row")
    replacements_col = unique_column_name(docs, "replacements")
    may_contain_pii = regexp_like(text, entities.mention_pattern(text)).eqNullSafe(True)
    # Join key collisions are harmless: the affected rows just share a replacement array.
    candidate_docs = stage(
        docs.filter(may_contain_pii).withColumn(join_key, xxhash64("doc_id", text)),
        "suspects",
    )
    replacements = _build_replacements(
        candidate_docs.select(join_key, text).toDF("row", "text"), secret
    ).toDF(join_key, replacements_col)

    unchanged = struct(text.alias("text"), lit(0).alias("n_surrogates"))
    result = when(col(replacements_col).isNull(), unchanged).otherwise(
        _replace_mentions(text, col(replacements_col))
    )
    pseudonymized = with_struct_fields(
        lookup(candidate_docs, replacements.hint("merge"), join_key), result
    ).drop(join_key, replacements_col)
    return (
        docs.filter(~may_contain_pii)
        .withColumn("n_surrogates", lit(0))
        .union(pseudonymized)
    )


def assign_surrogates(entities_df: DataFrame, secret: str | None = None) -> DataFrame:
    """Assign a `surrogate` to each distinct (`kind`, `entity`) pair.

    Known given names are rotated within their script and gender. For other entities, keyed
    candidates are generated until one collides with neither a real entity nor an assigned
    surrogate. If several entities get the same candidate, the one that sorts first keeps it.
    """
    entities_df = stage(entities_df, "entities")
    if secret is None:
        checksums = [
            bit_xor(xxhash64(lit(salt), "kind", "entity")) for salt in range(4)
        ]
        secret = str(tuple(entities_df.agg(*checksums).first()))
    key = hashlib.sha256(secret.encode()).digest()

    name_mapping = _rotate_given_names(key)
    name_map_col = map_from_arrays(
        lit(list(name_mapping)), lit(list(name_mapping.values()))
    )

    def is_given_name(column: str) -> Column:
        return (col("kind") == "name") & col(column).isin(*name_mapping)

    given_names = entities_df.filter(is_given_name("entity"))
    assigned = given_names.withColumn("surrogate", name_map_col[col("entity")])
    pending = entities_df.filter(~is_given_name("entity"))
    attempt = 0
    while not pending.isEmpty():
        candidates = stage(
            pending.withColumn("surrogate", _generate_candidate(key, attempt)),
            "candidates",
        )
        # An empty `claimant` sorts first, which reserves real and already assigned values.
        reservations = (
            candidates.selectExpr("kind", "surrogate", "entity AS claimant")
            .union(entities_df.selectExpr("kind", "entity", "''"))
            .union(assigned.selectExpr("kind", "surrogate", "''"))
        )
        owners = reservations.groupBy("kind", "surrogate").agg(
            F.min("claimant").alias("owner")
        )
        is_accepted = (col("owner") == col("entity")) & ~is_given_name("surrogate")
        resolved = stage(
            lookup(candidates, owners, "kind", "surrogate").withColumn(
                "won", is_accepted
            ),
            "draws",
        )
        assigned = assigned.union(resolved.filter("won").select(assigned.columns))
        pending = resolved.filter("NOT won").select("kind", "entity")
        attempt = attempt + 1
    return assigned


def _build_replacements(texts: DataFrame, secret: str | None) -> DataFrame:
    """Build a sorted array of (mention, replacement) pairs for each `row` containing PII."""
    text, mention = col("text"), col("mention")
    matches = array_distinct(
        regexp_extract_all(text, entities.mention_pattern(text), 0)
    )
    mentions = texts.select("row", explode_outer(matches).alias("mention"))
    mentions = stage(
        with_struct_fields(mentions, entities.classify_mention(mention)).dropna(),
        "mentions",
    )

    surrogates = assign_surrogates(mentions.select("kind", "entity").distinct(), secret)
    replacement = entities.format_surrogate(
        mention, col("kind"), col("surrogate")
    ).alias("written")
    pairs = lookup(mentions, surrogates, "kind", "entity", how="inner")
    pairs = pairs.select("row", struct(mention, replacement).alias("pair"))
    return pairs.groupBy("row").agg(sort_array(collect_set("pair")))


def _rotate_given_names(key: bytes) -> dict[str, str]:
    """Map each name to the next in its group in HMAC order, so no name maps to itself."""
    name_mapping = {}
    for names in entities.GIVEN_NAMES.values():
        permuted = sorted(
            names.lower().split(), key=lambda n: hmac.digest(key, n.encode(), "sha256")
        )
        name_mapping.update(zip(permuted, [*permuted[1:], permuted[0]]))
    return name_mapping


def _generate_candidate(key: bytes, attempt: int) -> Column:
    entity_type, template = col("kind"), col("entity")
    if attempt >= MAX_FORMAT_PRESERVING_ATTEMPTS:
        padding = repeat(
            left(template, lit(1)), attempt - MAX_FORMAT_PRESERVING_ATTEMPTS + 1
        )
        template = when(entity_type == "ipv4", "100.100.100.100").otherwise(
            concat(padding, template)
        )
    seed = _hmac_sha256(
        key, concat_ws(":", lit(attempt), "kind", "entity").cast("binary")
    )
    return evaluate_once(
        seed, lambda digest: entities.invent(entity_type, template, digest)
    )


def _hmac_sha256(key: bytes, message: Column) -> Column:
    inner, outer = (
        bytes(byte ^ pad for byte in key.ljust(64, b"\0")) for pad in (0x36, 0x5C)
    )
    inner_hash = unhex(sha2(concat(lit(inner), message), 256))
    return sha2(concat(lit(outer), inner_hash), 256)


def _replace_mentions(text: Column, replacements: Column) -> Column:
    """Split the text on its mentions and rejoin the segments with their replacements."""

    def replace(pattern: Column) -> Column:
        def rebuild_text(pairs: Column) -> Column:
            def append_replacement(segment: Column, pair: Column) -> Column:
                return concat_ws(
                    "", segment, coalesce(pair["written"], pair["mention"])
                )

            return struct(
                array_join(
                    zip_with(split(text, pattern), pairs, append_replacement), ""
                ).alias("text"),
                size(array_compact(pairs["written"])).alias("n_surrogates"),
            )

        def build_pair(mention: Column) -> Column:
            return struct(
                mention.alias("mention"),
                _lookup_replacement(replacements, mention).alias("written"),
            )

        return evaluate_once(
            transform(regexp_extract_all(text, pattern, 0), build_pair), rebuild_text
        )

    return evaluate_once(entities.mention_pattern(text), replace)


def _lookup_replacement(replacements: Column, mention: Column) -> Column:
    """Find a mention's replacement by binary search, since Spark map lookups are linear scans."""

    def advance(index: Column, exponent: Column) -> Column:
        next_index = index + F.pow(2, exponent).cast("int")
        return when(
            get(replacements, next_index)["mention"] <= mention, next_index
        ).otherwise(index)

    exponents = sequence(log2(size(replacements)).cast("int") + 1, lit(0))
    nearest = get(replacements, aggregate(exponents, lit(0), advance))
    return evaluate_once(
        nearest, lambda pair: when(pair["mention"] == mention, pair["written"])
    )
