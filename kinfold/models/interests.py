"""Topic interest tags for each contact."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bit_or,
    col,
    when,
)

from kinfold.functions.rules import all_matches
from kinfold.operators.frames import union_all, with_non_inlined_column
from kinfold.operators.joins import lookup
from kinfold.storage.scratch import stage

# Regex for each topic, matched against form names and employer sectors.
TOPIC_PATTERNS = {
    "retail": r"d2c|ecommerce",
    "ai": r"\bai\b|machine learning",
    "fintech": r"fintech",
    "enterprise_tech": r"saas|enterprise tech",
    "health_tech": r"health.?tech",
    "edtech": r"ed.?tech",
    "clean_tech": r"cleantech|electric vehicle",
    "agritech": r"agri.?tech",
    "logistics": r"logistics|mobility",
    "travel_tech": r"travel.?tech|tourism",
    "real_estate_tech": r"real.?estate|proptech",
    "web3": r"web3|blockchain|crypto",
    "media": r"gaming|media",
}
FORM_PATTERNS = {
    **TOPIC_PATTERNS,
    "startup_ecosystem": r"funding|unicorn|investor|angel",
}
SECTOR_PATTERNS = {**TOPIC_PATTERNS, "clean_tech": TOPIC_PATTERNS["clean_tech"] + "|ev"}

# Franchises and newsletters associated with each topic.
TOPIC_FRANCHISES = {
    "retail": ("Retail Summit", "Launchpad"),
    "ai": ("Robotics Summit", "AI Workshop"),
    "fintech": ("Fintech Summit",),
    "startup_ecosystem": ("Launchpad", "Startup Programs"),
}
TOPIC_NEWSLETTERS = {"retail": ("outlook",), "startup_ecosystem": ("deals", "markets")}

# Encode topic sets as bitmasks so Spark can aggregate them per contact without a sort.
_TOPIC_BITS = {
    topic: 1 << position
    for position, topic in enumerate(
        sorted(
            {*FORM_PATTERNS, *SECTOR_PATTERNS, *TOPIC_FRANCHISES, *TOPIC_NEWSLETTERS}
        )
    )
}


def interest_tags(
    fact_form_submissions: DataFrame,
    event_participation: DataFrame,
    subscriptions: DataFrame,
    company_enrichment: DataFrame,
) -> DataFrame:
    """Derive each contact's sorted `interests` from forms, events, newsletters and employer."""
    form_names = fact_form_submissions.selectExpr("contact_key", "form_name AS text")
    sectors = company_enrichment.selectExpr(
        "contact_key", "coalesce(company_sub_sectors, company_sectors) AS text"
    )
    franchise_mask = _topic_bitmask(
        (topic, col("franchise").isin(*names))
        for topic, names in TOPIC_FRANCHISES.items()
    )
    newsletter_mask = _topic_bitmask(
        (topic, col(f"{name}_newsletter") == "subscribed")
        for topic, names in TOPIC_NEWSLETTERS.items()
        for name in names
    )
    # Subscriptions have a row for every contact, so contacts with no topics are included.
    signals = union_all(
        [
            _classify_distinct_texts(
                form_names, all_matches("text", tuple(FORM_PATTERNS.items()))
            ),
            _classify_distinct_texts(
                sectors, all_matches("text", tuple(SECTOR_PATTERNS.items()))
            ),
            event_participation.select("contact_key", franchise_mask),
            subscriptions.select("contact_key", newsletter_mask),
        ]
    )
    topic_labels = [
        when(col("topics").bitwiseAND(bit) != 0, topic)
        for topic, bit in _TOPIC_BITS.items()
    ]
    return (
        signals.filter("contact_key IS NOT NULL")
        .groupBy("contact_key")
        .agg(bit_or("topics").alias("topics"))
        .select("contact_key", array_compact(array(*topic_labels)).alias("interests"))
    )


def _classify_distinct_texts(df: DataFrame, topics: Column) -> DataFrame:
    """Return the rows whose text matches at least one topic, with a topic bitmask.

    Patterns run only on the much smaller set of distinct texts. The result is staged so Spark
    knows its size at planning time and can avoid shuffling `df` by text when possible.
    """
    texts = with_non_inlined_column(df.select("text").distinct(), "found", topics)
    bitmask = _topic_bitmask(
        (topic, array_contains("found", topic)) for topic in _TOPIC_BITS
    )
    classified = stage(
        texts.filter("size(found) > 0").select("text", bitmask), "topics"
    )
    return lookup(df, classified, "text", how="inner")


def _topic_bitmask(rules: Iterable[tuple[str, Column]]) -> Column:
    bits = [
        when(condition, _TOPIC_BITS[topic]).otherwise(0) for topic, condition in rules
    ]
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits).alias("topics")
