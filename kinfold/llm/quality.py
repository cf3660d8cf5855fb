"""Line-level text cleaning: remove non-prose lines, then flag documents that lost too much text.

Everything here is a single projection of built-in functions, with no shuffle and no Python on the
executors. The cost per text is O(n log n) in its word count.
"""

import dataclasses
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    lower,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from kinfold.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    text_or_empty,
    with_struct_fields,
    words,
)

SYMBOL = r"[#*$%&|<>]"
# Matches symbols and each character in a punctuation run such as "!!" or "?!".
NOISE = r"[#*$%&|<>{}~^!?](?:(?<![!?])|(?=[!?])|(?<=[!?]{2}))"
# Matches a Latin, Arabic or Indic sentence terminator at the end of a word, or any CJK terminator.
SENTENCE_END = r"""[.!?…؟۔।]["'”’»)\]]*+(?!\S)|[。！？]"""
# Matches a standalone separator between menu or breadcrumb entries.
MENU_SEPARATOR = r"\s[|>»›•·](?=\s)"
MENU_ENTRIES = (
    "home",
    "menu",
    "search",
    "sign in",
    "sign up",
    "log in",
    "log out",
    "next page",
    "previous page",
    "back to top",
    "skip to content",
    "read more",
    "contact us",
    "about us",
)
# Phrases from notices that sites repeat on every page.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "accept cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "javascript is disabled",
    "subscribe to our newsletter",
    "follow us on",
    "lorem ipsum",
)
LINE_RULES = ("navigation", "boilerplate", "punctuation")


@dataclasses.dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level filters. Lengths are in characters."""

    longest_menu_entry: int = 40
    longest_notice: int = 200
    max_noise_percent: int = 10
    shortest_repeated_line: int = 20
    max_lost_percent: int = 40
    min_words: int = 50
    max_repeat_percent: int = 50


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the cleaned text, quality metrics and a `kept` flag to each document.

    A line containing a word is removed by the first rule it violates and counted in
    `n_<rule>_lines`:

    - navigation: a menu entry, or short entries delimited by at least two separators;
    - boilerplate: a short notice containing a boilerplate phrase;
    - punctuation: no sentence terminator, or too many symbols and repeated punctuation marks.

    The remaining lines are deduplicated (`n_repeated_lines`), except for very short ones. The
    result is `clean_text`, which equals the input if no line was removed. A document is kept unless
    the fraction of characters removed (`lost_share`) exceeds the threshold or it fails the base
    rules (`base_failed`): too few words, or too many words in repeated trigrams. The base metrics
    `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words` are computed on the
    original text. A value exactly at a threshold passes.

    Null or empty texts get zero counts and are not kept. Texts are never truncated. Rows are
    evaluated independently, so duplicates get the same result and empty input yields empty output.
    Other columns of any type pass through, unless overwritten by an output column of the same name.
    """
    metrics_df = with_struct_fields(docs, evaluate_once(text_or_empty(), _base_metrics))
    metrics_df = with_struct_fields(
        metrics_df,
        evaluate_once(split(text_or_empty(), "\n"), lambda x: _clean_lines(x, rules)),
    )
    length = F.length(text_or_empty()).cast("long")
    removed_chars = length - F.length("clean_text")
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    return metrics_df.withColumns(
        {
            "lost_share": removed_chars / greatest(length, lit(1)),
            "base_failed": base_failed,
            "kept": ~base_failed
            & (100 * removed_chars <= rules.max_lost_percent * length),
        }
    )


def broken_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the name of the first rule a line violates, or null for prose and blank lines."""
    length = F.length(line).cast("long")
    separator_count = regexp_count(line, lit(MENU_SEPARATOR)).cast("long")
    is_menu = (separator_count >= 2) & (
        length <= (separator_count + 1) * rules.longest_menu_entry
    )
    is_menu_entry = (length <= rules.longest_menu_entry) & line.rlike(
        rf"(?iU)^\W*(?:{'|'.join(MENU_ENTRIES)})\W*$"
    )
    is_boilerplate = (length <= rules.longest_notice) & lower(line).rlike(
        rf"©|\b(?:{'|'.join(BOILERPLATE_PHRASES)})"
    )
    noise_count = regexp_count(line, lit(NOISE)).cast("long")
    return (
        when(~line.rlike(WORD_PATTERN), lit(None))
        .when(is_menu | is_menu_entry, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(~line.rlike(SENTENCE_END), "punctuation")
        .when(100 * noise_count > rules.max_noise_percent * length, "punctuation")
    )


def _clean_lines(lines: Column, rules: QualityRules) -> Column:
    def build_result(violations: Column) -> Column:
        def count_lines(rule: str | None) -> Column:
            return size(F.filter(violations, lambda name: name.eqNullSafe(rule))).cast(
                "long"
            )

        valid_lines = F.filter(lines, lambda _, index: violations[index].isNull())
        return evaluate_once(
            _deduplicate_lines(valid_lines, rules.shortest_repeated_line),
            lambda deduplicated: struct(
                array_join(deduplicated, "\n").alias("clean_text"),
                *[count_lines(rule).alias(f"n_{rule}_lines") for rule in LINE_RULES],
                (count_lines(None) - size(deduplicated)).alias("n_repeated_lines"),
            ),
        )

    return evaluate_once(
        transform(lines, lambda line: broken_rule(line, rules)), build_result
    )


def _deduplicate_lines(lines: Column, min_length: int) -> Column:
    """Keep each line's first occurrence. Short lines are exempted by a temporary index prefix."""

    def add_index_prefix(line: Column, index: Column) -> Column:
        prefixed = concat_ws("\n", lit(""), index, line)
        return when(F.length(line) < min_length, prefixed).otherwise(line)

    def strip_index_prefix(line: Column) -> Column:
        return when(line.startswith("\n"), substring_index(line, "\n", -1)).otherwise(
            line
        )

    return transform(
        array_distinct(transform(lines, add_index_prefix)), strip_index_prefix
    )


def _base_metrics(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(tokens: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": F.length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": evaluate_once(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": when(
                size(tokens) > 3, _count_repeated_trigram_words(tokens)
            ).otherwise(0),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    return evaluate_once(words(text), compute_metrics)


def _count_repeated_trigram_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes duplicates adjacent. For speed, trigrams are first sorted as longs, with a hash in
    the high bits and the position in the low bits. Only those sharing a hash are sorted by text.
    """

    def trigram_at(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(3)]

    def encode_trigram(start: Column) -> Column:
        return shiftleft(xxhash64(*trigram_at(start)), 32) + start

    def decode_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *trigram_at(start)).alias("words"), start.alias("start")
        )

    encoded = transform(sequence(lit(0), size(tokens) - 3), encode_trigram)
    candidates = _find_duplicates(encoded, lambda packed: shiftright(packed, 32))
    duplicates = _find_duplicates(
        transform(candidates, decode_trigram), lambda x: x["words"]
    )
    positions = transform(
        duplicates["start"], lambda start: array(start, start + 1, start + 2)
    )
    return size(array_distinct(flatten(positions)))


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values with a duplicate key. Sorting the values must make equal keys adjacent."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def has_adjacent_duplicate(value: Column, i: Column) -> Column:
            return key(value).isin(
                key(get(sorted_values, i - 1)), key(get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, has_adjacent_duplicate)

    return evaluate_once(sort_array(values), keep_duplicates)
