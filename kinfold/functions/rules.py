"""Build column expressions from rule lists and alias mappings."""

import json
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    lower,
    try_element_at,
    when,
)

from kinfold.functions import ColumnOrName
from kinfold.functions.text import (
    fold,
    has_meaningful_value,
    matches,
    title_case,
    trim,
    unless_tidy,
)

Rules = Sequence[tuple[str, str]]
"""Pairs of label and pattern, in order of precedence."""


def to_ascii_word_boundaries(pattern: str) -> str:
    r"""Replace \b with ASCII lookarounds; its handling of accented letters varies by Java version.

    A \b at the end of an alternative is treated as a word end, and any other as a word start.
    """
    with_word_ends = re.sub(r"\\b(?=[|)]|$)", r"(?!\\w)", pattern)
    return with_word_ends.replace(r"\b", r"(?<!\w)")


def build_phrase_pattern(*phrases: str) -> str:
    """Build a regex that matches any of the phrases literally."""
    return "|".join(re.escape(phrase) for phrase in phrases)


def case_when(
    cases: Iterable[tuple[str, Column]], default: Column | str | None = None
) -> Column:
    """Return the label of the first true condition, or `default` if none is true."""
    (label, condition), *remaining_cases = cases
    case_expr = when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr if default is None else case_expr.otherwise(default)


def first_match(
    text: ColumnOrName, rules: Rules, default: Column | str | None = None
) -> Column:
    """Return the label of the first rule whose pattern occurs in the lowercased text."""
    return case_when(_build_rule_conditions(text, rules), default)


def all_matches(text: ColumnOrName, rules: Rules) -> Column:
    """Return an array of labels for all rules whose pattern occurs in the lowercased text."""
    labels = [
        when(condition, label)
        for label, condition in _build_rule_conditions(text, rules)
    ]
    return array_compact(array(*labels))


def bucketize(
    value: ColumnOrName, upper_bounds: Mapping[str, float], top: str
) -> Column:
    """Return the first label whose upper bound exceeds the value, else `top`; preserve nulls."""
    value_col = col(value) if isinstance(value, str) else value
    cases = [(label, value_col < bound) for label, bound in upper_bounds.items()]
    return case_when([*cases, (top, value_col.isNotNull())])


def canonical_name(text: ColumnOrName, aliases: Mapping[str, Sequence[str]]) -> Column:
    """Map aliases to canonical names and title-case other values; null for placeholders."""
    alias_to_name = {
        alias.lower(): name for name, variants in aliases.items() for alias in variants
    }
    mapped_name = try_element_at(literal_map(alias_to_name), fold(text))
    return when(
        has_meaningful_value(text),
        coalesce(mapped_name, unless_tidy(text, title_case(trim(text)))),
    )


def to_sql_literals(values: Iterable[str]) -> str:
    """Format values as a comma-separated list of escaped SQL string literals."""
    escaped = (
        json.dumps(value, ensure_ascii=False)[1:-1].replace("'", r"\'")
        for value in values
    )
    return ", ".join(f"'{value}'" for value in escaped)


def literal_map(entries: Mapping[str, str]) -> Column:
    """Build a literal map column from a Python mapping."""
    return expr(
        f"map({to_sql_literals(part for entry in entries.items() for part in entry)})"
    )


def _build_rule_conditions(
    text: ColumnOrName, rules: Rules
) -> list[tuple[str, Column]]:
    lowercase_text = lower(text)
    return [
        (label, matches(lowercase_text, to_ascii_word_boundaries(pattern)))
        for label, pattern in rules
    ]
