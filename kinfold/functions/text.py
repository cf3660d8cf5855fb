"""Column functions for trimming, cleaning and case-normalizing user-entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    initcap,
    lit,
    lower,
    regexp_extract,
    regexp_like,
    regexp_replace,
    when,
)

from kinfold.functions import ColumnOrName

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholder values that users enter to bypass a required field.
PLACEHOLDERS = (
    "undefined",
    "na",
    "n/a",
    "null",
    "none",
    "nan",
    "test",
    "testing",
    "tbd",
    "xxx",
    "asdf",
    "abc",
    "not applicable",
    "other",
    "others",
    "-",
    "--",
    ".",
    "...",
    "?",
)

# Strings that export scripts write for null values.
EXPORTED_NULLS = ("", "None", "nan")

_WORD_BREAK_PATTERN = r"([\p{IsWhite_Space}[\p{Punct}&&[^']]])"
_TITLE_CASE_PATTERN = r"\A[A-Z][a-z]*+(?: [A-Z][a-z]*+)*+\z"


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's built-in trim only strips spaces."""
    return btrim(text, lit(WHITE_SPACE))


def fold(text: ColumnOrName) -> Column:
    """Trim and lowercase the text, to normalize emails and names for comparison."""
    return lower(trim(text))


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, r"\p{IsWhite_Space}+", " ")


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the regex matches anywhere in the text, or null for null input."""
    return regexp_like(text, lit(pattern))


def null_if_in(text: ColumnOrName, *null_values: str) -> Column:
    """Return the text, or null if it exactly matches one of `null_values`."""
    column = col(text) if isinstance(text, str) else text
    return when(~column.isin(*null_values), column)


def extract(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first regex match, or return null if there is no match."""
    return when(matches(text, pattern), regexp_extract(text, pattern, group))


def has_meaningful_value(text: ColumnOrName, *extra_placeholders: str) -> Column:
    """Return whether the text is neither blank nor a placeholder."""
    return ~fold(text).isin("", *PLACEHOLDERS, *extra_placeholders)


def scrub(text: ColumnOrName) -> Column:
    """Return the trimmed text, or null if it is blank or a placeholder."""
    return when(has_meaningful_value(text), trim(text))


def title_case(text: ColumnOrName) -> Column:
    """Convert to title case, splitting on whitespace and ASCII punctuation except apostrophes.

    Spark's initcap only splits on spaces, so a temporary space is inserted after each delimiter.
    """
    padded_text = regexp_replace(text, _WORD_BREAK_PATTERN, "$1 ")
    return regexp_replace(initcap(padded_text), _WORD_BREAK_PATTERN + " ", "$1")


def unless_tidy(text: ColumnOrName, tidied: Column) -> Column:
    """Return `text` if it contains only single-spaced, title-case words, otherwise `tidied`.

    This is a fast path: trimming, collapsing whitespace and title-casing would leave such text
    unchanged, and a single regex check is cheaper.
    """
    column = col(text) if isinstance(text, str) else text
    return when(matches(text, _TITLE_CASE_PATTERN), column).otherwise(tidied)
