"""Strict parsing of numbers, booleans and monetary amounts from strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    regexp_extract,
    replace,
    try_divide,
    try_multiply,
    when,
)

from kinfold.functions import ColumnOrName
from kinfold.functions.text import extract, fold

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

LAKH = 100_000
CRORE = 10_000_000

_UNSIGNED_NUMBER_PATTERN = r"\d++(?:\.\d++)?"
_AMOUNT_WITH_UNIT_PATTERN = (
    rf"(?<!\d)({_UNSIGNED_NUMBER_PATTERN}) *(crores?|cr|lakhs?)(?!\w)"
)


def amount(text: ColumnOrName) -> Column:
    """Parse a decimal, rounding half up to two places; null for commas, exponents or words."""
    return extract(text, rf"\A([+-]?{_UNSIGNED_NUMBER_PATTERN})\z").try_cast(
        AMOUNT_TYPE
    )


def integer(text: ColumnOrName) -> Column:
    """Parse an integer; null for other input, such as 12.0 or 11-50."""
    return extract(text, r"\A([+-]?\d+)\z").try_cast("bigint")


def whole_part(text: ColumnOrName) -> Column:
    """Parse a plain decimal and truncate it to an integer."""
    return extract(text, r"\A([+-]?\d+)(\.\d+)?\z").try_cast("bigint")


def boolean(text: ColumnOrName) -> Column:
    """Parse "true" or "false" case-insensitively; null for other values, such as yes or 1."""
    return extract(text, r"(?i)\A(true|false)\z").cast("boolean")


def rupees(text: ColumnOrName) -> Column:
    """Free-text money in rupees: "1.2 Crore (Seed)", "80 lakhs" or a bare number."""
    cleaned = fold(replace(text, lit(","), lit("")))
    unit = regexp_extract(cleaned, _AMOUNT_WITH_UNIT_PATTERN, 2)
    multiplier = when(unit.startswith("cr"), CRORE).otherwise(LAKH)
    scaled_amount = try_multiply(
        extract(cleaned, _AMOUNT_WITH_UNIT_PATTERN).try_cast("decimal(38,16)"),
        multiplier,
    )
    unitless_amount = extract(cleaned, rf"\A({_UNSIGNED_NUMBER_PATTERN})\z")
    return coalesce(
        scaled_amount.try_cast(TOTAL_TYPE), unitless_amount.try_cast(TOTAL_TYPE)
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Compute a percentage as a double; null if the denominator is 0."""
    return try_divide(try_multiply(lit(100.0), numerator), denominator)


def growth_percent(current: Column, previous: Column) -> Column:
    """Compute the percentage change; null if the previous value is 0 or null."""
    return percent(current.cast("double") - previous, previous)


def sum_amounts(amount_col: str, where: str = "true") -> Column:
    """Sum a monetary column over rows matching the `where` predicate, defaulting to 0."""
    return expr(
        f"CAST(coalesce(sum({amount_col}) FILTER (WHERE {where}), 0) AS {TOTAL_TYPE})"
    )


def round_to_rupees(amount_col: ColumnOrName) -> Column:
    """Round an amount half up to whole rupees for reporting."""
    return F.round(amount_col).cast("decimal(28,0)")
