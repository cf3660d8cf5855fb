"""Normalize company names and URLs, and assign revenue and headcount bands."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lower, regexp_extract, regexp_replace, when

from kinfold.functions import ColumnOrName
from kinfold.functions.numbers import CRORE
from kinfold.functions.rules import build_phrase_pattern, bucketize
from kinfold.functions.text import (
    fold,
    has_meaningful_value,
    matches,
    collapse_whitespace,
    trim,
)

# Placeholder values in the "company" field, such as job titles or employment statuses.
COMPANY_PLACEHOLDERS = (
    "source",
    "student",
    "self",
    "self employed",
    "freelancer",
    "unemployed",
    "founder",
    "ceo",
    "xyz",
    "startup",
    "retired",
)

# Exclusive upper bounds of the company segmentation bands.
REVENUE_BANDS = {
    "<1Cr": CRORE,
    "1-10Cr": 10 * CRORE,
    "10-100Cr": 100 * CRORE,
    "100-1000Cr": 1000 * CRORE,
}
HEADCOUNT_BANDS = {"1-10": 11, "11-50": 51, "51-200": 201, "201-1000": 1001}

_LEGAL_SUFFIX_PATTERN = r"[ ,]+(pvt\.? ltd\.?|private limited|llp)\z"


def company_name(text: ColumnOrName) -> Column:
    """Trim a company name; null for placeholders, emails, URLs and lengths outside 3-120."""
    is_email_or_url = matches(
        lower(text), build_phrase_pattern("@", "http://", "https://", "www.")
    )
    is_plausible = has_meaningful_value(text, *COMPANY_PLACEHOLDERS) & length(
        trim(text)
    ).between(3, 120)
    return when(is_plausible & ~is_email_or_url, trim(text))


def name_stem(name: ColumnOrName) -> Column:
    """Lowercase a company name, collapse whitespace and strip the legal suffix."""
    return regexp_replace(collapse_whitespace(fold(name)), _LEGAL_SUFFIX_PATTERN, "")


def strip_url_scheme(website: ColumnOrName) -> Column:
    """Remove http:// or https:// from a URL for display."""
    return regexp_replace(website, "https?://", "")


def host(website: ColumnOrName) -> Column:
    """Extract the URL host without the www prefix, for matching against email domains."""
    return regexp_extract(fold(website), r"\A(?:https?://)?(?:www\.)?([^/]*)", 1)


def revenue_band(revenue: ColumnOrName) -> Column:
    """Bucket annual revenue in rupees into bands labeled in crores."""
    return bucketize(revenue, REVENUE_BANDS, top="1000Cr+")


def headcount_band(headcount: Column) -> Column:
    """Bucket a headcount into a size band; null if it is below 1."""
    return when(headcount >= 1, bucketize(headcount, HEADCOUNT_BANDS, top="1000+"))
