"""Normalize and validate the names, emails, phones and profile URLs used to match contacts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    endswith,
    length,
    lit,
    lower,
    regexp_replace,
    substring_index,
    when,
)

from kinfold.functions import ColumnOrName
from kinfold.functions.rules import build_phrase_pattern
from kinfold.functions.text import (
    extract,
    has_meaningful_value,
    matches,
    collapse_whitespace,
    title_case,
    trim,
    unless_tidy,
)

STAFF_DOMAIN = "@ourdesk.invalid"
PROFILE_PATH = "linkedin.invalid/in/"

# Substrings that identify test or disposable email addresses.
DISPOSABLE_EMAIL_KEYWORDS = ("test", "example", "sample", "mailinator")

# Common placeholder phone numbers.
FAKE_PHONES = (
    "+919999999999",
    "+919999988888",
    "+919999999990",
    "+919999999991",
    "+919999999998",
    "+919999900000",
    "+919999911111",
    "+919999990000",
)

_VALID_EMAIL_PATTERN = r"\A[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}\z"
_MIN_SLUG_LENGTH = 3


def person_name(text: ColumnOrName) -> Column:
    """Normalize a first or last name to title case with single spaces; null for placeholders."""
    return when(
        has_meaningful_value(text),
        unless_tidy(text, title_case(collapse_whitespace(trim(text)))),
    )


def is_valid_email(email: ColumnOrName) -> Column:
    """Check whether a trimmed, lowercased email is well formed."""
    return matches(email, _VALID_EMAIL_PATTERN)


def is_real_email(email: ColumnOrName) -> Column:
    """Check whether a trimmed, lowercased email is valid and not a test or disposable address."""
    return is_valid_email(email) & ~matches(
        email, build_phrase_pattern(*DISPOSABLE_EMAIL_KEYWORDS)
    )


def is_staff_email(email: ColumnOrName) -> Column:
    """Check whether an email belongs to the publisher's staff domain; false for null."""
    return endswith(email, lit(STAFF_DOMAIN)).eqNullSafe(True)


def email_domain(email: ColumnOrName) -> Column:
    """Extract the domain from an email address."""
    return substring_index(email, "@", -1)


def mobile_number(text: ColumnOrName, *, leading_zeros: bool = True) -> Column:
    """Normalize an Indian mobile number to E.164 (+91 and ten digits); null if invalid.

    Numbers with a trunk prefix are rejected when `leading_zeros` is False.
    """
    digits = regexp_replace(text, r"[\s().+-]", "")
    trunk_prefix = "0*" if leading_zeros else ""
    return concat(
        lit("+91"), extract(digits, rf"\A{trunk_prefix}(?:91)?([6-9]\d{{9}})\z")
    )


def is_fake_phone(phone: Column) -> Column:
    """Check whether a normalized phone number is a known placeholder; false for null."""
    return phone.isin(*FAKE_PHONES).eqNullSafe(True)


def has_profile_link(text: ColumnOrName) -> Column:
    """Check whether the text contains a personal profile URL."""
    return contains(lower(text), lit(PROFILE_PATH))


def profile_slug(link: ColumnOrName) -> Column:
    """Extract the slug from a profile URL; null for other URLs so they never match each other."""
    return extract(lower(link), build_phrase_pattern(PROFILE_PATH) + "([a-z0-9_%.-]+)")


def usable_slug(link: ColumnOrName) -> Column:
    """Extract the slug from a profile URL; null if it is too short to identify a person."""
    slug = profile_slug(link)
    return when(length(slug) >= _MIN_SLUG_LENGTH, slug)
