"""Date and timestamp functions. Dates and timestamps without a time zone are treated as UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    month,
    quarter,
    regexp_replace,
    timestamp_millis,
    trunc,
    unix_seconds,
    when,
    year,
)

from kinfold.functions import ColumnOrName
from kinfold.functions.text import extract

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
ISO_8601_PATTERN = (
    DATE_PATTERN + r"(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?"
)

_SECONDS_PER_DAY = 86_400
_MILLIS_AT_YEAR_10000 = 253_402_300_800_000


def iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict yyyy-MM-dd format; null if invalid."""
    return extract(text, rf"\A({DATE_PATTERN})\z").try_cast("date")


def parse_iso_timestamp(text: ColumnOrName, pattern: str = ISO_8601_PATTERN) -> Column:
    """Parse an ISO 8601 timestamp; null if invalid. `pattern` restricts the accepted formats."""
    validated = extract(text, rf"\A({pattern})\z")
    with_time = regexp_replace(validated, r"\A.{10}\z", "$0T00:00")
    with_seconds = regexp_replace(with_time, r"\A.{16}(?!:)", "$0:00")
    with_timezone = regexp_replace(with_seconds, r"\A.{19}(\.\d+)?\z", "$0Z")
    return with_timezone.try_cast("timestamp")


def api_timestamp(text: ColumnOrName) -> Column:
    """Parse an API timestamp in epoch milliseconds or ISO 8601 format; null if invalid."""
    millis = extract(text, r"\A(\d+)\z").try_cast("bigint")
    from_epoch = timestamp_millis(when(millis < _MILLIS_AT_YEAR_10000, millis))
    return coalesce(from_epoch, parse_iso_timestamp(text))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to its yyyyMMdd integer key in the date dimension."""
    return year(day).cast("bigint") * 10_000 + month(day) * 100 + F.day(day)


def utc_month(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return trunc(utc_date(timestamp), "month")


def month_index(day: ColumnOrName) -> Column:
    """Return months since year 0, so subtracting two indexes counts month boundaries crossed."""
    return year(day) * 12 + month(day) - 1


def fiscal_year(day: ColumnOrName) -> Column:
    """Return the starting year of the date's April-to-March fiscal year."""
    return year(add_months(day, -3))


def fiscal_quarter(day: ColumnOrName) -> Column:
    """Return the fiscal quarter, from Q1 (April to June) to Q4 (January to March)."""
    return concat(lit("Q"), quarter(add_months(day, -3)).cast("string"))
