"""Contact and company search. User input is always treated as a literal, never parsed as SQL."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lower

from kinfold.functions import ColumnOrName
from kinfold.models.companies import TAG_FLAGS
from kinfold.operators.ranking import top_rows

MIN_SEARCH_TERM_LENGTH = 3


@dataclass(frozen=True)
class LeadFilter:
    """Contact filters, combined with AND. Unset filters are ignored."""

    min_score: float | None = None
    min_sources: int | None = None
    sector: str | None = None
    city: str | None = None
    has_orders: bool = False
    reachable: bool = False
    at_unicorn: bool = False
    premier_alumni: bool = False

    def apply(self, contact_360: DataFrame) -> DataFrame:
        """Return the contacts that match all filters."""
        return _apply_filters(
            contact_360,
            _min_value_filter("combined_score", self.min_score),
            _min_value_filter("source_count", self.min_sources),
            _contains_filter("company_sectors", self.sector),
            _contains_filter("city", self.city),
            col("total_orders") > 0 if self.has_orders else None,
            col("email_reachability") == "reachable" if self.reachable else None,
            col("company_is_unicorn") if self.at_unicorn else None,
            col("is_premier_alumni") if self.premier_alumni else None,
        )


@dataclass(frozen=True)
class CompanyFilter:
    """Company filters, combined with AND. `tag` is an editorial tag, e.g. Unicorn."""

    sector: str | None = None
    min_funding_usd: int | None = None
    tag: str | None = None

    def apply(self, company_360: DataFrame) -> DataFrame:
        """Return the companies that match all filters."""
        flag_by_tag = {tag: flag for flag, tag in TAG_FLAGS.items()}
        if self.tag is not None and self.tag not in flag_by_tag:
            raise ValueError(
                f"unknown tag {self.tag!r}; choose from {', '.join(flag_by_tag)}"
            )
        return _apply_filters(
            company_360,
            _contains_filter("sectors", self.sector),
            _min_value_filter("total_funding_usd", self.min_funding_usd),
            col(flag_by_tag[self.tag]) if self.tag else None,
        )


def get_top_leads(matches: DataFrame, count: int = 1000) -> DataFrame:
    """Return the top `count` matches by score, adding `lead_rank` and `total_matches`."""
    return _get_top_rows_with_total(
        matches, [desc("combined_score"), "email"], count, "lead_rank"
    )


def get_top_funded_companies(matches: DataFrame, count: int = 500) -> DataFrame:
    """Return the top `count` matches by funding, adding `funding_rank` and `total_matches`."""
    order = [desc("total_funding_usd"), "company_key"]
    return _get_top_rows_with_total(matches, order, count, "funding_rank")


def summarize_leads(leads: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate lead count, leads with a phone number, mean score and revenue per group."""
    return leads.groupBy(*group_columns).agg(
        F.count("*").alias("leads"),
        F.count("phone").alias("with_phone"),
        avg("combined_score").alias("mean_score"),
        F.sum("total_revenue").alias("revenue"),
    )


def find_contacts(contact_360: DataFrame, term: str, count: int = 50) -> DataFrame:
    """Return the top contacts whose email, name or company contains `term`, ranked by score."""
    email_match, name_match, company_match = (
        _contains_filter(c, term) for c in ("email", "full_name", "company_name")
    )
    matches = contact_360.filter(
        (email_match | name_match | company_match)
        & (len(term) >= MIN_SEARCH_TERM_LENGTH)
    )
    return top_rows(matches, [desc("combined_score"), "email"], count, "match_rank")


def _get_top_rows_with_total(
    matches: DataFrame, order: Sequence[ColumnOrName], count: int, rank_column: str
) -> DataFrame:
    total = matches.agg(F.count("*")).scalar()
    return top_rows(matches, order, count, rank_column).withColumn(
        "total_matches", total
    )


def _apply_filters(df: DataFrame, *conditions: Column | None) -> DataFrame:
    active_conditions = (condition for condition in conditions if condition is not None)
    return reduce(lambda acc, condition: acc.filter(condition), active_conditions, df)


def _min_value_filter(column: str, min_value: float | None) -> Column | None:
    return None if min_value is None else col(column) >= min_value


def _contains_filter(column: str, substring: str | None) -> Column | None:
    return None if substring is None else lower(column).contains(substring.lower())
