"""Derive event attributes from free-text event, form and ticket names."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, concat, lit, lower, when

from kinfold.functions import ColumnOrName
from kinfold.functions.rules import Rules, to_ascii_word_boundaries, first_match
from kinfold.functions.text import extract

# Recurring event series. Tickets named only by their tier belong to the Retail Summit.
FRANCHISE_RULES: Rules = (
    ("Academy", r"academy"),
    ("Retail Summit", r"retail summit"),
    ("Robotics Summit", r"robotics"),
    ("Fintech Summit", r"fintech"),
    ("Launchpad", r"launchpad"),
    ("AI Workshop", r"ai workshop"),
    ("Startup Programs", r"startup spotlight"),
    ("Webinars", r"webinar"),
    ("Retail Summit", r"^(select|enabler|investor|all access|growth)\b"),
    ("Other Summits", r"summit"),
)

# Event formats. Programs run in cohorts rather than on a specific date.
FORMAT_RULES: Rules = (
    ("workshop", r"\bworkshop\b"),
    ("webinar", r"\bwebinar\b"),
    ("retreat", r"\bretreat\b"),
    ("conclave", r"\bconclave\b"),
    ("program", r"\b(submissions?|application|spotlight|program)\b|launchpad"),
    ("summit", r"\bsummit\b"),
)

# The form submitter's role in the event.
ROLE_RULES: Rules = (
    ("sponsor", r"\bsponsor\b"),
    ("speaker", r"\bspeaker\b"),
    ("applicant", r"\b(application|submissions?)\b|onboarding form"),
    ("attendee", r"\bagenda\b"),
)

# Ticket tiers in descending order of value.
PASS_TIER_RULES: Rules = (
    ("All Access", r"all[ _-]?access"),
    ("Growth", r"\bgrowth\b"),
    ("Live", r"\blive\b"),
    ("Select", r"\bselect\b"),
    ("Enabler", r"\benabler\b"),
    ("Investor", r"\binvestor\b"),
)
RANKED_TIERS = tuple(tier for tier, _ in PASS_TIER_RULES if tier != "Investor")


def franchise(name: ColumnOrName) -> Column:
    """Map a name to its recurring event series."""
    return first_match(name, FRANCHISE_RULES, default="Other Events")


def event_format(name: ColumnOrName) -> Column:
    """Classify the event format, such as workshop, summit or program."""
    return first_match(name, FORMAT_RULES, default="event")


def event_role(name: ColumnOrName) -> Column:
    """Infer the submitter's event role from the form name."""
    return first_match(name, ROLE_RULES, default="registrant")


def pass_tier(name: ColumnOrName) -> Column:
    """Extract the ticket tier from a name; null if absent."""
    return first_match(name, PASS_TIER_RULES)


def pass_rank(tier: ColumnOrName) -> Column:
    """Rank a tier by value, with 1 the highest. Investor passes and untiered tickets rank last."""
    rank = array_position(lit(list(RANKED_TIERS)), coalesce(tier, lit("")))
    return when(rank > 0, rank).otherwise(len(RANKED_TIERS) + 1)


def edition(name: ColumnOrName) -> Column:
    """Extract the year, version, ordinal or season from a name; null if absent."""
    lowercase_name = lower(name)
    return coalesce(
        extract(lowercase_name, to_ascii_word_boundaries(r"\b(20\d\d)\b")),
        extract(lowercase_name, to_ascii_word_boundaries(r"\b(\d+\.\d+)\b")),
        extract(lowercase_name, r"(\d+)(?:st|nd|rd|th) edition"),
        concat(lit("Season "), season_number(name)),
    )


def season_number(name: ColumnOrName) -> Column:
    """Extract the digits after "season " from a name; null if absent."""
    return extract(lower(name), r"season (\d+)")
