"""Derive product attributes from order line item names."""

from pyspark.sql import Column

from kinfold.functions import ColumnOrName
from kinfold.functions.rules import Rules, build_phrase_pattern, first_match

# Canonical names of products sold under multiple line item names.
PRODUCTS = (
    "Reader Plus",
    "Insight Pro",
    "Membership Addon",
    "Contact Addon",
    "Credit Topup",
)

# Phrases that identify a line item as an event ticket.
TICKET_PHRASES = (
    "summit",
    "all access",
    "select pass",
    "growth pass",
    "enabler pass",
    "investor pass",
)

# Product types and the keywords that identify them in a line item name.
PRODUCT_TYPE_RULES: Rules = (
    ("membership", build_phrase_pattern("reader plus", "insight pro")),
    ("addon", build_phrase_pattern("addon", "topup")),
    ("event", build_phrase_pattern(*TICKET_PHRASES)),
    ("test", build_phrase_pattern("test")),
)

# Plan durations and the keywords that identify them in a line item name.
DURATION_RULES: Rules = (
    ("3 Year", build_phrase_pattern("3 year")),
    ("2 Year", build_phrase_pattern("2 year")),
    ("Annual", build_phrase_pattern("yearly", "annual")),
    ("Quarterly", build_phrase_pattern("quarterly")),
    ("Monthly", build_phrase_pattern("monthly")),
    ("Trial", build_phrase_pattern("trial", "free")),
)

# Duration of each paid plan in calendar months.
PLAN_MONTHS = {"Monthly": 1, "Quarterly": 3, "Annual": 12, "2 Year": 24, "3 Year": 36}


def product_name(line_name: Column) -> Column:
    """Return the canonical product name, falling back to the line item name."""
    rules = [(product, build_phrase_pattern(product.lower())) for product in PRODUCTS]
    return first_match(line_name, rules, default=line_name)


def product_type(line_name: ColumnOrName) -> Column:
    """Classify a line item as membership, addon, event, test or other."""
    return first_match(line_name, PRODUCT_TYPE_RULES, default="other")


def ticket_type(line_name: ColumnOrName) -> Column:
    """Classify a line item as event or other, for sources that never sold memberships."""
    return first_match(
        line_name, [("event", build_phrase_pattern(*TICKET_PHRASES))], default="other"
    )


def membership_duration(line_name: ColumnOrName) -> Column:
    """Extract the plan duration from a line item name; null if absent."""
    return first_match(line_name, DURATION_RULES)
