"""Canonical names for cities, states and countries."""

from pyspark.sql import Column

from kinfold.functions import ColumnOrName
from kinfold.functions.rules import canonical_name

# Canonical names mapped to their aliases: former names, misspellings and codes.
CITY_ALIASES = {
    "Bengaluru": ("Bangalore", "Banglore", "BLR"),
    "Mumbai": ("Bombay",),
    "Kolkata": ("Calcutta",),
    "Chennai": ("Madras",),
    "Gurugram": ("Gurgaon", "GGN"),
    "Pune": ("Poona",),
    "Vadodara": ("Baroda",),
    "Kochi": ("Cochin",),
    "Delhi": ("DEL",),
    "Hyderabad": ("HYD",),
}
STATE_ALIASES = {
    "Karnataka": ("KA",),
    "Maharashtra": ("MH",),
    "Delhi": ("DL", "NCR", "New Delhi"),
    "Haryana": ("HR",),
    "Telangana": ("TS", "TG"),
    "Tamil Nadu": ("TN",),
    "Uttar Pradesh": ("UP",),
    "West Bengal": ("WB",),
    "Gujarat": ("GJ",),
    "Kerala": ("KL",),
}
COUNTRY_ALIASES = {
    "India": ("IN", "IND"),
    "United States": ("US", "USA"),
    "United Kingdom": ("GB", "UK"),
    "United Arab Emirates": ("AE", "UAE"),
    "Singapore": ("SG",),
    "Germany": ("DE",),
}


def city(text: ColumnOrName) -> Column:
    """Normalize a city to its current name."""
    return canonical_name(text, CITY_ALIASES)


def state(text: ColumnOrName) -> Column:
    """Normalize a state to its full name."""
    return canonical_name(text, STATE_ALIASES)


def country(text: ColumnOrName) -> Column:
    """Normalize a country to its full name."""
    return canonical_name(text, COUNTRY_ALIASES)
