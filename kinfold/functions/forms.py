"""Classify forms by name and map form fields to canonical contact fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    regexp_replace,
    upper,
    when,
)

from kinfold.functions import ColumnOrName, events
from kinfold.functions.places import CITY_ALIASES
from kinfold.functions.rules import (
    Rules,
    build_phrase_pattern,
    to_ascii_word_boundaries,
    first_match,
    case_when,
)
from kinfold.functions.text import extract, collapse_whitespace, trim

# Form categories and the keywords that identify them in a form name.
CATEGORY_RULES: Rules = (
    ("Test", build_phrase_pattern("test")),
    ("Newsletter", build_phrase_pattern("newsletter", "optin", "manage subscription")),
    ("Launchpad", build_phrase_pattern("launchpad")),
    ("AI Workshop", build_phrase_pattern("ai workshop")),
    ("Summit", build_phrase_pattern("summit", "retreat")),
    (
        "Report Download",
        build_phrase_pattern("report", "download", "state of", "unicorn"),
    ),
    ("Webinar", build_phrase_pattern("webinar")),
    ("Giveaway", build_phrase_pattern("giveaway", "ebook")),
    ("Startup Program", build_phrase_pattern("startup spotlight")),
    ("Contact", build_phrase_pattern("get in touch", "contact form")),
    ("Survey", build_phrase_pattern("survey")),
)

# Keywords in a form name that indicate its purpose or placement.
FORM_PURPOSES = (
    "Manage",
    "Popup",
    "Footer",
    "Optin",
    "Signup",
    "Agenda",
    "Sponsor",
    "Speaker",
    "Guest List",
    "Waitlist",
    "Onboarding",
    "Feedback",
    "Application",
    "Submission",
    "Conclave",
    "Retreat",
    "Ebook",
)
# Forms in these categories default to "Registration" when no purpose keyword matches.
REGISTRATION_CATEGORIES = ("Launchpad", "AI Workshop", "Summit", "Webinar")

# Stop words, reporting periods and punctuation to strip from a report title to get its topic.
_REPORT_STOPWORD_PATTERN = r"(?i)\b(download|state of|report|study|outlook|almanac|h[12]|q[1-4]|20\d\d)\b|[:()]| - "

# Newsletters with dedicated signup forms.
NEWSLETTER_EDITIONS = ("Daily", "Weekly", "InDepth", "Markets", "Lead Magnet")


def category(form_name: ColumnOrName) -> Column:
    """Classify a form into a category, such as Newsletter, Summit or Report Download."""
    return first_match(form_name, CATEGORY_RULES, default="Other")


def subcategory(form_name: ColumnOrName, form_category: Column) -> Column:
    """Return the topic for report downloads and the purpose for other forms; null if unknown.

    The topic is the title with reporting periods and stop words such as "study" removed, so new
    reports need no new rules and all editions of a report share one subcategory.
    """
    topic = trim(
        collapse_whitespace(regexp_replace(form_name, _REPORT_STOPWORD_PATTERN, " "))
    )
    report_label = concat(nullif(topic, lit("")), lit(" Report"))
    default_purpose = when(form_category.isin(*REGISTRATION_CATEGORIES), "Registration")
    purpose = coalesce(_find_first_keyword(form_name, FORM_PURPOSES), default_purpose)
    return when(form_category == "Report Download", report_label).otherwise(purpose)


def edition(form_name: ColumnOrName, form_category: Column) -> Column:
    """Extract a form's edition: a reporting period, event edition, host city or newsletter."""
    period = extract(
        upper(form_name), to_ascii_word_boundaries(r"\b((?:H[12]|Q[1-4]) 20\d\d)\b")
    )
    return coalesce(
        period,
        events.edition(form_name),
        _find_first_keyword(form_name, tuple(CITY_ALIASES)),
        when(
            form_category == "Newsletter",
            _find_first_keyword(form_name, NEWSLETTER_EDITIONS),
        ),
    )


def canonical_field(
    field_id: Column, field_type: Column, is_input: Column, label: Column
) -> Column:
    """Map a form field to its canonical contact field name; null if unmapped.

    `is_input` marks a subfield of a composite name or address field, identified by its ID suffix.
    """

    def is_top_level_field(expected_type: str) -> Column:
        return ~is_input & (field_type == expected_type)

    def is_subfield(expected_type: str, id_suffix: str) -> Column:
        return is_input & (field_type == expected_type) & field_id.endswith(id_suffix)

    return case_when(
        [
            ("email", is_top_level_field("email") | label.rlike("e-?mail")),
            ("first_name", is_subfield("name", ".3") | label.rlike("^first name")),
            (
                "last_name",
                is_subfield("name", ".6") | label.rlike("^(last name|surname)"),
            ),
            (
                "full_name",
                is_top_level_field("name")
                | label.isin("name", "full name", "your name"),
            ),
            ("phone", is_top_level_field("phone") | label.rlike("phone|mobile")),
            (
                "company_name",
                label.rlike("^(company|organisation|startup|where do you work)"),
            ),
            ("designation", label.rlike("^(designation|job title|role)")),
            ("seniority", label.rlike("^(seniority|level)")),
            ("linkedin_url", label.rlike("linkedin")),
            ("city", is_subfield("address", ".3")),
            ("state", is_subfield("address", ".4")),
            ("country", is_subfield("address", ".6")),
            ("city", label.rlike("^(city|location)")),
            ("industry", label.rlike("^(industry|sector)")),
            ("lead_source", label.rlike(r"^source\z|utm|you hear")),
        ]
    )


def _find_first_keyword(text: ColumnOrName, keywords: tuple[str, ...]) -> Column:
    return first_match(
        text, [(keyword, rf"\b{keyword.lower()}\b") for keyword in keywords]
    )
