"""Normalize job titles, seniority levels, job functions and employer types."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    try_element_at,
    when,
)

from kinfold.functions import ColumnOrName
from kinfold.functions.rules import (
    Rules,
    build_phrase_pattern,
    first_match,
    literal_map,
)
from kinfold.functions.text import (
    has_meaningful_value,
    matches,
    collapse_whitespace,
    title_case,
    trim,
)

# Seniority buckets in precedence order: "vice president" is C-Suite, "senior manager" is Senior.
SENIORITY_RULES: Rules = (
    ("Founder", r"founder|owner|promoter"),
    (
        "C-Suite",
        r"\b(ceo|cfo|cto|coo|cmo|cpo|chro|cxos?)\b|chief|president\b|(top|senior)[ _-]?management",
    ),
    ("VP/Director", r"\b(vp|gm)\b|director|general manager|head of"),
    ("Senior", r"(senior|sr\.?) manager"),
    ("Manager", r"manager|middle[ _-]?management"),
    ("Associate", r"analyst|associate"),
    ("Junior", r"junior|trainee|entry[ _-]?level"),
    ("Intern", r"intern\b|internship"),
    ("Student", r"student"),
    ("Investor", r"investor|venture|angel"),
    ("Partner", r"\bpartner\b"),
    ("Researcher", r"researcher|professor"),
    ("Consultant", r"consultant|advisor"),
    ("Government", r"government|policy[ _-]?maker"),
    ("Startup Enthusiast", r"enthusiast"),
)

# Job functions, ordered from most to least specific.
JOB_FUNCTION_RULES: Rules = (
    ("Engineering", r"engineering|engineer\b|software|developer"),
    ("Product", r"product\b"),
    ("Design", r"design\b|\bu[xi]\b"),
    ("Data", r"\b(data|ai|ml)\b|analytics"),
    ("Marketing", r"marketing|growth|brand"),
    ("Sales & BD", r"sales|business[ _]development"),
    ("Finance & Accounting", r"finance|accounting"),
    ("HR", r"human resources|\bhr\b|talent|people"),
    ("Legal & Compliance", r"legal|compliance"),
    ("Consulting", r"consult"),
    ("Research", r"research"),
    ("Founders Office", r"founder.?s? office|chief of staff"),
    ("R&D", r"\br&d\b"),
    ("Operations", r"operations|\bops\b|management"),
)

# Canonical job titles; each pattern must match the entire title.
STANDARD_TITLES: Rules = (
    ("Co-Founder & CEO", r"co[ -]?founder( & ?| and )ceo"),
    ("Co-Founder", r"co[ -]?founder"),
    ("Founder & CEO", r"founder( & ?| and |/)ceo"),
    ("CEO", r"chief executive officer"),
    ("CFO", r"chief financial officer"),
    ("CTO", r"chief technology officer"),
    ("COO", r"chief operating officer"),
    ("CMO", r"chief marketing officer"),
    ("CPO", r"chief product officer"),
    ("CHRO", r"chief people officer"),
)

# Values in the "job title" field that are treated as missing.
TITLE_PLACEHOLDERS = (
    "student",
    "self",
    "self employed",
    "self-employed",
    "unemployed",
    "homemaker",
    "housewife",
    "retired",
)

# Acronyms that keep this casing in job titles.
ACRONYMS = (
    "CEO",
    "CTO",
    "CFO",
    "COO",
    "CMO",
    "VP",
    "AVP",
    "SVP",
    "MD",
    "GM",
    "HR",
    "IT",
    "AI",
    "ML",
    "UX",
    "UI",
    "SaaS",
    "B2B",
)

# Employer types that are pluralized on the signup form.
EMPLOYER_TYPES = (
    "Early Stage Startup",
    "Growth Stage Startup",
    "Late Stage Startup",
    "Listed Startup",
    "Indian Corporate",
    "Investor",
)


def seniority(*texts: ColumnOrName) -> Column:
    """Return the seniority bucket of the first input that matches a rule.

    Values in square brackets are unresolved form template variables and are ignored.
    """
    return coalesce(
        *[
            when(
                ~matches(trim(text), r"(?s)\A\[.*\]\z"),
                first_match(text, SENIORITY_RULES),
            )
            for text in texts
        ]
    )


def job_function(text: ColumnOrName) -> Column:
    """Map free text to a job function, falling back to the title-cased input."""
    fallback = title_case(regexp_replace(trim(text), "[_-]+", " "))
    return when(
        has_meaningful_value(text),
        first_match(text, JOB_FUNCTION_RULES, default=fallback),
    )


def designation(text: ColumnOrName) -> Column:
    """Normalize a job title; null for placeholders and values shorter than three characters."""
    title = trim(text)
    anchored_rules = [
        (label, rf"\A(?:{pattern})\z") for label, pattern in STANDARD_TITLES
    ]
    is_valid_title = has_meaningful_value(text, *TITLE_PLACEHOLDERS) & (
        length(title) >= 3
    )
    formatted_title = _restore_acronyms(title_case(collapse_whitespace(title)), title)
    return when(
        is_valid_title, first_match(title, anchored_rules, default=formatted_title)
    )


def employer_type(text: ColumnOrName) -> Column:
    """Replace underscores with spaces and singularize known employer types; null if blank."""
    cleaned = translate(text, "_", " ")
    singular = regexp_replace(
        cleaned, rf"\A({build_phrase_pattern(*EMPLOYER_TYPES)})s\z", "$1"
    )
    return when(trim(cleaned) != "", singular)


def _restore_acronyms(title_cased: Column, original: Column) -> Column:
    """Restore acronym casing in a single pass over the title's tokens.

    Most titles contain no acronyms and skip tokenization.
    """
    acronym_map = literal_map({acronym.lower(): acronym for acronym in ACRONYMS})
    tokens = transform(
        regexp_extract_all(title_cased, lit(r"\w++|\W++"), 0),
        lambda token: coalesce(try_element_at(acronym_map, lower(token)), token),
    )
    has_acronym = matches(
        original, rf"(?i)(?<!\w)(?:{build_phrase_pattern(*ACRONYMS)})(?!\w)"
    )
    return when(has_acronym, array_join(tokens, "")).otherwise(title_cased)
