"""Table-driven tests for the column functions. All names and numbers are synthetic."""

from datetime import date
from decimal import Decimal
from functools import partial
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, to_date

from kinfold.functions import (
    company,
    contact,
    dates,
    events,
    forms,
    lists,
    numbers,
    places,
    products,
    roles,
    rules,
    text,
)
from tests.support import (
    apply_column_function,
    parse_utc,
    get_executed_plan,
    create_raw_df,
    collect_sorted_rows,
)

CASES = {
    text.trim: {"\xa0\t a b \u3000\n": "a b", "\u200ba": "\u200ba", " ": ""},
    text.scrub: {
        " N/A ": None,
        "": None,
        "\xa0": None,
        "x": "x",
        " Foo ": "Foo",
        "nano": "nano",
    },
    text.title_case: {
        "co-founder & VP/sales": "Co-Founder & Vp/Sales",
        "D'SOUZA": "D'souza",
        "élise  van\tØst": "Élise  Van\tØst",
        "b2b (india)": "B2b (India)",
        "a\\b $c ": "A\\B $C ",
        "": "",
    },
    contact.person_name: {
        "  anna \xa0 maria ": "Anna Maria",
        "TEST": None,
        "वेलनाथ": "वेलनाथ",
    },
    contact.is_valid_email: {
        "a@b.co": True,
        "a@b": False,
        "A@B.co": False,
        "a@b.co\n": False,
    },
    contact.is_real_email: {"a@b.invalid": True, "latest@b.invalid": False},
    contact.mobile_number: {
        "9876543210": "+919876543210",
        "09876543210": "+919876543210",
        "+91-98765 43210": "+919876543210",
        "(0091) 98765.43210": "+919876543210",
        "9198765432": "+919198765432",
        "5876543210": None,
        "98765\xa043210": None,
        "९८७६५४३२१०": None,
    },
    partial(contact.mobile_number, leading_zeros=False): {
        "09876543210": None,
        "+919876543210": "+919876543210",
    },
    contact.profile_slug: {
        "https://in.LinkedIn.invalid/in/Foo-1?x=1": "foo-1",
        "linkedin.invalid/in/ab/details": "ab",
        "https://linkedin.invalid/company/foo": None,
        "https://linkedin.invalid/in/": None,
    },
    contact.usable_slug: {
        "linkedin.invalid/in/ab": None,
        "linkedin.invalid/in/abc": "abc",
    },
    company.company_name: {
        " boAt  Labs ": "boAt  Labs",
        "Student": None,
        "source": None,
        "see WWW.a.invalid": None,
        "a@b.invalid": None,
        "ab": None,
        "x" * 120: "x" * 120,
        "x" * 121: None,
    },
    company.name_stem: {
        "Acme  Labs, Pvt. Ltd. ": "acme labs",
        "LLP Works": "llp works",
    },
    company.host: {
        " HTTPS://www.Ace.invalid/us": "ace.invalid",
        "wwwx.invalid": "wwwx.invalid",
    },
    places.city: {"BANGLORE": "Bengaluru", "navi  mumbai": "Navi  Mumbai", "-": None},
    places.state: {"ka": "Karnataka", " NCR": "Delhi", "goa": "Goa"},
    places.country: {"uk": "United Kingdom", "navi-land": "Navi-Land"},
    roles.seniority: {
        "CXO": "C-Suite",
        "Vice President": "C-Suite",
        "VP Engineering": "VP/Director",
        "Sr. Manager": "Senior",
        "Store Manager": "Manager",
        "International Buyer": None,
        "éceo": "C-Suite",
        " [founder] ": None,
        "plumber": None,
    },
    roles.job_function: {
        "Software Engineer": "Engineering",
        "product_marketing": "Marketing",
        "Founder's Office": "Founders Office",
        "field_work": "Field Work",
        "Others": None,
    },
    roles.designation: {
        "cofounder": "Co-Founder",
        "founder & ceo": "Founder & CEO",
        "Chief People Officer": "CHRO",
        "head of  ai": "Head Of AI",
        "avp - b2b saas": "AVP - B2B SaaS",
        "waiter": "Waiter",
        "md": None,
        "student": None,
    },
    roles.employer_type: {
        "Listed_Startups": "Listed Startup",
        "_": None,
        "Banks": "Banks",
    },
    events.franchise: {
        "Select Pass": "Retail Summit",
        "Climate Summit - Select Pass": "Other Summits",
        "Academy Fintech Track": "Academy",
        "Meetup": "Other Events",
        None: "Other Events",
    },
    events.event_format: {
        "Launchpad Conclave": "conclave",
        "Launchpad 5th Edition": "program",
        "Workshops Weekly": "event",
        None: "event",
    },
    events.pass_tier: {"All-Access Pass": "All Access", "Delivery": None, "vip": None},
    events.edition: {
        "Day 2.0 of 2024": "2024",
        "Waitlist 2.0": "2.0",
        "5th Edition": "5",
        "SEASON 4": "Season 4",
        "Room 120245": None,
    },
    products.product_name: {
        "READER PLUS 2 Year Plan": "Reader Plus",
        "Poster": "Poster",
    },
    products.product_type: {
        "Credit Topup": "addon",
        "Latest Poster": "test",
        None: "other",
    },
    products.membership_duration: {
        "Pro (Yearly)": "Annual",
        "Free Trial": "Trial",
        "Pass": None,
    },
    forms.category: {
        "Latest Report": "Test",
        "Founders Retreat": "Summit",
        None: "Other",
    },
    (lambda name: forms.subcategory(name, forms.category(name))): {
        "Fintech Outlook Report": "Fintech Report",
        "Download: SaaS Pricing Study": "SaaS Pricing Report",
        "State Of Agritech H1 2022": "Agritech Report",
        "Report 2024": None,
        "Fintech Summit": "Registration",
        "Manage Subscription": "Manage",
        "Launchpad Conclave": "Conclave",
        "Quick Poll": None,
    },
    (lambda name: forms.edition(name, forms.category(name))): {
        "Healthtech Report h1 2022": "H1 2022",
        "Launchpad Season 4": "Season 4",
        "Climate Summit Mumbai": "Mumbai",
        "Newsletter Popup (Weekly)": "Weekly",
        "Weekly Poll": None,
    },
    numbers.amount: {
        "10.005": Decimal("10.01"),
        "-5": Decimal(-5),
        "1,000": None,
        "1e3": None,
        "9" * 40: None,
    },
    numbers.integer: {"12": 12, "12.0": None, "11-50": None, "9" * 30: None},
    numbers.whole_part: {"2.9": 2, "-2.9": -2, "two": None},
    numbers.boolean: {"TRUE": True, "false": False, "yes": None, "1": None},
    numbers.rupees: {
        "2.5 Cr": 25_000_000,
        "1.2 Crore (Seed)": 12_000_000,
        "INR 50lakhs": 5_000_000,
        " 1,20,000 ": 120_000,
        "0.00000055 lakh": Decimal("0.06"),
        "72 credits": None,
        "Bootstrapped": None,
    },
    dates.iso_date: {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-2-9": None,
    },
    dates.api_timestamp: {
        "2024-07-24T00:28:01.597Z": parse_utc("2024-07-24 00:28:01.597"),
        "2024-07-24T10:00+05:30": parse_utc("2024-07-24 04:30"),
        "2024-07-24 10:00:05": parse_utc("2024-07-24 10:00:05"),
        "2024-07-24": parse_utc("2024-07-24"),
        "1721780881597": parse_utc("2024-07-24 00:28:01.597"),
        "9" * 18: None,
        "2024-13-01T00:00:00Z": None,
        "now": None,
    },
    (lambda day: dates.fiscal_year(to_date(day))): {
        "2026-03-31": 2025,
        "2026-04-01": 2026,
    },
    (lambda day: dates.fiscal_quarter(to_date(day))): {
        "2026-03-31": "Q4",
        "2026-04-01": "Q1",
    },
    (
        lambda timestamp: dates.date_key(
            dates.utc_date(dates.parse_iso_timestamp(timestamp))
        )
    ): {
        "2025-12-31T23:59:59Z": 20251231,
        "1969-12-31T23:59:59.5Z": 19691231,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES)
def test_function_returns_expected_values_and_handles_null(
    spark, settings, function, ansi
):
    settings({"spark.sql.ansi.enabled": ansi})
    expected = {None: None} | CASES[function]
    assert apply_column_function(spark, function, expected) == expected


@pytest.mark.parametrize(
    "function", [contact.person_name, roles.designation, numbers.rupees]
)
def test_long_text_is_processed_without_truncation(spark, function):
    long_text = "word 1 " * 20_000 + "2 cr"
    assert str(apply_column_function(spark, function, [long_text])[long_text]).endswith(
        ("2 Cr", "20000000.00")
    )


def test_sql_literals_round_trip_special_characters(spark):
    edge_cases = ["it's", 'say "hi"', "back\\slash", "line\nbreak", "ünï", ""]
    assert (
        spark.sql(f"SELECT array({rules.to_sql_literals(edge_cases)})").first()[0]
        == edge_cases
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_list_lookup_returns_max_value_for_duplicate_keys(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    entries = [None, (None, "9"), ("a", None), ("a", "1"), ("a", "3"), ("b", "2")]
    meta_lists = [
        None,
        *[list(combo) for size in range(4) for combo in product(entries, repeat=size)],
    ]

    def get_max_values(*keys):
        values = (
            [e[1] for e in meta or [] if e and e[0] in keys and e[1]]
            for meta in meta_lists
        )
        return [
            (user_id, max(matches, default=None))
            for user_id, matches in enumerate(values)
        ]

    users_df = create_raw_df(
        spark,
        "site_users",
        [{"user_id": n, "meta": e} for n, e in enumerate(meta_lists)],
    )
    assert collect_sorted_rows(
        users_df.select("user_id", lists.meta_value("a"))
    ) == get_max_values("a")
    attributes_col = col("meta").cast(
        "array<struct<attribute_name: string, attribute_value: string>>"
    )
    people_df = users_df.withColumn("attributes", attributes_col)
    assert collect_sorted_rows(
        people_df.select("user_id", lists.attribute_value("a", "b"))
    ) == get_max_values("a", "b")


def test_all_acronyms_are_restored_in_one_pass(spark):
    expected = {
        " / ".join(roles.ACRONYMS).lower(): " / ".join(roles.ACRONYMS),
        "it_lead, ui/ux (hr's)": "It_Lead, UI/UX (HR's)",
        "vp2 itself, vp": "Vp2 Itself, VP",
    }
    assert apply_column_function(spark, roles.designation, expected) == expected
    titles_df = spark.range(1).select(
        roles.designation(col("id").cast("string")).alias("title")
    )
    assert get_executed_plan(titles_df).count("regexp_replace") < len(roles.ACRONYMS)


def test_normalization_is_skipped_only_for_already_normalized_text(spark):
    normalized = ["Asha", "A Rao", "Asha " * 20_000 + "Rao"]
    unnormalized = [
        "asha",
        "ASHA",
        "Asha  Rao",
        " Asha",
        "Asha\n",
        "Asha-rao",
        "McRae",
        "Émile",
        "",
    ]
    mark_unnormalized = partial(text.unless_tidy, tidied=lit("tidied"))
    expected = {name: name for name in normalized} | dict.fromkeys(
        unnormalized, "tidied"
    )
    assert apply_column_function(spark, mark_unnormalized, expected) == expected
