"""Tests for identity resolution. All people, addresses and numbers are synthetic."""

import random
from hashlib import md5

import pytest

from kinfold.identity.clusters import identity_clusters
from kinfold.identity.employers import resolve_companies
from kinfold.identity.fuzzy import fuzzy_matches
from kinfold.identity.resolution import person_addresses, with_address_lists
from kinfold.operators.frames import create_local_dataframe
from kinfold.queries.building import models
from tests.support import (
    parse_utc,
    make_attributes,
    make_crm_contact,
    edit_distance,
    make_export_file,
    make_meta,
    create_raw_df,
    collect_sorted_rows,
    write_input,
)

ADA, BELA = "ada@one.invalid", "bela@two.invalid"


def make_person_id(key: str, prefix: str = "uc-") -> str:
    return prefix + md5(key.encode()).hexdigest()


def make_account(user_id, email, registered_at="2024-01-01", **meta_values):
    row = {
        "user_id": user_id,
        "user_email": email,
        "user_registered": parse_utc(registered_at),
    }
    return row | {"meta": make_meta(**meta_values)}


@pytest.fixture(scope="module")
def scenario(spark, tmp_path_factory):
    """Resolve two people across five systems, plus unmatched records; forms and surveys are empty."""
    input_dir = write_input(
        tmp_path_factory.mktemp("scenario"),
        site_users=[
            make_account(
                1, ADA, "2022-01-01", first_name="adaline", billing_city="Bombay"
            ),
            make_account(
                2, " ADA@one.invalid\xa0", first_name="ada", billing_company="N/A"
            ),
            make_account(
                3,
                "ada@one",
                "2025-01-01",
                billing_phone="09876543210",
                last_name="kale",
            ),
            make_account(4, "nobody", billing_phone="+91 77777 77777"),
            make_account(5, "nobody"),
            make_account(6, "tester@one.invalid"),
            make_account(7, None, billing_phone="9876543210"),
        ],
        mail_people=[
            {
                "internal_customer_id": "m1",
                "email_addr": ADA,
                "attributes": make_attributes(
                    **{"Phone Number": "+91-9876543210", "Company Name": "Ace"}
                ),
            }
        ]
        * 2,
        shop_posts=[
            {
                "post_id": 1,
                "post_type": "shop_order",
                "meta": make_meta(_billing_email=BELA, _billing_phone="99999 99999"),
            }
        ],
        api_payloads=[
            make_crm_contact(1, "2026-01-01", None, email=BELA, jobtitle="vp sales")
        ],
        export_files=[
            make_export_file(1, "app", f"id,work_email\n1,{BELA}\n1,{BELA}\n2,\n")
        ],
    )
    model_names = ("identity_resolution", "unified_contacts", "dim_contact")
    return dict(zip(model_names, models(spark, input_dir, *model_names), strict=True))


def test_records_match_by_email_then_by_phone(scenario):
    accounts_df = scenario["identity_resolution"].filter("source_system = 'users'")
    assert collect_sorted_rows(
        accounts_df, "source_id", "matched_by", "unified_contact_id"
    ) == [
        ("1", "email", make_person_id(ADA)),
        ("2", "email", make_person_id(ADA)),
        ("3", "phone", make_person_id(ADA)),
        ("4", "new_phone", make_person_id("+917777777777", "uc-ph-")),
        ("5", "none", make_person_id("users-5", "uc-unk-")),
        ("6", "email", make_person_id("tester@one.invalid")),
    ]


def test_each_field_uses_highest_priority_non_null_value(scenario):
    addresses_df = person_addresses(scenario["identity_resolution"])
    contacts_df = with_address_lists(scenario["unified_contacts"], addresses_df)
    ada = contacts_df.filter(f"primary_email = '{ADA}'").first()
    assert (ada.first_name, ada.last_name, ada.city) == ("ada", "kale", "Bombay")
    assert (ada.source_count, ada.found_in_systems) == (4, "mail, users")
    assert (ada.all_emails, ada.all_phones) == (f"ada@one, {ADA}", "+919876543210")


def test_dim_contact_contains_only_valid_normalized_contacts(scenario):
    columns = (
        "email",
        "phone",
        "company_name",
        "city",
        "designation",
        "seniority",
        "source_count",
    )
    assert collect_sorted_rows(scenario["dim_contact"], *columns) == [
        (ADA, "+919876543210", None, "Mumbai", None, None, 4),
        (BELA, None, None, None, "VP Sales", "VP/Director", 4),
    ]


def test_clusters_link_by_phone_and_linkedin_url_ignoring_placeholders(spark):
    records = [
        ("a", "+919000000001", None),
        ("b", "+919000000001", "https://linkedin.invalid/in/Shared"),
        ("c", None, "in.linkedin.invalid/in/shared/"),
        ("d", "+919999999999", "linkedin.invalid/in/xy"),
        ("e", "+919999999999", "linkedin.invalid/in/xy"),
    ]
    schema = "unified_contact_id string, phone string, linkedin_url string"
    assert collect_sorted_rows(
        identity_clusters(create_local_dataframe(spark, records * 2, schema))
    ) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]


def test_fuzzy_matches_agree_with_brute_force_search(spark):
    rng = random.Random(4)

    def generate_name_and_company():
        return tuple("".join(rng.choices("kmoé", k=rng.randint(3, n))) for n in (7, 10))

    known = {f"uc-{n:03}": generate_name_and_company() for n in range(150)}
    known |= {f"uc-{n}": ("komo", "mokomo") for n in range(500, 560)}
    unmatched = {f"uc-unk-{n}": generate_name_and_company() for n in range(80)} | {
        "uc-unk-twin": ("komo", "mokomo")
    }

    expected = []
    for unmatched_id, fields in unmatched.items():
        pairs = [
            (known_id, *map(edit_distance, fields, known_fields))
            for known_id, known_fields in known.items()
        ]
        if candidates := [pair for pair in pairs if pair[1] < 3 and pair[2] < 4]:
            expected.append(
                (
                    unmatched_id,
                    *min(candidates, key=lambda pair: (pair[1] + pair[2], pair[0])),
                )
            )

    people = [(key, "a@b.invalid", *fields) for key, fields in known.items()]
    people += [
        (key, "broken", f" {name.upper()}", company)
        for key, (name, company) in unmatched.items()
    ]
    people += [
        ("uc-unk-blank", "broken", "komo", "n/a"),
        ("uc-ph-1", "broken", "komo", "mokomo"),
    ]
    schema = "unified_contact_id string, primary_email string, first_name string, company_name string"
    assert 10 < len(expected) < len(unmatched)
    assert collect_sorted_rows(
        fuzzy_matches(create_local_dataframe(spark, people, schema))
    ) == sorted(expected)


def test_companies_match_by_name_then_stem_then_domain(spark):
    companies = [
        {
            "company_uuid": "old",
            "name": "Ace Labs",
            "last_modified_date": parse_utc("2020-01-01"),
        },
        {
            "company_uuid": "new",
            "name": "Ace Labs LLP",
            "last_modified_date": parse_utc("2025-01-01"),
        },
        {
            "company_uuid": "web",
            "name": None,
            "website": "https://www.one.invalid/about",
        },
    ]
    contacts = [
        (1, ADA, "ACE LABS"),
        (2, ADA, "Ace  Labs Pvt Ltd"),
        (3, ADA, None),
        (4, BELA, "Zed"),
    ]
    resolved_df = resolve_companies(
        create_local_dataframe(
            spark, contacts, "contact_key bigint, email string, company_name string"
        ),
        create_raw_df(spark, "company_master", companies),
    )
    assert collect_sorted_rows(resolved_df) == [
        (1, "old", "name"),
        (2, "new", "stem"),
        (3, "web", "domain"),
        (4, None, "none"),
    ]
