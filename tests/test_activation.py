"""Tests for publishing to downstream tools and auditing each batch. All contacts are synthetic."""

import json
from dataclasses import replace
from datetime import date

import pytest

from kinfold.activation import (
    audiences,
    changes,
    cohorts,
    crm_writeback,
    segments,
    tracked_events,
)
from kinfold.activation.outbox import Outbox
from kinfold.insights import search
from kinfold.models.mail_people import NEWSLETTER_TOPICS
from kinfold.operators.frames import create_local_dataframe
from kinfold.plans.catalog import MODELS, Model
from kinfold.queries.activation import catalog_derived_fields
from kinfold.queries.building import model
from tests.support import (
    parse_utc,
    make_attributes,
    make_meta,
    collect_sorted_rows,
    stopped_at,
    write_input,
)


@pytest.fixture
def outbox(spark, tmp_path):
    return Outbox(spark, str(tmp_path), "marketing", first_pause_seconds=0)


@pytest.fixture
def audience(spark):
    schema = "unified_contact_id string, email string"
    return lambda names: create_local_dataframe(
        spark, [(n, f"{n}@x.invalid") for n in names], schema
    )


def read_published_changes(outbox, batch=None):
    changes = (
        json.loads(payload) for _, payload in collect_sorted_rows(outbox.read(batch))
    )
    return [(change["unified_contact_id"], change["sync_action"]) for change in changes]


def test_sync_publishes_only_changes_and_supports_rollback(outbox, audience):
    audiences.sync(audience("ab"), outbox)
    with stopped_at("audience"):
        audiences.sync(audience("bc"), outbox)
    assert audiences.sync(audience("bc"), outbox) == 2
    diff_df = audiences.diff_audiences(audience("ab"), audience("bc"))
    assert [row[-1] for row in collect_sorted_rows(diff_df)] == [
        "suppress",
        "keep",
        "add",
    ]
    assert read_published_changes(outbox) == [
        ("a", "add"),
        ("a", "suppress"),
        ("b", "add"),
        ("c", "add"),
    ]

    audiences.roll_back(outbox)
    assert read_published_changes(outbox, "sync-00000003") == [
        ("a", "add"),
        ("c", "suppress"),
    ]
    audiences.sync(audience("ab"), outbox)
    audit_rows = collect_sorted_rows(
        outbox.table("audit").read(), "batch", "row_count", "error", "payload_hash"
    )
    assert [row[1:3] for row in audit_rows] == [
        (2, None),
        (2, None),
        (2, None),
        (0, None),
    ]
    assert len({row[-1] for row in audit_rows}) == 4


def test_sync_skips_audience_from_earlier_date(outbox, audience):
    march, june = date(2026, 3, 15), date(2026, 6, 15)
    syncs = [("a", march), ("b", june), ("a", march), ("b", june), ("bc", june)]
    assert [
        audiences.sync(audience(names), outbox, as_of) for names, as_of in syncs
    ] == [1, 2, 0, 0, 1]


def test_publishes_only_changed_payloads_and_preserves_update_after_failure(
    spark, outbox
):
    def publish(**payloads):
        df = create_local_dataframe(
            spark, list(payloads.items()), "address string, payload string"
        )
        return changes.publish_changes(df, outbox, "records")

    assert (publish(a="1", b="1"), publish(a="1", b="1")) == (2, 0)
    with stopped_at("records"):
        publish(a="2", b="1")
    assert (publish(a="3", b="1"), publish(a="3", b="1")) == (2, 0)
    assert changes.roll_back(outbox, "records") == 1
    assert collect_sorted_rows(outbox.read()) == [
        ("a", "1"),
        ("a", "2"),
        ("a", "2"),
        ("a", "3"),
        ("b", "1"),
    ]


def test_failing_payloads_are_dead_lettered_and_retried_on_next_sync(outbox, audience):
    attempted = set()

    def send(messages):
        is_first_attempt = not attempted.issuperset(messages)
        attempted.update(messages)
        if is_first_attempt:
            raise ConnectionError
        return {
            message: "refused" for message in messages if message[0].startswith("b")
        }

    audiences.sync(audience("ab"), replace(outbox, send=send))
    dead_letters = collect_sorted_rows(outbox.dead_letters(), "address", "error")
    assert dead_letters == [("b@x.invalid", "refused")]
    assert outbox.table("audit").read().first().error == "1 payloads kept failing"

    audiences.sync(audience("ab"), outbox)
    assert read_published_changes(outbox, "sync-00000002") == [("b", "add")]


def test_failed_batch_write_is_audited_and_not_published(spark, outbox):
    failing_df = spark.range(1).selectExpr(
        "'a' AS address", "string(raise_error('gone')) AS payload"
    )
    with pytest.raises(Exception, match="gone"):
        outbox.publish(failing_df, "first")
    assert outbox.read().isEmpty()
    assert "gone" in outbox.table("audit").read().first().error


def test_events_are_published_once_and_never_updated(spark, outbox):
    def publish(*events):
        events_df = create_local_dataframe(
            spark, events, "event_id string, subject string"
        )
        published_df = tracked_events.publish_new(
            events_df.selectExpr("*", "'a@x.invalid' AS email"), outbox
        )
        return collect_sorted_rows(published_df, "event_id", "subject")

    assert publish(("1", "Summit")) == [("1", "Summit")]
    assert publish(("1", "Renamed Summit"), ("2", "Webinar")) == [("2", "Webinar")]


def test_cohort_is_exported_unless_dry_run(spark, outbox, tmp_path):
    people = [
        (email, "hot") for email in ("%email%@x.invalid", "b@x.invalid", "a@x.invalid")
    ]
    contacts_df = create_local_dataframe(
        spark, people, "email string, engagement_tier string"
    )
    cohort = cohorts.build_tier_cohort(contacts_df, attribute="tier", per_tier=1)
    assert cohorts.export_cohort(cohort, outbox, dry_run=True) == 0
    assert not any(tmp_path.iterdir())
    assert cohorts.export_cohort(cohort, outbox) == 1
    assert collect_sorted_rows(outbox.read()) == [("a@x.invalid", '{"tier":"hot"}')]


def test_writeback_fills_and_normalizes_fields_but_keeps_conflicting_crm_values(spark):
    fields = ", ".join(
        f"{field} string" for field in ("email", *crm_writeback.UPGRADE_ONLY_FIELDS)
    )
    crm_values = (
        "a@x.invalid",
        " ada ",
        "\t",
        "Old Firm",
        None,
        "Pune",
        "098765 43210",
    )
    warehouse_values = (
        "a@x.invalid",
        "Ada",
        "Kale",
        "New Firm",
        None,
        None,
        "+919876543210",
    )
    updates_df = crm_writeback.crm_updates(
        create_local_dataframe(
            spark, [("7", *crm_values)], f"crm_contact_id string, {fields}"
        ),
        create_local_dataframe(
            spark,
            [("uc-1", "hot", *warehouse_values)],
            f"unified_contact_id string, engagement_tier string, {fields}",
        ),
    )
    assert collect_sorted_rows(
        updates_df, *crm_writeback.UPGRADE_ONLY_FIELDS, "fields_changed"
    ) == [("Ada", "Kale", "Old Firm", None, "Pune", "+919876543210", 3)]


@pytest.mark.parametrize(
    ("scores", "power_users"),
    [
        (range(1, 31), 3),
        ([9, 5, 5, 5] + [1] * 16, 4),
        ([3] + [0] * 29, 1),
        ([0] * 5, 0),
    ],
)
def test_power_users_are_top_decile_including_ties(spark, scores, power_users):
    null_columns = set(segments.SEGMENT_INPUT_COLUMNS) - {"combined_score"}
    contacts_df = create_local_dataframe(
        spark, [(score,) for score in scores], "combined_score double"
    )
    contacts_df = contacts_df.selectExpr(
        "*", *[f"NULL AS {column}" for column in null_columns]
    )
    assert (
        segments.build_automation_segments(contacts_df, date(2026, 6, 15)).count()
        == power_users
    )


@pytest.mark.parametrize(
    ("term", "found"),
    [("KAR_", 1), ("k%r", 0), ("' OR '1'='1", 0), ("kar", 2), ("ka", 0)],
)
def test_search_term_is_treated_as_literal(spark, term, found):
    people = [("kar_1@x.invalid", " ", None, 1.0), ("karl@x.invalid", " ", None, 2.0)]
    schema = (
        "email string, full_name string, company_name string, combined_score double"
    )
    assert (
        search.find_contacts(
            create_local_dataframe(spark, people, schema), term
        ).count()
        == found
    )


def test_targeting_fields_are_derived_from_career_and_employer(spark, tmp_path):
    linkedin_url = "linkedin.invalid/in/ada-kale"
    input_dir = write_input(
        tmp_path,
        site_users=[
            {
                "user_id": 1,
                "user_email": "ada@ace.invalid",
                "user_registered": parse_utc("2023-12-15"),
                "meta": make_meta(
                    linkedin=linkedin_url,
                    billing_company="Ace",
                    billing_designation="CTO",
                ),
            }
        ],
        shop_posts=[
            {
                "post_id": 1,
                "post_type": "shop_order",
                "post_status": "wc-completed",
                "post_date": parse_utc("2026-03-01"),
                "meta": make_meta(
                    _billing_email="ada@ace.invalid", _order_total="4999"
                ),
                "order_items": [
                    {
                        "order_item_name": "Reader Plus Annual",
                        "order_item_type": "line_item",
                    }
                ],
            }
        ],
        mail_people=[
            {
                "internal_customer_id": "m",
                "email_addr": "ada@ace.invalid",
                "attributes": make_attributes(
                    Plus_Membership_Type="Annual",
                    Plus_Membership_Expiry_Date="2027-03-01",
                    Plus_Cancellation_State="requested",
                ),
            }
        ],
        event_guests=[
            {
                "event_name": name,
                "email": "ada@ace.invalid",
                "guest_type": guest_type,
                "actions": [action],
            }
            for name, guest_type, action in [
                ("Summit", "speaker", {"action": "checked_in"}),
                ("Launchpad", "cohort", {"action": "cancelled"}),
            ]
        ],
        career_periods=[
            {
                "person_uuid": "p",
                "kind": kind,
                "title": title,
                "start_date": start,
                "end_date": end,
            }
            | {"company_uuid": company, "organisation": company}
            for kind, company, title, start, end in [
                ("job", "Zed", "Co-Founder", date(2018, 6, 15), date(2025, 4, 1)),
                ("job", "Ace", "CTO", date(2025, 4, 1), None),
                ("study", None, "M.B.A.", None, date(2016, 5, 1)),
                ("study", None, "PhD", date(2025, 1, 1), date(2029, 1, 1)),
            ]
        ],
        people_profiles=[
            {
                "person_uuid": "p",
                "linkedin": linkedin_url,
                "jobs": [
                    {
                        "name": "Zed",
                        "job_title": "Co-Founder",
                        "start_date": date(2016, 6, 15),
                    },
                    {
                        "name": "Ace",
                        "primary_organisation": "1",
                        "start_date": date(2025, 4, 1),
                    },
                ],
                "education": [{"degree_details": "B.Tech"}, {"degree_details": "MBA"}],
            }
        ],
        company_master=[
            {
                "company_uuid": "c",
                "name": "ACE",
                "headcounts": [{"employee_count_number": 51}],
                "sector_tags": [{"sector": "Fintech"}],
                "funding_rounds": [
                    {
                        "funding_type": "Series A",
                        "funding_stage": "Growth Stage",
                        "funding_date": date(2026, 1, 1),
                        "amount_raised_in_usd": 7_000_000,
                        "investors": [{"investor_uuid": "P-p"}],
                    }
                ],
            }
        ],
    )
    expected = {
        "is_founder": True,
        "is_abroad": None,
        "is_speaker": True,
        "is_program_alumni": False,
        "plus_tier": "annual",
        "renewal_status": "at-risk",
        "lifecycle_stage": "customer",
        "is_upsell_candidate": False,
        "ventures_founded": 1,
        "previous_companies": ["Zed"],
        "years_experience": 8.0,
        "months_in_role": 14,
        "highest_degree": "MBA",
        "thesis_sectors": ["Fintech"],
        "first_source": "account",
        "years_known": 2.5,
        "ltv_bucket": "low",
        "company_employee_bucket": "51-200",
        "company_lifecycle_stage": "growth",
        "company_is_well_funded": True,
        "company_fundraising_momentum": "raised_recently",
        "company_decision_maker_captured": True,
        "company_account_status": "customer",
    }
    (row,) = catalog_derived_fields(spark, input_dir).select(*expected).collect()
    assert row.asDict() == expected


def test_derived_fields_prune_unused_contact_360_columns(spark, tmp_path, monkeypatch):
    null_columns_by_type = {
        "string": (
            "unified_contact_id",
            "phone",
            "seniority",
            "filled_country",
            "education_institution",
            "email_reachability",
            "whatsapp_optin",
            "engagement_tier",
            *[f"{name}_newsletter" for name in NEWSLETTER_TOPICS],
        ),
        "int": (
            "combined_score",
            "net_ltv",
            "company_employee_count",
            "company_total_revenue",
            "company_profit",
            "company_founded_year",
        ),
        "date": ("plus_expiry_date", "company_last_funding_date"),
        "boolean": ("is_premier_alumni",),
    }
    key_expr = "id AS contact_key"
    email_expr = "id || '@b.invalid' AS email"
    stub_model_columns = {
        "contact_360": (
            key_expr,
            email_expr,
            "IF(id = 0, 'p2', NULL) AS person_uuid",
            "IF(id < 2, 'c1', NULL) AS company_uuid",
            "string(raise_error('read')) AS unread",
            *[
                f"{data_type}(NULL) AS {name}"
                for data_type, names in null_columns_by_type.items()
                for name in names
            ],
        ),
        "contact_lifecycle": (key_expr, "false AS is_plus_member"),
        "contact_journeys": (key_expr, "date(NULL) AS first_seen_date"),
        "event_registration_lifecycle": (
            key_expr,
            "'attended' AS status",
            "'' AS registration_type",
        ),
        "churn_risk": (email_expr, "1 AS purchases", "id / 4 AS churn_risk_score"),
        "person_fields": ("'p' || id AS person_uuid", "id AS ventures_founded"),
        "employer_fields": (
            "'c' || id AS company_uuid",
            "id + 5 AS company_contacts_count",
        ),
    }
    for name, columns in stub_model_columns.items():
        df = spark.range(3).selectExpr(*columns)
        monkeypatch.setitem(MODELS, name, Model(lambda df=df: df, ()))
    derived_fields = model(spark, str(tmp_path), "derived_fields").toArrow()
    selected_columns = (
        "contact_key",
        "churn_risk_score",
        "ventures_founded",
        "company_contacts_count",
    )
    assert collect_sorted_rows(derived_fields, *selected_columns) == [
        (0, 0.0, 2, 6),
        (1, 0.25, None, 6),
        (2, 0.5, None, None),
    ]
