"""Tests for the models' most error-prone business rules, using small synthetic datasets."""

import json
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from kinfold.ingest import crm as crm_feeds
from kinfold.models import (
    companies,
    company_trends,
    crm,
    crm_history,
    engagement,
    enrichment,
    events,
    funding,
    interests,
    memberships,
    orders,
    rollups,
    touchpoints,
    web_forms,
    wide,
)
from kinfold.operators.frames import create_local_dataframe
from kinfold.sources.tables import read_table
from tests.support import (
    parse_utc,
    make_crm_contact,
    get_executed_plan,
    make_meta,
    payload,
    create_raw_df,
    collect_sorted_rows,
    stopped_at,
)


def order(post_id, item_name, day="2025-01-15", status="wc-completed", **meta_fields):
    return {
        "post_id": post_id,
        "post_type": "shop_order",
        "post_status": status,
        "post_date": parse_utc(day),
        "meta": make_meta(**{"_billing_email": "ada@one.invalid", **meta_fields}),
        "order_items": [{"order_item_name": item_name, "order_item_type": "line_item"}],
    }


@pytest.mark.parametrize(
    ("key", "hits", "total", "detected"),
    [
        ("1.3", 26, 51, True),
        ("1", 50, 50, False),
        ("1", 26, 52, False),
        ("sent_to", 60, 60, False),
    ],
)
def test_email_field_detection_requires_numeric_key_and_enough_addresses(
    spark, key, hits, total, detected
):
    values = ["a@b.invalid"] * hits + [None] * (total - hits)
    answers = [{"form_id": 1, "meta_key": key, "meta_value": value} for value in values]
    assert (
        web_forms.detect_fields(
            create_raw_df(spark, "form_entry_meta", answers)
        ).count()
        == detected
    )


def test_field_ids_are_mapped_per_form(spark):
    name_field = {"type": "name", "inputs": [{"id": "1.3"}, {"label": "no id"}]}
    definitions = {
        1: [{"id": 10, "label": "Company", "inputs": ""}, name_field],
        2: [
            {"id": 10, "label": "Source"},
            {"id": 11, "adminLabel": "", "label": "City"},
            None,
        ],
    }
    forms = [
        {"form_id": form_id, "display_meta": json.dumps({"fields": fields})}
        for form_id, fields in definitions.items()
    ]
    field_map_df = web_forms.field_map(create_raw_df(spark, "form_defs", forms))
    assert collect_sorted_rows(
        field_map_df, "form_id", "field_id", "canonical_field"
    ) == [
        (1, "1.3", "first_name"),
        (1, "10", "company_name"),
        (2, "10", "lead_source"),
        (2, "11", None),
    ]


def test_crm_contact_is_dropped_only_if_latest_version_is_archived(spark):
    def make_version(fetch_id, object_id, modified_at, archived):
        properties = {"hs_object_id": object_id, "lastmodifieddate": modified_at}
        body = {"archived": archived, "properties": properties}
        return payload(fetch_id, "crm_contacts", "2026-01-01", body)

    payloads = [
        make_version(1, "gone", "2025-02-01", True),
        make_version(2, "gone", "2025-01-01", False),
        make_version(3, "back", "2025-02-01", None),
        make_version(4, "back", "unreadable", True),
    ]
    versions_df = crm_feeds.versions(
        create_raw_df(spark, "api_payloads", payloads), crm_feeds.CONTACTS
    )
    assert collect_sorted_rows(
        crm.latest_contacts(versions_df), "crm_contact_id", "company_ids"
    ) == [("back", [])]


def test_late_arriving_version_splits_scd2_interval(spark, new_table):
    history_table = new_table("history")
    seen_table = new_table("seen")

    def load(*payloads):
        versions_df = crm_feeds.versions(
            create_raw_df(spark, "api_payloads", payloads), crm_feeds.CONTACTS
        )
        crm_history.merge_history(versions_df, history_table, seen_table)
        return collect_sorted_rows(
            history_table.read(), "valid_from", "valid_to", "designation"
        )

    january = "2025-01-01"
    february = "2025-02-01"
    march = "2025-03-01"
    first_version = make_crm_contact(1, march, january, jobtitle="CTO")
    unchanged_version = make_crm_contact(2, march, march, jobtitle="CTO")
    assert load(first_version, unchanged_version) == [(parse_utc(january), None, "CTO")]

    late_version = make_crm_contact(9, "2026-01-01", february, jobtitle="CEO")
    with stopped_at("seen"):
        load(late_version)
    assert (
        load(late_version)
        == load(late_version)
        == [
            (parse_utc(january), parse_utc(february), "CTO"),
            (parse_utc(february), parse_utc(march), "CEO"),
            (parse_utc(march), None, "CTO"),
        ]
    )


def test_shop_amounts_compare_as_numbers_and_revenue_is_never_negative(spark):
    multi_total_order = order(1, "Poster", _order_total="99")
    multi_total_order["meta"] += make_meta(_order_total="100") + make_meta(
        _order_total="free"
    )
    posts = [
        multi_total_order,
        order(2, "Poster", _order_total="100", _cart_discount="150"),
        order(3, "Poster", _billing_email=None),
        order(4, "Poster", _billing_email="me@ourdesk.invalid"),
        order(5, "Test Product"),
    ]
    order_lines_df = orders.shop_lines(create_raw_df(spark, "shop_posts", posts))
    assert collect_sorted_rows(order_lines_df, "order_id", "net_revenue") == [
        (1, 100),
        (2, 0),
        (3, 0),
    ]


def test_ticket_revenue_is_summed_and_paid_takes_precedence_over_registered(spark):
    event_name = "Retail Summit Pass"
    day = date(2025, 3, 1)
    registrations_df = create_local_dataframe(
        spark,
        [
            (1, event_name, "registered", day),
            (1, "Robotics Summit", "registered", None),
        ],
        "contact_key bigint, event_name string, registration_status string, reg_day date",
    )
    tickets_df = create_local_dataframe(
        spark,
        [(Decimal(1000), 1, 0), (Decimal(500), 1, 0), (Decimal(700), 0, 1)],
        "net_revenue decimal(18,2), is_completed int, is_refunded int",
    ).selectExpr(
        "*",
        "0 AS is_cancelled",
        "1L AS contact_key",
        f"'{event_name}' AS product_name",
        "'event' AS product_type",
        f"DATE '{day}' + is_refunded AS order_day",
    )
    participation_df = events.participation(registrations_df, tickets_df)
    retail_df = participation_df.filter("franchise = 'Retail Summit'")
    assert collect_sorted_rows(
        retail_df, "event_role", "is_paid", "interaction_date", "net_revenue"
    ) == [
        ("attendee", True, day, 1500),
        ("registrant", False, day, 0),
    ]
    rollup = rollups.event_rollup(participation_df).first()
    assert (rollup.paid_event_names, rollup.event_refunds) == (
        "Retail Summit 2025",
        700,
    )
    assert rollup.registered_event_names == "Robotics Summit "


def test_scores_decay_monthly_and_tiers_use_unrounded_scores(spark):
    expected = {
        (1, 0, date(2025, 6, 30)): (18.4, 36.8, 24.5, "engaged"),
        (1, 0, date(2026, 5, 31)): (46.0, 92.0, 61.3, "engaged"),
        (1, 0, date(2026, 6, 1)): (50.0, 100.0, 66.7, "hot"),
        (3, 0, date(9999, 1, 1)): (150.0, 300.0, 66.7, "hot"),
        (0, 1, engagement.DEFAULT_ANCHOR_DATE): (0.0, 0.0, 0.0, "passive"),
        (0, 0, date(2026, 6, 15)): (0.0, 0.0, 0.0, "dormant"),
    }
    input_cols = ("membership_orders", "newsletters_subscribed", "paid_anchor")
    other_measures = (engagement.PAID_POINTS | engagement.UNPAID_POINTS).keys() - set(
        input_cols
    )
    schema = "membership_orders int, newsletters_subscribed int, paid_anchor date"
    activity_df = create_local_dataframe(spark, list(expected), schema).selectExpr(
        "*",
        "paid_anchor AS nonpaid_anchor",
        *[f"0 AS {measure}" for measure in other_measures],
    )
    scored_df = engagement.with_scores(activity_df, date(2026, 6, 15))
    output_cols = (
        "paid_score",
        "combined_score",
        "combined_normalized",
        "engagement_tier",
    )
    assert {
        row[:3]: row[3:]
        for row in collect_sorted_rows(scored_df, *input_cols, *output_cols)
    } == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_memberships_amortize_revenue_and_track_churn(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    posts = [
        order(1, "Reader Plus Quarterly", "2025-01-31", _order_total="300"),
        order(2, "Reader Plus Monthly", "2025-03-01", _order_total="50"),
        order(3, "Reader Plus Annual", "2025-05-20", _order_total="1200"),
        order(
            4, "Reader Plus Annual", "2025-04-20", "wc-refunded", _order_total="1200"
        ),
    ]
    order_lines_df = orders.shop_lines(create_raw_df(spark, "shop_posts", posts))
    trend_df = memberships.revenue_trend(
        order_lines_df, date(2025, 2, 1), date(2025, 5, 31)
    )
    assert collect_sorted_rows(trend_df) == [
        (date(2025, 2, 1), 100, 0, 1, 0, 0, 0),
        (date(2025, 3, 1), 150, 0, 1, 0, 0, 50),
        (date(2025, 4, 1), 0, 0, 0, 1, 100, -100),
        (date(2025, 5, 1), 100, 100, 1, 0, None, None),
    ]
    lifecycle_df = memberships.lifecycle_events(order_lines_df, date(2025, 12, 31))
    assert [row[-1] for row in collect_sorted_rows(lifecycle_df)] == [
        "started",
        "churned",
        "reactivated",
    ]


def test_flags_include_late_and_early_arriving_metrics(spark, new_table):
    deliveries = [("old", "2025-01-01"), ("quiet", "2025-01-02"), ("new", "2026-02-01")]
    opens = [
        ("quiet", "2025-01-03"),
        ("new", "2025-12-31"),
        ("old", "2026-03-01"),
        ("quiet", "2026-03-01"),
        ("unknown", "2026-03-01"),
    ]
    delivery_rows = [
        {"delivery_id": key, "created_at": parse_utc(day)} for key, day in deliveries
    ]
    metric_rows = [
        {"delivery_id": key, "metric": "opened", "exported_at": parse_utc(day)}
        for key, day in opens
    ]
    flags_table = new_table("flags")

    def run_update(before=None):
        inputs = create_raw_df(spark, "mail_deliveries", delivery_rows), create_raw_df(
            spark, "mail_metrics", metric_rows
        )
        touchpoints.update_flags(*inputs, flags_table, new_table("position"), before)
        return collect_sorted_rows(
            touchpoints.current_flags(flags_table),
            "delivery_id",
            "opened",
            "changed_in_run",
        )

    assert run_update(parse_utc("2026-01-01")) == [("old", 0, 1), ("quiet", 1, 1)]
    with stopped_at("position"):
        run_update()
    assert (
        run_update() == run_update() == [("new", 1, 2), ("old", 1, 2), ("quiet", 1, 1)]
    )


@pytest.mark.parametrize(
    "model",
    [
        companies.company_profiles,
        company_trends.financial_trends,
        company_trends.headcount_growth,
    ],
)
def test_company_array_columns_are_aggregated_without_shuffle(spark, data_dir, model):
    master_df = read_table(spark, f"{data_dir}/sf0.001", "company_master")
    assert "Exchange" not in get_executed_plan(model(master_df))


def test_funding_taxonomy_can_be_overridden(spark, tmp_path):
    (tmp_path / "types.csv").write_text(
        "category,funding_type\nEarly,Seed\nEarly,Seed\n"
    )
    funding_types = ("Seed", "Seed", "Grant")
    funding_rounds = [
        {"funding_type": funding_type, "amount_raised_in_usd": 5}
        for funding_type in funding_types
    ]
    master_df = create_raw_df(
        spark,
        "company_master",
        [{"company_uuid": "a", "funding_rounds": funding_rounds}],
    )
    taxonomy_df = funding.funding_taxonomy(spark, str(tmp_path / "types.csv"))
    assert collect_sorted_rows(funding.funding_by_category(master_df, taxonomy_df)) == [
        ("Early", None, 2, 1, 10),
        ("Unmapped", None, 1, 1, 5),
    ]


@pytest.mark.parametrize("section", ["company", "person"])
def test_null_join_keys_do_not_skew_enrichment_partitions(spark, settings, section):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    nullable_cols = (
        "company_name",
        "linkedin_slug",
        "email",
        "designation",
        "seniority",
    )
    schema = ", ".join(
        ["contact_key bigint", *[f"{name} string" for name in nullable_cols]]
    )
    unmatched_rows = [(key, *[None] * len(nullable_cols)) for key in range(1, 800)]
    contacts_df = create_local_dataframe(
        spark, [(0, "Ace", "asha", None, None, None), *unmatched_rows], schema
    )
    master_df = create_raw_df(
        spark, "company_master", [{"company_uuid": "found", "name": "Ace"}]
    )
    profile = {"person_uuid": "found", "linkedin": "linkedin.invalid/in/asha"}
    if section == "company":
        enriched_df = enrichment.company_enrichment(
            contacts_df, companies.company_profiles(master_df)
        )
    else:
        profiles_df = create_raw_df(spark, "people_profiles", [profile])
        enriched_df = enrichment.person_enrichment(contacts_df, profiles_df, master_df)
    result_rows = collect_sorted_rows(
        enriched_df.selectExpr("contact_key", f"{section}_uuid", "spark_partition_id()")
    )
    assert [row[:2] for row in result_rows] == [
        (0, "found"),
        *[row[:2] for row in unmatched_rows],
    ]
    assert max(Counter(row[2] for row in result_rows).values()) < len(result_rows) / 4


def test_contact_columns_stay_packed_through_joins_when_one_is_overridden(spark):
    contacts_df = spark.range(2).selectExpr(
        "id AS contact_key",
        "string(id) AS first_name",
        "string(id + 2) AS designation",
        "string(id + 4) AS last_name",
    )
    jobs_df = spark.range(1).selectExpr(
        "id AS contact_key", "id AS jobs", "'CEO' AS best_designation"
    )
    usage_df = spark.range(1).selectExpr("id AS contact_key", "id + 3 AS properties")
    wide_df = wide.contact_360(contacts_df, jobs_df, usage_df)
    assert wide_df.columns == [*contacts_df.columns, "full_name", "jobs", "properties"]
    assert collect_sorted_rows(wide_df) == [
        (0, "0", "CEO", "4", "0 4", 0, 3),
        (1, "1", None, "5", "1 5", None, 0),
    ]
    assert get_executed_plan(wide_df).count("AS _attached_") == 3


def test_interest_tags_combine_all_sources_without_object_hash_aggregate(spark):
    forms_df = create_local_dataframe(
        spark,
        [(1, "Web3 and AI"), (1, "AI"), (2, "Contact us"), (2, None), (None, "AI")],
        "contact_key int, form_name string",
    )
    attendance_df = create_local_dataframe(
        spark, [(1, "Launchpad")], "contact_key int, franchise string"
    )
    subscriptions_df = create_local_dataframe(
        spark,
        [
            (1, None, "subscribed", "subscribed"),
            (2, None, None, None),
            (3, None, None, None),
        ],
        "contact_key int, outlook_newsletter string, deals_newsletter string,"
        " markets_newsletter string",
    )
    employers_df = create_local_dataframe(
        spark,
        [(1, None, None), (2, "Paper", "Fintech"), (3, None, "EV")],
        "contact_key int, company_sub_sectors string, company_sectors string",
    )
    tags_df = interests.interest_tags(
        forms_df, attendance_df, subscriptions_df, employers_df
    )
    assert collect_sorted_rows(tags_df) == [
        (1, ["ai", "retail", "startup_ecosystem", "web3"]),
        (2, []),
        (3, ["clean_tech"]),
    ]
    assert "ObjectHashAggregate" not in get_executed_plan(tags_df)
