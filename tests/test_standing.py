"""Lifecycle, career, account, guest and report tests with synthetic rows and hand-computed results."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from kinfold.concurrency import JobPool
from kinfold.models import company_standing, guests, lifecycle
from kinfold.models.companies import company_profiles
from kinfold.operators.frames import create_local_dataframe
from kinfold.plans.catalog import MODELS
from kinfold.queries.registry import QUERIES
from tests.support import (
    parse_utc,
    make_export_file,
    make_meta,
    payload,
    create_raw_df,
    collect_sorted_rows,
    write_input,
)

AS_OF = date(2026, 6, 15)


def test_membership_expires_after_grace_period_and_uses_longest_coverage(spark):
    purchases = [
        (1, date(2025, 1, 31), "Monthly"),
        (1, date(2025, 3, 7), "Monthly"),
        (1, date(2025, 4, 15), "Monthly"),
        (1, date(2025, 4, 15), "2 Year"),
        (1, date(2025, 5, 1), "Monthly"),
        (1, date(2026, 6, 16), "3 Year"),
        (2, date(2026, 1, 1), "Trial"),
        (None, date(2026, 1, 1), "Annual"),
    ]
    schema = "contact_key int, order_day date, membership_duration string"
    purchases_df = create_local_dataframe(spark, purchases, schema)
    orders_df = purchases_df.selectExpr(
        "*", "'membership' AS product_type", "1 AS is_completed"
    )
    periods_df = lifecycle.paid_periods(orders_df, AS_OF)
    assert collect_sorted_rows(
        periods_df, "order_day", "paid_until", "expired", "is_renewal", "after_lapse"
    ) == [
        (date(2025, 1, 31), date(2025, 2, 28), False, False, False),
        (date(2025, 3, 7), date(2025, 4, 7), True, True, False),
        (date(2025, 4, 15), date(2027, 4, 15), False, True, True),
        (date(2025, 5, 1), date(2027, 4, 15), False, True, False),
    ]


def test_guest_outcome_prefers_check_in_then_latest_action(spark):
    def make_guest(email, guest_type, *actions, day=date(2026, 5, 10)):
        action_rows = [
            {"action": name, "action_at": parse_utc(f"2026-05-0{action_day}")}
            for name, action_day in actions
        ]
        return {
            "event_date": day,
            "email": email,
            "guest_type": guest_type,
            "actions": action_rows,
        }

    guest_rows = [
        make_guest(" A@x.invalid", "paid", ("cancelled", 9)),
        make_guest("a@x.invalid", "speaker", ("checked_in", 1)),
        make_guest("b@x.invalid", "paid", ("cancelled", 4), ("reinstated", 2)),
        make_guest("c@x.invalid", None, ("reinstated", 4), ("cancelled", 2)),
        make_guest("d@x.invalid", "free"),
        make_guest("d@x.invalid", "free", day=AS_OF),
        make_guest(" ", "free"),
    ]
    outcomes_df = guests.guest_outcomes(
        create_raw_df(spark, "event_guests", guest_rows), AS_OF
    )
    one_third_pct = pytest.approx(100 / 3)
    assert collect_sorted_rows(
        guests.attendance_rates(outcomes_df, AS_OF).drop("event_name")
    ) == [
        (
            date(2026, 5, 10),
            4,
            1,
            2,
            1,
            1,
            3,
            1,
            2,
            25,
            one_third_pct,
            pytest.approx(200 / 3),
            6,
        ),
        (AS_OF, 1, 0, 1, 0, 0, 1, 0, 0, 0, None, None, None),
    ]


def test_peer_benchmarks_use_exact_median_and_rank_ties_equally(spark):
    revenues = {"a": 10, "b": 5, "c": 10, "d": 0, "e": None}
    master_df = create_raw_df(
        spark,
        "company_master",
        [
            {
                "company_uuid": key,
                "name": "Ace",
                "statements": [{"total_revenue": revenue}],
                "sector_tags": [{"sector": "Fintech"}] * 2
                + [{"sector": "AI"}] * (key == "b"),
            }
            for key, revenue in revenues.items()
        ],
    )
    benchmarks_df = company_standing.peer_benchmarks(
        company_profiles(master_df), master_df
    )
    assert collect_sorted_rows(
        benchmarks_df.drop("last_funding_stage", "total_revenue")
    ) == [
        ("a", "Fintech", 4, 7.5, "above", 1),
        ("b", "AI", 1, 5, "at", 1),
        ("b", "Fintech", 4, 7.5, "below", 3),
        ("c", "Fintech", 4, 7.5, "above", 1),
        ("d", "Fintech", 4, 7.5, "below", 4),
    ]


def order(post_id, email, day, total, *items, status="wc-completed"):
    return {
        "post_id": post_id,
        "post_type": "shop_order",
        "post_status": status,
        "post_date": parse_utc(day),
        "meta": make_meta(_billing_email=email, _order_total=str(total)),
        "order_items": [
            {"order_item_name": name, "order_item_type": "line_item"} for name in items
        ],
    }


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Run the report queries and return a function that gets their sorted rows by query name.

    The input has two customers: one buys two plans in one order soon after buying a summit
    pass, and the other renews an annual plan.
    """
    ada, bela = "ada@one.invalid", "bela@two.invalid"
    payment = {
        "id": "p",
        "created_at": 10**9,
        "captured": True,
        "amount": 30_000,
        "email": ada,
    }
    orders_csv = (
        f"Order ID,Order Total,Billing Email Address\n7,300,{ada}\n8,50,{ada}\n"
    )
    input_dir = write_input(
        tmp_path_factory.mktemp("shop"),
        shop_posts=[
            order(1, ada, "2025-01-10", 500, "Retail Summit Select Pass"),
            order(
                2,
                ada,
                "2025-01-11",
                900,
                "Retail Summit All Access",
                status="wc-refunded",
            ),
            order(
                3, ada, "2025-01-20", 300, "Reader Plus Annual", "Reader Plus Monthly"
            ),
            order(4, bela, "2024-01-01", 100, "Reader Plus Annual"),
            order(5, bela, "2025-01-01", 100, "Reader Plus Annual"),
        ],
        export_files=[make_export_file(1, "store", orders_csv, store="ai")],
        api_payloads=[
            payload(
                1, "payments", "2026-01-01", payment | {"notes": {"shop_order_id": "7"}}
            )
        ],
        company_master=[
            {
                "company_uuid": key,
                "name": f"Firm {key}",
                "funding_rounds": [{"amount_raised_in_usd": amount}],
                "sector_tags": [{"sector": sector} for sector in sectors],
            }
            for key, amount, sectors in [
                ("a", 5, ["AI", "Fintech"]),
                ("b", 7, ["Fintech"]),
            ]
        ],
    )
    query_names = (
        "membership_plan_value",
        "event_pass_tiers",
        "revenue_kpis",
        "event_conversion_funnel",
        "payment_order_reconciliation",
        "company_rankings",
    )
    with JobPool(spark) as pool:
        futures = {
            n: pool.submit(lambda n: QUERIES[n](spark, input_dir).toArrow(), n)
            for n in query_names
        }
    return lambda name: collect_sorted_rows(futures[name].result())


def test_two_plans_in_one_order_do_not_count_as_renewal(report):
    assert report("membership_plan_value") == [("Annual", 2, 1, Decimal(500), 50, 250)]


def test_paid_pass_takes_precedence_over_refunded_higher_tier(report):
    assert [row[1:] for row in report("event_pass_tiers")] == [
        ("Retail Summit", 2025, "Select", "Retail Summit Select Pass", True, 2, 1)
    ]


def test_revenue_counts_completed_lines_only(report):
    assert report("revenue_kpis")[-1] == ("total", "all", 6, 5, 1, 0, 1300, 260)


def test_guest_joining_within_30_days_counts_as_conversion(report):
    assert report("event_conversion_funnel") == [
        ("Retail Summit", 2025, 1, 1, 0, 500, 900, 1, 100)
    ]


def test_reconciliation_matches_only_orders_with_captured_payment(report):
    assert report("payment_order_reconciliation") == [
        ("ai", "7", 300, 1, 300, 0, "matched"),
        ("ai", "8", 50, 0, 0, 0, "unpaid"),
    ]


def test_company_funding_is_fully_attributed_to_each_sector(report):
    assert report("company_rankings") == [
        ("sector_funding", 1, "Fintech", None, 12),
        ("sector_funding", 2, "AI", None, 5),
    ]


def test_account_status_prunes_unused_contact_columns(spark, tmp_path, monkeypatch):
    contact_model = MODELS["dim_contact"]

    def build_with_failing_column(*inputs):
        return contact_model.build(*inputs).selectExpr(
            "*", "string(raise_error('read')) AS unread"
        )

    monkeypatch.setitem(
        MODELS, "dim_contact", replace(contact_model, build=build_with_failing_column)
    )
    employment_meta = make_meta(billing_company="Ace Labs", billing_seniority="Founder")
    input_dir = write_input(
        tmp_path,
        site_users=[
            {"user_id": 1, "user_email": "asha@ace.invalid", "meta": employment_meta}
        ],
        company_master=[{"company_uuid": "ace", "name": "Ace Labs"}],
    )
    accounts_df = QUERIES["company_account_status"](spark, input_dir)
    columns = ("company_uuid", "contacts_count", "decision_maker_captured")
    assert collect_sorted_rows(accounts_df, *columns) == [("ace", 1, True)]
