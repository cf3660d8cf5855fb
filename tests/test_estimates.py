"""Tests comparing model predictions with holdout data and approximations with exact values."""

from datetime import date, timedelta

import duckdb
import pandas as pd
import pytest
from pyspark.sql.functions import col

from kinfold.learning import churn, first_names
from kinfold.models import accounts, memberships
from kinfold.queries import contacts, marketing, orders
from kinfold.queries.building import model, models
from kinfold.sources.tables import read_table
from tests.support import parse_utc, make_meta, create_raw_df, collect_sorted_rows

CUTOFF = date(2025, 6, 15)


@pytest.fixture(scope="module")
def sample_dir(data_dir):
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="module")
def churn_scores(spark, sample_dir):
    return orders.membership_churn_model(spark, sample_dir).toArrow()


def test_gender_labels_meet_accuracy_threshold_on_holdout(spark, sample_dir, tmp_path):
    labels_df = contacts.first_name_labelling(spark, sample_dir, str(tmp_path))
    users_df = accounts.with_meta_columns(
        read_table(spark, sample_dir, "site_users"), "gender"
    )
    holdout_df = users_df.where(
        col("user_registered") >= contacts.HOLDOUT_START
    ).selectExpr("user_id", "gender AS declared")
    eval_df = (
        labels_df.join(holdout_df, "user_id")
        .where("declared IN ('male', 'female')")
        .dropna()
    )
    assert eval_df.count() >= 500
    assert eval_df.where("gender = declared").count() / eval_df.count() >= 0.85
    (export_dir,) = (tmp_path / "exports" / "first_name_labels").iterdir()
    exported_df = spark.read.csv(str(export_dir), header=True)
    assert exported_df.count() == users_df.count()


def test_labelling_ignores_holdout_genders_and_accepts_custom_scorer(spark):
    # Synthetic users: one training example for the suffix, five conflicting holdouts, one nameless.
    people = [
        ("Zorita", "female", "2024-01-01"),
        *[(" melita", "male", "2026-01-01")] * 5,
    ]
    people.append(("n/a", "male", "2024-01-01"))
    users_df = create_raw_df(
        spark,
        "site_users",
        [
            {
                "user_id": n,
                "user_registered": parse_utc(day),
                "meta": make_meta(first_name=name, gender=gender),
            }
            for n, (name, gender, day) in enumerate(people)
        ],
    )

    def predict_labels(scorer):
        labels_df = first_names.label_users(users_df, parse_utc("2025-01-01"), scorer)
        return dict(collect_sorted_rows(labels_df, "first_name", "gender"))

    def always_predict_male(batch):
        return pd.DataFrame({"gender": ["male"] * len(batch), "confidence": "high"})

    assert predict_labels(None) == {
        "Zorita": "female",
        "Melita": "female",
        None: "unknown",
    }
    assert predict_labels(always_predict_male) == {
        "Zorita": "male",
        "Melita": "male",
        None: "unknown",
    }


def test_churn_scores_rank_churned_members_above_retained(
    spark, sample_dir, churn_scores
):
    order_lines_df = model(spark, sample_dir, "shop_order_lines")
    purchases = collect_sorted_rows(
        memberships.purchases(order_lines_df), "email", "order_day"
    )
    year = timedelta(days=365)
    scores_pdf = churn_scores.to_pandas()
    assert set(scores_pdf.email) == {
        email for email, day in purchases if CUTOFF - year <= day < CUTOFF
    }
    prior_purchase_emails = [email for email, day in purchases if day < CUTOFF]
    assert list(scores_pdf.purchases) == [
        prior_purchase_emails.count(email) for email in scores_pdf.email
    ]

    churned = ~scores_pdf.email.isin(
        {email for email, day in purchases if CUTOFF <= day < CUTOFF + year}
    )
    mean_rank = scores_pdf.churn_risk_score.rank()[churned].mean()
    roc_auc = (mean_rank - (churned.sum() + 1) / 2) / (~churned).sum()
    assert roc_auc >= 0.75
    assert scores_pdf.churn_risk_score.between(0, 1).all()


def test_churn_scores_have_no_future_data_leakage(spark, sample_dir, churn_scores):
    order_lines_df, people_df, deliveries_df, metrics_df = models(
        spark,
        sample_dir,
        "shop_order_lines",
        "mail_people",
        "mail_deliveries",
        "mail_metrics",
    )
    cutoff_ts = parse_utc(CUTOFF.isoformat())
    pre_cutoff_scores_df = churn.churn_scores(
        order_lines_df.where(col("order_date") < cutoff_ts),
        people_df,
        deliveries_df.where(col("created_at") < cutoff_ts),
        metrics_df.where(col("created_at") < cutoff_ts),
        CUTOFF,
    )
    assert collect_sorted_rows(pre_cutoff_scores_df) == collect_sorted_rows(
        churn_scores
    )


def test_campaign_reach_estimate_is_within_error_bounds(spark, sample_dir):
    exact_rows = duckdb.execute(
        """
        SELECT campaign_id, period, count(*), count(DISTINCT internal_customer_id),
               count(DISTINCT internal_customer_id) FILTER (opened IS NOT NULL),
               list(epoch(opened - created_at)) FILTER (opened IS NOT NULL)
        FROM (SELECT DISTINCT *,
                     unnest([strftime(timezone('UTC', created_at), '%Y-%m'), 'all']) AS period
              FROM read_parquet($1 || '/mail_deliveries.parquet') WHERE campaign_id IS NOT NULL)
        LEFT JOIN (SELECT delivery_id, min(created_at) AS opened
                   FROM read_parquet($1 || '/mail_metrics.parquet') WHERE metric = 'opened'
                   GROUP BY ALL) USING (delivery_id)
        GROUP BY ALL ORDER BY campaign_id, period
        """,
        [sample_dir],
    ).fetchall()
    estimated_rows = collect_sorted_rows(
        marketing.campaign_reach_estimate(spark, sample_dir)
    )
    for (*estimated, median), (*exact, delays) in zip(
        estimated_rows, exact_rows, strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05, abs=3)
        assert (median is None) == (delays is None)
        if delays:
            assert sum(delay < median for delay in delays) <= 0.55 * len(delays)
            assert sum(delay > median for delay in delays) <= 0.55 * len(delays)
