"""Catalog of warehouse models, with their build functions, dependencies and storage layers."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc

from kinfold.activation import (
    audiences,
    company_sync,
    consent,
    crm_writeback,
    derived_fields,
    tracked_events,
)
from kinfold.identity import employers, records, resolution
from kinfold.ingest import app, history_orders, landing, payments, store_orders, surveys
from kinfold.ingest import crm as crm_feeds
from kinfold.ingest.audit import LoadRun
from kinfold.ingest.received_files import append_new_files
from kinfold.learning import churn
from kinfold.models import (
    app_usage,
    calendar,
    careers,
    companies,
    company_standing,
    contacts,
    crm,
    engagement,
    enrichment,
    events,
    fallbacks,
    funding,
    guests,
    interests,
    journeys,
    lifecycle,
    mail_people,
    newsletters,
    orders,
    rollups,
    submissions,
    touchpoints,
    web_forms,
    wide,
)
from kinfold.sources.csv_files import CsvExports, parse_exports
from kinfold.sources.tables import SCHEMAS
from kinfold.storage.table import TableLayout, Table

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"

# Inputs that refer to run parameters, not models.
SPARK, OFFER, AS_OF = "spark", "offer", "as_of"

SaveFn = Callable[[Table, DataFrame, LoadRun], None]


def _replace_table(table: Table, rows: DataFrame, load: LoadRun) -> None:
    table.replace(rows, load.run_id)


def _save_partitioned_by_month(day: str) -> SaveFn:
    """Return a save function that overwrites a fact table, partitioned by `month` for pruning."""

    def save(table: Table, rows: DataFrame, load: LoadRun) -> None:
        with_month = rows.withColumn("month", trunc(day, "month"))
        table.replace(with_month, load.run_id, TableLayout(("month",), gathered=True))

    return save


@dataclass(frozen=True)
class Model:
    """A dataset built from upstream models, which are passed to `build` in the order of `inputs`.

    A model with a `layer` can be written to it by `save`; one without is an intermediate step.
    A model that is read more than once is first staged in scratch storage, unless `is_cheap` marks
    it as cheap to recompute. `rereads` lists the inputs that `build` itself evaluates repeatedly.
    `follows_log` marks an incremental model, which only needs data landed since its last run.
    """

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    layer: str | None = None
    save: SaveFn = _replace_table
    rereads: tuple[str, ...] = ()
    is_cheap: bool = False
    follows_log: bool = False


def _raw_model(name: str) -> Model:
    """Define a model for a raw table that is read in place or landed in bronze unchanged."""
    read = partial(landing.RawTableCatalog.read, name=name)
    return Model(read, (OFFER,), BRONZE, partial(landing.land, name), is_cheap=True)


def _payload_model(build: Callable[[DataFrame], DataFrame], save: SaveFn) -> Model:
    return Model(build, ("api_payloads",), BRONZE, save, follows_log=True)


def _export_model(
    file_kind: str, build: Callable[[CsvExports], DataFrame], save: SaveFn
) -> Model:
    def parse(export_files: DataFrame) -> DataFrame:
        return build(parse_exports(export_files, file_kind))

    return Model(parse, ("export_files",), BRONZE, save, follows_log=True)


_BRONZE_MODELS = {
    **{name: _raw_model(name) for name in SCHEMAS},
    **{
        feed.name: _payload_model(
            partial(crm_feeds.versions, feed=feed), crm_feeds.append_new
        )
        for feed in crm_feeds.FEEDS
    },
    "survey_responses": _payload_model(surveys.first_responses, surveys.append_new),
    "payments": _payload_model(payments.current_payments, payments.merge),
    "store_orders": _export_model(
        store_orders.FILE_KIND, store_orders.latest_lines, store_orders.merge
    ),
    "history_orders": _export_model(
        history_orders.FILE_KIND, history_orders.real_orders, append_new_files
    ),
    "app_profiles": _export_model(app.FILE_KIND, app.profiles, append_new_files),
}

_PER_SOURCE_MODELS = {
    "form_field_map": Model(web_forms.field_map, ("form_defs",), SILVER),
    "form_field_detection": Model(web_forms.detect_fields, ("form_entry_meta",)),
    "form_entry_contacts": Model(
        web_forms.entry_contacts,
        ("form_entries", "form_entry_meta", "form_field_detection", "form_field_map"),
    ),
    "form_profile_links": Model(
        web_forms.profile_links,
        ("form_entries", "form_entry_meta", "form_field_detection"),
        rereads=("form_field_detection",),
    ),
    "crm_contacts_latest": Model(crm.latest_contacts, ("crm_contacts",), SILVER),
    "crm_companies_latest": Model(crm.latest_companies, ("crm_companies",), SILVER),
    "crm_deals_latest": Model(crm.latest_deals, ("crm_deals",), SILVER),
    "mail_profiles": Model(mail_people.profiles, ("mail_people",)),
    "delivery_outcomes": Model(
        touchpoints.delivery_outcomes, ("mail_deliveries", "mail_metrics")
    ),
    "app_engagement_snapshot": Model(app_usage.snapshot, ("app_profiles",)),
    "shop_order_lines": Model(orders.shop_lines, ("shop_posts",)),
    "order_lines": Model(
        orders.all_lines, ("shop_order_lines", "history_orders", "store_orders")
    ),
    "counted_forms": Model(
        submissions.counted_forms, ("form_defs", "form_field_detection")
    ),
    "submissions": Model(
        submissions.all_submissions,
        ("form_entry_contacts", "counted_forms", "survey_responses"),
        rereads=("counted_forms",),
    ),
}

_IDENTITY_MODELS = {
    "contact_records": Model(
        records.contact_records,
        (
            "site_users",
            "mail_profiles",
            "shop_posts",
            "survey_responses",
            "form_entry_contacts",
            "crm_contacts_latest",
            "app_profiles",
        ),
    ),
    "keyed_records": Model(resolution.with_match_keys, ("contact_records",)),
    "identity_resolution": Model(
        resolution.resolve_identities,
        ("keyed_records",),
        SILVER,
        rereads=("keyed_records",),
        is_cheap=True,
    ),
    "unified_contacts": Model(
        resolution.unify_contacts, ("identity_resolution",), SILVER
    ),
    "contact_addresses": Model(
        resolution.person_addresses, ("identity_resolution",), GOLD
    ),
    "company_resolution": Model(
        employers.resolve_companies, ("contact_jobs", "company_master"), SILVER
    ),
}

_DIMENSION_MODELS = {
    "real_people": Model(contacts.real_people, ("unified_contacts",)),
    "contact_keys": Model(contacts.contact_keys, ("real_people",), is_cheap=True),
    "contacts": Model(contacts.clean_contacts, ("real_people", "site_users"), SILVER),
    "dim_contact": Model(contacts.dim_contact, ("contact_keys", "contacts"), GOLD),
    "contact_jobs": Model(contacts.jobs, ("dim_contact",)),
    "companies": Model(companies.company_profiles, ("company_master",), SILVER),
    "dim_company": Model(
        companies.dim_company,
        ("companies",),
        GOLD,
        rereads=("companies",),
        is_cheap=True,
    ),
    "dim_date": Model(calendar.dim_date, (SPARK,), GOLD),
}

_FACT_MODELS = {
    "fact_orders": Model(
        orders.order_facts,
        ("order_lines", "contact_keys"),
        GOLD,
        _save_partitioned_by_month("order_day"),
    ),
    "fact_form_submissions": Model(
        submissions.submission_facts,
        ("submissions", "contact_keys"),
        GOLD,
        _save_partitioned_by_month("submit_day"),
    ),
    "fact_event_attendance": Model(
        events.registration_facts, ("fact_form_submissions",), GOLD, is_cheap=True
    ),
    "fact_marketing_touchpoints": Model(
        touchpoints.touchpoint_facts,
        ("delivery_outcomes", "identity_resolution", "contact_keys"),
        GOLD,
        _save_partitioned_by_month("activity_day"),
    ),
    "fact_crm_deals": Model(
        crm.deal_facts,
        (
            "crm_deals_latest",
            "crm_contacts_latest",
            "crm_companies_latest",
            "contact_keys",
            "dim_company",
        ),
        GOLD,
    ),
    "event_participation": Model(
        events.participation, ("fact_event_attendance", "fact_orders"), SILVER
    ),
    "event_pass_tiers": Model(events.pass_tiers, ("fact_orders",), SILVER),
    "guest_outcomes": Model(guests.guest_outcomes, ("event_guests", AS_OF)),
    "event_registration_lifecycle": Model(
        guests.registration_lifecycle, ("guest_outcomes", "contact_keys"), SILVER
    ),
    "fact_newsletter_engagement": Model(
        newsletters.newsletter_facts,
        ("mail_deliveries", "mail_metrics", "identity_resolution", "contact_keys"),
        GOLD,
    ),
    "property_touches": Model(
        rollups.property_touches,
        ("fact_orders", "event_participation", "fact_form_submissions"),
        is_cheap=True,
    ),
    "fact_property_interactions": Model(
        rollups.property_facts, ("property_touches",), GOLD
    ),
    "fact_investments": Model(funding.investment_facts, ("company_master",), GOLD),
}

_PER_CONTACT_MODELS = {
    "contact_subscriptions": Model(
        mail_people.contact_subscriptions, ("contact_keys", "mail_profiles")
    ),
    "contact_order_rollup": Model(rollups.order_rollup, ("fact_orders",)),
    "contact_event_rollup": Model(rollups.event_rollup, ("event_participation",)),
    "contact_activity_rollup": Model(
        rollups.activity_rollup,
        ("contact_keys", "fact_form_submissions", "fact_marketing_touchpoints"),
    ),
    "contact_properties": Model(rollups.property_rollup, ("property_touches",)),
    "contact_top_pass": Model(events.top_pass_tier, ("event_pass_tiers",)),
    "stated_values": Model(
        fallbacks.stated_values,
        (
            "identity_resolution",
            "site_users",
            "mail_profiles",
            "shop_posts",
            "form_entry_contacts",
            "form_profile_links",
            "survey_responses",
        ),
    ),
    "contact_source_fallbacks": Model(
        fallbacks.source_fallbacks, ("dim_contact", "stated_values"), GOLD
    ),
    "contact_filled_fields": Model(
        fallbacks.beside_the_dimension, ("contact_source_fallbacks",)
    ),
    "paid_periods": Model(lifecycle.paid_periods, ("fact_orders", AS_OF)),
    "contact_lifecycle": Model(
        lifecycle.contact_lifecycle,
        (
            "contact_subscriptions",
            "paid_periods",
            "mail_profiles",
            "contact_order_rollup",
            "contact_sales_status",
            AS_OF,
        ),
        GOLD,
    ),
    "contact_journeys": Model(
        journeys.contact_journeys,
        (
            "contact_keys",
            "site_users",
            "fact_form_submissions",
            "fact_orders",
            "fact_marketing_touchpoints",
            AS_OF,
        ),
        GOLD,
    ),
    "churn_risk": Model(
        churn.churn_scores,
        ("shop_order_lines", "mail_people", "mail_deliveries", "mail_metrics", AS_OF),
    ),
    "contact_engagement": Model(
        engagement.contact_engagement,
        (
            "contact_keys",
            "app_engagement_snapshot",
            "contact_subscriptions",
            "contact_activity_rollup",
            "contact_order_rollup",
            "contact_event_rollup",
            "event_participation",
            AS_OF,
        ),
        rereads=("event_participation",),
    ),
    "contact_sales_status": Model(
        crm.contact_sales_status, ("contact_keys", "crm_contacts_latest")
    ),
    "contact_company_enrichment": Model(
        enrichment.company_enrichment, ("dim_contact", "companies")
    ),
    "contact_person_enrichment": Model(
        enrichment.person_enrichment,
        ("dim_contact", "people_profiles", "company_master"),
    ),
    "contact_interest_tags": Model(
        interests.interest_tags,
        (
            "fact_form_submissions",
            "event_participation",
            "contact_subscriptions",
            "contact_company_enrichment",
        ),
        rereads=("fact_form_submissions", "contact_company_enrichment"),
    ),
}

_WIDE_MODELS = {
    "contact_360": Model(
        wide.contact_360,
        (
            "dim_contact",
            "contact_engagement",
            "contact_properties",
            "contact_interest_tags",
            "contact_sales_status",
            "contact_company_enrichment",
            "contact_person_enrichment",
            "contact_filled_fields",
            "contact_top_pass",
        ),
        GOLD,
    ),
    "company_360": Model(
        wide.company_360,
        ("dim_company", "dim_contact", "contact_order_rollup", "crm_companies_latest"),
        GOLD,
    ),
}

_RESEARCH_MODELS = {
    "profile_careers": Model(
        careers.profile_careers,
        ("people_profiles", "career_periods", "company_records", AS_OF),
        SILVER,
    ),
    "company_key_people": Model(
        careers.key_people,
        ("people_profiles", "companies", "contact_person_enrichment"),
        SILVER,
    ),
    "company_funding_profile": Model(
        company_standing.funding_profile,
        ("companies", "company_master", "company_records"),
        GOLD,
    ),
    "target_accounts": Model(
        company_standing.target_accounts, ("company_records", AS_OF)
    ),
    "company_account_status": Model(
        company_standing.account_status,
        (
            "dim_company",
            "company_resolution",
            "contact_jobs",
            "contact_engagement",
            "contact_lifecycle",
            "fact_crm_deals",
            "target_accounts",
        ),
        GOLD,
    ),
}

_OUTBOUND_MODELS = {
    "logged_activities": Model(
        consent.logged_activities, ("sales_activities", "crm_contacts_latest")
    ),
    "opt_outs": Model(
        consent.opt_outs,
        ("contact_keys", "contact_subscriptions", "app_profiles", "logged_activities"),
    ),
    "contactable": Model(consent.contactable, ("contact_keys", "opt_outs")),
    "subscribers": Model(wide.contact_360, ("dim_contact", "contact_subscriptions")),
    "marketing_candidates": Model(
        audiences.marketing_candidates,
        ("subscribers", "fact_marketing_touchpoints", "fact_event_attendance"),
    ),
    "marketing_audience": Model(
        audiences.marketing_audience, ("marketing_candidates", AS_OF)
    ),
    "sales_audience": Model(
        audiences.sales_audience,
        (
            "contactable",
            "contact_subscriptions",
            "contact_sales_status",
            "company_resolution",
            "target_accounts",
            "logged_activities",
            AS_OF,
        ),
    ),
    "tracked_events": Model(
        tracked_events.tracked_events,
        (
            "contactable",
            "fact_orders",
            "fact_event_attendance",
            "fact_marketing_touchpoints",
        ),
    ),
    "renewal_events": Model(
        lifecycle.renewal_events,
        ("paid_periods", "contact_keys", "opt_outs"),
        rereads=("paid_periods",),
    ),
    "scored_contacts": Model(wide.contact_360, ("dim_contact", "contact_engagement")),
    "crm_updates": Model(
        crm_writeback.crm_updates, ("crm_contacts_latest", "scored_contacts")
    ),
    "audience_employers": Model(
        company_sync.audience_employers, ("sales_audience", "company_resolution")
    ),
    "crm_company_records": Model(
        company_sync.company_records,
        (
            "companies",
            "company_master",
            "company_funding_profile",
            "crm_companies_latest",
            "audience_employers",
        ),
        rereads=(
            "company_funding_profile",
            "crm_companies_latest",
            "audience_employers",
        ),
    ),
    "person_fields": Model(
        derived_fields.person_fields, ("profile_careers", "company_master")
    ),
    "employer_fields": Model(
        derived_fields.employer_fields,
        ("company_funding_profile", "company_account_status"),
    ),
    "derived_fields": Model(
        derived_fields.derived_fields,
        (
            "contact_360",
            "contact_lifecycle",
            "contact_journeys",
            "event_registration_lifecycle",
            "churn_risk",
            "person_fields",
            "employer_fields",
            AS_OF,
        ),
    ),
}

MODELS = (
    _BRONZE_MODELS
    | _PER_SOURCE_MODELS
    | _IDENTITY_MODELS
    | _DIMENSION_MODELS
    | _FACT_MODELS
    | _PER_CONTACT_MODELS
    | _WIDE_MODELS
    | _RESEARCH_MODELS
    | _OUTBOUND_MODELS
)


def build_incremental_catalog(first_cursor: datetime | None = None) -> dict[str, Model]:
    """Return a catalog that loads CRM feeds from cursors and payments from a high-water mark."""
    save_from_cursor = partial(crm_feeds.append_from_cursor, first_cursor=first_cursor)
    return MODELS | {
        **{
            feed.name: replace(MODELS[feed.name], save=save_from_cursor)
            for feed in crm_feeds.FEEDS
        },
        "payments": _payload_model(
            payments.flatten, payments.merge_from_high_water_mark
        ),
    }
