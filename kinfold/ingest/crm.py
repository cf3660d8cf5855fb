"""Append versions of CRM contacts, companies and deals to one bronze table per feed."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros

from kinfold.concurrency import run_concurrently
from kinfold.functions.dates import api_timestamp, utc_date
from kinfold.ingest.audit import BY_LOAD_DAY, LoadRun
from kinfold.operators.frames import create_local_dataframe, union_all
from kinfold.operators.increments import filter_new_rows
from kinfold.sources.payloads import FETCH_ORDER, parse_feed_payloads
from kinfold.storage.scratch import stage
from kinfold.storage.table import Table

INITIAL_LOOKBACK = timedelta(days=3650)
ROWS_PER_WINDOW = 200_000_000


@dataclass(frozen=True)
class Feed:
    """Config for a CRM object type: its last-modified property and column-to-property mapping.

    A column added here is added to the bronze table's schema on the next load.
    """

    name: str
    modified_property: str
    columns: Mapping[str, str]


CONTACTS = Feed(
    "crm_contacts",
    "lastmodifieddate",
    {
        "email": "email",
        "first_name": "firstname",
        "last_name": "lastname",
        "phone": "phone",
        "designation": "jobtitle",
        "company_name": "company",
        "city": "city",
        "linkedin_url": "linkedin_url",
        "lifecycle_stage": "lifecyclestage",
        "lead_score": "lead_score",
        "owner_id": "owner_id",
    },
)
COMPANIES = Feed(
    "crm_companies",
    "hs_lastmodifieddate",
    {
        "company_name": "name",
        "domain": "domain",
        "industry": "industry",
        "description": "description",
        "employee_count": "numberofemployees",
        "annual_revenue": "annualrevenue",
        "founded_year": "founded_year",
        "lifecycle_stage": "lifecyclestage",
        "owner_id": "owner_id",
    },
)
DEALS = Feed(
    "crm_deals",
    "hs_lastmodifieddate",
    {
        "deal_name": "dealname",
        "amount": "amount",
        "deal_stage": "dealstage",
        "is_closed": "hs_is_closed",
        "is_closed_won": "hs_is_closed_won",
        "close_date": "closedate",
        "owner_id": "owner_id",
    },
)
FEEDS = (CONTACTS, COMPANIES, DEALS)


def versions(api_payloads: DataFrame, feed: Feed) -> DataFrame:
    """Flatten feed payloads with an object ID, keeping raw properties and associations as JSON."""
    payload_schema = (
        "archived: boolean, properties: map<string, string>, associations: string"
    )
    objects_df = parse_feed_payloads(
        api_payloads, feed.name, payload_schema
    ).selectExpr(
        *FETCH_ORDER,
        "feed",
        "body.properties.hs_object_id AS object_id",
        "body.properties.createdate AS created_at",
        f"body.properties.{feed.modified_property} AS modified_at",
        "body.archived IS TRUE AS archived",
        *[
            f"body.properties.{source} AS {column}"
            for column, source in feed.columns.items()
        ],
        "to_json(body.properties) AS properties_json",
        "body.associations AS associations_json",
    )
    timestamp_cols = {
        name: api_timestamp(name) for name in ("created_at", "modified_at")
    }
    return objects_df.filter("object_id IS NOT NULL").withColumns(timestamp_cols)


def append_new(table: Table, fetched: DataFrame, load: LoadRun) -> None:
    """Append versions whose `fetch_id` is not already in the table."""
    _append_versions(
        table,
        stage(fetched, "versions") if table.exists() else fetched,
        load,
        load.run_id,
    )


def append_from_cursor(
    table: Table,
    fetched: DataFrame,
    load: LoadRun,
    first_cursor: datetime | None = None,
    rows_per_window: int = ROWS_PER_WINDOW,
) -> None:
    """Append versions modified at or after the table's cursor, then advance the cursor.

    Rows are loaded in `modified_at` windows; a small load uses a single window. The cursor is
    checkpointed after each window is written, so an interrupted run resumes at the unfinished one.
    Without a cursor, loading starts at `first_cursor` (default: ten years before the load).
    """
    spark, (bronze_dir, table_name) = table.spark, table.path.rsplit("/", 1)
    cursor_table = Table(spark, f"{bronze_dir}/_cursors/{table_name}")
    start = first_cursor or load.started_at - INITIAL_LOOKBACK
    cursor = (
        cursor_table.read().first().cursor_micros
        if cursor_table.exists()
        else _to_epoch_micros(start)
    )
    changes_df = fetched.filter(unix_micros("modified_at") >= cursor)
    changes_df = stage(changes_df.sortWithinPartitions("modified_at"), table_name)
    for window_end in _compute_window_ends(changes_df, rows_per_window) or [cursor]:
        bounds = (timestamp_micros(lit(bound)) for bound in (cursor, window_end))
        _append_versions(
            table,
            changes_df.filter(col("modified_at").between(*bounds)),
            load,
            label=None,
        )
        cursor = window_end
        cursor_table.replace(
            create_local_dataframe(spark, [(cursor,)], "cursor_micros bigint"),
            load.run_id,
        )
    table.relabel(load.run_id)


def ingest_changes(
    api_payloads: DataFrame,
    bronze_dir: str,
    load: LoadRun,
    first_cursor: datetime | None = None,
    rows_per_window: int = ROWS_PER_WINDOW,
) -> DataFrame:
    """Incrementally load each feed from its cursor and return all stored versions."""
    spark = api_payloads.sparkSession

    def ingest_feed(feed: Feed) -> DataFrame:
        table = Table(spark, f"{bronze_dir}/{feed.name}")
        append_from_cursor(
            table, versions(api_payloads, feed), load, first_cursor, rows_per_window
        )
        return table.read()

    return union_all(run_concurrently(spark, ingest_feed, FEEDS))


def _append_versions(
    table: Table, fetched: DataFrame, load: LoadRun, label: str | None
) -> None:
    if table.exists():
        fetched = filter_new_rows(fetched, table.read(), "fetch_id")
    table.append(load.stamp(fetched, col("feed")), label, BY_LOAD_DAY)


def _compute_window_ends(changes_df: DataFrame, rows_per_window: int) -> list[int]:
    """Batch whole days into windows and return each window's max `modified_at` in epoch micros."""
    daily_stats_df = changes_df.groupBy(utc_date("modified_at")).agg(
        F.max(unix_micros("modified_at")).alias("last"), count("*").alias("rows")
    )
    window_ends = []
    window_row_count = rows_per_window
    for max_modified_micros, row_count in sorted(
        daily_stats_df.select("last", "rows").collect()
    ):
        if window_row_count >= rows_per_window:
            window_ends.append(max_modified_micros)
            window_row_count = 0
        window_ends[-1] = max_modified_micros
        window_row_count += row_count
    return window_ends


def _to_epoch_micros(dt: datetime) -> int:
    return round(dt.timestamp() * 1_000_000)
