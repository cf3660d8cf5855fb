"""Build, load, search and export a customer-data warehouse."""

import inspect
import logging
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kinfold.activation import audiences, changes
from kinfold.identity.resolution import with_address_lists
from kinfold.ingest import app, databases, history_orders, mail, store_orders
from kinfold.ingest.audit import LoadRun
from kinfold.insights import search
from kinfold.models.companies import TAG_FLAGS
from kinfold.plans import daily, reports
from kinfold.plans.catalog import BRONZE, MODELS
from kinfold.plans.warehouse import Warehouse
from kinfold.quality.gate import QualityError
from kinfold.queries import dashboard
from kinfold.queries.registry import QUERIES
from kinfold.session import session_builder
from kinfold.sources.jdbc import read_jdbc_table
from kinfold.storage.exports import export_csv
from kinfold.storage.lock import RunInProgress

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and display or export its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name:30} {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kinfold").setLevel(logging.INFO)
    try:
        result_df = options.run(session_builder().getOrCreate(), options)
    except (FileNotFoundError, QualityError, RunInProgress) as error:
        raise SystemExit(f"kinfold {options.command}: {error}") from error
    if result_df is not None and options.csv:
        export_csv(result_df, options.csv)
    elif result_df is not None:
        result_df.show(options.rows, truncate=40)


def _build(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run or resume the daily job."""
    if options.from_cursors:
        warehouse = Warehouse(spark, options.warehouse)
        return daily.load_increment(
            warehouse, options.input, options.as_of, options.run_id
        )
    return daily.build_warehouse(
        spark, options.input, options.warehouse, options.as_of, options.run_id
    )


def _enrich(spark: SparkSession, options: Namespace) -> DataFrame:
    """Add lifecycles, journeys, careers, accounts and other facts to a validated build."""
    return daily.enrich(
        Warehouse(spark, options.warehouse), options.as_of, options.run_id
    )


def _activate(spark: SparkSession, options: Namespace) -> None:
    """Write audience changes, events and CRM updates from a validated build."""
    daily.activate(Warehouse(spark, options.warehouse), options.as_of, options.run_id)


def _rollback(spark: SparkSession, options: Namespace) -> None:
    """Roll back a destination's last sync for a subject (its audience by default)."""
    outbox = Warehouse(spark, options.warehouse).outbox(options.destination)
    subject = options.subject
    count = (
        changes.roll_back(outbox, subject) if subject else audiences.roll_back(outbox)
    )
    print(f"published {count} payloads")


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a table's small files. Run this between loads."""
    Warehouse(spark, options.warehouse).table(options.name, options.layer).compact()


def _list_unused_folders(spark: SparkSession, options: Namespace) -> None:
    """List folders of superseded or incomplete model data for a retention job to expire."""
    warehouse = Warehouse(spark, options.warehouse)
    for name in (name for name, model in MODELS.items() if model.layer):
        for folder in warehouse.table(name).unused_folders():
            print(folder)


def _load_database(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest source database tables over JDBC."""
    source_config = tomllib.loads(options.source.read_text())

    def read_table(table: str) -> DataFrame:
        partition_column = source_config["tables"][table]
        return read_jdbc_table(
            spark,
            source_config["url"],
            table,
            partition_column,
            source_config.get("options"),
        )

    bronze_path = Warehouse(spark, options.warehouse).path(BRONZE, databases.FOLDER)
    return databases.refresh_databases(
        spark, list(source_config["tables"]), read_table, bronze_path
    )


def _load_mail(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load Parquet snapshots exported by the email platform."""
    bronze_path = Warehouse(spark, options.warehouse).path(BRONZE, mail.FOLDER)
    return mail.load_snapshots(spark, options.folder, bronze_path, options.workspace)


def _load_stores(spark: SparkSession, options: Namespace) -> None:
    """Merge CSV order exports from a folder with one subfolder per store."""
    table = Warehouse(spark, options.warehouse).table("store_orders")
    store_orders.merge_folder(spark, options.folder, table, LoadRun())


def _load_history(spark: SparkSession, options: Namespace) -> DataFrame:
    """Backfill historical ticket orders from CSV files, replacing existing data."""
    warehouse = Warehouse(spark, options.warehouse)
    orders_table = warehouse.table("history_orders")
    report_table = warehouse.table("history_files", BRONZE)
    history_orders.backfill_paths(
        spark, options.paths, orders_table, report_table, LoadRun()
    )
    return report_table.read()


def _load_app(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the app profiles table from CSV files."""
    table = Warehouse(spark, options.warehouse).table("app_profiles")
    app.load_paths(spark, options.paths, table, LoadRun())


def _run_report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show a dashboard report from a built warehouse."""
    return reports.build_report(Warehouse(spark, options.warehouse), options.name)


def _filter_leads(spark: SparkSession, options: Namespace) -> DataFrame:
    """Filter contacts and show the top leads or export all matches."""
    contacts_df = Warehouse(spark, options.warehouse).read("contact_360")
    filtered_df = _build_filter(search.LeadFilter, options).apply(contacts_df)
    if options.csv:
        return filtered_df.select(*dashboard.LEAD_EXPORT_COLUMNS)
    return search.get_top_leads(filtered_df.select(*dashboard.LEAD_COLUMNS))


def _filter_companies(spark: SparkSession, options: Namespace) -> DataFrame:
    """Filter companies and show the top matches by funding."""
    companies_df = Warehouse(spark, options.warehouse).read("company_360")
    filtered_df = _build_filter(search.CompanyFilter, options).apply(companies_df)
    return search.get_top_funded_companies(
        filtered_df.select(*dashboard.COMPANY_COLUMNS)
    )


def _lookup_contacts(spark: SparkSession, options: Namespace) -> DataFrame:
    """Find contacts by substring match on email, name or company."""
    contacts_df = Warehouse(spark, options.warehouse).read("contact_360")
    return search.find_contacts(
        contacts_df.select(*dashboard.LOOKUP_COLUMNS), options.term
    )


def _show_profile(spark: SparkSession, options: Namespace) -> None:
    """Look up a contact by email and show the full profile, including all addresses."""
    warehouse = Warehouse(spark, options.warehouse)
    contacts_df = warehouse.read("contact_360")
    profile_df = contacts_df.filter(contacts_df.email == options.email.strip().lower())
    addresses_df = warehouse.read("contact_addresses").join(
        profile_df, "unified_contact_id", "left_semi"
    )
    with_address_lists(profile_df, addresses_df).show(truncate=False, vertical=True)


def _run_query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a query directly against the raw tables."""
    query = QUERIES[options.name]
    optional_args = {"output_dir": options.output, "as_of": options.as_of}
    query_params = inspect.signature(query).parameters
    return query(
        spark,
        options.input,
        **{
            name: optional_args[name]
            for name in query_params
            if optional_args.get(name)
        },
    )


def _build_filter[Filter](kind: type[Filter], options: Namespace) -> Filter:
    return kind(**{field.name: getattr(options, field.name) for field in fields(kind)})


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="kinfold", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("queries", help="List the queries.")

    input_args, warehouse_args, run_args, output_args = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    input_args.add_argument("--input", required=True, help="folder of the raw tables")
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder of the warehouse"
    )
    run_args.add_argument(
        "--as-of", required=True, type=date.fromisoformat, help="yyyy-mm-dd"
    )
    run_args.add_argument(
        "--run-id", help="by default the as-of date; a new id rebuilds everything"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    output_args.add_argument(
        "--csv", help="export all rows to this new folder instead of showing them"
    )

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "build", _build, input_args, warehouse_args, run_args, output_args
    ).add_argument(
        "--from-cursors",
        action="store_true",
        help="load CRM changes and payments only from where the last run got to",
    )
    add_command("enrich", _enrich, warehouse_args, run_args, output_args)
    add_command("activate", _activate, warehouse_args, run_args)
    rollback_parser = add_command("rollback", _rollback, warehouse_args)
    rollback_parser.add_argument("destination")
    rollback_parser.add_argument(
        "--subject", help="companies, employment, updates or attributes"
    )
    compact_parser = add_command("compact", _compact, warehouse_args)
    compact_parser.add_argument("layer")
    compact_parser.add_argument("name")
    add_command("unused", _list_unused_folders, warehouse_args)
    add_command(
        "load-database", _load_database, warehouse_args, output_args
    ).add_argument(
        "source",
        type=Path,
        help="TOML file with url, [options] such as user, and [tables] as name = split column",
    )
    load_mail_parser = add_command("load-mail", _load_mail, warehouse_args, output_args)
    load_mail_parser.add_argument("folder")
    load_mail_parser.add_argument("--workspace", help="by default all")
    add_command("load-stores", _load_stores, warehouse_args).add_argument("folder")
    add_command(
        "load-history", _load_history, warehouse_args, output_args
    ).add_argument("paths", nargs="+")
    add_command("load-app", _load_app, warehouse_args).add_argument("paths", nargs="+")
    add_command("report", _run_report, warehouse_args, output_args).add_argument(
        "name", choices=reports.REPORTS
    )
    add_command("lookup", _lookup_contacts, warehouse_args, output_args).add_argument(
        "term"
    )
    add_command("profile", _show_profile, warehouse_args).add_argument("email")

    leads_parser = add_command("leads", _filter_leads, warehouse_args, output_args)
    leads_parser.add_argument("--min-score", type=float)
    leads_parser.add_argument("--min-sources", type=int)
    leads_parser.add_argument("--sector")
    leads_parser.add_argument("--city")
    for flag in ("--has-orders", "--reachable", "--at-unicorn", "--premier-alumni"):
        leads_parser.add_argument(flag, action="store_true")

    companies_parser = add_command(
        "companies", _filter_companies, warehouse_args, output_args
    )
    companies_parser.add_argument("--sector")
    companies_parser.add_argument("--min-funding-usd", type=int)
    companies_parser.add_argument("--tag", choices=TAG_FLAGS.values())

    query_parser = add_command("query", _run_query, input_args, output_args)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see `kinfold queries`"
    )
    query_parser.add_argument(
        "--output", help="folder for what the query writes; by default scratch"
    )
    query_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="for queries that depend on a day"
    )
    return parser
