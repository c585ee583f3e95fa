"""Command-line interface. Each job command runs in a single transaction on the given warehouse."""

import argparse
import json
import logging
import re
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial, reduce, wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fleetfuel import tables
from fleetfuel.catalog import QUERIES
from fleetfuel.functions.times import YEAR_MONTH
from fleetfuel.jobs import (
    JobRejectedError,
    archive,
    edits,
    feeds,
    files,
    maintenance,
    reports,
    tanks,
)
from fleetfuel.jobs.alerts import follow_limit_edits, get_pending_alerts
from fleetfuel.jobs.cycle import run_cycle, run_due_cycles
from fleetfuel.jobs.export_folder import ExportFolder
from fleetfuel.jobs.publishing import publish
from fleetfuel.operators.archive import period_totals
from fleetfuel.operators.duplicates import fingerprint_rule, natural_key_rule
from fleetfuel.session import build_session
from fleetfuel.settings import DEFAULTS, Settings
from fleetfuel.sources import inbox
from fleetfuel.sources.responses import LOADED_FEEDS
from fleetfuel.sources.soap_files import SALES_RESPONSE_LAYOUT, XmlLayout
from fleetfuel.streaming import loads, usage
from fleetfuel.streaming.deliveries import SinkConfig, read_parquet_stream
from fleetfuel.tables import Table
from fleetfuel.warehouse import Transaction, Warehouse

DATASETS = {
    member.name: member
    for module in (tables, reports, archive, tanks)
    for member in vars(module).values()
    if isinstance(member, Table)
}
DUPLICATE_RULES = {"natural-key": natural_key_rule, "fingerprint": fingerprint_rule}
STREAM_SOURCES = {
    "ingest": tables.API_RESPONSES,
    "shell-dedupe": tables.FUEL_EVENTS,
    "archive": tables.TURPAK_SALES,
    "usage": tables.FUEL_EVENTS,
    "alerts": tables.FUEL_EVENTS,
}

Argument = tuple[str, dict]
_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], None], tuple[Argument, ...]]
] = {}


def _argument(name: str, description: str | None = None, **options) -> Argument:
    return name, {"help": description, **options}


def _month(text: str) -> str:
    if not re.fullmatch(YEAR_MONTH, text):
        raise argparse.ArgumentTypeError(f"{text!r} is not a month like 2026-05")
    return text


_WAREHOUSE = _argument("warehouse", "root folder of the stored tables")
_RESPONSES = _argument("responses", "Parquet dataset of landed responses")
_MONTHS = _argument("--months", "by default all", nargs="+", type=_month)
_FOLDER = _argument(
    "--folder", "write to fixed paths below this folder instead of the warehouse"
)


def _load_json_config(kind: type, path: str) -> object:
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    return kind(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in config.items()
        }
    )


def _command(name: str, *arguments: Argument) -> Callable:
    """Register a handler that takes the session and the parsed arguments as a CLI command."""

    def register(handler: Callable[[SparkSession, Namespace], None]) -> Callable:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


def _transactional_command(name: str, *arguments: Argument) -> Callable:
    """Register a command that runs in a transaction on the warehouse given as its first argument."""

    def register(handler: Callable[[Transaction, Namespace], None]) -> Callable:
        @_command(name, _WAREHOUSE, *arguments)
        @wraps(handler)
        def run_in_transaction(spark: SparkSession, args: Namespace) -> None:
            with Warehouse(spark, args.warehouse).transaction(
                args.as_of or args.settings.now()
            ) as tx:
                handler(tx, args)

        return run_in_transaction

    return register


def _read(spark: SparkSession, table: Table, path: str) -> DataFrame:
    return spark.read.schema(table.schema).parquet(path)


def _export_folder(tx: Transaction, args: Namespace) -> ExportFolder | None:
    return ExportFolder(tx.spark, args.folder) if args.folder else None


def _show(title: str, df: DataFrame, args: Namespace) -> None:
    print(title)
    df.show(args.rows, truncate=60)


@_command(
    "query",
    _argument("data_dir", "folder with one Parquet dataset per table"),
    _argument("name", ", ".join(QUERIES), choices=QUERIES, metavar="name"),
    _argument("--output", "write the result to this new folder instead of printing it"),
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of Parquet tables."""
    result_df = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(args.name, result_df, args)


@_command("show", _WAREHOUSE, _argument("table", choices=DATASETS))
def _inspect(spark: SparkSession, args: Namespace) -> None:
    """Show a stored dataset and the folders that hold its current files."""
    snapshot = Warehouse(spark, args.warehouse).snapshot()
    table = DATASETS[args.table]
    _show("\n".join(snapshot.folders(table)), snapshot.read(table), args)


@_command("superseded", _WAREHOUSE)
def _list_superseded_folders(spark: SparkSession, args: Namespace) -> None:
    """List the folders that hold only replaced or deleted rows, one per line, for a retention job."""
    snapshot = Warehouse(spark, args.warehouse).snapshot()
    for table in DATASETS.values():
        for folder in snapshot.superseded_folders(table):
            print(folder)


@_command("pending-alerts", _WAREHOUSE)
def _pending_alerts(spark: SparkSession, args: Namespace) -> None:
    """Show the queued alerts that no receipt has confirmed yet."""
    _show(
        "Pending", get_pending_alerts(Warehouse(spark, args.warehouse).snapshot()), args
    )


@_command(
    "totals",
    _WAREHOUSE,
    _argument("start", type=datetime.fromisoformat),
    _argument("end", "not included", type=datetime.fromisoformat),
    _argument("--group", "by default all vehicle groups"),
)
def _totals(spark: SparkSession, args: Namespace) -> None:
    """Show a period's totals per source and vehicle group from the stored tables (read-only)."""
    refuellings = archive.register_stored_refuellings_view(
        Warehouse(spark, args.warehouse).snapshot()
    )
    _show(
        "Totals",
        period_totals(refuellings, args.start, args.end, args.group).orderBy(
            "group_name", "source"
        ),
        args,
    )


@_command(
    "reconcile",
    _WAREHOUSE,
    _RESPONSES,
    _argument("--days", "by default the month so far", type=int),
)
def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile Shell's two feeds against the stored events (read-only)."""
    events_df = Warehouse(spark, args.warehouse).read(tables.FUEL_EVENTS)
    responses_df = _read(spark, tables.API_RESPONSES, args.responses)
    result = feeds.check_shell_feeds(
        responses_df, events_df, args.as_of or args.settings.now(), args.days
    )
    _show("Totals", result.totals, args)
    _show("Newest events", result.newest, args)


@_command(
    "stream",
    _WAREHOUSE,
    _argument("path", "folder in which deliveries land"),
    _argument("checkpoint", "shared folder for the progress of this stream"),
    _argument("job", choices=STREAM_SOURCES),
    _argument(
        "--interval",
        "such as '5 minutes'; without it, stop when all files are consumed",
    ),
    _argument("--max-files", "files per micro-batch", type=int),
    _argument(
        "--watermark",
        "for ingest, such as '2 days': drop sales that come later than that; by default none",
    ),
    _argument(
        "--whole-table",
        "for usage and alerts: the folder holds all events, each once",
        action="store_true",
    ),
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on Parquet files as they land in a folder."""
    sink = SinkConfig(
        Warehouse(spark, args.warehouse),
        args.checkpoint,
        args.settings.now,
        args.interval,
    )
    stream_df = read_parquet_stream(
        spark, STREAM_SOURCES[args.job], args.path, args.max_files
    )
    query_factories = {
        "ingest": lambda: loads.ingest_responses(stream_df, sink, args.watermark),
        "shell-dedupe": lambda: loads.keep_best_shell_copies(stream_df, sink),
        "archive": lambda: loads.archive_pump_sales(stream_df, sink),
        "usage": lambda: usage.track_usage(
            stream_df, sink, args.settings, args.whole_table
        ),
        "alerts": lambda: usage.raise_alerts(
            stream_df, sink, args.settings, args.whole_table
        ),
    }
    for batch_id, dropped_count in loads.monitor_late_sales(
        query_factories[args.job]()
    ):
        print(f"Micro-batch {batch_id} dropped {dropped_count} late sales.")


@_transactional_command(
    "adopt", _argument("path", "Parquet dataset"), _argument("table", choices=DATASETS)
)
def _register_dataset(tx: Transaction, args: Namespace) -> None:
    """Initialize a table from an existing Parquet dataset, without copying it."""
    tx.adopt(DATASETS[args.table], args.path)


@_transactional_command(
    "sync",
    _RESPONSES,
    _argument("--feeds", nargs="*", choices=LOADED_FEEDS, default=LOADED_FEEDS),
    _argument("--fallback", "Shell exports to use where Shell's feed has failed"),
    _argument(
        "--shell-exports",
        "a file, or a folder whose newest file is loaded, if Shell's feed is off",
    ),
    _argument("--petrol-exports", "the same for Petrol"),
    _argument(
        "--receipts",
        "receipts of delivered alerts; without them, alerts count as sent when queued",
    ),
    _argument("--report", action=argparse.BooleanOptionalAction, default=True),
    _argument(
        "--all-months",
        "also work on past months that received no events",
        action="store_true",
    ),
)
def _sync(tx: Transaction, args: Namespace) -> None:
    """Load landed responses, evaluate usage against limits, raise alerts and write the report."""
    paths = {
        inbox.SHELL_EXPORT: args.shell_exports,
        inbox.PETROL_EXPORT: args.petrol_exports,
    }
    export_dfs = [
        inbox.land_newest_export(tx.spark, path, kind, args.settings)
        for kind, path in paths.items()
        if path
    ]
    cycle = run_cycle(
        tx,
        _read(tx.spark, tables.API_RESPONSES, args.responses),
        args.settings,
        feeds=args.feeds,
        fallback_files=args.fallback
        and inbox.land_files(
            tx.spark, args.fallback, inbox.SHELL_EXPORT, args.settings
        ),
        exports=reduce(DataFrame.union, export_dfs) if export_dfs else None,
        receipts=args.receipts
        and _read(tx.spark, tables.ALERT_RECEIPTS, args.receipts),
        report=args.report,
        all_months=args.all_months,
    )
    _show("New alerts", cycle.alerts.drop("message"), args)


@_transactional_command("schedule", _RESPONSES)
def _schedule(tx: Transaction, args: Namespace) -> None:
    """Run the scheduled cycles that are due, each with its own responses and alerts."""
    runs_df = run_due_cycles(
        tx,
        _read(tx.spark, tables.API_RESPONSES, args.responses),
        args.settings,
        tx.as_of,
    )
    _show("Cycles", runs_df.orderBy("cycle_at", "source"), args)


@_transactional_command(
    "catch-up",
    _RESPONSES,
    _argument("start", type=datetime.fromisoformat),
    _argument("end", type=datetime.fromisoformat),
)
def _backfill(tx: Transaction, args: Namespace) -> None:
    """Backfill Petrol's sales for a period and show the results per day."""
    slices_df = feeds.catch_up_petrol(
        tx, _read(tx.spark, tables.API_RESPONSES, args.responses), args.start, args.end
    )
    _show("Slices", slices_df.orderBy("slice_no"), args)


@_transactional_command("ingest", _RESPONSES)
def _ingest(tx: Transaction, args: Namespace) -> None:
    """Incrementally load unprocessed responses and record load metrics for each."""
    runs_df = feeds.load_unseen_responses(
        tx, _read(tx.spark, tables.API_RESPONSES, args.responses)
    )
    _show(
        "Responses",
        runs_df.groupBy("source", "status").sum(
            "received", "invalid", "duplicates", "rows_loaded"
        ),
        args,
    )


@_transactional_command("quarantine", _RESPONSES)
def _quarantine(tx: Transaction, args: Namespace) -> None:
    """Quarantine failed responses and invalid sales for inspection."""
    rejects_df = feeds.quarantine_rejects(
        tx, _read(tx.spark, tables.API_RESPONSES, args.responses)
    )
    _show("Rejects", rejects_df.groupBy("feed", "reason").count(), args)


@_transactional_command(
    "import",
    _argument("path", "a file, a folder or a glob"),
    _argument("kind", choices=inbox.FOLDER_FORMATS),
    _argument(
        "--newest", "of a provider's exports, take only the newest", action="store_true"
    ),
)
def _import(tx: Transaction, args: Namespace) -> None:
    """Import a single file or the files in a folder."""
    land_fn = (
        inbox.land_newest_export
        if args.newest and args.kind in inbox.EXPORT_PATTERNS
        else inbox.land_files
    )
    landed_df = land_fn(tx.spark, args.path, args.kind, args.settings)
    if args.kind == inbox.LIMITS:
        edits.load_limit_lists(tx, landed_df)
    elif args.kind == inbox.ROSTER:
        if not files.load_roster_files(tx, landed_df).accepted:
            raise JobRejectedError("no roster file lists a vehicle")
    elif args.kind == inbox.SHELL_UPLOAD:
        _show("Files", files.import_shell_uploads(tx, landed_df).drop("file_key"), args)
    else:
        job = (
            files.import_shell_exports
            if args.kind == inbox.SHELL_EXPORT
            else files.import_petrol_exports
        )
        result = job(tx, landed_df)
        _show("Files", result.files, args)
        _show("Months", result.months, args)


@_transactional_command(
    "import-xml",
    _argument("path", "a file, a folder or a glob"),
    _argument(
        "--layout",
        "JSON file with their layout",
        type=partial(_load_json_config, XmlLayout),
        default=SALES_RESPONSE_LAYOUT,
    ),
)
def _import_xml(tx: Transaction, args: Namespace) -> None:
    """Import Shell's responses that were saved as XML files."""
    _show(
        "Files",
        files.import_shell_responses(tx, args.path, args.layout, args.settings).files,
        args,
    )


@_transactional_command(
    "edit",
    _argument("edits", "Parquet dataset of edits"),
    _argument(
        "--receipts",
        "receipts of delivered alerts; with them, the alerts follow the new limits at once",
    ),
)
def _edit(tx: Transaction, args: Namespace) -> None:
    """Apply user edits to limits and comments."""
    edits_df = _read(tx.spark, tables.ADMIN_EDITS, args.edits)
    if args.receipts:
        receipts_df = _read(tx.spark, tables.ALERT_RECEIPTS, args.receipts)
        _show(
            "Alerts",
            follow_limit_edits(tx, edits_df, receipts_df, args.settings)
            .groupBy("outcome")
            .count(),
            args,
        )
    else:
        edits.apply_limit_edits(tx, edits_df)
    _show("Rejected comments", edits.merge_comment_edits(tx, edits_df).rejected, args)


@_transactional_command(
    "archive",
    _argument("sales", "Parquet dataset of raw pump sales"),
    _argument("--day", type=date.fromisoformat),
    _argument("--first-day", type=date.fromisoformat),
    _argument("--last-day", type=date.fromisoformat),
    _argument(
        "--dry-run",
        "write the extracts, but leave the archive untouched",
        action="store_true",
    ),
)
def _archive(tx: Transaction, args: Namespace) -> None:
    """Archive raw pump sales for a day or a date range (default: yesterday)."""
    sales_df = _read(tx.spark, tables.TURPAK_SALES, args.sales)
    totals_df = archive.backfill_archive(
        tx,
        sales_df,
        args.day or args.first_day,
        args.day or args.last_day,
        args.dry_run,
    )
    _show(
        "Litres per day and group", totals_df.orderBy("load_date", "group_name"), args
    )


@_transactional_command(
    "tanks",
    _argument("reports", "Parquet dataset of telematics reports"),
    _argument("units", "Parquet dataset of telematics units"),
    _argument("--days", "by default all", nargs="+", type=date.fromisoformat),
    _argument("--table-index", "use this table of every report", type=int),
    _FOLDER,
)
def _tanks(tx: Transaction, args: Namespace) -> None:
    """Load the tank-level mart and write the dispatchers' ranking."""
    inputs = _read(tx.spark, tables.TANK_REPORTS, args.reports), _read(
        tx.spark, tables.TRACKER_UNITS, args.units
    )
    result = tanks.load_tank_mart(
        tx, *inputs, args.settings, args.days, args.table_index
    )
    tanks.export_ranking(
        tx,
        *inputs,
        args.settings,
        args.days,
        args.table_index,
        _export_folder(tx, args),
    )
    _show("Reports and rows without a refill", result.problems, args)


@_transactional_command("report", _MONTHS, _FOLDER)
def _report(tx: Transaction, args: Namespace) -> None:
    """Write the monthly report."""
    report = reports.publish_report(
        tx, args.settings, args.months, _export_folder(tx, args)
    )
    _show("Control totals", report.control_totals(), args)


@_transactional_command(
    "publish",
    _argument("folder", "where readers look for the reports"),
    _argument("reports", "Parquet dataset of telematics reports"),
    _argument("units", "Parquet dataset of telematics units"),
    _argument("--month", "only this month's report", type=_month),
    _argument("--day", "only this day's tank list", type=date.fromisoformat),
)
def _publish(tx: Transaction, args: Namespace) -> None:
    """Publish the monthly reports and daily tank lists under fixed paths, with a catalogue."""
    inputs = _read(tx.spark, tables.TANK_REPORTS, args.reports), _read(
        tx.spark, tables.TRACKER_UNITS, args.units
    )
    _show(
        "Published",
        publish(tx, args.folder, *inputs, args.settings, args.month, args.day),
        args,
    )


@_transactional_command("check")
def _check_data_quality(tx: Transaction, args: Namespace) -> None:
    """Check the stored tables' unique keys and data quality rules, and write violations to table_findings."""
    _show(
        "Checks",
        maintenance.check_tables(tx, settings=args.settings).totals.orderBy(
            "table_name", "rule"
        ),
        args,
    )


@_transactional_command("dashboard", _MONTHS)
def _dashboard(tx: Transaction, args: Namespace) -> None:
    """Write the management dashboard datasets."""
    reports.publish_dashboard(tx, args.settings, args.months)
    _show("Fleet", tx.read(reports.DASHBOARD_FLEET), args)


@_transactional_command("dedupe", _argument("rule", choices=DUPLICATE_RULES), _MONTHS)
def _dedupe(tx: Transaction, args: Namespace) -> None:
    """Deduplicate the stored Shell sales."""
    maintenance.remove_duplicates(tx, DUPLICATE_RULES[args.rule](), args.months)


@_transactional_command("clear-pump-money", _MONTHS)
def _clear_pump_money(tx: Transaction, args: Namespace) -> None:
    """Clear price, amount and discount on own-pump events."""
    maintenance.clear_pump_money(tx, args.months)


@_transactional_command("repair-plates")
def _repair_plates(tx: Transaction, args: Namespace) -> None:
    """Normalize all stored licence plates."""
    result = maintenance.repair_stored_plates(tx)
    if not result.applied:
        _show("Collisions", result.changes.filter("collides"), args)
        raise JobRejectedError("cleaning the plates would give two rows the same key")


@_transactional_command("reset-alerts", _argument("month", type=_month))
def _reset_alerts(tx: Transaction, args: Namespace) -> None:
    """Reset a month's alert state so that its alerts fire again."""
    maintenance.reset_alerts(tx, args.month)


@_transactional_command(
    "migrate-limits", _argument("path", "Parquet dataset of the older table")
)
def _migrate_limits(tx: Transaction, args: Namespace) -> None:
    """Overwrite the limit table with data migrated from a legacy table."""
    edits.migrate_limits(tx, tx.spark.read.parquet(args.path))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetfuel", description="Fleet refuelling analytics on Apache Spark."
    )
    load_settings = partial(_load_json_config, Settings)
    parser.add_argument(
        "--settings",
        type=load_settings,
        default=DEFAULTS,
        help="JSON file with business parameters",
    )
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the time that a job runs for; by default now",
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument, options in arguments:
            subparser.add_argument(argument, **options)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("fleetfuel").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except JobRejectedError as error:
        print(f"Nothing was changed: {error}.")
        return 1
    return 0
