"""The command line. A command ends with status 1 when a step or a check of severity error fails."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallbook.functions.sql import exprs
from stallbook.jobs.build import Build, register_views
from stallbook.jobs.extract import write_extract
from stallbook.jobs.incremental import ORDER_FACT, update_order_fact
from stallbook.jobs.intake import UNREADABLE_WORKBOOKS, convert_workbooks
from stallbook.jobs.load import MANIFEST, load_folder
from stallbook.jobs.periodic import (
    build_order_report,
    refresh_orders,
    refresh_settlement,
)
from stallbook.jobs.refresh import refresh_snapshots
from stallbook.plans.calendar import FIRST_DAY
from stallbook.plans.models import Models
from stallbook.plans.stock_diagnostics import find_days_to_backfill
from stallbook.quality.checks import CheckFailed, enforce_results
from stallbook.quality.raw_layer import check_period_coverage, detect_schema_drift
from stallbook.quality.reconciliation import stale_fact_rows
from stallbook.queries.registry import QUERIES
from stallbook.session import get_session
from stallbook.settings import Settings
from stallbook.sources.downloads import list_downloads, read_files
from stallbook.sources.pieces import Fetch, from_folder
from stallbook.sources.settlement_sheets import read_headings
from stallbook.sources.stock_pages import (
    IS_STOCK_PAGE,
    flatten_stock_pages,
    write_stock_records,
)
from stallbook.sources.tables import RawTables
from stallbook.storage.files import with_content
from stallbook.storage.scratch import materialize, scratch_scope
from stallbook.storage.store import Store
from stallbook.streaming.downloads import ingest_landing_folder
from stallbook.streaming.orders import maintain_daily_sales, maintain_latest_orders
from stallbook.streaming.runner import read_table_stream
from stallbook.streaming.stock import maintain_stock_position

log = logging.getLogger("stallbook")

Args = argparse.Namespace

_OPTIONS = {
    "--data": {"required": True, "help": "folder of the raw Parquet tables"},
    "--store": {"required": True, "help": "folder of the loaded and published tables"},
    "--landing": {"required": True, "help": "folder in which downloads land"},
    "--feed": {
        "required": True,
        "help": "folder in which Parquet files of the raw table appear",
    },
    "--every": {"help": "keep running and poll at this interval, such as '1 minute'"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of printing its first rows"
    },
    "--reload": {
        "action": "store_true",
        "help": "rebuild all loaded tables from the landing folder",
    },
    "--csv-dir": {"required": True, "help": "folder for the CSV files"},
    "--select": {
        "nargs": "+",
        "default": (),
        "metavar": "NAME",
        "help": "only these layers or models",
    },
    "--skip-after-error": {
        "action": "store_true",
        "help": "skip the dependants of a model that fails a check",
    },
    "--incremental": {
        "action": "store_true",
        "help": "restate recent orders instead of rebuilding their fact",
    },
    "--resume": {
        "action": "store_true",
        "help": "only test the tables that the previous build published",
    },
    "--lists": {
        "help": "folder with the hand-kept lists as CSV files, in place of their Parquet tables"
    },
    "--full-refresh": {"action": "store_true", "help": "rebuild the table whole"},
    "--check": {"action": "store_true", "help": "fail if a column is undocumented"},
    "--headings": {
        "help": "CSV file of further workbook headings, with the columns heading and column_name"
    },
    "--jsonl-dir": {"required": True, "help": "folder for the JSONL files"},
    "--extract-dir": {
        "required": True,
        "help": "folder that holds a subfolder for each extract",
    },
    "--date": {
        "type": date.fromisoformat,
        "help": "the date of the extract; today if not given",
    },
    "--first-day": {
        "type": date.fromisoformat,
        "default": FIRST_DAY,
        "help": "the start of the history",
    },
    "--stock-days": {
        "type": int,
        "default": 3,
        "help": "for how many days before today stock reports are due",
    },
    "paths": {"nargs": "+", "help": "workbook files or glob patterns"},
    "statement": {"help": "a SELECT over the models"},
}


def load(spark: SparkSession, args: Args) -> None:
    """Load new CSV and JSONL downloads into the store's raw tables."""
    store = Store(spark, args.store)
    load_folder(store, args.landing, reload=args.reload)
    _write_or_show(
        store.read(MANIFEST)
        .groupBy("table_name")
        .agg(*exprs(files="count(*)", records="sum(records)"))
    )


def workbooks(spark: SparkSession, args: Args) -> None:
    """Convert accounting workbooks into one CSV file per appendix."""
    store = Store(spark, args.store)
    convert_workbooks(
        store,
        read_files(spark, args.paths),
        args.csv_dir,
        read_headings(spark, args.headings),
    )
    _require_empty(
        store.read(UNREADABLE_WORKBOOKS), "workbooks could not be read", args.output
    )


def refresh(spark: SparkSession, args: Args) -> None:
    """The morning job: load the daily snapshots, then rebuild and test their staging."""
    files, fetch = _get_landing_source(spark, args)
    steps = refresh_snapshots(
        Store(spark, args.store), args.data, files, fetch, args.settings
    )
    if failed := [step.name for step in steps if step.error]:
        raise CheckFailed(f"Failed steps: {', '.join(failed)}")


def weekly(spark: SparkSession, args: Args) -> None:
    """The weekly job: load order downloads, bring the order facts up to date and report the lines that moved."""
    _write_or_show(
        refresh_orders(
            _create_raw_tables(spark, args),
            *_get_landing_source(spark, args),
            args.settings,
        ),
        args.output,
    )


def monthly(spark: SparkSession, args: Args) -> None:
    """The monthly job: load accounting workbooks and publish the settlement lines."""
    files = list_downloads(spark, args.landing)
    read = partial(with_content, folder=args.landing)
    refresh_settlement(
        _create_raw_tables(spark, args),
        files,
        read,
        read_headings(spark, args.headings),
    )


def order_report(spark: SparkSession, args: Args) -> None:
    """Load the marketplace's order reports, and publish and test their lines."""
    enforce_results(
        build_order_report(Store(spark, args.store), *_get_landing_source(spark, args))
    )


def stock_pages(spark: SparkSession, args: Args) -> None:
    """Flatten the paged stock responses into JSONL, a folder per snapshot date."""
    pages = with_content(
        list_downloads(spark, args.landing).where(IS_STOCK_PAGE), args.landing
    )
    write_stock_records(flatten_stock_pages(pages), args.jsonl_dir)


def backfill(spark: SparkSession, args: Args) -> None:
    """List those of the last days whose stock report is neither loaded nor waiting to be."""
    first_day, last_day = (
        args.settings.today - timedelta(days) for days in (args.stock_days, 1)
    )
    reports = _create_raw_tables(spark, args)["stock_reports"]
    files = list_downloads(spark, args.landing)
    _write_or_show(
        find_days_to_backfill(reports, files, first_day, last_day), args.output
    )


def coverage(spark: SparkSession, args: Args) -> None:
    """Show which periods of the exports are loaded, unfinished or missing."""
    periods = check_period_coverage(
        _create_raw_tables(spark, args),
        args.settings.today,
        args.first_day,
        args.stock_days,
    )
    _write_or_show(periods.orderBy("source", "period_start"), args.output)


def extract(spark: SparkSession, args: Args) -> None:
    """Freeze the dashboard sources as a dated extract, and give its control totals."""
    day = args.date or args.settings.today
    _write_or_show(
        write_extract(
            _create_raw_tables(spark, args), args.extract_dir, day, args.settings
        ),
        args.output,
    )


def build(spark: SparkSession, args: Args) -> None:
    """Build, publish and test the models."""
    raw = _create_raw_tables(spark, args)
    switches = {
        name: getattr(args, name)
        for name in ("select", "skip_after_error", "incremental", "resume")
    }
    enforce_results(Build(raw, raw.loads, args.settings, **switches).run().results)


def update_orders(spark: SparkSession, args: Args) -> None:
    """Restate the recently changed orders in the stored order line fact."""
    raw = _create_raw_tables(spark, args)
    update_order_fact(raw.loads, raw, args.settings, args.full_refresh)


def audit_orders(spark: SparkSession, args: Args) -> None:
    """Find the rows of the stored order line fact that are out of date."""
    raw = _create_raw_tables(spark, args)
    models = Models(raw, args.settings)
    stale = stale_fact_rows(
        raw.loads.read(ORDER_FACT), models.lines_with_reasons, models.unit_costs_staged
    )
    problem = "lines are out of date; update-orders --full-refresh mends them"
    _require_empty(materialize(stale, "stale-rows"), problem, args.output)


def drift(spark: SparkSession, args: Args) -> None:
    """Compare the columns of the downloads with the documented raw schemas."""
    files, fetch = _get_landing_source(spark, args)
    columns = materialize(
        detect_schema_drift(files, RawTables(spark, args.data), fetch), "schema-drift"
    )
    if args.check:
        _require_empty(
            columns.where("status = 'undocumented'"),
            "columns are undocumented",
            args.output,
        )
    else:
        _write_or_show(columns.orderBy("table_name", "column_name"), args.output)


def follow_landing(spark: SparkSession, args: Args) -> None:
    """Load downloads as a stream."""
    ingest_landing_folder(Store(spark, args.store), args.landing, args.every)


def follow_orders(spark: SparkSession, args: Args) -> None:
    """Keep each order's latest state current from a stream of raw orders."""
    maintain_latest_orders(
        Store(spark, args.store),
        read_table_stream(spark, "orders_stats", args.feed),
        args.every,
    )


def follow_sales(spark: SparkSession, args: Args) -> None:
    """Keep daily sales current from a stream of raw orders."""
    raw = _create_raw_tables(spark, args)
    downloads = read_table_stream(spark, "orders_stats", args.feed)
    maintain_daily_sales(
        raw.loads, downloads, Models(raw).unit_costs_staged, args.every
    )


def follow_stock(spark: SparkSession, args: Args) -> None:
    """Keep every SKU's stock position current from a stream of raw stock reports."""
    maintain_stock_position(
        Store(spark, args.store),
        read_table_stream(spark, "stock_reports", args.feed),
        args.every,
    )


def sql(spark: SparkSession, args: Args) -> None:
    """Run a SQL statement on the models of a built store."""
    # The views read scratch tables that go when the command ends, so they get a session of their own.
    raw = _create_raw_tables(spark.newSession(), args)
    register_views(
        raw, raw.loads, args.settings, only=re.findall(r"\w+", args.statement.lower())
    )
    _write_or_show(raw.spark.sql(args.statement), args.output)


def query(spark: SparkSession, args: Args) -> None:
    """Run one named query on the raw tables, and on the downloads loaded into the store if one is given."""
    offered = {
        "store_dir": args.store,
        "settings": args.settings,
        "strict": args.strict,
    }
    taken = inspect.signature(QUERIES[args.name]).parameters
    options = {name: value for name, value in offered.items() if name in taken}
    data = _create_raw_tables(spark, args) if args.store else args.data
    _write_or_show(QUERIES[args.name](spark, data, **options), args.output)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _parser().parse_args(argv)
    args.settings = Settings(
        **{setting.name: getattr(args, setting.name) for setting in fields(Settings)}
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_session(
        args.master, dict(pair.split("=", 1) for pair in args.conf)
    )
    try:
        with scratch_scope(spark):
            args.command(spark, args)
    except CheckFailed as failure:
        log.error("%s", failure)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument("--master", help="Spark master, if not given to spark-submit")
    shared.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    tunables = shared.add_argument_group("business parameters")
    for setting in fields(Settings):
        parse, default = (
            (_instant, datetime.now(UTC))
            if setting.type is datetime
            else (setting.type, setting.default)
        )
        option = "--" + setting.name.replace("_", "-")
        tunables.add_argument(
            option,
            type=parse,
            default=default,
            metavar="X",
            help=setting.metadata["meaning"],
        )

    parser = argparse.ArgumentParser(prog="stallbook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[SparkSession, Args], None], *options: str
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = commands.add_parser(
            name, parents=[shared], help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    add(load, "--landing", "--store", "--reload")
    add(workbooks, "paths", "--csv-dir", "--store", "--headings", "--output")
    add(refresh, "--landing", "--data", "--store")
    add(weekly, "--landing", "--data", "--store", "--output")
    add(monthly, "--landing", "--data", "--store", "--headings")
    add(order_report, "--landing", "--store")
    add(stock_pages, "--landing", "--jsonl-dir")
    add(backfill, "--landing", "--data", "--store", "--stock-days", "--output")
    add(coverage, "--data", "--store", "--first-day", "--stock-days", "--output")
    add(extract, "--data", "--store", "--lists", "--extract-dir", "--date", "--output")
    add(
        build,
        "--data",
        "--store",
        "--lists",
        "--select",
        "--skip-after-error",
        "--incremental",
        "--resume",
    )
    add(update_orders, "--data", "--store", "--full-refresh")
    add(audit_orders, "--data", "--store", "--output")
    add(drift, "--landing", "--data", "--check", "--output")
    add(follow_landing, "--landing", "--store", "--every")
    add(follow_orders, "--feed", "--store", "--every")
    add(follow_sales, "--feed", "--data", "--store", "--every")
    add(follow_stock, "--feed", "--store", "--every")
    add(sql, "statement", "--data", "--store", "--lists", "--output")
    named = add(query, "--data", "--output")
    named.add_argument("name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES))
    named.add_argument(
        "--store", help="read loaded downloads from this store, and publish to it"
    )
    named.add_argument(
        "--strict",
        action="store_true",
        help="let a query's failed checks end the command",
    )
    return parser


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _create_raw_tables(spark: SparkSession, args: Args) -> RawTables:
    return RawTables(
        spark,
        args.data,
        loads=Store(spark, args.store),
        lists=getattr(args, "lists", None),
    )


def _get_landing_source(spark: SparkSession, args: Args) -> tuple[DataFrame, Fetch]:
    return list_downloads(spark, args.landing), partial(
        from_folder, folder=args.landing
    )


def _write_or_show(rows: DataFrame, output: str | None = None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(100, truncate=False)


def _require_empty(rows: DataFrame, problem: str, output: str | None) -> None:
    if count := rows.count():
        _write_or_show(rows, output)
        raise CheckFailed(f"{count} {problem}")
