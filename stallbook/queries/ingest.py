"""Ingestion queries for files in the landing zone that have not been loaded yet."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallbook.functions.sql import exprs
from stallbook.jobs import intake, refresh
from stallbook.plans.calendar import FIRST_DAY
from stallbook.plans.report_files import (
    IS_ORDER_REPORT,
    read_sheet_records,
    stage_order_report,
)
from stallbook.plans.stock_diagnostics import find_days_to_backfill
from stallbook.quality import raw_layer
from stallbook.settings import Settings
from stallbook.sources import stock_pages
from stallbook.sources.csv_files import parse_csv_records
from stallbook.sources.jsonl_files import parse_jsonl_records
from stallbook.sources.tables import RawData, RawTables
from stallbook.storage.scratch import materialize, new_scratch_path
from stallbook.storage.store import Store


def raw_csv_cells(spark: SparkSession, data: RawData) -> DataFrame:
    """Return one row per cell of the CSV downloads, with its text and normalized column name."""
    records = parse_csv_records(_load_landing_files(spark, data)).where(
        "record_no IS NOT NULL"
    )
    return records.selectExpr(
        "file_path", "record_no", "explode(fields) AS (column_name, cell_text)"
    )


def raw_jsonl_fields(
    spark: SparkSession, data: RawData, store_dir: str | None = None
) -> DataFrame:
    """Return one row per top-level field of the JSONL downloads, quarantining lines that are not JSON objects."""
    parsed = parse_jsonl_records(_load_landing_files(spark, data).drop("landed_at"))
    rejected_text = "IF(members IS NULL, line, NULL)"
    lines = materialize(
        parsed.select(exprs("file_path", "line_no", "members", line=rejected_text)),
        "jsonl",
    )
    Store(spark, store_dir).replace(
        "unreadable_jsonl_lines", lines.where("line IS NOT NULL").drop("members")
    )
    is_nested = "kind IN ('object', 'array')"
    return lines.selectExpr("file_path", "line_no", "inline(members)").select(
        exprs(
            "file_path",
            "line_no",
            column_name="name",
            value_kind="kind",
            scalar_text=f"IF({is_nested}, NULL, text)",
            json_text=f"IF({is_nested}, text, NULL)",
        )
    )


def workbook_cells(
    spark: SparkSession, data: RawData, store_dir: str | None = None
) -> DataFrame:
    """Return one row per stored cell of the XLSX downloads, recording unreadable workbooks in the store."""
    rows = intake.read_workbooks(
        Store(spark, store_dir), _load_landing_files(spark, data)
    )
    return rows.selectExpr(
        "file_path", "sheet_no", "row_no", "posexplode(cells) AS (column_no, cell_text)"
    )


def stock_snapshot_pages_flatten(
    spark: SparkSession, data: RawData, jsonl_dir: str | None = None
) -> DataFrame:
    """Flatten paginated stock responses to one record per warehouse and offer, and write them as JSONL by date."""
    records = stock_pages.flatten_stock_pages(_load_landing_files(spark, data))
    written_records = stock_pages.write_stock_records(
        records, jsonl_dir or new_scratch_path(spark, "stock-records")
    )
    return stock_pages.with_stock_totals(written_records)


def order_report_items_staged(spark: SparkSession, data: RawData) -> DataFrame:
    """Stage overlapping order report files as typed rows, one per order, SKU and line status."""
    return stage_order_report(
        read_sheet_records(_load_landing_files(spark, data), IS_ORDER_REPORT)
    ).drop("landed_at", "file_path")


def lookup_files_load(
    spark: SparkSession, data: RawData, store_dir: str | None = None
) -> DataFrame:
    """Return the uploaded design lists as typed rows with any failed validation rule, and publish the valid rows."""
    return intake.load_design_lists(
        Store(spark, store_dir), _load_landing_files(spark, data)
    )


def daily_snapshot_refresh(
    spark: SparkSession, data: RawData, store_dir: str | None = None
) -> DataFrame:
    """Run the daily refresh and summarize the staged stock, catalogue and warehouse snapshots by date."""
    store = Store(spark, store_dir)
    steps = refresh.refresh_snapshots(store, data, _load_landing_files(spark, data))
    if errors := [f"{step.name}: {step.error}" for step in steps if step.error]:
        raise RuntimeError("; ".join(errors))
    return refresh.summarize_snapshots(store)


def raw_schema_drift(spark: SparkSession, data: RawData) -> DataFrame:
    """Detect schema drift between the downloads and the documented columns of the raw tables."""
    return raw_layer.detect_schema_drift(
        _load_landing_files(spark, data), RawTables.of(spark, data)
    )


def source_freshness(
    spark: SparkSession, data: RawData, settings: Settings = Settings()
) -> DataFrame:
    """Report the time since each raw source was last loaded and flag stale sources."""
    return raw_layer.check_freshness(RawTables.of(spark, data), settings.now)


def source_period_coverage(
    spark: SparkSession,
    data: RawData,
    settings: Settings = Settings(),
    first_day: date = FIRST_DAY,
    stock_days: int = 3,
) -> DataFrame:
    """Classify each day, month and quarter of the periodic exports as loaded, incomplete or missing as of today."""
    return raw_layer.check_period_coverage(
        RawTables.of(spark, data), settings.today, first_day, stock_days
    )


def stock_backfill_plan(
    spark: SparkSession,
    data: RawData,
    first_day: date = date(2025, 2, 1),
    last_day: date = date(2026, 7, 15),
) -> DataFrame:
    """List the stock report dates still to be requested, so that a backfill resumes where it stopped."""
    raw = RawTables.of(spark, data)
    return find_days_to_backfill(
        raw["stock_reports"], raw["landing_files"], first_day, last_day
    )


def _load_landing_files(spark: SparkSession, data: RawData) -> DataFrame:
    return RawTables.of(spark, data)["landing_files"]
