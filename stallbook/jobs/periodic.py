"""Weekly and monthly jobs. Each step commits independently, so an interrupted job is safe to rerun."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from stallbook.functions.sql import exprs, is_in
from stallbook.jobs.incremental import ORDER_FACT
from stallbook.jobs.load import load_downloads, load_records, filter_new_files
from stallbook.jobs.publish import run_checks
from stallbook.operators.joins import union_all
from stallbook.operators.key_ranges import KeyRanges
from stallbook.plans.layouts import MONTHLY_PARTITIONS
from stallbook.plans.line_changes import diff_order_lines
from stallbook.plans.models import Models
from stallbook.plans.report_files import (
    IS_ORDER_REPORT,
    ORDER_REPORT_TABLE,
    stage_order_report,
)
from stallbook.plans.settlement import stage_settlement
from stallbook.quality.checks import (
    CheckResult,
    count_failures,
    enforce_results,
    results_to_dataframe,
    unique,
)
from stallbook.quality.suite import FACT_IS_CURRENT, ORDER_REPORT_CHECKS
from stallbook.settings import Settings
from stallbook.sources.naming import IS_JSONL
from stallbook.sources.pieces import Fetch, from_rows
from stallbook.sources.settlement_sheets import parse_workbook_records
from stallbook.sources.tables import RawTables
from stallbook.sources.workbooks import IS_WORKBOOK, read_workbook_rows
from stallbook.storage.restate import collect_partitions, stage_upsert
from stallbook.storage.scratch import materialize
from stallbook.storage.store import Store

DAILY_SALES = "sales_daily_fact"
SETTLEMENT_LINES = "settlement_lines_staged"
ORDER_REPORT = "order_report_items_staged"
ORDER_REPORT_RESULTS = "order_report_check_results"
REJECTED_ORDER_RECORDS = "rejected_order_records"

_WEEKLY_RUN = "weekly_orders_refresh"
_ORDER_KEYS = {"orders_stats": "id", "business_orders": "orderid"}


def refresh_orders(
    raw: RawTables,
    files: DataFrame,
    fetch: Fetch = from_rows,
    settings: Settings = Settings(),
) -> DataFrame:
    """Load new order downloads from `files` and refresh the order line and daily sales fact tables.

    Any order with a new record is fully replaced, regardless of its age. Returns the order lines changed by all
    downloads loaded so far, relative to the history in `raw.folder`.
    """
    store = raw.loads
    is_order_file = is_in("substring_index(file_path, '/', 1)", _ORDER_KEYS)
    load_downloads(store, files.where(f"{IS_JSONL} AND {is_order_file}"), fetch)
    store.replace(
        REJECTED_ORDER_RECORDS,
        union_all([raw.rejected(table) for table in _ORDER_KEYS]),
    )

    last_watermark = store.properties.get(_WEEKLY_RUN)
    watermark = raw.mark(settings.now)
    models = Models(raw, settings)
    affected_months = None
    if last_watermark and raw.news("cogs_by_sku", last_watermark).isEmpty():
        changed_orders = _get_order_key_ranges(
            lambda table: raw.news(table, last_watermark)
        )
        new_lines = materialize(
            Models.of_orders(raw, changed_orders, settings).order_lines_fact,
            "new-lines",
        )
        old_lines = materialize(
            changed_orders.rows_in(store.read(ORDER_FACT)), "old-lines"
        )
        fact_change = stage_upsert(
            store,
            ORDER_FACT,
            new_lines,
            "order_id",
            MONTHLY_PARTITIONS[ORDER_FACT],
            old_lines,
        )
        affected_months = collect_partitions(
            union_all([new_lines, old_lines]), MONTHLY_PARTITIONS[DAILY_SALES]
        )
    else:
        models = Models(
            raw, settings, reused=["lines_with_reasons", "unit_costs_staged"]
        )
        fact_change = store.stage(
            ORDER_FACT, models.order_lines_fact, MONTHLY_PARTITIONS[ORDER_FACT]
        )

    models.use(ORDER_FACT, store.preview_whole(fact_change))
    enforce_results(count_failures(ORDER_FACT, [FACT_IS_CURRENT], models))
    sales_df = models.sales_daily_fact.where(
        "true"
        if affected_months is None
        else is_in(MONTHLY_PARTITIONS[DAILY_SALES], sorted(affected_months))
    )
    store.commit(
        fact_change,
        store.stage(
            DAILY_SALES, sales_df, MONTHLY_PARTITIONS[DAILY_SALES], affected_months
        ),
        **{_WEEKLY_RUN: watermark},
    )

    downloaded_orders = _get_order_key_ranges(raw.downloaded)
    before, after = (
        Models.of_orders(tables, downloaded_orders, settings).order_lines_fact
        for tables in (raw.history, raw)
    )
    return diff_order_lines(before, after)


def refresh_settlement(
    raw: RawTables,
    files: DataFrame,
    read_content: Callable[[DataFrame], DataFrame],
    header_mapping: Mapping[str, str],
) -> DataFrame:
    """Load new accounting workbooks from `files` and publish the settlement lines for all months.

    `read_content` adds the `content` column to the selected files. `header_mapping` names additional columns by
    their header text; a column named NOTE is included in the settlement lines. Unreadable workbooks and records
    without a key are quarantined.
    """
    store = raw.loads
    new_files = filter_new_files(
        store,
        files.where(f"{IS_WORKBOOK} AND startswith(file_path, 'goods_realization/')"),
    )
    sheet_rows = materialize(
        read_workbook_rows(read_content(new_files)), "workbook-rows"
    )
    load_records(store, parse_workbook_records(sheet_rows, new_files, header_mapping))

    records = raw.with_undeclared("goods_realization", "note").select(
        exprs("*", is_new="_record_no IS NOT NULL")
    )
    change = store.stage(SETTLEMENT_LINES, stage_settlement(records, "note", "is_new"))
    unique_key_check = unique("report_month", "event_type", "order_id", "sku")
    enforce_results(
        count_failures(
            SETTLEMENT_LINES,
            [unique_key_check],
            {SETTLEMENT_LINES: store.preview(change)},
        )
    )
    store.commit(change)
    return store.read(SETTLEMENT_LINES)


def build_order_report(
    store: Store, files: DataFrame, fetch: Fetch = from_rows
) -> list[CheckResult]:
    """Load new order reports from `files`, publish the staged lines, and run data quality checks on them."""
    load_downloads(store, files.where(IS_ORDER_REPORT), fetch)
    if ORDER_REPORT_TABLE in store:
        loaded_df = store.read(ORDER_REPORT_TABLE)
    else:
        loaded_df = store.spark.createDataFrame(
            [], "_LOADED_AT timestamp_ltz, _SOURCE_FILE string, _RECORD_NO bigint"
        )
    fields = ", ".join(f"'{name}', string(`{name}`)" for name in loaded_df.columns)
    lineage_columns = {
        "landed_at": "_LOADED_AT",
        "file_path": "_SOURCE_FILE",
        "record_no": "_RECORD_NO",
    }
    records = loaded_df.select(exprs(**lineage_columns, fields=f"map({fields})")).where(
        IS_ORDER_REPORT
    )
    staged_tables = {
        ORDER_REPORT: store.replace(ORDER_REPORT, stage_order_report(records))
    }
    results = run_checks(
        store,
        staged_tables,
        {ORDER_REPORT: ORDER_REPORT_CHECKS},
        f"findings_{ORDER_REPORT}",
    )
    store.replace(ORDER_REPORT_RESULTS, results_to_dataframe(store.spark, results))
    return results


def _get_order_key_ranges(get_records: Callable[[str], DataFrame]) -> KeyRanges:
    order_id_dfs = [
        get_records(table).select(exprs(order_id=key))
        for table, key in _ORDER_KEYS.items()
    ]
    return KeyRanges(union_all(order_id_dfs), "order_id")
