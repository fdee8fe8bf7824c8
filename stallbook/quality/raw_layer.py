"""Monitor the raw layer for source freshness, period coverage and schema drift."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame

from stallbook.functions.dates import (
    date_range,
    folder_name,
    market_date,
    seconds_between,
)
from stallbook.functions.parsing import parse_date
from stallbook.functions.sql import exprs, case_when, literal, struct_of, sum_or_zero
from stallbook.operators.joins import union_all
from stallbook.sources.downloads import parse_download_records
from stallbook.sources.pieces import Fetch, from_rows
from stallbook.sources.tables import RawTables

# (warn, error) thresholds per source, in days since the last load.
FRESHNESS_LIMITS = {
    "orders_stats": (2, 7),
    "business_orders": (2, 7),
    "goods_realization": (2, 7),
    "stock_reports": (1, 3),
    "goods_turnover": (2, 7),
    "offer_mappings": (2, 7),
    "warehouses": (2, 7),
}
# Maps each download table to the raw table that defines its expected columns.
SOURCE_BY_RAW_TABLE = {
    "ORDERS_STATS": "orders_stats",
    "BUSINESS_ORDERS": "business_orders",
    "OFFER_MAPPINGS": "offer_mappings",
    "WAREHOUSES": "warehouses",
    "STOCK_REPORTS_STOCKS_ON_WAREHOUSES": "stock_reports",
}
_FOLDER = folder_name("_source_file")
_QUARTER = "trunc(day, 'quarter')"


def check_freshness(
    raw: RawTables,
    now: datetime,
    thresholds: Mapping[str, tuple[int, int]] = FRESHNESS_LIMITS,
) -> DataFrame:
    """Return each source's time since last load and freshness status as of `now`. An empty source is an error."""

    def is_older_than(days_column: str) -> str:
        return f"unix_micros({literal(now)}) - unix_micros(last_loaded_at) > {days_column} * 86400000000L"

    freshness_dfs = [
        raw[source].select(
            exprs(
                source=literal(source),
                last_loaded_at="max(_loaded_at)",
                age_seconds=seconds_between("max(_loaded_at)", literal(now)),
                row_count="count(*)",
                warn_after_days=literal(warn_after),
                error_after_days=literal(error_after),
            )
        )
        for source, (warn_after, error_after) in thresholds.items()
    ]
    status_conditions = {
        "error": f"last_loaded_at IS NULL OR {is_older_than('error_after_days')}",
        "warn": is_older_than("warn_after_days"),
    }
    return union_all(freshness_dfs).select(
        exprs("*", status=case_when(status_conditions, "pass"))
    )


def check_period_coverage(
    raw: RawTables, today: date, start_date: date, stock_lookback_days: int
) -> DataFrame:
    """Return the load status of each day, month or quarter expected by `today`.

    A period is unfinished if none of its data was loaded after it ended. Stock reports are expected for the last
    `stock_lookback_days` days, and the other exports from `start_date` onward.
    """
    today_expr = literal(today)
    start_expr = literal(start_date)
    history_dates = date_range(start_expr, f"{today_expr} - 1")
    month_start = "trunc(day, 'month')"
    month_ends = f"filter({history_dates}, d -> d = last_day(d))"
    # SQL expressions per source: (row's date string, expected dates, period start for `day`, period end for `day`).
    source_specs = {
        "stock_reports": (
            _FOLDER,
            date_range(f"{today_expr} - {stock_lookback_days}", f"{today_expr} - 1"),
            "day",
            "day",
        ),
        "goods_turnover": (
            _FOLDER,
            month_ends,
            f"IF(day = last_day(day), {month_start}, NULL)",
            "day",
        ),
        "goods_realization": (
            "concat(trim(report_month), '-01')",
            month_ends,
            month_start,
            "day",
        ),
        "orders_stats": (
            "creationdate",
            history_dates,
            _QUARTER,
            f"least(add_months({_QUARTER}, 3) - 1, {today_expr})",
        ),
    }
    coverage_dfs = []
    for source, (
        date_expr,
        expected_dates,
        period_start,
        period_end,
    ) in source_specs.items():
        period_keys = {"source": literal(source), "period_start": period_start}
        expected_df = raw.spark.sql(f"SELECT explode({expected_dates}) AS day")
        file_stats_df = (
            raw[source]
            .groupBy(exprs("_source_file", text=date_expr))
            .agg(*exprs(n="count(*)", last="max(_loaded_at)"))
        )
        loaded_df = file_stats_df.select(exprs("*", day=parse_date("text")))
        coverage_dfs += [
            expected_df.select(exprs(**period_keys, period_end=period_end)),
            loaded_df.select(exprs("*", **period_keys)),
        ]
    status_conditions = {
        "missing": "raw_rows = 0",
        "unfinished": f"{market_date('last_loaded_at')} <= period_end",
    }
    metrics = {
        "raw_rows": sum_or_zero("n"),
        "files": "count(DISTINCT _source_file)",
        "last_loaded_at": "max(last)",
    }
    periods_df = (
        union_all(coverage_dfs)
        .groupBy("source", "period_start")
        .agg(*exprs(period_end="max(period_end)", **metrics))
    )
    return periods_df.where("period_end IS NOT NULL").select(
        exprs("*", status=case_when(status_conditions, "loaded"))
    )


def detect_schema_drift(
    files: DataFrame, raw: RawTables, fetch: Fetch = from_rows
) -> DataFrame:
    """Compare downloaded columns with the raw table schemas, returning each column's status and non-null count."""
    observed_df = (
        parse_download_records(files, fetch)
        .selectExpr("table_name", "file_path", "explode(fields) AS (column_name, text)")
        .groupBy("table_name", "column_name", "file_path")
        .agg(*exprs(filled="count(text)"))
    )
    column_structs = (
        struct_of(
            table_name=literal(download_table),
            column_name=literal(column.upper()),
            is_documented="true",
        )
        for download_table, source in SOURCE_BY_RAW_TABLE.items()
        for column in raw.stored_columns(source)
        if not column.startswith("_")
    )
    documented_df = raw.spark.sql(f"SELECT inline(array({', '.join(column_structs)}))")
    status = case_when(
        {"not_in_data": "count(file_path) = 0", "documented": "bool_or(is_documented)"},
        "undocumented",
    )
    grouped_by_column = union_all([observed_df, documented_df]).groupBy(
        "table_name", "column_name"
    )
    return grouped_by_column.agg(
        *exprs(
            status=status, files="count(file_path)", filled_values=sum_or_zero("filled")
        )
    )
