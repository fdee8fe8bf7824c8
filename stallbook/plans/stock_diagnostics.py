"""Diagnostics for the date coverage and snapshot timing of stock reports."""

from datetime import date

from pyspark.sql import DataFrame

from stallbook.functions.dates import date_range, folder_name
from stallbook.functions.sql import exprs, literal, safe_divide, struct_of, sum_or_zero
from stallbook.operators.joins import union_all
from stallbook.operators.latest import scalar_aggregate
from stallbook.operators.timeline import find_gaps_and_islands
from stallbook.plans.lines import IS_NOT_TEST_ORDER
from stallbook.plans.stock import UNIT_COLUMNS
from stallbook.sources.naming import is_sheet_of
from stallbook.storage.scratch import materialize


def find_days_to_backfill(
    raw: DataFrame, files: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the dates in the inclusive range that have no loaded or pending report, numbered in date order."""
    pending_files = files.where(
        is_sheet_of("stock_reports", "stocks_on_warehouses.csv")
    ).select("file_path")
    paths = raw.selectExpr("_source_file AS file_path").union(pending_files)
    report_days = paths.select(exprs(day=folder_name("file_path"))).where(
        f"day BETWEEN '{start_date}' AND '{end_date}'"
    )
    missing_days = f"filter({date_range(literal(start_date), literal(end_date))}, d -> NOT array_contains(days, string(d)))"
    return (
        report_days.where("length(day) = 10")
        .distinct()
        .select(exprs(days="collect_list(day)"))
        .selectExpr(f"posexplode({missing_days}) AS (position, report_date)")
        .select(exprs("report_date", request_no="position + 1"))
    )


def compute_report_coverage(records: DataFrame) -> DataFrame:
    """Find gaps and islands in the report dates, with row count statistics and the zero-stock share for each."""
    is_empty = f"greatest({', '.join(UNIT_COLUMNS)}) = 0"
    daily_counts = records.groupBy("snapshot_date").agg(
        *exprs(entries="count(*)", empty=f"count_if({is_empty})")
    )
    return find_gaps_and_islands(
        daily_counts,
        "snapshot_date",
        entries_min="min(entries)",
        entries_median="median(entries)",
        entries_max="max(entries)",
        empty_share=safe_divide("sum(empty)", "sum(entries)"),
    )


def compute_reservation_offsets(
    stock: DataFrame, demand: DataFrame, max_offset: int = 2
) -> DataFrame:
    """Measure stock changes up to `max_offset` days before and after each order date, and on days without orders.

    An order moves units from available to reserved. The offset where this effect is strongest indicates which day
    a report actually describes.

    Stock and orders are unioned and aggregated instead of joined. In a join, the planner would estimate the order
    side from its file size rather than its exploded row count, and broadcast millions of rows.
    """
    offsets = range(-max_offset, max_offset + 1)
    sku_window = "OVER (PARTITION BY sku ORDER BY snapshot_date)"
    deltas = {
        name: f"units_{name} - lag(units_{name}) {sku_window}"
        for name in ("available", "freeze", "fit")
    }
    shifted_demand = (
        demand.where("sku IS NOT NULL")
        .selectExpr(
            "sku",
            "date_day",
            "units_ordered",
            f"explode(sequence({-max_offset}, {max_offset})) AS shift",
        )
        .select(
            exprs("sku", "shift", "units_ordered", snapshot_date="date_day + shift")
        )
    )
    units_by_offset = ", ".join(
        f"max(IF(shift = {offset}, units_ordered, NULL))" for offset in offsets
    )
    stock_and_demand = union_all([stock, shifted_demand])
    gap_days = f"datediff(snapshot_date, lag(snapshot_date) {sku_window})"
    daily_changes = (
        _aggregate_sku_totals(
            stock_and_demand,
            ordered=f"array({units_by_offset})",
            is_reported="bool_or(shift IS NULL)",
        )
        .where("is_reported")
        .select(exprs("ordered", **deltas, gap=gap_days))
        .where("gap = 1")
    )

    def build_comparison_expr(
        label: str, condition: str, ordered_units: str | None = None
    ) -> str:
        day_count = f"count_if({condition})"
        is_fit_unchanged = f"{condition} AND fit = 0"
        match_share = safe_divide(
            f"count_if({is_fit_unchanged} AND freeze = {ordered_units})",
            f"count_if({is_fit_unchanged})",
        )
        return struct_of(
            comparison=literal(label),
            sku_days=day_count,
            available_fell_share=safe_divide(
                f"count_if({condition} AND available < 0)", day_count
            ),
            reserved_rose_share=safe_divide(
                f"count_if({condition} AND freeze > 0)", day_count
            ),
            pure_days=f"count_if({is_fit_unchanged})" if ordered_units else "NULL",
            exact_match_share=match_share if ordered_units else "NULL",
        )

    structs = [
        build_comparison_expr(
            f"D{offset:+d}", f"ordered[{i}] IS NOT NULL", f"ordered[{i}]"
        )
        for i, offset in enumerate(offsets)
    ]
    structs.append(build_comparison_expr("baseline", f"ordered[{max_offset}] IS NULL"))
    return daily_changes.select(
        exprs(comparisons=f"array({', '.join(structs)})")
    ).selectExpr("inline(comparisons)")


def compute_demand_coverage(stock: DataFrame, lines: DataFrame) -> DataFrame:
    """Measure how often an order line exceeds the available stock in the previous-day or same-day report.

    For previous-day shortfalls, also count those explained by same-day inbound stock or a new SKU.
    """
    stock_totals = materialize(_aggregate_sku_totals(stock), "sku-totals")
    demand = (
        lines.where(
            f"{IS_NOT_TEST_ORDER} AND sku IS NOT NULL AND ordered_date IS NOT NULL"
        )
        .groupBy("sku", "ordered_date", "units_ordered")
        .agg(*exprs(line_count="count(*)"))
    )
    lag_exprs = {
        f"{name}_{lag}": f"max(IF(lag = {lag}, units_{name}, NULL))"
        for name in ("available", "fit")
        for lag in (0, 1)
    }
    lagged_stock = (
        stock_totals.selectExpr("*", "explode(array(0, 1)) AS lag")
        .groupBy(exprs("sku", ordered_date="snapshot_date + lag"))
        .agg(*exprs(**lag_exprs))
    )
    report_flags = {
        f"is_known_{lag}": f"array_contains(report_days, ordered_date - {lag})"
        for lag in (0, 1)
    }
    demand_with_stock = (
        demand.join(lagged_stock, ["sku", "ordered_date"], "left")
        .fillna(0, list(lag_exprs))
        .withColumn(
            "report_days", scalar_aggregate(stock_totals, "collect_set(snapshot_date)")
        )
        .select(exprs("*", **report_flags))
    )

    def build_coverage_expr(lag: int) -> str:
        is_short = f"is_known_{lag} AND available_{lag} < units_ordered"
        known_lines = sum_or_zero("line_count", f"is_known_{lag}")
        short_lines = sum_or_zero("line_count", is_short)
        return struct_of(
            lag_days=str(lag),
            known_lines=known_lines,
            short_lines=short_lines,
            short_share=safe_divide(short_lines, known_lines),
            inflow_lines=(
                sum_or_zero(
                    "line_count", f"{is_short} AND is_known_0 AND fit_0 > fit_1"
                )
                if lag
                else "NULL"
            ),
            launch_lines=(
                sum_or_zero("line_count", f"{is_short} AND fit_1 = 0")
                if lag
                else "NULL"
            ),
        )

    return demand_with_stock.select(
        exprs(outcomes=f"array({build_coverage_expr(1)}, {build_coverage_expr(0)})")
    ).selectExpr("inline(outcomes)")


def _aggregate_sku_totals(stock: DataFrame, **extra_aggs: str) -> DataFrame:
    sums = {
        name: f"sum({name})"
        for name in ("units_available", "units_freeze", "units_fit")
    }
    return stock.groupBy("sku", "snapshot_date").agg(*exprs(**sums, **extra_aggs))
