"""SKU availability metrics, built on additive counters that dashboards can aggregate at any grain."""

from pyspark.sql import DataFrame

from stallbook.functions.dates import month_start
from stallbook.functions.sql import exprs, case_when, is_in, safe_divide, sum_or_zero
from stallbook.operators.partitions import repartition_by_keys
from stallbook.plans.catalogue import SIZES

# There are only five sizes, so an integer bitmask can count them without a DISTINCT aggregate.
_SIZE_BIT = "shiftleft(1, size_order)"
_STOCK_STATE = case_when(
    {
        "no_report": "is_report_missing",
        "in_stock": "is_in_stock",
        "stockout": "is_stockout_day",
    },
    "not_delivered",
)


def compute_size_availability(sku_days: DataFrame, attributes: DataFrame) -> DataFrame:
    """Count in-stock sizes per colourway and day. The count is null on days without a stock report."""
    size_counts = (
        sku_days.join(
            _with_current_size_count(attributes).where("model_colour_code IS NOT NULL"),
            "sku",
        )
        .groupBy("date_day", "model_colour_code")
        .agg(
            *exprs(
                **_size_count_exprs(),
                mcc_sizes_current_count="max(mcc_sizes_current_count)",
            )
        )
    )
    return _with_size_run_flags(size_counts)


def stock_history(
    sku_days: DataFrame, attributes: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Enrich each SKU-day with product attributes, stock state, size run flags and 0/1 counters.

    Sales on full-run days, when every size was in stock, reflect unconstrained demand by size.
    Repartitioning by colourway co-locates each SKU's rows, so their repeated values compress well.
    """
    # SKUs without a colourway are never in a full run. Partition them by SKU rather than by a shared null key.
    colourway_day_window = "OVER (PARTITION BY _colourway, date_day)"
    enriched = sku_days.join(
        _with_current_size_count(attributes), "sku", "left"
    ).select(exprs("*", _colourway="coalesce(model_colour_code, concat('?', sku))"))
    partitioned = repartition_by_keys(enriched, ["_colourway"], partitions)
    size_runs = _with_size_run_flags(
        partitioned.select(exprs("*", **_size_count_exprs(colourway_day_window)))
    )
    is_evidence = "is_in_stock AND is_demand_known"
    is_full_run = "is_full_current_run AND is_demand_known"
    return size_runs.select(
        exprs(
            "*",
            stock_state=_STOCK_STATE,
            report_day_n="IF(is_report_missing, 0, 1)",
            in_stock_day_n="IF(is_in_stock, 1, 0)",
            stockout_day_n="IF(is_stockout_day, 1, 0)",
            evidence_day_n=f"IF({is_evidence}, 1, 0)",
            full_run_evidence_day_n=f"IF({is_full_run}, 1, 0)",
            evidence_units_ordered=f"IF({is_evidence}, units_ordered, 0)",
            full_run_units_ordered=f"IF({is_full_run}, units_ordered, 0)",
            mcc_full_run_units_ordered=f"sum(IF({is_full_run}, units_ordered, 0)) {colourway_day_window}",
        )
    ).drop("_colourway")


def with_expected_lost_sales(sku_days: DataFrame, velocities: DataFrame) -> DataFrame:
    """Add `expected_lost_units`: recent sales velocity on stockout days, null without a report, otherwise 0."""
    lost_units = f"CASE ({_STOCK_STATE}) WHEN 'stockout' THEN velocity_recent WHEN 'no_report' THEN NULL ELSE 0 END"
    joined = sku_days.join(velocities.select("sku", "velocity_recent"), "sku", "left")
    return joined.select(exprs("*", expected_lost_units=lost_units))


def compute_monthly_availability(history: DataFrame) -> DataFrame:
    """Aggregate availability, sales per in-stock day and lost sales by product type and month."""
    return history.groupBy(
        exprs("product_type_code", month_start=month_start("date_day"))
    ).agg(
        *exprs(
            report_days="sum(report_day_n)",
            in_stock_days="sum(in_stock_day_n)",
            stockout_days="sum(stockout_day_n)",
            evidence_days="sum(evidence_day_n)",
            evidence_units="sum(evidence_units_ordered)",
            expected_lost_units=sum_or_zero("expected_lost_units"),
            availability=safe_divide("sum(in_stock_day_n)", "sum(report_day_n)"),
            stockout_share=safe_divide("sum(stockout_day_n)", "sum(report_day_n)"),
            units_per_in_stock_day=safe_divide(
                "sum(evidence_units_ordered)", "sum(evidence_day_n)"
            ),
        )
    )


def compute_size_shares(history: DataFrame) -> DataFrame:
    """Compute each size's share of demand within its product type, over full-run days and over all days."""
    size_totals = (
        history.where(is_in("size", SIZES))
        .groupBy("product_type_code", "size")
        .agg(
            *exprs(
                full_run_days="sum(full_run_evidence_day_n)",
                full_run_units="sum(full_run_units_ordered)",
                all_units="sum(units_ordered)",
            )
        )
    )
    type_window = "OVER (PARTITION BY product_type_code)"
    return size_totals.select(
        exprs(
            "*",
            full_run_share=safe_divide(
                "full_run_units", f"sum(full_run_units) {type_window}"
            ),
            naive_share=safe_divide("all_units", f"sum(all_units) {type_window}"),
        )
    )


def _with_current_size_count(attributes: DataFrame) -> DataFrame:
    colourway_window = (
        "OVER (PARTITION BY coalesce(model_colour_code, concat('?', sku)))"
    )
    return attributes.select(
        exprs(
            "*",
            mcc_sizes_current_count=f"bit_count(bit_or({_SIZE_BIT}) {colourway_window})",
        )
    )


def _size_count_exprs(window: str = "") -> dict[str, str]:
    in_stock_count = (
        f"bit_count(bit_or(IF(is_in_stock, {_SIZE_BIT}, 0 * size_order)) {window})"
    )
    return {
        "sizes_total_count": f"bit_count(bit_or({_SIZE_BIT}) {window})",
        "sizes_in_stock_count": f"IF(bool_or(is_in_stock IS NULL) {window}, NULL, {in_stock_count})",
    }


def _with_size_run_flags(size_counts: DataFrame) -> DataFrame:
    return size_counts.select(
        exprs(
            "*",
            is_full_size_run="sizes_in_stock_count = sizes_total_count",
            is_full_current_run="sizes_in_stock_count = mcc_sizes_current_count",
            is_sized="sizes_total_count > 1",
        )
    )
