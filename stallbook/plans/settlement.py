"""Staging of the monthly settlement report and reconciliation of revenue formulas against it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.dates import market_date, format_month
from stallbook.functions.money import round_money, pro_rata
from stallbook.functions.parsing import read_count, read_decimal, parse_dotted_date
from stallbook.functions.sql import exprs, is_in, safe_divide
from stallbook.operators.latest import get_latest_per_key
from stallbook.sources.tables import get_load_order_columns

# Maps each report appendix to its unit count and event date columns.
EVENT_COLUMNS = {
    "shipped": ("units_shipped", "shipped_date"),
    "delivered": ("units_delivered", "delivered_date"),
    "unredeemed": ("units_unredeemed", "unredeemed_received_date"),
    "returned": ("units_returned", "return_received_date"),
    "lost": ("units_shipped", "lost_received_date"),
}
AMOUNT_COLUMNS = (
    "price_before_discount",
    "discount_marketplace_promo",
    "discount_bank_bonus",
    "discount_loyalty_points",
    "price_after_discount",
    "total_before_discount",
    "total_discount",
    "total_after_discount",
    "total_vat",
    "redeemed_amount",
)
# Descriptive columns staged for ad-hoc analysis; no downstream model uses them.
SETTLEMENT_DETAIL_COLUMNS = ("offer_name", "order_type", "payment_method", "vat_rate")
# Maps each candidate revenue formula to the components it adds to the buyer's price.
REVENUE_FORMULAS = {
    "buyer": (),
    "buyer_cashback": ("cashback",),
    "buyer_cashback_coupons": ("cashback", "coupons"),
    "buyer_marketplace": ("marketplace",),
}


def stage_settlement(raw: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse settlement rows into typed events, keeping the latest record per month, appendix, order and SKU."""
    valid_rows = raw.where(is_in("appendix", EVENT_COLUMNS))
    latest = get_latest_per_key(
        valid_rows,
        ["partner_order_id", "shop_sku", "appendix", "report_month"],
        get_load_order_columns(raw),
    )
    units_expr, date_expr = (
        f"CASE appendix {' '.join(f'WHEN {name!r} THEN {columns[index]}' for name, columns in EVENT_COLUMNS.items())} END"
        for index in (0, 1)
    )
    return latest.select(exprs("*", units=units_expr, day=date_expr)).select(
        exprs(
            *SETTLEMENT_DETAIL_COLUMNS,
            *passthrough_columns,
            "report_month",
            event_type="appendix",
            order_id="partner_order_id",
            sku="shop_sku",
            warehouse_sku="warehouse_sku",
            ordered_date=parse_dotted_date("order_date"),
            shipped_date=parse_dotted_date("shipped_date"),
            delivered_date=parse_dotted_date("delivered_date"),
            event_date=parse_dotted_date("day"),
            event_units=read_count("units"),
            **{name: read_decimal(name) for name in AMOUNT_COLUMNS},
            loaded_at="_loaded_at",
        )
    )


def aggregate_settled_orders(settlement: DataFrame) -> DataFrame:
    """Sum the settled amounts of delivered items per order, before and after discounts."""
    return (
        settlement.where("event_type = 'delivered'")
        .groupBy("order_id")
        .agg(
            *exprs(
                report_month="min(report_month)",
                settled_date="min(delivered_date)",
                settled_before=round_money("sum(total_before_discount)"),
                settled_after=round_money("sum(total_after_discount)"),
            )
        )
    )


def compare_revenue_formulas(lines: DataFrame, settlement: DataFrame) -> DataFrame:
    """Evaluate `REVENUE_FORMULAS` per order and full outer join the results to the settled amounts.

    `lines` must include the `subsidy_coupons` column.
    """
    revenue_components = (
        lines.where(
            "order_status IN ('DELIVERED', 'PARTIALLY_DELIVERED') OR units_returned > 0"
        )
        .groupBy(
            exprs(
                "order_id",
                "order_status",
                status_date=market_date("status_updated_at"),
                coupons="subsidy_coupons",
            )
        )
        .agg(
            *exprs(
                buyer=_handed_over_amount("price_buyer_total"),
                marketplace=_handed_over_amount("price_marketplace_total"),
                cashback=_handed_over_amount("cashback_total"),
            )
        )
    )
    formula_exprs = {
        f"cand_{name}": round_money(
            " + ".join(
                ["buyer", *(f"coalesce({component}, 0)" for component in components)]
            )
        )
        for name, components in REVENUE_FORMULAS.items()
    }
    order_revenue = revenue_components.select(
        exprs("order_id", "order_status", "status_date", **formula_exprs)
    )
    return aggregate_settled_orders(settlement).join(order_revenue, "order_id", "full")


def aggregate_formulas_by_month(comparison: DataFrame) -> DataFrame:
    """Aggregate `compare_revenue_formulas` output by month, with each formula's percentage gap to the settlement."""
    amount_columns = (
        "settled_before",
        "settled_after",
        *(f"cand_{name}" for name in REVENUE_FORMULAS),
    )
    monthly_totals = comparison.groupBy(
        exprs(year_month=f"coalesce(report_month, {format_month('status_date')})")
    ).agg(
        *exprs(
            order_count="count(*)",
            orders_missing_in_settlement="count_if(settled_before IS NULL)",
            orders_missing_in_orders="count_if(cand_buyer IS NULL)",
            **{name: round_money(f"sum({name})") for name in amount_columns},
        )
    )
    gap_exprs = {
        f"gap_pct_{name}": pro_rata(
            f"cand_{name} - settled_before", "100", "settled_before"
        )
        for name in REVENUE_FORMULAS
    }
    return monthly_totals.select(exprs("*", **gap_exprs))


def find_largest_discrepancies(comparison: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the `top_n` orders with the largest absolute difference between revenue and the settled amount.

    Differences of up to one rouble are treated as rounding errors and ignored.
    """
    gap_expr = round_money(
        "coalesce(cand_buyer_marketplace, 0) - coalesce(settled_before, 0)"
    )
    top_discrepancies = (
        comparison.select(exprs("*", gap=gap_expr))
        .where("abs(gap) > 1")
        .orderBy(F.abs("gap").desc(), "order_id")
        .limit(top_n)
    )
    return top_discrepancies.selectExpr(
        "order_id",
        "row_number() OVER (ORDER BY abs(gap) DESC, order_id) AS gap_rank",
        "report_month",
        "order_status",
        "settled_before",
        "cand_buyer_marketplace",
        "gap",
    )


def compute_delivery_lags(comparison: DataFrame) -> DataFrame:
    """Count orders by status and by the lag in days from the settled delivery date to the last status change."""
    lags = comparison.select(
        exprs("order_status", lag_days="datediff(status_date, settled_date)")
    )
    return (
        lags.where("lag_days IS NOT NULL")
        .groupBy("order_status", "lag_days")
        .agg(*exprs(order_count="count(*)"))
    )


def compute_revenue_drift(
    lines: DataFrame, settlement: DataFrame, tolerance_pct: int = 3
) -> DataFrame:
    """Reconcile each month's settled amount against the value of the same orders' delivered lines."""
    delivered_amount = _handed_over_amount(
        "price_buyer_total + coalesce(price_marketplace_total, 0)"
    )
    delivered_by_order = lines.where(
        "delivered_date IS NOT NULL AND NOT is_test_order"
    ).groupBy("order_id")
    monthly_totals = (
        aggregate_settled_orders(settlement)
        .join(
            delivered_by_order.agg(
                *exprs(worth=delivered_amount, lines_count="count(*)")
            ),
            "order_id",
            "left",
        )
        .groupBy("report_month")
        .agg(
            *exprs(
                order_count="count(*)",
                orders_missing_in_fact="count_if(lines_count IS NULL)",
                settlement_total=round_money("sum(settled_before)"),
                fact_total=round_money("sum(worth)"),
            )
        )
    )
    gap_expr = "(fact_total - settlement_total)"
    is_drifting = f"(settlement_total != 0 AND abs({gap_expr}) * 100 > abs(settlement_total) * {tolerance_pct}) IS TRUE"
    return monthly_totals.select(
        exprs(
            "*",
            gap_share=f"IF({gap_expr} IS NOT NULL, coalesce({safe_divide(gap_expr, 'settlement_total')}, 0), NULL)",
            is_drifting=is_drifting,
            is_flagged=f"{is_drifting} OR orders_missing_in_fact > 0",
        )
    )


def _handed_over_amount(price: str) -> str:
    """Build a SQL expression that sums `price`, prorated to exclude refused units.

    Returns are not deducted because they are settled in a separate appendix.
    """
    return f"sum({pro_rata(price, 'units_ordered - units_rejected', 'units_ordered')})"
