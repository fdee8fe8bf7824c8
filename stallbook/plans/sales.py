"""Daily sales, demand and failed sales, aggregated from order lines.

Every grouping key includes the date and rows are partially aggregated before the shuffle, so best-selling SKUs
do not cause data skew.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from stallbook.functions.dates import market_date, month_start
from stallbook.functions.money import round_money, pro_rata
from stallbook.functions.sql import (
    exprs,
    safe_divide,
    struct_of,
    surrogate_key,
    sum_or_zero,
    translate,
)
from stallbook.operators.ranking import with_rank
from stallbook.operators.ratios import Ratio, rollup_ratios
from stallbook.plans.lines import (
    FEE_COLUMNS,
    IS_LOSS,
    IS_NOT_TEST_ORDER,
    IS_SALE,
    IS_SHIPPED_AND_CLOSED,
    UNREDEEMED_STATUS,
    with_kept_instead,
)
from stallbook.plans.orders import with_fee_totals, with_first_warehouse

SALES_AMOUNT_COLUMNS = (
    "revenue",
    *FEE_COLUMNS,
    "bid_fee",
    "cogs",
    "cogs_estimated",
    "contribution_margin",
)
REPORT_GRAIN = ("event_date", "sku", "outcome", "loss_reason", "kept_instead")

# Aggregations over outcome events. Each is a plain sum or count, so margin net of failed sales is additive too.
EVENT_MEASURES = {
    "units_delivered": "sum(IF(outcome = 'delivered', units_delivered, 0))",
    "units_lost": "sum(units_lost)",
    "units_lost_defect": "sum(units_lost_defect)",
    "units_lost_inferred": "sum(IF(loss_reason_is_inferred, units_lost, 0))",
    "sku_orders_count": "count(DISTINCT order_id)",
    "lines_count": "count(*)",
    "revenue": round_money("sum(IF(outcome = 'delivered', revenue, 0))"),
    "fee_total": round_money("sum(IF(carries_fees, fee_total, 0))"),
    "fee_boost": round_money("sum(IF(carries_fees, fee_boost, 0))"),
    "cogs": round_money("sum(IF(outcome = 'delivered', cogs, 0))"),
    "cogs_estimated": round_money("sum(IF(outcome = 'delivered', cogs_estimated, 0))"),
    "contribution_margin": round_money(
        "sum(IF(outcome = 'delivered', contribution_margin, IF(carries_fees, -fee_total, 0)))"
    ),
}
# Key ratios of the sales report. Rates based on fewer than five units are too noisy and are set to null.
SALES_RATIOS = {
    "margin_share": Ratio("contribution_margin", "revenue"),
    "fee_share": Ratio("fee_total", "revenue"),
    "failed_fee_share": Ratio("fee_total", "fee_total", "outcome != 'delivered'"),
    "estimated_cost_share": Ratio("cogs_estimated", "cogs"),
    "unredeemed_rate": Ratio(
        "units_lost", "units_delivered + units_lost", "outcome = 'unredeemed'", 5
    ),
    "return_rate": Ratio(
        "units_lost", "units_delivered + units_lost", "outcome = 'returned'", 5
    ),
}
_RESULT_MEASURES = (
    "units_delivered",
    "units_lost",
    "revenue",
    "fee_total",
    "cogs",
    "cogs_estimated",
    "contribution_margin",
)
_REFUSAL_COLUMNS = ("loss_reason", "loss_reason_is_inferred", "kept_instead")


def aggregate_daily_sales(lines: DataFrame) -> DataFrame:
    """Aggregate non-test sales by delivery date and SKU. Returns reduce the totals of the original delivery date."""
    sums = {name: round_money(f"sum({name})") for name in SALES_AMOUNT_COLUMNS}
    counts = {"sku_orders_count": "count(DISTINCT order_id)", "lines_count": "count(*)"}
    sales = lines.where(f"{IS_NOT_TEST_ORDER} AND {IS_SALE}")
    return sales.groupBy("delivered_date", "sku").agg(
        *exprs(**counts, units_delivered="sum(units_delivered)", **sums)
    )


def aggregate_daily_demand(lines: DataFrame) -> DataFrame:
    """Aggregate ordered units, including cancellations, by order date and SKU, with a breakdown by outcome."""
    return (
        lines.where(f"{IS_NOT_TEST_ORDER} AND ordered_date IS NOT NULL")
        .groupBy(exprs(date_day="ordered_date", sku="sku"))
        .agg(
            *exprs(
                units_ordered=sum_or_zero("units_ordered"),
                units_kept=sum_or_zero("units_delivered", "delivered_date IS NOT NULL"),
                units_unredeemed=sum_or_zero("units_rejected"),
                units_returned=sum_or_zero("units_returned"),
                units_in_flight=sum_or_zero(
                    "units_delivered", "line_status = 'in_flight'"
                ),
                units_cancelled=sum_or_zero(
                    "units_ordered - units_rejected - units_returned",
                    "line_status = 'cancelled'",
                ),
                sku_orders_count="count(DISTINCT order_id)",
            )
        )
    )


def build_outcome_events(lines: DataFrame) -> DataFrame:
    """Explode each non-test order line into up to three separately dated events: sale, refusal and return.

    Only the first event has `carries_fees` set, so each fee is counted exactly once. The line's other columns are
    preserved, but refusal columns are null on sale and return events.
    """

    def build_event_expr(
        outcome: str,
        condition: str,
        date_col: str,
        units: str,
        defects: str,
        carries_fees: str,
    ) -> str:
        event_struct = struct_of(
            outcome=f"'{outcome}'",
            event_date=f"coalesce({date_col}, {market_date('status_updated_at')})",
            units_lost=units,
            units_lost_defect=defects,
            carries_fees=carries_fees,
        )
        return f"IF({condition}, {event_struct}, NULL)"

    is_refused = f"{IS_LOSS} AND units_rejected > 0"
    is_returned = f"{IS_LOSS} AND units_returned > 0"
    no_sale = f"NOT {IS_SALE}"
    no_prior_event = f"NOT ({IS_SALE} OR {is_refused})"
    event_exprs = (
        build_event_expr("delivered", IS_SALE, "delivered_date", "0L", "0L", "true"),
        build_event_expr(
            "unredeemed",
            is_refused,
            "rejected_date",
            "units_rejected",
            "units_rejected_defect",
            no_sale,
        ),
        build_event_expr(
            "returned",
            is_returned,
            "returned_date",
            "units_returned",
            "units_returned_defect",
            no_prior_event,
        ),
    )
    events = (
        lines.where(IS_NOT_TEST_ORDER)
        .selectExpr("*", f"inline(array({', '.join(event_exprs)}))")
        .where("outcome IS NOT NULL")
    )
    refusal_columns = [name for name in _REFUSAL_COLUMNS if name in lines.columns]
    masked_columns = exprs(
        *(f"IF(outcome = 'unredeemed', {name}, NULL)" for name in refusal_columns)
    )
    return events.withColumns(dict(zip(refusal_columns, masked_columns)))


def aggregate_events(
    events: DataFrame,
    group_by: Sequence[str],
    measures: Sequence[str] = tuple(EVENT_MEASURES),
) -> DataFrame:
    """Group outcome events by the `group_by` expressions and compute the selected `EVENT_MEASURES`."""
    return events.groupBy(exprs(*group_by)).agg(
        *exprs(**{name: EVENT_MEASURES[name] for name in measures})
    )


def loss_events(lines: DataFrame) -> DataFrame:
    """Build refusal and return events from order lines enriched with fees and loss reasons."""
    return (
        build_outcome_events(lines)
        .where("outcome != 'delivered'")
        .select(
            exprs(
                "order_id",
                "line_index",
                "outcome",
                "sku",
                "event_date",
                "loss_reason",
                "units_lost",
                "units_lost_defect",
                units_lost_inferred="IF(loss_reason_is_inferred, units_lost, 0)",
                fee_total="IF(carries_fees, fee_total, 0)",
                fee_boost="IF(carries_fees, fee_boost, 0)",
            )
        )
    )


def build_sales_report(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales and failed sales to `REPORT_GRAIN` and join product attributes.

    `fact` is read twice, so materialize it first.
    """
    daily_totals = aggregate_events(
        build_outcome_events(with_kept_instead(fact, products)), REPORT_GRAIN
    )
    return daily_totals.join(products, "sku", "left").select(
        exprs(
            "*",
            report_key=surrogate_key(*REPORT_GRAIN),
            days_since_launch="datediff(event_date, launch_date)",
        )
    )


def compute_margin_at_risk(events: DataFrame, baseline_share: Decimal) -> DataFrame:
    """Compute the monthly share of margin that would be lost if marketplace-funded discounts were charged back.

    The upper bound includes all funded discounts; the lower bound only the amount above `baseline_share` of revenue.
    """
    discount = sum_or_zero(
        pro_rata("price_marketplace_total", "units_delivered", "units_ordered"),
        "outcome = 'delivered'",
    )
    sums = {
        name: round_money(f"coalesce({EVENT_MEASURES[name]}, 0)")
        for name in ("revenue", "contribution_margin")
    }
    by_month = events.groupBy(exprs(month_start=month_start("event_date")))
    excess_discount = round_money(
        f"greatest(funded_discount - {baseline_share} * revenue, 0)"
    )
    margin = "greatest(contribution_margin, 0)"
    return by_month.agg(*exprs(**sums, funded_discount=round_money(discount))).select(
        exprs(
            "*",
            funded_share=safe_divide("funded_discount", "revenue"),
            excess_discount=excess_discount,
            margin_at_risk_low=safe_divide(excess_discount, margin),
            margin_at_risk_high=safe_divide("funded_discount", margin),
        )
    )


def rank_models_by_margin(events: DataFrame, products: DataFrame) -> DataFrame:
    """Compute all-time metrics per product model, including failed sales, and rank by contribution margin."""
    by_sku = aggregate_events(events, ["sku", "outcome"], _RESULT_MEASURES)
    unredeemed_units = sum_or_zero("units_lost", "outcome = 'unredeemed'")
    by_model = (
        by_sku.join(
            products.selectExpr("sku", "model_code", "model_name"), "sku", "left"
        )
        .groupBy("model_code", "model_name")
        .agg(
            *exprs(
                units_delivered=sum_or_zero("units_delivered"),
                units_lost=sum_or_zero("units_lost"),
                revenue=round_money(sum_or_zero("revenue")),
                fee_total=round_money(sum_or_zero("fee_total")),
                failed_sale_fees=round_money(
                    sum_or_zero("fee_total", "outcome != 'delivered'")
                ),
                cogs=round_money(sum_or_zero("cogs")),
                contribution_margin=round_money(sum_or_zero("contribution_margin")),
                margin_share=safe_divide(
                    sum_or_zero("contribution_margin"), "sum(revenue)"
                ),
                estimated_cost_share=safe_divide("sum(cogs_estimated)", "sum(cogs)"),
                unredeemed_rate=safe_divide(
                    unredeemed_units,
                    "sum(units_delivered + units_lost)",
                    min_denominator=5,
                ),
            )
        )
    )
    return with_rank(
        by_model, "contribution_margin", "margin_rank", spread_by="model_code"
    )


def compute_sales_ratios(events: DataFrame, product_types: DataFrame) -> DataFrame:
    """Compute `SALES_RATIOS` per month and product type, per month, and overall."""
    by_sku = aggregate_events(
        events,
        [f"{month_start('event_date')} AS month_start", "sku", "outcome"],
        _RESULT_MEASURES,
    )
    return rollup_ratios(
        by_sku.join(product_types, "sku", "left"),
        ["month_start", "product_type_code"],
        SALES_RATIOS,
    )


def compute_loss_rates_by_reason(
    events: DataFrame, product_types: DataFrame
) -> DataFrame:
    """Compute monthly losses by product type and reason, as a share of the type's total units for the month."""
    month_expr = f"{month_start('event_date')} AS month_start"
    reason_columns = ["outcome", "loss_reason"]
    loss_measures = ("units_lost", "units_lost_defect", "units_lost_inferred")
    by_sku = aggregate_events(
        events,
        [month_expr, "sku", *reason_columns],
        ("units_delivered", *loss_measures),
    )
    total_units = "sum(sum(units_delivered + units_lost)) OVER (PARTITION BY month_start, product_type_code)"
    return (
        by_sku.join(product_types, "sku", "left")
        .groupBy("month_start", "product_type_code", *reason_columns)
        .agg(
            *exprs(
                **{name: f"sum({name})" for name in loss_measures},
                units_base=total_units,
            )
        )
        .where("outcome != 'delivered'")
        .select(
            exprs(
                "*",
                loss_rate=safe_divide("units_lost", "units_base", min_denominator=5),
            )
        )
    )


def compute_failed_delivery_costs(orders: DataFrame) -> DataFrame:
    """Compute the unredeemed rate of shipped orders and the resulting fees by payment type, region and warehouse."""
    fee_groups = {
        "failed_fees": None,
        "failed_delivery_fees": ["DELIVERY_TO_CUSTOMER", "CROSSREGIONAL_DELIVERY"],
        "failed_return_fees": ["RETURN_PROCESSING", "RETURNED_ORDERS_STORAGE"],
    }
    is_unredeemed = f"order_status = '{UNREDEEMED_STATUS}'"
    dimensions = {
        "payment_type": "payment_type",
        "region": "delivery_region_id",
        "warehouse": "warehouse_id",
    }
    segments = ", ".join(
        f"'{name}', string({column})" for name, column in dimensions.items()
    )
    shipped = with_first_warehouse(
        with_fee_totals(
            orders.where(f"{IS_NOT_TEST_ORDER} AND {IS_SHIPPED_AND_CLOSED}"), fee_groups
        )
    )
    return (
        shipped.selectExpr(
            "order_status",
            *fee_groups,
            f"explode(map({segments})) AS (breakdown, segment)",
        )
        .groupBy("breakdown", "segment")
        .agg(
            *exprs(
                order_count="count(*)",
                unredeemed_orders=f"count_if({is_unredeemed})",
                unredeemed_rate=safe_divide(
                    f"count_if({is_unredeemed})", "count(*)", min_denominator=5
                ),
                **{
                    name: round_money(sum_or_zero(name, is_unredeemed))
                    for name in fee_groups
                },
            )
        )
    )


def estimate_distinct_orders(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Compute delivered units and approximate distinct order counts over a cube of SKU and month.

    HyperLogLog sketches are built once at the finest grain and merged for the coarser levels. With
    `lg_config_k=14` the standard error is 0.8%, and small counts are exact.
    """
    sales = lines.where(f"{IS_NOT_TEST_ORDER} AND {IS_SALE} AND sku IS NOT NULL")
    sketches = sales.groupBy(
        exprs("sku", month_start=month_start("delivered_date"))
    ).agg(
        *exprs(
            units="sum(units_delivered)",
            orders=f"hll_sketch_agg(order_id, {lg_config_k})",
        )
    )
    cube_totals = sketches.cube("sku", "month_start").agg(
        *exprs(
            level=translate(
                "grouping_id()", dict(enumerate(("sku_month", "sku", "month", "all")))
            ),
            units_delivered="sum(units)",
            approx_orders="hll_sketch_estimate(hll_union_agg(orders))",
        )
    )
    return cube_totals.select(
        "level", "sku", "month_start", "units_delivered", "approx_orders"
    )
