"""Fulfilment outcomes, fees and margins for order lines. These transforms add columns to staged lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.dates import market_date
from stallbook.functions.money import round_money, pro_rata
from stallbook.functions.sql import array_greatest, array_sum, exprs, case_when, is_in
from stallbook.operators.allocation import allocate
from stallbook.operators.joins import join_lookup, union_all
from stallbook.operators.nested import with_columns_evaluated_once
from stallbook.operators.versions import join_effective_version
from stallbook.plans.orders import with_fee_totals

# Marketplace order statuses, grouped by fulfilment stage.
IN_FLIGHT_STATUSES = ("PROCESSING", "DELIVERY", "PICKUP")
HANDED_OVER_STATUSES = ("DELIVERED", "PARTIALLY_DELIVERED", "RETURNED")
NEVER_SHIPPED_STATUSES = ("CANCELLED_BEFORE_PROCESSING", "CANCELLED_IN_PROCESSING")
UNREDEEMED_STATUS = "CANCELLED_IN_DELIVERY"

# Maps each fee column to its marketplace fee type. Other types are included only in fee_total.
FEE_TYPES = {
    "fee_commission": "FEE",
    "fee_delivery": "DELIVERY_TO_CUSTOMER",
    "fee_boost": "AUCTION_PROMOTION",
    "fee_payment_transfer": "PAYMENT_TRANSFER",
    "fee_agency": "AGENCY",
    "fee_crossregional": "CROSSREGIONAL_DELIVERY",
    "fee_return_processing": "RETURN_PROCESSING",
    "fee_loyalty": "LOYALTY_PARTICIPATION_FEE",
}
FEE_COLUMNS = (*FEE_TYPES, "fee_total")

IS_NOT_TEST_ORDER = "is_test_order IS NOT TRUE"
IS_SALE = "(delivered_date IS NOT NULL AND units_delivered > 0)"
IS_LOSS = "(units_rejected + units_returned > 0)"
IS_SHIPPED_AND_CLOSED = is_in(
    "order_status", (*HANDED_OVER_STATUSES, UNREDEEMED_STATUS)
)


def with_outcomes(lines: DataFrame) -> DataFrame:
    """Add outcome columns classifying ordered units as delivered, rejected, returned, cancelled or in flight."""
    is_rejection = "e.event_status = 'REJECTED'"
    is_return = "e.event_status = 'RETURNED'"
    is_cancelled = is_in("order_status", NEVER_SHIPPED_STATUSES)
    is_in_flight = is_in("order_status", IN_FLIGHT_STATUSES)
    lines_with_counts = with_columns_evaluated_once(
        lines.withColumn("units_ordered", F.expr("coalesce(units_ordered, 0)")),
        units_rejected=array_sum("events", "e.event_units", is_rejection),
        units_returned=array_sum("events", "e.event_units", is_return),
    )
    status_conditions = {
        "cancelled": is_cancelled,
        "in_flight": is_in_flight,
        "returned": "units_returned >= units_ordered",
        "unredeemed": "units_rejected >= units_ordered",
        "partially_delivered": IS_LOSS,
    }
    return lines_with_counts.select(
        exprs(
            "*",
            units_rejected_defect=array_sum(
                "events", "e.event_units", f"{is_rejection} AND e.stock_type = 'DEFECT'"
            ),
            units_returned_defect=array_sum(
                "events", "e.event_units", f"{is_return} AND e.stock_type = 'DEFECT'"
            ),
            units_delivered=f"IF({is_cancelled}, 0, units_ordered - units_rejected - units_returned)",
            rejected_date=array_greatest("events", "e.event_date", is_rejection),
            returned_date=array_greatest("events", "e.event_date", is_return),
            delivered_date=f"IF({is_in('order_status', HANDED_OVER_STATUSES)}, {market_date('status_updated_at')}, NULL)",
            returned_stock_type=array_greatest("events", "e.stock_type", is_return),
            line_status=case_when(status_conditions, "delivered"),
            is_final=f"NOT {is_in_flight}",
        )
    ).drop("events")


def with_order_fees(orders: DataFrame) -> DataFrame:
    """Add the order-level fee totals that `with_allocated_fees` needs. Apply before exploding orders into lines."""
    fee_types_by_column = {
        f"order_{column}": [fee_type] for column, fee_type in FEE_TYPES.items()
    }
    return with_fee_totals(orders, fee_types_by_column | {"order_fee_total": None})


def with_allocated_fees(lines: DataFrame) -> DataFrame:
    """Allocate order fees to lines pro rata by buyer price, falling back to units when no line has a price."""
    amount_columns = {column: f"order_{column}" for column in FEE_COLUMNS}
    allocated = allocate(
        lines,
        "order_id",
        amount_columns,
        "price_buyer_total",
        "units_ordered",
        "line_index",
    )
    return allocated.withColumnRenamed("share", "fee_share").drop(
        *amount_columns.values()
    )


def with_partly_kept_flag(lines: DataFrame) -> DataFrame:
    """Flag orders that have both delivered and rejected units."""
    order_window = "OVER (PARTITION BY order_id)"
    is_partly_kept = f"sum(units_delivered) {order_window} > 0 AND sum(units_rejected) {order_window} > 0"
    return lines.select(exprs("*", is_order_partly_kept=is_partly_kept))


def with_loss_reasons(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add a loss reason to each rejected line, using the cancellation reasons in `deliveries`.

    A partly kept order means the buyer was present at handover, which overrides any order-level reason.
    """
    order_reasons = deliveries.select(
        exprs(
            "order_id",
            _reason="coalesce(cancellation_reason, 'unknown')",
            _is_inferred="reason_is_inferred",
        )
    )
    reason = "IF(is_order_partly_kept, 'refused_at_handover', coalesce(_reason, 'not_in_source'))"
    is_inferred = "CASE WHEN is_order_partly_kept THEN false WHEN _reason != 'unknown' THEN _is_inferred END"
    return (
        with_partly_kept_flag(lines)
        .join(order_reasons, "order_id", "left")
        .select(
            exprs(
                "*",
                loss_reason=f"IF(units_rejected != 0, {reason}, NULL)",
                loss_reason_is_inferred=f"IF(units_rejected != 0, {is_inferred}, NULL)",
            )
        )
        .drop("_reason", "_is_inferred")
    )


def with_unit_costs(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Add the unit cost effective on the delivery date, and `cost_versions`, the number of matching versions."""
    versions = costs.selectExpr(
        "sku", "valid_from", "valid_to", "unit_cost", "cost_basis", "is_estimate"
    )
    lines_with_costs = join_effective_version(
        lines, versions, "sku", "delivered_date", spread_by="order_id"
    )
    output_columns = exprs(
        "*",
        is_cost_estimate="is_estimate IS TRUE",
        cost_versions="bigint(versions_in_force)",
    )
    return lines_with_costs.select(output_columns).drop(
        "is_estimate", "versions_in_force"
    )


def with_margin(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Add revenue, cost of goods sold and contribution margin to lines with outcomes and fees.

    The seller is paid the buyer's price plus the marketplace's discount, on delivered units only. Fees are
    charged regardless of the delivery outcome, so they are not prorated by delivered units.
    """
    price = round_money("price_buyer_total + coalesce(price_marketplace_total, 0)")
    lines_with_revenue = with_unit_costs(lines, costs).select(
        exprs(
            "*",
            price_total=price,
            revenue=f"IF(delivered_date IS NULL, 0, {pro_rata(price, 'units_delivered', 'units_ordered')})",
            cogs=round_money("coalesce(units_delivered * unit_cost, 0)"),
        )
    )
    return lines_with_revenue.select(
        exprs(
            "*",
            cogs_estimated="IF(is_cost_estimate, cogs, 0)",
            contribution_margin=round_money("revenue - fee_total - cogs"),
        )
    )


def with_kept_instead(lines: DataFrame, sku_attributes: DataFrame) -> DataFrame:
    """Label each rejected line of a partly kept order with the type of item the buyer kept instead.

    A different size was kept exactly when the min or max kept size differs from this line's, so window functions
    replace a self-join. Only partly kept orders go through the lookup join and the sorts; the rest are unioned
    back in. `lines` is scanned twice, so materialize it first.
    """

    def kept_variant_expr(column: str, partition_by: str) -> str:
        kept_value = f"IF({IS_SALE}, {column}, NULL)"
        window = f"OVER (PARTITION BY order_id, {partition_by})"
        return f"model_code IS NOT NULL AND (min({kept_value}) {window} != {column} OR max({kept_value}) {window} != {column})"

    variants = sku_attributes.selectExpr("sku", "model_code", "size")
    enriched = join_lookup(
        lines.where("is_order_partly_kept"), variants, ["sku"], spread_by="order_id"
    )
    flagged = (
        enriched.select(
            exprs("*", _other_item=f"bool_or({IS_SALE}) OVER (PARTITION BY order_id)")
        )
        .select(
            exprs(
                "*",
                _same_sku=f"bool_or({IS_SALE}) OVER (PARTITION BY order_id, model_code, size, sku)",
            )
        )
        .select(
            exprs(
                "*",
                _other_colour=kept_variant_expr("sku", partition_by="model_code, size"),
            )
        )
        .select(
            exprs("*", _other_size=kept_variant_expr("size", partition_by="model_code"))
        )
    )
    label = case_when(
        {
            None: "units_rejected <= 0",
            "other_size": "_other_size",
            "other_colour": "_other_colour",
            "same_sku": "_same_sku AND sku IS NOT NULL",
            "other_item": "_other_item",
        }
    )
    labelled = flagged.selectExpr(*lines.columns, f"{label} AS kept_instead")
    return union_all([labelled, lines.where("NOT is_order_partly_kept")])
