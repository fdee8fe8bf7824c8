"""Staging for orders and their nested data: lines, rejections, returns, fees, payments and subsidies.

Each order arrives as one record. Deduplicating to its latest version is the only shuffle; all other transforms
operate within a row or reuse the resulting partitioning by order. DataFrames stay wide, and the optimizer
prunes unused columns along with their JSON parsing.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stallbook.functions.money import MONEY_TYPE, round_money
from stallbook.functions.parsing import (
    read_count,
    parse_date,
    read_decimal,
    parse_boolean,
    parse_timestamp,
    parse_json,
)
from stallbook.functions.sql import (
    array_greatest,
    array_sum,
    exprs,
    is_in,
    struct_of,
    sum_or_zero,
)
from stallbook.operators.latest import get_latest_per_key
from stallbook.operators.nested import explode_indexed
from stallbook.sources.tables import get_load_order_columns

REGION_SCHEMA = "struct<id variant, name string>"
ITEM_UNIT_FIELDS = """shopSku string, count variant, warehouse struct<id variant, name string>,
    details array<struct<itemStatus string, itemCount variant, updateDate string, stockType string>>"""
ITEM_OFFER_FIELDS = """offerName string, marketSku string, bidFee variant,
    prices array<struct<type string, costPerItem variant, total variant>>"""
COMMISSIONS_SCHEMA = "array<struct<type string, actual variant>>"
PAYMENTS_SCHEMA = """array<struct<id string, date string, type string, source string, total variant,
    paymentOrder struct<id string, date string>>>"""
SUBSIDIES_SCHEMA = "array<struct<operationType string, type string, amount variant>>"
NESTED_COLUMNS = ("items", "commissions", "payments", "subsidies")
STATUS_UPDATED_AT = parse_timestamp("statusupdatedate")

# Maps each subsidy total column to its marketplace subsidy type.
SUBSIDY_TYPES = {
    "subsidy_coupons": "SUBSIDY",
    "subsidy_cashback": "CASHBACK",
    "subsidy_delivery": "DELIVERY",
}

_FEE_STRUCT_EXPR = struct_of(
    fee_type="c.type", fee_amount=read_decimal("c.actual", json=True)
)
_FEES_EXPR = f"transform({parse_json('commissions', COMMISSIONS_SCHEMA)}, c -> {_FEE_STRUCT_EXPR})"


def stage_orders(raw: DataFrame) -> DataFrame:
    """Return the latest record per order with typed header columns. `NESTED_COLUMNS` remain JSON strings."""
    latest = get_latest_per_key(raw, ["id"], get_load_order_columns(raw))
    return latest.select(
        exprs("*", region=parse_json("deliveryregion", REGION_SCHEMA))
    ).select(
        exprs(
            *NESTED_COLUMNS,
            order_id="id",
            partner_order_id="partnerorderid",
            ordered_date=parse_date("creationdate"),
            status_updated_at=STATUS_UPDATED_AT,
            order_status="status",
            payment_type="paymenttype",
            buyer_type="buyertype",
            currency="currency",
            is_test_order=parse_boolean("fake"),
            delivery_region_id=read_count("region.id", json=True),
            delivery_region_name="region.name",
            loaded_at="_loaded_at",
            source_file="_source_file",
        )
    )


def stage_lines(
    orders: DataFrame, *, units_only: bool = False, keep_empty_orders: bool = False
) -> DataFrame:
    """Explode orders into one row per item, with order columns, typed `events`, and offer and price columns.

    Items have no ID, so a line is identified by its position in the latest order record. The optimizer cannot
    prune fields inside exploded JSON; `units_only` omits the offer and price fields, which halves the parsing.
    """

    def price_expr(price_type: str, field: str = "total") -> str:
        return array_greatest(
            "item.prices",
            read_decimal(f"e.{field}", json=True),
            f"e.type = '{price_type}'",
        )

    event_struct = struct_of(
        event_status="d.itemStatus",
        event_units=read_count("d.itemCount", json=True),
        event_date=parse_date("d.updateDate"),
        stock_type="d.stockType",
    )
    unit_columns = {
        "order_line_key": "concat_ws('-', order_id, line_index)",
        "sku": "item.shopSku",
        "units_ordered": read_count("item.count", json=True),
        "warehouse_id": read_count("item.warehouse.id", json=True),
        "warehouse_name": "item.warehouse.name",
        "events": f"transform(item.details, d -> {event_struct})",
    }
    offer_columns = {
        "market_sku": "item.marketSku",
        "product_name": "item.offerName",
        "bid_fee": read_decimal("item.bidFee", json=True),
        "price_buyer_per_item": price_expr("BUYER", "costPerItem"),
        "price_buyer_total": price_expr("BUYER"),
        "price_marketplace_total": price_expr("MARKETPLACE"),
        "cashback_total": price_expr("CASHBACK"),
    }
    fields, columns = (
        (ITEM_UNIT_FIELDS, unit_columns)
        if units_only
        else (f"{ITEM_UNIT_FIELDS}, {ITEM_OFFER_FIELDS}", unit_columns | offer_columns)
    )
    items = parse_json("items", f"array<struct<{fields}>>")
    lines = explode_indexed(
        orders, items, "line_index", "item", outer=keep_empty_orders
    )
    return lines.select(exprs("*", **columns)).drop("item", *NESTED_COLUMNS)


def stage_line_events(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per rejection or return event."""
    # Exploding a bare column would make Spark infer a filter on it and parse every event three times.
    events = explode_indexed(lines, "coalesce(events, array())", "event_index", "event")
    return events.selectExpr("order_id", "line_index", "event_index", "event.*")


def stage_fees(orders: DataFrame) -> DataFrame:
    """Explode orders into one row per fee. Fee types can repeat within an order, so fees are keyed by position."""
    return explode_indexed(orders, _FEES_EXPR, "fee_index", "fee").selectExpr(
        "order_id", "fee_index", "fee.*"
    )


def stage_payments(orders: DataFrame) -> DataFrame:
    """Explode orders into one row per payment or refund, with the payout that settled it, if any."""
    return explode_indexed(
        orders, parse_json("payments", PAYMENTS_SCHEMA), "payment_index", "payment"
    ).select(
        exprs(
            "order_id",
            "payment_index",
            payment_id="payment.id",
            payment_type="payment.type",
            payment_source="payment.source",
            payment_amount=read_decimal("payment.total", json=True),
            payment_date=parse_date("payment.date"),
            payout_id="payment.paymentOrder.id",
            payout_date=parse_date("payment.paymentOrder.date"),
        )
    )


def with_fee_totals(
    orders: DataFrame, fee_types_by_column: Mapping[str, Sequence[str] | None]
) -> DataFrame:
    """Add a total column per entry of `fee_types_by_column`, summing the listed fee types, or all fees for `None`."""
    sum_exprs = {
        name: array_sum(
            "fees",
            "e.fee_amount",
            "true" if fee_types is None else is_in("e.fee_type", fee_types),
            MONEY_TYPE,
        )
        for name, fee_types in fee_types_by_column.items()
    }
    return (
        orders.select(exprs("*", fees=_FEES_EXPR))
        .select(exprs("*", **sum_exprs))
        .drop("fees")
    )


def with_subsidy_totals(orders: DataFrame) -> DataFrame:
    """Add each order's subsidy totals by type, net of deductions."""
    signed_amount = f"IF(s.operationType = 'DEDUCTION', -1, 1) * {read_decimal('s.amount', json=True)}"
    subsidies = f"transform({parse_json('subsidies', SUBSIDIES_SCHEMA)}, s -> {struct_of(type='s.type', amount=signed_amount)})"
    sum_exprs = {
        name: array_sum("grants", "e.amount", f"e.type = '{subsidy_type}'", MONEY_TYPE)
        for name, subsidy_type in SUBSIDY_TYPES.items()
    }
    return (
        orders.select(exprs("*", grants=subsidies))
        .select(exprs("*", **sum_exprs))
        .drop("grants")
    )


def with_first_warehouse(orders: DataFrame) -> DataFrame:
    """Add `warehouse_id`, the warehouse of the order's first line."""
    first_warehouse_id = f"get({parse_json('items', 'array<struct<warehouse struct<id variant>>>')}, 0).warehouse.id"
    orders_with_warehouse = orders.select(exprs("*", _warehouse=first_warehouse_id))
    return orders_with_warehouse.select(
        exprs("*", warehouse_id=read_count("_warehouse", json=True))
    ).drop("_warehouse")


def compute_cash_balance(payments: DataFrame) -> DataFrame:
    """Compute each order's net cash after refunds and the amount still awaiting payout."""
    signed_amount = "CASE payment_type WHEN 'PAYMENT' THEN payment_amount WHEN 'REFUND' THEN -payment_amount END"
    return payments.groupBy("order_id").agg(
        *exprs(
            transfers="count(*)",
            paid=round_money(sum_or_zero("payment_amount", "payment_type = 'PAYMENT'")),
            refunded=round_money(
                sum_or_zero("payment_amount", "payment_type = 'REFUND'")
            ),
            net_cash=round_money(sum_or_zero(signed_amount)),
            awaiting_payout=round_money(
                sum_or_zero(signed_amount, "payout_id IS NULL")
            ),
            last_payout_date="max(payout_date)",
        )
    )
