"""Maintain order and sales tables from a stream of raw order records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.sql import exprs
from stallbook.operators.key_ranges import KeyRanges
from stallbook.plans.lines import (
    with_allocated_fees,
    with_margin,
    with_order_fees,
    with_outcomes,
)
from stallbook.plans.orders import NESTED_COLUMNS, stage_lines, stage_orders
from stallbook.plans.sales import SALES_AMOUNT_COLUMNS, aggregate_daily_sales
from stallbook.storage.restate import month_partition_expr, stage_upsert
from stallbook.storage.scratch import materialize
from stallbook.storage.store import Store
from stallbook.streaming.runner import run_stream

LATEST_ORDERS = "latest_orders"
LIVE_LINES = "live_order_lines"
LIVE_SALES = "live_sales_daily"


def maintain_latest_orders(
    store: Store, raw_orders: DataFrame, interval: str | None = None
) -> DataFrame:
    """Update `LATEST_ORDERS` from a stream of raw order records and return the table."""
    run_stream(
        raw_orders, store, LATEST_ORDERS, partial(upsert_orders, store), interval
    )
    return store.read(LATEST_ORDERS)


def upsert_orders(store: Store, batch: DataFrame) -> None:
    """Upsert the header of each order that is new or has a newer record in `batch`."""
    updates, superseded = _detect_order_changes(
        stage_orders(batch).drop(*NESTED_COLUMNS), store, LATEST_ORDERS
    )
    store.commit(
        stage_upsert(
            store,
            LATEST_ORDERS,
            updates,
            "order_id",
            month_partition_expr("ordered_date"),
            superseded,
        )
    )


def maintain_daily_sales(
    store: Store, raw_orders: DataFrame, costs: DataFrame, interval: str | None = None
) -> DataFrame:
    """Update `LIVE_SALES` from a stream of raw order records and static unit costs, and return the table."""
    run_stream(
        raw_orders,
        store,
        LIVE_SALES,
        partial(restate_daily_sales, store, materialize(costs, "costs")),
        interval,
    )
    return store.read(LIVE_SALES)


def restate_daily_sales(store: Store, costs: DataFrame, batch: DataFrame) -> None:
    """Upsert the lines of new or updated orders in `batch` and recompute daily sales for the affected months.

    Months that an order moves out of are also recomputed, which retracts its previous amounts and drops any
    groups left empty. Both tables are updated in one atomic commit.
    """
    updates, superseded = _detect_order_changes(stage_orders(batch), store, LIVE_LINES)
    # An order without lines keeps a tombstone row so that a late, older record cannot restore its lines.
    lines = with_allocated_fees(
        with_outcomes(stage_lines(with_order_fees(updates), keep_empty_orders=True))
    )
    sales_lines = with_margin(lines, costs).selectExpr(
        "order_id",
        "loaded_at",
        "source_file",
        "sku",
        "is_test_order",
        "delivered_date",
        "units_delivered",
        *SALES_AMOUNT_COLUMNS,
    )
    month_expr = month_partition_expr("delivered_date")
    upsert = stage_upsert(
        store, LIVE_LINES, sales_lines, "order_id", month_expr, superseded
    )
    store.commit(
        upsert,
        store.stage(
            LIVE_SALES,
            aggregate_daily_sales(store.preview(upsert)),
            month_expr,
            upsert.replaces,
        ),
    )


def _detect_order_changes(
    orders: DataFrame, store: Store, table: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the new or updated `orders` and the stored rows they supersede (None if the table does not exist).

    The table is scanned once, pruned to the batch's key ranges, and is not shuffled.
    """
    if table not in store:
        return orders, None
    stored = materialize(
        KeyRanges(orders, "order_id").rows_in(store.read(table)), "stored-orders"
    )
    versions = stored.select(
        exprs(stored_id="order_id", stored_version="struct(loaded_at, source_file)")
    )
    is_stale = F.expr(
        "order_id = stored_id AND struct(loaded_at, source_file) <= stored_version"
    )
    updates = orders.join(versions, is_stale, "left_anti")
    return updates, stored.join(updates.select("order_id"), "order_id", "left_semi")
