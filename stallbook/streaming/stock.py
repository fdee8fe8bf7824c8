"""Maintain stock tables from a stream of raw stock reports."""

from functools import partial

from pyspark.sql import DataFrame

from stallbook.functions.sql import exprs, is_in, sum_or_zero
from stallbook.operators.latest import scalar_aggregate
from stallbook.plans.stock import (
    STOCK_RECORD_KEY,
    deduplicate_stock_records,
    parse_stock_records,
)
from stallbook.sources.tables import get_load_order_columns
from stallbook.storage.restate import month_partition_expr, collect_partitions
from stallbook.storage.store import Store
from stallbook.streaming.runner import run_stream

LIVE_STOCK_SNAPSHOTS = "live_shelves"
MONTH_END_STOCK = "live_stock_by_month"
STOCK_POSITION = "stock_position"

_MONTH_PARTITION = month_partition_expr("snapshot_date")
_UNIT_COLUMNS = ("units_available", "units_freeze", "units_fit")


def maintain_stock_position(
    store: Store, reports: DataFrame, interval: str | None = None
) -> DataFrame:
    """Update `STOCK_POSITION` from a stream of raw stock report rows and return the table."""
    run_stream(
        reports, store, STOCK_POSITION, partial(update_stock_position, store), interval
    )
    return store.read(STOCK_POSITION)


def update_stock_position(store: Store, batch: DataFrame) -> None:
    """Merge `batch` into the affected daily partitions and recompute every SKU's stock position.

    A replaced download can move a SKU's latest date backwards, so the deduplicated rows are stored rather than
    just their maxima. Unaffected months reuse their stored per-SKU monthly summaries.
    """
    day_expr = "string(snapshot_date)"
    affected_days = None
    records = parse_stock_records(batch).selectExpr(
        *STOCK_RECORD_KEY, "sku", *_UNIT_COLUMNS, *get_load_order_columns(batch)
    )
    if LIVE_STOCK_SNAPSHOTS in store:
        affected_days = collect_partitions(records, day_expr)
        records = records.unionByName(store.read(LIVE_STOCK_SNAPSHOTS, affected_days))
    snapshot_change = store.stage(
        LIVE_STOCK_SNAPSHOTS,
        deduplicate_stock_records(records),
        day_expr,
        affected_days,
    )

    affected_months = sorted(
        {name[: len("YYYY-MM")] for name in snapshot_change.folders}
    )
    day_partitions = {
        f"{month}-{day:02d}" for month in affected_months for day in range(1, 32)
    }
    summaries = _aggregate_month_end_stock(
        store.preview_whole(snapshot_change, day_partitions).where("sku IS NOT NULL")
    )
    if affected_days is not None:
        summaries = summaries.unionByName(
            store.read(MONTH_END_STOCK).where(
                f"NOT {is_in(_MONTH_PARTITION, affected_months)}"
            )
        )
    summary_change = store.stage(MONTH_END_STOCK, summaries)
    store.commit(
        snapshot_change,
        summary_change,
        store.stage(STOCK_POSITION, _position(store.preview(summary_change))),
    )


def _aggregate_month_end_stock(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot date, its unit totals and the last in-stock date for each SKU and month."""
    daily_totals = snapshots.groupBy("sku", "snapshot_date").agg(
        *exprs(**{name: f"sum({name})" for name in _UNIT_COLUMNS})
    )
    return (
        daily_totals.groupBy(exprs("sku", month=_MONTH_PARTITION))
        .agg(
            *exprs(
                snapshot_date="max(snapshot_date)",
                last_available_date="max(IF(units_available > 0, snapshot_date, NULL))",
                **{name: f"max_by({name}, snapshot_date)" for name in _UNIT_COLUMNS},
            )
        )
        .drop("month")
    )


def _position(month_end_stock: DataFrame) -> DataFrame:
    return (
        month_end_stock.withColumn(
            "as_of_date", scalar_aggregate(month_end_stock, "max(snapshot_date)")
        )
        .groupBy("sku", "as_of_date")
        .agg(
            *exprs(
                last_reported_date="max(snapshot_date)",
                last_available_date="max(last_available_date)",
                **{
                    name: sum_or_zero(name, "snapshot_date = as_of_date")
                    for name in _UNIT_COLUMNS
                },
            )
        )
    )
