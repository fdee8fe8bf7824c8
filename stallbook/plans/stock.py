"""Stock history, from the daily reports to a dense time series per SKU and warehouse.

Two kinds of missing data are distinguished throughout. A record omitted from a report means zero stock. A day
without any report means unknown stock and is never treated as zero.
"""

from pyspark.sql import DataFrame

from stallbook.functions.parsing import read_count
from stallbook.functions.sql import exprs
from stallbook.operators.latest import get_latest_per_key
from stallbook.operators.nested import unpivot_positive
from stallbook.operators.partitions import repartition_by_keys
from stallbook.operators.timeline import day_block, fill_gaps, get_distinct_days
from stallbook.sources.tables import with_folder_date, get_load_order_columns

# Maps each marketplace stock type to the report column that holds its unit count.
STOCK_TYPES = {
    "AVAILABLE": "available_for_order",
    "FREEZE": "reserved",
    "FIT": "valid",
    "QUARANTINE": "quarantine",
    "DEFECT": "defect",
    "EXPIRED": "expired",
    "UTILIZATION": "utilization",
}
UNIT_COLUMNS = tuple(f"units_{stock_type.lower()}" for stock_type in STOCK_TYPES)
STOCK_RECORD_KEY = ("snapshot_date", "reported_sku", "warehouse_name")


def parse_stock_records(raw: DataFrame) -> DataFrame:
    """Parse raw report rows into `UNIT_COLUMNS`, dated by source folder. Unparseable and negative counts become 0."""
    counts = {
        name: f"greatest({read_count(column)}, 0)"
        for name, column in zip(UNIT_COLUMNS, STOCK_TYPES.values())
    }
    return with_folder_date(raw, "snapshot_date").select(
        exprs(
            *get_load_order_columns(raw),
            "snapshot_date",
            reported_sku="shop_sku",
            warehouse_name="warehouse",
            sku="article",
            **counts,
        )
    )


def deduplicate_stock_records(
    records: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Keep the latest record per `STOCK_RECORD_KEY`: snapshot date, reported SKU and warehouse.

    Duplicates are rare, so rows are sorted only after the shuffle. The partition key is `reported_sku`, which has
    one row per warehouse in each report regardless of catalogue size.
    """
    partitioned = repartition_by_keys(records, ["reported_sku"], num_partitions).select(
        exprs("*", _place=_sort_prefix("reported_sku"))
    )
    return get_latest_per_key(
        partitioned, ["_place", *STOCK_RECORD_KEY], get_load_order_columns(records)
    ).drop("_place")


def unpivot_stock_levels(records: DataFrame) -> DataFrame:
    """Unpivot each record into one row per stock type with positive units, or a single row if it has no stock."""
    levels = unpivot_positive(
        records, dict(zip(STOCK_TYPES, UNIT_COLUMNS)), "stock_type", "units"
    )
    return levels.select(exprs("*", is_empty_stock="stock_type IS NULL"))


def aggregate_stock_by_sku(
    records: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Sum stock by date, SKU and warehouse name across all of the SKU's `reported_sku` values.

    Partitioning by date block co-locates consecutive days for better compression, while still spreading a SKU with
    many reported SKUs across tasks.
    """
    sums = {name: f"sum({name})" for name in UNIT_COLUMNS}
    with_date_block = records.select(exprs("*", _block=day_block("snapshot_date")))
    totals = (
        repartition_by_keys(
            with_date_block, ["sku", "warehouse_name", "_block"], num_partitions
        )
        .select(exprs("*", _place=_sort_prefix("sku")))
        .groupBy("_place", "_block", "snapshot_date", "sku", "warehouse_name")
        .agg(*exprs(reported_sku="min(reported_sku)", **sums))
    )
    return totals.select(exprs("*", is_out_of_stock="units_available = 0")).drop(
        "_place", "_block"
    )


def build_dense_inventory(
    stock_daily: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Build a row for each SKU and known warehouse on every report day since the pair was first listed.

    `stock_daily` is read more than once, so materialize it first.
    """
    report_days = get_distinct_days(stock_daily, "snapshot_date")
    resolved_stock = stock_daily.where("warehouse_id IS NOT NULL").join(
        report_days, "snapshot_date"
    )
    # The hash comes first so that the sort mostly compares numbers.
    keys = ["_pair", "sku", "warehouse_id"]
    partitioned = repartition_by_keys(
        resolved_stock, ["sku", "warehouse_id"], num_partitions
    ).select(exprs("*", _pair="xxhash64(sku, warehouse_id)"))
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY day_no)"
    stocked_date = "IF(units_fit > 0, snapshot_date, NULL)"
    # Gap-filled days have no stock, so they inherit the last and next stocked dates from the preceding observed row.
    sparse = partitioned.select(
        exprs(
            *keys,
            "day_no",
            "last_day_no",
            "reported_sku",
            *UNIT_COLUMNS,
            last_stocked_date=f"max({stocked_date}) {window}",
            next_stocked_date=f"lead({stocked_date}) IGNORE NULLS {window}",
        )
    )
    fill_values = {"reported_sku": "NULL"} | dict.fromkeys(UNIT_COLUMNS, "0")
    dense = fill_gaps(sparse, keys, "day_no", "last_day_no", fill_values)
    return dense.join(
        report_days.select("day_no", "snapshot_date"), "day_no"
    ).selectExpr(
        "snapshot_date",
        "sku",
        "warehouse_id",
        "reported_sku",
        "is_observed AS is_reported",
        *UNIT_COLUMNS,
        "last_stocked_date",
        "next_stocked_date",
    )


def _sort_prefix(sku_col: str) -> str:
    """Build a numeric leading sort key that resolves most comparisons and clusters rows by SKU and warehouse."""
    return (
        f"shiftleft(xxhash64({sku_col}, warehouse_name), 20) ^ unix_date(snapshot_date)"
    )
