"""Staging and dimension models for the marketplace's warehouses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.parsing import parse_date, parse_double, parse_json
from stallbook.functions.sql import exprs
from stallbook.operators.joins import join_lookup
from stallbook.operators.latest import get_latest_per_key, scalar_aggregate
from stallbook.sources.tables import get_load_order_columns

ADDRESS_SCHEMA = "struct<city string, street string, gps struct<latitude variant, longitude variant>>"


def stage_warehouse_snapshots(raw: DataFrame) -> DataFrame:
    """Deduplicate to the latest load per warehouse and snapshot date, dropping null IDs and unparseable dates."""
    valid_df = _parse_snapshot_date(raw).where(
        "id IS NOT NULL AND snapshot_date IS NOT NULL"
    )
    return get_latest_per_key(
        valid_df, ["id", "snapshot_date"], get_load_order_columns(raw)
    )


def stage_warehouses(raw: DataFrame) -> DataFrame:
    """Return the latest record per warehouse, ranking by snapshot date first because old snapshots get reloaded."""
    latest_df = get_latest_per_key(
        _parse_snapshot_date(raw).where("id IS NOT NULL"),
        ["id"],
        ["snapshot_date", *get_load_order_columns(raw)],
    )
    return latest_df.select(
        exprs("*", place=parse_json("address", ADDRESS_SCHEMA))
    ).select(
        exprs(
            warehouse_id="id",
            warehouse_name="name",
            city="place.city",
            street="place.street",
            latitude=parse_double("place.gps.latitude"),
            longitude=parse_double("place.gps.longitude"),
            last_seen_date="snapshot_date",
        )
    )


def with_warehouse_ids(
    stock: DataFrame, warehouses: DataFrame, spread_by: str = "sku, snapshot_date"
) -> DataFrame:
    """Add `warehouse_id` by exact match on `warehouse_name`: the lowest ID if several match, null if none do."""
    grouped_by_name = warehouses.where("warehouse_name IS NOT NULL").groupBy(
        "warehouse_name"
    )
    return join_lookup(
        stock,
        grouped_by_name.agg(*exprs(warehouse_id="min(warehouse_id)")),
        ["warehouse_name"],
        spread_by,
    )


def with_roles(warehouses: DataFrame, attributes: DataFrame) -> DataFrame:
    """Add the manually maintained cluster and role from `attributes`, defaulting the role to 'unknown'."""
    role_columns = {
        "warehouse_role": F.expr("coalesce(warehouse_role, 'unknown')"),
        "is_return_warehouse": F.expr("warehouse_role <=> 'returns'"),
    }
    return warehouses.join(attributes, "warehouse_id", "left").withColumns(role_columns)


def warehouse_dimension(
    warehouses: DataFrame, attributes: DataFrame, stock: DataFrame
) -> DataFrame:
    """Build the dimension of all warehouses ever listed, with their roles and stock report date ranges.

    `stock` is aggregated by `warehouse_name` before the ID lookup to avoid joining individual stock rows.
    """
    date_ranges_df = stock.groupBy("warehouse_name").agg(
        *exprs(first_day="min(snapshot_date)", last_day="max(snapshot_date)")
    )
    resolved_df = with_warehouse_ids(
        date_ranges_df, warehouses, spread_by="warehouse_name"
    )
    date_range_aggs = exprs(
        first_stock_report_date="min(first_day)", last_stock_report_date="max(last_day)"
    )
    is_current = F.coalesce(
        F.col("last_seen_date") == scalar_aggregate(warehouses, "max(last_seen_date)"),
        F.lit(False),
    )
    return (
        with_roles(warehouses.withColumn("is_current", is_current), attributes)
        .join(
            resolved_df.groupBy("warehouse_id").agg(*date_range_aggs),
            "warehouse_id",
            "left",
        )
        .select(exprs("*", has_stock_history="first_stock_report_date IS NOT NULL"))
    )


def _parse_snapshot_date(raw: DataFrame) -> DataFrame:
    return raw.withColumn("snapshot_date", F.expr(parse_date("snapshot_date")))
