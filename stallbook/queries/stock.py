"""Queries for stock levels, availability and turnover."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.jobs.publish import publish
from stallbook.plans import (
    availability,
    catalogue,
    sku_days,
    stock_diagnostics,
    turnover,
)
from stallbook.plans.models import Models
from stallbook.settings import Settings
from stallbook.sources.tables import RawData
from stallbook.storage.store import Store


def stock_daily(spark: SparkSession, data: RawData) -> DataFrame:
    """Return end-of-day stock per SKU and warehouse, with labels merged and warehouse names resolved to IDs."""
    return Models.over(spark, data).stock_daily


def inventory_daily_fact(
    spark: SparkSession, data: RawData, store_dir: str | None = None
) -> DataFrame:
    """Publish the dense stock table per report date, SKU and warehouse, zero-filling unreported pairs."""
    models = Models.over(spark, data, reused=["stock_daily"])
    return publish(Store(spark, store_dir), models, "inventory_daily_fact")


def stock_sku_daily_fact(
    spark: SparkSession,
    data: RawData,
    store_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish start-of-day stock and demand per SKU and calendar day, preserving gaps in the source data."""
    fact = publish(
        Store(spark, store_dir),
        Models.over(spark, data, settings),
        "stock_sku_daily_fact",
    )
    return fact.drop("sku_orders_count")


def stock_history_report(
    spark: SparkSession,
    data: RawData,
    store_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish the availability history: daily stock state, additive counters and expected lost sales."""
    models = Models.over(
        spark, data, settings, reused=["product_descriptions", "sku_code_attributes"]
    )
    models.prepare(spark, "sku_code_attributes", "velocities", "stock_history")
    return publish(Store(spark, store_dir), models, "stock_history_report").selectExpr(
        "date_day",
        "sku",
        "product_type_code",
        "model_colour_code",
        "size",
        "stock_state",
        "report_day_n",
        "in_stock_day_n",
        "stockout_day_n",
        "evidence_day_n",
        "full_run_evidence_day_n",
        "units_ordered",
        "evidence_units_ordered",
        "full_run_units_ordered",
        "mcc_full_run_units_ordered",
        "expected_lost_units",
    )


def size_runs_daily(spark: SparkSession, data: RawData) -> DataFrame:
    """Count in-stock sizes per colourway and day, and flag whether all sizes were available."""
    models = Models.over(spark, data)
    return availability.compute_size_availability(
        models.stock_days, models.sku_code_attributes
    )


def sku_stockout_history(spark: SparkSession, data: RawData) -> DataFrame:
    """Return each SKU's current start-of-day stock, ongoing stockout duration and recent stockout days."""
    return sku_days.compute_stockout_history(
        Models.over(spark, data).stock_days
    ).selectExpr(
        "sku",
        "units_available_sod",
        "first_stocked_date",
        "last_in_stock_date",
        "is_stockout_now",
        "stockout_days_90",
        "stockout_run_days",
    )


def availability_monthly(
    spark: SparkSession, data: RawData, settings: Settings = Settings()
) -> DataFrame:
    """Compute availability, sales per in-stock day and sales lost to stockouts, by product type and month."""
    return availability.compute_monthly_availability(
        Models.over(spark, data, settings).stock_history_with_losses
    )


def size_mix(spark: SparkSession, data: RawData) -> DataFrame:
    """Compute each size's share of demand on days when all sizes were in stock, for production planning."""
    return availability.compute_size_shares(Models.over(spark, data).stock_history)


def turnover_monthly_fact(
    spark: SparkSession, data: RawData, store_dir: str | None = None
) -> DataFrame:
    """Publish the marketplace's turnover and storage charges per month, label and cluster."""
    return publish(
        Store(spark, store_dir), Models.over(spark, data), "turnover_monthly_fact"
    )


def turnover_by_cluster(spark: SparkSession, data: RawData) -> DataFrame:
    """Aggregate turnover and storage charges by cluster, product type and month, mapping labels back to SKUs."""
    models = Models.over(spark, data)
    labelled_skus = catalogue.with_warehouse_labels(
        models.sku_types, models.settlement_lines_staged
    )
    return turnover.aggregate_turnover_by_cluster(
        models.turnover_monthly_fact, labelled_skus
    )


def stock_report_coverage(spark: SparkSession, data: RawData) -> DataFrame:
    """Group the stock history into contiguous ranges of reported and missing dates, with report sizes."""
    return stock_diagnostics.compute_report_coverage(Models.over(spark, data).shelves)


def stock_report_day_offset(spark: SparkSession, data: RawData) -> DataFrame:
    """Infer the effective date of stock reports from when orders appear as reservations."""
    models = Models.over(spark, data)
    return stock_diagnostics.compute_reservation_offsets(
        models.sku_shelves, models.sku_demand_daily
    )


def stock_covers_demand(spark: SparkSession, data: RawData) -> DataFrame:
    """Check whether the previous day's stock covers the units ordered, and classify the exceptions."""
    models = Models.over(spark, data)
    return stock_diagnostics.compute_demand_coverage(
        models.sku_shelves, models.order_line_outcomes
    )
