"""Staging queries that deduplicate each raw export to its latest download, flatten it and cast its columns."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.jobs.intake import accept_cost_file
from stallbook.plans.catalogue import CARD_DETAILS
from stallbook.plans.costs import COST_DETAILS
from stallbook.plans.models import Models
from stallbook.plans.settlement import SETTLEMENT_DETAIL_COLUMNS
from stallbook.plans.turnover import stage_package_measurements
from stallbook.sources.tables import RawData, RawTables
from stallbook.storage.store import Store


def orders_staged(spark: SparkSession, data: RawData) -> DataFrame:
    """Return the typed header from each order's latest download."""
    return Models.over(spark, data).orders_staged


def order_lines_staged(spark: SparkSession, data: RawData) -> DataFrame:
    """Return order lines with the nested price list pivoted into columns."""
    return Models.over(spark, data).order_lines_staged


def order_line_events_staged(spark: SparkSession, data: RawData) -> DataFrame:
    """Return the rejection and return events recorded on order lines."""
    return Models.over(spark, data).order_line_events_staged


def order_fees_staged(spark: SparkSession, data: RawData) -> DataFrame:
    """Return the marketplace fees charged on each order."""
    return Models.over(spark, data).order_fees_staged


def order_payments_staged(spark: SparkSession, data: RawData) -> DataFrame:
    """Return each order's payments and refunds, with the payout that settled them."""
    return Models.over(spark, data).order_payments_staged


def business_orders_staged(spark: SparkSession, data: RawData) -> DataFrame:
    """Return the latest delivery record for each order, excluding the buyer's private notes."""
    return Models.over(spark, data).business_orders_staged


def offers_staged(spark: SparkSession, data: RawData) -> DataFrame:
    """Return one typed product listing per SKU and catalogue snapshot."""
    return Models.over(spark, data).offers_staged.drop(*CARD_DETAILS)


def settlement_lines_staged(spark: SparkSession, data: RawData) -> DataFrame:
    """Combine the five settlement report appendices into one event table, with reissues applied."""
    return Models.over(spark, data).settlement_lines_staged.drop(
        *SETTLEMENT_DETAIL_COLUMNS
    )


def stock_levels_staged(spark: SparkSession, data: RawData) -> DataFrame:
    """Return reported stock levels, one row per day, label, warehouse and stock type."""
    return Models.over(spark, data).stock_levels_staged


def unit_costs_staged(
    spark: SparkSession,
    data: RawData,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return cost versions from the latest cost file. Invalid rows are quarantined and fail the run if `strict`."""
    costs = accept_cost_file(
        Store(spark, store_dir), RawTables.of(spark, data)["cogs_by_sku"], strict
    )
    return costs.drop(*COST_DETAILS)


def warehouses_staged(spark: SparkSession, data: RawData) -> DataFrame:
    """Return the latest record for each warehouse, including its address."""
    return Models.over(spark, data).warehouses_staged


def package_measurements_staged(spark: SparkSession, data: RawData) -> DataFrame:
    """Return the product dimensions and category used for storage billing in each turnover report."""
    return stage_package_measurements(RawTables.of(spark, data)["goods_turnover"])
