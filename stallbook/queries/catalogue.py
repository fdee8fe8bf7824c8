"""Queries for the product, warehouse and calendar dimensions."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.jobs.incremental import update_catalogue_history
from stallbook.jobs.publish import publish
from stallbook.plans.models import Models
from stallbook.sources.tables import RawData
from stallbook.storage.store import Store


def sku_code_attributes(spark: SparkSession, data: RawData) -> DataFrame:
    """Parse each listed SKU code into type, size, colour, model and colourway."""
    return Models.over(spark, data).sku_code_attributes.selectExpr(
        "sku",
        "product_type_code",
        "product_type",
        "is_sku_parsed",
        "size",
        "size_order",
        "colour_code",
        "colour_name",
        "model_code",
        "model_colour_code",
    )


def product_dimension(
    spark: SparkSession, data: RawData, store_dir: str | None = None
) -> DataFrame:
    """Publish every SKU ever listed, with its latest listing, attributes, model, warehouse label and sales dates."""
    return publish(
        Store(spark, store_dir), Models.over(spark, data), "product_dimension"
    ).selectExpr(
        "sku",
        "product_name",
        "market_category_name",
        "product_type_code",
        "product_type",
        "is_sku_parsed",
        "size",
        "colour_name",
        "model_code",
        "model_colour_code",
        "model_name",
        "collection",
        "lifecycle_status",
        "launch_date",
        "discontinued_date",
        "warehouse_sku",
        "first_ordered_date",
        "last_delivered_date",
        "current_basic_price",
        "current_price_before_discount",
        "volume_l",
        "is_archived",
        "is_in_catalogue",
        "catalogue_snapshot_date",
    )


def catalogue_version_history(
    spark: SparkSession, data: RawData, store_dir: str | None = None
) -> DataFrame:
    """Update the stored product listing history to the latest snapshot, recording deletions as versions."""
    return update_catalogue_history(
        Store(spark, store_dir), Models.over(spark, data).offers_staged
    )


def warehouse_dimension(
    spark: SparkSession, data: RawData, store_dir: str | None = None
) -> DataFrame:
    """Publish every warehouse ever listed, with its address, role and stock history date range."""
    return publish(
        Store(spark, store_dir), Models.over(spark, data), "warehouse_dimension"
    ).drop("street")


def calendar_dimension(
    spark: SparkSession, data: RawData, store_dir: str | None = None
) -> DataFrame:
    """Publish a gap-free calendar with ISO weeks, months and quarters, extending two months ahead."""
    return publish(
        Store(spark, store_dir), Models.over(spark, data), "calendar_dimension"
    )
