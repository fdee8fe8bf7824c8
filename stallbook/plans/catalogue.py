"""Product catalogue models: daily offer snapshots, SKU parsing and the product dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.parsing import (
    parse_date,
    read_decimal,
    parse_boolean,
    parse_timestamp,
    parse_json,
)
from stallbook.functions.sql import exprs, translate
from stallbook.operators.joins import join_lookup
from stallbook.operators.latest import get_latest_per_key, scalar_aggregate
from stallbook.operators.nested import with_columns_evaluated_once
from stallbook.sources.tables import get_load_order_columns

OFFER_SCHEMA = """struct<offerId string, name string, vendor string, vendorCode string, category string, type string,
    groupId string, cardStatus string, archived string, barcodes array<string>,
    basicPrice struct<value variant, discountBase variant, currencyId string, updatedAt string>,
    weightDimensions struct<length variant, width variant, height variant, weight variant>>"""
MAPPING_SCHEMA = """struct<marketSku string, marketSkuName string, marketModelId string, marketModelName string,
    marketCategoryId string, marketCategoryName string>"""
# Descriptive columns exposed in the staging model for ad-hoc analysis. No other model uses them.
CARD_DETAILS = {
    "vendor_code": "card.vendorCode",
    "offer_type": "card.type",
    "market_sku_name": "market.marketSkuName",
    "market_model_name": "market.marketModelName",
}

SIZES = ("S", "M", "L", "XL")
ONE_SIZE = "ONE"
LIFECYCLE_STATUSES = ("new", "core", "limited", "discontinued")

TYPE_CODE = "upper(substring_index(sku, '-', 1))"


def parse_catalogue_listings(
    raw: DataFrame, offer_schema: str = "struct<offerId string>"
) -> DataFrame:
    """Parse the offer JSON into `card` and keep rows with a valid `sku` and `snapshot_date`. Does not deduplicate."""
    parsed = with_columns_evaluated_once(raw, card=parse_json("offer", offer_schema))
    typed = parsed.withColumns(
        {
            "sku": F.expr("card.offerId"),
            "snapshot_date": F.expr(parse_date("snapshot_date")),
        }
    )
    return typed.where("sku IS NOT NULL AND snapshot_date IS NOT NULL")


def stage_offers(raw: DataFrame, last_seen_only: bool = False) -> DataFrame:
    """Return the latest typed offer per SKU and snapshot, or per SKU if `last_seen_only`. Keeps load metadata."""
    loaded_at, source_file, *position_columns = get_load_order_columns(raw)
    recency = [loaded_at, source_file, "offer", "mapping", *position_columns]
    keys, order_by = (
        (["sku"], ["snapshot_date", *recency])
        if last_seen_only
        else (["sku", "snapshot_date"], recency)
    )
    offers = get_latest_per_key(
        parse_catalogue_listings(raw, OFFER_SCHEMA), keys, order_by
    )
    return offers.select(
        exprs("*", market=parse_json("mapping", MAPPING_SCHEMA))
    ).select(
        exprs(
            *get_load_order_columns(raw),
            "sku",
            "snapshot_date",
            product_name="card.name",
            vendor="card.vendor",
            seller_category="card.category",
            group_id="card.groupId",
            card_status="card.cardStatus",
            is_archived=f"{parse_boolean('card.archived')} IS TRUE",
            barcode="get(card.barcodes, 0)",
            basic_price=read_decimal("card.basicPrice.value", json=True),
            price_before_discount=read_decimal(
                "card.basicPrice.discountBase", json=True
            ),
            price_currency="card.basicPrice.currencyId",
            price_updated_at=parse_timestamp("card.basicPrice.updatedAt"),
            length_cm=read_decimal("card.weightDimensions.length", 10, 2, json=True),
            width_cm=read_decimal("card.weightDimensions.width", 10, 2, json=True),
            height_cm=read_decimal("card.weightDimensions.height", 10, 2, json=True),
            weight_kg=read_decimal("card.weightDimensions.weight", 10, 3, json=True),
            market_sku="market.marketSku",
            market_model_id="market.marketModelId",
            market_category_id="market.marketCategoryId",
            market_category_name="market.marketCategoryName",
            **CARD_DETAILS,
        )
    )


def with_catalogue_status(latest_offers: DataFrame, listings: DataFrame) -> DataFrame:
    """Add `is_in_catalogue`: whether the SKU is present in the latest snapshot of `listings`."""
    is_current = F.col("snapshot_date") == scalar_aggregate(
        listings, "max(snapshot_date)"
    )
    flagged = latest_offers.withColumn("is_in_catalogue", is_current)
    return flagged.withColumnRenamed("snapshot_date", "catalogue_snapshot_date")


def parse_skus(skus: DataFrame, codes: DataFrame) -> DataFrame:
    """Parse `sku` into type, size, colour, model and colourway columns.

    The product type determines the expected format: TYPE-SIZE-COLOUR-NUMBER, or TYPE-COLOUR-NUMBER for one-size
    products. A SKU that does not match keeps its type; the other attributes are left null rather than guessed.
    """
    types = codes.where("kind = 'type'").select(
        exprs("has_sizes", product_type_code="code", product_type="code_name")
    )
    colours = codes.where("kind = 'colour'").select(
        exprs(colour_code="code", colour_name="code_name")
    )
    skus_with_type = join_lookup(
        skus.select(exprs("*", product_type_code=TYPE_CODE)),
        types,
        ["product_type_code"],
        "sku",
    )

    def matches_format(*middle_patterns: str) -> str:
        return (
            rf"upper(sku) RLIKE r'^[A-Z]+-{'-'.join(middle_patterns)}-[0-9]{{1,3}}\z'"
        )

    is_valid = f"IF(has_sizes, {matches_format('(' + '|'.join(SIZES) + ')', '[A-Z]+')}, {matches_format('[A-Z]+')})"
    split_skus = with_columns_evaluated_once(
        skus_with_type,
        _parts=f"IF(product_type IS NOT NULL AND {is_valid}, split(upper(sku), '-'), NULL)",
    )
    size = f"CASE size(_parts) WHEN 4 THEN _parts[1] WHEN 3 THEN '{ONE_SIZE}' END"
    colour = "element_at(_parts, -2)"
    model_number = "lpad(element_at(_parts, -1), 3, '0')"
    parsed = split_skus.select(
        exprs(
            "*",
            is_sku_parsed="_parts IS NOT NULL",
            size=size,
            size_order=translate(
                size, {name: order for order, name in enumerate((ONE_SIZE, *SIZES))}
            ),
            colour_code=colour,
            model_code=f"concat(product_type_code, '-', {model_number})",
            model_colour_code=f"concat(product_type_code, '-', {colour}, '-', {model_number})",
        )
    )
    return join_lookup(
        parsed.drop("_parts", "has_sizes"), colours, ["colour_code"], "sku"
    )


def with_design_attributes(products: DataFrame, designs: DataFrame) -> DataFrame:
    """Join manually maintained design attributes to parsed SKUs. `model_name` falls back to `model_code`."""
    enriched = join_lookup(products, designs, ["model_code"], spread_by="sku")
    return enriched.withColumn("model_name", F.expr("coalesce(model_name, model_code)"))


def with_warehouse_labels(products: DataFrame, settlement: DataFrame) -> DataFrame:
    """Add `warehouse_sku`: the SKU's latest label in the settlement report, falling back to the SKU itself."""
    labelled = settlement.where("warehouse_sku IS NOT NULL")
    latest_labels = get_latest_per_key(
        labelled, ["sku"], ["report_month", "loaded_at", "warehouse_sku"]
    )
    joined = products.join(latest_labels.select("sku", "warehouse_sku"), "sku", "left")
    return joined.withColumn("warehouse_sku", F.expr("coalesce(warehouse_sku, sku)"))


def with_sales_dates(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Add each SKU's first order date and last delivery date, using only rows where `is_test_order` is false."""
    is_delivered = (
        "units_delivered > 0 AND order_status IN ('DELIVERED', 'PARTIALLY_DELIVERED')"
    )
    date_aggs = exprs(
        first_ordered_date="min(ordered_date)",
        last_delivered_date=f"max(IF({is_delivered}, delivered_date, NULL))",
    )
    return products.join(
        order_lines.where("NOT is_test_order").groupBy("sku").agg(*date_aggs),
        "sku",
        "left",
    )


def product_dimension(
    products: DataFrame, settlement: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Build one row per SKU ever listed, from its latest parsed offer, catalogue status and design attributes."""
    return with_sales_dates(
        with_warehouse_labels(products, settlement), order_lines
    ).select(
        exprs(
            "sku",
            "market_sku",
            "product_name",
            "market_category_name",
            "product_type_code",
            "product_type",
            "is_sku_parsed",
            "size",
            "size_order",
            "colour_code",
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
            "weight_kg",
            "card_status",
            "is_archived",
            "is_in_catalogue",
            "catalogue_snapshot_date",
            current_basic_price="basic_price",
            current_price_before_discount="coalesce(price_before_discount, basic_price)",
            volume_l="try_cast(length_cm * width_cm * height_cm * 0.001 AS DECIMAL(18, 3))",
        )
    )
