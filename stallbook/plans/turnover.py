"""Models for the marketplace's monthly report of turnover and storage charges."""

from pyspark.sql import DataFrame

from stallbook.functions.dates import month_start
from stallbook.functions.money import round_money
from stallbook.functions.parsing import read_count, read_decimal
from stallbook.functions.sql import exprs, safe_divide, sum_or_zero
from stallbook.operators.joins import join_lookup
from stallbook.operators.latest import get_latest_per_key
from stallbook.sources.tables import with_folder_date, get_load_order_columns

# Sentinel value in the report's turnover column for rows with no sales.
NO_SALES = "Нет продаж"

REPORT_ROW_KEY = ("report_date", "sku", "cluster_name")


def stage_package_measurements(raw: DataFrame) -> DataFrame:
    """Stage each report's warehouse-measured product dimensions and categories, which determine storage charges."""
    return _deduplicate_report_rows(raw).select(
        exprs(
            *REPORT_ROW_KEY,
            "market_sku",
            product_name="offer_name",
            category="category",
            **{
                f"{dimension}_mm": read_decimal(dimension, 10, 1)
                for dimension in ("length", "width", "height")
            },
            volume_l=read_decimal("volume", 10, 3),
        )
    )


def stage_monthly_turnover(raw: DataFrame) -> DataFrame:
    """Parse the turnover and storage metrics of each report row into typed columns, without recalculating them."""
    return _deduplicate_report_rows(raw).select(
        exprs(
            *REPORT_ROW_KEY,
            report_month=month_start("report_date"),
            has_sales=f"turnover != '{NO_SALES}'",
            turnover_days=read_decimal("turnover", 12, 6),
            is_storage_billed=f"{read_decimal('amount')} IS NOT NULL",
            storage_amount=f"coalesce({read_decimal('amount')}, 0)",
            units_on_stock=read_count("items_on_stock"),
            avg_daily_units_sold=read_decimal("avg_sold_items", 12, 6),
            avg_daily_volume_sold_l=read_decimal("avg_sold_volume", 12, 6),
            avg_daily_volume_on_stock_l=read_decimal("avg_sold_volume_on_stock", 12, 6),
            market_recommendation="market_recommendation",
        )
    )


def aggregate_turnover_by_cluster(
    turnover: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate turnover and storage charges by month, cluster and product type.

    The report identifies a product by either `sku` or `warehouse_sku`. A match on `sku` takes precedence, and ties
    on `warehouse_sku` resolve to the lowest SKU, so every report row is counted exactly once.
    """
    sku_aliases = products.selectExpr(
        "sku",
        "product_type_code",
        "posexplode(array(sku, warehouse_sku)) AS (priority, printed)",
    )
    best_match = "min(struct(priority, sku, product_type_code)).product_type_code"
    product_types = (
        sku_aliases.groupBy("printed")
        .agg(*exprs(product_type_code=best_match))
        .withColumnRenamed("printed", "sku")
    )
    return (
        join_lookup(
            turnover, product_types, ["sku"], spread_by="report_date, cluster_name"
        )
        .groupBy("report_month", "cluster_name", "product_type_code")
        .agg(
            *exprs(
                report_rows="count(*)",
                rows_without_sales="count_if(NOT has_sales)",
                units_on_stock=sum_or_zero("units_on_stock"),
                storage_amount=round_money(sum_or_zero("storage_amount")),
                turnover_days=safe_divide(
                    "sum(avg_daily_volume_on_stock_l)", "sum(avg_daily_volume_sold_l)"
                ),
            )
        )
    )


def _deduplicate_report_rows(raw: DataFrame) -> DataFrame:
    renamed = raw.withColumnsRenamed(
        {"shop_sku": "sku", "macroregion_name": "cluster_name"}
    )
    return get_latest_per_key(
        with_folder_date(renamed, "report_date"),
        REPORT_ROW_KEY,
        get_load_order_columns(raw),
    )
