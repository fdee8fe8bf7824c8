"""Queries for sales, loss events and revenue reconciliation against marketplace settlements."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from stallbook.jobs.extract import write_extract
from stallbook.jobs.publish import publish
from stallbook.plans import catalogue, cohorts, sales, settlement
from stallbook.plans.models import Models
from stallbook.settings import Settings
from stallbook.sources.tables import RawData, RawTables
from stallbook.storage.scratch import new_scratch_path
from stallbook.storage.store import Store


def sales_daily_fact(
    spark: SparkSession, data: RawData, store_dir: str | None = None
) -> DataFrame:
    """Publish delivered sales per day and SKU, reconciling every measure against the order lines."""
    return publish(
        Store(spark, store_dir),
        Models.over(spark, data, reused=["valued_lines"]),
        "sales_daily_fact",
    )


def sales_report_daily(
    spark: SparkSession,
    data: RawData,
    store_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish sales and loss events in one table, so that margin after losses is additive."""
    models = Models.over(
        spark, data, settings, reused=["order_lines_fact", "product_descriptions"]
    )
    models.prepare(spark, "order_lines_fact", "product_descriptions")
    return publish(Store(spark, store_dir), models, "sales_report_daily").selectExpr(
        "report_key",
        *sales.REPORT_GRAIN,
        "product_type_code",
        "model_code",
        "model_name",
        "size",
        "lifecycle_status",
        "days_since_launch",
        *sales.EVENT_MEASURES,
    )


def loss_events(
    spark: SparkSession, data: RawData, settings: Settings = Settings()
) -> DataFrame:
    """List rejections and returns by event date, including the line's fees unless they are attributed to a sale."""
    return sales.loss_events(Models.over(spark, data, settings).lines_with_reasons)


def sku_demand_daily(spark: SparkSession, data: RawData) -> DataFrame:
    """Return units ordered per day and SKU, broken down by outcome."""
    return Models.over(spark, data).sku_demand_daily


def monthly_orders_approx(spark: SparkSession, data: RawData) -> DataFrame:
    """Estimate distinct orders per SKU, month and overall, since daily distinct counts are not additive."""
    return sales.estimate_distinct_orders(Models.over(spark, data).order_line_outcomes)


def model_margin_ranking(spark: SparkSession, data: RawData) -> DataFrame:
    """Rank designs by margin after fees, cost of goods and losses."""
    models = Models.over(spark, data)
    designs = catalogue.with_design_attributes(
        models.sku_code_attributes, models["product_models"]
    )
    return sales.rank_models_by_margin(
        sales.build_outcome_events(models.lines_with_margin), designs
    )


def sales_ratios_monthly(spark: SparkSession, data: RawData) -> DataFrame:
    """Compute margin, fee and loss ratios per month and product type, with monthly subtotals and a grand total."""
    models = Models.over(spark, data)
    return sales.compute_sales_ratios(
        sales.build_outcome_events(models.lines_with_margin), models.sku_types
    )


def loss_reason_mix(
    spark: SparkSession, data: RawData, settings: Settings = Settings()
) -> DataFrame:
    """Compute monthly loss rates per product type and reason. Each type's rates sum to its overall loss rate."""
    models = Models.over(spark, data, settings)
    return sales.compute_loss_rates_by_reason(
        sales.build_outcome_events(models.outcomes_with_reasons), models.sku_types
    )


def failed_delivery_economics(spark: SparkSession, data: RawData) -> DataFrame:
    """Compute failed delivery rates and the resulting fees by payment type, region and warehouse."""
    return sales.compute_failed_delivery_costs(Models.over(spark, data).order_records)


def promotion_margin_exposure(
    spark: SparkSession, data: RawData, usual_share: Decimal = Decimal("0.20")
) -> DataFrame:
    """Compute the monthly margin at risk if the marketplace charges back the discounts it funded."""
    return sales.compute_margin_at_risk(
        sales.build_outcome_events(Models.over(spark, data).lines_with_margin),
        usual_share,
    )


def launch_cohort_curves(spark: SparkSession, data: RawData) -> DataFrame:
    """Compute each design's cumulative units, revenue and margin by days since launch."""
    models = Models.over(spark, data, reused=["sales_daily_fact"])
    designs = catalogue.with_design_attributes(
        models.sku_code_attributes, models["product_models"]
    )
    return cohorts.build_launch_curves(models.sales_daily_fact, designs)


def dashboard_extract(
    spark: SparkSession,
    data: RawData,
    extract_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write today's extract of the three dashboard sources and return its control totals."""
    output_dir = extract_dir or new_scratch_path(spark, "extracts")
    return write_extract(
        RawTables.of(spark, data), output_dir, settings.today, settings
    )


def order_settlement_comparison(spark: SparkSession, data: RawData) -> DataFrame:
    """Compare four candidate revenue formulas with the settled amounts for each order."""
    return Models.over(spark, data).settlement_comparison


def revenue_formulas_monthly(spark: SparkSession, data: RawData) -> DataFrame:
    """Compute the monthly difference between each revenue formula and the settled amount."""
    return settlement.aggregate_formulas_by_month(
        order_settlement_comparison(spark, data)
    )


def largest_settlement_gaps(spark: SparkSession, data: RawData) -> DataFrame:
    """Return the 50 orders whose revenue differs most from the settled amount."""
    return settlement.find_largest_discrepancies(
        order_settlement_comparison(spark, data)
    )


def delivery_date_lag_histogram(spark: SparkSession, data: RawData) -> DataFrame:
    """Build a lag histogram to assess an order's last status change as a proxy for its delivery date."""
    return settlement.compute_delivery_lags(order_settlement_comparison(spark, data))
