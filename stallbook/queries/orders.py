"""Queries for order and order line outcomes, and the order line fact table."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from stallbook.jobs.incremental import catch_up_order_fact
from stallbook.jobs.publish import publish
from stallbook.plans import deliveries, layouts, lines, orders
from stallbook.plans.models import Models
from stallbook.settings import Settings
from stallbook.sources.tables import RawData, RawTables
from stallbook.storage.scratch import materialize
from stallbook.storage.store import Store

EARLIER_RUNS = (datetime(2026, 3, 1, tzinfo=UTC), datetime(2026, 5, 15, tzinfo=UTC))


def cancellation_reasons(
    spark: SparkSession, data: RawData, settings: Settings = Settings()
) -> DataFrame:
    """Return the reason for each cancelled order, the rule that matched, and whether the reason is inferred."""
    return Models.over(spark, data, settings).cancellation_reasons.selectExpr(
        "order_id",
        "order_substatus",
        "days_at_pickup",
        "reason_rule",
        "cancellation_reason",
        "reason_is_inferred",
    )


def storage_period_sensitivity(
    spark: SparkSession, data: RawData, periods: Sequence[int] = (2, 7, 14)
) -> DataFrame:
    """Summarize cancellation reasons for each assumed pickup point storage period in `periods`."""
    return deliveries.summarize_reasons_by_storage_period(
        Models.over(spark, data).business_orders_staged, periods
    )


def order_fee_allocation(
    spark: SparkSession, data: RawData, store_dir: str | None = None
) -> DataFrame:
    """Publish order fees allocated to lines, reconciled against the totals reported by the marketplace."""
    return publish(
        Store(spark, store_dir), Models.over(spark, data), "order_fee_allocation"
    )


def order_line_outcomes(spark: SparkSession, data: RawData) -> DataFrame:
    """Classify ordered units as delivered, rejected, returned, cancelled or in transit."""
    return Models.over(spark, data).order_line_outcomes


def order_line_loss_reasons(
    spark: SparkSession, data: RawData, settings: Settings = Settings()
) -> DataFrame:
    """Return each rejected line's loss reason, using the order's other lines to override the inferred order reason."""
    return Models.over(spark, data, settings).order_line_loss_reasons


def kept_instead_labels(spark: SparkSession, data: RawData) -> DataFrame:
    """Label each rejected line with what the buyer kept: another size or colour, the same item, or another product."""
    models = Models.over(spark, data)
    non_test_lines = materialize(
        lines.with_partly_kept_flag(
            models.order_line_outcomes.where(lines.IS_NOT_TEST_ORDER)
        ),
        "real-lines",
    )
    rejected_lines = lines.with_kept_instead(
        non_test_lines, models.sku_code_attributes
    ).where("units_rejected > 0")
    return rejected_lines.selectExpr(
        "order_id", "line_index", "sku", "units_rejected", "kept_instead"
    )


def order_subsidy_totals(spark: SparkSession, data: RawData) -> DataFrame:
    """Sum marketplace subsidies by order and subsidy type, net of deductions."""
    return orders.with_subsidy_totals(
        Models.over(spark, data).order_records
    ).selectExpr("order_id", *orders.SUBSIDY_TYPES)


def order_cash_balance(spark: SparkSession, data: RawData) -> DataFrame:
    """Compute each order's net cash after refunds and the amount pending payout."""
    return orders.compute_cash_balance(Models.over(spark, data).order_payments_staged)


def pickup_wait_quantiles_approx(spark: SparkSession, data: RawData) -> DataFrame:
    """Estimate quantiles of parcel wait time until pickup or cancellation, to assess the storage period."""
    return deliveries.compute_pickup_wait_quantiles(
        Models.over(spark, data).business_orders_staged
    )


def order_lines_fact(
    spark: SparkSession,
    data: RawData,
    store_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish the order line fact table: revenue, allocated fees, versioned cost and contribution margin."""
    fact = publish(
        Store(spark, store_dir), Models.over(spark, data, settings), "order_lines_fact"
    )
    return fact.selectExpr(*layouts.FACT_LINE_COLUMNS)


def order_lines_fact_incremental(
    spark: SparkSession,
    data: RawData,
    store_dir: str | None = None,
    settings: Settings = Settings(),
    earlier_runs: Sequence[datetime] = EARLIER_RUNS,
) -> DataFrame:
    """Load the order line fact table incrementally at `earlier_runs` and now, showing which run wrote each row."""
    fact = catch_up_order_fact(
        Store(spark, store_dir), RawTables.of(spark, data), earlier_runs, settings
    )
    return fact.selectExpr(
        "order_id",
        "line_index",
        "sku",
        "delivered_date",
        "status_updated_at",
        "line_status",
        "loss_reason",
        "loss_reason_is_inferred",
        "units_delivered",
        "revenue",
        "fee_total",
        "unit_cost",
        "cogs",
        "contribution_margin",
        "written_in_run",
    )
