"""Data quality checks, reconciliations and audits."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stallbook.functions.sql import exprs, literal
from stallbook.jobs.build import CHECK_RESULTS, Build
from stallbook.jobs.incremental import catch_up_order_fact
from stallbook.jobs.periodic import ORDER_REPORT, build_order_report
from stallbook.jobs.publish import run_checks
from stallbook.operators.joins import materialize_distinct_keys, union_all
from stallbook.operators.key_ranges import KeyRanges
from stallbook.plans import catalogue, lines, settlement, stock, warehouses
from stallbook.plans.models import Models
from stallbook.quality import audits, reconciliation, suite
from stallbook.quality.checks import (
    CheckFailed,
    enforce_results,
    find_check_failures,
    results_to_dataframe,
)
from stallbook.queries.orders import EARLIER_RUNS
from stallbook.settings import Settings
from stallbook.sources.tables import RawData, RawTables
from stallbook.storage.scratch import materialize
from stallbook.storage.store import Store

log = logging.getLogger(__name__)


def full_model_build(
    spark: SparkSession,
    data: RawData,
    store_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build, publish and validate all models and return their row counts. Check failures are recorded, not raised."""
    return (
        Build(RawTables.of(spark, data), Store(spark, store_dir), settings)
        .run()
        .summary()
    )


def declared_test_suite(
    spark: SparkSession,
    data: RawData,
    store_dir: str | None = None,
    settings: Settings = Settings(),
    strict: bool = False,
) -> DataFrame:
    """Run all declared checks on a fresh build and return the results, storing failures alongside the models.

    `blocks_build` flags failed checks with error severity. If `strict` is set, these failures cause downstream
    models to be skipped and the run to raise.
    """
    store = Store(spark, store_dir)
    build = Build(
        RawTables.of(spark, data), store, settings, skip_after_error=strict
    ).run()
    if strict:
        enforce_results(build.results)
    return store.read(CHECK_RESULTS).select(exprs("*", blocks_build="status = 'error'"))


def staging_column_checks(
    spark: SparkSession, data: RawData, store_dir: str | None = None
) -> DataFrame:
    """Run the main column checks on order staging: not-null, keys, accepted values, ranges and fill rates."""
    results = run_checks(
        Store(spark, store_dir),
        Models.over(spark, data),
        suite.COLUMN_CHECKS,
        "findings_columns",
    )
    return results_to_dataframe(spark, results).selectExpr(
        "check_name", "checked_rows", "failing_rows", "status"
    )


def row_rule_checks(
    spark: SparkSession, data: RawData, store_dir: str | None = None
) -> DataFrame:
    """Validate cross-column business rules on the staging and fact tables."""
    models = Models.over(spark, data, reused=["stock_daily"])
    results = results_to_dataframe(
        spark,
        run_checks(
            Store(spark, store_dir), models, suite.ROW_RULES, "findings_row_rules"
        ),
    )
    return results.selectExpr(
        "check_name", "checked_rows", "failing_rows", "failing_rows = 0 AS passed"
    )


def relationship_checks(spark: SparkSession, data: RawData) -> DataFrame:
    """Find referential integrity violations for SKUs, models, colours, warehouses and orders."""
    models = Models.over(spark, data, reused=["listed_skus"])
    orphans = [
        find_check_failures(check, models[model], models).select(
            exprs(
                check_name=literal(check.name),
                missing_value="string(missing_value)",
                child_rows="failing_rows",
            )
        )
        for model, checks in suite.RELATIONSHIPS.items()
        for check in checks
    ]
    return union_all(orphans)


def fee_allocation_check(spark: SparkSession, data: RawData) -> DataFrame:
    """Find orders whose allocated line fees differ from the fees reported by the marketplace."""
    models = Models.over(spark, data)
    return reconciliation.fee_differences(
        models.order_fee_allocation, models.order_fees_staged
    )


def sales_report_reconciliation(spark: SparkSession, data: RawData) -> DataFrame:
    """Check per SKU that the sales report includes every order line sale and loss, and counts each fee once."""
    models = Models.over(
        spark, data, reused=["order_lines_fact", "product_descriptions"]
    )
    models.prepare(spark, "order_lines_fact", "product_descriptions")
    return reconciliation.reconcile_sales_report(
        models.sales_report_daily, models.order_lines_fact
    )


def inventory_reconciliation(spark: SparkSession, data: RawData) -> DataFrame:
    """Check per day that the dense stock table covers every active SKU-warehouse pair and preserves unit totals."""
    models = Models.over(spark, data, reused=["stock_daily"])
    return reconciliation.reconcile_inventory(
        models.inventory_daily_fact, models.stock_daily
    )


def fact_staleness_audit(
    spark: SparkSession,
    data: RawData,
    settings: Settings = Settings(),
    earlier_runs: Sequence[datetime] = EARLIER_RUNS,
) -> DataFrame:
    """Find fact rows that incremental runs at `earlier_runs` and now would leave stale, with the cause."""
    models = Models.over(spark, data, settings)
    incremental_fact = catch_up_order_fact(
        Store(spark), RawTables.of(spark, data), earlier_runs, settings
    )
    return reconciliation.stale_fact_rows(
        incremental_fact, models.lines_with_reasons, models.unit_costs_staged
    )


def cost_version_continuity(spark: SparkSession, data: RawData) -> DataFrame:
    """Find gaps, overlaps and unclosed validity periods in each SKU's cost versions."""
    return audits.cost_version_breaks(Models.over(spark, data).unit_costs_staged)


def cost_coverage_check(spark: SparkSession, data: RawData) -> DataFrame:
    """Find delivered lines that do not match exactly one cost version on their delivery date."""
    models = Models.over(spark, data)
    return audits.sales_without_one_cost(
        lines.with_unit_costs(models.order_line_outcomes, models.unit_costs_staged)
    )


def revenue_settlement_check(spark: SparkSession, data: RawData) -> DataFrame:
    """Reconcile monthly revenue against the settlement report, flagging drift above 3% and missing orders."""
    models = Models.over(spark, data)
    return settlement.compute_revenue_drift(
        models.lines_with_outcomes, models.settlement_lines_staged
    )


def order_sources_agreement(spark: SparkSession, data: RawData) -> DataFrame:
    """Find mismatches between the two order feeds in coverage, date, payment type or test flag."""
    models = Models.over(spark, data)
    return reconciliation.order_feed_disagreements(
        models.orders_staged, models.business_orders_staged
    )


def unclassified_substatuses(
    spark: SparkSession, data: RawData, settings: Settings = Settings()
) -> DataFrame:
    """Find unmapped cancellation substatuses that fall back to the inference rules."""
    return audits.guessed_substatuses(
        Models.over(spark, data, settings).cancellation_reasons
    )


def new_code_warnings(spark: SparkSession, data: RawData) -> DataFrame:
    """Find status, delivery and payment codes outside their accepted values. The build warns about the same codes."""
    return audits.find_unknown_codes(Models.over(spark, data).business_orders_staged)


def order_report_reconciliation(
    spark: SparkSession, data: RawData, store_dir: str | None = None
) -> DataFrame:
    """Load, publish and validate the marketplace order report, then reconcile units and revenue with the order feed."""
    store = Store(spark, store_dir)
    raw = RawTables.of(spark, data)
    build_order_report(store, raw["landing_files"])
    report = store.read(ORDER_REPORT)
    order_id_ranges = KeyRanges(
        report.select(exprs(order_id="try_cast(order_id AS BIGINT)")), "order_id"
    )
    return reconciliation.reconcile_order_report(
        report, Models.of_orders(raw, order_id_ranges).lines_with_margin
    )


def turnover_stock_reconciliation(spark: SparkSession, data: RawData) -> DataFrame:
    """Reconcile the turnover report's month-end stock against the daily stock reports, per label and cluster."""
    models = Models.over(
        spark, data, reused=["turnover_monthly_fact", "warehouses_staged"]
    )
    month_ends = materialize_distinct_keys(
        models.turnover_monthly_fact.select(exprs(snapshot_date="report_date")),
        "snapshot_date",
    )
    stock_records = stock.parse_stock_records(models["stock_reports"]).join(
        month_ends, "snapshot_date", "left_semi"
    )
    month_end_stock = materialize(
        stock.deduplicate_stock_records(stock_records), "month-end-shelves"
    )
    warehouses_with_roles = warehouses.with_roles(
        models.warehouses_staged, models["warehouse_attributes"]
    )
    return reconciliation.reconcile_turnover_stock(
        models.turnover_monthly_fact, month_end_stock, warehouses_with_roles
    )


def loss_reason_gaps(
    spark: SparkSession, data: RawData, settings: Settings = Settings()
) -> DataFrame:
    """Find rejected lines that still have no usable loss reason a week after their last status change."""
    return audits.find_unexplained_losses(
        Models.over(spark, data, settings).outcomes_with_reasons, settings.now
    )


def line_status_census(spark: SparkSession, data: RawData) -> DataFrame:
    """Summarize the observed combinations of order status, rejections, returns and line status."""
    return audits.summarize_status_combinations(
        Models.over(spark, data).order_line_outcomes
    )


def unresolved_warehouses(spark: SparkSession, data: RawData) -> DataFrame:
    """Find unmatched warehouse names in the stock reports and the stock excluded as a result."""
    return audits.find_unknown_warehouse_names(Models.over(spark, data).stock_daily)


def warehouse_label_check(spark: SparkSession, data: RawData) -> DataFrame:
    """Find warehouse labels in the settlement report that cannot be mapped back to their SKU."""
    models = Models.over(spark, data)
    labelled_skus = catalogue.with_warehouse_labels(
        models.listed_skus, models.settlement_lines_staged
    )
    return audits.unmapped_labels(labelled_skus, models.settlement_lines_staged)


def returns_warehouse_shipments(spark: SparkSession, data: RawData) -> DataFrame:
    """Find returns-only warehouses that shipped orders."""
    models = Models.over(spark, data)
    warehouses_with_roles = warehouses.with_roles(
        models.warehouses_staged, models["warehouse_attributes"]
    )
    return audits.shipments_from_returns(warehouses_with_roles, models.unpriced_lines)


def catalogue_shrink_check(
    spark: SparkSession, data: RawData, strict: bool = False
) -> DataFrame:
    """Compare each catalogue snapshot's SKU count with those of earlier snapshots.

    Only a drop in the latest snapshot fails the check, because the product dimension relies on that snapshot.
    The failure is logged, or raised if `strict` is set.
    """
    snapshot_sizes = materialize(
        audits.compare_snapshot_sizes(Models.over(spark, data).listings),
        "snapshot-sizes",
    )
    if latest := snapshot_sizes.where("is_newest AND is_shrunk").first():
        message = f"The catalogue of {latest.snapshot_date} lists {latest.n_sku} SKUs, down from {latest.n_sku_baseline}"
        if strict:
            raise CheckFailed(message)
        log.error(message)
    return snapshot_sizes


def catalogue_review_list(
    spark: SparkSession, data: RawData, settings: Settings = Settings()
) -> DataFrame:
    """List SKUs that need manual review: recently deleted, or active with an unparseable code."""
    models = Models.over(spark, data)
    parsed_skus = catalogue.parse_skus(models.last_cards, models["product_codes"])
    return audits.find_catalogue_issues(
        catalogue.with_sales_dates(parsed_skus, models.order_line_outcomes),
        settings.now.date(),
    )


def taxonomy_ambiguity(spark: SparkSession, data: RawData) -> DataFrame:
    """Find product types and marketplace categories that do not map one-to-one."""
    return audits.ambiguous_categories(Models.over(spark, data).last_cards)
