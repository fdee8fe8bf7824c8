"""Audit queries that flag data issues for manual review."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from stallbook.functions.dates import market_date
from stallbook.functions.sql import exprs, case_when, literal, is_in
from stallbook.operators.joins import join_lookup
from stallbook.plans.catalogue import TYPE_CODE
from stallbook.plans.deliveries import ACCEPTED_CODES, UNINFORMATIVE_SUBSTATUSES
from stallbook.plans.lines import IS_NOT_TEST_ORDER, IS_SALE
from stallbook.plans.stock import UNIT_COLUMNS
from stallbook.storage.scratch import materialize


def cost_version_breaks(costs: DataFrame) -> DataFrame:
    """Find cost versions that overlap the SKU's next version or leave a gap before it."""
    problem_conditions = {
        "open-ended version followed by another": "valid_to IS NULL",
        "overlaps next version": "valid_to >= next_valid_from",
        "gap before next version": "datediff(next_valid_from, valid_to) > 1",
    }
    next_valid_from = "lead(valid_from) OVER (PARTITION BY sku ORDER BY valid_from)"
    versions_df = costs.select(
        exprs("sku", "valid_from", "valid_to", next_valid_from=next_valid_from)
    )
    classified_df = versions_df.where("next_valid_from IS NOT NULL").select(
        exprs("*", problem=case_when(problem_conditions))
    )
    return classified_df.where("problem IS NOT NULL")


def sales_without_one_cost(lines: DataFrame) -> DataFrame:
    """Find delivered lines that do not match exactly one cost version."""
    invalid_df = lines.where(f"{IS_SALE} AND cost_versions != 1")
    return invalid_df.selectExpr(
        "order_id", "line_index", "sku", "delivered_date", "cost_versions"
    )


def guessed_substatuses(cancellations: DataFrame) -> DataFrame:
    """Find unclassified substatuses whose orders fall back to an inferred cancellation reason."""
    updated_date = market_date("order_updated_at")
    return (
        cancellations.where(
            f"reason_is_inferred AND NOT {is_in('order_substatus', UNINFORMATIVE_SUBSTATUSES)}"
        )
        .groupBy("order_substatus", "reason_rule")
        .agg(
            *exprs(
                order_count="count(*)",
                first_seen=f"min({updated_date})",
                last_seen=f"max({updated_date})",
            )
        )
    )


def find_unknown_codes(deliveries: DataFrame) -> DataFrame:
    """Find delivery feed codes missing from `ACCEPTED_CODES`, with order counts and first and last seen dates."""
    unknown_code_exprs = (
        f"'{name}', IF({is_in(name, codes)}, NULL, {name})"
        for name, codes in ACCEPTED_CODES.items()
    )
    unpivot_expr = f"stack({len(ACCEPTED_CODES)}, {', '.join(unknown_code_exprs)}) AS (column_name, code)"
    updated_date = market_date("order_updated_at")
    return (
        deliveries.selectExpr("order_updated_at", unpivot_expr)
        .where("code IS NOT NULL")
        .groupBy("column_name", "code")
        .agg(
            *exprs(
                order_count="count(*)",
                first_seen=f"min({updated_date})",
                last_seen=f"max({updated_date})",
            )
        )
    )


def find_unexplained_losses(
    lines: DataFrame, now: datetime, grace_days: int = 7
) -> DataFrame:
    """Find rejected lines with no usable loss reason after the grace period for late-arriving delivery data."""
    is_overdue = f"status_updated_at < {literal(now - timedelta(days=grace_days))}"
    return lines.where(
        f"loss_reason IN ('unknown', 'not_in_source') AND {IS_NOT_TEST_ORDER} AND {is_overdue}"
    ).selectExpr(
        "order_id",
        "line_index",
        "sku",
        "line_status",
        "loss_reason",
        "units_rejected",
        "status_updated_at",
    )


def summarize_status_combinations(lines: DataFrame) -> DataFrame:
    """Count lines and orders per combination of order status, rejection and return flags, and line status."""
    group_keys = exprs(
        "order_status",
        "is_final",
        has_rejected="units_rejected > 0",
        has_returned="units_returned > 0",
        all_units_back="units_rejected + units_returned >= units_ordered",
        line_status="line_status",
    )
    return lines.groupBy(group_keys).agg(
        *exprs(lines_count="count(*)", order_count="count(DISTINCT order_id)")
    )


def find_unknown_warehouse_names(stock_daily: DataFrame) -> DataFrame:
    """Find unmatched warehouse names in the stock reports. Severity is error if any affected row has units."""
    rows_with_units = f"count_if(greatest({', '.join(UNIT_COLUMNS)}) > 0)"
    return (
        stock_daily.where("warehouse_id IS NULL")
        .groupBy("warehouse_name")
        .agg(
            *exprs(
                first_seen="min(snapshot_date)",
                last_seen="max(snapshot_date)",
                rows_affected="count(*)",
                skus="count(DISTINCT sku)",
                rows_with_units=rows_with_units,
                severity=f"IF({rows_with_units} > 0, 'error', 'warn')",
            )
        )
    )


def unmapped_labels(products: DataFrame, settlement: DataFrame) -> DataFrame:
    """Find warehouse labels in the settlement report that `products` does not map back to their SKU."""
    labels_df = (
        settlement.where("warehouse_sku != sku")
        .select("sku", "warehouse_sku")
        .distinct()
    )
    current_labels_df = products.selectExpr(
        "sku", "warehouse_sku AS current_warehouse_sku"
    )
    joined_df = join_lookup(
        labels_df, current_labels_df, ["sku"], spread_by="warehouse_sku"
    )
    return joined_df.where("NOT warehouse_sku <=> current_warehouse_sku")


def shipments_from_returns(warehouses: DataFrame, lines: DataFrame) -> DataFrame:
    """Find returns-only warehouses that shipped orders, which indicates a misclassified role."""
    grouped_by_warehouse = lines.where(IS_NOT_TEST_ORDER).groupBy("warehouse_id")
    shipment_stats_df = grouped_by_warehouse.agg(
        *exprs(
            lines_shipped="count(*)",
            first_order="min(ordered_date)",
            last_order="max(ordered_date)",
        )
    )
    return (
        warehouses.where("is_return_warehouse")
        .select("warehouse_id", "warehouse_name")
        .join(shipment_stats_df, "warehouse_id")
    )


def compare_snapshot_sizes(
    listings: DataFrame, min_pct: int = 80, lookback_snapshots: int = 7
) -> DataFrame:
    """Compare each catalogue snapshot's SKU count with the trailing maximum to detect incomplete downloads."""
    sku_counts_df = listings.groupBy("snapshot_date").agg(
        *exprs(n_sku="count(DISTINCT sku)")
    )
    # Unpartitioned windows are safe here: there is only one row per snapshot date.
    baseline = f"max(n_sku) OVER (ORDER BY snapshot_date ROWS BETWEEN {lookback_snapshots} PRECEDING AND 1 PRECEDING)"
    return sku_counts_df.select(
        exprs(
            "*",
            n_sku_baseline=baseline,
            is_shrunk=f"(100 * n_sku < {min_pct} * {baseline}) IS TRUE",
            is_newest="lead(snapshot_date) OVER (ORDER BY snapshot_date) IS NULL",
        )
    )


def find_catalogue_issues(
    products: DataFrame, today: date, lookback_days: int = 7
) -> DataFrame:
    """Find SKUs recently removed from the catalogue and active SKUs whose code cannot be parsed."""
    issue_conditions = {
        "recently_deleted": f"NOT is_in_catalogue AND catalogue_snapshot_date >= {literal(today)} - {lookback_days}",
        "unparsed_code": "is_in_catalogue AND NOT is_sku_parsed",
    }
    detail_columns = (
        "product_type_code",
        "product_name",
        "catalogue_snapshot_date",
        "last_delivered_date",
    )
    return products.selectExpr(
        "sku", f"{case_when(issue_conditions)} AS issue", *detail_columns
    ).where("issue IS NOT NULL")


def ambiguous_categories(products: DataFrame) -> DataFrame:
    """Find pairs of seller product type and marketplace category that do not map one-to-one."""
    active_df = products.where("is_in_catalogue AND market_category_name IS NOT NULL")
    grouped_by_pair = active_df.groupBy(
        exprs(product_type_code=TYPE_CODE, market_category_name="market_category_name")
    )
    pairs_df = materialize(
        grouped_by_pair.agg(*exprs(n_sku="count(*)")), "category-pairs"
    )
    count_column_by_key = {
        "product_type_code": "categories_of_type",
        "market_category_name": "types_of_category",
    }
    cardinality_df = pairs_df
    for join_key, count_column in count_column_by_key.items():
        counts_df = pairs_df.groupBy(join_key).agg(*exprs(**{count_column: "count(*)"}))
        cardinality_df = join_lookup(
            cardinality_df,
            counts_df,
            [join_key],
            spread_by="product_type_code, market_category_name",
        )
    return cardinality_df.where("categories_of_type > 1 OR types_of_category > 1")
