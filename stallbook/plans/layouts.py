"""Column lists that the published models select from wide intermediate DataFrames."""

from stallbook.plans.lines import FEE_COLUMNS
from stallbook.storage.restate import month_partition_expr

STAGED_LINE_COLUMNS = (
    "order_id",
    "line_index",
    "order_line_key",
    "sku",
    "market_sku",
    "product_name",
    "units_ordered",
    "warehouse_id",
    "warehouse_name",
    "bid_fee",
    "price_buyer_per_item",
    "price_buyer_total",
    "price_marketplace_total",
    "cashback_total",
)
LINE_OUTCOME_COLUMNS = (
    "order_id",
    "line_index",
    "sku",
    "warehouse_id",
    "ordered_date",
    "status_updated_at",
    "order_status",
    "is_test_order",
    "units_ordered",
    "units_rejected",
    "units_returned",
    "units_rejected_defect",
    "units_returned_defect",
    "units_delivered",
    "rejected_date",
    "returned_date",
    "delivered_date",
    "returned_stock_type",
    "line_status",
    "is_final",
)
LINE_LOSS_COLUMNS = ("is_order_partly_kept", "loss_reason", "loss_reason_is_inferred")
LINE_CONTEXT_COLUMNS = (
    "order_line_key",
    "market_sku",
    "payment_type",
    "delivery_region_id",
    "delivery_region_name",
)
LINE_AMOUNT_COLUMNS = (
    "price_buyer_total",
    "price_marketplace_total",
    "cashback_total",
    "price_total",
    "revenue",
    "bid_fee",
    "unit_cost",
    "cost_basis",
    "is_cost_estimate",
    "cost_versions",
    "cogs",
    "cogs_estimated",
    "contribution_margin",
)
FACT_LINE_COLUMNS = (
    "order_id",
    "line_index",
    "sku",
    "warehouse_id",
    "ordered_date",
    "delivered_date",
    "status_updated_at",
    "line_status",
    "loss_reason",
    "loss_reason_is_inferred",
    "is_test_order",
    "units_ordered",
    "units_rejected",
    "units_returned",
    "units_delivered",
    "price_total",
    "revenue",
    *FEE_COLUMNS,
    "bid_fee",
    "unit_cost",
    "cogs",
    "cogs_estimated",
    "contribution_margin",
)
PRODUCT_NAME_COLUMNS = (
    "product_name",
    "model_code",
    "model_name",
    "collection",
    "lifecycle_status",
)
PRODUCT_DESCRIPTION_COLUMNS = (
    "sku",
    "product_name",
    "product_type_code",
    "product_type",
    "model_code",
    "model_name",
    "model_colour_code",
    "colour_name",
    "size",
    "size_order",
    "collection",
    "lifecycle_status",
    "launch_date",
    "is_in_catalogue",
)

# Partition expressions used when writing the date-based models.
MONTHLY_PARTITIONS = {
    "order_lines_fact": month_partition_expr("ordered_date"),
    "sales_daily_fact": month_partition_expr("delivered_date"),
    "sales_report_daily": month_partition_expr("event_date"),
    "inventory_daily_fact": month_partition_expr("snapshot_date"),
    "stock_sku_daily_fact": month_partition_expr("date_day"),
    "stock_history_report": month_partition_expr("date_day"),
}
# Models whose tasks are already sized by row count, so they can be written without repartitioning.
BALANCED_TABLES = (
    "inventory_daily_fact",
    "stock_sku_daily_fact",
    "stock_history_report",
)
