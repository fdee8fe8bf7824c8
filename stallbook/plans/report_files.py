"""Models read directly from CSV files: the order report and the manually maintained design list."""

from pyspark.sql import DataFrame

from stallbook.functions.parsing import (
    read_count,
    parse_date,
    read_decimal,
    parse_dotted_date,
    parse_timestamp_ntz,
)
from stallbook.functions.sql import exprs, case_when, is_in
from stallbook.operators.latest import get_latest_per_key
from stallbook.plans.catalogue import LIFECYCLE_STATUSES
from stallbook.sources.csv_files import parse_csv_records
from stallbook.sources.naming import is_sheet_of
from stallbook.sources.tables import COLUMNS

IS_ORDER_REPORT = is_sheet_of("united_orders", "orders_and_offers_transactions.csv")
ORDER_REPORT_TABLE = "UNITED_ORDERS_ORDERS_AND_OFFERS_TRANSACTIONS"
# Line statuses used in the order report.
DELIVERED_TO_BUYER = "Delivered to buyer"
OFFER_STATUSES = (
    "Shipped",
    DELIVERED_TO_BUYER,
    "Unredeemed in transit",
    "Unredeemed received",
    "Return received in warehouse",
    "Cancelled",
)
DESIGN_COLUMNS = tuple(COLUMNS["product_models"])


def read_sheet_records(files: DataFrame, file_filter: str) -> DataFrame:
    """Parse CSV records from the files that match the SQL predicate `file_filter`."""
    return parse_csv_records(files.where(file_filter)).where("record_no IS NOT NULL")


def stage_order_report(records: DataFrame) -> DataFrame:
    """Parse order report records into typed lines and deduplicate by order, SKU and line status.

    Downloads overlap, so the most recently landed record is kept.
    """
    load_order_columns = ("landed_at", "file_path", "record_no")
    lines = records.select(
        exprs(
            *load_order_columns,
            order_id="fields.ORDER_ID",
            sku="fields.SHOP_SKU",
            offer_status="fields.OFFER_STATUS",
            ordered_date=parse_dotted_date("fields.CREATION_DATE"),
            delivered_date=parse_dotted_date("fields.DELIVERY_DATE"),
            status_changed_at=parse_timestamp_ntz("fields.STATUS_CHANGED"),
            product_name="fields.OFFER_NAME",
            units_shipped=read_count("fields.TRANSFERRED_FOR_DELIVERY"),
            units_delivered_or_returned=read_count("fields.DELIVERED_OR_RETURNED"),
            unit_price=read_decimal("fields.BILLING_PRICE"),
            paid_by_customer=read_decimal("fields.BUYER_PAYMENT_AMOUNT"),
            refund_amount=read_decimal("fields.REFUND_BUYER_PAYMENT_AMOUNT"),
            delivery_region="fields.DELIVERY_REGION",
            shipment_warehouse="fields.SHIPMENT_WAREHOUSE",
        )
    )
    return get_latest_per_key(
        lines, ["order_id", "sku", "offer_status"], load_order_columns
    ).drop("record_no")


def parse_design_lists(files: DataFrame) -> DataFrame:
    """Parse and validate all uploaded design lists, setting `problem` to each record's first failed check, if any.

    Duplicate codes are detected per file, so no window partition is larger than one manually maintained list.
    """
    records = read_sheet_records(files, is_sheet_of("lookups", "product_models.csv"))
    raw_designs = records.select(
        exprs(
            "file_path",
            "record_no",
            **{name: f"fields.{name.upper()}" for name in DESIGN_COLUMNS},
        )
    )
    date_exprs = {
        name: parse_date(name) for name in ("launch_date", "discontinued_date")
    }
    error_conditions = {
        "bad_date": " OR ".join(
            f"({name} IS NOT NULL AND {parsed} IS NULL)"
            for name, parsed in date_exprs.items()
        ),
        "missing_value": "model_code IS NULL OR model_name IS NULL OR lifecycle_status IS NULL",
        "unknown_status": f"NOT {is_in('lifecycle_status', LIFECYCLE_STATUSES)}",
        "date_status_mismatch": "(discontinued_date IS NULL) = (lifecycle_status = 'discontinued')",
        "repeated_code": "count(*) OVER (PARTITION BY file_path, model_code) > 1",
    }
    typed_columns = {name: date_exprs.get(name, name) for name in DESIGN_COLUMNS}
    return raw_designs.select(
        exprs(
            "file_path",
            "record_no",
            **typed_columns,
            problem=case_when(error_conditions),
        )
    )
