"""Parse the paginated JSON responses of the live stock endpoint."""

from pyspark.sql import DataFrame

from stallbook.functions.dates import folder_date
from stallbook.functions.parsing import (
    read_count,
    parse_timestamp,
    parse_json,
    decode_utf8,
)
from stallbook.functions.sql import array_sum, exprs, literal, struct_of
from stallbook.operators.joins import materialize_distinct_keys
from stallbook.operators.nested import explode_indexed
from stallbook.storage.files import write_files
from stallbook.storage.scratch import materialize

IS_STOCK_PAGE = (
    "startswith(file_path, 'stock_snapshots/') AND endswith(file_path, '.json')"
)
PAGE_SCHEMA = """struct<result struct<warehouses array<struct<warehouseId variant, offers array<struct<
    offerId string, updatedAt string, stocks array<struct<type string, count variant>>>>>>>>"""

_JSONL_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def flatten_stock_pages(files: DataFrame) -> DataFrame:
    """Flatten each page to one record per warehouse and offer, with its `stocks`. Malformed pages are skipped."""
    pages = files.where(IS_STOCK_PAGE)
    warehouses_expr = (
        f"{parse_json(decode_utf8('content'), PAGE_SCHEMA)}.result.warehouses"
    )
    # Unpack the warehouse struct first, or each exploded offer would carry a copy of the whole offers array.
    warehouses = explode_indexed(
        pages, warehouses_expr, "warehouse_index", "warehouse"
    ).select(
        exprs(
            "file_path",
            "warehouse_index",
            snapshot_date=folder_date("file_path"),
            warehouse_id=read_count("warehouse.warehouseId", json=True),
            offers="warehouse.offers",
        )
    )
    stock = struct_of(type="s.type", count=read_count("s.count", json=True))
    return explode_indexed(warehouses, "offers", "offer_index", "offer").select(
        exprs(
            "file_path",
            "warehouse_index",
            "offer_index",
            "snapshot_date",
            "warehouse_id",
            sku="offer.offerId",
            updated_at=parse_timestamp("offer.updatedAt"),
            stocks=f"coalesce(transform(offer.stocks, s -> {stock}), array())",
        )
    )


def write_stock_records(records: DataFrame, folder: str) -> DataFrame:
    """Write the records as JSONL, partitioned by snapshot date with one file per page, and read them back.

    A previously written page is overwritten. Other pages and dates are left unchanged.
    """
    records = materialize(records, "stock-records")
    options = ", ".join(
        literal(text) for option in _JSONL_TIMESTAMP_OPTIONS.items() for text in option
    )
    line_columns = exprs(
        file_path="concat('snapshot_date=', coalesce(string(snapshot_date), 'undated'), '/', md5(file_path), '.json')",
        chunk_no="struct(warehouse_index, offer_index)",
        content=rf"binary(concat(to_json(struct(*), map({options})), '\n'))",
    )
    if not write_files(records.select(line_columns), folder):
        return records
    reader = records.sparkSession.read.schema(records.schema).options(
        **_JSONL_TIMESTAMP_OPTIONS, recursiveFileLookup=True
    )
    return reader.json(folder).join(
        materialize_distinct_keys(records, "file_path"), "file_path", "left_semi"
    )


def with_stock_totals(records: DataFrame) -> DataFrame:
    """Replace each record's `stocks` array with its entry count and the fit, available and reserved unit totals."""
    unit_totals = {
        f"units_{stock_type.lower()}": array_sum(
            "stocks", "e.count", f"e.type = '{stock_type}'"
        )
        for stock_type in ("FIT", "AVAILABLE", "FREEZE")
    }
    return records.select(exprs("*", stock_entries="size(stocks)", **unit_totals)).drop(
        "stocks"
    )
