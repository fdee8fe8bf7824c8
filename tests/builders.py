"""Builders for small raw test records and files. All data is synthetic."""

import io
import json
import zipfile
from datetime import UTC, datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from stallbook.cli import main
from stallbook.sources.tables import COLUMNS, get_schema_ddl

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "binary": pa.binary(),
    "timestamp_ltz": pa.timestamp("us"),
}


def run(*args):
    """Run a CLI command and return its exit status."""
    return main([str(arg) for arg in args])


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_table(path, table, rows):
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in COLUMNS[table].items()}
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder, **tables):
    """Write every raw table to `folder` and return its path. Unspecified tables are written empty."""
    for table in COLUMNS:
        write_table(f"{folder}/{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_raw_df(spark, table, rows):
    return spark.createDataFrame(
        [tuple(map(row.get, COLUMNS[table])) for row in rows], get_schema_ddl(table)
    )


def item(
    sku="TS-M-NV-001",
    count=1,
    price=1000,
    rejected=0,
    returned=0,
    event_date="2026-01-20",
):
    events = [("REJECTED", rejected), ("RETURNED", returned)]
    return {
        "shopSku": sku,
        "count": count,
        "prices": [] if price is None else [{"type": "BUYER", "total": price}],
        "details": [
            {"itemStatus": status, "itemCount": n, "updateDate": event_date}
            for status, n in events
            if n
        ],
    }


def order(
    order_id,
    items=(),
    fees=(),
    status="DELIVERED",
    day="2026-01-10",
    loaded="2026-02-01",
    **columns,
):
    return {
        "id": order_id,
        "creationdate": day,
        "statusupdatedate": f"{day}T12:00:00+03:00",
        "status": status,
        "fake": "false",
        "items": json.dumps(list(items)),
        "commissions": json.dumps(
            [{"type": fee_type, "actual": amount} for fee_type, amount in fees]
        ),
        "_loaded_at": utc(loaded),
        "_source_file": f"orders_stats/{loaded}/orders.jsonl",
        **columns,
    }


def delivery(
    order_id,
    status="CANCELLED",
    arrived=None,
    kind="PICKUP",
    loaded="2026-02-01",
    **columns,
):
    return {
        "orderid": order_id,
        "status": status,
        "updatedate": "2026-01-20T12:00:00+03:00",
        "delivery": json.dumps({"type": kind, "dates": {"realDeliveryDate": arrived}}),
        "_loaded_at": utc(loaded),
        "_source_file": f"business_orders/{loaded}/orders.jsonl",
        **columns,
    }


def cost(sku, valid_from, valid_to, unit_cost, loaded="2025-01-01", **columns):
    record = {
        "sku": sku,
        "valid_from": valid_from,
        "valid_to": valid_to,
        "unit_cost": unit_cost,
    }
    return (
        record
        | {"_loaded_at": utc(loaded), "_source_file": f"cogs/{loaded}/by_sku.csv"}
        | columns
    )


def make_stock_report_row(day, sku, units, warehouse="North", loaded=None, **columns):
    return {
        "shop_sku": sku,
        "article": sku,
        "warehouse": warehouse,
        "valid": str(units),
        "available_for_order": str(units),
        "_loaded_at": utc(loaded or day),
        "_source_file": f"stock_reports/{loaded or day}/{day}/stocks_on_warehouses.csv",
        **columns,
    }


def with_load_metadata(**columns):
    return columns | {"_loaded_at": utc("2026-02-01"), "_source_file": "export"}


def card(sku, day="2026-01-01", **fields):
    return with_load_metadata(
        snapshot_date=day, offer=json.dumps({"offerId": sku, **fields})
    )


def make_download(path, content, landed_at="2026-07-16"):
    content = content.encode() if isinstance(content, str) else content
    return {"file_path": path, "landed_at": utc(landed_at), "content": content}


def make_downloads_df(spark, files):
    return make_raw_df(
        spark,
        "landing_files",
        [make_download(path, content) for path, content in files.items()],
    )


def write_landing_files(folder, files):
    """Write files under a landing folder and return its path."""
    for path, content in files.items():
        target = Path(folder, path)
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(make_download(path, content)["content"])
    return str(folder)


def make_zip_archive(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_sheet_xml(rows_xml):
    namespace = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    return (
        f'<worksheet xmlns="{namespace}"><sheetData>{rows_xml}</sheetData></worksheet>'
    )


def make_workbook(sheets):
    """Build an XLSX file from a mapping of sheet number to rows of strings."""

    def make_row_xml(cells):
        return (
            "<row>"
            + "".join(
                f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>' for text in cells
            )
            + "</row>"
        )

    members = {
        f"xl/worksheets/sheet{n}.xml": make_sheet_xml("".join(map(make_row_xml, rows)))
        for n, rows in sheets.items()
    }
    return make_zip_archive(members)
