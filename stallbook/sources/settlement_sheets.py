"""Parse the appendices of the monthly accounting workbook into records with ASCII column names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stallbook.functions.dates import folder_name
from stallbook.functions.parsing import read_count
from stallbook.functions.sql import exprs, case_when, struct_of, translate
from stallbook.operators.joins import union_all
from stallbook.operators.nested import with_columns_evaluated_once
from stallbook.sources.naming import column_name

APPENDICES = {2: "shipped", 3: "delivered", 4: "unredeemed", 5: "returned", 6: "lost"}

# Labels used in the workbook: the first cell of the header row, the prefix of a totals row, and the headings.
HEADER_MARKER = "Номер заказа"
TOTALS_MARKER = "Итого"
HEADINGS = {
    "Номер заказа": "ORDER_ID",
    "Ваш номер заказа": "PARTNER_ORDER_ID",
    "Название товара": "OFFER_NAME",
    "Ваш SKU": "SHOP_SKU",
    "Количество переданных в доставку, шт.": "UNITS_SHIPPED",
    "Доставлено, шт.": "UNITS_DELIVERED",
    "Не выкуплено, шт.": "UNITS_UNREDEEMED",
    "Возвращено, шт.": "UNITS_RETURNED",
    "Утрачено, шт.": "UNITS_LOST",
    "Дата оформления заказа": "ORDER_DATE",
    "Дата передачи товара в доставку": "SHIPPED_DATE",
    "Дата доставки товара": "DELIVERED_DATE",
    "Дата приёма невыкупа складом или сортировочным центром": "UNREDEEMED_RECEIVED_DATE",
    "Дата приёма возврата складом или сортировочным центром": "RETURN_RECEIVED_DATE",
    "Дата автокомпенсации": "AUTO_COMPENSATION_DATE",
}
# Headings of monetary columns vary by appendix, so they are matched by LIKE patterns, in this order.
HEADING_PATTERNS = {
    "TOTAL_BEFORE_DISCOUNT": "Стоимость всех%без уч%",
    "TOTAL_DISCOUNT": "Сумма всех скидок%",
    "TOTAL_AFTER_DISCOUNT": "Стоимость всех%с учёт%",
    "TOTAL_VAT": "Сумма НДС%",
}


def read_headings(spark: SparkSession, path: str | None) -> dict[str, str]:
    """Read user-defined heading mappings from a small CSV file with the columns `heading` and `column_name`."""
    if path is None:
        return {}
    options = {
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "escape": '"',
        "multiLine": True,
    }
    mappings = spark.read.csv(
        path, "heading string, column_name string", **options
    ).dropna()
    return dict(
        mappings.selectExpr(
            _normalize_whitespace("heading"), column_name("column_name")
        ).collect()
    )


def parse_appendix_records(
    rows: DataFrame, headings: Mapping[str, str] | None = None
) -> DataFrame:
    """Extract each appendix's header (`record_no` 0) and records (from 1) from `read_workbook_rows` output.

    `columns` holds the ASCII names and `cells` the values, padded or truncated to the same length. The preamble,
    empty rows, totals and sheets without a header are dropped. Each window partition holds one sheet, which
    the XLSX format limits to about a million rows. User-defined `headings` override the built-in mappings.
    """
    running_window = "OVER (PARTITION BY file_path, appendix ORDER BY row_no ROWS UNBOUNDED PRECEDING)"
    first_cell = r"regexp_replace(get(cells, 0), r'(?U)^\s+|\s+\z', '')"
    names = f"transform(cells, (heading, i) -> {_resolve_column_name('heading', 'i', HEADINGS | dict(headings or {}))})"
    return (
        rows.select(
            exprs(
                "file_path",
                "row_no",
                "cells",
                appendix=translate("sheet_no", APPENDICES),
                opening=first_cell,
            )
        )
        .where(
            f"appendix IS NOT NULL AND exists(cells, c -> c != '') AND NOT startswith(opening, '{TOTALS_MARKER}')"
        )
        .select(
            exprs(
                "*",
                columns=f"first(IF(opening = '{HEADER_MARKER}', {names}, NULL), true) {running_window}",
            )
        )
        .select(exprs("*", record_no=f"count(columns) {running_window} - 1"))
        .where("columns IS NOT NULL")
        .select(
            exprs(
                "file_path",
                report_month=folder_name("file_path"),
                appendix="appendix",
                record_no="record_no",
                columns="columns",
                cells="transform(columns, (name, i) -> coalesce(get(cells, i), ''))",
            )
        )
    )


def explode_appendix_cells(records: DataFrame) -> DataFrame:
    """Explode `parse_appendix_records` output into long format, one row per record and column."""
    record_columns = ("file_path", "report_month", "appendix", "record_no")
    cells = records.selectExpr(
        *record_columns, "posexplode(arrays_zip(columns, cells)) AS (column_no, cell)"
    )
    return cells.select(
        exprs(
            *record_columns,
            "column_no",
            column_name="cell.columns",
            cell_text="cell.cells",
        )
    )


def parse_workbook_records(
    rows: DataFrame, files: DataFrame, headings: Mapping[str, str]
) -> DataFrame:
    """Convert the workbook `rows` of `files` to the `parse_download_records` schema, for the raw settlement table.

    For duplicate column names, the first is kept. Records without a SKU or a parseable order id are rejected, as
    are unreadable workbooks; `line` then holds the record or the error.
    """
    names = "concat(array('REPORT_MONTH', 'APPENDIX'), columns)"
    values = "concat(array(report_month, appendix), cells)"
    cell = struct_of(name="name", text="IF(text = '', NULL, text)")
    data_rows = parse_appendix_records(rows, headings).where("record_no > 0")
    paired = with_columns_evaluated_once(
        data_rows, pairs=f"zip_with({names}, {values}, (name, text) -> {cell})"
    )
    fields = "map_from_entries(filter(pairs, (c, i) -> array_position(pairs.name, c.name) = i + 1))"
    is_missing_key = (
        f"(fields.SHOP_SKU IS NULL OR {read_count('fields.PARTNER_ORDER_ID')} IS NULL)"
    )
    records = with_columns_evaluated_once(paired, fields=fields).select(
        exprs(
            "file_path",
            "record_no",
            "fields",
            line=f"IF({is_missing_key}, to_json(fields), NULL)",
        )
    )
    errors = rows.where("error IS NOT NULL").select(exprs("file_path", line="error"))
    file_records = files.select("file_path", "landed_at").join(
        union_all([records, errors]), "file_path", "left"
    )
    return file_records.select(
        exprs("*", is_rejected="line IS NOT NULL", table_name="'GOODS_REALIZATION'")
    )


def _normalize_whitespace(heading: str) -> str:
    return rf"trim(regexp_replace({heading}, r'(?U)\s+', ' '))"


def _resolve_column_name(
    heading: str, position: str, headings: Mapping[str, str]
) -> str:
    normalized = _normalize_whitespace(heading)
    pattern_match = case_when(
        {
            name: f"{normalized} LIKE '{pattern}'"
            for name, pattern in HEADING_PATTERNS.items()
        }
    )
    return f"coalesce({translate(normalized, headings)}, {pattern_match}, concat('COL_', {position}))"
