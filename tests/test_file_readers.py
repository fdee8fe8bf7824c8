"""Tests for reading CSV, JSONL, XLSX and paginated JSON downloads. The malformed files are synthetic."""

import csv
import json
import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from functools import partial

from stallbook.jobs import intake
from stallbook.queries import ingest
from stallbook.sources import pieces
from stallbook.sources.downloads import parse_download_records, list_downloads
from stallbook.sources.settlement_sheets import explode_appendix_cells
from stallbook.sources.tables import COLUMNS
from stallbook.storage.store import Store
from tests import by_hand
from tests.builders import (
    make_zip_archive,
    make_download,
    make_downloads_df,
    write_landing_files,
    make_sheet_xml,
    make_workbook,
    write_tables,
)
from tests.comparing import collect_dicts, collect_sorted_tuples


def write_landing_table(tmp_path, files):
    return write_tables(
        tmp_path / "data",
        landing_files=[make_download(*file) for file in files.items()],
    )


def reference_csv_cells(folder):
    return sorted(
        (file["file_path"], record_no, name, text)
        for file in by_hand.read_landing_files(folder, ".csv")
        for record_no, record in enumerate(
            by_hand.read_csv(file["content"])[1], start=1
        )
        for name, text in record.items()
    )


def test_sample_csv_cells_match_the_standard_library(spark, sample_dir):
    assert collect_sorted_tuples(
        ingest.raw_csv_cells(spark, sample_dir)
    ) == reference_csv_cells(sample_dir)


def test_random_csv_text_matches_the_standard_library(spark, tmp_path):
    rng = random.Random(0)
    tokens = [
        b"a",
        b"B",
        b"1",
        b" ",
        b",",
        b",",
        b";",
        b";",
        b'"',
        b'""',
        b"\n",
        b"\r\n",
        b"\xff",
        "я".encode(),
    ]
    prefixes = [b"", b"\xef\xbb\xbf", b"a,b,c\n", b'"x y";X-Y;z\r\n']
    files = {
        f"r/{n}.csv": rng.choice(prefixes) + b"".join(rng.choices(tokens, k=n % 60))
        for n in range(1500)
    }
    folder = write_landing_table(tmp_path, files)
    assert collect_sorted_tuples(
        ingest.raw_csv_cells(spark, folder)
    ) == reference_csv_cells(folder)


def test_small_chunks_parse_to_same_records_as_whole_files(spark, tmp_path):
    rng = random.Random(1)
    tokens = {
        "csv": [
            b"a",
            b"1",
            b",",
            b";",
            b'"',
            b'""',
            b"\n",
            b"\n",
            b"\r\n",
            b"\xff",
            "я".encode(),
            b"\xef\xbb\xbf",
        ],
        "jsonl": [
            b'{"a": 1}\n',
            b'{"b": "\xd1\x8f"}\r\n',
            b"\n",
            b"{}",
            b"[",
            b"\xef\xbb\xbf",
        ],
    }
    files = {
        f"r/{n}.{ext}": b"".join(rng.choices(tokens[ext], k=n % 80))
        for n in range(300)
        for ext in tokens
    }
    downloads_df = make_downloads_df(spark, files)
    folder = write_landing_files(tmp_path, files)

    def read_records(*args):
        records_df = parse_download_records(*args).where("record_no IS NOT NULL")
        return collect_sorted_tuples(
            records_df,
            "file_path",
            "record_no",
            "to_json(fields)",
            "line",
            "is_rejected",
        )

    expected = read_records(downloads_df)
    read_disk_chunks = partial(pieces.from_folder, folder=folder, piece_bytes=7)
    assert (
        read_records(downloads_df, partial(pieces.from_rows, piece_bytes=16))
        == expected
    )
    assert read_records(list_downloads(spark, folder), read_disk_chunks) == expected
    assert read_disk_chunks(list_downloads(spark, folder)).count() > 5 * len(files)


def test_long_fields_and_files_are_not_truncated(spark, tmp_path):
    long_text = 'a,"\n' * 200_000
    escaped = long_text.replace('"', '""')
    folder = write_landing_table(
        tmp_path,
        {
            "r/long.csv": f'n\n"{escaped}"\n'
            + "".join(f"{n}\n" for n in range(2, 10_001))
        },
    )
    cells = collect_sorted_tuples(
        ingest.raw_csv_cells(spark, folder), "record_no", "cell_text"
    )
    assert cells == [(1, long_text), *((n, str(n)) for n in range(2, 10_001))]


def test_sample_jsonl_fields_round_trip(spark, sample_dir):
    expected = {
        (file["file_path"], line_no, name): value
        for file in by_hand.read_landing_files(sample_dir, ".jsonl")
        for line_no, record in by_hand.read_jsonl(file["content"]).items()
        for name, value in (record or {}).items()
    }
    fields = collect_sorted_tuples(ingest.raw_jsonl_fields(spark, sample_dir))
    assert len(fields) == len(expected)
    for *key, json_type, scalar_text, json_text in fields:
        assert (
            scalar_text
            if json_type == "string"
            else json.loads(scalar_text or json_text or "null")
        ) == expected[*key]


def test_jsonl_preserves_number_literals_and_quarantines_malformed_lines(
    spark, tmp_path
):
    valid_line = r' {"price": 1.50, "big":-1E+400, "a b": 1, "A-B": "x\nя", "я": 1, "n": null, "o": {"k": [1, "}"]}} '
    malformed_lines = [
        '{"a": 1',
        '{"a": 1} {"a": 2}',
        "[1]",
        '"text"',
        '{"a": NaN}',
        "{'a': 1}",
    ]
    malformed_lines += [
        '{"a": 1,}',
        '{"a" 1}',
        '{"a": 1 "b": 2}',
        "{,}",
        "{1: 2}",
        '{"a": }',
        '{"a": 01}',
        "{}}",
    ]
    folder = write_landing_table(
        tmp_path,
        {
            "r/1/a.jsonl": "\r\n".join(["", valid_line, "{}", *malformed_lines]),
            "r/1/empty.jsonl": "",
        },
    )
    fields_df = ingest.raw_jsonl_fields(spark, folder, str(tmp_path / "store")).drop(
        "file_path"
    )
    assert collect_sorted_tuples(fields_df) == [
        (2, "A_B", "string", "x\nя", None),
        (2, "BIG", "number", "-1E+400", None),
        (2, "N", "null", None, None),
        (2, "O", "object", None, '{"k": [1, "}"]}'),
        (2, "PRICE", "number", "1.50", None),
    ]
    quarantined = collect_sorted_tuples(
        Store(spark, str(tmp_path / "store")).read("unreadable_jsonl_lines"),
        "line_no",
        "line",
    )
    assert [(line_no, line.strip()) for line_no, line in quarantined] == list(
        enumerate(malformed_lines, start=4)
    )


def test_sample_workbook_cells_match_reference(spark, sample_dir):
    expected = [
        (file["file_path"], sheet_no, row_no, column_no, text)
        for file in by_hand.read_landing_files(sample_dir, ".xlsx")
        for sheet_no, rows in by_hand.read_workbook(file["content"]).items()
        for row_no, row in enumerate(rows, start=1)
        for column_no, text in enumerate(row)
    ]
    assert collect_sorted_tuples(ingest.workbook_cells(spark, sample_dir)) == sorted(
        expected
    )


def test_workbook_reader_preserves_raw_values_and_quarantines_corrupt_files(
    spark, tmp_path
):
    shared_strings_xml = "<sst><si><r><t>a </t></r><r><t>&amp; b</t></r><rPh><t>ei</t></rPh></si><si><t/></si></sst>"
    rows_xml = '<row r="7"><c r="C7" t="s"><v>0</v></c><c/><c t="s"><v>1</v></c></row><row/><row><c><v>3.1E11</v></c></row>'
    valid_parts = {
        "xl/sharedStrings.xml": shared_strings_xml,
        "xl/worksheets/sheet12.xml": make_sheet_xml(rows_xml),
    }
    files = {
        "w/sound.xlsx": make_zip_archive(valid_parts),
        "w/cut_sheet.xlsx": make_zip_archive(
            valid_parts | {"xl/worksheets/sheet13.xml": "<worksheet><sheetData>"}
        ),
        "w/lost_string.xlsx": make_zip_archive(
            valid_parts | {"xl/sharedStrings.xml": "<sst/>"}
        ),
        "w/error_page.xlsx": "<html>502</html>",
        "w/no_sheet.xlsx": make_zip_archive({"readme.txt": ""}),
    }
    cells_df = ingest.workbook_cells(
        spark, write_landing_table(tmp_path, files), str(tmp_path / "store")
    ).drop("file_path")
    assert collect_sorted_tuples(cells_df) == [
        (12, 1, 0, "a & b"),
        (12, 1, 1, ""),
        (12, 1, 2, ""),
        (12, 3, 0, "3.1E11"),
    ]
    quarantined = collect_sorted_tuples(
        Store(spark, str(tmp_path / "store")).read(intake.UNREADABLE_WORKBOOKS),
        "file_path",
    )
    assert [path for (path,) in quarantined] == sorted(files)[:4]


def test_appendices_are_converted_to_normalized_csv_files(spark, store, tmp_path):
    header = [
        " Номер заказа ",
        "Ваш\n SKU",
        "Стоимость всех штук с учётом скидок",
        "Стоимость всех без учёта",
        "Прочее",
    ]
    sheets = {
        1: [header, ["summary"]],
        2: [
            ["Приложение"],
            [],
            ["", "Номер заказа"],
            header,
            ["1", 'a,"b"\n'],
            ["", ""],
            [" Итого:", "9"],
            [*"234567"],
        ],
        3: [["Номер заказа"]],
        4: [["no header"]],
    }
    downloads_df = make_downloads_df(
        spark,
        {
            "r/1/2026-05/report.xlsx": make_workbook(sheets),
            "r/2/2026-05/report.xlsx": "broken",
        },
    )
    cells_df = explode_appendix_cells(
        intake.convert_workbooks(store, downloads_df, str(tmp_path / "csv"))
    )
    written = {
        path.name: list(csv.reader(path.open(encoding="utf-8", newline="")))
        for path in tmp_path.glob("csv/**/*.csv")
    }
    columns = [
        "ORDER_ID",
        "SHOP_SKU",
        "TOTAL_AFTER_DISCOUNT",
        "TOTAL_BEFORE_DISCOUNT",
        "COL_4",
    ]
    rows = [["1", 'a,"b"\n', "", "", ""], [*"23456"]]
    assert written == {
        "shipped.csv": [
            ["REPORT_MONTH", "APPENDIX", *columns],
            *(["2026-05", "shipped", *row] for row in rows),
        ],
        "delivered.csv": [["REPORT_MONTH", "APPENDIX", "ORDER_ID"]],
    }
    expected = [
        (n, i, columns[i], text)
        for n, row in enumerate(rows, start=1)
        for i, text in enumerate(row)
    ]
    assert (
        collect_sorted_tuples(
            cells_df, "record_no", "column_no", "column_name", "cell_text"
        )
        == expected
    )
    assert store.read(intake.UNREADABLE_WORKBOOKS).count() == 1


def test_flattening_stock_pages_preserves_all_offers(spark, tmp_path):
    stocks = [
        {"type": "FIT", "count": 2},
        {"type": "FIT", "count": 3.0},
        {"type": "FREEZE"},
        {"type": "fit", "count": 9},
    ]
    offers = [
        {
            "offerId": "A",
            "updatedAt": "2026-07-16T03:00:00.000001+03:00",
            "stocks": stocks,
        },
        {"offerId": "A"},
    ]
    page = json.dumps(
        {
            "result": {
                "warehouses": [{"warehouseId": 1}, {"warehouseId": 2, "offers": offers}]
            }
        }
    )
    files = {
        "stock_snapshots/2026-07-16/1.json": page,
        "stock_snapshots/2026-07-16/2.json": page[:-3],
        "stock_snapshots/2026-07-16/3.json": '{"status": "ERROR"}',
        "stock_snapshots/today/1.json": '{"result": {"warehouses": [{"offers": [{}]}]}}',
    }
    flattened_df = ingest.stock_snapshot_pages_flatten(
        spark, write_landing_table(tmp_path, files), str(tmp_path / "out")
    ).drop("file_path")
    assert collect_sorted_tuples(flattened_df) == [
        (0, 0, None, None, None, None, 0, 0, 0, 0),
        (
            1,
            0,
            date(2026, 7, 16),
            2,
            "A",
            datetime(2026, 7, 16, microsecond=1),
            4,
            5,
            0,
            0,
        ),
        (1, 1, date(2026, 7, 16), 2, "A", None, 0, 0, 0, 0),
    ]
    assert list(tmp_path.glob("out/snapshot_date=2026-07-16/*.json"))


def test_warehouse_with_many_offers_flattens_in_linear_space(spark, tmp_path):
    page = {
        "result": {
            "warehouses": [{"warehouseId": 1, "offers": [{"offerId": "A"}] * 50_000}]
        }
    }
    folder = write_landing_table(
        tmp_path, {"stock_snapshots/2026-07-16/1.json": json.dumps(page)}
    )
    assert ingest.stock_snapshot_pages_flatten(spark, folder).count() == 50_000


def test_order_report_keeps_latest_record_without_merging_fields(spark, tmp_path):
    filename = "orders_and_offers_transactions.csv"
    files = [
        make_download(
            f"united_orders/z/p/{filename}",
            "ORDER_ID,SHOP_SKU,OFFER_NAME\n1,A,old\n2,,only",
            "2026-07-01",
        ),
        make_download(
            f"united_orders/a/p/{filename}",
            "Order id;Shop SKU;Billing price\n1;A;1\n1;A;2.345",
            "2026-07-02",
        ),
        make_download(
            f"united_orders/b/p/{filename}", "ORDER_ID,SHOP_SKU\n", "2026-07-03"
        ),
        make_download("united_orders/b/p/services.csv", "ORDER_ID\n3"),
    ]
    staged_df = ingest.order_report_items_staged(
        spark, write_tables(tmp_path, landing_files=files)
    )
    expected = [("1", "A", None, Decimal("2.35")), ("2", None, "only", None)]
    assert (
        collect_sorted_tuples(
            staged_df, "order_id", "sku", "product_name", "unit_price"
        )
        == expected
    )


def test_design_list_rows_report_first_validation_error(spark, store):
    expected_errors = {
        "A,One,2025-01-01,core,": None,
        "B,Two,,discontinued,2026-01-01": None,
        "C,,2025-02-30,core,": "bad_date",
        "D,,,odd,": "missing_value",
        "E,Five,,Core,": "unknown_status",
        "F,Six,,discontinued,": "date_status_mismatch",
        "C,Three,,new,": "repeated_code",
    }
    header = "model_code,model_name,launch_date,lifecycle_status,discontinued_date\n"
    files = {
        "lookups/1/product_models.csv": header + "\n".join(expected_errors),
        "lookups/2/product_models.csv": header + "A,One,,new,",
    }
    rows = collect_sorted_tuples(
        intake.load_design_lists(store, make_downloads_df(spark, files)),
        "file_path",
        "record_no",
        "problem",
    )
    assert [error for *_, error in rows] == [*expected_errors.values(), None]
    assert collect_sorted_tuples(store.read(intake.DESIGN_LISTS), "model_code") == [
        ("A",),
        ("A",),
        ("B",),
    ]
    assert store.read(intake.REJECTED_DESIGNS).count() == 5


def test_schema_drift_matches_reference_counts(spark, sample_dir):
    file_counts = Counter()
    non_null_counts = Counter()
    for file in by_hand.read_landing_files(sample_dir, (".csv", ".jsonl")):
        table, columns, rows, _ = by_hand.read_download(file)
        file_counts.update((table, name) for name in columns)
        non_null_counts.update(
            (table, name)
            for row in rows
            for name, value in row.items()
            if value is not None
        )
    tables = {
        table.upper(): table
        for table in ("orders_stats", "business_orders", "offer_mappings", "warehouses")
    }
    tables["STOCK_REPORTS_STOCKS_ON_WAREHOUSES"] = "stock_reports"
    documented = {
        (loaded_table, name.upper())
        for loaded_table, table in tables.items()
        for name in COLUMNS[table]
        if name[0] != "_"
    }
    statuses = {
        (True, True): "documented",
        (True, False): "undocumented",
        (False, True): "not_in_data",
    }
    expected = [
        (
            *key,
            statuses[key in file_counts, key in documented],
            file_counts[key],
            non_null_counts[key],
        )
        for key in {*file_counts, *documented}
    ]
    drift_df = ingest.raw_schema_drift(spark, sample_dir)
    assert collect_sorted_tuples(drift_df) == sorted(expected)
    assert {row["status"] for row in collect_dicts(drift_df)} == set(statuses.values())
