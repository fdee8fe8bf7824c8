"""Tests for loading downloads and the daily snapshot refresh. The truncated lines and failures are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from stallbook.jobs import refresh
from stallbook.jobs.load import (
    QUARANTINE,
    load_downloads,
    load_folder,
    loaded_files,
    list_loaded_tables,
)
from stallbook.queries.ingest import daily_snapshot_refresh
from stallbook.sources.tables import RawTables
from stallbook.storage.store import Store
from tests import by_hand
from tests.builders import (
    make_download,
    make_downloads_df,
    write_landing_files,
    make_stock_report_row,
    utc,
    write_tables,
)
from tests.comparing import collect_dicts, collect_sorted_tuples

FILES = {
    "sales/1/Sheet (a).csv": "id,name\n1,x\n1,x\n",
    "sales/2/sheet a.csv": "Price;ID;never filled\n",
    "sales/3/sheet_a.csv": "Price;ID\n9,5;2\n",
    "sales/4/ignored.CSV": "id\n3\n",
    "orders/1/a.jsonl": '{"id": 1, "items": [1]}\n{"id": \n',
    "orders/2/empty.jsonl": "",
    "прочее +%/1/empty.csv": "",
}


def assert_loaded_once(store):
    files = [
        make_download(*file) | {"landed_at": datetime(2026, 7, 16)}
        for file in FILES.items()
        if "ignored" not in file[0]
    ]
    assert collect_sorted_tuples(loaded_files(store)) == by_hand.build_load_report(
        files
    )
    sales = collect_sorted_tuples(
        store.read("SALES_SHEET_A"), "ID", "NAME", "PRICE", "NEVER_FILLED"
    )
    assert sales == [
        ("1", "x", None, None),
        ("1", "x", None, None),
        ("2", None, "9,5", None),
    ]
    assert collect_sorted_tuples(store.read("ORDERS"), "ID", "ITEMS", "_RAW_JSON") == [
        ("1", "[1]", '{"id": 1, "items": [1]}')
    ]
    assert collect_sorted_tuples(store.read(QUARANTINE), "file_path", "line_no") == [
        ("orders/1/a.jsonl", 2)
    ]


def test_sample_load_stats_match_reference(spark, store, sample_dir):
    load_downloads(store, RawTables(spark, sample_dir)["landing_files"])
    assert collect_sorted_tuples(loaded_files(store)) == by_hand.build_load_report(
        by_hand.read_landing_files(sample_dir, (".csv", ".jsonl"))
    )


def test_incremental_load_is_idempotent(spark, store):
    for num_files in (0, 1, len(FILES), len(FILES)):
        load_downloads(
            store, make_downloads_df(spark, dict(list(FILES.items())[:num_files]))
        )
    assert_loaded_once(store)


def test_load_folder_includes_empty_files_and_special_filenames(store, tmp_path):
    files = FILES | {
        "_sales/_1/deep/er/_a.csv": "id\n1",
        "sales/.hidden.csv": "id\n2",
        "top.jsonl": "{}",
    }
    load_folder(store, write_landing_files(tmp_path / "landing", files))
    expected = by_hand.build_load_report(
        [make_download(*file) for file in files.items() if "ignored" not in file[0]]
    )
    assert [row[:4] for row in collect_sorted_tuples(loaded_files(store))] == [
        row[:4] for row in expected
    ]


def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    spark, store, monkeypatch
):
    original_commit = store.commit

    def fail_on_orders_commit(*changes):
        if changes[0].table == "ORDERS":
            raise OSError("stopped")
        original_commit(*changes)

    monkeypatch.setattr(store, "commit", fail_on_orders_commit)
    with pytest.raises(OSError, match="stopped"):
        load_downloads(store, make_downloads_df(spark, FILES))
    reopened_store = Store(spark, store.root)
    assert list_loaded_tables(reopened_store) == ["SALES_SHEET_A", "ПРОЧЕЕ +%_EMPTY"]
    load_downloads(reopened_store, make_downloads_df(spark, FILES))
    assert_loaded_once(reopened_store)


def test_loaded_files_are_skipped_unless_reload_is_set(store, tmp_path):
    folder = write_landing_files(tmp_path / "in box", {"sales/1/a b.csv": "id\nold"})
    load_folder(store, folder)
    Path(folder, "sales/1/a b.csv").write_text("code\nnew")
    load_folder(store, folder)
    assert collect_sorted_tuples(store.read("SALES_A_B"), "ID", "_SOURCE_FILE") == [
        ("old", "sales/1/a b.csv")
    ]
    load_folder(store, folder, reload=True)
    assert [
        row["CODE"] for row in collect_dicts(store.read("SALES_A_B")) if "ID" not in row
    ] == ["new"]


@pytest.fixture
def morning_dir(tmp_path):
    stock_csv = "Shop SKU;ARTICLE;WAREHOUSE;VALID;RESERVED;NEW COLUMN\nA;A;North;5;5;x\nA;A;North;0;0;x\n;;North;1;0;x\n"
    offer_json = json.dumps({"snapshot_date": "2026-07-16", "offer": {"offerId": "A"}})
    warehouse_lines = [
        json.dumps({"id": key, "name": "North", "snapshot_date": "2026-07-01"})
        for key in (1, 2, "unreadable")
    ]
    existing_warehouse = {
        "id": 3,
        "name": "South",
        "snapshot_date": "2026-07-01",
        "_loaded_at": utc("2026-07-01"),
        "_source_file": "w",
    }
    return write_tables(
        tmp_path / "data",
        stock_reports=[
            make_stock_report_row("2026-07-14", "A", 1),
            make_stock_report_row("2026-07-15", "A", 1),
            make_stock_report_row("2026-07-15", "B", 1),
        ],
        warehouses=[existing_warehouse, existing_warehouse | {"id": 1}],
        landing_files=[
            make_download(
                "stock_reports/1/2026-07-15/stocks_on_warehouses.csv", stock_csv
            ),
            make_download(
                "stock_reports_old/1/2026-07-13/stocks_on_warehouses.csv", stock_csv
            ),
            make_download(
                "offer_mappings/1/cards.jsonl",
                f"{offer_json}\n{offer_json}\n{offer_json[:30]}",
            ),
            make_download("warehouses/1/list.jsonl", "\n".join(warehouse_lines)),
        ],
    )


def test_daily_refresh_merges_downloads_into_history_and_is_idempotent(
    spark, store, morning_dir
):
    for _ in range(2):
        assert collect_sorted_tuples(
            daily_snapshot_refresh(spark, morning_dir, store.root)
        ) == [
            ("offer_mappings", date(2026, 7, 16), 1, 1, 1),
            ("stock_reports", date(2026, 7, 14), 2, 1, 0),
            ("stock_reports", date(2026, 7, 15), 4, 2, 2),
            ("warehouses", date(2026, 7, 1), 3, 3, 2),
        ]
    assert (
        "NEW_COLUMN"
        in Store(spark, store.root).read("STOCK_REPORTS_STOCKS_ON_WAREHOUSES").columns
    )


def test_daily_refresh_rewrites_only_partitions_with_new_data(
    spark, store, morning_dir
):
    def refresh_and_list_files(day):
        report = {
            f"stock_reports/{day}/{day}/stocks_on_warehouses.csv": "shop_sku,warehouse,valid\nA,North,2"
        }
        refresh.refresh_snapshots(store, morning_dir, make_downloads_df(spark, report))
        return [
            store.read("stock_levels_staged", {month}).inputFiles()
            for month in ("2026-06", "2026-07")
        ]

    (old_june, old_july), (new_june, new_july) = refresh_and_list_files(
        "2026-06-30"
    ), refresh_and_list_files("2026-07-16")
    assert new_june == old_june != [] and new_july != old_july
    assert store.read("stock_levels_staged").count() == 8


def test_daily_refresh_continues_after_failed_step(spark, store, morning_dir):
    Path(morning_dir, "offer_mappings.parquet").write_text("no longer Parquet")
    with pytest.raises(RuntimeError, match="publish offers_staged"):
        daily_snapshot_refresh(spark, morning_dir, store.root)
    reopened_store = Store(spark, store.root)
    assert collect_sorted_tuples(
        reopened_store.read(refresh.RUN_LOG).where("NOT succeeded"), "step"
    ) == [("publish offers_staged",)]
    assert {"stock_levels_staged", "warehouse_snapshots", "OFFER_MAPPINGS"} <= set(
        reopened_store.tables
    )
