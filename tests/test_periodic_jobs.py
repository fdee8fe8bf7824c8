"""Tests for the weekly and monthly jobs, the order report and the extract, using synthetic downloads."""

import json
from datetime import date

import pyarrow.parquet as pq

from stallbook.jobs import periodic
from stallbook.jobs.load import QUARANTINE
from stallbook.queries.quality import order_report_reconciliation
from stallbook.storage.store import Store
from tests.builders import (
    make_download,
    item,
    write_landing_files,
    with_load_metadata,
    order,
    run,
    make_stock_report_row,
    make_workbook,
    write_tables,
)
from tests.comparing import collect_sorted_tuples


def to_jsonl(*records):
    return "\n".join(map(json.dumps, records))


def make_order(order_id, items, fee=0, day="2025-01-10"):
    header = {"id": order_id, "status": "DELIVERED", "fake": False, "creationDate": day}
    fees = [{"type": "FEE", "actual": fee}]
    return header | {
        "statusUpdateDate": f"{day}T12:00:00+03:00",
        "items": items,
        "commissions": fees,
    }


def test_weekly_job_restates_existing_orders_incrementally(spark, store, tmp_path):
    history = [order(n, [item("A")], day="2025-01-10") for n in (1, 2, 3)] + [
        order(4, [item("A", rejected=1)])
    ]
    data_dir = write_tables(
        tmp_path / "data",
        orders_stats=[*history, order(6, [item("A")], day="2025-06-01")],
    )
    newer_update = {
        "orderId": 4,
        "status": "CANCELLED",
        "substatus": "LOST",
        "updateDate": "2026-02-01T00:00:00Z",
    }
    last_in_file = newer_update | {
        "substatus": "PICKUP_EXPIRED",
        "updateDate": "2026-01-01T00:00:00Z",
    }
    batches = [
        {
            "orders_stats/1/a.jsonl": to_jsonl(
                make_order(1, [item("A")], 9),
                make_order(1, [item("A")], 5),
                make_order("?", [item("A")]),
            )
        },
        {
            "orders_stats/2/a.jsonl": to_jsonl(
                make_order(2, []),
                make_order(3, [item("A")]),
                make_order(5, [item("B")], day="2026-07-01"),
            ),
            "business_orders/2/a.jsonl": to_jsonl(newer_update, last_in_file) + "\n{",
        },
    ]
    for batch_id, files in enumerate(batches):
        cli_args = (
            "--landing",
            write_landing_files(tmp_path / "landing", files),
            "--data",
            data_dir,
            "--store",
            store.root,
        )
        assert run("weekly", *cli_args, "--output", tmp_path / f"moved-{batch_id}") == 0

    changes_df = spark.read.parquet(str(tmp_path / "moved-1"))
    assert collect_sorted_tuples(
        changes_df,
        "order_id",
        "change_kind",
        "sku",
        "loss_reason",
        "revenue_change",
        "fee_total_change",
    ) == [
        (1, "restated", "A", None, 0, 5),
        (2, "removed", None, None, -1000, 0),
        (4, "restated", "A", "not_collected", 0, 0),
        (5, "added", "B", None, 1000, 0),
    ]
    reopened_store = Store(spark, store.root)
    assert collect_sorted_tuples(
        reopened_store.read("order_lines_fact"), "order_id"
    ) == [(1,), (3,), (4,), (5,), (6,)]
    sales = collect_sorted_tuples(
        reopened_store.read("sales_daily_fact"),
        "string(delivered_date)",
        "revenue",
        "fee_total",
    )
    assert sales == [
        ("2025-01-10", 2000, 5),
        ("2025-06-01", 1000, 0),
        ("2026-07-01", 1000, 0),
    ]
    assert collect_sorted_tuples(
        reopened_store.read(periodic.REJECTED_ORDER_RECORDS)
    ) == [("orders_stats/1/a.jsonl", 3)]
    assert reopened_store.read(QUARANTINE).count() == 1


def test_monthly_job_loads_settlement_workbooks_with_custom_header_mappings(
    spark, store, tmp_path
):
    existing_rows = [
        with_load_metadata(
            partner_order_id=n,
            shop_sku="A",
            report_month="2026-05",
            appendix="delivered",
        )
        for n in (1, 2)
    ]
    header = [
        "Номер заказа",
        "Ваш номер заказа",
        "Ваш SKU",
        *["Доставлено, шт."] * 2,
        "Моя  метка",
        "Ярлык",
    ]
    rows = [
        ["x", "1", "A", "7"],
        ["x", "1.0", "A", "2.0", "9", " late", "L"],
        ["x", "?", "A"],
        ["x", "3", ""],
    ]
    files = {
        "goods_realization/1/2026-05/report.xlsx": make_workbook({3: [header, *rows]}),
        "goods_realization/2/2026-05/report.xlsx": "<html>502</html>",
        "goods_realization/3/2026-06/report.xlsx": make_workbook(
            {1: [["only a summary"]]}
        ),
        "headings.csv": "heading,column_name\nМоя метка,note\nЯрлык,WAREHOUSE_SKU",
    }
    landing_dir = write_landing_files(tmp_path / "landing", files)
    data_dir = write_tables(tmp_path / "data", goods_realization=existing_rows)
    for _ in range(2):
        cli_args = ("--landing", landing_dir, "--data", data_dir, "--store", store.root)
        assert (
            run("monthly", *cli_args, "--headings", f"{landing_dir}/headings.csv") == 0
        )
    reopened_store = Store(spark, store.root)
    lines = collect_sorted_tuples(
        reopened_store.read(periodic.SETTLEMENT_LINES),
        "order_id",
        "event_units",
        "note",
        "warehouse_sku",
        "is_new",
    )
    assert lines == [(1, 2, " late", "L", True), (2, None, None, None, False)]
    assert collect_sorted_tuples(reopened_store.read(QUARANTINE), "line_no") == [
        (None,),
        (3,),
        (4,),
    ]
    assert (
        reopened_store.read("GOODS_REALIZATION").count(),
        reopened_store.read("loaded_files").count(),
    ) == (2, 3)


def test_order_report_is_published_validated_and_reconciled_with_feed(
    spark, store, tmp_path
):
    def make_report(download_id, *lines):
        text = "\n".join(
            [
                "ORDER_ID,SHOP_SKU,OFFER_STATUS,DELIVERED_OR_RETURNED,BILLING_PRICE",
                *lines,
            ]
        )
        return make_download(
            f"united_orders/{download_id}/p/orders_and_offers_transactions.csv", text
        )

    delivered = "Delivered to buyer"
    reports = [
        make_report(1, "1,A,Unredeemed in transit,1,1000", f"2,A,{delivered},1,999"),
        make_report(
            2,
            f"1,A,{delivered},1,1000",
            "3,A,Return on its way,1,-5",
            f"04,A,{delivered},1,1000",
            "1,,Shipped",
        ),
    ]
    feed = [
        order(1, [item("A"), item("B")]),
        *(order(n, [item("A")]) for n in (2, 3, 4)),
    ]
    data_dir = write_tables(tmp_path / "data", orders_stats=feed, landing_files=reports)
    assert collect_sorted_tuples(
        order_report_reconciliation(spark, data_dir, store.root)
    ) == [
        ("04", "A", 1, None, 0, None, 0, None, 1000, None, "missing_in_feed"),
        ("1", "A", 1, 1, 0, 0, 0, 0, 1000, 1000, "agrees"),
        ("1", "B", None, 1, None, 0, None, 0, None, 1000, "missing_in_report"),
        ("2", "A", 1, 1, 0, 0, 0, 0, 999, 1000, "revenue_differs"),
        ("3", "A", 0, 1, 0, 0, 1, 0, 0, 1000, "units_differ"),
    ]
    failed_checks_df = (
        Store(spark, store.root)
        .read(periodic.ORDER_REPORT_RESULTS)
        .where("status != 'pass'")
    )
    expected_errors = dict.fromkeys(
        ["ordered_date_filled", "sku_filled", "unit_price_range"], "error"
    )
    assert dict(
        collect_sorted_tuples(failed_checks_df, "check_name", "status")
    ) == expected_errors | {"offer_status_known": "warn"}


def test_request_windows_follow_current_date_and_account_for_loaded_files(
    spark, store, tmp_path
):
    report = {
        "stock_reports/1/2027-03-08/stocks_on_warehouses.csv": "shop_sku,article,warehouse,valid\nA,A,North,2"
    }
    landing_dir = write_landing_files(tmp_path / "landing", report)
    data_dir = write_tables(
        tmp_path / "data", stock_reports=[make_stock_report_row("2027-03-06", "A", 1)]
    )
    cli_args = (
        "--data",
        data_dir,
        "--store",
        store.root,
        "--now",
        "2027-03-09T22:00:00Z",
    )
    assert run("load", "--landing", landing_dir, "--store", store.root) == 0
    assert (
        run(
            "backfill",
            "--landing",
            landing_dir,
            *cli_args,
            "--stock-days",
            4,
            "--output",
            tmp_path / "days",
        )
        == 0
    )
    assert pq.read_table(tmp_path / "days")["report_date"].to_pylist() == [
        date(2027, 3, 7),
        date(2027, 3, 9),
    ]
    assert (
        run(
            "coverage",
            *cli_args,
            "--first-day",
            "2027-03-01",
            "--output",
            tmp_path / "periods",
        )
        == 0
    )
    periods = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "periods")), "string(period_end)", "raw_rows"
    )
    assert periods == [
        ("2027-03-07", 0),
        ("2027-03-08", 1),
        ("2027-03-09", 0),
        ("2027-03-10", 0),
    ]
    assert run("query", "stock_daily", *cli_args, "--output", tmp_path / "stock") == 0
    assert sorted(pq.read_table(tmp_path / "stock")["units_fit"].to_pylist()) == [1, 2]


def test_stock_pages_can_be_rerun_into_same_output_directory(spark, tmp_path):
    page = json.dumps(
        {"result": {"warehouses": [{"warehouseId": 1, "offers": [{"offerId": "A"}]}]}}
    )
    for batch_id, days in enumerate([("01", "02"), ("02", "03")]):
        landing_dir = write_landing_files(
            tmp_path / f"in-{batch_id}",
            {f"stock_snapshots/2026-07-{day}/1.json": page for day in days},
        )
        assert (
            run(
                "stock-pages", "--landing", landing_dir, "--jsonl-dir", tmp_path / "out"
            )
            == 0
        )
    records = [
        json.loads(path.read_text()) for path in sorted(tmp_path.glob("out/*/*.json"))
    ]
    assert [record["snapshot_date"] for record in records] == [
        "2026-07-01",
        "2026-07-02",
        "2026-07-03",
    ]
