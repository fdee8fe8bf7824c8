"""Tests that streaming results match batch results regardless of arrival order, restarts and replays."""

import os
import random

import pyarrow.parquet as pq
import pytest

from stallbook.plans.models import Models
from stallbook.queries.plain_sql import load_statements
from stallbook.storage.store import Store
from stallbook.streaming.downloads import ingest_download_stream, ingest_landing_folder
from stallbook.streaming.orders import LIVE_SALES, restate_daily_sales
from stallbook.streaming.runner import read_table_stream
from stallbook.streaming.stock import STOCK_POSITION, update_stock_position
from tests.builders import (
    make_download,
    item,
    write_landing_files,
    order,
    make_raw_df,
    make_stock_report_row,
    write_table,
)
from tests.comparing import collect_sorted_tuples


@pytest.fixture
def feed_shuffled(spark, store, messy_dir, tmp_path):
    """Stream a table in three random batches. The last batch follows a restart and also replays the first."""

    def stream_table(table, run_stream):
        source_table = pq.read_table(f"{messy_dir}/{table}.parquet")
        indices = random.Random(0).sample(range(len(source_table)), len(source_table))
        (tmp_path / "feed").mkdir()
        for run_id, batches in enumerate(
            [[indices[::3], indices[1::3]], [indices[2::3] + indices[::3]]]
        ):
            for batch_id, batch_indices in enumerate(batches):
                pq.write_table(
                    source_table.take(batch_indices),
                    tmp_path / "feed" / f"{run_id}-{batch_id}.parquet",
                )
            result_df = run_stream(
                Store(spark, store.root),
                read_table_stream(spark, table, str(tmp_path / "feed"), 1),
            )
        return result_df.toArrow()

    return stream_table


def test_emptied_order_removes_sales_and_ignores_stale_replay(spark, store, messy_dir):
    costs_df = Models.over(
        spark, messy_dir, reused=["unit_costs_staged"]
    ).unit_costs_staged
    original_order = order(1, [item()])
    empty_order = order(1, [], loaded="2026-03-01")
    for record, expected_count in [
        (original_order, 1),
        (empty_order, 0),
        (original_order, 0),
    ]:
        restate_daily_sales(
            store, costs_df, make_raw_df(spark, "orders_stats", [record])
        )
        assert store.read(LIVE_SALES).count() == expected_count


def test_corrected_download_rolls_back_stock_position(spark, store):
    initial_rows = [
        make_stock_report_row("2026-01-31", "A", 3),
        make_stock_report_row("2026-02-01", "A", 5),
    ]
    corrections = [
        make_stock_report_row("2026-02-01", "A", 5, loaded="2026-02-02", article=None),
        make_stock_report_row("2025-12-01", "B", 1, loaded="2026-03-01"),
    ]
    for batch in (initial_rows, corrections):
        update_stock_position(store, make_raw_df(spark, "stock_reports", batch))
    position = collect_sorted_tuples(
        store.read(STOCK_POSITION),
        "sku",
        "string(as_of_date)",
        "string(last_available_date)",
        "units_fit",
    )
    assert position == [
        ("A", "2026-01-31", "2026-01-31", 3),
        ("B", "2026-01-31", "2025-12-01", 0),
    ]


def test_late_arriving_download_is_loaded_exactly_once(spark, store, tmp_path):
    def ingest_files(files):
        landing_dir = write_landing_files(tmp_path / "landing", files)
        for path in files.keys() & {"sales/0/a.csv"}:
            os.utime(f"{landing_dir}/{path}", (1_000_000_000, 1_000_000_000))
        return collect_sorted_tuples(
            ingest_landing_folder(Store(spark, store.root), landing_dir).drop(
                "last_landed_at"
            )
        )

    (tmp_path / "landing").mkdir()
    assert ingest_files({}) == []
    ingest_files({"sales/1/a.csv": "id\n1\n2", "orders/1/a.jsonl": "{}\n["})
    assert ingest_files({"sales/0/a.csv": "id;more\n3;x", "logs/run.log": ""}) == [
        ("ORDERS", 1, 1, 1),
        ("SALES_A", 2, 3, 0),
    ]
    assert ingest_files({"sales/_2/_a.csv": "id\n4", "sales/3/a.csv": ""})[1] == (
        "SALES_A",
        4,
        4,
        0,
    )


def test_replayed_download_is_deduplicated(spark, store, tmp_path):
    for batch_id in (1, 2):
        write_table(
            tmp_path / "feed" / f"{batch_id}.parquet",
            "landing_files",
            [make_download("sales/1/a.csv", "id\n1")],
        )
    totals_df = ingest_download_stream(
        store, read_table_stream(spark, "landing_files", str(tmp_path / "feed"), 1)
    )
    assert collect_sorted_tuples(
        totals_df, "table_name", "files_loaded", "rows_loaded"
    ) == [("SALES_A", 1, 1)]
