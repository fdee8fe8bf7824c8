"""Tests for tables that are updated incrementally across runs."""

from collections import defaultdict
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from stallbook.plans.catalogue import stage_offers
from stallbook.quality.reconciliation import stale_fact_rows
from stallbook.queries.orders import order_lines_fact_incremental
from stallbook.queries.plain_sql import build_standalone_query, load_statements
from stallbook.queries.quality import fact_staleness_audit
from tests.builders import card, cost, delivery, item, order, write_tables
from tests.comparing import connect_duckdb, collect_sorted_tuples


def line_key(row):
    return row["order_id"], row["line_index"]


@pytest.fixture(scope="module")
def kept_by_hand(sample_dir):
    """Return the expected order lines after three incremental runs, each derived from a full rebuild in SQL."""
    stored, previous_cutoff = {}, None
    for run_no, cutoff in enumerate(
        ["2026-03-01", "2026-05-15", "9999-01-01"], start=1
    ):
        conn, updates = connect_duckdb(
            sample_dir, f"_loaded_at < '{cutoff}'"
        ), defaultdict(list)
        for row in (
            conn.sql(load_statements()["order_lines_fact"]).to_arrow_table().to_pylist()
        ):
            updates[row["order_id"]].append(row | {"written_in_run": run_no})
        if (
            stored
            and not conn.sql(
                f"FROM cogs_by_sku WHERE _loaded_at >= '{previous_cutoff}'"
            ).fetchall()
        ):
            lookback_start = max(
                filter(
                    None, (lines[0]["status_updated_at"] for lines in stored.values())
                )
            ) - timedelta(30)
            changed_orders_query = f"""SELECT orderid FROM business_orders WHERE _loaded_at >= '{previous_cutoff}'
                      UNION SELECT order_id FROM orders_staged WHERE status_updated_at >= '{lookback_start}'"""
            updates = {
                key: updates[key]
                for (key,) in conn.sql(
                    build_standalone_query(changed_orders_query)
                ).fetchall()
                if key in updates
            }
        stored, previous_cutoff = stored | updates, cutoff
    return {line_key(row): row for lines in stored.values() for row in lines}


def test_rerun_does_not_replay_completed_runs(spark, store, tmp_path):
    orders = [order(1, [item()]), order(1, [item()], [("FEE", 3)], loaded="2026-06-01")]
    folder = write_tables(tmp_path / "data", orders_stats=orders)
    for _ in range(2):
        fact_df = order_lines_fact_incremental(spark, folder, store.root)
        assert collect_sorted_tuples(fact_df, "fee_total", "written_in_run") == [(3, 3)]


def measure_shuffle_bytes(spark, job):
    """Run `job` and return the total size in bytes of the shuffle files it leaves on disk."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    baseline_shuffle_id = spark._jsc.sc().newShuffleId()
    job()
    shuffle_files = (
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    )
    return sum(
        path.stat().st_size
        for path in shuffle_files
        if int(path.name.split("_")[1]) > baseline_shuffle_id
    )
