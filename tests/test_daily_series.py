"""Tests that the optimizations for large daily series match the unoptimized results."""

from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stallbook.jobs.extract import write_extract
from stallbook.plans.models import Models
from stallbook.plans.sku_days import RATE_MEASURES
from stallbook.quality.checks import find_check_failures, unique
from stallbook.queries.forecasting import velocity_backtest_bootstrap
from stallbook.sources.tables import RawTables
from stallbook.storage.scratch import new_scratch_path, scratch_scope
from tests.builders import (
    card,
    item,
    with_load_metadata,
    order,
    make_stock_report_row,
    write_tables,
)

FIRST_DAY = date(2026, 1, 1)


@pytest.mark.parametrize("session", ["spark", "awkward_spark"])
def test_daily_uniqueness_check_finds_exactly_the_duplicate_keys(request, session):
    unique_keys = [
        (sku, FIRST_DAY + timedelta(n)) for sku in ("a", "b", None) for n in range(200)
    ] + [("b", None)]
    duplicate_counts = {(f"s{n}", FIRST_DAY + timedelta(n)): 2 for n in range(64)}
    duplicate_counts |= {
        ("a", FIRST_DAY - timedelta(1)): 3,
        ("a", None): 2,
        (None, None): 2,
        (None, date(1969, 12, 31)): 2,
    }
    keys = [*unique_keys, *Counter(duplicate_counts).elements()]
    df = request.getfixturevalue(session).createDataFrame(keys, "sku string, day date")
    failures = find_check_failures(unique("sku", "day", day="day"), df, {}).collect()
    assert {
        (row.sku, row.day): row.failing_rows for row in failures
    } == duplicate_counts


def test_balanced_data_is_written_without_repartitioning(spark, store):
    store.commit(
        store.stage(
            "numbers",
            spark.range(0, 60, numPartitions=3),
            "string(id % 2)",
            is_balanced=True,
        )
    )
    assert len(store.read("numbers").inputFiles()) == 6
    assert sorted(row.id for row in store.read("numbers", ["1"]).collect()) == list(
        range(1, 60, 2)
    )


@pytest.fixture
def two_skus(tmp_path):
    return write_tables(
        tmp_path / "raw",
        stock_reports=[
            make_stock_report_row(day, sku, 1)
            for day in ("2026-01-08", "2026-01-10")
            for sku in ("TS-M-NV-001", "X")
        ],
        warehouses=[with_load_metadata(id=1, name="North", snapshot_date="2026-01-01")],
        offer_mappings=[card("TS-M-NV-001", name="Shirt")],
        orders_stats=[order(1, [item()])],
    )


def test_extract_adds_product_names_without_materializing_stock_history_twice(
    spark, two_skus, tmp_path
):
    with scratch_scope(spark):
        totals_df = write_extract(
            RawTables(spark, two_skus), str(tmp_path / "extract"), FIRST_DAY
        )
        history_totals = totals_df.where("source = 'stock_history_report'").collect()
        scratch_listing = " ".join(
            path.name for path in Path(new_scratch_path(spark, "any")).parent.iterdir()
        )
    assert {(row.sku, row.product_name, row.row_count) for row in history_totals} == {
        ("TS-M-NV-001", "Shirt", 3),
        ("X", None, 3),
    }
    assert (
        "stock_sku_daily_fact" in scratch_listing
        and "stock_history_report" not in scratch_listing
    )


def test_backtest_materializes_only_required_daily_measures(spark, two_skus):
    with scratch_scope(spark):
        velocity_backtest_bootstrap(spark, two_skus)
        (activity_path,) = Path(new_scratch_path(spark, "any")).parent.glob(
            "*sku-activity*"
        )
        assert spark.read.parquet(str(activity_path)).columns == [
            "sku",
            "day_no",
            "is_resolved",
            *RATE_MEASURES,
        ]


def test_rates_are_estimated_from_every_listed_day(spark, messy_dir):
    models = Models.over(spark, messy_dir)
    expected = Counter(models.listed_days.select(models.rate_days.columns).collect())
    assert expected and Counter(models.rate_days.collect()) == expected


def test_stock_reports_are_readable_in_session_with_application_config(
    spark, two_skus, tmp_path
):
    options = {"spark.checkpoint.dir": str(tmp_path / "checkpoints")}
    session = SparkSession(
        spark.sparkContext, spark.newSession()._jsparkSession, options
    )
    assert session.conf.get("spark.checkpoint.dir") == options["spark.checkpoint.dir"]
    assert RawTables(session, two_skus)["stock_reports"].count() == 4
