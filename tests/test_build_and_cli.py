"""Tests for the full build and the CLI commands. The malformed input files are synthetic."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stallbook.jobs.build import CHECK_RESULTS, MODELS, Build
from stallbook.plans import lines
from stallbook.plans.layouts import MONTHLY_PARTITIONS
from stallbook.quality.checks import CheckFailed
from stallbook.quality.promises import build_row_rules
from stallbook.quality.suite import build_full_suite, build_publication_checks
from stallbook.queries.plain_sql import load_statements
from stallbook.queries.quality import declared_test_suite, full_model_build
from stallbook.settings import Settings
from stallbook.sources.tables import RawTables
from stallbook.storage.store import Store
from tests.builders import (
    item,
    write_landing_files,
    order,
    run,
    make_stock_report_row,
    make_workbook,
    write_table,
    write_tables,
)
from tests.comparing import collect_sorted_tuples


@pytest.fixture(scope="module")
def build(spark, messy_dir, tmp_path_factory):
    session = spark.newSession()
    return Build(
        RawTables(session, messy_dir),
        Store(session, str(tmp_path_factory.mktemp("built"))),
    ).run()


def test_build_records_every_check_and_stores_failures(build):
    results = {(result.model, result.check_name): result for result in build.results}
    assert results.keys() == {
        (model, check.name)
        for model, checks in build_full_suite(Settings()).items()
        for check in checks
    }
    assert collect_sorted_tuples(build.store.read(CHECK_RESULTS)) == sorted(
        build.results
    )
    assert {model.name for model in MODELS if model.stored_as == "table"} <= set(
        build.store.tables
    )
    for model, checks in [
        *build_publication_checks(Settings()).items(),
        *build_row_rules(Settings()).items(),
    ]:
        assert all(results[model, check.name].status != "error" for check in checks)
    findings_df = build.store.read("findings_order_lines_staged").where(
        "check_name = 'line_sku_filled'"
    )
    assert (
        findings_df.count()
        == results["order_lines_staged", "line_sku_filled"].failing_rows
        > 0
    )


def test_built_store_is_queryable_from_another_session(build, messy_dir, tmp_path):
    statement = "SELECT count(*) AS n FROM stock_history_report JOIN calendar_dimension USING (date_day)"
    assert (
        run(
            "sql",
            statement,
            "--data",
            messy_dir,
            "--store",
            build.store.root,
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    row_counts = dict(collect_sorted_tuples(build.summary(), "model", "row_count"))
    assert pq.read_table(tmp_path / "out").to_pylist() == [
        {"n": row_counts["stock_sku_daily_fact"]}
    ]


@pytest.mark.parametrize(
    "name", [name for name in MONTHLY_PARTITIONS if name.endswith("_fact")]
)
def test_month_filter_prunes_partitions(build, name):
    df = build.raw.spark.table(name)
    month = df.where("month != 'undated'").selectExpr("max(month)").first()[0]
    scan = (
        df.where(F.col("month") == month)
        ._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
    )
    partition_files = [path for path in df.inputFiles() if f"={month}/" in path]
    assert (
        scan.selectedPartitions().totalNumberOfFiles()
        == len(partition_files)
        < len(df.inputFiles())
    )


def test_invalid_model_blocks_build_and_stops_downstream_models_in_strict_mode(
    spark, tmp_path, monkeypatch
):
    def with_wrong_estimates(*dfs, original_with_margin=lines.with_margin):
        return original_with_margin(*dfs).withColumn(
            "cogs_estimated", F.expr("cogs + 1")
        )

    monkeypatch.setattr(lines, "with_margin", with_wrong_estimates)
    session = spark.newSession()
    data_dir = write_tables(tmp_path / "data", orders_stats=[order(1, [item()])])
    blocking_checks = collect_sorted_tuples(
        declared_test_suite(session, data_dir).where("blocks_build"),
        "model",
        "check_name",
    )
    assert {
        ("order_lines_fact", "cogs_estimated"),
        ("sales_daily_fact", "estimate_is_part_of_cogs"),
    } <= set(blocking_checks)
    with pytest.raises(CheckFailed, match="cogs_estimated"):
        declared_test_suite(session, data_dir, str(tmp_path / "store"), strict=True)
    strict_store = Store(session, str(tmp_path / "store"))
    assert (
        "inventory_daily_fact" in strict_store
        and "sales_daily_fact" not in strict_store
    )


def test_build_with_empty_tables_lists_every_model(spark, tmp_path):
    summary = collect_sorted_tuples(
        full_model_build(spark.newSession(), write_tables(tmp_path))
    )
    assert summary == sorted(
        (model.name, model.layer, model.stored_as, 0) for model in MODELS
    )


def test_check_error_skips_only_downstream_models(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", orders_stats=[order(1, [item(sku=None)])]
    )
    selected_models = ["order_lines_staged", "sales_daily_fact", "calendar_dimension"]
    failed_build = Build(
        RawTables(spark, data_dir), store, select=selected_models, skip_after_error=True
    ).run()
    assert [result.check_name for result in failed_build.errors] == ["line_sku_filled"]
    assert [model.name for model in failed_build.skipped] == ["sales_daily_fact"]
    assert "calendar_dimension" in store
    assert "sales_daily_fact" not in store
    assert (
        run(
            "build",
            "--data",
            data_dir,
            "--store",
            store.root,
            "--select",
            "order_lines_staged",
        )
        == 1
    )
    assert (
        run(
            "build",
            "--data",
            data_dir,
            "--store",
            store.root,
            "--select",
            "calendar_dimension",
        )
        == 0
    )


def test_resumed_build_writes_only_remaining_models(
    spark, store, messy_dir, monkeypatch
):
    def run_build(target_store, **options):
        Build(
            RawTables(spark, messy_dir),
            target_store,
            select=["calendar_dimension", "turnover_monthly_fact"],
            **options,
        ).run()
        return target_store.read("calendar_dimension").inputFiles()

    def fail_on_turnover(table, *args, original_stage=store.stage):
        if table == "turnover_monthly_fact":
            raise OSError("stopped")
        return original_stage(table, *args)

    monkeypatch.setattr(store, "stage", fail_on_turnover)
    with pytest.raises(OSError, match="stopped"):
        run_build(store)
    reopened_store = Store(spark, store.root)
    calendar_files = reopened_store.read("calendar_dimension").inputFiles()
    assert run_build(reopened_store, resume=True) == calendar_files
    assert "turnover_monthly_fact" in reopened_store
    assert run_build(reopened_store) != calendar_files


def test_build_fails_when_raw_table_is_missing_a_column(spark, store, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    pq.write_table(
        pq.read_table(f"{data_dir}/warehouses.parquet").drop(["name"]),
        f"{data_dir}/warehouses.parquet",
    )
    with pytest.raises(CheckFailed, match="warehouses.name"):
        Build(RawTables(spark, data_dir), store).run()


def test_ingested_files_propagate_to_order_fact(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        orders_stats=[order(1, [item()], day="2025-01-10"), order(2, [item()])],
    )
    late_fee_order = {
        "id": 1,
        "status": "DELIVERED",
        "items": [item()],
        "commissions": [{"type": "FEE", "actual": 5}],
        "x": 1,
    }
    costs_csv = "sku,valid_from,unit_cost\nTS-M-NV-001,2025-01-01,30"
    landing_dir = write_landing_files(
        tmp_path / "landing",
        {
            "orders_stats/1/a.jsonl": json.dumps(late_fee_order),
            "cogs/1/by_sku.csv": costs_csv,
        },
    )
    path_args = ("--data", data_dir, "--store", store.root)
    assert (
        run("build", *path_args, "--select", "order_lines_fact", "--incremental") == 1
    )
    assert collect_sorted_tuples(
        Store(spark, store.root).read("order_lines_fact"), "written_in_run", "cogs"
    ) == [(1, 0), (1, 0)]
    assert run("drift", "--landing", landing_dir, "--data", data_dir, "--check") == 1
    assert run("load", "--landing", landing_dir, "--store", store.root) == 0
    assert run("audit-orders", *path_args, "--output", tmp_path / "stale") == 1
    assert sorted(pq.read_table(tmp_path / "stale")["order_id"].to_pylist()) == [1, 2]
    assert run("update-orders", *path_args, "--full-refresh") == 0
    fact_df = Store(spark, store.root).read("order_lines_fact")
    assert collect_sorted_tuples(fact_df, "order_id", "fee_total", "cogs") == [
        (1, 5, 0),
        (2, 0, 30),
    ]


def test_reference_tables_load_from_csv_with_strict_types(spark, messy_dir, tmp_path):
    reference_files = {
        "product_codes.csv": "code,kind,code_name,has_sizes,sort_order\nTS,type,Tee,true,1\nNV,colour,navy,,2",
        "warehouse_attributes.csv": "warehouse_id,cluster_name,warehouse_role,sort_order\none,Centre,returns,1",
    }
    raw = RawTables(
        spark, messy_dir, lists=write_landing_files(tmp_path, reference_files)
    )
    assert collect_sorted_tuples(raw["product_codes"]) == [
        ("NV", "colour", "navy", None, 2),
        ("TS", "type", "Tee", True, 1),
    ]
    with pytest.raises(Exception, match="warehouse_attributes.csv"):
        raw["warehouse_attributes"].collect()


def test_refresh_and_stock_stream_commands(spark, store, tmp_path):
    report_files = {
        "stock_reports/1/2026-01-02/stocks_on_warehouses.csv": "shop_sku,article,warehouse,valid\nA,A,North,2"
    }
    landing_dir = write_landing_files(tmp_path / "landing", report_files)
    data_dir = write_tables(tmp_path / "data")
    write_table(
        tmp_path / "feed" / "1.parquet",
        "stock_reports",
        [make_stock_report_row("2026-01-01", "A", 3)],
    )
    assert (
        run(
            "refresh",
            "--landing",
            landing_dir,
            "--data",
            data_dir,
            "--store",
            store.root,
        )
        == 0
    )
    assert run("follow-stock", "--feed", tmp_path / "feed", "--store", store.root) == 0
    reopened_store = Store(spark, store.root)
    assert collect_sorted_tuples(
        reopened_store.read("stock_levels_staged"), "sku", "units"
    ) == [("A", 2)]
    assert collect_sorted_tuples(
        reopened_store.read("stock_position"), "sku", "units_fit"
    ) == [("A", 3)]


def test_workbook_command_converts_valid_files_and_reports_failures(store, tmp_path):
    input_dir = write_landing_files(
        tmp_path / "in",
        {
            "1/2026-05/report.xlsx": make_workbook({2: [["Номер заказа"]]}),
            "2/2026-05/report.xlsx": "?",
        },
    )
    assert (
        run(
            "workbooks",
            f"{input_dir}/*/*/report.xlsx",
            "--csv-dir",
            tmp_path / "csv",
            "--store",
            store.root,
        )
        == 1
    )
    assert (
        tmp_path / "csv/1/2026-05/report/shipped.csv"
    ).read_text() == "REPORT_MONTH,APPENDIX,ORDER_ID\n"


def test_workbooks_with_same_path_suffix_do_not_collide(store, tmp_path):
    workbooks = {
        f"{shop}/1/2026-05/report.xlsx": make_workbook({2: [["Номер заказа"], [shop]]})
        for shop in ("a", "_b")
    }
    paths = [
        f"{write_landing_files(tmp_path / 'in', workbooks)}/{path}"
        for path in workbooks
    ]
    assert (
        run("workbooks", *paths, "--csv-dir", tmp_path / "csv", "--store", store.root)
        == 0
    )
    for shop in ("a", "_b"):
        csv_lines = (
            (tmp_path / f"csv/{shop}/1/2026-05/report/shipped.csv")
            .read_text()
            .splitlines()
        )
        assert csv_lines[1:] == [f"2026-05,shipped,{shop}"]


def test_query_command_passes_business_parameters(messy_dir, tmp_path):
    assert (
        run(
            "query",
            "source_freshness",
            "--data",
            messy_dir,
            "--now",
            "2030-01-01",
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert set(pq.read_table(tmp_path / "out")["status"].to_pylist()) == {"error"}
