"""Tests that physical plans keep the properties needed to scale to large inputs."""

import re
from collections import Counter
from math import ceil

import pytest

from stallbook.forecasting.backtest import VELOCITY_CUTOFFS, get_history_as_of_cutoffs
from stallbook.forecasting.evidence import sales_evidence
from stallbook.functions.parsing import read_count, read_decimal
from stallbook.operators import partitions
from stallbook.plans.models import Models
from stallbook.quality.checks import find_check_failures
from stallbook.quality.suite import build_full_suite
from stallbook.queries.registry import QUERIES
from tests.builders import make_stock_report_row, write_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "model", ["order_lines_staged", "order_line_outcomes", "order_fee_allocation"]
)
def test_per_order_models_shuffle_once_after_map_side_limit(
    spark, sample_dir, plan_of, model
):
    operators = extract_operators(plan_of(Models.over(spark, sample_dir)[model]))
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_order_feed_join_reuses_existing_partitioning(
    awkward_spark, sample_dir, plan_of
):
    assert (
        extract_operators(
            plan_of(Models.over(awkward_spark, sample_dir).order_line_loss_reasons)
        ).count("Exchange")
        == 2
    )


@pytest.mark.parametrize(
    ("query", "documents"),
    [
        ("order_line_events_staged", 1),
        ("sku_demand_daily", 1),
        ("offers_staged", 2),
        ("loss_events", 3),
        ("loss_reason_gaps", 2),
    ],
)
def test_each_needed_json_column_is_parsed_once(
    spark, sample_dir, plan_of, query, documents
):
    assert plan_of(QUERIES[query](spark, sample_dir)).count("parseJson") == documents


def test_scans_prune_columns_and_push_down_filters(spark, sample_dir, plan_of):
    read_schemas = " ".join(
        re.findall(
            "ReadSchema: .*", plan_of(QUERIES["loss_reason_gaps"](spark, sample_dir))
        )
    )
    assert not re.search("notes|commissions|payments|subsidies", read_schemas)
    assert "EqualTo(appendix,delivered)" in plan_of(
        QUERIES["revenue_settlement_check"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    "model",
    [
        "sales_report_daily",
        "product_dimension",
        "warehouse_dimension",
        "settlement_comparison",
    ],
)
def test_unbounded_inputs_are_not_force_broadcast(
    awkward_spark, sample_dir, plan_of, model
):
    operators = extract_operators(
        plan_of(Models.over(awkward_spark, sample_dir)[model])
    )
    assert not {"BroadcastExchange", "CartesianProduct"} & set(operators)


@pytest.mark.parametrize("model", ["inventory_daily_fact", "restock_report"])
def test_calendars_and_totals_avoid_nested_loop_joins(
    awkward_spark, messy_dir, plan_of, model
):
    operators = extract_operators(plan_of(Models.over(awkward_spark, messy_dir)[model]))
    assert not {"BroadcastNestedLoopJoin", "CartesianProduct"} & set(operators)


def test_daily_orders_are_not_broadcast_even_when_files_are_small(
    spark, sample_dir, plan_of
):
    assert "BroadcastExchange" not in extract_operators(
        plan_of(QUERIES["stock_report_day_offset"](spark, sample_dir))
    )


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 5000)


@pytest.mark.parametrize(
    "query", ["stock_levels_staged", "stock_report_coverage", "warehouse_dimension"]
)
def test_stock_levels_are_sorted_only_in_partitions_sized_by_row_count(
    spark, sample_dir, plan_of, small_tasks, query
):
    models = Models.over(spark, sample_dir)
    num_partitions = ceil(models["stock_reports"].count() / partitions.ROWS_PER_TASK)
    plan = plan_of(
        models[query] if hasattr(Models, query) else QUERIES[query](spark, sample_dir)
    )
    assert re.search(
        rf"hashpartitioning\(reported_sku#\d+, {num_partitions}\), REPARTITION_BY_NUM",
        plan,
    )
    assert not re.search(r"reported_sku.*row_number\(\), 1, Partial", plan)


def extract_shuffles(plan):
    """Return the keys of each hash shuffle and whether its partition count is set explicitly."""
    matches = re.findall(r"Arguments: hashpartitioning\((.*), \d+\), (\w+)", plan)
    return [
        (re.sub(r"#\d+L?", "", keys), origin == "REPARTITION_BY_NUM")
        for keys, origin in matches
    ]


def test_dense_inventory_colocates_adjacent_days(
    spark, sample_dir, plan_of, small_tasks
):
    shuffles = extract_shuffles(
        plan_of(Models.over(spark, sample_dir).inventory_daily_fact)
    )
    assert {shuffle for shuffle in shuffles if "sku" in shuffle[0]} == {
        ("reported_sku", True),
        ("sku, warehouse_name, _block", True),
        ("sku, warehouse_id", True),
    }


def test_stock_history_has_no_shuffle_after_colourway_repartition(
    awkward_spark, sample_dir, plan_of, small_tasks
):
    shuffles = extract_shuffles(
        plan_of(Models.over(awkward_spark, sample_dir).stock_history_report)
    )
    assert (shuffles[0], shuffles[-1]) == (("sku", True), ("_colourway", True))


def test_daily_rows_are_exploded_per_cutoff_after_shuffle_and_sort(
    spark, sample_dir, plan_of, small_tasks
):
    models = Models.over(spark, sample_dir)
    operators = extract_operators(
        plan_of(
            sales_evidence(
                get_history_as_of_cutoffs(models.listed_days, VELOCITY_CUTOFFS),
                models.settings,
            )
        )
    )
    relevant_operators = [
        op for op in operators if op in ("Exchange", "Sort", "Generate")
    ]
    assert relevant_operators == [
        "Exchange",
        "Sort",
        "Generate",
        "Generate",
        "Generate",
    ]


def test_daily_stock_uniqueness_checks_prefilter_keys_before_shuffle(
    spark, messy_dir, plan_of
):
    daily_models = (
        "stock_levels_staged",
        "stock_daily",
        "inventory_daily_fact",
        "stock_sku_daily_fact",
    )
    models = Models.over(spark, messy_dir, reused=daily_models)
    for model in daily_models:
        (check,) = (
            check
            for check in build_full_suite(models.settings)[model]
            if check.name.endswith("_unique")
        )
        operators = extract_operators(
            plan_of(find_check_failures(check, models[model], models))
        )
        assert "BroadcastHashJoin" in operators[: operators.index("Exchange")]


@pytest.mark.parametrize(("reader", "spellings"), [(read_decimal, 2), (read_count, 3)])
def test_json_number_is_cast_to_string_once_per_attempted_format(
    spark, plan_of, reader, spellings
):
    fields_df = spark.range(3).selectExpr(
        "explode(array(parse_json(string(id)))) AS field"
    )
    numbers_df = fields_df.selectExpr(f"{reader('field', json=True)} AS number")
    assert (
        len(re.findall(r"cast\(field#\d+ as string\)", plan_of(numbers_df)))
        == spellings
    )
    assert [row.number for row in numbers_df.collect()] == [0, 1, 2]


@pytest.mark.parametrize(
    ("stored", "views"),
    [
        ("lines_with_reasons", ["order_line_outcomes", "order_fee_allocation"]),
        ("offers", ["last_cards", "listed_skus"]),
    ],
)
def test_materialized_models_are_not_recomputed(
    spark, messy_dir, plan_of, stored, views
):
    models = Models.over(spark, messy_dir, reused=[stored])
    baseline_models = Models.over(spark, messy_dir)
    for view in views:
        assert "parseJson" not in plan_of(models[view])
        assert models[view].dtypes == baseline_models[view].dtypes
        assert Counter(models[view].collect()) == Counter(
            baseline_models[view].collect()
        )


def test_stock_report_scan_uses_small_splits_regardless_of_session_config(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    original_conf = session.conf.getAll
    files = [
        tmp_path / "stock_reports.parquet" / f"{day}.parquet" for day in range(1, 7)
    ]
    for day, path in enumerate(files, start=1):
        write_table(
            path, "stock_reports", [make_stock_report_row(f"2026-01-0{day}", "A", day)]
        )
    monkeypatch.setattr(
        partitions, "BYTES_PER_SCAN_TASK", max(path.stat().st_size for path in files)
    )
    reports_df = Models.over(session, str(tmp_path))["stock_reports"]
    partition_ids = dict(
        reports_df.selectExpr("valid", "spark_partition_id()").collect()
    )
    assert (
        sorted(partition_ids) == list("123456")
        and len(set(partition_ids.values())) == 6
    )
    assert reports_df.sparkSession is session and session.conf.getAll == original_conf


def test_report_spans_avoid_sorting_stock_levels_by_warehouse(
    awkward_spark, sample_dir, plan_of, small_tasks
):
    shuffle_keys = [
        keys
        for keys, _ in extract_shuffles(
            plan_of(Models.over(awkward_spark, sample_dir).warehouse_dimension)
        )
    ]
    assert shuffle_keys[shuffle_keys.index("reported_sku") + 1] == "warehouse_name"


def test_daily_rows_are_aggregated_before_exploding_per_half_life(
    spark, messy_dir, plan_of
):
    models = Models.over(spark, messy_dir)
    combined_df = sales_evidence(models.listed_days, models.settings, [30, 120]).drop(
        "months"
    )
    operators = extract_operators(plan_of(combined_df))
    assert operators.index("HashAggregate") < operators.index("Generate")
    for half_life in (30, 120):
        single_half_life_df = sales_evidence(
            models.listed_days, models.settings, [half_life]
        )
        actual, expected = (
            {
                (row.sku, name): row[name]
                for row in df.collect()
                for name in combined_df.columns
                if "_eff" in name
            }
            for df in (
                combined_df.where(f"half_life_days = {half_life}"),
                single_half_life_df,
            )
        )
        assert actual and actual == pytest.approx(expected, rel=1e-12)
