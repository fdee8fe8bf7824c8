"""Tests that the data quality checks detect violations, including in deliberately corrupted tables."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from stallbook.jobs.build import MODELS
from stallbook.jobs.publish import publish, run_checks
from stallbook.plans.models import Models
from stallbook.quality import checks
from stallbook.quality.suite import build_full_suite
from stallbook.queries.quality import catalogue_shrink_check
from stallbook.settings import Settings
from tests.builders import utc, write_tables
from tests.comparing import collect_sorted_tuples


def test_each_check_type_counts_failing_rows(spark, store):
    rows = [(1, "a", 5), (1, "a", 5), (2, "b", 0), (3, None, None), (None, "z", 11)]
    tables = {
        "child": spark.createDataFrame(rows, "id int, code string, n int").withColumn(
            "day", F.lit(date(2026, 1, 1))
        ),
        "parent": spark.createDataFrame([("a",), ("a",), (None,)], "code string"),
    }
    expected = {
        checks.not_null("id"): (1, "error"),
        checks.not_null("code").where("id < 3"): (0, "pass"),
        checks.min_fill_rate("n", 80): (1, "pass"),
        checks.min_fill_rate("code", 81).warn(): (1, "warn"),
        checks.accepted_values("code", "ab"): (1, "error"),
        checks.in_range("n", 0, 10): (1, "error"),
        checks.in_range("n", 0, inclusive=False).named("n_positive"): (1, "error"),
        checks.rule("small", "n < 5"): (3, "error"),
        checks.unique("id", "code"): (2, "error"),
        checks.foreign_key("code", "parent"): (2, "error"),
        checks.same_row_count("parent"): (2, "error"),
        checks.max_age("day", date(2026, 1, 3), 2): (0, "pass"),
        checks.max_age("day", date(2026, 1, 4), 2).named("too_old"): (1, "error"),
    }
    results = run_checks(store, tables, {"child": list(expected)}, "findings")
    assert [(result.failing_rows, result.status) for result in results] == list(
        expected.values()
    )
    assert {result.checked_rows for result in results} == {5}
    assert checks.count_failures("child", list(expected), tables) == results
    [(detail,)] = collect_sorted_tuples(
        store.read("findings").where("check_name = 'id_filled'"), "detail"
    )
    assert json.loads(detail) == {"code": "z", "n": 11, "day": "2026-01-01"}


def test_every_model_has_uniquely_named_checks_that_depend_only_on_earlier_models():
    suite = build_full_suite(Settings())
    model_names = [model.name for model in MODELS]
    for index, model in enumerate(MODELS):
        model_checks = suite[model.name]
        assert len({check.name for check in model_checks}) == len(model_checks) > 0
        assert {name for check in model_checks for name in check.needs}.isdisjoint(
            model_names[index:]
        )
        assert set(model.parents) <= set(model_names[:index])


@pytest.fixture(scope="module")
def sound(spark, messy_dir):
    materialized_models = "lines_with_reasons order_lines_fact valued_lines sales_daily_fact sales_report_daily stock_daily".split()
    return Models.over(spark, messy_dir, reused=materialized_models)


@pytest.mark.parametrize(
    ("model", "tamper", "check"),
    [
        (
            "order_fee_allocation",
            lambda df: df.where("line_index != 1"),
            "fees_add_up_per_order",
        ),
        (
            "order_lines_fact",
            lambda df: df.withColumn("line_index", F.lit(0)),
            "order_id_line_index_unique",
        ),
        ("order_lines_fact", lambda df: df.where("sku IS NOT NULL"), "as_many_rows_as"),
        (
            "sales_daily_fact",
            lambda df: df.fillna(0, ["bid_fee"]),
            "equals_order_lines",
        ),
        (
            "sales_report_daily",
            lambda df: df.where("outcome != 'returned'"),
            "losses_equal_order_lines",
        ),
        (
            "sales_report_daily",
            lambda df: df.withColumn("cogs", F.lit(0)),
            "sales_equal_daily_fact",
        ),
        (
            "inventory_daily_fact",
            lambda df: df.where("is_reported"),
            "dense_and_complete",
        ),
        (
            "inventory_daily_fact",
            lambda df: df.withColumn("units_defect", F.lit(0)),
            "dense_and_complete",
        ),
        (
            "calendar_dimension",
            lambda df: df.where("NOT is_month_end"),
            "every_day_once",
        ),
    ],
)
def test_invalid_model_is_not_published(store, sound, model, tamper, check):
    original_df = sound[model]
    sound.use(model, tamper(original_df))
    try:
        with pytest.raises(checks.CheckFailed, match=check):
            publish(store, sound, model)
    finally:
        sound.use(model, original_df)
    assert model not in store


def test_catalogue_check_fails_only_when_latest_snapshot_shrinks(spark, tmp_path):
    def write_catalogue(name, snapshot_sizes):
        load_metadata = {"_loaded_at": utc("2026-01-09"), "_source_file": "cards"}
        offers = [
            {
                "snapshot_date": f"2026-01-0{day}",
                "offer": json.dumps({"offerId": str(sku)}),
                **load_metadata,
            }
            for day, size in enumerate(snapshot_sizes, start=1)
            for sku in range(size)
        ]
        return write_tables(tmp_path / name, offer_mappings=offers)

    recovered_df = catalogue_shrink_check(
        spark, write_catalogue("recovered", [10, 2, 8]), strict=True
    )
    assert collect_sorted_tuples(recovered_df.where("is_shrunk"), "n_sku") == [(2,)]
    with pytest.raises(checks.CheckFailed, match="7 SKUs, down from 10"):
        catalogue_shrink_check(spark, write_catalogue("broken", [10, 7]), strict=True)
