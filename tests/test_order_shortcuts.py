"""Tests that optimizations for large order histories match the unoptimized implementations."""

from collections import Counter
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

from stallbook.functions.parsing import read_count, read_decimal
from stallbook.plans.deliveries import stage_deliveries
from stallbook.plans.models import Models
from stallbook.storage.restate import stage_upsert, stage_bulk_upsert
from tests.builders import cost, delivery, item, order, make_raw_df
from tests.comparing import collect_sorted_tuples


def test_bulk_upsert_matches_regular_upsert(spark, store):
    existing_rows = [(1, "a", "x"), (1, "a", "y"), (2, "a", "x"), (None, "b", "x")]
    store.commit(
        store.stage(
            "t",
            spark.createDataFrame(existing_rows, "k int, p string, old string"),
            "p",
        )
    )
    updates_df = spark.createDataFrame(
        [(9, 1, "b"), (9, 3, "c"), (9, None, "b")], "new int, k int, p string"
    )
    expected_df = store.preview_whole(stage_upsert(store, "t", updates_df, "k", "p"))
    store.commit(*stage_bulk_upsert(store, "t", updates_df, "k", "p"))
    assert store.read("t").dtypes == expected_df.dtypes
    assert Counter(store.read("t").collect()) == Counter(expected_df.collect())


def test_delivery_reasons_require_only_cancelled_order_routes(spark, messy_dir):
    raw_df = make_raw_df(
        spark, "business_orders", [delivery(1), delivery(2, status="DELIVERED")]
    )
    staged_df = stage_deliveries(raw_df, cancelled_routes_only=True)
    assert collect_sorted_tuples(staged_df, "order_id", "delivery_type") == [
        (1, "PICKUP"),
        (2, None),
    ]
    models = Models.over(spark, messy_dir)
    expected_df = models.explained_deliveries.select(models.delivery_reasons.columns)
    assert Counter(models.delivery_reasons.collect()) == Counter(expected_df.collect())


def test_quoted_and_unquoted_json_numbers_parse_consistently(spark):
    valid_cases = {
        "4": (4, 4),
        "-4": (-4, -4),
        "2.505": (Decimal("2.51"), 3),
        "-0.5": (Decimal("-0.5"), -1),
    }
    invalid_inputs = (
        "null",
        "true",
        "[1]",
        '{"a":1}',
        '""',
        '"1e3"',
        '"-"',
        "1e999",
        "-1e999",
        "9" * 20,
        "9" * 40,
    )
    expected = (
        valid_cases
        | {f'"{text}"': values for text, values in valid_cases.items()}
        | {"1e3": (1000, 1000)}
    )
    expected |= dict.fromkeys(invalid_inputs, (None, None))
    fields_df = spark.createDataFrame(
        [(text,) for text in expected], "text string"
    ).selectExpr("*", "parse_json(text) v")
    parsed_df = fields_df.selectExpr(
        "text", read_decimal("v", json=True), read_count("v", json=True)
    )
    assert {
        text: (amount, count) for text, amount, count in parsed_df.collect()
    } == expected
