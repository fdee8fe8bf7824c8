"""Tests that key range filtering matches a semi-join and skips most of a large history table."""

import random

import pytest

from stallbook.operators.key_ranges import MAX_RANGES, KeyRanges
from stallbook.storage.scratch import materialize
from tests.comparing import collect_sorted_tuples

INT64_BOUNDS = [-(2**63), 2**63 - 1]
RANDOM_KEYS = random.Random(0).sample(range(-9000, 9000), 300)


@pytest.mark.parametrize(
    "wanted", [[], [None], [7, 7, None], INT64_BOUNDS, RANDOM_KEYS]
)
def test_key_range_filter_matches_semi_join(spark, wanted):
    stored_keys = [*range(-9000, 9000, 3), 7, 7, *INT64_BOUNDS]
    key_ranges = KeyRanges(spark.createDataFrame(list(zip(wanted)), "k long"), "k")
    matched_df = key_ranges.rows_in(
        spark.createDataFrame(list(zip([*stored_keys, None])), "id long"), "id"
    )
    assert sorted(row.id for row in matched_df.collect()) == sorted(
        key for key in stored_keys if key in wanted
    )
    assert len(key_ranges.ranges) <= MAX_RANGES


def test_string_keys_are_matched_without_ranges(spark):
    df = spark.range(20).selectExpr("string(id) AS k")
    assert collect_sorted_tuples(
        KeyRanges(df.where("k IN ('10', '2')"), "k").rows_in(df)
    ) == [("10",), ("2",)]


def test_scanned_row_count_is_constant_as_history_grows_tenfold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def count_scanned_rows(num_files):
        num_rows = 1000 * num_files
        history_df = materialize(
            session.range(num_rows, numPartitions=num_files), "history"
        )
        key_ranges = KeyRanges(
            session.range(num_rows).where(f"id = 5 OR id >= {num_rows - 100}"), "id"
        )
        matched_df = key_ranges.rows_in(history_df)
        assert len(matched_df.collect()) == 101
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows(4) == count_scanned_rows(40) == 2000
