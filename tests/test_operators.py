"""Tests for the generic operators, checked against brute-force implementations where available."""

import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from stallbook.operators.allocation import allocate
from stallbook.operators.bootstrap import bootstrap_sums
from stallbook.operators.joins import find_differences, fits_broadcast, join_lookup
from stallbook.operators.latest import get_latest_file_version, get_latest_per_key
from stallbook.operators.nested import unpivot_positive
from stallbook.operators.ranking import with_rank
from stallbook.operators.ratios import Ratio, rollup_ratios
from stallbook.operators.timeline import find_gaps_and_islands, fill_gaps
from stallbook.operators.versions import join_effective_version
from stallbook.storage.scratch import materialize
from tests.comparing import collect_sorted_tuples


def january(day):
    return day and date(2026, 1, day)


def test_latest_per_key_keeps_entire_row_and_groups_null_keys(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", 2, None),
        ("a", None, "undated"),
        (None, 1, "x"),
        (None, 3, "y"),
    ]
    latest_df = get_latest_per_key(
        spark.createDataFrame(rows, "k string, version int, value string"),
        ["k"],
        ["version"],
    )
    assert collect_sorted_tuples(latest_df) == [(None, 3, "y"), ("a", 2, None)]


def test_latest_file_version_breaks_ties_by_filename(spark):
    df = spark.createDataFrame(
        [("z", 1, 1), ("a", 2, 2), ("b", 2, 3), ("b", 2, 4)],
        "file string, at int, n int",
    )
    assert collect_sorted_tuples(get_latest_file_version(df, "file", "at"), "n") == [
        (3,),
        (4,),
    ]


def test_unpivot_emits_placeholder_row_when_no_value_is_positive(spark):
    df = spark.createDataFrame(
        [(1, 2, 0), (2, 0, None), (3, -1, 0), (4, 1, 5)], "id int, a int, b int"
    )
    unpivoted_df = unpivot_positive(df, {"A": "a", "B": "b"}, "kind", "n")
    assert collect_sorted_tuples(unpivoted_df) == [
        (1, "A", 2),
        (2, None, 0),
        (3, None, 0),
        (4, "A", 1),
        (4, "B", 5),
    ]


def test_allocations_sum_to_group_amount(spark):
    rng, rows, amounts = random.Random(0), [], {}
    for group in range(300):
        amounts[group] = Decimal(rng.randint(-9999, 9999)) / 100
        weights = [
            rng.choice([None, 0, 0, -5, 1, 333])
            for _ in range(rng.choice([1, 2, 3, 40]))
        ]
        rows += [
            (group, i, amounts[group], weight, rng.choice([None, 0, 1, 2]))
            for i, weight in enumerate(weights)
        ]
    df = spark.createDataFrame(
        rows, "g int, i int, amount decimal(18,2), weight int, units int"
    )
    sums = defaultdict(Decimal)
    anchor_counts = Counter()
    allocated_df = allocate(df, "g", {"part": "amount"}, "weight", "units", "i")
    for group, allocation, is_anchor in collect_sorted_tuples(
        allocated_df, "g", "part", "is_anchor"
    ):
        sums[group] += allocation
        anchor_counts[group] += is_anchor
    assert sums == amounts
    assert set(anchor_counts.values()) == {1}


def test_remainder_is_allocated_to_first_row_with_max_weight(spark):
    df = spark.range(3).selectExpr(
        "0 AS g",
        "id",
        "CAST(1 AS DECIMAL(18, 2)) AS amount",
        "0 AS price",
        "1 AS units",
    )
    allocations = collect_sorted_tuples(
        allocate(df, "g", {"part": "amount"}, "price", "units", "id"),
        "id",
        "string(part)",
    )
    assert allocations == [(0, "0.34"), (1, "0.33"), (2, "0.33")]


@pytest.mark.parametrize(
    ("session", "is_broadcast"), [("spark", True), ("awkward_spark", False)]
)
def test_broadcast_and_salted_lookup_joins_return_same_rows(
    request, session, is_broadcast
):
    spark = request.getfixturevalue(session)
    keys = ["hot"] * 200 + ["cold", "unknown", None]
    names = {"hot": "H", "cold": "C", "unused": "U", None: "N"}
    lookup_df = materialize(
        spark.createDataFrame(list(names.items()), "k string, name string"), "lookup"
    )
    joined_df = join_lookup(
        spark.createDataFrame(list(enumerate(keys)), "id int, k string"),
        lookup_df,
        ["k"],
        "id",
    )
    assert fits_broadcast(lookup_df) == is_broadcast
    assert collect_sorted_tuples(joined_df) == [
        (i, key, names.get(key)) for i, key in enumerate(keys)
    ]


def test_broadcast_decision_uses_uncompressed_lookup_size(spark):
    def get_join_plan(lookup_df):
        joined_df = join_lookup(
            spark.range(10**9).selectExpr("id", "id % 3 AS k"), lookup_df, ["k"], "id"
        )
        return joined_df._jdf.queryExecution().executedPlan().toString()

    compressible_df = materialize(
        spark.range(20_000).selectExpr("id AS k", "repeat('x', 5000) AS text"), "wide"
    )
    assert "BroadcastExchange" not in get_join_plan(compressible_df)
    assert "hashpartitioning" not in get_join_plan(
        spark.range(5 * 10**6).selectExpr("id % 3 AS k").groupBy("k").count()
    )


def test_salting_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts_df = session.range(8000).selectExpr("id", "id % 1 AS k")
    lookup_df = session.range(5).selectExpr("id AS k", "-id AS v")
    partition_sizes = Counter(
        collect_sorted_tuples(
            join_lookup(facts_df, lookup_df, ["k"], "id"), "spark_partition_id()", "v"
        )
    )
    assert max(partition_sizes.values()) < 8000 / 3


def test_joins_latest_effective_version_without_duplicating_facts(spark):
    rng = random.Random(0)
    intervals = [
        (key, start, rng.choice([None, start - 1, start, start + 3, start + 9]))
        for key in range(30)
        for start in rng.sample(range(2, 20), key % 6)
    ]
    versions = [
        (key, january(start), january(end), start) for key, start, end in intervals
    ]
    facts = [(key, day) for key in (None, *range(30)) for day in (None, *range(1, 32))]

    def build_expected_row(key, day):
        starts = [
            start
            for version_key, start, end in intervals
            if version_key == key and day and start <= day <= (end or day)
        ]
        return key, day, max(starts, default=None), len(starts)

    joined_df = join_effective_version(
        spark.createDataFrame(
            [(key, january(day)) for key, day in facts], "k int, d date"
        ),
        spark.createDataFrame(versions, "k int, valid_from date, valid_to date, v int"),
        key="k",
        day="d",
        spread_by="d",
    )
    assert collect_sorted_tuples(
        joined_df, "k", "day(d)", "v", "versions_in_force"
    ) == [build_expected_row(*fact) for fact in facts]


def test_find_differences_reports_mismatches_from_both_sides(spark):
    expected_df = spark.createDataFrame(
        [(None, 1), (1, None), (2, 2), (3, None)], "k int, v int"
    )
    actual_df = spark.createDataFrame(
        [(None, 1), (1, None), (2, None), (4, None)], "k int, v bigint"
    )
    assert collect_sorted_tuples(
        find_differences(expected_df, actual_df, ["k"]), "k"
    ) == [(2,), (3,), (4,)]


def test_gaps_are_filled_from_the_first_step_of_each_key(spark):
    df = spark.createDataFrame(
        [("a", 1, 5, "x"), ("a", 3, 6, "y"), ("b", 4, 7, "z")],
        "k string, s int, n int, c string",
    )
    assert collect_sorted_tuples(fill_gaps(df, ["k"], "s", "4", {"n": "0"})) == [
        ("a", 1, 5, "x", True),
        ("a", 2, 0, "x", False),
        ("a", 3, 6, "y", True),
        ("a", 4, 0, "y", False),
        ("b", 4, 7, "z", True),
    ]


def test_gaps_and_islands_alternate(spark):
    dates_df = spark.createDataFrame(
        [(january(day),) for day in (1, 2, 5, 7)], "d date"
    )
    runs = collect_sorted_tuples(
        find_gaps_and_islands(dates_df, "d", n="count(*)"),
        "day(run_start)",
        "run_days",
        "is_missing",
        "n",
    )
    assert runs == [
        (1, 2, False, 2),
        (3, 2, True, None),
        (5, 1, False, 1),
        (6, 1, True, None),
        (7, 1, False, 1),
    ]


def test_rank_is_one_plus_count_of_strictly_greater_rows(spark):
    rng = random.Random(0)
    values = [rng.choice([0, rng.randint(-500, 500)]) for _ in range(1000)]
    ranked_df = with_rank(
        spark.createDataFrame(list(enumerate(values)), "id int, v int"),
        "v",
        "r",
        "id",
        bands=7,
    )
    assert collect_sorted_tuples(ranked_df, "id", "r") == [
        (i, 1 + sum(other > v for other in values)) for i, v in enumerate(values)
    ]


def test_rollup_subtotals_use_ratio_of_sums(spark):
    df = spark.createDataFrame(
        [("a", 1, 1), (None, 0, 9)], "k string, lost int, units int"
    )
    rates_df = rollup_ratios(df, ["k"], {"rate": Ratio("lost", "units")})
    assert collect_sorted_tuples(rates_df) == [
        (None, 0, 0.1),
        (None, 1, 0.0),
        ("a", 1, 1.0),
    ]


def test_blockwise_bootstrap_matches_exact_multinomial_bootstrap(spark):
    df = spark.range(30).selectExpr(
        "string(id) AS k", "1D AS one", "double(id * id) AS x"
    )
    result, repartitioned_result = (
        collect_sorted_tuples(
            bootstrap_sums(input_df, "k", ["one", "x"], 4000, block_rows=2)
        )
        for input_df in (df, df.repartition(3))
    )
    _, sample_sizes, sums = np.transpose(result)
    squares = np.arange(30) ** 2
    assert result == repartitioned_result
    assert set(sample_sizes) == {30}
    assert sums.mean() == pytest.approx(squares.sum(), rel=0.01)
    assert sums.var() == pytest.approx(30 * squares.var(), rel=0.1)
