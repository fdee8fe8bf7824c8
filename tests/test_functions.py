"""Tests for the SQL expression helpers. The malformed inputs are synthetic."""

import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest

from stallbook.functions import dates, parsing, sql, statistics
from stallbook.functions.money import pro_rata
from tests.comparing import collect_dicts


def evaluate(spark, expression, inputs, schema="x string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row["y"]
        for row in collect_dicts(
            spark.createDataFrame(rows, schema).selectExpr(f"{expression} AS y")
        )
    ]


PARSER_CASES = {
    "decimal": (
        parsing.read_decimal("x"),
        {
            "3": 3,
            " -12.5 ": -12.5,
            "+.5": 0.5,
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
        },
        ["1,5", "1e3", "1 000", "NaN", "٣", "1" * 17],
    ),
    "count": (
        parsing.read_count("x"),
        {
            "4": 4,
            "4.0": 4,
            "2.5": 3,
            "-2.5": -3,
            "0.4": 0,
            " 7 ": 7,
            "007": 7,
            str(2**63 - 1): 2**63 - 1,
        },
        ["1e3", "1,5", "3 pcs", "4L", "1.2.3", str(2**63)],
    ),
    "flag": (
        parsing.parse_boolean("x"),
        {"true": True, " FALSE ": False, "tRuE": True},
        ["t", "yes", "1", "no"],
    ),
    "date": (
        parsing.parse_date("x"),
        {"2024-02-29": date(2024, 2, 29), " 2025-01-05 ": date(2025, 1, 5)},
        ["2025-02-29", "2025-1-5", "2025", "2025-01-05T10:00:00", "0000-01-01"],
    ),
    "dotted date": (
        parsing.parse_dotted_date("x"),
        {"05.01.2025": date(2025, 1, 5)},
        ["31.04.2025", "5.1.2025"],
    ),
    "instant": (
        parsing.parse_timestamp("x"),
        {
            "2025-01-05T01:00:00.25+03:00": datetime(2025, 1, 4, 22, 0, 0, 250_000),
            "2025-01-05T01:00:00Z": datetime(2025, 1, 5, 1),
        },
        ["2025-01-05T01:00:00", "2025-01-05", "2025-01-05T25:00:00Z"],
    ),
    "wall clock": (
        parsing.parse_timestamp_ntz("x"),
        {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30)},
        ["2025-03-09", "2025-03-09 02:30:00+03:00"],
    ),
    "json": (
        parsing.parse_json("x", "array<struct<a string>>"),
        {
            '[{"a": 1}, {"b": 2}]': [{"a": "1"}, {"a": None}],
            " [] ": [],
            '[{"a": 5}, 7]': [{"a": "5"}, None],
        },
        [
            '[{"a": 1}',
            '[{"a": 1}] x',
            '{"a": 1}',
            "[{'a': 1}]",
            "[{}]}",
            "[{}]]",
            '[{}],"x":1',
            "[{}],1",
            "[{}],1]",
        ],
    ),
    "json object": (
        parsing.parse_json("x", "struct<a string, b struct<c string>>"),
        {
            '{"a": "x", "b": 7}': {"a": "x", "b": None},
            '{"a": "x", "a": "y"}': {"a": "y", "b": None},
        },
        ['{"a": "x"}}', '{"a": NaN}', "[]"],
    ),
    "json number": (
        parsing.read_decimal(parsing.parse_json("x", "variant"), json=True),
        {
            "1234567890123456.78": Decimal("1234567890123456.78"),
            "1.0E2": 100,
            "1.5e9": 15 * 10**8,
            '" 2.5 "': 2.5,
        },
        ['"1.0E2"', '"1.5E9"', "true", "[1]", "1e30"],
    ),
    "folder date": (
        dates.folder_date("x"),
        {"a/2025-01-05/f.csv": date(2025, 1, 5)},
        ["2025-01-05", "2025-01-05/a/f"],
    ),
}


@pytest.mark.parametrize("session", ["spark", "awkward_spark"])
@pytest.mark.parametrize("reader", PARSER_CASES)
def test_parser_accepts_only_expected_format(request, reader, session):
    expression, valid_cases, invalid_inputs = PARSER_CASES[reader]
    expected = valid_cases | dict.fromkeys([*invalid_inputs, "", "-", "word", None])
    assert (
        dict(
            zip(
                expected,
                evaluate(request.getfixturevalue(session), expression, expected),
            )
        )
        == expected
    )


def test_json_numbers_preserve_precision_through_scientific_notation(spark):
    decimal_expr = parsing.read_decimal(
        parsing.parse_json("x", "variant"), 18, 4, json=True
    )
    assert evaluate(spark, decimal_expr, ["12345678.91", "0.0005"]) == [
        Decimal("12345678.91"),
        Decimal("0.0005"),
    ]


def test_decode_utf8_matches_python_decoder(spark):
    contents = [b"\xef\xbb\xbfa", b"", b"a\xff\xd0b\xe2\x82", "я".encode()]
    expected = [content.decode("utf-8-sig", "replace") for content in contents]
    assert evaluate(spark, parsing.decode_utf8("x"), contents, "x binary") == expected


def test_market_day_starts_at_moscow_midnight(awkward_spark):
    date_expr = dates.market_date(parsing.parse_timestamp("x"))
    timestamps = ["2026-01-07T20:59:59.999999Z", "2026-01-07T21:00:00Z"]
    assert evaluate(awkward_spark, date_expr, timestamps) == [
        date(2026, 1, 7),
        date(2026, 1, 8),
    ]


def test_seconds_between_floors_positive_and_negative_durations(spark):
    seconds_expr = dates.seconds_between(
        dates.market_midnight("DATE '2026-01-08'"), parsing.parse_timestamp("x")
    )
    assert evaluate(
        spark, seconds_expr, ["2026-01-07T20:59:59.5Z", "2026-01-07T21:00:00.5Z"]
    ) == [-1, 0]


def test_pro_rata_rounds_the_exact_share_once(spark):
    randint = random.Random(0).randint
    cases = [
        (randint(-(10**12), 10**12), randint(-9, 10**6), randint(10**6, 10**9))
        for _ in range(500)
    ]
    cases += [
        (1, 1, 2),
        (-1, 1, 2),
        (1, 10**15, 2 * 10**15 + 1),
        (10**18 - 1, 2, 3),
        (5, 3, -2),
    ]

    def reference_pro_rata(kopecks, weight, total_weight):
        share = Fraction(kopecks * weight, total_weight)
        return (
            Decimal(math.floor(abs(share) + Fraction(1, 2)) * (1 if share > 0 else -1))
            / 100
        )

    rows = [
        (Decimal(kopecks) / 100, weight, total_weight)
        for kopecks, weight, total_weight in cases
    ] + [
        (Decimal(5), 1, 0),
        (None, 1, 0),
    ]
    actual = evaluate(
        spark, pro_rata("a", "p", "w"), rows, "a decimal(18,2), p bigint, w bigint"
    )
    assert actual == [*(reference_pro_rata(*case) for case in cases), 0, None]


def test_surrogate_keys_distinguish_null_empty_and_shifted_values(spark):
    natural_keys = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("-", "a"),
        ("a", ""),
        ("1:a", ""),
        (None, None),
    ]
    assert len(
        set(
            evaluate(
                spark, sql.surrogate_key("a", "b"), natural_keys, "a string, b string"
            )
        )
        - {None}
    ) == len(natural_keys)


def test_string_literals_round_trip(spark):
    text = 'it\'s a \\ "test"\n${spark.master} {x} %'
    assert evaluate(spark, sql.literal(text), ["any"]) == [text]


def test_clamp_and_safe_divide_propagate_nulls(spark):
    assert evaluate(
        spark, sql.clamp("x", 0.5, 1.5), [0.1, 1.0, 9.0, None], "x double"
    ) == [0.5, 1.0, 1.5, None]
    assert evaluate(spark, sql.safe_divide("1", "x"), [4, 0, None], "x int") == [
        0.25,
        None,
        None,
    ]
    assert evaluate(
        spark, sql.safe_divide("1", "x", min_denominator=5), [4, 5], "x int"
    ) == [None, 0.2]


def test_log_gamma_matches_the_standard_library(spark):
    points = [0.01, 0.5, 1.0, 2.0, 7.3, 1000.0, 1e9]
    expected = [pytest.approx(math.lgamma(x), rel=1e-13, abs=1e-10) for x in points]
    assert evaluate(spark, statistics.log_gamma("x"), points, "x double") == expected


def test_gamma_quantiles_are_close_to_the_chi_square_table(spark):
    bounds_expr = f"array({statistics.gamma_quantile('2 * x', 'x', -1.96)}, {statistics.gamma_quantile('2 * x', 'x', 1.96)})"
    ten_dof_bounds, small_shape_bounds, invalid_shape_bounds = evaluate(
        spark, bounds_expr, [5.0, 0.1, -1.0], "x double"
    )
    assert ten_dof_bounds == pytest.approx([3.247, 20.483], rel=0.01)
    assert small_shape_bounds[0] == 0
    assert invalid_shape_bounds == [None, None]
