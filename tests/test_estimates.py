"""Tests for the velocity and restock estimates, using sales histories small enough to verify by hand."""

from datetime import date

import pytest

from stallbook.forecasting.evidence import (
    SCENARIO_KEYS,
    sales_evidence,
    with_attributes,
)
from stallbook.forecasting.restock import build_restock_list, with_restock_rate
from stallbook.settings import Settings
from stallbook.storage.scratch import materialize
from tests.comparing import approx, collect_dicts

LAST_ORDER_DAY = "2026-09-04"
LAST_REPORT_DAY = "2026-09-15"
WEAK_PRIORS = {
    "velocity_prior_units": 2.0,
    "season_prior_units": 2.0,
    "kept_prior_units": 1.0,
}


@pytest.fixture
def estimate(spark):
    """Return a function that estimates rates per SKU from its in-stock (day, ordered, kept) rows and (type, size)."""

    def compute_estimates(sales, products, current_stock=None, **overrides):
        settings = Settings(**overrides)
        rows = [
            (sku, date.fromisoformat(day), True, *units)
            for sku in sales
            for day, *units in sales[sku]
        ]
        rows += [(sku, date(2026, 9, 16), False, 0, 0) for sku in sales]
        listed_days_df = spark.createDataFrame(
            rows, ["sku", "date_day", "is_in_stock", "units_ordered", "units_kept"]
        )
        daily_df = listed_days_df.selectExpr(
            "*",
            "0 AS units_in_flight",
            f"date_day <= '{LAST_ORDER_DAY}' AS is_demand_known",
            f"DATE '{LAST_REPORT_DAY}' AS latest_snapshot_date",
            f"DATE '{LAST_ORDER_DAY}' AS latest_demand_date",
        )
        product_rows = [
            (sku, code, size, code, "core") for sku, (code, size) in products.items()
        ]
        catalogue_df = spark.createDataFrame(
            product_rows,
            [
                "sku",
                "product_type_code",
                "size",
                "model_colour_code",
                "lifecycle_status",
            ],
        )
        evidence_df = materialize(
            with_attributes(sales_evidence(daily_df, settings), catalogue_df),
            "evidence",
        )
        calendar_df = (
            daily_df.where("is_in_stock")
            .dropDuplicates(["date_day"])
            .join(evidence_df.select(*SCENARIO_KEYS).distinct(), SCENARIO_KEYS[0])
        )
        rates_df = with_restock_rate(evidence_df, settings, calendar_df)
        if current_stock:
            stock_rows = [
                (sku, units, date(2026, 1, 1) if sales[sku] else None, 0)
                for sku, units in current_stock.items()
            ]
            stockouts_df = spark.createDataFrame(
                stock_rows,
                [
                    "sku",
                    "units_available_sod",
                    "first_stocked_date",
                    "stockout_days_90",
                ],
            )
            rates_df = build_restock_list(
                rates_df, stockouts_df, catalogue_df, settings
            )
        return {row["sku"]: row for row in collect_dicts(rates_df)}

    return compute_estimates


def assert_values(row, **expected):
    assert {name: row[name] for name in expected} == {
        name: approx(value) for name, value in expected.items()
    }


def test_rates_shrink_toward_prior(estimate):
    sales = {"A": [(LAST_ORDER_DAY, 3, 1)], "B": [(LAST_ORDER_DAY, 1, 1)]}
    estimates = estimate(
        sales, dict.fromkeys(sales, ("CAP", "ONE")), {"A": 0, "B": 5}, **WEAK_PRIORS
    )
    assert_values(
        estimates["A"],
        velocity_recent=2.5,
        velocity_basis="blended",
        kept_share=0.375,
        velocity_restock=2.5,
    )
    assert_values(
        estimates["B"],
        velocity_recent=1.5,
        velocity_basis="prior",
        kept_share=0.75,
        velocity_restock=1.5,
    )
    for row in estimates.values():
        assert_values(
            row,
            velocity_prior=2.0,
            own_share=0.5,
            season_basis="no_history",
            is_restock_candidate=True,
        )


def test_never_stocked_sku_uses_prior_and_is_not_a_restock_candidate(estimate):
    sales = {
        "new": [],
        "sold": [(LAST_ORDER_DAY, 3, 3)],
        "unreported": [(LAST_ORDER_DAY, 1, 1)],
    }
    estimates = estimate(
        sales,
        dict.fromkeys(sales, ("TS", "M")),
        {"new": 0, "sold": 4, "unreported": None},
        **WEAK_PRIORS,
    )
    assert_values(
        estimates["new"],
        velocity_recent=2.0,
        own_share=0.0,
        velocity_basis="prior",
        is_restock_candidate=False,
    )
    assert_values(
        estimates["sold"],
        velocity_recent=2.5,
        cover_days=1.6,
        is_restock_candidate=True,
    )
    assert_values(
        estimates["unreported"],
        velocity_recent=1.5,
        cover_days=None,
        is_restock_candidate=False,
    )


def test_observation_weights_decay_by_days_in_stock(estimate):
    estimates = estimate(
        {"A": [(LAST_ORDER_DAY, 0, 0), ("2025-09-04", 2, 2)]},
        {"A": ("CAP", "ONE")},
        half_life_days=1,
    )
    assert_values(estimates["A"], n_eff=1.0, t_eff=1.5, life_units=2)


def test_sizes_are_compared_within_their_colourway(estimate):
    sales = {
        "M": [(LAST_ORDER_DAY, 2, 2)],
        "XL": [(LAST_ORDER_DAY, 0, 0)],
        "lone XL": [(LAST_ORDER_DAY, 50, 50)],
    }
    estimates = estimate(
        sales,
        {"M": ("TS", "M"), "XL": ("TS", "XL"), "lone XL": ("HD", "XL")},
        index_prior_units=1.0,
    )
    assert_values(estimates["M"], size_ratio_to_m=1.0, size_index=4 / 3)
    assert_values(estimates["XL"], size_ratio_to_m=0.5, size_index=2 / 3)
    assert_values(estimates["lone XL"], size_ratio_to_m=0.5, size_index=1.0)


def test_seasonality_uses_same_window_of_previous_year(estimate):
    daily_sales = [
        (LAST_ORDER_DAY, 2, 2),
        ("2025-11-14", 9, 9),
        ("2025-12-01", 3, 3),
        ("2026-03-14", 1, 1),
        ("2026-03-15", 9, 9),
    ]
    estimates = estimate({"A": daily_sales}, {"A": ("CAP", "ONE")})
    assert_values(
        estimates["A"],
        season_days=2,
        season_units=4,
        restock_basis="blended",
        season_index=1.0,
    )


def test_demand_curve_rescales_historical_sales_to_current_level(estimate):
    sales = {
        "A": [(LAST_ORDER_DAY, 1, 1), ("2026-04-10", 2, 2)],
        "B": [("2026-04-10", 2, 2)],
    }
    priors = {
        "velocity_prior_units": 1.0,
        "season_prior_units": 2.0,
        "index_prior_units": 0.0,
    }
    estimates = estimate(
        sales, dict.fromkeys(sales, ("TS", "M")), half_life_days=1, **priors
    )
    for row in estimates.values():
        assert_values(
            row,
            curve_units=2.0,
            velocity_strength=1.0,
            coverage=1.0,
            velocity_now=1.0,
            velocity_restock=1.0,
        )


def test_rates_are_estimated_for_unlisted_sku_and_dormant_product_type(estimate):
    sales = {"unlisted": [(LAST_ORDER_DAY, 2, 2)], "dormant": [("2023-04-10", 2, 2)]}
    estimates = estimate(
        sales, {"dormant": ("CAP", "ONE")}, half_life_days=1, **WEAK_PRIORS
    )
    assert_values(
        estimates["unlisted"],
        velocity_strength=None,
        velocity_now=2.0,
        season_basis="no_history",
    )
    assert_values(
        estimates["dormant"],
        velocity_strength=1.0,
        velocity_now=2.0,
        coverage=0.0,
        season_index=1.0,
    )
