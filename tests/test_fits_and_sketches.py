"""Tests that fitted models and approximate results satisfy their documented invariants and error bounds."""

from collections import defaultdict
from datetime import date
from math import ceil, floor, lgamma, log

import numpy as np
import pandas as pd
import pytest

from stallbook.forecasting.prior_strength import fit_prior_units
from stallbook.forecasting.season_fit import fit_seasons
from stallbook.forecasting.unredeemed_risk import fit_risk
from stallbook.plans.sales import estimate_distinct_orders
from stallbook.queries import forecasting, orders
from stallbook.queries.plain_sql import build_standalone_query
from stallbook.storage.store import Store
from tests.comparing import connect_duckdb, collect_sorted_tuples


def query_duckdb(folder, query):
    return connect_duckdb(folder).sql(build_standalone_query(query)).df()


@pytest.mark.parametrize(("units", "expected"), [(50, (20, 1000.0)), (0, (0, None))])
def test_prior_strength_for_identical_skus(spark, units, expected):
    sku_sales_df = spark.range(20).selectExpr(
        "id AS sku",
        "string(NULL) AS product_type_code",
        "9 AS life_days",
        f"{units} AS life_units",
    )
    assert collect_sorted_tuples(
        fit_prior_units(sku_sales_df), "skus", "prior_units"
    ) == [expected]


def assert_seasonality_invariants(fit_pdf):
    assert np.isfinite(fit_pdf[["sku_effect", "month_effect"]]).all(axis=None)
    assert (fit_pdf[["sku_effect", "month_effect", "units"]] >= 0).all(axis=None)
    assert np.allclose(
        fit_pdf["fitted_units"],
        fit_pdf["sku_days"] * fit_pdf["sku_effect"] * fit_pdf["month_effect"],
    )
    for effect, group_cols in {
        "sku_effect": ["sku"],
        "month_effect": ["product_type_code", "month_start"],
    }.items():
        groups = fit_pdf.groupby(group_cols)
        units_sold = groups["units"].sum()
        assert (
            abs(groups["fitted_units"].sum() - units_sold)
            <= np.maximum(0.001 * units_sold, 0.01)
        ).all()
        assert (groups[effect].nunique() == 1).all()
    for _, group_pdf in fit_pdf.groupby("product_type_code"):
        assert np.average(
            group_pdf["sku_effect"], weights=group_pdf["sku_days"]
        ) == pytest.approx(1)
        assert group_pdf["units"].any() or (
            (group_pdf["sku_effect"] == 1).all() and not group_pdf["month_effect"].any()
        )


def test_season_fit_converges_on_sparse_skewed_and_disconnected_product_types(spark):
    rng, rows = np.random.default_rng(0), []
    for sku in range(400):
        months = sorted(rng.choice(12, size=rng.integers(1, 4), replace=False) + 1)
        units = rng.choice(
            [0] if sku % 80 == 0 else [-1, 0, 0, 1, 5, 5000], size=len(months)
        )
        monthly_sales = [
            (date(2026, month, 1), int(rng.integers(1, 31)), int(n))
            for month, n in zip(months, units)
        ]
        rows.append((str(sku), str(sku % 80), 1, monthly_sales))
    month_struct = "struct<month_start date, sku_days long, units long>"
    schema = f"sku string, product_type_code string, life_days int, months array<{month_struct}>"
    fit = fit_seasons(spark.createDataFrame(rows, schema))
    assert fit.iterations < 50
    assert_seasonality_invariants(fit.rows.toPandas())


def log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_risk_model_learns_region_effect_from_training_orders_only(spark):
    rng, num_orders = np.random.default_rng(0), 4000
    region = rng.integers(4, size=num_orders)
    prepaid = rng.random(num_orders) < 0.5
    probabilities = 1 / (1 + np.exp(2.0 * prepaid - 1.5 * (region == 0)))
    synthetic_orders = {
        "order_id": range(num_orders),
        "prepaid": prepaid,
        "delivery_region_id": region,
        "label": rng.random(num_orders) < probabilities,
    }

    def build_features(label_expr, train_size=3000):
        return spark.createDataFrame(pd.DataFrame(synthetic_orders)).selectExpr(
            "order_id",
            "delivery_region_id",
            "string(NULL) AS delivery_type",
            "'1/0' AS basket_size",
            "10 AS price_band",
            "IF(order_id = 3999, 'UNSEEN', string(prepaid)) AS payment_type",
            f"IF(order_id < {train_size}, 'train', 'test') AS data_split",
            f"{label_expr} AS is_unredeemed",
        )

    fit = fit_risk(build_features("label"))
    flipped_fit = fit_risk(build_features("label = (order_id < 3000)"))
    assert fit.test_loss < fit.baseline_test_loss - 0.02
    assert collect_sorted_tuples(fit.rows, "order_id", "risk") == collect_sorted_tuples(
        flipped_fit.rows, "order_id", "risk"
    )
    assert set(
        collect_sorted_tuples(
            fit_risk(build_features("label", train_size=0)).rows, "risk"
        )
    ) == {(0.5,)}


def test_approx_distinct_orders_are_within_tolerance_for_large_groups(spark):
    lines_df = spark.range(300_000).selectExpr(
        "id DIV 3 AS order_id",
        "string(id % 2) AS sku",
        "DATE '2026-01-01' AS delivered_date",
        "1 AS units_delivered",
        "false AS is_test_order",
    )
    assert (
        collect_sorted_tuples(estimate_distinct_orders(lines_df), "approx_orders")
        == [(pytest.approx(100_000, rel=0.03),)] * 6
    )


def test_wait_quantiles_are_observed_values_within_rank_error(awkward_spark, messy_dir):
    waits_query = """SELECT order_status_coarse, delivery_type, payment_type,
                      floor(epoch(order_updated_at - real_delivery_date::TIMESTAMP)) + 3 * 3600 AS wait
               FROM business_orders_staged
               WHERE order_status_coarse IN ('DELIVERED', 'CANCELLED')
               AND is_test_order IS NOT TRUE AND wait IS NOT NULL"""
    waits_by_group = defaultdict(list)
    for *group, wait in (
        connect_duckdb(messy_dir).sql(build_standalone_query(waits_query)).fetchall()
    ):
        waits_by_group[*group].append(wait)
    results = collect_sorted_tuples(
        orders.pickup_wait_quantiles_approx(awkward_spark, messy_dir)
    )
    assert {row[:3]: row[3] for row in results} == {
        group: len(waits) for group, waits in waits_by_group.items()
    }
    for row in results:
        waits = sorted(waits_by_group[row[:3]])
        for probability, quantile in zip((0.5, 0.9, 0.99), row[4:]):
            min_rank = floor((probability - 0.005) * len(waits))
            max_rank = ceil((probability + 0.005) * len(waits))
            assert quantile in waits[max(min_rank - 1, 0) : max_rank]


def test_season_fit_stores_iteration_count_and_error(spark, store, sample_dir):
    forecasting.sku_season_backfit(spark, sample_dir, store.root)
    [(iterations, error)] = collect_sorted_tuples(
        Store(spark, store.root).read(forecasting.SEASON_FIT_METRICS)
    )
    assert iterations >= 1 and 0 <= error < 1


def test_stored_log_loss_matches_returned_predictions(spark, store, sample_dir):
    scored_df = forecasting.unredeemed_risk_model(spark, sample_dir, store.root).where(
        "data_split = 'test'"
    )
    losses = [
        -log(risk if is_unredeemed else 1 - risk)
        for is_unredeemed, risk in collect_sorted_tuples(
            scored_df, "is_unredeemed", "risk"
        )
    ]
    [(stored_loss, _)] = collect_sorted_tuples(
        Store(spark, store.root).read(forecasting.RISK_MODEL_METRICS)
    )
    assert stored_loss == pytest.approx(np.mean(losses))
