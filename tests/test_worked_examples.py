"""Tests that compare query results on small synthetic datasets with hand-calculated values."""

import json
import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from stallbook.queries import forecasting, orders, sales, staging, stock
from tests.builders import (
    card,
    cost,
    delivery,
    item,
    with_load_metadata,
    order,
    make_stock_report_row,
    write_tables,
)
from tests.comparing import approx, collect_sorted_tuples

SMALL, MEDIUM = "TS-S-NV-001", "TS-M-NV-001"
JANUARY = date(2026, 1, 1)
SHOP_TABLES = {
    "offer_mappings": [card(sku) for sku in (SMALL, MEDIUM)],
    "product_codes": [
        {
            "code": "TS",
            "kind": "type",
            "code_name": "Tee",
            "has_sizes": True,
            "sort_order": 1,
        }
    ],
    "warehouses": [with_load_metadata(id=1, name="North", snapshot_date="2026-01-01")],
}


def make_settlement_row(
    order_id,
    gross_amount,
    day="10.01.2026",
    month="2026-01",
    appendix="delivered",
    **columns,
):
    amounts = {
        "total_before_discount": str(gross_amount),
        "total_after_discount": str(gross_amount - 10),
        "delivered_date": day,
    }
    key = {
        "partner_order_id": order_id,
        "report_month": month,
        "appendix": appendix,
        "shop_sku": MEDIUM,
    }
    return with_load_metadata(**key, **amounts, **columns)


def make_subsidies_json(*subsidies):
    return json.dumps(
        [
            dict(zip(("operationType", "type", "amount"), subsidy))
            for subsidy in subsidies
        ]
    )


@pytest.fixture(scope="module")
def settlement_dir(tmp_path_factory):
    prices = {"BUYER": 1000, "MARKETPLACE": 200, "CASHBACK": 50}
    partially_delivered_item = item(count=3, rejected=1) | {
        "prices": [
            {"type": price_type, "total": total} for price_type, total in prices.items()
        ]
    }
    subsidies_json = make_subsidies_json(
        ("ACCRUAL", "SUBSIDY", 30),
        ("DEDUCTION", "SUBSIDY", 10.005),
        ("DEDUCTION", "DELIVERY", 4),
    )
    return write_tables(
        tmp_path_factory.mktemp("settlement"),
        orders_stats=[
            order(
                1,
                [partially_delivered_item],
                status="PARTIALLY_DELIVERED",
                subsidies=subsidies_json,
            ),
            order(2, [item(price=500)], day="2026-01-13"),
            order(3, [item(price=70)], day="2026-02-01"),
            order(
                5,
                [item()],
                status="PROCESSING",
                subsidies=make_subsidies_json(
                    (None, "CASHBACK", 2), ("ACCRUAL", "GIFT", 9)
                ),
            ),
        ],
        goods_realization=[
            make_settlement_row(1, 801),
            make_settlement_row(2, 449),
            make_settlement_row(3, 9, appendix="lost"),
            make_settlement_row(4, 70, month="2025-12"),
        ],
    )


def test_compares_four_revenue_formulas_with_settlement(spark, settlement_dir):
    # Two thirds of 1000, 50 and 200 are 666.67, 33.33 and 133.33; the coupons are 30 - 10.01.
    expected_revenues = (Decimal("666.67"), 700, Decimal("719.99"), 800)
    assert collect_sorted_tuples(
        sales.order_settlement_comparison(spark, settlement_dir)
    ) == [
        (
            1,
            "2026-01",
            date(2026, 1, 10),
            801,
            791,
            "PARTIALLY_DELIVERED",
            date(2026, 1, 10),
            *expected_revenues,
        ),
        (
            2,
            "2026-01",
            date(2026, 1, 10),
            449,
            439,
            "DELIVERED",
            date(2026, 1, 13),
            500,
            500,
            500,
            500,
        ),
        (3, None, None, None, None, "DELIVERED", date(2026, 2, 1), 70, 70, 70, 70),
        (4, "2025-12", date(2026, 1, 10), 70, 60, None, None, None, None, None, None),
    ]


def test_monthly_settlement_gap_per_revenue_formula(spark, settlement_dir):
    monthly_df = sales.revenue_formulas_monthly(spark, settlement_dir)
    summary_columns = (
        "year_month",
        "order_count",
        "orders_missing_in_settlement",
        "orders_missing_in_orders",
    )
    assert collect_sorted_tuples(
        monthly_df,
        *summary_columns,
        "settled_before",
        "gap_pct_buyer",
        "gap_pct_buyer_marketplace",
    ) == [
        ("2025-12", 1, 0, 1, 70, None, None),
        ("2026-01", 2, 0, 0, 1250, Decimal("-6.67"), 4),
        ("2026-02", 1, 1, 0, None, None, None),
    ]


def test_settlement_gaps_exclude_one_rouble_gap_and_break_ties_by_order_id(
    spark, settlement_dir
):
    gaps_df = sales.largest_settlement_gaps(spark, settlement_dir)
    assert collect_sorted_tuples(gaps_df, "gap_rank", "order_id", "gap") == [
        (1, 3, 70),
        (2, 4, -70),
        (3, 2, 51),
    ]


def test_delivery_lags(spark, settlement_dir):
    lags = collect_sorted_tuples(
        sales.delivery_date_lag_histogram(spark, settlement_dir)
    )
    assert lags == [("DELIVERED", 3, 1), ("PARTIALLY_DELIVERED", 0, 1)]


def test_subsidies_net_of_deductions(spark, settlement_dir):
    totals = collect_sorted_tuples(orders.order_subsidy_totals(spark, settlement_dir))
    assert totals == [
        (1, Decimal("19.99"), 0, -4),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
        (5, 0, 2, 0),
    ]


def test_cash_balance(spark, tmp_path):
    payments = [
        {
            "type": "PAYMENT",
            "total": 100,
            "paymentOrder": {"id": "p", "date": "2026-01-20"},
        },
        {"type": "PAYMENT", "total": 20},
        {"type": "REFUND", "total": 50},
        {"type": "BONUS", "total": 7},
    ]
    data_dir = write_tables(
        tmp_path, orders_stats=[order(1, payments=json.dumps(payments)), order(2)]
    )
    assert collect_sorted_tuples(orders.order_cash_balance(spark, data_dir)) == [
        (1, 4, 120, 50, 70, -30, date(2026, 1, 20))
    ]


def test_fee_parsing_handles_malformed_and_edge_case_json(spark, tmp_path):
    fee = '{"type":"FEE","actual":5}'
    payloads = [
        f"[{fee}]}}",
        f'[{fee}],"x":1',
        f"[{fee},7]",
        '[{"actual":1234567890123456.78},{"actual":"1.0E2"}]',
    ]
    data_dir = write_tables(
        tmp_path,
        orders_stats=[
            order(n, commissions=payload) for n, payload in enumerate(payloads)
        ],
    )
    assert collect_sorted_tuples(staging.order_fees_staged(spark, data_dir)) == [
        (2, 0, "FEE", 5),
        (2, 1, None, None),
        (3, 0, None, Decimal("1234567890123456.78")),
        (3, 1, None, None),
    ]


@pytest.fixture(scope="module")
def sales_dir(tmp_path_factory):
    fees = [("DELIVERY_TO_CUSTOMER", 30), ("RETURN_PROCESSING", 15), ("AGENCY", 5)]
    return write_tables(
        tmp_path_factory.mktemp("sales"),
        **SHOP_TABLES,
        orders_stats=[
            *(
                order(n, [item(count=2)], [("FEE", 100)], paymenttype="PREPAID")
                for n in (1, 2, 3)
            ),
            order(
                4,
                [item(SMALL, rejected=1)],
                fees,
                "CANCELLED_IN_DELIVERY",
                paymenttype="POSTPAID",
            ),
            order(
                5,
                [item(SMALL, returned=1)],
                [("FEE", 10)],
                "RETURNED",
                paymenttype="PREPAID",
            ),
            order(6, [item("unlisted", price=40)], paymenttype="PREPAID"),
            order(7, [item(rejected=1)], fees, "CANCELLED_IN_DELIVERY", fake="true"),
        ],
        business_orders=[delivery(4, arrived="2026-01-19")],
        cogs_by_sku=[cost(MEDIUM, "2025-01-01", None, "140", is_estimate="true")],
    )


def test_failed_delivery_costs(spark, sales_dir):
    assert collect_sorted_tuples(sales.failed_delivery_economics(spark, sales_dir)) == [
        ("payment_type", "POSTPAID", 1, 1, None, 50, 30, 15),
        ("payment_type", "PREPAID", 5, 0, 0, 0, 0, 0),
        ("region", None, 6, 1, 1 / 6, 50, 30, 15),
        ("warehouse", None, 6, 1, 1 / 6, 50, 30, 15),
    ]


def test_margin_by_product_model(spark, sales_dir):
    assert collect_sorted_tuples(sales.model_margin_ranking(spark, sales_dir)) == [
        (None, None, 1, 0, 40, 0, 0, 0, 40, 1, None, None, 2),
        ("TS-001", "TS-001", 6, 2, 3000, 360, 60, 840, 1800, 0.6, 1, 1 / 8, 1),
    ]


def test_loss_rates_use_same_denominator(spark, sales_dir):
    assert collect_sorted_tuples(sales.loss_reason_mix(spark, sales_dir)) == [
        (JANUARY, "TS", "returned", None, 1, 0, 0, 8, 1 / 8),
        (JANUARY, "TS", "unredeemed", "refused_at_handover", 1, 0, 1, 8, 1 / 8),
    ]


@pytest.fixture(scope="module")
def stock_dir(tmp_path_factory):
    """Write test data with both sizes in stock on January 1, size S out of stock on the 2nd and no report on the 3rd."""
    return write_tables(
        tmp_path_factory.mktemp("stock"),
        **SHOP_TABLES,
        stock_reports=[
            make_stock_report_row("2026-01-01", SMALL, 1),
            make_stock_report_row("2026-01-01", MEDIUM, 5),
            make_stock_report_row("2026-01-02", MEDIUM, 2, valid="5", reserved="3"),
            make_stock_report_row("2026-01-04", MEDIUM, 1),
        ],
        orders_stats=[
            order(1, [item(MEDIUM, 3), item(SMALL, 1)], day="2026-01-02"),
            order(2, [item(MEDIUM, 4)], day="2026-01-03"),
        ],
    )


def test_size_runs(spark, stock_dir):
    assert collect_sorted_tuples(
        stock.size_runs_daily(spark, stock_dir).drop("model_colour_code")
    ) == [
        (date(2026, 1, 2), 2, 2, 2, True, True, True),
        (date(2026, 1, 3), 2, 1, 2, False, False, True),
        (date(2026, 1, 4), 2, None, 2, None, None, True),
        (date(2026, 1, 5), 2, 1, 2, False, False, True),
    ]


def test_size_shares_with_and_without_stockouts(spark, stock_dir):
    shares = collect_sorted_tuples(stock.size_mix(spark, stock_dir))
    assert shares == [
        ("TS", "M", 1, 3, 7, 3 / 4, 7 / 8),
        ("TS", "S", 1, 1, 1, 1 / 4, 1 / 8),
    ]


def test_reservation_is_reported_on_order_date(spark, stock_dir):
    assert collect_sorted_tuples(stock.stock_report_day_offset(spark, stock_dir)) == [
        ("D+0", 1, 1, 1, 1, 1),
        ("D+1", 0, None, None, 0, None),
        ("D+2", 0, None, None, 0, None),
        ("D-1", 1, 1, 1, 1, 0),
        ("D-2", 0, None, None, 0, None),
        ("baseline", 0, None, None, None, None),
    ]


def test_order_lines_with_insufficient_stock(spark, stock_dir):
    assert collect_sorted_tuples(stock.stock_covers_demand(spark, stock_dir)) == [
        (0, 2, 2, 1, None, None),
        (1, 3, 1, 1 / 3, 0, 0),
    ]


def test_turnover_maps_warehouse_skus_to_product_types(spark, tmp_path):
    def make_turnover_row(sku, turnover, amount, stock_volume, sold_volume):
        metrics = dict(
            turnover=turnover,
            amount=amount,
            avg_sold_volume_on_stock=stock_volume,
            avg_sold_volume=sold_volume,
        )
        file_metadata = {"_source_file": "goods_turnover/1/2026-01-31/turnover.csv"}
        return (
            with_load_metadata(
                shop_sku=sku, macroregion_name="Centre", items_on_stock="2", **metrics
            )
            | file_metadata
        )

    rows = [
        make_turnover_row(SMALL, "9", "1.5", "30", "4"),
        make_turnover_row("label", "Нет продаж", "-", "10", "0"),
        make_turnover_row("?", "1", "2", "1", "0"),
    ]
    settlement_rows = [make_settlement_row(1, 1, warehouse_sku="label")]
    data_dir = write_tables(
        tmp_path, **SHOP_TABLES, goods_turnover=rows, goods_realization=settlement_rows
    )
    assert collect_sorted_tuples(stock.turnover_by_cluster(spark, data_dir)) == [
        (JANUARY, "Centre", None, 1, 0, 2, 2, None),
        (JANUARY, "Centre", "TS", 2, 1, 4, 1.5, 10),
    ]


@pytest.fixture(scope="module", params=[2, 5])
def steady_seller(request, tmp_path_factory):
    """Write 330 days of sales for an always-in-stock SKU: two units a day, then `request.param` a day for the last 60."""
    days = [str(date(2025, 3, 1) + timedelta(n)) for n in range(331)]
    order_rows = [
        order(n, [item(count=request.param if n > 270 else 2)], day=day)
        for n, day in enumerate(days)
        if n
    ]
    stock_rows = [make_stock_report_row(day, MEDIUM, 9) for day in days]
    data_dir = write_tables(
        tmp_path_factory.mktemp("steady"),
        **SHOP_TABLES,
        orders_stats=order_rows,
        stock_reports=stock_rows,
    )
    return data_dir, request.param


def test_restock_backtest_has_no_lookahead_bias(spark, steady_seller):
    data_dir, recent_daily_units = steady_seller
    # The forecast horizons of the last two cutoffs overlap the final 60-day period by 30 and 60 days.
    actual_units = [240 + (recent_daily_units - 2) * days for days in (0, 0, 30, 60)]
    backtest_rows = collect_sorted_tuples(
        forecasting.restock_rate_backtest(spark, data_dir)
    )
    assert [row[1:] for row in backtest_rows] == [
        ("TS", 1, 120, n, approx(240.0), approx(240 / n)) for n in actual_units
    ]


def test_every_parameter_pair_predicts_constant_rate(spark, steady_seller):
    data_dir, recent_daily_units = steady_seller
    # The forecast is 120 units at each of the five cutoffs; only the last can have a nonzero error.
    actual_units = 60 * recent_daily_units
    deviance = (
        2 * (actual_units * math.log(actual_units / 120) - (actual_units - 120)) / 5
    )
    error = (actual_units - 120) / 5
    expected = [
        (
            half_life_days,
            prior_units,
            5,
            pytest.approx(deviance, abs=1e-6),
            pytest.approx(error, abs=1e-6),
            (half_life_days, prior_units) == (30, 1),
        )
        for half_life_days in (30, 60, 120)
        for prior_units in (1, 3, 10)
    ]
    assert (
        collect_sorted_tuples(forecasting.velocity_parameter_search(spark, data_dir))
        == expected
    )
