"""Tests for the business rules, using inputs small enough to verify by hand."""

import json
from datetime import date

import pytest

from stallbook.jobs.intake import REJECTED_COSTS, accept_cost_file
from stallbook.plans.models import Models
from stallbook.quality.checks import CheckFailed
from tests.builders import (
    cost,
    delivery,
    item,
    order,
    make_raw_df,
    make_stock_report_row,
    utc,
    write_tables,
)
from tests.comparing import collect_sorted_tuples

LOAD_METADATA = {
    "snapshot_date": "2026-01-01",
    "_loaded_at": utc("2026-01-01"),
    "_source_file": "list",
}
WAREHOUSE_TABLES = {
    "warehouses": [
        {"id": 1, "name": "North", **LOAD_METADATA},
        {"id": 2, "name": "Returns", **LOAD_METADATA},
    ],
    "warehouse_attributes": [{"warehouse_id": 2, "warehouse_role": "returns"}],
}


@pytest.fixture
def models_of(spark, tmp_path):
    return lambda **tables: Models.over(spark, write_tables(tmp_path, **tables))


def make_catalogue_tables(*skus):
    codes = [
        ("TS", "type", "T-shirt", True),
        ("CAP", "type", "Cap", False),
        ("NV", "colour", "navy", None),
    ]
    return {
        "offer_mappings": [
            {"offer": json.dumps({"offerId": sku}), **LOAD_METADATA} for sku in skus
        ],
        "product_codes": [
            dict(zip(("code", "kind", "code_name", "has_sizes"), code))
            for code in codes
        ],
    }


def test_cancellation_reason_follows_rule_precedence(models_of):
    cases = [
        (
            "stated_not_collected",
            False,
            {"substatus": "PICKUP_EXPIRED", "cancelrequested": "true"},
        ),
        ("stated_failure", False, {"substatus": "LOST", "cancelrequested": "true"}),
        (
            "payment_abandoned",
            False,
            {"substatus": "USER_NOT_PAID", "cancelrequested": "true"},
        ),
        (
            "buyer_request",
            False,
            {
                "substatus": "USER_REFUSED_PRODUCT",
                "cancelrequested": "True",
                "arrived": "2026-01-19",
            },
        ),
        (
            "stated_refusal",
            False,
            {"substatus": "USER_REFUSED_PRODUCT", "arrived": "2026-01-01"},
        ),
        ("no_evidence", False, {"substatus": "USER_REFUSED_PRODUCT"}),
        ("arrival_is_handover", True, {"kind": "DELIVERY", "arrived": "2026-01-01"}),
        (
            "within_storage_window",
            True,
            {"arrived": "2026-01-13", "updatedate": "2026-01-20T20:59:59Z"},
        ),
        (
            "after_storage_window",
            True,
            {"arrived": "2026-01-13", "updatedate": "2026-01-20T21:00:00Z"},
        ),
    ]
    rows = [delivery(n, **columns) for n, (*_, columns) in enumerate(cases)] + [
        delivery(99, "DELIVERED")
    ]
    reasons = collect_sorted_tuples(
        models_of(business_orders=rows).cancellation_reasons,
        "order_id",
        "reason_rule",
        "reason_is_inferred",
    )
    assert reasons == [
        (n, rule, is_inferred) for n, (rule, is_inferred, _) in enumerate(cases)
    ]


def test_margin_counts_delivered_units_but_all_fees(models_of):
    lines = [item("A", count=3, price=100, returned=1), item("B", price=50, rejected=1)]
    fact_df = models_of(
        orders_stats=[
            order(1, [item("gone")] * 3, loaded="2026-01-15"),
            order(1, lines, [("FEE", 10), ("NEW_FEE", 5)]),
        ],
        cogs_by_sku=[
            cost("A", "2025-01-01", None, "1"),
            cost("A", "2026-01-10", None, "10.0025", is_estimate="true"),
        ],
    ).order_lines_fact
    amount_columns = (
        "revenue",
        "fee_commission",
        "fee_total",
        "cogs_estimated",
        "contribution_margin",
    )
    assert collect_sorted_tuples(
        fact_df,
        "sku",
        "line_status",
        "loss_reason",
        *(f"string({name})" for name in amount_columns),
    ) == [
        ("A", "partially_delivered", None, "66.67", "6.67", "10.00", "20.01", "36.66"),
        (
            "B",
            "unredeemed",
            "refused_at_handover",
            "0.00",
            "3.33",
            "5.00",
            "0.00",
            "-5.00",
        ),
    ]


def test_report_classifies_kept_alternatives_and_counts_each_fee_once(models_of):
    large = "TS-L-NV-001"
    medium = "TS-M-NV-001"
    red = "TS-L-RD-001"
    cap = "CAP-NV-002"
    rejected_item = item(large, rejected=1, event_date=None)
    baskets = [
        [rejected_item, item(red), item(medium)],
        [rejected_item, item(red)],
        [rejected_item | {"count": 2}],
        [rejected_item, item(cap)],
        [rejected_item, item("unlisted")],
        [rejected_item],
    ]
    orders = [
        order(n, lines, [("FEE", 100 * len(lines))], day=f"2026-01-0{n}")
        for n, lines in enumerate(baskets, start=1)
    ]
    orders.append(
        order(7, [item(large, count=2, rejected=1, returned=1)], [("FEE", 100)])
    )
    report_df = models_of(
        orders_stats=orders, **make_catalogue_tables(large, medium, red, cap)
    ).sales_report_daily
    assert collect_sorted_tuples(
        report_df.where("units_lost > 0"),
        "day(event_date)",
        "outcome",
        "kept_instead",
        "fee_total",
    ) == [
        (1, "unredeemed", "other_size", 100),
        (2, "unredeemed", "other_colour", 100),
        (3, "unredeemed", "same_sku", 0),
        (4, "unredeemed", "other_item", 100),
        (5, "unredeemed", "other_item", 100),
        (6, "unredeemed", None, 100),
        (20, "returned", None, 0),
        (20, "unredeemed", None, 100),
    ]


def test_product_type_determines_sku_code_format(models_of):
    expected = [
        ("CAP-M-NV-006", "Cap", None, None, None),
        ("CAP-Rd-6", "Cap", "ONE", None, "CAP-RD-006"),
        ("SW-M-NV-015", None, None, None, None),
        ("TS-L-NV-001", "T-shirt", "L", "navy", "TS-NV-001"),
        ("TS-L-NV-001\n", "T-shirt", None, None, None),
        ("TS-L-NV-1000", "T-shirt", None, None, None),
        ("TS-NV-001", "T-shirt", None, None, None),
        ("TS-XXL-NV-001", "T-shirt", None, None, None),
        ("ts-xl-nv-01", "T-shirt", "XL", "navy", "TS-NV-001"),
    ]
    parsed_df = models_of(
        **make_catalogue_tables(*(sku for sku, *_ in expected))
    ).sku_code_attributes
    assert (
        collect_sorted_tuples(
            parsed_df, "sku", "product_type", "size", "colour_name", "model_colour_code"
        )
        == expected
    )


def test_inventory_zero_fills_unreported_skus_and_omits_days_without_reports(models_of):
    reports = [
        make_stock_report_row("2026-01-01", "A", 4, shop_sku="label"),
        make_stock_report_row("2026-01-01", "B", 0),
        make_stock_report_row("2026-01-02", "B", 7, warehouse="north"),
        make_stock_report_row("2026-01-04", "B", 2),
        make_stock_report_row("2026-01-04", "C", 5),
    ]
    inventory_df = models_of(
        stock_reports=reports, **WAREHOUSE_TABLES
    ).inventory_daily_fact
    stocked_day_exprs = ("day(last_stocked_date)", "day(next_stocked_date)")
    assert collect_sorted_tuples(
        inventory_df,
        "sku",
        "day(snapshot_date)",
        "reported_sku",
        "units_fit",
        *stocked_day_exprs,
    ) == [
        ("A", 1, "label", 4, 1, None),
        ("A", 2, None, 0, 1, None),
        ("A", 4, None, 0, 1, None),
        ("B", 1, "B", 0, None, 4),
        ("B", 2, None, 0, None, 4),
        ("B", 4, "B", 2, 4, None),
        ("C", 4, "C", 5, 4, None),
    ]


def test_stockout_requires_prior_stock_and_a_report(models_of):
    reports = [
        make_stock_report_row(f"2026-01-0{day}", "A", units)
        for day, units in {1: 0, 2: 3, 4: 0}.items()
    ]
    reports.append(make_stock_report_row("2026-01-04", "A", 9, warehouse="Returns"))
    orders = [
        order(1, [item("A", count=2)], day="2026-01-04"),
        order(2, [item("A")], day="2026-02-01"),
    ]
    daily_df = models_of(
        stock_reports=reports, orders_stats=orders, **WAREHOUSE_TABLES
    ).stock_sku_daily_fact
    columns = (
        "units_available_sod",
        "units_fit_at_returns_sod",
        "is_stockout_day",
        "units_ordered",
        "is_demand_known",
    )
    assert collect_sorted_tuples(daily_df, "day(date_day)", *columns) == [
        (2, 0, 0, False, 0, True),
        (3, 3, 0, False, 0, True),
        (4, None, None, None, 2, True),
        (5, 0, 9, True, 0, False),
    ]


def test_malformed_costs_are_quarantined_or_raise_in_strict_mode(spark, store):
    rows = [
        cost("dropped", "2025-01-01", None, "oops", loaded="2024-01-01"),
        cost("A", "2025-01-01", None, "1"),
        cost("A", "2025-01-01", "2025-06-30", "2"),
        cost("B", "2025-01-01", None, "1,5"),
        cost("C", "2025-01-01", None, "1", cost_print="-"),
    ]
    raw_df = make_raw_df(spark, "cogs_by_sku", rows)
    assert collect_sorted_tuples(
        accept_cost_file(store, raw_df), "sku", "valid_to", "unit_cost"
    ) == [("A", date(2025, 6, 30), 2)]
    assert collect_sorted_tuples(
        store.read(REJECTED_COSTS), "sku", "offending_column"
    ) == [("B", "unit_cost"), ("C", "cost_print")]
    with pytest.raises(CheckFailed, match="2 rows"):
        accept_cost_file(store, raw_df, strict=True)
