"""Data quality checks for each model.

Checks from `build_publication_checks` run whenever a model is published. Their errors, like those of the checks from
`build_row_rules`, indicate a bug in the code regardless of the input. The remaining checks define expectations for
the source exports. A full build runs all checks.
"""

from stallbook.functions.dates import market_date
from stallbook.plans import (
    catalogue,
    costs,
    deliveries,
    lines,
    report_files,
    settlement,
    stock,
)
from stallbook.plans.sku_days import DEMAND_UNITS, START_OF_DAY_UNITS
from stallbook.quality import audits, reconciliation
from stallbook.quality.checks import (
    Check,
    accepted_values,
    returns_no_rows,
    foreign_key,
    in_range,
    min_fill_rate,
    not_null,
    max_age,
    rule,
    same_row_count,
    unique,
)
from stallbook.quality.promises import build_row_rules
from stallbook.settings import Settings

Suite = dict[str, list[Check]]

# Accepted values for marketplace codes and for the labels assigned by the models.
ORDER_STATUSES = (
    *lines.IN_FLIGHT_STATUSES,
    *lines.HANDED_OVER_STATUSES,
    *lines.NEVER_SHIPPED_STATUSES,
    lines.UNREDEEMED_STATUS,
)
PAYMENT_TYPES = ("PREPAID", "POSTPAID")
COST_BASES = ("batch_actual", "supply_allocated", "plan_2024")
WAREHOUSE_ROLES = ("fulfillment", "oversized", "returns")
LINE_STATUSES = (
    "cancelled",
    "in_flight",
    "returned",
    "unredeemed",
    "partially_delivered",
    "delivered",
)
CANCELLATION_REASONS = (
    "not_collected",
    "delivery_failed",
    "not_paid",
    "cancelled_by_buyer",
    "refused_at_handover",
    "unknown",
)
LOSS_REASONS = (*CANCELLATION_REASONS, "not_in_source")

LINE_KEY = ("order_id", "line_index")
FACT_IS_CURRENT = returns_no_rows(
    "is_current",
    reconciliation.stale_fact_rows,
    "lines_with_reasons",
    "unit_costs_staged",
)
EVIDENCE_CURVE_IS_POSITIVE = (
    rule("curve_under_evidence", "type_curve_on_evidence > 0")
    .where("life_days > 0")
    .warn()
)
REPORT_AT_MONTH_END = rule(
    "report_at_month_end", "report_date = last_day(report_date)"
).warn()

COLUMN_CHECKS: Suite = {
    "orders_staged": [
        not_null("ordered_date").named("order_date_filled"),
        accepted_values("order_status", ORDER_STATUSES).warn(),
        same_row_count("business_orders_staged").named("order_counts_equal").warn(),
    ],
    "order_lines_staged": [
        not_null("sku").named("line_sku_filled"),
        in_range("units_ordered", 1).named("line_units_range"),
        unique("order_id", "sku")
        .where("sku IS NOT NULL")
        .named("line_order_sku_unique")
        .warn(),
    ],
    "order_payments_staged": [unique("payment_id").where("payment_id IS NOT NULL")],
    "order_fees_staged": [accepted_values("fee_type", lines.FEE_TYPES.values()).warn()],
    "order_line_events_staged": [min_fill_rate("event_date", 85).warn()],
    "business_orders_staged": [
        min_fill_rate("real_delivery_date", 85).named("arrival_date_share").warn()
    ],
}

ROW_RULES: Suite = {
    "unit_costs_staged": [
        rule("cost_adds_up", "abs(unit_cost - cost_items_total) < 0.01"),
        rule("cost_dates_ordered", "valid_to >= valid_from"),
        rule("estimate_matches_basis", "is_estimate = (cost_basis = 'plan_2024')"),
    ],
    "business_orders_staged": [
        rule(
            "delivered_has_arrival",
            "order_status_coarse != 'DELIVERED' OR real_delivery_date IS NOT NULL",
        ),
        rule(
            "arrival_after_order", f"real_delivery_date >= {market_date('ordered_at')}"
        ),
    ],
    "order_lines_fact": [
        rule("units_not_negative", "units_delivered >= 0"),
        rule(
            "sale_has_revenue",
            "delivered_date IS NULL OR units_delivered <= 0 OR revenue > 0",
        ).warn(),
    ],
    "inventory_daily_fact": [
        rule(
            "fit_within_bounds",
            "units_fit BETWEEN units_available AND units_available + units_freeze",
        )
    ],
    "turnover_monthly_fact": [
        rule("turnover_matches_sales", "has_sales = (turnover_days IS NOT NULL)"),
        REPORT_AT_MONTH_END,
    ],
}

RELATIONSHIPS: Suite = {
    "order_lines_staged": [
        foreign_key("sku", "listed_skus").named("line_sku").warn(),
        foreign_key("warehouse_id", "warehouses", "id").named("line_warehouse").warn(),
    ],
    "stock_levels_staged": [
        foreign_key("sku", "listed_skus").named("stock_sku").warn()
    ],
    "unit_costs_staged": [
        foreign_key("sku", "listed_skus")
        .where("sku_in_catalogue")
        .named("cost_sku")
        .warn()
    ],
    "settlement_lines_staged": [
        foreign_key("order_id", "orders_stats", "id").named("settlement_order").warn()
    ],
    "sku_code_attributes": [
        foreign_key("model_code", "product_models").named("product_model").warn(),
        foreign_key("colour_code", "product_codes", "code", "kind = 'colour'")
        .named("product_colour")
        .warn(),
    ],
}

ORDER_REPORT_CHECKS = [
    unique("order_id", "sku", "offer_status"),
    *map(not_null, ("order_id", "sku", "ordered_date")),
    in_range("units_shipped", 0),
    in_range("unit_price", 0),
    accepted_values("offer_status", report_files.OFFER_STATUSES).warn(),
]


def build_full_suite(settings: Settings) -> Suite:
    """Return all declared checks, grouped by model and deduplicated."""
    partial_suites = (
        build_publication_checks(settings),
        build_row_rules(settings),
        COLUMN_CHECKS,
        ROW_RULES,
        RELATIONSHIPS,
        _lookup_checks(),
        _staging_checks(),
        _intermediate_checks(settings),
        _mart_checks(settings),
        _report_checks(),
    )
    suite: Suite = {}
    for partial_suite in partial_suites:
        for model, checks in partial_suite.items():
            suite[model] = list(dict.fromkeys([*suite.get(model, []), *checks]))
    return suite


def build_publication_checks(settings: Settings) -> Suite:
    """Return the blocking and warning checks to run before a model replaces its published version."""
    return {
        "order_fee_allocation": [
            returns_no_rows(
                "fees_add_up_per_order",
                lambda allocation, fees: reconciliation.fee_differences(
                    allocation, fees
                ).where("lines_count > 0"),
                "order_fees_staged",
            )
        ],
        "calendar_dimension": [
            returns_no_rows("every_day_once", reconciliation.calendar_defects)
        ],
        "product_dimension": [unique("sku")],
        "warehouse_dimension": [
            rule("has_attributes", "cluster_name IS NOT NULL").warn()
        ],
        "order_lines_fact": [
            unique(*LINE_KEY),
            same_row_count("order_lines_staged"),
            rule("undelivered_has_no_money", "revenue <=> 0 AND cogs <=> 0").where(
                "delivered_date IS NULL"
            ),
        ],
        "sales_daily_fact": [
            returns_no_rows(
                "equals_order_lines",
                reconciliation.daily_sales_differences,
                "valued_lines",
            )
        ],
        "inventory_daily_fact": [
            returns_no_rows(
                "dense_and_complete",
                lambda *tables: reconciliation.reconcile_inventory(*tables).where(
                    "NOT (is_dense AND keeps_every_unit)"
                ),
                "stock_daily",
            ),
            returns_no_rows(
                "no_stock_at_unknown_warehouses",
                lambda _, daily: daily.where(
                    f"warehouse_id IS NULL AND {' + '.join(stock.UNIT_COLUMNS)} > 0"
                ),
                "stock_daily",
            ).warn(),
        ],
        "stock_sku_daily_fact": [
            rule(
                "hole_or_complete",
                " AND ".join(
                    f"({name} IS NULL) = is_report_missing"
                    for name in (*START_OF_DAY_UNITS, "is_in_stock", "is_stockout_day")
                ),
            ),
            max_age(
                "date_day", settings.now.date(), settings.max_stock_age_days
            ).warn(),
        ],
        "turnover_monthly_fact": [REPORT_AT_MONTH_END],
        "sales_report_daily": [
            unique("report_key"),
            returns_no_rows(
                "sales_equal_daily_fact",
                reconciliation.delivered_row_differences,
                "sales_daily_fact",
            ),
            returns_no_rows(
                "losses_equal_order_lines",
                reconciliation.lost_unit_differences,
                "order_lines_fact",
            ),
        ],
        "restock_report": [
            rule(
                "interval_holds_estimate",
                "velocity_recent BETWEEN velocity_recent_lo AND velocity_recent_hi",
            ).where("n_eff >= 0 AND velocity_prior > 0"),
            rule(
                "orders_keep_up_with_stock",
                f"(datediff(latest_snapshot_date, latest_demand_date) <= {settings.max_order_lag_days}) IS TRUE",
            ).warn(),
            EVIDENCE_CURVE_IS_POSITIVE,
        ],
        "stock_history_report": [
            unique("date_day", "sku", day="date_day"),
            same_row_count("stock_sku_daily_fact"),
        ],
    }


def _not_null_checks(*columns: str) -> list[Check]:
    return [not_null(column) for column in columns]


def _non_negative_checks(*columns: str) -> list[Check]:
    return [in_range(column, 0) for column in columns]


def _primary_key_checks(*columns: str, day: str | None = None) -> list[Check]:
    return [unique(*columns, day=day), *_not_null_checks(*columns)]


def _lookup_checks() -> Suite:
    return {
        "product_codes": [
            *_primary_key_checks("kind", "code"),
            *_not_null_checks("code_name", "sort_order"),
            accepted_values("kind", ("type", "colour")),
            not_null("has_sizes").where("kind = 'type'"),
        ],
        "product_models": [
            *_primary_key_checks("model_code"),
            *_not_null_checks("model_name", "lifecycle_status"),
            accepted_values("lifecycle_status", catalogue.LIFECYCLE_STATUSES),
            rule(
                "dated_if_discontinued",
                "(lifecycle_status = 'discontinued') = (discontinued_date IS NOT NULL)",
            ),
        ],
        "warehouse_attributes": [
            *_primary_key_checks("warehouse_id"),
            *_not_null_checks("cluster_name", "warehouse_role", "sort_order"),
            accepted_values("warehouse_role", WAREHOUSE_ROLES),
        ],
    }


def _staging_checks() -> Suite:
    return {
        "orders_staged": [
            *_primary_key_checks("order_id"),
            *_not_null_checks("order_status", "status_updated_at"),
            accepted_values("payment_type", PAYMENT_TYPES).warn(),
            accepted_values("currency", ["RUR"]).warn(),
            returns_no_rows(
                "feeds_agree",
                reconciliation.order_feed_disagreements,
                "business_orders_staged",
            ).warn(),
        ],
        "order_lines_staged": [
            *_primary_key_checks(*LINE_KEY),
            *_not_null_checks("order_line_key", "units_ordered"),
            *_non_negative_checks("price_buyer_total", "price_marketplace_total"),
            foreign_key("order_id", "orders_staged"),
        ],
        "order_line_events_staged": [
            *_primary_key_checks(*LINE_KEY, "event_index"),
            *_not_null_checks("event_status", "event_units"),
            accepted_values("event_status", ("REJECTED", "RETURNED")).warn(),
            accepted_values("stock_type", ("FIT", "DEFECT")).warn(),
            in_range("event_units", 1),
        ],
        "order_fees_staged": [
            *_primary_key_checks("order_id", "fee_index"),
            *_not_null_checks("fee_type", "fee_amount"),
        ],
        "order_payments_staged": [
            *_not_null_checks(
                "order_id",
                "payment_id",
                "payment_type",
                "payment_amount",
                "payment_date",
            ),
            *_non_negative_checks("payment_amount"),
            accepted_values("payment_type", ("PAYMENT", "REFUND")).warn(),
            accepted_values("payment_source", ("BUYER", "SPLIT", "CASHBACK")).warn(),
        ],
        "business_orders_staged": [
            *_primary_key_checks("order_id"),
            *_not_null_checks(
                "order_status_coarse",
                "order_substatus",
                "ordered_at",
                "order_updated_at",
            ),
            not_null("is_cancel_requested").warn(),
            not_null("delivery_type").warn(),
            *(
                accepted_values(name, codes).warn()
                for name, codes in deliveries.ACCEPTED_CODES.items()
            ),
        ],
        "offers_staged": [
            *_primary_key_checks("sku", "snapshot_date"),
            *_not_null_checks("product_name", "is_archived"),
            in_range("basic_price", 1),
            accepted_values("price_currency", ["RUR"]).warn(),
            returns_no_rows(
                "newest_not_shrunk",
                lambda offers: audits.compare_snapshot_sizes(offers).where(
                    "is_newest AND is_shrunk"
                ),
            ),
        ],
        "settlement_lines_staged": [
            *_primary_key_checks("report_month", "event_type", "order_id", "sku"),
            *_not_null_checks("event_units"),
            not_null("event_date").warn(),
            accepted_values("event_type", settlement.EVENT_COLUMNS),
            in_range("event_units", 1),
            *_non_negative_checks("total_before_discount", "total_after_discount"),
        ],
        "stock_levels_staged": [
            unique(*stock.STOCK_RECORD_KEY, "stock_type", day="snapshot_date"),
            *_not_null_checks(*stock.STOCK_RECORD_KEY, "sku", "units"),
            accepted_values("stock_type", stock.STOCK_TYPES),
        ],
        "unit_costs_staged": [
            *_primary_key_checks("sku", "valid_from"),
            *_not_null_checks("unit_cost", "cost_basis", "is_estimate"),
            *_non_negative_checks("unit_cost", "cost_items_total"),
            accepted_values("currency", ["RUB"]),
            accepted_values("cost_basis", COST_BASES),
            returns_no_rows("versions_continuous", audits.cost_version_breaks),
            returns_no_rows(
                "no_rejected_rows",
                lambda _, raw: costs.get_rejected_cost_rows(raw),
                "cogs_by_sku",
            ),
        ],
    }


def _intermediate_checks(settings: Settings) -> Suite:
    reason_rules = deliveries.build_reason_rules(settings.pickup_storage_days)
    return {
        "cancellation_reasons": [
            *_primary_key_checks("order_id"),
            *_not_null_checks(
                "reason_rule", "cancellation_reason", "reason_is_inferred"
            ),
            accepted_values(
                "reason_rule", [reason_rule.name for reason_rule in reason_rules]
            ),
            accepted_values("cancellation_reason", CANCELLATION_REASONS),
            returns_no_rows(
                "substatuses_classified", audits.guessed_substatuses
            ).warn(),
            *_non_negative_checks("days_at_pickup"),
        ],
        "order_fee_allocation": [
            *_not_null_checks(*LINE_KEY, *lines.FEE_COLUMNS),
            in_range("fee_share", 0, 1),
        ],
        "order_line_outcomes": [
            *_primary_key_checks(*LINE_KEY),
            *_not_null_checks("line_status", "units_delivered"),
            *_non_negative_checks("units_delivered"),
            accepted_values("line_status", LINE_STATUSES),
        ],
        "order_line_loss_reasons": [
            unique(*LINE_KEY),
            accepted_values("loss_reason", LOSS_REASONS),
        ],
        "stock_daily": [
            *_primary_key_checks(
                "snapshot_date", "sku", "warehouse_name", day="snapshot_date"
            ),
            *_non_negative_checks(*stock.UNIT_COLUMNS),
            not_null("warehouse_id").warn(),
        ],
    }


def _mart_checks(settings: Settings) -> Suite:
    today = settings.now.date()
    sku_foreign_key = foreign_key("sku", "product_dimension").warn()
    return {
        "calendar_dimension": _not_null_checks(
            "date_day", "day_name", "month_name", "iso_week_number", "iso_year"
        ),
        "product_dimension": [
            *_not_null_checks(
                "sku",
                "product_type_code",
                "warehouse_sku",
                "is_sku_parsed",
                "is_in_catalogue",
            ),
            accepted_values("size", (catalogue.ONE_SIZE, *catalogue.SIZES)),
            accepted_values("lifecycle_status", catalogue.LIFECYCLE_STATUSES),
            not_null("product_type").warn(),
            *(
                check.where("is_in_catalogue").warn()
                for check in _not_null_checks("current_basic_price", "volume_l")
            ),
            returns_no_rows(
                "nothing_to_look_at",
                lambda products: audits.find_catalogue_issues(products, today),
            ).warn(),
            returns_no_rows(
                "one_category_per_type", audits.ambiguous_categories
            ).warn(),
            returns_no_rows(
                "labels_map_back", audits.unmapped_labels, "settlement_lines_staged"
            ).warn(),
        ],
        "warehouse_dimension": [
            *_primary_key_checks("warehouse_id"),
            *_not_null_checks("warehouse_name", "is_current", "is_return_warehouse"),
            unique("warehouse_name").warn(),
            accepted_values("warehouse_role", (*WAREHOUSE_ROLES, "unknown")),
            returns_no_rows(
                "returns_ship_nothing",
                audits.shipments_from_returns,
                "order_line_outcomes",
            ).warn(),
        ],
        "order_lines_fact": [
            *_not_null_checks(*LINE_KEY, "line_status", "fee_total", "cogs"),
            not_null("revenue").warn(),
            *_non_negative_checks("revenue", "cogs"),
            sku_foreign_key,
            accepted_values("cost_basis", COST_BASES),
            returns_no_rows("one_cost_per_sale", audits.sales_without_one_cost),
            returns_no_rows(
                "losses_explained",
                lambda fact: audits.find_unexplained_losses(fact, settings.now),
            ).warn(),
            returns_no_rows(
                "revenue_matches_settlement",
                lambda *tables: settlement.compute_revenue_drift(*tables).where(
                    "is_flagged"
                ),
                "settlement_lines_staged",
            ).warn(),
            FACT_IS_CURRENT,
            returns_no_rows(
                "every_fee_has_a_line",
                reconciliation.fee_differences,
                "order_fees_staged",
            ).warn(),
        ],
        "sales_daily_fact": [
            *_primary_key_checks("delivered_date", "sku"),
            *_non_negative_checks("revenue", "cogs"),
            in_range("fee_total", 0).warn(),
            sku_foreign_key,
            rule("estimate_is_part_of_cogs", "cogs_estimated BETWEEN 0 AND cogs"),
        ],
        "inventory_daily_fact": [
            *_primary_key_checks(
                "snapshot_date", "sku", "warehouse_id", day="snapshot_date"
            ),
            *_non_negative_checks(*stock.UNIT_COLUMNS),
            sku_foreign_key,
            foreign_key("warehouse_id", "warehouse_dimension"),
        ],
        "stock_sku_daily_fact": [
            *_primary_key_checks("date_day", "sku", day="date_day"),
            *_not_null_checks("is_report_missing", "is_demand_known", *DEMAND_UNITS),
            sku_foreign_key,
        ],
        "turnover_monthly_fact": [
            *_primary_key_checks("report_month", "sku", "cluster_name"),
            *_non_negative_checks(
                "turnover_days",
                "storage_amount",
                "units_on_stock",
                "avg_daily_units_sold",
            ),
            sku_foreign_key,
        ],
    }


def _report_checks() -> Suite:
    return {
        "sales_report_daily": [
            *_not_null_checks("report_key", "event_date", "sku", "outcome"),
            not_null("product_type").warn(),
            accepted_values("outcome", ("delivered", "unredeemed", "returned")),
            accepted_values("loss_reason", LOSS_REASONS),
            accepted_values(
                "kept_instead", ("other_size", "other_colour", "same_sku", "other_item")
            ),
            returns_no_rows(
                "balanced_per_sku",
                lambda *tables: reconciliation.reconcile_sales_report(*tables).where(
                    "NOT is_balanced"
                ),
                "order_lines_fact",
            ).warn(),
        ],
        "restock_report": [
            *_primary_key_checks("sku"),
            *_not_null_checks(
                "is_restock_candidate",
                "is_stockout_now",
                "velocity_basis",
                "season_index",
            ),
            *(
                in_range(rate, 0, inclusive=False)
                for rate in ("velocity_recent", "velocity_now", "velocity_restock")
            ),
            *(
                in_range(share, 0, 1)
                for share in (
                    "own_share",
                    "velocity_restock_own_share",
                    "kept_share",
                    "coverage",
                )
            ),
            accepted_values("velocity_basis", ("own", "blended", "prior")),
            accepted_values(
                "season_basis", ("type_last_year", "clamped", "no_history")
            ),
            accepted_values(
                "restock_basis", ("own_season", "blended", "recent_x_season")
            ),
        ],
        "stock_history_report": [
            *_not_null_checks("date_day", "sku", "stock_state"),
            accepted_values(
                "stock_state", ("no_report", "in_stock", "stockout", "not_delivered")
            ),
        ],
    }
