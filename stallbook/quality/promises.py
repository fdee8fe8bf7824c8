"""Row-level invariants that follow from each model's definition.

These rules hold regardless of input data quality. A violation indicates a bug in the code or a stored table
that was modified outside the pipeline.
"""

from stallbook.functions.dates import market_date
from stallbook.functions.sql import is_in
from stallbook.plans import lines, stock
from stallbook.plans.sku_days import START_OF_DAY_UNITS
from stallbook.quality.checks import Check, in_range, rule
from stallbook.settings import Settings


def build_row_rules(settings: Settings) -> dict[str, list[Check]]:
    """Return the row-level rules, keyed by model name."""
    return (
        _order_rules(settings)
        | _sales_rules()
        | _dimension_rules()
        | _stock_rules(settings)
    )


def _all_columns_satisfy(condition: str, *columns: str) -> str:
    return " AND ".join(f"{column} {condition}" for column in columns)


def _order_rules(settings: Settings) -> dict[str, list[Check]]:
    inference_rules = (
        "arrival_is_handover",
        "within_storage_window",
        "after_storage_window",
    )
    return {
        "business_orders_staged": [
            rule("plan_has_an_end", "planned_delivery_to_date IS NOT NULL").where(
                "planned_delivery_from_date IS NOT NULL"
            )
        ],
        "cancellation_reasons": [
            rule(
                "days_at_pickup",
                f"days_at_pickup = datediff({market_date('order_updated_at')}, real_delivery_date)",
            ),
            rule(
                "guesses_are_marked",
                f"reason_is_inferred = {is_in('reason_rule', inference_rules)}",
            ),
            rule("no_evidence_has_no_arrival", "real_delivery_date IS NULL").where(
                "reason_rule = 'no_evidence'"
            ),
            rule(
                "within_storage_period",
                f"days_at_pickup <= {settings.pickup_storage_days}",
            ).where("reason_rule = 'within_storage_window'"),
        ],
        "order_line_outcomes": [
            rule(
                "units_delivered",
                "units_delivered = IF(line_status = 'cancelled', 0, units_ordered - units_rejected - units_returned)",
            ),
            rule("final_unless_in_flight", "is_final = (line_status != 'in_flight')"),
            rule(
                "dated_only_if_handed_over",
                is_in("order_status", lines.HANDED_OVER_STATUSES),
            ).where("delivered_date IS NOT NULL"),
        ],
        "order_line_loss_reasons": [
            rule(
                "refused_if_partly_kept",
                "loss_reason = 'refused_at_handover' AND NOT loss_reason_is_inferred",
            ).where("is_order_partly_kept"),
            rule("no_guess_without_a_reason", "loss_reason_is_inferred IS NULL").where(
                "loss_reason IS NULL OR loss_reason IN ('not_in_source', 'unknown')"
            ),
        ],
    }


def _sales_rules() -> dict[str, list[Check]]:
    return {
        "order_lines_fact": [
            rule(
                "price_total",
                "price_total = price_buyer_total + coalesce(price_marketplace_total, 0)",
            ),
            rule(
                "revenue",
                "abs(revenue - try_divide(price_total * units_delivered, units_ordered)) <= 0.005",
            ).where("delivered_date IS NOT NULL"),
            rule("cogs", "cogs = coalesce(round(units_delivered * unit_cost, 2), 0)"),
            rule("cogs_estimated", "cogs_estimated = IF(is_cost_estimate, cogs, 0)"),
            rule(
                "contribution_margin",
                "contribution_margin = revenue - fee_total - cogs",
            ),
            rule("no_reason_without_refusal", "loss_reason IS NULL").where(
                "units_rejected = 0"
            ),
            rule("refusal_has_a_reason", "loss_reason IS NOT NULL").where(
                "units_rejected != 0"
            ),
        ],
        "sales_daily_fact": [
            in_range("units_delivered", 1),
            rule("each_order_has_a_line", "sku_orders_count BETWEEN 1 AND lines_count"),
        ],
        "sales_report_daily": [
            rule(
                "sale_has_no_loss",
                _all_columns_satisfy("IS NULL", "loss_reason", "kept_instead")
                + " AND "
                + _all_columns_satisfy(
                    "= 0", "units_lost", "units_lost_defect", "units_lost_inferred"
                ),
            ).where("outcome = 'delivered'"),
            rule(
                "return_has_no_reason",
                _all_columns_satisfy("IS NULL", "loss_reason", "kept_instead"),
            ).where("outcome = 'returned'"),
            rule(
                "loss_has_no_sale",
                _all_columns_satisfy(
                    "= 0", "units_delivered", "revenue", "cogs", "cogs_estimated"
                ),
            ).where("outcome != 'delivered'"),
            rule("loss_costs_its_fees", "contribution_margin = -fee_total").where(
                "outcome != 'delivered'"
            ),
            rule(
                "days_since_launch",
                "days_since_launch <=> datediff(event_date, launch_date)",
            ),
        ],
    }


def _dimension_rules() -> dict[str, list[Check]]:
    parsed_columns = (
        "size",
        "size_order",
        "colour_code",
        "model_code",
        "model_colour_code",
    )
    return {
        "calendar_dimension": [
            in_range("day_of_week", 1, 7),
            rule("weekend", "is_weekend = (day_of_week IN (6, 7))"),
            rule("week_starts_on_monday", "dayname(iso_week_start_date) = 'Mon'"),
            rule(
                "day_lies_in_its_week",
                "date_day BETWEEN iso_week_start_date AND iso_week_start_date + 6",
            ),
            rule("month_end", "is_month_end = (day(date_day + 1) = 1)"),
        ],
        "product_dimension": [
            rule(
                "unparsed_has_no_attributes",
                _all_columns_satisfy("IS NULL", *parsed_columns),
            ).where("NOT is_sku_parsed"),
            rule(
                "parsed_has_all_attributes",
                _all_columns_satisfy("IS NOT NULL", "product_type", *parsed_columns),
            ).where("is_sku_parsed"),
            rule("every_model_has_a_name", "model_name IS NOT NULL").where(
                "model_code IS NOT NULL"
            ),
        ],
        "warehouse_dimension": [
            rule("returns_role", "is_return_warehouse = (warehouse_role = 'returns')"),
            rule(
                "stock_history",
                "has_stock_history = (first_stock_report_date IS NOT NULL)",
            ),
            rule(
                "report_dates_ordered",
                "first_stock_report_date <= last_stock_report_date",
            ),
        ],
    }


def _stock_rules(settings: Settings) -> dict[str, list[Check]]:
    counter_columns = (
        "report_day_n",
        "in_stock_day_n",
        "stockout_day_n",
        "evidence_day_n",
        "full_run_evidence_day_n",
    )
    prior_and_observed_rates = "velocity_prior, try_divide(n_eff, t_eff)"
    return {
        "stock_levels_staged": [
            rule("bucket_has_units", "stock_type IS NOT NULL AND units > 0").where(
                "NOT is_empty_stock"
            ),
            rule("empty_shelf_has_none", "stock_type IS NULL AND units = 0").where(
                "is_empty_stock"
            ),
        ],
        "stock_daily": [
            rule("out_of_stock", "is_out_of_stock = (units_available = 0)")
        ],
        "inventory_daily_fact": [
            rule(
                "nothing_carried_forward",
                f"reported_sku IS NULL AND {_all_columns_satisfy('= 0', *stock.UNIT_COLUMNS)}",
            ).where("NOT is_reported"),
            rule("stocked_today", "last_stocked_date <=> snapshot_date").where(
                "units_fit > 0"
            ),
            rule("stocked_earlier", "last_stocked_date < snapshot_date").where(
                "units_fit = 0"
            ),
            rule("stocked_later", "next_stocked_date > snapshot_date"),
        ],
        "stock_sku_daily_fact": [
            *(in_range(name, 0) for name in START_OF_DAY_UNITS),
            rule("in_stock", "is_in_stock = (units_available_sod > 0)"),
            rule(
                "stockout_day",
                "is_stockout_day = (units_available_sod = 0 AND coalesce(date_day >= first_stocked_date, false))",
            ),
            rule("latest_day", "is_latest_day = (date_day = latest_snapshot_date + 1)"),
            rule(
                "demand_known",
                "is_demand_known = coalesce(date_day <= latest_demand_date, false)",
            ),
        ],
        "turnover_monthly_fact": [
            rule("report_month", "report_month = trunc(report_date, 'month')"),
            rule("unbilled_is_free", "storage_amount = 0").where(
                "NOT is_storage_billed"
            ),
        ],
        "restock_report": [
            in_range(
                "season_index", settings.season_index_min, settings.season_index_max
            ),
            rule(
                "rate_between_own_and_prior",
                f"velocity_recent BETWEEN least({prior_and_observed_rates}) - 1e-9 AND greatest({prior_and_observed_rates}) + 1e-9",
            ).where("velocity_prior > 0"),
            rule(
                "cover_days",
                "cover_days <=> try_divide(units_available_sod, velocity_recent)",
            ),
            rule(
                "batch",
                f"units_ordered_horizon <=> {settings.horizon_days} * velocity_restock",
            ),
            rule(
                "candidate_qualifies",
                "lifecycle_status NOT IN ('discontinued', 'limited') AND first_stocked_date IS NOT NULL"
                f" AND velocity_recent_lo * {settings.lead_days} >= 1"
                f" AND (units_available_sod = 0 OR cover_days < {settings.lead_days})",
            ).where("is_restock_candidate"),
        ],
        "stock_history_report": [
            rule(
                "counters_are_0_or_1",
                f"({_all_columns_satisfy('IN (0, 1)', *counter_columns)}) IS TRUE",
            ),
            rule("in_stock_day", "in_stock_day_n = int(stock_state = 'in_stock')"),
            rule("stockout_day", "stockout_day_n = int(stock_state = 'stockout')"),
            rule(
                "evidence_day",
                "evidence_day_n = int(stock_state = 'in_stock' AND is_demand_known)",
            ),
            rule(
                "evidence_units",
                "evidence_units_ordered = units_ordered * evidence_day_n",
            ),
            rule(
                "full_run_units",
                "full_run_units_ordered = units_ordered * full_run_evidence_day_n",
            ),
        ],
    }
