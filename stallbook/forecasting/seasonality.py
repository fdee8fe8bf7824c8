"""Monthly seasonal curves and the current seasonal rate for each product type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.forecasting.evidence import SCENARIO_KEYS
from stallbook.functions.dates import date_range, month_start
from stallbook.functions.sql import exprs, literal, safe_divide
from stallbook.functions.statistics import decay_weight, shrunk_rate
from stallbook.settings import Settings

_TYPE_KEYS = (*SCENARIO_KEYS, "product_type_code")


def compute_monthly_curves(evidence_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute units per in-stock SKU day by scenario, product type and month, shrunk towards the type's overall rate."""
    months_df = evidence_df.where("product_type_code IS NOT NULL").selectExpr(
        *_TYPE_KEYS, "inline(months)"
    )
    totals_df = months_df.groupBy(*_TYPE_KEYS, "month_start").agg(
        *exprs(sku_days="sum(sku_days)", units="sum(units)")
    )
    type_window = f"OVER (PARTITION BY {', '.join(_TYPE_KEYS)})"
    with_level_df = totals_df.select(
        exprs(
            "*",
            type_level=safe_divide(
                f"sum(units) {type_window}", f"sum(sku_days) {type_window}"
            ),
        )
    )
    rate = shrunk_rate(
        "units", "sku_days", "type_level", literal(settings.index_prior_units)
    )
    return with_level_df.select(exprs("*", curve_rate=rate))


def build_history_calendar(evidence_df: DataFrame) -> DataFrame:
    """Build one row per scenario and `date_day`, from the earliest SKU date to the last date with known demand."""
    date_bounds_df = evidence_df.groupBy(*SCENARIO_KEYS).agg(
        *exprs(first_day="min(first_day)", latest_demand_date="max(latest_demand_date)")
    )
    return date_bounds_df.selectExpr(
        "*", f"explode({date_range('first_day', 'latest_demand_date')}) AS date_day"
    )


def compute_current_seasonality(
    curves_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Compute the monthly `curve` and its recency-weighted mean over `calendar_df`, per scenario and product type.

    `coverage` is the fraction of the total weight that falls in months for which the product type has a rate.
    """
    weight = f"sum({decay_weight('datediff(latest_demand_date, date_day)', 'half_life_days')})"
    month_weights_df = calendar_df.groupBy(
        exprs(*SCENARIO_KEYS, month_start=month_start("date_day"))
    ).agg(
        *exprs(
            weight=weight,
            all_weight=f"sum({weight}) OVER (PARTITION BY {', '.join(SCENARIO_KEYS)})",
        )
    )
    # Safe to broadcast: one row per scenario and calendar month.
    weighted_df = curves_df.join(
        F.broadcast(month_weights_df), [*SCENARIO_KEYS, "month_start"], "left"
    )
    return weighted_df.groupBy(*_TYPE_KEYS).agg(
        *exprs(
            curve="map_from_entries(collect_list(struct(month_start, curve_rate)))",
            curve_now=safe_divide("sum(weight * curve_rate)", "sum(weight)"),
            coverage=f"least(coalesce({safe_divide('sum(weight)', 'max(all_weight)')}, 0), 1)",
        )
    )
