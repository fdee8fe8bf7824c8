"""Per-SKU sales aggregates used to estimate demand.

An out-of-stock SKU has no sales, so dividing by calendar days would understate the velocity of best sellers. Only
in-stock days with known demand count as evidence, and only those days decay the weight of older evidence.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stallbook.functions.dates import month_start
from stallbook.functions.sql import array_of, exprs, literal, struct_of, sum_or_zero
from stallbook.functions.statistics import decay_weight
from stallbook.settings import Settings

# Estimates are keyed by scenario, so a backtest over many dates and parameters runs as one query plan, not a loop.
SCENARIO_KEYS = ("latest_snapshot_date", "half_life_days", "prior_units")

IS_EVIDENCE = (
    "(date_day <= latest_snapshot_date AND is_in_stock AND is_demand_known) IS TRUE"
)
RECENT_DAYS = 180

# Per-day term of each decay-weighted sum. The `{}` placeholder takes the index of the half-life.
_DECAYED_SUM_EXPRS = {
    "t_eff": "weight_{}",
    "n_eff": "weight_{} * units_ordered",
    "kept_eff": "weight_{} * units_kept",
    "resolved_eff": "weight_{} * (units_ordered - units_in_flight)",
    "t_eff_ly": "weight_ly_{}",
    "n_eff_ly": "weight_ly_{} * units_ordered",
}


def sales_evidence(
    daily_df: DataFrame,
    settings: Settings,
    half_lives: Sequence[int] | None = None,
    prior_units: Sequence[float] | None = None,
) -> DataFrame:
    """Aggregate the daily fact to one row per `SCENARIO_KEYS` and SKU, defaulting to the scenario in `settings`.

    `life_*`, `r180_*` and `season_*` count evidence days and units over all time, the recent window, and last
    year's equivalent of the selling window of a batch ordered now. `t_eff` and `n_eff` are the decay-weighted
    days and units, `*_ly` the same as of a year ago, and `months` holds one entry per month with evidence.
    If `daily_df` already has an `age` column (the number of later evidence days), the window sort is skipped.
    """
    sku_keys = ("sku", "latest_snapshot_date", "latest_demand_date")
    later_days_window = "OVER (PARTITION BY sku, latest_snapshot_date ORDER BY date_day DESC ROWS UNBOUNDED PRECEDING)"
    year_ago = "add_months(latest_demand_date, -12)"
    season_start, season_end = (
        f"add_months(latest_snapshot_date + {offset}, -12)"
        for offset in (settings.lead_days, settings.lead_days + settings.horizon_days)
    )
    if "age" not in daily_df.columns:
        daily_df = daily_df.select(
            exprs("*", age=f"count_if({IS_EVIDENCE}) {later_days_window} - 1")
        )
    flagged_df = daily_df.select(
        exprs(
            "*",
            in_life=IS_EVIDENCE,
            in_r180=f"{IS_EVIDENCE} AND date_day > latest_demand_date - {RECENT_DAYS}",
            in_season=f"{IS_EVIDENCE} AND date_day > {season_start} AND date_day <= {season_end}",
            age_ly=f"datediff({year_ago}, date_day)",
            month_start=month_start("date_day"),
        )
    )
    count_exprs = {}
    for period in ("life", "r180", "season"):
        count_exprs[f"{period}_days"] = f"count_if(in_{period})"
        count_exprs[f"{period}_units"] = sum_or_zero("units_ordered", f"in_{period}")
    count_exprs["life_units_kept"] = sum_or_zero("units_kept", "in_life")
    # Use separate columns per half-life until after aggregation, so only monthly rows are exploded, not daily ones.
    weight_exprs = {}
    decayed_exprs = {}
    half_life_structs = []
    for i, half_life in enumerate(
        map(literal, half_lives or [settings.half_life_days])
    ):
        weight_exprs[f"weight_{i}"] = (
            f"IF(in_life, {decay_weight('age', half_life)}, 0)"
        )
        weight_exprs[f"weight_ly_{i}"] = (
            f"IF(in_life AND age_ly >= 0, {decay_weight('age_ly', half_life)}, 0)"
        )
        decayed_exprs |= {
            f"{name}_{i}": sum_or_zero(term.format(i))
            for name, term in _DECAYED_SUM_EXPRS.items()
        }
        half_life_structs.append(
            struct_of(
                half_life_days=half_life,
                **{name: f"{name}_{i}" for name in _DECAYED_SUM_EXPRS},
            )
        )
    monthly_df = (
        flagged_df.select(exprs("*", **weight_exprs))
        .groupBy(*sku_keys, "month_start")
        .agg(*exprs(**count_exprs, **decayed_exprs, first_day="min(date_day)"))
        .selectExpr("*", f"inline(array({', '.join(half_life_structs)}))")
    )
    month_struct = "struct(month_start, life_days AS sku_days, life_units AS units, t_eff AS weight)"
    sku_totals_df = monthly_df.groupBy(*sku_keys, "half_life_days").agg(
        *exprs(
            **{name: f"sum({name})" for name in (*count_exprs, *_DECAYED_SUM_EXPRS)},
            first_day="min(first_day)",
            months=f"sort_array(collect_list(IF(life_days > 0, {month_struct}, NULL)))",
        )
    )
    priors = array_of(map(float, prior_units or [settings.velocity_prior_units]))
    return sku_totals_df.selectExpr("*", f"explode({priors}) AS prior_units")


def with_attributes(evidence_df: DataFrame, attributes_df: DataFrame) -> DataFrame:
    """Left join the product type, size and colourway columns present in `attributes_df`; unmatched SKUs get nulls."""
    attribute_cols = [
        name
        for name in attributes_df.columns
        if name in ("sku", "product_type_code", "size", "model_colour_code")
    ]
    return evidence_df.join(attributes_df.selectExpr(*attribute_cols), "sku", "left")
