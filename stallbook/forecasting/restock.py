"""Select SKUs to restock and forecast the quantities needed."""

from pyspark.sql import DataFrame

from stallbook.forecasting.seasonality import (
    compute_current_seasonality,
    build_history_calendar,
    compute_monthly_curves,
)
from stallbook.forecasting.velocity import (
    BLENDED_EVIDENCE_UNITS,
    TYPE_KEYS,
    with_velocity,
)
from stallbook.functions.sql import (
    array_sum,
    clamp,
    exprs,
    case_when,
    literal,
    safe_divide,
)
from stallbook.functions.statistics import posterior_exposure, shrunk_rate
from stallbook.settings import Settings


def with_restock_rate(
    evidence_df: DataFrame, settings: Settings, calendar_df: DataFrame | None = None
) -> DataFrame:
    """Add the velocity and `velocity_restock`, the rate expected once a batch ordered today has arrived.

    A SKU that sold out long ago has evidence from a different season. Its sales relative to its product type on
    the same days are therefore scaled by the seasonal curve's current value, adjusted to the coming season using
    last year's seasonal index, and finally blended with the SKU's own sales in that season a year ago.
    """
    curves_df = compute_current_seasonality(
        compute_monthly_curves(evidence_df, settings),
        build_history_calendar(evidence_df) if calendar_df is None else calendar_df,
    )
    velocity_df = with_velocity(evidence_df, settings, (curves_df, TYPE_KEYS))
    seasonal_df = velocity_df.select(
        exprs(
            "*",
            curve_units=array_sum(
                "months",
                "e.weight * try_element_at(curve, e.month_start)",
                sql_type="DOUBLE",
            ),
            _index=f"IF(coverage >= {literal(settings.season_min_coverage)}, season_index_raw, NULL)",
        )
    )
    ratio_to_curve = shrunk_rate("n_eff", "curve_units", "size_index", "prior_units")
    strength = f"IF(n_eff > 0 AND curve_units = 0, NULL, {ratio_to_curve})"
    clamped_index = clamp(
        "_index", settings.season_index_min, settings.season_index_max
    )
    current_rates_df = seasonal_df.select(
        exprs(
            "*",
            velocity_strength=strength,
            velocity_now=f"coalesce({strength} * coalesce(curve_now, type_velocity, brand_velocity), velocity_recent)",
            season_index=f"coalesce({clamped_index}, 1)",
            season_basis=case_when(
                {
                    "no_history": "_index IS NULL",
                    "clamped": f"_index != {clamped_index}",
                },
                "type_last_year",
            ),
        )
    )
    prior_rate = "velocity_now * season_index"
    prior_units = literal(settings.season_prior_units)
    basis_conditions = {
        "own_season": f"season_units >= {settings.own_evidence_units}",
        "blended": f"season_units >= {BLENDED_EVIDENCE_UNITS}",
    }
    return current_rates_df.select(
        exprs(
            "*",
            velocity_restock=shrunk_rate(
                "season_units", "season_days", prior_rate, prior_units
            ),
            velocity_restock_prior=prior_rate,
            velocity_restock_own_share=safe_divide(
                "season_days",
                posterior_exposure("season_days", prior_rate, prior_units),
            ),
            restock_basis=case_when(basis_conditions, "recent_x_season"),
        )
    ).drop("_index", "curve", "months")


def with_explanation(rates_df: DataFrame, settings: Settings) -> DataFrame:
    """Add diagnostic columns for reviewing a forecast: unadjusted rates, their seasonal level, and the parameters used."""
    return rates_df.select(
        exprs(
            "*",
            velocity_lifetime=safe_divide("life_units", "life_days"),
            velocity_recent_180=safe_divide("r180_units", "r180_days"),
            velocity_season_ly=safe_divide("season_units", "season_days"),
            type_curve_on_evidence=safe_divide("curve_units", "t_eff"),
            restock_lead_days=literal(settings.lead_days),
            restock_horizon_days=literal(settings.horizon_days),
        )
    )


def build_restock_list(
    rates_df: DataFrame,
    stockouts_df: DataFrame,
    products_df: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compute each SKU's days of cover, recent lost sales, batch size for the horizon, and restock candidate flag.

    A candidate is neither discontinued nor limited, has been stocked before, would sell at least one unit during the
    lead time even at the lower bound of its velocity interval, and runs out before a new batch could arrive.
    """
    product_details_df = products_df.drop(
        *(name for name in rates_df.columns if name != "sku")
    )
    cover_days = safe_divide("units_available_sod", "velocity_recent")
    candidate_conditions = (
        "(lifecycle_status IN ('discontinued', 'limited')) IS NOT TRUE",
        "first_stocked_date IS NOT NULL",
        f"velocity_recent_lo * {settings.lead_days} >= 1",
        f"(units_available_sod = 0 OR {cover_days} < {settings.lead_days})",
    )
    horizon_units = f"{settings.horizon_days} * velocity_restock"
    return (
        rates_df.join(stockouts_df, "sku")
        .join(product_details_df, "sku", "left")
        .select(
            exprs(
                "*",
                cover_days=cover_days,
                lost_units_90="stockout_days_90 * velocity_recent",
                units_ordered_horizon=horizon_units,
                units_kept_horizon=f"{horizon_units} * kept_share",
                is_restock_candidate=f"({' AND '.join(candidate_conditions)}) IS TRUE",
            )
        )
    )
