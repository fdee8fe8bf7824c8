"""Empirical Bayes daily sales rates: SKUs are shrunk towards their product type and size, types towards the brand.

These functions scan their input (evidence with product attributes) several times, so it should be materialized.
Product type totals are aggregated and joined back as lookups, so a skewed type never ends up in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.forecasting.evidence import SCENARIO_KEYS
from stallbook.functions.sql import exprs, case_when, literal, is_in, safe_divide
from stallbook.functions.statistics import (
    gamma_quantile,
    posterior_exposure,
    shrunk_rate,
    shrunk_share,
)
from stallbook.operators.joins import Lookup, join_lookup, join_lookups
from stallbook.plans.catalogue import SIZES
from stallbook.settings import Settings

BASE_SIZE = "M"
BLENDED_EVIDENCE_UNITS = 3
MIN_DAYS_LAST_YEAR = 30
Z_95 = 1.96
TYPE_KEYS = (*SCENARIO_KEYS, "product_type_code")

_POOLED_COLUMNS = (
    "n_eff",
    "t_eff",
    "kept_eff",
    "resolved_eff",
    "n_eff_ly",
    "t_eff_ly",
    "season_units",
    "season_days",
)


def compute_pooled_rates(evidence_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute brand rates, and product type rates shrunk towards them, per scenario and product type.

    SKUs without a product type contribute to the brand rates; their row has only brand-level values.
    """
    brand_df = evidence_df.groupBy(*SCENARIO_KEYS).agg(
        *exprs(
            brand_velocity=safe_divide("sum(n_eff)", "sum(t_eff)"),
            brand_velocity_ly=safe_divide("sum(n_eff_ly)", "sum(t_eff_ly)"),
            brand_kept_share=safe_divide("sum(kept_eff)", "sum(resolved_eff)"),
        )
    )
    type_totals_df = evidence_df.groupBy(*SCENARIO_KEYS, "product_type_code").agg(
        *exprs(**{name: f"sum({name})" for name in _POOLED_COLUMNS})
    )
    pseudocount = literal(settings.index_prior_units)
    expected_last_year = f"season_days * {shrunk_rate('n_eff_ly', 't_eff_ly', 'brand_velocity_ly', 'prior_units')}"
    season_index = safe_divide(
        f"season_units + {pseudocount}", f"{expected_last_year} + {pseudocount}"
    )
    type_metrics = {
        "type_velocity": shrunk_rate("n_eff", "t_eff", "brand_velocity", "prior_units"),
        "type_kept_share": shrunk_share(
            "kept_eff",
            "resolved_eff",
            "brand_kept_share",
            literal(settings.kept_prior_units),
        ),
        "season_index_raw": f"IF(t_eff_ly >= {MIN_DAYS_LAST_YEAR}, {season_index}, NULL)",
    }
    # Safe to broadcast: the brand rates have one row per scenario regardless of data volume.
    return type_totals_df.join(F.broadcast(brand_df), list(SCENARIO_KEYS)).select(
        exprs(
            "product_type_code",
            *brand_df.columns,
            **{
                name: f"IF(product_type_code IS NULL, NULL, {expr})"
                for name, expr in type_metrics.items()
            },
        )
    )


def compute_size_ratios(evidence_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute the Mantel-Haenszel sales rate ratio to `BASE_SIZE` per scenario and size, shrunk towards 1.

    Stratifying by colourway avoids confounding design popularity with size popularity. A colourway has one SKU
    per size unless its codes have spelling variants; SKUs with equal exposure are aggregated before the join.
    """
    strata_df = (
        evidence_df.where(f"{is_in('size', SIZES)} AND t_eff > 0")
        .groupBy(*SCENARIO_KEYS, "model_colour_code", "size", "t_eff")
        .agg(*exprs(units="sum(n_eff)", skus="count(*)"))
    )
    base_size_df = strata_df.where(f"size = '{BASE_SIZE}'").select(
        exprs(
            *SCENARIO_KEYS,
            "model_colour_code",
            base_days="t_eff",
            base_units="units",
            base_skus="skus",
        )
    )
    pseudocount = literal(settings.index_prior_units)
    observed = "sum(units * base_skus * base_days / (t_eff + base_days))"
    expected = "sum(base_units * skus * t_eff / (t_eff + base_days))"
    return (
        strata_df.where(f"size != '{BASE_SIZE}'")
        .join(base_size_df, [*SCENARIO_KEYS, "model_colour_code"])
        .groupBy(*SCENARIO_KEYS, "size")
        .agg(
            *exprs(
                size_ratio_to_m=safe_divide(
                    f"{observed} + {pseudocount}", f"{expected} + {pseudocount}"
                )
            )
        )
    )


def with_size_index(evidence_df: DataFrame, settings: Settings) -> DataFrame:
    """Add `size_ratio_to_m` and `size_index`, the ratio normalised to a weighted mean of 1 per product type."""
    return join_lookup(
        evidence_df, *_build_size_index_lookup(evidence_df, settings), spread_by="sku"
    )


def _build_size_index_lookup(evidence_df: DataFrame, settings: Settings) -> Lookup:
    join_keys = (*TYPE_KEYS, "size")
    exposure_df = evidence_df.groupBy(*join_keys).agg(*exprs(days="sum(t_eff)"))
    # The broadcast has three ratios per scenario, and each window partition has at most six rows.
    with_ratio_df = exposure_df.join(
        F.broadcast(compute_size_ratios(evidence_df, settings)),
        [*SCENARIO_KEYS, "size"],
        "left",
    )
    size_ratio = "coalesce(size_ratio_to_m, 1)"
    type_window = f"OVER (PARTITION BY {', '.join(SCENARIO_KEYS)}, product_type_code)"
    type_mean = safe_divide(
        f"sum(days * {size_ratio}) {type_window}", f"sum(days) {type_window}"
    )
    size_index = safe_divide(
        size_ratio, f"IF(product_type_code IS NULL, 1, coalesce({type_mean}, 1))"
    )
    return (
        with_ratio_df.select(
            exprs(*join_keys, size_ratio_to_m=size_ratio, size_index=size_index)
        ),
        join_keys,
    )


def with_velocity(
    evidence_df: DataFrame, settings: Settings, *extra_lookups: Lookup
) -> DataFrame:
    """Add the recent sales rate, its 95% interval, the weight of the SKU's own data, and `kept_share`.

    `extra_lookups` are computed and joined together with the size and product type lookups.
    """
    lookups = [
        _build_size_index_lookup(evidence_df, settings),
        (compute_pooled_rates(evidence_df, settings), TYPE_KEYS),
        *extra_lookups,
    ]
    joined_df = join_lookups(evidence_df, lookups, spread_by="sku")
    with_prior_df = joined_df.select(
        exprs(
            "*", velocity_prior="coalesce(type_velocity, brand_velocity) * size_index"
        )
    )
    with_rate_df = with_prior_df.select(
        exprs(
            "*",
            velocity_recent=shrunk_rate(
                "n_eff", "t_eff", "velocity_prior", "prior_units"
            ),
        )
    )
    kept_prior = "coalesce(type_kept_share, brand_kept_share)"
    basis_conditions = {
        "own": f"n_eff >= {settings.own_evidence_units}",
        "blended": f"n_eff >= {BLENDED_EVIDENCE_UNITS}",
    }
    return with_rate_df.select(
        exprs(
            "*",
            velocity_recent_lo=gamma_quantile(
                "velocity_recent", "n_eff + prior_units", -Z_95
            ),
            velocity_recent_hi=gamma_quantile(
                "velocity_recent", "n_eff + prior_units", Z_95
            ),
            own_share=safe_divide(
                "t_eff", posterior_exposure("t_eff", "velocity_prior", "prior_units")
            ),
            velocity_basis=case_when(basis_conditions, "prior"),
            kept_share=shrunk_share(
                "kept_eff",
                "resolved_eff",
                kept_prior,
                literal(settings.kept_prior_units),
            ),
        )
    )
