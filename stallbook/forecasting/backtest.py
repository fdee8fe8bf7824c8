"""Backtest the forecasts at historical cutoff dates against actual sales.

The production estimators run unchanged, with every cutoff and parameter combination evaluated together as scenarios.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.forecasting.evidence import (
    IS_EVIDENCE,
    SCENARIO_KEYS,
    sales_evidence,
    with_attributes,
)
from stallbook.forecasting.restock import with_restock_rate
from stallbook.forecasting.velocity import with_velocity
from stallbook.functions.sql import exprs, safe_divide, struct_of
from stallbook.functions.statistics import poisson_deviance
from stallbook.operators.bootstrap import bootstrap_sums
from stallbook.operators.joins import join_lookup, union_all
from stallbook.operators.partitions import estimate_partition_count, repartition_by_keys
from stallbook.settings import Settings
from stallbook.storage.scratch import materialize

# Cutoffs, in days before the last day with known demand.
VELOCITY_CUTOFFS = (60, 120, 180, 240, 300)
RESTOCK_CUTOFFS = (180, 210, 240, 270)
VELOCITY_TARGET_DAYS = 60

METRICS = {
    "poisson_deviance": lambda predicted: poisson_deviance("actual_units", predicted),
    "mean_abs_error": lambda predicted: f"abs(actual_units - {predicted})",
}


def get_history_as_of_cutoffs(daily_df: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Return the daily fact rows up to each cutoff, with the latest snapshot and demand dates set to that cutoff.

    A single window pass per SKU computes `age` for every cutoff, so rows are exploded only after the shuffle and
    the sort. Reads `daily_df` twice, so materialize it first.
    """
    later_days_window = (
        "OVER (PARTITION BY sku ORDER BY date_day DESC ROWS UNBOUNDED PRECEDING)"
    )
    cutoff_structs = (
        struct_of(
            cutoff_date=cutoff,
            age=f"count_if({IS_EVIDENCE} AND date_day <= {cutoff}) {later_days_window} - 1",
        )
        for cutoff in _cutoff_date_exprs(cutoffs)
    )
    history_df = (
        repartition_by_keys(daily_df, ["sku"], estimate_partition_count(daily_df))
        .select(exprs("*", _views=f"array({', '.join(cutoff_structs)})"))
        .selectExpr(*daily_df.columns, "inline(_views)")
        .where("date_day <= cutoff_date")
    )
    return history_df.withColumns(
        dict.fromkeys(
            ("latest_snapshot_date", "latest_demand_date"), F.col("cutoff_date")
        )
    )


def aggregate_sales_after_cutoffs(
    daily_df: DataFrame, cutoffs: Sequence[int], start_offset: int, end_offset: int
) -> DataFrame:
    """Aggregate evidence days and units ordered per cutoff and SKU, `(start_offset, end_offset]` days after the cutoff."""
    return (
        _with_cutoffs(daily_df.where(IS_EVIDENCE), cutoffs)
        .where(
            f"datediff(date_day, cutoff_date) BETWEEN {start_offset + 1} AND {end_offset}"
        )
        .groupBy("cutoff_date", "sku")
        .agg(*exprs(target_days="count(*)", actual_units="sum(units_ordered)"))
    )


def backtest_velocity(
    daily_df: DataFrame,
    attributes_df: DataFrame,
    settings: Settings,
    half_lives: Sequence[int] | None = None,
    prior_units: Sequence[float] | None = None,
) -> DataFrame:
    """Return actual, predicted and baseline units per scenario and SKU with evidence before and after the cutoff.

    The baseline is the heuristic a seller would apply manually: the recent rate if it is based on enough sales,
    falling back to the lifetime rate and then to the product type's rate.
    """
    history_df = _build_evidence_at_cutoffs(
        daily_df, attributes_df, VELOCITY_CUTOFFS, settings, half_lives, prior_units
    )
    # Drop `months`: it accounts for most of the row size and only the seasonal curves use it.
    evidence_df = materialize(history_df.drop("months"), "past-evidence")
    type_keys = [*SCENARIO_KEYS, "product_type_code"]
    type_rates_df = evidence_df.groupBy(type_keys).agg(
        *exprs(type_life_rate=safe_divide("sum(life_units)", "sum(life_days)"))
    )
    estimates_df = join_lookup(
        with_velocity(evidence_df, settings), type_rates_df, type_keys, spread_by="sku"
    )
    baseline_rate = (
        f"CASE WHEN r180_units >= {settings.own_evidence_units} THEN r180_units / r180_days "
        f"WHEN life_units >= {settings.own_evidence_units} THEN life_units / life_days ELSE type_life_rate END"
    )
    return (
        estimates_df.where("life_days > 0")
        .withColumnRenamed("latest_snapshot_date", "cutoff_date")
        .join(
            aggregate_sales_after_cutoffs(
                daily_df, VELOCITY_CUTOFFS, 0, VELOCITY_TARGET_DAYS
            ),
            ["cutoff_date", "sku"],
        )
        .select(
            exprs(
                "half_life_days",
                "prior_units",
                "cutoff_date",
                "sku",
                "target_days",
                "actual_units",
                predicted_units="velocity_recent * target_days",
                baseline_units=f"{baseline_rate} * target_days",
                velocity_basis="velocity_basis",
                units_lo="velocity_recent_lo * target_days",
                units_hi="velocity_recent_hi * target_days",
            )
        )
    )


def compute_interval_coverage(backtest_df: DataFrame) -> DataFrame:
    """Count the SKUs whose actual rate fell below, within and above the interval, per cutoff and velocity basis.

    The interval describes the rate at the cutoff. It accounts for neither sampling noise in later sales nor
    seasonality, so it covers well under 95% of actual rates.
    """
    inside_count = "count_if(actual_units BETWEEN units_lo AND units_hi)"
    return (
        backtest_df.where("units_lo IS NOT NULL")
        .groupBy("cutoff_date", "velocity_basis")
        .agg(
            *exprs(
                skus="count(*)",
                skus_below="count_if(actual_units < units_lo)",
                skus_inside=inside_count,
                skus_above="count_if(actual_units > units_hi)",
                inside_share=safe_divide(inside_count, "count(*)"),
            )
        )
    )


def search_parameters(
    daily_df: DataFrame,
    attributes_df: DataFrame,
    settings: Settings,
    half_lives: Sequence[int] = (30, 60, 120),
    prior_units: Sequence[int] = (1, 3, 10),
) -> DataFrame:
    """Grid search half-life and prior weight, returning each combination's backtest error and flagging the best."""
    backtest_df = backtest_velocity(
        daily_df, attributes_df, settings, half_lives, prior_units
    )
    errors_df = backtest_df.where("predicted_units > 0 AND actual_units >= 0").select(
        exprs(
            "half_life_days",
            prior_units="int(prior_units)",
            **{name: metric("predicted_units") for name, metric in METRICS.items()},
        )
    )
    # One unscored row per combination keeps it in the result even if it has nothing to score.
    param_structs = (
        struct_of(half_life_days=str(h), prior_units=str(p))
        for h, p in product(half_lives, prior_units)
    )
    grid_df = daily_df.sparkSession.sql(
        f"SELECT inline(array({', '.join(param_structs)}))"
    )
    scores_df = (
        union_all([errors_df, grid_df])
        .groupBy(grid_df.columns)
        .agg(
            *exprs(
                scored_rows="count(poisson_deviance)",
                **{name: f"avg({name})" for name in METRICS},
            )
        )
    )
    # An unpartitioned window is safe here: there is only one row per combination.
    rank_order = (
        "ORDER BY round(poisson_deviance, 9) NULLS LAST, half_life_days, prior_units"
    )
    return scores_df.select(exprs("*", is_best=f"row_number() OVER ({rank_order}) = 1"))


def compare_to_baseline(backtest_df: DataFrame, replicates: int = 4000) -> DataFrame:
    """Return each error metric's change relative to the baseline, with a 95% bootstrap interval.

    Rows for the same SKU are not independent, so resampling is clustered by SKU.
    """
    error_exprs = {
        f"{name}_{estimator}": f"sum({metric(f'{estimator}_units')})"
        for name, metric in METRICS.items()
        for estimator in ("predicted", "baseline")
    }
    valid_df = backtest_df.where(
        "predicted_units > 0 AND baseline_units > 0 AND actual_units >= 0"
    )
    sku_errors_df = materialize(
        valid_df.groupBy("sku").agg(*exprs(**error_exprs)), "sku-errors"
    )
    observed_df = sku_errors_df.agg(
        *exprs(skus="count(*)", **{name: f"sum({name})" for name in error_exprs})
    )

    def build_metric_summary(name: str) -> str:
        change = (
            f"round({safe_divide(f'{name}_predicted', f'{name}_baseline')} - 1, 12)"
        )
        return struct_of(
            metric=f"'{name}'",
            skus="max(skus)",
            relative_change=f"max({change}) FILTER (WHERE replicate IS NULL)",
            change_lo=f"percentile({change}, 0.025) FILTER (WHERE replicate IS NOT NULL)",
            change_hi=f"percentile({change}, 0.975) FILTER (WHERE replicate IS NOT NULL)",
        )

    totals_df = union_all(
        [
            observed_df,
            bootstrap_sums(sku_errors_df, "sku", list(error_exprs), replicates),
        ]
    )
    return totals_df.select(
        exprs(metrics=f"array({', '.join(map(build_metric_summary, METRICS))})")
    ).selectExpr("inline(metrics)")


def backtest_restock_rate(
    daily_df: DataFrame, attributes_df: DataFrame, settings: Settings
) -> DataFrame:
    """Compare the restock forecast with actual sales after the lead time, per cutoff and product type."""
    evidence_df = materialize(
        _build_evidence_at_cutoffs(daily_df, attributes_df, RESTOCK_CUTOFFS, settings),
        "past-evidence",
    )
    forecasts_df = with_restock_rate(evidence_df, settings)
    actuals_df = aggregate_sales_after_cutoffs(
        daily_df,
        RESTOCK_CUTOFFS,
        settings.lead_days,
        settings.lead_days + settings.horizon_days,
    )
    predicted_units = "sum(velocity_restock * target_days)"
    return (
        forecasts_df.withColumnRenamed("latest_snapshot_date", "cutoff_date")
        .join(actuals_df, ["cutoff_date", "sku"])
        .where("velocity_restock IS NOT NULL")
        .groupBy("cutoff_date", "product_type_code")
        .agg(
            *exprs(
                skus="count(*)",
                target_days="sum(target_days)",
                actual_units="sum(actual_units)",
                predicted_units=predicted_units,
                forecast_ratio=safe_divide(predicted_units, "sum(actual_units)"),
            )
        )
    )


def _cutoff_date_exprs(cutoffs: Sequence[int]) -> list[str]:
    return [f"latest_demand_date - {days_back}" for days_back in cutoffs]


def _with_cutoffs(daily_df: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    return daily_df.selectExpr(
        "*", f"explode(array({', '.join(_cutoff_date_exprs(cutoffs))})) AS cutoff_date"
    )


def _build_evidence_at_cutoffs(
    daily_df: DataFrame,
    attributes_df: DataFrame,
    cutoffs: Sequence[int],
    settings: Settings,
    half_lives: Sequence[int] | None = None,
    prior_units: Sequence[float] | None = None,
) -> DataFrame:
    evidence_df = sales_evidence(
        get_history_as_of_cutoffs(daily_df, cutoffs), settings, half_lives, prior_units
    )
    return with_attributes(evidence_df, attributes_df)
