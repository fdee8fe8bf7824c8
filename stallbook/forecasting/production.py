"""Plan print runs from the restock list. All sizes of a colourway are printed together."""

from pyspark.sql import DataFrame

from stallbook.functions.sql import exprs, safe_divide, sum_or_zero
from stallbook.operators.versions import join_effective_version


def plan_print_runs(restock_df: DataFrame, costs_df: DataFrame) -> DataFrame:
    """Compute units to produce, net of current stock, and their cost per size of each colourway with a restock candidate.

    A surplus in one size never offsets another. Window partitions are small: one row per size of a colourway.
    """
    cost_versions_df = costs_df.select("sku", "valid_from", "valid_to", "unit_cost")
    skus_df = restock_df.where("model_colour_code IS NOT NULL")
    gross_units = sum_or_zero("units_kept_horizon")
    units_on_hand = sum_or_zero("units_available_sod")
    run_window = "OVER (PARTITION BY model_colour_code)"
    sizes_df = (
        join_effective_version(
            skus_df, cost_versions_df, "sku", "latest_snapshot_date", spread_by="sku"
        )
        .groupBy("model_colour_code", "size")
        .agg(
            *exprs(
                candidate_skus="count_if(is_restock_candidate)",
                gross_units=gross_units,
                units_on_hand=units_on_hand,
                net_units=f"greatest({gross_units} - {units_on_hand}, 0)",
                _cost="max(unit_cost)",
            )
        )
        .select(
            exprs(
                "*",
                run_units=f"sum(net_units) {run_window}",
                _is_planned=f"sum(candidate_skus) {run_window} > 0",
            )
        )
    )
    output_cols = exprs(
        "*",
        size_share=safe_divide("net_units", "run_units"),
        unit_cost="_cost",
        batch_cost="net_units * _cost",
    )
    return (
        sizes_df.where("_is_planned").select(output_cols).drop("_cost", "_is_planned")
    )


def find_candidates_without_colourway(restock_df: DataFrame) -> DataFrame:
    """Return restock candidates that cannot be assigned to a print run because their SKU code gives no colourway."""
    unassigned_df = restock_df.where(
        "is_restock_candidate AND model_colour_code IS NULL"
    )
    return unassigned_df.select(
        "sku", "product_name", "units_available_sod", "units_kept_horizon"
    )
