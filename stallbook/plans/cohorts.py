"""Cohort analysis: compare designs by days since launch."""

from pyspark.sql import DataFrame

from stallbook.functions.money import round_money
from stallbook.functions.sql import exprs, sum_or_zero
from stallbook.operators.joins import union_all
from stallbook.operators.latest import scalar_aggregate
from stallbook.operators.timeline import fill_gaps

_DESIGN_COLUMNS = ("model_code", "model_name", "collection", "launch_date")


def build_launch_curves(daily_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute daily units and running totals per design, from launch through the latest sale across all designs.

    Pre-launch sales are included in the totals from day 0. Scans `daily_sales` twice, so materialize it first.
    """
    launched = products.where("launch_date IS NOT NULL").select("sku", *_DESIGN_COLUMNS)
    events = union_all(
        [
            daily_sales.join(launched, "sku"),
            launched.select(exprs("*", delivered_date="launch_date")),
        ]
    )
    cumulative_window = "OVER (PARTITION BY model_code ORDER BY days_since_launch)"
    curves = (
        events.groupBy(
            exprs(
                *_DESIGN_COLUMNS,
                days_since_launch="greatest(datediff(delivered_date, launch_date), 0)",
            )
        )
        .agg(
            *exprs(
                units_that_day=sum_or_zero(
                    "units_delivered", "delivered_date >= launch_date"
                ),
                **{
                    name: sum_or_zero(name)
                    for name in ("units_delivered", "revenue", "contribution_margin")
                },
            )
        )
        .withColumn("last_day", scalar_aggregate(daily_sales, "max(delivered_date)"))
        .select(
            exprs(
                "model_code",
                "days_since_launch",
                *_DESIGN_COLUMNS[1:],
                units_delivered="units_that_day",
                units_to_date=f"sum(units_delivered) {cumulative_window}",
                revenue_to_date=round_money(f"sum(revenue) {cumulative_window}"),
                margin_to_date=round_money(
                    f"sum(contribution_margin) {cumulative_window}"
                ),
                age="datediff(last_day, launch_date)",
            )
        )
    )
    filled = fill_gaps(
        curves.where("age >= 0"),
        ["model_code"],
        "days_since_launch",
        "age",
        {"units_delivered": "0"},
    )
    return filled.drop("age", "is_observed")
