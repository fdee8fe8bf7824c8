"""Change detection between two snapshots of the order line fact table."""

from pyspark.sql import DataFrame

from stallbook.functions.money import round_money
from stallbook.functions.sql import exprs, case_when
from stallbook.operators.joins import find_differences
from stallbook.plans.layouts import FACT_LINE_COLUMNS

_AMOUNT_COLUMNS = ("revenue", "fee_total", "cogs", "contribution_margin")


def diff_order_lines(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the lines that were added, removed or restated in any column, with the delta of each measure."""

    def delta_expr(measure: str) -> str:
        return f"coalesce(actual.{measure}, 0) - coalesce(expected.{measure}, 0)"

    return find_differences(
        before.select(*FACT_LINE_COLUMNS), after, ["order_id", "line_index"]
    ).select(
        exprs(
            "order_id",
            "line_index",
            change_kind=case_when(
                {"added": "expected IS NULL", "removed": "actual IS NULL"}, "restated"
            ),
            **{
                name: f"actual.{name}"
                for name in ("sku", "delivered_date", "line_status")
            },
            previous_line_status="expected.line_status",
            loss_reason="actual.loss_reason",
            units_delivered_change=delta_expr("units_delivered"),
            **{
                f"{name}_change": round_money(delta_expr(name))
                for name in _AMOUNT_COLUMNS
            },
        )
    )
