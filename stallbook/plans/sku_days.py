"""Start-of-day stock and daily demand per SKU."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stallbook.functions.sql import exprs, literal, is_in
from stallbook.operators.joins import join_lookup, union_all
from stallbook.operators.partitions import repartition_by_keys
from stallbook.operators.timeline import fill_gaps
from stallbook.storage.scratch import materialize

DEMAND_UNITS = (
    "units_ordered",
    "units_kept",
    "units_unredeemed",
    "units_returned",
    "units_in_flight",
    "units_cancelled",
)
# Stock in a returns warehouse cannot be ordered, so it is counted separately.
START_OF_DAY_UNITS = {
    "units_available_sod": "IF(at_returns, 0, units_available)",
    "units_fit_sod": "IF(at_returns, 0, units_fit)",
    "units_freeze_sod": "IF(at_returns, 0, units_freeze)",
    "units_unsellable_sod": "IF(at_returns, 0, units_quarantine + units_defect + units_expired + units_utilization)",
    "units_fit_at_returns_sod": "IF(at_returns, units_fit, 0)",
}
# Measures used to estimate sales rates.
RATE_MEASURES = (
    "units_available_sod",
    "units_ordered",
    "units_kept",
    "units_in_flight",
)


@dataclass(frozen=True)
class SkuActivity:
    """Materialized SKU-day rows with stock or demand, and the reporting calendar derived from them.

    Days are numbered from the Unix epoch. Each report is an end-of-day snapshot, used as the next day's opening stock.
    """

    rows: DataFrame
    reported_mornings: list[int]
    last_demand_day: int | None

    def listed_days(self) -> DataFrame:
        """Return the days each SKU was listed at a known warehouse, including its first day and all in-stock days."""
        return self.rows.where("is_resolved").select(
            exprs(
                date_day="date_from_unix_date(day_no)",
                sku="sku",
                is_in_stock="units_available_sod > 0",
                **self._day_flags(),
                **self._demand(),
                **self._latest_dates(),
            )
        )

    def all_days(self, num_partitions: int | None = None) -> DataFrame:
        """Return one row per SKU and calendar day since its first listing, with null stock where the report is missing.

        The result is partitioned by SKU, and the row count per SKU is bounded by the number of calendar days.
        """
        sku_window = "OVER (PARTITION BY sku ORDER BY day_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        sparse_days = (
            repartition_by_keys(
                self.rows.where(f"sku IS NOT NULL AND day_no <= {self._today}"),
                ["sku"],
                num_partitions,
            )
            .select(
                exprs(
                    "*",
                    first_listed=f"min(IF(is_resolved, day_no, NULL)) {sku_window}",
                    first_stocked=f"min(IF(units_fit_sod > 0, day_no, NULL)) {sku_window}",
                )
            )
            .where("day_no >= first_listed")
        )
        fill_values = dict.fromkeys((*START_OF_DAY_UNITS, *self._demand()), "NULL")
        dense_days = fill_gaps(sparse_days, ["sku"], "day_no", self._today, fill_values)
        available_units = "coalesce(units_available_sod, 0)"
        return dense_days.select(
            exprs("*", has_report=is_in("day_no", self.reported_mornings))
        ).select(
            exprs(
                date_day="date_from_unix_date(day_no)",
                sku="sku",
                is_report_missing="NOT has_report",
                **{
                    name: f"IF(has_report, coalesce({name}, 0), NULL)"
                    for name in START_OF_DAY_UNITS
                },
                is_in_stock=f"IF(has_report, {available_units} > 0, NULL)",
                is_stockout_day=f"IF(has_report, ({available_units} = 0 AND day_no >= first_stocked) IS TRUE, NULL)",
                **self._day_flags(),
                **self._demand(),
                first_stocked_date="date_from_unix_date(first_stocked)",
                **self._latest_dates(),
            )
        )

    @property
    def _today(self) -> str:
        return f"int({literal(max(self.reported_mornings, default=None))})"

    def _day_flags(self) -> dict[str, str]:
        return {
            "is_demand_known": f"(day_no <= {literal(self.last_demand_day)}) IS TRUE",
            "is_latest_day": f"day_no = {self._today}",
        }

    def _demand(self) -> dict[str, str]:
        demand_columns = [
            name
            for name in (*DEMAND_UNITS, "sku_orders_count")
            if name in self.rows.columns
        ]
        return {name: f"coalesce({name}, 0)" for name in demand_columns}

    def _latest_dates(self) -> dict[str, str]:
        return {
            "latest_snapshot_date": f"date_from_unix_date({self._today} - 1)",
            "latest_demand_date": f"date_from_unix_date({literal(self.last_demand_day)})",
        }


def build_sku_activity(
    stock: DataFrame,
    warehouse_attributes: DataFrame,
    demand: DataFrame | None = None,
    measures: Sequence[str] = (),
) -> SkuActivity:
    """Aggregate end-of-day `stock` (at any grain, with a `warehouse_id` column) and daily `demand` by SKU and day.

    The inputs are unioned and aggregated together to avoid a join. Stock at an unknown warehouse counts as zero
    but still marks its day as reported. The result is materialized, which prevents column pruning; pass
    `measures` to select only the required columns and avoid parsing or shuffling the rest.
    """
    warehouse_flags = warehouse_attributes.select(
        exprs("warehouse_id", at_returns="warehouse_role = 'returns'")
    )
    records = join_lookup(
        stock, warehouse_flags, ["warehouse_id"], spread_by="sku, snapshot_date"
    ).select(
        exprs(
            "sku",
            day_no="unix_date(snapshot_date) + 1",
            is_resolved="warehouse_id IS NOT NULL",
            **{
                name: f"IF(warehouse_id IS NULL, 0, {units})"
                for name, units in START_OF_DAY_UNITS.items()
            },
        )
    )
    all_measures, has_demand = list(START_OF_DAY_UNITS), "false"
    if demand is not None:
        records = union_all(
            [records, demand.select(exprs("*", day_no="unix_date(date_day)"))]
        )
        all_measures, has_demand = [
            *all_measures,
            *DEMAND_UNITS,
            "sku_orders_count",
        ], "units_ordered IS NOT NULL"
    agg_exprs = exprs(
        is_resolved="max(is_resolved)",
        **{name: f"sum({name})" for name in measures or all_measures},
    )
    daily_totals = materialize(
        records.groupBy("sku", "day_no").agg(*agg_exprs), "sku-activity"
    )

    reported_days, demand_days = daily_totals.selectExpr(
        "collect_set(IF(is_resolved IS NOT NULL, day_no, NULL))",
        f"collect_set(IF({has_demand}, day_no, NULL))",
    ).first()
    reported_days = sorted(reported_days)
    last_demand_day = max(
        (day for day in demand_days if reported_days and day <= reported_days[-1]),
        default=None,
    )
    return SkuActivity(daily_totals, reported_days, last_demand_day)


def compute_stockout_history(sku_days: DataFrame) -> DataFrame:
    """Summarize `all_days` output per SKU: latest opening stock, current stockout length and recent stockout days."""
    latest_stock = {
        name: f"max(IF(is_latest_day, {name}, NULL))" for name in START_OF_DAY_UNITS
    }
    in_last_90_days = (
        "date_day BETWEEN latest_snapshot_date - 89 AND latest_snapshot_date"
    )
    sold_out_since = "coalesce(last_in_stock_date, first_stocked_date - 1)"
    summary = sku_days.groupBy("sku").agg(
        *exprs(
            **latest_stock,
            today="max(date_day)",
            first_stocked_date="max(first_stocked_date)",
            last_in_stock_date="max(IF(is_in_stock AND NOT is_latest_day, date_day, NULL))",
            is_stockout_now="bool_or(is_latest_day AND is_stockout_day) IS TRUE",
            stockout_days_90=f"int(count_if(is_stockout_day AND {in_last_90_days}))",
        )
    )
    stockout_duration = f"IF(is_stockout_now, datediff(today, {sold_out_since}), NULL)"
    return summary.select(exprs("*", stockout_run_days=stockout_duration)).drop("today")
