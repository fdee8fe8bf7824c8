"""All models over one set of raw tables, wired together."""

import threading
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from stallbook.forecasting import evidence, restock, velocity
from stallbook.functions.sql import exprs
from stallbook.operators.key_ranges import KeyRanges
from stallbook.operators.latest import get_latest_per_key
from stallbook.operators.partitions import estimate_partition_count
from stallbook.parallel import JobPool
from stallbook.plans import (
    availability,
    catalogue,
    costs,
    deliveries,
    layouts,
    lines,
    orders,
    sales,
    settlement,
    stock,
    warehouses,
)
from stallbook.plans.calendar import build_calendar
from stallbook.plans.sku_days import (
    RATE_MEASURES,
    SkuActivity,
    build_sku_activity,
    compute_stockout_history,
)
from stallbook.plans.turnover import stage_monthly_turnover
from stallbook.settings import Settings
from stallbook.sources.tables import RawData, RawTables, get_load_order_columns
from stallbook.storage.scratch import materialize

# Steps that a published model contains, so that they are read from it and not computed again.
_CONTAINED_IN = {
    "stock_daily": "located_shelves",
    "product_dimension": "products",
    "order_lines_fact": "valued_lines",
    "stock_sku_daily_fact": "listed_days",
    "restock_report": "velocities",
}


def step(build: Callable[["Models"], DataFrame]) -> property:
    """A frame that is built on first use, once, also when several threads ask for it."""
    name = build.__name__

    @wraps(build)
    def frame(self: "Models") -> DataFrame:
        with self._locks[name]:
            if name not in self._frames:
                built = build(self)
                if name in self._reused:
                    self.use(name, materialize(built, name))
                else:
                    self._frames[name] = built
            return self._frames[name]

    return property(frame)


class Models:
    """Every model as an attribute, built from `raw` only when it is asked for.

    Steps are lazy plans but for their lookups, so the optimizer prunes each to what its consumer needs. A job that
    reads a step several times names it in `reused`, and it is then computed once into a scratch table.
    """

    ORDER_SOURCES = ("orders_stats", "business_orders", "cogs_by_sku")

    def __init__(
        self,
        raw: RawTables | Mapping[str, DataFrame],
        settings: Settings = Settings(),
        reused: Collection[str] = (),
    ):
        self.raw = raw
        self.settings = settings
        self._reused = reused
        self._frames: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = defaultdict(threading.Lock)

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        data: RawData,
        settings: Settings = Settings(),
        reused: Collection[str] = (),
    ) -> "Models":
        """The models over the raw tables in a folder."""
        return cls(RawTables.of(spark, data), settings, reused)

    @classmethod
    def of_orders(
        cls, raw: RawTables, orders: KeyRanges, settings: Settings = Settings()
    ) -> "Models":
        """The order models for some `orders` only. No other order's records are shuffled."""
        narrowed = {
            "orders_stats": orders.rows_in(raw["orders_stats"], "id"),
            "business_orders": orders.rows_in(raw["business_orders"], "orderid"),
            "cogs_by_sku": raw["cogs_by_sku"],
        }
        return cls(narrowed, settings)

    def __getitem__(self, name: str) -> DataFrame:
        return (
            getattr(self, name)
            if isinstance(getattr(Models, name, None), property)
            else self.raw[name]
        )

    def use(self, name: str, frame: DataFrame) -> None:
        """Let dependants that are not built yet read `frame`, such as a published table, for this step."""
        self._frames[name] = frame
        if name in _CONTAINED_IN:
            self._frames[_CONTAINED_IN[name]] = frame

    def prepare(self, spark: SparkSession, *names: str) -> None:
        """Build independent steps side by side, which pays when they write scratch tables."""
        with JobPool(spark) as pool:
            list(pool.map(self.__getitem__, names))

    # Orders

    @step
    def order_records(self) -> DataFrame:
        return orders.stage_orders(self.raw["orders_stats"])

    @step
    def priced_lines(self) -> DataFrame:
        return orders.stage_lines(lines.with_order_fees(self.order_records))

    @step
    def unpriced_lines(self) -> DataFrame:
        """`priced_lines` for consumers that only count units."""
        if "priced_lines" in self._reused:
            return self.priced_lines
        return orders.stage_lines(self.order_records, units_only=True)

    @step
    def orders_staged(self) -> DataFrame:
        return self.order_records.drop(*orders.NESTED_COLUMNS)

    @step
    def order_lines_staged(self) -> DataFrame:
        return self.priced_lines.selectExpr(*layouts.STAGED_LINE_COLUMNS)

    @step
    def order_line_events_staged(self) -> DataFrame:
        return orders.stage_line_events(self.unpriced_lines)

    @step
    def order_fees_staged(self) -> DataFrame:
        return orders.stage_fees(self.order_records)

    @step
    def order_payments_staged(self) -> DataFrame:
        return orders.stage_payments(self.order_records)

    @step
    def business_orders_staged(self) -> DataFrame:
        return deliveries.stage_deliveries(self.raw["business_orders"])

    @step
    def explained_deliveries(self) -> DataFrame:
        return deliveries.with_cancellation_reasons(
            self.business_orders_staged, self.settings.pickup_storage_days
        )

    @step
    def delivery_reasons(self) -> DataFrame:
        """`explained_deliveries` for consumers that need only each order's reason."""
        if "business_orders_staged" in self._reused:
            explained = self.explained_deliveries
        else:
            staged = deliveries.stage_deliveries(
                self.raw["business_orders"], cancelled_routes_only=True
            )
            explained = deliveries.with_cancellation_reasons(
                staged, self.settings.pickup_storage_days
            )
        return explained.select("order_id", "cancellation_reason", "reason_is_inferred")

    @step
    def cancellation_reasons(self) -> DataFrame:
        return self.explained_deliveries.where("order_status_coarse = 'CANCELLED'")

    @step
    def lines_with_outcomes(self) -> DataFrame:
        return lines.with_outcomes(self.priced_lines)

    @step
    def lines_with_fees(self) -> DataFrame:
        return lines.with_allocated_fees(self.lines_with_outcomes)

    @step
    def lines_with_reasons(self) -> DataFrame:
        return lines.with_loss_reasons(self.lines_with_fees, self.delivery_reasons)

    @step
    def order_line_outcomes(self) -> DataFrame:
        is_stored = "lines_with_reasons" in self._reused
        outcomes = (
            self.lines_with_reasons
            if is_stored
            else lines.with_outcomes(self.unpriced_lines)
        )
        return outcomes.selectExpr(*layouts.LINE_OUTCOME_COLUMNS)

    @step
    def order_fee_allocation(self) -> DataFrame:
        allocated = (
            self.lines_with_reasons
            if "lines_with_reasons" in self._reused
            else self.lines_with_fees
        )
        return allocated.selectExpr(
            "order_id", "line_index", "is_anchor", "fee_share", *lines.FEE_COLUMNS
        )

    @step
    def outcomes_with_reasons(self) -> DataFrame:
        """`lines_with_reasons` for consumers that need no money."""
        if "lines_with_reasons" in self._reused:
            return self.lines_with_reasons
        return lines.with_loss_reasons(self.order_line_outcomes, self.delivery_reasons)

    @step
    def order_line_loss_reasons(self) -> DataFrame:
        return self.outcomes_with_reasons.selectExpr(
            "order_id", "line_index", *layouts.LINE_LOSS_COLUMNS
        )

    # Money

    @step
    def unit_costs_staged(self) -> DataFrame:
        return costs.stage_unit_costs(self.raw["cogs_by_sku"])

    @step
    def settlement_lines_staged(self) -> DataFrame:
        return settlement.stage_settlement(self.raw["goods_realization"])

    @step
    def settlement_comparison(self) -> DataFrame:
        subsidised = orders.stage_lines(orders.with_subsidy_totals(self.order_records))
        return settlement.compare_revenue_formulas(
            lines.with_outcomes(subsidised), self.settlement_lines_staged
        )

    @step
    def order_lines_fact(self) -> DataFrame:
        valued = lines.with_margin(self.lines_with_reasons, self.unit_costs_staged)
        return valued.selectExpr(
            *layouts.LINE_OUTCOME_COLUMNS,
            *layouts.LINE_CONTEXT_COLUMNS,
            *layouts.LINE_LOSS_COLUMNS,
            *lines.FEE_COLUMNS,
            *layouts.LINE_AMOUNT_COLUMNS,
        )

    @step
    def lines_with_margin(self) -> DataFrame:
        """The order line fact without loss reasons, which spares reading the deliveries."""
        return lines.with_margin(self.lines_with_fees, self.unit_costs_staged)

    @step
    def valued_lines(self) -> DataFrame:
        """The columns of the order line fact that daily sales are summed from."""
        return self.lines_with_margin.selectExpr(
            "order_id",
            "sku",
            "is_test_order",
            "delivered_date",
            "units_delivered",
            *sales.SALES_AMOUNT_COLUMNS,
        )

    @step
    def sales_daily_fact(self) -> DataFrame:
        return sales.aggregate_daily_sales(self.valued_lines)

    @step
    def sku_demand_daily(self) -> DataFrame:
        return sales.aggregate_daily_demand(self.order_line_outcomes)

    @step
    def sales_report_daily(self) -> DataFrame:
        return sales.build_sales_report(
            self.order_lines_fact, self.product_descriptions
        )

    # Catalogue

    @step
    def listings(self) -> DataFrame:
        """Which SKUs each snapshot lists; a pair may repeat."""
        listed = (
            self.offers
            if "offers" in self._reused
            else catalogue.parse_catalogue_listings(self.raw["offer_mappings"])
        )
        return listed.select("sku", "snapshot_date")

    @step
    def offers(self) -> DataFrame:
        return catalogue.stage_offers(self.raw["offer_mappings"])

    @step
    def offers_staged(self) -> DataFrame:
        return self.offers.drop(*get_load_order_columns(self.offers))

    @step
    def listed_skus(self) -> DataFrame:
        listed = (
            self.product_descriptions
            if "product_descriptions" in self._reused
            else self.listings
        )
        return listed.select("sku").distinct()

    @step
    def sku_types(self) -> DataFrame:
        return self.listed_skus.select(
            exprs("sku", product_type_code=catalogue.TYPE_CODE)
        )

    @step
    def sku_code_attributes(self) -> DataFrame:
        return catalogue.parse_skus(self.listed_skus, self.raw["product_codes"])

    @step
    def last_cards(self) -> DataFrame:
        if "offers" in self._reused:
            cards = get_latest_per_key(self.offers, ["sku"], ["snapshot_date"])
        else:
            cards = catalogue.stage_offers(
                self.raw["offer_mappings"], last_seen_only=True
            )
        return catalogue.with_catalogue_status(cards, self.listings)

    @step
    def products(self) -> DataFrame:
        decoded = catalogue.parse_skus(self.last_cards, self.raw["product_codes"])
        return catalogue.with_design_attributes(decoded, self.raw["product_models"])

    @step
    def product_descriptions(self) -> DataFrame:
        return self.products.selectExpr(*layouts.PRODUCT_DESCRIPTION_COLUMNS)

    @step
    def product_dimension(self) -> DataFrame:
        return catalogue.product_dimension(
            self.products, self.settlement_lines_staged, self.order_line_outcomes
        )

    # Stock

    @step
    def warehouses_staged(self) -> DataFrame:
        return warehouses.stage_warehouses(self.raw["warehouses"])

    @step
    def stock_partitions(self) -> int:
        """The number of partitions for the daily series, which all grow with the stock reports."""
        return estimate_partition_count(self.raw["stock_reports"])

    @step
    def shelves(self) -> DataFrame:
        return stock.deduplicate_stock_records(
            stock.parse_stock_records(self.raw["stock_reports"]), self.stock_partitions
        )

    @step
    def sku_shelves(self) -> DataFrame:
        return self.shelves.where("sku IS NOT NULL")

    @step
    def located_shelves(self) -> DataFrame:
        """`stock_daily` before labels are merged, for consumers that sum further anyway."""
        return warehouses.with_warehouse_ids(self.sku_shelves, self.warehouses_staged)

    @step
    def stock_levels_staged(self) -> DataFrame:
        return stock.unpivot_stock_levels(self.shelves).selectExpr(
            *stock.STOCK_RECORD_KEY, "stock_type", "sku", "units", "is_empty_stock"
        )

    @step
    def stock_daily(self) -> DataFrame:
        merged = stock.aggregate_stock_by_sku(self.sku_shelves, self.stock_partitions)
        located = warehouses.with_warehouse_ids(merged, self.warehouses_staged)
        return located.selectExpr(
            "snapshot_date",
            "sku",
            "warehouse_name",
            "warehouse_id",
            "reported_sku",
            *stock.UNIT_COLUMNS,
            "is_out_of_stock",
        )

    @step
    def warehouse_dimension(self) -> DataFrame:
        return warehouses.warehouse_dimension(
            self.warehouses_staged, self.raw["warehouse_attributes"], self.sku_shelves
        )

    @step
    def calendar_dimension(self) -> DataFrame:
        return build_calendar(self.raw["stock_reports"])

    @step
    def inventory_daily_fact(self) -> DataFrame:
        return stock.build_dense_inventory(self.stock_daily, self.stock_partitions)

    @step
    def turnover_monthly_fact(self) -> DataFrame:
        return stage_monthly_turnover(self.raw["goods_turnover"])

    @step
    def stock_days(self) -> DataFrame:
        """`stock_sku_daily_fact` without demand, which spares reading the orders."""
        return build_sku_activity(
            self.located_shelves, self.raw["warehouse_attributes"]
        ).all_days(self.stock_partitions)

    @step
    def activity(self) -> SkuActivity:
        return build_sku_activity(
            self.located_shelves,
            self.raw["warehouse_attributes"],
            self.sku_demand_daily,
        )

    @step
    def listed_days(self) -> DataFrame:
        """The rows of `stock_sku_daily_fact` that estimates depend on, which need no filled calendar."""
        return self.activity.listed_days()

    @step
    def rate_days(self) -> DataFrame:
        """`listed_days` for consumers that only estimate sales rates."""
        attributes = self.raw["warehouse_attributes"]
        return build_sku_activity(
            self.located_shelves, attributes, self.sku_demand_daily, RATE_MEASURES
        ).listed_days()

    @step
    def stock_sku_daily_fact(self) -> DataFrame:
        return self.activity.all_days(self.stock_partitions)

    # Estimates

    @step
    def sales_evidence(self) -> DataFrame:
        return evidence.sales_evidence(self.listed_days, self.settings)

    @step
    def evidence_by_type(self) -> DataFrame:
        return materialize(
            evidence.with_attributes(self.sales_evidence, self.sku_types), "evidence"
        )

    @step
    def evidence_by_size(self) -> DataFrame:
        return materialize(
            evidence.with_attributes(self.sales_evidence, self.sku_code_attributes),
            "evidence",
        )

    @step
    def velocities(self) -> DataFrame:
        return velocity.with_velocity(self.evidence_by_size, self.settings)

    @step
    def restock_rates(self) -> DataFrame:
        return restock.with_explanation(
            restock.with_restock_rate(self.evidence_by_size, self.settings),
            self.settings,
        )

    @step
    def stockouts(self) -> DataFrame:
        return compute_stockout_history(self.stock_sku_daily_fact)

    @step
    def restock_report(self) -> DataFrame:
        return restock.build_restock_list(
            self.restock_rates, self.stockouts, self.product_descriptions, self.settings
        )

    @step
    def stock_history(self) -> DataFrame:
        return availability.stock_history(
            self.stock_sku_daily_fact, self.sku_code_attributes, self.stock_partitions
        )

    @step
    def stock_history_with_losses(self) -> DataFrame:
        return self._history_with_losses(self.stock_sku_daily_fact)

    @step
    def stock_history_report(self) -> DataFrame:
        names = self.product_descriptions.select(
            exprs("sku", _names=f"struct({', '.join(layouts.PRODUCT_NAME_COLUMNS)})")
        )
        history = self._history_with_losses(
            self.stock_sku_daily_fact.join(names, "sku", "left")
        )
        return (
            history.drop(*layouts.PRODUCT_NAME_COLUMNS)
            .select("*", "_names.*")
            .drop("_names")
        )

    def _history_with_losses(self, days: DataFrame) -> DataFrame:
        """All joins by SKU come before the shuffle by colourway, so that they share one partitioning."""
        rated = availability.with_expected_lost_sales(days, self.velocities)
        history = availability.stock_history(
            rated, self.sku_code_attributes, self.stock_partitions
        )
        losses = [name for name in rated.columns if name not in days.columns]
        return history.selectExpr(*history.drop(*losses).columns, *losses)
