"""Reconciliation checks that compare one table against another.

Each reconciliation applies the filters it needs but never reuses the logic under test. Comparisons run in both
directions, so rows missing from either table are detected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.dates import market_date
from stallbook.functions.money import round_money
from stallbook.functions.sql import exprs, case_when, sum_or_zero
from stallbook.operators.joins import (
    find_differences,
    join_lookup,
    full_outer_join,
    union_all,
)
from stallbook.operators.latest import scalar_aggregate
from stallbook.plans.lines import IS_LOSS, IS_NOT_TEST_ORDER, IS_SALE, with_unit_costs
from stallbook.plans.report_files import DELIVERED_TO_BUYER
from stallbook.plans.sales import EVENT_MEASURES, SALES_AMOUNT_COLUMNS
from stallbook.plans.stock import UNIT_COLUMNS
from stallbook.plans.warehouses import with_warehouse_ids


def fee_differences(allocation: DataFrame, fees: DataFrame) -> DataFrame:
    """Return orders whose allocated and reported fees differ. Only orders without lines should appear."""
    allocated = allocation.groupBy("order_id").agg(
        *exprs(lines_count="count(*)", allocated=round_money("sum(fee_total)"))
    )
    reported = fees.groupBy("order_id").agg(
        *exprs(reported=round_money("sum(fee_amount)"))
    )
    difference = round_money("coalesce(reported, 0) - coalesce(allocated, 0)")
    return (
        allocated.join(reported, "order_id", "full")
        .selectExpr(
            "order_id",
            "coalesce(lines_count, 0) AS lines_count",
            "allocated",
            "reported",
            f"{difference} AS difference",
        )
        .where("difference != 0")
    )


def daily_sales_differences(daily: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the dates and SKUs where any daily sales measure differs from the aggregated order lines."""
    keys = ["delivered_date", "sku"]
    sum_columns = ("units_delivered", *SALES_AMOUNT_COLUMNS)
    measures = exprs(
        sku_orders_count="count(DISTINCT order_id)",
        lines_count="count(*)",
        **{m: f"sum({m})" for m in sum_columns},
    )
    return find_differences(
        lines.where(f"{IS_NOT_TEST_ORDER} AND {IS_SALE}").groupBy(keys).agg(*measures),
        daily,
        keys,
    )


def delivered_row_differences(report: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the dates and SKUs where the sales report's delivered rows differ from the daily sales."""
    common_measures = [name for name in EVENT_MEASURES if name in daily.columns]
    expected = daily.selectExpr("delivered_date AS event_date", "sku", *common_measures)
    return find_differences(
        expected, report.where("outcome = 'delivered'"), ["event_date", "sku"]
    )


def lost_unit_differences(report: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the dates and SKUs where lost units differ between the sales report and the order lines."""
    keys = ["event_date", "sku"]
    expected = (
        fact.where(f"{IS_NOT_TEST_ORDER} AND {IS_LOSS}")
        .selectExpr(
            "*",
            "stack(2, rejected_date, units_rejected, returned_date, units_returned) AS (day, units)",
        )
        .where("units > 0")
        .groupBy(
            exprs(
                event_date=f"coalesce(day, {market_date('status_updated_at')})",
                sku="sku",
            )
        )
        .agg(*exprs(units_lost="sum(units)"))
    )
    reported = (
        report.where("outcome != 'delivered'")
        .groupBy(keys)
        .agg(*exprs(units_lost="sum(units_lost)"))
    )
    return find_differences(expected, reported, keys)


def reconcile_sales_report(report: DataFrame, fact: DataFrame) -> DataFrame:
    """Compare five totals per SKU between the sales report and the order lines."""
    measure_pairs = {
        ("report_revenue", "lines_revenue"): ("revenue", f"IF({IS_SALE}, revenue, 0)"),
        ("report_units_delivered", "lines_units_delivered"): (
            "units_delivered",
            f"IF({IS_SALE}, units_delivered, 0)",
        ),
        ("report_units_lost", "lines_units_lost"): (
            "units_lost",
            f"IF({IS_LOSS}, units_rejected + units_returned, 0)",
        ),
        ("report_fees", "lines_fees"): ("fee_total", "fee_total"),
        ("units_labelled", "units_partly_kept"): (
            "IF(kept_instead IS NULL, 0, units_lost)",
            "IF(is_order_partly_kept, units_rejected, 0)",
        ),
    }
    projections = [
        df.select(
            exprs(
                "sku",
                **{
                    names[side]: values[side] for names, values in measure_pairs.items()
                },
            )
        )
        for side, df in enumerate(
            [report, fact.where(f"{IS_NOT_TEST_ORDER} AND ({IS_SALE} OR {IS_LOSS})")]
        )
    ]
    totals = {
        name: sum_or_zero(name) if "units" in name else round_money(sum_or_zero(name))
        for names in measure_pairs
        for name in names
    }
    is_balanced = " AND ".join(
        f"{reported} = {expected}" for reported, expected in measure_pairs
    )
    return (
        union_all(projections)
        .groupBy("sku")
        .agg(*exprs(**totals))
        .select(exprs("*", is_balanced=is_balanced))
    )


def reconcile_inventory(inventory: DataFrame, stock_daily: DataFrame) -> DataFrame:
    """Check per snapshot date that the inventory covers every active SKU-warehouse pair and all resolved units."""
    by_sku_warehouse = stock_daily.where("warehouse_id IS NOT NULL").groupBy(
        "sku", "warehouse_id"
    )
    tagged_dfs = [
        inventory.selectExpr(
            "snapshot_date", "'fact' AS side", "is_reported", *UNIT_COLUMNS
        ),
        stock_daily.selectExpr(
            "snapshot_date",
            "IF(warehouse_id IS NULL, 'excluded', 'resolved') AS side",
            *UNIT_COLUMNS,
        ),
        by_sku_warehouse.agg(*exprs(snapshot_date="min(snapshot_date)")).selectExpr(
            "snapshot_date", "'new_pair' AS side"
        ),
    ]
    unit_diffs = [
        sum_or_zero(
            f"CASE side WHEN 'fact' THEN {column} WHEN 'resolved' THEN -{column} END"
        )
        for column in UNIT_COLUMNS
    ]
    # This running total uses an unpartitioned window over the aggregated result, which has one row per day.
    active_pair_count = "sum(count_if(side = 'new_pair')) OVER (ORDER BY snapshot_date)"
    return (
        union_all(tagged_dfs)
        .groupBy("snapshot_date")
        .agg(
            *exprs(
                fact_rows="count_if(side = 'fact')",
                reported_rows="count_if(is_reported)",
                pairs_alive=active_pair_count,
                **{
                    f"{side}_units": sum_or_zero(
                        " + ".join(UNIT_COLUMNS), f"side = '{side}'"
                    )
                    for side in ("fact", "resolved", "excluded")
                },
                is_dense=f"count_if(side = 'fact') = {active_pair_count}",
                keeps_every_unit=" AND ".join(f"{diff} = 0" for diff in unit_diffs),
            )
        )
    )


def stale_fact_rows(
    stored: DataFrame, current: DataFrame, costs: DataFrame
) -> DataFrame:
    """Return lines where the stored order fact is out of sync with `current`, each with a `diagnosis`.

    Late-arriving returns and fees do not update an order's status timestamp, so a lookback window can miss them.
    """
    keys = ["order_id", "line_index"]
    reason_columns = ("loss_reason", "loss_reason_is_inferred")
    output_columns = ("line_status", "units_delivered", "fee_total")
    compared_columns = (*keys, *reason_columns, *output_columns, "status_updated_at")
    recosted = with_unit_costs(
        stored.selectExpr(
            *compared_columns, "sku", "delivered_date", "unit_cost AS stored_cost"
        ),
        costs,
    )

    def build_mismatch_condition(*columns: str) -> str:
        return " OR ".join(f"NOT stored.{name} <=> fresh.{name}" for name in columns)

    diagnoses = {
        "missing_in_fact": "stored IS NULL",
        "missing_in_int": "fresh IS NULL",
        "stale_reason": build_mismatch_condition(*reason_columns),
        "stale_cost": "stored.has_old_cost",
        "stale_status": build_mismatch_condition(*output_columns, "status_updated_at"),
    }
    joined = full_outer_join(
        keys,
        stored=recosted.selectExpr(
            *compared_columns, "NOT stored_cost <=> unit_cost AS has_old_cost"
        ),
        fresh=current.selectExpr(*compared_columns),
    )
    output_exprs = [
        expr
        for name in output_columns
        for expr in (
            f"stored.{name} AS stored_{name}",
            f"fresh.{name} AS current_{name}",
        )
    ]
    return joined.selectExpr(
        *keys, f"{case_when(diagnoses)} AS diagnosis", *output_exprs
    ).where("diagnosis IS NOT NULL")


def order_feed_disagreements(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return orders that are missing from the delivery feed or differ from it in date, payment type or test flag."""
    delivery_attributes = deliveries.select(
        exprs(
            "order_id",
            other=f"struct({market_date('ordered_at')} AS ordered_date, payment_type, is_test_order)",
        )
    )

    def build_mismatch_condition(*columns: str) -> str:
        return (
            "other IS NOT NULL AND ("
            + " OR ".join(f"NOT {name} <=> other.{name}" for name in columns)
            + ")"
        )

    def format_comparison(name: str) -> str:
        return f"coalesce(string({name}), 'null') || ' vs ' || coalesce(string(other.{name}), 'null')"

    attribute_detail = f"'payment_type ' || {format_comparison('payment_type')} || ', is_test_order ' || {format_comparison('is_test_order')}"
    details = f"""stack(3,
        'coverage', IF(other IS NULL, 'missing in business_orders', NULL),
        'ordered_date', IF({build_mismatch_condition("ordered_date")}, {format_comparison("ordered_date")}, NULL),
        'attributes', IF({build_mismatch_condition("payment_type", "is_test_order")}, {attribute_detail}, NULL)) AS (check_name, detail)"""
    compared = orders.join(delivery_attributes, "order_id", "left").selectExpr(
        "order_id", details
    )
    return compared.where("detail IS NOT NULL").select(
        "check_name", "order_id", "detail"
    )


def calendar_defects(calendar: DataFrame) -> DataFrame:
    """Return one summary row if the calendar has missing or duplicate dates."""
    counts = exprs(
        row_count="count(*)",
        distinct_days="count(DISTINCT date_day)",
        spanned_days="datediff(max(date_day), min(date_day)) + 1",
    )
    return calendar.select(counts).where(
        "row_count != distinct_days OR row_count != spanned_days"
    )


def reconcile_order_report(report: DataFrame, fact: DataFrame) -> DataFrame:
    """Compare units and revenue per SKU against the order feed for each order in the order report.

    Line status is part of the report's key, so stale statuses persist. Only each order's latest file is used.
    """
    keys = ["order_id", "sku"]
    outcomes = ("delivered", "unredeemed", "returned")
    file_sort_key = "struct(landed_at, file_path)"
    report_orders = report.where("order_id IS NOT NULL")
    with_latest_flag = report_orders.select(
        exprs(
            "*",
            is_newest=f"{file_sort_key} = max({file_sort_key}) OVER (PARTITION BY order_id)",
        )
    )
    units_column = "units_delivered_or_returned"
    is_delivered = f"offer_status = '{DELIVERED_TO_BUYER}'"
    report_aggs = exprs(
        delivered=sum_or_zero(units_column, is_delivered),
        unredeemed=sum_or_zero(units_column, "startswith(offer_status, 'Unredeemed')"),
        returned=sum_or_zero(units_column, "startswith(offer_status, 'Return')"),
        revenue=round_money(sum_or_zero(f"{units_column} * unit_price", is_delivered)),
    )
    feed_aggs = exprs(
        delivered=sum_or_zero("units_delivered", "delivered_date IS NOT NULL"),
        unredeemed=sum_or_zero("units_rejected"),
        returned=sum_or_zero("units_returned"),
        revenue=round_money(sum_or_zero("revenue")),
    )
    lines = fact.withColumn("order_id", F.expr("string(order_id)")).join(
        report_orders, "order_id", "left_semi"
    )
    joined = full_outer_join(
        keys,
        report=with_latest_flag.where("is_newest AND sku IS NOT NULL")
        .groupBy(keys)
        .agg(*report_aggs),
        feed=lines.where("sku IS NOT NULL").groupBy(keys).agg(*feed_aggs),
    )
    verdicts = {
        "missing_in_feed": "feed IS NULL",
        "missing_in_report": "report IS NULL",
        "units_differ": " OR ".join(
            f"report.{outcome} != feed.{outcome}" for outcome in outcomes
        ),
        "revenue_differs": "report.revenue != feed.revenue",
    }
    measures = {
        f"{side}_{name}": f"{side}.{name}"
        for name in (*outcomes, "revenue")
        for side in ("report", "feed")
    }
    return joined.select(
        exprs(*keys, **measures, verdict=case_when(verdicts, "agrees"))
    )


def reconcile_turnover_stock(
    turnover: DataFrame, stock_snapshots: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Compare stock in the turnover report against the stock report per month end, SKU label and cluster.

    `warehouses` must include clusters and roles. `stock_snapshots` holds the month-end snapshots and is read twice.
    """
    turnover_stock = turnover.select(
        exprs(
            "report_date", "cluster_name", label="sku", reported_units="units_on_stock"
        )
    )
    warehouse_lookup = warehouses.select(
        "warehouse_id", "cluster_name", "is_return_warehouse"
    )
    stock_with_ids = with_warehouse_ids(
        stock_snapshots.where("units_fit > 0"), warehouses
    )
    snapshot_stock = join_lookup(
        stock_with_ids, warehouse_lookup, ["warehouse_id"], spread_by="reported_sku"
    ).select(
        exprs(
            "cluster_name",
            "units_fit",
            "is_return_warehouse",
            report_date="snapshot_date",
            label="reported_sku",
        )
    )
    snapshot_dates = scalar_aggregate(
        stock_snapshots.select("snapshot_date").distinct(),
        "collect_list(snapshot_date)",
    )
    sums = (sum_or_zero("units_fit"), sum_or_zero("units_fit", "is_return_warehouse"))
    stock_units, returns_units = (
        f"IF(bool_or(has_report), {units}, NULL)" for units in sums
    )
    verdicts = {
        "no_stock_report": "stock_units IS NULL",
        "not_reported": "reported_units IS NULL",
        "agrees": "reported_units = stock_units",
    }
    return (
        union_all([turnover_stock, snapshot_stock])
        .withColumn(
            "has_report", F.array_contains(snapshot_dates, F.col("report_date"))
        )
        .groupBy("report_date", "label", "cluster_name")
        .agg(
            *exprs(
                reported_units="max(reported_units)",
                stock_units=stock_units,
                returns_units=returns_units,
            )
        )
        .select(
            exprs(
                "*",
                difference="reported_units - stock_units",
                verdict=case_when(verdicts, "differs"),
            )
        )
    )
