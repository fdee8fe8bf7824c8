"""Order delivery details and cancellation reason classification.

The marketplace does not provide a cancellation reason. It is derived from the substatus, the buyer's
cancellation request and the time the parcel spent at the pickup point.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.dates import market_date, market_midnight, seconds_between
from stallbook.functions.parsing import (
    parse_date,
    parse_boolean,
    parse_timestamp,
    parse_json,
)
from stallbook.functions.sql import array_of, exprs, case_when, is_in, translate
from stallbook.operators.latest import get_latest_per_key
from stallbook.operators.nested import with_columns_evaluated_once
from stallbook.sources.tables import get_load_order_columns

DELIVERY = """struct<type string, dispatchType string, deliveryServiceId string, warehouseId string,
    dates struct<fromDate string, toDate string, realDeliveryDate string>>"""

# Marketplace substatus codes, grouped by cancellation reason.
NOT_COLLECTED_SUBSTATUSES = ("PICKUP_EXPIRED", "USER_HAS_NO_TIME_TO_PICKUP_ORDER")
DELIVERY_FAILED_SUBSTATUSES = (
    "DELIVERY_SERVICE_UNDELIVERED",
    "DELIVERY_SERVICE_FAILED",
    "DELIVERY_PROBLEMS",
    "DELIVERY_NOT_MANAGED_REGION",
    "WAREHOUSE_FAILED_TO_SHIP",
    "DAMAGED_BOX",
    "SERVICE_FAULT",
    "LOST",
    "SORTING_CENTER_LOST",
    "DELIVERY_SERVICE_LOST",
    "CANCELLED_COURIER_NOT_FOUND",
)
NOT_PAID_SUBSTATUSES = (
    "USER_NOT_PAID",
    "RESERVATION_EXPIRED",
    "USER_WANTED_ANOTHER_PAYMENT_METHOD",
    "USER_FORGOT_TO_USE_BONUS",
)
REFUSED_SUBSTATUSES = ("USER_REFUSED_PRODUCT", "USER_REFUSED_QUALITY")
UNINFORMATIVE_SUBSTATUSES = ("USER_CHANGED_MIND", "FULL_NOT_RANSOM")

# Known marketplace codes in the delivery feed, by staged column. Any other value should be investigated.
ACCEPTED_CODES = {
    "order_status_coarse": (
        "PROCESSING",
        "DELIVERY",
        "PICKUP",
        "DELIVERED",
        "CANCELLED",
    ),
    "delivery_type": ("PICKUP", "DELIVERY", "POST"),
    "dispatch_type": ("MARKET_BRANDED_OUTLET", "UNKNOWN"),
    "payment_type": ("PREPAID", "POSTPAID"),
    "payment_method": """
        CARD_ONLINE CARD_ON_DELIVERY BOUND_CARD_ON_DELIVERY SBP BNPL_ON_DELIVERY BNPL_BANK_ON_DELIVERY BNPL_TBYB
    """.split(),
    "order_substatus": """
        CUSTOM DAMAGED_BOX DELIVERY_NOT_MANAGED_REGION DELIVERY_PROBLEMS DELIVERY_SERVICE_DELIVERED
        DELIVERY_SERVICE_RECEIVED DELIVERY_SERVICE_UNDELIVERED FULL_NOT_RANSOM PICKUP_EXPIRED PICKUP_SERVICE_RECEIVED
        READY_FOR_LAST_MILE READY_TO_SHIP REPLACING_ORDER SERVICE_FAULT STARTED USER_BOUGHT_CHEAPER USER_CHANGED_MIND
        USER_FORGOT_TO_USE_BONUS USER_HAS_NO_TIME_TO_PICKUP_ORDER USER_NOT_PAID USER_REFUSED_DELIVERY
        USER_REFUSED_PRODUCT USER_REFUSED_QUALITY USER_WANTED_ANOTHER_PAYMENT_METHOD USER_WANTS_TO_CHANGE_ADDRESS
        USER_WANTS_TO_CHANGE_DELIVERY_DATE WAREHOUSE_FAILED_TO_SHIP
    """.split(),
}


class ReasonRule(NamedTuple):
    """A rule that classifies a cancellation. Inferred reasons are based on timing, not reported by the source."""

    name: str
    reason: str
    condition: str
    is_inferred: bool = False


def build_reason_rules(storage_days: int | str) -> list[ReasonRule]:
    """Return the cancellation rules in priority order, strongest evidence first. The first match applies."""
    has_arrived = "real_delivery_date IS NOT NULL"
    return [
        ReasonRule(
            "stated_not_collected",
            "not_collected",
            is_in("order_substatus", NOT_COLLECTED_SUBSTATUSES),
        ),
        ReasonRule(
            "stated_failure",
            "delivery_failed",
            is_in("order_substatus", DELIVERY_FAILED_SUBSTATUSES),
        ),
        ReasonRule(
            "payment_abandoned",
            "not_paid",
            is_in("order_substatus", NOT_PAID_SUBSTATUSES),
        ),
        ReasonRule("buyer_request", "cancelled_by_buyer", "is_cancel_requested"),
        ReasonRule(
            "stated_refusal",
            "refused_at_handover",
            f"{is_in('order_substatus', REFUSED_SUBSTATUSES)} AND {has_arrived}",
        ),
        ReasonRule("no_evidence", "unknown", f"NOT {has_arrived}"),
        ReasonRule(
            "arrival_is_handover",
            "refused_at_handover",
            "delivery_type = 'DELIVERY'",
            True,
        ),
        ReasonRule(
            "within_storage_window",
            "refused_at_handover",
            f"days_at_pickup <= {storage_days}",
            True,
        ),
        ReasonRule("after_storage_window", "not_collected", "true", True),
    ]


def stage_deliveries(
    raw: DataFrame, *, cancelled_routes_only: bool = False
) -> DataFrame:
    """Return the latest delivery record per order with typed columns. The buyer's private notes are never read.

    Files loaded together can contain different states of an order, so its update time is the tiebreaker.
    `cancelled_routes_only` leaves the route null for non-cancelled orders, which skips most of the parsing.
    """
    if cancelled_routes_only:
        raw = raw.withColumn(
            "delivery", F.expr("IF(status = 'CANCELLED', delivery, NULL)")
        )
    loaded_at, *file_order = get_load_order_columns(raw)
    timestamped = raw.select(exprs("*", order_updated_at=parse_timestamp("updatedate")))
    latest = get_latest_per_key(
        timestamped, ["orderid"], [loaded_at, "order_updated_at", *file_order]
    )
    planned_from = parse_date("route.dates.fromDate")
    return latest.select(exprs("*", route=parse_json("delivery", DELIVERY))).select(
        exprs(
            order_id="orderid",
            program_type="programtype",
            order_status_coarse="status",
            order_substatus="substatus",
            is_cancel_requested=parse_boolean("cancelrequested"),
            ordered_at=parse_timestamp("creationdate"),
            order_updated_at="order_updated_at",
            delivery_type="route.type",
            dispatch_type="route.dispatchType",
            delivery_service_id="route.deliveryServiceId",
            order_warehouse_id="route.warehouseId",
            planned_delivery_from_date=planned_from,
            planned_delivery_to_date=f"coalesce({parse_date('route.dates.toDate')}, {planned_from})",
            real_delivery_date=parse_date("route.dates.realDeliveryDate"),
            payment_type="paymenttype",
            payment_method="paymentmethod",
            is_test_order=parse_boolean("fake"),
        )
    )


def with_cancellation_reasons(
    deliveries: DataFrame, storage_days: int | str
) -> DataFrame:
    """Add `days_at_pickup` and, for cancelled orders, the matched rule, its reason and whether it is inferred.

    `storage_days` is either a number or a column name.
    """
    rules = build_reason_rules(storage_days)
    days_at_pickup = f"datediff({market_date('order_updated_at')}, real_delivery_date)"
    matched_rule = case_when({rule.name: rule.condition for rule in rules})
    classified = with_columns_evaluated_once(
        deliveries.select(exprs("*", days_at_pickup=days_at_pickup)),
        reason_rule=f"IF(order_status_coarse = 'CANCELLED', {matched_rule}, NULL)",
    )
    return classified.select(
        exprs(
            "*",
            cancellation_reason=translate(
                "reason_rule", {rule.name: rule.reason for rule in rules}
            ),
            reason_is_inferred=is_in(
                "reason_rule", [rule.name for rule in rules if rule.is_inferred]
            ),
        )
    )


def summarize_reasons_by_storage_period(
    deliveries: DataFrame, storage_periods: Sequence[int]
) -> DataFrame:
    """Compute the cancellation reason distribution of non-test orders per assumed storage period, in one pass."""
    cancelled = deliveries.where(
        "order_status_coarse = 'CANCELLED' AND is_test_order IS NOT TRUE"
    )
    scenarios = cancelled.selectExpr(
        "*", f"explode({array_of(storage_periods)}) AS storage_days"
    )
    return (
        with_cancellation_reasons(scenarios, "storage_days")
        .groupBy("storage_days", "cancellation_reason")
        .agg(
            *exprs(
                order_count="count(*)",
                inferred_orders="count_if(reason_is_inferred)",
                order_share="count(*) / sum(count(*)) OVER (PARTITION BY storage_days)",
            )
        )
    )


def compute_pickup_wait_quantiles(
    deliveries: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Compute wait time quantiles for delivered or cancelled orders, in seconds from the start of the arrival day.

    Quantile summaries are partially aggregated map-side and have a relative rank error of at most 1 / `accuracy`.
    """
    group_columns = ["order_status_coarse", "delivery_type", "payment_type"]
    closed_orders = deliveries.where(
        "order_status_coarse IN ('DELIVERED', 'CANCELLED') AND is_test_order IS NOT TRUE"
    )
    wait_times = with_columns_evaluated_once(
        closed_orders,
        wait=seconds_between(market_midnight("real_delivery_date"), "order_updated_at"),
    )
    return (
        wait_times.where("wait IS NOT NULL")
        .groupBy(group_columns)
        .agg(
            *exprs(
                order_count="count(*)",
                waits=f"percentile_approx(wait, array(0.5, 0.9, 0.99), {accuracy})",
            )
        )
        .select(
            exprs(
                *group_columns,
                "order_count",
                wait_p50="waits[0]",
                wait_p90="waits[1]",
                wait_p99="waits[2]",
            )
        )
    )
