"""Predict the probability that an order goes unredeemed, using features available at checkout.

The model is additive in the log odds. The baseline is the rate per payment type, by far the strongest
predictor, and each other feature adds one ridge-penalised Newton step. This only requires counts per category,
so fitting takes a fixed number of passes regardless of the number of regions. Null is treated as its own
category, and unseen categories have no effect.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from stallbook.functions.sql import array_of, clamp, exprs, literal
from stallbook.functions.statistics import shrunk_share
from stallbook.operators.joins import join_lookup
from stallbook.operators.latest import scalar_aggregate
from stallbook.plans.lines import (
    IS_NOT_TEST_ORDER,
    IS_SHIPPED_AND_CLOSED,
    UNREDEEMED_STATUS,
)
from stallbook.storage.scratch import materialize

TEST_START_DATE = date(2026, 3, 1)

_FEATURE_COLUMNS = ("delivery_type", "delivery_region_id", "basket_size", "price_band")
_STEP_SIZES = (0.0, 0.25, 0.5, 0.75, 1.0)
_MAX_BIAS = 0.01


class RiskFit(NamedTuple):
    """Orders scored with `risk`, and the mean test log loss of the full model and the payment-type baseline."""

    rows: DataFrame
    test_loss: float | None
    baseline_test_loss: float | None


def build_checkout_features(
    orders_df: DataFrame,
    lines_df: DataFrame,
    deliveries_df: DataFrame,
    test_start_date: date = TEST_START_DATE,
) -> DataFrame:
    """Build checkout features, label and `data_split` per shipped, closed order, excluding marketplace test orders."""
    baskets_df = lines_df.groupBy("order_id").agg(
        *exprs(
            basket_size="concat_ws('/', least(count(*), 4), floor(log2(sum(units_ordered))))",
            price_band="floor(log2(sum(price_buyer_total)))",
        )
    )
    return (
        orders_df.where(
            f"{IS_NOT_TEST_ORDER} AND {IS_SHIPPED_AND_CLOSED} AND ordered_date IS NOT NULL"
        )
        .join(baskets_df, "order_id", "left")
        .join(deliveries_df.select("order_id", "delivery_type"), "order_id", "left")
        .select(
            exprs(
                "order_id",
                "payment_type",
                *_FEATURE_COLUMNS,
                data_split=f"IF(ordered_date < {literal(test_start_date)}, 'train', 'test')",
                is_unredeemed=f"order_status = '{UNREDEEMED_STATUS}'",
            )
        )
    )


def fit_risk(orders_df: DataFrame, penalty: float = 20.0) -> RiskFit:
    """Fit on the training split of `build_checkout_features` and score all orders.

    `penalty` is the prior precision of the effects. Features are correlated, so their summed effects can
    overshoot. They are scaled by the step size with the lowest training loss among those whose bias is within
    `_MAX_BIAS`. Step size 0 is the payment-type baseline, so the model never underperforms it on the training set.
    """
    orders_df = materialize(orders_df, "checkout-features")
    log_odds_df = materialize(
        _with_log_odds(orders_df, orders_df.where("data_split = 'train'"), penalty),
        "log-odds",
    )
    trials_df = log_odds_df.selectExpr(
        "*", f"explode({array_of(_STEP_SIZES)}) AS step"
    ).select(exprs("*", risk=_risk_expr("step")))
    metrics_df = trials_df.groupBy("data_split", "step").agg(
        *exprs(
            loss="round(avg(-ln(IF(is_unredeemed, risk, 1 - risk))), 9)",
            bias="avg(risk - int(is_unredeemed))",
        )
    )
    metrics = {(row.data_split, row.step): row for row in metrics_df.collect()}
    unbiased = [
        row
        for (split, _), row in metrics.items()
        if split == "train" and abs(row.bias) <= _MAX_BIAS
    ]
    _, best_step = min(((row.loss, row.step) for row in unbiased), default=(None, 0.0))
    test_losses = [
        metrics["test", step].loss if ("test", step) in metrics else None
        for step in (best_step, 0.0)
    ]
    return RiskFit(
        log_odds_df.select(
            exprs(*orders_df.columns, risk=_risk_expr(literal(best_step)))
        ),
        *test_losses,
    )


def _with_log_odds(
    orders_df: DataFrame, train_df: DataFrame, penalty: float
) -> DataFrame:
    rate = shrunk_share("count_if(is_unredeemed)", "count(*)", "0.5D", "0.5D")
    payment_rates_df = train_df.groupBy("payment_type").agg(*exprs(rate=rate))
    with_rate_df = join_lookup(
        orders_df, payment_rates_df, ["payment_type"], spread_by="order_id"
    )
    scored_df = with_rate_df.withColumn(
        "overall_rate", scalar_aggregate(train_df, rate)
    )
    for feature in _FEATURE_COLUMNS:
        newton_step = f"round(sum(int(is_unredeemed) - rate) / (sum(rate * (1 - rate)) + {literal(penalty)}), 6)"
        effects_df = (
            with_rate_df.where("data_split = 'train'")
            .groupBy(feature)
            .agg(*exprs(**{f"{feature}_effect": newton_step}))
        )
        scored_df = join_lookup(scored_df, effects_df, [feature], spread_by="order_id")
    base_rate = "coalesce(rate, overall_rate)"
    total_effect = " + ".join(
        f"coalesce({feature}_effect, 0)" for feature in _FEATURE_COLUMNS
    )
    return scored_df.select(
        exprs(
            *orders_df.columns,
            start=f"ln({base_rate} / (1 - {base_rate}))",
            shift=total_effect,
        )
    )


def _risk_expr(step: str) -> str:
    return f"1 / (1 + exp(-({clamp(f'start + {step} * shift', -20.0, 20.0)})))"
