"""Estimate each product type's seasonality, controlling for which SKUs were in stock.

Sales are modelled as Poisson with mean `sku_days * sku_effect * month_effect`. Given the month effects, each
SKU effect has a closed form, leaving a small concave problem per product type. Newton's method solves it in a
few iterations, whereas alternating updates can take hundreds. Each iteration pre-aggregates gradients and
Hessians within partitions, so the solver receives one small matrix per partition regardless of the SKU count.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from stallbook.functions.sql import array_sum, exprs, safe_divide
from stallbook.operators.joins import join_lookup
from stallbook.operators.latest import scalar_aggregate
from stallbook.operators.nested import with_columns_evaluated_once
from stallbook.storage.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A month has converged when its fitted units are within either tolerance of its observed units.
RELATIVE_TOLERANCE = 0.001
ABSOLUTE_TOLERANCE = 0.01

_PARTIAL_SUMS_SCHEMA = (
    "product_type_code string, effects array<double>, sums array<double>"
)
_STATE_SCHEMA = "product_type_code string, effects array<double>, error double, mean_sku_effect double"


class SeasonFit(NamedTuple):
    """Fitted rows, iteration count, and maximum residual as a fraction of its tolerance."""

    rows: DataFrame
    iterations: int
    error: float


def fit_seasons(evidence_df: DataFrame, max_iterations: int = 100) -> SeasonFit:
    """Fit SKU and month effects for SKUs with a product type and evidence. SKU effects average 1 per type."""
    skus_df = materialize(
        _align_to_common_months(
            evidence_df.where("product_type_code IS NOT NULL AND life_days > 0")
        ),
        "sku-months",
    )
    pending_df = skus_df.select(exprs("*", effects="array_repeat(1D, size(axis))"))
    converged_df = None
    for iteration in range(1, max_iterations + 1):
        partial_sums_df = pending_df.select(
            "product_type_code", "effects", "days", "sold"
        ).mapInPandas(_sum_partition, _PARTIAL_SUMS_SCHEMA)
        updated_df = partial_sums_df.groupBy("product_type_code").applyInPandas(
            _update_effects, _STATE_SCHEMA
        )
        state_df = materialize(
            updated_df if converged_df is None else updated_df.union(converged_df),
            "month-effects",
        )
        error = state_df.selectExpr("coalesce(max(error), 0)").first()[0]
        if error < 1:
            return SeasonFit(
                _build_fitted_rows(
                    join_lookup(skus_df, state_df, ["product_type_code"], "sku")
                ),
                iteration,
                error,
            )
        converged_df = state_df.where("error < 1")
        pending_df = join_lookup(
            skus_df, state_df, ["product_type_code"], spread_by="sku"
        ).where("error >= 1")
    raise RuntimeError(
        f"The season fit is still {error:.3g} times its tolerance off after {max_iterations} passes."
    )


def _align_to_common_months(evidence_df: DataFrame) -> DataFrame:
    """Return each SKU's `days` and `sold` as arrays aligned to `axis`, the months in which any SKU has evidence."""
    month_axis = scalar_aggregate(
        evidence_df.selectExpr("inline(months)"), "sort_array(collect_set(month_start))"
    )
    indexed_df = with_columns_evaluated_once(
        evidence_df.withColumn("axis", month_axis),
        by_month="map_from_arrays(months.month_start, months)",
    )
    return indexed_df.select(
        exprs(
            "sku",
            "product_type_code",
            "axis",
            days="transform(axis, m -> coalesce(by_month[m].sku_days, 0))",
            sold="transform(axis, m -> greatest(by_month[m].units, 0))",
        )
    )


def _sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    effects, sums = {}, defaultdict(float)
    for batch in batches:
        for type_code, skus in batch.groupby("product_type_code"):
            effects[type_code] = skus["effects"].iloc[0]
            days = np.stack(skus["days"])
            sold = np.stack(skus["sold"])
            expected = days * effects[type_code]
            units = sold.sum(axis=1)
            sku_effects = units / np.where(units > 0, expected.sum(axis=1), 1)
            fitted = expected * sku_effects[:, None]
            cross_terms = (fitted / np.maximum(units, 1)[:, None]).T @ fitted
            weights = [days.sum(), days.sum(axis=1) @ sku_effects]
            sums[type_code] += np.concatenate(
                [weights, sold.sum(axis=0), fitted.sum(axis=0), cross_terms.ravel()]
            )
    if sums:
        yield pd.DataFrame(
            [
                (type_code, effects[type_code], total)
                for type_code, total in sums.items()
            ]
        )


def _update_effects(partials: pd.DataFrame) -> pd.DataFrame:
    type_code, effects, _ = partials.iloc[0]
    num_months = len(effects)
    (days, weighted_days), sold, fitted, cross_terms = np.split(
        np.sum(list(partials["sums"]), axis=0), [2, 2 + num_months, 2 + 2 * num_months]
    )
    error = np.max(
        np.abs(sold - fitted)
        / np.maximum(RELATIVE_TOLERANCE * sold, ABSOLUTE_TOLERANCE)
    )
    if error >= 1:
        has_sales = sold > 0
        if np.all(effects == 1):
            # From the all-ones initialisation, scaling to each month's total makes the most progress.
            step = np.log(sold[has_sales] / fitted[has_sales])
        else:
            neg_hessian = (
                np.diag(fitted * (1 + 1e-9))
                - cross_terms.reshape(num_months, num_months)
            )[np.ix_(has_sales, has_sales)]
            step = np.linalg.solve(neg_hessian, (sold - fitted)[has_sales])
            # This damping ensures a step never lowers the likelihood (Bach 2010, self-concordant analysis).
            step_range = max(np.ptp(step), 1e-12)
            step *= np.log1p(step_range) / step_range
        effects = np.where(has_sales, effects, 0.0)
        effects[has_sales] *= np.exp(step)
    return pd.DataFrame([(type_code, effects, error, weighted_days / days)])


def _build_fitted_rows(skus_df: DataFrame) -> DataFrame:
    expected = array_sum(
        "zip_with(days, effects, (d, effect) -> d * effect)", "e", sql_type="DOUBLE"
    )
    sku_effect = f"coalesce({safe_divide(array_sum('sold', 'e'), f'{expected} * mean_sku_effect')}, 0)"
    return (
        with_columns_evaluated_once(
            skus_df, sku_effect=f"IF(mean_sku_effect > 0, {sku_effect}, 1)"
        )
        .selectExpr(
            "sku",
            "product_type_code",
            "sku_effect",
            "mean_sku_effect",
            "inline(arrays_zip(axis, days, sold, effects))",
        )
        .where("days > 0")
        .select(
            exprs(
                "sku",
                month_start="axis",
                product_type_code="product_type_code",
                sku_days="days",
                units="sold",
                sku_effect="sku_effect",
                month_effect="effects * mean_sku_effect",
                fitted_units="days * sku_effect * (effects * mean_sku_effect)",
            )
        )
    )
