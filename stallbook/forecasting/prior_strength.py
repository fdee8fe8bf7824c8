"""Estimate the weight of the velocity prior, in units, from the dispersion of SKU rates within a product type.

If rates within a type are gamma distributed with shape a, lifetime sales are negative binomial, and a is
exactly the weight of the prior in units.
"""

import numpy as np
from pyspark.sql import DataFrame

from stallbook.functions.sql import array_of, exprs, literal, safe_divide
from stallbook.functions.statistics import log_gamma
from stallbook.operators.joins import join_lookup
from stallbook.storage.scratch import materialize

_LOG_LIKELIHOOD = (
    f"{log_gamma('units + shape')} - {log_gamma('shape')} - {log_gamma('units + 1')} "
    "- shape * log1p(mean / shape) - units * log1p(shape / mean)"
)


def fit_prior_units(
    evidence_df: DataFrame,
    low: float = 0.01,
    high: float = 1000.0,
    grid_size: int = 65,
    num_passes: int = 3,
) -> DataFrame:
    """Fit `prior_units` between `low` and `high` by maximum likelihood.

    Each pass over the SKUs scores a whole grid of candidates, and the next refines it around every local maximum.
    Returns one row with the number of SKUs used, the estimate and its log-likelihood.
    """
    observed_df = evidence_df.where("life_days > 0 AND life_units >= 0")
    type_rates_df = observed_df.groupBy("product_type_code").agg(
        *exprs(rate=safe_divide("sum(life_units)", "sum(life_days)"))
    )
    joined_df = join_lookup(
        observed_df, type_rates_df, ["product_type_code"], spread_by="sku"
    )
    counts_df = materialize(
        joined_df.select(exprs(units="life_units", mean="life_days * rate")).where(
            "mean > 0"
        ),
        "counts",
    )

    sku_count, best_fit, brackets = 0, (None, None), [(low, high)]
    for _ in range(num_passes):
        shapes = np.unique(
            [np.geomspace(left, right, grid_size) for left, right in brackets]
        ).tolist()
        grouped_by_shape = counts_df.selectExpr(
            "*", f"explode({array_of(shapes)}) AS shape"
        ).groupBy("shape")
        scores = sorted(
            grouped_by_shape.agg(
                *exprs(height=f"sum({_LOG_LIKELIHOOD})", skus="count(*)")
            ).collect()
        )
        if not scores:
            break
        best_row = max(scores, key=lambda row: row.height)
        sku_count = best_row.skus
        best_fit = (best_row.shape, best_row.height)
        neighbours = zip([scores[0], *scores], scores, [*scores[1:], scores[-1]])
        brackets = [
            (left.shape, right.shape)
            for left, mid, right in neighbours
            if mid.height >= max(left.height, right.height)
        ]

    prior_units, log_likelihood = map(literal, best_fit)
    return evidence_df.sparkSession.sql(
        f"SELECT {sku_count}L AS skus, double({prior_units}) AS prior_units, double({log_likelihood}) AS log_likelihood"
    )
