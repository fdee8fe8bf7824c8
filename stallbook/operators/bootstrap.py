"""Exact distributed bootstrap resampling, without collecting the rows on a single node."""

import sys
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from stallbook.functions.sql import exprs

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def bootstrap_sums(
    df: DataFrame,
    key: str,
    values: Sequence[str],
    replicates: int,
    seed: int = 0,
    block_rows: int = 10_000,
) -> DataFrame:
    """Return the sums of `values` for each `replicate`, a sample with replacement of the same size as `df`.

    Rows are hash-partitioned into blocks. Sampling n rows uniformly is equivalent to a multinomial split of n draws
    by block size followed by uniform sampling within each block, so blocks are resampled independently.
    `key` must be unique. Results are deterministic for the same rows and seed. Scans `df` three times.
    """
    num_blocks = df.count() // block_rows + 1
    blocked = df.selectExpr(
        f"pmod(xxhash64({key}), {num_blocks}) AS block", key, *values
    )
    sizes = np.zeros(num_blocks, dtype=np.int64)
    for block, size in blocked.groupBy("block").count().collect():
        sizes[block] = size
    resample = partial(
        _resample_block,
        key=key,
        values=values,
        sizes=sizes,
        replicates=replicates,
        seed=seed,
    )
    schema = ", ".join(["replicate bigint", *(f"{name} double" for name in values)])
    partial_sums = blocked.groupBy("block").applyInArrow(
        lambda table: resample(table), schema
    )
    return partial_sums.groupBy("replicate").agg(
        *exprs(**{name: f"sum({name})" for name in values})
    )


def _resample_block(
    table: pa.Table,
    key: str,
    values: Sequence[str],
    sizes: np.ndarray,
    replicates: int,
    seed: int,
) -> pa.Table:
    block, table = table["block"][0].as_py(), table.sort_by(key)
    matrix = np.array([table[name].to_numpy() for name in values], dtype=float)
    rng = np.random.default_rng([seed, block, block + 1])
    sums = [
        matrix @ np.bincount(rng.integers(len(table), size=draws), minlength=len(table))
        for draws in _sample_block_draw_counts(block, sizes, replicates, seed)
    ]
    return pa.table(
        {"replicate": np.arange(replicates), **dict(zip(values, np.transpose(sums)))}
    )


def _sample_block_draw_counts(
    block: int, sizes: np.ndarray, replicates: int, seed: int
) -> np.ndarray:
    """Sample a block's draw counts by binomial bisection. Each split is seeded by its range, so all tasks agree."""
    low = 0
    high = len(sizes)
    draws = np.full(replicates, sizes.sum())
    while high - low > 1:
        middle = (low + high) // 2
        lower_share = sizes[low:middle].sum() / sizes[low:high].sum()
        lower_draws = np.random.default_rng([seed, low, high]).binomial(
            draws, lower_share
        )
        low, high, draws = (
            (low, middle, lower_draws)
            if block < middle
            else (middle, high, draws - lower_draws)
        )
    return draws
