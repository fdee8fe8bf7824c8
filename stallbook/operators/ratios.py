"""Compute dashboard ratios at every level of a hierarchy."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from stallbook.functions.sql import exprs, safe_divide, sum_or_zero


class Ratio(NamedTuple):
    """A ratio of two sums. `where` filters only the numerator, so component rates add up to the overall rate."""

    numerator: str
    denominator: str
    where: str | None = None
    min_denominator: int | None = None


def rollup_ratios(
    df: DataFrame, hierarchy: Sequence[str], ratios: Mapping[str, Ratio]
) -> DataFrame:
    """Compute `ratios` at each rollup level of `hierarchy`; `depth` 0 is the grand total.

    Each level uses a ratio of sums, since averaging ratios would weight low- and high-volume days equally.
    """
    ratio_exprs = {
        name: safe_divide(
            sum_or_zero(numerator, where), sum_or_zero(denominator), min_denominator
        )
        for name, (numerator, denominator, where, min_denominator) in ratios.items()
    }
    depth = f"{len(hierarchy)} - bit_count(grouping_id())"
    return df.rollup(*hierarchy).agg(*exprs(depth=depth, **ratio_exprs))
