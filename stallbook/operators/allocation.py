"""Allocate group-level amounts to rows pro rata, so that the allocations sum exactly to the total."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stallbook.functions.money import divide_money, round_money
from stallbook.functions.sql import exprs, safe_divide


def allocate(
    df: DataFrame,
    group_key: str,
    amounts: Mapping[str, str],
    weight: str,
    fallback_weight: str,
    tiebreaker: str,
) -> DataFrame:
    """Add each row's `share`, `is_anchor` and one column per entry of `amounts` (output column: group amount).

    Shares are proportional to `weight` if its sum is positive, otherwise to `fallback_weight`; nulls count as zero.
    Each allocation is rounded to kopecks. The anchor row (highest `weight`, then first by `tiebreaker`) absorbs
    the rounding remainder. Intended for small groups, such as the lines of one order. No shuffle is needed
    when `df` is already partitioned by `group_key`.
    """
    window_spec = (
        f"PARTITION BY {group_key} ORDER BY {weight} DESC NULLS LAST, {tiebreaker}"
    )
    over_group = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    weight_sum = f"sum({weight}) {over_group}"
    fallback_sum = f"sum({fallback_weight}) {over_group}"
    weighted = df.select(
        exprs(
            "*",
            is_anchor=f"row_number() OVER ({window_spec}) = 1",
            _part=f"coalesce(IF({weight_sum} > 0, {weight}, {fallback_weight}), 0)",
            _whole=f"coalesce(IF({weight_sum} > 0, {weight_sum}, {fallback_sum}), 0)",
        )
    )
    rounded, allocations = {}, {}
    for name, amount in amounts.items():
        prorated = divide_money(f"{amount} * _part", "_whole")
        rounded[f"_rounded_{name}"] = (
            f"IF(is_anchor OR _whole = 0 OR {amount} = 0, NULL, {prorated})"
        )
        remainder = round_money(f"{amount} - sum(_rounded_{name}) {over_group}")
        allocations[name] = (
            f"IF(is_anchor, coalesce({remainder}, {amount}), coalesce(_rounded_{name}, 0))"
        )
    return (
        weighted.select(exprs("*", **rounded))
        .select(
            exprs(
                "*",
                share=f"coalesce({safe_divide('_part', '_whole')}, 0)",
                **allocations,
            )
        )
        .drop("_part", "_whole", *rounded)
    )
