"""Compute a global rank without a single-partition sort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.sql import exprs
from stallbook.operators.joins import join_lookup
from stallbook.operators.latest import scalar_aggregate
from stallbook.storage.scratch import materialize


def with_rank(
    df: DataFrame, value: str, rank: str, spread_by: str, bands: int = 256
) -> DataFrame:
    """Add a `rank` column: 1 plus the number of rows with a strictly greater `value`, which must not be null.

    Rows are grouped by value first, so ties cause no skew. The distinct values are split into quantile bands
    that are ranked in parallel, and each band is offset by the row count of the higher bands. The approximate
    band boundaries only affect load balancing; the ranks are exact.
    """
    df = materialize(df, "unranked")
    counts = df.groupBy(value).agg(*exprs(_ties="count(*)"))
    boundaries = scalar_aggregate(
        counts, f"percentile_approx({value}, {_quantile_fractions(bands)})"
    )
    band_expr = f"size(filter(_cuts, c -> c > {value}))"
    banded = materialize(
        counts.withColumn("_cuts", boundaries).select(
            exprs(value, "_ties", _band=band_expr)
        ),
        "bands",
    )

    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    # One row per band, so this is small enough to sort in one task and broadcast.
    offsets = banded.groupBy("_band").agg(
        *exprs(_above=f"coalesce(sum(sum(_ties)) OVER (ORDER BY _band {frame}), 0)")
    )
    local_offset = f"coalesce(sum(_ties) OVER (PARTITION BY _band ORDER BY {value} DESC {frame}), 0)"
    ranks = banded.join(F.broadcast(offsets), "_band").select(
        exprs(value, **{rank: f"1 + _above + {local_offset}"})
    )
    return join_lookup(df, ranks, [value], spread_by)


def _quantile_fractions(bands: int) -> str:
    return f"array({', '.join(f'{band / bands}D' for band in range(1, bands))})"
