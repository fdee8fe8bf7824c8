"""Operators for daily time series.

Data volume scales with SKUs and orders, not days. A DataFrame with one row per day is therefore small enough
to broadcast or sort in an unpartitioned window. The same holds for the series of a single key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.sql import exprs


def get_distinct_days(df: DataFrame, day: str) -> DataFrame:
    """Return the distinct days of `df` with zero-based `day_no`, `last_day_no` and `next_day`, hinted for broadcast."""
    calendar = (
        df.select(day).distinct().selectExpr(f"sort_array(collect_list({day})) AS days")
    )
    numbered = calendar.selectExpr("days", f"posexplode(days) AS (day_no, {day})")
    return F.broadcast(
        numbered.select(
            exprs(
                day,
                "day_no",
                last_day_no="size(days) - 1",
                next_day="get(days, day_no + 1)",
            )
        )
    )


def day_block(day: str) -> str:
    """Return a SQL expression for the index of the 64-day block containing `day`."""
    return f"shiftright(unix_date({day}), 6)"


def day_bit(day: str) -> str:
    """Return a SQL expression for the single-bit mask identifying `day` within its `day_block`."""
    return f"shiftleft(1L, unix_date({day}) & 63)"


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    step: str,
    last_step: str,
    defaults: Mapping[str, str],
) -> DataFrame:
    """Add missing rows so each key has every integer `step` from its first through `last_step`.

    Each row is exploded up to the next observed step, avoiding a cross join of keys and steps. Added rows have
    `is_observed` set to false, use `defaults` for the columns it lists, and forward-fill all others.
    """
    next_step = f"lead({step}) OVER (PARTITION BY {', '.join(keys)} ORDER BY {step})"
    intervals = df.selectExpr(
        "*", f"coalesce({next_step} - 1, {last_step}) AS _through"
    )
    exploded = intervals.selectExpr(
        "*", f"explode(sequence({step}, _through)) AS _step"
    )
    columns = {name: name for name in df.columns} | {step: "_step"}
    columns |= {
        name: f"IF(_step = {step}, {name}, {value})" for name, value in defaults.items()
    }
    return exploded.select(exprs(**columns, is_observed=f"_step = {step}"))


def find_gaps_and_islands(df: DataFrame, day: str, **measures: str) -> DataFrame:
    """Find runs of consecutive days (islands) and the gaps between them. `df` must have one row per day.

    `measures` are aggregated over each island and are null for gaps.
    """
    islands = df.selectExpr(
        "*", f"unix_date({day}) - row_number() OVER (ORDER BY {day}) AS _island"
    )
    runs = islands.groupBy("_island").agg(
        *exprs(_first=f"min({day})", _last=f"max({day})", **measures)
    )
    runs_with_next_start = runs.selectExpr(
        "*", "lead(_first) OVER (ORDER BY _first) AS _resumes"
    )
    run_and_gap = "stack(2, _first, _last, false, _last + 1, _resumes - 1, true) AS (run_start, run_end, is_missing)"
    return (
        runs_with_next_start.selectExpr(*measures, run_and_gap)
        .where("run_end IS NOT NULL")
        .select(
            exprs(
                "run_start",
                "run_end",
                run_days="datediff(run_end, run_start) + 1",
                is_missing="is_missing",
                **{name: f"IF(is_missing, NULL, {name})" for name in measures},
            )
        )
    )
