"""Slowly changing dimensions: build SCD Type 2 history from snapshots and run point-in-time joins."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.sql import exprs, literal, struct_of
from stallbook.operators.joins import join_lookup, union_all
from stallbook.operators.latest import scalar_aggregate
from stallbook.operators.timeline import get_distinct_days


def join_effective_version(
    facts: DataFrame, versions: DataFrame, key: str, day: str, spread_by: str
) -> DataFrame:
    """Join each fact to the version of its key effective on `day`, and add the `versions_in_force` count.

    `valid_from` and `valid_to` are inclusive, and a null `valid_to` is open-ended. Where versions overlap, the
    latest `valid_from` takes precedence. Versions are first split into disjoint periods, so the join cannot fan out
    and needs no deduplication. A key has at most one version per start date, which bounds the collected array.
    """
    value_columns = [
        name for name in versions.columns if name not in (key, "valid_from", "valid_to")
    ]
    timeline_expr = f"sort_array(collect_list(struct(valid_from, valid_to, {', '.join(value_columns)})), false)"
    boundaries = "sort_array(array_compact(array_union(timeline.valid_from, transform(timeline.valid_to, d -> d + 1))))"
    active = "filter(timeline, v -> turn BETWEEN v.valid_from AND coalesce(v.valid_to, turn))"
    period_struct = struct_of(
        _start="turn",
        _end="get(turns, i + 1)",
        version=f"get({active}, 0)",
        versions_in_force=f"size({active})",
    )
    periods = (
        versions.where(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(*exprs(timeline=timeline_expr))
        .select(exprs("*", turns=boundaries))
        .selectExpr(key, f"inline(transform(turns, (turn, i) -> {period_struct}))")
        .selectExpr(
            key,
            "_start",
            "_end",
            "versions_in_force",
            *(f"version.{name}" for name in value_columns),
        )
    )
    in_period = f"{day} >= _start AND ({day} < _end OR _end IS NULL)"
    return (
        join_lookup(facts, periods, [key], spread_by, in_period)
        .drop("_start", "_end")
        .fillna(0, "versions_in_force")
    )


def get_history_before(history: DataFrame, day: date) -> DataFrame:
    """Return `history` as it was before the snapshot for `day` was merged."""
    prior_versions = history.where(f"valid_from < {literal(day)}")
    return prior_versions.withColumn(
        "valid_to", F.expr(f"IF(valid_to < {literal(day)}, valid_to, NULL)")
    )


def merge_snapshots(
    history: DataFrame | None,
    snapshots: DataFrame,
    key: str,
    day: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Merge any number of newer snapshots, each with one row per key, into the SCD Type 2 `history`.

    `valid_from` is inclusive and `valid_to` is exclusive. A version closes when a tracked column changes or the key
    is missing from a snapshot; a missing key gets a tombstone version marked `is_deleted`. Deletions are detected
    from each key's next observation, avoiding a cross join of keys and snapshots. Closed versions pass through
    without a shuffle.
    """
    observations = snapshots.join(get_distinct_days(snapshots, day), day).select(
        exprs(
            key,
            *tracked_columns,
            "next_day",
            valid_from=day,
            is_deleted="false",
            version_no="int(NULL)",
        )
    )
    if history is not None:
        # Treat each key's current version as its observation immediately before the first new snapshot.
        current = history.where("valid_to IS NULL").withColumn(
            "next_day", scalar_aggregate(snapshots, f"min({day})")
        )
        observations = observations.unionByName(current.drop("valid_to"))

    key_window = f"OVER (PARTITION BY {key} ORDER BY valid_from)"
    state = f"struct(is_deleted, {', '.join(tracked_columns)})"
    flagged = observations.select(
        exprs(
            "*",
            _is_new=f"NOT ({state} <=> lag({state}) {key_window} AND valid_from <=> lag(next_day) {key_window})",
            _then_missing=f"NOT is_deleted AND NOT next_day <=> lead(valid_from) {key_window}",
        )
    )
    version_starts = "stack(2, IF(_is_new, valid_from, NULL), is_deleted, IF(_then_missing, next_day, NULL), true)"
    versions = (
        flagged.selectExpr(
            key,
            "version_no",
            *tracked_columns,
            f"{version_starts} AS (_start, _is_gone)",
        )
        .where("_start IS NOT NULL")
        .withColumnsRenamed({"_start": "valid_from", "_is_gone": "is_deleted"})
        .select(
            exprs(
                key,
                "valid_from",
                valid_to=f"lead(valid_from) {key_window}",
                version_no=f"coalesce(first(version_no) {key_window}, 1) + row_number() {key_window} - 1",
                is_deleted="is_deleted",
                **{name: f"IF(is_deleted, NULL, {name})" for name in tracked_columns},
            )
        )
    )
    return (
        versions
        if history is None
        else union_all([versions, history.where("valid_to IS NOT NULL")])
    )
