"""Upsert (delete and insert) by key into a stored table, rewriting only the affected partitions."""

from pyspark.sql import DataFrame

from stallbook.functions.dates import format_month
from stallbook.operators.joins import union_all
from stallbook.operators.key_ranges import KeyRanges
from stallbook.storage.scratch import materialize
from stallbook.storage.store import UNPARTITIONED, Change, Store


def month_partition_expr(date_column: str) -> str:
    """Build a monthly partition expression. Changes cluster in recent months, so old partitions stay untouched."""
    return f"coalesce({format_month(date_column)}, 'undated')"


def collect_partitions(df: DataFrame, partition_by: str) -> set[str]:
    """Collect the distinct partition values of `df`."""
    return {row[0] for row in df.selectExpr(partition_by).distinct().collect()}


def stage_upsert(
    store: Store,
    table: str,
    updates: DataFrame,
    key: str,
    partition_by: str,
    outdated: DataFrame | None = None,
) -> Change:
    """Stage `updates` to replace all stored rows with the same `key`, in any partition.

    An updated key may have fewer rows, a different partition or new columns. Pass the `outdated` rows if already
    known, to avoid a full key scan; they are deleted even if their key is absent from `updates`.
    """
    if table not in store:
        return store.stage(table, updates, partition_by)
    updates = materialize(updates, "restated")
    keys = KeyRanges(updates if outdated is None else outdated, key)
    if outdated is None:
        outdated = keys.rows_in(store.read(table))
    affected_partitions = collect_partitions(
        union_all([updates, outdated]), partition_by
    ) | {UNPARTITIONED}
    unchanged = store.read(table, affected_partitions).join(
        keys.values, key, "left_anti"
    )
    return store.stage(
        table,
        union_all([updates, unchanged]),
        partition_by,
        replaces=affected_partitions,
    )


def stage_bulk_upsert(
    store: Store, table: str, updates: DataFrame, key: str, partition_by: str
) -> list[Change]:
    """Stage an upsert that covers nearly all stored keys. Commit the returned changes together and in order.

    Unlike `stage_upsert`, this writes `updates` once, directly to the table. Unmatched stored rows are copied over.
    """
    existing = store.read(table)
    staged_change = store.stage(table, updates, partition_by, replaces=())
    unmatched_keys = existing.select(key).join(
        store.preview(staged_change).select(key).hint("merge"), key, "left_anti"
    )
    unchanged = union_all(
        [
            KeyRanges(unmatched_keys, key).rows_in(existing),
            existing.where(f"{key} IS NULL"),
        ]
    )
    return [store.stage(table, unchanged, partition_by), staged_change]
