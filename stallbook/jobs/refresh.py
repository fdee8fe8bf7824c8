"""Daily morning job: load the snapshots, then rebuild and validate their staging tables.

A missed snapshot cannot be backfilled, so a failed step never blocks the other steps.
"""

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from stallbook.functions.dates import folder_date
from stallbook.functions.parsing import parse_date
from stallbook.functions.sql import exprs, literal, is_in, struct_of
from stallbook.jobs.load import compact_loads, load_downloads
from stallbook.operators.joins import union_all
from stallbook.operators.partitions import estimate_partition_count
from stallbook.parallel import JobPool
from stallbook.plans import catalogue, stock, warehouses
from stallbook.quality.checks import count_failures, enforce_results, not_null, unique
from stallbook.settings import Settings
from stallbook.sources.pieces import Fetch, from_rows
from stallbook.sources.tables import RawData, RawTables, get_load_order_columns
from stallbook.storage.restate import month_partition_expr, collect_partitions
from stallbook.storage.store import Store

log = logging.getLogger(__name__)

RUN_LOG = "refresh_log"


class SnapshotSource(NamedTuple):
    """Configuration for a daily source: staging table, transform, unique key, entity column and date expression."""

    source: str
    table: str
    stage: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]
    entity: str
    raw_date: str = parse_date("snapshot_date")
    is_balanced: bool = False


class Step(NamedTuple):
    """A run log entry. `error` is None if the step succeeded."""

    name: str
    error: str | None


SNAPSHOT_SOURCES = (
    SnapshotSource(
        "stock_reports",
        "stock_levels_staged",
        lambda df: stock.unpivot_stock_levels(
            stock.deduplicate_stock_records(
                stock.parse_stock_records(df), estimate_partition_count(df)
            )
        ),
        (*stock.STOCK_RECORD_KEY, "stock_type"),
        "sku",
        folder_date("_source_file"),
        is_balanced=True,
    ),
    SnapshotSource(
        "offer_mappings",
        "offers_staged",
        catalogue.stage_offers,
        ("sku", "snapshot_date"),
        "sku",
    ),
    SnapshotSource(
        "warehouses",
        "warehouse_snapshots",
        warehouses.stage_warehouse_snapshots,
        ("id", "snapshot_date"),
        "id",
    ),
)


def refresh_snapshots(
    store: Store,
    data: RawData,
    files: DataFrame,
    fetch: Fetch = from_rows,
    settings: Settings = Settings(),
) -> list[Step]:
    """Load new snapshots from `files` on top of the history in `data` and publish their staging tables.

    Step results are appended to `RUN_LOG` and returned.
    """
    raw = replace(RawTables.of(store.spark, data), loads=store)

    def refresh_source(snapshot: SnapshotSource) -> list[Step]:
        source_files = files.where(f"startswith(file_path, '{snapshot.source}/')")
        return [
            _run_step(
                f"load {snapshot.source}",
                lambda: load_downloads(store, source_files, fetch),
            ),
            _run_step(
                f"publish {snapshot.table}",
                lambda: _publish(store, snapshot, raw, settings.now),
            ),
        ]

    with JobPool(store.spark) as pool:
        steps = [
            step
            for source_steps in pool.map(refresh_source, SNAPSHOT_SOURCES)
            for step in source_steps
        ]
    log_entries = (
        struct_of(
            run_at=literal(settings.now),
            step=literal(name),
            succeeded=literal(not error),
            error=f"string({literal(error)})",
        )
        for name, error in steps
    )
    store.append(
        RUN_LOG, store.spark.sql(f"SELECT inline(array({', '.join(log_entries)}))")
    )
    compact_loads(store, RUN_LOG)
    return steps


def summarize_snapshots(store: Store) -> DataFrame:
    """Count staged rows, distinct entities and rows from loaded downloads per source and snapshot date."""
    summaries = [
        store.read(snapshot.table)
        .groupBy(exprs(source=literal(snapshot.source), snapshot_date="snapshot_date"))
        .agg(
            *exprs(
                staged_rows="count(*)",
                entities=f"count(DISTINCT {snapshot.entity})",
                new_rows="count_if(is_from_download)",
            )
        )
        for snapshot in SNAPSHOT_SOURCES
    ]
    return union_all(summaries)


def _publish(
    store: Store, snapshot: SnapshotSource, raw: RawTables, now: datetime
) -> None:
    """Rebuild the months with new records since the last run. Every key includes the date, so no others can change."""
    last_watermark = store.properties.get(snapshot.table)
    watermark = raw.mark(now)
    partition_expr = month_partition_expr("snapshot_date")
    records = raw[snapshot.source]
    affected_months = None
    if last_watermark:
        affected_months = collect_partitions(
            raw.news(snapshot.source, last_watermark),
            month_partition_expr(snapshot.raw_date),
        )
        records = records.where(
            is_in(month_partition_expr(snapshot.raw_date), sorted(affected_months))
        )
    is_from_download = (
        "_record_no IS NOT NULL" if "_record_no" in records.columns else "false"
    )
    staged_df = (
        snapshot.stage(records)
        .select(exprs("*", is_from_download=is_from_download))
        .drop(*get_load_order_columns(records))
    )
    change = store.stage(
        snapshot.table, staged_df, partition_expr, affected_months, snapshot.is_balanced
    )
    checks = [unique(*snapshot.key, day="snapshot_date"), not_null("snapshot_date")]
    enforce_results(
        count_failures(snapshot.table, checks, {snapshot.table: store.preview(change)})
    )
    store.commit(change, **{snapshot.table: watermark})


def _run_step(name: str, action: Callable[[], None]) -> Step:
    try:
        action()
    except Exception as error:
        log.exception("Step '%s' failed", name)
        return Step(name, f"{type(error).__name__}: {error}")
    return Step(name, None)
