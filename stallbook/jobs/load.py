"""Load CSV and JSONL downloads into append-only text tables, ingesting each file exactly once."""

import logging
from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame

from stallbook.functions.sql import exprs, literal, sum_or_zero
from stallbook.operators.joins import union_all
from stallbook.parallel import JobPool
from stallbook.sources.downloads import parse_download_records, list_downloads
from stallbook.sources.naming import IS_JSONL
from stallbook.sources.pieces import Fetch, from_folder, from_rows
from stallbook.storage.scratch import materialize
from stallbook.storage.store import Store

log = logging.getLogger(__name__)

# Loaded tables have uppercase names, so these two names cannot collide with them.
MANIFEST = "loaded_files"
QUARANTINE = "rejected_lines"

# Exceeding this many distinct columns in one load indicates that a file uses data values as keys or has no header.
MAX_COLUMNS = 100_000

_IS_RECORD = "record_no IS NOT NULL AND NOT is_rejected"


def load_folder(
    store: Store,
    folder: str,
    landing_times: DataFrame | None = None,
    reload: bool = False,
) -> None:
    """Load new files under a landing folder. Previously loaded files are skipped without being opened."""
    files = list_downloads(store.spark, folder, landing_times)
    load_downloads(store, files, partial(from_folder, folder=folder), reload)
    compact_loads(store)


def load_downloads(
    store: Store, files: DataFrame, fetch: Fetch = from_rows, reload: bool = False
) -> None:
    """Append records from `files` not yet in the manifest. If `reload`, drop all previously loaded data first."""
    if reload:
        store.commit(drop=[*list_loaded_tables(store), MANIFEST, QUARANTINE])
    load_records(store, parse_download_records(filter_new_files(store, files), fetch))


def filter_new_files(store: Store, files: DataFrame) -> DataFrame:
    """Return the `files` that are not in the manifest."""
    return (
        files.join(store.read(MANIFEST), "file_path", "left_anti")
        if MANIFEST in store
        else files
    )


def load_records(store: Store, parsed_df: DataFrame) -> None:
    """Append rows with the `parse_download_records` output schema to their target tables.

    The input is evaluated once and each table is written once, regardless of its file count. A table's rows,
    rejected lines and manifest entries are committed atomically, so an interruption cannot lose or duplicate a file.
    """
    routed_df = parsed_df.selectExpr("*", "md5(table_name) AS table_folder")
    records = materialize(routed_df, "records", partition_by="table_folder")
    manifest_df = records.groupBy(
        exprs("file_path", "table_name", loaded_at="landed_at")
    ).agg(
        *exprs(records=f"count_if({_IS_RECORD})", rows_rejected="count_if(is_rejected)")
    )
    rejected_df = records.where("is_rejected").selectExpr(
        "table_name", "file_path", "record_no AS line_no", "line"
    )

    with JobPool(store.spark) as pool:
        audit_futures = [
            pool.submit(store.stage, name, df, partition_by="table_name", replaces=())
            for name, df in {MANIFEST: manifest_df, QUARANTINE: rejected_df}.items()
        ]

        def load_table(table: str, columns: list[str]) -> None:
            change = store.stage(
                table, _select_table_rows(records, table, columns), replaces=()
            )
            store.commit(
                change, *(future.result().only(table) for future in audit_futures)
            )
            log.info("Loaded new files into %s", table)

        for load_future in [
            pool.submit(load_table, *table_spec)
            for table_spec in _get_columns_by_table(records).items()
        ]:
            load_future.result()
        if MANIFEST not in store:
            store.commit(*(future.result() for future in audit_futures))


def compact_loads(store: Store, *log_tables: str) -> None:
    """Compact the small folders created by frequent loads and their `log_tables`. Must not run during a load."""
    store.compact([*list_loaded_tables(store), MANIFEST, QUARANTINE, *log_tables])


def list_loaded_tables(store: Store) -> list[str]:
    """Return the names of the tables that contain loaded downloads."""
    return [table for table in store.tables if table == table.upper()]


def loaded_files(store: Store) -> DataFrame:
    """Return each loaded file's stored row count, rejected line count and target table column count.

    The column count excludes `_RECORD_NO`, which only preserves record order within a file.
    """
    tables = {name: store.read(name) for name in list_loaded_tables(store)}
    stored_dfs = [
        df.selectExpr("_SOURCE_FILE AS file_path", "1 AS stored")
        for df in tables.values()
    ]
    column_counts = ", ".join(
        f"{literal(name)}, {len(df.columns) - 1}" for name, df in tables.items()
    )
    return (
        union_all([store.read(MANIFEST).selectExpr("*", "0 AS stored"), *stored_dfs])
        .groupBy("file_path")
        .agg(
            *exprs(
                table_name="max(table_name)",
                rows_loaded="sum(stored)",
                rows_rejected=sum_or_zero("rows_rejected"),
                loaded_at="max(loaded_at)",
                table_columns=f"CAST(map({column_counts}) AS MAP<STRING, INT>)[max(table_name)]",
            )
        )
    )


def get_loaded_table_stats(store: Store) -> DataFrame:
    """Aggregate `loaded_files` by table."""
    totals = exprs(
        files_loaded="count(*)",
        rows_loaded="sum(rows_loaded)",
        rows_rejected="sum(rows_rejected)",
        last_landed_at="max(loaded_at)",
    )
    return loaded_files(store).groupBy("table_name").agg(*totals)


def _get_columns_by_table(records: DataFrame) -> dict[str, list[str]]:
    names_expr = f"array_append(coalesce(map_keys(fields), array()), IF({IS_JSONL}, '_RAW_JSON', NULL))"
    table_column_pairs = (
        records.selectExpr("table_name", f"explode({names_expr})")
        .distinct()
        .take(MAX_COLUMNS + 1)
    )
    if len(table_column_pairs) > MAX_COLUMNS:
        raise ValueError(
            f"The new files have over {MAX_COLUMNS} distinct columns; nothing was loaded"
        )
    columns_by_table = defaultdict(set)
    for table, name in table_column_pairs:
        columns_by_table[table].add(name)
    return {
        table: sorted(columns - {None}) for table, columns in columns_by_table.items()
    }


def _select_table_rows(records: DataFrame, table: str, columns: list[str]) -> DataFrame:
    column_exprs = {
        name: "line" if name == "_RAW_JSON" else f"fields['{name}']" for name in columns
    }
    table_df = records.where(f"table_folder = md5({literal(table)}) AND {_IS_RECORD}")
    return table_df.select(
        exprs(
            **column_exprs,
            _LOADED_AT="landed_at",
            _SOURCE_FILE="file_path",
            _RECORD_NO="record_no",
        )
    )
