"""Streaming ingestion of downloaded files."""

from pyspark.sql import DataFrame

from stallbook.jobs.load import (
    MANIFEST,
    compact_loads,
    load_downloads,
    load_folder,
    get_loaded_table_stats,
)
from stallbook.storage.store import Store
from stallbook.streaming.runner import run_stream


def ingest_download_stream(
    store: Store, files: DataFrame, interval: str | None = None
) -> DataFrame:
    """Ingest a stream of downloads and return per-table totals. The manifest prevents duplicate loads."""

    def load_batch(batch: DataFrame) -> None:
        load_downloads(store, batch)
        compact_loads(store)

    run_stream(files, store, MANIFEST, load_batch, interval)
    return get_loaded_table_stats(store)


def ingest_landing_folder(
    store: Store, folder: str, interval: str | None = None
) -> DataFrame:
    """Ingest the files in `folder`, once or at every `interval`, and return per-table totals.

    Spark's file source skips empty files and names that start with `_`, so a rate source is used purely as a
    trigger. Each micro-batch lists the folder, and the manifest tracks progress.
    """
    if interval:
        trigger_stream = (
            store.spark.readStream.format("rate-per-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        run_stream(
            trigger_stream,
            store,
            "landing_folder",
            lambda _: load_folder(store, folder),
            interval,
        )
    else:
        load_folder(store, folder)
    return get_loaded_table_stats(store)
