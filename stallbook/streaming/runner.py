"""Read raw tables as streams and process their micro-batches with `foreachBatch`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stallbook.sources.tables import get_schema_ddl
from stallbook.storage.scratch import scratch_scope
from stallbook.storage.store import Store


def read_table_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files in `folder` using the raw table's declared schema."""
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return (
        spark.readStream.schema(get_schema_ddl(table))
        .options(**options)
        .parquet(folder)
    )


def run_stream(
    stream: DataFrame,
    store: Store,
    table: str,
    apply_batch: Callable[[DataFrame], None],
    interval: str | None = None,
) -> None:
    """Process all available micro-batches and return, or keep polling at an `interval` such as '1 minute'.

    The checkpoint is saved in the store under the name of the job's `table`, so the next run resumes where this
    one ended. The table exists afterwards even if the stream has been empty so far.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            apply_batch(batch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    writer.start(checkpointLocation=f"{store.root}/progress/{table}").awaitTermination()
    if table not in store:
        apply_batch(store.spark.createDataFrame([], stream.schema))
