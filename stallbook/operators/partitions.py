"""Size scan and shuffle partitions to keep rows per task roughly constant at any input size.

Spark sizes tasks by compressed bytes. Daily series are repetitive and compress so well that a task can receive
millions of rows and spill as soon as it sorts or aggregates them.
"""

from collections.abc import Callable, Sequence
from contextlib import suppress
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

ROWS_PER_TASK = 500_000
# Below this size, a separate task is not worth the overhead, even on an idle core.
_MIN_ROWS_PER_TASK = 50_000
# About two to three million rows of a daily series.
BYTES_PER_SCAN_TASK = 16 * 2**20


def scan_in_small_tasks(
    spark: SparkSession, read: Callable[[DataFrameReader], DataFrame]
) -> DataFrame:
    """Call `read` with input partitions capped at `BYTES_PER_SCAN_TASK`, as far as row group sizes allow.

    A map task buffers all its rows when the shuffle has over 200 partitions. Input partition size is configured on
    the session that reads the files, so a copy of `spark` is used to leave the caller's config unchanged.
    """
    scan_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        # Spark rejects application-level configs here, but scans do not read those from the session.
        with suppress(AnalysisException):
            scan_session.conf.set(name, value)
    current_max_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    scan_session.conf.set(
        "spark.sql.files.maxPartitionBytes", min(current_max_bytes, BYTES_PER_SCAN_TASK)
    )
    df = read(scan_session.read)
    # Rebind to `spark`: a union uses the session of its first DataFrame, and the optimizer prunes the empty input.
    return spark.createDataFrame([], df.schema).where("false").union(df)


def estimate_partition_count(df: DataFrame) -> int:
    """Return a partition count giving at most about `ROWS_PER_TASK` rows each. Counts `df`, so materialize it first."""
    row_count = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1, ceil(row_count / ROWS_PER_TASK), min(cores, row_count // _MIN_ROWS_PER_TASK)
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Repartition `df` by `keys`, letting Spark choose the partition count if `partitions` is omitted.

    Later windows and aggregations that include `keys` reuse this shuffle, with no map-side sort or hash aggregation.
    """
    return df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
