"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage, allows column pruning and gives the
optimizer accurate size statistics. No data is held only in executor memory.
"""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stallbook.storage.folders import NewFolder

# A thread-local Spark property, so that concurrently submitted jobs inherit it.
_SCOPE_PROPERTY = "stallbook.scratch.scope"
_lock = threading.Lock()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path below `spark.checkpoint.dir`, inside the current `scratch_scope` if there is one."""
    return f"{_get_scratch_folder(spark)}/stallbook-{label}-{uuid4().hex}"


def materialize(
    df: DataFrame,
    label: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Eagerly write `df` to a scratch Parquet table and return a DataFrame that reads it back."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path, partitionBy=partition_by, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write scratch tables created inside the block to a new folder that is deleted on exit."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    folder = NewFolder(spark, _get_scratch_folder(spark), "stallbook-")
    sc.setLocalProperty(_SCOPE_PROPERTY, folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        folder.remove()


def _get_scratch_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="stallbook-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
            sc.setCheckpointDir(checkpoint_dir)
    return sc.getLocalProperty(_SCOPE_PROPERTY) or checkpoint_dir.rstrip("/")
