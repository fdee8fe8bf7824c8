"""List, read and write individually named files from Spark tasks.

Spark's own writers choose their file names, and its readers skip empty files and names that start with `_`.
The functions here keep the names in a DataFrame instead, on any file system that Arrow can open.
"""

import os
import posixpath
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from stallbook.storage.folders import Folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_BYTES = 16 * 2**20
_TASK_BYTES = 64 * 2**20
# `size` is null for folders.
_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size": pa.int64(),
    }
)


@dataclass(frozen=True)
class TaskFolder:
    """A folder handle for use on executors. Create one with `resolve_task_folder`."""

    uri: str

    def open(self, name: str) -> pa.NativeFile:
        """Open a file under the folder for random-access reads."""
        filesystem, path = self._locate(name)
        return filesystem.open_input_file(path)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Yield a stream to a temporary file that is renamed on completion, so that task retries are safe."""
        filesystem, target = self._locate(name)
        temp_path = f"{posixpath.dirname(target)}/.{uuid4().hex}"
        filesystem.create_dir(posixpath.dirname(target))
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**16
        ) as stream:
            yield stream
        filesystem.move(temp_path, target)

    def entries(self, name: str, recursive: bool) -> Iterator[dict]:
        """Yield the entries of the subfolder `name`, or of this folder if `name` is empty."""
        filesystem, path = self._locate(name)
        for info in filesystem.get_file_info(
            fs.FileSelector(path, recursive=recursive)
        ):
            relative_path = posixpath.join(name, info.path[len(path) :].lstrip("/"))
            yield {
                "file_path": relative_path,
                "modified_at": info.mtime,
                "size": info.size if info.is_file else None,
            }

    def _locate(self, name: str) -> tuple[fs.FileSystem, str]:
        if ".." in name.split("/"):
            raise ValueError(f"{name!r} would leave its folder")
        if self.uri.startswith("file:"):
            filesystem = fs.LocalFileSystem()
            root = os.path.abspath(self.uri.removeprefix("file:"))
        else:
            filesystem, root = fs.FileSystem.from_uri(
                self.uri.replace("s3a://", "s3://", 1)
            )
        return filesystem, posixpath.normpath(f"{root}/{name}")


def resolve_task_folder(spark: SparkSession, path: str) -> TaskFolder:
    """Resolve `path` as Spark does: without a scheme it is on the default file system, not an executor's disk."""
    return TaskFolder(Folder(spark, path).uri)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the `file_path`, `modified_at` and `size` of every file under `folder`.

    The first two levels are listed by a single task, and deeper levels in parallel.
    """
    source = resolve_task_folder(spark, folder)
    schema = from_arrow_schema(_ENTRY_SCHEMA)
    top_entries = spark.sql("SELECT '' AS file_path, bigint(NULL) AS size").mapInArrow(
        partial(_list_top_levels, source), schema
    )
    return top_entries.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        partial(_list_recursively, source), schema
    )


def estimate_task_count(listing: DataFrame) -> int:
    """Estimate the number of read tasks from the total file size, which the listing's own size does not reflect."""
    total_bytes = listing.selectExpr("coalesce(sum(size), 0)").first()[0]
    return max(
        listing.sparkSession.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES
    )


def with_content(listing: DataFrame, folder: str) -> DataFrame:
    """Replace each row's `size` with `content`, the bytes of the whole file at its `file_path` under `folder`."""
    repartitioned = listing.drop("size").repartition(estimate_task_count(listing))
    schema = StructType([*repartitioned.schema, StructField("content", BinaryType())])
    return repartitioned.mapInArrow(
        partial(_read_files, resolve_task_folder(listing.sparkSession, folder)), schema
    )


def with_binary_column(
    batches: Iterator[pa.RecordBatch], name: str, read_bytes: Callable[[dict], bytes]
) -> Iterator[pa.RecordBatch]:
    """Append a binary column holding `read_bytes(row)`, yielding batches of bounded size. Runs inside a task."""
    for batch in batches:
        contents, buffered_bytes = [], 0
        for rows_read, row in enumerate(batch.to_pylist(), start=1):
            contents.append(read_bytes(row))
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BATCH_BYTES or rows_read == len(batch):
                yield batch[rows_read - len(contents) : rows_read].append_column(
                    name, pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def write_files(chunks: DataFrame, folder: str) -> int:
    """Write one file per `file_path` under `folder`, from its `content` in `chunk_no` order.

    Chunks are streamed, so no file has to fit in memory. Returns the number of files.
    """
    sorted_chunks = chunks.repartition("file_path").sortWithinPartitions(
        "file_path", "chunk_no"
    )
    writer = partial(_write_files, resolve_task_folder(chunks.sparkSession, folder))
    return (
        sorted_chunks.select("file_path", "content")
        .mapInArrow(writer, "file_path string")
        .count()
    )


def _expand_directories(
    folder: TaskFolder, entries: Iterator[dict], recursive: bool
) -> Iterator[dict]:
    for entry in entries:
        yield from (
            folder.entries(entry["file_path"], recursive)
            if entry["size"] is None
            else [entry]
        )


def _to_record_batches(entries: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(batch), _ENTRY_SCHEMA)
        for batch in batched(entries, 10_000)
    )


def _list_top_levels(
    folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    root = chain.from_iterable(batch.to_pylist() for batch in batches)
    return _to_record_batches(
        _expand_directories(
            folder, _expand_directories(folder, root, recursive=False), recursive=False
        )
    )


def _list_recursively(
    folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = _expand_directories(
        folder,
        chain.from_iterable(batch.to_pylist() for batch in batches),
        recursive=True,
    )
    return _to_record_batches(entry for entry in entries if entry["size"] is not None)


def _read_files(
    folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def read_file(row: dict) -> bytes:
        with folder.open(row["file_path"]) as file:
            return file.readall()

    return with_binary_column(batches, "content", read_file)


def _write_files(
    folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (chunk for batch in batches for chunk in zip(*batch.to_pydict().values()))
    for path, group in groupby(chunks, key=itemgetter(0)):
        with folder.create(path) as stream:
            for _, content in group:
                stream.write(content)
        yield pa.record_batch({"file_path": [path]})
