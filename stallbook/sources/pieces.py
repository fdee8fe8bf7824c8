"""Split CSV and JSONL downloads into chunks at record boundaries, so that no file has to fit in one row or task.

A chunk has its file's columns, its own `content`, and `numbered_from`: the number of preceding records or lines.
Every CSV chunk starts with the file's header. A large file is scanned once, in constant memory, to find the split
offsets; its chunks are then read and parsed in parallel.
"""

import codecs
import re
import sys
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from stallbook.storage.files import (
    TaskFolder,
    resolve_task_folder,
    estimate_task_count,
    with_binary_column,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Reads a DataFrame of files into chunks. Jobs call it after filtering, so only the selected files are opened.
Fetch = Callable[[DataFrame], DataFrame]

CHUNK_BYTES = 2**20
# Quantifiers are possessive, so matching takes linear time and constant stack however long a field is.
QUOTED_TEXT = '(?:[^"]++|"")*+'


class _FileSplit(NamedTuple):
    """The byte ranges of a chunk: the file's first `header_length` bytes, then `length` bytes from `offset`."""

    header_length: int
    offset: int
    length: int
    numbered_from: int


def record_pattern(separator: str) -> str:
    """Build a regex for one CSV record. A quote opens a quoted field only at field start; elsewhere it is literal."""
    return rf'(?:[^"\r\n]++|(?<![^{separator}\n])"{QUOTED_TEXT}"?|"|\r(?!\n))++'


def from_rows(files: DataFrame, piece_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split files that already have a `content` column into chunks. Implements `Fetch`."""
    small = files.where(f"length(content) <= {piece_bytes}").selectExpr(
        "*", "0L AS numbered_from"
    )
    large = files.where(f"length(content) > {piece_bytes}").mapInArrow(
        partial(_split_content_batches, piece_bytes), small.schema
    )
    # Set the partition count explicitly: the exports compress so well that AQE would coalesce their partitions.
    return small.union(large).repartition(
        int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def from_folder(
    listing: DataFrame, folder: str, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Fetch the listed files under `folder` as chunks. `listing` needs `size`. Only byte ranges are shuffled."""
    source = resolve_task_folder(listing.sparkSession, folder)
    split_schema = StructType(
        [
            *listing.schema,
            *(StructField(name, LongType()) for name in _FileSplit._fields),
        ]
    )
    splits = listing.mapInArrow(
        partial(_plan_file_splits, source, piece_bytes), split_schema
    ).repartition(estimate_task_count(listing))
    chunks = splits.mapInArrow(
        partial(_read_split_batches, source),
        StructType([*split_schema, StructField("content", BinaryType())]),
    )
    return chunks.drop("size", "header_length", "offset", "length")


def _compute_splits(
    file: pa.NativeFile, is_csv: bool, piece_bytes: int
) -> Iterator[_FileSplit]:
    offset, header_length, record_offset, read_size, record_regex = (
        0,
        0,
        0,
        piece_bytes,
        None,
    )
    while offset + read_size < file.size():
        block = file.read_at(read_size, offset)
        if is_csv:
            bom_length = len(codecs.BOM_UTF8) * (
                offset == 0 and block.startswith(codecs.BOM_UTF8)
            )
            record_regex = (
                record_regex if offset else _detect_record_pattern(block[bom_length:])
            )
            # The last match may extend past the block, so it starts the next chunk.
            record_starts = [
                bom_length + match.start()
                for match in record_regex.finditer(block[bom_length:])
            ]
            record_count = len(record_starts) - 1 - (offset == 0)
            length = record_starts[-1] if record_count > 0 else 0
        else:
            record_count = block.count(b"\n")
            length = block.rfind(b"\n") + 1
        if not length:
            read_size *= 2
            continue
        yield _FileSplit(header_length, offset, length, record_offset)
        if is_csv and offset == 0:
            header_length = record_starts[1]
        offset = offset + length
        record_offset = record_offset + record_count
        read_size = piece_bytes
    yield _FileSplit(header_length, offset, file.size() - offset, record_offset)


def _detect_record_pattern(first_block: bytes) -> re.Pattern:
    first_line = first_block.lstrip(b"\r\n").partition(b"\n")[0]
    return re.compile(
        record_pattern(
            ";" if first_line.count(b";") > first_line.count(b",") else ","
        ).encode()
    )


def _read_split(file: pa.NativeFile, split: _FileSplit) -> bytes:
    ranges = ((split.header_length, 0), (split.length, split.offset))
    return b"".join(file.read_at(length, offset) for length, offset in ranges if length)


def _split_content_batches(
    piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        schema = batch.schema.append(pa.field("numbered_from", pa.int64()))
        for row, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"]
        ):
            file = pa.BufferReader(content.as_buffer())
            for split in _compute_splits(
                file, row["file_path"].endswith(".csv"), piece_bytes
            ):
                chunk = {
                    "content": _read_split(file, split),
                    "numbered_from": split.numbered_from,
                }
                yield pa.RecordBatch.from_pylist([row | chunk], schema)


def _plan_file_splits(
    folder: TaskFolder, piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def get_splits(path: str, size: int) -> list[_FileSplit]:
        if size <= piece_bytes:
            return [_FileSplit(0, 0, size, 0)]
        with folder.open(path) as file:
            return list(_compute_splits(file, path.endswith(".csv"), piece_bytes))

    for batch in batches:
        schema = pa.schema(
            [
                *batch.schema,
                *(pa.field(name, pa.int64()) for name in _FileSplit._fields),
            ]
        )
        rows = [
            row | split._asdict()
            for row in batch.to_pylist()
            for split in get_splits(row["file_path"], row["size"])
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _read_split_batches(
    folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def read_chunk(row: dict) -> bytes:
        with folder.open(row["file_path"]) as file:
            return _read_split(file, _FileSplit(*map(row.get, _FileSplit._fields)))

    return with_binary_column(batches, "content", read_chunk)
