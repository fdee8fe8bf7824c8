"""Write and read a corpus as Huffman-coded token ids in ascending `doc_id` order.

Folder layout:

- `code.bin`: one byte per token id giving its code length. All files share one code built from corpus-wide counts.
- `tokens-NNNNNN.bin`: segments of whole documents. A segment contains a header, one entry per document, the bit offset
  of each token block, and the bitstream. Each block can be decoded independently from its offset.
- `segments/`: a Parquet index of each segment's file location and global token offset. It is written last.

A null or empty text is stored as just the EOS token. All rows are kept: null ids sort first, and rows with duplicate
ids are ordered by their first 64 bytes, then by their hash. These rows are distributed across files like any others,
however skewed the ids are.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.sql import exprs
from stallbook.llm.arrays import (
    MB,
    to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    iter_shards,
    chunk_ranges,
)
from stallbook.llm.huffman import HuffmanCode
from stallbook.llm.tokens import Vocabulary
from stallbook.storage.files import TaskFolder, resolve_task_folder
from stallbook.storage.folders import Folder
from stallbook.storage.scratch import materialize, scratch_scope

_MAGIC = b"HUF1"
# Magic bytes, document count, tokens per block, CRC-32 of the segment body.
_HEADER_FORMAT = "<4sIII"
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("is_unnamed", "?"), ("n_tokens", "<u4")])
_SEGMENT_BYTES = 2 * MB


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    max_bits: int = 18,
    block_tokens: int = 512,
) -> None:
    """Tokenize `docs_df` once, build a Huffman code from the token counts, and write the files to a new `folder`.

    The decoding table has 2^`max_bits` entries. Checkpoints add eight bytes per `block_tokens` tokens.
    """
    spark = docs_df.sparkSession
    if Folder(spark, folder).names():
        raise FileExistsError(folder)
    output_folder = resolve_task_folder(spark, folder)
    with scratch_scope(spark):
        ids_df = docs_df.select(
            F.col("doc_id").cast("long"), vocabulary.ids().alias("ids")
        )
        tie_break_expr = "struct(substring(ids, 1, 64), xxhash64(ids), monotonically_increasing_id())"
        # Use zstd: the default codec only compresses repeated sequences, which are rare in token ids.
        tokenized_df = materialize(
            ids_df.select(exprs("*", tie_break=tie_break_expr)),
            "token-ids",
            compression="zstd",
        )
        code = HuffmanCode.from_counts(_count_ids(tokenized_df, vocabulary), max_bits)
        with output_folder.create("code.bin") as stream:
            stream.write(code.lengths.tobytes())

        sort_keys = ("doc_id", "tie_break")
        sorted_df = (
            tokenized_df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop("tie_break")
        )
        writer = partial(
            _write_file, output_folder, code, vocabulary.dtype, block_tokens
        )
        written_df = sorted_df.mapInArrow(
            writer, "file string, offset long, length long, start long, n_tokens long"
        )
        segments_df = materialize(written_df, "segments")
        # One row per writer task: small enough for a single-partition window and a broadcast join.
        file_start_expr = (
            "sum(sum(n_tokens)) OVER (ORDER BY length(file), file) - sum(n_tokens)"
        )
        files_df = segments_df.groupBy("file").agg(*exprs(file_start=file_start_expr))
        index_df = segments_df.join(F.broadcast(files_df), "file").withColumn(
            "start", F.expr("file_start + start")
        )
        index_df.drop("file_start").write.parquet(f"{folder}/segments")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens`, and `ids` as little-endian uint32."""
    segments_df = spark.read.parquet(f"{folder}/segments")
    # Repartition because the index is tiny relative to the decoding work, so its size must not determine parallelism.
    repartitioned_df = segments_df.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "start"
    )
    reader = partial(_read_documents, resolve_task_folder(spark, folder))
    return repartitioned_df.mapInArrow(
        reader, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in [`start`, `stop`) as rows of `start` and `ids`, decoding only the overlapping blocks."""
    segments_df = spark.read.parquet(f"{folder}/segments").where(
        f"start < {stop} AND start + n_tokens > {start}"
    )
    return segments_df.mapInArrow(
        partial(_read_range, resolve_task_folder(spark, folder), start, stop),
        "start long, ids binary",
    )


class _Segment:
    """A segment loaded from a token file."""

    def __init__(self, folder: TaskFolder, place: dict):
        with folder.open(place["file"]) as file:
            content = file.read_at(place["length"], place["offset"])
        magic, num_docs, self._block, checksum = struct.unpack_from(
            _HEADER_FORMAT, content
        )
        body = content[struct.calcsize(_HEADER_FORMAT) :]
        if magic != _MAGIC or zlib.crc32(body) != checksum:
            raise ValueError(f"{place['file']} is damaged at byte {place['offset']}")
        self.entries = np.frombuffer(body, _ENTRY_DTYPE, num_docs)
        self._checkpoints = np.frombuffer(
            body, "<u8", -(-place["n_tokens"] // self._block), self.entries.nbytes
        )
        self._stream = body[self.entries.nbytes + self._checkpoints.nbytes :]

    @staticmethod
    def pack(
        doc_ids: pa.Array,
        counts: np.ndarray,
        ids: np.ndarray,
        code: HuffmanCode,
        block: int,
    ) -> bytes:
        entries = np.empty(len(counts), _ENTRY_DTYPE)
        entries["doc_id"], entries["is_unnamed"], entries["n_tokens"] = (
            doc_ids.fill_null(0),
            doc_ids.is_null(),
            counts,
        )
        stream, checkpoints = code.encode(ids, block)
        body = entries.tobytes() + checkpoints.astype("<u8").tobytes() + stream
        return (
            struct.pack(_HEADER_FORMAT, _MAGIC, len(entries), block, zlib.crc32(body))
            + body
        )

    def ids(self, code: HuffmanCode, start: int, stop: int) -> np.ndarray:
        first_block, num_skipped = divmod(start, self._block)
        checkpoints = self._checkpoints[first_block : -(-stop // self._block)]
        return code.decode(
            self._stream, checkpoints, self._block, num_skipped + stop - start
        )[num_skipped:].astype("<u4")


def _count_ids(tokenized_df: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    vocab_size = vocabulary.size
    dtype = vocabulary.dtype

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for shard in chain.from_iterable(
            iter_shards(batch["ids"]) for batch in batches
        ):
            counts += np.bincount(
                np.frombuffer(to_bytes_and_offsets(shard)[0], dtype),
                minlength=vocab_size,
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    # Safe to collect: at most one row per token id in the vocabulary.
    totals = (
        tokenized_df.select("ids")
        .mapInArrow(count_partition, "id long, n long")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _write_file(
    folder: TaskFolder,
    code: HuffmanCode,
    dtype: np.dtype,
    block: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    file_name = f"tokens-{TaskContext.get().partitionId():06d}.bin"
    segments, byte_offset, token_offset = [], 0, 0
    with folder.create(file_name) as stream:
        for batch in chain([first_batch], batches):
            for start, stop in chunk_ranges(
                pc.binary_length(batch["ids"]), _SEGMENT_BYTES
            ):
                raw, offsets = to_bytes_and_offsets(batch["ids"][start:stop])
                ids, counts = (
                    np.frombuffer(raw, dtype),
                    np.diff(offsets) // dtype.itemsize,
                )
                content = _Segment.pack(
                    batch["doc_id"][start:stop], counts, ids, code, block
                )
                location = {
                    "file": file_name,
                    "offset": byte_offset,
                    "length": len(content),
                }
                segments.append(
                    location | {"start": token_offset, "n_tokens": len(ids)}
                )
                byte_offset += stream.write(content)
                token_offset += len(ids)
    yield pa.RecordBatch.from_pylist(segments)


def _read_huffman_code(folder: TaskFolder) -> HuffmanCode:
    with folder.open("code.bin") as file:
        return HuffmanCode(np.frombuffer(file.readall(), np.uint8))


def _read_documents(
    folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    code = _read_huffman_code(folder)
    for location in chain.from_iterable(batch.to_pylist() for batch in batches):
        segment = _Segment(folder, location)
        bounds = lengths_to_offsets(segment.entries["n_tokens"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    segment.entries["doc_id"].copy(),
                    mask=segment.entries["is_unnamed"].copy(),
                ),
                "start": location["start"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": to_binary_array(
                    segment.ids(code, 0, location["n_tokens"]), 4 * bounds
                ).cast(pa.binary()),
            }
        )


def _read_range(
    folder: TaskFolder, start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    code = _read_huffman_code(folder)
    for location in chain.from_iterable(batch.to_pylist() for batch in batches):
        local_start = max(start - location["start"], 0)
        local_stop = min(stop - location["start"], location["n_tokens"])
        if local_start < local_stop:
            ids = _Segment(folder, location).ids(code, local_start, local_stop)
            yield pa.record_batch(
                {"start": [location["start"] + local_start], "ids": [ids.tobytes()]}
            )
