"""Detect benchmark contamination in training documents with suffix arrays, and remove contaminated documents.

Each task splits its documents into shards, builds a suffix array per shard and searches it for every suffix of
every benchmark item. The documents are never shuffled. The benchmark is streamed from shared storage in blocks, so
it does not need to fit in memory.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is `window`
consecutive words of an item; a shorter item forms a single window. Null or empty text has no words, so such a
document is clean and such an item matches nothing. Duplicate item ids are reported once, and items with a null id
are matched but not reported. Each document row is evaluated independently, regardless of its id.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame

from stallbook.functions.sql import exprs
from stallbook.llm.arrays import (
    MB,
    lists,
    map_text_shards,
    ranges,
    run_starts,
    chunk_ranges,
    to_struct_array,
)
from stallbook.llm.suffix_array import Matches, SuffixArray
from stallbook.llm.words import Words
from stallbook.storage.files import TaskFolder, resolve_task_folder
from stallbook.storage.folders import Folder
from stallbook.storage.scratch import new_scratch_path

_SHARD_BYTES = 4 * MB
_BLOCK_BYTES = MB
_OVERLAP_SCHEMA = """struct<n_words: long, n_hit: long, contaminated: boolean, item_ids: array<string>,
    longest_match: long, longest_start: long, spans: array<struct<start: long, end: long>>>"""


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, max_words_per_hit: int = 20
) -> DataFrame:
    """Compute each document's overlap with the `benchmark` items (`item_id`, `text`). Word offsets are 0-based.

    - `n_words`: the document's word count.
    - `n_hit` and `spans`: the number and location of words covered by a matching window.
    - `contaminated`: true if there is a match and `n_hit / n_words` is at least `1 / max_words_per_hit`.
    - `item_ids`: the ids of the matching items, sorted as strings.
    - `longest_match` and `longest_start`: the length and offset of the longest exact match with a single item that
      covers a full window. Ties go to the earliest match; 0 and null if there is none.
    """
    return docs.select(
        "doc_id", _overlap_column(benchmark, window, max_words_per_hit).alias("found")
    ).select("doc_id", "found.*")


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, max_words_per_hit: int = 20
) -> DataFrame:
    """Drop the rows of `docs` that `compute_benchmark_overlap` flags as contaminated."""
    return docs.where(
        ~_overlap_column(benchmark, window, max_words_per_hit)["contaminated"]
    )


def _overlap_column(
    benchmark: DataFrame, window: int, max_words_per_hit: int
) -> Column:
    spark = benchmark.sparkSession
    path = new_scratch_path(spark, "benchmark")
    benchmark.select(
        exprs(item_id="string(item_id)", text="string(text)")
    ).write.parquet(path)
    read_blocks = partial(
        _read_benchmark_blocks,
        resolve_task_folder(spark, path),
        Folder(spark, path).names(),
    )

    def search_shard(texts: pa.Array) -> pa.Array:
        matcher = _ShardMatcher(texts, window)
        for block in read_blocks():
            matcher.search(block)
        return matcher.report(max_words_per_hit)

    return map_text_shards(search_shard, _OVERLAP_SCHEMA, _SHARD_BYTES)


def _read_benchmark_blocks(
    folder: TaskFolder, names: list[str]
) -> Iterator[pa.RecordBatch]:
    for name in names:
        with folder.open(name) as file:
            for batch in pq.ParquetFile(file).iter_batches(4096, use_threads=False):
                sizes = pc.binary_length(batch["text"]).fill_null(0)
                yield from (
                    batch[start:stop]
                    for start, stop in chunk_ranges(sizes, _BLOCK_BYTES)
                )


class _ShardMatcher:
    """Indexes a shard of documents with a suffix array and accumulates benchmark matches."""

    def __init__(self, texts: pa.Array, window: int):
        self._words = Words.of(texts)
        self._window = window
        self._index, self._owners = SuffixArray(self._words), self._words.owners()
        self._match_from = np.zeros(len(self._words), np.int64)
        self._item_ids: list[set[str | None]] = [set() for _ in range(len(texts))]

    def search(self, items: pa.RecordBatch) -> None:
        item_words = Words.of(items["text"])
        word_item_ids = np.array(items["item_id"].to_pylist(), object)[
            item_words.owners()
        ]
        window_sizes = np.repeat(
            np.minimum(item_words.counts(), self._window), item_words.counts()
        )
        for length, suffixes, low, high in self._index.search(item_words, self._window):
            covers_window = window_sizes[suffixes] <= length
            self._note(
                Matches(
                    length,
                    suffixes[covers_window],
                    low[covers_window],
                    high[covers_window],
                ),
                word_item_ids,
            )

    def _note(self, matches: Matches, word_item_ids: np.ndarray) -> None:
        """Record match lengths and item ids. Identical matches share a suffix array range, which is visited once."""
        order = np.argsort(matches.low)
        group_starts = run_starts(matches.low[order])
        low = matches.low[order[group_starts]]
        high = matches.high[order[group_starts]]
        match_starts = self._index.positions[ranges(low, high - low)]
        self._match_from[match_starts] = np.maximum(
            self._match_from[match_starts], matches.length
        )
        if matches.length <= self._window:
            for start, stop, ids in zip(
                low,
                high,
                np.split(word_item_ids[matches.suffixes[order]], group_starts[1:]),
            ):
                unique_ids = set(ids)
                for doc_idx in set(
                    self._owners[self._index.positions[start:stop]].tolist()
                ):
                    self._item_ids[doc_idx] |= unique_ids

    def report(self, max_words_per_hit: int) -> pa.Array:
        n_words = self._words.counts()
        doc_offsets = self._words.bounds
        starts = np.flatnonzero(self._match_from)
        lengths = self._match_from[starts]
        match_docs = self._owners[starts]

        max_ends = np.maximum.accumulate(starts + lengths)
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (starts[1:] > max_ends[:-1]) | (
            match_docs[1:] != match_docs[:-1]
        )
        span_docs = match_docs[is_span_start]
        span_starts = starts[is_span_start] - doc_offsets[span_docs]
        span_ends = max_ends[np.roll(is_span_start, -1)] - doc_offsets[span_docs]
        n_hit = np.bincount(span_docs, span_ends - span_starts, len(n_words)).astype(
            np.int64
        )

        best = np.lexsort((-lengths, match_docs))[run_starts(match_docs)]
        longest, longest_start = np.zeros((2, len(n_words)), np.int64)
        longest[match_docs[best]], longest_start[match_docs[best]] = (
            lengths[best],
            starts[best] - doc_offsets[match_docs[best]],
        )
        return to_struct_array(
            n_words=n_words,
            n_hit=n_hit,
            contaminated=(n_hit > 0) & (max_words_per_hit * n_hit >= n_words),
            item_ids=pa.array(
                [sorted(ids - {None}) for ids in self._item_ids], pa.list_(pa.string())
            ),
            longest_match=longest,
            longest_start=pa.array(longest_start, mask=longest == 0),
            spans=lists(
                to_struct_array(start=span_starts, end=span_ends),
                span_docs,
                len(n_words),
            ),
        )
