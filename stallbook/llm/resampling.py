"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Two generative models are fitted on hashed unigram and bigram counts, one on the target and one on all raw text.
A document's importance weight is its likelihood ratio. Adding Gumbel noise to the log ratios and taking the top k
samples k documents without replacement, in proportion to their weights.

Tokens are case-sensitive, runs of punctuation count as tokens, and consecutive repeats map to a special token, so
the features capture all-caps text, markup and keyword stuffing. A null or empty text has no tokens and a null weight,
and is never selected. An empty target gives all texts equal weight. Rows with the same id and text get the same key;
if they tie at rank k, all of them are selected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.sql import exprs, literal
from stallbook.llm.arrays import (
    map_text_shards,
    iter_shards,
    segment_sums,
    release_memory_after,
)
from stallbook.llm.samples import deterministic_uniform
from stallbook.llm.words import HASH_MULTIPLIER, Words, build_byte_classes
from stallbook.storage.scratch import materialize

_TOKENS = build_byte_classes(rb"[0-9A-Za-z\x80-\xff]", rb"[!-~]")
_START, _REPEAT = 1, 2
# Log ratios and keys are fixed-point integers, so results do not depend on how rows are batched.
_FIXED_POINT_SCALE = 2**32
_BINS = 4096


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratios of target to raw probability, one per hash bucket.

    For texts longer than `passage_tokens`, the log weight is normalized to a passage of that length. Otherwise
    document length would dominate the sampling.
    """

    log_ratios: np.ndarray
    passage_tokens: int = 128

    @classmethod
    def fit(
        cls,
        target_df: DataFrame,
        raw_df: DataFrame,
        bucket_bits: int = 14,
        smoothing: float = 50,
    ) -> "ImportanceModel":
        """Fit on the `text` n-gram counts of both corpora, scaling the raw counts to the size of the target.

        A pseudocount of `smoothing` is added to every bucket of both, so buckets unseen in a small target matter little.
        """
        target_counts, raw_counts = (
            _count_buckets(df, bucket_bits) for df in (target_df, raw_df)
        )
        expected_counts = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)
        return cls(
            np.rint(
                np.log((target_counts + smoothing) / (expected_counts + smoothing))
                * _FIXED_POINT_SCALE
            ).astype(np.int64)
        )

    def log_weight(self) -> Column:
        """Return the log importance weight of `text`, or null if it has no tokens."""
        return map_text_shards(self._log_weights, "double")

    def _log_weights(self, texts: pa.Array) -> pa.Array:
        unigrams, bigrams, bounds = _hash_to_buckets(
            texts, len(self.log_ratios).bit_length() - 1
        )
        sums = segment_sums(
            self.log_ratios[unigrams] + self.log_ratios[bigrams], bounds
        )
        token_counts = np.diff(bounds)
        return pa.array(
            sums
            / _FIXED_POINT_SCALE
            / np.maximum(1, token_counts / self.passage_tokens),
            mask=token_counts == 0,
        )


def resample(
    docs_df: DataFrame,
    model: ImportanceModel,
    k: int | None = None,
    min_weight: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `doc_id`, `log_weight`, `gumbel_key`, and a `selected` flag marking the top `k`.

    `k` defaults to the number of documents with a weight of at least `min_weight`. This is useful for filtering:
    the sample size matches the number of target-like documents, whatever fraction of the corpus they make up.
    """
    scored_df = _score_documents(docs_df, model, seed)
    cutoff = _find_cutoff(scored_df, k, min_weight)
    selected_expr = f"coalesce(key >= {literal(cutoff)}, false)"
    return scored_df.select(
        exprs(
            "doc_id",
            "log_weight",
            gumbel_key=f"key / {_FIXED_POINT_SCALE}",
            selected=selected_expr,
        )
    )


def keep_resampled(
    docs_df: DataFrame,
    model: ImportanceModel,
    k: int | None = None,
    min_weight: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Filter `docs_df` to the rows that `resample` selects. Keys are recomputed to avoid shuffling the text."""
    cutoff = _find_cutoff(_score_documents(docs_df, model, seed), k, min_weight)
    return docs_df.where(_gumbel_key(model.log_weight(), seed) >= F.lit(cutoff))


def kth_largest(df: DataFrame, column: str, k: int) -> int | None:
    """Return the exact k-th largest integer in `column`, its minimum if it has fewer, or None if empty or `k` <= 0.

    Avoids sorting the data: each pass builds a histogram and narrows the search to the bin containing the answer.
    """
    low, high, count = df.selectExpr(
        f"min({column})", f"max({column})", f"count({column})"
    ).first()
    if not (k := min(k, count)) > 0:
        return None
    while low < high:
        bin_expr = f"({column} - {low}L) DIV {(high - low) // _BINS + 1}L"
        grouped = df.where(F.col(column).between(low, high)).groupBy(F.expr(bin_expr))
        bins = grouped.agg(F.min(column), F.max(column), F.count(column)).collect()
        for _, low, high, count in sorted(bins, reverse=True):
            if k <= count:
                break
            k -= count
        if k in (1, count):
            return high if k == 1 else low
    return low


def _gumbel_key(log_weight: Column, seed: int) -> Column:
    return F.floor(
        (
            log_weight
            + F.expr(f"-ln(-ln({deterministic_uniform('doc_id', literal(seed))}))")
        )
        * _FIXED_POINT_SCALE
    )


def _score_documents(
    docs_df: DataFrame, model: ImportanceModel, seed: int
) -> DataFrame:
    weights_df = materialize(
        docs_df.select("doc_id", model.log_weight().alias("log_weight")), "importance"
    )
    return weights_df.withColumn("key", _gumbel_key(F.col("log_weight"), seed))


def _find_cutoff(scored_df: DataFrame, k: int | None, min_weight: float) -> int | None:
    if k is None:
        k = scored_df.where(F.col("log_weight") >= math.log(min_weight)).count()
    return kth_largest(scored_df, "key", k)


def _hash_to_buckets(
    texts: pa.Array, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the buckets of the unigram and bigram ending at each token, and per-text offsets into both arrays."""
    words = Words.of(texts, _TOKENS, lower=False)
    tokens = words.hashes()
    text_starts = words.bounds[:-1][words.counts() > 0]
    is_repeat = tokens == np.roll(tokens, 1)
    is_repeat[text_starts] = False
    tokens[is_repeat] = _REPEAT
    prev_tokens = np.roll(tokens, 1)
    prev_tokens[text_starts] = _START
    unigrams, bigrams = (
        (ngrams * HASH_MULTIPLIER) >> np.uint64(64 - bits)
        for ngrams in (tokens, prev_tokens * HASH_MULTIPLIER + tokens)
    )
    return unigrams.view(np.int64), bigrams.view(np.int64), words.bounds


def _count_buckets(texts_df: DataFrame, bits: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**bits, np.int64)
        for batch in batches:
            for shard in iter_shards(batch["text"]):
                counts += sum(
                    np.bincount(buckets, minlength=2**bits)
                    for buckets in _hash_to_buckets(shard, bits)[:2]
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts_df = texts_df.select("text").mapInArrow(
        lambda batches: release_memory_after(count_partition(batches)),
        "bucket long, n long",
    )
    # Safe to collect: at most one row per bucket.
    totals = partial_counts_df.groupBy("bucket").sum("n").toArrow()
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), 2**bits)
