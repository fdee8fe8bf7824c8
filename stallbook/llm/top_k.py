"""Exact top-k inner product search using the three-phase uniform threshold algorithm (TPUT; Cao and Wang, 2004).

The dimensions are split into m slices. Each slice yields a list of partial scores that is processed independently.

1. Collect the top entries of each slice and compute their exact scores. The k-th score is a safe cutoff.
2. Broadcast the cutoff. A vector that reaches it must score at least cutoff / m in some slice, so each slice emits
   only those entries. Vectors seen in all slices raise the cutoff; those that can no longer reach it are pruned.
3. Compute exact scores for the remaining candidates and rank them.

Ties go to the smaller `vec_id`, and self-matches are excluded. Shorter vectors are zero-padded. Rows with a null id
are dropped, and duplicate ids keep the minimum vector. If a score could overflow 64 bits, vectors whose norm is large
enough to cause that (over three billion) are also dropped.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.sql import exprs
from stallbook.llm.arrays import MB, ranges, chunk_ranges
from stallbook.storage.scratch import materialize, new_scratch_path, scratch_scope

_RANKED_SCHEMA = "query_id long, rank int, vec_id long, score long"
_NO_CUTOFF = -(2**63 - 1)
_MAX_SCORE = 0.999 * 2**63
_QUERY_BATCH_SIZE = 128
_SQUARED_NORM_EXPR = "aggregate({}, 0D, (total, x) -> total + double(x) * x)"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each element x of `embedding` to floor(`scale` * x), returning `vec_id` and `vector`.

    Drops vectors that are null, contain a null or non-finite value, or have an element that would overflow
    64 bits once quantized.
    """
    is_valid = f"forall(embedding, x -> abs({scale} * double(x)) <= {_MAX_SCORE})"
    vector = f"transform(embedding, x -> floor({scale} * double(x)))"
    return embeddings.where(is_valid).select(
        exprs(vec_id="bigint(vec_id)", vector=vector)
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    slices: int = 2,
    gathered: int = 32,
    block_bytes: int = 32 * MB,
) -> DataFrame:
    """Return the top `k` vectors per query as `query_id`, `rank`, `vec_id`, `score`. Both inputs come from `quantize`.

    Phase 1 collects `gathered` entries per slice; a larger value tightens the cutoff. The queries are broadcast
    in blocks of about `block_bytes`, and each block's results are written before the next block starts.
    """
    spark = vectors.sparkSession
    output_path = new_scratch_path(spark, "top-k")
    with scratch_scope(spark):
        # Only the first k + 1 copies of a vector can be ranked: k results, plus one that may be the query itself.
        candidates = materialize(
            _top_n_per_group(
                _deduplicate_vectors(vectors), k + 1, "vector", "vec_id"
            ).drop("rank"),
            "vectors",
        )
        queries, candidates = _drop_overflowing_vectors(
            materialize(_deduplicate_vectors(queries), "queries"), candidates
        )
        width = -(
            -(candidates.selectExpr("max(size(vector))").first()[0] or 1) // slices
        )
        sliced_vectors = materialize(
            _slice_vectors(candidates, slices, width), "slices", partition_by="slice_no"
        )

        num_blocks = max(
            1,
            -(
                -queries.count()
                * 8
                * (width * slices + 4 * max(gathered, k))
                // block_bytes
            ),
        )
        for block_no in range(num_blocks):
            block = (
                queries.where(f"pmod(xxhash64(vec_id), {num_blocks}) = {block_no}")
                .toArrow()
                .sort_by("vec_id")
            )
            matrix = _to_matrix(
                block["vector"].combine_chunks(), slices * width
            ).reshape(-1, slices, width)
            broadcast_block = spark.sparkContext.broadcast(
                (block["vec_id"].to_numpy(), matrix)
            )
            with scratch_scope(spark):
                _search(
                    broadcast_block, sliced_vectors, candidates, k, max(gathered, k + 1)
                ).write.parquet(output_path, mode="append")
            broadcast_block.destroy()
    return spark.read.schema(_RANKED_SCHEMA).parquet(output_path)


def _search(
    block: Broadcast,
    sliced_vectors: DataFrame,
    candidates: DataFrame,
    k: int,
    gathered: int,
) -> DataFrame:
    query_ids, matrix = block.value
    slices = matrix.shape[1]
    rank_order = "score DESC, vec_id"

    def score_pairs(pairs: DataFrame) -> DataFrame:
        # Each vector's set of query ids is bounded by the size of one query block.
        to_score = (
            pairs.groupBy("vec_id")
            .agg(*exprs(query_ids="collect_set(query_id)"))
            .join(candidates, "vec_id")
        )
        return to_score.mapInArrow(
            partial(_exact_scores, block), "query_id long, vec_id long, score long"
        )

    # The more tasks a slice is split across, the fewer of its top entries each task holds.
    per_task_limit = min(
        gathered,
        max(
            k + 1,
            2 * gathered * slices // max(1, sliced_vectors.rdd.getNumPartitions()),
        ),
    )
    top_entries = sliced_vectors.mapInArrow(
        partial(_top_entries_per_slice, block, per_task_limit),
        "query_id long, slice_no long, vec_id long, score long",
    )
    initial_scores = score_pairs(
        _top_n_per_group(
            top_entries.where("query_id <> vec_id"),
            gathered,
            "query_id, slice_no",
            rank_order,
        )
    )
    top_k = materialize(
        _top_n_per_group(initial_scores, k, "query_id", rank_order), "first-phase"
    )

    kth = top_k.where(f"rank = {k}").toArrow()
    cutoffs = np.full((2, len(query_ids)), _NO_CUTOFF)
    query_idx = np.searchsorted(query_ids, kth["query_id"].to_numpy())
    cutoffs[:, query_idx] = kth["score"].to_numpy(), kth["vec_id"].to_numpy()
    threshold_filter = partial(
        _entries_over_threshold,
        block,
        sliced_vectors.sparkSession.sparkContext.broadcast(cutoffs),
    )
    entries = sliced_vectors.mapInArrow(
        threshold_filter, "query_id long, vec_id long, score long, threshold long"
    )
    aggregates = exprs(
        score="sum(score)", unseen=f"{slices} - count(*)", threshold="max(threshold)"
    )
    partial_sums = materialize(
        entries.groupBy("query_id", "vec_id").agg(*aggregates), "second-phase"
    )
    exact_scores = (
        partial_sums.where("unseen = 0")
        .select("query_id", "vec_id", "score")
        .union(top_k.drop("rank"))
        .distinct()
    )
    top_k = materialize(
        _top_n_per_group(exact_scores, k, "query_id", rank_order), "known-scores"
    )

    updated_cutoffs = F.broadcast(
        top_k.where(f"rank = {k}").select(exprs("query_id", cutoff="score"))
    )
    partially_scored = partial_sums.where("unseen > 0").join(
        updated_cutoffs, "query_id", "left"
    )
    remaining_pairs = partially_scored.where(
        "cutoff IS NULL OR score + unseen * (threshold - 1) >= cutoff"
    )
    ranked = _top_n_per_group(
        score_pairs(remaining_pairs).union(top_k.drop("rank")).distinct(),
        k,
        "query_id",
        rank_order,
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.where("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(*exprs(vector="min(vector)"))
    )


def _drop_overflowing_vectors(*dfs: DataFrame) -> Sequence[DataFrame]:
    squared_norm = _SQUARED_NORM_EXPR.format("vector")
    max_norms = [
        df.selectExpr(f"sqrt(coalesce(max({squared_norm}), 0))").first()[0]
        for df in dfs
    ]
    return (
        dfs
        if math.prod(max_norms) <= _MAX_SCORE
        else [df.where(f"{squared_norm} <= {_MAX_SCORE}") for df in dfs]
    )


def _slice_vectors(vectors: DataFrame, slices: int, width: int) -> DataFrame:
    """Explode each vector into one row per slice, with the L2 norm of its other dimensions in `rest`."""
    slice_expr = f"slice(vector, slice_no * {width} + 1, {width})"
    rest_expr = f"filter(vector, (x, i) -> i DIV {width} <> slice_no)"
    exploded = vectors.selectExpr(
        "*", f"explode(sequence(0, {slices - 1})) AS slice_no"
    )
    return exploded.select(
        exprs(
            "vec_id",
            "slice_no",
            vector=slice_expr,
            rest=f"sqrt({_SQUARED_NORM_EXPR.format(rest_expr)})",
        )
    )


def _top_n_per_group(
    df: DataFrame, count: int, partition_by: str, order_by: str
) -> DataFrame:
    """Return the top `count` rows per group with their `rank`. Spark also applies the limit before the shuffle."""
    ranked = df.select(
        exprs(
            "*",
            rank=f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})",
        )
    )
    return ranked.where(f"rank <= {count}")


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    lengths = np.minimum(vectors.value_lengths().to_numpy(), width)
    matrix = np.zeros((len(vectors), width), np.int64)
    values = vectors.values.to_numpy()[ranges(vectors.offsets.to_numpy()[:-1], lengths)]
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _partial_scores(
    matrix: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, int, pa.RecordBatch, np.ndarray]]:
    """Yield (slice number, query batch offset, slice rows sorted by id, scores of shape queries x rows)."""
    for batch in batches:
        for slice_no in batch["slice_no"].unique().to_pylist():
            rows = batch.filter(batch["slice_no"].to_numpy() == slice_no).sort_by(
                "vec_id"
            )
            left = matrix[:, slice_no]
            right = _to_matrix(rows["vector"], matrix.shape[2]).T
            # Matrix multiplication is much faster on doubles than integers, and exact while all sums stay below 2^53.
            if (
                int(abs(left).max(initial=0)) * int(abs(right).max()) * len(right)
                < 2**53
            ):
                left = left.astype(float)
                right = right.astype(float)
            for offset in range(0, len(left), _QUERY_BATCH_SIZE):
                yield slice_no, offset, rows, (
                    left[offset : offset + _QUERY_BATCH_SIZE] @ right
                ).astype(np.int64)


def _top_entries_per_slice(
    block: Broadcast, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    query_ids, matrix = block.value
    top_entries: dict[tuple[int, int], np.ndarray] = {}
    for slice_no, offset, rows, scores in _partial_scores(matrix, batches):
        tiebreaker = np.arange(len(rows)) / len(rows)
        top_idx = np.argpartition(
            tiebreaker - scores, min(count, len(rows)) - 1, axis=1
        )[:, :count]
        candidates = np.stack(
            [
                rows["vec_id"].to_numpy()[top_idx],
                -np.take_along_axis(scores, top_idx, axis=1),
            ]
        )
        candidates = np.concatenate(
            [candidates, top_entries.get((slice_no, offset), candidates[:, :, :0])],
            axis=2,
        )
        top_entries[slice_no, offset] = np.take_along_axis(
            candidates, np.lexsort(candidates)[None, :, :count], axis=2
        )
    for (slice_no, offset), (vec_ids, negated_scores) in top_entries.items():
        query_column = {
            "query_id": query_ids[offset : offset + len(vec_ids)].repeat(
                vec_ids.shape[1]
            )
        }
        entries = {
            "slice_no": np.full(vec_ids.size, slice_no),
            "vec_id": vec_ids.ravel(),
            "score": -negated_scores.ravel(),
        }
        yield pa.record_batch(query_column | entries)


def _entries_over_threshold(
    block: Broadcast, cutoffs: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (query_ids, matrix), (kth_score, kth_id) = block.value, cutoffs.value
    slices = matrix.shape[1]
    squared_norms = (matrix.astype(float) ** 2).sum(axis=2)
    query_rest_norms = np.sqrt(squared_norms @ (1 - np.eye(slices)))
    for slice_no, offset, rows, scores in _partial_scores(matrix, batches):
        local_query_idx, row_idx = np.nonzero(
            scores >= kth_score[offset : offset + len(scores), None] // slices
        )
        score = scores[local_query_idx, row_idx]
        query_idx = offset + local_query_idx
        vec_ids = rows["vec_id"].to_numpy()[row_idx]
        # A vector that would lose the tie-break must exceed the cutoff, so large groups of ties are not emitted.
        required_score = kth_score[query_idx] + (vec_ids > kth_id[query_idx])
        threshold = -(-required_score // slices)
        # Cauchy-Schwarz bounds what the other slices can add, which prunes large groups of near-duplicate vectors.
        rest_upper_bound = (
            query_rest_norms[query_idx, slice_no]
            * rows["rest"].to_numpy()[row_idx]
            * (1 + 1e-9)
        ).astype(np.int64)
        should_emit = (
            (score >= threshold)
            & (score + rest_upper_bound >= required_score)
            & (vec_ids != query_ids[query_idx])
        )
        entries = {
            "query_id": query_ids[query_idx],
            "vec_id": vec_ids,
            "score": score,
            "threshold": threshold,
        }
        yield pa.record_batch(entries).filter(should_emit)


def _exact_scores(
    block: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    query_ids, matrix = block.value
    dimensions = matrix.shape[1] * matrix.shape[2]
    for batch in batches:
        for start, stop in chunk_ranges(
            batch["query_ids"].value_lengths(), max(1, MB // dimensions)
        ):
            rows = batch[start:stop]
            pair_query_ids = rows["query_ids"].flatten().to_numpy()
            row_idx = np.repeat(np.arange(len(rows)), rows["query_ids"].value_lengths())
            query_vectors = matrix[np.searchsorted(query_ids, pair_query_ids)].reshape(
                -1, dimensions
            )
            scores = np.einsum(
                "ij,ij->i",
                query_vectors,
                _to_matrix(rows["vector"], dimensions)[row_idx],
            )
            yield pa.record_batch(
                {
                    "query_id": pair_query_ids,
                    "vec_id": rows["vec_id"].take(row_idx),
                    "score": scores,
                }
            )
