"""Pack documents into training sequences of several allowed lengths using best-fit decreasing bin packing.

Only documents longer than the largest capacity are split. The chunks are hash-partitioned into pools of a few
thousand, which are packed in parallel, longest chunk first:

1. Assign each chunk to the open sequence, of any capacity, that would have the least space remaining.
2. If it fits in none, open a sequence of the capacity with the lowest estimated cost per token.
3. Finally, shrink each sequence to the cheapest capacity that holds its contents.

All rows are packed, including duplicates and rows with a null id. A null or zero token count produces no chunks.
Ties are broken by smaller `doc_id`, earlier sequence and smaller capacity, so results are independent of partitioning.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stallbook.functions.sql import exprs
from stallbook.llm.tokens import Vocabulary
from stallbook.storage.scratch import materialize

CAPACITIES = (512, 1024, 2048, 4096, 8192)

_PLACEMENT_SCHEMA = "sequence_id long, capacity long, offset long, doc_id long, token_start long, n_tokens long"


def training_cost(capacity: int) -> float:
    """Estimate the cost of a sequence in tokens: fixed overhead, plus length, plus a quadratic attention term."""
    return 64 + capacity + capacity**2 / 65_536


def pack_documents(
    docs_df: DataFrame, vocabulary: Vocabulary, capacities: Sequence[int] = CAPACITIES
) -> DataFrame:
    """Run `pack_lengths` on document token counts. A null or empty text counts as one token, the EOS token."""
    return pack_lengths(
        docs_df.select("doc_id", vocabulary.count().alias("n_tokens")), capacities
    )


def pack_lengths(
    lengths_df: DataFrame,
    capacities: Sequence[int] = CAPACITIES,
    cost: Callable[[int], float] = training_cost,
    pool_pieces: int = 4096,
) -> DataFrame:
    """Assign (`doc_id`, `n_tokens`) rows to sequences and return one placement row per chunk.

    Each row maps `n_tokens` document tokens, starting at `token_start`, to `offset` in sequence `sequence_id` of
    length `capacity`. Pools hold `pool_pieces` chunks on average; larger pools need slightly less padding.
    """
    if not capacities or min(capacities) < 1:
        raise ValueError("capacities must be positive")
    costs = {capacity: cost(capacity) for capacity in sorted(capacities)}
    max_capacity = max(capacities)
    totals_df = lengths_df.select(
        exprs(doc_id="bigint(doc_id)", total="bigint(n_tokens)")
    )
    chunks_df = _split_into_chunks(materialize(totals_df, "lengths"), max_capacity)
    num_pools = max(1, -(-chunks_df.count() // pool_pieces))
    pool_expr = f"pmod(xxhash64(doc_id, token_start, total), {num_pools})"

    def pack_pool(chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by(
            [
                ("n_tokens", "descending"),
                ("doc_id", "ascending"),
                ("token_start", "ascending"),
            ]
        )
        bins, offsets, sizes = map(
            np.array, pack_best_fit(chunks["n_tokens"].to_pylist(), costs)
        )
        placement = {
            "sequence_id": bins * num_pools + chunks["pool"][0].as_py(),
            "capacity": sizes[bins],
            "offset": offsets,
        }
        return pa.table(
            placement
            | {name: chunks[name] for name in ("doc_id", "token_start", "n_tokens")}
        )

    pooled_df = chunks_df.select(
        exprs("doc_id", "token_start", "n_tokens", pool=pool_expr)
    )
    return pooled_df.groupBy("pool").applyInArrow(pack_pool, _PLACEMENT_SCHEMA)


def fill_sequences(
    docs_df: DataFrame, placement_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Build training sequences from a placement, returning `sequence_id`, `ids` and chunk start `offsets`.

    `ids` holds `vocabulary.dtype` values as bytes, padded to capacity with the EOS token. `docs_df` must contain the
    rows that were packed. Each is written exactly once, even if its id is null or duplicated.
    """
    width = vocabulary.dtype.itemsize
    padding = np.array(vocabulary.end_id, vocabulary.dtype).tobytes().hex()
    chunk_expr = (
        f"substring(ids, int(token_start) * {width} + 1, int(n_tokens) * {width})"
    )
    metadata_cols = exprs(
        doc_id="bigint(doc_id)",
        total=f"length(ids) DIV {width}",
        row_no="monotonically_increasing_id()",
    )
    tokenized_df = docs_df.select("doc_id", vocabulary.ids().alias("ids")).select(
        "ids", *metadata_cols
    )
    tokenized_df = materialize(tokenized_df, "token-ids", compression="zstd")
    chunks_df = tokenized_df.select("row_no", "ids").join(
        _with_row_no(materialize(placement_df, "placement"), tokenized_df), "row_no"
    )
    # collect_list is bounded: a sequence cannot have more chunks than tokens.
    grouped_df = chunks_df.groupBy("sequence_id", "capacity").agg(
        *exprs(pieces=f"sort_array(collect_list(struct(offset, {chunk_expr} AS ids)))")
    )
    concat_expr = "aggregate(pieces.ids, X'', (so_far, more) -> concat(so_far, more))"
    padded_expr = f"rpad({concat_expr}, int(capacity) * {width}, X'{padding}')"
    return grouped_df.select(
        exprs("sequence_id", ids=padded_expr, offsets="pieces.offset")
    )


def _with_row_no(placement_df: DataFrame, tokenized_df: DataFrame) -> DataFrame:
    """Add each placement's source `row_no`. Chunks with equal id, start and length are interchangeable; pair by rank."""

    def rank_duplicates(df: DataFrame, order_by: str) -> DataFrame:
        keyed_df = df.select(exprs("*", shape="struct(doc_id, token_start, n_tokens)"))
        return keyed_df.select(
            exprs(
                "*", turn=f"row_number() OVER (PARTITION BY shape ORDER BY {order_by})"
            )
        )

    max_tokens = placement_df.selectExpr("coalesce(max(n_tokens), 1)").first()[0]
    chunks_df = rank_duplicates(
        _split_into_chunks(tokenized_df.drop("ids"), max_tokens), "row_no"
    ).select("shape", "turn", "row_no")
    return rank_duplicates(placement_df, "sequence_id, offset").join(
        chunks_df, ["shape", "turn"]
    )


def _split_into_chunks(df: DataFrame, max_tokens: int) -> DataFrame:
    """Split each row of `total` tokens into chunks described by `token_start` and `n_tokens`."""
    starts_df = df.where("total > 0").selectExpr(
        "*", f"explode(sequence(0L, total - 1, {max_tokens})) AS token_start"
    )
    return starts_df.select(
        exprs("*", n_tokens=f"least(total - token_start, {max_tokens})")
    )


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return each item's bin and offset, and each bin's final capacity. `lengths` must be in descending order."""
    ascending = lengths[::-1]
    prefix_sums = [0, *accumulate(ascending)]

    def cost_per_token(capacity: int, length: int, num_remaining: int) -> float:
        candidate_tokens = prefix_sums[
            min(num_remaining, bisect_right(ascending, capacity - length))
        ]
        return costs[capacity] / min(capacity, length + candidate_tokens)

    bins_by_free_space: list[tuple[int, int]] = []
    bins, offsets, bin_loads = [], [], []
    for num_placed, length in enumerate(lengths, start=1):
        best_fit = bisect_left(bins_by_free_space, (length, 0))
        if best_fit < len(bins_by_free_space):
            free_space, bin_id = bins_by_free_space.pop(best_fit)
        else:
            candidates = (
                (cost_per_token(size, length, len(lengths) - num_placed), size)
                for size in costs
                if size >= length
            )
            free_space = min(candidates)[1]
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bins.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += length
        insort(bins_by_free_space, (free_space - length, bin_id))
    return (
        bins,
        offsets,
        [
            min((costs[size], size) for size in costs if size >= load)[1]
            for load in bin_loads
        ],
    )
