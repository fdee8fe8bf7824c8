"""A MinHash LSH forest (Bawa et al., 2005): prefix tries over signatures, each stored as a sorted list of leaves."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stallbook.functions.sql import exprs
from stallbook.llm.arrays import to_binary_array, to_bytes_and_offsets, mix64
from stallbook.llm.groups import with_group_aggregates
from stallbook.storage.scratch import materialize


@dataclass(frozen=True)
class LSHForest:
    """A forest of `trees` tries, each storing every set as a leaf labelled with `depth` MinHash values.

    Two sets with Jaccard similarity s share an n-digit prefix with probability s^n. Signatures are independent
    of the threshold and target recall, which only determine the prefix length. Nodes with at most `sparse_leaves`
    leaves are cheap enough to verify even when the target recall does not require it.
    """

    trees: int = 20
    depth: int = 8
    sparse_leaves: int = 4

    def signatures(self, elements: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Compute the labels for each set of hashed `elements` as 16-bit digits, each prefixed by its tree index."""
        non_empty = np.flatnonzero(bounds[:-1] < bounds[1:])
        values = (elements >> np.uint64(32)).astype(np.uint32)
        starts = bounds[non_empty]
        multipliers = (
            mix64(np.arange(1, self.trees * self.depth + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        permuted = np.empty_like(values)
        min_hashes = [
            np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
            for factor in multipliers
        ]
        labels = np.zeros((len(bounds) - 1, self.trees, 1 + self.depth), np.uint16)
        labels[:, :, 0] = np.arange(self.trees)
        labels[non_empty, :, 1:] = np.stack(min_hashes, axis=1).reshape(
            -1, self.trees, self.depth
        )
        return to_binary_array(labels, np.arange(len(bounds)) * labels[0].nbytes).cast(
            pa.binary()
        )

    def recall(self, similarity: float, prefix_length: int) -> float:
        """Return the probability that two sets with this similarity share `prefix_length` digits in any tree."""
        return 1 - (1 - similarity**prefix_length) ** self.trees

    def safe_prefix(self, threshold: float, recall: float) -> int:
        """Return the longest prefix length that finds a pair at `threshold` with probability at least `recall`."""
        for prefix_length in range(self.depth, 0, -1):
            if self.recall(threshold, prefix_length) >= recall:
                return prefix_length
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {recall} at {threshold}"
        )


def find_shared_nodes(
    forest: LSHForest, signatures_df: DataFrame, threshold: float, recall: float
) -> DataFrame:
    """Return each shared `node` of the (`doc_id`, `signature`) rows, with its `least_id` and count of `leaves`.

    Each leaf ascends from its longest common prefix with an adjacent leaf. In dense regions of a trie it stops once
    the target `recall` is met. In sparse regions it ascends one more level, because an isolated pair cannot be
    linked transitively through a third set. Pairs are never enumerated and node size is not capped.
    """
    safe_prefix = forest.safe_prefix(threshold, recall)
    label_bytes = 2 * (1 + forest.depth)
    min_prefix = max(1, safe_prefix - 1)
    labels_expr = f"transform(sequence(0, {forest.trees - 1}), tree -> substring(signature, tree * {label_bytes} + 1, {label_bytes}))"
    leaves_df = signatures_df.selectExpr("doc_id", f"explode({labels_expr}) AS label")
    sorted_df = leaves_df.repartitionByRange("label", "doc_id").sortWithinPartitions(
        "label"
    )
    matched_df = sorted_df.mapInArrow(
        partial(_with_longest_match, forest), "doc_id long, label binary, longest long"
    )
    candidates_df = materialize(matched_df.where(f"longest >= {min_prefix}"), "leaves")

    levels_df = candidates_df.selectExpr(
        "*",
        f"explode(sequence(least(longest, {safe_prefix}), {min_prefix}, -1)) AS level",
    )
    ancestors_df = levels_df.select(
        exprs(
            "doc_id", "level", node="xxhash64(substring(label, 1, 2 + 2 * int(level)))"
        )
    )
    node_filter = f"leaves > 1 AND (node_level = {safe_prefix} OR leaves <= {forest.sparse_leaves})"
    node_aggs = {
        "leaves": "count(*)",
        "node_level": "max(level)",
        "least_id": "min(doc_id)",
    }
    return with_group_aggregates(
        ancestors_df, "node", "doc_id", node_filter, **node_aggs
    ).drop("level", "node_level")


def _with_longest_match(
    forest: LSHForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each leaf's longest common prefix length with its neighbours, assuming a full match at batch boundaries."""
    for batch in batches:
        labels = np.frombuffer(
            to_bytes_and_offsets(batch["label"])[0], np.uint16
        ).reshape(-1, 1 + forest.depth)
        prefix_lengths = (
            np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1) - 1
        )
        padded_lengths = np.concatenate(
            [[forest.depth], prefix_lengths, [forest.depth]]
        )
        yield batch.append_column(
            "longest", pa.array(np.maximum(padded_lengths[:-1], padded_lengths[1:]))
        )
