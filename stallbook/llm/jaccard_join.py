"""Similarity self-join on word n-gram sets, with LSH forest candidate generation and exact Jaccard verification.

1. Deduplicate documents with identical words to one representative, so each duplicate costs only one row.
2. Find the trie nodes that representatives share, and split oversized nodes caused by a common passage.
3. Assign neighbours to cells of bounded size. Two cells that share a node form a tile, and one task counts a tile's
   n-gram intersections by matrix multiplication. A large cluster of near-duplicates is spread over many tiles.
4. Emit only per-document link counts and a spanning forest from each tile, and build the clusters from those.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased; n-grams are compared by hash.
Text shorter than an n-gram forms a single n-gram. Text without words, including null or empty text, has no links.
Rows that share an id are treated as one document, using the text with the smallest hash. Null ids are ignored.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from stallbook.functions.sql import exprs
from stallbook.llm import arrays, crowds
from stallbook.llm.components import connected_components
from stallbook.llm.groups import build_bloom_filter, with_group_aggregates
from stallbook.llm.lsh_forest import LSHForest, find_shared_nodes
from stallbook.llm.words import HASH_MULTIPLIER, Words
from stallbook.storage.scratch import materialize

_SKETCH_SCHEMA = "struct<digest: binary, n_words: long, signature: binary>"
_COLUMNS_PER_BLOCK = 4096


class Tile(NamedTuple):
    """Documents sorted by id, and the `jaccard` matrix of indices `left` by `right`, with 0 for unlinked pairs."""

    ids: np.ndarray
    copies: np.ndarray
    left: np.ndarray
    right: np.ndarray
    jaccard: np.ndarray


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of `ngram`-word shingles have a Jaccard similarity of at least `threshold`.

    There are no false positives. A pair at the threshold is found with probability at least `recall`, and more
    similar pairs are missed far less often. A cell holds about `cell_words` words or `cell_docs` documents, which
    bounds task memory. For nodes larger than `crowd_leaves`, counting n-grams is cheaper than all-pairs comparison.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    forest: LSHForest = LSHForest()
    cell_words: int = 2**19
    cell_docs: int = 1024
    crowd_leaves: int = 8192

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each `doc_id` with `class_id` (its cluster's smallest id) and `n_links`, counting exact duplicates."""
        sketches = self._sketches(docs)
        tile_summaries = materialize(
            self._verified(
                docs, sketches, _summarize_tile, "doc_id long, root long, links long"
            ),
            "links",
        )
        link_counts = tile_summaries.groupBy("doc_id").agg(*exprs(links="sum(links)"))
        roots = connected_components(
            tile_summaries.select(exprs("root", node="doc_id"))
        ).withColumnRenamed("node", "doc_id")
        members = sketches.select(
            exprs("doc_id", digest="IF(n_words = 0, binary(string(doc_id)), digest)")
        )
        digest_aggs = {
            "class_id": "coalesce(max(root), min(doc_id))",
            "n_links": "count(*) - 1 + nvl(max(links), 0)",
        }
        joined = members.join(link_counts, "doc_id", "left").join(
            roots, "doc_id", "left"
        )
        return with_group_aggregates(joined, "digest", "doc_id", **digest_aggs).select(
            "doc_id", *digest_aggs
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return linked representatives (`left_id`, `right_id`, `jaccard`) and a `doc_id` to `representative` mapping.

        The number of pairs is quadratic in the size of a near-duplicate cluster; `classes` only counts them.
        """
        sketches = self._sketches(docs)
        non_empty = sketches.where("n_words > 0").select("doc_id", "digest")
        members = with_group_aggregates(
            non_empty, "digest", "doc_id", representative="min(doc_id)"
        ).drop("digest")
        return (
            self._verified(
                docs,
                sketches,
                _extract_pairs,
                "left_id long, right_id long, jaccard double",
            ),
            members,
        )

    def keep_one_per_class(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs`, keeping the rows with the smallest id in each cluster."""
        duplicates = materialize(
            self.classes(docs).where("class_id < doc_id").select("doc_id"), "surplus"
        )
        maybe_duplicate = build_bloom_filter(duplicates)
        false_positives = docs.where(maybe_duplicate).join(
            duplicates.hint("merge"),
            docs["doc_id"] == duplicates["doc_id"],
            "left_anti",
        )
        return docs.where(~maybe_duplicate).union(false_positives)

    def _sketches(self, docs: DataFrame) -> DataFrame:
        sketch = arrays.map_text_shards(
            partial(_compute_sketches, self.ngram, self.forest), _SKETCH_SCHEMA
        )
        sketches = _with_doc_keys(docs).select(
            "doc_id", "text_hash", sketch.alias("sketch")
        )
        deduplicated = sketches.groupBy("doc_id").agg(
            *exprs(text_hash="min(text_hash)", sketch="min_by(sketch, text_hash)")
        )
        return materialize(
            deduplicated.select("doc_id", "text_hash", "sketch.*"), "sketches"
        )

    def _verified(
        self,
        docs: DataFrame,
        sketches: DataFrame,
        report: Callable[[Tile], dict],
        schema: str,
    ) -> DataFrame:
        """Verify candidate pairs and apply `report` to each tile. Each pair is compared in at most one tile."""
        representative_aggs = {
            name: f"min_by({name}, doc_id)"
            for name in ("doc_id", "text_hash", "n_words", "signature")
        }
        representatives = (
            sketches.where("n_words > 0")
            .groupBy("digest")
            .agg(*exprs(**representative_aggs, copies="count(*)"))
        )
        representatives = materialize(representatives.drop("digest"), "representatives")
        nodes = self._nodes(docs, representatives)
        cell_assignments = materialize(
            self._seats(nodes, representatives.drop("signature")), "seats"
        )

        candidates = _with_text(cell_assignments, docs).join(
            _assign_candidate_cells(nodes, cell_assignments), "doc_id"
        )
        tile = "xxhash64(least(cell, other), greatest(cell, other))"
        side = "int(cell > other) - int(cell < other)"
        tile_rows = candidates.select(
            exprs("doc_id", "copies", "text", tile=tile, side=side)
        )
        # Tiles are expensive to compute for their size, so set the partition count to prevent AQE coalescing.
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitioned = tile_rows.repartition(n_partitions, "tile").sortWithinPartitions(
            "tile", "doc_id"
        )
        verify = partial(_verify_candidates, self.ngram, self.threshold, report)
        return partitioned.mapInArrow(
            lambda batches: arrays.release_memory_after(verify(batches)), schema
        )

    def _nodes(self, docs: DataFrame, representatives: DataFrame) -> DataFrame:
        nodes = materialize(
            find_shared_nodes(
                self.forest, representatives, self.threshold, self.recall
            ),
            "nodes",
        )
        if nodes.where(f"leaves > {self.crowd_leaves}").isEmpty():
            return nodes
        # Documents in an oversized node nearly match in the other trees too, colliding by chance in many small nodes.
        node_stats = nodes.select(
            exprs("*", largest="max(leaves) OVER (PARTITION BY doc_id)")
        )
        node_stats = materialize(
            with_group_aggregates(
                node_stats,
                "node",
                "doc_id",
                crowd=f"max(largest) > {self.crowd_leaves}",
            ),
            "nodes",
        )
        nodes_to_split, other_nodes = (
            node_stats.where(condition).select(nodes.columns)
            for condition in ("crowd", "NOT crowd")
        )
        members = representatives.select("doc_id", "text_hash").join(
            nodes_to_split, "doc_id", "left_semi"
        )
        texts = _with_text(materialize(members, "crowd"), docs).dropDuplicates(
            ["doc_id"]
        )
        ngram_sets = arrays.map_text_shards(
            partial(_build_ngram_sets, self.ngram), "array<long>"
        ).alias("elements")
        split_nodes = crowds.split_oversized_nodes(
            nodes_to_split,
            texts.select("doc_id", ngram_sets),
            self.threshold,
            self.crowd_leaves,
        )
        return materialize(other_nodes.unionByName(split_nodes), "nodes")

    def _seats(self, nodes: DataFrame, representatives: DataFrame) -> DataFrame:
        """Assign each document in `nodes` a `cell` by smallest neighbour id, hashing large groups across cells."""
        grouped = (
            nodes.groupBy("doc_id")
            .agg(*exprs(home="min(least_id)"))
            .join(representatives, "doc_id")
        )
        n_cells_expr = f"ceil(greatest(sum(n_words) / {self.cell_words}, count(*) / {self.cell_docs}))"
        with_cell_counts = with_group_aggregates(
            grouped, "home", "doc_id", cells=n_cells_expr
        )
        return with_cell_counts.select(
            exprs(
                "doc_id",
                "text_hash",
                "copies",
                cell="xxhash64(home, pmod(hash(doc_id), cells))",
            )
        )


def _with_doc_keys(docs: DataFrame) -> DataFrame:
    return docs.select(
        exprs("text", doc_id="bigint(doc_id)", text_hash="xxhash64(text)")
    ).where("doc_id IS NOT NULL")


def _with_text(keys_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join `text` onto `keys_df` by `doc_id` and `text_hash`. `keys_df` should already be materialized."""
    prefiltered = _with_doc_keys(docs).where(build_bloom_filter(keys_df))
    joined = prefiltered.join(
        keys_df.withColumnRenamed("text_hash", "wanted").hint("merge"), "doc_id"
    )
    # `wanted` is the minimum hash per id, so <= acts as equality. Spark would make = a join key and shuffle again.
    return joined.where("text_hash <= wanted")


def _assign_candidate_cells(nodes: DataFrame, cell_assignments: DataFrame) -> DataFrame:
    """Pair each document with every cell (`other`) that it shares a node with, including its own cell.

    The trees are largely redundant, so nodes that span the same set of cells are deduplicated before expansion.
    """
    node_cells = nodes.join(cell_assignments, "doc_id").select("doc_id", "node", "cell")
    cell_sets = with_group_aggregates(
        node_cells.select("node", "cell").distinct(),
        "node",
        "cell",
        circle="bit_xor(cell)",
    )
    memberships = materialize(
        node_cells.join(cell_sets, ["node", "cell"])
        .select("doc_id", "cell", "circle")
        .distinct(),
        "guests",
    )
    # Salt the join to spread large cell sets, replicating each only to the salts its documents use.
    salted = memberships.select(exprs("doc_id", "circle", salt="pmod(cell, 256)"))
    candidate_cells = (
        memberships.select(exprs("circle", other="cell"))
        .distinct()
        .join(salted.drop("doc_id").distinct(), "circle")
    )
    return (
        salted.join(candidate_cells, ["circle", "salt"])
        .select("doc_id", "other")
        .distinct()
    )


def _compute_sketches(ngram: int, forest: LSHForest, texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    ngrams, offsets = _hash_ngrams(ngram, words)
    return arrays.to_struct_array(
        digest=[
            xxhash.xxh3_128_digest(ngrams[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ],
        n_words=words.counts(),
        signature=forest.signatures(ngrams, offsets),
    )


def _hash_ngrams(ngram: int, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of n-gram hashes and each text's offsets into it."""
    pad_width, counts = ngram - 1, words.counts()
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_width), 0)
    hashes = padded[: len(padded) - pad_width].copy()
    for offset in range(1, ngram):
        hashes *= HASH_MULTIPLIER
        hashes += padded[offset : offset + len(hashes)]
    starts = words.bounds[:-1] + pad_width * np.arange(len(counts))
    sizes = np.maximum(counts - pad_width, counts > 0)
    return arrays.mix64(
        hashes[arrays.ranges(starts, sizes)]
    ), arrays.lengths_to_offsets(sizes)


def _build_ngram_sets(ngram: int, texts: pa.Array) -> pa.Array:
    ngrams, offsets = _hash_ngrams(ngram, Words.of(texts))
    return pa.array(
        map(np.unique, np.split(ngrams.view(np.int64), offsets[1:-1])),
        pa.list_(pa.int64()),
    )


def _verify_candidates(
    ngram: int,
    threshold: float,
    report: Callable[[Tile], dict],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_key(batches, "tile"):
        tile_offsets = np.append(
            arrays.run_starts(batch["tile"].to_numpy()), len(batch)
        )
        tile_bytes = arrays.segment_sums(
            np.array(pc.binary_length(batch["text"]), np.int64), tile_offsets
        )
        for start, stop in arrays.chunk_ranges(tile_bytes, arrays.MB):
            results = list(
                map(
                    report,
                    _iter_tiles(
                        ngram,
                        threshold,
                        batch[tile_offsets[start] : tile_offsets[stop]],
                    ),
                )
            )
            yield pa.record_batch(
                {
                    name: np.concatenate([result[name] for result in results])
                    for name in results[0]
                }
            )


def _iter_tiles(ngram: int, threshold: float, batch: pa.RecordBatch) -> Iterator[Tile]:
    tile_ids = batch["tile"].to_numpy()
    ids = batch["doc_id"].to_numpy()
    batch = batch.take(np.union1d(arrays.run_starts(tile_ids), arrays.run_starts(ids)))
    tile_ids, ids, copies, sides = (
        batch[name].to_numpy() for name in ("tile", "doc_id", "copies", "side")
    )
    ngrams, offsets = _hash_ngrams(ngram, Words.of(batch["text"]))
    for start, stop in pairwise([*arrays.run_starts(tile_ids).tolist(), len(batch)]):
        left = np.flatnonzero(sides[start:stop] <= 0)
        right = np.flatnonzero(sides[start:stop] >= 0)
        jaccard = _compute_jaccard(
            ngrams[offsets[start] : offsets[stop]],
            offsets[start : stop + 1],
            left,
            right,
        )
        jaccard[jaccard < threshold] = 0
        # When a cell is compared with itself, keep the upper triangle to avoid counting each pair twice.
        yield Tile(
            ids[start:stop],
            copies[start:stop],
            left,
            right,
            jaccard if sides[start] else np.triu(jaccard, 1),
        )


def _compute_jaccard(
    ngrams: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise Jaccard similarity of the `left` and `right` sets. Only shared n-grams become matrix columns."""
    n_docs = len(offsets) - 1
    doc_bits = np.uint64(n_docs.bit_length())
    postings = np.sort(
        ngrams << doc_bits | arrays.offsets_to_segment_ids(offsets).view(np.uint64)
    )
    postings = postings[arrays.run_starts(postings)]
    doc_indices = (postings & np.uint64(2 ** n_docs.bit_length() - 1)).view(np.int64)
    set_sizes = np.bincount(doc_indices, minlength=n_docs)

    doc_freqs = np.diff(arrays.run_starts(postings >> doc_bits), append=len(postings))
    doc_indices = doc_indices[np.repeat(doc_freqs > 1, doc_freqs)]
    column_offsets = arrays.lengths_to_offsets(doc_freqs[doc_freqs > 1])
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, len(column_offsets) - 1, _COLUMNS_PER_BLOCK):
        block_offsets = column_offsets[start : start + _COLUMNS_PER_BLOCK + 1]
        incidence = np.zeros((n_docs, len(block_offsets) - 1), np.float32)
        incidence[
            doc_indices[block_offsets[0] : block_offsets[-1]],
            arrays.offsets_to_segment_ids(block_offsets),
        ] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (set_sizes[left, None] + set_sizes[right] - intersections)


def _extract_pairs(tile: Tile) -> dict[str, np.ndarray]:
    rows, columns = np.nonzero(tile.jaccard)
    pair_ids = np.sort(
        [tile.ids[tile.left[rows]], tile.ids[tile.right[columns]]], axis=0
    )
    return {
        "left_id": pair_ids[0],
        "right_id": pair_ids[1],
        "jaccard": tile.jaccard[rows, columns],
    }


def _summarize_tile(tile: Tile) -> dict[str, np.ndarray]:
    """Return each linked document's link count and the smallest id in its connected component, within this tile."""
    adjacency = tile.jaccard > 0
    n_docs = len(tile.ids)
    link_counts = np.zeros(n_docs, np.int64)
    link_counts[tile.left] += adjacency @ tile.copies[tile.right]
    link_counts[tile.right] += tile.copies[tile.left] @ adjacency
    roots, prev_roots = np.arange(n_docs), None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots.copy()
        np.minimum.at(
            roots,
            prev_roots[tile.left],
            np.where(adjacency, prev_roots[tile.right], n_docs).min(axis=1),
        )
        np.minimum.at(
            roots,
            prev_roots[tile.right],
            np.where(adjacency, prev_roots[tile.left, None], n_docs).min(axis=0),
        )
        roots = roots[roots]
    return {
        "doc_id": tile.ids[link_counts > 0],
        "root": tile.ids[roots[link_counts > 0]],
        "links": link_counts[link_counts > 0],
    }
