"""Tests for best-fit sequence packing with multiple capacities."""

from collections import defaultdict

import numpy as np
import pytest

from stallbook.llm import packing, queries
from stallbook.llm.tokens import Vocabulary
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    read_sample_rows,
    with_clashing_columns,
)
from tests.llm.test_token_files import reference_token_ids


def assert_valid_packing(placement_df, token_counts, capacities=packing.CAPACITIES):
    """Assert that each token is placed once, chunks are contiguous and capacities are minimal. Return the fill rate."""
    tokens_by_sequence = defaultdict(int)
    capacity_by_sequence = {}
    tokens_by_doc = defaultdict(int)
    for sequence_id, offset, capacity, length in collect_sorted_tuples(
        placement_df, "sequence_id", "offset", "capacity", "n_tokens"
    ):
        assert (
            offset == tokens_by_sequence[sequence_id]
            and capacity_by_sequence.setdefault(sequence_id, capacity) == capacity
        )
        tokens_by_sequence[sequence_id] += length
    assert capacity_by_sequence == {
        sequence_id: min(size for size in capacities if size >= used)
        for sequence_id, used in tokens_by_sequence.items()
    }
    for doc_id, start, length in collect_sorted_tuples(
        placement_df, "doc_id", "token_start", "n_tokens"
    ):
        assert start == tokens_by_doc[doc_id] and start % max(capacities) == 0
        tokens_by_doc[doc_id] += length
    assert tokens_by_doc == token_counts
    return sum(tokens_by_sequence.values()) / sum(capacity_by_sequence.values())


def test_assigns_chunk_to_tightest_fitting_bin():
    assert packing.pack_best_fit([7, 5, 4, 1], {10: 1}) == (
        [0, 1, 1, 1],
        [0, 0, 5, 9],
        [10, 10],
    )


def test_new_bin_uses_capacity_with_lowest_cost_per_token():
    assert packing.pack_best_fit([4, 4, 4, 4], {4: 4, 8: 9})[2] == [4, 4, 4, 4]
    assert packing.pack_best_fit([4, 4, 4], {4: 4, 8: 7})[2] == [8, 4]


def test_bin_shrinks_to_smallest_sufficient_capacity():
    # Each 5-token chunk opens a large bin to leave room for the 3-token chunk, but only one bin receives it.
    assert packing.pack_best_fit([5, 5, 3], {5: 6, 8: 8}) == (
        [0, 1, 0],
        [0, 0, 5],
        [8, 5],
    )


def test_pooled_packing_is_dense_and_independent_of_partitioning(spark):
    lengths = dict(
        enumerate(
            [
                *np.random.default_rng(0).lognormal(6, 1.2, 2000).astype(int).tolist(),
                *[700] * 1000,
            ]
        )
    )
    single_partition_df, multi_partition_df = (
        packing.pack_lengths(
            make_df(
                spark, lengths.items(), num_partitions, doc_id="int64", n_tokens="int64"
            ),
            pool_pieces=500,
        )
        for num_partitions in (1, 5)
    )
    assert assert_valid_packing(
        single_partition_df, lengths
    ) > 0.93 and collect_sorted_tuples(single_partition_df) == collect_sorted_tuples(
        multi_partition_df
    )


def test_handles_edge_case_lengths(spark):
    lengths_df = make_df(
        spark,
        [(1, None), (2, 0), (None, 3), (4, 12), (4, 12)],
        doc_id="int64",
        n_tokens="int64",
    )
    chunks = collect_sorted_tuples(
        packing.pack_lengths(lengths_df, [4, 8]), "doc_id", "token_start", "n_tokens"
    )
    assert chunks == [(None, 0, 3), (4, 0, 8), (4, 0, 8), (4, 8, 4), (4, 8, 4)]
    assert packing.pack_lengths(lengths_df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        packing.pack_lengths(lengths_df, [0])


def test_handles_edge_case_texts(spark):
    docs = with_clashing_columns(
        make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), "n_tokens", "pool"
    )
    assert_valid_packing(
        packing.pack_documents(docs, Vocabulary()),
        dict(enumerate(map(len, reference_token_ids(EDGE_CASE_TEXTS)))),
    )


def test_sequences_contain_tokens_of_assigned_chunks(spark):
    texts = ["one two three four five six seven eight nine", "ten", None]
    vocabulary = Vocabulary()
    docs, (long_doc_tokens, short_doc_tokens, empty_doc_tokens) = make_documents_df(
        spark, enumerate(texts)
    ), reference_token_ids(texts)
    sequences_df = packing.fill_sequences(
        docs, packing.pack_documents(docs, vocabulary, [6, 8]), vocabulary
    )
    sequences = [
        (np.frombuffer(ids, vocabulary.dtype).tolist(), offsets)
        for _, ids, offsets in collect_sorted_tuples(sequences_df)
    ]
    assert sequences == [
        (long_doc_tokens[:8], [0]),
        ([*long_doc_tokens[8:], *short_doc_tokens, *empty_doc_tokens, 2], [0, 2, 4]),
    ]


def test_rows_with_null_or_duplicate_ids_are_packed_once(spark):
    rows = [
        (None, "one"),
        (None, "two"),
        (1, "red"),
        (1, "blue"),
        (1, "a b c d e f g h i j"),
        (2, "same"),
        (2, "same"),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, rows), "ids", "row_no", "total"
    )
    vocabulary = Vocabulary()
    sequences_df = packing.fill_sequences(
        docs, packing.pack_documents(docs, vocabulary, [6, 8]), vocabulary
    )
    actual = np.frombuffer(
        b"".join(ids for _, ids, _ in collect_sorted_tuples(sequences_df)),
        vocabulary.dtype,
    )
    expected = np.concatenate(reference_token_ids([text for _, text in rows]))
    assert sorted(actual[actual != vocabulary.end_id]) == sorted(
        expected[expected != vocabulary.end_id]
    )
    empty_df = docs.limit(0)
    assert (
        packing.fill_sequences(
            empty_df, packing.pack_documents(empty_df, vocabulary), vocabulary
        ).count()
        == 0
    )


def test_query_packs_every_token(spark, sample_dir):
    doc_ids, texts = zip(*read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    token_counts = dict(zip(doc_ids, map(len, reference_token_ids(texts))))
    assert (
        assert_valid_packing(queries.packed_sequences(spark, sample_dir), token_counts)
        > 0.97
    )
