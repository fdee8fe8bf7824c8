"""Tests for tokenization, Huffman coding and compressed token files."""

import heapq
import os
import random
import zlib
from itertools import accumulate, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from stallbook.llm import queries
from stallbook.llm.huffman import HuffmanCode
from stallbook.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from stallbook.llm.tokens import Vocabulary
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_sample_rows,
    with_clashing_columns,
)


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, path=None):
    tokenizer = Tokenizer.from_file(path or tokenizer_path())
    tokenizer.encode_special_tokens = True
    return [
        [*encoding.ids, 2]
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(spark, name):
    rng = random.Random(1)
    fragments = [
        *"aZ7.'\n\t\r\0\x1cé \u0085 　 東🙂«",
        " ",
        " ",
        "  ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)),
    ]
    vocabulary = Vocabulary(tokenizer_path(name))
    tokenized_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", vocabulary.ids().alias("ids"), vocabulary.count()
    )
    actual = [
        (np.frombuffer(ids, vocabulary.dtype).tolist(), count)
        for _, ids, count in collect_sorted_tuples(tokenized_df)
    ]
    assert actual == [
        (ids, len(ids)) for ids in reference_token_ids(texts, tokenizer_path(name))
    ]


def test_unconstrained_code_matches_standard_huffman_length():
    counts = np.random.default_rng(0).integers(1, 1000, 300)
    heap, total_bits = sorted(counts.tolist()), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        total_bits += merged
    assert HuffmanCode.from_counts(counts, 24).lengths @ counts == total_bits


@pytest.mark.parametrize("limit", [3, 4])
def test_length_limited_code_is_optimal(limit):
    counts = np.array([1, 1, 2, 4, 8, 16, 32])
    feasible_lengths = (
        candidate
        for candidate in product(range(1, limit + 1), repeat=7)
        if sum(2.0**-bits for bits in candidate) <= 1
    )
    lengths = HuffmanCode.from_counts(counts, limit).lengths
    assert lengths.max() == limit and lengths @ counts == min(
        counts @ candidate for candidate in feasible_lengths
    )


def test_codes_are_canonical_and_unknown_ids_are_rejected():
    code = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8))
    assert code.encode(np.array([1, 4, 0, 3]), 8)[0][:2] == bytes(
        [0b0_10_110_11, 0b1_0000000]
    )
    with pytest.raises(ValueError):
        code.encode(np.array([2]), 8)
    with pytest.raises(ValueError):
        HuffmanCode.from_counts(np.ones(9, int), 3)


def test_blocks_decode_independently_from_checkpoints():
    ids = np.random.default_rng(1).zipf(1.3, 5000) % 3000
    code = HuffmanCode.from_counts(np.bincount(ids), 11)
    stream, checkpoints = code.encode(ids, 64)
    assert code.decode(stream, checkpoints, 64, len(ids)).tolist() == ids.tolist()
    assert code.decode(stream, checkpoints[[40, 3]], 64, 128).tolist() == [
        *ids[2560:2624],
        *ids[192:256],
    ]


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(EDGE_CASE_TEXTS)]
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        with_clashing_columns(make_documents_df(spark, rows[::-1]), "ids", "start"),
        output_dir,
        Vocabulary(),
    )
    expected = reference_token_ids([text for _, text in rows])
    stored_rows = collect_sorted_tuples(
        read_token_files(spark, output_dir), "start", "doc_id", "ids"
    )
    offsets = accumulate(map(len, expected), initial=0)
    assert stored_rows == [
        (offset, row[0], np.array(ids, "<u4").tobytes())
        for offset, row, ids in zip(offsets, rows, expected)
    ]
    range_bytes = b"".join(
        ids
        for _, ids in collect_sorted_tuples(
            read_token_range(spark, output_dir, 700, 40_000)
        )
    )
    assert np.frombuffer(range_bytes, "<u4").tolist() == sum(expected, [])[700:40_000]
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, rows), output_dir, Vocabulary())

    token_file = next((tmp_path / "tokens").glob("tokens-*.bin"))
    token_file.write_bytes(token_file.read_bytes()[:-1] + b"\x01")
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, output_dir).collect()


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_round_trip_with_zero_or_one_distinct_token(spark, tmp_path, rows):
    write_token_files(make_documents_df(spark, rows), str(tmp_path), Vocabulary())
    assert collect_sorted_tuples(read_token_files(spark, str(tmp_path))) == [
        (doc_id, doc_id - 1, 1, b"\2\0\0\0") for doc_id, _ in rows
    ]


def test_duplicate_rows_are_distributed_across_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(
        make_documents_df(session, [(None, "same")] * 800), str(tmp_path), Vocabulary()
    )
    assert len(list(tmp_path.glob("tokens-*.bin"))) == int(
        session.conf.get("spark.sql.shuffle.partitions")
    )
    assert collect_sorted_tuples(
        read_token_files(session, str(tmp_path)), "start", "n_tokens"
    ) == [(2 * n, 2) for n in range(800)]


def test_query_offsets_and_checksums_match_reference_across_files(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    doc_ids, texts = zip(
        *sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    )
    token_ids = reference_token_ids(texts)
    checksums = (zlib.crc32(np.array(ids, "<u4")) for ids in token_ids)
    expected = list(
        zip(
            doc_ids,
            accumulate(map(len, token_ids), initial=0),
            map(len, token_ids),
            checksums,
        )
    )
    assert (
        collect_sorted_tuples(queries.huffman_token_files(session, sample_dir))
        == expected
    )
