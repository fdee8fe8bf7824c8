"""Test suffix arrays and benchmark overlap against naive reference implementations."""

import hashlib
import random
from collections import defaultdict
from itertools import takewhile

import numpy as np

from stallbook.llm import decontamination, queries
from stallbook.llm.suffix_array import sort_suffixes
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    random_words,
    read_sample_rows,
    with_clashing_columns,
    split_words,
)


def make_items_df(spark, items):
    return make_df(spark, items, item_id="int64", text="string")


def reference_overlaps(docs, items, window):
    """Yield each document's ID, word count, matched positions, matched item IDs, and longest match length and start."""
    ngram_index = defaultdict(list)
    for item_id, text in items:
        words = split_words(text)
        for pos in range(max(len(words) - window + 1, bool(words))):
            ngram_index[tuple(words[pos : pos + window])].append((item_id, words[pos:]))
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in docs:
        words = split_words(text)
        hits = set()
        item_ids = set()
        longest_match = (0, None)
        for pos in range(len(words)):
            for size in ngram_sizes:
                for item_id, suffix in (
                    ngram_index.get(tuple(words[pos : pos + size]), ())
                    if pos + size <= len(words)
                    else ()
                ):
                    hits |= set(range(pos, pos + size))
                    item_ids.add(item_id)
                    length = len(
                        list(
                            takewhile(
                                lambda pair: pair[0] == pair[1],
                                zip(words[pos:], suffix),
                            )
                        )
                    )
                    longest_match = max(
                        longest_match, (length, pos), key=lambda match: match[0]
                    )
        yield doc_id, len(words), hits, sorted(
            map(str, item_ids - {None})
        ), *longest_match


def test_suffixes_are_sorted():
    symbols = [*np.random.default_rng(0).integers(1, 3, 300).tolist(), *[1] * 100, 0]
    assert sort_suffixes(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda pos: symbols[pos:]
    )


def test_repetitive_text_overlap_matches_reference_across_shards_and_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "_SHARD_BYTES", 2000)
    monkeypatch.setattr(decontamination, "_BLOCK_BYTES", 60)
    rng = random.Random(2)

    def make_text(max_tokens):
        return " ".join(
            rng.choices(["a", "A,", "b", "É", "é", "c-d"], k=rng.randint(3, max_tokens))
        )

    docs = list(enumerate([*EDGE_CASE_TEXTS[:7], *(make_text(60) for _ in range(200))]))
    items = [
        *((n % 12, make_text(25)) for n in range(15)),
        (None, make_text(25)),
        (20, "X"),
        (21, None),
        (22, "?!"),
    ]
    overlap_df = decontamination.compute_benchmark_overlap(
        make_documents_df(spark, docs), make_items_df(spark, items), window=5
    )
    rows = sorted(collect_dicts(overlap_df), key=lambda row: row["doc_id"])
    for row, (doc_id, n_words, hits, item_ids, length, start) in zip(
        rows, reference_overlaps(docs, items, 5), strict=True
    ):
        assert (row["doc_id"], row["n_words"], row["n_hit"], row["item_ids"]) == (
            doc_id,
            n_words,
            len(hits),
            item_ids,
        )
        assert [
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        ] == sorted(hits)
        assert (row["longest_match"], row["longest_start"]) == (length, start)


def test_removes_documents_at_five_percent_overlap_without_cross_document_matches(
    spark,
):
    item = random_words(0, 13)
    texts = [
        random_words(1, 247) + item,
        random_words(2, 248) + item,
        item[:6],
        item[6:],
        item,
        item,
    ]
    rows = [*zip([0, 1, 2, 3, None, None], map(" ".join, texts)), (9, None), (9, None)]
    docs = with_clashing_columns(
        make_documents_df(spark, rows, partitions=1), "found", "contaminated"
    )
    clean_df = decontamination.remove_contaminated(
        docs, make_items_df(spark, [(1, " ".join(item))])
    )
    assert clean_df.columns == docs.columns and collect_sorted_tuples(
        clean_df, "doc_id"
    ) == [(1,), (2,), (3,), (9,), (9,)]


def test_fully_matches_long_item_at_end_of_long_document(spark):
    item = " ".join(random_words(3, 5000))
    docs = make_documents_df(spark, [(1, "a b " * 100_000 + item)])
    overlap_df = decontamination.compute_benchmark_overlap(
        docs, make_items_df(spark, [(1, item)])
    )
    assert collect_sorted_tuples(
        overlap_df, "n_hit", "longest_match", "longest_start"
    ) == [(5000, 5000, 200_000)]


def test_handles_empty_tables(spark):
    rows, empty = [(1, "some words")], []
    assert (
        decontamination.compute_benchmark_overlap(
            make_documents_df(spark, empty), make_items_df(spark, rows)
        ).count()
        == 0
    )
    assert (
        collect_sorted_tuples(
            decontamination.remove_contaminated(
                make_documents_df(spark, rows), make_items_df(spark, empty)
            )
        )
        == rows
    )


def test_contamination_query_matches_reference(spark, sample_dir):
    docs = sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    items = read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    expected = []
    for doc_id, n_words, hits, item_ids, *longest_match in reference_overlaps(
        docs, items, 13
    ):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hits),
                len(item_ids),
                digest,
                0 < 20 * len(hits) >= n_words,
                *longest_match,
            )
        )
    assert any(row[5] for row in expected)
    assert (
        collect_sorted_tuples(queries.benchmark_contamination(spark, sample_dir))
        == expected
    )
