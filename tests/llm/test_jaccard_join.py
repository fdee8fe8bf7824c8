"""Tests for the n-gram Jaccard join against a brute-force reference, and for connected components."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from stallbook.llm import crowds, queries
from stallbook.llm.components import connected_components
from stallbook.llm.jaccard_join import JaccardJoin
from stallbook.llm.lsh_forest import LSHForest
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    random_words,
    read_sample_rows,
    with_clashing_columns,
    split_words,
)


def reference_similar_pairs(docs):
    ngram_sets, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(docs):
        words = split_words(text)
        ngram_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        for ngram in ngram_sets[doc_id]:
            inverted_index[ngram].append(doc_id)
    intersection_sizes = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    similarity = {
        (a, b): count / (len(ngram_sets[a]) + len(ngram_sets[b]) - count)
        for (a, b), count in intersection_sizes.items()
    }
    return {pair: value for pair, value in similarity.items() if value >= 0.8}


def reference_clusters(docs):
    edges = reference_similar_pairs(docs)
    members, degrees = {doc_id: {doc_id} for doc_id, _ in docs}, Counter(
        node for pair in edges for node in pair
    )
    for a, b in edges:
        members |= dict.fromkeys(members[a] | members[b], members[a] | members[b])
    return sorted(
        (doc_id, min(ids), degrees[doc_id]) for doc_id, ids in members.items()
    )


@pytest.fixture(scope="module")
def near_copies():
    """Return near duplicates, exact duplicates, a similarity chain with disjoint ends, and texts sharing a passage."""
    rng = random.Random(5)
    base_words = random_words(0, 150)
    chain_words = random_words(1, 400)
    texts = [base_words] * 10 + [chain_words[i : i + 100] for i in range(0, 300, 8)]
    texts += [
        random_words(2, 60) + random_words(100 + n, rng.randint(4, 30))
        for n in range(30)
    ]
    for n in range(80):
        changed_positions = rng.sample(range(150), rng.randint(1, 3))
        texts.append(
            [
                f"own{n}" if i in changed_positions else word
                for i, word in enumerate(base_words)
            ]
        )
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts), start=-20))


def test_clusters_and_degrees_match_reference_when_groups_span_many_cells(
    spark, near_copies
):
    assert collect_sorted_tuples(
        JaccardJoin(cell_docs=12).classes(make_documents_df(spark, near_copies))
    ) == reference_clusters(near_copies)


def test_splitting_oversized_nodes_preserves_all_edges(spark, near_copies):
    docs = with_clashing_columns(
        make_documents_df(spark, near_copies + near_copies[::3]),
        "elements",
        "size",
        "leaves",
    )
    assert collect_sorted_tuples(
        JaccardJoin(cell_docs=12, crowd_leaves=5).classes(docs)
    ) == reference_clusters(near_copies)


def test_splitting_node_with_shared_passage_keeps_only_viable_candidates(spark):
    passage = list(range(60))
    elements_by_doc = {
        n: passage + list(range(100 * n, 100 * n + 40)) for n in range(1, 301)
    }
    elements_by_doc |= {
        301: elements_by_doc[1][:80],
        302: [*passage, -1],
        303: [*passage, -2],
    }
    oversized_node_df = make_df(
        spark,
        [(doc_id, -9) for doc_id in elements_by_doc],
        doc_id="int64",
        node="int64",
    )
    elements_df = spark.createDataFrame(
        list(elements_by_doc.items()), "doc_id long, elements array<long>"
    )
    candidates_df = (
        crowds.split_oversized_nodes(
            oversized_node_df, elements_df, 0.8, max_holders=10
        )
        .select("least_id", "doc_id")
        .distinct()
    )
    assert collect_sorted_tuples(candidates_df) == [
        (1, 1),
        (1, 301),
        (302, 302),
        (302, 303),
    ]


def test_pairs_returns_each_representative_pair_once(spark, near_copies):
    first_id_by_text = {text: doc_id for doc_id, text in reversed(near_copies)}
    pairs_df, members_df = JaccardJoin(cell_words=3000).pairs(
        make_documents_df(spark, near_copies)
    )
    assert collect_sorted_tuples(members_df) == [
        (doc_id, first_id_by_text[text]) for doc_id, text in near_copies
    ]
    expected = reference_similar_pairs(
        [(doc_id, text) for text, doc_id in first_id_by_text.items()]
    )
    assert collect_sorted_tuples(pairs_df) == sorted(
        (*pair, value) for pair, value in expected.items()
    )


def test_handles_edge_case_rows_and_inclusive_threshold(spark):
    long_doc_words = random_words(7, 60_000)
    texts = [
        None,
        None,
        "",
        "?!",
        "?!",
        "Two words",
        "two, WORDS",
        "two words more",
        "a b c d e f g h i",
    ]
    texts += [
        "a b c d e f g h",
        "j k l m n o p q",
        "j k l m n o p",
        " ".join(long_doc_words),
        " ".join(long_doc_words[500:]),
    ]
    rows = [*enumerate(texts), (9, texts[9]), (8, texts[8]), (None, "two words")]
    docs = with_clashing_columns(
        make_documents_df(spark, rows), "class_id", "n_links", "sketch", "text_hash"
    )
    cluster_ids = {5: 5, 6: 5, 8: 8, 9: 8, 12: 12, 13: 12}
    assert collect_sorted_tuples(JaccardJoin().classes(docs)) == [
        (n, cluster_ids.get(n, n), int(n in cluster_ids)) for n in range(14)
    ]
    deduplicated_df = JaccardJoin().keep_one_per_class(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[0] for row in collect_sorted_tuples(deduplicated_df)] == [
        None,
        0,
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        8,
        10,
        11,
        12,
    ]


def test_empty_input_returns_no_clusters(spark):
    assert JaccardJoin().classes(make_documents_df(spark, [])).count() == 0


def test_prefix_length_decreases_with_target_recall():
    assert [
        LSHForest().safe_prefix(0.8, recall) for recall in (0.9, 0.99, 0.999, 0.9999)
    ] == [8, 7, 5, 4]
    with pytest.raises(ValueError):
        LSHForest(trees=2).safe_prefix(0.3, 0.99)


def test_signatures_meet_target_recall_at_threshold():
    forest, num_pairs = LSHForest(), 5000
    elements = np.random.default_rng(0).integers(
        2**64, size=(num_pairs, 50), dtype=np.uint64
    )
    left, right = (
        np.frombuffer(
            b"".join(
                forest.signatures(
                    side.ravel(), 45 * np.arange(num_pairs + 1)
                ).to_pylist()
            ),
            np.uint16,
        )
        for side in (elements[:, :45], elements[:, 5:])
    )
    matches = (left == right).reshape(num_pairs, forest.trees, -1)[:, :, 1:]
    assert matches.mean() == pytest.approx(0.8, abs=0.005)
    assert (
        matches[:, :, : forest.safe_prefix(0.8, 0.999)].all(axis=2).any(axis=1).mean()
        >= 0.999
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(60), 60)
    edges = [*pairwise(path), *((500, leaf) for leaf in range(100, 400)), (900, 900)]
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in (*range(101, 400), 500)
    ]
    assert (
        collect_sorted_tuples(
            connected_components(make_df(spark, edges, node="int64", root="int64"))
        )
        == expected
    )


def test_query_matches_reference(spark, sample_dir):
    expected = reference_clusters(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert (
        collect_sorted_tuples(queries.near_duplicate_classes(spark, sample_dir))
        == expected
    )
