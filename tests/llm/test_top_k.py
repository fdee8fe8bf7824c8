"""Tests for the three-phase top-k inner product search against a brute-force reference."""

import math
from operator import mul

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from stallbook.llm import plain_sql, queries, top_k
from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.llm.corpus import make_df, with_clashing_columns


def make_quantized_df(spark, rows):
    embeddings_df = make_df(
        spark, rows, vec_id="int64", embedding=pa.list_(pa.float64())
    )
    return top_k.quantize(
        with_clashing_columns(embeddings_df, "vector", "score", "x", "total")
    )


def reference_top_k(rows, query_stride, k):
    vectors = {
        vec_id: [math.floor(256 * x) for x in embedding]
        for vec_id, embedding in sorted(rows)
    }
    for query_id in (vec_id for vec_id in vectors if vec_id % query_stride == 0):
        scores = {
            candidate_id: sum(map(mul, vectors[query_id], candidate))
            for candidate_id, candidate in vectors.items()
            if candidate_id != query_id
        }
        for rank, vec_id in enumerate(
            sorted(
                scores, key=lambda candidate_id: (-scores[candidate_id], candidate_id)
            )[:k],
            start=1,
        ):
            yield query_id, rank, vec_id, scores[vec_id]


@pytest.mark.parametrize(
    "options", [{"slices": 3, "gathered": 1}, {"block_bytes": 40_000}]
)
def test_handles_ties_zero_vectors_and_many_duplicates(spark, options):
    rng = np.random.default_rng(4)
    vectors = (
        np.concatenate(
            [rng.integers(-2, 3, (250, 7)), np.full((140, 7), 2), np.zeros((30, 7))]
        )
        / 256
    )
    rows = list(enumerate(rng.permutation(vectors).tolist(), start=-10))
    vectors_df = make_quantized_df(spark, rows)
    result_df = top_k.top_inner_products(
        vectors_df.where("vec_id % 7 = 0"), vectors_df, 4, **options
    )
    assert collect_sorted_tuples(result_df) == list(reference_top_k(rows, 7, 4))


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [3e6 + 0.004, -1.0]),
        (1, [-3e6 - 0.012, 0.3, 9.0]),
        (2, []),
        (3, [-0.001]),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (8, [1e30]),
        (9, [1e9]),
        (None, [1.0]),
    ]
    vectors_df = make_quantized_df(spark, [*valid_rows, valid_rows[1], *invalid_rows])
    assert collect_sorted_tuples(
        top_k.top_inner_products(vectors_df, vectors_df)
    ) == list(reference_top_k(valid_rows, 1, 5))


def test_includes_large_magnitude_vectors_when_scores_do_not_overflow(spark):
    rows = [
        (0, [0.999, -0.5]),
        (1, [1e13 + 0.004, 3.0]),
        (2, [1e13, 3.0]),
        (3, [-1e13, 0.0]),
    ]
    vectors_df = make_quantized_df(spark, rows)
    assert collect_sorted_tuples(
        top_k.top_inner_products(vectors_df.where("vec_id = 0"), vectors_df, 2)
    ) == list(reference_top_k(rows, 9, 2))


def test_empty_tables(spark):
    vectors_df = make_quantized_df(spark, [(1, [1.0])])
    assert top_k.top_inner_products(vectors_df, vectors_df.limit(0)).count() == 0
    assert top_k.top_inner_products(vectors_df.limit(0), vectors_df).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    embeddings = duckdb.read_parquet(f"{sample_dir}/embeddings.parquet")
    expected = embeddings.query(
        "embeddings", plain_sql.NEAREST_EMBEDDINGS_SQL
    ).to_arrow_table()
    actual = queries.nearest_embeddings(spark, sample_dir).toArrow()
    assert_same_rows(actual, expected)
