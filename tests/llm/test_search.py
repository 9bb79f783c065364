"""Test top-k search against brute-force inner product search."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tabgrove.llm.mtree import TopKSearch, build_pages
from tabgrove.llm.search import build_index, quantize, top_k
from tabgrove.operators.relational import small_table
from tests.helpers import NAN, assert_rows

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows, queries, k):
    def filter_valid(records):
        return [
            (vec_id, vector)
            for vec_id, vector in records
            if vec_id is not None and vector is not None and None not in vector
        ]

    for query_id, query in filter_valid(queries):
        candidates = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in filter_valid(rows)
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        )


def test_top_k_across_trees_and_blocks_with_ties_and_edge_cases(spread_out, tmp_path):
    rng = np.random.default_rng(0)
    vectors = (
        rng.integers(-3, 4, (500, 6)) * rng.integers(1, 4, (500, 1))
    ).tolist() + [[9] * 6] * 200
    edge_case_rows = [
        (900, None),
        (901, [1, None]),
        (None, [50] * 6),
        (902, []),
        (903, [0] * 6),
        (904, [40]),
        (905, [-1] * 9),
    ]
    rows = [
        *enumerate(vectors, -50),
        *edge_case_rows,
        (906, [30, -30]),
        (906, [30, -30]),
    ]
    queries = [*rows[:700:10], *rows[700:]]

    build_index(
        small_table(spread_out, rows, SCHEMA), tree_vectors=300, page_entries=8
    ).write.parquet(f"{tmp_path}/i")
    conflicting_columns_df = small_table(spread_out, queries, SCHEMA).withColumns(
        {"item": lit(0), "score": lit("x")}
    )
    result_df = top_k(
        spread_out.read.parquet(f"{tmp_path}/i"),
        conflicting_columns_df,
        5,
        block_queries=30,
    )
    assert_rows(result_df, brute_force_top_k(rows, queries, 5))


@pytest.mark.parametrize(
    "rows", [[(1, [2, 3])], [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3])]]
)
def test_handles_fewer_than_k_rows_and_scores_beyond_double_precision(spark, rows):
    vectors_df = small_table(spark, rows, SCHEMA)
    assert_rows(
        top_k(build_index(vectors_df), vectors_df, 5), brute_force_top_k(rows, rows, 5)
    )


def test_pruning_skips_most_inner_products_for_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-500, 500, (40, 16)).repeat(100, axis=0) + rng.integers(
        -20, 20, (4000, 16)
    )
    ids = np.arange(4000)
    search = TopKSearch(build_pages(ids, vectors, 32), ids[::50], vectors[::50], 3)
    _, neighbor_ids, _ = search.run()
    scores = vectors[::50] @ vectors.T
    scores[np.arange(80), ids[::50]] = -(10**9)
    assert (
        neighbor_ids.tolist()
        == np.argsort(-scores, kind="stable")[:, :3].ravel().tolist()
    )
    assert search.products_computed < 0.1 * scores.size


def test_raises_on_score_overflow():
    vectors = np.full((2, 2), 2**32)
    with pytest.raises(OverflowError):
        TopKSearch(build_pages(np.arange(2), vectors, 8), np.arange(2), vectors, 1)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [NAN], [float("-inf")]]
    df = small_table(spark, enumerate(vectors), "id int, vector array<float>")
    assert_rows(
        df.select("id", quantize(col("vector"), 256)),
        enumerate([[128, -1], [], None, None, None, None]),
    )
