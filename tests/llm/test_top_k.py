import math

import numpy as np
import pytest

from tests.comparing import assert_matches_sql, collect_rows
from tests.llm.corpora import with_extra_columns
from tremorlake.llm import queries, queries_sql
from tremorlake.llm.ball_tree import (
    HIGHEST_SCORE,
    MAX_ID,
    LOWEST_SCORE,
    BallTree,
    TopKCandidates,
    inner_products,
)
from tremorlake.llm.top_k import top_k_by_inner_product
from tremorlake.session import create_local_dataframe

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(rows, k):
    valid_rows = [
        (n, v)
        for n, v in rows
        if None not in (n, v) and all(x is not None and math.isfinite(x) for x in v)
    ]
    vectors = dict(
        sorted(
            ((n, [math.floor(256 * x) for x in v]) for n, v in valid_rows), reverse=True
        )
    )
    result = []
    for query_id, query in sorted(vectors.items()):
        scores = sorted(
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in vectors.items()
            if n != query_id
        )
        result += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scores[:k], 1)
        ]
    return result


def test_top_k_matches_brute_force_across_shards_and_blocks(spark):
    vectors = [
        *np.random.default_rng(0).normal(size=(300, 3)).round(1).tolist(),
        *[[2.0, 2.0, 2.0]] * 150,
    ]
    vectors += [None, [1.0, None, 1.0], [math.nan, 0.0, 0.0], [math.inf, 0.0, 0.0]]
    vectors += [[], [0.0] * 3, [-9.0], [0.0] * 3 + [7.0]]
    rows = [*enumerate(vectors), (3, vectors[3]), (4, [50.0] * 3), (None, [99.0] * 3)]
    vectors_df = with_extra_columns(
        create_local_dataframe(spark, rows, SCHEMA), "score", "shard", "vector"
    )
    top_k_df = top_k_by_inner_product(
        vectors_df, vectors_df, k=4, shard_rows=20, block_rows=200
    )
    assert collect_rows(top_k_df) == brute_force_top_k(rows, 4)


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0])], [(1, [1.0]), (2, [-1.0]), (3, [0.5])]]
)
def test_returns_all_candidates_when_fewer_than_k(spark, rows):
    vectors_df = create_local_dataframe(spark, rows, SCHEMA)
    assert collect_rows(
        top_k_by_inner_product(vectors_df, vectors_df, k=5)
    ) == brute_force_top_k(rows, 5)


def test_ball_tree_prunes_most_candidates_and_shared_threshold_prunes_more():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-500, 500, (20_000, 3))
    query_vectors = rng.integers(-500, 500, (40, 3))
    tree = BallTree(np.arange(len(vectors)), vectors, leaf_size=32)
    top_scores = -np.sort(-(query_vectors @ vectors.T))[:, :5]
    baseline = TopKCandidates(np.full(40, LOWEST_SCORE), np.full(40, MAX_ID), 5)
    n_baseline_products = tree.search(query_vectors, baseline)
    assert np.array_equal(
        baseline.scores, top_scores
    ) and n_baseline_products < 0.2 * 40 * len(vectors)
    thresholded = TopKCandidates(top_scores[:, 0] + 1, np.full(40, MAX_ID), 5)
    assert (
        tree.search(query_vectors, thresholded) < n_baseline_products
        and not thresholded.found.any()
    )


def test_ball_tree_prunes_duplicate_vectors():
    tree = BallTree(np.arange(5_000), np.ones((5_000, 4), int))
    candidates = TopKCandidates(np.array([8]), np.array([2]), 5)
    assert tree.search(np.full((1, 4), 2), candidates) <= 128 and candidates.ids[
        candidates.found
    ].tolist() == [0, 1]


def test_inner_products_are_exact_and_saturate_on_int64_overflow():
    vectors = np.array([[2**31 + 1], [2**40]])
    assert inner_products(vectors, vectors).tolist() == [
        [(2**31 + 1) ** 2, HIGHEST_SCORE],
        [HIGHEST_SCORE] * 2,
    ]


def test_exact_top_k_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_top_k(spark, data_dir), queries_sql.EXACT_TOP_K, data_dir
    )
