"""Tests that M-tree search matches brute-force top-k while computing fewer inner products."""

from __future__ import annotations

import numpy as np
import pytest

from monthwise.llm.mtree import BestFirstSearch, bulk_load
from monthwise.llm.queries import nearest_by_product
from monthwise.llm.top_k import quantise_embeddings, top_k_products
from tests.compare import assert_same_rows
from tests.llm.corpus import assert_matches_definition, embeddings


def brute_force_top_k(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        neighbour_ids = sorted(
            set(range(len(vectors))) - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(neighbour_ids, start=1)
        ]
    return results


def run_search(vectors: np.ndarray, k: int) -> BestFirstSearch:
    ids = np.arange(len(vectors))
    search = BestFirstSearch(bulk_load(vectors, page_size=8), vectors, ids, k)
    query_indices, neighbour_ids, scores = search.run(vectors[::7], ids[::7])
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(
            vectors, range(0, len(ids), 7), k
        )
    ]
    assert (
        list(
            zip(
                (7 * query_indices).tolist(),
                neighbour_ids.tolist(),
                scores.tolist(),
                strict=True,
            )
        )
        == expected
    )
    return search


@pytest.mark.parametrize(
    ("rows", "width", "largest"),
    [(1, 2, 5), (9, 2, 5), (600, 0, 1), (600, 2, 1), (600, 30, 40), (600, 3, 10**9)],
)
def test_search_is_exact_with_ties_and_large_inner_products(rows, width, largest):
    run_search(
        np.random.default_rng(rows).integers(-largest, largest + 1, (rows, width)), k=12
    )


def test_bounds_prune_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-60, 60, (40, 16))[rng.integers(0, 40, 3000)] + rng.integers(
        -2, 3, (3000, 16)
    )
    assert run_search(vectors, k=5).products_computed < 0.25 * 3000 * len(vectors[::7])


def test_merged_shard_and_block_results_match_brute_force(spark):
    values = np.random.default_rng(2).normal(size=(900, 6))
    values[::3] = values[0]
    vectors = quantise_embeddings(
        embeddings(
            spark, [(n, vector, None) for n, vector in enumerate(values.tolist())]
        ),
        scale=4,
    )
    actual = top_k_products(
        vectors.where("vec_id % 10 = 0"), vectors, k=20, shard_rows=250, block_rows=40
    )
    assert_same_rows(
        actual,
        brute_force_top_k(np.floor(4 * values).astype(int), range(0, 900, 10), 20),
    )


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (7, None),
        (8, [1.0, None]),
        (9, [float("nan")]),
        (10, [float("inf")]),
        (11, [1e30]),
        (None, [1.0]),
    ]
    rows = [
        (1, [1.0, -0.1]),
        (2, [3.0]),
        (2, [3.0]),
        (3, []),
        (4, [0.0, 1.0, 5.0]),
        *invalid_rows,
    ]
    vectors = quantise_embeddings(
        embeddings(spark, [(*row, None) for row in rows]), scale=2
    )
    expected_query_1 = [(1, 1, 2, 12), (1, 2, 2, 12), (1, 3, 3, 0), (1, 4, 4, -2)]
    expected_query_2 = [(2, 1, 1, 12), (2, 2, 3, 0), (2, 3, 4, 0)]
    assert_same_rows(
        top_k_products(vectors.where("vec_id < 3"), vectors, k=20),
        expected_query_1 + expected_query_2 * 2,
    )
    empty_df = quantise_embeddings(embeddings(spark, []), scale=2)
    assert (
        top_k_products(empty_df, vectors, k=3).collect()
        == top_k_products(vectors, empty_df, k=3).collect()
        == []
    )


def test_sample_data_matches_reference(spark, sample_folder):
    assert_matches_definition(
        nearest_by_product(spark, sample_folder), "nearest_by_product", sample_folder
    )
