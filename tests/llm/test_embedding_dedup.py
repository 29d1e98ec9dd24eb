"""Tests that the quantised index finds every near-duplicate pair found by brute force."""

from __future__ import annotations

import numpy as np
import pytest

from monthwise.llm import embedding_dedup
from monthwise.llm.embedding_dedup import find_near_duplicate_vectors
from monthwise.llm.quantiser import Quantiser
from monthwise.llm.queries import embedding_groups
from tests.compare import assert_same_rows
from tests.llm.corpus import assert_matches_definition, embeddings

NAN, INFINITY = float("nan"), float("inf")


@pytest.mark.parametrize(("width", "sample_rows"), [(64, 300), (5, 20_000)])
def test_full_recall_against_brute_force(spark, monkeypatch, width, sample_rows):
    monkeypatch.setattr(embedding_dedup, "LIST_ROWS", 30)
    rng = np.random.default_rng(width)
    # A third of the rows form one cluster, and the noise puts many pairs just above or below the similarity threshold.
    centres = rng.normal(size=(200, width))[
        np.append(np.zeros(400, int), rng.integers(0, 200, 800))
    ]
    vectors = (centres + 0.15 * rng.normal(size=centres.shape)) * rng.uniform(
        0.1, 9, (1200, 1)
    )
    vectors[350:400], labels = vectors[0], rng.integers(0, 2, 1200)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = np.arange(1200)
    while (
        component_ids
        != (propagated_ids := np.where(adjacency, component_ids, 1200).min(axis=1))
    ).any():
        component_ids = propagated_ids
    expected = zip(
        range(1200),
        (adjacency.sum(axis=1) - 1).tolist(),
        component_ids.tolist(),
        strict=True,
    )

    embeddings_df = embeddings(
        spark, zip(range(1200), vectors.tolist(), labels.tolist(), strict=True)
    )
    actual = find_near_duplicate_vectors(
        embeddings_df, sample_rows=sample_rows, slice_rows=60
    )
    assert adjacency.sum() > 10_000
    assert_same_rows(
        actual,
        [
            (vec_id, degree, component_id, vec_id == component_id)
            for vec_id, degree, component_id in expected
        ],
    )


def test_probes_and_codes_prune_most_candidates():
    vectors = np.random.default_rng(0).normal(size=(4000, 64)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    quantiser = Quantiser.fit(vectors[:2000], 64)
    list_ids, codes, errors = quantiser.encode(vectors)
    in_list = list_ids == 0
    np.testing.assert_allclose(
        quantiser.distances(vectors[in_list], 0, codes[in_list]).diagonal(),
        errors[in_list],
        atol=1e-4,
    )
    assert quantiser.probes(vectors, list_ids, 0.2).mean() < 0.25
    assert (
        quantiser.distances(vectors, 0, codes[in_list]) <= 0.2 + errors[in_list]
    ).mean() < 0.01


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [INFINITY, 1.0],
    ] * 2
    rows = [
        *((100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)),
        *[
            (1, [1.0, 0.0], None),
            (2, [1.0, 0.0], None),
            (3, [1.0, 0.0], 2),
            (4, [1.0, 0.0, 0.0], 1),
        ],
        *[
            (5, [1.0, 0.0], 1),
            (5, [1.0, 0.0], 1),
            (None, [1e300, 1e298], 1),
            (6, [1e-300, -0.0], 1),
        ],
        *[
            (None, [0.0, 1.0], 1),
            (7, [0.0] * 999 + [1.0], 1),
            (8, [0.0] * 998 + [0.1, 1.0], 1),
        ],
    ]
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(100, 112), 1, 2, 3, 4, None)
    ]
    duplicates = [
        (5, 3, 5, True),
        (5, 3, 5, True),
        (None, 3, 5, False),
        (6, 3, 5, False),
    ]
    duplicates += [(7, 1, 7, True), (8, 1, 7, False)]
    assert_same_rows(
        find_near_duplicate_vectors(embeddings(spark, rows)), singletons + duplicates
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []


def test_sample_data_matches_reference(spark, sample_folder):
    assert_matches_definition(
        embedding_groups(spark, sample_folder), "embedding_groups", sample_folder
    )
