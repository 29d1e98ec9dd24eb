"""Tests that token ids and token counts match the `tokenizers` library."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from monthwise.llm.token_counts import (
    compute_context_limit_totals,
    compute_length_histogram,
    compute_length_quantiles,
)
from monthwise.llm.tokens import TextEncoder, resolve_tokenizer_path
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_binary,
    edge_case_text_strategy,
    documents,
    edge_case_rows,
    table,
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_tokenizers_library(name):
    encoder = TextEncoder(resolve_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))

    @given(st.lists(edge_case_text_strategy, min_size=1, max_size=6))
    @example(EDGE_CASE_TEXTS)
    @example(EDGE_CASE_TEXTS[7:])
    @example([""])
    @settings(deadline=None, max_examples=300, database=None)
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(as_binary(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_ids_match()


def test_histogram_counts_every_edge_case_row(spark, word_tokenizer):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    rows = edge_case_rows()
    lengths = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for _, text in rows
    ]
    expected = [(length, lengths.count(length)) for length in set(lengths)]
    assert_same_rows(
        compute_length_histogram(documents(spark, rows), word_tokenizer), expected
    )


def test_computes_context_limit_totals_and_quantiles(spark):
    histogram = [(0, 2), (3, 1), (3, 2), (16_383, 1), (16_384, 3), (40_000, 1)]
    lengths = np.repeat(*zip(*histogram, strict=True))
    totals = compute_context_limit_totals(
        table(spark, {"n_tokens": pa.int64(), "n_docs": pa.int64()}, histogram)
    )
    limits = np.arange(40_001)[:, None]
    expected = [
        limits[:, 0],
        (lengths == limits).sum(axis=1),
        (lengths > limits).sum(axis=1),
        (lengths <= limits).mean(axis=1),
        np.minimum(lengths, limits).sum(axis=1),
        np.full(len(limits), 10),
        np.full(len(limits), lengths.sum()),
    ]
    np.testing.assert_allclose(
        np.array(sorted(rows_of(totals))).T, expected, rtol=1e-12
    )
    quantiles = [
        (0.0, 0),
        (0.2, 0),
        (0.3, 3),
        (0.5, 3),
        (0.51, 16_383),
        (0.9, 16_384),
        (1.0, 40_000),
    ]
    assert_same_rows(
        compute_length_quantiles(totals, [probability for probability, _ in quantiles]),
        quantiles,
    )


def test_empty_input_returns_no_totals(spark, word_tokenizer):
    assert (
        compute_context_limit_totals(
            compute_length_histogram(documents(spark, []), word_tokenizer)
        ).collect()
        == []
    )
