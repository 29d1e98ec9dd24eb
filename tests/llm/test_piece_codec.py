"""Tests that encoding and decoding match the `sentencepiece` library."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from monthwise.llm.arrays import lengths_to_offsets
from monthwise.llm.backtracking import BacktrackingEncoder
from monthwise.llm.piece_codec import (
    PieceCodec,
    decode_documents,
    encode_documents,
    read_model,
    round_trip,
)
from monthwise.llm.queries import piece_round_trip
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_binary,
    edge_case_text_strategy,
    documents,
    edge_case_rows,
)


@pytest.fixture(scope="module")
def library(piece_model):
    return SentencePieceProcessor(model_file=piece_model)


@pytest.fixture(scope="module")
def codec(piece_model):
    return PieceCodec(read_model(piece_model))


@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 4), max_size=25
    ),
    st.text("abc"),
)
@settings(deadline=None, max_examples=500, database=None)
def test_backtracking_matches_bpe_merging_including_ties(scores, text):
    encoder = BacktrackingEncoder({"a": 0, **scores})
    assert encoder.split(text) == encoder.merge(text)


@given(texts=st.lists(edge_case_text_strategy, min_size=1, max_size=6))
@example(texts=EDGE_CASE_TEXTS)
@example(
    texts=[
        character * count for character in " a=-." for count in (*range(1, 70), 20_001)
    ]
)
@settings(deadline=None, max_examples=300, database=None)
def test_encode_matches_sentencepiece(codec, library, texts):
    ids, offsets = codec.encode(as_binary(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        library.encode(text or "") for text in texts
    ]


@given(
    rows=st.lists(
        st.lists(st.integers(0, 3) | st.integers(0, 270) | st.integers(0, 31_999)),
        min_size=1,
    )
)
@example(
    rows=[
        [1, 28705, 28705, 272, 2],
        [198, 1, 172],
        [198, 172],
        [35, 272],
        [0, 272],
        [1, 2],
        [],
    ]
)
@settings(deadline=None, max_examples=500, database=None)
def test_decode_matches_sentencepiece_for_arbitrary_ids(codec, library, rows):
    ids = np.array([piece_id for row in rows for piece_id in row], np.int32)
    assert codec.decode(ids, lengths_to_offsets(list(map(len, rows)))) == [
        library.decode(row) for row in rows
    ]


def test_round_trip_handles_edge_case_rows(spark, piece_model, library):
    rows = edge_case_rows()
    expected = [
        (doc_id, ids := library.encode(text or ""), library.decode(ids))
        for doc_id, text in rows
    ]
    assert_same_rows(
        decode_documents(
            encode_documents(documents(spark, rows), piece_model), piece_model
        ),
        expected,
    )
    assert_same_rows(round_trip(documents(spark, rows), piece_model), expected)
    assert (
        decode_documents(
            encode_documents(documents(spark, []), piece_model), piece_model
        ).collect()
        == []
    )


def test_sample_corpus_digests_match_sentencepiece(
    spark, sample_folder, sample_docs, library
):
    def build_expected_row(doc: dict) -> tuple:
        ids = library.encode(doc["text"])
        texts = ",".join(map(str, ids)), library.decode(ids)
        return (
            doc["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    assert_same_rows(
        piece_round_trip(spark, sample_folder), map(build_expected_row, sample_docs)
    )


def test_rejects_model_with_unsupported_normalizer(piece_model):
    model = read_model(piece_model)
    model.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="every space"):
        PieceCodec(model)
