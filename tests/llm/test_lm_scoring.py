"""Tests that lattice likelihoods match exhaustive segmentation and baseline scores match word counts."""

from __future__ import annotations

import math
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthwise.llm.lm_scoring import SubwordModel, score_documents
from monthwise.llm.piece_codec import read_model
from monthwise.llm.queries import read_table, subword_likelihood
from tests.compare import assert_same_rows
from tests.llm.corpus import as_binary, documents, edge_case_rows, random_text


@pytest.fixture(scope="module")
def prior(piece_model):
    return SubwordModel.from_file(piece_model)


@pytest.fixture(scope="module")
def segmentations(prior):
    piece_ids = {
        piece: piece_id for piece_id, piece in enumerate(prior.vocabulary.pieces)
    }

    def segment(text: bytes) -> list[list[int]]:
        prefix_sizes = [
            size for size in range(1, len(text) + 1) if text[:size] in piece_ids
        ]
        return (
            [
                [piece_ids[text[:size]], *rest]
                for size in prefix_sizes
                for rest in segment(text[size:])
            ]
            if text
            else [[]]
        )

    return segment


def test_lattice_sums_over_all_segmentations(prior, segmentations):
    words = ["a", "nations", "été", "🙂", "the,", "\0x"]
    occurrences = np.array([3, 1, 2, 1, 5, 1])
    ((_, lattice),) = prior.lattices(as_binary(words))
    expected_counts = np.zeros(len(prior.probs) - 1)
    for word, count, log_likelihood in zip(
        words, occurrences, lattice.log_likelihoods(), strict=True
    ):
        paths = segmentations(f" {word}".encode())
        probs = np.array([prior.probs[path].prod() for path in paths])
        assert log_likelihood == pytest.approx(math.log(probs.sum()))
        for path, posterior in zip(paths, probs / probs.sum(), strict=True):
            np.add.at(expected_counts, path, count * posterior)
    np.testing.assert_allclose(
        lattice.expected_counts(occurrences), expected_counts, atol=1e-12
    )
    assert prior.probs.sum() == pytest.approx(1)


def test_long_word_does_not_underflow(prior):
    ((_, lattice),) = prior.lattices(as_binary(["qz" * 10_000]))
    assert -1e6 < lattice.log_likelihoods()[0] < -1e4


@pytest.mark.parametrize("letters", ["日本語のテキスト", "abcdefghijklmnop", "=", "a-"])
def test_text_without_spaces_matches_naive_forward_algorithm(prior, letters):
    word = random_text(300, seed=7, letters=letters).replace(" ", "")
    text = f" {word}".encode()
    log_probs = dict(zip(prior.vocabulary.pieces, np.log(prior.probs), strict=False))
    forward = [0.0]
    max_piece_length = max(map(len, log_probs))
    for stop in range(1, len(text) + 1):
        starts = range(max(stop - max_piece_length, 0), stop)
        forward.append(
            np.logaddexp.reduce(
                [
                    forward[start] + log_probs.get(text[start:stop], -np.inf)
                    for start in starts
                ]
            )
        )

    ((_, lattice),) = prior.lattices(as_binary(["before", word, "after"]))
    assert lattice.log_likelihoods()[1] == pytest.approx(forward[-1], rel=1e-12)
    covered_bytes = lattice.expected_counts(np.array([0, 3, 0])) @ list(
        map(len, log_probs)
    )
    assert covered_bytes == pytest.approx(3 * len(text))


def test_loads_unigram_scores_as_log_probabilities(piece_model, tmp_path):
    model = read_model(piece_model)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    del model.pieces[:]
    for piece, score in (("\u2581ab", -1.0), ("cd", -3.0)):
        model.pieces.add(piece=piece, score=score)
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    loaded = SubwordModel.from_file(str(tmp_path / "unigram.model"))
    probs = dict(zip(loaded.vocabulary.pieces, loaded.probs, strict=False))
    assert probs[b" ab"] / probs[b"cd"] == pytest.approx(math.exp(2))


@pytest.mark.parametrize("common_words", [0, 20])
def test_edge_case_scores_match_reference(spark, prior, common_words):
    rows = [*((n, random_text(3 * n, n, "abC")) for n in range(30)), *edge_case_rows()]
    probs = dict(zip(prior.vocabulary.pieces, prior.probs, strict=False))

    def tokenize(text: str | None) -> list[bytes]:
        return [*(text or "").encode().lower().split(), b""]

    @cache
    def marginal(text: bytes) -> float:
        return (
            sum(
                probs.get(text[:size], 0) * marginal(text[size:])
                for size in range(1, len(text) + 1)
            )
            if text
            else 1
        )

    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and doc_id % 3 == 1

    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for token in tokenize(text)
    )
    total = counts.total()
    expected = [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens := tokenize(text)),
            sum(token in counts for token in tokens),
            total,
            math.fsum(
                math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                for token in tokens
            ),
            math.fsum(
                math.log10(marginal(b" " + token) if token else prior.probs[-1])
                for token in tokens
            ),
        )
        for doc_id, text in rows
    ]
    scores = score_documents(
        documents(spark, rows), prior, F.expr("doc_id % 3 = 1"), 0, common_words
    )
    assert_same_rows(scores, expected)


def test_fitting_improves_held_out_scores_without_leakage(spark, sample_folder, prior):
    docs = read_table(spark, sample_folder, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 5 = 1")
    fitted = subword_likelihood(spark, sample_folder)
    unfitted = score_documents(docs, prior, held_out, fitting_passes=0)
    fitted_score, unfitted_score = (
        scores.where("held_out").agg(F.sum("score")).first()[0]
        for scores in (fitted, unfitted)
    )
    assert 0 > fitted_score > 0.85 * unfitted_score
    assert_same_rows(
        fitted.where("NOT held_out"),
        score_documents(docs.where(~held_out), prior, held_out),
    )


def test_handles_empty_training_set_and_empty_input(spark, prior):
    row = score_documents(documents(spark, [(1, "a b")]), prior, F.lit(True)).first()
    assert row[:6] == (1, True, 3, 0, 0, 0.0) and -30 < row.score < 0
    assert score_documents(documents(spark, []), prior, F.lit(False)).collect() == []
