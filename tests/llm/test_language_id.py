"""Tests for language identification on held-out texts and rejection of texts with an unknown language or no letters."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from monthwise.llm import centroids
from monthwise.llm.language_id import (
    drop_rejected,
    fit_language_model,
    identify_languages,
)
from monthwise.llm.queries import document_languages
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, random_text, table

# Synthetic languages. The first uses two scripts, so a single centroid cannot represent it.
ALPHABETS = [("twin", "abcdef"), ("twin", "абвгде"), ("solo", "uvwxyz")]


def labelled_texts(spark, rows):
    return table(spark, {"lang": pa.string(), "text": pa.string()}, rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, random_text(10 + 3 * n, n, letters))
        for lang, letters in ALPHABETS
        for n in range(80)
    ]
    invalid_rows = [(None, random_text(50, 1, "αβγδ")), ("void", None), ("void", "123")]
    return fit_language_model(
        labelled_texts(spark, [*rows, *[rows[0]] * 100, *invalid_rows]),
        sample_per_language=120,
    )


def test_held_out_accuracy_and_rejection_rate(spark, sample_folder, sample_docs):
    results = {
        row.doc_id: row for row in document_languages(spark, sample_folder).collect()
    }
    assert all(
        row.held_out == (crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in results.items()
    )
    assert len(results) == len(sample_docs) and all(
        0 <= row.score <= 1 for row in results.values()
    )
    held_out = [
        (results[doc["doc_id"]], doc["lang"])
        for doc in sample_docs
        if results[doc["doc_id"]].held_out
    ]
    assert sum(row.lang_pred == lang for row, lang in held_out) >= 0.98 * len(held_out)
    assert sum(row.rejected for row, _ in held_out) <= 0.04 * len(held_out)


def test_identifies_known_scripts_and_rejects_unknown_script(spark, model):
    texts = [
        *(random_text(100, 999, letters).upper() for _, letters in ALPHABETS),
        random_text(100, 999, "αβγδεζ"),
    ]
    docs = documents(spark, enumerate(texts))
    *known, unknown = sorted(identify_languages(docs, model).collect())
    assert [row.lang_pred for row in known] == [lang for lang, _ in ALPHABETS]
    assert all(row.score > 0.72 and not row.rejected for row in known)
    assert unknown.rejected and unknown.lang_pred in ("twin", "solo")
    assert_same_rows(drop_rejected(docs, model), docs.where("doc_id < 3"))


def test_prediction_uses_full_text(spark, model):
    text = random_text(2000, 1, "uvwxyz") + " " + random_text(60_000, 2, "abcdef")
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "twin"
    )


def test_ngram_profile_is_independent_of_chunk_size(monkeypatch):
    text = random_text(300, seed=1).encode()
    expected = centroids.profile(text)
    monkeypatch.setattr(centroids, "STRETCH_CHARACTERS", 7)
    np.testing.assert_equal(centroids.profile(text), expected)


def test_classifies_every_edge_case_row(spark, model):
    results = identify_languages(documents(spark, edge_case_rows()), model).collect()
    assert len(results) == len(edge_case_rows())
    for row in results:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ("twin", "solo") and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    assert identify_languages(documents(spark, []), model).collect() == []


def test_breaks_ties_by_language_name(spark):
    tied_model = fit_language_model(
        labelled_texts(spark, [("b", "same text"), ("a", "same text")])
    )
    assert (
        identify_languages(documents(spark, [(1, "same")]), tied_model)
        .first()
        .lang_pred
        == "a"
    )


def test_untrained_model_rejects_only_texts_without_letters(spark):
    predictions = identify_languages(
        documents(spark, [(1, "word"), (2, "42")]),
        fit_language_model(labelled_texts(spark, [])),
    )
    assert_same_rows(
        predictions.select("doc_id", "lang_pred", "rejected"),
        [(1, "und", False), (2, "und", True)],
    )
