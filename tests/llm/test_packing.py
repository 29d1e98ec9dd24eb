"""Tests that sequence packing includes each token exactly once, minimises unused space and groups similar documents."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from monthwise.llm.arrays import lengths_to_offsets
from monthwise.llm.bm25 import CorpusStatistics, ShardIndex
from monthwise.llm.packing import (
    _iter_by_descending_score,
    pack_documents,
    build_training_sequences,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, random_text


def test_index_scores_match_bm25_formula():
    rng = np.random.default_rng(1)
    docs = [(rng.zipf(1.3, rng.integers(1, 60)) % 500).tolist() for _ in range(80)]
    doc_freq = Counter(term for doc in docs for term in set(doc))
    avg_doc_length = sum(map(len, docs)) / 80
    corpus_stats = CorpusStatistics(
        80, avg_doc_length, np.array([doc_freq[term] for term in range(500)])
    )
    index = ShardIndex(
        np.concatenate(docs), lengths_to_offsets(list(map(len, docs))), corpus_stats
    )

    def score_term(term: int, doc: list[int]) -> float:
        idf = math.log(1 + (80 - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
        return (
            idf
            * doc.count(term)
            * 2.2
            / (doc.count(term) + 1.2 * (0.25 + 0.75 * len(doc) / avg_doc_length))
        )

    for query_index, query in enumerate(docs):
        expected = [sum(score_term(term, doc) for term in set(query)) for doc in docs]
        np.testing.assert_allclose(index.scores(query_index), expected, rtol=1e-5)


def test_packing_preserves_all_tokens_and_fills_sequences(spark, word_tokenizer):
    rows = [
        *((n, random_text(5 * n, seed=n)) for n in range(60)),
        *[(70, random_text(90, seed=70))] * 120,
        *edge_case_rows(),
    ]
    chunks = pack_documents(
        documents(spark, rows), word_tokenizer, end_id=1, window=256, shard_tokens=8000
    ).collect()

    tokenizer = Tokenizer.from_file(word_tokenizer)
    expected = Counter()
    actual = Counter()
    sequences = defaultdict(list)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    for chunk in chunks:
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        assert len(ids) == chunk.length > 0
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *token)
            for token in enumerate(ids, chunk.start)
        )
        sequences[chunk.sequence_id] += range(chunk.offset, chunk.offset + chunk.length)
    assert actual == expected
    assert all(
        sorted(offsets) == list(range(len(offsets))) and len(offsets) <= 256
        for offsets in sequences.values()
    )
    underfilled_per_shard = Counter(
        sequence_id >> 32
        for sequence_id, offsets in sequences.items()
        if len(offsets) < 256
    )
    assert max(underfilled_per_shard.values()) == 1
    assert len({chunk.sequence_id >> 32 for chunk in chunks if chunk.doc_id == 70}) > 2


def test_packs_documents_on_same_topic_together(spark, word_tokenizer):
    topics = [
        "apple pear plum cherry grape",
        "engine wheel brake clutch piston",
        "violin piano flute drum harp",
    ]
    rng = random.Random(3)
    rows = [(n, " ".join(rng.choices(topics[n % 3].split(), k=15))) for n in range(48)]
    chunks = pack_documents(documents(spark, rows), word_tokenizer, end_id=1, window=64)
    sequences = build_training_sequences(chunks).collect()
    assert len(sequences) == 12
    for sequence in sequences:
        assert len({doc_id % 3 for doc_id in sequence.doc_ids}) == 1
        assert sequence.lengths == [16] * 4
        assert np.frombuffer(sequence.ids, "<u4")[15::16].tolist() == [1] * 4


def test_breaks_ties_by_smallest_doc_id(spark, word_tokenizer):
    chunks = pack_documents(
        documents(spark, [(n, "same words") for n in (5, 3, 9, 1)]),
        word_tokenizer,
        end_id=1,
    )
    assert build_training_sequences(chunks).first().doc_ids == [1, 3, 5, 9]


def test_packing_is_independent_of_partitioning(spark, word_tokenizer):
    docs = documents(spark, [(n, random_text(60, seed=n)) for n in range(80)])
    inputs = docs, documents(spark, docs.select("doc_id", "text").collect()[::-1])
    assert_same_rows(
        *(
            pack_documents(df, word_tokenizer, 1, window=128, shard_tokens=2000)
            for df in inputs
        )
    )


def test_empty_input_returns_no_rows(spark, word_tokenizer):
    assert (
        pack_documents(documents(spark, []), word_tokenizer, end_id=1).collect() == []
    )


def test_candidates_are_stably_sorted_by_descending_score():
    scores = np.random.default_rng(1).integers(0, 40, 9000).astype(float)
    candidates = np.arange(1, 9000, 2)
    assert list(_iter_by_descending_score(candidates, scores)) == sorted(
        candidates, key=lambda doc: -scores[doc]
    )
    assert list(_iter_by_descending_score(candidates[:0], scores)) == []
