"""A BM25 inverted index over one shard of documents, using token ids as terms."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from monthwise.llm.arrays import (
    unique_counts,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)

BM25_K1 = 1.2
BM25_B = 0.75

# Terms in at least one in this many documents get a dense weight row, which is faster to sum than a posting list.
_DENSE_THRESHOLD = 16


class CorpusStatistics(NamedTuple):
    """Corpus-wide statistics that keep BM25 scores consistent across shards."""

    n_docs: int
    mean_length: float
    doc_frequency: np.ndarray

    def idf(self, terms: np.ndarray) -> np.ndarray:
        doc_frequency = self.doc_frequency[terms]
        return np.log1p((self.n_docs - doc_frequency + 0.5) / (doc_frequency + 0.5))


def term_counts(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (document, term, count) arrays for the distinct document-term pairs, sorted by document and term."""
    pairs, counts = unique_counts(offsets_to_row_indices(offsets) << 32 | ids)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


class ShardIndex:
    """An inverted index mapping each term to the shard's documents that contain it and its BM25 weight in each."""

    def __init__(
        self, ids: np.ndarray, offsets: np.ndarray, corpus_stats: CorpusStatistics
    ) -> None:
        self._n_docs = len(offsets) - 1
        docs, terms, counts = term_counts(ids, offsets)
        self._terms, self._term_offsets = terms, lengths_to_offsets(
            np.bincount(docs, minlength=self._n_docs)
        )

        length_norm = 1 - BM25_B + BM25_B * np.diff(offsets) / corpus_stats.mean_length
        weights = (
            corpus_stats.idf(terms)
            * counts
            * (BM25_K1 + 1)
            / (counts + BM25_K1 * length_norm[docs])
        )

        doc_frequency = np.bincount(terms)
        is_dense = doc_frequency * _DENSE_THRESHOLD >= self._n_docs
        self._row_of = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        self._rows = np.zeros((is_dense.sum(), self._n_docs), np.float32)
        dense_indices = np.flatnonzero(is_dense[terms])
        sparse_indices = np.flatnonzero(~is_dense[terms])
        self._rows[self._row_of[terms[dense_indices]], docs[dense_indices]] = weights[
            dense_indices
        ]

        sparse_indices = sparse_indices[
            np.argsort(terms[sparse_indices], kind="stable")
        ]
        self._list_docs = docs[sparse_indices]
        self._list_weights = weights[sparse_indices]
        self._list_lengths = np.where(is_dense, 0, doc_frequency)
        self._list_offsets = lengths_to_offsets(self._list_lengths)

    def scores(self, query_doc: int) -> np.ndarray:
        """Score every document in the shard, using all the terms of document `query_doc` as the query."""
        terms = self._terms[
            self._term_offsets[query_doc] : self._term_offsets[query_doc + 1]
        ]
        row_indices = self._row_of[terms]
        postings = concat_ranges(self._list_offsets[terms], self._list_lengths[terms])
        sparse_scores = np.bincount(
            self._list_docs[postings], self._list_weights[postings], self._n_docs
        )
        return sparse_scores + self._rows[row_indices[row_indices >= 0]].sum(axis=0)
