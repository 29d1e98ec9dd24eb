"""Character n-gram vectorisation and nearest-centroid classification."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, reduce
from typing import NamedTuple

import numpy as np

from monthwise.llm.arrays import unique_counts

MAX_NGRAM_LENGTH = 4
NUM_FEATURES = 1 << 16
KMEANS_ITERATIONS = 5
# Count n-grams in chunks of this many characters to bound memory use on long texts.
STRETCH_CHARACTERS = 1 << 18

_SPACE = 32
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class NgramProfile(NamedTuple):
    """A text's distinct hashed n-grams with their counts, and its number of letters."""

    features: np.ndarray
    counts: np.ndarray
    n_letters: int

    def weights(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2-normalised TF-IDF vector. Square-root TF dampens repetition and is invariant to text length."""
        weights = np.sqrt(self.counts, dtype=np.float32) * idf[self.features]
        return weights / np.linalg.norm(weights)


@dataclass(frozen=True)
class Centroids:
    """Unit-length centroids, one per column of `matrix`, and their language labels."""

    idf: np.ndarray
    matrix: np.ndarray
    languages: Sequence[str]

    def nearest(self, text: NgramProfile) -> tuple[str, float]:
        """Return the language and cosine similarity of the nearest centroid."""
        similarities = text.weights(self.idf) @ self.matrix.take(text.features, axis=0)
        best_index = int(similarities.argmax())
        return self.languages[best_index], min(float(similarities[best_index]), 1.0)


def profile(text: bytes) -> NgramProfile:
    """Count all n-grams in a text after lower-casing it and collapsing each run of non-letters to a single space."""
    characters = _build_letter_table().take(
        np.frombuffer(f" {text.decode(errors='replace')} ".encode("utf-32-le"), "<u4")
    )
    is_letter = characters != _SPACE
    characters = characters[is_letter | np.append(True, is_letter[:-1])]
    chunk_counts = [
        _count_ngrams(characters[start:])
        for start in range(0, len(characters), STRETCH_CHARACTERS)
    ]
    return NgramProfile(
        *reduce(_merge_counts, chunk_counts), int(np.count_nonzero(is_letter))
    )


def fit_spherical_kmeans(
    texts: Sequence[NgramProfile],
    idf: np.ndarray,
    n_clusters: int,
    min_cluster_size: int,
) -> np.ndarray:
    """Fit spherical k-means and return one centroid per row. Clusters smaller than `min_cluster_size` are dropped."""
    vectors = [(text.features, text.weights(idf)) for text in texts]
    assignments = np.arange(len(vectors)) % max(
        1, min(n_clusters, len(vectors) // min_cluster_size)
    )
    for _ in range(KMEANS_ITERATIONS):
        cluster_sizes = np.bincount(assignments)
        sums = np.zeros((len(cluster_sizes), NUM_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors, strict=True):
            sums[cluster, features] += weights
        sums = sums[cluster_sizes >= min(min_cluster_size, cluster_sizes.max())]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        assignments = np.array(
            [
                (centroids.take(features, axis=1) @ weights).argmax()
                for features, weights in vectors
            ]
        )
    return centroids


def _count_ngrams(characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices and counts of the n-grams that start in the first chunk."""
    characters = characters[: STRETCH_CHARACTERS + MAX_NGRAM_LENGTH]
    hashes = np.zeros(len(characters) + 1, np.uint32)
    ngrams = []
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = ((hashes ^ hashes >> 15)[:-1] + characters[shift:]) * _HASH_MULTIPLIER
        ngrams.append(hashes[:STRETCH_CHARACTERS] >> 16)
    features, counts = unique_counts(np.concatenate(ngrams))
    return features.astype(np.intp), counts


def _merge_counts(
    *counts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    totals = np.bincount(*map(np.concatenate, zip(*counts, strict=True)))
    return np.flatnonzero(totals), totals[totals > 0]


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lower case and everything else to a space."""
    letters = np.flatnonzero(
        np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
    )
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    table[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return table
