"""Subword segmentation lattices, with forward-backward sums computed in log space.

Every word is prefixed with a space, and pieces can only contain a space at the start. The lattice of a text is
therefore the concatenation of its word lattices, and each distinct word only needs to be processed once.

A word's lattice splits in the same way at every cut node (a position that no piece spans), since all paths pass
through it. The computation is vectorised across the sections between cut nodes, so scripts written without spaces
need no more iterations than short words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd

from monthwise.llm.arrays import concat_ranges, offsets_to_row_indices


class Vocabulary:
    """Distinct byte strings. Must include every single byte, so that any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self.pieces = list(pieces)

    def endings(self, data: np.ndarray) -> np.ndarray:
        """Return a matrix where `[n, i]` is the ID of the piece of `n + 1` bytes ending at `data[i]`, or -1."""
        transitions, node_to_piece = self._trie
        ends = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        rows = []
        while len(ends):
            matches = transitions.get_indexer(nodes << 8 | data[ends - len(rows)])
            is_match = (matches >= 0) & (ends >= len(rows))
            ends = ends[is_match]
            nodes = matches[is_match] + 1
            rows.append(np.full(len(data), -1, np.int32))
            rows[-1][ends] = node_to_piece[nodes]
        return np.stack(rows[:-1])

    @cached_property
    def _trie(self) -> tuple[pd.Index, np.ndarray]:
        """Trie of reversed pieces. The transition `node << 8 | byte` stored at index `i` leads to node `i + 1`."""
        transitions, node_to_piece = {}, {}
        for piece_id, piece in enumerate(self.pieces):
            node = 0
            for byte in reversed(piece):
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            node_to_piece[node] = piece_id
        return pd.Index(list(transitions)), np.array(
            [node_to_piece.get(node, -1) for node in range(len(transitions) + 1)]
        )


class Lattice:
    """Segmentation lattices for a batch of words. All sections are processed together, one byte position at a time."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        log_probs: np.ndarray,
        data: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        # A node is the position after a byte. Insert a line feed before each word's leading space to serve as its
        # start node, since no multi-byte piece contains one.
        padded_offsets = offsets + 2 * np.arange(len(offsets))
        padded = np.full(padded_offsets[-1], ord(" "), np.uint8)
        padded[padded_offsets[:-1]] = ord("\n")
        padded[concat_ranges(padded_offsets[:-1] + 2, np.diff(offsets))] = data
        self._pieces = vocabulary.endings(padded)
        self._log_probs = np.append(log_probs, -np.inf)

        cut_nodes = _find_cut_nodes(self._pieces)
        word_ids = offsets_to_row_indices(padded_offsets)[cut_nodes]
        in_word = word_ids[:-1] == word_ids[1:]
        self._firsts = cut_nodes[:-1][in_word]
        self._lasts = cut_nodes[1:][in_word]
        self._words = word_ids[1:][in_word]

        self._forward = np.zeros(len(padded))
        for nodes, _, _, path_log_probs in self._steps(backwards=False):
            self._forward[nodes] = np.logaddexp.reduce(path_log_probs)

    def log_likelihoods(self) -> np.ndarray:
        """Return the natural log of each word's probability, marginalised over all its segmentations."""
        return np.bincount(self._words, self._forward[self._lasts])

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece over all segmentations, weighted by `word_counts`."""
        counts = np.zeros(len(self._log_probs))
        node_flow = np.zeros(len(self._forward))
        node_flow[self._lasts] = word_counts[self._words]
        for nodes, sources, pieces, path_log_probs in self._steps(backwards=True):
            edge_flow = np.exp(path_log_probs - self._forward[nodes]) * node_flow[nodes]
            node_flow[sources] += edge_flow
            np.add.at(counts, pieces.ravel(), edge_flow.ravel())
        return counts[:-1]

    def _steps(self, backwards: bool) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the nodes at each depth and their incoming edges, with one row of edges per piece length.

        Each edge has a source node, a piece ID, and the log probability of the paths in its section that end with it.
        Node 0, whose forward value stays zero, is the shared start node of every section.
        """
        section_sizes = self._lasts - self._firsts
        sorted_starts = self._firsts[np.argsort(-section_sizes, kind="stable")]
        active_counts = np.cumsum(np.bincount(section_sizes)[::-1])[::-1]
        piece_lengths = np.arange(1, len(self._pieces) + 1)[:, None]
        for depth in range(1, len(active_counts))[:: -1 if backwards else 1]:
            nodes = sorted_starts[: active_counts[depth]] + depth
            sources = nodes - piece_lengths[:depth]
            pieces = self._pieces[:depth].take(nodes, axis=1)
            sources[depth - 1 :] = 0
            yield nodes, sources, pieces, self._forward[sources] + self._log_probs.take(
                pieces
            )


def _find_cut_nodes(endings: np.ndarray) -> np.ndarray:
    """Return the nodes that no piece spans."""
    nodes = np.arange(endings.shape[1])
    max_lengths = len(endings) - (endings[::-1] >= 0).argmax(axis=0)
    earliest_source = np.minimum.accumulate((nodes - max_lengths)[::-1])[::-1]
    return nodes[np.append(earliest_source[1:] >= nodes[:-1], True)]
