"""Backtracking byte-pair encoding (BPE), which avoids applying merges to the full text.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible: encoding the
pair's concatenated text yields the same two tokens. This sequence is unique, so the search can greedily take the
longest token compatible with the previous one and backtrack when there is none. The tokens chosen so far are the
unique encoding of that prefix, so a position that failed once always fails, and the search takes linear time.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf

import ahocorasick

_MAX_CACHED_PAIRS = 1 << 18


class BacktrackingEncoder:
    """A tokenizer equivalent to standard BPE, which merges the highest-scoring pair first and the leftmost on ties."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        # Exclude unreachable tokens, which merging does not produce even from their own text.
        tokens = {token for token in scores if len(self.merge(token)) == 1}
        # A single character is always a valid token, even if it is out of vocabulary.
        self._prefixes = {
            token: tuple(
                token[:size]
                for size in range(len(token), 0, -1)
                if size == 1 or token[:size] in tokens
            )
            for token in tokens
        }
        # Index reversed tokens so that match end positions correspond to start positions in the original text.
        self._automaton = ahocorasick.Automaton()
        for token, prefixes in self._prefixes.items():
            self._automaton.add_word(token[::-1], prefixes)
        self._automaton.make_automaton()
        self._are_compatible = lru_cache(_MAX_CACHED_PAIRS)(self._merge_keeps_apart)

    def split(self, text: str) -> list[str]:
        """Tokenize `text` using backtracking search."""
        matches = self._matches(text)
        are_compatible = self._are_compatible
        failed_bitset = bytearray(len(text) // 8 + 1)
        tokens, position = [], 0
        while position < len(text):
            for token in matches[position]:
                end = position + len(token)
                if not failed_bitset[end >> 3] >> (end & 7) & 1 and (
                    not tokens or are_compatible(tokens[-1], token)
                ):
                    tokens.append(token)
                    position = end
                    break
            else:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                position -= len(tokens.pop())
        return tokens

    def merge(self, text: str) -> list[str]:
        """Tokenize a short text by applying the BPE merges directly."""
        tokens, get_score = list(text), self._scores.get
        while len(tokens) > 1:
            scores = [get_score(left + right, -inf) for left, right in pairwise(tokens)]
            best_score = max(scores)
            if best_score == -inf:
                break
            merge_index = scores.index(best_score)
            tokens[merge_index] += tokens.pop(merge_index + 1)
        return tokens

    def _merge_keeps_apart(self, left: str, right: str) -> bool:
        return self.merge(left + right) == [left, right]

    def _matches(self, text: str) -> list:
        """Return the candidate tokens starting at each position: the longest match and its prefixes."""
        reversed_text = text[::-1]
        matches, previous_end = list(reversed_text), -1
        for end, prefixes in self._automaton.iter(reversed_text):
            if end != previous_end:
                matches[end], previous_end = prefixes, end
        return matches[::-1]
