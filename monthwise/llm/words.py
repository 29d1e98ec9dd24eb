"""Vectorized word splitting for text batches, and a token ID cache for repeated pre-tokenization units."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from monthwise.llm.arrays import (
    to_python_list,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)

# A full cache uses about 130 MB per Python worker.
MAX_CACHED_UNITS = 1_000_000
MAX_CACHED_UNIT_BYTES = 48


class WordBatch(NamedTuple):
    """Dictionary-encoded words of a batch: `codes` index into `distinct`, and `offsets` delimit each text's words."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    offsets: np.ndarray


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def lower_case(data: np.ndarray) -> np.ndarray:
    """Return the bytes with ASCII letters lowercased."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def split_words(texts: pa.BinaryArray) -> WordBatch:
    """Lowercase ASCII letters and split each text on ASCII whitespace."""
    data, offsets = unpack_binary(texts)
    is_word_byte = ~is_space(data)
    is_boundary = np.diff(is_word_byte, prepend=False, append=False)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = is_word_byte[boundaries[:-1]]
    words = pack_binary(
        lower_case(data[is_word_byte]), lengths_to_offsets(np.diff(boundaries)[is_word])
    ).dictionary_encode()
    return WordBatch(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(boundaries[:-1][is_word], offsets),
    )


class UnitCache:
    """Caches token IDs per unit to avoid re-encoding repeated units. No token spans a unit boundary."""

    def __init__(self, encode_units: Callable[[list[bytes]], list[bytes]]) -> None:
        """`encode_units` must return each unit's token IDs as packed 32-bit integers."""
        self._encode_units = encode_units
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and per-text offsets. `split_mask` marks the unit boundaries between adjacent bytes."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        units = pack_binary(data, boundaries).dictionary_encode()
        encoded = pa.array(self._look_up(to_python_list(units.dictionary)), pa.binary())
        token_ids, unit_offsets = unpack_binary(encoded.take(units.indices), np.int32)
        return token_ids, unit_offsets[np.searchsorted(boundaries, offsets)]

    def _look_up(self, units: list[bytes]) -> list[bytes]:
        if len(self._known) > MAX_CACHED_UNITS:
            self._known.clear()
        encoded = list(map(self._known.get, units))
        miss_indices = [
            index for index, token_ids in enumerate(encoded) if token_ids is None
        ]
        uncached_units = [units[index] for index in miss_indices]
        for index, unit, token_ids in zip(
            miss_indices,
            uncached_units,
            self._encode_units(uncached_units),
            strict=True,
        ):
            encoded[index] = token_ids
            if len(unit) <= MAX_CACHED_UNIT_BYTES:
                self._known[unit] = token_ids
        return encoded
