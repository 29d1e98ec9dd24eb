"""Build and merge Burrows-Wheeler transforms (BWTs) of string collections.

The merge refines an interleave of the transforms' rows, as in Holt and McMillan, "Merging of multi-string BWTs with
applications" (2014). It also computes common prefixes and skips resolved rows, as in Egidi and Manzini,
"Lightweight BWT and LCP merging via the Gap algorithm" (2017). A collection is a single array of symbols in which
each string is terminated by `END_SYMBOL`, a sentinel that never matches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from monthwise.llm.arrays import run_start_mask

END_SYMBOL = 0


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol and start position of each suffix of a collection, in sorted suffix order."""

    symbols: np.ndarray
    positions: np.ndarray


class Intervals(NamedTuple):
    """Rows of the concatenated transforms in merged order, with a mask marking the start of each common-prefix run."""

    rows: np.ndarray
    opens: np.ndarray


def transform(text: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of a shard of under two million symbols, sorting suffixes by generalised prefix doubling."""
    is_end = text == END_SYMBOL
    rank = np.where(is_end, np.cumsum(is_end), is_end.sum() + text).astype(np.uint64)
    bits = max(int(rank.max()), len(text)).bit_length()
    # Each 64-bit sort key packs the position and as many consecutive prefix ranks as will fit.
    ranks_per_key, prefix_length = 64 // bits - 1, 1
    if ranks_per_key < 2:
        raise ValueError(f"a shard of {len(text)} symbols is too large")
    while True:
        keys = rank << bits
        for shift in range(prefix_length, ranks_per_key * prefix_length, prefix_length):
            keys[:-shift] |= rank[shift:]
            keys <<= bits
        keys |= np.arange(len(text), dtype=np.uint64)
        keys.sort()
        positions = (keys & ((1 << bits) - 1)).view(np.int64)
        is_run_start = run_start_mask(keys >> bits)
        if is_run_start.all():
            return BurrowsWheelerTransform(text[positions - 1], positions)
        rank[positions] = np.cumsum(is_run_start, dtype=np.uint64)
        prefix_length *= ranks_per_key


def merge(
    transforms: Sequence[np.ndarray], seed_mask: np.ndarray
) -> Iterator[Intervals]:
    """Iteratively refine the interleave. Pass `n` yields the runs of suffixes sharing a prefix of length >= `n`.

    Reads only the transforms and never compares suffixes directly. Each pass stable-sorts the rows by preceding
    symbol, which extends both the suffixes and their sorted prefixes by one symbol. Rows in singleton runs are
    resolved and excluded from later passes.

    Common prefixes are therefore extended backwards from their last symbol, starting only from rows in `seed_mask`.
    """
    last_column = np.concatenate(transforms)
    first_column, lf_mapping = _compute_lf_mapping(transforms)
    rows = np.flatnonzero(seed_mask)
    symbols = first_column.take(rows)
    run_ids = np.zeros(len(rows), np.int32)
    while True:
        order = np.argsort(symbols, kind="stable")[
            np.count_nonzero(symbols == END_SYMBOL) :
        ]
        is_run_start = run_start_mask(symbols.take(order)) | run_start_mask(
            run_ids.take(order)
        )
        unresolved = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        rows = rows.take(order.take(unresolved))
        is_run_start = is_run_start.take(unresolved)
        yield Intervals(rows, is_run_start)
        rows, symbols, run_ids = (
            lf_mapping.take(rows),
            last_column.take(rows),
            np.cumsum(is_run_start, dtype=np.int32),
        )


def _compute_lf_mapping(
    transforms: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's first symbol and its LF mapping (the row of the suffix that starts one symbol earlier)."""
    first_columns, lf_mappings, offset = [], [], 0
    for symbols in transforms:
        order = np.argsort(symbols, kind="stable")
        first_columns.append(symbols[order])
        lf_mappings.append(np.empty(len(symbols), np.intp))
        lf_mappings[-1][order] = np.arange(offset, offset + len(symbols))
        offset += len(symbols)
    return np.concatenate(first_columns), np.concatenate(lf_mappings)
