"""Partition a corpus into bounded-size groups so that all occurrences of a window are in the same group.

A window is a substring of `window_length` bytes. Its anchor (minimizer) is the substring, a third as long, with the
smallest hash, so identical windows have identical anchors. Adjacent windows usually share an anchor, and each such run
is stored once as a fragment. Only fragments with a unique anchor are pruned, since they cannot contain a duplicate.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.arrays import (
    run_start_mask,
    chunks,
    flatten,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    offsets_to_row_indices,
    unpack_binary,
)
from monthwise.llm.tasks import Batches, map_batches
from monthwise.operators.lookups import join_skewed, semi_join, anti_join
from monthwise.operators.tables import spread
from monthwise.sources.scratch import Workspace

# Composite key that uniquely identifies and orders documents.
DOCUMENT_KEY = ["doc_key", "variant"]

_CHUNK_BYTES = 1 << 15
_OUTPUT_BYTES = 1 << 20
_SPLIT_FANOUT = 4
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def compute_anchors(texts: DataFrame, window_length: int) -> DataFrame:
    """Return one row per fragment with its document key, `anchor` hash and packed location `place`.

    `place` packs the first window's start (from bit 32), the number of windows (from bit 16) and the anchor's
    offset in the first window.
    """

    def scan_batch(batch: pa.RecordBatch) -> Batches:
        data, offsets = unpack_binary(batch["text"])
        # Scan long texts in overlapping chunks so that the arrays fit in the CPU cache.
        window_counts = np.maximum(np.diff(offsets) - window_length + 1, 0)
        chunk_counts = -(-window_counts // _CHUNK_BYTES)
        rows = offsets_to_row_indices(lengths_to_offsets(chunk_counts))
        starts = concat_ranges(0, chunk_counts) * _CHUNK_BYTES
        sizes = (
            np.minimum(window_counts[rows] - starts, _CHUNK_BYTES) + window_length - 1
        )
        keys = [batch[name].to_numpy() for name in DOCUMENT_KEY]
        for chunk_group in chunks(sizes, _CHUNK_BYTES):
            data_starts = offsets[rows[chunk_group]] + starts[chunk_group]
            buffer = np.concatenate(
                [
                    data[start:end]
                    for start, end in zip(
                        data_starts, data_starts + sizes[chunk_group], strict=True
                    )
                ]
            )
            chunk_ids, hashes, locations = _scan_chunks(
                buffer, lengths_to_offsets(sizes[chunk_group]), window_length
            )
            yield [
                *(key[rows[chunk_group][chunk_ids]] for key in keys),
                hashes,
                locations + (starts[chunk_group][chunk_ids] << 32),
            ]

    schema = "doc_key long, variant int, anchor long, place long"
    return map_batches(spread(texts.select(*DOCUMENT_KEY, "text")), scan_batch, schema)


def filter_shared_anchors(anchors: DataFrame, workspace: Workspace) -> DataFrame:
    """Collect the `places` of fragments with a repeated anchor, per document. Documents with none are omitted."""
    shared_anchors = workspace.store(
        anchors.groupBy("anchor").count().where("count > 1")
    )
    candidates = join_skewed(
        anchors,
        shared_anchors.select("anchor"),
        ["anchor"],
        "left_semi",
        counts=shared_anchors,
    )
    return candidates.groupBy(*DOCUMENT_KEY).agg(F.collect_set("place").alias("places"))


def unpack_window_runs(candidates: DataFrame) -> DataFrame:
    """Unpack each location in `places` into its `start` offset and number of `windows`."""
    locations = candidates.select(*DOCUMENT_KEY, F.explode("places").alias("place"))
    return locations.selectExpr(
        *DOCUMENT_KEY,
        "shiftright(place, 32) AS start",
        "shiftright(place, 16) & 65535 AS windows",
    )


def group_fragments(
    texts: DataFrame,
    candidates: DataFrame,
    window_length: int,
    max_group_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the first occurrence of each distinct fragment: document key, `start`, `content` and group `key`.

    Hot keys with more than `max_group_size` fragments, such as boilerplate lines, are repeatedly split on the bytes
    around the anchor. In the worst case, splitting stops at a single window per group.
    """
    anchor_length = _anchor_length(window_length)
    key = F.xxhash64(F.substr("content", F.col("lead") + 1, F.lit(anchor_length)))
    fragments = _extract_fragments(
        texts.join(candidates, DOCUMENT_KEY), window_length
    ).withColumn("key", key)
    completed_dfs = []
    band_width = window_length - anchor_length + 1
    while True:
        fragments = workspace.store(_deduplicate_fragments(fragments))
        hot_keys = workspace.store(
            fragments.groupBy("key").count().where(F.col("count") > max_group_size)
        )
        if band_width == 1 or hot_keys.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, fragments).drop("lead")
        completed_dfs.append(anti_join(fragments, hot_keys, ["key"]))
        band_width = -(-band_width // _SPLIT_FANOUT)
        fragments = _split_into_bands(
            semi_join(fragments, hot_keys, ["key"]), window_length, band_width
        )


def _anchor_length(window_length: int) -> int:
    """Return the largest power of two not exceeding a third of the window length, with a minimum of 8."""
    return max(8, 1 << ((window_length // 3).bit_length() - 1))


def _scan_chunks(
    data: np.ndarray, offsets: np.ndarray, window_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk index, anchor hash and packed location of each fragment."""
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=1) * np.uint64(
        _HASH_MULTIPLIER
    )
    hashed_length = 8
    while hashed_length < _anchor_length(window_length):
        hashes ^= hashes >> 29
        hashes = (
            hashes[:-hashed_length] * np.uint64(_HASH_MULTIPLIER)
            + hashes[hashed_length:]
        )
        hashed_length *= 2

    # Pack the position into the low bits so the sliding minimum also gives the argmin (leftmost on ties).
    minima = hashes & ~np.uint64(0xFFFFF) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    n_candidates = window_length - hashed_length + 1
    while span < n_candidates:
        step = min(span, n_candidates - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step

    is_start = run_start_mask(minima)
    is_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    chunk_ids = np.searchsorted(offsets, starts, "right") - 1
    window_counts = (
        np.minimum(
            np.append(starts[1:], len(minima)),
            offsets[chunk_ids + 1] - window_length + 1,
        )
        - starts
    )
    starts, chunk_ids, window_counts = (
        values[window_counts > 0] for values in (starts, chunk_ids, window_counts)
    )
    anchor_positions = (minima[starts] & 0xFFFFF).view(np.int64)
    locations = (
        (starts - offsets[chunk_ids]) << 32
        | window_counts << 16
        | anchor_positions - starts
    )
    return chunk_ids, hashes[anchor_positions].view(np.int64), locations


def _extract_fragments(texts: DataFrame, window_length: int) -> DataFrame:
    def extract_batch(batch: pa.RecordBatch) -> Batches:
        data, offsets = unpack_binary(batch["text"])
        locations, location_offsets = flatten(batch["places"])
        rows = offsets_to_row_indices(location_offsets)
        starts = locations >> 32
        sizes = (locations >> 16 & 0xFFFF) + window_length - 1
        for chunk in chunks(sizes, _OUTPUT_BYTES):
            content = pack_binary(
                data[concat_ranges(offsets[rows[chunk]] + starts[chunk], sizes[chunk])],
                lengths_to_offsets(sizes[chunk]),
            )
            yield [
                *batch.select(DOCUMENT_KEY).take(rows[chunk]).columns,
                starts[chunk],
                locations[chunk] & 0xFFFF,
                content,
            ]

    schema = "doc_key long, variant int, start int, lead int, content binary"
    return map_batches(
        texts.select(*DOCUMENT_KEY, "text", "places"), extract_batch, schema
    )


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    earliest = F.min(F.struct(*DOCUMENT_KEY, "start")).alias("earliest")
    return (
        fragments.groupBy("key", "lead", "content")
        .agg(earliest)
        .select("earliest.*", "lead", "content", "key")
    )


def _split_into_bands(
    fragments: DataFrame, window_length: int, band_width: int
) -> DataFrame:
    """Split fragments into bands of windows with similar anchor offsets.

    Windows in a band share all but `band_width - 1` bytes, and the shared bytes are hashed into the new key.
    """
    last_anchor_offset = f"lead - (length(content) - {window_length})"
    banded = fragments.selectExpr(
        "*",
        f"explode(sequence(({last_anchor_offset}) div {band_width}, lead div {band_width})) AS band",
    )
    with_bounds = banded.selectExpr(
        "*",
        f"int(least(band * {band_width} + {band_width - 1}, lead)) AS high",
        f"int(greatest(band * {band_width}, {last_anchor_offset})) AS low",
    )
    return with_bounds.selectExpr(
        *DOCUMENT_KEY,
        "start + lead - high AS start",
        "high AS lead",
        f"substr(content, lead - high + 1, high - low + {window_length}) AS content",
        f"xxhash64(key, band, substr(content, lead - band * {band_width} + 1, {window_length - band_width + 1})) AS key",
    )
