"""Build each text's shingle set, ordered by corpus-wide shingle frequency.

Most shingles occur in only one text. They sort first and can never match, so a set is represented by just its size
and its shared shingles. To find those, each block of texts shuffles its distinct shingles, packed into four bytes
each, to counting buckets, which return the counts greater than one. A block sends each shingle only once,
regardless of its frequency.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.arrays import (
    run_start_mask,
    chunks,
    unique_counts,
    to_list_array,
    to_python_list,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    splitmix64_mix,
    unpack_binary,
)
from monthwise.llm.tasks import Batches, map_cogroups, map_groups, map_partitions
from monthwise.llm.words import split_words
from monthwise.schemas import to_ddl
from monthwise.sources.scratch import Workspace

BLOCK_BYTES = 2 << 20
# About half a million shingles.
TEXT_BYTES_PER_BUCKET = 3 << 20
# Each block sends a row to every bucket, so past this count buckets grow in size instead, up to what a task can hold.
TARGET_BUCKETS = 128
MAX_TEXT_BYTES_PER_BUCKET = 24 << 20

# A shingle's token packs its frequency bin (eight bins per doubling) above this many hash bits.
_HASH_BITS = 55
_TEXT_METADATA_FIELDS = {"digest": "binary", "first_id": "bigint", "copies": "bigint"}


def assign_blocks(texts: DataFrame) -> DataFrame:
    """Assign each distinct text to a size-bounded `block`, and add its `node` id and `n_bytes`."""

    def assign_block_ids(batches) -> Batches:
        block_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.diff(unpack_binary(batch["text"])[1])
            for rows in chunks(sizes, BLOCK_BYTES):
                block_id += 1
                yield [
                    *batch[rows].columns,
                    sizes[rows],
                    np.full(len(sizes[rows]), block_id),
                ]

    schema = f"{to_ddl(_TEXT_METADATA_FIELDS)}, text binary, n_bytes long, block long"
    blocks = map_partitions(
        texts.select(*_TEXT_METADATA_FIELDS, "text"), assign_block_ids, schema
    )
    return blocks.withColumn("node", F.monotonically_increasing_id())


def build_ordered_sets(
    texts: DataFrame, shingle_size: int, workspace: Workspace
) -> DataFrame:
    """Replace each text in materialised `assign_blocks` output with its set `size` and `shared` tokens, rarest first."""
    n_buckets = bucket_count(texts.agg(F.sum("n_bytes")).first()[0] or 0)

    def to_counter_keys(hashes: np.ndarray) -> np.ndarray:
        # Key collisions overestimate a shingle's frequency equally for every text, so no matches are lost.
        return (
            (hashes >> 32) * np.uint64(n_buckets) >> 32 << 32 | hashes & 0xFFFFFFFF
        ).view(np.int64)

    def iter_block_keys(batches):
        for batch in batches:
            block_offsets = run_offsets(batch["block"].to_numpy())
            for start, stop in zip(block_offsets[:-1], block_offsets[1:], strict=True):
                yield batch["block"][start].as_py(), to_counter_keys(
                    hash_shingles(batch["text"][start:stop], shingle_size)[0]
                )

    def count_block_shingles(batches) -> Batches:
        for block_id, group in groupby(iter_block_keys(batches), itemgetter(0)):
            counter_keys, counts = unique_counts(
                np.concatenate([keys for _, keys in group])
            )
            bucket_offsets = run_offsets(counter_keys >> 32)
            packed = (
                pack_binary(values.astype(np.uint32), bucket_offsets)
                for values in (counter_keys, counts)
            )
            yield [
                counter_keys[bucket_offsets[:-1]] >> 32,
                np.full(len(bucket_offsets) - 1, block_id),
                *packed,
            ]

    def sort_shared_tokens(
        block: pa.RecordBatch, shared_counts: pa.RecordBatch
    ) -> Batches:
        hashes, offsets = hash_shingles(block["text"], shingle_size)
        slots, slot_offsets = unpack_binary(shared_counts["slots"], np.uint32)
        shared_keys = (
            shared_counts["bucket"].to_numpy()[offsets_to_row_indices(slot_offsets)]
            << 32
            | slots
        )
        match_indices = (
            pc.index_in(to_counter_keys(hashes), pa.array(shared_keys))
            .fill_null(-1)
            .to_numpy()
        )
        shared_indices = np.flatnonzero(match_indices >= 0)
        frequency = unpack_binary(shared_counts["counts"], np.uint32)[0][
            match_indices[shared_indices]
        ]
        frequency_bin = np.minimum(8 * np.log2(frequency), 255).astype(np.int64)
        tokens = frequency_bin << _HASH_BITS | (
            hashes[shared_indices] >> (64 - _HASH_BITS)
        ).view(np.int64)
        shared_offsets = np.searchsorted(shared_indices, offsets)
        tokens = tokens[np.lexsort((tokens, offsets_to_row_indices(shared_offsets)))]
        yield [
            *block.select(["node", *_TEXT_METADATA_FIELDS]).columns,
            np.diff(offsets),
            to_list_array(tokens, shared_offsets),
        ]

    counts_schema = "bucket long, block long, slots binary, counts binary"
    partial_counts = map_partitions(
        texts.select("block", "text"), count_block_shingles, counts_schema
    )
    shared_counts = workspace.store(
        map_groups(partial_counts, ["bucket"], _aggregate_bucket_counts, counts_schema)
    )
    schema = (
        f"node long, {to_ddl(_TEXT_METADATA_FIELDS)}, size long, shared array<long>"
    )
    return map_cogroups(texts, shared_counts, ["block"], sort_shared_tokens, schema)


def bucket_count(text_bytes: int) -> int:
    """Return the number of shingle-counting buckets for a corpus of `text_bytes` bytes."""
    return (
        min(
            text_bytes // TEXT_BYTES_PER_BUCKET,
            max(TARGET_BUCKETS, text_bytes // MAX_TEXT_BYTES_PER_BUCKET),
        )
        + 1
    )


def hash_shingles(
    texts: pa.BinaryArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles, and the per-text offsets.

    A non-empty text with fewer than `shingle_size` words produces a single shingle of all its words.
    """
    vocabulary, word_ids, word_offsets = split_words(texts)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_list(vocabulary)),
        np.uint64,
        len(vocabulary),
    )
    n_words = np.diff(word_offsets)
    # Zero-pad each text so that short texts still fill a shingle.
    starts = word_offsets + shingle_size * np.arange(len(word_offsets))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = word_hashes[word_ids]
    hashes = padded
    for shift in range(1, shingle_size):
        hashes = splitmix64_mix(hashes[:-1]) + padded[shift:]

    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    hashes = hashes[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = run_start_mask(hashes)
    is_first[offsets[:-1][counts > 0]] = True
    unique_indices = np.flatnonzero(is_first)
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)


def _aggregate_bucket_counts(questions: pa.RecordBatch) -> Batches:
    """Sum one bucket's partial counts and yield, for each block's slots, the totals greater than one."""
    slots, offsets = unpack_binary(questions["slots"], np.uint32)
    totals = _sum_counts_by_slot(
        slots, unpack_binary(questions["counts"], np.uint32)[0]
    )
    shared_indices = np.flatnonzero(totals > 1)
    row_indices = offsets_to_row_indices(offsets)[shared_indices]
    runs = run_offsets(row_indices)
    keys = questions.select(["bucket", "block"]).take(row_indices[runs[:-1]])
    yield [
        *keys.columns,
        pack_binary(slots[shared_indices], runs),
        pack_binary(totals[shared_indices], runs),
    ]


def _sum_counts_by_slot(slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the total count of each entry's slot. Sorting uses less memory than a hash table of all slots."""
    entries = np.column_stack([np.arange(len(slots), dtype=np.uint32), slots]).astype(
        "<u4", copy=False
    )
    entries.reshape(-1).view("<u8").sort()
    is_first = run_start_mask(entries[:, 1])
    indices, duplicate_slots = entries[~(is_first & np.roll(is_first, -1))].T
    runs = run_offsets(duplicate_slots)
    totals = counts.copy()
    sums = np.minimum(
        np.diff(lengths_to_offsets(counts[indices].astype(np.int64))[runs]),
        np.iinfo(np.uint32).max,
    )
    totals[indices] = np.repeat(sums, np.diff(runs))
    return totals
