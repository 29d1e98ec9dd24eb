"""Exact substring deduplication using merged Burrows-Wheeler transforms.

`fragments` partitions candidate text into bundles so that all occurrences of a window share a bundle. Each task
splits its bundle into shards, transforms them and merges the results. Runs of merged suffixes with a common prefix
of at least the window length form the repeat intervals. The earliest window in each is its first occurrence.

Tasks emit first occurrences rather than duplicates, so a passage with a million copies costs them no more than one
with two. Hashes are only used to route text; duplicates are compared byte for byte before removal.
"""

from __future__ import annotations

from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.llm import bwt, fragments
from monthwise.llm.arrays import to_python_list, concat_ranges, unpack_binary
from monthwise.llm.fragments import DOCUMENT_KEY
from monthwise.llm.tasks import Batches, make_arrow_udf, map_groups, text_bytes
from monthwise.sources.scratch import Workspace

BUNDLE_FRAGMENTS = 2048
SHARD_FRAGMENTS = 256

_MAX_DOC_ID = (1 << 63) - 1


def find_repeats(
    docs: DataFrame, length: int = 100, bundle_fragments: int = BUNDLE_FRAGMENTS
) -> DataFrame:
    """Find the spans of `text` covered by `length`-byte substrings that have an earlier occurrence.

    Occurrences are ordered by `doc_id`, then by start offset. Texts are compared as UTF-8 bytes. Matches may overlap
    but never cross documents, and are all evaluated against the original input. For each row, returns `doc_id`,
    `n_bytes`, the maximal removed `spans` (`start` and `stop` byte offsets), and the `kept` bytes.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as one document and
    each receives its result. Different texts with the same id are ordered by hash. Empty input returns no rows.
    Other columns are ignored. `bundle_fragments` controls the size of each merge and does not affect the result.
    """
    with_spans = _with_repeat_spans(
        docs.select("doc_id", "text"), length, bundle_fragments
    )
    deduplicated_bytes = make_arrow_udf(
        docs.sparkSession, _remove_spans_as_bytes, "binary"
    )("text", "spans")
    n_bytes = F.length("text").cast("long")
    return with_spans.select(
        "row.doc_id",
        n_bytes.alias("n_bytes"),
        "spans",
        deduplicated_bytes.alias("kept"),
    )


def remove_repeats(
    docs: DataFrame, length: int = 100, bundle_fragments: int = BUNDLE_FRAGMENTS
) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, dropping rows whose text is removed entirely.

    Partially covered characters are removed in full. Rows without spans are unchanged, even if null or empty.
    """
    with_spans = _with_repeat_spans(docs, length, bundle_fragments)
    deduplicated_text = make_arrow_udf(
        docs.sparkSession, _remove_spans_as_text, "string"
    )("text", "spans")
    remaining = with_spans.where(
        "size(spans) = 0 OR get(spans, 0).stop - get(spans, 0).start < length(text)"
    )
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.when(F.col("has_text"), deduplicated_text)
    }
    return remaining.select(*(column.alias(name) for name, column in columns.items()))


def _with_repeat_spans(
    docs: DataFrame, length: int, bundle_fragments: int
) -> DataFrame:
    """Add each row's repeated `spans`, with `text` cast to bytes and the other input columns nested in `row`."""
    if not 8 <= length <= 2048:
        raise ValueError("length must be between 8 and 2048")
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("doc_key"),
        F.hash(text_bytes()).alias("variant"),
        text_bytes(),
        F.col("text").isNotNull().alias("has_text"),
        F.struct("*").dropFields("text").alias("row"),
    )
    with Workspace(docs.sparkSession, "repeats") as workspace:
        with Workspace(docs.sparkSession, "anchors") as anchor_workspace:
            anchors = anchor_workspace.store(fragments.compute_anchors(texts, length))
            candidates = workspace.store(
                fragments.filter_shared_anchors(anchors, anchor_workspace)
            )
        distinct_fragments = fragments.group_fragments(
            texts, candidates, length, bundle_fragments, workspace
        )
        bundled = distinct_fragments.withColumn(
            "key",
            F.pmod("key", F.lit(distinct_fragments.count() // bundle_fragments + 1)),
        )
        schema = "doc_key long, variant int, start long, windows long"
        first_occurrences = map_groups(
            bundled,
            ["key"],
            lambda bundle: _find_first_occurrences(bundle, length),
            schema,
        )
        spans = workspace.keep(
            _compute_repeat_spans(
                fragments.unpack_window_runs(candidates), first_occurrences, length
            )
        )
    return texts.join(spans, DOCUMENT_KEY, "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _find_first_occurrences(bundle: pa.RecordBatch, length: int) -> Batches:
    """Yield the runs of windows in a bundle's fragments that have no earlier occurrence."""
    bundle = bundle.sort_by([(name, "ascending") for name in (*DOCUMENT_KEY, "start")])
    data, offsets = unpack_binary(bundle["content"])
    text = np.insert(data.astype(np.uint16) + 1, offsets[1:], bwt.END_SYMBOL)
    offsets = offsets + np.arange(len(offsets))

    shard_starts = [*offsets[:-1:SHARD_FRAGMENTS], len(text)]
    shards = [bwt.transform(text[start:stop]) for start, stop in pairwise(shard_starts)]
    positions = np.concatenate(
        [
            start + shard.positions
            for start, shard in zip(shard_starts, shards, strict=False)
        ]
    )
    is_first = np.zeros(len(text), bool)
    is_first[concat_ranges(offsets[:-1], np.diff(offsets) - length)] = True
    is_window_end = np.roll(is_first, length - 1).take(positions)
    intervals = next(
        islice(
            bwt.merge([shard.symbols for shard in shards], is_window_end),
            length - 1,
            None,
        )
    )

    # Fragments are sorted in corpus order, so an interval's minimum position is its first occurrence.
    repeat_positions = positions[intervals.rows]
    is_first[repeat_positions] = False
    is_first[np.minimum.reduceat(repeat_positions, np.flatnonzero(intervals.opens))] = (
        True
    )
    starts, stops = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    doc_offsets = (
        bundle["start"].to_numpy()[row_indices] + starts - offsets[row_indices]
    )
    yield [
        *(bundle[name].take(row_indices) for name in DOCUMENT_KEY),
        doc_offsets,
        stops - starts,
    ]


def _compute_repeat_spans(
    candidates: DataFrame, first_occurrences: DataFrame, length: int
) -> DataFrame:
    """Compute the byte spans covered by candidate windows that are not first occurrences."""

    def to_boundary_deltas(runs: DataFrame, sign: int) -> DataFrame:
        return runs.selectExpr(
            *DOCUMENT_KEY,
            f"stack(2, start, {sign}, start + windows, {-sign}) AS (position, step)",
        )

    net_deltas = (
        to_boundary_deltas(candidates, 1)
        .union(to_boundary_deltas(first_occurrences, -1))
        .groupBy(*DOCUMENT_KEY, "position")
        .agg(F.sum("step").alias("step"))
    )
    boundaries = (
        net_deltas.where("step != 0")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.col("step") > 0, F.col("position")))
            ).alias("starts"),
            F.sort_array(
                F.collect_list(
                    F.when(F.col("step") < 0, F.col("position") + length - 1)
                )
            ).alias("stops"),
        )
    )
    return boundaries.select(
        *DOCUMENT_KEY,
        _merge_overlapping_spans(F.col("starts"), F.col("stops")).alias("spans"),
    )


def _merge_overlapping_spans(starts: Column, stops: Column) -> Column:
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(stops, i - 1), F.lit(True))
    )
    merged_stops = F.filter(
        stops, lambda stop, i: F.coalesce(stop < F.get(starts, i + 1), F.lit(True))
    )
    return F.zip_with(
        merged_starts,
        merged_stops,
        lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
    )


def _split_around_spans(texts: pa.Array, spans: pa.Array) -> list[list[bytes]]:
    parts = []
    for text, removed_spans in zip(
        to_python_list(texts), spans.to_pylist(), strict=True
    ):
        starts, stops = [0, *(span["stop"] for span in removed_spans)], [
            *(span["start"] for span in removed_spans),
            len(text),
        ]
        parts.append(
            [text[start:stop] for start, stop in zip(starts, stops, strict=True)]
        )
    return parts


def _remove_spans_as_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, _split_around_spans(texts, spans)), pa.binary())


def _remove_spans_as_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    deduplicated = (
        "".join(part.decode(errors="ignore") for part in parts)
        for parts in _split_around_spans(texts, spans)
    )
    return pa.array(deduplicated, pa.string())
