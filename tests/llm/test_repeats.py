"""Tests that merged Burrows-Wheeler transforms match a full suffix sort and removed spans match a brute-force scan."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from monthwise.llm import bwt, fragments
from monthwise.llm.queries import repeated_passages
from monthwise.llm.repeats import find_repeats, remove_repeats
from monthwise.sources.scratch import Workspace
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import documents, edge_case_rows, random_text


def brute_force_repeats(rows: list[tuple], length: int) -> list[tuple]:
    """Compute the expected repeated spans and remaining text by tracking every `length`-byte window seen."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        remaining = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results[doc_id, text] = (doc_id, len(data), spans, remaining)
    return [results[row] for row in rows]


def boilerplate_rows() -> list[tuple[int, str]]:
    """Return rows that all share one boilerplate line between a prefix and suffix that sometimes repeat."""
    return [
        (
            n,
            f"{random_text(25, 100 + n % 41)} {random_text(13, 1)} {random_text(25, 200 + n % 67)}",
        )
        for n in range(100, 250)
    ]


@given(
    st.lists(
        st.lists(st.text("ab", max_size=12), min_size=1, max_size=4),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, max_examples=300, database=None)
def test_bwt_merge_matches_suffix_sort_order_and_common_prefixes(shards):
    texts = ["".join(f"{string}\0" for string in strings) for strings in shards]
    transforms = [
        bwt.transform(np.frombuffer(text.encode(), np.uint8).astype(np.uint16))
        for text in texts
    ]
    suffixes = [
        text[start:].partition("\0")[0]
        for text, transform in zip(texts, transforms, strict=True)
        for start in transform.positions
    ]
    passes = bwt.merge(
        [transform.symbols for transform in transforms], np.ones(len(suffixes), bool)
    )
    for depth, intervals in zip(range(1, 15), passes, strict=False):
        sorted_prefixes = sorted(
            (suffix[:depth], row)
            for row, suffix in enumerate(suffixes)
            if len(suffix) >= depth
        )
        runs = [
            [row for _, row in run]
            for _, run in groupby(sorted_prefixes, key=lambda entry: entry[0])
        ]
        actual = np.split(intervals.rows, np.flatnonzero(intervals.opens))[1:]
        assert [run.tolist() for run in actual] == [run for run in runs if len(run) > 1]


def test_spans_match_brute_force_on_edge_case_rows(spark):
    passage = random_text(80, seed=5, letters="abcdefgh")
    long_text = random_text(15_000, seed=6)
    rows = [
        (-3, passage),
        (1, f"#{passage[10:109]}#"),
        (2, f"%{passage[10:110]}%"),
        (3, passage[:150] + "|" + passage[200:320] + passage[20:130]),
        (4, "x" * 70),
        (5, "x" * 70),
        (6, "ab" * 400),
        (7, "z" * 70_000),
        (8, long_text),
        (9, "é" + long_text[30_000:70_000] + "è"),
        (None, passage),
        *edge_case_rows(),
    ]
    actual = rows_of(find_repeats(documents(spark, rows)))
    assert_same_rows(actual, brute_force_repeats(rows, 100))
    remaining = {doc_id: text for doc_id, _, _, text in actual}
    assert (
        len(remaining[1]),
        remaining[2],
        remaining[3],
        remaining[5],
        remaining[6],
        remaining[7],
    ) == (101, b"%%", b"|", b"x" * 70, b"ab", b"z")


@pytest.mark.parametrize("length", [20, 100])
def test_splitting_skewed_anchors_preserves_results(spark, length):
    rows = boilerplate_rows()
    assert_same_rows(
        find_repeats(documents(spark, rows), length, bundle_fragments=12),
        brute_force_repeats(rows, length),
    )


def test_fragment_groups_respect_size_limit(spark):
    docs = documents(spark, boilerplate_rows())
    texts = docs.selectExpr("doc_id AS doc_key", "0 AS variant", "binary(text) AS text")
    with Workspace(spark, "test") as workspace:
        candidates = workspace.store(
            fragments.filter_shared_anchors(
                workspace.store(fragments.compute_anchors(texts, 100)), workspace
            )
        )
        group_sizes = (
            fragments.group_fragments(texts, candidates, 100, 12, workspace)
            .groupBy("key")
            .count()
        )
        assert group_sizes.agg(F.max("count")).first()[0] <= 12


def test_removal_preserves_schema_and_utf8_boundaries(spark):
    passage = random_text(40, seed=8, letters="abcdefgh")
    docs = documents(
        spark,
        [(1, f"é{passage}é"), (2, f"a©{passage}èb"), (3, passage), (4, None), (5, "")],
    )
    deduplicated_df = remove_repeats(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [
        (1, f"é{passage}é", "extra"),
        (2, "ab", "extra"),
        (4, None, "extra"),
        (5, "", "extra"),
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text", "spans"), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_folder, sample_docs):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining in brute_force_repeats(
            [(doc["doc_id"], doc["text"]) for doc in sample_docs], 100
        )
    ]
    assert_same_rows(repeated_passages(spark, sample_folder), expected)
