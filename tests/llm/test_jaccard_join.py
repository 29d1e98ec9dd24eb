"""Tests that near-duplicate groups match a brute-force pairwise Jaccard comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from monthwise.llm import jaccard_join, shingles
from monthwise.llm.jaccard_join import (
    drop_near_duplicates,
    hamming_lower_bound,
    find_near_duplicate_groups,
)
from monthwise.llm.queries import jaccard_groups
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import (
    assert_matches_definition,
    documents,
    edge_case_rows,
    random_text,
)


def brute_force_jaccard(
    rows: list[tuple], shingle_size: int = 5, threshold_percent: int = 75
) -> list[tuple]:
    def build_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = [build_shingles(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    group_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (doc_id, len(shingle_set), group_id)
        for (doc_id, _), shingle_set, group_id in zip(
            rows, shingle_sets, group_ids, strict=True
        )
    ]


def apply_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 2)] = [f"new{rng.randrange(10**6)}"]
    return " ".join(words)


@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)), st.integers(0, 7))
@settings(database=None)
def test_suffix_filter_bound_never_exceeds_hamming_distance(left, right, depth):
    bound = hamming_lower_bound(np.array(sorted(left)), np.array(sorted(right)), depth)
    assert bound == len(left ^ right) if depth == 7 else bound <= len(left ^ right)


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    words = random_text(400, seed=1).split()
    rows = [
        (1, " ".join(words[:104])),
        (2, " ".join(words[:79]).upper().replace("É", "é")),
        (3, "\n".join(words[26:104])),
        *(
            (20 - step, " ".join(words[120 + 12 * step : 220 + 12 * step]))
            for step in range(12)
        ),
        (30, "Two words"),
        (31, "two\tWORDS "),
        (32, "two words more"),
        (None, "two words"),
        *edge_case_rows(),
    ]
    actual = rows_of(find_near_duplicate_groups(documents(spark, rows)))
    assert_same_rows(actual, brute_force_jaccard(rows))
    assert {
        (1, 100, 1),
        (2, 75, 1),
        (3, 74, 3),
        (20, 96, 9),
        (31, 1, 30),
        (32, 1, 32),
        (9001, 0, 9001),
    } <= set(actual)


@pytest.mark.parametrize(("words", "percent"), [(5, 75), (1, 60)])
def test_dense_clusters_match_brute_force(spark, monkeypatch, words, percent):
    monkeypatch.setattr(shingles, "TEXT_BYTES_PER_BUCKET", 5000)
    rng = random.Random(2)
    texts = [random_text(70, seed) for seed in range(4)]
    for seed in range(250):
        texts.append(apply_edits(rng.choice(texts), rng.randint(1, 3), seed))
    texts += [
        " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(3, 9)))
        for _ in range(150)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, rows), words, percent),
        brute_force_jaccard(rows, words, percent),
    )


def test_large_near_duplicate_group_needs_few_comparisons(spark, monkeypatch):
    verify, pair_counts = jaccard_join._verified, []
    monkeypatch.setattr(
        jaccard_join,
        "_verified",
        lambda *args: pair_counts.append(args[0].count()) or verify(*args),
    )
    rows = [
        (n, apply_edits(random_text(150, seed=3), 1 + n % 2, n)) for n in range(1500)
    ]
    assert (
        find_near_duplicate_groups(documents(spark, rows))
        .where("component_id = 0")
        .count()
        == 1500
    )
    assert sum(pair_counts) < 15 * 1500


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(200, seed=4)
    other_text = random_text(50, seed=5)
    rows = [
        (7, text),
        (2, apply_edits(text, 1, 0)),
        (2, text),
        (2, text),
        (None, other_text),
        (None, other_text),
        (8, None),
        (9, " "),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "digest"),
        [(doc_id, "extra") for doc_id in (2, None, 8, 9)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, sample_folder):
    assert_matches_definition(
        jaccard_groups(spark, sample_folder), "jaccard_groups", sample_folder
    )


def test_bucket_size_grows_before_bucket_count():
    assert shingles.bucket_count(3 << 30) == shingles.bucket_count(1 << 30)
    assert (1 << 40) / shingles.bucket_count(
        1 << 40
    ) <= shingles.MAX_TEXT_BYTES_PER_BUCKET


@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 1, 7, 2**31, 2**32 - 1]), st.integers(1, 2**32 - 1)
        )
    )
)
@settings(database=None, deadline=None)
def test_sums_counts_by_slot_without_overflow(entries):
    slots, counts = np.array(entries, np.uint32).reshape(-1, 2).T
    expected = [
        min(
            sum(count for other_slot, count in entries if other_slot == slot), 2**32 - 1
        )
        for slot, _ in entries
    ]
    assert shingles._sum_counts_by_slot(slots, counts).tolist() == expected
