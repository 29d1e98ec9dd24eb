"""Tests comparing the general-purpose operators with brute-force reference implementations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product
from random import Random
from statistics import median_high, median_low

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from monthwise.functions.numbers import rounded_change, stable_sum
from monthwise.functions.text import parse_literal
from monthwise.operators.linking import (
    connected_components_by_key,
    find_single_edit_pairs,
)
from monthwise.operators.ordered import exact_order_statistics, sequence_rows
from monthwise.operators.tables import diff_rows, diff_by_key, sort_by
from monthwise.session import HOT_GROUP_SETTING, setting
from monthwise.sources.literals import literal_table
from tests.compare import assert_same_rows, rows_of


@pytest.fixture(
    params=[3, 100, 10_000], ids=["most groups hot", "two groups hot", "no group hot"]
)
def hot_limit(request, spark):
    with setting(spark, HOT_GROUP_SETTING, str(request.param)):
        yield


def skewed_groups(seed: int) -> dict[str | None, list[int]]:
    rng = Random(seed)
    sizes = {"hot": 600, None: 300, "single": 1, "pair": 2, "few": 7}
    return {key: rng.sample(range(-2000, 2000), size) for key, size in sizes.items()}


@pytest.mark.usefixtures("hot_limit")
def test_sequence_rows_matches_python_sort(spark):
    groups = skewed_groups(seed=1)
    rows = [(key, n) for key, values in groups.items() for n in [*values, None]]
    df = literal_table(spark, {"key": "string", "n": "int"}, rows)
    expected = []
    for key, values in groups.items():
        ordered = [*sorted(values, reverse=True), None]
        expected += [
            (key, n, i + 1, len(ordered), ordered[i - 1], i == 0, None)
            for i, n in enumerate(ordered)
        ]
    actual = sequence_rows(df, ["key"], [F.desc_nulls_last("n")], ["n"])
    columns = [
        "key",
        "n",
        "position",
        "group_size",
        "previous.n AS before",
        "previous IS NULL",
        "final.n AS last",
    ]
    assert_same_rows(actual.selectExpr(*columns), expected)


@pytest.mark.usefixtures("hot_limit")
def test_order_statistics_are_exact(spark):
    rng = Random(2)
    counts = [
        (key, value, rng.choice([1, 1, 2, 50]))
        for key, values in skewed_groups(2).items()
        for value in values
    ]
    values = defaultdict(list)
    for key, value, occurrences in counts:
        values[key] += [value] * occurrences
    nulls = [("hot", None, 9999), ("blank", None, 3)]
    df = literal_table(
        spark,
        {"key": "string", "value": "int", "occurrences": "bigint"},
        counts + nulls,
    )
    expected = [
        (key, min(group), median_low(group), median_high(group), max(group))
        for key, group in values.items()
    ]
    assert_same_rows(
        exact_order_statistics(df, ["key"]),
        [*expected, ("blank", None, None, None, None)],
    )


def test_single_edit_pairs_match_brute_force(spark):
    alphabet = "AB\N{GRINNING FACE}"
    words = [
        "".join(word)
        for length in range(5)
        for word in product(alphabet, repeat=length)
    ]
    typed = Random(3).sample(words, 60) + ["", "A" * 500]
    known = Random(4).sample(words, 60) + ["", "A" * 501]

    def generate_edits(word: str) -> set[str]:
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        return {
            head + char + tail[skip:]
            for head, tail in splits
            for char in ("", *alphabet)
            for skip in (0, 1)
        } - {word}

    actual = find_single_edit_pairs(
        literal_table(spark, {"typed": "string"}, zip([*typed, None])),
        literal_table(spark, {"known": "string"}, zip([*known, None])),
    )
    assert_same_rows(
        actual,
        {
            (word, other)
            for word in typed
            for other in generate_edits(word) & set(known)
        },
    )


def test_connected_components_handle_long_chains_and_hot_keys(spark):
    rng = Random(5)
    members = [f"m{number:03d}" for number in rng.sample(range(500), 500)]
    chain_edges = [
        (member, f"link{index + step}")
        for index, member in enumerate(members[:150])
        for step in (0, 1)
    ]
    hot_key_edges = [(member, "everyone") for member in members[150:350]] * 2
    random_edges = [
        (rng.choice(members[350:]), f"key{rng.randrange(150)}") for _ in range(200)
    ]
    edges = chain_edges + hot_key_edges + random_edges

    components = {node: {node} for edge in edges for node in edge}
    for member, key in edges:
        merged = components[member] | components[key]
        components.update(dict.fromkeys(merged, merged))
    labels = {member: min(components[member] & set(members)) for member, _ in edges}

    actual = connected_components_by_key(
        literal_table(spark, {"id": "string", "code": "string"}, edges), "id", "code"
    )
    assert_same_rows(
        actual, [(member, label) for member, label in labels.items() if member != label]
    )


def test_stable_sum_is_correctly_rounded_regardless_of_partitioning(spark):
    rng = Random(6)
    amounts = [rng.uniform(-1, 10) * 10 ** rng.randrange(12) for _ in range(20_000)]
    df = literal_table(spark, {"amount": "double"}, zip([*amounts, None]))
    totals = {
        df.repartition(num_partitions).agg(stable_sum(F.col("amount"))).first()[0]
        for num_partitions in (1, 7)
    }
    assert totals == {math.fsum(amounts)}


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**9), 10**9), st.integers(-400, 400).filter(bool)),
        max_size=200,
    )
)
def test_relative_changes_round_halves_away_from_zero(spark, pairs):
    def compute_expected(new: int, old: int) -> float:
        change = Fraction(new - old, old) * 100
        return math.copysign(math.floor(abs(change) + Fraction(1, 2)), change) / 100

    pairs = [*pairs, (201, 200), (199, 200), (401, 200), (2**63 - 1, -(2**63))]
    df = literal_table(spark, {"new": "bigint", "old": "bigint"}, pairs)
    assert rows_of(df.select(rounded_change("new", "old", 2))) == [
        (compute_expected(*pair),) for pair in pairs
    ]


@pytest.mark.parametrize(
    ("kind", "plain", "others"),
    [
        (
            "int",
            {"007": 7, "-3": -3},
            ["n/a", "1,204", " 5", "5\n", "1.0", "3000000000"],
        ),
        (
            "double",
            {"0.5": 0.5, "01": 1.0, "1e-05": 1e-5},
            ["0,9", "NaN", "Infinity", "1d", "1e999"],
        ),
        ("date", {}, ["2026", "2026-02", "2026-02-30", "2026-2-3", "2026-02-03 10:00"]),
    ],
)
def test_parse_literal_casts_only_valid_literals(spark, kind, plain, others):
    df = literal_table(spark, {"cell": "string"}, zip([*plain, *others]))
    assert dict(
        rows_of(df.select("cell", parse_literal(F.col("cell"), kind)))
    ) == plain | dict.fromkeys(others)


def test_diffs_are_null_safe(spark):
    schema = {"id": "int", "a": "int", "b": "string"}
    old = literal_table(spark, schema, [(1, None, "x"), (2, None, "x"), (3, 1, "x")])
    new = literal_table(spark, schema, [(1, None, "x"), (2, 0, None), (4, None, None)])
    assert_same_rows(
        diff_by_key(old, new, ["id"], ["a", "b"]).select(
            "id", "change", "changed_columns"
        ),
        [(2, "edited", ["a", "b"]), (3, "deleted", []), (4, "added", [])],
    )
    assert Counter(row.id for row in diff_rows(old, new.union(new)).collect()) == {
        1: 1,
        2: 2,
        3: 1,
        4: 1,
    }


def test_sorting_puts_nulls_last(spark):
    df = literal_table(
        spark, {"a": "int", "b": "string"}, [(1, None), (None, "x"), (2, "x"), (3, "X")]
    )
    assert rows_of(sort_by(df, "b")) == [(3, "X"), (2, "x"), (None, "x"), (1, None)]
