"""Tests for URL rule matching and the tree-based classifier trained on lexical features of labelled URLs."""

from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from monthwise.llm.queries import URL_RULES
from monthwise.llm.url_filter import (
    LEXICAL_FEATURES,
    apply_rules,
    fit_url_model,
    classify_urls,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import random_text, table

# All URLs in this module are synthetic test data.
URL_RULE_CASES = [
    (
        "https://WWW.Example.NET/en/a?x=/#y",
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/a", "example.net", "/EN/a", "net/", "block"),
    ("https://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://example.net", "example.net", "", None, None),
    ("http://example.net?next=/en/", "example.net", "", None, None),
    ("http://example.net:80/en/", "example.net:80", "/en/", None, None),
    ("http://planet/", "planet", "/", None, None),
    (
        "x://a.example.com/de/b://c\nd",
        "a.example.com",
        "/de/b://c\nd",
        "example.com/de/",
        "block",
    ),
    ("http://É.org/fr/#/x", "É.org", "/fr/", "org/fr/", "allow"),
    ("example.net/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def urls(spark, rows):
    return table(spark, {"url": pa.string(), "verdict": pa.string()}, rows)


def labelled_url(seed: int) -> tuple[str, str]:
    """Generate a URL and label, blocking those with an `.invalid` TLD or both a deep path and multiple parameters."""
    rng = random.Random(seed)
    tld = rng.choice(["example", "test", "invalid"])
    depth = rng.randint(1, 6)
    num_params = rng.randint(0, 4)
    url = (
        f"https://{random_text(1, seed)}.{tld}/{random_text(depth, seed).replace(' ', '/')}?"
        + "&".join(["k=v"] * num_params)
    )
    return url, (
        "block" if tld == "invalid" or (depth > 3 and num_params > 1) else "allow"
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(
        urls(
            spark,
            [*map(labelled_url, range(600)), (None, "allow"), ("http://a.test/", None)],
        )
    )


def test_applies_longest_matching_rule(spark):
    actual = apply_rules(
        urls(spark, [(url, "old") for url, *_ in URL_RULE_CASES]), URL_RULES
    )
    assert_same_rows(
        actual.select("url", "host", "path", "rule", "verdict"), URL_RULE_CASES
    )


def test_computes_lexical_features(spark):
    url = "http://a-1.example/x/22/?p=1&q#r&s"
    entropy = -sum(
        count / 34 * math.log2(count / 34) for count in Counter(url).values()
    )
    features = apply_rules(urls(spark, [(url, None), ("", None)]), {}).selectExpr(
        *LEXICAL_FEATURES.values()
    )
    assert_same_rows(
        features,
        [(34, 11, 2, 2, 1, 4 / 34, entropy, 2, 1), (0, 0, 0, 0, 0, 0.0, 0.0, 0, 0)],
    )


def test_classifies_held_out_urls_accurately_without_python_udfs(spark, model):
    labels = dict(map(labelled_url, range(600, 900)))
    predictions = classify_urls(urls(spark, [(url, None) for url in labels]), {}, model)
    assert sum(
        labels[row.url] == row.verdict for row in predictions.collect()
    ) >= 0.99 * len(labels)
    assert "Python" not in predictions._jdf.queryExecution().executedPlan().toString()


def test_rules_override_model_and_edge_case_rows_are_classified(spark, model):
    input_urls = [
        "https://a.invalid/ok",
        "https://a.invalid/no",
        "https://a.invalid/no",
        None,
        "",
        "x://" + "y" * 200_000,
    ]
    predictions = classify_urls(
        urls(spark, [(url, None) for url in input_urls]), {"invalid/ok": "allow"}, model
    ).collect()
    assert len(predictions) == 6 and all(
        row.verdict in ("allow", "block") and row["_salt"] == "extra"
        for row in predictions
    )
    verdicts = sorted(
        (row.path, row.verdict) for row in predictions if row.host == "a.invalid"
    )
    assert verdicts == [("/no", "block"), ("/no", "block"), ("/ok", "allow")]


def test_untrained_model_allows_all_urls(spark):
    untrained_model = fit_url_model(urls(spark, []))
    assert (
        classify_urls(urls(spark, [("http://a.test/", None)]), {}, untrained_model)
        .first()
        .verdict
        == "allow"
    )
    assert classify_urls(urls(spark, []), URL_RULES, untrained_model).collect() == []
