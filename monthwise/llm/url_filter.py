"""Classify URLs as allowed or blocked using rules, falling back to boosted trees on lexical features.

Implemented entirely with DataFrame and SQL expressions, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.llm.boosting import BoostedTrees, bin_features, fit_boosted_trees
from monthwise.operators.lookups import lookup_join, add_salt
from monthwise.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Pseudocount that smooths each suffix's block rate towards the global block rate.
SUFFIX_SMOOTHING = 20

# Shannon entropy. Sorting groups equal characters into runs, so the sum of n log n can be accumulated in one pass.
_ENTROPY_SQL = """
    log2(greatest(length(url), 1)) - aggregate(
        sort_array(split(url, '')),
        named_struct('last', '', 'run', 0, 'total', 0D),
        (seen, next) -> if(
            next = seen.last AND seen.run > 0,
            named_struct('last', next, 'run', seen.run + 1,
                'total', seen.total + (seen.run + 1) * log2(seen.run + 1) - seen.run * log2(seen.run)),
            named_struct('last', next, 'run', 1, 'total', seen.total)),
        seen -> seen.total / greatest(length(url), 1))
"""
LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "entropy": f"greatest({_ENTROPY_SQL}, 0D)",
    "n_parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)', 1), '[^&]+')",
    "has_fragment": "int(contains(url, '#'))",
}
SUFFIXES = {
    "domain": "substring_index(host, '.', -1)",
    "extension": r"lower(regexp_extract(path, '[.]([^./]{1,8})\\z', 1))",
}
FEATURES = [
    *LEXICAL_FEATURES,
    *(
        f"{suffix}_{statistic}"
        for suffix in SUFFIXES
        for statistic in ("urls", "block_rate")
    ),
]


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees, a table of labelled URL counts and block rates per suffix type, and the global block rate."""

    trees: BoostedTrees
    suffixes: Mapping[str, DataFrame]
    block_rate: float


def apply_rules(urls: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the `host` and `path` of each `url`, plus the matching `rule` and its `verdict` (both null if none matches).

    The host follows the first `://` and is ASCII-lowercased. Host and path are empty if the URL is null or has no
    `://`. `rules` maps a host and path prefix, such as `example.net/en/`, to a verdict. A rule matches URLs on its
    host or any subdomain whose path starts with that prefix. The longest rule takes precedence, with ties broken
    by name. Existing columns with any of the four output names are overwritten.
    """
    host = F.col("host")
    path = F.col("path")
    rule = F.col("rule")
    rule_matches, verdicts = [], []
    for name in sorted(rules, key=lambda name: (-len(name), name)):
        if rules[name] not in (ALLOW, BLOCK):
            raise ValueError(f"rule {name} must {ALLOW} or {BLOCK}")
        rule_host, slash, rule_path = name.partition("/")
        matches_host = (host == rule_host) | host.endswith(f".{rule_host}")
        rule_matches.append(
            F.when(matches_host & path.startswith(slash + rule_path), name)
        )
        verdicts.append(F.when(rule == name, rules[name]))
    null_string = F.lit(None).cast("string")
    with_rule_df = urls.withColumns(_parse_host_and_path()).withColumn(
        "rule", F.coalesce(*rule_matches, null_string)
    )
    return with_rule_df.withColumn("verdict", F.coalesce(*verdicts, null_string))


def fit_url_model(labelled_df: DataFrame) -> UrlModel:
    """Fit a model on `url` and `verdict`, skipping null verdicts. Duplicate rows increase an example's weight."""
    df = labelled_df.where(F.col("verdict").isNotNull()).select(
        _url_or_empty(), (F.col("verdict") == BLOCK).alias("blocked")
    )
    df = materialize(
        _with_lexical_features(df).drop("url", "host", "path"), "url-features"
    )
    n_urls, n_blocked = df.agg(F.count("*"), F.count_if("blocked")).first()
    block_rate = n_blocked / max(n_urls, 1)
    suffix_stats = {}
    smoothed_rate = (F.count_if("blocked") + SUFFIX_SMOOTHING * block_rate) / (
        F.count("*") + SUFFIX_SMOOTHING
    )
    for suffix in SUFFIXES:
        stats_df = df.groupBy(suffix).agg(
            F.count("*").alias(f"{suffix}_urls"),
            smoothed_rate.alias(f"{suffix}_block_rate"),
        )
        suffix_stats[suffix] = materialize(stats_df, "url-suffixes")
    trees = fit_boosted_trees(
        _with_suffix_statistics(df, suffix_stats, block_rate), FEATURES, "blocked"
    )
    return UrlModel(trees, suffix_stats, block_rate)


def classify_urls(
    urls: DataFrame, rules: Mapping[str, str], model: UrlModel
) -> DataFrame:
    """Run `apply_rules` and add the model's `block_probability`, which sets the verdict when no rule matches.

    Only probabilities above 0.5 block, so a model trained without labels allows every URL. Null URLs are treated
    as empty strings. Rows are classified independently, and an empty input returns an empty DataFrame.
    """
    df = _with_lexical_features(
        urls.select(F.struct("*").alias("row"), _url_or_empty())
    )
    binned_df = bin_features(
        _with_suffix_statistics(df, model.suffixes, model.block_rate), FEATURES
    )
    scored_df = binned_df.select(
        F.col("row")
        .withField("block_probability", model.trees.probability())
        .alias("row")
    )
    model_verdict = F.when(F.col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return apply_rules(scored_df.select("row.*"), rules).withColumn(
        "verdict", F.coalesce("verdict", model_verdict)
    )


def _url_or_empty() -> Column:
    return F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url")


def _parse_host_and_path() -> dict[str, Column]:
    host, path = (
        F.regexp_extract(_url_or_empty(), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}


def _with_lexical_features(df: DataFrame) -> DataFrame:
    expressions = {
        name: F.expr(sql) for name, sql in (LEXICAL_FEATURES | SUFFIXES).items()
    }
    return df.withColumns(_parse_host_and_path()).withColumns(expressions)


def _with_suffix_statistics(
    df: DataFrame, suffix_stats: Mapping[str, DataFrame], block_rate: float
) -> DataFrame:
    df = add_salt(df)
    for suffix, stats_df in suffix_stats.items():
        df = lookup_join(df, stats_df, [suffix]).fillna(
            {f"{suffix}_urls": 0, f"{suffix}_block_rate": block_rate}
        )
    return df
