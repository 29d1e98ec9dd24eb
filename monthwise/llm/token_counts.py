"""Exact corpus token statistics, computed from a histogram of document lengths in tokens.

`compute_length_histogram` scans the corpus once. All other statistics come from suffix sums over that histogram.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.llm.tasks import Batches, map_batches, text_bytes
from monthwise.llm.tokens import TextEncoder
from monthwise.operators.tables import spread
from monthwise.sources.scratch import materialize

# A text has fewer than 2**31 tokens, so there are never more than 2**17 bands.
_BAND_LENGTHS = 1 << 14


def compute_length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count documents (`n_docs`) by the encoded length of `text` (`n_tokens`), without adding special tokens.

    Null or empty text has length 0, duplicate rows are counted separately, and empty input returns no rows. Other
    columns are ignored.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_path))

    def count_tokens(batch: pa.RecordBatch) -> Batches:
        yield [np.diff(encoder.value.encode(batch["text"])[1])]

    counts = map_batches(
        spread(docs.select(text_bytes())), count_tokens, "n_tokens long"
    )
    return counts.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def compute_context_limit_totals(histogram: DataFrame) -> DataFrame:
    """Compute truncation statistics for each `context_limit` from 0 to the maximum document length.

    - `n_docs`, `docs_over`: the number of documents exactly at the limit and over it, respectively.
    - `share_within`: the fraction of documents that fit, i.e. the cumulative distribution of lengths at the limit.
    - `truncated_tokens`: the number of tokens remaining after truncating every document to the limit.
    - `total_docs`, `total_tokens`: corpus-wide totals.

    Larger limits truncate nothing. Histograms of several corpora can be unioned. An empty histogram returns no rows.
    """
    limit = F.col("context_limit")
    n_docs = F.col("n_docs")
    merged = histogram.groupBy(F.col("n_tokens").alias("context_limit")).agg(
        F.sum(n_docs).alias("n_docs")
    )
    length_counts = materialize(merged, "histogram")
    max_length, total_docs, total_tokens = length_counts.agg(
        F.max(limit), F.sum(n_docs), F.sum(limit * n_docs)
    ).first()
    limits = histogram.sparkSession.range(
        0 if max_length is None else max_length + 1
    ).toDF("context_limit")
    dense_histogram = (
        limits.join(length_counts, "context_limit", "left")
        .fillna({"n_docs": 0})
        .withColumn("n_tokens", limit * n_docs)
    )

    total_docs = F.lit(total_docs).cast("long")
    total_tokens = F.lit(total_tokens).cast("long")
    return _with_suffix_sums(
        dense_histogram, {"docs_over": "n_docs", "tokens_over": "n_tokens"}
    ).select(
        limit,
        n_docs,
        "docs_over",
        ((total_docs - F.col("docs_over")) / total_docs).alias("share_within"),
        (total_tokens - F.col("tokens_over") + limit * F.col("docs_over")).alias(
            "truncated_tokens"
        ),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
    )


def compute_length_quantiles(totals: DataFrame, shares: Sequence[float]) -> DataFrame:
    """For each `share`, return the smallest document length `n_tokens` that covers at least that share of documents.

    `totals` is the output of `compute_context_limit_totals`.
    """
    decimal_shares = F.array(
        *(F.lit(Decimal(str(share))).cast("decimal(13, 12)") for share in shares)
    )
    candidates = totals.where("n_docs > 0").withColumn(
        "share", F.explode(decimal_shares)
    )
    eligible = candidates.where("total_docs - docs_over >= share * total_docs")
    return eligible.groupBy(F.col("share").cast("double").alias("share")).agg(
        F.min("context_limit").alias("n_tokens")
    )


def _with_suffix_sums(df: DataFrame, sum_columns: dict[str, str]) -> DataFrame:
    """Sum each column over all greater limits by adding the sum within the row's band to the totals of higher bands."""

    def sum_preceding(column: str, window: Window) -> F.Column:
        return F.coalesce(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    banded = df.withColumn("band", F.expr(f"context_limit div {_BAND_LENGTHS}"))
    band_totals = banded.groupBy("band").agg(
        *(F.sum(column).alias(column) for column in sum_columns.values())
    )
    across_bands = Window.orderBy(F.desc("band"))
    within_band = Window.partitionBy("band").orderBy(F.desc("context_limit"))
    band_offsets = band_totals.select(
        "band",
        *(
            sum_preceding(column, across_bands).alias(name)
            for name, column in sum_columns.items()
        ),
    )
    return banded.join(F.broadcast(band_offsets), "band").withColumns(
        {
            name: F.col(name) + sum_preceding(column, within_band)
            for name, column in sum_columns.items()
        }
    )
