"""Sequence packing that places related documents in the same training sequence, using BM25 retrieval.

1. Every document is tokenized once. Its topic is the MinHash of its tokens, so two documents share a topic with a
   probability equal to the Jaccard similarity of their token sets.
2. The topics are concatenated and split into shards of roughly equal size. A large topic spans many shards.
3. Each shard builds an inverted index, weighted by corpus-wide statistics. A sequence starts with a seed document and
   is filled with its top-scoring unused neighbours. The document that overflows continues in the next sequence as
   its seed.

Only a shard's last sequence needs padding. Only two counts per vocabulary entry are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    splitmix64_mix,
    unpack_binary,
)
from monthwise.llm.bm25 import CorpusStatistics, ShardIndex, term_counts
from monthwise.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    map_partitions,
    text_bytes,
)
from monthwise.llm.tokens import TextEncoder
from monthwise.operators.tables import spread
from monthwise.sources.scratch import Workspace

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

_RANKING_GROWTH_FACTOR = 16


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    shard_tokens: int = 1 << 20,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces that fill sequences of `window` tokens.

    Returns one row per piece: `doc_id`, its `start` and `length` within the document's `doc_tokens`, its `sequence_id`
    and `offset` in that sequence, and its token `ids` as little-endian uint32 values. Every token belongs to exactly
    one piece. A task holds one shard in memory: about `shard_tokens` tokens, or one document if that is longer.

    A null or empty text is encoded as just `end_id`. Every row is packed, including duplicates and rows with a null
    `doc_id`. Score ties go to the smaller `doc_id`, and with unique IDs the result does not depend on the input
    partitioning. Empty input gives empty output. Other columns are ignored.
    """
    spark = docs_df.sparkSession
    encoder = TextEncoder(tokenizer_path)
    n_terms = max(encoder.vocabulary_size, end_id + 1)
    with Workspace(spark, "packing") as workspace:
        encoded_df = workspace.keep(
            _tokenize_documents(docs_df, encoder, end_id, n_terms)
        )
    doc_frequency, topic_tokens = _count_terms(encoded_df, n_terms)
    n_docs = int(doc_frequency[end_id])
    stats_bc = spark.sparkContext.broadcast(
        CorpusStatistics(n_docs, topic_tokens.sum() / max(n_docs, 1), doc_frequency)
    )

    def pack_shard(shard: pa.RecordBatch) -> Batches:
        shard = shard.sort_by([("doc_id", "ascending"), ("draw", "ascending")])
        ids, offsets = unpack_binary(shard["ids"], _token_id_dtype(n_terms))
        lengths = np.diff(offsets)
        order = _retrieval_order(
            ShardIndex(ids, offsets, stats_bc.value), lengths.tolist(), window
        )

        doc_starts = lengths_to_offsets(lengths[order])
        boundaries = np.union1d(doc_starts, np.arange(0, doc_starts[-1], window))
        rank = np.searchsorted(doc_starts, boundaries[:-1], "right") - 1
        sequence, offset = np.divmod(boundaries[:-1], window)
        yield [
            shard["doc_id"].take(order[rank]),
            boundaries[:-1] - doc_starts[rank],
            np.diff(boundaries),
            lengths[order[rank]],
            shard["shard"][0].as_py() << 32 | sequence,
            offset,
            pack_binary(
                ids[concat_ranges(offsets[order], lengths[order])].astype("<u4"),
                boundaries,
            ),
        ]

    return map_groups(
        _assign_shards(encoded_df, topic_tokens, shard_tokens),
        ["shard"],
        pack_shard,
        PIECES_SCHEMA,
    )


def build_training_sequences(pieces_df: DataFrame) -> DataFrame:
    """Aggregate the output of `pack_documents` into one row per `sequence_id`, with `ids`, `doc_ids` and `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    ).alias("ids")
    sequences_df = pieces_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.select(
        "sequence_id",
        token_ids,
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _token_id_dtype(n_terms: int) -> type:
    return np.uint16 if n_terms <= 1 << 16 else np.uint32


def _tokenize_documents(
    docs_df: DataFrame, encoder: TextEncoder, end_id: int, n_terms: int
) -> DataFrame:
    encoder_bc = docs_df.sparkSession.sparkContext.broadcast(encoder)

    def encode_batch(batch: pa.RecordBatch) -> Batches:
        ids, offsets = encoder_bc.value.encode(batch["text"])
        ids = np.insert(ids.astype(_token_id_dtype(n_terms)), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        hashes = (
            splitmix64_mix(np.arange(1, n_terms + 1, dtype=np.uint64)) % n_terms
        ).astype(np.int32)
        hashes[end_id] = n_terms - 1
        is_duplicate = batch["doc_id"].to_pandas().duplicated(keep=False).to_numpy()
        yield [
            batch["doc_id"],
            is_duplicate,
            np.minimum.reduceat(hashes[ids], offsets[:-1]),
            pack_binary(ids, offsets),
        ]

    texts_df = spread(docs_df.select(F.col("doc_id").cast("long"), text_bytes()))
    encoded_df = map_batches(
        texts_df, encode_batch, "doc_id long, shares_id boolean, topic int, ids binary"
    )
    # Documents are placed by a hash of their ID. Salt duplicate IDs with the row position to avoid skew.
    hash_expr = (
        "xxhash64(doc_id, if(shares_id, monotonically_increasing_id(), 0)) AS draw"
    )
    return encoded_df.selectExpr("doc_id", hash_expr, "topic", "ids")


def _count_terms(encoded_df: DataFrame, n_terms: int) -> np.ndarray:
    """Return a two-row array: the document frequency of each term and the token count of each topic."""

    def count_partition(batches) -> Batches:
        counts = np.zeros((2, n_terms), np.int64)
        for batch in batches:
            ids, offsets = unpack_binary(batch["ids"], _token_id_dtype(n_terms))
            counts[0] += np.bincount(term_counts(ids, offsets)[1], minlength=n_terms)
            np.add.at(counts[1], batch["topic"].to_numpy(), np.diff(offsets))
        nonzero = np.flatnonzero(counts.any(axis=0))
        yield [nonzero, *counts[:, nonzero]]

    partial_df = map_partitions(
        encoded_df.select("topic", "ids"),
        count_partition,
        "entry int, docs long, tokens long",
    )
    entries, *sums = (
        col.to_numpy()
        for col in partial_df.groupBy("entry").sum("docs", "tokens").toArrow().columns
    )
    counts = np.zeros((2, n_terms), np.int64)
    counts[:, entries] = sums
    return counts


def _assign_shards(
    encoded_df: DataFrame, topic_tokens: np.ndarray, shard_tokens: int
) -> DataFrame:
    """Hash each document to an offset in its topic's token range, and assign it the shard covering that offset."""
    topics = np.flatnonzero(topic_tokens)
    starts = lengths_to_offsets(topic_tokens)
    topic_ranges = pa.table(
        {
            "topic": topics,
            "topic_start": starts[topics],
            "topic_tokens": topic_tokens[topics],
        }
    )
    total_tokens = int(starts[-1])
    shard_size = total_tokens // (total_tokens // shard_tokens + 1) + 1
    joined_df = encoded_df.join(
        F.broadcast(encoded_df.sparkSession.createDataFrame(topic_ranges)), "topic"
    )
    shard = F.expr(f"(topic_start + pmod(draw, topic_tokens)) div {shard_size}")
    return joined_df.select(shard.alias("shard"), "doc_id", "draw", "ids")


def _retrieval_order(index: ShardIndex, lengths: list[int], window: int) -> np.ndarray:
    """Return the document indices in packing order."""
    is_packed = np.zeros(len(lengths), bool)
    order, seq_length = [], 0
    while len(order) < len(lengths):
        if not seq_length:
            order.append(int(is_packed.argmin()))
            is_packed[order[-1]], seq_length = True, lengths[order[-1]] % window
            continue
        for neighbour in _iter_by_descending_score(
            np.flatnonzero(~is_packed), index.scores(order[-1])
        ):
            order.append(neighbour)
            is_packed[neighbour] = True
            seq_length += lengths[neighbour]
            if seq_length >= window:
                break
        seq_length %= window
    return np.array(order)


def _iter_by_descending_score(
    candidates: np.ndarray, scores: np.ndarray
) -> Iterator[int]:
    """Yield candidates by descending score, preserving input order for ties.

    Candidates are ranked in geometrically growing batches, so filling a window takes only a few scans of the shard
    even if every document is tiny.
    """
    neg_scores, n_ranked = -scores[candidates], 0
    while n_ranked < len(candidates):
        k = min(max(n_ranked, 1) * _RANKING_GROWTH_FACTOR, len(candidates))
        top_k = np.flatnonzero(neg_scores <= np.partition(neg_scores, k - 1)[k - 1])
        yield from candidates[
            top_k[np.argsort(neg_scores[top_k], kind="stable")[n_ranked:k]]
        ].tolist()
        n_ranked = k
