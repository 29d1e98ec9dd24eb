"""Document scoring with a unigram subword language model, marginalised over all segmentations.

Each text is split into words on ASCII whitespace, with A to Z lower-cased, and followed by one end token. The pieces
and their initial weights come from an existing SentencePiece vocabulary. Expectation maximisation (EM) over the word
counts of all training documents then fits the weights to the corpus; the vocabulary itself is fixed. A smoothed
word-level model provides a baseline score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import TrainerSpec

from monthwise.llm.arrays import (
    chunks,
    to_list_array,
    to_python_list,
    offsets_to_row_indices,
    unpack_binary,
)
from monthwise.llm.lattice import Lattice, Vocabulary
from monthwise.llm.piece_codec import PieceType, piece_bytes, read_model
from monthwise.llm.tasks import Batches, map_batches, map_partitions, text_bytes
from monthwise.llm.words import split_words
from monthwise.operators.lookups import join_skewed
from monthwise.operators.tables import spread
from monthwise.sources.scratch import Workspace

# Total pseudo-count of the prior, in training pieces. Keeps every piece's probability above zero.
PRIOR_PIECES = 1000.0
MAX_COMMON_WORD_BYTES = 32

_LATTICE_BYTES = 1 << 16


@dataclass(frozen=True)
class SubwordModel:
    """Unigram subword model. `probs` holds one probability per vocabulary piece, followed by the end token's."""

    vocabulary: Vocabulary
    probs: np.ndarray

    @classmethod
    def from_file(cls, path: str, end_prob: float = 0.001) -> SubwordModel:
        """Load the pieces and their probabilities from a SentencePiece model file.

        Unigram model scores are log probabilities. Other model types only give a ranking, so Zipf's law is assumed.
        """
        model = read_model(path)
        pieces = [piece for piece in model.pieces if piece.type == PieceType.NORMAL]
        if model.trainer_spec.model_type == TrainerSpec.UNIGRAM:
            weights = np.exp([piece.score for piece in pieces])
        else:
            pieces, weights = sorted(
                pieces, key=lambda piece: -piece.score
            ), 1 / np.arange(1, len(pieces) + 1)
        weight_by_piece = Counter({bytes([byte]): weights.min() for byte in range(256)})
        for text, weight in zip(map(piece_bytes, pieces), weights, strict=True):
            stripped = text.removeprefix(b" ")
            if b"".join(stripped.lower().split()) == stripped:
                weight_by_piece[text] += weight
        probs = np.array(list(weight_by_piece.values())) / weight_by_piece.total()
        return cls(
            Vocabulary(list(weight_by_piece)),
            np.append(probs * (1 - end_prob), end_prob),
        )

    def lattices(self, words: pa.BinaryArray) -> Iterator[tuple[slice, Lattice]]:
        """Split `words` into chunks of bounded size and yield each chunk's slice and lattice."""
        log_probs = np.log(self.probs[:-1])
        for rows in chunks(np.diff(unpack_binary(words)[1]), _LATTICE_BYTES):
            yield rows, Lattice(self.vocabulary, log_probs, *unpack_binary(words[rows]))


def score_documents(
    docs_df: DataFrame,
    prior: SubwordModel,
    held_out: Column,
    fitting_passes: int = 2,
    max_common_words: int = 1 << 18,
) -> DataFrame:
    """Train on the rows that are not `held_out`, then score every row's full `text`.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10
    probability under the word model with add-0.5 smoothing) and `score` (log10 probability under the subword model).
    If `fitting_passes` is 0, the prior's weights are used unchanged. Scores for up to `max_common_words` of the most
    frequent words are broadcast and the rest are joined; this limit does not affect the result.

    A null or empty text is scored as just the end token. Rows with a null `held_out` are used for training. Duplicate
    rows are each counted and scored. With no training rows only the prior is used, and empty input gives empty output.
    Other columns are ignored.
    """
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    texts_df = spread(
        docs_df.select(F.col("doc_id").cast("long"), is_held_out, text_bytes())
    )
    n_end_tokens = docs_df.where(~is_held_out).count()
    with Workspace(docs_df.sparkSession, "scoring") as workspace:
        counts_df = workspace.store(_count_words(texts_df))
        n_words, n_distinct = counts_df.agg(
            F.sum("trained"), F.count_if(F.col("trained") > 0)
        ).first()
        train_tokens = (n_words or 0) + n_end_tokens
        smoothed_total = train_tokens + 0.5 * (n_distinct + (n_end_tokens > 0) + 1)

        model = prior
        for _ in range(fitting_passes):
            piece_counts = (
                np.append(_expected_counts(counts_df, model), n_end_tokens)
                + PRIOR_PIECES * prior.probs
            )
            model = replace(model, probs=piece_counts / piece_counts.sum())
        words_df = workspace.keep(_score_words(counts_df, model, smoothed_total))
        partial_df = workspace.keep(
            _sum_common_word_scores(texts_df, words_df, max_common_words)
        )

    rare_df = partial_df.select("row", F.explode("rare").alias("word"))
    rare_sums_df = (
        join_skewed(rare_df, words_df.drop("count"), ["word"], counts=words_df)
        .groupBy("row")
        .agg(
            *(F.sum(name).alias(f"rare_{name}") for name in ("known", "base", "score"))
        )
    )

    def compute_total(name: str, end_token_value: float) -> Column:
        return (
            F.col(name)
            + F.coalesce(f"rare_{name}", F.lit(0.0))
            + float(end_token_value)
        )

    return partial_df.join(rare_sums_df, "row", "left").select(
        "doc_id",
        "held_out",
        (F.col("n_words") + 1).alias("n_tokens"),
        compute_total("known", n_end_tokens > 0).cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        compute_total("base", np.log10((n_end_tokens + 0.5) / smoothed_total)).alias(
            "base_score"
        ),
        compute_total("score", np.log10(model.probs[-1])).alias("score"),
    )


def _count_words(texts_df: DataFrame) -> DataFrame:
    """Return each distinct `word` with its total `count` and its count in the training rows (`trained`)."""

    def count_batch(batch: pa.RecordBatch) -> Batches:
        distinct, codes, offsets = split_words(batch["text"])
        is_held_out = np.repeat(
            batch["held_out"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        yield [
            distinct,
            *(
                np.bincount(subset, minlength=len(distinct))
                for subset in (codes, codes[~is_held_out])
            ),
        ]

    partial_df = map_batches(
        texts_df.drop("doc_id"), count_batch, "word binary, count long, trained long"
    )
    return partial_df.groupBy("word").agg(
        F.sum("count").alias("count"), F.sum("trained").alias("trained")
    )


def _expected_counts(counts_df: DataFrame, model: SubwordModel) -> np.ndarray:
    model_bc = counts_df.sparkSession.sparkContext.broadcast(model)
    n_pieces = len(model.probs) - 1

    def e_step(batches) -> Batches:
        piece_counts = np.zeros(n_pieces)
        for batch in batches:
            for rows, lattice in model_bc.value.lattices(batch["word"]):
                piece_counts += lattice.expected_counts(
                    batch["trained"][rows].to_numpy()
                )
        yield [np.flatnonzero(piece_counts), piece_counts[piece_counts > 0]]

    partial_df = map_partitions(
        counts_df.where("trained > 0").select("word", "trained"),
        e_step,
        "piece int, uses double",
    )
    piece_ids, piece_counts = partial_df.groupBy("piece").sum("uses").toArrow().columns
    return np.bincount(piece_ids.to_numpy(), piece_counts.to_numpy(), n_pieces)


def _score_words(
    counts_df: DataFrame, model: SubwordModel, smoothed_total: float
) -> DataFrame:
    model_bc = counts_df.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Batches:
        train_counts = batch["trained"].to_numpy()
        log_probs = [
            lattice.log_likelihoods()
            for _, lattice in model_bc.value.lattices(batch["word"])
        ]
        base_scores = np.log10((train_counts + 0.5) / smoothed_total)
        yield [
            batch["word"],
            batch["count"],
            1.0 * (train_counts > 0),
            base_scores,
            np.concatenate(log_probs) / log(10),
        ]

    return map_batches(
        counts_df,
        score_batch,
        "word binary, count long, known double, base double, score double",
    )


def _sum_common_word_scores(
    texts_df: DataFrame, words_df: DataFrame, max_common_words: int
) -> DataFrame:
    """Sum each text's scores over the most frequent words, list its other words in `rare`, and assign a `row` ID."""
    short_df = words_df.where(F.length("word") <= MAX_COMMON_WORD_BYTES)
    # There are fewer than sqrt(2 * total count) distinct counts, so this histogram stays small.
    histogram_df = (
        short_df.groupBy("count")
        .agg(F.count("*").alias("n"))
        .selectExpr("count", "sum(n) OVER (ORDER BY -count) n")
    )
    max_rare_count = (
        histogram_df.where(F.col("n") > max_common_words).agg(F.max("count")).first()[0]
        or 0
    )
    common = short_df.where(F.col("count") > max_rare_count).drop("count").toArrow()
    word_indices = {
        word: index
        for index, word in enumerate(
            to_python_list(common["word"].combine_chunks()), start=1
        )
    }
    word_scores = np.pad(
        np.array([common[name].to_numpy() for name in ("known", "base", "score")]),
        [(0, 0), (1, 0)],
    )
    lookup_bc = texts_df.sparkSession.sparkContext.broadcast(
        (word_indices, word_scores)
    )

    def sum_scores(batch: pa.RecordBatch) -> Batches:
        index_by_word, score_table = lookup_bc.value
        distinct, codes, offsets = split_words(batch["text"])
        table_indices = np.array(
            [index_by_word.get(word, 0) for word in to_python_list(distinct)], np.intp
        )[codes]
        rows = offsets_to_row_indices(offsets)
        rare_positions = np.flatnonzero(table_indices == 0)
        sums = (
            np.bincount(rows, scores[table_indices], len(batch))
            for scores in score_table
        )
        rare_words = to_list_array(
            distinct.take(codes[rare_positions]),
            np.searchsorted(rare_positions, offsets),
        )
        yield [batch["doc_id"], batch["held_out"], np.diff(offsets), *sums, rare_words]

    schema = "doc_id long, held_out boolean, n_words long, known double, base double, score double, rare array<binary>"
    return map_batches(texts_df, sum_scores, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )
