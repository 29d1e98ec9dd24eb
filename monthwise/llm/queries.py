"""Queries that run each corpus operator on a full table in a data directory, using production settings.

Vocabulary files are read from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.embedding_dedup import find_near_duplicate_vectors
from monthwise.llm.jaccard_join import find_near_duplicate_groups
from monthwise.llm.language_id import fit_language_model, identify_languages
from monthwise.llm.lm_scoring import SubwordModel, score_documents
from monthwise.llm.packing import pack_documents
from monthwise.llm.piece_codec import round_trip
from monthwise.llm.repeats import find_repeats
from monthwise.llm.token_counts import (
    compute_context_limit_totals,
    compute_length_histogram,
)
from monthwise.llm.tokens import resolve_tokenizer_path
from monthwise.llm.top_k import quantise_embeddings, top_k_products
from monthwise.llm.url_filter import (
    ALLOW,
    BLOCK,
    apply_rules,
    fit_url_model,
    classify_urls,
)

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def retrieval_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    chunks = pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. URLs that match a rule train the model that classifies the rest."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, URL_RULES, fit_url_model(apply_rules(pages, URL_RULES))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.75."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label using a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _in_fold(2, 4).alias("held_out")
    )
    predictions = identify_languages(
        docs.drop("lang"), fit_language_model(docs.where("NOT held_out"))
    )
    return predictions.drop("text")


def nearest_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth vector, after quantising to steps of 1/64."""
    vectors = quantise_embeddings(read_table(spark, data_dir, "embeddings"), scale=64)
    return top_k_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's repeated passages of at least 100 bytes, with a digest of the deduplicated text."""
    return find_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_totals(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """For each context limit, count the documents that fit and the tokens remaining after truncation."""
    docs = read_table(spark, data_dir, "documents")
    return compute_context_limit_totals(
        compute_length_histogram(
            docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
        )
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return round_trip(read_table(spark, data_dir, "documents"), model_path).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def subword_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document's likelihood under subword and word-count models trained on 80% of the documents."""
    prior = SubwordModel.from_file(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return score_documents(
        read_table(spark, data_dir, "documents"), prior, held_out=_in_fold(1, 5)
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)
