"""Pipeline that turns raw documents into packed training sequences using the `monthwise.llm` operators.

Each stage is a function of `(spark, docs, sf_dir)`. Its output is written to Parquet and read back as the next
stage's `docs`. Every stage except the last preserves its input columns, whatever their names. See each operator's
docstring for how it handles null, empty, duplicate and very long rows. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.jaccard_join import drop_near_duplicates
from monthwise.llm.language_id import drop_rejected, fit_language_model
from monthwise.llm.packing import pack_documents
from monthwise.llm.queries import END_ID, WORD_TOKENIZER, read_table
from monthwise.llm.repeats import remove_repeats
from monthwise.llm.tokens import resolve_tokenizer_path
from monthwise.sources.scratch import Workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the labelled documents."""
    return drop_rejected(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 100 bytes and recompute `n_chars`. Drop documents that lose all text."""
    deduplicated = remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk with its token ids and position."""
    return pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), END_ID
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace(spark, "corpus") as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return workspace.keep(final_stage(spark, docs, sf_dir))
