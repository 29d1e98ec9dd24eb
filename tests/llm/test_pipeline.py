"""Tests that each corpus pipeline stage takes effect and leaves clean documents unchanged."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from monthwise.sources.scratch import materialize
from tests.llm.corpus import edge_case_rows, random_text, table

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}


def test_each_stage_removes_its_injected_bad_data(spark):
    clean_texts = {n: random_text(150, seed=n) for n in range(60)}
    unknown_lang_id = 100
    duplicate_id = 101
    near_duplicate_id = 102
    repeated_span_id = 103
    injected_texts = {
        unknown_lang_id: random_text(150, seed=100, letters="αβγδεζηθ"),
        duplicate_id: clean_texts[1],
        near_duplicate_id: clean_texts[2] + " one more",
        repeated_span_id: f"{random_text(100, seed=103)}[{clean_texts[3][50:450]}]",
    }
    rows = [
        (n, text, "xx" if n in clean_texts else None, None, len(text))
        for n, text in (clean_texts | injected_texts).items()
    ]
    docs = table(
        spark, COLUMNS, [*rows, *((*row, None, None, None) for row in edge_case_rows())]
    )

    texts_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, ""), name)
        assert result.dtypes == docs.dtypes
        docs = result
        texts_by_stage.append(
            dict(docs.where("doc_id < 9000").select("doc_id", "text").collect())
        )
    assert texts_by_stage[0] == clean_texts | {
        n: injected_texts[n]
        for n in (duplicate_id, near_duplicate_id, repeated_span_id)
    }
    assert texts_by_stage[1] == clean_texts | {
        repeated_span_id: injected_texts[repeated_span_id]
    }
    assert texts_by_stage[2] == clean_texts | {
        repeated_span_id: f"{random_text(100, seed=103)}[]"
    }
    assert docs.where("NOT n_chars <=> length(text) OR row != 'extra'").isEmpty()

    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert chunks.where(F.col("start") == 0).count() == docs.count()


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    pq.write_table(pa.schema(COLUMNS).empty_table(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
