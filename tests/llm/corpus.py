"""Small test DataFrames for the corpus operators. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.definitions import get_sql_definition
from tests.compare import assert_same_rows

# Column names that the operators use themselves, added to inputs to test for name collisions.
CLASHING_NAMES = """
    row key count node size start length digest variant doc_key block shard topic ids word known score rank draw
    vector width list host path rule spans kept rejected lang_pred held_out n_tokens group_id blocked _salt _key
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "A",
    "It's  TWO spaces,then\tA TAB.\r\n",
    "<|endoftext|> <|ENDOFTEXT|>, <s> </s> <unk> <0x41>",
    "ΟΔΟΣ İstanbul ǅ ﬁn J\u030c e\u0301 \u00a0no\u2003break\u0085 \u2581mark",
    "日本語のテキスト 🙂🙂 \x00\x1c \ufffd 12345 $$$...",
    " " * 50 + "deep" + "=" * 70,
]

_EDGE_CASE_FRAGMENTS = [
    "  ",
    "\n",
    "\r",
    "'s",
    "THE",
    "ing",
    ",",
    ".",
    "é",
    "\u0301",
    "\u030c",
    "\u2581",
    "<|endoftext|>",
    "aaa",
]
edge_case_text_strategy = st.lists(
    st.sampled_from(_EDGE_CASE_FRAGMENTS)
    | st.text("abehtJ -=", max_size=6)
    | st.text(max_size=3),
    max_size=25,
).map("".join)


def random_text(n_words: int, seed: int, letters: str = "abcdefghijklmnoprstué") -> str:
    """Generate random words. Texts from different seeds have no significant overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def table(
    spark: SparkSession, schema: dict[str, pa.DataType], rows: Iterable[Sequence]
) -> DataFrame:
    """Build a multi-partition DataFrame from the rows, with extra columns for `CLASHING_NAMES`."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], pa.schema(schema)
    )
    extra_columns = {
        name: F.lit("extra") for name in CLASHING_NAMES if name not in schema
    }
    return spark.createDataFrame(arrow_table).repartition(3).withColumns(extra_columns)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, {"doc_id": pa.int64(), "text": pa.string()}, rows)


def embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(
        spark,
        {
            "vec_id": pa.int64(),
            "embedding": pa.list_(pa.float64()),
            "label": pa.int32(),
        },
        rows,
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, an ID with two texts, and null IDs."""
    texts = [*EDGE_CASE_TEXTS, random_text(60_000, seed=900), random_text(40, seed=901)]
    rows = list(enumerate(texts, start=first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], random_text(30, seed=902)),
        (None, random_text(25, seed=903)),
        (None, None),
    ]


def as_binary(texts: Iterable[str | None]) -> pa.BinaryArray:
    return pa.array([(text or "").encode() for text in texts], pa.binary())


def assert_matches_definition(result: DataFrame, name: str, folder: str) -> None:
    with duckdb.connect() as conn:
        for source in ("documents", "embeddings"):
            conn.execute(
                f"CREATE VIEW {source} AS SELECT * FROM '{folder}/{source}.parquet'"
            )
        expected = conn.sql(get_sql_definition(name))
        assert result.columns == list(expected.columns)
        assert_same_rows(result, expected.fetchall())
