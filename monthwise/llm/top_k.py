"""Exact maximum inner product search, using one M-tree per vector shard.

The trees are built once. Each query block then searches every shard, and the per-shard top-k results are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.llm.arrays import matrix
from monthwise.llm.mtree import BestFirstSearch, MTreeEntries, bulk_load
from monthwise.llm.tasks import Batches, map_cogroups, map_groups
from monthwise.llm.vectors import finite_vector
from monthwise.sources.scratch import Workspace

PAGE_SIZE = 128
ENTRIES_SCHEMA = "shard int, vec_id long, vector array<long>, page int, parent_distance double, radius double, child int"

# Inner products fit in a long when both vectors' squared norms are below this limit.
_MAX_SQUARED_NORM = float(1 << 62)


def quantise_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantise each component `x` of `embedding` to `floor(scale * x)`, returning `vec_id` and `vector`.

    Drops rows with a null id or vector, null or non-finite components, or inner products that could overflow a
    long. Other columns are ignored.
    """
    vector = F.col("vector")
    scaled = embeddings.select(
        F.col("vec_id").cast("long"),
        F.transform(finite_vector(), lambda x: x * scale).alias("vector"),
    )
    squared_norm = F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_vectors = scaled.where(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return valid_vectors.select(
        "vec_id", F.transform(vector, lambda x: F.floor(x)).alias("vector")
    )


def top_k_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 1024,
) -> DataFrame:
    """For each query, find up to `k` vectors with the largest inner product, excluding the query's own id.

    Both inputs come from `quantise_embeddings`. Returns `query_id`, `rank` (1-based), `vec_id` and `score`. Ties are
    broken by ascending id. Each task holds one shard of about `shard_rows` vectors and about `block_rows` queries,
    regardless of how many are duplicates.

    Shorter vectors are treated as zero-padded. Duplicate vectors are separate candidates, and duplicate queries
    each get their own results. Returns no rows if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    with Workspace(vectors.sparkSession, "top-k") as workspace:
        queries, vectors = workspace.keep(_with_row_id(queries)), workspace.store(
            _with_row_id(vectors)
        )
        n_blocks = queries.count() // block_rows + 1
        n_shards = vectors.count() // shard_rows + 1
        trees = workspace.keep(
            map_groups(
                vectors.withColumn("shard", _hash_bucket(n_shards)),
                ["shard"],
                _build_shard_tree,
                ENTRIES_SCHEMA,
            )
        )

    def search_shard(entries: pa.RecordBatch, query_block: pa.RecordBatch) -> Batches:
        if not len(entries) or not len(query_block):
            return
        entries = entries.sort_by("page")
        entry_fields = {
            name: entries[name].to_numpy()
            for name in MTreeEntries._fields
            if name != "row"
        }
        shard_vectors = matrix(entries["vector"])
        searcher = BestFirstSearch(
            MTreeEntries(row=np.arange(len(entries)), **entry_fields),
            shard_vectors,
            entries["vec_id"].to_numpy(),
            k,
        )
        query_indices, ids, scores = searcher.run(
            matrix(query_block["vector"], shard_vectors.shape[1]),
            query_block["vec_id"].to_numpy(),
        )
        yield [
            query_block["row"].take(query_indices),
            query_block["vec_id"].take(query_indices),
            ids,
            scores,
        ]

    query_blocks = queries.withColumn("block", _hash_bucket(n_blocks)).withColumn(
        "shard", _explode_buckets(n_shards)
    )
    shards = trees.withColumn("block", _explode_buckets(n_blocks))
    candidates = map_cogroups(
        shards,
        query_blocks,
        ["shard", "block"],
        search_shard,
        "row long, query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _with_row_id(df: DataFrame) -> DataFrame:
    return df.select("vec_id", "vector", F.monotonically_increasing_id().alias("row"))


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("row"), F.lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def _build_shard_tree(shard: pa.RecordBatch) -> Batches:
    page_ids, row_indices, *routing_columns = bulk_load(
        matrix(shard["vector"]), PAGE_SIZE
    )
    yield [
        *shard.select(["shard", "vec_id", "vector"]).take(row_indices).columns,
        page_ids,
        *routing_columns,
    ]
