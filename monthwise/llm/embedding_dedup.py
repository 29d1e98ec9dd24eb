"""Group near-duplicate embeddings using a product-quantised index, verifying matches by exact cosine similarity.

Each distinct vector is stored in one inverted list and probes every list that could contain a match. A list's members
and queries are both split into slices, and each task processes one pair of slices. Tasks return counts and a spanning
forest instead of pairs, so a large near-duplicate group increases run time but not memory use or output size.
"""

from __future__ import annotations

from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.arrays import (
    flatten,
    matrix,
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    offsets_to_row_indices,
    unpack_binary,
)
from monthwise.llm.quantiser import DISTANCE_TOLERANCE, SUBSPACE_DIM, Quantiser
from monthwise.llm.tasks import Batches, map_batches, map_cogroups
from monthwise.llm.vectors import finite_vector
from monthwise.operators.linking import connected_components
from monthwise.operators.lookups import join_skewed
from monthwise.sources.scratch import Workspace

LIST_ROWS = 512
MAX_LISTS = 4096
# Further dimensions are used only in the exact cosine check. Truncation can only reduce distances in the index.
MAX_INDEXED_WIDTH = 256

_QUERY_BATCH_SIZE = 512
_CELL_KEY = ["label", "width", "list"]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    sample_rows: int = 20_000,
    slice_rows: int = 2048,
) -> DataFrame:
    """Match rows with the same `label` whose `embedding` cosine similarity (double precision) is >= `min_cosine`.

    Returns one row per input row with `vec_id`, `n_links` (number of direct matches), `component_id` (minimum id in
    the connected component) and `kept` (whether the row has that id). The quantiser is fitted on at most `sample_rows`
    vectors and each task holds about twice `slice_rows`. Neither affects the result: pruning has no false negatives.

    Rows with a null label, or a null, empty, zero or non-finite vector, never match. Neither do vectors of different
    dimensions. Duplicate rows match each other. `component_id` is null only if all ids in the component are null.
    Empty input gives empty output. Other columns are ignored.
    """
    if not -1 <= min_cosine < 1:
        raise ValueError("min_cosine must be at least -1 and below 1")
    vector = finite_vector().alias("vector")
    df = embeddings.select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), vector
    )
    is_valid = F.coalesce(
        F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0), F.lit(False)
    )
    with Workspace(embeddings.sparkSession, "embeddings") as workspace:
        by_vector = df.where(is_valid).groupBy("label", "vector")
        distinct = by_vector.agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("count")
        )
        points = workspace.store(
            distinct.withColumn("node", F.monotonically_increasing_id())
        )
        quantiser = embeddings.sparkSession.sparkContext.broadcast(
            _fit_quantiser(points, sample_rows)
        )
        index = workspace.store(_build_index(points, quantiser, min_cosine))
        matches = workspace.store(
            _search_index(index, quantiser, min_cosine, slice_rows, workspace)
        )

        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        joined = points.join(link_counts, "node", "left").join(
            connected_components(matches.select("node", "root")), "node", "left"
        )
        grouped = workspace.store(
            joined.withColumn("group_id", F.coalesce("group_id", "node"))
        )
        component_ids = grouped.groupBy("group_id").agg(
            F.min("first_id").alias("component_id")
        )
        results = workspace.keep(
            join_skewed(grouped, component_ids, ["group_id"]).selectExpr(
                "label",
                "vector",
                "count",
                "coalesce(links, 0) + count - 1 AS n_links",
                "component_id",
            )
        )
    valid_df = join_skewed(
        df.where(is_valid), results.drop("count"), ["label", "vector"], counts=results
    )
    invalid_df = df.where(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return (
        valid_df.select(*invalid_df.columns)
        .union(invalid_df)
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


def _l2_normalise(column: pa.ListArray) -> np.ndarray:
    """Normalise vectors to unit length. Prescaling by a power of two is exact and avoids overflow and underflow."""
    vectors = matrix(column)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _pad_or_truncate(vectors: np.ndarray, dim: int) -> np.ndarray:
    return np.pad(
        vectors[:, :dim], [(0, 0), (0, max(dim - vectors.shape[1], 0))]
    ).astype(np.float32)


def _cosine_to_radius(min_cosine: float) -> float:
    return sqrt(2 - 2 * min_cosine) + DISTANCE_TOLERANCE


def _fit_quantiser(points: DataFrame, sample_rows: int) -> Quantiser | None:
    total, max_label_count = (
        points.groupBy("label")
        .agg(F.count("*").alias("n"))
        .agg(F.sum("n"), F.max("n"))
        .first()
    )
    if not total:
        return None
    hashed = points.withColumn(
        "draw", F.pmod(F.xxhash64("vector", "label"), F.lit(total))
    )
    sample = (
        hashed.where(F.col("draw") < 2 * sample_rows + 64)
        .orderBy("draw")
        .limit(sample_rows)
    )
    unit_vectors = _l2_normalise(
        sample.select(F.slice("vector", 1, MAX_INDEXED_WIDTH))
        .toArrow()[0]
        .combine_chunks()
    )
    dim = -(-unit_vectors.shape[1] // SUBSPACE_DIM) * SUBSPACE_DIM
    return Quantiser.fit(
        _pad_or_truncate(unit_vectors, dim),
        min(max_label_count // LIST_ROWS + 2, MAX_LISTS),
    )


def _build_index(
    points: DataFrame, quantiser: Broadcast, min_cosine: float
) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> Batches:
        vectors = _pad_or_truncate(
            _l2_normalise(batch["vector"]), quantiser.value.centres.shape[1]
        )
        list_ids, codes, errors = quantiser.value.encode(vectors)
        probes = quantiser.value.probes(
            vectors, list_ids, _cosine_to_radius(min_cosine)
        )
        packed_codes = pack_binary(
            codes.ravel(), codes.shape[1] * np.arange(len(codes) + 1)
        )
        yield [
            *batch.columns,
            list_ids,
            packed_codes,
            errors,
            to_list_array(probes.nonzero()[1], lengths_to_offsets(probes.sum(axis=1))),
        ]

    input_df = points.select(
        "label", F.size("vector").alias("width"), "node", "count", "vector"
    )
    schema = "label string, width int, node long, count long, vector array<double>"
    return map_batches(
        input_df,
        encode_batch,
        f"{schema}, home int, code binary, error float, probes array<int>",
    )


def _search_index(
    index: DataFrame,
    quantiser: Broadcast,
    min_cosine: float,
    slice_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Return rows of `node`, a partial match count `links`, and the `root` of a tree spanning those matches."""
    members = index.withColumn("list", F.col("home"))
    queries = index.withColumn("list", F.explode("probes")).drop(
        "code", "error", "probes"
    )
    cell_counts = queries.groupBy(*_CELL_KEY).agg(
        F.count("*").alias("count"), F.expr("count_if(list = home) AS n_members")
    )
    cell_counts = workspace.store(cell_counts.where("n_members > 0"))
    slice_counts = cell_counts.selectExpr(
        *_CELL_KEY,
        f"ceil(n_members / {slice_rows}) AS members",
        f"ceil(count / {slice_rows}) AS searchers",
    )

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = join_skewed(
            df, slice_counts, _CELL_KEY, counts=cell_counts
        ).withColumn(salt_col, F.pmod(F.xxhash64("node"), salt_col))
        return salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )

    def search_tile(
        tile_members: pa.RecordBatch, tile_queries: pa.RecordBatch
    ) -> Batches:
        for start in range(
            0, len(tile_queries) if len(tile_members) else 0, _QUERY_BATCH_SIZE
        ):
            query_batch = tile_queries.slice(start, _QUERY_BATCH_SIZE)
            yield from _summarise_links(
                _compute_adjacency(
                    query_batch, tile_members, quantiser.value, min_cosine
                ),
                query_batch,
                tile_members,
            )

    tiles = assign_tiles(members, "members", "searchers"), assign_tiles(
        queries, "searchers", "members"
    )
    return map_cogroups(
        *tiles,
        [*_CELL_KEY, "members", "searchers"],
        search_tile,
        "node long, links long, root long",
    )


def _compute_adjacency(
    queries: pa.RecordBatch,
    members: pa.RecordBatch,
    quantiser: Quantiser,
    min_cosine: float,
) -> np.ndarray:
    """Return the adjacency matrix of queries (rows) and members (columns). Each edge appears once across all tasks."""
    unit_vectors = _l2_normalise(queries["vector"])
    codes = unpack_binary(members["code"])[0].reshape(len(members), -1)
    approx_distances = quantiser.distances(
        _pad_or_truncate(unit_vectors, quantiser.centres.shape[1]),
        members["list"][0].as_py(),
        codes,
    )
    adjacency = (
        approx_distances <= _cosine_to_radius(min_cosine) + members["error"].to_numpy()
    )

    # When two vectors probe each other's lists, only the one with the smaller node id emits the edge.
    probes, offsets = flatten(members["probes"])
    probe_mask = np.zeros((len(quantiser.centres), len(members)), bool)
    probe_mask[probes, offsets_to_row_indices(offsets)] = True
    has_smaller_id = queries["node"].to_numpy()[:, None] < members["node"].to_numpy()
    adjacency &= has_smaller_id | ~probe_mask[queries["home"].to_numpy()]

    rows = np.flatnonzero(adjacency.any(axis=1))
    columns = np.flatnonzero(adjacency.any(axis=0))
    if len(rows):
        adjacency[np.ix_(rows, columns)] &= (
            unit_vectors[rows] @ _l2_normalise(members["vector"].take(columns)).T
            >= min_cosine
        )
    return adjacency


def _summarise_links(
    adjacency: np.ndarray, queries: pa.RecordBatch, members: pa.RecordBatch
) -> Batches:
    rows = np.flatnonzero(adjacency.any(axis=1))
    columns = np.flatnonzero(adjacency.any(axis=0))
    if not len(rows):
        return
    adjacency = adjacency[np.ix_(rows, columns)]
    queries = queries.take(rows)
    members = members.take(columns)
    sentinel = np.iinfo(np.int64).max
    row_roots = None
    column_roots = members["node"].to_numpy()
    while not np.array_equal(
        row_roots, row_roots := np.where(adjacency, column_roots, sentinel).min(axis=1)
    ):
        column_roots = np.where(adjacency, row_roots[:, None], sentinel).min(axis=0)
    yield [queries["node"], adjacency @ members["count"].to_numpy(), row_roots]
    yield [members["node"], queries["count"].to_numpy() @ adjacency, column_roots]
