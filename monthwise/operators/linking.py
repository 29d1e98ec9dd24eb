"""Record linkage without a cross join: fuzzy matching of codes, and connected components over shared keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.operators.lookups import lookup_join, add_salt
from monthwise.sources.scratch import materialize


def find_single_edit_pairs(query_df: DataFrame, ref_df: DataFrame) -> DataFrame:
    """Return all pairs of query and reference strings that differ by one insertion, deletion or substitution.

    Each input has a single column. The names must differ, and the result has both. Each string generates blocking
    keys that only strings within one edit can share, so the cost of the join scales with the number of matches.
    """
    (query_col,), (ref_col,) = query_df.columns, ref_df.columns
    query_text = F.col(query_col)
    ref_text = F.col(ref_col)
    no_deletion = F.lit(0)
    position = F.col("_position")

    # A blocking key hashes a position and the reference string with that character deleted. Position 0 deletes nothing.
    index_df = _explode_positions(ref_df, query_df).select(
        ref_col, F.xxhash64(position, _delete_char_at_position(ref_text)).alias("_key")
    )
    substitution_key = F.xxhash64(position, _delete_char_at_position(query_text))
    deletion_key = F.xxhash64(position + 1, query_text)
    insertion_key = F.xxhash64(no_deletion, _delete_char_at_position(query_text))
    probe_keys = F.explode(F.array(substitution_key, deletion_key, insertion_key))
    probe_df = _explode_positions(query_df, ref_df).select(
        query_col, probe_keys.alias("_key")
    )

    pairs = probe_df.join(index_df, "_key").where(
        F.levenshtein(query_text, ref_text, 1) == 1
    )
    return pairs.select(query_col, ref_col).distinct()


def _explode_positions(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Explode each string into positions 0 to its length, if `other_df` has a string within 1 of that length."""
    length = F.length(df.columns[0])
    other_length = F.length(other_df.columns[0])
    candidate_lengths = other_df.select(
        F.explode(F.sequence(other_length - 1, other_length + 1)).alias("_length")
    ).distinct()
    # Always safe to broadcast: a million distinct lengths would require half a trillion characters.
    candidates = df.distinct().join(
        F.broadcast(candidate_lengths), length == F.col("_length"), "left_semi"
    )
    return candidates.withColumn("_position", F.explode(F.sequence(F.lit(0), length)))


def _delete_char_at_position(text: Column) -> Column:
    position = F.col("_position")
    return F.concat(F.left(text, position - 1), F.substr(text, position + 1))


def connected_components_by_key(
    memberships: DataFrame, node_col: str, key_col: str
) -> DataFrame:
    """Find connected components, treating nodes that share a key as adjacent.

    Returns `node_col` and `group_id`, the minimum node in the component. The minimum node itself is omitted from
    the result.
    """
    # Represent each shared key as a star graph centred on its minimum node.
    hubs = (
        memberships.groupBy(key_col)
        .agg(F.min(node_col).alias("low"), F.max(node_col).alias("top"))
        .where("low < top")
    )
    return connected_components(
        lookup_join(add_salt(memberships), hubs.drop("top"), [key_col], "inner").select(
            node_col, "low"
        )
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Find the connected components of the two-column edge list `pairs`.

    Returns the first column and `group_id`, the minimum node in the component, for every node except that
    minimum. Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014): the number of iterations is logarithmic in the path length, and the
    number of edges never increases.
    """
    src_col, dst_col = pairs.columns
    # Direct each edge from its `high` node to its `low` node.
    directed_edges = pairs.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = materialize(
        directed_edges.where(F.col("high") != F.col("low")).distinct(), "links"
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges.toDF(src_col, "group_id")


def _with_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("least")
    )
    return lookup_join(add_salt(edges), min_neighbours, [node_col])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(edges, "low")
        .select("high", F.coalesce("least", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_edges = (
        _with_min_neighbour(edges, "high")
        .select(F.explode(F.array("high", "low")), "least")
        .toDF("high", "low")
    )
    return new_edges.where(F.col("high") != F.col("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "member")
    degrees = endpoints.groupBy("member").agg(
        F.count("*").alias("links"), F.bool_or(F.col("end") == "high").alias("points")
    )
    return degrees.where(F.col("points") & (F.col("links") > 1)).isEmpty()
