"""Group near-duplicate documents using a Jaccard similarity join on word shingles, with no false negatives.

Uses the filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). With shingles
sorted by ascending frequency, two similar sets must share a prefix token, so prefix tokens are the join key.

Near-duplicate groups can be huge, so their pairs are never fully enumerated. Identical texts are deduplicated. Each
text is first compared only with the most central text for each of its prefix tokens. The full join then runs only
between texts that are still in different connected components. No pair is verified twice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.llm.arrays import flatten
from monthwise.llm.shingles import assign_blocks, build_ordered_sets
from monthwise.llm.tasks import Batches, map_batches, text_bytes
from monthwise.operators.linking import connected_components
from monthwise.operators.lookups import join_skewed
from monthwise.sources.scratch import Workspace

SUFFIX_FILTER_DEPTH = 2

# Rows per slice of a hot key, for joins with wide rows or high fan-out.
_SLICE_ROWS = 500


def find_near_duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 75
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (minimum id in the connected component) for each row.

    Text is tokenised on ASCII whitespace, with A to Z lower-cased. A document's shingle set is its distinct n-grams
    of `words` words, or a single shingle of all its words if it is shorter. Two documents match if their Jaccard
    similarity is at least `percent` / 100. Shingles are compared by 55-bit hash.

    A null or blank text has an empty set and forms its own group. Duplicate rows each produce an output row.
    Sharing an id does not connect rows, and `component_id` is null only if all ids in the component are null.
    Empty input gives empty output. Other columns are ignored.
    """
    df = docs.select(F.col("doc_id").cast("long"), _text_digest())
    grouped = _with_groups(df, _group_distinct_texts(docs, words, percent))
    component_id = F.when(F.col("size") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    return grouped.select(
        "doc_id", F.col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 75
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one row with the minimum id per `find_near_duplicate_groups` group.

    Rows with null or blank text are always kept. All columns are preserved.
    """
    df = docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id").cast("long"),
        _text_digest(),
        _has_words(),
    )
    canonical_keys = (
        _group_distinct_texts(docs, words, percent)
        .where("is_keeper")
        .select("digest", _id_key("component_id"))
    )
    # Include the id in the join key to spread copies of the same text across tasks and avoid skew.
    non_blank = df.where("has_words").select("row", "digest", _id_key("doc_id"))
    deduplicated = non_blank.join(
        canonical_keys, canonical_keys.columns, "left_semi"
    ).dropDuplicates(canonical_keys.columns)
    return (
        deduplicated.select("row")
        .union(df.where("NOT has_words").select("row"))
        .select("row.*")
    )


def hamming_lower_bound(left: np.ndarray, right: np.ndarray, depth: int) -> int:
    """Return a lower bound on the Hamming distance of two sorted sets, using `depth` bisections (suffix filter)."""
    if not depth or not len(left) or not len(right):
        return abs(len(left) - len(right))
    middle = len(right) // 2
    split_index = int(left.searchsorted(right[middle]))
    pivot_found = int(split_index < len(left) and left[split_index] == right[middle])
    head_bound = hamming_lower_bound(left[:split_index], right[:middle], depth - 1)
    return (
        head_bound
        + 1
        - pivot_found
        + hamming_lower_bound(
            left[split_index + pivot_found :], right[middle + 1 :], depth - 1
        )
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_bytes(), 256)).alias("digest")


def _has_words() -> Column:
    return F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)).alias(
        "has_words"
    )


def _id_key(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias("id_key")


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    digest_counts = groups.select("digest", F.col("copies").alias("count"))
    return join_skewed(
        rows,
        groups.select("digest", "size", "component_id"),
        ["digest"],
        counts=digest_counts,
    )


def _group_distinct_texts(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Return `digest`, `copies`, shingle set `size`, `component_id` and the `is_keeper` flag for each distinct text."""
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("words must be positive, and percent between 1 and 100")
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        with Workspace(docs.sparkSession, "shingles") as shingle_workspace:
            by_text = docs.select(F.col("doc_id").cast("long"), text_bytes()).groupBy(
                "text"
            )
            distinct = by_text.agg(
                F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
            )
            blocks = shingle_workspace.store(
                assign_blocks(distinct.select("*", _text_digest()))
            )
            sets = workspace.store(build_ordered_sets(blocks, words, shingle_workspace))
        prefixes = workspace.store(_prefixes(sets, percent))

        centre_pairs = workspace.store(_pairs_with_centres(prefixes))
        groups = connected_components(_verified(centre_pairs, sets, percent))
        grouped = workspace.store(_with_group_id(prefixes, groups))
        remaining_pairs = workspace.store(
            _pairs_across_groups(grouped).join(
                centre_pairs, centre_pairs.columns, "left_anti"
            )
        )
        new_edges = workspace.store(_verified(remaining_pairs, sets, percent))
        if not new_edges.isEmpty():
            groups = connected_components(groups.union(new_edges))

        texts = workspace.store(_with_group_id(sets.drop("shared"), groups))
        canonical_expr = F.min(
            F.struct(F.col("first_id").isNull(), "first_id", "digest")
        ).alias("first")
        canonical_texts = texts.groupBy("group_id").agg(canonical_expr)
        return workspace.keep(
            join_skewed(texts, canonical_texts, ["group_id"]).selectExpr(
                "digest",
                "copies",
                "size",
                "first.first_id AS component_id",
                "digest = first.digest AS is_keeper",
            )
        )


def _with_group_id(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return rows.join(groups, "node", "left").withColumn(
        "group_id", F.coalesce("group_id", "node")
    )


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per shared `token` in each set's prefix, with the size bound `reach` at that position.

    The overlap of two sets is bounded by the tokens remaining in either set from their first common token onwards.
    `reach` is the largest size of the other set for which this bound still meets the threshold. Requiring each set's
    size to be at most the other's `reach` is the positional filter, which implies the length filter.
    """
    prefix = F.expr(
        f"slice(shared, 1, int(greatest(size(shared) - ({percent} * size + 99) div 100 + 1, 0)))"
    )
    with_prefix = sets.select(
        "node", "size", F.size("shared").alias("n_shared"), prefix.alias("prefix")
    )
    exploded = with_prefix.select(
        "node", "size", "n_shared", F.posexplode("prefix").alias("position", "token")
    )
    max_match_size = F.expr(
        f"bigint(n_shared - position) * {100 + percent} div {percent} - size"
    )
    return exploded.select("token", "node", "size", max_match_size.alias("reach"))


def _apply_size_filter(rows: DataFrame) -> DataFrame:
    return rows.where("size <= other_reach AND other_size <= reach")


def _deduplicate_pairs(rows: DataFrame) -> DataFrame:
    """Deduplicate unordered pairs so that two texts sharing several tokens are verified only once."""
    return rows.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    ).distinct()


def _pairs_with_centres(prefixes: DataFrame) -> DataFrame:
    """Pair each text with the centre of each of its prefix tokens: the text with the lowest share of rarer tokens."""
    centrality = (F.col("reach") / F.col("size")).alias("centrality")
    centres = prefixes.groupBy("token").agg(
        F.max(F.struct(centrality, "node", "size", "reach")).alias("centre")
    )
    centre_lookup = centres.selectExpr(
        "token",
        "centre.node other",
        "centre.size other_size",
        "centre.reach other_reach",
    )
    return _deduplicate_pairs(
        _apply_size_filter(
            join_skewed(prefixes, centre_lookup, ["token"]).where("node != other")
        )
    )


def _pairs_across_groups(prefixes: DataFrame) -> DataFrame:
    """Return all cross-group candidate pairs, joining texts to candidate groups first and then to their members."""
    # The smaller set of a pair needs `reach` >= its own size, so a shorter prefix is enough for the index.
    index = prefixes.where("reach >= size").selectExpr(
        "token",
        "group_id other_group",
        "node other",
        "size other_size",
        "reach other_reach",
    )
    group_bounds = index.groupBy("token", "other_group").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    candidate_groups = _apply_size_filter(
        join_skewed(prefixes, group_bounds, ["token"], slice_rows=_SLICE_ROWS)
    )
    candidate_groups = candidate_groups.where(
        "group_id != other_group AND other_size <= size"
    ).drop("other_size", "other_reach")
    candidate_pairs = join_skewed(
        candidate_groups, index, ["token", "other_group"], slice_rows=_SLICE_ROWS
    )
    return _deduplicate_pairs(
        _apply_size_filter(candidate_pairs).where(
            "(other_size, other) < (size AS other_size, node AS other)"
        )
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    def verify_batch(batch: pa.RecordBatch) -> Batches:
        left_sets, right_sets = (
            np.split(tokens, offsets[1:-1])
            for tokens, offsets in map(flatten, batch.columns[3:])
        )
        min_overlaps = -(-percent * batch["sizes"].to_numpy() // (100 + percent))
        yield batch.select(["node", "other"]).filter(
            list(map(_has_min_overlap, left_sets, right_sets, min_overlaps.tolist()))
        ).columns

    eligible_sets = sets.where(f"100L * size(shared) >= {percent} * size").select(
        "node", "size", "shared"
    )
    joined = pairs
    for join_key, lookup_df in (
        ("node", eligible_sets),
        ("other", eligible_sets.toDF("other", "other_size", "other_shared")),
    ):
        joined = join_skewed(
            joined,
            lookup_df,
            [join_key],
            slice_rows=_SLICE_ROWS,
            counts=pairs.groupBy(join_key).count(),
        )
    joined = joined.selectExpr(
        "node", "other", "size + other_size AS sizes", "shared", "other_shared"
    )
    return map_batches(joined, verify_batch, "node long, other long")


def _has_min_overlap(left: np.ndarray, right: np.ndarray, needed: int) -> bool:
    if (
        hamming_lower_bound(left, right, SUFFIX_FILTER_DEPTH)
        > len(left) + len(right) - 2 * needed
    ):
        return False
    return len(np.intersect1d(left, right, assume_unique=True)) >= needed
