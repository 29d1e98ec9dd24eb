"""Join a potentially skewed DataFrame to a smaller lookup table.

A table within Spark's broadcast threshold is broadcast to avoid a shuffle. A larger one is replicated once per
salt bucket, so the rows of a hot key are spread across many tasks. Adaptive query execution (AQE) alone is not
enough: it misses hot keys whose rows compress well, and cannot split a join against a freshly aggregated table.
AQE does still split any partitions that remain too large after salting (see `session.PLAN_SETTINGS`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.session import estimated_bytes, get_hot_group_threshold

SALT = "_salt"
SALT_VALUES = 4096
DEFAULT_SALT_BUCKETS = 16
MAX_SALTED_KEYS = 256
MAX_HOT_KEYS = 10_000

_SALT_BUCKET = "_lookup_slice"


def add_salt(df: DataFrame, hash_cols: Sequence[str] = ()) -> DataFrame:
    """Add a `SALT` column to enable skew handling in `lookup_join`. Spark prunes the column if it is unused.

    The salt is a hash of `hash_cols` if given. Otherwise it comes from the partition ID, which reads no columns and
    can separate even identical rows. Neither is random, so a retried task sends each row to the same partition.
    """
    salt_source = (
        f"hash({', '.join(hash_cols)})" if hash_cols else "spark_partition_id()"
    )
    return df.withColumn(SALT, F.expr(f"pmod({salt_source}, {SALT_VALUES})"))


def required_salt_buckets(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return each key's salt bucket count for `lookup_join`: 1 by default, scaled by row count for hot keys.

    The count is a scalar subquery, so it runs only if a lookup cannot broadcast, and only once for all lookups that
    share it. At most `MAX_SALTED_KEYS` keys are salted. Any key beyond that has under 1/`MAX_SALTED_KEYS` of the rows.
    """
    key_hash = F.xxhash64(*keys)
    num_buckets = F.ceil(F.count("*") / get_hot_group_threshold(df.sparkSession))
    bucket_counts = df.groupBy(key_hash.alias("key")).agg(
        F.least(num_buckets, F.lit(SALT_VALUES)).cast("int").alias("slices")
    )
    hot_keys = (
        bucket_counts.where("slices > 1")
        .orderBy(F.desc("slices"), "key")
        .limit(MAX_SALTED_KEYS)
    )
    buckets_by_key = hot_keys.agg(
        F.expr("map_from_entries(collect_list(struct(key, slices)))")
    ).scalar()
    return F.coalesce(F.try_element_at(buckets_by_key, key_hash), F.lit(1))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    slices: Column | int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Join `lookup_df` to `df` on `keys` and the optional condition `where`. Unsalted input uses a regular join.

    `slices` is the number of salt buckets. If it depends on the keys, their types must match on both sides.
    """
    if SALT not in df.columns:
        return _join(df, lookup_df, list(keys), how, where)
    if fits_broadcast(lookup_df):
        return _join(df, lookup_df.hint("broadcast"), list(keys), how, where)
    # Explode whole rows rather than just a bucket number. Otherwise, if the lookup table is already partitioned by
    # the unsalted keys, Spark would reuse that partitioning and shuffle `df` to match, defeating the salt.
    repeated_df = lookup_df.select(
        F.array_repeat(F.struct("*"), slices).alias("copies")
    )
    replicated_df = repeated_df.select(
        F.posexplode("copies").alias(_SALT_BUCKET, "copy")
    ).select(_SALT_BUCKET, "copy.*")
    return _join(
        df.withColumn(_SALT_BUCKET, F.col(SALT) % slices),
        replicated_df,
        [*keys, _SALT_BUCKET],
        how,
        where,
    ).drop(_SALT_BUCKET)


def _join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str, where: Column | None
) -> DataFrame:
    if where is None:
        return df.join(lookup_df, keys, how)
    right_keys = {key: f"_their_{key}" for key in keys}
    join_condition = (
        F.expr(
            " AND ".join(
                f"{key} = {right_key}" for key, right_key in right_keys.items()
            )
        )
        & where
    )
    return df.join(lookup_df.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def join_skewed(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    slice_rows: int = 20_000,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join two large DataFrames, salting the keys that are skewed in `left_df`.

    Each key gets enough salt buckets to hold about `slice_rows` rows each, and `right_df` is replicated only for
    keys with multiple buckets. This costs an extra scan of the keys of `left_df` unless precomputed `counts` are
    passed. At most `MAX_HOT_KEYS` hashes and counts are broadcast. Any key beyond that has under 1/`MAX_HOT_KEYS`
    of the rows and is joined in a single bucket.
    """
    key_hash = F.xxhash64(*keys).alias("_key")
    counts = (
        left_df.groupBy(key_hash).count()
        if counts is None
        else counts.select(key_hash, "count")
    )
    hot_keys = counts.where(F.col("count") > slice_rows).orderBy(
        F.desc("count"), "_key"
    )
    bucket_counts = F.broadcast(
        hot_keys.limit(MAX_HOT_KEYS).select(
            "_key", F.ceil(F.col("count") / slice_rows).alias("_ways")
        )
    )

    def with_bucket_count(df: DataFrame) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(bucket_counts, "_key", "left")
            .fillna({"_ways": 1})
        )

    hash_cols = [
        field.name
        for field in left_df.schema
        if field.dataType.typeName() not in ("array", "binary", "map")
    ]
    salt = F.pmod(F.xxhash64(*hash_cols, F.spark_partition_id()), "_ways").cast("int")
    replicas = F.posexplode(
        F.array_repeat(F.struct(*right_df.columns), F.col("_ways").cast("int"))
    ).alias(SALT, "copy")
    salted_df = with_bucket_count(left_df).select(*left_df.columns, salt.alias(SALT))
    return salted_df.join(
        with_bucket_count(right_df).select(replicas).select(SALT, "copy.*"),
        [*keys, SALT],
        how,
    ).drop(SALT)


def semi_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of `df` whose key exists in the smaller `lookup_df`. Handles skewed keys."""
    return _filter_by_keys(df, lookup_df, keys, "left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of `df` whose key is null or missing from the smaller `lookup_df`. Handles skewed keys."""
    return _filter_by_keys(df, lookup_df, keys, "left_anti")


def _filter_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return lookup_join(add_salt(df), lookup_df.select(*keys), keys, how).selectExpr(
        *df.columns
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's estimated size is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold
