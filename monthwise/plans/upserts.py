"""Partition-level upserts for tables with one row per company-month.

Tables are partitioned by month and hash bucket of `company_id`, and an upsert rewrites only the partitions that
contain changed rows. Partitions stay balanced regardless of how many submissions a company sends.

Bucketing uses the same hash as Spark's hash partitioning. Rows repartitioned by company into a multiple of the bucket
count can therefore be grouped, joined and written without another shuffle, and each task writes to a single bucket.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.operators.lookups import fits_broadcast
from monthwise.operators.versions import merge_summaries
from monthwise.schemas import COMPANY_MONTH
from monthwise.session import estimated_bytes, estimate_task_count
from monthwise.sources.scratch import scratch_table
from monthwise.sources.warehouse import Draft, Release

# Bucket count for a new warehouse, fixed from then on. If unset, it is derived from the number of companies.
BUCKETS_SETTING = "spark.monthwise.companyBuckets"
COMPANIES_PER_BUCKET = 250_000

_BUCKETS_METADATA_KEY = "buckets_per_month"
_HASH_METADATA_KEY = "bucket_hash"
# A partition ID encodes the month and bucket as YYYYMM * _BUCKET_RANGE + bucket ID.
_BUCKET_RANGE = 10**7
_SMALL_TASK_BYTES = 512 << 10


def init_bucket_count(draft: Draft, companies: DataFrame) -> None:
    """Set the bucket count if the warehouse has none. Call this before the other operations in this module."""
    if _BUCKETS_METADATA_KEY not in draft.notes:
        configured_count = draft.spark.conf.get(BUCKETS_SETTING, None)
        draft.notes[_BUCKETS_METADATA_KEY] = int(
            configured_count or companies.count() // COMPANIES_PER_BUCKET + 1
        )
        draft.notes[_HASH_METADATA_KEY] = "hash"


def has_buckets(release: Release) -> bool:
    """Return whether `init_bucket_count` has been applied to the warehouse."""
    return _BUCKETS_METADATA_KEY in release.notes


def get_buckets_for_rows(draft: Draft, df: DataFrame) -> set[int]:
    """Return the bucket IDs for the companies in `df`."""
    return set(df.agg(F.collect_set(_bucket_id(draft))).first()[0])


def get_partitions_for_rows(draft: Draft, df: DataFrame) -> list[int]:
    """Return the partition IDs for the company-months in `df`."""
    return df.agg(F.collect_set(_partition_id(draft))).first()[0]


def get_partition_month(partition: int) -> date:
    """Return the first day of a partition's month."""
    return date(*divmod(partition // _BUCKET_RANGE, 100), 1)


def list_partitions(
    draft: Draft, table: str, buckets: Collection[int] | None = None
) -> list[int]:
    """List a table's partition IDs, optionally filtered to `buckets`."""
    return [
        p
        for p in map(int, draft.folders(table))
        if buckets is None or p % _BUCKET_RANGE in buckets
    ]


def get_earliest_month_by_bucket(draft: Draft, companies: DataFrame) -> dict[int, date]:
    """Return the earliest `since` month in `companies` for each bucket."""
    return dict(companies.groupBy(_bucket_id(draft)).agg(F.min("since")).collect())


def list_partitions_since(
    draft: Draft, table: str, since: Mapping[int, date]
) -> list[int]:
    """List a table's partition IDs for each bucket in `since`, from that bucket's start month onwards."""
    return [
        p
        for p in list_partitions(draft, table, since)
        if get_partition_month(p) >= since[p % _BUCKET_RANGE]
    ]


def estimate_bucket_tasks(
    draft: Draft, stored: DataFrame, buckets: Collection[int] = ()
) -> int:
    """Estimate the task count for repartitioning `stored` by company, given the `buckets` it spans (default: all)."""
    n_buckets = draft.notes[_BUCKETS_METADATA_KEY]
    cores = draft.spark.sparkContext.defaultParallelism
    active_tasks = max(
        2,
        min(cores, int(estimated_bytes(stored)) // _SMALL_TASK_BYTES),
        estimate_task_count(stored),
    )
    return n_buckets * -(-active_tasks // (len(buckets) or n_buckets))


def repartition_by_bucket(
    draft: Draft, df: DataFrame, size_ref: DataFrame, partitions: Sequence[int] = ()
) -> DataFrame:
    """Repartition `df` by company for writing to `partitions` (default: all), estimating its size from `size_ref`."""
    return df.repartition(
        estimate_bucket_tasks(draft, size_ref, {p % _BUCKET_RANGE for p in partitions}),
        "company_id",
    )


def overwrite_partitions(
    draft: Draft, table: str, partitions: Sequence[int], df: DataFrame
) -> None:
    """Drop `partitions` and write `df`, which must already be repartitioned by bucket."""
    draft.put_many(table, partitions, df, _partition_id(draft))


def overwrite_table(draft: Draft, table: str, df: DataFrame) -> None:
    """Overwrite the whole table with `df`, which must already be repartitioned by bucket."""
    overwrite_partitions(
        draft, table, list_partitions(draft, table) if table in draft else [], df
    )


def get_retained_rows(
    draft: Draft, table: str, partitions: Sequence[int], replaced: DataFrame
) -> DataFrame:
    """Return the rows in `partitions` that do not match `replaced`, ready for `overwrite_partitions`.

    `replaced` must be materialized and have `company_id` plus either `period_month` (a single month) or `since`
    (that month onwards). Rows are shuffled only if `replaced` is too large to broadcast.
    """
    df = draft.read(table, partitions)
    if fits_broadcast(replaced):
        replaced = replaced.hint("broadcast")
    else:
        df, replaced = repartition_by_bucket(
            draft, df, df, partitions
        ), repartition_by_bucket(draft, replaced, df, partitions)
    month_col, operator = (
        ("since", ">=") if "since" in replaced.columns else ("period_month", "=")
    )
    keys = replaced.selectExpr("company_id AS _company", f"{month_col} AS _month")
    return df.join(
        keys,
        F.expr(f"company_id = _company AND period_month {operator} _month"),
        "left_anti",
    )


def upsert_changes(
    draft: Draft, table: str, old: DataFrame, new: DataFrame
) -> list[int]:
    """Replace the existing rows `old` with `new`. Rewrite only the partitions that differ and return their IDs."""
    before, after = (
        df.select(*COMPANY_MONTH, F.struct(*new.columns)) for df in (old, new)
    )
    joined = before.toDF(*COMPANY_MONTH, "old").join(
        after.toDF(*COMPANY_MONTH, "new"), COMPANY_MONTH, "full"
    )
    with scratch_table(
        draft.spark, joined.where("NOT old <=> new").drop("old"), "changes"
    ) as changes:
        if partitions := get_partitions_for_rows(draft, changes):
            df = repartition_by_bucket(
                draft,
                changes.where("new IS NOT NULL").select("new.*"),
                changes,
                partitions,
            )
            overwrite_partitions(
                draft,
                table,
                partitions,
                df.unionByName(
                    get_retained_rows(draft, table, partitions, changes.drop("new"))
                ),
            )
    return partitions


def upsert_summaries(
    draft: Draft, table: str, partitions: Sequence[int], incoming: DataFrame
) -> None:
    """Merge the materialized version summaries of previously unseen submissions into the summary table."""
    if table not in draft:
        overwrite_partitions(
            draft,
            table,
            partitions,
            repartition_by_bucket(draft, incoming, incoming, partitions),
        )
        return

    def merge_incoming(target: DataFrame, size_ref: DataFrame) -> DataFrame:
        combined = repartition_by_bucket(
            draft, incoming.unionByName(target), size_ref, partitions
        )
        return merge_summaries(combined).selectExpr(*incoming.columns)

    keys = incoming.select(*COMPANY_MONTH)
    existing = draft.read(table, partitions)
    if fits_broadcast(keys):
        matched = existing.join(keys.hint("broadcast"), COMPANY_MONTH, "left_semi")
        merged = merge_incoming(matched, incoming).unionByName(
            get_retained_rows(draft, table, partitions, keys)
        )
    else:
        merged = merge_incoming(existing, incoming.unionByName(existing))
    overwrite_partitions(draft, table, partitions, merged)


def _bucket_id(draft: Draft) -> Column:
    # Always use the hash function the warehouse was created with.
    return F.expr(
        f"pmod({draft.notes.get(_HASH_METADATA_KEY, 'xxhash64')}(company_id), {draft.notes[_BUCKETS_METADATA_KEY]})"
    )


def _partition_id(draft: Draft) -> Column:
    return (F.year("period_month") * 100 + F.month("period_month")).cast(
        "bigint"
    ) * _BUCKET_RANGE + _bucket_id(draft)
