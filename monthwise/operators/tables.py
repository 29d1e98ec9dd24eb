"""Utilities to union, repartition, sort and diff DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.flags import (
    is_distinct_from,
    first_matching_label,
    matching_labels,
)
from monthwise.session import estimated_bytes

_SMALL_SPLIT_BYTES = 4 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame whose input is too small to use all cores. Larger ones are returned unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if estimated_bytes(df) < parallelism * _SMALL_SPLIT_BYTES
        else df
    )


def with_redundant_values_elided(
    df: DataFrame, column_map: Mapping[str, str], func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `func`, which must only store or shuffle rows, with redundant values nulled out to reduce data size.

    `column_map` maps each column to a base column it usually equals. Equal values are elided, then restored.
    """
    elided = {
        name: F.expr(f"if({name} <=> {base}, NULL, struct({name}))")
        for name, base in column_map.items()
    }
    restored = {
        name: F.expr(f"if({name} IS NULL, {base}, {name}.{name})")
        for name, base in column_map.items()
    }
    return func(df.withColumns(elided)).withColumns(restored)


def sort_by(df: DataFrame, *sort_keys: str) -> DataFrame:
    """Sort by `sort_keys` in ascending order with nulls last.

    The remaining columns break ties to make the order deterministic. The source partition ID is the final sort
    key, so that large numbers of identical rows can be split across tasks.
    """
    tiebreakers = [name for name in df.columns if name not in sort_keys]
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    return tagged_df.orderBy(
        *map(F.asc_nulls_last, [*sort_keys, *tiebreakers, "_origin"])
    ).drop("_origin")


def change_type(in_old: Column, in_new: Column) -> Column:
    """Classify a known difference between two tables as `added`, `deleted` or `edited`."""
    return first_matching_label(
        {"added": ~in_old, "deleted": ~in_new}, otherwise="edited"
    )


def diff_by_key(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return rows that were added, deleted, or edited in any of `compare_columns`. `keys` must be unique and non-null.

    The result has the keys, `change`, `changed_columns`, and the structs `old` and `new`. Each struct holds that
    side's `compare_columns` and `extra_columns`, or is null if that side has no matching row.
    """
    values = F.struct(*compare_columns, *extra_columns)
    joined_df = old.select(*keys, values.alias("old")).join(
        new.select(*keys, values.alias("new")), list(keys), "full"
    )
    in_old = F.isnotnull("old")
    in_new = F.isnotnull("new")
    changed_columns = matching_labels(
        {
            name: is_distinct_from(f"old.{name}", f"new.{name}")
            for name in compare_columns
        }
    )
    diff_df = joined_df.select(
        *keys,
        change_type(in_old, in_new).alias("change"),
        F.when(in_old & in_new, changed_columns)
        .otherwise(F.array())
        .alias("changed_columns"),
        "old",
        "new",
    )
    return diff_df.where(
        (F.col("change") != "edited") | (F.size("changed_columns") > 0)
    )


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between two keyless tables, using null-safe comparison."""
    signed_df = old.withColumn("_copies", F.lit(-1)).unionByName(
        new.withColumn("_copies", F.lit(1))
    )
    net_counts_df = signed_df.groupBy(*old.columns).agg(
        F.sum("_copies").alias("_copies")
    )
    return net_counts_df.where(F.col("_copies") != 0).drop("_copies")
