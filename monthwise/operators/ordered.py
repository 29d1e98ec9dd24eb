"""Order-dependent operations on groups that may be heavily skewed.

A window function sorts each group in a single task, and Spark's exact `median` buffers each group in one task's
memory. These operators produce the same results without either bottleneck.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.flags import alias_columns
from monthwise.operators.lookups import fits_broadcast, semi_join, anti_join
from monthwise.operators.tables import union_all
from monthwise.session import get_hot_group_threshold
from monthwise.sources.scratch import materialize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by `order_by` (nulls first), with `aggregates` computed over all the key's rows.

    Map-side partial aggregation reduces each group to one row per task before the shuffle.
    """
    other_cols = [
        name for name in df.columns if name not in {*keys, *order_by, *aggregates}
    ]
    latest_row = F.expr(
        f"max(struct({', '.join([*order_by, *other_cols])})) AS _winner"
    )
    return (
        df.groupBy(*keys)
        .agg(latest_row, *alias_columns(aggregates))
        .select(*keys, "_winner.*", *aggregates)
    )


def sequence_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    value_cols: Sequence[str],
    weight: Column | None = None,
) -> DataFrame:
    """Number the rows within each group, sorted by `order_by`. Null keys form their own group.

    Adds `position` (1-based), `group_size`, and structs of `value_cols` from the preceding row (`previous`, null for
    the first row) and the group's last row (`final`). If `weight` is given, `position` is the cumulative weight
    including the current row and `group_size` is the total weight.

    Group sizes are computed eagerly, so `df` is scanned more than once and should be cheap to read.
    """
    weight = (F.lit(1) if weight is None else weight).cast("bigint")
    hot_threshold = get_hot_group_threshold(df.sparkSession)
    group_key = F.struct(*keys).alias("_group")
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    multi_row_groups = materialize(
        group_sizes.where("_rows > 1").select(group_key, "_rows"), "groups"
    )
    hot_groups = multi_row_groups.where(F.col("_rows") > hot_threshold)
    remaining_df = df.select("*", group_key)
    results = []
    # Single-row groups can skip the shuffle and sort, provided a broadcast join can identify them.
    if fits_broadcast(multi_row_groups):
        values = F.struct(*value_cols)
        singleton_cols = {
            "position": weight,
            "group_size": weight,
            "previous": F.when(F.lit(False), values),
            "final": values,
        }
        results.append(
            anti_join(remaining_df, multi_row_groups, ["_group"])
            .drop("_group")
            .withColumns(singleton_cols)
        )
        remaining_df = semi_join(remaining_df, multi_row_groups, ["_group"])
    if not hot_groups.isEmpty():
        hot_groups = materialize(hot_groups, "hot-groups")
        results.append(
            _sequence_by_range(
                semi_join(remaining_df, hot_groups, ["_group"]),
                order_by,
                value_cols,
                weight,
            )
        )
        remaining_df = anti_join(remaining_df, hot_groups, ["_group"])
    return union_all(
        [
            _sequence_in_window(
                remaining_df.drop("_group"), keys, order_by, value_cols, weight
            ),
            *results,
        ]
    )


def _sequence_in_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    value_cols: Sequence[str],
    weight: Column,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    values = F.struct(*value_cols)
    return df.withColumns(
        {
            "position": F.sum(weight).over(running_window),
            "group_size": F.sum(weight).over(full_window),
            "previous": F.lag(values).over(window),
            "final": F.last(values).over(full_window),
        }
    )


def _sequence_by_range(
    df: DataFrame, order_by: Sequence[Column], value_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Range-partition each `_group`, sequence each partition, then combine the results using partition offsets."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = df.repartitionByRange(num_partitions, "_group", *order_by)
    # Range boundaries are sampled, so materialize the rows to ensure both branches see the same partitions.
    materialized_df = materialize(
        partitioned_df.withColumn("_slice", F.spark_partition_id()), "slices"
    )
    sequenced_df = _sequence_in_window(
        materialized_df, ["_group", "_slice"], order_by, value_cols, weight
    )

    window = Window.partitionBy("_group").orderBy("_slice")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        sequenced_df.select("_group", "_slice", "group_size", "final")
        .dropDuplicates(["_group", "_slice"])
        .select(
            "_group",
            "_slice",
            (F.sum("group_size").over(window) - F.col("group_size")).alias("_offset"),
            F.sum("group_size").over(full_window).alias("_size"),
            F.lag("final").over(window).alias("_before"),
            F.last("final").over(full_window).alias("_final"),
        )
    )
    return sequenced_df.join(offsets_df, ["_group", "_slice"]).select(
        *df.drop("_group").columns,
        (F.col("_offset") + F.col("position")).alias("position"),
        F.col("_size").alias("group_size"),
        F.coalesce("previous", "_before").alias("previous"),
        F.col("_final").alias("final"),
    )


def exact_order_statistics(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's minimum (`least`), maximum (`greatest`) and middle values (`lower_middle`, `upper_middle`).

    `value_counts` has one row per group and `value`, with its frequency in `occurrences`. Null values are ignored,
    and an all-null group returns nulls. The exact median is the mean of the two middle values.
    """
    value = F.col("value")
    ranked_df = sequence_rows(
        value_counts,
        keys,
        [value],
        ["value"],
        F.when(value.isNull(), 0).otherwise(F.col("occurrences")),
    )
    twice_position = F.col("position") * 2
    group_size = F.col("group_size")
    return ranked_df.groupBy(*keys).agg(
        F.min(value).alias("least"),
        F.min(F.when(twice_position >= group_size, value)).alias("lower_middle"),
        F.min(F.when(twice_position > group_size, value)).alias("upper_middle"),
        F.max(value).alias("greatest"),
    )
