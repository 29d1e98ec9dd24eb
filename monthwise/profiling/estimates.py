"""Approximate profiles that run in a single pass with fixed memory per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.operators.rollup import ALL, or_unknown
from monthwise.operators.spine import REPORTED, has_status

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
DISTRIBUTION_METRICS = (
    "gross_churn_pct",
    "headcount",
    "revenue_per_head_gbp",
    "arr_growth_mom_pct",
    "revenue_growth_mom_pct",
)


def profile_columns(df: DataFrame, by: str) -> DataFrame:
    """Return null and approximate distinct counts for every other column, grouped by the string column `by`.

    An overall `All` group is computed by merging the per-group sketches, so each row is read and hashed only once.
    """

    def build_column_stats(name: str) -> Column:
        hashed = F.when(F.isnotnull(name), F.xxhash64(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("filled"),
            F.hll_sketch_agg(hashed, SKETCH_BITS).alias("sketch"),
        )

    column_stats = F.array(
        *(build_column_stats(name) for name in df.columns if name != by)
    )
    grouped = df.groupBy(by).agg(
        F.count("*").alias("rows"), column_stats.alias("columns")
    )
    exploded = grouped.select(by, "rows", F.inline("columns")).withColumn(
        by, F.explode(F.array(by, F.lit(ALL)))
    )
    return exploded.groupBy(by, "column_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.col("rows") - F.col("filled")).alias("null_count"),
        F.least(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.sum("filled")
        ).alias("distinct_estimate"),
    )


def estimate_metric_percentiles(
    fact: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate each metric's percentiles per sector over the reported months, to help set outlier thresholds."""
    reported = fact.where(has_status(REPORTED)).withColumn(
        "sector", or_unknown("sector")
    )
    values = reported.unpivot(
        "sector", list(DISTRIBUTION_METRICS), "metric", "value"
    ).where(F.isnotnull("value"))
    fractions = [percentile / 100 for percentile in percentiles]
    stats = values.groupBy("sector", "metric").agg(
        F.count("*").alias("value_count"),
        F.percentile_approx("value", fractions, PERCENTILE_ACCURACY).alias("estimates"),
    )
    estimates = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    ).alias("percentile", "estimate")
    return stats.select("*", estimates).select(
        "sector", "metric", "percentile", "value_count", "estimate"
    )
