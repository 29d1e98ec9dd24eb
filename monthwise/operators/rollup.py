"""Aggregate the company fact table by fund, portfolio and other segments.

Every measure is a count, a sum or a ratio of sums, never a mean of company ratios. This allows partial
aggregation within each task, so a fund that holds most of the companies does not skew the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.flags import alias_columns
from monthwise.functions.numbers import growth_rate, safe_divide, stable_sum
from monthwise.functions.reuse import reused
from monthwise.operators.fact import AMOUNT_METRICS, HORIZONS
from monthwise.operators.spine import NOT_EXPECTED, REPORTED, has_status
from monthwise.schemas import NODE_MONTH, ROLLUP_SCHEMA, require_schema

PORTFOLIO_NAME = "Portfolio"
PORTFOLIO_NODE = "portfolio"
FUND_NODE = "fund"

# Report labels for dimensions that are not grouped by (ALL) and for null values (UNKNOWN).
ALL = "All"
UNKNOWN = "Unknown"


def or_unknown(attribute: str) -> Column:
    """Return the attribute value unchanged, or `Unknown` if it is null."""
    return F.coalesce(attribute, F.lit(UNKNOWN))


def fund_node_name() -> Column:
    """Return the fund node name. A null fund defaults to the portfolio name, which a data quality check blocks."""
    return F.coalesce("fund", F.lit(PORTFOLIO_NAME))


def rollup_by_hierarchy(
    df: DataFrame, measures: Mapping[str, Column], group_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `measures` by month and `group_by` at fund and portfolio level in a single pass."""
    keys = ["period_month", *group_by]
    node_type = F.when(F.grouping("fund") == 0, FUND_NODE).otherwise(PORTFOLIO_NODE)
    grouped = df.groupingSets([keys, [*keys, "fund"]], *keys, "fund")
    rollup_df = grouped.agg(node_type.alias("node_type"), *alias_columns(measures))
    return rollup_df.withColumn("node_name", fund_node_name()).selectExpr(
        *NODE_MONTH, *group_by, *measures
    )


def build_portfolio_rollup(fact: DataFrame) -> DataFrame:
    """Return the headline measures per month and node, matching `schemas.ROLLUP_SCHEMA` exactly."""
    return require_schema(rollup_by_hierarchy(fact, headline_measures()), ROLLUP_SCHEMA)


@reused
def headline_measures() -> Mapping[str, Column]:
    """Return the headline aggregate expressions over the fact table, keyed by name. All include outliers."""
    revenue = stable_sum(F.col("revenue_gbp"))
    headcount = included_headcount(F.col("headcount"))
    measures = {
        "companies_expected": F.count_if(~has_status(NOT_EXPECTED)),
        "companies_reported": F.count_if(has_status(REPORTED)),
        "companies_headcount_flagged": F.count_if("is_headcount_outlier"),
        "companies_churn_flagged": F.count_if("is_churn_value_outlier"),
        "arr_gbp": stable_sum(F.col("arr_gbp")),
        "revenue_gbp": revenue,
        "headcount": headcount,
        "gross_churn_pct_arr_weighted": weighted_mean(
            F.col("gross_churn_pct"), F.col("arr_gbp")
        ),
        "revenue_per_head_gbp": safe_divide(revenue, headcount),
    }
    for metric in AMOUNT_METRICS:
        for horizon, suffix, _ in HORIZONS:
            current = F.col(f"{metric}_gbp")
            prior = F.col(f"{metric}_gbp_{suffix}")
            measures[f"{metric}_growth_{horizon}_lfl_pct"] = like_for_like_growth(
                current, prior
            )
    return measures


def included_headcount(headcount: Column) -> Column:
    """Sum headcount over the companies whose monetary amounts are also included."""
    return F.sum(F.when(F.col("is_headcount_included"), headcount))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Compute the weighted mean over rows where both the value and the weight are non-null."""
    return safe_divide(stable_sum(value * weight), _sum_where_present(weight, value))


def like_for_like_growth(current: Column, prior: Column) -> Column:
    """Compute aggregate growth over rows that have both values, so coverage changes do not count as growth."""
    return growth_rate(
        _sum_where_present(current, prior), _sum_where_present(prior, current)
    )


def _sum_where_present(amount: Column, required_column: Column) -> Column:
    return stable_sum(F.when(required_column.isNotNull(), amount))
