"""Profiles of the raw exchange rate feed, before cleaning or overrides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.config import BASE_CURRENCY, ReportingConfig
from monthwise.operators.fx import find_rate_jumps
from monthwise.operators.lookups import anti_join
from monthwise.operators.tables import sort_by


def rate_jumps(rates: DataFrame, config: ReportingConfig) -> DataFrame:
    """Return rates with implausibly large changes, such as inverted or mistyped quotes."""
    jumps = find_rate_jumps(rates, "month", config.rate_move_limit)
    return sort_by(
        jumps.withColumn("pct_change", F.round("pct_change", 3)), "from_ccy", "month"
    )


def rate_gaps(rates: DataFrame) -> DataFrame:
    """Return months missing for one currency but present for another. Array sizes are bounded by the month count."""
    months_by_currency = rates.groupBy("from_ccy").agg(
        F.collect_set("month").alias("months")
    )
    all_months = rates.agg(F.collect_set("month")).scalar()
    gaps = months_by_currency.withColumn("gaps", F.array_except(all_months, "months"))
    return sort_by(gaps.select(F.explode("gaps").alias("month"), "from_ccy"))


def unconvertible(submissions: DataFrame, rates: DataFrame) -> DataFrame:
    """Return submissions in a foreign or blank currency that have no exchange rate for their month."""
    foreign = submissions.where(~F.col("currency").eqNullSafe(BASE_CURRENCY))
    rate_keys = rates.where(F.isnotnull("rate")).selectExpr(
        "month AS period_month", "from_ccy AS currency"
    )
    unmatched = anti_join(foreign, rate_keys, rate_keys.columns).select(
        "company_code", "period_month", "currency"
    )
    return sort_by(unmatched, "period_month", "company_code")
