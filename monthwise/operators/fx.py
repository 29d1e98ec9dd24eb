"""Exchange rates for converting to the base currency. Missing monthly rates are never forward-filled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.config import BASE_CURRENCY, ReportingConfig
from monthwise.functions.dates import month_start
from monthwise.functions.flags import is_true
from monthwise.functions.numbers import growth_rate
from monthwise.functions.text import clean_code
from monthwise.operators.lookups import lookup_join, add_salt
from monthwise.operators.spine import reporting_months
from monthwise.sources.scratch import materialize

RATE_KEY = ["rate_month", "from_ccy"]


def stage_rates(rates: DataFrame, overrides: DataFrame) -> DataFrame:
    """Apply reviewed overrides to the rate feed, keeping the original rate as `source_rate`.

    Overrides update existing rates but never insert new ones. Duplicate keys on either side fan out in the join
    and are left for the data quality checks to detect.
    """
    key_cols = {"rate_month": month_start("month"), "from_ccy": clean_code("from_ccy")}
    source_rates = rates.withColumns(key_cols).withColumnRenamed("rate", "source_rate")
    override_rates = overrides.withColumns(key_cols).select(*RATE_KEY, "rate", "reason")
    return source_rates.join(override_rates, RATE_KEY, "left").select(
        *RATE_KEY,
        clean_code("to_ccy").alias("to_ccy"),
        F.coalesce("rate", "source_rate").alias("rate"),
        "source_rate",
        F.isnotnull("rate").alias("is_overridden"),
        F.col("reason").alias("override_reason"),
        "rate_source",
    )


def deduplicate_rates(staged_rates: DataFrame) -> DataFrame:
    """Keep the highest rate per month and currency, so duplicates cannot fan out the join to submissions."""
    return staged_rates.groupBy(*RATE_KEY).agg(
        F.max("rate").alias("rate"), F.bool_or("is_overridden").alias("is_overridden")
    )


def attach_fx_rate(df: DataFrame, staged_rates: DataFrame) -> DataFrame:
    """Add `fx_rate` and `is_fx_rate_overridden` for each row's `period_month` and `currency`."""
    fx_cols = {
        "fx_rate": F.when(F.col("currency") == BASE_CURRENCY, 1.0).otherwise(
            F.col("fx_rate")
        ),
        "is_fx_rate_overridden": is_true("is_fx_rate_overridden"),
    }
    join_keys = ["period_month", "currency"]
    # Materialize the rates to get accurate size statistics. Spark's plan-based estimate is 1000x too high.
    rates = materialize(
        deduplicate_rates(staged_rates).toDF(*join_keys, *fx_cols), "rates"
    )
    joined_df = lookup_join(add_salt(df, ["company_id"]), rates, join_keys)
    return joined_df.withColumns(fx_cols).selectExpr(*df.columns, *fx_cols)


def add_base_currency_rates(
    staged_rates: DataFrame, config: ReportingConfig
) -> DataFrame:
    """Return the deduplicated foreign rates plus a base currency rate of 1 for every reporting or quoted month."""
    foreign_rates = deduplicate_rates(
        staged_rates.where(F.col("from_ccy") != BASE_CURRENCY)
    )
    months = (
        staged_rates.select("rate_month")
        .union(reporting_months(staged_rates.sparkSession, config))
        .distinct()
    )
    base_rates = months.withColumns(
        {
            "from_ccy": F.lit(BASE_CURRENCY),
            "rate": F.lit(1.0),
            "is_overridden": F.lit(False),
        }
    )
    return foreign_rates.unionByName(base_rates)


def find_rate_jumps(rates: DataFrame, month_col: str, threshold: float) -> DataFrame:
    """Return rates whose relative change from the currency's previous quote exceeds `threshold` in either direction.

    Changes from zero to non-zero are included. One bad rate is usually flagged twice: at the spike and the reversal.
    The feed grows with time rather than portfolio size, so a plain window is sufficient.
    """
    window = Window.partitionBy("from_ccy").orderBy(month_col, F.asc_nulls_last("rate"))
    lagged_df = rates.select(
        month_col, "from_ccy", "rate", F.lag("rate").over(window).alias("prev_rate")
    )
    changed_from_zero = (F.col("prev_rate") == 0) & (F.col("rate") != 0)
    return lagged_df.withColumn("pct_change", growth_rate("rate", "prev_rate")).where(
        (F.abs("pct_change") > threshold) | changed_from_zero
    )
