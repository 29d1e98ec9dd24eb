"""Defect counts by receipt date, giving early warning of issues that will block the monthly build."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.config import ReportingConfig
from monthwise.functions.flags import is_true
from monthwise.functions.text import clean_code
from monthwise.operators.lookups import add_salt
from monthwise.operators.staging import resolve_companies
from monthwise.quality.assertions import (
    has_malformed_code,
    has_unusual_lag,
    has_wrong_period_end,
)

DAY = "source_extract_date"
COUNTS = (
    "rows_received",
    "bad_code_format",
    "unmapped_code",
    "bad_period_end",
    "outside_window",
)


def count_daily_defects(
    submissions: DataFrame,
    companies: DataFrame,
    code_aliases: DataFrame,
    config: ReportingConfig,
) -> DataFrame:
    """Count the raw rows, including duplicates, and the rows with each defect per receipt date."""
    row_conditions = {
        "rows_received": F.lit(True),
        "bad_code_format": has_malformed_code(config.code_length),
        "bad_period_end": is_true(has_wrong_period_end()),
        "outside_window": has_unusual_lag(config),
    }
    flagged = submissions.select(
        DAY,
        *(
            condition.cast("int").alias(name)
            for name, condition in row_conditions.items()
        ),
    )
    # Lookup joins only fan out matched rows, so each unmapped row is counted once.
    cleaned = submissions.select(
        DAY, clean_code("company_code").alias("company_code"), "period_month"
    )
    unmapped = resolve_companies(add_salt(cleaned), companies, code_aliases).where(
        F.isnull("company_id")
    )
    return merge_daily_counts(
        flagged.unionByName(
            unmapped.selectExpr(DAY, "1 AS unmapped_code"), allowMissingColumns=True
        )
    )


def merge_daily_counts(counts: DataFrame) -> DataFrame:
    """Sum partial counts, such as those from multiple batches, into one row per day."""
    return (
        counts.groupBy(DAY).agg(*(F.sum(name).alias(name) for name in COUNTS)).fillna(0)
    )
