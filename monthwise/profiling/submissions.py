"""Profiles of the raw submissions, including duplicates and superseded versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.config import BASE_CURRENCY, ReportingConfig
from monthwise.functions.dates import is_valid_in, month_end, month_key, month_start
from monthwise.functions.flags import first_matching_label, is_true, alias_columns
from monthwise.functions.numbers import (
    safe_subtract,
    round_half_up,
    rounded_change,
    to_decimal,
)
from monthwise.functions.text import fold_code, is_uppercase_code, strip_padding
from monthwise.operators.lookups import (
    lookup_join,
    semi_join,
    add_salt,
    required_salt_buckets,
)
from monthwise.operators.ordered import (
    exact_order_statistics,
    latest_per_key,
    sequence_rows,
)
from monthwise.operators.spine import build_company_spine
from monthwise.operators.staging import lifecycle_months
from monthwise.operators.tables import sort_by
from monthwise.quality.assertions import (
    days_after_month_end,
    has_unusual_lag,
    has_wrong_period_end,
    find_orphan_rows,
)
from monthwise.schemas import METRICS, SUBMISSION_COLUMNS
from monthwise.sources.scratch import materialize

CODE_MONTH = ["company_code", "period_month"]
CURRENT_CODE = "company_code_clean"
COPIES = "n_copies"

# Report relative headcount changes above this threshold between two submitted months.
HEADCOUNT_JUMP_THRESHOLD = 0.5


def with_current_code(
    submissions: DataFrame, companies: DataFrame, code_aliases: DataFrame
) -> DataFrame:
    """Add `company_code_clean`: the current code if an alias is valid for the month, otherwise the normalised code.

    This tracks a company across code changes. If several aliases match, the minimum code is used to avoid join fan-out.
    """
    normalised = submissions.withColumn("raw_code", fold_code("company_code"))
    aliases = code_aliases.join(
        companies.select("company_id", "company_code"), "company_id"
    )
    code_mapping = (
        semi_join(
            normalised.select("raw_code", "period_month"), code_aliases, ["raw_code"]
        )
        .distinct()
        .join(aliases, "raw_code")
        .where(is_valid_in("period_month"))
        .groupBy("raw_code", "period_month")
        .agg(F.min("company_code").alias("new_code"))
    )
    joined = lookup_join(
        add_salt(normalised),
        materialize(code_mapping, "renames"),
        ["raw_code", "period_month"],
    )
    return joined.select(
        *submissions.columns, F.coalesce("new_code", "raw_code").alias(CURRENT_CODE)
    )


def orphan_codes(submissions: DataFrame, companies: DataFrame) -> DataFrame:
    """Return submissions whose raw company code has no exact match in the company master."""
    return find_orphan_rows(submissions, companies, "company_code")


def with_copy_counts(submissions: DataFrame) -> DataFrame:
    """Deduplicate submissions and add an `n_copies` count. Profiles that count rows also accept this format."""
    return submissions.groupBy(*SUBMISSION_COLUMNS).agg(
        _rows(submissions).alias(COPIES)
    )


def filter_suspect_rows(
    deduped: DataFrame, companies: DataFrame, rates: DataFrame, config: ReportingConfig
) -> DataFrame:
    """Filter the output of `with_copy_counts`, in a single pass, to rows that any row-level profile could report."""
    master = companies.groupBy(F.col("company_code").alias("folded_code")).agg(
        F.min("reporting_currency").alias("least_currency"),
        F.max("reporting_currency").alias("greatest_currency"),
        F.max("investment_date").alias("investment_date"),
        F.min("exit_date").alias("exit_date"),
        F.lit(True).alias("is_known"),
    )
    rate_lookup = rates.groupBy(
        F.col("month").alias("period_month"), F.col("from_ccy").alias("currency")
    ).max("rate")
    salted = add_salt(deduped.withColumn("folded_code", fold_code("company_code")))
    salt_buckets = required_salt_buckets(salted, ["folded_code"])
    with_master = lookup_join(
        salted, materialize(master, "master"), ["folded_code"], slices=salt_buckets
    )
    enriched = lookup_join(with_master, rate_lookup, ["period_month", "currency"])
    currency = F.col("currency")
    is_valid = (
        F.expr(f"{COPIES} = 1 AND is_known AND company_code = folded_code")
        & F.expr("currency BETWEEN greatest_currency AND least_currency")
        & is_uppercase_code(currency, 3)
        & ((currency == BASE_CURRENCY) | F.isnotnull("max(rate)"))
    )
    has_date_anomaly = (
        has_wrong_period_end() | has_unusual_lag(config) | _is_out_of_lifecycle()
    )
    return enriched.where(~is_true(is_valid) | has_date_anomaly).select(
        *SUBMISSION_COLUMNS, COPIES
    )


def explode_copies(deduped: DataFrame) -> DataFrame:
    """Expand the output of `with_copy_counts` to one row per copy, in chunks of 1,000 to keep arrays small."""
    chunks = deduped.selectExpr(
        "*", f"explode(sequence(0, {COPIES} - 1, 1000)) AS _made"
    )
    return chunks.selectExpr(
        "*", f"explode(sequence(1, least({COPIES} - _made, 1000)))"
    ).select(*SUBMISSION_COLUMNS)


def duplicates(submissions: DataFrame) -> DataFrame:
    """Return exact duplicate submissions with their copy counts."""
    return sort_by(
        with_copy_counts(submissions).where(F.col(COPIES) > 1),
        "period_month",
        "company_code",
    )


def restatements(submissions: DataFrame) -> DataFrame:
    """Return every version of a month resubmitted under one raw code, with its change from the previous version."""
    order = ["source_extract_date", *METRICS]
    # Most months are submitted only once, so find the repeated keys first and compare metrics only for those.
    key = F.struct(*CODE_MONTH).alias("code_month")
    repeated_keys = materialize(
        submissions.groupBy(*CODE_MONTH).count().where("count > 1").select(key),
        "resent",
    )
    matched = semi_join(
        submissions.select(*CODE_MONTH, *order, key), repeated_keys, ["code_month"]
    )
    versions = materialize(matched.drop("code_month").distinct(), "raw-versions")
    amounts = ("revenue", "arr")
    columns = {}
    for amount in amounts:
        columns[amount] = F.col(amount)
        columns[f"{amount}_delta"] = safe_subtract(amount, f"previous.{amount}")
        columns[f"{amount}_pct"] = rounded_change(amount, f"previous.{amount}", 4)
    resubmitted = sequence_rows(
        versions, CODE_MONTH, [F.asc(name) for name in order], amounts
    ).where("group_size > 1")
    return sort_by(
        resubmitted.select(*CODE_MONTH, "source_extract_date", *alias_columns(columns))
    )


def churn_units(submissions: DataFrame, config: ReportingConfig) -> DataFrame:
    """Return company codes whose median churn is low enough to suggest a fraction instead of percentage points."""
    value = F.col("value")
    occurrences = F.col("occurrences")
    copies = F.col(COPIES) if COPIES in submissions.columns else F.lit(1)
    counts = submissions.select(F.upper("company_code"), "gross_churn_pct", copies)
    counts = counts.toDF("company_code", "value", "occurrences")

    # The median is below the threshold only if at least half the values are. Count first and sort only those codes.
    join_key = F.struct("company_code").alias("code_or_null")
    code_counts = counts.groupBy("company_code").agg(
        F.sum(occurrences).alias("n_rows"),
        F.sum(
            F.when(value < config.churn_pct_min, occurrences).when(
                value.isNotNull(), -occurrences
            )
        ).alias("lead"),
    )
    low_churn_codes = materialize(
        code_counts.where("lead >= 0").select(join_key, "n_rows"), "low-churn"
    )
    matched = lookup_join(
        add_salt(counts.select("*", join_key)),
        low_churn_codes,
        ["code_or_null"],
        "inner",
    )
    value_counts = matched.groupBy("company_code", "n_rows", "value").agg(
        F.sum(occurrences).alias("occurrences")
    )
    stats = exact_order_statistics(
        materialize(value_counts, "churn-suspects"), ["company_code", "n_rows"]
    ).select(
        "company_code",
        F.col("least").alias("min_churn"),
        (F.col("lower_middle") / 2 + F.col("upper_middle") / 2).alias("median_churn"),
        F.col("greatest").alias("max_churn"),
        "n_rows",
    )
    return sort_by(
        stats.where(F.col("median_churn") < config.churn_pct_min), "company_code"
    )


def revenue_arr_ratio(recoded: DataFrame) -> DataFrame:
    """Return the min, median and max ratio of annualised revenue to ARR per company code, highest median first.

    `recoded` is the output of `with_current_code`.
    """
    ratio = F.try_divide(to_decimal("revenue") * 12, to_decimal("arr"))
    counts = recoded.groupBy(CURRENT_CODE, ratio.alias("value")).agg(
        _rows(recoded).alias("occurrences")
    )
    stats = exact_order_statistics(
        materialize(counts, "ratios"), [CURRENT_CODE]
    ).select(
        CURRENT_CODE,
        round_half_up("least", 2).alias("min_ratio"),
        round_half_up((F.col("lower_middle") + F.col("upper_middle")) / 2, 2).alias(
            "median_ratio"
        ),
        round_half_up("greatest", 2).alias("max_ratio"),
    )
    return stats.orderBy(
        F.desc_nulls_last("median_ratio"), F.asc_nulls_last(CURRENT_CODE)
    )


def headcount_jumps(recoded: DataFrame) -> DataFrame:
    """Return large headcount changes between a company code's submitted months, with the corresponding revenue change.

    A headcount jump without a similar change in revenue is usually a data entry error.
    """
    key = [CURRENT_CODE, "period_month"]
    order = ["source_extract_date", "revenue", "headcount"]
    window = Window.partitionBy(CURRENT_CODE).orderBy("period_month")
    latest = latest_per_key(recoded.select(*key, *order), key, order).withColumns(
        {
            f"prev_{metric}": F.lag(metric).over(window)
            for metric in ("headcount", "revenue")
        }
    )
    previous = F.col("prev_headcount").cast("bigint")
    jumps = latest.where(
        F.abs(F.col("headcount") - previous)
        > F.abs(previous) * HEADCOUNT_JUMP_THRESHOLD
    ).select(
        *key,
        "headcount",
        "prev_headcount",
        rounded_change("headcount", "prev_headcount", 2).alias("headcount_pct"),
        rounded_change("revenue", "prev_revenue", 2).alias("revenue_pct"),
    )
    return sort_by(jumps, *key)


def missing_months(
    recoded: DataFrame, companies: DataFrame, config: ReportingConfig
) -> DataFrame:
    """Return months from investment to exit with no submission matching the exact code in the company master."""
    invested = companies.where(F.isnotnull("investment_date")).withColumns(
        lifecycle_months()
    )
    columns = ["company_code", "status", "exit_date", "period_month"]
    expected = build_company_spine(invested, config).withColumn(
        "period_month", month_key("period_month")
    )
    submitted = (
        recoded.select(CURRENT_CODE, "period_month").distinct().toDF(*CODE_MONTH)
    )
    return sort_by(
        expected.join(submitted, CODE_MONTH, "left_anti").select(*columns), *CODE_MONTH
    )


def currency_problems(submissions: DataFrame, companies: DataFrame) -> DataFrame:
    """Return submissions whose currency is blank, not in ISO format, or not the company's reporting currency."""
    currency = F.col("currency")
    problems = {
        "blank": currency.isNull() | (strip_padding(currency) == ""),
        "not ISO 4217": ~is_uppercase_code(currency, 3),
        "differs from reporting_currency": currency != F.col("reporting_currency"),
    }
    labelled = _join_companies(submissions, companies, "left").select(
        *CODE_MONTH,
        "currency",
        "reporting_currency",
        first_matching_label(problems).alias("problem"),
    )
    return sort_by(labelled.where(F.isnotnull("problem")), *CODE_MONTH)


def wrong_period_ends(submissions: DataFrame) -> DataFrame:
    """Return submissions whose period end date is not the last day of the reporting month, with the expected date."""
    invalid = submissions.where(has_wrong_period_end())
    expected = month_end("period_month").alias("expected_end_date")
    return sort_by(
        invalid.select(*CODE_MONTH, "period_end_date", expected), *CODE_MONTH
    )


def unusual_lags(submissions: DataFrame, config: ReportingConfig) -> DataFrame:
    """Return submissions that arrived earlier or later than expected, including resubmissions."""
    outliers = submissions.where(has_unusual_lag(config))
    lag = days_after_month_end().alias("days_after_month_end")
    return sort_by(
        outliers.select(*CODE_MONTH, "source_extract_date", lag), *CODE_MONTH
    )


def out_of_lifecycle(submissions: DataFrame, companies: DataFrame) -> DataFrame:
    """Return submissions for months that end before the investment date or start after the exit date."""
    joined = _join_companies(submissions, companies, "inner")
    return joined.where(_is_out_of_lifecycle()).select(
        *CODE_MONTH, "investment_date", "exit_date"
    )


def _is_out_of_lifecycle() -> Column:
    return (month_end("period_month") < F.col("investment_date")) | (
        month_start("period_month") > F.col("exit_date")
    )


def _rows(submissions: DataFrame) -> Column:
    """Return an aggregate expression that counts submissions, summing `n_copies` if that column is present."""
    return F.sum(COPIES) if COPIES in submissions.columns else F.count("*")


def _join_companies(
    submissions: DataFrame, companies: DataFrame, how: str
) -> DataFrame:
    master = companies.selectExpr(
        "company_code AS folded_code",
        "reporting_currency",
        "investment_date",
        "exit_date",
    )
    normalised = submissions.withColumn("folded_code", fold_code("company_code"))
    return lookup_join(add_salt(normalised), master, ["folded_code"], how)
