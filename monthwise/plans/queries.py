"""Entry points that run each model or related job on a folder of input tables.

Functions that write tables use the warehouse at `output_dir` and overwrite the previous run's output. If `output_dir`
is not set, they use temporary storage that lasts for the lifetime of the application.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.config import DEFAULT_CONFIG, WORKING_DAY_CONFIG, ReportingConfig
from monthwise.ingest.landing import LandingFolder
from monthwise.operators.fx import add_base_currency_rates
from monthwise.operators.tables import diff_by_key
from monthwise.plans.from_raw import build_from_landing
from monthwise.plans.models import Models
from monthwise.plans.snapshots import ROLLUP_SNAPSHOTS, store_snapshots
from monthwise.plans.strict import RELEASE_REPORT, run_strict_release
from monthwise.schemas import COMPANY_MONTH, ROLLUP_SCHEMA
from monthwise.sources.inputs import Inputs
from monthwise.sources.warehouse import Warehouse

# Fact columns to compare between runs. The remaining columns are derived from these.
COMPARED_FACT_COLUMNS = (
    "reporting_status",
    "currency",
    "revenue_local",
    "arr_local",
    "fx_rate",
    "gross_churn_pct",
    "headcount",
    "revenue_ltm_months_available",
    "dq_flags",
)


def staged_companies(
    spark: SparkSession, data_dir: str, config: ReportingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the company master with cleaned codes, currencies and lifecycle months, and register it as a view."""
    return Models.from_folder(spark, data_dir, config).view("staged_companies")


def staged_fx_rates(
    spark: SparkSession, data_dir: str, config: ReportingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the exchange rates with reviewed overrides applied, and register them as a view."""
    return Models.from_folder(spark, data_dir, config).view("staged_fx_rates")


def staged_submissions(
    spark: SparkSession, data_dir: str, config: ReportingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the cleaned submissions with a flag and raw value for each correction, and register them as a view."""
    return Models.from_folder(spark, data_dir, config).view("staged_submissions")


def versioned_submissions(
    spark: SparkSession,
    data_dir: str,
    config: ReportingConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the ranked versions of each company-month with the originally submitted values."""
    models = Models.from_folder(spark, data_dir, config)
    return Warehouse(spark, output_dir).publish(
        "versioned_submissions", models.versioned_submissions
    )


def company_months(
    spark: SparkSession,
    data_dir: str,
    config: ReportingConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the date spine of months in which each company is expected to report, with due dates."""
    models = Models.from_folder(spark, data_dir, config)
    return Warehouse(spark, output_dir).publish("company_months", models.company_months)


def monthly_latest(
    spark: SparkSession,
    data_dir: str,
    config: ReportingConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the latest version of each company-month with its exchange rate and outlier flags."""
    models = Models.from_folder(spark, data_dir, config)
    return Warehouse(spark, output_dir).publish("monthly_latest", models.monthly_latest)


def company_kpi_monthly(
    spark: SparkSession,
    data_dir: str,
    config: ReportingConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the company fact table: status, GBP amounts, growth, restatements and flags per expected month."""
    models = Models.from_folder(spark, data_dir, config)
    return Warehouse(spark, output_dir).publish(
        "company_kpi_monthly", models.company_kpi_monthly
    )


def portfolio_kpi_monthly(
    spark: SparkSession,
    data_dir: str,
    config: ReportingConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish monthly coverage, totals, ARR-weighted churn and like-for-like growth for the portfolio and each fund."""
    models = Models.from_folder(spark, data_dir, config)
    return Warehouse(spark, output_dir).publish(
        "portfolio_kpi_monthly", models.portfolio_kpi_monthly
    )


def fx_rates_with_base(
    spark: SparkSession,
    data_dir: str,
    config: ReportingConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a single conversion table for all currencies, including the base currency."""
    rates = Models.from_folder(spark, data_dir, config).staged_fx_rates
    return Warehouse(spark, output_dir).publish(
        "fx_rates_with_base", add_base_currency_rates(rates, config)
    )


def build_from_raw(
    spark: SparkSession,
    data_dir: str,
    config: ReportingConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and validate the marts from raw files. Return the published rollup, or the candidate's if blocked."""
    inputs = Inputs.from_folder(spark, data_dir)
    landing = LandingFolder(spark)
    landing.deliver(inputs.extract_files)
    warehouse = Warehouse(spark, output_dir)
    run = build_from_landing(landing, inputs, config, warehouse)
    return run.rollup(warehouse).select(
        *ROLLUP_SCHEMA, F.lit(run.config.as_of_date).alias("as_of_date"), "published"
    )


def mart_snapshots(
    spark: SparkSession,
    data_dir: str,
    config: ReportingConfig = DEFAULT_CONFIG,
    months_back: Sequence[int] = (2, 1, 0),
    reissued: Sequence[int] = (1,),
    output_dir: str | None = None,
) -> DataFrame:
    """Snapshot the marts on recent reporting dates, rewrite the `reissued` ones, and return all rollup snapshots."""
    models = Models.from_folder(spark, data_dir, config).staged_once()
    warehouse = Warehouse(spark, output_dir)
    for month_offsets in (months_back, reissued):
        store_snapshots(
            models,
            [config.reporting_day(-offset) for offset in month_offsets],
            warehouse,
        )
    return warehouse.read(ROLLUP_SNAPSHOTS)


def diff_mart_runs(
    spark: SparkSession,
    data_dir: str,
    config: ReportingConfig = DEFAULT_CONFIG,
    earlier_day: date | None = None,
) -> DataFrame:
    """Return fact rows inserted, deleted or updated since the run on `earlier_day` (default: one month earlier)."""
    models = Models.from_folder(spark, data_dir, config).staged_once()
    old = models.as_known_on(
        earlier_day or config.reporting_day(-1)
    ).company_kpi_monthly
    return diff_by_key(
        old,
        models.company_kpi_monthly,
        COMPANY_MONTH,
        COMPARED_FACT_COLUMNS,
        ["arr_gbp"],
    ).selectExpr(
        *COMPANY_MONTH,
        "change",
        "changed_columns",
        "old.reporting_status AS old_status",
        "new.reporting_status AS new_status",
        "old.arr_gbp AS old_arr_gbp",
        "new.arr_gbp AS new_arr_gbp",
    )
