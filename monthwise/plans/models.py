"""Define the eight models as DataFrames derived from a set of input tables."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.config import ReportingConfig
from monthwise.operators import fact, fx, rollup, spine, staging, versions
from monthwise.schemas import BUILD_INPUT_SCHEMAS
from monthwise.session import estimate_task_count
from monthwise.sources.inputs import Inputs

STAGING_MODELS = ("staged_companies", "staged_fx_rates", "staged_submissions")


class Models:
    """Expose each model as a lazily evaluated DataFrame, so Spark can prune whatever a query does not use.

    Pass `staged` to reuse submissions that have already been staged.
    """

    INPUT_TABLES = tuple(BUILD_INPUT_SCHEMAS)

    def __init__(
        self, inputs: Inputs, config: ReportingConfig, staged: DataFrame | None = None
    ) -> None:
        self.inputs = inputs
        self.config = config
        self._staged = staged

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, config: ReportingConfig
    ) -> Models:
        """Create models from the Parquet tables in `folder`."""
        return cls(Inputs.from_folder(spark, folder), config)

    def staged_once(self) -> Models:
        """Return these models with staged submissions eagerly materialized, for jobs that read them repeatedly."""
        if self._staged is not None:
            return self
        return Models(
            self.inputs, self.config, staging.store_staged(self.staged_submissions)
        )

    def as_known_on(self, day: date) -> Models:
        """Return point-in-time models with `day` as the as-of date, using only submissions received by then."""
        is_known = F.col("source_extract_date") <= day
        inputs = self.inputs.replace(
            kpi_monthly=self.inputs.kpi_monthly.where(is_known)
        )
        return Models(
            inputs,
            self.config.as_of(day),
            None if self._staged is None else self._staged.where(is_known),
        )

    def identify(self, submissions: DataFrame) -> DataFrame:
        """Resolve the company, month and currency of each submission, preserving any extra columns."""
        aliases = self.inputs.company_code_aliases, self.inputs.currency_aliases
        return staging.resolve_submission_keys(
            submissions, self.staged_companies, *aliases
        )

    def stage(self, submissions: DataFrame) -> DataFrame:
        """Stage already deduplicated submissions using this run's company master and reviewed tables."""
        staged_df = staging.complete_staging(
            self.identify(submissions), self.inputs.kpi_overrides
        )
        return staged_df.selectExpr(*staging.STAGED_COLUMNS)

    def summarise(self, submissions: DataFrame) -> DataFrame:
        """Build version summaries from already deduplicated submissions."""
        return versions.summarise_versions(self.identify(submissions))

    def latest_of(self, summaries: DataFrame) -> DataFrame:
        """Derive the latest versions from version summaries using this run's company master and overrides."""
        return versions.latest_versions(
            summaries, self.staged_companies, self.inputs.kpi_overrides
        )

    def assess(self, latest: DataFrame) -> DataFrame:
        """Build `monthly_latest` by enriching the latest versions with FX rates and outlier flags."""
        return fact.enrich_latest_submissions(latest, self.staged_fx_rates, self.config)

    def fact_of(self, monthly_latest: DataFrame) -> DataFrame:
        """Build `company_kpi_monthly` from `monthly_latest`."""
        return fact.build_company_fact(
            self.staged_companies, monthly_latest, self.config
        )

    def rollup_of(self, company_fact: DataFrame) -> DataFrame:
        """Build `portfolio_kpi_monthly` from `company_kpi_monthly`."""
        return rollup.build_portfolio_rollup(company_fact)

    def view(self, name: str) -> DataFrame:
        """Register a model as a temporary view of the same name and return its DataFrame."""
        model = getattr(self, name)
        model.createOrReplaceTempView(name)
        return model

    def staging_models(self) -> dict[str, DataFrame]:
        """Return the three staging models, keyed by name."""
        return {name: getattr(self, name) for name in STAGING_MODELS}

    @cached_property
    def staged_companies(self) -> DataFrame:
        """One row per company."""
        return staging.stage_companies(self.inputs.companies)

    @cached_property
    def staged_fx_rates(self) -> DataFrame:
        """One row per source FX rate and matching override."""
        return fx.stage_rates(
            self.inputs.fx_rates_monthly, self.inputs.fx_rate_overrides
        )

    @cached_property
    def staged_submissions(self) -> DataFrame:
        """One row per distinct submission, including those with no matching company."""
        if self._staged is not None:
            return self._staged
        return self.stage(staging.drop_exact_duplicates(self.inputs.kpi_monthly))

    @cached_property
    def versioned_submissions(self) -> DataFrame:
        """One row per version of a company-month. Triggers Spark jobs, as ranking measures group sizes first."""
        return versions.rank_versions(
            self.staged_once().staged_submissions, self.staged_companies
        )

    @cached_property
    def latest_versions(self) -> DataFrame:
        """The latest rows of `versioned_submissions`, computed by aggregation instead of ranking."""
        if self._staged is not None:
            return self.latest_of(versions.summarise_versions(self._staged))
        return self.latest_of(
            self.summarise(staging.drop_exact_duplicates(self.inputs.kpi_monthly))
        )

    @cached_property
    def company_months(self) -> DataFrame:
        """One row per company and month in which it is expected to report."""
        # By default, Spark would size partitions for the company rows rather than the exploded company-months.
        num_partitions = estimate_task_count(
            self.staged_companies, copies=len(self.config.months)
        )
        return spine.build_company_spine(
            self.staged_companies, self.config, num_partitions
        ).select(*spine.SPINE_COLUMNS)

    @cached_property
    def receipts(self) -> DataFrame:
        """The first receipt date and resolved `company_id` for each company code and month."""
        return staging.get_first_receipts(
            self.inputs.kpi_monthly,
            self.staged_companies,
            self.inputs.company_code_aliases,
        )

    @cached_property
    def arrivals(self) -> DataFrame:
        """`company_months` with the date each month's first submission was received."""
        return spine.arrivals(self.staged_companies, self.receipts, self.config)

    @cached_property
    def monthly_latest(self) -> DataFrame:
        """One row per submitted company-month, with its exchange rate and outlier flags."""
        return self.assess(self.latest_versions)

    @cached_property
    def company_kpi_monthly(self) -> DataFrame:
        """The company fact table: one row per expected company-month."""
        return self.fact_of(self.monthly_latest)

    @cached_property
    def portfolio_kpi_monthly(self) -> DataFrame:
        """The headline measures: one row per month for the portfolio and for each fund."""
        return self.rollup_of(self.company_kpi_monthly)
