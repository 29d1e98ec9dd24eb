"""Run all profiles on a new extract."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from monthwise.config import ReportingConfig
from monthwise.operators.tables import union_all
from monthwise.profiling import rates, submissions
from monthwise.session import run_concurrently, sized_for
from monthwise.sources.inputs import Inputs
from monthwise.sources.scratch import materialize
from monthwise.sources.warehouse import Warehouse


def run_profiles(
    inputs: Inputs, config: ReportingConfig, warehouse: Warehouse
) -> DataFrame:
    """Run all 14 profiles, overwrite each profile's findings table, and return the finding counts.

    The submissions are read once into a deduplicated table with copy counts. Five profiles aggregate a few of its
    columns. The seven row-level profiles share a single scan of it and then read only the suspect rows.
    """
    with sized_for(inputs.kpi_monthly):
        return _store_profiles(inputs, config, warehouse)


def _store_profiles(
    inputs: Inputs, config: ReportingConfig, warehouse: Warehouse
) -> DataFrame:
    companies = inputs.companies
    fx_rates = inputs.fx_rates_monthly
    deduped = materialize(
        submissions.with_copy_counts(inputs.kpi_monthly), "submissions"
    )
    recoded, suspects = run_concurrently(
        inputs.spark,
        [
            lambda: submissions.with_current_code(
                deduped, companies, inputs.company_code_aliases
            ),
            lambda: materialize(
                submissions.filter_suspect_rows(deduped, companies, fx_rates, config),
                "suspects",
            ),
        ],
    )
    exploded_suspects = submissions.explode_copies(suspects)
    profiles = {
        "profile_restatements": partial(submissions.restatements, deduped),
        "profile_revenue_arr_ratio": partial(submissions.revenue_arr_ratio, recoded),
        "profile_churn_units": partial(submissions.churn_units, deduped, config),
        "profile_headcount_jumps": partial(submissions.headcount_jumps, recoded),
        "profile_missing_months": partial(
            submissions.missing_months, recoded, companies, config
        ),
        "profile_duplicates": partial(submissions.duplicates, suspects),
        "profile_orphan_codes": partial(
            submissions.orphan_codes, exploded_suspects, companies
        ),
        "profile_currency": partial(
            submissions.currency_problems, exploded_suspects, companies
        ),
        "profile_period_end": partial(submissions.wrong_period_ends, exploded_suspects),
        "profile_submission_lag": partial(
            submissions.unusual_lags, exploded_suspects, config
        ),
        "profile_out_of_lifecycle": partial(
            submissions.out_of_lifecycle, exploded_suspects, companies
        ),
        "profile_rate_jumps": partial(rates.rate_jumps, fx_rates, config),
        "profile_rate_gaps": partial(rates.rate_gaps, fx_rates),
        "profile_unconvertible": partial(
            rates.unconvertible, exploded_suspects, fx_rates
        ),
    }
    draft = warehouse.draft()

    def write_profile(name: str) -> DataFrame:
        return draft.replace(name, profiles[name]()).selectExpr(
            f"'{name}' AS profile", "count(*) AS findings"
        )

    counts = run_concurrently(
        inputs.spark, [partial(write_profile, name) for name in profiles]
    )
    draft.commit()
    return union_all(counts)
