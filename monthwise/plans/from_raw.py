"""Run the monthly build from the raw layer."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.config import ReportingConfig
from monthwise.ingest.landing import LandingFolder
from monthwise.ingest.raw_layer import RawLayer, load_files
from monthwise.operators.rollup import PORTFOLIO_NODE
from monthwise.operators.tables import union_all
from monthwise.plans.build import (
    RUN_LEDGER,
    Candidate,
    build_candidate,
    release,
    run_build,
)
from monthwise.plans.models import Models
from monthwise.session import run_concurrently, sized_for
from monthwise.sources.inputs import Inputs
from monthwise.sources.literals import literal_table
from monthwise.sources.scratch import materialize
from monthwise.sources.warehouse import Release, Warehouse

OUTCOME_SCHEMA = {
    "extract_date": "date",
    "errors": "bigint",
    "warnings": "bigint",
    "published": "boolean",
    "visible_as_of_date": "date",
    "visible_fact_rows": "bigint",
    "visible_arr_gbp": "double",
}


def build_models_from_raw(
    raw: RawLayer,
    corrections: Inputs,
    config: ReportingConfig,
    through: date = date.max,
) -> Models:
    """Build models from each feed's latest extract up to `through` and the reviewed tables in `corrections`."""
    tables = raw.current_tables(through)
    # Most models and checks read the company master or FX rates, so materialize them to filter and cast only once.
    lookups = ["companies", "fx_rates_monthly"]
    materialized = run_concurrently(
        corrections.spark,
        [partial(materialize, tables[name], name) for name in lookups],
    )
    return Models(
        corrections.replace(**tables | dict(zip(lookups, materialized, strict=True))),
        config,
    )


def build_from_landing(
    landing: LandingFolder,
    corrections: Inputs,
    config: ReportingConfig,
    warehouse: Warehouse,
) -> Candidate:
    """Ingest the landing files, then run the quality-gated build as of the latest loaded extract date.

    Falls back to `config.as_of_date` if no files have been loaded.
    """
    raw = load_files(landing, warehouse)
    as_of_date = max(raw.extract_dates(), default=config.as_of_date)
    return run_build(
        build_models_from_raw(raw, corrections, config.as_of(as_of_date)), warehouse
    )


def replay_builds(
    raw: RawLayer,
    corrections: Inputs,
    config: ReportingConfig,
    warehouse: Warehouse,
    run_dates: Iterable[date] | None = None,
) -> None:
    """Backfill quality-gated builds for the `run_dates` (default: all extract dates) after the last recorded run.

    Candidates do not depend on earlier runs, so they are built concurrently, then released in date order. If
    interrupted, calling this again resumes from the last entry in the run ledger.
    """
    current = warehouse.current()
    last_run = (
        max(map(date.fromisoformat, current.folders(RUN_LEDGER)))
        if RUN_LEDGER in current
        else date.min
    )
    pending_dates = sorted(
        day
        for day in (raw.extract_dates() if run_dates is None else run_dates)
        if day > last_run
    )

    def build_for_date(day: date) -> Candidate:
        return build_candidate(
            build_models_from_raw(raw, corrections, config.as_of(day), through=day),
            warehouse,
        )

    with sized_for(raw.rows("kpi_monthly")):
        candidates = run_concurrently(
            warehouse.spark, [partial(build_for_date, day) for day in pending_dates]
        )
    for candidate in candidates:
        release(candidate, warehouse)


def get_run_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return one row per quality-gated run with its failed check counts and the published mart state after it."""
    releases = {}
    for past_release in warehouse.history():
        if RUN_LEDGER in past_release:
            for run_date, folder in past_release.folders(RUN_LEDGER).items():
                releases.setdefault(folder, (run_date, past_release))
    outcomes = [
        _get_run_outcome(run_date, past_release)
        for run_date, past_release in releases.values()
    ]
    return union_all([literal_table(warehouse.spark, OUTCOME_SCHEMA), *outcomes])


def _get_run_outcome(run_date: str, run_release: Release) -> DataFrame:
    published_stats = [F.lit(None)] * 3
    if "company_kpi_monthly" in run_release:
        portfolio_df = run_release.read("portfolio_kpi_monthly").where(
            F.col("node_type") == PORTFOLIO_NODE
        )
        published_stats = [
            F.lit(date.fromisoformat(run_release.notes["config"]["as_of_date"])),
            run_release.read("company_kpi_monthly").agg(F.count("*")).scalar(),
            portfolio_df.agg(F.max_by("arr_gbp", "period_month")).scalar(),
        ]
    run_df = run_release.read(RUN_LEDGER, [run_date])
    return run_df.select(
        "as_of_date", "errors", "warnings", "published", *published_stats
    ).toDF(*OUTCOME_SCHEMA)
