"""Point-in-time snapshots of the marts that keep published figures reproducible."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.operators.rollup import build_portfolio_rollup
from monthwise.operators.versions import merge_summaries, summarise_versions
from monthwise.plans.models import Models
from monthwise.session import run_concurrently, sized_for
from monthwise.sources.scratch import scratch_table
from monthwise.sources.warehouse import Warehouse, UncommittedWrite

FACT_SNAPSHOTS = "company_kpi_snapshots"
ROLLUP_SNAPSHOTS = "portfolio_kpi_snapshots"


def store_snapshots(
    models: Models, dates: Iterable[date], warehouse: Warehouse
) -> None:
    """Snapshot both marts as of each date from the submissions received by then, committing the oldest first.

    Each date is a separate partition, so rerunning a date overwrites it without touching the others.
    Submissions up to the first date are summarised once, and each later date merges in only those received since.
    """
    if not (dates := sorted(set(dates))):
        return

    def build_fact_as_of(as_of: date, summaries: DataFrame | None) -> DataFrame:
        snapshot = models.as_known_on(as_of)
        if summaries is None:
            return snapshot.company_kpi_monthly
        if as_of > dates[0]:
            increment = summarise_versions(
                snapshot.staged_submissions.where(
                    F.col("source_extract_date") > dates[0]
                )
            )
            summaries = merge_summaries(
                summaries.unionByName(increment).repartition("company_id")
            )
        return snapshot.fact_of(snapshot.assess(snapshot.latest_of(summaries)))

    def write(
        as_of: date, summaries: DataFrame | None = None
    ) -> tuple[date, UncommittedWrite, UncommittedWrite]:
        fact = warehouse.write(FACT_SNAPSHOTS, build_fact_as_of(as_of, summaries))
        rollup = build_portfolio_rollup(fact.rows).select(
            F.lit(as_of).alias("as_of_date"), "*"
        )
        return as_of, fact, warehouse.write(ROLLUP_SNAPSHOTS, rollup)

    with sized_for(models.inputs.kpi_monthly):
        if len(dates) == 1:
            snapshots = [write(dates[0])]
        else:
            baseline = summarise_versions(
                models.as_known_on(dates[0]).staged_submissions
            )
            with scratch_table(warehouse.spark, baseline, "summaries") as summaries:
                snapshots = run_concurrently(
                    warehouse.spark,
                    [partial(write, as_of, summaries) for as_of in dates],
                )
    for as_of, fact, rollup in snapshots:
        draft = warehouse.draft()
        draft.put(FACT_SNAPSHOTS, as_of, fact)
        draft.put(ROLLUP_SNAPSHOTS, as_of, rollup)
        draft.commit()
