"""The command line. Every command exits with 0, except that a blocked build or a rejected file gives 1."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.config import ReportingConfig
from monthwise.ingest import queries as ingest_queries
from monthwise.ingest.landing import LandingFolder
from monthwise.ingest.raw_layer import load_files
from monthwise.ml import queries as ml_queries
from monthwise.plans import queries as plan_queries
from monthwise.plans import refresh
from monthwise.plans.build import Candidate, run_build
from monthwise.plans.from_raw import build_from_landing, replay_builds, get_run_outcomes
from monthwise.plans.models import Models
from monthwise.plans.reviewed import ReviewedModels
from monthwise.plans.snapshots import store_snapshots
from monthwise.plans.strict import run_strict_release
from monthwise.profiling import queries as profiling_queries
from monthwise.profiling.extract import run_profiles
from monthwise.quality import queries as quality_queries
from monthwise.reports import queries as report_queries
from monthwise.reports.review import HOLD_OUT, POLICIES
from monthwise.schemas import BUILD_INPUT_SCHEMAS
from monthwise.session import build_session
from monthwise.sources.compaction import compact
from monthwise.sources.csv_tables import compute_column_stats, load_csv_tables
from monthwise.sources.inputs import Inputs
from monthwise.sources.warehouse import Warehouse
from monthwise.streaming import jobs
from monthwise.streaming.runner import submission_stream

FAILED = 1

STREAMING_JOBS = {
    "staged": jobs.stage_arriving_submissions,
    "latest": jobs.keep_latest_current,
    "marts": jobs.keep_marts_current,
    "quality": jobs.monitor_quality,
}

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        plan_queries,
        ingest_queries,
        quality_queries,
        profiling_queries,
        report_queries,
        ml_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# The fields of `ReportingConfig` that have an option of the same name, with the type of its value.
PARAMETER_TYPES = {
    "history_start": date.fromisoformat,
    "submission_due_days": int,
    "churn_pct_min": float,
    "churn_pct_max": float,
    "outlier_multiple": float,
    "accepted_currencies": lambda codes: tuple(codes.split(",")),
    "code_length": int,
    "rate_move_limit": float,
}


class Command:
    """The commands, as methods, over the options of one invocation. A method returns its exit code or nothing."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self.options = options
        self.warehouse = Warehouse(spark, options.output)

    def build(self) -> int:
        """Rebuild all models, run the checks, and publish unless one blocks."""
        return _report_run(run_build(self._models(), self.warehouse))

    def build_reviewed(self) -> int:
        """Build as `build` does, with confirmed months and values applied and under an outlier policy."""
        return _report_run(
            run_build(
                ReviewedModels(self._inputs(), self._config(), self.options.policy),
                self.warehouse,
            )
        )

    def release(self) -> int:
        """Load a landing folder and publish reviewed marts, only if every error-level rule holds on the run date."""
        policy = self.options.policy
        run_date = self.options.run_date
        run = run_strict_release(
            self._landing(),
            self._inputs(),
            self._config(),
            policy,
            run_date,
            self.warehouse,
        )
        return _report_run(run)

    def compact(self) -> None:
        """Merge a stored table's small files, and list the folders that can then be removed."""
        for folder in compact(self.warehouse, self.options.table).obsolete:
            print(folder)

    def profile(self) -> None:
        """Profile a raw extract and store the findings."""
        run_profiles(self._inputs(), self._config(), self.warehouse).show(
            truncate=False
        )

    def load_csv(self) -> None:
        """Load the seven inputs from CSV into typed tables, and measure their columns."""
        census = compute_column_stats(
            load_csv_tables(self.options.input, self.warehouse)
        )
        census.show(sum(map(len, BUILD_INPUT_SCHEMAS.values())), truncate=False)

    def ingest(self) -> int:
        """Load the new files of a landing folder into the raw layer."""
        last_release = self.warehouse.current().number
        entries = (
            load_files(self._landing(), self.warehouse)
            .ledger()
            .where(F.col("load_number") > last_release)
        )
        entries.groupBy("table_name", "outcome").count().show()
        alerts = entries.where(F.isnotnull("alert")).select("file_name", "alert")
        if alerts.isEmpty():
            return 0
        alerts.show(truncate=False)
        return FAILED

    def build_from_raw(self) -> int:
        """Load a landing folder, then build from its newest extracts as of their date."""
        return _report_run(
            build_from_landing(
                self._landing(), self._inputs(), self._config(), self.warehouse
            )
        )

    def replay(self) -> None:
        """Load a landing folder, then run the build for every extract date that has not had one."""
        replay_builds(
            load_files(self._landing(), self.warehouse),
            self._inputs(),
            self._config(),
            self.warehouse,
        )
        get_run_outcomes(self.warehouse).orderBy(F.desc("extract_date")).show()

    def snapshot(self) -> None:
        """Store the marts as they stood on the as-of date."""
        store_snapshots(self._models(), [self.options.as_of], self.warehouse)

    def initialise(self) -> None:
        """Store marts that `add` and `correct` can then keep current."""
        refresh.initialise_marts(self._models(), self.warehouse)

    def add(self) -> None:
        """Merge the input's submissions into stored marts, and move them to the as-of date."""
        refresh.add_submissions(
            self._inputs().kpi_monthly, self.warehouse, self.options.as_of
        )

    def correct(self) -> None:
        """Update stored marts to the input's master, rates and reviewed tables."""
        refresh.apply_corrections(self._inputs(), self.warehouse)

    def watch_files(self) -> None:
        """Load files into the raw layer as they land."""
        jobs.load_arriving_files(
            self._landing(), self.warehouse, self.options.every
        ).awaitTermination()

    def watch_submissions(self) -> None:
        """Keep a table current as Parquet files of submissions arrive."""
        job = STREAMING_JOBS[self.options.keep]
        submissions = submission_stream(self.spark, self.options.inbox)
        models = Models(self._inputs(), self._config())
        job(submissions, models, self.warehouse, self.options.every).awaitTermination()

    def query(self) -> None:
        """Run a ready-made query. Unless it stores tables of its own, its result is published under its name."""
        query = QUERIES[self.options.name]
        offered = {"config": self._config(), "output_dir": self.options.output}
        taken = {
            name: value
            for name, value in offered.items()
            if name in inspect.signature(query).parameters
        }
        result = query(self.spark, self.options.input, **taken)
        (
            result
            if "output_dir" in taken
            else self.warehouse.publish(self.options.name, result)
        ).show()

    def _config(self) -> ReportingConfig:
        given = {
            name: value
            for name in PARAMETER_TYPES
            if (value := getattr(self.options, name)) is not None
        }
        return ReportingConfig(
            self.options.as_of, due_in_working_days=self.options.working_days, **given
        )

    def _inputs(self) -> Inputs:
        return Inputs.from_folder(self.spark, self.options.input)

    def _models(self) -> Models:
        return Models(self._inputs(), self._config())

    def _landing(self) -> LandingFolder:
        return LandingFolder(self.spark, self.options.landing)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session(
        f"monthwise {options.command}"
    )
    return options.run(Command(spark, options)) or 0


def _report_run(run: Candidate) -> int:
    run.summary().show(truncate=False)
    if run.is_publishable:
        return 0
    print(run.alert, file=sys.stderr)
    return FAILED


def _build_parser() -> argparse.ArgumentParser:
    source, landing, day, rules, review, stream = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    source.add_argument(
        "--input",
        required=True,
        help="folder that holds <table>.parquet or <table>.csv per input",
    )
    landing.add_argument(
        "--landing", required=True, help="folder with files/ and manifest/"
    )
    day.add_argument(
        "--as-of",
        required=True,
        type=date.fromisoformat,
        help="the reporting day, YYYY-MM-DD",
    )
    for name, kind in PARAMETER_TYPES.items():
        rules.add_argument(
            f"--{name.replace('_', '-')}",
            type=kind,
            help=f"default: {getattr(ReportingConfig, name)}",
        )
    rules.set_defaults(working_days=False)
    review.add_argument(
        "--policy", choices=POLICIES, default=HOLD_OUT, help="default: %(default)s"
    )
    review.add_argument(
        "--working-days",
        action="store_true",
        help="count only working days towards the due date",
    )
    stream.add_argument(
        "--every",
        help='an interval such as "5 minutes" to keep running; default: catch up and stop',
    )

    parser = argparse.ArgumentParser(prog="monthwise", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        subparser = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        subparser.add_argument("--output", required=True, help="the warehouse folder")
        subparser.set_defaults(run=run)
        return subparser

    for run in (Command.build, Command.profile, Command.snapshot, Command.initialise):
        command(run, source, day, rules)
    command(Command.build_reviewed, source, day, rules, review)
    strict = command(Command.release, landing, source, rules, review)
    strict.add_argument(
        "--run-date",
        required=True,
        type=date.fromisoformat,
        help="decides which extracts are due",
    )
    strict.set_defaults(as_of=ReportingConfig.history_start)
    command(Command.compact).add_argument("table")
    command(Command.add, source, day)
    command(Command.correct, source)
    command(Command.load_csv, source)
    command(Command.ingest, landing)
    for run in (Command.build_from_raw, Command.replay):
        # These take the reporting day from the files. Until one is loaded, no month is complete.
        command(run, landing, source, rules).set_defaults(
            as_of=ReportingConfig.history_start
        )
    command(Command.watch_files, landing, stream)
    watch = command(Command.watch_submissions, source, day, rules, stream)
    watch.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    watch.add_argument(
        "--keep", required=True, choices=STREAMING_JOBS, help="what to keep current"
    )
    query = command(Command.query, source, day, rules)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
    )
    return parser
