"""Data quality check runner. An `error` blocks publishing; a `warn` is only reported."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.flags import any_of, matching_labels
from monthwise.operators.tables import union_all
from monthwise.sources.literals import literal_table
from monthwise.sources.warehouse import Draft, Warehouse, UncommittedWrite

ERROR = "error"
WARN = "warn"

REPORT_TABLE = "check_report"
VIOLATIONS_TABLE = "check_violations"
REPORT_SCHEMA = {
    "model": "string",
    "check_name": "string",
    "severity": "string",
    "violations": "bigint",
    "passed": "boolean",
}


class Check(NamedTuple):
    """A data quality check. `offends` is a row-level violation condition or a DataFrame of violating rows."""

    name: str
    offends: Column | DataFrame
    severity: str = ERROR


# Maps each model name to its checks.
Suite = Mapping[str, Sequence[Check]]


class CheckResult(NamedTuple):
    """One row of the check report."""

    model: str
    check_name: str
    severity: str
    violations: int
    passed: bool


@dataclass(frozen=True)
class CheckRun:
    """The results of one or more suites. `violations` hold `model`, `check_name` and each `offending_row` as JSON."""

    results: Sequence[CheckResult]
    violations: Sequence[UncommittedWrite]

    def __add__(self, other: CheckRun) -> CheckRun:
        return CheckRun(
            [*self.results, *other.results], [*self.violations, *other.violations]
        )

    def failures(self, severity: str, model: str | None = None) -> list[CheckResult]:
        """Return the failed checks with the given severity, optionally filtered by model."""
        return [
            result
            for result in self.results
            if not result.passed
            and result.severity == severity
            and model in (None, result.model)
        ]

    def record(self, draft: Draft) -> None:
        """Add the report (one row per check, passed or failed) and the violating rows to `draft`."""
        draft.replace(
            REPORT_TABLE, literal_table(draft.spark, REPORT_SCHEMA, self.results)
        )
        draft.replace(VIOLATIONS_TABLE, *self.violations)


def run_checks(
    models: Mapping[str, DataFrame], suite: Suite, warehouse: Warehouse
) -> CheckRun:
    """Run a suite, writing all violating rows in one job. Only their counts are collected to the driver."""
    violations = warehouse.write(VIOLATIONS_TABLE, find_violations(models, suite))
    count_rows = violations.rows.groupBy("model", "check_name").count().collect()
    counts = {(model, check_name): count for model, check_name, count in count_rows}
    results = []
    for model, checks in suite.items():
        for check in checks:
            count = counts.get((model, check.name), 0)
            results.append(
                CheckResult(model, check.name, check.severity, count, count == 0)
            )
    return CheckRun(results, [violations])


def find_violations(models: Mapping[str, DataFrame], suite: Suite) -> DataFrame:
    """Return the rows that violate each check. All row-level conditions on a model share a single scan."""
    violation_dfs = []
    for model, checks in suite.items():
        conditions = {
            check.name: check.offends
            for check in checks
            if isinstance(check.offends, Column)
        }
        if conditions:
            invalid_df = models[model].where(any_of(conditions.values()))
            violation_dfs.append(
                _as_violations(
                    model, F.explode(matching_labels(conditions)), invalid_df
                )
            )
        violation_dfs += [
            _as_violations(model, F.lit(check.name), check.offends)
            for check in checks
            if check.name not in conditions
        ]
    return union_all(violation_dfs)


def _as_violations(model: str, check_name: Column, df: DataFrame) -> DataFrame:
    row_json = F.expr("to_json(struct(*), map('ignoreNullFields', 'false'))")
    return df.select(F.lit(model), check_name, row_json).toDF(
        "model", "check_name", "offending_row"
    )
