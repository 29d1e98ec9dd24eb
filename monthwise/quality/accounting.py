"""Row count reconciliation, accounting for the rows that the models intentionally exclude from the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.functions.dates import month_start
from monthwise.functions.flags import first_matching_label
from monthwise.operators.spine import holding_period
from monthwise.plans.models import Models
from monthwise.schemas import COMPANY_MONTH, SUBMISSION_COLUMNS


def reconcile_submission_counts(models: Models) -> DataFrame:
    """Count the received rows by outcome for each submitted month. The counts satisfy:

    received - exact_repeats + multiplied = unresolved + superseded + unknown_company + outside_calendar + in_fact

    `multiplied` counts rows added by lookup join fan-out. The last three count latest versions: those whose id is
    not in the company master, those outside the company's holding period, and those included in the fact table.
    """
    deduplicated = models.inputs.kpi_monthly.groupBy(*SUBMISSION_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    input_counts = deduplicated.groupBy(
        month_start("period_month").alias("period_month")
    ).agg(F.sum("copies").alias("received"), F.count("*").alias("different"))

    version_counts = models.staged_submissions.groupBy(*COMPANY_MONTH).agg(
        F.count("*").alias("versions")
    )
    companies = models.staged_companies.withColumn("is_known", F.lit(True))
    outcomes = {
        "unresolved": F.isnull("company_id"),
        "unknown_company": F.isnull("is_known"),
        "in_fact": F.col("period_month").between(*holding_period(models.config)),
    }
    classified = version_counts.join(companies, "company_id", "left").withColumn(
        "fate", first_matching_label(outcomes, "outside_calendar")
    )
    outcome_counts = classified.groupBy("period_month").agg(
        F.expr("sum(versions) AS staged"),
        F.expr("sum(if(fate = 'unresolved', versions, 0)) AS unresolved"),
        F.expr("sum(if(fate = 'unresolved', 0, versions - 1)) AS superseded"),
        *(
            F.count_if(F.col("fate") == outcome).alias(outcome)
            for outcome in ("unknown_company", "outside_calendar", "in_fact")
        ),
    )
    return input_counts.join(outcome_counts, "period_month").selectExpr(
        "period_month",
        "received",
        "received - different AS exact_repeats",
        "staged - different AS multiplied",
        *outcome_counts.drop("period_month", "staged").columns,
    )
