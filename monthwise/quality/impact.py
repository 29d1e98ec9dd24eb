"""The impact of each cleansing rule on the totals, from the raw submissions to the published figures."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.config import BASE_CURRENCY
from monthwise.functions.flags import is_true
from monthwise.functions.numbers import null_to_zero, stable_sum
from monthwise.operators.fx import RATE_KEY
from monthwise.operators.lookups import lookup_join
from monthwise.operators.ordered import latest_per_key
from monthwise.operators.rollup import rollup_by_hierarchy
from monthwise.operators.spine import densify
from monthwise.operators.staging import complete_staging
from monthwise.operators.versions import VERSION_ORDER, infer_currency
from monthwise.plans.models import Models
from monthwise.schemas import COMPANY_MONTH, SUBMISSION_COLUMNS
from monthwise.sources.scratch import materialize

MEASURES = ("rows_counted", "arr_gbp", "revenue_gbp", "headcount")


class CleansingStage(NamedTuple):
    """A stage's row filter (`counts`), row weight (`times`), metric column prefix (`figures`) and FX rate column."""

    name: str
    counts: Column
    times: Column
    figures: str = "raw_"
    rate: str = "source_rate"

    def sums(self) -> dict[str, Column]:
        """Return the aggregate expressions for `MEASURES`, keyed by `<stage>_<measure>`."""
        rate = F.when(F.col("currency") == BASE_CURRENCY, 1.0).otherwise(
            F.col(self.rate)
        )
        weight = F.when(self.counts & rate.isNotNull(), self.times)
        gbp_totals = (
            stable_sum(F.col(self.figures + metric) * rate * weight)
            for metric in ("arr", "revenue")
        )
        totals = (
            F.sum(weight),
            *gbp_totals,
            F.sum(F.col(f"{self.figures}headcount") * weight),
        )
        return {
            f"{self.name}_{measure}": total
            for measure, total in zip(MEASURES, totals, strict=True)
        }


def totals_by_stage(models: Models) -> DataFrame:
    """Return the totals per month and node at each of eight cumulative cleansing stages.

    The first counts every raw row whose code and currency needed no correction. The last matches the published totals.
    The submissions are read once, and stages are computed as columns so that only the small result is unpivoted.
    """
    copy_count = F.col("copies")
    unit_weight = F.lit(1).cast("bigint")
    include_all = F.lit(True)
    is_code_unchanged = ~is_true(F.col("is_code_aliased") | F.col("is_code_normalised"))
    is_currency_unchanged = ~is_true(
        F.col("is_currency_mapped") | F.col("is_currency_inferred")
    )
    all_version_stages = [
        CleansingStage(
            "as_supplied", is_code_unchanged & is_currency_unchanged, copy_count
        ),
        CleansingStage("codes_resolved", is_currency_unchanged, copy_count),
        CleansingStage("currencies_resolved", include_all, copy_count),
        CleansingStage("repeats_collapsed", include_all, unit_weight),
    ]
    latest_stages = [
        CleansingStage("latest_only", include_all, unit_weight),
        CleansingStage("figures_corrected", include_all, unit_weight, ""),
        CleansingStage("rates_overridden", include_all, unit_weight, "", "rate"),
        CleansingStage(
            "queries_held", ~is_true("is_period_under_query"), unit_weight, "", "rate"
        ),
    ]
    all_version_aggs = {
        name: total
        for stage in all_version_stages
        for name, total in stage.sums().items()
    }
    latest_aggs = {
        name: total for stage in latest_stages for name, total in stage.sums().items()
    }
    subtotal_aggs = {
        name: stable_sum(F.col(name)) if name.endswith("_gbp") else F.sum(name)
        for name in all_version_aggs
    }

    latest = latest_per_key(
        _prepare_versions(models), COMPANY_MONTH, VERSION_ORDER, **all_version_aggs
    )
    rollup = rollup_by_hierarchy(
        densify(models.staged_companies, latest, models.config),
        subtotal_aggs | latest_aggs,
    )
    stage_structs = (
        F.struct(
            F.lit(stage_number).alias("stage_number"),
            F.lit(stage.name).alias("stage"),
            *(
                null_to_zero(f"{stage.name}_{measure}").alias(measure)
                for measure in MEASURES
            ),
        )
        for stage_number, stage in enumerate(
            all_version_stages + latest_stages, start=1
        )
    )
    return rollup.select(
        "period_month", "node_type", "node_name", F.inline(F.array(*stage_structs))
    )


def _prepare_versions(models: Models) -> DataFrame:
    """Return each resolved submission with its `copies` count and its raw and corrected metrics and FX rates."""
    deduplicated = models.inputs.kpi_monthly.groupBy(*SUBMISSION_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    resolved = models.identify(deduplicated).where(F.isnotnull("company_id"))
    staged = infer_currency(
        complete_staging(resolved, models.inputs.kpi_overrides), models.staged_companies
    )
    join_keys = ["period_month", "currency"]
    rate_columns = ["source_rate", "rate"]
    max_rates = materialize(
        models.staged_fx_rates.groupBy(*RATE_KEY)
        .max(*rate_columns)
        .toDF(*join_keys, *rate_columns),
        "rates",
    )
    value_columns = [
        "copies",
        "revenue",
        "arr",
        "headcount",
        "is_period_under_query",
        *rate_columns,
    ]
    correction_flags = [
        "is_code_aliased",
        "is_code_normalised",
        "is_currency_mapped",
        "is_currency_inferred",
    ]
    return lookup_join(staged, max_rates, join_keys).select(
        *COMPANY_MONTH, *VERSION_ORDER, *value_columns, *correction_flags
    )
