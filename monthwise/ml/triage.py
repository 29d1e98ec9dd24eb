"""Predict which flagged values are errors, using past corrections and confirmations as labels.

A data entry error is an isolated spike between two normal months and does not affect revenue. A real acquisition
permanently shifts both headcount and revenue, and real churn reduces revenue. The features capture these
patterns and use only raw submitted values, which prevents target leakage from corrections.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.flags import first_matching_label, alias_columns
from monthwise.ml.classifier import TEST, TRAIN, fit_and_save, score
from monthwise.operators.outliers import (
    CHURN,
    MEDIAN_MONTHS,
    OUTLIER_METRICS,
    OutlierMetric,
    mark_confirmed,
    with_medians,
)
from monthwise.operators.spine import company_history_window
from monthwise.schemas import COMPANY_MONTH

FEATURES = (
    "is_churn",
    "is_negative",
    "size",
    "from_usual",
    "from_nearest_neighbour",
    "from_usual_beyond_revenue",
    "revenue_step",
    "arr_step",
    "revenue_from_usual",
)

# Epsilon added before the log transform to avoid log(0).
_FLOOR = 1e-4


def build_triage_examples(
    latest_df: DataFrame, confirmations: DataFrame, test_from: date
) -> DataFrame:
    """Return one row of features per raw headcount or churn value that is flagged or has been reviewed.

    `label` is 1 for corrected values and 0 for confirmed values. `split` is `open` for unlabelled rows;
    otherwise it is `train` for months before `test_from` and `test` for the rest.
    """
    window = company_history_window()
    metrics = [
        *(outlier_metric.metric for outlier_metric in OUTLIER_METRICS),
        "revenue",
        "arr",
    ]
    log_df = latest_df.selectExpr(
        "*",
        *(
            f"ln(abs(double(raw_{metric})) + {_FLOOR}) AS log_{metric}"
            for metric in metrics
        ),
    )
    lag_lead_cols = {
        f"{prefix}_{metric}": F.lag(f"log_{metric}", offset).over(window)
        for metric in metrics
        for prefix, offset in (("before", 1), ("after", -1))
    }
    median_specs = {
        f"usual_{metric}": (f"log_{metric}", window.rowsBetween(-MEDIAN_MONTHS, -1))
        for metric in metrics
    }
    monthly_df = mark_confirmed(
        with_medians(log_df.withColumns(lag_lead_cols), median_specs),
        confirmations,
        prefix="raw_",
    )

    unpivoted_df = monthly_df.select(
        *COMPANY_MONTH, F.inline(F.array(*map(_build_example_struct, OUTLIER_METRICS)))
    )
    split = first_matching_label(
        {"open": F.isnull("label"), TRAIN: F.col("period_month") < test_from},
        otherwise=TEST,
    )
    examples = unpivoted_df.where(
        F.isnotnull("size") & (F.col("is_flagged") | F.isnotnull("label"))
    )
    return examples.select(
        *COMPANY_MONTH, "metric", "label", split.alias("split"), *FEATURES
    )


def train_triage(examples: DataFrame, path: str) -> None:
    """Fit a random forest on the `train` split and save it to `path`."""
    forest = RandomForestClassifier(
        numTrees=40, maxDepth=5, featureSubsetStrategy="0.5", seed=1
    )
    fit_and_save(examples.where(F.col("split") == TRAIN), FEATURES, forest, path)


def score_triage(examples: DataFrame, path: str) -> DataFrame:
    """Predict `error_probability` for each example using the model saved at `path`."""
    return score(
        examples, FEATURES, RandomForestClassificationModel, path, "error_probability"
    )


def _build_example_struct(watched: OutlierMetric) -> Column:
    def log_ratio(baseline: str, metric: str) -> Column:
        return F.col(f"log_{metric}") - F.col(f"{baseline}_{metric}")

    metric = watched.metric
    raw_value = F.col(f"raw_{watched.metric}")
    fields = {
        "metric": F.lit(metric),
        "label": F.when(F.col(metric) != raw_value, 1).when(
            F.col(watched.confirmed), 0
        ),
        "is_flagged": F.col(watched.flag),
        "is_churn": F.lit(float(watched == CHURN)),
        "is_negative": (raw_value < 0).cast("double"),
        "size": F.col(f"log_{metric}"),
        "from_usual": log_ratio("usual", metric),
        "from_nearest_neighbour": F.least(
            F.abs(log_ratio("before", metric)), F.abs(log_ratio("after", metric))
        ),
        "from_usual_beyond_revenue": F.abs(
            log_ratio("usual", metric) - log_ratio("usual", "revenue")
        ),
        "revenue_step": log_ratio("before", "revenue"),
        "arr_step": log_ratio("before", "arr"),
        "revenue_from_usual": F.abs(log_ratio("usual", "revenue")),
    }
    return F.struct(*alias_columns(fields))
