"""Predict which companies will miss the submission deadline, using only data available at month end."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.config import ReportingConfig
from monthwise.functions.flags import is_true
from monthwise.ml.classifier import TEST, TRAIN, fit_and_save, score
from monthwise.operators.spine import company_history_window
from monthwise.schemas import COMPANY_MONTH

FEATURES = (
    "late_odds",
    "late_share_recently",
    "was_late_last",
    "owes_last_month",
    "is_in_already",
    "is_newcomer",
)

_SHORTEST_MONTH_DAYS = 28
_RECENT_MONTHS = 6


def build_lateness_examples(
    arrivals_df: DataFrame, config: ReportingConfig, test_from: date
) -> DataFrame:
    """Return one row per expected company-month, excluding exit months, with `is_late`, `split` and the features.

    `arrivals_df` comes from `spine.arrivals`. Features are point-in-time correct: they use only deadlines that
    had passed and submissions received by the last day of the month.
    """
    is_late = ~is_true(F.col("first_received") <= F.col("submission_due_date"))
    late_flag = is_late.cast("double")
    window = company_history_window()
    last_due_offset = -max(
        1, math.ceil(config.submission_due_days / _SHORTEST_MONTH_DAYS)
    )
    due_window = window.rowsBetween(Window.unboundedPreceding, last_due_offset)
    late_months = F.count_if(is_late).over(due_window)
    on_time_months = F.count_if(~is_late).over(due_window)
    is_received_by_next_month_end = is_true(
        F.col("first_received") < F.add_months("period_month", 2)
    )
    features = {
        # Smooth with pseudocounts of 0.5 late and 2 on-time months, so short histories do not give extreme log-odds.
        "late_odds": F.log((late_months + 0.5) / (on_time_months + 2)),
        "late_share_recently": F.avg(late_flag).over(
            window.rowsBetween(last_due_offset - _RECENT_MONTHS + 1, last_due_offset)
        ),
        "was_late_last": F.lag(late_flag, -last_due_offset).over(window),
        "owes_last_month": F.lag((~is_received_by_next_month_end).cast("double")).over(
            window
        ),
        "is_in_already": is_true(
            F.col("first_received") <= F.col("period_end_date")
        ).cast("double"),
        "is_newcomer": (late_months + on_time_months == 0).cast("double"),
    }
    split = F.when(F.col("period_month") < test_from, TRAIN).otherwise(TEST)
    features_df = arrivals_df.where(~F.col("is_exit_month")).withColumns(features)
    return features_df.select(
        *COMPANY_MONTH, is_late.alias("is_late"), split.alias("split"), *FEATURES
    )


def train_lateness(examples: DataFrame, path: str) -> None:
    """Fit a logistic regression on the `train` split and save it to `path`."""
    train_df = examples.where(F.col("split") == TRAIN).withColumn(
        "label", F.col("is_late").cast("double")
    )
    fit_and_save(
        train_df,
        FEATURES,
        LogisticRegression(regParam=0.001, maxIter=20, tol=1e-4),
        path,
    )


def score_lateness(examples: DataFrame, path: str) -> DataFrame:
    """Predict `late_probability` for each example using the model saved at `path`."""
    return score(examples, FEATURES, LogisticRegressionModel, path, "late_probability")
