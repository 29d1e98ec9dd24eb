"""Entry points that run training and scoring for each model on a directory of input tables.

If `model_path` is omitted, the model is saved to scratch storage and kept for the lifetime of the application.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from monthwise.config import DEFAULT_CONFIG, ReportingConfig
from monthwise.ml.lateness import (
    build_lateness_examples,
    score_lateness,
    train_lateness,
)
from monthwise.ml.triage import score_triage, train_triage, build_triage_examples
from monthwise.plans.models import Models
from monthwise.sources.scratch import materialize, scratch_folder


def outlier_triage_model(
    spark: SparkSession,
    data_dir: str,
    config: ReportingConfig = DEFAULT_CONFIG,
    test_from: date = date(2026, 1, 1),
    model_path: str | None = None,
) -> DataFrame:
    """Predict the probability that each flagged or reviewed value is an error, to prioritize manual review."""
    models = Models.from_folder(spark, data_dir, config)
    examples = build_triage_examples(
        models.monthly_latest, models.inputs.kpi_value_confirmations, test_from
    )
    examples = materialize(examples, "triage")
    path = model_path or f"{scratch_folder(spark, 'triage')}/model"
    train_triage(examples, path)
    return score_triage(examples, path)


def late_submission_model(
    spark: SparkSession,
    data_dir: str,
    config: ReportingConfig = DEFAULT_CONFIG,
    test_from: date = date(2026, 3, 1),
    model_path: str | None = None,
) -> DataFrame:
    """Predict, as of month end, the probability that each company misses the deadline, to allow early follow-up."""
    examples = build_lateness_examples(
        Models.from_folder(spark, data_dir, config).arrivals, config, test_from
    )
    examples = materialize(examples, "lateness")
    path = model_path or f"{scratch_folder(spark, 'lateness')}/model"
    train_lateness(examples, path)
    return score_lateness(examples, path)
