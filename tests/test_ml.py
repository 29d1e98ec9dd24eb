"""Tests for model ranking quality on held-out months and for data leakage in features."""

from __future__ import annotations

from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from monthwise.config import DEFAULT_CONFIG
from monthwise.ml import lateness, triage
from monthwise.ml.queries import late_submission_model, outlier_triage_model
from monthwise.plans.models import Models
from tests.builders import company, review, submission, write_tables
from tests.compare import assert_same_rows


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC: the probability that a positive scores above a negative, with ties counted as half."""
    is_positive = labels.astype(bool)
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    ("model", "label", "score", "least_area"),
    [
        (outlier_triage_model, "label", "error_probability", 0.85),
        (late_submission_model, "is_late", "late_probability", 0.75),
    ],
)
def test_model_meets_min_auc_on_test_split(
    spark, data_root, tmp_path, model, label, score, least_area
):
    scored = (
        model(spark, str(data_root / "sf0.1"), model_path=str(tmp_path / "model"))
        .toArrow()
        .to_pandas()
    )
    held_out = scored[scored["split"] == "test"]
    assert scored[score].between(0, 1).all()
    assert area_under_curve(held_out[label], held_out[score]) >= least_area
    assert (tmp_path / "model" / "metadata").exists()


@pytest.mark.parametrize("model", [outlier_triage_model, late_submission_model])
def test_model_returns_score_without_training_data(spark, tmp_path, model):
    folder = write_tables(
        tmp_path,
        companies=[company("NEWBIE", investment_date=date(2026, 8, 1))],
        kpi_monthly=[
            submission("NEWBIE", "2026-08", gross_churn_pct=50.0, revenue=None)
        ],
    )
    (row,) = model(spark, folder).collect()
    assert 0 <= row[-1] <= 1


def test_lateness_features_do_not_leak_future_data(spark, messy_folder):
    models = Models.from_folder(spark, messy_folder, DEFAULT_CONFIG)
    month_end = date(2025, 10, 31)
    as_of_models = Models(models.as_known_on(month_end).inputs, DEFAULT_CONFIG)

    def build_features(source: Models):
        examples = lateness.build_lateness_examples(
            source.arrivals, DEFAULT_CONFIG, date(2026, 3, 1)
        )
        return examples.where(F.col("period_month") <= month_end).drop("is_late")

    assert_same_rows(build_features(as_of_models), build_features(models))


def test_reviews_determine_triage_labels_without_leaking_into_features(models_of):
    codes = ["FIXEDD", "SAMEAS", "STANDS", "UNSEEN"]
    models = models_of(
        companies=[company(code) for code in codes],
        kpi_monthly=[
            submission(code, month, headcount=headcount)
            for code in codes
            for month, headcount in (("2025-12", 10), ("2026-01", 99))
        ],
        kpi_overrides=[
            review("fixedd", "2026-01", "headcount", 10.0),
            review("sameas", "2026-01", "headcount", 99.0),
        ],
        kpi_value_confirmations=[
            review(company_id, "2026-01", "headcount", 99.0)
            for company_id in ("fixedd", "stands")
        ],
    )
    examples = triage.build_triage_examples(
        models.monthly_latest, models.inputs.kpi_value_confirmations, date(2026, 1, 1)
    )
    rows = examples.collect()
    assert_same_rows(
        [(row.company_id, row.label, row.split) for row in rows],
        [
            ("fixedd", 1, "test"),
            ("stands", 0, "test"),
            ("sameas", None, "open"),
            ("unseen", None, "open"),
        ],
    )
    assert len({tuple(row[name] for name in triage.FEATURES) for row in rows}) == 1
