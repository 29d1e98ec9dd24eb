"""Fit and save Spark ML binary classifiers, and score data with the saved models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import MLReadable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.sources.literals import literal_table

TRAIN = "train"
TEST = "test"


def fit_and_save(
    examples: DataFrame, feature_cols: Sequence[str], estimator: Estimator, path: str
) -> None:
    """Fit on a binary `label` (0 or 1) and numeric `feature_cols`, and save the model to a new directory at `path`.

    One all-zero example per class is added as a weak prior, so fitting succeeds even if a class is missing.
    """
    schema = dict.fromkeys(["label", *feature_cols], "double")
    prior_df = literal_table(
        examples.sparkSession,
        schema,
        ([label] + [0] * len(feature_cols) for label in (0, 1)),
    )
    estimator.fit(
        _assemble_features(examples.select(*schema).unionByName(prior_df), feature_cols)
    ).save(path)


def score(
    df: DataFrame,
    feature_cols: Sequence[str],
    model_type: type[MLReadable],
    path: str,
    output_col: str,
) -> DataFrame:
    """Add the saved model's positive-class probability as `output_col` and drop the feature columns."""
    scored_df = model_type.load(path).transform(_assemble_features(df, feature_cols))
    passthrough_cols = [name for name in df.columns if name not in feature_cols]
    return scored_df.select(
        *passthrough_cols, vector_to_array(F.col("probability"))[1].alias(output_col)
    )


def _assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df.fillna(0, list(feature_cols)))
