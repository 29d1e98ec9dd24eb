"""Nearest-centroid language identification, with several TF-IDF centroids per language.

Document frequencies and rejection thresholds are computed from all labelled texts. Only the clustering runs on a
sample, capped at `sample_per_language` texts per language.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.llm.arrays import to_python_list, pack_binary, unpack_binary
from monthwise.llm.centroids import (
    NUM_FEATURES,
    Centroids,
    fit_spherical_kmeans,
    profile,
)
from monthwise.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_batches,
    map_groups,
    map_partitions,
    text_bytes,
)
from monthwise.operators.tables import spread

UNDETERMINED = "und"
# Caps the model size: each centroid takes 256 KB.
MAX_CENTROIDS = 1024
MIN_CLUSTER_SIZE = 25


@dataclass(frozen=True)
class LanguageModel:
    """Language centroids and their calibration curves.

    `typical` maps each language to a two-row array: log2 text lengths and the mean cosine similarity at each length.
    """

    centroids: Centroids
    typical: Mapping[str, np.ndarray]

    def judge(self, text: bytes, tolerance: float) -> tuple[str, float, bool]:
        """Return the nearest language, its cosine similarity, and whether the text is rejected."""
        text_profile = profile(text)
        if not text_profile.n_letters or not self.centroids.languages:
            return UNDETERMINED, 0.0, not text_profile.n_letters
        language, cosine = self.centroids.nearest(text_profile)
        return (
            language,
            cosine,
            bool(
                cosine
                < tolerance * self._typical_cosine(language, text_profile.n_letters)
            ),
        )

    def _typical_cosine(self, language: str, n_letters: int) -> float:
        if language not in self.typical:
            return 0.0
        log_lengths, cosines = self.typical[language]
        # Below the shortest calibrated length, scale the similarity by the square root of the length ratio.
        return (
            np.interp(np.log2(n_letters), log_lengths, cosines)
            * min(1, n_letters / 2 ** log_lengths[0]) ** 0.5
        )


def fit_language_model(
    labelled_df: DataFrame, n_clusters: int = 4, sample_per_language: int = 1000
) -> LanguageModel:
    """Fit up to `n_clusters` centroids per language, reading only the `text` and `lang` columns.

    Rows with a null language or no letters are ignored. The sample is deduplicated and depends only on the texts.
    If there are no valid rows, the returned model has no languages.
    """
    valid_df = labelled_df.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    texts_df = spread(valid_df.select(F.col("lang").cast("string"), text_bytes()))
    stats_df = texts_df.groupBy("lang").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("text").alias("texts")
    )
    stats = stats_df.limit(MAX_CENTROIDS + 1).collect()
    if len(stats) * n_clusters > MAX_CENTROIDS:
        raise ValueError(f"languages times clusters must not exceed {MAX_CENTROIDS}")
    if not stats:
        return LanguageModel(
            Centroids(np.ones(NUM_FEATURES), np.zeros((NUM_FEATURES, 0)), []), {}
        )
    idf = (
        np.log(
            (1 + sum(row.rows for row in stats)) / (1 + _document_frequency(texts_df)),
            dtype=np.float32,
        )
        + 1
    )
    sample_df = _sample_by_language(
        texts_df, {row.lang: row.texts for row in stats}, sample_per_language
    )
    centroids = _cluster_languages(sample_df, idf, n_clusters)
    return LanguageModel(centroids, _fit_cosine_curves(texts_df, centroids))


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, tolerance: float = 0.5
) -> DataFrame:
    """Add `lang_pred`, `score` and `rejected` columns, based only on each row's full `text`.

    The score is the cosine similarity to the nearest centroid, with ties broken by language name. Short texts are
    less similar to every centroid than long ones, so a text is rejected if its score is below `tolerance` times
    the mean score of that language's labelled texts of the same length.

    Texts that are null or have no letters are labelled `und`, scored 0 and rejected. A model with no languages also
    labels all other texts `und`, but does not reject them. Rows are classified independently, including duplicates.
    Existing columns with these three names are overwritten.
    """
    prediction = _predict_language(docs_df, model, tolerance)
    return spread(docs_df).withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def drop_rejected(
    docs_df: DataFrame, model: LanguageModel, tolerance: float = 0.5
) -> DataFrame:
    """Filter out the rows that `identify_languages` would reject, leaving the columns unchanged."""
    return spread(docs_df).where(
        ~_predict_language(docs_df, model, tolerance)["rejected"]
    )


def _predict_language(
    docs_df: DataFrame, model: LanguageModel, tolerance: float
) -> Column:
    model_bc = docs_df.sparkSession.sparkContext.broadcast(model)
    arrow_type = pa.struct(
        {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
    )

    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model_bc.value.judge(text, tolerance) for text in to_python_list(texts)],
            arrow_type,
        )

    result_type = "struct<lang_pred string, score double, rejected boolean>"
    return make_arrow_udf(docs_df.sparkSession, predict, result_type)(text_bytes())


def _document_frequency(texts_df: DataFrame) -> np.ndarray:
    def count_partition(batches) -> Batches:
        frequency = np.zeros(NUM_FEATURES, np.int64)
        for batch in batches:
            for text in to_python_list(batch["text"]):
                frequency[profile(text).features] += 1
        yield [np.flatnonzero(frequency), frequency[frequency > 0]]

    partial_df = map_partitions(
        texts_df.select("text"), count_partition, "feature int, docs long"
    )
    features, doc_counts = partial_df.groupBy("feature").sum("docs").toArrow().columns
    return np.bincount(features.to_numpy(), doc_counts.to_numpy(), NUM_FEATURES)


def _sample_by_language(
    texts_df: DataFrame, distinct_counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Return the `sample_size` distinct texts with the smallest hashes for each language.

    Texts are pre-filtered by hash, so only about twice that many are ranked.
    """
    rates = {
        language: (2 * sample_size + 50) / max(count, 1)
        for language, count in distinct_counts.items()
    }
    rate = F.create_map(*(F.lit(item) for entry in rates.items() for item in entry))[
        F.col("lang")
    ]
    sample_df = (
        texts_df.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
        .where(F.col("draw") <= rate)
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return sample_df.withColumn("rank", rank).where(F.col("rank") <= sample_size)


def _cluster_languages(
    sample_df: DataFrame, idf: np.ndarray, n_clusters: int
) -> Centroids:
    def fit_centroids(group: pa.RecordBatch) -> Batches:
        profiles = list(map(profile, to_python_list(group.sort_by("draw")["text"])))
        centroids = fit_spherical_kmeans(profiles, idf, n_clusters, MIN_CLUSTER_SIZE)
        yield [
            group["lang"][: len(centroids)],
            pack_binary(
                centroids.ravel(), NUM_FEATURES * np.arange(len(centroids) + 1)
            ),
        ]

    fitted = (
        map_groups(sample_df, ["lang"], fit_centroids, "lang string, centroid binary")
        .toArrow()
        .sort_by("lang")
    )
    matrix = unpack_binary(fitted["centroid"].combine_chunks(), np.float32)[0].reshape(
        -1, NUM_FEATURES
    )
    return Centroids(idf, np.ascontiguousarray(matrix.T), fitted["lang"].to_pylist())


def _fit_cosine_curves(
    texts_df: DataFrame, centroids: Centroids
) -> dict[str, np.ndarray]:
    centroids_bc = texts_df.sparkSession.sparkContext.broadcast(centroids)

    def score_batch(batch: pa.RecordBatch) -> Batches:
        profiles = map(profile, to_python_list(batch["text"]))
        yield [
            batch["lang"],
            *zip(
                *((*centroids_bc.value.nearest(p), p.n_letters) for p in profiles),
                strict=True,
            ),
        ]

    scored_df = map_batches(
        texts_df,
        score_batch,
        "lang string, nearest string, cosine double, n_letters long",
    )
    correct_df = scored_df.where("lang = nearest AND n_letters > 0").withColumn(
        "octave", F.log2("n_letters")
    )
    means_df = correct_df.groupBy("lang", F.floor("octave")).agg(
        F.array(F.avg("octave"), F.avg("cosine")).alias("point")
    )
    curves_df = means_df.groupBy("lang").agg(F.sort_array(F.collect_list("point")))
    return {language: np.array(points).T for language, points in curves_df.collect()}
