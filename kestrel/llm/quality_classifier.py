"""Quality classifier: regularised quadratic discriminant over statistics of a text's form."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import documents, free_name, small_side, stored, text_udf
from kestrel.llm.statistics import FEATURES, form_statistics

# Part of a class's covariance that is replaced by the covariance within both classes, and
# of the result by its mean variance.
POOLED_SHARE = 0.1
ROUND_SHARE = 0.02


def features_of(text: str) -> Column:
    """The form statistics of a text column, as an array."""
    return text_udf(form_statistics, pa.list_(pa.float64()), "array<double>")(text)


@dataclass
class QuadraticDiscriminant:
    """Class means, inverted Cholesky factors of the class covariances, and log normalisers."""

    means: list[np.ndarray]
    whiteners: list[np.ndarray]
    offsets: list[float]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        logs = [offset - 0.5 * np.square((x - mean) @ whitener.T).sum(axis=1)
                for mean, whitener, offset in zip(self.means, self.whiteners, self.offsets)]
        return 1.0 / (1.0 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit(rows: DataFrame, features: str = "features", label: str = "quality") -> QuadraticDiscriminant | None:
    """Fit from all ``rows``; None if there are fewer than two rows of either class.

    Spark sums the counts, values and products of the features for each class, so only a
    few hundred numbers reach the driver, however many rows are labelled.
    """
    d = len(FEATURES)
    x = [F.get(features, i) for i in range(d)]
    sums = [F.sum(v) for v in x] + [F.sum(x[i] * x[j]) for i in range(d) for j in range(i, d)]
    moments = {r[0]: np.array(r[1:], float) for r in rows.where(F.col(label).isin(0, 1)).groupBy(label).agg(F.count("*"), *sums).collect()}
    if set(moments) != {0, 1} or min(m[0] for m in moments.values()) < 2:
        return None
    counts = np.array([moments[c][0] for c in (0, 1)])
    means, scatters = [], []
    for c in (0, 1):
        mean = moments[c][1:d + 1] / counts[c]
        products = np.zeros((d, d))
        products[np.triu_indices(d)] = moments[c][d + 1:]
        products = products + np.triu(products, 1).T
        means.append(mean)
        scatters.append(products - counts[c] * np.outer(mean, mean))
    pooled = sum(scatters) / counts.sum()
    whiteners, offsets = [], []
    for c in (0, 1):
        covariance = (1 - POOLED_SHARE) * scatters[c] / counts[c] + POOLED_SHARE * pooled
        covariance = (1 - ROUND_SHARE) * covariance + (ROUND_SHARE * np.trace(covariance) / d + 1e-6) * np.eye(d)
        factor = np.linalg.cholesky(covariance)
        whiteners.append(np.linalg.inv(factor))
        offsets.append(float(np.log(counts[c] / counts.sum()) - np.log(np.diag(factor)).sum()))
    return QuadraticDiscriminant(means, whiteners, offsets)


def score(model: QuadraticDiscriminant | None, features: Column) -> Column:
    """Probability of good quality from a column of features; one half without a model."""
    if model is None:
        return F.lit(0.5)

    def run(column: pa.Array) -> pa.Array:
        x = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
        return pa.array(model.scores(x))

    run.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "double").asNondeterministic()(features)


def _labelled(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Features with the label of their document; a document labelled both ways has none."""
    one = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
    return features.join(one.where("quality = other").select("doc_id", "quality"), "doc_id")


def learn(docs: DataFrame, labels: DataFrame) -> QuadraticDiscriminant | None:
    """The classifier for ``labels(doc_id, quality)``, learnt from the labelled texts of ``docs``."""
    ids = small_side(stored(labels.select("doc_id").distinct(), "labelled-ids"), 8)
    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    return fit(_labelled(texts.select("doc_id", features_of("text").alias("features")), labels))


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those whose probability of good quality is below ``threshold``.

    Null and empty texts are scored like any other, by their statistics; repeated rows are
    judged alike. Without labels of both kinds every document stays.
    """
    model, name = learn(docs, labels), free_name(docs, "quality_score")
    scored = docs.withColumn(name, score(model, features_of("text")))
    return scored.where(F.col(name) >= threshold).select(docs.columns)


def training_fold(doc_id: Column) -> Column:
    """Whether a document's label may be learnt from: two thirds of the ids, by checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labels; the rest is held out."""
    docs = documents(spark, tables_dir)
    features = stored(docs.select("doc_id", features_of("text").alias("features")), "text-statistics")
    labels = documents(spark, tables_dir, "labels").where(training_fold(F.col("doc_id")))
    model = fit(_labelled(features, labels))
    return features.select(
        "doc_id", F.coalesce(~training_fold(F.col("doc_id")), F.lit(False)).alias("held_out"),
        score(model, F.col("features")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
