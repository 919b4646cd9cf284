"""A quality score from a regularised quadratic discriminant over document statistics.

Each class is a normal distribution of transformed measures. Its mean and covariance come from
sums that Spark adds up over all labelled documents, so fitting reads every label and sends one
small row to the driver. Covariances shrink towards the pooled one and towards its diagonal,
which keeps them invertible with few or constant measures. A document's score is the logistic of
the difference of the two log densities, through Cholesky factors that are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.statistics import document_statistics, shares
from encore.llm.tables import read, saved


def transformed() -> dict[str, Column]:
    """Measures brought nearer to a normal shape: logarithms of counts, roots of shares."""
    out = {name: F.sqrt(column) for name, column in shares().items()}
    return out | {"log_words": F.log1p("n_words"), "log_lines": F.log1p("n_lines")}


@dataclass(frozen=True)
class Discriminant:
    """Per class: mean, inverse Cholesky factor, half log determinant, log prior."""

    means: np.ndarray
    whiten: np.ndarray
    half_logdet: np.ndarray
    log_prior: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that each row belongs to class 1."""
        logs = [
            p - d - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1)
            for m, w, d, p in zip(self.means, self.whiten, self.half_logdet, self.log_prior)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def discriminant(counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrink: float, ridge: float) -> Discriminant:
    """Fit from class counts, sums and cross products; a class without rows takes the pooled shape."""
    held = np.maximum(counts, 1)
    means = sums / held[:, None]
    means[counts == 0] = sums.sum(axis=0) / max(counts.sum(), 1)
    scatter = products - held[:, None, None] * means[:, :, None] * means[:, None, :]
    scatter[counts == 0] = 0
    pooled = scatter.sum(axis=0) / max(counts.sum() - 1, 1)
    whiten, half = [], []
    for n, s in zip(counts, scatter):
        own = s / (n - 1) if n > 1 else pooled
        cov = (1 - shrink) * own + shrink * pooled
        cov = cov + ridge * np.eye(len(cov)) * max(np.trace(pooled) / len(cov), 1e-6)
        factor = np.linalg.cholesky(cov)
        whiten.append(np.linalg.inv(factor))
        half.append(np.log(np.diag(factor)).sum())
    return Discriminant(means, np.array(whiten), np.array(half), np.log((counts + 1) / (counts.sum() + 2)))


def fit(measured: DataFrame, labels: DataFrame, shrink: float = 0.05, ridge: float = 0.01) -> Discriminant:
    """Learn from the rows of `measured` that `labels` marks 0 or 1."""
    names = list(transformed())
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    rows = {
        row["quality"]: row
        for row in measured.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
        .groupBy("quality")
        .agg(F.count("*").alias("n"), F.array(*[F.sum(c) for c in names]).alias("s"),
             F.array(*[F.sum(F.col(a) * F.col(b)) for a, b in pairs]).alias("p"))
        .collect()
    }
    size = len(names)
    counts, sums, products = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    upper = np.triu_indices(size)
    for label, row in rows.items():
        counts[label], sums[label] = row["n"], row["s"]
        products[label][upper] = row["p"]
        products[label] = np.triu(products[label]) + np.triu(products[label], 1).T
    return discriminant(counts, sums, products, shrink, ridge)


def held_out() -> Column:
    """Documents whose labels the score never sees: one of four by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """`doc_id`, `held_out`, `score` and `predicted` for every document, by its whole text.

    Null and empty texts have all measures 0 and get a score like any other text. With labels
    of one class or none, the score is the smoothed share of class 1, the same for every document.
    """
    measured = saved(document_statistics(docs), "document-statistics").withColumn("held_out", held_out())
    measured = measured.select("doc_id", "held_out", *[c.alias(n) for n, c in transformed().items()])
    model = fit(measured.where(~F.col("held_out")), labels)
    names = list(transformed())

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows[["doc_id", "held_out"]].assign(score=model.score(rows[names].to_numpy(dtype=float)))

    scored = measured.mapInPandas(score, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Quality score of every document at `location`."""
    return score_quality(read(spark, location, "documents"), read(spark, location, "labels"))
