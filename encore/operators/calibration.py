"""Turning scores that only rank into probabilities that match how often labelled rows were positive."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calibrate(labelled: DataFrame, scored: DataFrame, label: str = "label", score: str = "score", name: str = "calibrated") -> DataFrame:
    """`scored` with `name`: the share of label 1 to expect at its `score`, learned from `labelled`.

    The shares are the non-decreasing function of the score that is closest to the labels by squared error. It runs in
    a straight line between neighbouring labelled scores and is level beyond the lowest and highest. Rows without
    a score or label teach nothing; with no others, and for rows of `scored` without a score, the result is NULL.
    """
    s = F.col(score).cast("double")
    known = labelled.where(s.isNotNull() & ~F.isnan(s) & F.col(label).isNotNull())
    # Equal scores become one weighted point, so the fit's size depends on the scores that differ.
    points = known.groupBy(s.alias("s")).agg(F.avg(label).alias("y"), F.count("*").cast("double").alias("w"))
    if known.isEmpty():
        return scored.withColumn(name, F.lit(None).cast("double"))
    model = IsotonicRegression(featuresCol="s", labelCol="y", weightCol="w", predictionCol="p").fit(points)
    kept = [c for c in scored.columns if c != name]
    rows = scored.select(F.struct(*kept).alias("row"), F.coalesce(s, F.lit(float("nan"))).alias("s"))
    return model.transform(rows).select("row.*", F.when(~F.isnan("s"), F.col("p")).alias(name))
