"""Boosted trees from sums by bin, on rows made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from encore.operators.boosting import TreeSettings


def test_a_level_of_a_tree_is_one_job_without_a_shuffle(spark):
    rows = spark.range(900, numPartitions=3).select(
        array_to_vector(F.array((F.col("id") % 7).cast("double"))).alias("features"), (F.col("id") % 7 > 3).cast("int").alias("label"))
    rows = rows.localCheckpoint()
    context = spark.sparkContext
    jobs = []
    for trees in (2, 12):
        context.setJobGroup(f"fit-{trees}", "count the jobs of a fit")
        TreeSettings(trees, 2, 0.1, 0.8, 1.0).classifier(42).fit(rows)
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"fit-{trees}")))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] - jobs[0] == 10 * 2
