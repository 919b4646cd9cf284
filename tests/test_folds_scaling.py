"""Folds stay balanced and reproducible; scaling uses population statistics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore.operators.folds import fold_roles, ordered_folds, stratified_folds
from encore.operators.ranking import rank_within
from encore.operators.scaling import ScalerStats, fit_scaler


def labelled_ids(spark, n=503):
    return spark.createDataFrame([(f"id{i:05d}", int(i % 3 == 0)) for i in range(n)], "account_id string, label int")


def sizes(df):
    return {(r.label, r.fold): r["count"] for r in df.groupBy("label", "fold").count().collect()}


def test_stratified_balanced_and_stable(spark):
    df = labelled_ids(spark)
    a = stratified_folds(df, k=5, seed=42)
    s = sizes(a)
    for label in (0, 1):
        counts = [s[(label, f)] for f in range(5)]
        assert max(counts) - min(counts) <= 1
    b = stratified_folds(df.repartition(7).orderBy(F.rand(3)), k=5, seed=42)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.count() == 503


def test_ordered_folds_are_blocks(spark):
    df = labelled_ids(spark, 100)
    got = ordered_folds(df, k=3).orderBy("account_id").collect()
    for label in (0, 1):
        seq = [r.fold for r in got if r.label == label]
        assert seq == sorted(seq)
        counts = [seq.count(f) for f in range(3)]
        assert max(counts) - min(counts) <= 1


def test_fold_roles(spark):
    folds = stratified_folds(labelled_ids(spark, 50), k=5)
    roles = fold_roles(folds, k=5)
    assert roles.count() == 250
    v = roles.filter(F.col("role") == "validation").join(folds, "account_id")
    assert v.filter(F.col("split") != F.col("fold")).count() == 0 and v.count() == 50


def test_rank_matches_single_window(spark):
    df = spark.createDataFrame([(i % 4, f"k{(i * 7919) % 1000:04d}") for i in range(1000)], "g int, k string")
    got = {(r.g, r.k): r.rank for r in rank_within(df, ["k"], ["g"], buckets=6).collect()}
    for g in range(4):
        keys = sorted(k for gg, k in got if gg == g)
        assert [got[(g, k)] for k in keys] == list(range(1, len(keys) + 1))


def test_population_scale(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, c double")
    stats = {r.feature: r for r in fit_scaler(df, ["x", "c"]).collect()}
    assert stats["x"].mean == 2.0 and stats["x"].scale == pytest.approx(0.816496580927726)
    assert stats["c"].scale == 1.0
    scaled = ScalerStats.from_frame(fit_scaler(df, ["x", "c"])).transform(df, [])
    assert [round(r.x, 6) for r in scaled.collect()] == [-1.224745, 0.0, 1.224745]
