"""Metrics against brute-force versions on small built score tables."""

from __future__ import annotations

import random

import pytest

from encore.operators import metrics as M


def scored(spark, pairs):
    return spark.createDataFrame(pairs, "label int, score double")


def brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1 and s is not None]
    neg = [s for y, s in pairs if y == 0 and s is not None]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_auc_with_ties(spark, seed):
    rnd = random.Random(seed)
    pairs = [(rnd.randint(0, 1), float(rnd.randint(0, 12))) for _ in range(400)]
    got = M.roc_auc(scored(spark, pairs), "label", "score", buckets=5).first()
    assert got.positives == sum(y for y, _ in pairs)
    assert got.auc == pytest.approx(brute_auc(pairs), abs=1e-12)


def test_auc_missing_class_and_null_scores(spark):
    assert M.roc_auc(scored(spark, [(1, 0.2), (1, 0.3)]), "label", "score").first().auc is None
    pairs = [(1, 0.9), (0, None), (0, 0.1), (1, float("nan"))]
    got = M.roc_auc(scored(spark, pairs), "label", "score").first()
    assert (got.positives, got.negatives, got.auc) == (1, 1, 1.0)


def test_auc_invariant_under_increasing_transform(spark):
    rnd = random.Random(7)
    pairs = [(rnd.randint(0, 1), rnd.random()) for _ in range(300)]
    a = M.roc_auc(scored(spark, pairs), "label", "score").first().auc
    b = M.roc_auc(scored(spark, [(y, s ** 3 * 10 + 1) for y, s in pairs]), "label", "score").first().auc
    assert a == pytest.approx(b, abs=1e-12)


def test_approx_auc_within_bound(spark):
    rnd = random.Random(11)
    pairs = [(y, rnd.gauss(y * 0.8, 1.0)) for y in (rnd.randint(0, 1) for _ in range(5000))]
    got = M.approx_roc_auc(scored(spark, pairs), "label", "score").first()
    assert abs(got.auc - brute_auc(pairs)) < 0.005
    assert got.positives + got.negatives == 5000


def test_class_report_and_accuracy(spark):
    # labels and predictions: tp=3, fp=1, fn=2, tn=4
    rows = [(1, 1)] * 3 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 4
    df = spark.createDataFrame(rows, "label int, prediction long")
    acc = M.accuracy(df).first()
    assert (acc.row_count, acc.correct, acc.accuracy) == (10, 7, 0.7)
    rep = {r.row_label: r for r in M.classification_report(df).collect()}
    p1, r1 = 3 / 4, 3 / 5
    p0, r0 = 4 / 6, 4 / 5
    f1 = 2 * p1 * r1 / (p1 + r1)
    f0 = 2 * p0 * r0 / (p0 + r0)
    assert rep["1"].precision == pytest.approx(p1) and rep["1"].recall == pytest.approx(r1)
    assert rep["1"].f1 == pytest.approx(f1) and rep["1"].support == 5
    assert rep["0"].precision == pytest.approx(p0) and rep["0"].f1 == pytest.approx(f0)
    assert rep["macro avg"].f1 == pytest.approx((f0 + f1) / 2) and rep["macro avg"].support == 10
    assert rep["weighted avg"].recall == pytest.approx((r0 * 5 + r1 * 5) / 10)


def test_zero_denominators_give_zero(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction long")
    rep = {r.row_label: r for r in M.classification_report(df).collect()}
    assert (rep["1"].precision, rep["1"].recall, rep["1"].f1, rep["1"].support) == (0.0, 0.0, 0.0, 0)


def test_hard_prediction_threshold(spark):
    df = spark.createDataFrame([(0.5,), (0.5000001,), (None,)], "p double")
    assert [r[0] for r in df.select(M.hard_prediction("p")).collect()] == [0, 1, None]


def test_summary_has_eighteen_rows(spark):
    df = spark.createDataFrame([(1, 0.9, 1), (0, 0.2, 0), (0, 0.7, 1)], "label int, probability double, prediction long")
    rows = M.evaluation_summary(df).collect()
    assert len(rows) == 18
    assert {(r.metric, r.scope) for r in rows} >= {("accuracy", "all"), ("roc_auc", "all"), ("support", "weighted avg")}


def test_grouped_auc_over_several_ranges_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(M, "RANGE_SCORES", 20)
    monkeypatch.setattr(M, "MARK_EVERY", 3)
    rng = random.Random(5)
    rows = [(g, rng.randint(0, 1), rng.choice([None, float("nan"), *[rng.randint(0, 150) / 100 for _ in range(8)]])) for g in range(3) for _ in range(200)]
    rows += [(3, 1, 0.5), (3, 1, 0.7)]
    found = {r["g"]: r["auc"] for r in M.grouped_roc_auc(spark.createDataFrame(rows, "g int, label int, score double").repartition(5), ["g"]).collect()}
    known = [r for r in rows if r[2] is not None and r[2] == r[2]]
    assert found == {g: pytest.approx(brute_auc([r[1:] for r in known if r[0] == g])) if g < 3 else None for g in range(4)}
