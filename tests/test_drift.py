"""Feature drift and score distribution checks of a scoring run, against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from encore.operators.scaling import ScalerStats, feature_drift, feature_moments, fit_scaler
from encore.plans.scoring import run_feature_drift_summary, score_distribution

from conftest import data_dir


def test_drift_matches_brute_force(spark):
    # reference: "b" is constant, so its scale is 1; load: "a" moves by two reference deviations,
    # "b" has a NULL and a spread, "c" is entirely NULL
    ref_rows = [(1.0, 5.0, 1.0), (3.0, 5.0, 2.0), (5.0, 5.0, 3.0), (7.0, 5.0, 4.0)]
    load_rows = [(9.0, 4.0, None), (11.0, None, None), (13.0, 10.0, None), (9.0, 4.0, None)]
    schema = "a double, b double, c double"
    stats = ScalerStats.from_frame(fit_scaler(spark.createDataFrame(ref_rows, schema), ["a", "b", "c"]))
    got = {r.feature: r for r in feature_drift(spark.createDataFrame(load_rows, schema), stats).collect()}

    ref = np.array(ref_rows)
    for i, name in enumerate(["a", "b", "c"]):
        ref_mean = ref[:, i].mean()
        ref_scale = ref[:, i].std() or 1.0
        values = np.array([r[i] for r in load_rows if r[i] is not None], dtype=float)
        row = got[name]
        assert row.position == i + 1
        assert row.rows == len(values)
        assert row.reference_mean == pytest.approx(ref_mean)
        assert row.reference_scale == pytest.approx(ref_scale)
        if len(values) == 0:
            assert row.load_mean is None and row.mean_shift is None and row.drifted is False
            continue
        shift = (values.mean() - ref_mean) / ref_scale
        ratio = values.std() / ref_scale
        assert row.load_mean == pytest.approx(values.mean())
        assert row.load_deviation == pytest.approx(values.std())
        assert row.mean_shift == pytest.approx(shift)
        assert row.scale_ratio == pytest.approx(ratio)
        assert row.drifted == (abs(shift) > 0.5 or ratio > 2.0 or ratio < 0.5)
    assert got["a"].drifted and got["b"].drifted


def test_moments_of_an_empty_load(spark):
    empty = spark.createDataFrame([], "a double")
    (row,) = feature_moments(empty, ["a"]).collect()
    assert row.rows == 0 and row.mean is None and row.deviation is None


def test_drift_summary_over_tables(spark):
    out = run_feature_drift_summary(spark, data_dir("sf0.001"))
    rows = out.collect()
    assert [r.position for r in rows] == list(range(1, 16))
    assert all(r.reference_scale > 0 for r in rows)
    # every request line is counted, repeated ids included, so every feature sees the same count
    assert len({r.rows for r in rows}) == 1
    for r in rows:
        assert math.isclose(r.mean_shift, (r.load_mean - r.reference_mean) / r.reference_scale, abs_tol=1e-9)


def test_score_distribution_matches_brute_force(spark):
    # made-up scores: bin edges, the clip bounds, exactly 1, a repeated value and a missing score
    scores = [0.000001, 0.1, 0.1, 0.25, 0.5, 0.9, 0.95, 0.999999, 1.0, None]
    df = spark.createDataFrame([(str(i), s) for i, s in enumerate(scores)], "ID string, Predicted double")
    got = {r.bin: r for r in score_distribution(df).collect()}

    expected = {b: 0 for b in range(10)}
    for s in scores:
        b = None if s is None else min(int(math.floor(s * 10)), 9)
        expected[b] = expected.get(b, 0) + 1
    assert {b: r.requests for b, r in got.items()} == expected
    assert sum(r.requests for r in got.values()) == len(scores)
    for b, r in got.items():
        assert r.share == pytest.approx(expected[b] / len(scores))
        if b is not None:
            assert r.lower == pytest.approx(b / 10) and r.upper == pytest.approx((b + 1) / 10)
