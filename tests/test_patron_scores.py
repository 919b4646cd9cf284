"""Calibrated scores, reasons for scores, patron segments and the promotion of models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore.operators.boosting import TreeSettings
from encore.operators.calibration import calibrate
from encore.operators.scaling import ScalerStats, fit_scaler
from encore.plans.features import write_account_features
from encore.plans.promotion import ModelStore, retrain
from encore.plans.scoring import calibrated_requests
from encore.plans.training import fit_table, scaled_matrix
from encore.sources.storage import materialize, run_folder
from encore.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir

SHORT = TreeSettings(4, 3, 0.1, 0.8, 0.8)


def closest_rising(points: dict[float, list[int]]) -> dict[float, float]:
    """The non-decreasing fit by its definition: the largest over starts of the smallest mean over ends."""
    scores = sorted(points)

    def mean(a, b):
        labels = [y for s in scores[a:b + 1] for y in points[s]]
        return sum(labels) / len(labels)

    return {s: max(min(mean(a, b) for b in range(i, len(scores))) for a in range(i + 1)) for i, s in enumerate(scores)}


def test_calibration_is_the_closest_rising_function(spark):
    rows = [(i * i % 23 / 20, int((i * 7 + i * i % 23) % 31 > 14)) for i in range(200)]
    points = {}
    for s, y in rows:
        points.setdefault(s, []).append(y)
    want = closest_rising(points)
    labelled = spark.createDataFrame([*rows, (None, 1), (float("nan"), 1), (0.1, None)], "score double, label int")
    every = spark.createDataFrame([(s,) for s in want], "score double")
    assert_same_rows(calibrate(labelled, every), want.items())
    assert abs(sum(want[s] for s, _ in rows) - sum(y for _, y in rows)) < 1e-9
    low, high = sorted(want)[3:5]
    odd = spark.createDataFrame([(-5.0,), (9.0,), ((low + high) / 2,), (None,)], "score double")
    assert_same_rows(calibrate(labelled, odd), [
        (-5.0, want[min(want)]), (9.0, want[max(want)]), ((low + high) / 2, (want[low] + want[high]) / 2), (None, None)])
    assert {r.calibrated for r in calibrate(labelled.limit(0), every).collect()} == {None}


def test_calibrated_requests_keep_every_line(spark):
    requests = spark.createDataFrame([(1, "ID"), (2, "b"), (3, "b"), (4, "nobody")], "request_no long, account_id string")
    scores = spark.createDataFrame([("a", 0.2), ("b", 0.9), ("c", 0.1)], "account_id string, score double")
    labels = spark.createDataFrame([("a", 0), ("b", 1), ("c", 0)], "account_id string, label int")
    assert_same_rows(calibrated_requests(requests, scores, labels), [(2, "b", 0.9, 0.999999), (3, "b", 0.9, 0.999999), (4, "nobody", 0.0, 0.000001)])


@pytest.fixture(scope="module")
def features(spark):
    location = data_dir("sf0.001")
    return write_account_features(read_table(spark, location, "accounts"), read_table(spark, location, "subscriptions"), run_folder(spark, "features"))


def test_only_a_better_model_is_put_into_use(spark):
    # The label follows x. A model that learned from noise alone cannot rank it.
    rows = spark.range(400).select(F.format_string("%04d", "id").alias("account_id"), (F.col("id") % 10).cast("double").alias("x"), (F.hash("id") % 9).cast("double").alias("noise"))
    rows = materialize(rows.withColumn("label", (F.col("x") > 4).cast("int")))
    scaler = ScalerStats.from_frame(fit_scaler(rows, ["x", "noise"]))
    table = fit_table(scaled_matrix(rows, scaler), scaler.features, [])
    blind = fit_table(scaled_matrix(rows.withColumn("x", F.lit(0.0)), scaler), scaler.features, [])
    store = ModelStore(spark, run_folder(spark, "models"))
    assert store.active() is None
    store.save("first", SHORT.classifier().fit(blind), scaler, 400)
    store.activate("first")

    found = {r.model: r for r in retrain(store, "better", table, table, scaler, SHORT).collect()}
    assert found["better"].active and not found["first"].active and found["better"].roc_auc == 1.0 > found["first"].roc_auc
    tied = {r.model: r.active for r in retrain(store, "equal", table, table, scaler, SHORT).collect()}
    assert tied == {"better": True, "equal": False}
    lacking = {r.model: (r.roc_auc, r.active) for r in retrain(store, "unknown", table, table.where("label = 1"), scaler, SHORT).collect()}
    assert lacking == {"better": (None, True), "unknown": (None, False)}

    again = ModelStore(spark, store.path)
    assert again.active() == "better" and again.load("equal")[2] == 400
    assert again.score(rows, ["account_id", "label"]).where("(probability > 0.5) != (label = 1)").count() == 0
    with pytest.raises(ValueError, match="no saved model"):
        again.activate("missing")
    with pytest.raises(ValueError, match="already saved"):
        again.save("better", again.load("better")[0], scaler, 1)
    assert again.active() == "better"
