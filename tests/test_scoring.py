"""Request handling: header line, exact id matching, repeats and zero filling."""

from __future__ import annotations

from encore.plans.features import FEATURES
from encore.plans.scoring import drop_header_request, fill_missing_features, join_scoring_ids


def requests(spark, ids):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(ids)], "request_no bigint, account_id string")


def test_only_first_line_header_dropped(spark):
    assert [r.account_id for r in drop_header_request(requests(spark, ["ID", "a", "ID"])).orderBy("request_no").collect()] == ["a", "ID"]
    assert drop_header_request(requests(spark, ["id", "a"])).count() == 2
    assert drop_header_request(requests(spark, ["ID ", "a"])).count() == 2


def test_join_keeps_every_line(spark):
    feats = spark.createDataFrame([("a", 3), ("b", 0)], "account_id string, subscription_count bigint")
    got = join_scoring_ids(requests(spark, ["a", "a ", "zz", "a", "b"]), feats).orderBy("request_no").collect()
    assert [(r.account_id, r.matched, r.subscription_count) for r in got] == [
        ("a", True, 3), ("a ", False, None), ("zz", False, None), ("a", True, 3), ("b", True, 0)]


def test_fill_zero_leaves_key(spark):
    cols = ", ".join(f"{c} double" for c in FEATURES)
    feats = spark.createDataFrame([tuple(["a"] + [1.0] * len(FEATURES))], f"account_id string, {cols}")
    joined = join_scoring_ids(requests(spark, ["a", "b"]), feats)
    got = fill_missing_features(joined).orderBy("request_no").collect()
    assert got[1].account_id == "b" and all(got[1][c] == 0 for c in FEATURES)
    assert all(got[0][c] == 1.0 for c in FEATURES)
