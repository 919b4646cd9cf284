"""Plan shape: no Python workers, pruned scans, one exchange for the per-account aggregate."""

from __future__ import annotations

from encore.plans.features import account_features, run_subscription_counts
from encore.sources.tables import read_table
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_stays_in_the_jvm(spark):
    location = data_dir("sf0.001")
    text = plan(account_features(read_table(spark, location, "accounts"), read_table(spark, location, "subscriptions")))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_counts_scan_reads_one_column(spark):
    text = plan(run_subscription_counts(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<account_id:string>" in text
    assert "partial_count" in text
