"""Maintained feature tables equal features computed from all rows at once."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from encore.plans.features import run_subscription_features
from encore.sources.tables import read_table
from encore.streaming import features as stream
from encore.streaming.features import refresh_features
from tests.conftest import assert_same_rows, data_dir


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)


def test_stream_restart_equals_batch(spark):
    loc = data_dir("sf0.001")
    subs = read_table(spark, loc, "subscriptions")
    root = fresh("stream")
    parts = subs.repartitionByRange(4, "recorded_at").withColumn("_b", F.spark_partition_id())
    parts.write.partitionBy("_b").parquet(f"{root}/staged")
    batches = sorted(d for d in os.listdir(f"{root}/staged") if d.startswith("_b="))

    def add(i):
        spark.read.schema(subs.schema).parquet(f"{root}/staged/{batches[i]}").coalesce(1).write.parquet(
            f"{root}/source/part-{i}")

    add(0)
    add(1)
    refresh_features(spark, f"{root}/source/*", f"{root}/out", f"{root}/ckpt")
    for i in range(2, len(batches)):
        add(i)
    final = refresh_features(spark, f"{root}/source/*", f"{root}/out", f"{root}/ckpt")
    assert_same_rows(final, run_subscription_features(spark, loc).collect())


def test_batch_stopped_after_its_write_counts_once(spark, monkeypatch):
    subs = read_table(spark, data_dir("sf0.001"), "subscriptions")
    root, write, calls = fresh("stopped"), stream.write_partials, []
    subs.repartition(3, "account_id", "recorded_at").write.parquet(f"{root}/source")

    def stop_second(*args):
        write(*args)
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")

    monkeypatch.setattr(stream, "write_partials", stop_second)
    with pytest.raises(Exception, match="stopped"):
        refresh_features(spark, f"{root}/source", f"{root}/out", f"{root}/ckpt")
    final = refresh_features(spark, f"{root}/source", f"{root}/out", f"{root}/ckpt")
    assert len(calls) == 4
    assert_same_rows(final, run_subscription_features(spark, data_dir("sf0.001")).collect())
