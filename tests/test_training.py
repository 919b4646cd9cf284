"""Model invariants on the smallest tables with a small grid of short fits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore.operators.boosting import TreeSettings, first_trees, fit_members, settings_grid, with_probability
from encore.plans.features import FEATURES
from encore.plans.features import account_features, write_account_features
from encore.plans.training import TrainedState, fit_table, labelled, numeric_feature_columns, train_ensemble
from encore.sources.storage import fingerprint, run_folder
from encore.sources.tables import read_table
from tests.conftest import data_dir

GRID = settings_grid(n_trees=(3, 6), max_depth=(2,), learning_rate=(0.1,), row_sampling=(0.8,),
                     feature_sampling=(0.7, 0.8))


@pytest.fixture(scope="module")
def state(spark):
    loc = data_dir("sf0.001")
    built = write_account_features(read_table(spark, loc, "accounts"), read_table(spark, loc, "subscriptions"),
                                   run_folder(spark, "features"))
    return train_ensemble(*built, read_table(spark, loc, "subscription_labels"), GRID)


def test_tuning_table(state):
    assert len(state.tuning) == 4
    assert sum(r["chosen"] for r in state.tuning) == 1
    best = max(r["mean_auc"] for r in state.tuning)
    chosen = [i for i, r in enumerate(state.tuning) if r["chosen"]][0]
    assert state.tuning[chosen]["mean_auc"] == best
    assert chosen == min(i for i, r in enumerate(state.tuning) if r["mean_auc"] == best)
    assert all(0.0 <= r["mean_auc"] <= 1.0 for r in state.tuning)


def test_out_of_fold_once_each(spark, state):
    loc = data_dir("sf0.001")
    oof = state.out_of_fold
    labels = read_table(spark, loc, "subscription_labels")
    accounts = read_table(spark, loc, "accounts").select("account_id")
    expected = labels.join(accounts, "account_id").count()
    assert oof.count() == expected and oof.select("account_id").distinct().count() == expected
    assert oof.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert oof.filter((F.col("probability") > 0.5) != (F.col("prediction") == 1)).count() == 0


def test_first_trees_equal_a_shorter_fit(spark, state):
    loc = data_dir("sf0.001")
    rows = state.out_of_fold.select("account_id", "label")
    feats = read_table(spark, loc, "accounts")
    matrix = state.scaler.transform(
        account_features(feats, read_table(spark, loc, "subscriptions")).join(rows, "account_id"), ["account_id", "label"])
    table = fit_table(matrix, FEATURES, [])
    long = TreeSettings(6, 2, 0.1, 0.8, 0.8).classifier(42).fit(table)
    short = TreeSettings(3, 2, 0.1, 0.8, 0.8).classifier(42).fit(table)
    a = with_probability(short, table, "a").select("account_id", "a")
    b = with_probability(first_trees(long, 3, spark), table, "b").select("account_id", "b")
    diff = a.join(b, "account_id").select(F.max(F.abs(F.col("a") - F.col("b")))).first()[0]
    assert diff == 0.0


def test_save_and_load_score_the_same(spark, state):
    path = run_folder(spark, "state")
    state.save(spark, path)
    other = spark.newSession()
    loaded = TrainedState.load(other, path)
    rows = state.out_of_fold.select("account_id")
    loc = data_dir("sf0.001")
    feats = account_features(read_table(spark, loc, "accounts"), read_table(spark, loc, "subscriptions"))
    before = state.score(feats, ["account_id"]).withColumnRenamed("probability", "before")
    after = loaded.score(feats, ["account_id"]).withColumnRenamed("probability", "after")
    j = before.join(after, "account_id")
    assert j.count() == feats.count()
    assert j.filter(F.col("before") != F.col("after")).count() == 0
    assert rows.count() > 0


def small_matrix(spark, partitions):
    """Rows made up for the test: a label that follows the first of two features, with noise."""
    rows = spark.range(400).select(
        F.format_string("%04d", "id").alias("account_id"), (F.col("id") % 7).cast("double").alias("x"),
        (F.hash("id") % 100).cast("double").alias("y"), (F.col("id") % 2).cast("int").alias("fold"))
    rows = rows.withColumn("label", ((F.col("x") + F.abs("y") / 50) > 3.5).cast("int"))
    return rows.repartition(partitions, F.hash("account_id"))


def test_layout_of_the_rows_does_not_change_a_fit(spark):
    found = []
    for partitions in (1, 7):
        table = fit_table(small_matrix(spark, partitions), ["x", "y"], [])
        model = TreeSettings(4, 3, 0.1, 0.7, 0.5).classifier(42).fit(table)
        found.append(sorted(map(tuple, with_probability(model, table).select("account_id", "probability").collect())))
    assert found[0] == found[1]


def test_stopped_training_fits_only_what_is_missing(spark, monkeypatch):
    table = fit_table(small_matrix(spark, 2), ["x", "y"], ["fold"])
    settings, folder, fits = TreeSettings(2, 2, 0.1, 0.8, 1.0), run_folder(spark, "members"), []
    plain = TreeSettings.classifier

    def classifier(self, seed):
        fits.append(1)
        if len(fits) == 2:
            raise RuntimeError("stopped")
        return plain(self, seed)

    monkeypatch.setattr(TreeSettings, "classifier", classifier)
    with pytest.raises(RuntimeError, match="stopped"):
        fit_members(table, settings, k=2, parallelism=1, folder=folder)
    resumed = fit_members(table, settings, k=2, parallelism=1, folder=folder)
    assert len(fits) == 3
    whole = fit_members(table, settings, k=2, parallelism=1)
    for a, b in zip(resumed, whole):
        assert a.toDebugString.split("\n")[1:] == b.toDebugString.split("\n")[1:]


def test_changed_files_change_the_fingerprint(spark):
    path = run_folder(spark, "table")
    spark.range(3).write.parquet(path)
    before = fingerprint(spark, [path])
    assert fingerprint(spark, [path]) == before
    spark.range(3).write.mode("append").parquet(path)
    assert fingerprint(spark, [path]) != before


def test_added_numeric_account_column_is_a_feature(spark):
    loc = data_dir("sf0.001")
    accounts = read_table(spark, loc, "accounts").withColumn("visits", F.length("account_id"))
    rows = labelled(account_features(accounts, read_table(spark, loc, "subscriptions")), read_table(spark, loc, "subscription_labels"))
    assert numeric_feature_columns(rows) == [*FEATURES, "visits"]


def test_null_account_key_stops_a_joined_job(spark):
    loc = data_dir("sf0.001")
    accounts = read_table(spark, loc, "accounts")
    broken = accounts.limit(5).unionByName(accounts.limit(1).withColumn("account_id", F.lit(None).cast("string")))
    rows = labelled(account_features(broken, read_table(spark, loc, "subscriptions")), read_table(spark, loc, "subscription_labels"))
    with pytest.raises(Exception, match="null or repeated account_id"):
        rows.collect()
