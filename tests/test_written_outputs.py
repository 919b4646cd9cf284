"""What the jobs write can be read back, and is found again."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from encore.plans.features import run_account_features, run_label_encode_categories
from encore.plans.training import run_ordered_folds, run_scaler_fit, run_training_matrix
from encore.sources.storage import finished_copy, run_folder, save_copy, shared_root
from tests.conftest import assert_same_rows, data_dir


def test_folds_hold_the_accounts_of_the_training_matrix(spark):
    location = data_dir("sf0.001")
    assert_same_rows(run_ordered_folds(spark, location).select("account_id", "label"),
                     run_training_matrix(spark, location).select("account_id", "label").collect())


def test_only_finished_copies_are_found(spark):
    path = run_folder(spark, "copies")
    assert finished_copy(spark, path) is None
    spark.range(1).write.parquet(f"{path}/copy-stopped")
    assert finished_copy(spark, path) is None
    saved = save_copy(spark, path, lambda folder: spark.range(3).write.parquet(f"{folder}/rows"))
    found = finished_copy(spark, path)
    assert found.endswith(saved.rsplit("/", 1)[1])
    assert spark.read.parquet(f"{found}/rows").count() == 3


def test_saved_state_outlives_the_session(spark):
    """Spark's own checkpoint folder is new in each session, so nothing to be found again goes there."""
    assert shared_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert spark.sparkContext.getCheckpointDir().rstrip("/") != shared_root(spark)


def session(master):
    """A stand-in for a session that names no checkpoint folder."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", f"{path}/own")
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda name, default: default))


def test_only_a_local_session_may_leave_the_folder_out():
    local = session("local[2]")
    assert shared_root(local) == shared_root(local)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(session("spark://host:7077"))
