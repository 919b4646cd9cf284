"""Replacing the model in use, and only by a better one."""

from __future__ import annotations

import json

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import SEED
from encore.operators.boosting import TreeSettings, feature_vector, with_probability
from encore.operators.metrics import roc_auc
from encore.operators.scaling import ScalerStats
from encore.sources.storage import finished_copy, finished_versions, mark_finished, save_copy

SETTINGS = TreeSettings(n_trees=100, max_depth=3, learning_rate=0.1, row_sampling=0.8, feature_sampling=0.8)


class ModelStore:
    """Saved models by name, one of which is in use, under one folder.

    Nothing that a reader may use is overwritten: a model counts once it is fully saved, and each change of the model
    in use is a new numbered folder, of which the newest finished one holds. A stopped job changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _folder(self, name: str) -> str:
        folder = finished_copy(self.spark, f"{self.path}/models/{name}")
        if folder is None:
            raise ValueError(f"no saved model {name!r} under {self.path}")
        return folder

    def save(self, name: str, model: GBTClassificationModel, scaler: ScalerStats, train_rows: int) -> None:
        """Save a model with what it needs to score. A name is used once."""
        if finished_copy(self.spark, f"{self.path}/models/{name}"):
            raise ValueError(f"model {name!r} is already saved under {self.path}")

        def write(folder: str) -> None:
            model.write().save(f"{folder}/model")
            scaler.save(self.spark, f"{folder}/scaler")
            self._write_note(f"{folder}/about", {"train_rows": train_rows})

        save_copy(self.spark, f"{self.path}/models/{name}", write)

    def load(self, name: str) -> tuple[GBTClassificationModel, ScalerStats, int]:
        """A saved model, its scaler and the number of rows it learned from."""
        folder = self._folder(name)
        return (GBTClassificationModel.load(f"{folder}/model"), ScalerStats.load(self.spark, f"{folder}/scaler"),
                self._read_note(f"{folder}/about")["train_rows"])

    def active(self) -> str | None:
        """The name of the model in use; None before the first."""
        version = max(finished_versions(self.spark, f"{self.path}/active"), default=None)
        return None if version is None else self._read_note(f"{self.path}/active/v{version}/choice")["model"]

    def activate(self, name: str) -> None:
        """Put a fully saved model into use."""
        self._folder(name)
        version = max(finished_versions(self.spark, f"{self.path}/active"), default=-1) + 1
        self._write_note(f"{self.path}/active/v{version}/choice", {"model": name})
        mark_finished(self.spark, f"{self.path}/active/v{version}")

    def score(self, features: DataFrame, keep: list[str]) -> DataFrame:
        """The `keep` columns and the `probability` that the model in use gives to unscaled features."""
        model, scaler, _ = self.load(self.active())
        rows = scaler.transform(features, keep).select(*keep, feature_vector(scaler.features).alias("features"))
        return with_probability(model, rows).select(*keep, "probability")

    def _write_note(self, path: str, note: dict) -> None:
        self.spark.createDataFrame([(json.dumps(note),)], "note string").coalesce(1).write.mode("overwrite").text(path)

    def _read_note(self, path: str) -> dict:
        return json.loads(self.spark.read.text(path).first()[0])


def retrain(store: ModelStore, name: str, learned: DataFrame, held_out: DataFrame, scaler: ScalerStats,
            settings: TreeSettings = SETTINGS, seed: int = SEED) -> DataFrame:
    """Fit and save model `name` on `learned`, and put it into use if it ranks `held_out` better than the current one.

    Both tables hold `label` and the scaled `features`, and neither model may have learned from `held_out`. One row for
    each of the two models: train_rows, holdout_rows, exact roc_auc (NULL if `held_out` lacks a class) and whether it is
    now in use. The current model stays on a tie, and if there is no ROC-AUC to compare.
    """
    current = store.active()
    store.save(name, settings.classifier(seed).fit(learned), scaler, learned.count())
    compared = []
    for which in (current, name):
        model, _, rows = store.load(which)
        area = roc_auc(with_probability(model, held_out), "label", "probability").first()
        compared.append((which, rows, area["positives"] + area["negatives"], area["auc"]))
    (*_, old), (*_, new) = compared
    if new is not None and (old is None or new > old):
        store.activate(name)
    found = store.spark.createDataFrame(compared, "model string, train_rows bigint, holdout_rows bigint, roc_auc double")
    return found.withColumn("active", F.col("model") == store.active())
