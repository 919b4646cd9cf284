"""Gradient-boosted tree models: settings grid, tuning, the fold ensemble and scoring.

Models are fitted by ``encore.operators.tree_fit`` (logistic loss), which grows each tree from sums by bin
computed on the executors, and are MLlib's. Many fits run at once: the driver submits them from a thread
pool, and every fit reads the same checkpointed training table, so no fit replays the feature
plan and a lost executor only recomputes its own partitions of that table.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.metrics import hard_prediction
from encore.operators.tree_fit import TreeClassifier
from encore.operators.tuning import compare_settings
from encore.sources.storage import finished_copy, save_copy

MODEL_OUTPUTS = ("rawPrediction", "probability", "prediction")


@dataclass(frozen=True)
class TreeSettings:
    n_trees: int
    max_depth: int
    learning_rate: float
    row_sampling: float
    feature_sampling: float

    def classifier(self, seed: int = 42) -> TreeClassifier:
        return TreeClassifier(**asdict(self), seed=seed)


def settings_grid(
    n_trees: Sequence[int] = (100, 200),
    max_depth: Sequence[int] = (3, 5),
    learning_rate: Sequence[float] = (0.01, 0.1),
    row_sampling: Sequence[float] = (0.7, 0.8),
    feature_sampling: Sequence[float] = (0.7, 0.8),
) -> list[TreeSettings]:
    """Every combination, the first parameter varying slowest (the listing order used for ties)."""
    return [TreeSettings(*c) for c in itertools.product(n_trees, max_depth, learning_rate, row_sampling, feature_sampling)]


def feature_vector(features: Sequence[str]):
    """An MLlib vector of the feature columns, in order, built on the JVM side."""
    return array_to_vector(F.array(*[F.col(c).cast("double") for c in features]))


def with_probability(model: GBTClassificationModel, df: DataFrame, name: str = "probability") -> DataFrame:
    """``df`` plus the class-1 probability of ``model``; the model's own output columns are dropped."""
    keep = [c for c in df.columns if c not in MODEL_OUTPUTS and c != name]
    out = model.transform(df.select(*keep))
    return out.select(*keep, vector_to_array("probability")[1].alias(name))


def _pool(parallelism: int):
    return ThreadPoolExecutor(max_workers=max(1, parallelism), thread_name_prefix="fit")


def first_trees(model: GBTClassificationModel, n: int, spark) -> GBTClassificationModel:
    """The model made of the first ``n`` trees of ``model`` and their weights.

    Boosting grows tree m from the residuals of trees 0..m-1 with its own seed (seed + m), so the
    first n trees of a longer fit are exactly the trees an n-tree fit with the same settings
    grows; scoring this prefix equals scoring that fit, without growing it again.
    """
    if n >= model.getNumTrees:
        return model
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    jm = model._java_obj
    trees, weights = jm.trees(), jm.treeWeights()
    sub_trees = gateway.new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, n)
    sub_weights = gateway.new_array(jvm.double, n)
    for i in range(n):
        sub_trees[i] = trees[i]
        sub_weights[i] = weights[i]
    cls = jvm.org.apache.spark.ml.classification.GBTClassificationModel
    return GBTClassificationModel(cls(jm.uid(), sub_trees, sub_weights, jm.numFeatures(), jm.numClasses()))


def grid_search(
    train: DataFrame, grid: Sequence[TreeSettings], fold: str = "fold", k: int = 3, seed: int = 42,
) -> tuple[list[dict], TreeSettings]:
    """Mean validation AUC of every candidate over ``k`` folds; the best, ties to the earliest.

    ``train`` holds ``features``, ``label`` and ``fold``, and should be checkpointed. The fits are
    dealt out over Spark tasks (see ``encore.operators.tuning``).
    Returns one dict per candidate (settings, mean_auc, chosen) and the chosen settings.
    """
    aucs = compare_settings(train, grid, fold, k, seed)
    means = []
    for ci in range(len(grid)):
        vals = [aucs[(ci, f)] for f in range(k)]
        means.append(None if any(v is None for v in vals) else sum(vals) / k)
    best = max(range(len(grid)), key=lambda i: (means[i] if means[i] is not None else -1.0, -i))
    rows = [dict(asdict(s), mean_auc=means[i], chosen=(i == best)) for i, s in enumerate(grid)]
    return rows, grid[best]


TUNING_SCHEMA = ("n_trees int, max_depth int, learning_rate double, row_sampling double, "
                 "feature_sampling double, mean_auc double, chosen boolean")


def tuning_frame(spark, rows: list[dict]) -> DataFrame:
    cols = ["n_trees", "max_depth", "learning_rate", "row_sampling", "feature_sampling", "mean_auc", "chosen"]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], TUNING_SCHEMA)


def fit_members(
    train: DataFrame, settings: TreeSettings, fold: str = "fold", k: int = 5, seed: int = 42, parallelism: int = 5,
    folder: str | None = None,
) -> list[GBTClassificationModel]:
    """One model per fold i, fitted on the rows of every other fold.

    With ``folder`` each model is saved there as soon as it is fitted, and models that an earlier,
    interrupted run finished are loaded instead of fitted again.
    """
    spark = train.sparkSession

    def member(i: int) -> GBTClassificationModel:
        path = f"{folder}/member_{i}"
        done = finished_copy(spark, path) if folder else None
        if done:
            return GBTClassificationModel.load(f"{done}/model")
        model = settings.classifier(seed).fit(train.filter(F.col(fold) != i))
        if folder:
            save_copy(spark, path, lambda copy: model.write().save(f"{copy}/model"))
        return model

    with _pool(parallelism) as pool:
        return list(pool.map(member, range(k)))


def out_of_fold(members: Sequence[GBTClassificationModel], train: DataFrame, fold: str = "fold",
                keep: Sequence[str] = ("account_id", "label", "fold")) -> DataFrame:
    """Each row scored by the member whose validation fold is the row's fold."""
    parts = [with_probability(m, train.filter(F.col(fold) == i)).select(*keep, "probability")
             for i, m in enumerate(members)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("prediction", hard_prediction("probability"))


def member_probabilities(members: Sequence[GBTClassificationModel], df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` plus ``p0 .. p{n-1}``: each member's class-1 probability, in one narrow stage.

    Members are applied one after another on the same rows; each one's outputs are dropped once
    its probability is copied, so the chain needs no shuffle and no Python worker.
    """
    cur = df
    names = []
    for i, m in enumerate(members):
        cur = with_probability(m, cur, f"p{i}")
        names.append(f"p{i}")
    return cur.select(*keep, *names)


def mean_probability(n: int) -> "F.Column":
    """Plain mean of ``p0 .. p{n-1}``; a NaN counts as NULL and NULL members are left out."""
    vals = [F.when(~F.isnan(F.col(f"p{i}")), F.col(f"p{i}")) for i in range(n)]
    present = sum((v.isNotNull().cast("int") for v in vals[1:]), vals[0].isNotNull().cast("int"))
    summed = sum((F.coalesce(v, F.lit(0.0)) for v in vals[1:]), F.coalesce(vals[0], F.lit(0.0)))
    return F.when(present > 0, summed / present)


def save_members(members: Sequence[GBTClassificationModel], path: str) -> None:
    for i, m in enumerate(members):
        m.write().overwrite().save(f"{path}/member_{i}")


def load_members(path: str, n: int) -> list[GBTClassificationModel]:
    return [GBTClassificationModel.load(f"{path}/member_{i}") for i in range(n)]
