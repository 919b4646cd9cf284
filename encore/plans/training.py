"""Training: labelled feature matrix, tuning, the five-fold ensemble and its saved state.

``train_ensemble`` is the whole training job. Its steps:

1. the written account features (``features.write_account_features``), inner-joined to the labels;
2. population scaler fitted on the labelled rows (one aggregate), applied as literals;
3. the scaled matrix, with a feature vector, written once as a reliable checkpoint in the shared
   folder: every later fit reads that table, never the feature plan;
4. three unshuffled stratified folds; every grid candidate fitted on two and scored by exact AUC
   on the third, fits running concurrently;
5. five shuffled stratified folds; one member per fold with the chosen settings;
6. out-of-fold scores and their evaluation summary;
7. members, scaler statistics, code vocabularies, tuning table and summary saved together.

A finished state is found again by its folder and loaded instead of retrained, so scoring runs in a
separate job from training. The folder is named for the settings and for the input files, so changed
tables are trained on anew. A stopped training run continues from the tuning table and the members
it had finished.
"""

from __future__ import annotations

import hashlib
import json
import threading
from dataclasses import asdict, dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import SEED
from encore.operators.boosting import (
    TreeSettings,
    feature_vector,
    fit_members,
    grid_search,
    load_members,
    member_probabilities,
    mean_probability,
    out_of_fold,
    save_members,
    settings_grid,
    tuning_frame,
    with_probability,
)
from encore.operators.folds import fold_roles, ordered_folds, stratified_folds
from encore.operators.impute import ImputationModel
from encore.operators.metrics import evaluation_summary, hard_prediction, roc_auc
from encore.operators.importance import feature_importance
from encore.operators.scaling import ScalerStats, fit_scaler
from encore.plans.features import account_features, with_unique_key, write_account_features
from encore.sources.storage import (
    checkpointed, fingerprint, finished_copy, materialize, run_folder, save_copy, state_folder,
)
from encore.sources.tables import read_table, table_path

ROWS_PER_FIT_PARTITION = 100_000
# Bumped whenever the saved training state changes layout or meaning.
STATE_VERSION = 3


def labelled(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Feature rows of labelled accounts with their label (inner join on exact account_id)."""
    return features.join(labels.select("account_id", "label"), "account_id", "inner")


def numeric_feature_columns(df: DataFrame, exclude=("account_id", "label")) -> list[str]:
    """Columns of numeric type, in table order, other than key and label."""
    from pyspark.sql.types import NumericType
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def scaled_matrix(labelled_rows: DataFrame, stats: ScalerStats) -> DataFrame:
    """account_id, label and the scaled features."""
    return stats.transform(labelled_rows, ["account_id", "label"])


def fit_table(matrix: DataFrame, features, fold_cols: list[str]) -> DataFrame:
    """account_id, label, folds and the feature vector, checkpointed in a layout set by the rows alone.

    Row sampling draws by partition and position, so a fixed place for every account makes fits on
    the same rows equal, however the rows arrived and however many cores there are.
    """
    base = matrix.select("account_id", "label", *fold_cols, feature_vector(features).alias("features"))
    rows = base.count()
    parts = max(1, -(-rows // ROWS_PER_FIT_PARTITION))
    return checkpointed(base.repartition(parts, "account_id").sortWithinPartitions("account_id"))


@dataclass
class TrainedState:
    settings: TreeSettings
    tuning: list[dict]
    members: list[GBTClassificationModel]
    scaler: ScalerStats
    imputation: ImputationModel
    out_of_fold: DataFrame
    summary: DataFrame

    def save(self, spark: SparkSession, path: str) -> None:
        save_members(self.members, f"{path}/members")
        self.scaler.save(spark, f"{path}/scaler")
        self.imputation.save(f"{path}/imputation")
        tuning_frame(spark, self.tuning).coalesce(1).write.mode("overwrite").parquet(f"{path}/tuning")
        self.out_of_fold.write.mode("overwrite").parquet(f"{path}/out_of_fold")
        self.summary.coalesce(1).write.mode("overwrite").parquet(f"{path}/summary")
        meta = {"settings": asdict(self.settings), "members": len(self.members), "features": self.scaler.features}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
            f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrainedState":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        tuning = [r.asDict() for r in spark.read.parquet(f"{path}/tuning").collect()]
        return cls(
            settings=TreeSettings(**meta["settings"]),
            tuning=tuning,
            members=load_members(f"{path}/members", meta["members"]),
            scaler=ScalerStats.load(spark, f"{path}/scaler"),
            imputation=ImputationModel.load(spark, f"{path}/imputation"),
            out_of_fold=spark.read.parquet(f"{path}/out_of_fold"),
            summary=spark.read.parquet(f"{path}/summary"),
        )

    def score(self, features: DataFrame, keep) -> DataFrame:
        """``keep`` columns plus ``probability``: the mean member probability of scaled features."""
        scaled = self.scaler.transform(features, keep).select(*keep, feature_vector(self.scaler.features).alias("features"))
        probs = member_probabilities(self.members, scaled, keep)
        return probs.select(*keep, mean_probability(len(self.members)).alias("probability"))


def train_ensemble(
    features: DataFrame, imputation: ImputationModel, labels: DataFrame, grid=None, seed: int = SEED,
    tuning_folds: int = 3, members: int = 5, folder: str | None = None,
    resume_members: bool = True,
) -> TrainedState:
    """Tune, fit the fold ensemble and score out of fold (see the module docstring).

    ``features`` should be a written table. With ``folder`` finished steps are kept there and not
    repeated by a later run on the same input; without ``resume_members`` the tuning table alone is.
    """
    spark = features.sparkSession
    grid = list(grid) if grid is not None else settings_grid()
    rows = labelled(features, labels)
    names = numeric_feature_columns(rows)
    stats = ScalerStats.from_frame(fit_scaler(rows, names))
    # the labelled matrix is written once; folding samples and ranks it without replaying features
    matrix = materialize(scaled_matrix(rows, stats))
    folded = stratified_folds(ordered_folds(matrix, k=tuning_folds, name="tune_fold"), k=members, seed=seed)
    table = fit_table(folded, names, ["tune_fold", "fold"])
    tuned = finished_copy(spark, f"{folder}/tuning") if folder else None
    if tuned:
        tuning = [r.asDict() for r in spark.read.parquet(f"{tuned}/table").collect()]
        chosen = grid[[r["chosen"] for r in tuning].index(True)]
    else:
        tuning, chosen = grid_search(table, grid, fold="tune_fold", k=tuning_folds, seed=seed)
        if folder:
            save_copy(spark, f"{folder}/tuning", lambda copy: tuning_frame(spark, tuning).coalesce(1).write.parquet(f"{copy}/table"))
    fitted = fit_members(table, chosen, fold="fold", k=members, seed=seed, parallelism=members,
                         folder=folder if resume_members else None)
    oof = out_of_fold(fitted, table)
    summary = evaluation_summary(oof)
    return TrainedState(chosen, tuning, fitted, stats, imputation.for_any_rows(), oof, summary)


# One training run at a time: a second caller waits and then loads what the first one saved.
_LOCK = threading.Lock()


def default_state_path(spark: SparkSession, location: str, grid=None) -> str:
    """Where the training state for the tables at ``location`` and this grid is saved."""
    grid = tuple(grid) if grid is not None else tuple(settings_grid())
    digest = hashlib.sha1(repr(grid).encode()).hexdigest()[:10]
    files = fingerprint(spark, [table_path(location, t) for t in ("accounts", "subscriptions", "subscription_labels")])
    return state_folder(spark, location, f"ensemble-{STATE_VERSION}-{digest}-{files}")


def trained_state(spark: SparkSession, location: str, grid=None,
                  features: tuple[DataFrame, ImputationModel] | None = None) -> TrainedState:
    """The training state for the tables at ``location``, loaded from where it is saved.

    If there is none yet, it is trained first, on ``features`` (the feature table of the same tables
    and its imputation) if given.
    """
    path = default_state_path(spark, location, grid)
    with _LOCK:
        saved = finished_copy(spark, path)
        if saved is None:
            labels = read_table(spark, location, "subscription_labels")
            state = train_ensemble(*(features or written_features(spark, location)), labels, grid, folder=f"{path}/progress")
            saved = save_copy(spark, path, lambda copy: state.save(spark, copy))
        return TrainedState.load(spark, saved)


# ---------------------------------------------------------------------------------------------
# jobs over a table location
# ---------------------------------------------------------------------------------------------

def _tables(spark, location):
    return (read_table(spark, location, "accounts"), read_table(spark, location, "subscriptions"),
            read_table(spark, location, "subscription_labels"))


def written_features(spark, location) -> tuple[DataFrame, ImputationModel]:
    """The feature table of the tables at ``location``, written in the shared folder, and its imputation."""
    a, s, _ = _tables(spark, location)
    return write_account_features(a, s, run_folder(spark, "account-features"))


def run_join_labels(spark, location):
    a, s, l = _tables(spark, location)
    return labelled(account_features(a, s), l).select("account_id", "label", "subscription_count", "has_donated")


def _labelled_rows(spark, location):
    a, s, l = _tables(spark, location)
    return labelled(account_features(a, s), l)


def run_select_numeric_features(spark, location):
    cols = numeric_feature_columns(_labelled_rows(spark, location))
    return spark.createDataFrame(list(enumerate(cols, 1)), "position int, column_name string")


def run_scaler_fit(spark, location, output: str | None = None):
    """The scaler statistics in feature order, written to ``output`` or a new shared folder."""
    rows = _labelled_rows(spark, location)
    path = output or run_folder(spark, "scaler")
    fit_scaler(rows, numeric_feature_columns(rows)).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def training_features(spark, location):
    """Features of every account, those of the labelled ones, and the scaler statistics of the latter."""
    feats, _ = written_features(spark, location)
    rows = labelled(feats, read_table(spark, location, "subscription_labels"))
    stats = ScalerStats.from_frame(fit_scaler(rows, numeric_feature_columns(rows)))
    return feats, rows, stats


def run_scaler_apply(spark, location):
    feats, _, stats = training_features(spark, location)
    return stats.transform(feats, ["account_id"])


def run_training_matrix(spark, location):
    _, rows, stats = training_features(spark, location)
    return scaled_matrix(rows, stats)


def write_training_matrix(accounts: DataFrame, subscriptions: DataFrame, labels: DataFrame, output: str) -> DataFrame:
    """The scaled features of labelled accounts, with ``features``, ``vocabulary`` and ``scaler`` written to ``output``.

    Every numeric column that the accounts have besides the declared ones is a feature too.
    """
    built, _ = write_account_features(accounts, subscriptions, output)
    rows = labelled(built, labels)
    stats = ScalerStats.from_frame(fit_scaler(rows, numeric_feature_columns(rows)))
    stats.save(accounts.sparkSession, f"{output}/scaler")
    return scaled_matrix(rows, stats)


def run_split_features_label(spark, location):
    _, rows, stats = training_features(spark, location)
    m = scaled_matrix(rows, stats)
    return m.select("account_id", "label", F.array(*[F.col(c) for c in stats.features]).alias("features"))


def _labelled_accounts(spark, location):
    """account_id and label of the training matrix, whose features folding does not need.

    Folding reads its input twice (bucket totals, then ranks), so the rows are written once.
    """
    a, _, l = _tables(spark, location)
    return materialize(labelled(with_unique_key(a.select("account_id")), l))


def run_stratified_folds(spark, location):
    return stratified_folds(_labelled_accounts(spark, location), k=5, seed=SEED)


def run_ordered_folds(spark, location):
    return ordered_folds(_labelled_accounts(spark, location), k=3)


def run_fold_split(spark, location):
    return fold_roles(run_stratified_folds(spark, location), k=5)


def run_grid_search(spark, location):
    """Mean validation AUC of every setting; no final model is fitted for it."""
    _, rows, stats = training_features(spark, location)
    folded = ordered_folds(materialize(scaled_matrix(rows, stats)), k=3, name="tune_fold")
    tuning, _ = grid_search(fit_table(folded, stats.features, ["tune_fold"]), settings_grid(), fold="tune_fold", k=3, seed=SEED)
    return tuning_frame(spark, tuning)


def run_train_ensemble(spark, location):
    return trained_state(spark, location).out_of_fold.select("account_id", "label", "fold", "probability", "prediction")


def run_out_of_fold_scores(spark, location):
    return trained_state(spark, location).out_of_fold.select("account_id", "label", "fold", "probability")


def run_boosted_trees(spark, location):
    """One model with the chosen settings on every labelled row, scoring the same rows."""
    state = trained_state(spark, location)
    _, rows, stats = training_features(spark, location)
    table = fit_table(scaled_matrix(rows, stats), stats.features, [])
    model = state.settings.classifier(SEED).fit(table)
    scored = with_probability(model, table)
    return scored.select("account_id", "label", "probability", hard_prediction("probability").alias("prediction"))


def run_fold_ensemble(spark, location):
    state = trained_state(spark, location)
    oof = state.out_of_fold
    total = oof.count()
    rows = []
    for i in range(len(state.members)):
        v = oof.filter(F.col("fold") == i)
        n = v.count()
        rows.append((i, total - n, n, roc_auc(v, "label", "probability").first()["auc"]))
    return spark.createDataFrame(rows, "fold int, train_rows bigint, validation_rows bigint, validation_auc double")


def run_feature_importance(spark, location):
    """How far the out-of-fold AUC falls when each feature of the trained ensemble is shuffled."""
    state = trained_state(spark, location)
    a, s, _ = _tables(spark, location)
    rows = account_features(a, s, model=state.imputation).join(state.out_of_fold.select("account_id", "label", "fold"), "account_id")
    matrix = state.scaler.transform(rows, ["account_id", "label", "fold"])
    return feature_importance(matrix, state.members, state.scaler.features, SEED)


def run_predict_probability(spark, location):
    state = trained_state(spark, location)
    a, s, _ = _tables(spark, location)
    feats = account_features(a, s, model=state.imputation)
    scaled = state.scaler.transform(feats, ["account_id"]).select(
        "account_id", feature_vector(state.scaler.features).alias("features"))
    probs = member_probabilities(state.members, scaled, ["account_id"])
    n = len(state.members)
    return probs.select("account_id", F.inline(F.array(*[
        F.struct(F.lit(i).alias("member"), F.col(f"p{i}").alias("probability")) for i in range(n)])))


def run_model_save_load(spark, location):
    """Score the training matrix with a newly fitted ensemble and with its saved copy in a new session."""
    features, imputation = written_features(spark, location)
    labels = read_table(spark, location, "subscription_labels")
    state = train_ensemble(features, imputation, labels, folder=f"{default_state_path(spark, location)}/progress",
                           resume_members=False)
    rows = labelled(features, labels)
    before = state.score(rows, ["account_id"]).withColumnRenamed("probability", "score_before")
    path = run_folder(spark, "saved-ensemble")
    state.save(spark, path)
    other = spark.newSession()
    reloaded = TrainedState.load(other, path)
    after = reloaded.score(rows, ["account_id"]).withColumnRenamed("probability", "score_after")
    return before.join(after, "account_id")
