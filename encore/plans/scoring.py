"""Scoring: request lines to features, ensemble scores and the ID,Predicted submission.

Requests are joined to the account feature table by exact account_id text (one shuffle join; the
feature table is keyed and unique, so repeated request ids never multiply rows). Filling, scaling
and the five-member ensemble then run in one narrow stage per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.scalar import clip
from encore.operators.calibration import calibrate
from encore.operators.scaling import ScalerStats, feature_drift, fit_scaler
from encore.plans.features import FEATURES, account_features
from encore.plans.training import labelled, numeric_feature_columns, trained_state, training_features, written_features
from encore.sources.csv import write_submission
from encore.sources.storage import materialize, run_folder
from encore.sources.tables import read_table

HEADER_WORD = "ID"


def drop_header_request(requests: DataFrame, key: str = "account_id", order: str = "request_no") -> DataFrame:
    """Drop the first line (smallest ``order``) when its id is exactly the header word.

    Only the first line is looked at; the check is a one-row aggregate joined back by anti join.
    """
    first = requests.agg(F.min_by(key, order).alias("_first"), F.min(order).alias(order))
    header = first.filter(F.col("_first") == HEADER_WORD).select(order)
    return requests.join(F.broadcast(header), order, "left_anti")


def join_scoring_ids(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Every request line with the features of the account of exactly that id (NULL when none).

    Adds ``matched``. Lines are never dropped or repeated.
    """
    f = features.select(F.col("account_id").alias("_fid"), *[c for c in features.columns if c != "account_id"])
    j = requests.join(f, requests["account_id"] == f["_fid"], "left")
    return j.select(*requests.columns, F.col("_fid").isNotNull().alias("matched"),
                    *[c for c in features.columns if c != "account_id"])


def fill_missing_features(rows: DataFrame, features=FEATURES) -> DataFrame:
    """Replace NULL features with 0 (key and other columns untouched)."""
    return rows.na.fill(0, list(features))


def request_features(requests: DataFrame, features: DataFrame, header: bool = True) -> DataFrame:
    """request_no, account_id and the zero-filled features of every remaining line.

    With ``header`` the first line is dropped when it is the header word.
    """
    rows = drop_header_request(requests) if header else requests
    joined = join_scoring_ids(rows, features)
    names = [c for c in features.columns if c != "account_id"]
    return fill_missing_features(joined, names).select("request_no", "account_id", *names)


def prediction_projection(rows: DataFrame, score: str) -> DataFrame:
    """request_no, ID (the requested text), Predicted (the score as given)."""
    return rows.select("request_no", F.col("account_id").alias("ID"), F.col(score).cast("double").alias("Predicted"))


def submission(scored: DataFrame, score: str = "probability") -> DataFrame:
    """request_no, ID, Predicted: the score averaged upstream, clipped here."""
    return scored.select("request_no", F.col("account_id").alias("ID"), clip(score).alias("Predicted"))


def score_requests(requests: DataFrame, features: DataFrame, state) -> DataFrame:
    """request_no, ID, Predicted for every request line but a leading header line."""
    rows = request_features(requests, features)
    return submission(state.score(rows, ["request_no", "account_id"]))


def calibrated_requests(requests: DataFrame, scores: DataFrame, labels: DataFrame) -> DataFrame:
    """request_no, ID, score and Predicted, the share of buyers to expect at that score, for every request line.

    `scores` holds `account_id` and `score`, which need only rank the accounts, and should be a written table. Unknown
    ids score 0. A leading header line is dropped.
    """
    rows = join_scoring_ids(drop_header_request(requests), scores).na.fill(0, ["score"])
    return calibrate(labelled(scores, labels), rows).select(
        "request_no", F.col("account_id").alias("ID"), "score", clip("calibrated").alias("Predicted"))


def score_distribution(scored: DataFrame, score: str = "Predicted", bins: int = 10) -> DataFrame:
    """bin, lower, upper, requests, share: how many scores fall in each 1/``bins`` of [0, 1].

    A bin holds scores from its lower bound up to, not including, its upper bound; the last bin
    also holds 1. Empty bins are kept with a count of 0, and missing scores get their own row with
    a NULL bin, so the counts always add up to the submission's rows. The only shuffle is the
    grouped count, which leaves at most ``bins`` + 1 rows.
    """
    spark = scored.sparkSession
    p = F.col(score).cast("double")
    # least() skips NULLs, so a missing score is kept out of the top bin explicitly
    b = F.when(p.isNotNull(), F.least(F.floor(p * bins), F.lit(bins - 1)).cast("int"))
    counts = scored.groupBy(b.alias("bin")).count()
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    rows = grid.join(counts, "bin", "full_outer").na.fill(0, ["count"])
    everything = Window.partitionBy()
    return rows.select(
        "bin",
        (F.col("bin") / F.lit(bins)).alias("lower"),
        ((F.col("bin") + 1) / F.lit(bins)).alias("upper"),
        F.col("count").alias("requests"),
        (F.col("count") / F.sum("count").over(everything)).alias("share"),
    )


def request_drift(requests: DataFrame, features: DataFrame, labels: DataFrame) -> DataFrame:
    """Per-feature drift of the scoring load from the labelled accounts the scaler is fitted on.

    The load is what the ensemble scores: every request line's zero-filled features, repeated ids
    counted each time they are requested. The reference is the scaler's own statistics over the
    labelled accounts, so a flagged feature is one whose standardised values no longer centre near
    zero with unit spread.
    """
    rows = labelled(features, labels)
    stats = ScalerStats.from_frame(fit_scaler(rows, numeric_feature_columns(rows)))
    return feature_drift(request_features(requests, features), stats)


# ---------------------------------------------------------------------------------------------
# jobs over a table location
# ---------------------------------------------------------------------------------------------

def _requests(spark, location):
    return read_table(spark, location, "scoring_requests")


def _features(spark, location, model=None):
    return account_features(read_table(spark, location, "accounts"), read_table(spark, location, "subscriptions"),
                            model=model)


def run_drop_header_request(spark, location):
    return drop_header_request(_requests(spark, location))


def run_join_scoring_ids(spark, location):
    rows = join_scoring_ids(drop_header_request(_requests(spark, location)), _features(spark, location))
    return rows.select("request_no", "account_id", "matched", "subscription_count", "amount_donated_lifetime")


def run_fill_missing_features(spark, location):
    return request_features(_requests(spark, location), _features(spark, location))


def run_scoring_matrix(spark, location):
    features, _, stats = training_features(spark, location)
    return stats.transform(request_features(_requests(spark, location), features), ["request_no", "account_id"])


def scored_requests(spark, location, output: str | None = None) -> DataFrame:
    """Score every request with the saved ensemble; write ID,Predicted CSV to ``output`` if given."""
    state = trained_state(spark, location)
    out = score_requests(_requests(spark, location), _features(spark, location, state.imputation), state)
    if output is None:
        return out
    out = materialize(out)  # for the file and for the caller
    write_submission(out, output)
    return out


def run_feature_drift_summary(spark, location):
    features, _ = written_features(spark, location)
    return request_drift(_requests(spark, location), features, read_table(spark, location, "subscription_labels"))


def run_score_distribution(spark, location):
    return score_distribution(scored_requests(spark, location))


def run_score_requests(spark, location):
    return scored_requests(spark, location, run_folder(spark, "submission"))
