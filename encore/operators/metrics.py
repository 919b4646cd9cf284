"""Classification metrics as small DataFrames.

Every metric is one aggregate over the scored rows (with partial aggregation), so the rows are
never gathered anywhere. AUC is exact: rows are first reduced to one row per distinct score with
its positive and negative counts, and the count of negatives below each score is a running total
(see ``ranking``), not a sort of the full table into one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyspark.ml.feature import Bucketizer

from encore.operators.ranking import default_buckets, running_totals
from encore.sources.storage import materialize

#: Scores of grouped rows are sorted in runs of so many Arrow batches, give every so manieth score to choose the
#: boundaries, and are merged in ranges of about so many.
RUN_BATCHES, MARK_EVERY, RANGE_SCORES = 20, 500, 200_000


def hard_prediction(probability: Column | str, threshold: float = 0.5) -> Column:
    """1 when the probability is strictly above the threshold, 0 otherwise, NULL for NULL."""
    p = F.col(probability) if isinstance(probability, str) else probability
    return F.when(p.isNull() | F.isnan(p), F.lit(None)).when(p > threshold, F.lit(1)).otherwise(F.lit(0)).cast("long")


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """row_count, correct, accuracy (NULL for no rows)."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum((F.col(label) == F.col(prediction)).cast("long")), F.lit(0)).alias("correct"),
    ).select("row_count", "correct", F.try_divide(F.col("correct").cast("double"), F.col("row_count")).alias("accuracy"))


def _auc_from_counts(counts: DataFrame, order: str, buckets: int | None = None,
                     bucket: Column | None = None) -> DataFrame:
    """positives, negatives, auc from a table of (order, pos, neg), one row per tied score group.

    Without a ready-made ``bucket`` the count table is read twice (boundaries, then totals), so it
    is written once first; it has one row per distinct score, never more than the input.
    """
    if bucket is None:
        counts = materialize(counts)
    c = running_totals(counts, [order], {"negs": F.col("neg")}, buckets=buckets, bucket=bucket)
    agg = c.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"),
        F.sum(F.col("pos") * (F.col("negs_before") + F.col("neg") / 2.0)).alias("_area"),
    )
    ok = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return agg.select(
        "positives", "negatives",
        F.when(ok, F.col("_area") / (F.col("positives").cast("double") * F.col("negatives"))).alias("auc"),
    )


def _class_counts(df: DataFrame, group: Column, label: str) -> DataFrame:
    return df.groupBy(group.alias("_s")).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("pos"),
        F.sum((F.col(label) == 0).cast("long")).alias("neg"),
    )


def roc_auc(df: DataFrame, label: str = "label", score: str = "score", buckets: int | None = None) -> DataFrame:
    """Exact ROC-AUC, ties counting one half: positives, negatives, auc (NULL if a class is absent).

    Rows with a NULL or NaN score are left out.
    """
    s = F.col(score)
    scored = df.filter(s.isNotNull() & ~F.isnan(s))
    return _auc_from_counts(_class_counts(scored, s.cast("double"), label), "_s", buckets)


def _tied(scores: np.ndarray, pos: np.ndarray, neg: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct scores in order, with the positive and negative rows of each."""
    order = np.argsort(scores)
    scores = scores[order]
    first = np.flatnonzero(np.append(True, scores[1:] != scores[:-1]))
    return scores[first], np.add.reduceat(pos[order], first), np.add.reduceat(neg[order], first)


def grouped_roc_auc(df: DataFrame, group: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Exact ROC-AUC of each group, ties counting one half: the group columns and auc (NULL if a class is absent).

    Rows with a NULL or NaN score are left out. Scores move as sorted runs, not as rows: each run is cut at
    common boundaries, and the pieces of one range are merged in a task of their own.
    """
    value, keys = F.col(score).cast("double"), df.select(*group).schema
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keys)
    rows = df.where(value.isNotNull() & ~F.isnan(value)).select(
        *group, value.alias("_s"), *[F.coalesce((F.col(label) == i).cast("long"), F.lit(0)).alias(n) for i, n in ((1, "_pos"), (0, "_neg"))])

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while block := list(islice(batches, RUN_BATCHES)):
            found = []
            for key, part in pd.concat(block).groupby(group, sort=False):
                tied = _tied(*(part[c].to_numpy() for c in ("_s", "_pos", "_neg")))
                marks = tied[0][len(tied[0]) % MARK_EVERY // 2::MARK_EVERY]
                found.append((*key, len(tied[0]), marks, *(a.tobytes() for a in tied)))
            yield pd.DataFrame(found, columns=[*group, "_n", "_marks", "_s", "_pos", "_neg"])

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                scores = np.frombuffer(row["_s"])
                ends = [0, *np.searchsorted(scores, row["_cuts"]), len(scores)]
                found = [(*(row[g] for g in group), i, *(row[c][8 * a:8 * b] for c in ("_s", "_pos", "_neg")))
                         for i, (a, b) in enumerate(pairwise(ends)) if a < b]
                yield pd.DataFrame(found, columns=[*group, "_range", "_s", "_pos", "_neg"])

    def merged(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        _, pos, neg = _tied(*(np.frombuffer(b"".join(part[c]), t) for c, t in (("_s", "f8"), ("_pos", "i8"), ("_neg", "i8"))))
        twice = int((pos * (2 * (neg.cumsum() - neg) + neg)).sum())
        return pd.DataFrame([(*key, int(pos.sum()), int(neg.sum()), twice)], columns=[*group, "_range", "_pos", "_neg", "_twice"])

    packed = "_s binary, _pos binary, _neg binary"
    sorted_runs = materialize(rows.mapInPandas(runs, f"{fields}, _n long, _marks array<double>, {packed}"))
    longest = sorted_runs.groupBy(*group).agg(F.sum("_n").alias("n")).agg(F.max("n")).first()[0] or 0
    ranges = -(-longest // RANGE_SCORES)
    if ranges > 1:
        marks = sorted_runs.select(*group, F.explode("_marks").alias("_mark")).groupBy(*group).agg(
            F.percentile_approx("_mark", [i / ranges for i in range(1, ranges)]).alias("_cuts"))
        sorted_runs = sorted_runs.join(F.broadcast(marks), group, "left")
    else:
        sorted_runs = sorted_runs.withColumn("_cuts", F.array().cast("array<double>"))
    cut = sorted_runs.select(*group, "_cuts", "_s", "_pos", "_neg").mapInPandas(pieces, f"{fields}, _range int, {packed}")
    ranked = cut.groupBy(*group, "_range").applyInPandas(merged, f"{fields}, _range int, _pos long, _neg long, _twice long")
    before = F.coalesce(F.sum("_neg").over(Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    area = F.sum(F.col("_twice") + 2 * F.col("_pos") * F.col("_before")) / 2
    return ranked.withColumn("_before", before).groupBy(*group).agg(
        F.try_divide(area, F.sum("_pos").cast("double") * F.sum("_neg")).alias("auc"))


def approx_roc_auc(df: DataFrame, label: str = "label", score: str = "score", bins: int = 2000,
                   relative_error: float = 1e-4) -> DataFrame:
    """ROC-AUC with scores grouped into about ``bins`` equal-count ranges.

    One pass computes approximate quantiles (mergeable sketches), a second counts classes per
    range; only ``bins`` cut points reach the driver. Rows in one range count as tied, so the error
    is at most sum(pos_b * neg_b) / (2 P N), about 1 / (8 bins) with equal-count ranges --
    under 0.0001 at the default. Exactly tied scores never straddle a cut, so heavy ties cost
    nothing.
    """
    s = F.col(score).cast("double")
    scored = df.filter(F.col(score).isNotNull() & ~F.isnan(s)).select(F.col(label), s.alias("_score"))
    probs = [i / bins for i in range(1, bins)]
    cuts = sorted(set(scored.approxQuantile("_score", probs, relative_error)))
    # range index by binary search over the cut points (JVM side); a score equal to a cut point
    # opens the range above it, so tied scores always share a range
    splits = [float("-inf")] + [c for c in cuts if c not in (float("-inf"), float("inf"))] + [float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_score", outputCol="_range").transform(scored)
    # the range index already follows the score order, so it spreads the running total directly
    n = default_buckets(df)
    bucket = F.floor(F.col("_s") * n / (len(splits) - 1)).cast("int")
    return _auc_from_counts(_class_counts(ranged, F.col("_range"), label), "_s", bucket=bucket)


def gains_table(df: DataFrame, label: str = "label", score: str = "score", bands: int = 10) -> DataFrame:
    """How many buyers the best-scored part of the rows holds: one row for each band that has rows.

    A row's band follows from the number of rows with a strictly higher score, so equal scores share one,
    and only the order of scores matters. band (1 is the best), accounts, buyers, mean_score, response_rate,
    captured (share of all buyers in this and better bands) and lift (response over that of all rows);
    the last two are NULL without buyers. Rows without a score are left out.
    """
    p = F.col(score).cast("double")
    scored = df.where(p.isNotNull() & ~F.isnan(p)).groupBy((-p).alias("_s")).agg(
        F.count(F.lit(1)).alias("accounts"), F.sum((F.col(label) == 1).cast("long")).alias("buyers"))
    scored = materialize(scored.withColumn("buyers", F.coalesce("buyers", F.lit(0))))
    rows, bought = scored.agg(F.sum("accounts"), F.sum("buyers")).first()
    ranked = running_totals(scored, ["_s"], {"better": F.col("accounts")})
    band = (F.floor(F.lit(bands) * F.col("better_before") / F.lit(rows or 1)) + 1).cast("int")
    found = ranked.groupBy(band.alias("band")).agg(
        F.sum("accounts").alias("accounts"), F.sum("buyers").alias("buyers"), (-F.sum(F.col("_s") * F.col("accounts"))).alias("_scores"))
    so_far = F.sum("buyers").over(Window.orderBy("band"))  # one row for each band
    rate = F.col("buyers") / F.col("accounts")
    everyone = F.lit(bought or None).cast("double")
    return found.select("band", "accounts", "buyers", (F.col("_scores") / F.col("accounts")).alias("mean_score"), rate.alias("response_rate"),
                        (so_far / everyone).alias("captured"), (rate / (everyone / F.lit(rows or 1))).alias("lift"))


def _confusion(df: DataFrame, label: str, prediction: str) -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    def n(cond):
        return F.coalesce(F.sum(cond.cast("long")), F.lit(0)).alias
    return df.agg(
        n((y == 1) & (p == 1))("tp"), n((y == 0) & (p == 1))("fp"),
        n((y == 1) & (p == 0))("fn"), n((y == 0) & (p == 0))("tn"),
        n((y == 0) | (y == 1))("rows"),
    )


def _ratio(a: Column, b: Column) -> Column:
    """a / b, 0 when b is 0."""
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b)


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """row_label ('0', '1', 'macro avg', 'weighted avg'), precision, recall, f1, support."""
    c = _confusion(df, label, prediction)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    per = {
        "1": (_ratio(tp, tp + fp), _ratio(tp, tp + fn), tp + fn),
        "0": (_ratio(tn, tn + fn), _ratio(tn, tn + fp), tn + fp),
    }

    def f1(p, r):
        return F.when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))

    rows = {}
    for k, (p, r, sup) in per.items():
        rows[k] = (p, r, f1(p, r), sup)
    total = F.col("rows")
    macro = tuple((rows["0"][i] + rows["1"][i]) / 2 for i in range(3)) + (total,)
    weighted = tuple(
        _ratio(rows["0"][i] * rows["0"][3] + rows["1"][i] * rows["1"][3], total) for i in range(3)
    ) + (total,)
    rows["macro avg"], rows["weighted avg"] = macro, weighted
    entries = [
        F.struct(F.lit(k).alias("row_label"), v[0].cast("double").alias("precision"), v[1].cast("double").alias("recall"),
                 v[2].cast("double").alias("f1"), v[3].cast("long").alias("support"))
        for k, v in rows.items()
    ]
    return c.select(F.inline(F.array(*entries)))


def evaluation_summary(df: DataFrame, label: str = "label", probability: str = "probability",
                       prediction: str = "prediction") -> DataFrame:
    """metric, scope, value: accuracy and exact AUC over all rows, then the class report in long form."""
    acc = accuracy(df, label, prediction).select(F.lit("accuracy").alias("metric"), F.lit("all").alias("scope"),
                                                  F.col("accuracy").alias("value"))
    auc = roc_auc(df, label, probability).select(F.lit("roc_auc").alias("metric"), F.lit("all").alias("scope"),
                                                 F.col("auc").alias("value"))
    rep = classification_report(df, label, prediction).select(
        F.col("row_label").alias("scope"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                           for m in ("precision", "recall", "f1", "support")])),
    ).select("metric", "scope", "value")
    return acc.unionByName(auc).unionByName(rep)
