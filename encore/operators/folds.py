"""Stratified fold assignment.

Both schemes rank rows within their label class and derive the fold from the rank. Ranks come from
``rank_within``, which range-partitions the rows instead of sending each class to a single task.

* shuffled (``stratified_folds``): rows are ordered by ``md5(seed ':' key)`` and then the key, and
  the fold is ``(rank - 1) mod k``. The order depends only on the seed and the keys, so the folds
  never depend on row order, partitioning or the number of workers.
* unshuffled (``ordered_folds``): rows are ordered by the key; the class is cut into ``k``
  consecutive blocks, the first ``n mod k`` of them one row longer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.ranking import rank_within


def stratified_folds(df: DataFrame, key: str = "account_id", label: str = "label", k: int = 5, seed: int = 42,
                     name: str = "fold") -> DataFrame:
    """Add ``name`` in 0..k-1: shuffled by a seeded hash, balanced within each label class."""
    h = df.withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))))
    # the first four hex digits of the hash cut the order into 65536 ranges: a bucket that is a
    # function of the row and follows the order, so no sampling pass is needed
    ranked = rank_within(h, ["_h", key], [label], "_r", bucket=F.conv(F.substring("_h", 1, 4), 16, 10).cast("int"))
    return ranked.withColumn(name, ((F.col("_r") - 1) % k).cast("int")).drop("_h", "_r")


def ordered_folds(df: DataFrame, key: str = "account_id", label: str = "label", k: int = 3,
                  name: str = "fold") -> DataFrame:
    """Add ``name`` in 0..k-1: consecutive blocks of each class in key order, sizes within one."""
    ranked = rank_within(df, [key], [label], "_r")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    j = ranked.join(F.broadcast(sizes), label)
    i = F.col("_r") - 1
    q = F.floor(F.col("_n") / k)
    r = F.col("_n") % k
    big = r * (q + 1)
    fold = F.when(i < big, F.floor(i / (q + 1))).otherwise(r + F.floor((i - big) / F.greatest(q, F.lit(1))))
    return j.select(*df.columns, fold.cast("int").alias(name))


def fold_roles(folds: DataFrame, key: str = "account_id", k: int = 5, fold: str = "fold") -> DataFrame:
    """split, key, role: for each split i, 'validation' for rows of fold i and 'train' for the rest."""
    rows = folds.select(key, fold, F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("split"))
    return rows.select(
        F.col("split").cast("int").alias("split"), key,
        F.when(F.col(fold) == F.col("split"), "validation").otherwise("train").alias("role"),
    )
