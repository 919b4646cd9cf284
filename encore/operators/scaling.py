"""Standardisation with population statistics.

The fit is one aggregate (mean and population deviation of every feature in a single pass), then
unpivoted to one row per feature. Applying it is a narrow projection: the statistics -- one row per
feature -- are read to the driver and become literals, so scaling runs inside generated code with
no join and no shuffle. MLlib's StandardScaler divides by the sample deviation, which is why it is
not used here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATS_SCHEMA = "position int, feature string, mean double, scale double"


def fit_scaler(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """position, feature, mean, scale for each feature; scale is 1 for a constant column."""
    aggs = []
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(c).alias("feature"), F.col(f"m{i}").alias("mean"),
            F.when((F.col(f"s{i}") == 0) | F.col(f"s{i}").isNull(), F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"),
        )
        for i, c in enumerate(features)
    ]
    return row.select(F.inline(F.array(*entries)))


class ScalerStats:
    """Fitted statistics in feature order, small enough (one row per feature) to hold on the driver."""

    def __init__(self, rows: list[tuple[int, str, float, float]]):
        self.rows = sorted(rows)

    @classmethod
    def from_frame(cls, stats: DataFrame) -> "ScalerStats":
        return cls([(r.position, r.feature, r.mean, r.scale) for r in stats.collect()])

    @property
    def features(self) -> list[str]:
        return [f for _, f, _, _ in self.rows]

    def to_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(self.rows, STATS_SCHEMA)

    def save(self, spark, path: str) -> None:
        self.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark, path: str) -> "ScalerStats":
        return cls.from_frame(spark.read.parquet(path))

    def columns(self) -> list:
        """The scaled feature columns, ``(x - mean) / scale``, in feature order."""
        return [((F.col(f).cast("double") - F.lit(m)) / F.lit(s)).alias(f) for _, f, m, s in self.rows]

    def transform(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep`` columns followed by the scaled features."""
        return df.select(*keep, *self.columns())


def feature_moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """position, feature, rows, mean, deviation: count of non-NULL values and population moments.

    One aggregate over all features, so a load of any size is read once and reduced map-side.
    """
    aggs = []
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(c).alias("feature"), F.col(f"n{i}").alias("rows"),
            F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("deviation"),
        )
        for i, c in enumerate(features)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def feature_drift(load: DataFrame, stats: "ScalerStats", max_shift: float = 0.5, max_ratio: float = 2.0) -> DataFrame:
    """How far each feature of ``load`` moved from the fitted statistics.

    Columns: position, feature, rows, reference_mean, reference_scale, load_mean, load_deviation,
    mean_shift (load mean minus reference mean, in reference scale units), scale_ratio (load
    deviation over reference scale) and drifted: the shift exceeds ``max_shift`` in size or the
    ratio lies outside [1 / ``max_ratio``, ``max_ratio``]. Both sides hold one row per feature, so
    the comparison is a projection over literals after the single aggregate of the load.
    """
    moments = feature_moments(load, stats.features)
    ref = {f: (m, s) for _, f, m, s in stats.rows}
    ref_mean = F.create_map(*[x for f, (m, _) in ref.items() for x in (F.lit(f), F.lit(m).cast("double"))])
    ref_scale = F.create_map(*[x for f, (_, s) in ref.items() for x in (F.lit(f), F.lit(s).cast("double"))])
    with_ref = moments.select(
        "position", "feature", "rows",
        ref_mean[F.col("feature")].alias("reference_mean"), ref_scale[F.col("feature")].alias("reference_scale"),
        F.col("mean").alias("load_mean"), F.col("deviation").alias("load_deviation"),
    )
    shift = (F.col("load_mean") - F.col("reference_mean")) / F.col("reference_scale")
    ratio = F.col("load_deviation") / F.col("reference_scale")
    drifted = (F.abs(F.col("mean_shift")) > max_shift) | (F.col("scale_ratio") > max_ratio) | (
        F.col("scale_ratio") < 1.0 / max_ratio)
    return (with_ref.withColumn("mean_shift", shift).withColumn("scale_ratio", ratio)
            .withColumn("drifted", F.coalesce(drifted, F.lit(False))))
