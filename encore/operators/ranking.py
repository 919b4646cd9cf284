"""Running totals and ranks over a global order, without funnelling rows through one task.

A window ``partitionBy(group).orderBy(...)`` puts each group in one task; with a binary label that
is two tasks for the whole table. Instead every row gets a bucket: a range of the (group, order)
values, cut at boundaries taken from a small sample and fixed as literals on the driver. The bucket
is a pure function of the row's values, so however often a plan is re-run (a retried task, a
checkpoint that recomputes its input) every evaluation assigns the same bucket. Each bucket's totals
form a table of at most ``buckets x groups`` rows whose prefix sums give every bucket its starting
offset; that small table is broadcast back, and the running total inside a bucket is an ordinary
window over one bucket. The result equals the single-window answer exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

SAMPLE_PER_BUCKET = 20
MAX_BUCKETS = 512


def default_buckets(df: DataFrame) -> int:
    return min(MAX_BUCKETS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _key(values) -> tuple:
    return tuple((v is not None, v) for v in values)


def range_bucket(df: DataFrame, columns: Sequence[str], buckets: int, seed: int = 17) -> Column:
    """Bucket 0..buckets-1 of each row by the ordered ``columns``, from sampled boundaries.

    Rows with equal values share a bucket, and a lower bucket holds only smaller values. The
    columns must not be NULL.
    """
    if buckets <= 1:
        return F.lit(0)
    types = {f.name: f.dataType for f in df.schema.fields}
    if len(columns) == 1 and isinstance(types[columns[0]], NumericType):
        # one pass of a mergeable quantile sketch; equal values always fall in the same bucket
        cuts = sorted(set(df.approxQuantile(columns[0], [i / buckets for i in range(1, buckets)], 0.001)))
        if not cuts:
            return F.lit(0)
        bounds = F.array(*[F.lit(c).cast(types[columns[0]]) for c in cuts])
        return F.size(F.filter(bounds, lambda b: b <= F.col(columns[0])))
    total = df.count()
    if total == 0:
        return F.lit(0)
    fraction = min(1.0, SAMPLE_PER_BUCKET * buckets / total)
    sample = sorted((tuple(r) for r in df.select(*columns).sample(False, fraction, seed).collect()), key=_key)
    if not sample:
        return F.lit(0)
    cuts = []
    for i in range(1, buckets):
        b = sample[min(len(sample) - 1, i * len(sample) // buckets)]
        if not cuts or _key(b) > _key(cuts[-1]):
            cuts.append(b)
    names = [f"c{i}" for i in range(len(columns))]
    row = F.struct(*[F.col(c).alias(n) for c, n in zip(columns, names)])
    bounds = F.array(*[
        F.struct(*[F.lit(v).cast(types[c]).alias(n) for v, c, n in zip(b, columns, names)]) for b in cuts
    ])
    return F.size(F.filter(bounds, lambda b: b <= row))


def running_totals(
    df: DataFrame,
    order: Sequence[str],
    values: dict[str, Column],
    group: Sequence[str] = (),
    buckets: int | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``<name>_before``: the sum of each value over rows strictly earlier in ``order``.

    Earlier means within the same ``group`` values and before in (``order``) ascending. Rows must
    be distinct in (group, order) for "strictly earlier" to be well defined; include a unique key
    in ``order`` when ranking rows. Group and order columns must not be NULL. ``bucket`` may give a
    ready-made range bucket: an integer that never decreases along ``order``.
    """
    n = buckets or default_buckets(df)
    names = list(values)
    base = df.select("*", *[c.alias(f"_v_{k}") for k, c in values.items()])
    cut = bucket if bucket is not None else range_bucket(df, [*group, *order], n)
    ranged = base.withColumn("_bucket", cut)

    totals = ranged.groupBy("_bucket", *group).agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in names])
    prior = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", *group, *[F.coalesce(F.sum(f"_t_{k}").over(prior), F.lit(0)).alias(f"_o_{k}") for k in names]
    )

    inside = Window.partitionBy("_bucket", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        "*", *[F.coalesce(F.sum(f"_v_{k}").over(inside), F.lit(0)).alias(f"_l_{k}") for k in names]
    )
    joined = local.join(F.broadcast(offsets), ["_bucket", *group])
    return joined.select(
        *df.columns, *[(F.col(f"_o_{k}") + F.col(f"_l_{k}")).alias(f"{k}_before") for k in names]
    )


def rank_within(
    df: DataFrame, order: Sequence[str], group: Sequence[str] = (), name: str = "rank", buckets: int | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``name``: 1-based position of each row in (``order``) within its ``group``.

    ``order`` must identify rows uniquely within a group (end it with a key).
    """
    out = running_totals(df, order, {"_rank": F.lit(1).cast("long")}, group, buckets, bucket)
    return out.withColumn(name, F.col("_rank_before") + 1).drop("_rank_before")
