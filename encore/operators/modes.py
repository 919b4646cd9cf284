"""Most-frequent-value aggregates with the tie rule "smallest value wins".

Modes are computed from counts: group by (keys, value), count, then keep the value with the
highest count and, among equal counts, the smallest value. Both steps are ordinary hash
aggregates with map-side partial aggregation, so a hot key or a hot value never lands in one
task as raw rows, and the width of the value domain does not matter.

For low-cardinality codes inside a wider aggregate, ``F.mode(c, True)`` gives the same answer
in a single pass and is used there instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def best_of(count: Column, value: Column) -> Column:
    """Aggregate picking (value, count) with the highest count, ties to the smallest value."""
    return F.min(F.struct((-count).alias("neg_count"), value.alias("value")))


def weighted_mode(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str | None = None,
    mode_name: str = "mode",
    count_name: str = "mode_count",
) -> DataFrame:
    """Mode of ``value`` per ``keys`` over non-null values, each row counting ``weight`` times.

    Groups whose values are all NULL are absent from the result; callers that need them
    left-join this onto their group list.
    """
    w = F.col(weight) if weight else F.lit(1)
    counted = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.sum(w).cast("long").alias("_n"))
    )
    best = counted.groupBy(*keys).agg(best_of(F.col("_n"), F.col(value)).alias("_b"))
    return best.select(
        *keys, F.col("_b.value").alias(mode_name), (-F.col("_b.neg_count")).cast("long").alias(count_name)
    )
