"""Join helpers: a broadcast that is taken only behind a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is shipped whole to every task. Lookup rows here are a
# handful of short strings and longs, so this stays in the tens of megabytes.
DEFAULT_BROADCAST_ROWS = 200_000


def lookup_join(
    big: DataFrame, small: DataFrame, keys: list[str], how: str = "left", null_safe: bool = False,
    max_rows: int = DEFAULT_BROADCAST_ROWS, *, known_rows: int,
) -> DataFrame:
    """Join ``small`` onto ``big`` by ``keys``, broadcasting ``small`` when its size allows.

    With ``null_safe`` a NULL key matches a NULL key (SQL ``<=>``), which lets a lookup keyed
    by raw category values carry an entry for "missing". ``known_rows`` is the measured size of ``small``;
    above ``max_rows`` it is joined by shuffle, where adaptive execution splits skewed partitions.
    """
    side = F.broadcast(small) if known_rows <= max_rows else small
    if not null_safe:
        return big.join(side, keys, how)
    renamed = side.select(*[F.col(c).alias(f"_lk_{c}") for c in keys],
                          *[c for c in side.columns if c not in keys])
    cond = None
    for c in keys:
        term = F.col(c).eqNullSafe(F.col(f"_lk_{c}"))
        cond = term if cond is None else cond & term
    return big.join(renamed, cond, how).drop(*[f"_lk_{c}" for c in keys])
