"""Comparing the members of groups of any size in blocks that one task can hold."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of one block; two blocks meet at a time.
BLOCK = 128
#: A task is handed whole block pairs, about this many rows at once.
ROWS_TOGETHER = 500


def block_pairs(members: DataFrame, group: list[str], member: str, block: int = BLOCK) -> DataFrame:
    """Each member once for every pair of blocks that it takes part in.

    Adds `mine`, the member's own block, and `low` and `high`, the two blocks that meet. A group
    of up to `block` members has one block. Any two members of a group meet exactly in the pair
    made of their own blocks.
    """
    sizes = members.groupBy(*group).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    return (
        members.join(sizes, group).withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("mine", "other")).withColumn("high", F.greatest("mine", "other"))
        .drop("blocks", "other")
    )


def compare_blocks(
    pairs: DataFrame, rows: int, group: list[str], compare: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `compare` to the rows of every block pair; `rows` is about how many there are in all."""
    keys = [*group, "low", "high"]
    parts = max(1, rows // ROWS_TOGETHER)

    def run(table: pa.Table) -> pa.Table:
        return pa.concat_tables([compare(part) for part in _split(table, keys)])

    return pairs.withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(parts))).groupBy("part").applyInArrow(run, schema)


def _split(table: pa.Table, keys: list[str]) -> Iterator[pa.Table]:
    table = table.sort_by([(k, "ascending") for k in keys]).combine_chunks()
    change = np.zeros(len(table) - 1, dtype=bool)
    for key in keys:
        column = table[key].to_numpy()
        change |= column[1:] != column[:-1]
    ends = [0, *(np.flatnonzero(change) + 1).tolist(), len(table)]
    for start, end in zip(ends, ends[1:]):
        yield table.slice(start, end - start)
