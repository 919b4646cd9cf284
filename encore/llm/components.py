"""Connected components of a link table, by repeated contraction in Spark."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node reachable, for every node of `links` (a, b).

    In each round every node joins its best neighbour, if that has more links than itself (ties
    by a hash that changes every round), and the links are redrawn between what is left. A star
    collapses in one round and a chain by a constant factor, so rounds grow with the logarithm
    of the longest chain. Rows with a null, and links of a node to itself, are ignored.
    """
    links = saved(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    reached = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    for step in count():
        if links.isEmpty():
            break
        both = links.union(links.select("b", "a"))
        ranks = both.groupBy("a").agg((-F.count("*")).alias("rank")).select(
            F.col("a").alias("b"), F.struct("rank", F.xxhash64("a", F.lit(step)).alias("tie"), F.col("a").alias("to")).alias("best"))
        joins = both.join(ranks, "b").groupBy("a").agg(F.min("best").alias("best"))
        joins = joins.join(ranks.select(F.col("b").alias("a"), F.col("best").alias("own")), "a")
        joins = saved(joins.select(F.col("a").alias("root"), F.least("best", "own")["to"].alias("to")), "joins")
        reached = saved(
            reached.join(joins, "root", "left").select("node", F.coalesce("to", "root").alias("root")), "reached")
        ends = links
        for end in ("a", "b"):
            ends = ends.join(joins.select(F.col("root").alias(end), F.col("to").alias(f"{end}_to")), end)
        links = saved(
            ends.where("a_to <> b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(), "links")
    smallest = reached.groupBy("root").agg(F.min("node").alias("component"))
    return reached.join(smallest, "root").select("node", "component")
