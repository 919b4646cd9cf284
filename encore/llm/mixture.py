"""A training mixture that meets target weights over a tree of domains, languages and sources.

A token budget flows down the tree by the weights of siblings. What a branch cannot fill goes to
its siblings first and leaves the parent only when all of them are full. Each source then gives
whole passes over its documents, and for the rest of its budget a prefix in the seeded order of one
more pass. The documents themselves are never shuffled: each source ends up with one cut-off in
that order.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.tables import read

LEAF = ["domain", "language", "origin"]
#: Weights of the standard mixture, relative to siblings; what is not named weighs 1.
WEIGHTS = {("curated",): 2.0, ("curated", "en"): 2.0, ("crawl", "en"): 2.0}
#: The branch of a null language or source, which no real name equals.
NAMELESS = "\0"
#: Sources outside the curated domain.
CRAWLS = ("src0",)


@dataclass
class Branch:
    """A node of the tree: its weight among its siblings and what it can give."""

    weight: float = 1.0
    capacity: float = 0.0
    children: dict[str, Branch] = field(default_factory=dict)


def share_out(branches: Mapping[str, Branch], budget: float) -> dict[str, float]:
    """Split a budget by weight; what a full branch leaves over goes to the others."""
    given = dict.fromkeys(branches, 0.0)
    open_ = {name for name, b in branches.items() if b.weight > 0 and b.capacity > 0}
    while open_:
        total = sum(branches[name].weight for name in open_)
        full = {name for name in open_ if branches[name].capacity <= budget * branches[name].weight / total}
        for name in full or open_:
            given[name] = min(branches[name].capacity, budget * branches[name].weight / total)
        if not full:
            break
        budget -= sum(given[name] for name in full)
        open_ -= full
    return given


def leaf_budgets(tokens: Mapping[tuple[str, ...], int], weights: Mapping[tuple[str, ...], float], budget: float, passes: int) -> dict[tuple[str, ...], float]:
    """Tokens to take from each leaf, by its path in the tree."""
    root = Branch()
    for path, held in tokens.items():
        node = root
        for depth in range(len(path)):
            node = node.children.setdefault(path[depth], Branch(weights.get(path[: depth + 1], 1.0)))
            node.capacity += held * passes
    out: dict[tuple[str, ...], float] = {}
    waiting = [((), root, budget)]
    while waiting:
        path, node, amount = waiting.pop()
        if not node.children:
            out[path] = amount
            continue
        given = share_out(node.children, amount)
        waiting += [((*path, name), child, given[name]) for name, child in node.children.items()]
    return out


def count_words(text: Column) -> Column:
    """Words of a text, the tokens that budgets are measured in."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame, weights: Mapping[tuple[str, ...], float] = WEIGHTS, crawls: tuple[str, ...] = CRAWLS,
    part: float = 0.9, passes: int = 4, seed: int = 17,
) -> DataFrame:
    """The documents of the mixture, with `copies`, the number of passes that use each.

    The budget is `part` of all words; no document is used more than `passes` times. A null
    language or source is a branch of its own. A source never exceeds its budget, and misses it
    by less than one document. Texts without words are taken while the prefix lasts. Other columns
    pass through; an older `copies` is replaced. The tree has one leaf for each source and
    language, and only the leaves' totals reach the driver.
    """
    spark = docs.sparkSession
    source = F.coalesce(F.col("source").cast("string"), F.lit(NAMELESS))
    leaf = F.struct(
        F.when(source.isin(*crawls), "crawl").otherwise("curated").alias("domain"),
        F.coalesce(F.col("lang").cast("string"), F.lit(NAMELESS)).alias("language"), source.alias("origin"))
    counted = docs.select(leaf.alias("leaf"), F.col("doc_id").cast("long").alias("key"), count_words(F.col("text")).alias("words")).select("leaf.*", "key", "words")
    totals = counted.groupBy(*LEAF).agg(F.sum("words").alias("words"), F.count("*").alias("documents")).collect()
    held = {tuple(row[c] for c in LEAF): row["words"] for row in totals}
    budgets = leaf_budgets(held, weights, part * sum(held.values()), passes)
    plan = []
    for row in totals:
        path = tuple(row[c] for c in LEAF)
        whole = int(budgets[path] // row["words"]) if row["words"] else passes
        plan.append((*path, whole, int(budgets[path] - whole * row["words"]), int(row["documents"] ** 0.5) + 1))
    leaves = spark.createDataFrame(plan, "domain string, language string, origin string, whole int, rest long, buckets int")

    # The order of the last pass: a seeded hash, cut into buckets so that no leaf meets in one task.
    def order(key: str, whole: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.col(whole), F.col(key)), F.lit(1 << 40))

    placed = counted.join(leaves.where("rest > 0"), LEAF).withColumn("place", order("key", "whole"))
    placed = placed.withColumn("bucket", F.floor(F.col("place") * F.col("buckets") / (1 << 40)))
    up_to = Window.partitionBy(*LEAF).orderBy("bucket")
    buckets = placed.groupBy(*LEAF, "bucket", "rest").agg(F.sum("words").alias("words")).withColumn("upto", F.sum("words").over(up_to))
    edge = buckets.where("upto > rest").groupBy(*LEAF).agg(F.min(F.struct("bucket", (F.col("upto") - F.col("words")).alias("before"))).alias("edge"))
    running = F.sum("words").over(Window.partitionBy(*LEAF, "bucket").orderBy("place", "key"))
    beyond = (
        placed.join(edge.select(*LEAF, "edge.*"), [*LEAF, "bucket"]).withColumn("upto", F.col("before") + running)
        .where("upto > rest").groupBy(*LEAF).agg(F.min("place").alias("stop"))
    )
    chosen = leaves.join(beyond, LEAF, "left").select(F.struct(*LEAF).alias("leaf"), "whole", "stop")

    last = F.when(F.col("__plan.stop").isNull(), 0).when(order("__key", "__plan.whole") < F.col("__plan.stop"), 1).otherwise(0)
    rest = [c for c in docs.columns if c != "copies"]
    return (
        docs.select(*rest, leaf.alias("__leaf"), F.col("doc_id").cast("long").alias("__key")).join(chosen.select(F.col("leaf").alias("__leaf"), F.struct("whole", "stop").alias("__plan")), "__leaf")
        .select(*rest, (F.col("__plan.whole") + last).cast("int").alias("copies")).where("copies > 0")
    )


def mixed_documents(spark: SparkSession, location: str) -> DataFrame:
    """`doc_id`, `lang`, `source` and `copies` of the documents in the standard mixture."""
    return mix_sources(read(spark, location, "documents")).select("doc_id", "lang", "source", "copies")
