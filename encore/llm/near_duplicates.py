"""Near-duplicate documents from bottom-k sketches of their word shingles.

One hash function serves every document: its sketch holds the smallest hashes of its shingles.
Documents with equal shingle sets count as one from the start. Inverted lists of the retained
values bring together documents that may overlap; each document is listed only under its rarest
values, because two similar sketches must share one of those. Within a list, the union of two
sketches estimates their similarity, and pairs that may reach the threshold are confirmed on the
full shingle sets. Only the links of a spanning forest leave a task, never all pairs.

A large group is compared in two rounds. First its members meet the group's first document and some
of each other, which connects nearly all copies. Then only members outside the largest component so far
meet the whole group, so the work follows the size of a group of copies and not its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.blocks import BLOCK, compare_blocks
from encore.llm.components import components
from encore.llm.tables import read, saved
from encore.llm.words import Words, mix, scan, windows

SHINGLE_WORDS = 5
#: Two documents are linked from this many percent of common shingles on.
SIMILAR_PERCENT = 85
#: Values a sketch retains.
SKETCH = 32
#: At the threshold, about this part of all pairs share too few sketch values to be compared.
MISSED = 1e-6


@cache
def shared_part(percent: int) -> float:
    """The part of their values that the sketches of linked documents share at least.

    Each of the smallest values of a union is in both sets with the probability of their
    similarity. The bound holds for a set inside another too, where fewest values are shared.
    """
    p, least, missed = percent / 100, 0, 0.0
    while least < SKETCH:
        missed += comb(SKETCH, least) * p**least * (1 - p) ** (SKETCH - least)
        if missed > MISSED:
            break
        least += 1
    return max(1, least) / SKETCH


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each text, and where each text begins.

    A text of fewer than five words has one shingle, its whole word sequence.
    """
    texts = len(words.first) - 1
    hashes, owner, _ = windows(words, SHINGLE_WORDS)
    sizes = np.diff(words.first)
    few = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    if len(few):
        short = [_sequence(words.hash[words.first[i] : words.first[i + 1]]) for i in few]
        hashes, owner = np.concatenate([hashes, np.array(short, dtype=np.uint64)]), np.concatenate([owner, few])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.searchsorted(owner[fresh], np.arange(texts + 1))


def _sequence(hashes: np.ndarray) -> int:
    total = np.uint64(len(hashes))
    with np.errstate(over="ignore"):
        for value in hashes:
            total = mix(np.array([total + value]))[0]
    return int(total)


def sketches(docs: DataFrame) -> DataFrame:
    """`doc_id`, `n_shingles`, a digest of the shingle set, and its smallest hashes in order.

    The digest of a document without words is null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, words in scan(batch.column(1)):
                hashes, first = shingle_sets(words)
                sizes = np.diff(first)
                one = np.concatenate([[np.uint64(0)], np.cumsum(hashes, dtype=np.uint64)])
                two = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
                one, two = np.diff(one[first]), np.diff(two[first])
                digest = np.stack([one, two, sizes.astype(np.uint64)], axis=1)
                place = np.arange(len(hashes)) - np.repeat(first[:-1], sizes)
                kept = hashes[place < SKETCH].view(np.int64)
                ends = np.concatenate([[0], np.cumsum(np.minimum(sizes, SKETCH))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, to - at), pa.array(sizes.astype(np.int64)),
                     pa.array([d.tobytes() if n else None for d, n in zip(digest, sizes)], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(kept))],
                    names=["doc_id", "n_shingles", "digest", "sketch"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, sketch array<long>"
    )


def neighbourhoods(sketched: DataFrame, percent: int) -> DataFrame:
    """`doc_id` and `hub`, for documents that share a listed value with another document.

    A list is named by its smallest document, so the many lists of one group of copies mostly
    fall into one neighbourhood, and any two documents of a list meet in one.
    """
    values = sketched.select("doc_id", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    spread = values.groupBy("value").agg(F.count("*").alias("documents")).where("documents > 1")
    shared = values.join(spread, "value").groupBy("doc_id", "size").agg(
        F.sort_array(F.collect_list(F.struct("documents", "value"))).alias("shared"))
    prefix = F.col("size") - F.ceil(F.col("size") * shared_part(percent)) + 1 - (F.col("size") - F.size("shared"))
    listed = saved(
        shared.select("doc_id", F.explode(F.slice("shared", F.lit(1), F.greatest(prefix, F.lit(0)).cast("int"))).alias("entry"))
        .select("doc_id", "entry.value"), "listed-values")
    hubs = listed.groupBy("value").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    return listed.join(hubs, "value").select("doc_id", "hub").distinct()


def _estimates(sketch: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Similarity of pairs: the part of the smallest values of the union that both sketches hold."""
    union = np.sort(np.concatenate([sketch[left], sketch[right]], axis=1), axis=1)
    real = union != np.iinfo(np.uint64).max
    twice = np.zeros_like(real)
    twice[:, 1:] = (union[:, 1:] == union[:, :-1]) & real[:, 1:]
    distinct = np.cumsum(real & ~twice, axis=1)
    inside = distinct <= SKETCH
    return (twice & inside).sum(axis=1) / np.maximum(np.minimum(distinct[:, -1], SKETCH), 1)


def _forest(keys: np.ndarray, joined: np.ndarray, hashes: np.ndarray, first: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Confirmed links that, with what `joined` already connects, connect the documents as all their links would."""
    n = len(keys)
    sizes = np.diff(first)
    sketch = np.full((n, SKETCH), np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(n):
        kept = hashes[first[i] : first[i + 1]][:SKETCH]
        sketch[i, : len(kept)] = kept
    left, right = np.triu_indices(n, 1)
    alike = 100 * np.minimum(sizes[left], sizes[right]) >= percent * np.maximum(sizes[left], sizes[right])
    alike &= joined[left] != joined[right]
    left, right = left[alike], right[alike]
    found = _estimates(sketch, sizes, left, right)
    order = np.argsort(-found, kind="stable")
    order = order[found[order] >= shared_part(percent)]
    root = np.unique(joined, return_index=True)[1][np.unique(joined, return_inverse=True)[1]].tolist()

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for a, b in zip(left[order].tolist(), right[order].tolist()):
        x, y = top(a), top(b)
        if x == y:
            continue
        one, two = hashes[first[a] : first[a + 1]], hashes[first[b] : first[b + 1]]
        at = np.searchsorted(one, two)
        both = int((one[np.minimum(at, len(one) - 1)] == two).sum())
        if 100 * both >= percent * (len(one) + len(two) - both):
            root[y] = x
            links.append((int(keys[a]), int(keys[b])))
    return links


def _first_round(members: DataFrame) -> DataFrame:
    """Each group's members in blocks, every one of which holds the group's first document too."""
    sizes = saved(members.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "group-sizes")
    dealt = members.join(sizes, "hub").withColumn("low", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    heads = sizes.select(F.col("hub").alias("doc_id"), "hub", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("low"))
    return dealt.select("doc_id", "hub", "low").union(heads).distinct().select("*", F.col("low").alias("high"), F.col("doc_id").alias("joined"))


def _second_round(members: DataFrame, joined: DataFrame) -> DataFrame:
    """For groups of several blocks: members outside the largest component, with all members of their group."""
    own = members.join(joined.select(F.col("node").alias("doc_id"), F.col("component").alias("joined")), "doc_id", "left")
    own = own.withColumn("joined", F.coalesce("joined", "doc_id"))
    parts = own.groupBy("hub", "joined").agg(F.count("*").alias("size"))
    groups = parts.groupBy("hub").agg(F.max_by("joined", F.struct("size", "joined")).alias("largest"), F.sum("size").alias("all"), F.max("size").alias("most"))
    groups = saved(groups.where((F.col("all") > BLOCK) & (F.col("most") < F.col("all"))).select(
        "hub", "largest", F.ceil((F.col("all") - F.col("most")) / BLOCK).cast("int").alias("lows"), F.ceil(F.col("all") / BLOCK).cast("int").alias("highs")),
        "open-groups")
    placed = own.join(groups, "hub")

    def blocks(n: str) -> Column:
        return F.sequence(F.lit(0), F.col(n) - 1)

    def mine(n: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")

    rest = placed.where(F.col("joined") != F.col("largest")).select("doc_id", "hub", mine("lows").alias("low"), F.explode(blocks("highs")).alias("high"), "joined")
    every = placed.select("doc_id", "hub", F.explode(blocks("lows")).alias("low"), mine("highs").alias("high"), "joined")
    return rest.union(every).distinct()


def near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Every document with its number of shingles, its component and whether it is the one kept.

    `component_id` is the smallest `doc_id` reachable over links. Null, empty and blank texts have
    0 shingles and stand alone. Rows that repeat a `doc_id` with the same text are returned as
    often as they occur. Other columns of `docs` are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    every = saved(sketches(docs), "sketches")
    alike = every.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    alike = saved(alike, "first-copies")
    firsts = every.where("digest is not null").join(
        alike.select("digest", F.col("first_id").alias("doc_id")), ["digest", "doc_id"], "left_semi").dropDuplicates(["doc_id"])
    members = saved(neighbourhoods(firsts, percent), "neighbourhoods")
    texts = docs.join(members.select("doc_id").distinct().hint("merge"), "doc_id").dropDuplicates(["doc_id"])
    texts = saved(texts, "neighbour-texts")

    def compare(group: pa.Table) -> pa.Table:
        hashes, first = shingle_sets(next(scan(group["text"], scan_bytes=1 << 60))[2])
        links = _forest(group["doc_id"].to_numpy(), group["joined"].to_numpy(), hashes, first, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    def linked(blocks: DataFrame, name: str) -> DataFrame:
        blocks = saved(blocks, f"{name}-blocks")
        return saved(compare_blocks(blocks.join(texts, "doc_id"), blocks.count(), ["hub"], compare, "a long, b long"), f"{name}-links")

    links = linked(_first_round(members), "first")
    joined = components(links)
    more = linked(_second_round(members, joined), "second")
    if not more.isEmpty():
        joined = components(links.union(more))
    joined = joined.select(F.col("node").alias("first_id"), "component")
    classes = alike.join(joined, "first_id", "left").select("digest", F.coalesce("component", "first_id").alias("component_id"))
    alone = F.when(F.col("digest").isNull(), F.col("doc_id").cast("string").cast("binary")).otherwise(F.col("digest"))
    return (
        every.select("doc_id", "n_shingles", alone.alias("digest")).join(classes, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def document_components(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate components of all documents at `location`."""
    return near_duplicates(read(spark, location, "documents"))
