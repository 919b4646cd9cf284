"""Near-duplicate vectors by random-hyperplane hashing, confirmed by exact cosine.

The signs of a vector's projections on random directions name its bucket in each of several
tables. Vectors of one label that share a bucket are compared in double precision. The number of
directions follows the size of the largest label, and the number of tables follows from the wanted
recall: a pair right at the threshold is missed with a probability of at most `MISS`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.blocks import block_pairs, compare_blocks
from encore.llm.components import components
from encore.llm.tables import read, saved

SIMILAR = 0.98
MISS = 1e-6
#: Vectors of one block of a crowded bucket; two blocks are compared at a time.
BLOCK = 512
#: Unlike vectors that may share a bucket, on average.
STRANGERS = 8


def table_shape(vectors: int, similar: float = SIMILAR, miss: float = MISS) -> tuple[int, int]:
    """Directions per table, and tables, for a label of so many vectors."""
    bits = min(30, max(4, round(math.log2(max(vectors, 1) / STRANGERS))))
    together = (1 - math.acos(similar) / math.pi) ** bits
    return bits, math.ceil(math.log(miss) / math.log(1 - together))


def _buckets(units: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """The bucket of every vector in every table; the directions depend on the dimension only."""
    planes = np.random.default_rng(units.shape[1]).standard_normal((units.shape[1], bits * tables))
    signs = (units @ planes > 0).reshape(len(units), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def _units(column: pa.Array) -> np.ndarray:
    """Rows of unit length from a list column whose lists are equally long."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _compare(group: pa.Table, bits: int, tables: int, similar: float) -> pa.Table:
    """Links of each vector in this block pair, and paths through the vectors that the links connect.

    A path joins the same vectors as their links do, but gives none of them more than two neighbours.
    """
    keys, copies, mine = (group[c].to_numpy() for c in ("vec_id", "copies", "mine"))
    units = _units(group["embedding"].combine_chunks())
    a, b = np.nonzero(np.triu(units @ units.T >= similar, 1))
    if group["low"][0].as_py() != group["high"][0].as_py():
        across = mine[a] != mine[b]
        a, b = a[across], b[across]
    buckets = _buckets(units, bits, tables)
    first = np.argmax(buckets[a] == buckets[b], axis=1) if len(a) else a
    own = first == group["hash_table"][0].as_py()  # a pair counts in the first table where it meets
    a, b = a[own], b[own]
    links = np.bincount(a, copies[b], len(keys)) + np.bincount(b, copies[a], len(keys))
    root = np.arange(len(keys))
    for x, y in zip(a, b):
        if root[x] != root[y]:
            root[root == root[y]] = root[x]
    linked = np.flatnonzero(links)
    path = np.lexsort((keys, root))
    joined = root[path[1:]] == root[path[:-1]]
    ones, others = keys[path[:-1][joined]], keys[path[1:][joined]]
    return pa.table({
        "a": pa.array([*keys[linked].tolist(), *ones.tolist()], pa.int64()),
        "b": pa.array([*[None] * len(linked), *others.tolist()], pa.int64()),
        "links": pa.array([*links[linked].astype(int).tolist(), *[0] * len(ones)], pa.int64()),
    })


def near_duplicate_vectors(vectors: DataFrame, similar: float = SIMILAR, miss: float = MISS) -> DataFrame:
    """Links, component and the kept vector of every row of `vectors` (vec_id, embedding, label).

    Only vectors of equal label and dimension are compared. A null label or vector, a vector of
    zeros, and one with a null, infinite or undefined component link with nothing. Equal vectors
    count as one in the comparison and as separate links in the result. Other columns are not read.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    sound = F.col("label").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    classes = saved(
        vectors.where(sound).groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .select("vec_id", "copies", "label", "embedding", F.size("embedding").alias("dimension")), "vector-classes")
    largest = classes.groupBy("label", "dimension").count().agg(F.max("count")).first()[0] or 0
    bits, tables = table_shape(largest, similar, miss)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column(3).to_numpy()
            for dimension in np.unique(size):
                part = pa.Table.from_batches([batch]).filter(pa.array(size == dimension)).combine_chunks()
                found = _buckets(_units(part["embedding"].combine_chunks()), bits, tables)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(part["vec_id"].to_numpy(), tables)),
                     pa.array(np.repeat(part["label"].to_numpy(), tables), part["label"].type),
                     pa.array(np.repeat(part["dimension"].to_numpy(), tables)),
                     pa.array(np.tile(np.arange(tables, dtype=np.int32), len(part))), pa.array(found.ravel())],
                    names=["vec_id", "label", "dimension", "hash_table", "bucket"])

    label = vectors.schema["label"].dataType.simpleString()
    keys = ["label", "dimension", "hash_table", "bucket"]
    placed = saved(
        classes.select("vec_id", "label", "embedding", "dimension").mapInArrow(
            place, f"vec_id long, label {label}, dimension int, hash_table int, bucket long"), "buckets")
    crowded = placed.groupBy(*keys).count().where("count > 1").drop("count")
    pairs = saved(block_pairs(placed.join(crowded, keys), keys, "vec_id", BLOCK), "block-pairs")
    found = saved(compare_blocks(
        pairs.join(classes.select("vec_id", "copies", "embedding"), "vec_id"), pairs.count(), keys,
        lambda group: _compare(group, bits, tables, similar), "a long, b long, links long"), "vector-links")

    joined = components(found.where("b is not null").select("a", "b")).select(F.col("node").alias("first_id"), "component")
    links = found.where("b is null").groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("others"))
    found = (
        classes.withColumnRenamed("vec_id", "first_id").join(links, "first_id", "left").join(joined, "first_id", "left")
        .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                F.coalesce("component", "first_id").alias("component_id"))
    )
    linked = vectors.where(sound).join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~sound).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_components(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate components of all embeddings at `location`."""
    return near_duplicate_vectors(read(spark, location, "embeddings"))
