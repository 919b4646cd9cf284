"""The prefix tree of conversations: which beginnings they share, and the tokens that sharing saves.

A node is a distinct sequence of first turns. Conversations are sorted by their turns and cut into
shards of neighbouring ones. Each task holds one shard as a matrix of turn ids, padded to equal width
and sorted with numpy. Walking its columns, a mask gathers where a row differs from the one before;
its marks are the nodes of that depth. Nodes at the edge of a shard may go on in the next one. They
leave the task as partial sums, and Spark adds them up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.tables import saved
from encore.operators.joins import lookup_join
from encore.operators.ranking import running_totals

#: Turns and conversations of one shard, about.
SHARD = 200_000
#: Columns of the matrix that are held and sorted at a time.
COLUMNS = 16

TURNS = "array<struct<one bigint, two bigint, words bigint>>"
NODES = ("key binary, parent_key binary, shard int, first long, last long, depth long, conv_id long, parent_conv_id long, "
         "n_convs long, n_children long, n_leaves long, saved_tokens long, words long, ends_sha256 string, ended array<long>")


def turn_lists(turns: DataFrame) -> DataFrame:
    """One row for each `conv_id` with its `turns` in order, each as two hashes and its number of words.

    `turns` has `conv_id`, `turn`, `role` and `text`; other columns are not read. A null turn number
    comes first, a null role or text counts as empty, and equal turn numbers follow by role, then hash.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    words = F.regexp_count(text, F.lit(r"[^ \t-\r]+")).cast("long")
    rows = turns.select(F.col("conv_id").cast("long"), F.struct(
        "turn", role.alias("role"),
        F.struct(F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit("turn"), role, text).alias("two"), words.alias("words")).alias("turn_id"),
    ).alias("row"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row"))["turn_id"].cast(TURNS).alias("turns"))


class _Shard:
    """Sorted conversations of one shard, and the row ranges of the nodes of every depth."""

    def __init__(self, ids: np.ndarray, offsets: np.ndarray, cells: np.ndarray):
        self.ids, self.heads, self.lengths, self.cells = ids, offsets[:-1], np.diff(offsets), cells
        self.order = np.lexsort((ids, self.lengths > 0))
        self.levels = [(np.array([0]), np.array([len(ids)]))]
        self._walk()

    def _walk(self) -> None:
        group = np.zeros(len(self.ids), dtype=np.int64)  # the first row of the node that each row belongs to
        for left in range(0, int(self.lengths.max(initial=0)), COLUMNS):
            place = np.flatnonzero(self.lengths[self.order] > left)
            rows, group = self.order[place], group[place]
            width = min(COLUMNS, int(self.lengths[rows].max()) - left)
            at = np.arange(left, left + width)
            real = at < self.lengths[rows][:, None]
            matrix = np.full((2, width, len(rows)), np.iinfo(np.int64).min)
            matrix[:, real.T] = self.cells[:2, (self.heads[rows][:, None] + at).T[real.T]]
            keys = [self.ids[rows], self.lengths[rows] > left + width]
            keys += [column for pair in zip(matrix[1, ::-1], matrix[0, ::-1]) for column in pair]
            sort = np.lexsort((*keys, group))
            self.order[place], matrix, group, real = rows[sort], matrix[:, :, sort], group[sort], real[sort]
            change = np.concatenate([[True], group[1:] != group[:-1]])
            for column in range(width):
                change[1:] |= (matrix[:, column, 1:] != matrix[:, column, :-1]).any(axis=0)
                marks = np.flatnonzero(change)
                ends = place[np.append(marks[1:], len(rows)) - 1] + 1
                nodes = real[marks, column]
                self.levels.append((place[marks[nodes]], ends[nodes]))
            spread = np.zeros(len(self.ids), dtype=np.int64)
            spread[place] = place[marks][np.cumsum(change) - 1]
            group = spread

    def keys(self, row: int) -> list[bytes]:
        """A digest of every beginning of one conversation, from the empty one on."""
        at = self.heads[self.order[row]]
        found = hashlib.blake2b(digest_size=16)
        digests = [found.digest()]
        for cell in self.cells[:2, at : at + self.lengths[self.order[row]]].T:
            found.update(cell.tobytes())
            digests.append(found.digest())
        return digests

    def nodes(self, shard: int) -> Iterator[pa.RecordBatch]:
        """All nodes from the deepest up; those at an edge have a key and hold only what lies below them here."""
        ids, edge = np.append(self.ids[self.order], np.iinfo(np.int64).max), len(self.ids)
        first, last = self.keys(0), self.keys(edge - 1)
        below = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty((3, 0), dtype=np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            starts, ends = self.levels[depth]
            child_starts, child_ends, child_sums = below
            spans = np.searchsorted(child_starts, starts), np.searchsorted(child_starts, ends)
            totals = np.concatenate([np.zeros((3, 1), dtype=np.int64), np.cumsum(child_sums, axis=1)], axis=1)
            children, leaves, tokens = totals[:, spans[1]] - totals[:, spans[0]]
            inner = spans[0] < spans[1]
            own_ends = ends.copy()
            own_ends[inner] = child_starts[spans[0][inner]]
            members = ends - starts
            words = self.cells[2, self.heads[self.order[starts]] + depth - 1] if depth else np.zeros(1, dtype=np.int64)
            open_ = (starts == 0) | (ends == edge)
            leaves = leaves + (~inner & ~open_)
            tokens = tokens + np.where(open_, 0, (members - 1) * words)
            least = np.minimum.reduceat(ids, np.stack([starts, ends], axis=1).ravel())[::2]
            if depth:
                up = np.searchsorted(self.levels[depth - 1][0], starts, side="right") - 1
                up_starts, up_ends = (x[up] for x in self.levels[depth - 1])
                parent = np.minimum.reduceat(ids, np.stack([up_starts, up_ends], axis=1)[np.append(True, up[1:] != up[:-1])].ravel())[::2]
                parent = parent[np.cumsum(np.append(True, up[1:] != up[:-1])) - 1]
                up_keys = [first[depth - 1] if s == 0 else last[depth - 1] if e == edge else None for s, e in zip(up_starts, up_ends)]
            else:
                parent, up_keys = np.zeros(1, dtype=np.int64), [None]
            ended = [ids[s:e] for s, e in zip(starts, own_ends)]
            yield pa.RecordBatch.from_arrays([
                pa.array([first[depth] if s == 0 else last[depth] if e == edge else None for s, e in zip(starts, ends)], pa.binary()),
                pa.array(up_keys, pa.binary()), pa.array(np.full(len(starts), shard, dtype=np.int32)), pa.array(starts), pa.array(ends),
                pa.array(np.full(len(starts), depth)), pa.array(least),
                pa.array(parent, mask=np.array([k is not None or not depth for k in up_keys])),
                pa.array(members), pa.array(children), pa.array(leaves), pa.array(tokens), pa.array(words),
                pa.array([None if o else _digest(x) for o, x in zip(open_, ended)], pa.string()),
                pa.array([x if o else None for o, x in zip(open_, ended)], pa.list_(pa.int64())),
            ], names=[field.split()[0] for field in NODES.split(", ")])
            below = starts, ends, np.stack([(~open_).astype(np.int64), leaves, tokens])


def _text(ids: np.ndarray) -> bytes:
    return ",".join(map(str, ids.tolist())).encode()


def _digest(ids: np.ndarray) -> str:
    return hashlib.sha256(_text(ids)).hexdigest()


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [b for b in batches if len(b)]
    if not parts:
        return
    table = pa.Table.from_batches(parts).combine_chunks()
    turns = table["turns"].combine_chunks()
    cells = turns.flatten()
    offsets = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(turns).to_numpy())]).astype(np.int64)
    cells = np.stack([cells.field(i).to_numpy(zero_copy_only=False) for i in range(3)])
    yield from _Shard(table["conv_id"].to_numpy(), offsets, cells).nodes(TaskContext.get().partitionId())


def _joined_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest for each key over the ids of its rows, which come one after another in order."""
    key, found, some = None, None, False

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([found.hexdigest()])], names=["key", "ends_sha256"])

    for batch in batches:
        for now, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
            if now != key:
                if key is not None:
                    yield row()
                key, found, some = now, hashlib.sha256(), False
            if len(ids.values):
                found.update(b"," * some + _text(ids.values.to_numpy()))
                some = True
    if key is not None:
        yield row()


def _joined_edges(parts: DataFrame) -> DataFrame:
    """One row for each node that touches the edge of a shard, with its sums over all shards."""
    sums = parts.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.first("words").alias("words"),
        F.min(F.struct("shard", "first")).alias("first"), F.max(F.struct("shard", F.col("last").alias("first"))).alias("last"))
    children = sums.groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more"))
    nodes = sums.join(children, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    nodes = saved(nodes.select(
        "*", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("tokens")), "edge-nodes")
    # In page order a node's subtree lies between its first row and its last one.
    marks = saved(
        nodes.select("key", F.lit(0).alias("end"), "first.*", "depth", "leaf", "tokens").union(
            nodes.select("key", F.lit(1), "last.*", F.lit(-1).cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long"))), "edge-marks")
    before = running_totals(marks, ["shard", "first", "depth"], {"leaf": F.col("leaf"), "tokens": F.col("tokens")})
    sign = F.when(F.col("end") == 1, 1).otherwise(-1)
    under = before.groupBy("key").agg(*(F.sum(sign * F.col(f"{c}_before")).alias(f"{c}_under") for c in ("leaf", "tokens")))
    ends = parts.repartition("key").sortWithinPartitions("key", "shard").select("key", "ended").mapInArrow(
        _joined_ends, "key binary, ends_sha256 string")
    return saved(
        nodes.join(under, "key").join(ends, "key").select(
            "key", "parent_key", "depth", "conv_id", "n_convs", "n_children", (F.col("n_leaves") + F.col("leaf_under")).alias("n_leaves"),
            (F.col("saved_tokens") + F.col("tokens_under")).alias("saved_tokens"), "ends_sha256"), "edge-totals")


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row for each node of the prefix tree of `conversations` (`conv_id`, `turns` as from `turn_lists`).

    `conv_id` is the smallest member, `parent_conv_id` that of the parent (null for the root, which has
    depth 0 and every conversation). `n_convs` counts members, `n_children` children, `n_leaves` nodes
    without children in the subtree, and `saved_tokens` the words that need no second reading there.
    `ends_sha256` digests the ids of the members that end at the node, ascending and joined by commas.
    Null turns count as none. Conversations with equal turns are members of the same nodes; a `conv_id`
    should occur once. Other columns are not read, and without conversations there are no nodes.
    """
    rows = saved(conversations.select(F.col("conv_id").cast("long"), F.coalesce("turns", F.array().cast(TURNS)).alias("turns")), "turn-lists")
    size = rows.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    shards = rows.repartitionByRange(1 + size // SHARD, "turns", "conv_id")
    nodes = saved(shards.mapInArrow(_shard_nodes, NODES), "tree-nodes")
    edges = _joined_edges(nodes.where("key is not null"))
    result = ["depth", "conv_id", "parent_key", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    every = nodes.where("key is null").select(*result).union(edges.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*result))
    parents = edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("edge_parent"))
    return lookup_join(every, parents, ["parent_key"], known_rows=edges.count()).select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "edge_parent").alias("parent_conv_id"), *result[4:])
