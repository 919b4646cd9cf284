"""Passages that repeat across documents, found by content-defined chunks and removed.

A gear hash rolls over the words of a text, and a chunk ends where it is smallest among its
neighbours. Boundaries therefore follow the content: text inserted before a passage moves its
chunks but does not change them. Runs of consecutive chunks that reach the least length of a passage
are compared by digest. A run that a document with a smaller `doc_id` holds too, word for word, is
cut out, so the first document keeps the passage. Single chunks are never compared: they are a few
words long, and a large corpus knows most phrases of that length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import read, saved
from encore.llm.words import Words, mix, scan

#: A boundary has the smallest hash among this many words on either side.
REACH = 2
#: Longer chunks, as in a word repeated over and over, are divided every so many words.
LONGEST = 16
#: A passage has at least this many words in whole chunks. Passages of 50 words keep more than this
#: after the loss of an unfinished chunk at either end.
LEAST_WORDS = 20
#: An odd number; a passage's digest sums its word hashes times the powers of it.
BASE = 0x9E3779B97F4A7C15


def chunk_starts(words: Words) -> np.ndarray:
    """First word of every chunk; each text starts a new one."""
    n = len(words.hash)
    gear = words.hash >> np.uint64(32)
    gear[1:] += words.hash[:-1] >> np.uint64(31) << np.uint64(1)  # shifted by one per word
    gear = mix(gear)
    ends = np.ones(n, dtype=bool)
    for step in range(1, REACH + 1):
        ends[step:] &= gear[step:] < gear[:-step]
        ends[:-step] &= gear[:-step] <= gear[step:]
    starts = np.zeros(n + 1, dtype=bool)
    starts[1:] = ends
    starts[words.first] = True
    starts = np.flatnonzero(starts[:n])
    place = np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n)))
    return np.flatnonzero(place % LONGEST == 0)


def passages(words: Words, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and digest of the shortest runs of whole chunks with at least `least` words.

    One run begins at each chunk and one ends at each, as far as its text allows. Together the runs
    inside a longer passage cover it from its first chunk to its last.
    """
    starts, n = chunk_starts(words), len(words.hash)
    if not len(starts):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    ends = np.append(starts[1:], n)
    text = np.searchsorted(words.first, starts, side="right") - 1
    onward = ends[np.minimum(np.searchsorted(ends, starts + least), len(ends) - 1)]
    back = np.maximum(np.searchsorted(starts, ends - least, side="right") - 1, 0)
    begins = starts + least <= words.first[text + 1]
    closes = (ends - least >= words.first[text]) & (onward[back] != ends)
    first, end = np.concatenate([starts[begins], starts[back][closes]]), np.concatenate([onward[begins], ends[closes]])
    power, inverse = (np.cumprod(np.full(n, x, dtype=np.uint64), dtype=np.uint64) for x in (BASE, pow(BASE, -1, 1 << 64)))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words.hash) * power, dtype=np.uint64)])
    return first, end, mix((sums[end] - sums[first]) * inverse[first]).view(np.int64)


def _covered(n: int, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of `n` words lie in any of the runs."""
    return np.cumsum(np.bincount(first, minlength=n + 1) - np.bincount(end, minlength=n + 1))[:n] > 0


def _without(text: bytes, words: Words, gone: np.ndarray) -> str:
    """The text of `words` less the marked words and the white space that follows them."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    kept, at = [], 0
    for start, end in zip(edges[::2], edges[1::2]):
        kept.append(text[at : words.starts[start]])
        at = int(words.starts[end]) if end < len(words.starts) else len(text)
    return b"".join([*kept, text[at:]]).decode().strip() if len(edges) else text.decode()


def remove_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """`docs` with repeated passages cut out of `text`, and `removed_words`, for every row.

    Texts without repeats come back unchanged, a null text as null. A text that is one repeat
    becomes empty. Rows of equal `doc_id` never count as repeats of each other, and rows with a null
    `doc_id` stay as they are. Other columns pass through; an older `removed_words` is replaced.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, words in scan(batch.column(1), lower=False):
                first, _, digests = passages(words, least_words)
                owner = np.searchsorted(words.first, first, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests), batch.column(0).slice(at, to - at).take(pa.array(owner))],
                    names=["digest", "doc_id"])

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = texts.mapInArrow(runs, "digest long, doc_id long")
    firsts = found.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    known = saved(
        found.join(firsts, "digest").where("doc_id > first_id").groupBy(F.col("doc_id").alias("__copy"))
        .agg(F.collect_set("digest").alias("__known")), "known-runs")
    rest = [c for c in docs.columns if c not in ("removed_words", "text")]
    rows = docs.select(*rest, F.col("text").cast("string")).join(
        known.hint("merge"), F.col("doc_id").cast("long") == F.col("__copy"), "left").drop("__copy")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, known = batch.column("text").to_pylist(), batch.column("__known")
            removed = [0] * len(texts)
            for i in np.flatnonzero(known.is_valid().to_numpy(zero_copy_only=False)).tolist():
                words = next(scan(pa.array([texts[i]], pa.string()), lower=False))[2]
                first, end, digests = passages(words, least_words)
                seen = np.isin(digests, known[i].values.to_numpy())
                gone = _covered(len(words.hash), first[seen], end[seen])
                removed[i] = int(gone.sum())
                if removed[i]:
                    texts[i] = _without(texts[i].encode(), words, gone)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
                names=[*rest, "text", "removed_words"])

    fields = [docs.schema[c] for c in rest]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), "text string, removed_words long"])
    return rows.mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """`doc_id`, remaining `text` and `removed_words` of every document at `location`."""
    return remove_repeats(read(spark, location, "documents").select("doc_id", "text"))
