"""Phrases of two to four words that stand together more often than their parts do.

The words of each language form a weighted de Bruijn graph: a node is a run of three words, and every
run of four is an edge between two overlapping nodes. Only edges are counted in the texts. A piece of
text that ends sooner gives edges to an end mark, so the flow out of a node, edges to the end mark
included, is the number of its occurrences, and shorter runs add up in the same way. Frequent edges
that follow each other without a branch are compacted into paths, which tell a phrase from a
part of a longer fixed passage.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.components import components
from encore.llm.tables import read, saved
from encore.llm.words import Words, mix, scan

#: Words of an edge, and so of the longest phrase.
LONGEST = 4
#: Phrases are counted from this many occurrences on.
LEAST = 30
#: A phrase is dropped if a longer one that holds it has this many percent of its occurrences.
INSIDE_PERCENT = 80
#: Phrases that the report lists for each language.
LISTED = 2000
#: One task sums the edges of about this many bytes of text at a time.
PART_BYTES = 8_000_000
#: Edges that a task which reads texts holds at most, over all languages, before it sums some.
EDGES_TOGETHER = 500_000
#: Bytes of text whose words are found at once; the work needs some fifty times as many.
SCANNED_TOGETHER = 500_000

_ENDS = list(b".,;:!?\n\x0b\x0c\r")
_BREAK = np.zeros(256, dtype=bool)
_BREAK[_ENDS] = True
_BLANK = np.arange(256, dtype=np.uint8)
_BLANK[_ENDS] = 32
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _pieces(texts: pa.Array) -> Iterator[tuple[Words, np.ndarray]]:
    """The words of the texts, split at punctuation and line ends too, and a number for the piece of each."""
    for _, _, whole in scan(texts, scan_bytes=SCANNED_TOGETHER):
        words = Words(_BLANK[whole.data], whole.offsets)
        yield words, np.cumsum(_BREAK[whole.data])[words.starts] + words.owner()


def _edges(hashes: np.ndarray, piece: np.ndarray) -> np.ndarray:
    """One edge for every word: its hash and those of the next three, 0 beyond the end of the piece."""
    edges = np.zeros((LONGEST, len(hashes)), dtype=np.uint64)
    for step in range(min(LONGEST, len(hashes))):
        rest = len(hashes) - step
        edges[step, :rest] = np.where(piece[step:] == piece[:rest], np.maximum(hashes[step:], 1), 0)
    return edges


def _packed(language: str, edges: np.ndarray, parts: int) -> pa.RecordBatch:
    """Equal edges summed, and one row for each part that the first two words deal them to."""
    pair = mix(edges[0] * np.uint64(0x9E3779B97F4A7C15) + edges[1])
    low = np.uint64(32)
    order = np.argsort(pair >> low << low | mix(mix(pair + edges[2]) + edges[3]) >> low)
    edges, part = edges[:, order], ((pair[order] >> low) * np.uint64(parts) >> low).astype(np.int32)
    starts = np.flatnonzero(np.concatenate([[True], (edges[:, 1:] != edges[:, :-1]).any(axis=0)]))
    counts = np.diff(np.append(starts, edges.shape[1]))
    edges, part = edges[:, starts].view(np.int64), part[starts]
    first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
    offsets = pa.array(np.append(first, len(part)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (*edges, counts)]
    return pa.RecordBatch.from_arrays(
        [pa.array([language] * len(first)), pa.array(part[first]), *lists],
        names=["lang", "part", *(f"w{i}" for i in range(LONGEST)), "n"])


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        languages = batch.column(0)
        for language in languages.unique().to_pylist():
            yield language, batch.column(1).filter(pa.compute.equal(languages, language))


def summed_edges(batches: Iterator[pa.RecordBatch], parts: int, together: int) -> Iterator[pa.RecordBatch]:
    """The edges of `lang` and text, the largest language summed whenever all hold `together` edges."""
    waiting: dict[str, list[np.ndarray]] = {}
    sizes: Counter[str] = Counter()
    for language, texts in _by_language(batches):
        for words, piece in _pieces(texts):
            waiting.setdefault(language, []).append(_edges(words.hash, piece))
            sizes[language] += len(piece)
            if sizes.total() >= together:
                most = max(sizes, key=sizes.get)
                del sizes[most]
                yield _packed(most, np.concatenate(waiting.pop(most), axis=1), parts)
    for language in [language for language, size in sizes.items() if size]:
        yield _packed(language, np.concatenate(waiting.pop(language), axis=1), parts)


def frequent_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """`lang`, hashes `words` and count `n` of every run of 2 to 4 words that occurs `least` times.

    `docs` has `lang` and `text`. Edges that begin with the same two words meet in one part, which is
    why the flow out of every longer run is complete there.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, together = 1 + size // PART_BYTES, EDGES_TOGETHER

    def read_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return summed_edges(batches, parts, together)

    def flow(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        words = [table[f"w{i}"].combine_chunks().flatten().to_numpy() for i in range(LONGEST)]
        order = np.lexsort(words[::-1])
        words, counts = [w[order] for w in words], table["n"].combine_chunks().flatten().to_numpy()[order]
        change = np.zeros(len(order), dtype=bool)
        change[0] = True
        found, sums = [], []
        for length, column in enumerate(words, 1):
            change[1:] |= column[1:] != column[:-1]
            if length == 1:
                continue
            starts = np.flatnonzero(change)
            total = np.add.reduceat(counts, starts)
            kept = (total >= least) & (column[starts] != 0)
            found += np.stack([w[starts[kept]] for w in words[:length]], axis=1).tolist()
            sums += total[kept].tolist()
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(sums), pa.string()),
                         "words": pa.array(found, pa.list_(pa.int64())), "n": pa.array(sums, pa.int64())})

    lists = ", ".join(f"w{i} array<long>" for i in range(LONGEST))
    edges = docs.select("lang", "text").mapInArrow(read_edges, f"lang string, part int, {lists}, n array<long>")
    return edges.groupBy("lang", "part").applyInArrow(flow, "lang string, words array<long>, n long")


def word_flow(docs: DataFrame) -> DataFrame:
    """`lang`, `hash`, text `word` and number of occurrences `n` of every single word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, texts in _by_language(batches):
            for words, _ in _pieces(texts):
                hashes, at, counts = np.unique(words.hash, return_index=True, return_counts=True)
                if not len(at):
                    continue
                # Words and the gaps between them, in turn, make one string column without copying.
                edges = np.stack([words.starts, words.ends], axis=1).ravel().astype(np.int64)
                strings = pa.LargeStringArray.from_buffers(
                    len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(_LOWER[words.data]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(at)), pa.array(np.maximum(hashes, 1).view(np.int64)),
                     strings.take(pa.array(2 * at)).cast(pa.string()), pa.array(counts)],
                    names=["lang", "hash", "word", "n"])

    found = docs.select("lang", "text").mapInArrow(run, "lang string, hash long, word string, n long")
    return found.groupBy("lang", "hash", "word").agg(F.sum("n").alias("n"))


def passage_lengths(runs: DataFrame) -> DataFrame:
    """`lang`, `phrase` and `passage_words` of the longest phrases: the length of the unbranched path each lies on."""
    edges = runs.where(F.size("words") == LONGEST).select(
        F.concat_ws(" ", "lang", F.array_join("words", " ")).alias("edge"), "lang", F.array_join("words", " ").alias("phrase"),
        F.struct("lang", F.slice("words", 1, LONGEST - 1).alias("node")).alias("source"),
        F.struct("lang", F.slice("words", 2, LONGEST - 1).alias("node")).alias("target"))
    into = edges.groupBy(F.col("target").alias("node")).agg(F.min("edge").alias("a"), F.count("*").alias("ways_in")).where("ways_in = 1")
    out = edges.groupBy(F.col("source").alias("node")).agg(F.min("edge").alias("b"), F.count("*").alias("ways_out")).where("ways_out = 1")
    paths = components(into.join(out, "node").select("a", "b")).withColumnRenamed("node", "edge")
    sizes = paths.groupBy("component").agg((F.count("*") + LONGEST - 1).alias("passage_words"))
    placed = paths.join(sizes, "component").select("edge", "passage_words")
    return edges.join(placed, "edge", "left").select("lang", "phrase", F.coalesce("passage_words", F.lit(LONGEST)).alias("passage_words"))


def collocations(docs: DataFrame, least: int = LEAST, inside_percent: int = INSIDE_PERCENT) -> DataFrame:
    """Phrases with their counts and score, one row for each `lang` and `phrase`.

    `a` counts the phrase, `l` and `r` its two parts at the weakest cut, `n` all words of the language,
    and `score` is the whole part of 2,000,000 * a / (l + r). `passage_words` is longer than the phrase
    where a phrase of four words is always part of one longer passage, and null for shorter phrases.
    A null text has no words and a null language counts as `und`. Repeated rows count each time. Other
    columns of `docs` are not read; an empty table gives no phrases.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    every = saved(word_flow(docs), "word-flow")
    totals = every.groupBy("lang").agg(F.sum("n").alias("total"))
    known = every.where(F.col("n") >= least)
    runs = saved(frequent_runs(docs, least), "frequent-runs")
    spelled = (
        runs.select("lang", F.col("words").alias("run"), "n", F.posexplode("words").alias("place", "hash"))
        .join(known.select("lang", "hash", "word"), ["lang", "hash"]).groupBy("lang", "run", "n")
        .agg(F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias("words"))
        .select("lang", "words", "n")
    )
    spelled = saved(spelled, "spelled-runs")
    counts = spelled.union(known.select("lang", F.array("word"), "n"))

    length = F.size("words")
    cuts = spelled.select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
    for side, part in (("l", F.slice("words", F.lit(1), F.col("k"))), ("r", F.slice("words", F.col("k") + 1, length - F.col("k")))):
        cuts = cuts.withColumn("part", part).join(
            counts.select("lang", F.col("words").alias("part"), F.col("n").alias(side)), ["lang", "part"]).drop("part")
    score = F.expr("(2000000BD * cast(a as decimal(20, 0))) div cast(l + r as decimal(20, 0))")
    scored = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    parts = F.flatten(F.transform(F.sequence(F.lit(2), length - 1), lambda size: F.transform(
        F.sequence(F.lit(1), length - size + 1), lambda start: F.slice("words", start, size))))
    longer = spelled.where(length > 2).select("lang", F.explode(parts).alias("words"), F.col("n").alias("held"))
    longer = longer.groupBy("lang", "words").agg(F.max("held").alias("held"))
    kept = scored.join(longer, ["lang", "words"], "left").where(
        F.col("held").isNull() | (100 * F.col("held") < inside_percent * F.col("a")))
    return (
        kept.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.*")
        .join(passage_lengths(spelled), ["lang", "phrase"], "left").join(totals, "lang")
        .select("lang", "phrase", "a", "l", "r", F.col("total").alias("n"), "score", "passage_words")
    )


def best_phrases(phrases: DataFrame, listed: int = LISTED) -> DataFrame:
    """The first phrases of each language by score, then count, then text, with their `rank`."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= listed).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score", "passage_words")


def phrase_report(spark: SparkSession, location: str) -> DataFrame:
    """The best phrases of every language in the documents at `location`."""
    return best_phrases(collocations(read(spark, location, "documents")))
