"""Log-likelihood of documents under a unigram model and a gated recurrent model.

Word counts come from every training document. The most frequent words make up the recurrent
model's vocabulary; any other word is predicted as unknown and then by its frequency among the
unknown ones, so the model gives every text a probability. The recurrent weights are trained on
every training document, where it lies: each task trains on its share, and Spark averages the
weights between rounds. Counts of common words travel to the tasks in one table of bounded size;
counts of all other words are joined by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import recurrent
from encore.llm.tables import read, saved
from encore.llm.words import scan

#: Words whose counts every task holds, 16 bytes each.
COMMON_WORDS = 1 << 18
#: Hash bits that a word is first looked up by.
PLACE_BITS = 21
#: The training documents are dealt to this many rounds; weights are averaged after each.
ROUNDS = 2
#: Tokens that a task scores together.
TOKENS_TOGETHER = 4_000_000


@dataclass(frozen=True)
class Vocabulary:
    """Counts of common words by sorted hash, their entries in the model, and corpus totals."""

    hashes: np.ndarray
    counts: np.ndarray
    entries: np.ndarray
    tokens: int
    distinct: int
    texts: int

    @property
    def model_words(self) -> np.ndarray:
        return self.entries >= recurrent.FIRST_WORD

    @property
    def unknown(self) -> tuple[int, int]:
        """Occurrences and number of the words that the model does not name."""
        known = self.model_words
        return self.tokens - self.texts - int(self.counts[known].sum()), self.distinct - 1 - int(known.sum())

    def entry_counts(self) -> np.ndarray:
        out = np.zeros(recurrent.CLASSES * recurrent.CLASS_SIZE)
        out[self.entries[self.model_words]] = self.counts[self.model_words]
        out[[recurrent.END, recurrent.UNKNOWN]] = self.texts, self.unknown[0]
        return out

    def places(self) -> list[np.ndarray]:
        """Tables from some bits of a hash to a place in `hashes`; what collides is in the next one."""
        out, left = [], np.arange(len(self.hashes))
        while len(left):
            table = np.full(1 << PLACE_BITS, len(self.hashes), dtype=np.int32)
            bits = _bits(self.hashes[left], len(out))
            table[bits] = left
            out.append(table)
            left = left[table[bits] != left]
        return out


def _bits(hashes: np.ndarray, level: int) -> np.ndarray:
    return (hashes * np.uint64(2 * level + 1)) >> np.uint64(64 - PLACE_BITS)


class Finder:
    """Looks up many words at once; a word that is not common gets the place after the last."""

    def __init__(self, words: Vocabulary):
        self.hashes = np.append(words.hashes, np.uint64(0))
        self.tables = words.places()
        self.none = len(words.hashes)
        self.entries = np.append(words.entries, recurrent.UNKNOWN)
        self.logs = np.append(np.log10(words.counts + 0.5), 0.0)
        self.unknown_logs = np.where(self.entries == recurrent.UNKNOWN, self.logs, 0.0)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        place = np.full(len(hashes), self.none, dtype=np.int32)
        left = np.arange(len(hashes))
        for level, table in enumerate(self.tables):
            wanted = hashes[left]
            at = table[_bits(wanted, level)]
            found = (self.hashes[at] == wanted) & (at < self.none)
            place[left[found]] = at[found]
            left = left[~found]
        return place


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[first])


def held_out() -> Column:
    """Documents that nothing is learned from: one of five by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))


def count_words(texts: DataFrame) -> DataFrame:
    """`word`, a 64-bit hash, and `count` over the only column of `texts`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> pa.RecordBatch:
            words, place = np.unique(np.concatenate([w for w, _ in waiting]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([c for _, c in waiting]))
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts.astype(np.int64))], names=["word", "count"])

        for batch in batches:
            for _, _, words in scan(batch.column(0)):
                waiting.append(np.unique(words.hash, return_counts=True))
                if sum(len(w) for w, _ in waiting) > TOKENS_TOGETHER:
                    yield merged()
        if waiting:
            yield merged()

    return texts.mapInArrow(run, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def vocabulary(counts: DataFrame, texts: int, most: int = COMMON_WORDS) -> Vocabulary:
    """The most frequent words, down to the lowest count for which they stay below `most`."""
    level = F.floor(F.log2("count") * 8)
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.sum("count").alias("tokens")).collect()
    words, least = 0, None
    for row in sorted(levels, key=lambda r: -r["level"]):
        words += row["words"]
        if words > most:
            break
        least = row["level"]
    common = counts.where(level >= (1 << 20 if least is None else least)).toArrow()
    hashes, found = common["word"].to_numpy().view(np.uint64), common["count"].to_numpy()
    order = np.lexsort((hashes, -found))
    entries = np.full(len(hashes), recurrent.UNKNOWN)
    named = order[: recurrent.CLASSES * recurrent.CLASS_SIZE - recurrent.FIRST_WORD]
    entries[named] = np.arange(len(named)) + recurrent.FIRST_WORD
    order = np.argsort(hashes)
    return Vocabulary(
        hashes[order], found[order], entries[order], sum(r["tokens"] for r in levels) + texts,
        sum(r["words"] for r in levels) + (texts > 0), texts)


def _tokens(words, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Model entries with an end after each text, and where each text begins."""
    return np.insert(entries, words.first[1:], recurrent.END), words.first + np.arange(len(words.first))


def _joined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    tokens = np.concatenate([t for t, _ in parts])
    shifts = np.concatenate([[0], np.cumsum([len(t) for t, _ in parts])])
    return tokens, np.concatenate([*(f[:-1] + s for (_, f), s in zip(parts, shifts)), shifts[-1:]])


def fit_weights(docs: DataFrame, words: Vocabulary, rounds: int = ROUNDS) -> recurrent.Weights:
    """Train once on every text of `docs` (doc_id, text), averaging all tasks' weights after each round."""
    spark = docs.sparkSession.sparkContext
    weights = recurrent.initial(words.entry_counts())
    table = spark.broadcast(words)
    place = F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1 << 30)) / (1 << 30)
    for step in range(rounds):
        start = spark.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            now, seen, waiting, words = start.value, 0, [], Finder(table.value)
            for batch in batches:
                for _, _, found in scan(batch.column(0)):
                    waiting.append(_tokens(found, words.entries[words.find(found.hash)]))
                    if sum(len(t) for t, _ in waiting) > TOKENS_TOGETHER:
                        now, seen, waiting = recurrent.train(now, *_joined(waiting)), seen + sum(len(t) for t, _ in waiting), []
            if waiting:
                now, seen = recurrent.train(now, *_joined(waiting)), seen + sum(len(t) for t, _ in waiting)
            if seen:
                flat = np.concatenate([now[name].ravel() for name in sorted(now)])
                yield pa.RecordBatch.from_arrays([pa.array([float(seen)]), pa.array([flat.tobytes()], pa.binary())], names=["seen", "weights"])

        trained = docs.where(F.floor(place * rounds) == step).select("text").mapInArrow(run, "seen double, weights binary").rdd.map(
            lambda row: (row["seen"], row["seen"] * np.frombuffer(row["weights"], dtype=np.float32).astype(float)))
        seen, total = trained.treeAggregate((0.0, 0.0), _add, _add)
        if seen:
            flat, at = (total / seen).astype(np.float32), 0
            for name in sorted(weights):
                size = weights[name].size
                weights[name] = flat[at : at + size].reshape(weights[name].shape)
                at += size
    return weights


def _add(a, b):
    return a[0] + b[0], a[1] + b[1]


def score_texts(docs: DataFrame) -> DataFrame:
    """Both models' log10 probability of every whole text, and the counts behind them.

    Null and empty texts consist of an end only. A word that no training document has counts as
    one more word of count 0. With nothing to learn from, every word has that count. Rows of
    equal `doc_id` are scored one by one, and rows with a null `doc_id` are training documents.
    Other columns of `docs` are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), held_out().alias("held_out"))
    training = docs.where(~F.col("held_out"))
    counts = saved(count_words(training.select("text")), "word-counts")
    words = vocabulary(counts, training.count())
    weights = fit_weights(training.select("doc_id", "text"), words)
    shared = docs.sparkSession.sparkContext.broadcast((words, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, weights = Finder(shared.value[0]), shared.value[1]
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        rows: list[pa.Table] = []

        def scored() -> pa.RecordBatch:
            logs = recurrent.log_probabilities(weights, *_joined(waiting))
            table = pa.concat_tables(rows).append_column("recurrent", pa.array(logs)).combine_chunks()
            waiting.clear()
            rows.clear()
            return table.to_batches()[0]

        for batch in batches:
            for at, to, found in scan(batch.column(1)):
                place, texts = finder.find(found.hash), to - at
                entries = finder.entries[place]
                waiting.append(_tokens(found, entries))
                rare = np.flatnonzero(place == finder.none)
                edges = np.searchsorted(rare, found.first).astype(np.int32)
                rows.append(pa.table({
                    "doc_id": batch.column(0).slice(at, texts), "held_out": batch.column(2).slice(at, texts),
                    "n_words": np.diff(found.first), "n_common": np.diff(found.first) - np.diff(edges),
                    "n_unknown": _sums(entries == recurrent.UNKNOWN, found.first),
                    "common_logs": _sums(finder.logs[place], found.first),
                    "unknown_logs": _sums(finder.unknown_logs[place], found.first),
                    "rare": pa.ListArray.from_arrays(pa.array(edges), pa.array(found.hash[rare].view(np.int64))),
                }))
                if sum(len(t) for t, _ in waiting) > TOKENS_TOGETHER:
                    yield scored()
        if waiting:
            yield scored()

    partial = saved(docs.select("doc_id", "text", "held_out").mapInArrow(
        run, "doc_id long, held_out boolean, n_words long, n_common long, n_unknown long, common_logs double, "
             "unknown_logs double, rare array<long>, recurrent double").withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = (
        partial.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("rare_logs"), F.count("count").alias("n_rare"))
    )
    unseen, unseen_words = words.unknown
    size = np.log10(max(words.tokens + 0.5 * (words.distinct + 1), 0.5))
    unknown_size = np.log10(max(unseen + 0.5 * (unseen_words + 1), 0.5))
    tokens, end = F.col("n_words") + 1, float(np.log10(words.texts + 0.5))
    rare_logs, n_rare = F.coalesce("rare_logs", F.lit(0.0)), F.coalesce("n_rare", F.lit(0))
    return partial.join(rare, "row", "left").select(
        "doc_id", "held_out", tokens.alias("n_tokens"),
        (F.col("n_common") + n_rare + int(words.texts > 0)).alias("n_known"), F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("common_logs") + rare_logs + end - tokens * float(size)).alias("base_score"),
        (F.col("recurrent") + F.col("unknown_logs") + rare_logs - F.col("n_unknown") * float(unknown_size)).alias("score"),
    )


def text_likelihoods(spark: SparkSession, location: str) -> DataFrame:
    """Log-likelihood of every document at `location`."""
    return score_texts(read(spark, location, "documents"))
