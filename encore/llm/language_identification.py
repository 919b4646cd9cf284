"""The language of a text, from the runs of one to four bytes that it holds.

Two texts are as similar as the share of runs they have in common: the blended spectrum kernel on
presence, scaled by the number of runs in each. A few texts of every language are the landmarks of a
Nyström approximation, which turns a text into its similarities to them. Ridge regression on those
features learns each language against the rest. Because the kernel is an inner product, the landmarks
and the regression fold into one weight for each run and language, and a batch of texts is scored by a
single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import read

#: Bytes in the longest run.
LONGEST_RUN = 4
#: Runs are told apart by a hash of this many bits.
BITS = 16
#: Texts of each language that serve as landmarks, and that the regression learns from, about.
LANDMARKS, LEARNED = 60, 1500
#: The regression also learns from the beginnings of its texts, of so many bytes, as texts may be short.
BEGINNINGS = (25, 120)
RIDGE = 1e-3
#: Languages are told apart up to this similarity of the landmarks, as a share of the largest eigenvalue.
LEAST_EIGENVALUE = 1e-6
#: Texts, and bytes of text, that are held as one matrix.
TEXTS_TOGETHER, BYTES_TOGETHER = 256, 2_000_000
#: What a text without letters is said to be.
UNKNOWN = "und"

_LETTER = np.zeros(256, dtype=np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def presence(texts: pa.Array, most: int | None = None) -> Iterator[np.ndarray]:
    """For groups of lower-case texts, which runs each one holds; `most` reads only so many first bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BYTES_TOGETHER, side="right")) - 1)
        to = min(to, at + TEXTS_TOGETHER)
        sizes = np.diff(offsets[at : to + 1])
        held = np.zeros((to - at + 1, 1 << BITS), dtype=bool)  # the last row takes runs that cross two texts
        if most is not None:
            place = np.arange(offsets[at], offsets[to]) - np.repeat(offsets[at:to], sizes)
            _mark(held, data[offsets[at] : offsets[to]][place < most], np.minimum(sizes, most))
        elif to > at + 1:
            _mark(held, data[offsets[at] : offsets[to]], sizes)
        else:
            for first in range(int(offsets[at]), int(offsets[to]), BYTES_TOGETHER):  # one text can be of any size
                part = data[first : min(first + BYTES_TOGETHER + LONGEST_RUN - 1, int(offsets[to]))]
                _mark(held, part, np.array([len(part)]))
        yield held[:-1]
        at = to


def _mark(held: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> None:
    """Note the runs of texts that follow each other in `data`."""
    codes, ends = _LETTER[data], np.cumsum(sizes)
    rows = np.repeat(np.arange(len(sizes), dtype=np.uint32) << np.uint32(BITS), sizes)
    run = codes
    for length in range(1, min(LONGEST_RUN, len(codes)) + 1):
        rest = len(codes) - length + 1
        if length > 1:
            run = run[:rest] | codes[length - 1 :] << np.uint32(8 * (length - 1))
        slots = (run * np.uint32(0x9E3779B1) + np.uint32(length * 0x85EBCA6B & 0xFFFFFFFF)) >> np.uint32(32 - BITS)
        slots |= rows[:rest]
        for back in range(1, length):
            crossing = ends - back
            slots[crossing[(crossing >= 0) & (crossing < rest)]] = len(sizes) << BITS
        held.ravel()[slots] = True


def _scaled(held: np.ndarray) -> np.ndarray:
    """Rows of unit length."""
    return held.astype(np.float32) / np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def _about(counts: dict[str, int], wanted: int) -> Column:
    """Whether a row is one of about `wanted` rows of its language, by a hash of its text."""
    share = F.create_map(*[F.lit(x) for language, n in counts.items() for x in (language, min(1.0, wanted / n))])
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)


@dataclass
class LanguageModel:
    """The learned languages and a weight for each run and language."""

    languages: list[str]
    weights: np.ndarray

    def score(self, held: np.ndarray) -> np.ndarray:
        """For each text and language, about 1 if it is written in it and -1 if not."""
        found = held.astype(np.float32) @ np.concatenate([self.weights, np.ones((len(self.weights), 1), dtype=np.float32)], axis=1)
        return found[:, :-1] / np.sqrt(np.maximum(found[:, -1:], 1))

    def predict(self, docs: DataFrame) -> DataFrame:
        """`doc_id`, `lang_pred` and its `score` from 0 to 1 for every row of `docs`.

        A text that is null or has no letter is `und` with score 0, and so is every text if no language
        was learned. Whole texts are read. Only `doc_id` and `text` are.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            languages = np.array(model.value.languages)
            for batch in batches:
                at = 0
                for held in presence(batch.column(1)):
                    scores = model.value.score(held)
                    best = scores.argmax(axis=1)
                    sure = np.clip((1 + scores[np.arange(len(best)), best].astype(float)) / 2, 0, 1)
                    unread = ~batch.column(2).slice(at, len(held)).to_numpy(zero_copy_only=False)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(at, len(held)), pa.array(np.where(unread, UNKNOWN, languages[best]).tolist(), pa.string()),
                         pa.array(np.where(unread, 0.0, sure))], names=["doc_id", "lang_pred", "score"])
                    at += len(held)

        read_ = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
        rows = docs.select(F.col("doc_id").cast("long"), F.lower(F.col("text").cast("string")).alias("text"), read_.alias("letters"))
        if not self.languages:
            return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
        return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def learn_languages(docs: DataFrame, landmarks: int = LANDMARKS, learned: int = LEARNED) -> LanguageModel:
    """A model of the languages that `docs` (`doc_id`, `text`, `lang`) names.

    It is fitted on about `learned` texts of each language, and `landmarks` of them are landmarks; both are
    chosen by a hash, so every run over the same rows chooses the same. Rows without a text or a language
    teach nothing.
    """
    rows = docs.where("text is not null and lang is not null").select(
        F.col("doc_id").cast("long"), F.lower(F.col("text").cast("string")).alias("text"), F.col("lang").cast("string").alias("lang"))
    rows = rows.where(F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), dtype=np.float32))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held in presence(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in np.packbits(held, axis=1)], pa.binary())], names=["held"])

    chosen = rows.where(_about(counts, landmarks)).select("text").mapInArrow(packed, "held binary").distinct().orderBy("held").collect()
    marks = _scaled(np.unpackbits(np.frombuffer(b"".join(r["held"] for r in chosen), dtype=np.uint8)).reshape(len(chosen), -1).astype(bool))
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    used = values > LEAST_EIGENVALUE * values[-1]
    basis = vectors[:, used] / np.sqrt(values[used])
    shared = docs.sparkSession.sparkContext.broadcast((marks.T @ basis.astype(np.float32), languages))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, names = shared.value
        width = features.shape[1]
        total = np.zeros((width, width + len(names)))
        for batch in batches:
            truth = np.where(np.array(batch.column(1).to_pylist())[:, None] == np.array(names), 1.0, -1.0)
            for most in (None, *BEGINNINGS):
                at = 0
                for held in presence(batch.column(0), most):
                    x = (_scaled(held) @ features).astype(float)
                    total += x.T @ np.concatenate([x, truth[at : at + len(held)]], axis=1)
                    at += len(held)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    sums = rows.where(_about(counts, learned)).select("text", "lang").mapInArrow(equations, "total binary").toLocalIterator()
    total = sum(np.frombuffer(r["total"]).reshape(basis.shape[1], -1) for r in sums)
    square, right = total[:, : basis.shape[1]], total[:, basis.shape[1] :]
    solved = np.linalg.solve(square + RIDGE * np.trace(square) / len(square) * np.eye(len(square)), right)
    return LanguageModel(languages, (shared.value[0] @ solved).astype(np.float32))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The predicted language of every document at `location`; a third of them, `held_out`, teach nothing."""
    docs = read(spark, location, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = learn_languages(docs.where(~held_out)).predict(docs)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
