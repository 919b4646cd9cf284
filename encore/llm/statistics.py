"""Document statistics that quality rules and the quality classifier build on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.words import Words, byte_codes, mix, run_hashes, scan, windows

#: Words in the window whose repetition inside one text counts.
REPEAT_WINDOW = 8

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct", "n_lines",
    "n_upper", "n_letters", "n_digits", "n_stops", "n_exclaims", "n_pipes",
)


def _among(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


_UPPER = _among("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _UPPER | _among("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 0xC0)
_POINT = (np.arange(256) & 0xC0) != 0x80
_POINT[list(b" \t\n\v\f\r")] = False
_TABLES = {
    "word_chars": _POINT, "n_symbols": _among("#*$%&|<>"), "n_upper": _UPPER, "n_letters": _LETTER,
    "n_digits": _among("0123456789"), "n_stops": _among(".,;:"), "n_exclaims": _among("!?"), "n_pipes": _among("|"),
}


def _again(owner: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key of an owner: is it repeated there, and is it a later copy of an earlier one."""
    own = mix(keys ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    repeated, later = np.zeros(len(own), dtype=bool), np.zeros(len(own), dtype=bool)
    later[order[1:]] = same
    repeated[order[1:]] |= same
    repeated[order[:-1]] |= same
    return repeated, later


def _measure(words: Words) -> dict[str, np.ndarray]:
    texts = len(words.offsets) - 1
    out = {name: words.count(table) for name, table in _TABLES.items()}
    owner = words.owner()
    out["n_words"] = np.diff(words.first)
    out["n_distinct"] = out["n_words"] - np.bincount(owner[_again(owner, words.hash)[1]], minlength=texts)

    starts, ends = words.lines()
    solid = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    line_owner = np.searchsorted(words.offsets, starts, side="right") - 1
    closed = words.data[ends - 1] == 10  # the newline is no part of the line
    filled = (ends - starts - closed) > 0
    codes = byte_codes(words.data[words.data != 10])
    keys = np.zeros(len(starts), dtype=np.uint64)
    keys[filled] = run_hashes(codes, (ends - starts - closed)[filled])
    out["n_lines"] = np.bincount(line_owner[solid], minlength=texts)
    out["n_dup_lines"] = np.bincount(line_owner[solid][_again(line_owner[solid], keys[solid])[1]], minlength=texts)

    marks = np.zeros(len(words.hash) + 1, dtype=np.int64)
    if len(words.hash) >= REPEAT_WINDOW:
        keys, window_owner, at = windows(words, REPEAT_WINDOW)
        at = at[_again(window_owner, keys)[0]]
        marks += np.bincount(at, minlength=len(marks))
        marks -= np.bincount(at + REPEAT_WINDOW, minlength=len(marks))
    covered = np.concatenate([[0], np.cumsum(np.cumsum(marks)[:-1] > 0)])
    out["n_repeat_words"] = np.diff(covered[words.first])
    return out


def document_statistics(docs: DataFrame) -> DataFrame:
    """`doc_id` and the counts in `COUNTS` for every row of `docs`, over its whole `text`.

    A null or empty text counts 0 everywhere; repeated rows are each counted. Other columns of
    `docs` are not read.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, words in scan(batch.column(1), lower=False):
                found = _measure(words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, to - at), *(pa.array(found[c].astype(np.int64)) for c in COUNTS)],
                    names=["doc_id", *COUNTS],
                )

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(measure, schema)


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def shares() -> dict[str, Column]:
    """Size-free measures of a document as Spark expressions over the counts."""
    return {
        "symbols_per_char": _share("n_symbols", "word_chars"),
        "capitals_per_letter": _share("n_upper", "n_letters"),
        "repeated_words": _share("n_repeat_words", "n_words"),
        "distinct_words": _share("n_distinct", "n_words"),
        "repeated_lines": _share("n_dup_lines", "n_lines"),
        "chars_per_word": _share("word_chars", "n_words"),
        "stops_per_word": _share("n_stops", "n_words"),
        "exclaims_per_word": _share("n_exclaims", "n_words"),
        "pipes_per_word": _share("n_pipes", "n_words"),
        "digits_per_char": _share("n_digits", "word_chars"),
    }
