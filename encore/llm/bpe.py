"""Byte-pair encoding through a table of distinct words.

Texts are split into words in blocks of a bounded size. A block keeps its distinct words once and
its texts as places among them. The distinct words of all blocks meet in a table partitioned by
word, where each word is encoded once; the ids then return to the blocks and take the places of the
words. Decoding joins every id to its piece. A word's encoding never depends on its neighbours,
because the tokenizer drops white space and never merges across it.

Only places and distinct words are shuffled, both packed, so that less moves than the texts hold.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import read

TOKENIZER_FILE = "word_bpe_49k.json"
#: A block holds texts of this many bytes together, or one longer text.
BLOCK_BYTES = 16 << 20
#: A task's word table starts anew beyond this many distinct words, which bounds its memory.
TABLE_WORDS = 600_000

#: A row holds either the texts of a block (how many words each has, the places of these words, and
#: the part of the word table that each distinct word goes to) or its distinct words of one part.
BLOCKS = "block string, part int, doc_ids array<long>, lengths binary, places binary, parts binary, words binary"
ENCODED = "block string, part int, doc_ids array<long>, lengths binary, places binary, parts binary, sizes binary, ids binary"


def _arrow(layout: str) -> pa.Schema:
    """The Arrow schema of a row layout."""
    types = {"string": pa.string(), "int": pa.int32(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, types[kind]) for name, kind in map(str.split, layout.split(", "))])


def tokenizer_definition(path: str | None = None) -> str:
    """Text of the tokenizer file; by default the one in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def load_tokenizer(definition: str):
    """The tokenizer, without truncation and padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pack(values: np.ndarray) -> bytes:
    """Integers from 0 to 2**32 - 1, compressed byte by byte: all lowest bytes first."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    """The integers that `pack` was given."""
    n = int.from_bytes(data[:8], "little")
    if not n:
        return np.zeros(0, dtype=np.int64)
    planes = np.frombuffer(pa.decompress(data[8:], 4 * n, "zstd"), dtype=np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def split_words(texts: pa.Array) -> pa.Array:
    """Words of each text in A-Z lower case, as the tokenizer reads them; control tokens keep their case."""
    texts = texts.fill_null("")
    return pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts)))


def _bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in order, in tables of about BLOCK_BYTES of text."""
    held, size = [], 0
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = (np.flatnonzero(np.diff(ends // BLOCK_BYTES)) + 1).tolist()
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            part = batch.slice(start, end - start)
            if held and size + part.nbytes > BLOCK_BYTES:
                yield pa.Table.from_batches(held)
                held, size = [], 0
            held.append(part)
            size += part.nbytes
    if held:
        yield pa.Table.from_batches(held)


def _split_blocks(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, table in enumerate(_bounded(batches)):
            words = split_words(table.column(1).combine_chunks())
            coded = words.flatten().dictionary_encode()
            found = coded.indices.to_numpy()
            # frequent words come first: their places are small numbers, which pack well
            order = np.argsort(-np.bincount(found, minlength=len(coded.dictionary)), kind="stable")
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            distinct = coded.dictionary.take(pa.array(order)).cast(pa.binary()).to_numpy(zero_copy_only=False)
            part = (pd.util.hash_array(distinct, categorize=False) % parts).astype(np.int64) if len(distinct) else order
            places = pack(rank[found])
            # the checksum keeps blocks apart that a repeated task made of rows in another order
            block = f"{task}-{number}-{zlib.crc32(places)}"
            rows = [{
                "block": block, "part": zlib.crc32(block.encode()) % parts, "doc_ids": table.column(0).to_pylist(),
                "lengths": pack(pc.list_value_length(words).to_numpy()), "places": places, "parts": pack(part),
            }]
            by_part = np.argsort(part, kind="stable")
            starts = np.flatnonzero(np.diff(part[by_part], prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(by_part)]):
                here = by_part[start:end]
                text = b" ".join(distinct[here])
                rows.append({"block": block, "part": int(part[here[0]]),
                             "words": len(text).to_bytes(8, "little") + pa.compress(text, "zstd", asbytes=True)})
            yield pa.RecordBatch.from_pylist(rows, schema=_arrow(BLOCKS))
    return run


def _encode_words(definition) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, table = load_tokenizer(definition.value), {}
        for batch in batches:
            sizes, ids = [], []
            for packed in batch.column("words"):
                data = packed.as_py()
                if data is None:
                    sizes.append(None)
                    ids.append(None)
                    continue
                words = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True).split(b" ")
                new = [w for w in words if w not in table]
                if len(table) + len(new) > TABLE_WORDS:
                    table, new = {}, words
                for word, found in zip(new, tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)):
                    table[word] = np.array(found.ids, dtype="<u4").tobytes()
                encoded = [table[w] for w in words]
                sizes.append(pack(np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4))
                ids.append(pack(np.frombuffer(b"".join(encoded), dtype="<u4")))
            kept = [batch.column(c) for c in ("block", "part", "doc_ids", "lengths", "places", "parts")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sizes, pa.binary()), pa.array(ids, pa.binary())], schema=_arrow(ENCODED))
    return run


def _ids_of_texts(block: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Documents of a block, where the ids of each text end, and the ids of all its texts in order."""
    block = block.sort_by("part")
    texts = block.filter(pc.is_valid(block["places"])).to_pylist()
    if len(texts) != 1:
        raise ValueError("a block of texts came back incomplete; its input gave other rows when read again")
    lengths, places, parts = (unpack(texts[0][c]) for c in ("lengths", "places", "parts"))
    words = block.filter(pc.is_valid(block["ids"]))
    none = np.zeros(0, dtype=np.int64)
    sizes = np.concatenate([none, *map(unpack, words["sizes"].to_pylist())])
    ids = np.concatenate([none, *map(unpack, words["ids"].to_pylist())])
    if len(sizes) != len(parts):
        raise ValueError("a block of texts lacks words; its input gave other rows when read again")
    slot = np.empty(len(parts), dtype=np.int64)
    slot[np.argsort(parts, kind="stable")] = np.arange(len(parts))
    at = slot[places]
    by_word = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]), ids.astype(np.int32))
    ends = np.concatenate([[0], np.cumsum(sizes[at])])[np.cumsum(lengths)]
    return pa.array(texts[0]["doc_ids"], pa.int64()), ends, by_word.take(pa.array(at)).flatten().to_numpy()


def _encoded(docs: DataFrame, definition, finish: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply `finish` to every block of texts together with the ids of its words."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_split_blocks(parts), BLOCKS)
    encoded = blocks.repartitionById(parts, "part").mapInArrow(_encode_words(definition), ENCODED)
    return encoded.groupBy("block").applyInArrow(finish, schema)


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """`doc_id` and `ids`, the token ids of each whole text in order.

    Null, empty and blank texts have no ids. Repeated rows stay, and other columns are left out.
    `docs` should be a written table, which gives the same rows when a lost task reads it again.
    """
    def finish(block: pa.Table) -> pa.Table:
        doc_ids, ends, ids = _ids_of_texts(block)
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        return pa.table({"doc_id": doc_ids, "ids": pa.ListArray.from_arrays(offsets, ids)})

    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(path))
    return _encoded(docs, definition, finish, "doc_id long, ids array<int>")


@lru_cache(maxsize=1)
def _id_tables(definition: str) -> tuple[pa.Array, pa.Array]:
    """By id: the id as decimal text, and its piece, both followed by a space."""
    pieces = {i: piece for piece, i in load_tokenizer(definition).get_vocab(True).items()}
    every = range(max(pieces) + 1)
    return pa.array([f"{i} " for i in every], pa.large_string()), pa.array([f"{pieces.get(i, '')} " for i in every], pa.large_string())


def _joined(table: pa.Array, ids: np.ndarray, ends: np.ndarray) -> Iterator[memoryview]:
    """For every text, the entries of its ids, one after another, without the last space."""
    found = table.take(pa.array(ids))
    _, offsets, data = found.buffers()
    limits = np.frombuffer(offsets, dtype=np.int64)[: len(ids) + 1][np.concatenate([[0], ends])].tolist() if len(ids) else [0] * (len(ends) + 1)
    text = memoryview(data or b"")
    return (text[start:max(start, end - 1)] for start, end in zip(limits, limits[1:]))


def digest(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Token count, and SHA-256 of the ids and of the text decoded from them, for every document.

    Null, empty and blank texts have 0 tokens and the digests of the empty string. Repeated rows
    stay, and other columns are left out. `docs` should be a written table, as for `encode`.
    """
    def finish(block: pa.Table) -> pa.Table:
        doc_ids, ends, ids = _ids_of_texts(block)
        shas = ([hashlib.sha256(text).hexdigest() for text in _joined(table, ids, ends)] for table in _id_tables(definition.value))
        return pa.table([doc_ids, pa.array(np.diff(ends, prepend=0)), *map(pa.array, shas, [pa.string()] * 2)],
                        names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(path))
    return _encoded(docs, definition, finish, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests(spark: SparkSession, location: str) -> DataFrame:
    """Encode and decode every document at `location`."""
    return digest(read(spark, location, "documents"))
