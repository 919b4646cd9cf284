"""Operators over documents, against plain Python on small made-up texts."""

from __future__ import annotations

import dataclasses
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from encore.llm import bpe, language_model, mixture, near_duplicates, quality_classifier, quality_rules, recurrent, repeated_passages
from encore.llm.statistics import document_statistics

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rule string, copies string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[tuple[int, str | None]]:
    """Random words with copies, shared passages, junk, control marks, and texts that are null or blank."""
    rng = random.Random(3)
    names = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(900)]
    say = lambda n: [rng.choice(names) for _ in range(n)]
    texts: list[str | None] = [None, "", " \n\t ", "One", "one", "a b c", "x<|endoftext|>Y I'm", "und " * 900]
    passage = say(60)
    for _ in range(12):
        base = say(rng.randint(5, 300))
        texts += [" ".join(base), "\n".join(base).upper()]
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(names)
            texts.append(" ".join(copy))
    texts += [" ".join(say(80) + passage + say(80)) for _ in range(5)]
    texts += [" ".join(f"{w}$$$" for w in say(60)) for _ in range(30)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("en", None)[i % 2], f"src{i % 3}", None, "clash", "clash") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def labels(spark, texts):
    return spark.createDataFrame(
        [(i, None if i % 9 == 0 else int("$$$" not in (t or "")), 0) for i, t in texts], "doc_id long, quality int, toxic int")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {}
    for i, text in texts:
        words = WORD.findall(lower(text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                one, two = root[a], root[b]
                root = {k: min(one, two) if v in (one, two) else v for k, v in root.items()}
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_large_group_of_near_copies_equals_all_pairs(spark):
    # Made-up copies that drift away from the first one, so that its far members only link to each other.
    rng = random.Random(11)
    words, texts = [f"w{i}" for i in range(120)], []
    for i in range(700):
        own = words[:]
        for at in rng.sample(range(120), i % 3):
            own[at] = f"x{rng.randrange(3)}"
        texts.append(" ".join(own))
        if i % 40 == 39:
            words[rng.randrange(120)] = f"y{i}"
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r.doc_id: r.component_id for r in found.collect()}
    sets = [frozenset(tuple(t.split()[i : i + 5]) for i in range(116)) for t in texts]
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert len(set(root)) > 1 and found == dict(enumerate(root))


def test_corpus_keeps_one_of_copies_from_80_percent_on(spark):
    base = [f"w{i}" for i in range(94)]  # 90 shingles; each changed word replaces five
    change = lambda *at: " ".join("new" if i in at else w for i, w in enumerate(base))
    docs = spark.createDataFrame([(1, change()), (2, change(30, 60))], "doc_id long, text string")  # 80 of 100 in common
    apart = spark.createDataFrame([(1, change()), (2, change(20, 40, 60))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()] == [1]
    assert corpus_pipeline.keep_one_of_each_group(spark, apart, "").count() == 2


def test_statistics_equal_plain_counts(docs, texts):
    found = {r.doc_id: r for r in document_statistics(docs).collect()}
    for i, text in texts:
        words = WORD.findall(text or "")
        grams = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        covered = {k + j for k in range(len(words) - 7) if grams[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines, row.n_distinct) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)), len(set(words)))


def test_rules_reject_what_labels_mark(docs, labels):
    rows = quality_rules.apply_rules(docs, labels).join(labels, "doc_id").collect()
    assert all(r.kept == (r.quality == 1) for r in rows if not r.base_failed and r.quality is not None)
    assert all(r.base_failed and not r.kept for r in rows if r.n_words < 20)


def test_scores_separate_held_out_documents(docs, labels):
    rows = quality_classifier.score_quality(docs, labels).join(labels, "doc_id").collect()
    assert all(0 <= r.score <= 1 and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    tested = [r for r in rows if r.held_out and r.quality is not None]
    assert sum(r.predicted == r.quality for r in tested) >= 0.9 * len(tested)


def test_tokens_equal_the_library(docs, texts):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    found = {r.doc_id: tuple(r)[1:] for r in bpe.digest(docs).collect()}
    ids = {r.doc_id: r.ids for r in bpe.encode(docs).collect()}
    for i, text in texts:
        want = whole.encode(text or "", add_special_tokens=False).ids
        assert ids[i] == want
        assert found[i] == (len(want), sha(" ".join(map(str, want))), sha(whole.decode(want, skip_special_tokens=False)))


def test_encoding_keeps_every_row(spark):
    """Made-up rows: repeated, null and blank texts, a long one, control tokens, and a column named like an inner one."""
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    texts = ["Same  text ", "Same  text ", None, "", " \n\t", "x" * 3000 + " y" * 50_000, "A<|endoftext|>B <|ENDOFTEXT|>", "\u00a0caf\u00e9 CAFE\u0301"]
    rows = [(i // 2, t, "z") for i, t in enumerate(texts)] + [(None, "no id", "z")]
    out = bpe.encode(spark.createDataFrame(rows, "doc_id int, text string, block string")).collect()
    want = [(i, whole.encode(t or "", add_special_tokens=False).ids) for i, t, _ in rows]
    assert sorted(map(repr, map(tuple, out))) == sorted(map(repr, want))


def test_blocks_of_texts_are_bounded():
    texts = ["a" * (bpe.BLOCK_BYTES // 3)] * 7 + ["b" * (2 * bpe.BLOCK_BYTES)] + [None, "c"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    blocks = list(bpe._bounded([batch, batch]))
    assert [i for b in blocks for i in b["doc_id"].to_pylist()] == 2 * list(range(len(texts)))
    assert all(b.nbytes <= 1.5 * bpe.BLOCK_BYTES or max(len(t or "") for t in b["text"].to_pylist()) > bpe.BLOCK_BYTES for b in blocks)


def test_packed_integers_come_back():
    for values in ([], [0], [5, 0, 2**32 - 1, 256, 65_536]):
        assert bpe.unpack(bpe.pack(np.array(values, dtype=np.int64))).tolist() == values


def test_base_likelihood_equals_plain_sums(docs, texts):
    words = {i: WORD.findall(lower(t)) for i, t in texts}
    held = {i for i in words if zlib.crc32(str(i).encode()) % 5 == 1}
    counts = Counter(w for i in words if i not in held for w in [*words[i], None])
    total = sum(counts.values())
    size = math.log10(total + 0.5 * (len(counts) + 1))
    for row in language_model.score_texts(docs).collect():
        tokens = [*words[row.doc_id], None]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            row.doc_id in held, len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert row.base_score == pytest.approx(sum(math.log10(counts[w] + 0.5) - size for w in tokens))
        assert row.score < 0


def test_every_text_of_a_large_corpus_trains_the_weights(spark):
    texts = [(i, f"word{i} " * 200) for i in range(64)]  # made up: each word is in one text only
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    words = language_model.vocabulary(language_model.count_words(docs.select("text")), len(texts))
    words = dataclasses.replace(words, tokens=10**9)
    before, after = recurrent.initial(words.entry_counts()), language_model.fit_weights(docs, words)
    named = words.entries[words.model_words]
    assert len(named) == len(texts)
    assert (before["embed"][named] != after["embed"][named]).any(axis=1).all()


def test_long_texts_get_lanes_of_their_own(monkeypatch):
    rng = np.random.default_rng(4)
    lengths = np.array([30, 1, 0, 5000, 12, 900, 7] + [20] * 60)
    first = np.append(0, np.cumsum(lengths))
    tokens = rng.integers(0, recurrent.CLASSES * recurrent.CLASS_SIZE, first[-1])
    w = recurrent.initial(np.bincount(tokens, minlength=recurrent.CLASSES * recurrent.CLASS_SIZE))
    alone = [recurrent.log_probabilities(w, tokens[a:b], np.array([0, b - a]))[0] for a, b in zip(first, first[1:])]
    held, reader = [], recurrent.Reader
    monkeypatch.setattr(recurrent, "Reader", lambda *args: held.append(reader(*args)) or held[-1])
    monkeypatch.setattr(recurrent, "CELLS", 100)
    assert np.allclose(recurrent.log_probabilities(w, tokens, first), alone, rtol=1e-4)
    assert len(held) > 1 and sum(r.tokens.size for r in held) <= 4 * len(tokens)


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    w = {k: v.astype(float) + rng.normal(0, 0.1, v.shape) for k, v in recurrent.initial(rng.integers(1, 50, 4096)).items()}
    before, tokens = rng.integers(0, 4096, (2, 5, 3))
    window = before, tokens, rng.random((5, 3)) < 0.3, np.ones((5, 3), bool), rng.normal(0, 0.3, (3, recurrent.HIDDEN))
    grads = recurrent.gradients(w, *window)[0]
    for name, grad in grads.items():
        at = np.unravel_index(np.argmax(np.abs(grad)), grad.shape)
        kept, losses = w[name][at], []
        for step in (1e-3, -1e-3):
            w[name][at] = kept + step
            losses.append(recurrent.gradients(w, *window)[2])
        w[name][at] = kept
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(grad[at], rel=1e-2)


def test_training_beats_word_frequencies():
    rng = np.random.default_rng(1)
    texts = [rng.integers(2 + 40 * (i % 4), 42 + 40 * (i % 4), 30) for i in range(2000)]  # four languages
    tokens, first = np.concatenate([np.append(t, recurrent.END) for t in texts]), np.arange(2001) * 31
    start = recurrent.initial(np.bincount(tokens, minlength=4096))
    after = recurrent.train(start, tokens[: first[1800]], first[:1801])
    test = tokens[first[1800] :], first[1800:] - first[1800]
    assert recurrent.log_probabilities(after, *test).sum() > 0.9 * recurrent.log_probabilities(start, *test).sum()


def test_repeats_stay_in_the_first_document_only(docs, texts):
    rows = {r.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()}
    assert set(rows) == {i for i, _ in texts} and rows[0].text is None and rows[0].rule == "clash"
    assert all(rows[i].text == t for i, t in texts if rows[i].removed_words == 0)
    seen: dict[tuple[str, ...], int] = {}
    for i in sorted(rows):
        words = WORD.findall(rows[i].text or "")
        for k in range(len(words) - 49):
            assert seen.setdefault(tuple(words[k : k + 50]), i) == i


def test_known_phrases_in_a_new_order_stay(spark):
    text = [f"w{i}" for i in range(60)]
    earlier = [(i, " ".join([f"a{i}", *text[i : i + 16], f"b{i}"])) for i in range(45)]  # every phrase, no passage
    rows = earlier + [(100, " ".join(text)), (101, " ".join(["x", *text, "y"]))]
    found = {r.doc_id: r for r in repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[100].text, found[100].removed_words) == (" ".join(text), 0)
    assert found[101].removed_words > 40


def test_shortages_go_to_siblings_first():
    held = {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 1000}
    assert mixture.leaf_budgets(held, {}, 400, 1) == {("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 200}
    held = {("a", "x"): 10, ("a", "y"): 20, ("b", "x"): 1000}
    assert mixture.leaf_budgets(held, {}, 400, 2) == {("a", "x"): 20, ("a", "y"): 40, ("b", "x"): 340}


def test_mixture_meets_budgets(docs, texts):
    words = {i: len(WORD.findall(t or "")) for i, t in texts}
    rows = mixture.mix_sources(docs, weights={}, part=0.5).collect()
    used = Counter()
    for r in rows:
        used[r.source, r.lang] += words[r.doc_id] * r.copies
    held = Counter()
    for r in docs.collect():
        held["crawl" if r.source == "src0" else "curated", r.lang or "", r.source] += words[r.doc_id]
    wanted = mixture.leaf_budgets(held, {}, 0.5 * sum(held.values()), 4)
    for (_, lang, source), budget in wanted.items():
        assert budget - max(words.values()) <= used[source, lang or None] <= budget + 1


def test_mixture_takes_the_prefix_of_the_seeded_order(spark):
    # Integer ids, a null language beside an empty one, and a clashing column.
    rows = [(i, "w " * (i % 7 + 1), ["en", "", None][i % 3], "src1", 9) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, copies int")
    wide = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    found = {r.doc_id: r.copies for r in mixture.mix_sources(docs, weights={}, part=0.5).collect()}
    assert found == {r.doc_id: r.copies for r in mixture.mix_sources(wide, weights={}, part=0.5).collect()}
    budget = sum(i % 7 + 1 for i in range(400)) * 0.5 / 3
    order = {r.doc_id: r.place for r in wide.select("doc_id", F.pmod(F.xxhash64(F.lit(17), F.lit(0), "doc_id"), F.lit(1 << 40)).alias("place")).collect()}
    for branch in range(3):
        taken, used = set(), 0
        for i in sorted(range(branch, 400, 3), key=order.get):
            used += i % 7 + 1
            if used > int(budget):
                break
            taken.add(i)
        assert {i for i in found if i % 3 == branch} == taken


def test_repeats_beside_clashing_columns(spark):
    passage = " ".join(f"word{i * i}" for i in range(80))
    rows = [(i, passage, i, "x") for i in (1, 2)]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, copy_id long, known_runs string")).collect()
    assert {(r.doc_id, r.copy_id, r.known_runs, r.removed_words > 60) for r in found} == {(1, 1, "x", False), (2, 2, "x", True)}


def test_empty_tables(spark, docs, labels):
    none, unlabelled = docs.limit(0), labels.limit(0)
    for out in (near_duplicates.near_duplicates(none), quality_rules.apply_rules(none, unlabelled), bpe.digest(none),
                quality_classifier.score_quality(none, unlabelled), language_model.score_texts(none),
                repeated_passages.remove_repeats(none), mixture.mix_sources(none)):
        assert out.count() == 0
    assert quality_classifier.score_quality(docs, unlabelled).count() == docs.count()
