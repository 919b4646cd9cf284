"""Phrases, the conversation tree and language identification, against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from encore.llm import collocations, conversation_tree, language_identification

DOCS = "doc_id long, text string, lang string, words string, hash long"


def counted(rows, least):
    """All phrases of `rows` by plain counting, as (lang, phrase, a, l, r, n, score)."""
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    runs, total, found = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            runs[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, counts in runs.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        for p, a in phrases.items():
            inside = [b for q, b in phrases.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 80 * a for b in inside):
                score, k = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                found.append((lang, " ".join(p), a, counts[p[:k]], counts[p[k:]], total[lang], score))
    return sorted(found)


def test_phrases_equal_plain_counts(spark, monkeypatch):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["A", "b", "ÉC", "d\te", "f.", "g,h", "i\n", "j"], k=rng.randint(0, 60))) for _ in range(150)]
    texts += ["one fixed notice that every page repeats"] * 12 + [None, "", " \t", "...", "b b b b b b b", "A " * 3000]
    rows = [(i, t, [None, "fr", "en"][i % 3], "clash", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    want = counted([r[1:3] for r in rows], 4)
    for bytes_, edges in ((8_000_000, 1_000_000), (500, 100)):
        monkeypatch.setattr(collocations, "PART_BYTES", bytes_)
        monkeypatch.setattr(collocations, "EDGES_TOGETHER", edges)
        found = collocations.collocations(docs, least=4)
        assert sorted(tuple(r)[:-1] for r in found.collect()) == want
    passage = {r.passage_words for r in found.where("phrase like 'one fixed%' or phrase like '%page repeats'").collect()}
    assert passage == {7}
    ranked = collocations.best_phrases(found, 3).where("lang = 'en'").orderBy("rank").collect()
    best = sorted((r for r in want if r[0] == "en"), key=lambda r: (-r[6], -r[2], r[1].encode()))[:3]
    assert [(r["rank"], r.phrase) for r in ranked] == [(i, r[1]) for i, r in enumerate(best, 1)]


def test_edges_of_many_languages_do_not_pile_up():
    read = []

    def batches():
        for i in range(40):
            read.append(i)
            yield pa.RecordBatch.from_pydict({"lang": [f"l{i}"], "text": ["a b c d e " * 10]})  # made-up languages

    summed = collocations.summed_edges(batches(), 1, 100)
    next(summed)
    assert len(read) == 2
    assert 1 + sum(1 for _ in summed) == 40


def test_no_documents_have_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).count() == 0


def tree(conversations):
    """Every node of the prefix tree by plain dictionaries."""
    members, children, leaves, tokens = defaultdict(list), Counter(), Counter(), Counter()
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conversation)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, held in members.items():
        words = len(re.findall(r"[^ \t-\r]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            tokens[path[:depth]] += (len(held) - 1) * words
    return sorted(
        (min(held), len(path), min(members[path[:-1]]) if path else -1, len(held), children[path], leaves[path], tokens[path],
         hashlib.sha256(",".join(str(c) for c in sorted(held) if len(conversations[c]) == len(path)).encode()).hexdigest())
        for path, held in members.items())


@pytest.mark.parametrize("shard, columns", [(200_000, 16), (60, 2), (1, 1)])
def test_tree_equals_plain_dictionaries(spark, monkeypatch, shard, columns):
    # Made-up turns: few different ones, so that beginnings are shared, and one conversation that many repeat.
    rng = random.Random(5)
    turns = [("user", "hello there"), ("assistant", "yes  I do"), ("user", ""), (None, "x"), ("user", None)]
    conversations = {i: rng.choices(turns, k=rng.randint(1, 5)) for i in range(90)}
    conversations |= {i: [turns[0], turns[1]] * 3 for i in range(100, 160)} | {200: [turns[1]] * 40}
    rows = [(c, None if not i else i, role, text, "clash") for c, said in conversations.items() for i, (role, text) in enumerate(said)]
    rng.shuffle(rows)
    monkeypatch.setattr(conversation_tree, "SHARD", shard)
    monkeypatch.setattr(conversation_tree, "COLUMNS", columns)
    lists = conversation_tree.turn_lists(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, turns string"))
    silent = spark.createDataFrame([(300, None), (301, None)], "conv_id long, turns string").select("conv_id", F.lit(None).cast(conversation_tree.TURNS).alias("turns"))
    found = conversation_tree.prefix_tree(lists.union(silent)).collect()
    filled = {c: [(role or "", text or "") for role, text in said] for c, said in conversations.items()} | {300: [], 301: []}
    assert sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *tuple(r)[3:]) for r in found) == tree(filled)


def test_no_conversations_have_no_tree(spark):
    lists = conversation_tree.turn_lists(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert conversation_tree.prefix_tree(lists).count() == 0


def test_languages_of_texts_not_learned_from(spark):
    # Made-up languages, each with syllables of its own.
    rng = random.Random(7)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["ştra", "wen", "é"], "cc": ["ко", "ра", "ли"]}

    def text(lang, words):
        return " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(words))

    rows = [(i, text(lang, rng.randint(1, 60)), lang) for i, lang in enumerate(list(parts) * 60)]
    rows += [(1000, text("aa", 5), None), (1001, None, "bb"), (1002, "", "cc"), (1003, "12 34 !", "aa")]
    model = language_identification.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == list(parts)
    new = [(i, text(lang, n), lang) for i, (lang, n) in enumerate((lang, n) for lang in parts for n in (1, 3, 50, 900_000 if lang == "bb" else 5))]
    odd = [(100, None, ""), (101, "", ""), (102, "3.14 -- 15", "")]
    found = {r.doc_id: r for r in model.predict(spark.createDataFrame(new + odd, "doc_id long, text string, score string")).collect()}
    assert [found[i].lang_pred for i, _, _ in new] == [lang for _, _, lang in new]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {(found[i].lang_pred, found[i].score) for i, _, _ in odd} == {("und", 0.0)}


def test_nothing_to_learn_from_predicts_no_language(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in language_identification.learn_languages(docs).predict(docs).collect()] == [(1, "und", 0.0)]


def test_presence_of_runs_is_per_text():
    import pyarrow as pa

    texts = ["abcde", "", "ab", "a", "xyzabc" * 700_000, "b"]
    together = [row for held in language_identification.presence(pa.array(texts)) for row in held]
    alone = [next(language_identification.presence(pa.array([t])))[0] for t in texts]
    assert len(together) == len(texts) and all((a == b).all() for a, b in zip(together, alone))
    short = next(language_identification.presence(pa.array(texts[:4]), 2))
    assert (short[0] == alone[2]).all() and not short[1].any()
