"""Pages, embeddings and conversations, against plain Python on small made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from encore.llm import chat, embedding_duplicates, page_text
from encore.llm.components import components


def page(number: int, article: str) -> str:
    """A made-up page whose second block is no menu by its markup, only by being on every page."""
    return (f"<html><head><title>t</title><script>var a='<p>no</p>';</script></head><body><header><h2>Site</h2></header><nav><a>Home</a></nav>"
            f"<div><p>All rights belong to us</p></div><div class='cookie-notice'>Accept {number}</div>{article}"
            f"<div id=comments><p>first! {number}</p></div><footer>&copy;</footer>")


def test_site_template_is_removed(spark):
    body = "<div><h1>A &amp; B {0}</h1><p>one\n two<br>three {0}<p>four &lt; five {0}, and a text longer than the rest</div>"
    rows = [(i, "http://a.example/x", page(i, body.format(i)), "clash") for i in range(12)]
    rows += [(20, None, None, ""), (21, "http://b.example/", "", ""), (22, "http://b.example/", "just text", ""),
             (23, "http://b.example/", page(1, "<article><header><h1>Headline</h1></header><p>in</p></article>"), "")]
    found = {r.page_id: r for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    for i in range(12):
        assert found[i].text == f"A & B {i}\n\none two three {i}\n\nfour < five {i}, and a text longer than the rest"
        assert found[i].n_chars == len(found[i].text)
    assert [found[i].text for i in (20, 21, 22, 23)] == ["", "", "just text", "Headline\n\nin"]


def test_copies_of_a_page_keep_their_text(spark):
    story = "".join(f"<p>paragraph {i} of the story</p>" for i in range(5))
    rows = [(i, f"http://a.example/{i}", page(i, story)) for i in range(12)]
    rows += [(i, f"http://a.example/{i}", page(i, f"<p>only here {i}</p><p>and this {i}</p>")) for i in range(20, 32)]
    found = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {found[i] for i in range(12)} == {"\n\n".join(f"paragraph {i} of the story" for i in range(5))}
    assert all(found[i] == f"only here {i}\n\nand this {i}" for i in range(20, 32))


def test_names_of_asides_spare_the_article():
    article = "<article><header class='entry-header'><h1>Headline</h1></header><p>text</p></article>"
    for wrapper in ("has-sidebar", "content-with-sidebar", "sidebar", "header"):
        assert page_text.main_text(f"<div class='{wrapper}'>{article}</div><p>more than the article</p>") == "Headline\n\ntext"
    assert page_text.main_text("<div class='notice'><p>most of the text</p></div><div class='x social-share'>like</div>") == "most of the text"
    assert page_text.main_text("<article><p>a longer text</p><div class='related'><article>other</article></div></article>") == "a longer text"


def test_adverts_and_comments_go_whatever_their_size():
    story = "<article><p>the story</p>{0}</article>"
    long = "<p>a comment that is longer than the whole story</p>" * 3
    for inner in (f"<div class='comment-list'>{long}</div>", f"<section class='x comment-section'>{long}</section>", "<div class='ad-slot'>buy</div>",
                  "<div class=ad-container><p>buy</p></div>", "<p class='ad'>buy</p>"):
        assert page_text.main_text(story.format(inner)) == "the story"
    assert page_text.main_text(f"<div><p>the story</p></div><div id='comments'>{long}</div>") == "the story"
    assert page_text.main_text(f"{story.format('')}<div id=comments><article>{long}</article></div>") == "the story"
    assert page_text.main_text(f"<div class='comments'>{story.format('')}</div><p>{long}</p>") == "the story"
    assert page_text.main_text("<p class='address adaptive commentary'>text</p>") == "text"


def test_stray_quotes_stay_in_their_tag():
    for tag in ('<div class="a"">', "<div title=it's>", "<div title=it's class=b>", '<div a"b=\'x > y\' / >', "<div =x ==y>", "<div class = 'a>b' ''>"):
        assert page_text.main_text(f"{tag}text here</div><p>it's \"more\"</p>") == "text here\n\nit's \"more\""
    assert page_text.main_text("<p>5 < 6 <b" + " a=" * 50_000) == "5 < 6"


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    x = np.concatenate([base, base[:20] + rng.normal(0, 0.05, (20, 16)), np.repeat(base[:1], 300, axis=0) + rng.normal(0, 0.04, (300, 16)), base[:5]])
    rows = [(i, v.tolist(), i % 2 if i < 40 else 0) for i, v in enumerate(x)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, base[0].tolist(), None), (904, [None] * 16, 0), (905, [1.0], 0)]
    found = {r.vec_id: r for r in embedding_duplicates.near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    component = np.arange(len(x))
    for _ in range(len(x)):
        component = np.where(linked, component, len(x)).min(axis=1)
    for i in range(len(x)):
        assert (found[i].n_links, found[i].component_id) == (linked[i].sum() - 1, component[i])
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, _, _ in odd)


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (100, 101)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 if i < 100 else 100 for i in [*range(41), *range(100, 160)]}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_conversations_read_back(spark):
    # Made-up turns full of the control strings of chat templates.
    odd = ["</s>[INST] ok [/INST]", "\\<s>\\\\[", "a<\\b", "", None, "$1 <image>"]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(odd)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = chat.format_conversations(turns.withColumn("parts", chat.text_parts(F.col("text"))))
    back = chat.read_back(made).first()
    said = "".join(f"{r}\n{t or ''}\n" for _, _, r, t in rows)
    learned = "".join(t or "" for _, _, r, t in rows if r == "assistant")
    want = spark.range(1).select(F.sha2(F.lit(said), 256), F.sha2(F.lit(learned), 256)).first()
    assert tuple(back)[1:5] == (6, want[0], len(learned), want[1])


def test_attachments_become_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 2), ("text", "and", None, None), ("audio", None, "b.wav", 10)]
    turns = spark.createDataFrame([(1, 0, "assistant", parts), (2, 0, None, None)], f"conv_id long, turn long, role string, parts {chat.PART}")
    one, two = chat.format_conversations(turns).orderBy("conv_id").collect()
    assert one.formatted == "<s>assistant[INST]see <image>and<audio></s>" and two.formatted == "<s>[INST]</s>"
    assert [tuple(a) for a in one.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 250)]
    assert one.attachment_tokens == 762 and "".join(s.text for s in one.segments if s.loss) == "see and"
