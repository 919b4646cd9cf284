"""Main text of web pages, without the template that a site repeats on its pages.

Every page becomes a tree of elements. The text of each container subtree is hashed, Spark counts
on how many different pages of the host each hash occurs, and subtrees that recur on many of them are
deleted, as are elements that never hold an article, such as menus, forms and scripts. What is left
of the page's articles, or of its body if it marks none, is the main text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import read, saved

#: A subtree belongs to the template if it is on this many different pages of its host, and on this share.
TEMPLATE_PAGES, TEMPLATE_SHARE = 10, 0.05

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe xmp".split())
NEVER = RAW | frozenset(
    "head nav footer aside form button select option menu dialog template object canvas svg audio video map".split())
CONTAINERS = frozenset("div section ul ol dl table header nav footer aside form figure details center".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th tr figcaption address summary caption".split())
BLOCKS = CONTAINERS | PROSE | frozenset("html body main article hr fieldset tbody thead tfoot hgroup".split())
MAIN = frozenset(("article", "main"))
#: What a start tag ends if it is open: elements whose end tag HTML lets authors leave out.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Classes, ids and roles of containers that hold no article text: names made of these words alone.
ASIDE = re.compile(
    r"(?:^|[\s\"'])(?:(?:ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe"
    r"|sidebar|widget|menu|nav|navbar|navigation|breadcrumbs?|header|masthead|footer|contentinfo|complementary|search|login"
    r"|comments?|disqus|replies|respond|related|share|sharing|social)(?:[_-]+(?=[a-z])|(?=$|[\s\"'])))+(?:$|[\s\"'])", re.I)
#: Names of adverts and reader comments, told by their first word. They go whatever their size.
NEVER_TEXT = re.compile(r"(?:^|[\s\"'])(?:ads?|advert[a-z]*|sponsor(?:ed|s)?|comments?|disqus)(?:[_-][^\s\"']*)?(?=$|[\s\"'])", re.I)
#: A quote only encloses a value right after "="; anywhere else it is an ordinary character of the tag.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*+)"""
    r"""((?:[\s/]++|=?+[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+(?:"|$)|'[^']*+(?:'|$)|[^\s>"'][^\s>]*+)?+)?+|=)*+)(?:>|$)""", re.S)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


class Element:
    __slots__ = ("tag", "children", "dropped", "never")

    def __init__(self, tag: str, dropped: bool = False):
        self.tag, self.dropped, self.never = tag, dropped, False
        self.children: list[Element | str] = []


def parse(html: str) -> Element:
    """The tree of a page; text comes with its character references decoded."""
    root = Element("html")
    stack, at = [root], 0
    named: dict[int, Element] = {}
    while at < len(html):
        token = TOKEN.search(html, at)
        if token is None or token.start() > at:
            text = html[at : token.start() if token else len(html)]
            stack[-1].children.append(unescape(text) if "&" in text else text)
        if token is None:
            break
        at = token.end()
        if token[2] is None:
            continue
        tag = token[2].lower()
        if token[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
                if stack[depth].tag in MAIN and tag in PROSE:
                    break
            continue
        ends = {"p"} if tag in BLOCKS else set()
        ends |= ENDS.get(tag, set())
        for depth in range(len(stack) - 1, 0, -1) if ends else ():
            if stack[depth].tag in ends:
                del stack[depth:]
                break
            if stack[depth].tag in CONTAINERS or stack[depth].tag in MAIN:
                break
        # A page's header is template; an article's own header holds its headline.
        element = Element(tag, tag in NEVER or tag == "header" and not any(e.tag in MAIN for e in stack))
        if (tag in BLOCKS or tag == "span") and tag not in ("html", "body", "header") and not element.dropped and token[3]:
            names = NAMES.findall(token[3])
            element.never = any(NEVER_TEXT.search(m) for m in names)
            if element.never or tag in CONTAINERS and any(ASIDE.search(m) for m in names):
                named[id(element)] = element
        stack[-1].children.append(element)
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID and not token[3].endswith("/"):
            stack.append(element)
    if named:
        _drop_asides(root, named)
    return root


def _flat(root: Element, deleted: frozenset[int] | set[int] = frozenset()) -> Iterator[tuple[str, Element | str]]:
    """The tree in page order as ("open", element), ("text", text) and ("close", element)."""
    stack: list[tuple[str, Element | str]] = [("open", root)]
    while stack:
        what, node = stack.pop()
        if what == "open":
            if id(node) in deleted:
                continue
            stack.append(("close", node))
            stack.extend(("text" if isinstance(c, str) else "open", c) for c in reversed(node.children))
        yield what, node


def _drop_asides(root: Element, named: dict[int, Element]) -> None:
    """Drop the named parts, but none with all articles of the page.

    A part with most of the page's text stays too, unless its name says advert or comments.
    """
    size = articles = hidden = 0
    open_at, parts = [], []
    for what, node in _flat(root):
        if what == "text":
            size += 0 if hidden else sum(map(len, node.split()))
            continue
        if node.dropped:
            hidden += 1 if what == "open" else -1
        if what == "open":
            articles += node.tag in MAIN and not hidden
        if id(node) in named:
            if what == "open":
                open_at.append((size, articles - (node.tag in MAIN and not hidden)))
            else:
                before, outside = open_at.pop()
                parts.append((node, size - before, articles - outside))
    for node, length, held in parts:
        node.dropped = (node.never or 2 * length <= size) and not (held and held == articles)


def _subtrees(root: Element) -> list[tuple[Element, int, int]]:
    """Containers with text that a template may hold: element, hash of its text, and its length.

    Inside an article only containers count, never its paragraphs and headings, and nowhere does a
    subtree with half of the page's or the article's text: that is content, however often it is copied.
    """
    found, parts, open_at, size, articles = [], [], [], 0, []
    for what, node in _flat(root):
        if what == "text":
            if words := " ".join(node.split()):
                parts.append(words)
                size += len(words)
        elif what == "open":
            parts.append(f"<{node.tag}>")
            open_at.append((len(parts), size))
            if node.tag in MAIN:
                articles.append((node, len(found)))
        else:
            first, before = open_at.pop()
            if node.tag in MAIN:
                _, start = articles.pop()
                found[start:] = [x for x in found[start:] if 2 * x[2] < size - before]
            elif size > before and (node.tag in CONTAINERS or node.tag in PROSE and not articles):
                found.append((node, xxhash.xxh3_64_intdigest("\n".join(parts[first:])) - (1 << 63), size - before))
    return [x for x in found if x[0].dropped or 2 * x[2] < size]


def _rests(root: Element) -> tuple[int, dict[int, int]]:
    """A digest of the page's main text, and by element the digest of what is left without it.

    Digests are sums over the pieces of text, so copies of a page agree in them whatever is around
    their articles.
    """
    everywhere = inside = depth = hidden = 0
    open_at, parts = [], {}
    for what, node in _flat(root):
        if what == "text":
            if not hidden and (words := " ".join(node.split())):
                key = xxhash.xxh3_64_intdigest(words)
                everywhere += key
                inside += key if depth else 0
            continue
        step = 1 if what == "open" else -1
        hidden += step if node.dropped else 0
        depth += step if node.tag in MAIN else 0
        if what == "open":
            open_at.append((everywhere, inside))
        else:
            before = open_at.pop()
            parts[id(node)] = everywhere - before[0], inside - before[1]
    which, total = (1, inside) if inside else (0, everywhere)
    signed = lambda x: x % (1 << 64) - (1 << 63)
    return signed(total), {node: signed(total - part[which]) for node, part in parts.items()}


def main_text(html: str | None, template: set[int] = frozenset()) -> str:
    """Blocks of the page's main text, joined by an empty line; `template` holds subtree hashes."""
    root = parse(html or "")
    deleted = {id(node) for node, key, _ in _subtrees(root) if key in template} if template else set()
    everywhere: list[str] = []
    inside: list[str] = []
    piece: list[str] = []
    depth = hidden = 0

    def end_block() -> None:
        if text := " ".join("".join(piece).split()):
            everywhere.append(text)
            if depth:
                inside.append(text)
        piece.clear()

    for what, node in _flat(root, deleted):
        if what == "text":
            if not hidden:
                piece.append(node)
        elif node.dropped or hidden:
            hidden += (1 if what == "open" else -1) if node.dropped else 0
            end_block()
        elif node.tag == "br":
            piece.append(" ")
        elif node.tag in BLOCKS:
            end_block()
            if node.tag in MAIN:
                depth += 1 if what == "open" else -1
    end_block()
    return "\n\n".join(inside or everywhere)


def extract(pages: DataFrame, least_pages: int = TEMPLATE_PAGES, least_share: float = TEMPLATE_SHARE) -> DataFrame:
    """`page_id`, `url`, main `text` and its length `n_chars` for every row of `pages`.

    A null, empty or text-free page gives an empty text. Pages with a null or unreadable url share
    one nameless host. Every row is returned, but for the template, pages that have the same text
    besides a subtree count as one: what copies of a page share is its content. Other columns of
    `pages` are not read.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1)), F.lit(""))

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for page, site, html in rows.itertuples(index=False):
                root = parse(html or "")
                whole, rests = _rests(root)
                found.append((page, site, None, whole))
                found += [(page, site, key, rest) for key, rest in {key: rests[id(node)] for node, key, _ in _subtrees(root)}.items()]
            yield pd.DataFrame(found, columns=["page_id", "host", "subtree", "rest"], dtype=object)  # a null would turn digests into floats

    found = saved(pages.select("page_id", host.alias("host"), "html").mapInPandas(
        hashes, "page_id long, host string, subtree long, rest long"), "page-subtrees")
    subtrees = found.where("subtree is not null").select("page_id", "host", "subtree")
    # The row without a subtree counts the different pages of the host.
    counts = saved(
        found.groupBy("host", "subtree").agg(F.countDistinct("rest").alias("found"))
        .where(F.col("subtree").isNull() | (F.col("found") >= least_pages)), "subtree-counts")
    hosts = counts.where("subtree is null").select("host", F.col("found").alias("pages"))
    template = (
        counts.where("subtree is not null").join(hosts, "host")
        .where(F.col("found") >= least_share * F.col("pages")).select("host", "subtree")
    )
    marked = subtrees.join(template, ["host", "subtree"]).groupBy("page_id").agg(F.collect_set("subtree").alias("template"))

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [main_text(html, set() if keys is None else set(keys)) for html, keys in zip(rows["html"], rows["template"])]
            yield rows[["page_id", "url"]].assign(text=found, n_chars=[len(t) for t in found])

    return pages.join(marked, "page_id", "left").mapInPandas(texts, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Main text of every page at `location`."""
    return extract(read(spark, location, "pages"))
