"""Main text of web pages as the best-scoring run of their content.

A page is a sequence of text segments and tags.  Words score positive and
tags negative, with weights counted on pages that mark their article; one
scan finds the run with the highest sum.  Elements that hold no article text
by their name or class (menus, adverts, forms, comments) are left out of it
and cost nothing.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perivox.llm.batches import bounded, texts

# Comments, elements whose content is not markup, declarations and tags; the
# end of a page closes what it cut off.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)"
    r"(?P<rest>(?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)", re.IGNORECASE | re.DOTALL)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NOT_ARTICLE = frozenset("aside button dialog footer form head menu nav select".split())
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NOT_ARTICLE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment "
    "comments complementary contentinfo cookie cookies disqus footer form masthead menu modal nav "
    "navbar navigation newsletter notice notices popup promo promoted related replies search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())

# Names with one of these words say how a page is built, as in "no-sidebar".
STATES = frozenset("active closed disabled enabled has no off on open with without".split())
# Elements that stay whatever they are called, and starts that end an open paragraph.
ALWAYS_KEPT = frozenset("html body main".split())
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main menu nav ol p pre section table ul".split())

# Pages from which the weights are counted.
SAMPLE_PAGES = 2000
WORD = "word"
# What a tag costs that only articles use; and one that no sampled page has.
LEAST_COST, UNSEEN_COST = 0.05, 1.0
# The most that a tag costs, in words: a linked list item has four tags, and a
# list of them must not outweigh the article on either side.
MOST_WORDS = 1.0


def _named_left_out(attributes: str) -> bool:
    names = " ".join("".join(found) for found in NAMED.findall(attributes)).lower().split()
    words = (set(re.split("[_-]+", name)) for name in names)
    return any(found & NOT_ARTICLE_NAMES and not found & STATES for found in words)


class Element:
    """An open element: whether it is left out, by itself or with its parent, and its place in HTML's rules."""

    __slots__ = ("name", "parent", "hidden", "named", "article", "paragraph", "item")

    def __init__(self, name: str, attributes: str, parent: Element | None, depth: int) -> None:
        self.name, self.parent = name, parent
        self.article = bool(parent and parent.article) or name in ("article", "main")
        # Left out for good, or only if it turns out not to hold the article.
        self.hidden = name in NOT_ARTICLE and name != "form"
        self.named = name not in ALWAYS_KEPT and (
            name == "form" or name == "header" and not self.article or _named_left_out(attributes))
        # How deep the paragraph and the list item lie that the next one closes.
        through = parent if name in INLINE or name == "p" else None
        self.paragraph = depth if name == "p" else through.paragraph if through else 0
        self.item = depth if name == "li" else through.item if through else 0


def _keep_around(article: Element) -> bool:
    """Keep everything that holds ``article``, unless that lies in a part that is left out for good."""
    around, element = [], article
    while element:
        if element.hidden or element is article and element.named:
            return False
        around.append(element)
        element = element.parent
    for element in around:
        element.named = False
    return True


def segments(page: str) -> Iterator[tuple[str, str, bool, bool]]:
    """Tags and texts in page order: (tag name or "", text, left out, in the article).

    An end tag closes what was left open inside its element; one without a
    start is ignored.  Paragraphs and list items end where HTML ends them.
    What holds the page's first article is never left out by its name.
    """
    root = Element("", "", None, 0)
    stack, opened, found = [root], Counter(), False
    events: list[tuple[str, str, Element, bool]] = []

    def close(depth: int) -> None:
        for element in stack[depth:]:
            opened[element.name] -= 1
        del stack[depth:]

    at = 0
    for tag in MARKUP.finditer(page):
        top = stack[-1]
        if tag.start() > at:
            events.append(("", page[at:tag.start()], top, top.article))
        at = tag.end()
        if not (name := (tag["name"] or "").lower()):
            continue
        element = top
        if tag["close"]:
            if opened[name]:
                depth = len(stack) - 1
                while stack[depth].name != name:
                    depth -= 1
                close(depth)
        else:
            if name == "li" and top.item:
                close(top.item)
            if name in ENDS_PARAGRAPH and stack[-1].paragraph:
                close(stack[-1].paragraph)
            element = stack[-1]
            if name not in VOID:
                element = Element(name, tag["rest"], stack[-1], len(stack))
                stack.append(element)
                opened[name] += 1
                if name in ("article", "main") and not found:
                    found = _keep_around(element)
        events.append((name, "", element, top.article))
    if at < len(page):
        events.append(("", page[at:], stack[-1], stack[-1].article))
    for name, text, element, article in events:
        # A parent's events come before its children's, so its flag is final here.
        element.hidden = element.hidden or element.named or bool(element.parent and element.parent.hidden)
        yield name, text, element.hidden, article


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the run with the highest positive sum, the first of equals; (0, 0) without one."""
    best, total, start, region = 0.0, 0.0, 0, (0, 0)
    for i, score in enumerate(scores, 1):
        total += score
        if total <= 0:
            total, start = 0.0, i
        elif total > best:
            best, region = total, (start, i)
    return region


def best_text(page: str, weights: dict[str, float]) -> str:
    """The text of the run with the highest sum; blocks are joined by line breaks."""
    parts: list[str | None] = []
    scores: list[float] = []
    for name, text, out, _ in segments(page):
        if name:
            parts.append(None if name not in INLINE else " " if name == "br" else "")
            scores.append(0.0 if out else weights.get(name, -UNSEEN_COST))
        elif not out:
            parts.append(text)
            scores.append(weights[WORD] * len(text.split()))
    blocks = [[]]
    for part in parts[slice(*best_run(scores))]:
        if part is None:
            blocks.append([])
        else:
            blocks[-1].append(part)
    lines = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def fit_weights(pages: DataFrame, html_column: str = "html", sample_pages: int = SAMPLE_PAGES,
                id_column: str = "page_id") -> dict[str, float]:
    """Log-odds of words and tags to stand in an article.

    They are counted on up to ``sample_pages`` pages that mark their article,
    drawn from all such pages by a hash of their id, so that neighbours in a
    file do not decide alone.  The result has one number per tag name.  Words
    always score above and tags below zero, but no tag costs more than
    ``MOST_WORDS``; without such pages all tags cost the same.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, bool]] = Counter()
        for batch in batches:
            for page in texts(batch.column(0)):
                for name, text, _, article in segments(page):
                    counts[name or WORD, article] += 1 if name else len(text.split())
        yield pa.record_batch({"token": [token for token, _ in counts],
                               "article": [article for _, article in counts],
                               "n": pa.array(counts.values(), pa.int64())},
                              schema=pa.schema([("token", pa.string()), ("article", pa.bool_()),
                                                ("n", pa.int64())]))

    marked = pages.where(F.lower(html_column).contains("<article"))
    # Ids are drawn first, so that only the chosen pages are moved.
    drawn = marked.select(F.xxhash64(id_column).alias("draw")).orderBy("draw").limit(sample_pages)
    last = drawn.agg(F.max("draw")).first()[0]
    chosen = marked.where(F.xxhash64(id_column) <= F.lit(last)).select(
        F.col(html_column).alias("html")).limit(sample_pages)
    rows = (chosen.mapInArrow(work, "token string, article boolean, n long")
            .groupBy("token").agg(F.sum(F.when(F.col("article"), F.col("n")).otherwise(0)).alias("inside"),
                                  F.sum(F.when(F.col("article"), 0).otherwise(F.col("n"))).alias("outside"))
            .collect())
    odds = {row.token: log((row.inside + 1) / (row.outside + 1)) for row in rows}
    word = max(1.0, odds.get(WORD, 0.0))
    weights = {token: max(-MOST_WORDS * word, min(-LEAST_COST, value)) for token, value in odds.items()}
    return weights | {WORD: word}


def extract(pages: DataFrame, html_column: str = "html",
            weights: dict[str, float] | None = None, id_column: str = "page_id") -> DataFrame:
    """``pages`` with the main text of every whole page in place of its markup.

    Null and empty pages, and pages without words outside the parts that are
    left out, have an empty text.  ``weights`` are fitted to ``pages`` if not
    given, which needs ``id_column``.  No page is shuffled but those that the
    weights are counted on.
    """
    weights = weights or fit_weights(pages, html_column, id_column=id_column)
    place = pages.columns.index(html_column)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, place):
            found = [best_text(page, weights) for page in texts(batch.column(place))]
            yield batch.set_column(place, html_column, pa.array(found, batch.schema.types[place]))

    return pages.mapInArrow(work, pages.schema)
