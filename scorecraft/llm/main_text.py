"""The main text of web pages: the highest-scoring run of words and tags.

A page is read once as a sequence of words and tags.  Each scores by the names
around it (open elements, words of their class, id and role): words in a likely
article count for it, tags always against it.  One linear scan finds the
contiguous run with the highest sum.  Inside it, text that scores against an
article is left out, so a stretch of such text costs no more than one tag: an
advert doesn't cut an article in two.

The weights are learned from pages whose authors marked the article themselves,
and start from what the names commonly stand for, so that a name the labelled
pages lack still counts.
"""

from __future__ import annotations

import html as references
import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm.tables import read_pages

ARTICLE_ELEMENTS = ("article", "main")
_MARKS = frozenset(f"<{e}>" for e in ARTICLE_ELEMENTS)

# What names commonly stand for, as starting weights.  Elements are written <name>; bare names are words of a
# class, id or role.
STARTING_WEIGHTS: dict[str, float] = {
    **dict.fromkeys(["<article>", "<main>", "<h1>"], 3.0),
    **dict.fromkeys(["<p>", "<h2>", "<h3>", "<blockquote>", "<pre>", "article", "story", "entry"], 1.0),
    "<a>": -1.0,
    "<header>": -5.0,
    **dict.fromkeys([
        "<nav>", "<footer>", "<aside>", "<form>", "<menu>", "<button>", "<select>", "<dialog>", "<head>", "hidden",
        "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
        "consent", "contentinfo", "cookie", "cookies", "copyright", "disqus", "footer", "login", "masthead", "menu",
        "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notification", "pagination", "popup", "promo",
        "related", "replies", "respond", "share", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe",
        "toolbar", "widget",
    ], -8.0),
}

# Elements that stand inside a line; every other tag ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q ruby s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNREAD = "script|style|template|noscript|iframe|svg|textarea|object|title"

# A comment, an element whose content is no text of the page, or a tag; each may be cut off by the page's end.
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<({UNREAD})\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+>.*?(?:</\1\s*+>|\Z)
    |<(/?[a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z)
    |<(/?[a-z][^\s/>]*+)([^>]*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""",
    re.S | re.I | re.X,
)
_NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _names(element: str, attributes: str) -> set[str]:
    found = {f"<{element}>"}
    if attributes:
        for values in _NAMING.findall(attributes):
            found.update(w.lower() for w in _WORD.findall("".join(values)))
        if _HIDDEN.search(attributes):
            found.add("hidden")
    return found


def read_markup(page: str) -> Iterator[tuple[str | None, frozenset[str]]]:
    """(text, names around it) for every piece of text, and (None, names) for every tag that ends a block;
    (``""``, names) for one inside a line."""
    names: frozenset[str] = frozenset()
    open_elements: list[tuple[str, frozenset[str]]] = []  # with the names around each
    count: dict[str, int] = {}
    known: dict[tuple[frozenset[str], str, str], frozenset[str]] = {}

    def close(element: str) -> frozenset[str]:
        while True:
            last, outside = open_elements.pop()
            count[last] -= 1
            if last == element:
                return outside

    done = 0
    for match in _MARKUP.finditer(page):
        if match.start() > done:
            yield page[done : match.start()], names
        done = match.end()
        tag = match[2] or match[4]
        if not tag:
            continue
        element = tag.lower()
        if element[0] == "/":
            element = element[1:]
            if count.get(element):
                names = close(element)
        else:
            inline = element in INLINE
            if not inline and count.get("p"):
                names = close("p")
            if element == "body" and count.get("head"):
                names = close("head")
            if element not in EMPTY:
                attributes = match[3] or match[5] or ""
                key = (names, element, attributes)
                inner = known.get(key)
                if inner is None:
                    inner = names | _names(element, attributes)
                    if element == "header" and not _MARKS.isdisjoint(names):
                        inner -= {"<header>"}  # an article's own header holds its headline
                    known[key] = inner
                open_elements.append((element, names))
                count[element] = count.get(element, 0) + 1
                names = inner
        yield "" if element in INLINE else None, names
    if done < len(page):
        yield page[done:], names


@dataclass
class TextModel:
    """Weights of the names around a word or tag, and of words and tags themselves."""

    names: dict[str, float] = field(default_factory=lambda: dict(STARTING_WEIGHTS))
    word: float = 0.5
    tag: float = -2.0
    limit: float = 5.0

    def around(self, names: frozenset[str]) -> float:
        return sum(self.names.get(n, 0.0) for n in names)

    def extract(self, page: str | None) -> str:
        """The main text of a page: blocks joined by one space, ``""`` when nothing speaks for an article."""
        pieces = list(read_markup(page or ""))
        scores: dict[frozenset[str], tuple[float, float]] = {}
        best, best_run, total, start, aside = 0.0, (0, 0), 0.0, 0, False
        for i, (text, names) in enumerate(pieces):
            own = scores.get(names)
            if own is None:
                around = self.around(names)
                own = scores[names] = (
                    max(-self.limit, min(self.limit, around + self.word)),
                    max(-self.limit, min(-0.1, around + self.tag)),
                )
            if own[0] > 0:
                total += own[0] * len(text.split()) if text else own[1]
            elif not aside:  # what will be left out costs one tag, however long it is
                total += min(-0.1, self.tag)
            aside = own[0] <= 0
            if total <= 0:
                total, start = 0.0, i + 1
            elif total > best:
                best, best_run = total, (start, i + 1)
        parts = []
        for text, names in pieces[slice(*best_run)]:
            if text is None or scores[names][0] <= 0:
                parts.append(" ")
            elif text:
                parts.append(references.unescape(text))
        return " ".join("".join(parts).split())


def _count_names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: dict[tuple[str, bool], list[int]] = {}
        for page in batch["html"]:
            for text, names in read_markup(page):
                inside = not _MARKS.isdisjoint(names)
                seen = counts.setdefault((" ".join(sorted(names)), inside), [0, 0])
                if text:
                    seen[0] += len(text.split())
                else:
                    seen[1] += 1
        yield pd.DataFrame([(*k, *v) for k, v in counts.items()], columns=["names", "inside", "words", "tags"])


def learn_model(pages: DataFrame, sample: int = 2000, pull: float = 0.05) -> TextModel:
    """Weights learned from ``pages`` in which the author marked the article (<article> or <main>).

    A logistic regression says for each word by the names around it whether it
    lies in the article; ``pull`` draws every weight towards its starting value,
    so a name moves only as far as the labelled pages ask.  The marking elements
    themselves keep their starting weight.  Words and tags weigh by how much more
    or less often they occur inside than outside.

    About ``sample`` labelled pages are used, chosen by a hash of their text, and
    their 5,000 most frequent sets of names.  Without labelled pages the starting
    weights are returned.
    """
    marked = reduce(Column.__or__, (F.contains(F.lower("html"), F.lit(f"<{e}")) for e in ARTICLE_ELEMENTS))
    share = sample / max(sample, pages.count())
    chosen = pages.where(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < int(share * (1 << 20))).where(marked).select("html")
    rows = (
        chosen.mapInPandas(_count_names, "names string, inside boolean, words long, tags long")
        .groupBy("names", "inside").agg(F.sum("words").alias("words"), F.sum("tags").alias("tags"))
        .orderBy(F.desc("words"), "names", "inside").limit(5000).collect()
    )
    model = TextModel()
    size = {side: [1 + sum(r[c] for r in rows if r["inside"] == side) for c in ("words", "tags")] for side in (True, False)}
    if min(size[True][0], size[False][0]) == 1:
        return model
    share_in, share_out = ([n / sum(size[side]) for n in size[side]] for side in (True, False))
    model.word, model.tag = (math.log(a / b) for a, b in zip(share_in, share_out))

    learned = sorted({n for r in rows for n in r["names"].split()} - _MARKS)
    place = {n: i for i, n in enumerate(learned)}
    x = np.zeros((len(rows), len(learned)))
    for i, r in enumerate(rows):
        x[i, [place[n] for n in r["names"].split() if n in place]] = 1
    weight = np.array([r["words"] for r in rows], float)
    weight /= weight.sum()
    inside = np.array([r["inside"] for r in rows], float)
    start = np.array([model.names.get(n, 0.0) for n in learned])
    now = start.copy()
    for _ in range(25):  # Newton's method; the pull makes every step well defined
        p = 1 / (1 + np.exp(-np.clip(x @ now + model.word, -30, 30)))
        slope = x.T @ (weight * (p - inside)) + pull * (now - start)
        bend = (x.T * (weight * p * (1 - p))) @ x + pull * np.eye(len(now))
        step = np.linalg.solve(bend, slope)
        now -= step
        if np.abs(step).max(initial=0) < 1e-6:
            break
    model.names.update(zip(learned, now.tolist()))
    return model


def extract_main_text(pages: DataFrame, model: TextModel, keep: Sequence[str] = ("page_id", "url")) -> DataFrame:
    """The columns in ``keep`` with ``text``, each page's main text, and ``n_chars``, its characters.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out; a headline in an article's own header
    stays.  Character references are decoded, white space inside a block becomes
    one space, and blocks are joined by one space.  A null or empty page, or one
    without any text that speaks for an article, has an empty text.  Every row
    gives one row, repeated ones too.
    """

    @F.pandas_udf("string")
    def main_text(html: pd.Series) -> pd.Series:
        return html.map(model.extract, na_action=None)

    found = pages.select(*keep, main_text("html").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page, by weights learned from the pages that mark their article."""
    pages = read_pages(spark, folder)
    return extract_main_text(pages, learn_model(pages))
