"""Main text of web pages by composite text density.

A page's elements form a tree. An element's density is its characters for each
tag below it, raised where little of its text is linked and lowered where much
is. Paragraphs of an article are dense, so the element whose children's densities
have the largest sum holds the article. Its own density and those of the elements
around it, up to the body, set the least density that other parts of the page need
to count as text as well.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.lake import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that never hold an article's text.
DROPPED = frozenset("head script style noscript template nav footer aside button select textarea "
                    "iframe object svg canvas audio video dialog menu".split())
# Those of them that end an open paragraph.
DROPPED_BLOCKS = frozenset("nav footer aside form dialog menu".split())
# What a head may hold; anything else ends it.
IN_HEAD = frozenset("title meta link base script style noscript template".split())
# Words in class, id or role that name parts around an article.
SIDE_PARTS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer menu nav navbar navigation newsletter notice popup promo related share sidebar social "
    "sponsored subscribe".split())
# Words that such names have besides; any other makes a name unsure, as in "related-work".
PLAIN = frozenset(
    "area bar block body bottom box button buttons container content form group head item items left links list main "
    "page post right section site slot text top unit widget wrap wrapper".split())
# A name with one of these words says what a part doesn't have, as in "no-sidebar".
ABSENT = frozenset("no not without hide hidden".split())
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 "
    "h5 h6 header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
# What a start tag closes if it is still open, and the elements that the search for it stays within.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"})}
WHOLE = frozenset(("article", "main"))
# Elements that belong to an article beside its densest part, where their text isn't mostly linked.
TEXT_PARTS = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre section table ul".split())


class PageTree(HTMLParser):
    """The elements of a page in document order; dropped ones are left without text.

    ``pieces`` holds the text in order, with None between blocks; an element spans
    the elements and pieces between its start and its end. Parts beside the article
    are in the tree like others, so they end where HTML ends them, and which of them
    to drop is decided when the whole page is known.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.first, self.last = ["html"], [-1], [0], [0]
        self.chars = [0]
        self.pieces: list[str | None] = []
        self.open = [0]
        self.never: set[int] = set()
        self.beside: set[int] = set()
        self.unsure: set[int] = set()
        self.feed(html)
        self.close()
        while self.open:
            self._end()
        self._drop(self._side_parts())
        self._count()

    def _end(self) -> None:
        i = self.open.pop()
        self.last[i] = len(self.pieces)
        if self.tags[i] in BLOCKS:
            self.pieces.append(None)

    def _close(self, tags: set[str] | frozenset[str], within: set[str] | frozenset[str] = frozenset()) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[k]]
            if tag in tags:
                while len(self.open) > k:
                    self._end()
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.tags[self.open[-1]] == "head" and tag not in IN_HEAD:
            self._end()
        if tag in VOID:
            self.pieces.append(None if tag == "hr" else " ")
            return
        if tag == "body":
            self._close({"head"})
        if tag in ("html", "body") and tag in (self.tags[i] for i in self.open[1:]):
            return
        if tag in BLOCKS or tag in DROPPED_BLOCKS:
            self._close({"p"}, (BLOCKS | DROPPED) - {"p"})
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        names = [own for k, v in attrs if v and k in ("class", "id", "role") for name in v.lower().split()
                 if (own := set(re.split("[_-]+", name))) & SIDE_PARTS and not own & ABSENT]
        number = len(self.tags)
        if tag in DROPPED or tag == "header" and not {self.tags[i] for i in self.open} & WHOLE:
            self.never.add(number)
        elif tag == "form" or names and tag not in WHOLE and tag not in ("html", "body"):
            self.beside.add(number)
            if tag != "form" and {self.tags[i] for i in self.open} & WHOLE and all(own - SIDE_PARTS - PLAIN for own in names):
                self.unsure.add(number)
        if tag in BLOCKS or number in self.never or number in self.beside:
            self.pieces.append(None)
        self.parents.append(self.open[-1])
        self.open.append(number)
        self.tags.append(tag)
        self.first.append(len(self.pieces))
        self.last.append(0)
        self.chars.append(0)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):  # what follows them still belongs to the page
            self._close({tag}, frozenset() if tag in BLOCKS or tag in DROPPED or tag == "form" else BLOCKS)

    def handle_data(self, data: str) -> None:
        if self.tags[self.open[-1]] == "head" and data.strip():
            self._end()
        self.pieces.append(data)
        self.chars[self.open[-1]] += len(data) - data.count(" ") - data.count("\n")

    def _side_parts(self) -> set[int]:
        """The elements to drop: all that never hold an article, and parts beside it.

        A part named like one beside the article is kept if no article stands outside
        such parts and it holds one, or more text than all that is outside them. Inside
        an article, a name that may mean something else counts only for links.
        """
        if self.unsure:
            chars, linked = self.chars.copy(), [0] * len(self.tags)
            for i in range(len(self.tags) - 1, 0, -1):
                chars[self.parents[i]] += chars[i]
                linked[self.parents[i]] += chars[i] if self.tags[i] == "a" else linked[i]
            self.beside -= {i for i in self.unsure if 2 * linked[i] <= chars[i]}
        if not self.beside:
            return self.never
        # The nearest side part around each element, 0 for none, and -1 within what always goes.
        part, text, whole = [0] * len(self.tags), {0: 0}, {0: False}
        for i in range(1, len(self.tags)):
            up = part[self.parents[i]]
            part[i] = -1 if up < 0 or i in self.never else i if i in self.beside else up
        for i, k in enumerate(part):
            text[k] = text.get(k, 0) + self.chars[i]
            whole[k] = whole.get(k, False) or self.tags[i] in WHOLE
        parts = sorted(k for k in text if k > 0)
        all_text, any_whole = dict(text), dict(whole)
        for k in reversed(parts):
            up = part[self.parents[k]]
            all_text[up] += all_text[k]
            any_whole[up] = any_whole[up] or any_whole[k]
        free, found, kept = text[0], whole[0], {0}
        for k in sorted(parts, key=lambda k: (-all_text[k], k)):
            if part[self.parents[k]] in kept and not found and (any_whole[k] or all_text[k] > free):
                kept.add(k)
                free, found = free + text[k], whole[k]
        return self.never | (self.beside - kept)

    def _drop(self, parts: set[int]) -> None:
        self.gone = [False] * len(self.tags)
        for i in range(1, len(self.tags)):
            if self.gone[self.parents[i]]:
                self.gone[i] = True
            elif i in parts:
                self.gone[i] = True
                self.pieces[self.first[i]:self.last[i]] = [None] * (self.last[i] - self.first[i])

    def _count(self) -> None:
        """Characters, linked characters, tags and links in each element that stays."""
        n = len(self.tags)
        self.linked, self.below, self.links = [0] * n, [0] * n, [0] * n
        for i in range(n - 1, 0, -1):
            if self.gone[i]:
                self.chars[i] = self.linked[i] = self.below[i] = self.links[i] = 0
                continue
            up, link = self.parents[i], self.tags[i] == "a"
            self.chars[up] += self.chars[i]
            self.linked[up] += self.chars[i] if link else self.linked[i]
            self.below[up] += self.below[i] + 1
            self.links[up] += self.links[i] + link

    def text(self, first: int, last: int) -> list[str]:
        """Blocks of text between two pieces, each in one line."""
        blocks, own = [], []
        for piece in [*self.pieces[first:last], None]:
            if piece is not None:
                own.append(piece)
            elif own:
                if line := " ".join("".join(own).split()):
                    blocks.append(line)
                own = []
        return blocks


def densities(page: PageTree, body: int) -> list[float]:
    """Link-adjusted characters for each tag of every element."""
    share = page.linked[body] / max(page.chars[body], 1)
    out = []
    for c, lc, t, lt in zip(page.chars, page.linked, page.below, page.links):
        plain = c / max(t, 1)
        if c and (lc or share):
            base = math.log(c / max(c - lc, 1) * lc + share * c + math.e)
            plain *= math.log(max(c / max(lc, 1) * max(t, 1) / max(lt, 1), 1)) / math.log(base)
        out.append(plain)
    return out


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by empty lines; empty if the page has no text."""
    if not html:
        return ""
    page = PageTree(html)
    body = page.tags.index("body") if "body" in page.tags else 0
    density = densities(page, body)
    n = len(density)
    sums = [0.0] * n
    for i in range(1, n):
        sums[page.parents[i]] += density[i]
    best = max(range(n), key=sums.__getitem__)
    if not sums[best]:
        return "\n\n".join(page.text(0, len(page.pieces)))
    least, i, top = density[best], best, best
    while i >= 0:
        least = min(least, density[i])
        if page.tags[i] in WHOLE:
            top = i
        if i == body:
            break
        i = page.parents[i]
    # Beside the best subtree, parts next to the elements around it count if they are as dense as the page,
    # and headlines, paragraphs and sections of any length.
    around = set()
    i = top
    while i > 0 and i != body:
        i = page.parents[i]
        around.add(i)
    if page.tags[top] in WHOLE:
        around = set()
    spans = [(page.first[i], page.last[i]) for i in range(n)
             if i == top or page.parents[i] in around and i not in around and page.chars[i]
             and (density[i] >= least or page.tags[i] in TEXT_PARTS and 2 * page.linked[i] <= page.chars[i])]
    return "\n\n".join(line for span in spans for line in page.text(*span))


def with_main_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """``pages`` and the main text of each, a row for every row; null or empty HTML gives an empty text."""

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for each in batches:
            yield pd.Series([main_text(x) for x in each], dtype=object)

    return pages.withColumn(out, extracted(F.col(html)))


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page and its length in code points."""
    pages = read_table(spark, folder, "pages", ["page_id", "url", "html"])
    return with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
