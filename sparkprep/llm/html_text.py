"""The main text of web pages, found by composite text density.

A page's article has much text per tag and few links; menus and other frames
have the reverse.  Each node of the page gets a density: its characters per tag,
weighted down by the share of links in it.  The node whose children's densities
have the largest sum holds the article.  The least density on the way from it
up to the body is the threshold; subtrees beside that way which reach it belong
to the article too.

Elements that never hold article text (scripts, menus, form fields and the like)
are left out first.  So are forms and elements whose role, class or id names a frame,
such as an advert.  But names can mislead: an element that holds the article, or most
of the text, stays whatever it is called, and inside the article only adverts, reader
comments and the like go by name.  Other named parts stay there if they are as dense
as the article.

Null and empty pages, and pages without text, give an empty text.  Rows are
treated one by one, so repeated rows give repeated results.  Markup that is cut
off or badly nested is read as a browser reads it: missing ends are implied.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that hold no article text.
DROPPED = set(
    "head title script style noscript template iframe object svg canvas nav footer aside button select textarea dialog".split()
)
#: Words in class, id and role that mark a frame around the article.
FRAME = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "notices alert sidebar menu nav navbar navigation breadcrumb breadcrumbs comment comments disqus share sharing social related "
    "recommended newsletter subscribe signup popup modal widget footer pagination masthead complementary contentinfo search".split()
)
#: Of these, words that mark no article text even inside the article.
ALIEN = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored cookie cookies consent gdpr breadcrumb breadcrumbs comment "
    "comments disqus share sharing newsletter subscribe signup popup pagination complementary contentinfo".split()
)
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: A start tag of the key ends an open element of the value.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "select", "body", "html", "article", "section", "div"}

#: Elements that can hold a whole article.
CONTAINERS = set("article body center div form html main section td".split())

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    # Quotes enclose a value only right after its equals sign.
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def never_text(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in DROPPED or (tag == "header" and not in_article):
        return True
    return bool(attributes) and not is_outer(tag, in_article) and bool(HIDDEN.search(attributes))


def is_outer(tag: str, in_article: bool) -> bool:
    """An article inside the article can be a reader comment or a teaser; these elements cannot."""
    return tag in ("html", "body", "main") or (tag == "article" and not in_article)


def frame_names(attributes: str) -> set[str]:
    return FRAME.intersection(w.lower() for v in NAMES.findall(attributes) for w in WORD.findall(v)) if attributes else set()


class Page:
    """The elements of a page in document order, and its pieces of text."""

    def __init__(self, source: str):
        self.tag, self.parent, self.dropped = ["#root"], [0], [False]
        self.frames: set[int] = set()  # forms, and elements named like a frame
        self.doubtful: set[int] = set()  # those of them that may belong to an article around them
        self._articles: list[int] = []  # article and main elements that are not named so
        self.pieces: list[tuple[int, int, str]] = []  # node, block, text
        self._open, self._block = [0], 0
        self._in_article, self._n_open = [False], Counter()
        at = 0
        for m in MARKUP.finditer(source):
            self._text(source[at : m.start()])
            at = m.end()
            if m[3]:
                (self._end if m[2] else self._start)(m[3].lower(), m[4])
        self._text(source[at:])
        # As it was before the frames went.
        self.whole = self.pieces, self.dropped
        if self.frames:
            self._drop_frames()

    def _drop_frames(self) -> None:
        """Drop the frames, except those around the article."""
        n = len(self.tag)
        framed, in_link, plain = [False] * n, [False] * n, [0] * n
        for i in range(1, n):
            framed[i] = framed[self.parent[i]] or i in self.frames
            in_link[i] = in_link[self.parent[i]] or self.tag[i] == "a"
        for node, _, text in self.pieces:
            plain[node] += 0 if in_link[node] else len(text.strip())
        for i in range(n - 1, 0, -1):
            plain[self.parent[i]] += plain[i]
        wrappers: set[int] = set()
        articles = [i for i in self._articles if self.tag[i] == "article"]
        if all(framed[i] for i in articles):
            wrappers = {i for i in self.frames if 2 * plain[i] > plain[0]}
            at = max(articles or self._articles, key=lambda i: plain[i], default=0)
            while at:
                wrappers.add(at)
                at = self.parent[at]
        self.frames -= wrappers
        self.dropped = self.dropped.copy()
        for i in range(1, n):
            self.dropped[i] = self.dropped[i] or self.dropped[self.parent[i]] or i in self.frames
        self.pieces = [p for p in self.pieces if not self.dropped[p[0]]]

    def _text(self, raw: str) -> None:
        if raw and not self.dropped[self._open[-1]]:
            self.pieces.append((self._open[-1], self._block, html.unescape(raw)))

    def _close(self, tags: set[str], within: set[str]) -> None:
        if not any(self._n_open[t] for t in tags):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tag[self._open[depth]]
            if tag in tags:
                self._n_open.subtract(self.tag[i] for i in self._open[depth:])
                del self._open[depth:]
                return
            if tag in within:
                return

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.pieces.append((self._open[-1], self._block, " "))
        if tag in BLOCKS:
            self._block += 1
            self._close({"p"}, BLOCKS - {"p"})
        if tag in ENDS:
            self._close(ENDS[tag], SCOPES)
        up = self._open[-1]
        inside = self._in_article[up]
        self._in_article.append(inside or tag in ("article", "main"))
        self.tag.append(tag)
        self.parent.append(up)
        self.dropped.append(self.dropped[up] or never_text(tag, attributes, inside))
        if not self.dropped[-1]:
            named = frame_names(attributes)
            if tag == "form" or (named and not is_outer(tag, inside)):
                self.frames.add(len(self.tag) - 1)
                if tag != "form" and named.isdisjoint(ALIEN):
                    self.doubtful.add(len(self.tag) - 1)
            elif tag in ("article", "main") and not named:
                self._articles.append(len(self.tag) - 1)
        if tag not in VOID and not attributes.endswith("/"):
            self._open.append(len(self.tag) - 1)
            self._n_open[tag] += 1

    def _end(self, tag: str, _: str) -> None:
        if tag in BLOCKS:
            self._block += 1
            self._close({tag}, set())
        else:
            self._close({tag}, BLOCKS)


def densities(page: Page, pieces: list[tuple[int, int, str]], dropped: list[bool]) -> list[float]:
    """Composite text density of every element, from the pieces of text and elements not dropped."""
    n = len(page.tag)
    chars, link_chars, tags, links = [0] * n, [0] * n, [0] * n, [0] * n
    in_link = [False] * n
    for i in range(1, n):
        in_link[i] = page.tag[i] == "a" or in_link[page.parent[i]]
    for node, _, text in pieces:
        size = len(text.strip())
        chars[node] += size
        link_chars[node] += size * in_link[node]
    for i in range(n - 1, 0, -1):
        up = page.parent[i]
        chars[up] += chars[i]
        link_chars[up] += link_chars[i]
        if not dropped[i]:
            tags[up] += tags[i] + 1
            links[up] += links[i] + (page.tag[i] == "a")
    whole = link_chars[0] / max(1, chars[0])
    out = []
    for c, lc, t, lt in zip(chars, link_chars, tags, links):
        if not c:
            out.append(0.0)
            continue
        t, few_links = max(1, t), max(1, c - lc)
        base = math.log(c / few_links * lc + whole * c + math.e)
        weight = math.log(c / max(1, lc) * t / max(1, lt)) / max(math.log(base), 0.1)
        out.append(c / t * weight)
    return out


def main_text(source: str | None) -> str:
    """The article of a page: blocks in page order, parted by an empty line."""
    if not source:
        return ""
    page = Page(source)
    density = densities(page, page.pieces, page.dropped)
    total = [0.0] * len(density)
    for i in range(len(density) - 1, 0, -1):
        total[page.parent[i]] += density[i]
    best = max(range(len(total)), key=lambda i: (total[i], i))
    while best and page.tag[best] not in CONTAINERS:
        best = page.parent[best]  # a paragraph alone is no article
    way = [best]
    while way[-1] and page.tag[way[-1]] != "body":
        way.append(page.parent[way[-1]])
    threshold = min(density[i] for i in way)
    on_way = set(way)
    kept = [False] * len(density)
    for i in range(len(density)):
        up = page.parent[i]
        beside = up in on_way and i not in on_way and density[i] >= threshold
        heading = up in on_way and page.tag[i] == "h1"
        kept[i] = i == best or (i > 0 and kept[up]) or beside or heading
    pieces = page.pieces
    if page.doubtful:
        present = [k and not d for k, d in zip(kept, page.dropped)]
        framed = densities(page, *page.whole)
        for i in range(1, len(density)):
            if page.dropped[i] and present[page.parent[i]]:
                kept[i] = present[i] = i not in page.frames or (i in page.doubtful and framed[i] >= threshold)
        pieces = [p for p in page.whole[0] if present[p[0]] or not page.dropped[p[0]]]
    blocks: dict[int, list[str]] = {}
    for node, block, text in pieces:
        # Text of the elements on the way is loose article text between its blocks.
        if kept[node] or node in on_way:
            blocks.setdefault(block, []).append(text)
    joined = (" ".join("".join(b).split()) for b in blocks.values())
    return "\n\n".join(b for b in joined if b)


def _extract(batches):
    for pdf in batches:
        yield pdf.assign(text=[main_text(h) for h in pdf.pop("html")])


def extract_text(pages: DataFrame, keep: list[str], source: str = "html") -> DataFrame:
    """The ``keep`` columns, ``text`` and ``n_chars`` (its code points) of each page."""
    rows = pages.select(*keep, pages[source].alias("html"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name in keep)
    out = rows.mapInPandas(_extract, f"{fields}, text string")
    return out.withColumn("n_chars", F.char_length("text").cast("long"))
