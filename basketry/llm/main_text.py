"""Main text of web pages by composite text density.

A page is read into a tree. For every node, the characters per tag, lowered for
link text, give its density; a node's density sum adds those of its children.
The block with the largest sum is the core of the article, and the thinnest node on
the way from the body to it sets the threshold. Going down from the top, every block
that reaches the threshold adds its own text and the block with the largest sum in it;
headings beside them stay too. Where a page marks articles (``article`` or ``main``),
each is searched by itself, and those that mostly hold links are teasers and left out;
inside them only blocks that mostly hold links have to reach the threshold, so that short
answers and small tables stay.
Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments never belong to the text, by element and by class name; they count
for the density of what surrounds them. A form, or an element with such a class name,
that holds an article or most of the page's unlinked text is a wrapper and stays,
unless it is named for comments or related stories, which are often marked as articles.

Character references are decoded, white space inside a block becomes one space,
and blocks are joined in page order by one line break.

Defined cases: a null, empty or markup-free page gives its plain text, empty if
none; tags cut off at the end of a page are dropped; rows that repeat give a row
each; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import slices

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|select)\b(?:\"[^\"]*\"|'[^']*'|[^>])*+(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set("address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
             "header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# A new block ends an open element of these, unless a container lies between.
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
             "option": {"option"}}
HEADINGS = set("h1 h2 h3 h4 h5 h6 header caption figcaption".split())
CONTAINERS = BLOCKS - set(CLOSED_BY)
CLOSES = {tag: [above for above, by in CLOSED_BY.items() if tag in by] for tag in set().union(*CLOSED_BY.values())}

ASIDE_ELEMENTS = set("head nav footer aside form button dialog menu".split())
ASIDE_NAMES = set("ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent gdpr notice alert "
                  "banner menu nav navbar navigation breadcrumb breadcrumbs sidebar aside complementary footer contentinfo comment comments "
                  "respond disqus reply replies share sharing social related recommended newsletter subscribe signup login search popup modal "
                  "overlay widget toolbar pagination pager copyright".split())
# These hold the articles of others, however long.
OTHERS_NAMES = set("comment comments respond disqus reply replies related recommended".split())
# Words that say where or how, not what: "left-sidebar" and "comment-list" name an aside, "no-sidebar" and "has-banner" a layout.
PLACE_NAMES = set("site page main top bottom left right primary secondary first second list box bar area block section container wrap wrapper "
                  "inner outer slot unit item items links posts stories articles icons buttons text form header".split())
# Only outside the article: an article's own header holds its title.
PAGE_HEADER = {"header", "masthead", "topbar"}


# An element is text, an aside unless it wraps the article, or an aside in any case.
TEXT, PERHAPS_ASIDE, ASIDE = range(3)


def _kind(tag: str, attributes: str, in_article: bool) -> int:
    if tag != "form" and tag in ASIDE_ELEMENTS or tag == "header" and not in_article:
        return ASIDE
    kind = PERHAPS_ASIDE if tag == "form" else TEXT
    if tag in ("article", "main", "body", "html") or "=" not in attributes:
        return kind
    for name in " ".join("".join(found) for found in NAMES.findall(attributes)).lower().split():
        parts = {part for part in re.split(r"[_-]+|\d+", name) if part}
        what = parts - PLACE_NAMES
        if what and what <= ASIDE_NAMES:
            if what & OTHERS_NAMES:
                return ASIDE
            kind = PERHAPS_ASIDE
        elif not in_article and parts & PAGE_HEADER and not what - PAGE_HEADER:
            kind = PERHAPS_ASIDE
    return kind


class Page:
    """Tree of a page: per node its parent, tag, and whether it is left out; texts in page order with their node."""

    def __init__(self, html: str):
        self.parent, self.tag, self.kind, self.article = [0], ["html"], [TEXT], [False]
        self.texts: list[tuple[int, str]] = []
        self.stack = [0]
        self.places: dict[str, list[int]] = defaultdict(list)  # of the open elements on the stack, by name
        self.containers = [0]
        at = 0
        for m in MARKUP.finditer(html):
            if m.start() > at:
                self._text(html[at:m.start()])
            at = m.end()
            if m[3]:
                self._close(m[3].lower()) if m[2] else self._open(m[3].lower(), m[4])
        if at < len(html):
            self._text(html[at:])
        self.out = self._left_out()

    def _text(self, text: str) -> None:
        self.texts.append((self.stack[-1], unescape(text)))

    def _open(self, tag: str, attributes: str) -> None:
        ended = max((self.places[above][-1] for above in CLOSES.get(tag, ()) if self.places[above]), default=0)
        if ended > self.containers[-1]:
            self._cut(ended)
        up = self.stack[-1]
        inside = self.article[up]
        self.parent.append(up)
        self.tag.append(tag)
        self.kind.append(_kind(tag, attributes, inside))
        self.article.append(inside or tag in ("article", "main"))
        if tag not in VOID and not attributes.endswith("/"):
            self.places[tag].append(len(self.stack))
            if tag in CONTAINERS:
                self.containers.append(len(self.stack))
            self.stack.append(len(self.tag) - 1)
        elif tag == "br":
            self.texts.append((up, " "))
        elif tag == "hr":
            self.texts.append((len(self.tag) - 1, ""))

    def _close(self, tag: str) -> None:
        if self.places[tag]:
            self._cut(self.places[tag][-1])

    def _cut(self, depth: int) -> None:
        """Ends the open elements from ``depth`` on."""
        for k in self.stack[depth:]:
            self.places[self.tag[k]].pop()
        while self.containers[-1] >= depth:
            self.containers.pop()
        del self.stack[depth:]

    def _left_out(self) -> list[bool]:
        """For every node whether it lies in an aside; one that wraps an article or most of the unlinked text is none."""
        n = len(self.tag)
        out, link, plain, holds = [False] * n, [False] * n, [0] * n, [False] * n
        for k in range(1, n):
            up = self.parent[k]
            out[k] = out[up] or self.kind[k] == ASIDE
            link[k] = link[up] or self.tag[k] == "a"
        for k, text in self.texts:
            if not out[k] and not link[k]:
                plain[k] += len(text.strip())
        for k in range(n - 1, 0, -1):
            if not out[k]:
                plain[self.parent[k]] += plain[k]
                holds[self.parent[k]] |= holds[k] or self.tag[k] in ("article", "main")
        for k in range(1, n):
            out[k] |= out[self.parent[k]] or self.kind[k] == PERHAPS_ASIDE and not holds[k] and 2 * plain[k] <= plain[0]
        return out

    def densities(self) -> tuple[list[float], list[bool]]:
        """Composite text density of every node, link text and link tags counting against it; and whether most of its text is linked."""
        n = len(self.tag)
        chars, link_chars, tags, link_tags = [0] * n, [0] * n, [1] * n, [int(t == "a") for t in self.tag]
        link = [False] * n
        for k in range(n):
            link[k] = self.tag[k] == "a" or k > 0 and link[self.parent[k]]
        for k, text in self.texts:
            size = len(text.strip())
            chars[k] += size
            link_chars[k] += size if link[k] else 0
        for k in range(n - 1, 0, -1):
            for total in (chars, link_chars, tags, link_tags):
                total[self.parent[k]] += total[k]
        share = link_chars[0] / max(1, chars[0])

        def density(k: int) -> float:
            c, lc = chars[k], link_chars[k]
            if not c:
                return 0.0
            base = log(c / max(1, c - lc) * lc + share * c + e)
            return c / tags[k] * log(max(1.0, c / max(1, lc) * tags[k] / max(1, link_tags[k]))) / max(1.0, log(base + e - 1))

        return [density(k) for k in range(n)], [2 * lc > c for c, lc in zip(chars, link_chars)]

    def article_nodes(self) -> list[bool]:
        """For every node whether its own text belongs to the article."""
        density, linked = self.densities()
        n = len(density)
        sums = [0.0] * n
        for k in range(n - 1, 0, -1):  # bold words and the like are part of their block, not blocks to choose
            if not self.out[k]:
                sums[self.parent[k]] += density[k] if self.tag[k] in BLOCKS else sums[k]
        core = list(range(n))  # the block with the largest sum in each subtree, the outer one of equals
        for k in range(n - 1, 0, -1):
            up = self.parent[k]
            if not self.out[k] and self.tag[core[k]] in BLOCKS and sums[core[k]] >= sums[core[up]] and sums[core[k]] > sums[up]:
                core[up] = core[k]
        marked = [k for k in range(n) if self.article[k] and not self.article[self.parent[k]] and not self.out[k] and density[k]]
        tops = [k for k in marked if not linked[k]] or marked or [0]
        threshold: dict[int, float] = {}
        for top in tops:
            k = core[top]
            threshold[top] = density[k]
            while k and self.tag[k] != "body":
                k = self.parent[k]
                threshold[top] = min(threshold[top], density[k])
        least: list[float | None] = [None] * n  # threshold of the search that reached the node
        whole, cores = [False] * n, set()
        for k in range(n):
            up = self.parent[k]
            if self.out[k]:
                continue
            if k in threshold:
                least[k] = threshold[k]
            elif k and least[up] is not None and (whole[up] or self.tag[k] not in BLOCKS or self.tag[k] in HEADINGS or density[k] >= least[up]
                                                  or self.article[up] and not linked[k]):
                least[k] = least[up]
            if least[k] is not None:
                cores.add(core[k])
                whole[k] = k in cores or k > 0 and whole[up]
        return [t is not None for t in least]

    def text(self) -> str:
        inside, block = self.article_nodes(), [0] * len(self.tag)
        for k in range(len(self.tag)):
            up = self.parent[k]
            block[k] = k if self.tag[k] in BLOCKS or not k else block[up]
        blocks: list[list[str]] = []
        last = None
        for k, text in self.texts:
            if inside[k]:
                if block[k] != last:
                    blocks.append([])
                    last = block[k]
                blocks[-1].append(text)
            elif self.tag[k] in BLOCKS:
                last = None
        return "\n".join(t for t in (" ".join("".join(b).split()) for b in blocks) if t)


def main_text(html: str | None) -> str:
    """Text of the page's article."""
    return Page(html).text() if html else ""


def extract_main_text(pages: DataFrame, html_col: str = "html", *keep: Column) -> DataFrame:
    """``keep`` with ``text`` and ``n_chars`` for every page."""
    rows = pages.select(F.struct(*keep).alias("kept"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = [main_text(h) for h in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("kept"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                             names=["kept", "text", "n_chars"])

    schema = f"kept {rows.schema['kept'].dataType.simpleString()}, text string, n_chars long"
    return rows.mapInArrow(extract, schema).select("kept.*", "text", "n_chars")
