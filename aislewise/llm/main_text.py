"""The main text of web pages, by boosted trees over the nodes of the page.

Every block element is described by its tag, the words in its class, id and
role, its depth, its siblings, and the text and links below it.  Boosted trees
estimate whether it holds main text.  The choices are then made together for
the whole page: what is below a dropped element is dropped as well, and the
most likely labelling under that rule wins.
"""

from __future__ import annotations

import collections
import functools
import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.boosting import BoostedTrees

BLOCKS = frozenset("html body main article section aside nav header footer div p ul ol li dl dt dd table thead tbody tfoot tr td th "
                   "h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption address details summary form fieldset hr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of a page's text.
SILENT = frozenset("script style template noscript head title button select textarea option svg iframe object canvas label".split())
#: What a head may hold; anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("head base basefont bgsound link meta noframes noscript script style template title".split())
#: An element that starts ends an open one of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Words in class, id and role that tell kinds of elements.
TOKENS = {
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager tabs toc",
    "head": "header masthead topbar banner logo branding",
    "foot": "footer colophon copyright legal bottom contentinfo",
    "side": "sidebar side aside rail widget complementary related recommended popular trending more",
    "notice": "cookie cookies consent notice alert gdpr popup modal overlay paywall subscribe newsletter signup",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion dfp",
    "talk": "comment comments reply replies discussion disqus respond reviews",
    "share": "share sharing social follow tags meta byline author",
    "form": "form search login signin register contact",
    "main": "article main content post entry story text body prose page",
}
_KIND = {word: k for k, words in enumerate(TOKENS.values()) for word in words.split()}
_TAGS = {tag: k for k, tag in enumerate("article main section div p li td h1 h2 h3 nav aside header footer form ul table blockquote pre".split())}
_SPLIT = re.compile(r"[^a-z]+")


class Page(HTMLParser):
    """The block elements of a page, and its blocks of text in order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.kinds = ["html"], [-1], [()]
        self.texts: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.open, self.places = ["html"], [0]
        self.where = collections.defaultdict(list, html=[0])  # places in ``open`` of each tag
        self.silent, self.linked, self.parts, self.in_links = 0, 0, [], 0
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self):
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.texts.append((self.places[-1], text, self.in_links))
            self.parts, self.in_links = [], 0

    def _pop(self, at: int):
        for tag in self.open[at:]:
            self.where[tag].pop()
            self.silent -= tag in SILENT
            self.linked -= tag == "a"
        if any(tag in BLOCKS for tag in self.open[at:]):
            self._end_block()
        del self.open[at:], self.places[at:]

    def _last(self, tags) -> int:
        """The place of the innermost open element of these kinds, 0 if none is open."""
        return max((self.where[tag][-1] for tag in tags if self.where[tag]), default=0)

    def _end_head(self):
        self._pop(self.where["head"][0])

    def handle_starttag(self, tag, attrs):
        if self.where["head"] and tag not in IN_HEAD and (tag == "body" or not self._last(("noscript", "template"))):
            self._end_head()
        if tag in VOID:
            self.parts.append(" ")
            if tag == "hr":
                self._end_block()
            return
        if tag in ("html", "body") and self.where[tag]:
            return
        if tag in BLOCKS or tag == "body":
            if self.where["p"]:
                self._pop(self.where["p"][0])
            ended = self._last(ENDS.get(tag, ()))
            if ended > self._last(("ul", "ol", "dl", "table")):
                self._pop(ended)
            self._end_block()
            words = [w for name, value in attrs if name in ("class", "id", "role") and value for w in _SPLIT.split(value.lower())]
            self.tags.append(tag)
            self.parents.append(self.places[-1])
            self.kinds.append(tuple({_KIND[w] for w in words if w in _KIND}))
            self.places.append(len(self.tags) - 1)
        else:
            self.places.append(self.places[-1])
        self.where[tag].append(len(self.open))
        self.open.append(tag)
        self.silent += tag in SILENT
        self.linked += tag == "a"

    def handle_endtag(self, tag):
        if self._last((tag,)) and tag != "body":
            self._pop(self.where[tag][-1])

    def handle_data(self, data):
        if self.open[-1] == "head" and data.strip():
            self._end_head()
        if not self.silent:
            self.parts.append(data)
            if self.linked:
                self.in_links += len(data.strip())


def node_features(page: Page) -> np.ndarray:
    """A row for each block element of a page."""
    n, kinds, tags = len(page.tags), len(TOKENS), len(_TAGS)
    parents = page.parents
    # Below each element: characters, those in links, blocks, elements, stops.
    sums = [[0, 0, 0, 1, 0] for _ in range(n)]
    for node, text, linked in page.texts:
        own = sums[node]
        own[0] += len(text)
        own[1] += min(linked, len(text))
        own[2] += 1
        own[4] += text.count(".") + text.count(",")
    for node in range(n - 1, 0, -1):
        up = sums[parents[node]]
        for k, v in enumerate(sums[node]):
            up[k] += v
    out = np.zeros((n, 2 * kinds + 2 * tags + 11))
    sums, parent = np.array(sums, float), np.array(parents).clip(0)
    depth, place, children = [0] * n, [0] * n, [0] * n
    for node in range(1, n):
        up = parents[node]
        depth[node], place[node] = depth[up] + 1, children[up]
        children[up] += 1
        out[node, kinds:2 * kinds] = np.maximum(out[up, :kinds], out[up, kinds:2 * kinds]) if page.kinds[up] or up else 0
        for k in page.kinds[node]:
            out[node, k] = 1
        if page.tags[node] in _TAGS:
            out[node, 2 * kinds + _TAGS[page.tags[node]]] = 1
        above = out[up, 2 * kinds:2 * kinds + 2 * tags].reshape(2, tags)
        out[node, 2 * kinds + tags:2 * kinds + 2 * tags] = above.max(axis=0)
    characters, links, blocks, elements, stops = sums.T
    out[:, -11:] = np.stack([
        np.log1p(characters), links / np.maximum(characters, 1), np.log1p(characters / elements), np.log1p(blocks),
        stops / np.maximum(characters, 1), characters / max(characters[0], 1), characters / np.maximum(characters[parent], 1),
        np.array(depth), np.array(place), np.array(children)[parent], np.log1p(characters[parent] / elements[parent])], axis=1)
    return out


def decode(parents: list[int], odds: np.ndarray) -> list[bool]:
    """The likeliest choice of elements in which nothing below a dropped one is kept."""
    keep, drop = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
    for node in range(len(parents) - 1, 0, -1):
        keep[parents[node]] += max(keep[node], drop[node])
        drop[parents[node]] += drop[node]
    kept = [bool(keep[0] >= drop[0])]
    for node in range(1, len(parents)):
        kept.append(kept[parents[node]] and bool(keep[node] >= drop[node]))
    return kept


@functools.lru_cache(maxsize=1)
def node_model(pages: int = 1_500) -> BoostedTrees:
    """Trees learned from made-up pages of many layouts (see ``layouts``)."""
    from aislewise.llm.layouts import sample_pages

    rows, labels = [], []
    for html, main in sample_pages(pages):
        page = Page(html)
        holds = np.zeros(len(page.tags), bool)
        for node, text, _ in page.texts:
            if text in main:
                while node >= 0 and not holds[node]:
                    holds[node] = True
                    node = page.parents[node]
        features = node_features(page)
        used = features[:, -11] > 0  # elements with text below them
        rows.append(features[used])
        labels.append(holds[used])
    return BoostedTrees(trees=80, depth=5).fit(np.concatenate(rows), np.concatenate(labels).astype(float))


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Replace ``html`` of every row of ``pages`` by ``text``, its main text,
    and ``n_chars``, the characters of that; other columns stay, except earlier
    ones of these names.

    White space within a block becomes one space, and blocks are joined by an
    empty line.  Null, empty and textless pages give an empty text.
    """
    sent = pages.sparkSession.sparkContext.broadcast(model or node_model())
    pages = pages.drop("text", "n_chars")
    at = pages.columns.index("html")
    others = [f for f in pages.schema if f.name != "html"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others] + ["text string", "n_chars long"])

    def run(batches):
        model = sent.value
        for batch in batches:
            texts = []
            for first in range(0, batch.num_rows, 500):
                parsed = [Page(html.as_py() or "") for html in batch.column(at)[first:first + 500]]
                features = [node_features(page) for page in parsed]
                ends = np.cumsum([len(f) for f in features])[:-1]
                for page, odds in zip(parsed, np.split(model.predict(np.concatenate(features)), ends)):
                    kept = decode(page.parents, odds)
                    texts.append("\n\n".join(text for node, text, _ in page.texts if kept[node]))
            kept = [c for k, c in enumerate(batch.columns) if k != at]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             [*(f.name for f in others), "text", "n_chars"])

    return pages.mapInArrow(run, schema)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html"))
