"""Element and text extraction from stored HTML pages, as Spark jobs.

Pages are parsed once each inside ``mapInArrow`` (one Python worker per task,
a few pages at a time) with the standard library's ``html.parser``, read as
a browser would: comments, scripts and styles hold no elements or text,
markup inside text-only elements (a title, a text field) is text, entities are
decoded, void and unclosed tags are allowed.  The Python side
only locates elements and returns their raw text and attributes; every
rule applied to that text (markers, units, dates, ranks) is a native Spark
expression in ``tablewise.functions.listings``.
"""

from __future__ import annotations

from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset(("script", "style", "template"))
# Elements whose content is text up to their end tag; entities count in some.
_TEXT_ONLY = ("script", "style", "title", "textarea", "xmp", "iframe", "noembed", "noframes")
_WITH_ENTITIES = frozenset(("title", "textarea"))
# Start tags that implicitly close an open element of the same kind
# (HTML's optional end tags), with the tags that bound the search.
_SELF_CLOSING_PEERS = {
    "li": frozenset(("ul", "ol")), "p": frozenset(("div", "td", "li", "body")),
    "dt": frozenset(("dl",)), "dd": frozenset(("dl",)), "option": frozenset(("select",)),
    "tr": frozenset(("table",)), "td": frozenset(("tr", "table")), "th": frozenset(("tr", "table")),
}

# Block elements whose start ends an open paragraph.
_ENDS_PARAGRAPH = frozenset((
    "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3", "h4", "h5",
    "h6", "header", "hr", "main", "nav", "ol", "pre", "section", "table", "ul"))


class ElementIndex(HTMLParser):
    """A flat index of a page's elements: tag, attributes, the span of text
    chunks each contains and the span of elements nested inside it."""

    CDATA_CONTENT_ELEMENTS = _TEXT_ONLY

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags: list[str] = []
        self.attrs: list[dict] = []
        self.text_from: list[int] = []
        self.text_to: list[int] = []
        self.last_inside: list[int] = []
        self.chunks: list[str] = []
        self._open: list[int] = []
        self._raw_depth = 0
        self._raw_tag = ""

    # -- parser callbacks
    def handle_starttag(self, tag, attrs):
        if self._raw_depth:
            self._raw_depth += tag == self._raw_tag
            return
        ended = "p" if tag in _ENDS_PARAGRAPH else tag
        bound = _SELF_CLOSING_PEERS.get(ended)
        if bound is not None:
            for pos in range(len(self._open) - 1, -1, -1):
                open_tag = self.tags[self._open[pos]]
                if open_tag == ended:
                    self._close_to(pos)
                    break
                if open_tag in bound:
                    break
        idx = len(self.tags)
        self.tags.append(tag)
        # Of a repeated attribute, the first counts.
        self.attrs.append({k: (v if v is not None else "") for k, v in reversed(attrs)})
        self.text_from.append(len(self.chunks))
        self.text_to.append(-1)
        self.last_inside.append(idx)
        if tag in _RAW:
            self._raw_depth, self._raw_tag = 1, tag
            self._close_element(idx)
        elif tag not in _VOID:
            self._open.append(idx)
        else:
            self._close_element(idx)

    def handle_startendtag(self, tag, attrs):
        # HTML elements stay open after ``<div/>``.
        self.handle_starttag(tag, attrs)
        if tag in _TEXT_ONLY:
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag):
        if self._raw_depth:
            self._raw_depth -= tag == self._raw_tag
            return
        for pos in range(len(self._open) - 1, -1, -1):
            if self.tags[self._open[pos]] == tag:
                self._close_to(pos)
                return

    def handle_data(self, data):
        if not self._raw_depth:
            self.chunks.append(unescape(data) if self.cdata_elem in _WITH_ENTITIES else data)

    # -- helpers
    def _close_element(self, idx):
        self.text_to[idx] = len(self.chunks)
        self.last_inside[idx] = len(self.tags) - 1

    def _close_to(self, pos):
        while len(self._open) > pos:
            self._close_element(self._open.pop())

    def finish(self) -> "ElementIndex":
        self.close()
        self._close_to(0)
        return self

    # -- queries
    def text(self, idx: int) -> str:
        return "".join(self.chunks[self.text_from[idx]:self.text_to[idx]])

    def has_class(self, idx: int, token: str) -> bool:
        return token in self.attrs[idx].get("class", "").split()

    def class_text(self, idx: int) -> str:
        return " ".join(self.attrs[idx].get("class", "").split())

    def find_all(self, tag: str, pred=None, within: int | None = None) -> list[int]:
        lo, hi = (0, len(self.tags) - 1) if within is None else (within + 1, self.last_inside[within])
        return [i for i in range(lo, hi + 1) if self.tags[i] == tag and (pred is None or pred(i))]

    def find(self, tag: str, pred=None, within: int | None = None) -> int | None:
        lo, hi = (0, len(self.tags) - 1) if within is None else (within + 1, self.last_inside[within])
        for i in range(lo, hi + 1):
            if self.tags[i] == tag and (pred is None or pred(i)):
                return i
        return None


def index_page(html: str) -> ElementIndex:
    parser = ElementIndex()
    parser.feed(html or "")
    return parser.finish()


# How many pages a worker takes out of an Arrow batch at once.
PAGES_AT_ONCE = 100


def few_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into parts of few pages, so that what a worker holds beside
    a batch doesn't grow with it.  Idle workers keep no free Arrow memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)
        del batch
        pa.default_memory_pool().release_unused()


# ---------------------------------------------------------------- index pages

CARD_CLASS = "m-apartment-card"
AREA_CLASS = "m-apartment-card__area"

CARD_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("page_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()), T.StructField("card_pos", T.IntegerType()),
    T.StructField("area", T.StringType()), T.StructField("href", T.StringType()),
])


def cards_of(html: str, card_class: str = CARD_CLASS, area_class: str = AREA_CLASS) -> list[tuple]:
    """(card_pos, area text, href) for every card element, in document order."""
    page = index_page(html)
    out = []
    for pos, card in enumerate(page.find_all("div", lambda i: page.has_class(i, card_class), None), start=1):
        area_el = page.find("div", lambda i: page.has_class(i, area_class), card)
        anchor = page.find("a", None, card)
        area = page.text(area_el) if area_el is not None else None
        href = page.attrs[anchor].get("href") if anchor is not None and "href" in page.attrs[anchor] else None
        out.append((pos, area, href))
    return out


def _card_batches(batches):
    for part in few_pages(batches):
        pages = zip(*[part.column(name).to_pylist() for name in ("run_id", "page_id", "page_no", "html")])
        rows = [(run_id, page_id, page_no, *card) for run_id, page_id, page_no, html in pages for card in cards_of(html)]
        columns = zip(*rows) if rows else [()] * len(CARD_SCHEMA)
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string())
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, kinds)], names=CARD_SCHEMA.fieldNames())


def spread(pages: DataFrame) -> DataFrame:
    """Spread pages over every core when the scan yields fewer splits than
    the cluster can run (a small file stored as one row group).  A large
    store is already read in many splits and is parsed where it lands,
    without shuffling its HTML."""
    if pages.isStreaming:
        return pages
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < parallelism:
        return pages.repartition(parallelism)
    return pages


def extract_cards(pages: DataFrame) -> DataFrame:
    """One row per listing card of each index page: (run_id, page_id,
    page_no, card_pos, area, href).  Only the four needed columns cross into
    Python."""
    return spread(pages.select("run_id", "page_id", "page_no", "html")).mapInArrow(_card_batches, CARD_SCHEMA)


# ---------------------------------------------------------------- detail pages

DETAIL_TEXTS = ["article", "inner", "box"]

BOX_ID = "statistik-box"
BOX_CLASS = "box secondary"


def detail_texts(html: str) -> tuple:
    """(article text, facts text, queue box text) of a detail page: the
    first div.article; the first div.inner and the statistics box inside the
    first div.col33.  Missing elements give None."""
    page = index_page(html)
    article = page.find("div", lambda i: page.has_class(i, "article"))
    col = page.find("div", lambda i: page.has_class(i, "col33"))
    inner = box = None
    if col is not None:
        inner = page.find("div", lambda i: page.has_class(i, "inner"), col)
        box = page.find("div", lambda i: page.attrs[i].get("id") == BOX_ID
                        and page.class_text(i) == BOX_CLASS, col)
    return (page.text(article) if article is not None else None,
            page.text(inner) if inner is not None else None,
            page.text(box) if box is not None else None)


def extract_detail_texts(pages: DataFrame) -> DataFrame:
    """``article``, ``inner`` and ``box`` of each detail page, beside all columns
    of ``pages`` but ``html``.  Each page is read and parsed once."""
    kept = [field for field in pages.schema if field.name != "html"]

    def read(batches):
        for batch in few_pages(batches):
            texts = [detail_texts(page) for page in batch.column("html").to_pylist()]
            yield pa.record_batch([*[batch.column(field.name) for field in kept],
                                   *[pa.array([text[i] for text in texts], pa.string()) for i in range(len(DETAIL_TEXTS))]],
                                  names=[*[field.name for field in kept], *DETAIL_TEXTS])

    return spread(pages).mapInArrow(read, T.StructType([*kept, *[T.StructField(name, T.StringType()) for name in DETAIL_TEXTS]]))
