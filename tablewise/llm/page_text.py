"""Main text of web pages, without what a site repeats on its pages.

Menus, footers and notices recur on many pages of a host.  Each page's
elements are hashed with all they contain, Spark counts with how many different
texts of the host each hash occurs, and elements that many share are deleted.
Copies of a page or an article have one text, so they make no template.
What is known by its tag or class to be no article text goes as well.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.corpus import attach, read_corpus
from tablewise.llm.texts import small_batches
from tablewise.session import materialize
from tablewise.shipping import ship_package

# An element is part of the template if pages with this many of the host's
# different texts, and this share of them, have it.
TEMPLATE_TEXTS, TEMPLATE_SHARE = 3, 0.3

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^<]*\Z", re.S)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "noembed", "noframes"}
_BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr",
    "html", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "tbody", "td", "tfoot",
    "th", "thead", "tr", "ul",
}
# What an element ends when it starts, as their end tags may be left out.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_CONTAINERS = {"article", "body", "div", "main", "ol", "section", "table", "td", "th", "ul", "dl", "nav", "aside", "header",
               "footer", "form", "blockquote"}
# These hold the text itself.
_ROOTS = {"html", "body", "main", "article"}
_NO_TEXT = _RAW | {"aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "select", "svg", "template",
                   "object", "canvas", "audio", "video", "math"}
_NO_TEXT_CLASS = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
    r"nav\w*|menu|breadcrumbs?|sidebar|footer|masthead|comments?|disqus|related|share|sharing|social|pagination|pager|"
    r"widget|skip-link)(?![a-z])")
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


@dataclass(slots=True)
class Element:
    tag: str
    attributes: str
    start: int
    end: int = -1


def parse(page: str) -> tuple[list[Element], list[tuple[int, int, str]]]:
    """The elements of a page in order, and all markup as start, end and tag.
    Elements left open end with their parent or the page."""
    elements, marks, stack, at = [], [], [], 0
    while token := _TOKEN.search(page, at):
        at = token.end()
        tag = (token["tag"] or "").lower()
        marks.append((token.start(), at, tag))
        if not tag:
            continue
        if token["close"]:
            if any(element.tag == tag for element in stack):
                while True:
                    last = stack.pop()
                    last.end = at if last.tag == tag else token.start()
                    if last.tag == tag:
                        break
            continue
        ended = _ENDS.get(tag, set()) | ({"p"} if tag in _BLOCKS else set())
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth].tag in ended:
                for last in stack[depth:]:
                    last.end = token.start()
                del stack[depth:]
                break
            if stack[depth].tag in _CONTAINERS:
                break
        element = Element(tag, token["attributes"], token.start())
        elements.append(element)
        if tag in _VOID:
            element.end = at
        elif tag in _RAW:
            close = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.I).search(page, at)
            start, at = at, close.end() if close else len(page)
            marks[-1] = (marks[-1][0], at, tag)
            element.end = at
        else:
            stack.append(element)
    for element in stack:
        element.end = len(page)
    return elements, marks


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def page_hashes(page: str) -> tuple[int, list[int]]:
    """A hash of the page's text, and one of each block element that may be
    part of a template, with all it contains."""
    parsed = parse(page)
    return _digest(main_text(page, parsed=parsed)), list({
        _digest(page[e.start:e.end]) for e in parsed[0] if e.tag in _BLOCKS - _ROOTS})


def main_text(page: str, template: frozenset[int] = frozenset(),
              parsed: tuple[list[Element], list[tuple[int, int, str]]] | None = None) -> str:
    """Blocks of article text, one per line."""
    elements, marks = parsed or parse(page)
    articles = [e for e in elements if e.tag == "article"] or [e for e in elements if e.tag == "main"]
    dropped, inside = [], 0
    for element in elements:
        if element.start < inside:
            continue
        names = " ".join(_NAMES.findall(element.attributes)).lower() if "=" in element.attributes else ""
        in_article = any(a.start < element.start < a.end for a in articles)
        if element.tag in _NO_TEXT or element.tag == "header" and not in_article \
                or names and element.tag not in _ROOTS and _NO_TEXT_CLASS.search(names) \
                or template and element.tag in _BLOCKS - _ROOTS and _digest(page[element.start:element.end]) in template:
            dropped.append((element.start, element.end))
            inside = element.end

    blocks, block, at = [], [], 0
    gone, kept = iter([*dropped, (len(page) + 1, 0)]), iter([*_outermost(articles), (len(page) + 1, 0)])
    skip, root = next(gone), next(kept)
    for start, end, tag in [*marks, (len(page), len(page), "html")]:
        if at < start:
            while at >= skip[1] and skip[0] <= len(page):
                skip = next(gone)
            while at >= root[1] and root[0] <= len(page):
                root = next(kept)
            if not skip[0] <= at < skip[1] and (not articles or root[0] <= at < root[1]):
                block.append(page[at:start])
        if tag in _BLOCKS:
            blocks.append("".join(block))
            block = []
        elif tag == "br":
            block.append(" ")
        at = end
    lines = (" ".join(html.unescape(text).split()) for text in blocks)
    return "\n".join(line for line in lines if line)


def _outermost(elements: list[Element]) -> list[tuple[int, int]]:
    found, end = [], 0
    for element in elements:
        if element.start >= end:
            found.append((element.start, element.end))
            end = element.end
    return found


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page.

    ``pages`` has these and ``html``; a null page has no text.  Pages whose
    address names no host share no template.  Repeated rows are kept.  Other columns are left out.
    """
    ship_package(pages.sparkSession)
    host = F.nullif(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, "html"):
                found = [page_hashes(page) for page in part.column("html").to_pylist()]
                yield pa.record_batch([part.column("host"), pa.array([text for text, _ in found], pa.int64()),
                                       pa.array([elements for _, elements in found], pa.list_(pa.int64()))],
                                      names=["host", "content", "hashes"])

    sites = pages.where("host IS NOT NULL")
    hashed = materialize(sites.select("host", "html").mapInArrow(hashes, "host string, content long, hashes array<long>"))
    total = materialize(hashed.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("texts"))
                        .where(F.col("texts") >= TEMPLATE_TEXTS))
    shared = hashed.select("host", "content", F.explode("hashes").alias("hash")).distinct().groupBy("host", "hash").count() \
        .where(F.col("count") >= TEMPLATE_TEXTS).join(total, "host").where(F.col("count") >= TEMPLATE_SHARE * F.col("texts"))
    # A page has a bounded number of elements, so few can reach the share.
    templates = materialize(shared.groupBy("host").agg(F.collect_list("hash").alias("template")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, "html"):
                text = [main_text(page, frozenset(template or ())) for page, template in
                        zip(part.column("html").to_pylist(), part.column("template").to_pylist())]
                yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(text, pa.string())],
                                      names=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return attach(pages, templates, ["host"], "left").select("page_id", "url", "html", "template") \
        .mapInArrow(read, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(read_corpus(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
