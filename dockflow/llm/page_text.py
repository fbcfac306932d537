"""Main text of web pages, told from the page template by comparing pages of the same host."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.tables import saved, small
from dockflow.llm.url_rules import url_host

#: A text is part of the template if at least so many pages have it in the same place.
LEAST_PAGES = 4
#: Ends the path of texts with line breaks, such as verse or addresses; they always count as content.
BROKEN = "/br"
#: Texts of elements nested deeper count as blocks of their ancestor's.
DEEPEST = 100

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var br wbr img".split())
#: Elements that never hold article text.
ASIDE = frozenset("nav header footer aside form script style noscript template iframe object svg canvas button select textarea menu dialog title head".split())
#: Elements that hold the running text of an article.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th caption figcaption".split())
#: Words in a class, id or role that mark page furniture.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs sidebar footer "
    "cookie cookies consent notice notices alert popup modal newsletter subscribe signup login share sharing social comment comments disqus".split()
)
#: Marks of links to other pages; "related-work" is none.
RELATED = re.compile(r"(?:^|\s)related(?:[-_]?(?:posts?|articles?|stories|links?|pages?|items?|news|content))?(?=\s|$)")


@dataclass
class Element:
    """An element with its texts and child elements in page order."""

    tag: str
    name: str = ""
    aside: bool = False
    marked: bool = False
    items: list[str | Element] = field(default_factory=list)


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("html")]
        self.proper = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:  # a new block ends an open paragraph
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag == "p":
                    del self.open[i:]
                if i >= len(self.open) or self.open[i].tag not in INLINE:
                    break
        marks = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value).lower()
        inside_article = any(x.tag in ("article", "main") for x in self.open)
        marked = not FURNITURE.isdisjoint(re.findall(r"[a-z]+", marks)) or bool(RELATED.search(marks))
        element = Element(tag, f"{tag}.{marks}", tag in ASIDE and not (tag == "header" and inside_article), marked)
        self.proper |= tag in ("article", "main") and not marked
        if len(self.open) < DEEPEST or tag in VOID:
            self.open[-1].items.append(element)
        elif not (element.aside or element.marked):  # its texts go to the ancestor, parted from others by an empty element
            self.open[-1].items.append(Element("br" if tag in INLINE else tag))
            element.items = self.open[-1].items
        if tag not in VOID:
            self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                if i >= DEEPEST and tag not in INLINE:
                    self.open[-1].items.append(Element(tag))
                break

    def handle_data(self, data: str) -> None:
        self.open[-1].items.append(data)


def _set_furniture_aside(root: Element, proper: bool) -> None:
    """Set marked elements aside, but not those around an article or main element or most of the page's text.

    If the page has a ``proper`` article, one without marks, then articles that
    are marked, such as readers' comments, don't count and neither does their text.
    """
    marked = []

    def measure(element: Element) -> tuple[int, bool]:
        comment = proper and element.marked and element.tag == "article"
        size, article = 0, element.tag in ("article", "main") and not comment
        for item in element.items:
            if isinstance(item, str):
                size += len("".join(item.split()))
            elif not item.aside:
                more, inside = measure(item)
                size, article = size + more, article or inside
        if element.marked and not article and element.tag not in ("html", "body", "article", "main"):
            marked.append((element, size))
        return (0, False) if comment else (size, article)

    whole, _ = measure(root)
    for element, size in marked:
        element.aside = 2 * size <= whole


def parse(html: str) -> Element:
    """The element tree of a page; a tag cut off at the end is dropped."""
    tree = _Tree()
    root = tree.open[0]
    tree.feed(re.sub(r"<[a-zA-Z/!?][^<>]*\Z", "", html))
    tree.close()
    _set_furniture_aside(root, tree.proper)
    return root


def blocks(element: Element, path: str = "") -> Iterator[tuple[str, str]]:
    """Path and text of each block of article text below ``element``, white space turned into single spaces.

    The path of a text whose words are parted only by a line break ends in ``BROKEN``.
    """
    text: list[str | None] = []  # None is a line break

    def walk(at: Element, path: str) -> Iterator[tuple[str, str]]:
        for item in at.items:
            if isinstance(item, str):
                text.append(item)
            elif item.tag == "br":
                text.append(None)
            elif item.tag in INLINE and not item.aside:
                yield from walk(item, path)
            else:
                yield from flush(path)
                if not item.aside:
                    below = f"{path}/{item.name}"
                    yield from walk(item, below)
                    yield from flush(below)

    def flush(path: str) -> Iterator[tuple[str, str]]:
        whole = " ".join("".join(" " if x is None else x for x in text).split())
        unbroken = " ".join("".join(x or "" for x in text).split())
        text.clear()
        if whole:
            yield path if whole == unbroken else path + BROKEN, whole

    yield from walk(element, path)
    yield from flush(path)


def _number(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def slot(path: str, text: str) -> int:
    """A number for ``text`` at ``path``."""
    return _number(f"{path}\n{text}")


def _places(html: str) -> set[tuple[str, str]]:
    """Path and text of the blocks that may belong to a template."""
    return {(path, text) for path, text in blocks(parse(html)) if not path.endswith(BROKEN)}


def template_texts(pages: list[str]) -> list[str]:
    """Texts that at least ``LEAST_PAGES`` of the ``pages`` have in the same place, and most of those that have the place."""
    found = [_places(page) for page in set(pages)]
    slots, places = Counter(x for page in found for x in page), Counter(path for page in found for path in {path for path, _ in page})
    return sorted({text for (path, text), n in slots.items() if n >= LEAST_PAGES and 2 * n > places[path]})


def main_text(html: str, template: set[int]) -> str:
    """Blocks of the article, joined by blank lines.

    If the page has an article or main element, only its text counts.  Blocks
    whose ``slot`` is in the template are left out, except the ``PROSE`` of an
    article: a heading or closing line that pages repeat belongs to each of them.
    """
    article, other = [], []
    for path, text in blocks(parse(html)):
        inside = "/article." in path or "/main." in path
        prose = inside and path.rpartition("/")[2].partition(".")[0] in PROSE
        if prose or slot(path, text) not in template:
            (article if inside else other).append(text)
    return "\n\n".join(article or other)


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each place of a page, with a NULL slot, and for each text in it."""
    for batch in batches:
        for low in range(0, len(batch), 100):
            hosts, places, slots, parts = [], [], [], []
            for page in batch.slice(low, 100).to_pylist():
                found = _places(page["html"])
                numbers = {path: _number(path) for path, _ in found}
                places += [*numbers.values(), *(numbers[path] for path, _ in found)]
                slots += [*[None] * len(numbers), *(slot(path, text) for path, text in found)]
                hosts += [page["host"]] * (len(numbers) + len(found))
                parts += [page["part"]] * (len(numbers) + len(found))
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(places, pa.int64()), pa.array(slots, pa.int64()), pa.array(parts, pa.float64())], ["host", "place", "slot", "part"])


def host_templates(hosted: DataFrame) -> DataFrame:
    """The template of each host, learned from all its pages: host, template (slots).

    A text belongs to it if at least ``LEAST_PAGES`` pages have it in the same
    place, and most of the pages that have the place; so each layout of a host
    is judged by its own pages.  Equal pages count as one.
    """
    pages = hosted.where(F.length("html") > 0).select("host", "html", F.xxhash64("html").alias("digest"))
    copies = saved(pages.groupBy("host", "digest").agg((1 / F.count("*")).alias("part")).where("part < 1"), "page_text_copies")
    pages = pages.join(small(copies), ["host", "digest"], "left").select("host", "html", F.coalesce("part", F.lit(1.0)).alias("part"))
    counted = pages.mapInArrow(_count_slots, "host string, place long, slot long, part double").groupBy("host", "place", "slot")
    counted = saved(counted.agg(F.round(F.sum("part")).alias("n")).where(F.col("n") >= LEAST_PAGES), "page_text_slots")
    places = counted.where("slot IS NULL").select("host", "place", F.col("n").alias("pages"))
    constant = counted.where("slot IS NOT NULL").join(places, ["host", "place"]).where("2 * n > pages")
    return constant.groupBy("host").agg(F.collect_list("slot").alias("template"))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: page_id, url, text.

    Texts that are constant over the pages of a host are its template; the
    varying ones hold content.  Navigation, advertisements and the like also
    vary from page to page, so elements that are page furniture by tag, class
    or id are left out of both, unless the class or id is that of a wrapper
    around the article or most of the text.  If a page has an article or main element, only
    its text counts.

    Character references are decoded.  A NULL or empty page has an empty text;
    pages without a host share a template.  Repeated rows are each returned.
    """
    hosted = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    templates = small(saved(host_templates(hosted), "page_text_templates"))

    @F.arrow_udf("string")
    def extract(html: pa.Array, template: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "", set(known.as_py() or ())) for page, known in zip(html, template)], pa.string())

    return hosted.join(templates, "host", "left").select("page_id", "url", extract("html", "template").alias("text"))
