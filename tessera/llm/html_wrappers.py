"""Main text of web pages, extracted with wrappers inferred from the pages of each host.

A wrapper is a union-free regular expression over tags and text slots: it has
optional and repeated groups but no alternatives. It starts as the token stream
of one page and is aligned with the next one, tag by tag. A tag that only one
side has becomes an optional group, a tag that comes round again closes a
repeated group, and differing text turns into a slot.

Every task infers one wrapper per host from its own pages, and these are then
aligned with each other in the same way. A host with a third of all pages thus
sends one wrapper per batch of pages, not its pages. The wrapper says which slots
hold the article; each page is then read once more and keeps the text in them.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.landing import read_table

# A tag ends at the first > outside quotes. A quote that is never closed is an ordinary character, and a tag that
# never ends takes the rest of the page, so that every part of a page is read once.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|iframe|svg)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^'">]++|"[^"]*+"(?=[\s/>])|'[^']*+'(?=[\s/>])|['"])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements inside a line of text. All others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a new one of the same kind closes, since their end tags may be left out.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
CONTAINERS = ("ul", "ol", "table", "dl", "div", "blockquote")
# Text in elements nested deeper than this belongs to the element at this depth.
MAX_DEPTH = 60
ARTICLE = frozenset(["article", "main"])
PLAIN, MARKED, FRAMED = "plain", "marked", "framed"
ASIDE_TAGS = frozenset("head nav header footer aside form button select textarea dialog menu".split())
ASIDE_LABELS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies "
    "consent disqus footer header menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)


def read_texts(page: str) -> Iterator[tuple[tuple[str, ...], str, bool, int, int]]:
    """The text pieces of a page: path of open block elements, text, whether in a link, number of block and element.

    A path element is the tag, followed by its labels (class, id, role) if they hint at its role.
    """
    stack: list[tuple[str, str, int]] = []
    opened: dict[str, list[int]] = {}
    path: tuple[str, ...] = ()
    links = block = place = element = 0
    for token in TOKEN.finditer(page):
        if token.start() > place:
            yield path, page[place : token.start()], links > 0, block, element
        place = token.end()
        name = (token.group(3) or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                links = 0 if token.group(2) else 1
            elif name == "br":
                yield path, " ", links > 0, block, element
            continue
        block += 1
        links = 0
        if name in EMPTY:
            continue
        last = opened[name][-1] if opened.get(name) else None
        if token.group(2):
            if last is None:
                continue
            _close_from(last, stack, opened)
        else:
            if name in SELF_CLOSING and last is not None and not any(opened.get(n) and opened[n][-1] > last for n in CONTAINERS):
                _close_from(last, stack, opened)
            opened.setdefault(name, []).append(len(stack))
            stack.append((name, _element_key(name, token.group(4)), block))
        path = tuple(entry[1] for entry in stack[:MAX_DEPTH])
        element = stack[-1][2] if stack else 0
    if place < len(page):
        yield path, page[place:], links > 0, block, element


def _close_from(place: int, stack: list[tuple[str, str, int]], opened: dict[str, list[int]]) -> None:
    """Closes the open element at ``place`` and everything inside it."""
    while len(stack) > place:
        opened[stack.pop()[0]].pop()


def _element_key(name: str, attributes: str) -> str:
    if "=" not in attributes:
        return name
    words = {w for found in LABELS.findall(attributes) for w in re.split(r"[^a-z]+", "".join(found).lower())}
    return ".".join([name, *sorted(words & ASIDE_LABELS)])


class Wrapper:
    """One element of a wrapper with its slot and its inner elements in order."""

    def __init__(self, key: str) -> None:
        self.key = key
        self.optional = False
        self.repeated = False
        self.text: str | None = None
        self.is_slot = False
        self.chars = 0
        self.link_chars = 0
        self.inner: list[Wrapper] = []

    @classmethod
    def of_page(cls, page: str) -> Wrapper:
        """The token stream of one page, its repeats folded."""
        root = cls("")
        places: dict[tuple[str, ...], int] = {}
        elements: dict[tuple[str, ...], int] = {}
        for path, text, linked, _, element in read_texts(page):
            text = " ".join(text.split())
            if not text:
                continue
            node = root
            for depth, key in enumerate(path):
                node = node._enter(key, places, path[:depth])
            node.repeated |= elements.setdefault(path, element) != element
            node._add_text(text, len(text), len(text) if linked else 0)
        return root

    def _enter(self, key: str, places: dict[tuple[str, ...], int], above: tuple[str, ...]) -> Wrapper:
        for place, child in enumerate(self.inner):
            if child.key == key:
                last = places.get(above, 0)
                if place < last:
                    for between in self.inner[place : last + 1]:
                        between.repeated = True
                places[above] = place
                return child
        self.inner.append(Wrapper(key))
        places[above] = len(self.inner) - 1
        return self.inner[-1]

    def _add_text(self, text: str | None, chars: int, link_chars: int) -> None:
        if self.chars and (self.text != text or text is None):
            self.is_slot = True
        self.text = text if not self.is_slot else None
        self.chars += chars
        self.link_chars += link_chars

    def align(self, other: Wrapper) -> None:
        """Generalises this wrapper so that it also matches everything ``other`` matches."""
        if other.chars:
            self.is_slot |= other.is_slot
            self._add_text(other.text, other.chars, other.link_chars)
        self.optional |= other.optional
        self.repeated |= other.repeated
        keys = {child.key: place for place, child in enumerate(self.inner)}
        seen = set()
        place = 0
        for child in other.inner:
            seen.add(child.key)
            if child.key in keys:
                mine = next(c for c in self.inner if c.key == child.key)
                mine.align(child)
                place = self.inner.index(mine) + 1
            else:
                child.optional = True
                self.inner.insert(place, child)
                place += 1
        for mine in self.inner:
            mine.optional |= mine.key not in seen

    def expression(self) -> str:
        """The wrapper as text: ``?`` marks optional parts, ``+`` repeated ones and ``#`` text slots."""
        parts = ["#" if self.is_slot else json.dumps(self.text)] if self.chars else []
        body = " ".join(parts + [child.expression() for child in self.inner])
        if not self.key:
            return body
        return f"<{self.key}>({body})" + "+" * self.repeated + "?" * self.optional

    def to_list(self) -> list:
        own = [self.key, self.optional, self.repeated, self.text, self.is_slot, self.chars, self.link_chars]
        return [*own, [child.to_list() for child in self.inner]]

    @classmethod
    def from_list(cls, values: list) -> Wrapper:
        node = cls(values[0])
        _, node.optional, node.repeated, node.text, node.is_slot, node.chars, node.link_chars, inner = values
        node.inner = [cls.from_list(child) for child in inner]
        return node

    def weight(self) -> int:
        """Length of all text in this element that is not in links."""
        return self.chars - self.link_chars + sum(child.weight() for child in self.inner)

    def article_slots(self) -> list[tuple[tuple[str, ...], str]]:
        """Paths of the slots that can hold the article, each with its kind.

        PLAIN slots are outside marked articles, MARKED ones inside. FRAMED slots are in a marked
        article that lies in an element with the label or tag of a notice, form or the like: a frame
        around the article, or an aside with articles of its own. Other slots of such elements are
        out, unless the element holds most of the host's text. Menus and unmarked slots that are
        mostly links are out too.
        """
        slots: list[tuple[tuple[str, ...], str, Wrapper]] = []
        total = self.weight()

        def walk(node: Wrapper, path: tuple[str, ...], marked: bool, framed: bool) -> None:
            tag, *labels = node.key.split(".")
            heading = tag == "header" and marked and not labels
            if tag in ASIDE_TAGS and tag != "form" and not heading:
                return
            if (labels and tag not in ARTICLE and tag not in ("html", "body") or tag == "form") and 2 * node.weight() <= total:
                if framed and any(key.split(".")[0] == "article" for key in path):
                    return
                marked, framed = False, True
            marked = marked or tag in ARTICLE
            if node.chars and (marked or not framed):
                slots.append((path, FRAMED if framed else MARKED if marked else PLAIN, node))
            for child in node.inner:
                walk(child, (*path, child.key), marked, framed)

        walk(self, (), False, False)
        return [(path, kind) for path, kind, node in slots if kind != PLAIN or 2 * node.link_chars <= node.chars]


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per ``host``, as JSON, from all rows of ``pages`` (``host``, ``html``)."""

    def align_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wrappers: dict[str, Wrapper] = {}
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                wrapper = Wrapper.of_page(page or "")
                if host in wrappers:
                    wrappers[host].align(wrapper)
                else:
                    wrappers[host] = wrapper
            values = [json.dumps(wrapper.to_list()) for wrapper in wrappers.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.string()), pa.array(values, pa.string())], names=["host", "wrapper"])

    def align_host(table: pa.Table) -> pa.Table:
        merged: Wrapper | None = None
        for value in sorted(table.column("wrapper").to_pylist()):
            wrapper = Wrapper.from_list(json.loads(value))
            if merged is None:
                merged = wrapper
            else:
                merged.align(wrapper)
        return pa.table({"host": table.column("host")[:1], "wrapper": pa.array([json.dumps(merged.to_list())], pa.string())})

    schema = "host string, wrapper string"
    return pages.select("host", "html").mapInArrow(align_batch, schema).groupBy("host").applyInArrow(align_host, schema)


def extract_text(page: str, slots: dict[tuple[str, ...], str]) -> str:
    """The text in the given slots: one line per block, white space folded, character references decoded.

    Pages of one host can have different layouts: a page with text in marked slots keeps only that,
    any other page keeps the text of its plain slots. Framed text counts where it is longer than that.
    """
    pieces = [(slots[path], text, block) for path, text, _, block, _ in read_texts(page) if path in slots]
    sizes = dict.fromkeys((PLAIN, MARKED, FRAMED), 0)
    for kind, text, _ in pieces:
        sizes[kind] += len(text.strip())
    wanted = {MARKED if sizes[MARKED] else PLAIN}
    if sizes[FRAMED] > sum(sizes[kind] for kind in wanted):
        wanted = {MARKED, FRAMED}
    blocks: list[str] = []
    parts: list[str] = []
    current = None
    for kind, text, block in pieces:
        if block != current:
            blocks.append("".join(parts))
            parts, current = [], block
        if kind in wanted:
            parts.append(text)
    blocks.append("".join(parts))
    lines = (" ".join(html.unescape(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the article ``text`` of every row of ``pages``.

    The text leaves out menus, headers, footers, sidebars, notices, adverts,
    forms, comments of readers and markup. Each block element is one line.

    NULL and empty pages have an empty text. Pages with a NULL or odd ``url``
    share one wrapper. Repeated rows are extracted each on their own. Extra
    columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    sited = pages.select("page_id", "url", "html", host.alias("host"))

    def slots_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [
                json.dumps(Wrapper.from_list(json.loads(wrapper)).article_slots())
                for wrapper in batch.column("wrapper").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(values, pa.string())], names=["slot_host", "slots"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsed: dict[str, dict[tuple[str, ...], str]] = {}
        for batch in batches:
            texts = []
            for page, slots in zip(batch.column("html").to_pylist(), batch.column("slots").to_pylist()):
                if slots not in parsed:
                    if len(parsed) > 1000:
                        parsed.clear()
                    parsed[slots] = {tuple(path): kind for path, kind in json.loads(slots or "[]")}
                texts.append(extract_text(page or "", parsed[slots]))
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text"])

    slots = infer_wrappers(sited).mapInArrow(slots_of, "slot_host string, slots string")
    joined = sited.join(slots, F.col("host") == F.col("slot_host"), "left").select("page_id", "url", "html", "slots")
    return joined.mapInArrow(extract, "page_id bigint, url string, text string")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of every page."""
    return extract_articles(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
