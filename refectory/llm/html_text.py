"""Main text of web pages by wrapper induction.

Pages of one host share templates.  One page of each layout is the reference, and simple tree
matching aligns the DOM tree of every other page with it: two elements can match if their
tags agree, and their children are matched in order so that the most elements match.  A text
that most pages of the layout hold at the same matched element is constant and belongs to the
template; what varies fills its slots and is content.

Slots of menus, headers, footers, side bars, notices, adverts, forms and reader comments vary
too, so elements with such a role are left out as well.
"""

from __future__ import annotations

import html
import re
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refectory.llm.stored import stored

# A template's texts are on at least so many different pages.
LEAST_PAGES = 3
# An element of at least so many links and little else is a menu.
MENU_LINKS = 3
# Reference pages and templates of up to this many bytes are sent to all tasks.
BROADCAST_BYTES = 32 << 20

_RAW = "script|style|noscript|template|iframe|textarea"
_ATTRIBUTES = r"(?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b{_ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*)(?P<attributes>{_ATTRIBUTES})>|<[!?][^<>]*>",
    re.IGNORECASE | re.DOTALL,
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body br dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
_ENDS_PARAGRAPH = _BLOCKS - {"br"}
_SKIPPED_TAGS = frozenset("head nav header footer aside menu button select dialog svg object".split())
_ROLE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_SKIPPED_ROLES = frozenset(
    "ad ads adv advert advertisement banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies discussion "
    "disqus feedback footer header menu nav navbar navigation newsletter notice popup promo promoted related replies respond share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget complementary search".split()
)


# In a class like "has-sidebar" these say something about the page, not what the element is.
_ABOUT_PAGE = frozenset("has have no not with without".split())
# An article with one of these roles is not the page's own.
_OTHER_ARTICLES = frozenset("ad ads comment comments related replies respond".split())


class Node:
    """An element, or a text with the tag ``#text``.

    ``named`` tells that a class, id or role names a part to skip, ``size`` is the length of
    the text outside skipped tags and ``linked`` the part of it in ``links`` links.
    ``elements`` counts the element and those in it, ``shape`` is equal for equal trees of
    tags, and ``place`` is the matching element of the reference page, -1 without one.
    """

    __slots__ = ("tag", "text", "children", "named", "skipped", "size", "links", "linked", "has_main", "elements", "shape", "place")

    def __init__(self, tag: str, text: str = "", named: bool = False):
        self.tag, self.text, self.named = tag, text, named
        self.children: list[Node] = []
        self.skipped = self.has_main = False
        self.size, self.links, self.linked = len(text.strip()), 0, 0
        self.elements, self.shape, self.place = 1, 0, -1

    def parts(self) -> list[Node]:
        return [child for child in self.children if child.tag != "#text"]


def names_skipped_part(tag: str, attributes: str) -> bool:
    if tag in ("html", "body", "main", "form"):
        return tag == "form"
    roles = _OTHER_ARTICLES if tag == "article" else _SKIPPED_ROLES
    names = " ".join("".join(found) for found in _ROLE.findall(attributes)).lower().split()
    parts = (re.split(r"[^a-z]+", name) for name in names)
    return any(not roles.isdisjoint(words) and _ABOUT_PAGE.isdisjoint(words) for words in parts)


def parse(page: str) -> Node:
    """The page's tree.  Unclosed elements end with their parent, and stray end tags are
    ignored."""
    root = Node("")
    stack, at = [root], 0
    is_open: Counter[str] = Counter()
    order: list[tuple[Node, Node]] = []  # each node with its parent, parents first

    def add(node: Node) -> None:
        stack[-1].children.append(node)
        order.append((node, stack[-1]))

    def add_text(text: str) -> None:
        if text:
            add(Node("#text", html.unescape(text)))

    def close(*tags: str) -> None:
        """End the innermost element with one of ``tags`` if it has the first of them."""
        if is_open[tags[0]]:
            depth = next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag in tags)
            if stack[depth].tag == tags[0]:
                is_open.subtract(node.tag for node in stack[depth:])
                del stack[depth:]

    for token in _TOKEN.finditer(page):
        add_text(page[at : token.start()])
        at = token.end()
        if not (tag := token["tag"]):
            continue
        tag = tag.lower()
        if token["end"]:
            close(tag)
            continue
        if tag in _ENDS_PARAGRAPH:
            close("li" if tag == "li" else "p", "ul", "ol", "table")
        node = Node(tag, named=names_skipped_part(tag, token["attributes"]))
        add(node)
        if tag not in _VOID and not token["attributes"].endswith("/"):
            stack.append(node)
            is_open[tag] += 1
    add_text(page[at:])
    _mark_skipped(root, order)
    return root


def _mark_skipped(root: Node, order: list[tuple[Node, Node]]) -> None:
    """Skip elements by tag or name, with all they hold, and lists of links outside the main
    part.  None of this hides an element that holds most of the page's text and its article,
    main part or heading; a form only has to hold most of the text."""
    for node, parent in reversed(order):
        if node.tag != "#text":
            node.shape = hash((node.tag, *(child.shape for child in node.parts())))
            parent.elements += node.elements
        if node.tag == "a":
            node.links, node.linked = 1, node.size
        if node.tag not in _SKIPPED_TAGS:
            parent.size += node.size
            parent.links += node.links
            parent.linked += node.linked
            parent.has_main |= node.has_main or (node.tag in ("article", "main", "h1") and not node.named)
    root.shape = hash(tuple(child.shape for child in root.parts()))
    marked = {id(root): False}  # whether an element is in an article or main part
    for node, parent in order:
        if node.tag == "#text":
            node.skipped = parent.skipped
            continue
        marked[id(node)] = marked[id(parent)] or node.tag in ("article", "main")
        menu = node.links >= MENU_LINKS and 10 * node.linked > 9 * node.size and not marked[id(node)]
        holds_page = 2 * node.size > root.size and (node.has_main or node.tag == "form")
        node.skipped = parent.skipped or node.tag in _SKIPPED_TAGS or ((node.named or menu) and not holds_page)


def main_parts(root: Node) -> list[Node]:
    """The outermost articles and main parts outside skipped elements."""
    parts, queue = [], [root]
    while queue:
        node = queue.pop()
        if node.tag in ("article", "main") and not node.skipped:
            parts.append(node)
        else:
            queue.extend(reversed(node.children))
    return parts


def _weights(a: list[Node], b: list[Node], known: dict) -> np.ndarray:
    """How many elements match between each of ``a`` and each of ``b``."""
    shapes_a, shapes_b = ({x.shape: x for x in nodes} for nodes in (a, b))
    small = np.array([[matching_elements(x, y, known) for y in shapes_b.values()] for x in shapes_a.values()], np.int32)
    place_a, place_b = ({shape: i for i, shape in enumerate(shapes)} for shapes in (shapes_a, shapes_b))
    return small[[place_a[x.shape] for x in a]][:, [place_b[y.shape] for y in b]]


def _totals(weights: np.ndarray) -> np.ndarray:
    """The best total weight of pairs in order between the first i rows and j columns."""
    totals = np.zeros((weights.shape[0] + 1, weights.shape[1] + 1), np.int32)
    for i, row in enumerate(weights):
        np.maximum.accumulate(np.maximum(totals[i, 1:], totals[i, :-1] + row), out=totals[i + 1, 1:])
    return totals


def matching_elements(a: Node, b: Node, known: dict) -> int:
    """The number of pairs in the best simple tree matching of two elements."""
    if a.tag != b.tag:
        return 0
    if a.shape == b.shape:
        return a.elements
    key = (a.shape, b.shape)
    if key not in known:
        x, y = a.parts(), b.parts()
        known[key] = 1 + (int(_totals(_weights(x, y, known))[-1, -1]) if x and y else 0)
    return known[key]


def align(page: Node, reference: Node, known: dict) -> None:
    """Set the ``place`` of every element of ``page`` that matches one of ``reference``, whose
    elements have their places already."""
    queue = [(page, reference)]
    while queue:
        node, other = queue.pop()
        node.place = other.place
        a, b = node.parts(), other.parts()
        if node.shape == other.shape:
            queue.extend(zip(a, b, strict=True))
        elif a and b:
            weights = _weights(a, b, known)
            totals, i, j = _totals(weights), len(a), len(b)
            while i and j:
                if totals[i, j] == totals[i - 1, j]:
                    i -= 1
                elif totals[i, j] == totals[i, j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    queue.append((a[i], b[j]))


def reference_tree(page: str) -> Node:
    """The tree of a reference page, its elements numbered."""
    root = parse(page)
    queue, number = [root], 0
    while queue:
        node = queue.pop()
        node.place, number = number, number + 1
        queue.extend(node.parts())
    return root


def main_blocks(root: Node) -> list[tuple[int, str]]:
    """(place, text) of the page's blocks outside skipped elements.  If the page marks an
    article or main part, only that part counts."""
    blocks: list[tuple[int, str]] = []
    pieces: list[str] = []
    place = -1

    def end_block() -> None:
        if words := "".join(pieces).split():
            blocks.append((place, " ".join(words)))
        pieces.clear()

    border = Node("hr")
    queue = [(node, node) for node in reversed(main_parts(root) or [root])]
    while queue:
        node, parent = queue.pop()
        if node.tag == "#text":
            if not node.skipped:
                if not pieces:
                    place = parent.place
                pieces.append(node.text)
        else:
            if node.tag == "br":
                pieces.append(" ")
            elif node.tag in _BLOCKS:
                end_block()
                if node.children:
                    queue.append((border, parent))
            queue.extend((child, node) for child in reversed(node.children))
    end_block()
    return blocks


def main_text(page: str | None) -> str:
    """The text of ``main_blocks``, without a template."""
    return " ".join(text for _, text in main_blocks(parse(page or "")))


def host_of(url: Column) -> Column:
    """The host in lower case; empty for NULL and for texts without one."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[^:/?#]*://([^/?#]*)", 1)), F.lit(""))


def layout_of(page: Column) -> Column:
    """A hash of the different tags before the first article, main part or heading, which
    pages made from one template share."""
    start = F.regexp_extract(page, r"(?is)\A(.*?)<(?:article|main|h1)\b", 1)
    return F.xxhash64(F.array_distinct(F.regexp_extract_all(start, F.lit(r"<([A-Za-z][A-Za-z0-9]*)"), F.lit(1))))


def _sent_to_all(df: DataFrame, size: Column) -> DataFrame:
    """``df`` marked for broadcast if its values are small enough in total."""
    return F.broadcast(df) if (df.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_BYTES else df


def aligned_blocks(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html, host, layout) with ``blocks``: the texts of the main part,
    each with a hash of its place in the reference page and its words, NULL without a place."""
    layouts = pages.where("html IS NOT NULL").groupBy("host", "layout").agg(
        F.count(F.lit(1)).alias("pages"), F.min_by("html", F.xxhash64("html")).alias("reference")
    )
    layouts = stored(spark, layouts.where(F.col("pages") >= LEAST_PAGES).drop("pages"), "reference-pages")
    joined = pages.join(_sent_to_all(layouts, F.octet_length("reference")), ["host", "layout"], "left")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Deep trees need as many nested calls.
        sys.setrecursionlimit(1_000_000)
        trees: dict[str, tuple[Node, dict]] = {}
        for batch in batches:
            if len(trees) > 256:
                trees.clear()
            found = []
            for page, reference in zip(batch["html"].to_pylist(), batch["reference"].to_pylist(), strict=True):
                root = parse(page or "")
                if reference is not None:
                    if reference not in trees:
                        trees[reference] = reference_tree(reference), {}
                    align(root, *trees[reference])
                found.append([(xxhash.xxh64_intdigest(text, place) >> 1 if place >= 0 else None, text) for place, text in main_blocks(root)])
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            keys, texts = zip(*(block for own in found for block in own), strict=True) if ends[-1].as_py() else ((), ())
            blocks = pa.StructArray.from_arrays([pa.array(keys, pa.int64()), pa.array(texts, pa.string())], ["key", "text"])
            kept = ["page_id", "url", "host", "layout"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.ListArray.from_arrays(ends, blocks)], [*kept, "blocks"])

    kind = pages.schema["page_id"].dataType.simpleString()
    schema = f"page_id {kind}, url string, host string, layout long, blocks array<struct<key: long, text: string>>"
    return stored(spark, joined.select("page_id", "url", "host", "layout", "html", "reference").mapInArrow(read, schema), "page-blocks")


def layout_templates(blocks: DataFrame) -> DataFrame:
    """host, layout and template (hashes of constant blocks) of each layout in ``blocks``.

    A block is constant if at least ``LEAST_PAGES`` and over half of the layout's pages hold it
    at the same place.  Pages with the same blocks count once, pages without text not at all.
    """
    keys = F.array_distinct(F.array_compact("blocks.key")).alias("keys")
    different = blocks.where(F.size("blocks") > 0).select("host", "layout", F.xxhash64("blocks").alias("version"), keys)
    different = different.dropDuplicates(["host", "layout", "version"])
    # A page counts under the key NULL too.
    counts = different.select("host", "layout", F.explode(F.array_append("keys", F.lit(None))).alias("key"))
    counts = counts.groupBy("host", "layout", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_PAGES)
    pages = counts.where("key IS NULL").select("host", "layout", F.col("n").alias("pages"))
    common = counts.where("key IS NOT NULL").join(pages, ["host", "layout"]).where("2 * n > pages")
    return common.groupBy("host", "layout").agg(F.collect_set("key").alias("template"))


def extract_main_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of each row of ``pages`` (page_id, url, html).  NULL and
    empty pages have an empty text."""
    hosted = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"), F.coalesce(layout_of(F.col("html")), F.lit(0)).alias("layout"))
    blocks = aligned_blocks(spark, hosted)
    templates = stored(spark, layout_templates(blocks), "page-templates")
    joined = blocks.join(_sent_to_all(templates, 8 * F.size("template")), ["host", "layout"], "left")
    constant = lambda block: F.coalesce(F.array_contains("template", block["key"]), F.lit(False))
    return joined.select("page_id", "url", F.array_join(F.filter("blocks", lambda b: ~constant(b))["text"], " ").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_main_text(spark, spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
