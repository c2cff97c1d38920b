"""Main text of web pages, by wrappers learned from pages of the same host.

Every page is parsed once into its text blocks and a skeleton: the tree of its block elements, in which equal neighbours are
merged.  The most common skeleton of a host is its pivot.  Simple tree matching aligns the host's other skeletons with it, so
that blocks at the same place of different pages can be compared.  Text that stays the same on nearly all distinct pages is
template; the element that holds the text that varies is the content.  Pages are never gathered by host: what is
learned are counts per host, place and text, so a host may hold any share of all pages.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe.session import scratch_path
from eventpipe.sources.tables import read_table

#: A quoted value may hold any sign, but only a quote with white space or the tag's end behind its partner begins one.
MARKUP = re.compile(r"""<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*>"""
                    r"""|<(/?)([a-zA-Z][^\s/>]*)((?>"[^"]*"(?=[\s/>])|'[^']*'(?=[\s/>])|[^>])*+)>""", re.DOTALL)
ATTRIBUTES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
#: Elements whose text is never shown as part of the page's text.
UNSHOWN = frozenset("script style head noscript template iframe object svg math canvas audio video textarea select title".split())
#: Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title noscript iframe".split())
BLOCKS = frozenset("""address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements of a page that surround its article, and words that mark others as such in a class, id or role.
SURROUNDINGS = frozenset("nav footer aside form menu dialog button".split())
MARKED = frozenset("""ad ads advert adverts advertisement advertising sponsored sponsor promo promotion banner cookie cookies consent
    gdpr notice notification alert newsletter subscribe signup sidebar menu nav navbar navigation breadcrumb breadcrumbs
    comment comments disqus replies related recommended share sharing social footer contentinfo complementary search popup
    modal toolbar pagination""".split())
#: An element that begins while one of these is open ends it.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Text nested deeper belongs to the element at this depth.
MOST_DEPTH = 60
#: A text is template if it stands at one place on this share of a host's distinct pages, of which there are at least
#: as many as this: two pages that share a text can as well be two versions of one article.
CONSTANT, LEAST_PAGES = 0.95, 3
#: On hosts with fewer distinct pages than this, pages that share more than this part of their text are taken as versions of
#: one article, and keep it.
MANY_PAGES, VERSIONS = 10, 0.8


class Node:
    __slots__ = ("tag", "label", "children", "skipped", "number")

    def __init__(self, tag: str, label: str, skipped: bool):
        self.tag, self.label, self.skipped = tag, label, skipped
        self.children: list[Node] = []
        self.number = -1


def parse(html: str) -> tuple[Node, list[tuple[Node, str]]]:
    """The tree of block elements of a page, and its shown text blocks in page order with the elements that hold them."""
    root = Node("html", "html", False)
    stack, hidden, blocks, text = [root], [], [], []
    opened: Counter[str] = Counter()
    at, marks = 0, MARKUP.finditer(html)

    def end_block() -> None:
        if text:
            joined = " ".join(unescape("".join(text)).split())
            if joined and not stack[-1].skipped:
                blocks.append((stack[min(len(stack), MOST_DEPTH) - 1], joined))
            text.clear()

    def leave() -> str:
        tag = stack.pop().tag
        opened[tag] -= 1
        return tag

    for mark in marks:
        if mark.start() < at:
            continue
        if not hidden and mark.start() > at:
            text.append(html[at:mark.start()])
        at = mark.end()
        if not mark[2]:
            continue
        tag, closing = mark[2].lower(), bool(mark[1])
        if not closing and tag in RAW:
            end = re.compile(f"</{re.escape(tag)}\\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif tag in UNSHOWN:
            if not closing:
                hidden.append(tag)
            elif tag in hidden:
                del hidden[hidden.index(tag):]
        elif tag in ("html", "body"):
            hidden.clear()  # a head that was never ended
        elif hidden:
            continue
        elif tag == "br" or tag in ("td", "th"):
            text.append(" ")
        elif tag in BLOCKS or tag in SURROUNDINGS:
            end_block()
            if closing:
                while opened[tag] and leave() != tag:
                    pass
            elif tag not in VOID:
                if stack[-1].tag == "p" or stack[-1].tag in HEADINGS and tag in HEADINGS:
                    leave()
                ends = ENDS.get(tag, ())
                if stack[-1].tag in ends:
                    leave()
                names = " ".join(v.strip("\"'").lower() for _, v in ATTRIBUTES.findall(mark[3]))
                inside = opened["article"] or opened["main"]
                skipped = (stack[-1].skipped or tag in SURROUNDINGS or tag == "header" and not inside
                           or not MARKED.isdisjoint(re.split(r"[^a-z]+", names)) and tag not in ("article", "main"))
                node = Node(tag, f"{tag}.{re.sub('[0-9]+', '', names)}" if names else tag, skipped)
                if len(stack) < MOST_DEPTH:
                    stack[-1].children.append(node)
                stack.append(node)
                opened[tag] += 1
    if not hidden and at < len(html):
        text.append(html[at:])
    end_block()
    return root, blocks


def skeleton(root: Node) -> tuple:
    """Nested tuples of a label and children, equal neighbours merged.

    Each node gets the number of its place: 0 for the root, then in the order in which the labels stand.
    """
    shapes: dict[Node, tuple] = {}

    def shape(node: Node) -> tuple:
        merged: list[tuple] = []
        for child in node.children:
            if (own := shape(child)) not in merged[-1:]:
                merged.append(own)
        shapes[node] = (node.label, *merged)
        return shapes[node]

    def number(node: Node, at: int) -> None:
        node.number = at
        at, places = at + 1, iter(shapes[node][1:])
        own = next(places, None)
        for child in node.children:
            while shapes[child] != own:
                at, own = at + size_of(own), next(places)
            number(child, at)

    shape(root)
    number(root, 0)
    return shapes[root]


@lru_cache(100_000)
def size_of(shape: tuple) -> int:
    return 1 + sum(map(size_of, shape[1:]))


@lru_cache(100_000)
def tree_match(a: tuple, b: tuple) -> tuple[int, tuple[tuple[int, int], ...]]:
    """Simple tree matching: the size of the largest match that keeps order and parents, and its pairs of places."""
    if a[0] != b[0]:
        return 0, ()
    best = [[(0, ()) for _ in b] for _ in a]
    at_a = 1
    for i in range(1, len(a)):
        at_b = 1
        for j in range(1, len(b)):
            size, pairs = tree_match(a[i], b[j])
            before = best[i - 1][j - 1]
            matched = (before[0] + size, (*before[1], *((x + at_a, y + at_b) for x, y in pairs)))
            best[i][j] = max(best[i - 1][j], best[i][j - 1], matched, key=lambda m: m[0])
            at_b += size_of(b[j])
        at_a += size_of(a[i])
    size, pairs = best[-1][-1]
    return size + 1, ((0, 0), *pairs)


def places_in(shape: tuple, pivot: tuple) -> list[int]:
    """For each place of a skeleton its place in the pivot; one without a match has that of the element around it."""
    match, out = dict(tree_match(shape, pivot)[1]), []

    def walk(own: tuple, above: int) -> None:
        above = match.get(len(out), above)
        out.append(above)
        for child in own[1:]:
            walk(child, above)

    walk(shape, 0)
    return out


def titled(shape: tuple, at: int, varying: dict[int, int]) -> bool:
    """Whether an element whose place is ``at`` holds a main heading with varying text."""
    if shape[0].split(".")[0] == "h1":
        return any(varying.get(n, 0) for n in range(at, at + size_of(shape)))
    at += 1
    for child in shape[1:]:
        if titled(child, at, varying):
            return True
        at += size_of(child)
    return False


def content_place(pivot: tuple, varying: dict[int, int]) -> tuple[int, int]:
    """First and last place of the innermost element that holds nearly all varying text together with its headings.

    An element with the only main heading of those around it needs just half of the text: articles can be shorter than the
    menus and notices of their pages.  Text is never parted from the main heading.
    """
    at, own = 0, pivot
    while own[0].split(".")[0] not in ("article", "main"):
        starts, next_at = [], at + 1
        for child in own[1:]:
            starts.append((next_at, child))
            next_at += size_of(child)
        held = [sum(varying.get(n, 0) for n in range(s, s + size_of(c))) for s, c in starts]
        titles = [k for k, (s, c) in enumerate(starts) if titled(c, s, varying)]
        if not held or max(held) < (0.5 if len(titles) == 1 else 0.9) * (sum(held) + varying.get(at, 0)):
            break
        chosen = held.index(max(held))
        inner = starts[chosen]
        headed = any(h and c[0].split(".")[0] in HEADINGS for h, (_, c) in zip(held, starts, strict=True))
        if headed or len(inner[1]) == 1 or titles and chosen not in titles:
            break
        at, own = inner
    return at, at + size_of(own) - 1


def _tuples(shape: str) -> tuple:
    turn = lambda x: tuple(turn(y) if isinstance(y, list) else y for y in x)
    return turn(json.loads(shape))


def _parsed(pages: DataFrame) -> DataFrame:
    """Per page its skeleton, and the places and texts of its blocks outside menus, adverts and the like."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes, places, texts = [], [], []
            for html in batch["html"]:
                root, blocks = parse(html.as_py() or "")
                shapes.append(json.dumps(skeleton(root)))
                places.append([node.number for node, _ in blocks])
                texts.append([text for _, text in blocks])
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], batch["host"], pa.array(shapes, pa.string()),
                 pa.array(places, pa.list_(pa.int32())), pa.array(texts, pa.list_(pa.string()))],
                names=["page_id", "url", "host", "shape", "places", "texts"])

    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    return pages.select(F.col("page_id").cast("long"), "url", F.coalesce(host, F.lit("")).alias("host"), "html").mapInArrow(
        run, "page_id long, url string, host string, shape string, places array<int>, texts array<string>")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of every page, from the whole ``html``.

    Blocks are joined by an empty line; white space inside a block is one space.  A null or empty page, or one without shown
    text, has an empty text.  Pages without a host in their ``url`` are aligned with one another.  Repeated pages each give a
    row; other columns are ignored.
    """
    spark, path = pages.sparkSession, scratch_path(pages.sparkSession, "pages")
    _parsed(pages).withColumn("content", F.xxhash64("texts")).write.parquet(path)
    parsed = spark.read.parquet(path)

    shapes = parsed.groupBy("host", "shape").agg(F.count("*").alias("n"))
    # Copies of a page tell nothing about what its host repeats, so pages with the same blocks count once.
    distinct = parsed.where(F.size("texts") > 0).select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    pivots = shapes.groupBy("host").agg(F.max_by("shape", F.struct("n", "shape")).alias("pivot")).join(
        distinct, "host", "left").fillna(0, "pages")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [places_in(_tuples(a), _tuples(b)) for a, b in zip(
                batch["shape"].to_pylist(), batch["pivot"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["host"], batch["shape"], batch["pages"], pa.array(found, pa.list_(pa.int32()))],
                                             names=["host", "shape", "pages", "in_pivot"])

    aligned_path = f"{path}-aligned"
    shapes.join(pivots, "host").select("host", "shape", "pages", "pivot").mapInArrow(
        align, "host string, shape string, pages long, in_pivot array<int>").write.parquet(aligned_path)
    aligned = parsed.join(spark.read.parquet(aligned_path), ["host", "shape"])
    # One entry for each block: its place in the pivot, its text, and a key of both.
    block = F.transform(F.arrays_zip("places", "texts"), lambda b: F.struct(
        F.get("in_pivot", b.places).alias("place"), b.texts.alias("text"),
        F.xxhash64(F.get("in_pivot", b.places), b.texts).alias("key")))
    measured = F.array_distinct(F.transform(block, lambda b: F.struct(
        b.place.alias("place"), b.key.alias("key"), F.length(b.text).alias("size"))))
    once = aligned.where(F.size("texts") > 0).groupBy("host", "content").agg(
        F.min(measured).alias("measured"), F.max("pages").alias("pages"))
    by_text = once.select("host", "pages", F.explode("measured").alias("b")).groupBy("host", "b.place", "b.key").agg(
        F.count("*").alias("n"), F.sum("b.size").alias("size"), F.max("pages").alias("pages"))
    # Equal neighbours share a place, so several texts of one place can be on nearly all pages.
    constant = (F.col("pages") >= LEAST_PAGES) & (F.col("n") >= CONSTANT * F.col("pages"))
    by_place = by_text.groupBy("host", "place").agg(
        F.sum("size").alias("size"), F.sum(F.when(constant, F.col("size")).otherwise(0)).alias("fixed"),
        F.collect_list(F.when(constant, F.col("key"))).alias("constants"))
    versions = (F.col("pages") < MANY_PAGES) & (F.col("fixed") > VERSIONS * F.col("size"))
    wrappers = by_place.groupBy("host").agg(
        F.sum("size").alias("size"), F.sum("fixed").alias("fixed"), F.collect_list("place").alias("places"),
        F.collect_list("size").alias("all"), F.collect_list(F.col("size") - F.col("fixed")).alias("varying"),
        F.flatten(F.collect_list("constants")).alias("constants")).join(pivots, "host").select(
        "host", "pivot", "places", F.when(versions, F.col("all")).otherwise(F.col("varying")).alias("varying"),
        F.when(versions, F.array().cast("array<long>")).otherwise(F.col("constants")).alias("constants"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [content_place(_tuples(p), dict(zip(n, v, strict=True))) for p, n, v in zip(
                batch["pivot"].to_pylist(), batch["places"].to_pylist(), batch["varying"].to_pylist(), strict=True)]
            first, last = ([s[k] for s in spans] for k in range(2))
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array(first, pa.int32()), pa.array(last, pa.int32()),
                                              batch["constants"]], names=["host", "first", "last", "constants"])

    wrapper_path = f"{path}-wrappers"
    wrappers.mapInArrow(choose, "host string, first int, last int, constants array<long>").write.parquet(wrapper_path)
    inside = F.filter("blocks", lambda b: b.place.between(F.col("first"), F.col("last"))
                      & ~F.array_contains("constants", b.key))
    # A page that doesn't hold its host's content element gives all of its blocks.
    shown = F.when(F.size(inside) > 0, inside).otherwise(F.col("blocks"))
    return aligned.select("page_id", "url", "host", block.alias("blocks")).join(
        spark.read.parquet(wrapper_path), "host", "left").select(
        "page_id", "url", F.array_join(F.transform(shown, lambda b: b.text), "\n\n").alias("text"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text and its length for every page of a data folder."""
    return extract_main_text(read_table(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))
