"""Extract the main text of web pages with wrappers inferred per host.

Pages of one host come from few templates, told apart by the containers they
use.  Up to `SAMPLE_PAGES` different pages of each template are aligned, one
after the other, into a wrapper: a union-free regular expression
over tags.  Where the pages agree the wrapper keeps the tag or text; runs of
alike elements become a repeated group, elements that some pages lack become
optional, and differing texts become a slot.  The wrapper then tells what the
main text is: the slots and texts of the article elements, or, without such, of
the smallest element that holds most of the text that changes from
page to page.  An article or main element is taken only if enough of that text
is in it.  Menus, adverts, forms, comments and the like are known by tag, role
or class.  Outside articles, texts that stand in one place on nearly every page are
the template's own, counted over all different pages, not only the aligned ones;
elements that hold nothing else are left out.

Defined cases: null and empty pages have the text ''; copies of a page are
extracted alike; pages without a host in their url form one host; a page that
its template's wrapper doesn't cover is read by its own structure.  Only
`page_id`, `url` and `html` are read.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attainment.operators.joins import bounded_broadcast
from attainment.sources.workspace import ensure_checkpoint_dir

SAMPLE_PAGES = 12
SAMPLE_PARTS = 64
SMALL_ROWS = 50_000  # wrappers sent whole to every task, so that the pages stay where they are
MAIN_SHARE = 0.6  # of the changing text, in the element taken as the main one
ARTICLE_SHARE = 0.25  # of the changing text, in elements marked as articles, to take them instead
FIXED_SHARE = 0.9  # of the pages that have a text in the same place, to take it for the template's
FIXED_PAGES = 3  # needed to tell that

DEEPEST = 150  # elements nested further belong to the one at this depth
ALIGNED_AT_ONCE = 500

RAW = "script|style|noscript|template|iframe|textarea|title|svg|object|canvas|audio|video|select|button"
INSIDE_TAG = r"""(?:[^<>"']|"[^"]*"|'[^']*')*+"""
# Comments and raw elements; declarations; tags; tags that never end; text.  No part is read twice.
PIECES = re.compile(rf"(?s)<!--.*?(?:-->|\Z)|<({RAW})\b{INSIDE_TAG}(?:(?<=/)>|>.*?(?:</\1\s*+>|\Z))|<[!?][^<>]*+>?"
                    rf"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)({INSIDE_TAG})>|</?[a-zA-Z][^<>]*+|([^<]++(?:<(?![a-zA-Z/!?])[^<]*+)*+|<)", re.I)
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
             "time tt u var wbr math mfenced mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder "
             "munderover semantics".split())
CLOSES_PARAGRAPH = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                       "main nav ol p pre section table ul".split())
# Elements that hold text of their own, unlike those that hold other elements.
HOLDS_TEXT = set("h1 h2 h3 h4 h5 h6 p li dt dd td th caption figcaption blockquote pre summary legend math".split())
SIDE_TAGS = set("head nav footer aside form dialog menu".split())
SIDE_ROLES = set("navigation banner contentinfo complementary search dialog alert menu menubar form".split())
# Words in class and id names that mark what surrounds an article.
SIDE_NAMES = re.compile(
    r"(?:^|[-_ ])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|nav|nav(?:bar|igation|menu|links?)\w*|menus?|menubar|breadcrumbs?|sidebar\w*|side-?bar|footer|"
    r"site-header|page-header|masthead|topbar|cookies?|consent|gdpr|notice|popup|modal|overlay|newsletter|subscri\w*|signup|login|"
    r"share|sharing|social(?:-(?:media|links?|share|sharing|bar|buttons?|icons?|follow))?(?![-_][a-z])|comments?|comment-\w+|disqus|replies|reply|related|recommend\w*|widget|pagination|pager|toolbar|skip-link)"
    r"(?=$|[-_ 0-9])", re.I)


@dataclass
class Node:
    """An element of a page or wrapper; text nodes have the name '#'."""

    name: str
    side: bool = False
    children: list[Node] = field(default_factory=list)
    text: str | None = None  # None: a slot, or an element
    length: int = 0  # characters of text that is not the template's, over all pages merged
    optional: bool = False
    repeated: bool = False


def _element(tag: str, attributes: str, parents: list[Node]) -> Node:
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)} if attributes.strip() else {}
    names = f"{found.get('class', '')} {found.get('id', '')}".strip()
    in_article = any(p.name.split(".")[0] in ("article", "main") for p in parents)
    side = (tag in SIDE_TAGS or found.get("role", "").lower() in SIDE_ROLES or tag == "header" and not in_article
            or "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", "")
            or tag not in ("html", "body", "main") and bool(names and SIDE_NAMES.search(names)))
    kind = "main" if found.get("role", "").lower() == "main" else tag
    # Numbers in names count the element, not its kind; names of whole pages and articles tell their topic.
    names = "" if kind in ("html", "body", "main", "article") else re.sub(r"\d+", "", found.get("class", ""))
    return Node(".".join([kind, *sorted(names.split())]), side)


def parse(html: str) -> Node:
    """The page as a tree.  Tags left open or closed twice do no harm; inline tags do not split text."""
    root = Node("page")
    stack, unopened = [root], Counter()  # by tag: open elements that have no node of their own
    for match in PIECES.finditer(html):
        closing, tag, attributes, text = match[2], match[3], match[4], match[5]
        if text is not None:
            last = stack[-1].children[-1] if stack[-1].children else None
            if last and last.name == "#":
                last.text += text
            else:
                stack[-1].children.append(Node("#", text=text))
        elif tag:
            tag = tag.lower()
            if tag in VOID:
                if tag != "wbr":
                    stack[-1].children.append(Node("#", text=" "))
                continue
            if tag in INLINE:  # only those marked as beside the text matter
                if closing and stack[-1].name.split(".")[0] == tag:
                    stack.pop()
                elif not closing and attributes.strip() and (node := _element(tag, attributes, stack)).side:
                    stack[-1].children.append(node)
                    stack.append(node)
                continue
            if closing and unopened[tag]:
                unopened[tag] -= 1
                continue
            if closing:
                at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name.split(".")[0] == tag), 0)
                if at:
                    del stack[at:]
                continue
            if tag in CLOSES_PARAGRAPH and stack[-1].name.split(".")[0] == "p":
                stack.pop()
            if tag in ("li", "td", "tr", "dt", "dd") and stack[-1].name.split(".")[0] == tag:
                stack.pop()
            node = _element(tag, attributes, stack)
            if len(stack) > DEEPEST and (not node.side or stack[-1].side):
                stack[-1].children.append(Node("#", text="\n"))
                unopened[tag] += not attributes.endswith("/")
                continue
            stack[-1].children.append(node)
            if not attributes.endswith("/"):
                stack.append(node)
    return root


def _clean(text: str) -> str:
    return " ".join(unescape(text).split())


def _merge(a: Node, b: Node) -> Node:
    """One wrapper node for two nodes of the same name."""
    if a.name == "#":
        return Node("#", text=a.text if a.text == b.text else None, length=a.length + b.length)
    return Node(a.name, a.side, _align(a.children, b.children), optional=a.optional or b.optional, repeated=a.repeated or b.repeated)


def _group(nodes: list[Node]) -> list[Node]:
    """Neighbours of the same name become one repeated group."""
    out: list[Node] = []
    for node in nodes:
        if out and out[-1].name == node.name:
            out[-1] = _merge(out[-1], node)
            out[-1].repeated = True
        else:
            out.append(node)
    return out


def _align(a: list[Node], b: list[Node]) -> list[Node]:
    """Align two sequences by their longest common subsequence; what only one has is optional.

    Long sequences are aligned part by part, which bounds the time and memory.
    """
    if parts := max(len(a), len(b)) // ALIGNED_AT_ONCE:
        cut = lambda nodes, n: nodes[len(nodes) * n // (parts + 1): len(nodes) * (n + 1) // (parts + 1)]
        return _group([node for n in range(parts + 1) for node in _align(cut(a, n), cut(b, n))])
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if a[i].name == b[j].name else max(best[i + 1][j], best[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i].name == b[j].name:
            out.append(_merge(a[i], b[j]))
            i, j = i + 1, j + 1
        else:
            take_a = j == len(b) or i < len(a) and best[i + 1][j] >= best[i][j + 1]
            node = a[i] if take_a else b[j]
            node.optional = True
            out.append(node)
            i, j = (i + 1, j) if take_a else (i, j + 1)
    return _group(out)


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _key(path: str, text: str) -> int:
    """A text in its place; odd inside articles."""
    return _hash(f"{path}\n{text}") & ~1 | ("/article" in path or "/main" in path)


def _texts(node: Node, path: str = "") -> Iterator[tuple[int, str]]:
    """Key and text of each block that is not beside the main text."""
    for child in node.children:
        if child.name == "#":
            if text := _clean(child.text):
                yield _key(path, text), text
        elif not child.side:
            yield from _texts(child, f"{path}/{child.name}")


def _prepared(node: Node, fixed: Collection[int], path: str = "") -> Node:
    """A page tree as the wrapper of one page: white space dropped, repeats grouped."""
    if node.name == "#":
        text = _clean(node.text)
        return Node("#", text=text, length=0 if fixed and _key(path, text) in fixed else len(text))
    children = [_prepared(c, fixed, path if c.name == "#" else f"{path}/{c.name}") for c in node.children]
    return Node(node.name, node.side, _group([c for c in children if c.name != "#" or c.text]))


def infer(pages: list[str], fixed: Collection[int] = ()) -> Node:
    """The wrapper of some pages of one host, `fixed` being the keys of its template's texts."""
    wrapper = _prepared(parse(pages[0]), fixed)
    for page in pages[1:]:
        wrapper = _merge(wrapper, _prepared(parse(page), fixed))
    return wrapper


def expression(node: Node) -> str:
    """The wrapper as a regular expression over tags, `#` standing for a text slot."""
    inner = (node.text or "#") if node.name == "#" else f"<{node.name}>{''.join(map(expression, node.children))}</>"
    return f"({inner}){'*' if node.optional and node.repeated else '+' if node.repeated else '?'}" if node.optional or node.repeated else inner


def _is_article(node: Node) -> bool:
    return node.name.split(".")[0] in ("article", "main") and not node.side


def _changing(node: Node) -> int:
    """Characters of changing text in a wrapper's node."""
    return 0 if node.side else node.length if node.name == "#" else sum(map(_changing, node.children))


def _articles(node: Node, path: str = "") -> Iterator[tuple[str, Node]]:
    """Path and node of the elements marked as articles; a main element gives way to articles that hold most of it."""
    for child in node.children:
        if child.name == "#" or child.side:
            continue
        place = f"{path}/{child.name}"
        inner = [] if child.name == "article" else list(_articles(child, place))
        if _is_article(child) and sum(_changing(n) for _, n in inner) < MAIN_SHARE * max(_changing(child), 1):
            yield place, child
        else:
            yield from inner


def main_regions(wrapper: Node) -> list[str]:
    """Paths of names to the elements that hold the main text."""
    total, articles = _changing(wrapper), list(_articles(wrapper))
    if articles and sum(_changing(node) for _, node in articles) >= ARTICLE_SHARE * total:
        return sorted({path for path, _ in articles})
    path, node = "", wrapper
    while inner := next((c for c in node.children if c.name != "#" and not c.repeated and _changing(c) >= MAIN_SHARE * max(total, 1)
                         and sum(c.name == other.name for other in node.children) == 1), None):
        path, node = f"{path}/{inner.name}", inner
    return [path]


def _found(node: Node, regions: Collection[str], path: str = "") -> Iterator[tuple[str, Node]]:
    if path in regions:
        yield path, node
    else:
        for child in node.children:
            if child.name != "#" and not child.side:
                yield from _found(child, regions, f"{path}/{child.name}")


def _kept(node: Node, path: str, fixed: Collection[int]) -> tuple[list[str], bool]:
    """The texts of a region's element, and whether any is its page's own.

    Elements that hold only texts of the template, such as a menu without a
    name, are left out; a fixed heading or remark beside a page's own text stays.
    """
    texts, own = [], False
    for child in node.children:
        if child.name == "#":
            if text := _clean(child.text):
                texts.append(text)
                own = own or _key(path, text) not in fixed
        elif not child.side:
            inner, changes = _kept(child, f"{path}/{child.name}", fixed)
            if changes or child.name.split(".")[0] in HOLDS_TEXT:
                texts += inner
            own = own or changes
    return texts, own


def extract(html: str, regions: Collection[str], fixed: Collection[int]) -> str:
    """The main text of a page: its blocks in order, joined by one space."""
    page = parse(html)
    found = list(_found(page, regions)) or list(_found(page, main_regions(_prepared(page, fixed))))
    return " ".join(text for path, node in found for text in _kept(node, path, fixed)[0])


def template(html: Column) -> Column:
    """A hash of the kinds of containers on a page, which pages of one template share."""
    tags = F.regexp_extract_all(html, F.lit(r"(?i)<(?:article|main|section|div)(?=[\s>/])[^>]*+"), F.lit(0))
    names = F.transform(tags, lambda tag: F.lower(F.regexp_replace(F.regexp_replace(
        tag, r"""(?is)^<(\w+)(?:.*?\sclass\s*=\s*["']?([^"'>]*+))?.*+$""", "$1 $2"), "[0-9]+", "")))
    return F.xxhash64(F.array_sort(F.array_distinct(F.filter(names, lambda name: ~name.rlike(SIDE_NAMES.pattern)))))


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of each page's texts, and their hash: pages that differ only beside the text are copies."""
    for batch in batches:
        keys = [[key for key, _ in _texts(parse(html))] for html in batch["html"].to_pylist()]
        pages = pa.array([_hash(repr(k)) for k in keys], pa.int64())
        texts = pa.array([sorted(set(k)) for k in keys], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch["host"], batch["_template"], batch["_copy"], pages, texts],
                                         ["host", "_template", "_copy", "_page", "_texts"])


def template_texts(distinct: DataFrame) -> DataFrame:
    """host, _template and the keys of the texts that belong to the template, counted over all distinct pages.

    A text is the template's if nearly all its pages have it in one place, and enough pages tell so: those of this
    template, of another one of the host, or of the whole host.
    """
    sizes = distinct.groupBy("host", "_template").agg(F.count(F.lit(1)).alias("_pages"))
    hosts = sizes.groupBy("host").agg(F.sum("_pages").alias("_host_pages"))
    needed = F.lit(FIXED_PAGES)
    sizes = bounded_broadcast(sizes, sizes.count(), SMALL_ROWS)
    # What stands inside an article is never the template's.
    common = (distinct.select("host", "_template", F.explode("_texts").alias("_text")).filter(F.col("_text") % 2 == 0)
              .groupBy("host", "_template", "_text").agg(F.count(F.lit(1)).alias("_held"))
              .join(sizes, ["host", "_template"]).filter(F.col("_held") >= FIXED_SHARE * F.col("_pages")))
    told = (common.groupBy("host", "_text").agg(F.max("_held").alias("_most"), F.sum("_held").alias("_all")).join(hosts, "host")
            .filter((F.col("_most") >= needed) | (F.col("_all") >= F.greatest(needed, FIXED_SHARE * F.col("_host_pages")))))
    return common.join(told, ["host", "_text"], "left_semi").groupBy("host", "_template").agg(F.sort_array(F.collect_list("_text")).alias("fixed"))


def template_plans(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """host, _template and plan (JSON), the wrapper being inferred from distinct pages that come first by hash."""
    ensure_checkpoint_dir(pages.sparkSession)
    full = pages.filter("html != ''").select("host", "_template", "html", F.xxhash64("page_id", "html").alias("_copy"))
    distinct = (full.mapInArrow(_described, "host string, _template bigint, _copy bigint, _page bigint, _texts array<bigint>")
                .groupBy("host", "_template", "_page").agg(F.min("_copy").alias("_copy"), F.first("_texts").alias("_texts")).checkpoint())
    sample = distinct.select("host", "_template", "_copy", F.pmod("_copy", F.lit(SAMPLE_PARTS)).alias("_part"))
    for keys in (["host", "_template", "_part"], ["host", "_template"]):  # in two steps, as one template can have most pages
        first = Window.partitionBy(*keys).orderBy("_copy")
        sample = sample.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") <= sample_pages)
    sample = sample.select("host", "_template", "_copy").checkpoint()
    chosen = (full.join(bounded_broadcast(sample, sample.count(), SMALL_ROWS), ["host", "_template", "_copy"], "left_semi").dropDuplicates(["host", "_template", "_copy"])
              .join(template_texts(distinct), ["host", "_template"], "left"))

    def planned(table: pa.Table) -> pa.Table:
        table = table.sort_by("_copy")
        fixed = table["fixed"][0].as_py() or []
        plan = {"regions": main_regions(infer(table["html"].to_pylist(), set(fixed))), "fixed": fixed}
        return pa.table({"host": table["host"][:1], "_template": table["_template"][:1], "plan": [json.dumps(plan)]})

    return chosen.groupBy("host", "_template").applyInArrow(planned, "host string, _template bigint, plan string").checkpoint()


def extract_pages(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """page_id, url and text of every page."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html")).withColumns({"host": host, "_template": template(F.col("html"))})

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans: dict[str | None, tuple[set[str], set[int]]] = {None: (set(), set())}
        for batch in batches:
            texts = []
            for html, plan in zip(batch["html"].to_pylist(), batch["plan"].to_pylist()):
                if plan not in plans:
                    read = json.loads(plan)
                    plans[plan] = set(read["regions"]), set(read["fixed"])
                texts.append(extract(html, *plans[plan]) if html else "")
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    plans = template_plans(rows, sample_pages)
    return (rows.join(bounded_broadcast(plans, plans.count(), SMALL_ROWS), ["host", "_template"], "left").select("page_id", "url", "html", "plan")
            .mapInArrow(extracted, "page_id bigint, url string, text string"))
