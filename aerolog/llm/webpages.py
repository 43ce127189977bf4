"""Main text of web pages: the part of a host's layout whose text changes from page to page.

Pages of one host that have the same outline share a layout. :func:`compare` aligns the
element trees of neighbouring pages of a layout by simple tree matching (W. Yang,
"Identifying Syntactic Differences Between Two Programs", 1991), with like siblings merged,
so that lists and paragraphs of any length count as one place. What most of these
comparisons agree on makes the layout's template (:func:`decide`): texts that stay equal are
left out, and the smallest element around the running text that changes is the content.

Inside that element, an article narrows the content further, and elements that serve as
menus, headers, footers, sidebars, notices, adverts, forms or comments are left out
(:func:`main_text`). A page without any text there, and a layout with fewer than
``LEAST_PAGES`` different pages, are read by the elements' roles alone.

All pages take part in the comparisons. Equal pages count once, and two pages that differ
only beside their content, or in less than half of their article, tell nothing.

Null and empty pages have an empty text. Pages may be cut off anywhere and leave
elements open. Pages without an address count as one host. Repeated rows give
equal rows.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable
from html import unescape
from itertools import groupby, pairwise

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.llm.store import map_arrow, settle, table

LEAST_PAGES = 5
# Pages that one task compares at a time, on average.
PAGES_PER_GROUP = 1000
# Shorter texts, such as dates, do not tell a page from its copies.
LEAST_CONTENT = 20
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>?"
                   r"|<[!?/][^>]*>?|[^<]+|<", re.DOTALL)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
NUMBER = re.compile(r"[0-9]+")
# Elements whose text is not part of the page, up to their own end tag.
RAW = frozenset(("script", "style", "title", "textarea", "noscript", "template", "iframe", "svg"))
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                  "source", "track", "wbr"))
INLINE = frozenset(("a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em",
                    "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small",
                    "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"))
# An element that ends an open one of its kind.
ENDS_ITSELF = frozenset(("p", "li", "dt", "dd", "tr", "td", "th", "option"))
ENDS_PARAGRAPH = frozenset((
    "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1",
    "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section",
    "table", "ul"))
MAIN = frozenset(("article", "main"))
ASIDE = frozenset(("nav", "footer", "aside", "form", "menu", "dialog", "button", "select"))
# Words in an element's class, id or role that tell its part in the page.
ASIDE_WORDS = frozenset((
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "footer", "menu", "nav", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "related", "share", "sidebar", "social", "sponsored",
    "subscribe"))
# Words that may stand beside them in one name, as in "site-footer".
PLACE_WORDS = frozenset((
    "", "area", "bar", "block", "bottom", "box", "container", "left", "links", "list", "main", "page",
    "posts", "right", "section", "site", "slot", "top", "widget", "wrapper"))
# Names that a wrapper of the whole page may have too, for a part that it contains.
LAYOUT_WORDS = frozenset(("banner", "footer", "menu", "nav", "navbar", "navigation", "sidebar"))
# Elements of running text.
FLOW = frozenset(("p", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre"))
# What a place can be, as bits: running text, a headline, several elements of a page.
RUNNING, HEADLINE, REPEATED = 1, 2, 4


def aside_words(names: str) -> set[str]:
    """The words for parts beside the content, from names that say nothing else."""
    found = set()
    for name in names.split():
        words = set(re.split(r"[^a-z]+", name))
        if words <= ASIDE_WORDS | PLACE_WORDS:
            found |= words & ASIDE_WORDS
    return found


def _hash(text: str) -> int:
    """The same in every process, and within a signed 64-bit number."""
    return xxhash.xxh64_intdigest(text) >> 1


class Element:
    """An open element: what it is, and where its texts belong."""

    __slots__ = ("aside", "children", "inside", "main", "path", "shown", "tag", "wrapper")

    def __init__(self, tag: str, attributes: str, parent: Element | None) -> None:
        names = " ".join(map("".join, NAMES.findall(attributes))).lower() if "=" in attributes else ""
        self.tag, self.children, self.inside = tag, [], False
        self.main = tag in MAIN or parent is not None and parent.main
        # Numbers in names, as in "post-17", differ from page to page.
        self.path = _hash(f"{parent and parent.path} {tag} {NUMBER.sub('', names)}")
        words = aside_words(names) if names and tag not in MAIN and tag not in (
            "html", "body") else set()
        self.aside = bool(words) or tag in ASIDE or tag == "header" and not self.main
        # Whether it is shown after all if it holds most of the text.
        self.wrapper = self.aside and words <= LAYOUT_WORDS and (
            tag == "form" or tag not in ASIDE and tag != "header")
        self.shown = not self.aside and (parent is None or parent.shown)


def show_wrappers(root: Element, template: frozenset[int]) -> None:
    """Show elements named like a menu or sidebar that hold most of the page's own text.

    Texts of links and of parts that are never content do not count. Elements inside the
    template's content are marked as such.
    """
    order, sizes = [(root, -1, True)], []
    for i, (element, above, counts) in enumerate(order):
        element.inside = element.path in template or i > 0 and order[above][0].inside
        counts = counts and element.tag != "a" and (not element.aside or element.wrapper)
        sizes.append(0)
        for child in element.children:
            if isinstance(child, Element):
                order.append((child, i, counts))
            elif counts and not (template and _key(element, child) in template):
                sizes[i] += len(child.strip())
    for i in range(len(order) - 1, 0, -1):
        sizes[order[i][1]] += sizes[i]
    for (element, above, _), size in zip(order, sizes, strict=True):
        element.shown = (above < 0 or order[above][0].shown) and (
            not element.aside or element.wrapper and 2 * size > sizes[0])


def parse(html: str | None) -> tuple[Element, list[tuple[int, Element, str]]]:
    """The root element and all texts as (block, element, text)."""
    html = html or ""
    root = Element("", "", None)
    open_, texts, block, at = [root], [], 0, 0
    # How many elements of a kind are open, and where the open blocks are.
    kinds, blocks = Counter(), [0]

    def close(i: int) -> None:
        kinds.subtract(e.tag for e in open_[i:])
        del open_[i:]
        while blocks[-1] >= i:
            blocks.pop()

    while token := TOKEN.match(html, at):
        at = token.end()
        tag = token[2]
        if tag is None:
            if (text := token[0])[0] != "<" or text == "<":
                texts.append((block, open_[-1], text))
                open_[-1].children.append(text)
            continue
        tag = tag.lower()
        block += tag not in INLINE
        if token[1]:
            if kinds[tag] > 0:
                close(next(i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == tag))
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in ENDS_ITSELF or tag in ENDS_PARAGRAPH:
            other = open_[blocks[-1]].tag
            if other == tag and tag in ENDS_ITSELF or other == "p" and tag in ENDS_PARAGRAPH:
                close(blocks[-1])
        if tag == "br":
            texts.append((block, open_[-1], " "))
        if tag not in VOID:
            new = Element(tag, token[3], open_[-1])
            open_[-1].children.append(new)
            if tag not in INLINE:
                blocks.append(len(open_))
            open_.append(new)
            kinds[tag] += 1
    return root, texts


def _plain(texts) -> str:
    return " ".join(unescape("".join(texts)).split())


def visible_text(html: str | None) -> str:
    """All text of a page, a line per block."""
    blocks = (_plain(t for _, _, t in own) for _, own in groupby(parse(html)[1], lambda x: x[0]))
    return "\n".join(filter(None, blocks))


def _key(element: Element, text: str) -> int:
    return _hash(f"{element.path}\n{text}")


def main_text(html: str | None, template: frozenset[int] = frozenset()) -> str:
    """The page's content, a line per block; ``template`` comes from :func:`decide`."""
    root, texts = parse(html)
    show_wrappers(root, template)
    own = [(block, e, t) for block, e, t in texts
           if e.shown and not (template and _key(e, t) in template)]
    # The template decides first. An article without text, or in a part that is left out,
    # does not mark the content.
    for mark in ("inside", "main"):
        marked = [x for x in own if getattr(x[1], mark)]
        if _plain(t for _, _, t in marked):
            own = marked
    blocks = (_plain(t for _, _, t in same) for _, same in groupby(own, lambda x: x[0]))
    return "\n".join(filter(None, blocks))


def layout_of(root: Element) -> int:
    """The places of the page, its body and the body's parts, as one number."""
    upper, level = set(), [root]
    for _ in range(3):
        level = [c for e in level for c in e.children if isinstance(c, Element) and c.tag not in INLINE]
        upper.update(e.path for e in level)
    return _hash(" ".join(map(str, sorted(upper))))


class Outline:
    """A page's places: its elements, those of one kind in one parent merged.

    ``places`` lists parents before their children. Each text has a key, a place, its length
    outside links, and its length if it may be content by its element's role.
    """

    FIELDS = ("layout long, places array<long>, above array<int>, kinds array<int>, "
              "texts array<long>, at array<int>, sizes array<int>, own array<int>, marked boolean")

    def __init__(self, html: str | None) -> None:
        root, texts = parse(html)
        show_wrappers(root, frozenset())
        self.layout = layout_of(root)
        self.places, self.above, self.kinds = [], [], []
        number, links, order = {}, {}, [(root, -1, False)]
        for element, above, linked in order:
            place = number.setdefault(element.path, len(number))
            links[id(element)] = linked = linked or element.tag == "a"
            if place == len(self.places):
                self.places.append(element.path)
                self.above.append(above)
                self.kinds.append(RUNNING * (element.tag in FLOW) | HEADLINE * (element.tag == "h1"))
            else:
                self.kinds[place] |= REPEATED
            order += [(c, place, linked) for c in element.children if isinstance(c, Element)]
        texts = [(e, t, len(t.strip())) for _, e, t in texts if t.strip()]
        self.texts = [_key(e, t) for e, t, _ in texts]
        self.at = [number[e.path] for e, _, _ in texts]
        self.sizes = [0 if links[id(e)] else n for e, _, n in texts]
        shown = [n if e.shown and n >= LEAST_CONTENT else 0 for e, _, n in texts]
        main = [n if e.main else 0 for n, (e, _, _) in zip(shown, texts, strict=True)]
        self.marked = any(main)
        self.own = main if self.marked else shown


def heaviest_rising(pairs: list[tuple[int, int]]) -> list[int]:
    """Places of the pairs (position, weight) with rising positions and the largest total weight."""
    ends, totals, links = [], [], []
    for i, (position, weight) in enumerate(pairs):
        at = bisect_left(ends, position)
        total, before = (totals[at - 1][0], totals[at - 1][1]) if at else (0, -1)
        links.append(before)
        total += weight
        end = at
        while end < len(ends) and totals[end][0] <= total:
            end += 1
        ends[at:end], totals[at:end] = [position], [(total, i)]
    found, i = [], totals[-1][1] if totals else -1
    while i >= 0:
        found.append(i)
        i = links[i]
    return found[::-1]


def align(a: Outline, b: Outline) -> list[int]:
    """Places of ``a`` in the largest match of both trees that keeps order and parents."""
    in_b = {p: i for i, p in enumerate(b.places)}
    known = set(b.texts)
    equal = Counter(at for at, key in zip(a.at, a.texts, strict=True) if key in known)
    children, weights, chosen = defaultdict(list), {}, {}
    for i in range(len(a.places) - 1, -1, -1):
        if (j := in_b.get(a.places[i])) is not None:
            below = children.pop(i, [])[::-1]
            best = [below[k] for k in heaviest_rising([(in_b[a.places[c]], weights[c]) for c in below])]
            weights[i], chosen[i] = 1 + equal[i] + sum(weights[c] for c in best), best
            children[a.above[i]].append(i)
    matched = [0]
    for i in matched:
        matched += chosen[i]
    return matched


def compare(a: Outline, b: Outline) -> list[tuple[int, int, int, int]]:
    """What two pages of a layout tell: (key, place above, kind, length of changing text).

    One for each place that both have, and one of kind -1 for each text that both have there.
    """
    matched, known = align(a, b), set(b.texts)
    places, changing, equal, own = set(matched), Counter(), set(), 0
    for key, at, size, content in zip(a.texts, a.at, a.sizes, a.own, strict=True):
        if at in places and key in known:
            equal.add((key, a.places[at], -1, 0))
        else:
            changing[at] += size
            own += content
    if not own or a.marked and 2 * own < sum(a.own):
        return []
    return [(a.places[i], a.places[a.above[i]] if i else 0, a.kinds[i], changing[i])
            for i in matched] + sorted(equal)


def decide(found: Iterable[tuple[int, int, int, int]]) -> list[int]:
    """Template of a layout, from what most comparisons agree on: constant texts and the content's place."""
    places, texts = {}, []
    for key, above, kind, size in found:
        if kind < 0:
            texts.append(key)
        else:
            places[key] = (above, kind, size)
    below = defaultdict(list)
    for key, (above, _, _) in places.items():
        below[above].append(key)
    order = list(below[0])
    for key in order:
        order += below[key]
    sizes = {k: places[k][2] for k in order}
    headlines = {k: int(places[k][1] & HEADLINE and places[k][2] > 0) for k in order}
    for key in reversed(order):
        if above := places[key][0]:
            sizes[above] += sizes[key]
            headlines[above] += headlines[key]
    # From the page down, for as long as one part holds most of the text and all headlines.
    content = order[0]
    while parts := below[content]:
        largest = max(parts, key=lambda k: (sizes[k], k))
        if (places[content][2] or places[largest][1] & REPEATED or 2 * sizes[largest] <= sizes[content]
                or headlines[largest] < headlines[content]
                or any(places[k][1] & (RUNNING | HEADLINE) and sizes[k] for k in parts)):
            break
        content = largest
    return sorted([content, *texts])


def induce(pages: list[str]) -> list[int]:
    """Template of every layout among a few pages of a host."""
    layouts = defaultdict(list)
    for page in map(Outline, dict.fromkeys(pages)):
        layouts[page.layout].append(page)
    template = set()
    for same in layouts.values():
        found = defaultdict(list)
        for a, b in pairwise(same):
            for key, above, kind, size in compare(a, b):
                found[key, above].append((kind, size))
        most = max(map(len, found.values()), default=0)
        if most >= LEAST_PAGES - 1:
            template.update(decide(
                (*k, max(x for x, _ in v), sum(n for _, n in v)) for k, v in found.items()
                if 2 * len(v) > most))
    return sorted(template)


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1)
    return pages.select("page_id", "url", "html", host.alias("host"))


def templates(pages: DataFrame) -> DataFrame:
    """host, layout and template of every layout that has one, from all its pages."""
    fields = [f.split()[0] for f in Outline.FIELDS.split(", ")]

    def outlines(b: pa.RecordBatch) -> list:
        made = list(map(Outline, b.column(2).to_pylist()))
        return [b.column(0), b.column(1), *([getattr(o, f) for o in made] for f in fields)]

    one = settle(map_arrow(
        _with_host(pages).where("html is not null").select("host", F.xxhash64("html").alias("look"), "html"),
        f"host string, look long, {Outline.FIELDS}", outlines), "page-outlines")
    one = one.dropDuplicates(["host", "layout", "look"])
    sizes = one.groupBy("host", "layout").agg(F.count("*").alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    # A layout of any size is compared in groups of bounded size, dealt over all tasks.
    groups = F.ceil(F.col("pages") / PAGES_PER_GROUP)

    def of_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        same = list(rows.sort_values("look").itertuples(index=False))
        told = [x for a, b in pairwise(same) for x in compare(a, b)]
        found = pd.DataFrame(told, columns=["key", "above", "kind", "size"])
        return found.assign(host=key[0], layout=key[1])[["host", "layout", "key", "above", "kind", "size"]]

    told = one.join(sizes, ["host", "layout"]).withColumn("part", F.pmod("look", groups)).repartition(
        "host", "layout", "part").groupBy("host", "layout", "part").applyInPandas(
        of_group, "host string, layout long, key long, above long, kind int, size long")
    agreed = settle(told.groupBy("host", "layout", "key", "above").agg(
        F.count("*").alias("n"), F.max("kind").alias("kind"), F.sum("size").alias("size")), "page-places")
    # Every comparison has the page itself, which has nothing above it.
    most = agreed.where("above = 0").select("host", "layout", F.col("n").alias("most"))
    agreed = agreed.join(most.where(F.col("most") >= LEAST_PAGES - 1), ["host", "layout"]).where("2 * n > most")

    template = F.udf(lambda found: decide(found), "array<long>")
    # At most twice as many places and texts as a page has.
    return agreed.groupBy("host", "layout").agg(template(F.collect_list(
        F.struct("key", "above", "kind", "size"))).alias("template"))


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of every row."""
    known = settle(templates(pages), "templates")

    def layouts(b: pa.RecordBatch) -> list:
        return [*b.columns, [layout_of(parse(h)[0]) for h in b.column(2).to_pylist()]]

    def columns(b: pa.RecordBatch) -> list:
        own = [frozenset(t or ()) for t in b.column(3).to_pylist()]
        return [b.column(0), b.column(1), list(map(main_text, b.column(2).to_pylist(), own))]

    found = map_arrow(_with_host(pages), "page_id long, url string, html string, host string, layout long",
                      layouts)
    return map_arrow(found.join(known, ["host", "layout"], "left").select(
        "page_id", "url", "html", "template"), "page_id long, url string, text string", columns)


def page_texts(spark, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract(table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))
