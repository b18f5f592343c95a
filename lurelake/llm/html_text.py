"""Main text of web pages by wrapper induction.

A few pages of each host are parsed to trees and aligned by simple tree matching.  What stays the same
in aligned nodes is the host's template, and these rules, the wrapper, are applied to every page of the
host.  The smallest node that holds all other text of a page is its content slot.  Menus, adverts,
forms and the like are left out by what their tags and names say and by their share of links.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from html import unescape
from os.path import commonprefix
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelake.session import materialize

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title noscript iframe template xmp".split())
#: Never part of the text.
HIDDEN = frozenset("script style textarea title noscript iframe template head svg canvas object select button input form nav aside footer dialog menu audio video".split())
#: Words in class, id or role that name a part of the page around its text.
AROUND = frozenset(
    "ad ads advert advertisement adverts adsense sponsor sponsored sponsors promo promotion banner menu nav navbar navigation breadcrumb breadcrumbs "
    "masthead footer sidebar widget cookie cookies consent gdpr notice notices notification alert popup modal overlay comment comments commentlist disqus respond replies "
    "share sharing social related recommended recommendations newsletter subscribe subscription signup login search searchbox pagination pager toolbar skip contentinfo complementary".split()
)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend "
    "li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Open elements that a start tag ends, and the elements beyond which it ends none.
ENDS = {
    **dict.fromkeys(BLOCKS - {"td", "th", "tr", "li", "dd", "dt", "tbody", "thead", "tfoot"}, ({"p"}, {"td", "th", "li", "button", "table"})),
    "li": ({"li", "p"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt", "p"}, {"dl"}),
    "dt": ({"dd", "dt", "p"}, {"dl"}),
    "td": ({"td", "th", "p"}, {"tr", "table"}),
    "th": ({"td", "th", "p"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th", "p"}, {"table"}),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot", "tr", "td", "th", "p"}, {"table"})),
    "option": ({"option"}, {"select"}),
}
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))?)*+)(?:>|\Z)", re.S)
NAMES = re.compile(r"(?:^|\s)(class|id|role|hidden|style)\s*(?:=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
#: First words of names that tell what stands beside an element, such as has-sidebar.
BESIDE = frozenset("has no not with without show hide".split())
#: Words that make a header part of the article.
OWN = frozenset("article content entry post story".split())
#: Levels of a tree; what lies deeper is read as part of the lowest one.
DEPTH = 150


class Node:
    """An element with its tag, the words of its class, id and role, and its elements and texts in order.

    ``apart`` is set if a name says that it surrounds the page's text, ``top`` if one calls it the page's header.
    """

    __slots__ = ("tag", "names", "items", "apart", "top")

    def __init__(self, tag: str, names: tuple[tuple[str, ...], ...] = ()):
        self.tag, self.items = tag, []
        self.names = tuple(word for name in names for word in name)
        names = tuple(name for name in names if name[0] not in BESIDE)
        self.apart = any(not AROUND.isdisjoint(name) for name in names)
        self.top = any("header" in name and OWN.isdisjoint(name) for name in names)

    @property
    def kind(self) -> str:
        return ".".join((self.tag, *self.names[:2]))

    def elements(self) -> list[Node]:
        return [x for x in self.items if isinstance(x, Node)]

    def text(self) -> str:
        return " ".join("".join(x if isinstance(x, str) else x.text() + " " * (x.tag in BLOCKS) for x in self.items).split())


def parsed(page: str) -> Node:
    """The tree of a page, with missing end tags filled in as browsers do for common cases."""
    root = Node("#page")
    open_, at, end = [root], 0, len(page)
    number = Counter()
    while at < end:
        found = MARKUP.search(page, at)
        if not found:
            open_[-1].items.append(unescape(page[at:]))
            break
        if found.start() > at:
            open_[-1].items.append(unescape(page[at : found.start()]))
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            while number[tag]:
                number[(last := open_.pop()).tag] -= 1
                if last.tag == tag:
                    break
            continue
        ended, beyond = ENDS.get(tag, ((), ()))
        k = len(open_) - 1
        last = None
        while any(number[t] for t in ended) and k > 0 and open_[k].tag not in beyond and (open_[k].tag not in BLOCKS or open_[k].tag in ended):
            if open_[k].tag in ended:
                last = k
            k -= 1
        if last is not None:
            number.subtract(x.tag for x in open_[last:])
            del open_[last:]
        names: list[tuple[str, ...]] = []
        for name, *values in NAMES.findall(found[3]) if found[3] else ():
            value = next((v for v in values if v), "").lower()
            if name.lower() == "hidden" or name.lower() == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
                names.append(("hidden",))
            elif name.lower() != "style":
                names += [tuple(words) for x in value.split() if (words := re.findall(r"[a-z]+", x))]
        node = Node(tag, tuple(names))
        open_[-1].items.append(node)
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = close.end() if close else end
        elif tag not in VOID and not found[0].endswith("/>"):
            if len(open_) > DEPTH:
                node.items = open_[-1].items
                node.items.pop()
            open_.append(node)
            number[tag] += 1
    return root


def around(node: Node, inside: bool) -> bool:
    """True for what surrounds the text; ``inside`` an article, a header and lists of links belong to the text."""
    if node.tag in HIDDEN or "hidden" in node.names or node.apart and node.tag not in ("body", "html", "article", "main") and not holds_main(node):
        return True
    if inside:
        return False
    if node.tag == "header" or node.top:
        return True
    if node.tag in ("ul", "ol", "div", "table", "section") and len(links := linked_texts(node)) > 2:
        return sum(map(len, links)) > 0.7 * len(node.text())
    return False


def holds_main(node: Node) -> bool:
    return any(x.tag == "main" or holds_main(x) for x in node.elements())


def linked_texts(node: Node) -> list[str]:
    return [t for x in node.elements() for t in ([x.text()] if x.tag == "a" else linked_texts(x))]


class Matching:
    """Simple tree matching: the most pairs of elements of equal kind that keep order and ancestry.

    Subtrees whose kinds are all equal share a number, so what was found for two of them holds wherever they come again,
    and a long run of alike elements costs no more than arrays of its length.
    """

    def __init__(self, trees: list[Node]):
        self.numbers: dict[tuple, int] = {}
        self.parts: list[tuple[str, tuple[int, ...]]] = []
        self.sizes: dict[tuple[int, int], int] = {}
        self.shapes: dict[int, int] = {}
        self.texts: dict[int, str] = {}
        for tree in trees:
            self.add(tree)

    def add(self, node: Node) -> int:
        shape = (node.kind, tuple(self.add(x) for x in node.elements()))
        if shape not in self.numbers:
            self.numbers[shape] = len(self.parts)
            self.parts.append(shape)
        self.shapes[id(node)], self.texts[id(node)] = self.numbers[shape], node.text()
        return self.numbers[shape]

    def size(self, a: int, b: int) -> int:
        """The most pairs between two subtrees, 0 if their roots differ in kind."""
        (kind, left), (other, right) = self.parts[a], self.parts[b]
        if kind != other or not left or not right:
            return int(kind == other)
        if (a, b) not in self.sizes:
            weights = self.table(left, right)
            self.sizes[a, b] = 1 + int(most(map(weights, range(len(left))), len(right))[-1])
        return self.sizes[a, b]

    def table(self, left: Sequence[int], right: Sequence[int]) -> Callable[[int], np.ndarray]:
        """Sizes between one subtree on the left and all on the right."""
        rows, row = np.unique(left, return_inverse=True)
        columns, column = np.unique(right, return_inverse=True)
        sizes = np.array([[self.size(a, b) for b in columns.tolist()] for a in rows.tolist()], np.int64)
        return lambda i: sizes[row[i]][column]

    def pairs(self, a: Node, b: Node) -> Iterator[tuple[Node, Node]]:
        """Aligned elements; of equally large alignments, one with the most neighbours of equal text."""
        yield a, b
        left, right = a.elements(), b.elements()
        if not left or not right:
            return
        sizes = self.table([self.shapes[id(x)] for x in left], [self.shapes[id(y)] for y in right])
        places: dict[str, list[int]] = {}
        for j, y in enumerate(right):
            places.setdefault(self.texts[id(y)], []).append(j)

        def weights(i: int) -> np.ndarray:
            found = sizes(i) * (len(right) + 1)
            if text := self.texts[id(left[i])]:
                same = places.get(text, [])
                found[same] += found[same] > 0
            return found

        for i, j in partners(weights, range(len(left)), range(len(right))):
            yield from self.pairs(left[i], right[j])


def most(rows: Iterable[np.ndarray], width: int) -> np.ndarray:
    """The most weight of ordered pairs between all rows and the first 0, 1, ... ``width`` columns."""
    best = np.zeros(width + 1, np.int64)
    for weights in rows:
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + weights))
    return best


def partners(weights: Callable[[int], np.ndarray], rows: range, columns: range) -> Iterator[tuple[int, int]]:
    """Ordered pairs with the most weight, by Hirschberg's method, which never holds all cells."""
    if not rows or not columns:
        return
    part = slice(columns.start, columns.stop)
    if len(rows) == 1:
        found = weights(rows[0])[part]
        if found.max():
            yield rows[0], columns[int(found.argmax())]
        return
    upper, lower = rows[: len(rows) // 2], rows[len(rows) // 2 :]
    before = most((weights(i)[part] for i in upper), len(columns))
    after = most((weights(i)[part][::-1] for i in reversed(lower)), len(columns))[::-1]
    cut = columns.start + int((before + after).argmax())
    yield from partners(weights, upper, range(columns.start, cut))
    yield from partners(weights, lower, range(cut, columns.stop))


def paths(node: Node, path: str = "", inside: bool = False) -> Iterator[tuple[str, Node]]:
    """Elements that aren't around the text, with the kinds that lead to them."""
    for x in node.elements():
        if not around(x, inside):
            yield (here := f"{path}/{x.kind}"), x
            yield from paths(x, here, inside or x.tag in ("article", "main"))


def induced(pages: list[str]) -> dict:
    """The wrapper of pages of one host: texts of the template by path.

    Texts are template if they stand in aligned elements of nine of ten pages, four pages at least, so
    passages that articles share stay.
    """
    trees = [parsed(p) for p in dict.fromkeys(pages) if p]
    if not trees:
        return {"fixed": []}
    fixed: set[tuple[str, str]] = set()
    matching = Matching(trees if len(trees) >= 4 else [])
    text = matching.texts
    # Several pages are compared with all others, as one may be an odd one, such as an error page.
    for k in range(min(3, len(trees)) if len(trees) >= 4 else 0):
        constant: Counter = Counter()
        first = {id(x): path for path, x in paths(trees[k])}
        for other in trees[:k] + trees[k + 1 :]:
            constant.update({(first[id(x)], text[id(x)]) for x, y in matching.pairs(trees[k], other) if id(x) in first and text[id(x)] and text[id(x)] == text[id(y)]})
        fixed.update(key for key, n in constant.items() if n + 1 >= 0.9 * len(trees))
    return {"fixed": sorted(fixed)}


def varying(node: Node, fixed: set[tuple[str, str]], path: str = "", inside: bool = False) -> Iterator[str]:
    """Paths of elements with text of their own that neither surrounds the page's text nor is template.

    Links count where they are headings.
    """
    for x in node.elements():
        if not around(x, inside) and ((here := f"{path}/{x.kind}"), x.text() if fixed else "") not in fixed:
            if (x.tag != "a" or node.tag in HEADINGS) and any(isinstance(t, str) and t.strip() for t in x.items):
                yield here
            yield from varying(x, fixed, here, inside or x.tag in ("article", "main"))


def content_slot(tree: Node, fixed: set[tuple[str, str]]) -> str:
    """Path of the smallest block that holds all varying text of a page; empty for the whole page."""
    steps = commonprefix([p.split("/") for p in set(varying(tree, fixed))])
    while steps and steps[-1].split(".")[0] not in BLOCKS - HEADINGS - {"p", "li", "td"}:
        steps = steps[:-1]
    return "/".join(steps)


def main_text(page: str | None, wrapper: dict | None) -> str:
    """Blocks of text in the page's content slot without the wrapper's template, one to a line."""
    if not page:
        return ""
    tree = parsed(page)
    fixed = {tuple(x) for x in wrapper["fixed"]} if wrapper else set()
    slot = content_slot(tree, fixed)
    blocks: list[list[str]] = [[]]

    def walk(node: Node, path: str, taken: bool, inside: bool) -> None:
        for x in node.items:
            if isinstance(x, str):
                if taken:
                    blocks[-1].append(x)
            elif x.tag == "br":
                blocks[-1].append(" ")
            elif not around(x, inside):
                here = f"{path}/{x.kind}"
                if fixed and (here, x.text()) in fixed:
                    continue
                if x.tag in BLOCKS:
                    blocks.append([])
                walk(x, here, taken or here == slot, inside or x.tag in ("article", "main"))
                if x.tag in BLOCKS:
                    blocks.append([])

    walk(tree, "", not slot, False)
    return "\n".join(t for t in (" ".join("".join(b).split()) for b in blocks) if t)


def extract_text(pages: DataFrame, sample: int = 12) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages(page_id, url, html)``.

    Wrappers are induced from about ``sample`` pages of each host, chosen by a hash; every page is then read
    whole.  Of a page without a readable host no template is known.  Null or
    empty HTML gives an empty text.  Repeated rows are kept.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    known = rows.where("host <> '' and html is not null")
    # Both small tables are stored first, so that Spark knows their size before it plans a join, and leaves pages where they are if it can.
    counts = materialize(known.groupBy(F.col("host").alias("counted")).agg(F.count("*").alias("n")), "page-hosts")
    order = F.pmod(F.xxhash64("html"), F.lit(1 << 30))
    # Dealt by address after the join: otherwise all pages of a host, not just its sample, pass through one task.
    few = known.join(counts, F.col("host") == F.col("counted")).where(order * F.col("n") < F.lit(2 * sample * (1 << 30))).repartition("url")

    def induce(group: pd.DataFrame) -> pd.DataFrame:
        chosen = sorted(group["html"], key=lambda p: (crc32(p.encode("utf-8", "surrogatepass")), p))[:sample]
        return pd.DataFrame({"site": group["host"].iloc[:1], "wrapper": [json.dumps(induced(chosen))]})

    wrappers = materialize(few.select("host", "html").groupBy("host").applyInPandas(induce, "site string, wrapper string"), "page-wrappers")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read: dict[str, dict] = {}
        for rows in batches:
            texts = [main_text(p, (read.get(w) or read.setdefault(w, json.loads(w))) if w else None) for p, w in zip(rows["html"], rows["wrapper"], strict=True)]
            yield pd.DataFrame({"page_id": rows["page_id"], "url": rows["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    wrapped = rows.join(wrappers, F.col("host") == F.col("site"), "left").select("page_id", "url", "html", "wrapper")
    return wrapped.mapInPandas(extract, "page_id long, url string, text string, n_chars long")
