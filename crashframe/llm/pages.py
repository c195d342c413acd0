"""Main text of web pages by wrapper induction.

Pages of one host share a template. Their element trees are aligned by simple
tree matching (the largest set of matching elements that keeps order and
nesting), and the aligned trees grow into the host's wrapper, which counts how
many pages have which text at which element. Text that most pages share at the
same element is template; slots whose text varies are content. Menus, footers,
adverts, forms and the like also vary from page to page, so the slots of such
elements are never content. An article element settles the matter: all its text
counts, also what many articles share, and also if an element around it is named
like a side part. On pages without one, template text is cut off before the first
and after the last varying block only, so shared headings stay.

Each task folds the pages it reads into one tree per host, and only these small
trees are merged by host, in two steps. A host with a third of all pages thus
costs a few more merges. Wrappers go back to the pages in a join whose key is
salted, so that host spreads over many tasks there too.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.llm.text import filled
from crashframe.session import scratch_path

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s", "samp",
    "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that never hold the article's text.
ASIDE = {
    "aside", "button", "dialog", "footer", "form", "head", "header", "iframe", "menu", "nav", "noscript", "object", "script", "select", "style",
    "svg", "template", "textarea", "title",
}
#: Parts of class names, ids and roles that say the same.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(ads?|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|header|menu|modal|nav|"
    r"navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
#: Class names such as with-sidebar or no-comments, which tell of something else on the page.
TELLS_OF_OTHERS = re.compile(r"(?<!\S)(?:with|without|has|no|hide|not)[_-]\S+", re.I)
#: Opening one of these ends an open paragraph or list item, as browsers do.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
#: Texts counted at an element; counts are never too high, only rare texts may be lost.
COUNTED = 256
#: Pages that must share a text before it can count as template; two may be copies.
LEAST_PAGES = 3
#: Levels of a page's tree; what is nested deeper belongs to the slot of its ancestor there.
DEPTH = 100
SALTS = 16


def _digest(text: str) -> str:
    return hashlib.blake2b(text.encode(errors="replace"), digest_size=8).hexdigest()


class Element:
    """An element of a page or wrapper; like siblings in a row are one element."""

    __slots__ = ("kids", "name", "pages", "texts")

    def __init__(self, name: str, pages: int = 1):
        self.name, self.pages, self.kids, self.texts = name, pages, [], {}

    def pack(self) -> list:
        return [self.name, self.pages, self.texts, [k.pack() for k in self.kids]]

    @staticmethod
    def unpack(packed: list) -> Element:
        found = Element(packed[0], packed[1])
        found.texts, found.kids = packed[2], [Element.unpack(k) for k in packed[3]]
        return found


class _Page(HTMLParser):
    """Builds the element tree and the blocks of text: (element, aside, article, text).

    ``aside`` is 1 below an element named like a side part and 2 below one that is
    one by its tag. ``article`` is 1 in an article, and 2 if a side part by name
    lies around it: the page's own article in an oddly named wrapper, or a
    reader's comment marked up as one.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("")
        self.open = [("", self.root, 0, 0)]
        self.blocks: list[tuple[Element, int, int, str]] = []
        self.words: list[str] = []

    def _end_block(self) -> None:
        if text := " ".join("".join(self.words).split()):
            holder = next(o for o in reversed(self.open) if o[0] not in INLINE)
            self.blocks.append((holder[1], self.open[-1][2], self.open[-1][3], text))
            holder[1].texts[_digest(text)] = 1
        self.words = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br" or tag in VOID:
            if tag in INLINE:
                self.words.append(" ")
            else:
                self._end_block()
            return
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        side = ASIDE_NAMES.search(TELLS_OF_OTHERS.sub("", names))
        if tag not in INLINE:
            self._end_block()
            self._close_open(CLOSES.get(tag, {"p"}))
        elif side:
            self._end_block()
        _, parent, aside, article = self.open[-1]
        element = parent
        if len(self.open) <= DEPTH:
            name = f"{tag} {re.sub(r'[0-9]+', '', names)}".strip()
            if not parent.kids or parent.kids[-1].name != name:
                parent.kids.append(Element(name))
            element = parent.kids[-1]
        if tag in ("article", "main"):
            aside, article = (0, 2) if aside == 1 else (aside, article or 1)
        elif tag in ASIDE and not (tag == "header" and article):
            aside = 2
        elif side and tag not in ("body", "html") and not (article and side[1].lower() == "header"):
            aside = aside or 1
        self.open.append((tag, element, aside, article))

    def _close_open(self, tags: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.open[i][0]
            if tag in tags:
                del self.open[i:]
            elif tag not in INLINE:
                return

    def handle_endtag(self, tag: str) -> None:
        at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), 0)
        if tag not in INLINE or at and self.open[at][2] != self.open[at - 1][2]:
            self._end_block()
        if at:
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        self.words.append(data)

    def unknown_decl(self, data: str) -> None:
        """Markup such as CDATA sections has no text of its own."""


def parse(html: str) -> _Page:
    page = _Page()
    page.feed(html)
    page.close()
    page._end_block()
    return page


def match(one: Element, two: Element, seen: dict) -> int:
    """Elements in the largest order-keeping match of two trees."""
    if one.name != two.name:
        return 0
    key = id(one), id(two)
    if key not in seen:
        row = [0] * (len(two.kids) + 1)
        for a in one.kids:
            above, row = row, [0]
            for j, b in enumerate(two.kids):
                row.append(max(row[j], above[j + 1], above[j] + match(a, b, seen)))
        seen[key] = row[-1] + 1
    return seen[key]


def aligned(one: Element, two: Element, seen: dict) -> list[tuple[Element | None, Element | None]]:
    """The children of two matching elements in order, paired where they match."""
    if [k.name for k in one.kids] == [k.name for k in two.kids]:
        return list(zip(one.kids, two.kids, strict=True))
    best = [[0] * (len(two.kids) + 1) for _ in range(len(one.kids) + 1)]
    for i, a in enumerate(one.kids):
        for j, b in enumerate(two.kids):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + match(a, b, seen))
    i, j, pairs = len(one.kids), len(two.kids), []
    while i or j:
        if i and best[i][j] == best[i - 1][j]:
            i -= 1
            pairs.append((one.kids[i], None))
        elif j and best[i][j] == best[i][j - 1]:
            j -= 1
            pairs.append((None, two.kids[j]))
        else:
            i, j = i - 1, j - 1
            pairs.append((one.kids[i], two.kids[j]))
    return pairs[::-1]


def merge(wrapper: Element, other: Element, seen: dict | None = None) -> None:
    """Add a page's tree, or another wrapper of the host, to ``wrapper``."""
    seen = {} if seen is None else seen
    kids = []
    for mine, theirs in aligned(wrapper, other, seen):
        if mine and theirs:
            merge(mine, theirs, seen)
        kids.append(mine or theirs)
    wrapper.kids = kids
    wrapper.pages += other.pages
    for text, n in other.texts.items():
        wrapper.texts[text] = wrapper.texts.get(text, 0) + n
    if len(wrapper.texts) > 2 * COUNTED:  # what every text loses is at most its share of all texts
        least = sorted(wrapper.texts.values(), reverse=True)[COUNTED]
        wrapper.texts = {t: n - least for t, n in wrapper.texts.items() if n > least}


def template_texts(wrapper: Element, pages: int) -> Element:
    """The wrapper with only those texts that most of its pages share."""
    out = Element(wrapper.name, wrapper.pages)
    out.texts = {t: n for t, n in wrapper.texts.items() if 2 * n > pages and n >= LEAST_PAGES}
    out.kids = [template_texts(k, pages) for k in wrapper.kids if 100 * k.pages >= pages]  # rarer elements hold none
    return out


def main_text(html: str, wrapper: Element | None) -> str:
    """The article's blocks, joined by line breaks.

    A page without any text of its own is a copy and keeps all of it.
    """
    page = parse(html)
    found = {article for _, aside, article, _ in page.blocks if not aside}
    kind = next((k for k in (1, 2) if k in found), 0)
    blocks = [(element, text) for element, aside, article, text in page.blocks if not aside and article == kind]
    if kind or not wrapper:
        return "\n".join(text for _, text in blocks)
    slots: dict[int, Element] = {}
    pairs, seen = [(wrapper, page.root)], {}
    while pairs:
        known, own = pairs.pop()
        slots[id(own)] = known
        pairs += [p for p in aligned(known, own, seen) if p[0] and p[1]]
    varying = [i for i, (element, text) in enumerate(blocks) if not (slot := slots.get(id(element))) or _digest(text) not in slot.texts]
    if varying:
        blocks = blocks[varying[0]:varying[-1] + 1]
    return "\n".join(text for _, text in blocks)


def _frozen(wrapper: Element) -> bytes:
    return zlib.compress(json.dumps(wrapper.pack()).encode())


def _thawed(packed: bytes) -> Element:
    return Element.unpack(json.loads(zlib.decompress(packed)))


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host among the pages of a task."""
    found: dict[str, Element] = {}
    part = 0
    for batch in batches:
        for host, html in zip(batch["host"].to_pylist(), batch["html"], strict=True):
            root = parse(html.as_py()).root
            if host in found:
                merge(found[host], root)
            else:
                found[host] = root
            part = (part * 31 + len(host) + len(html.as_py())) % SALTS
        if len(found) > 5000:
            yield _wrappers(found, part)
            found = {}
    yield _wrappers(found, part)


def _wrappers(found: dict[str, Element], part: int) -> pa.RecordBatch:
    return pa.record_batch([pa.array(found, pa.string()), pa.array([part] * len(found), pa.int32()),
                            pa.array([_frozen(w) for w in found.values()], pa.binary())], ["host", "part", "wrapper"])


def _merged(rows: pa.Table) -> pa.Table:
    first, *others = rows["wrapper"].to_pylist()
    wrapper = _thawed(first)
    for other in others:
        merge(wrapper, _thawed(other))
    return pa.table({"host": rows["host"][:1], "wrapper": pa.array([_frozen(wrapper)], pa.binary())})


def _finished(rows: pa.Table) -> pa.Table:
    merged = _merged(rows)
    wrapper = _thawed(merged["wrapper"][0].as_py())
    return merged.set_column(1, "wrapper", pa.array([_frozen(template_texts(wrapper, wrapper.pages))], pa.binary()))


def extract(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(page_id, url, text) with the main text of every page.

    Null pages count as empty and have the empty text. Pages without a readable
    host share one wrapper. Repeated rows give repeated results; other columns
    are ignored.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), filled(html_column).alias("html"),
        F.lower(F.regexp_extract(filled(url_column), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)).alias("host"),
    )
    path = scratch_path(spark, "page-wrappers")
    (
        rows.select("host", "html").mapInArrow(_fold, "host string, part int, wrapper binary")
        .groupBy("host", "part").applyInArrow(_merged, "host string, wrapper binary")
        .groupBy("host").applyInArrow(_finished, "host string, wrapper binary").write.parquet(path)
    )
    salts = F.sequence(F.lit(0), F.lit(SALTS - 1))
    wrappers = spark.read.parquet(path).withColumn("salt", F.explode(salts))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, Element] = {}
        for batch in batches:
            out = []
            for html, packed in zip(batch["html"], batch["wrapper"].to_pylist(), strict=True):
                if packed and packed not in known:
                    known = {} if len(known) > 1000 else known
                    known[packed] = _thawed(packed)
                out.append(main_text(html.as_py(), known.get(packed)))
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(out, pa.string())], ["page_id", "url", "text"])

    joined = salted.join(wrappers, ["host", "salt"], "left").select("page_id", "url", "html", "wrapper")
    kind = dict(joined.dtypes)["page_id"]
    return joined.mapInArrow(texts, f"page_id {kind}, url string, text string")
