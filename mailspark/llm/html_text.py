"""Main text of web pages by composite text density.

Every block of the page gets a density: characters per tag, lowered where links make
up the text. Articles are blocks whose children are dense, so the block with the
largest sum of child densities is the core of the page. Beside it, plain text belongs to
the article too, such as a title or a short last section; text that is mostly links must be
as dense as the thinnest block on the way from the body to the core.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text, and the words of a class, id or role that say the same.
ASIDE = frozenset("aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice notices overlay popup promo promotion related reply replies respond "
    "search share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget".split()
)
# Words of layout that may stand beside those: "left-sidebar" is no article text, "share-price" may be.
LAYOUT = frozenset(
    "area article articles bar block blog body bottom box btn button buttons center col column container content desktop entry fixed form global google "
    "group header icon icons image inner item items left links link list main media message mobile module page panel post posts primary reader right row "
    "section secondary signup site slot sticky stories story sub text title top unit user users video web wrap wrapper".split()
)
HEAD_PARTS = frozenset("base link meta noscript object script style template title".split())
# A start tag of the key closes an open element of the value, up to the nearest holder of either.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = frozenset("ul ol dl table tbody thead tfoot article section div main body html".split())
SPACE = re.compile(r"\s+")


def _names_aside(value: str) -> bool:
    """Whether one of the names in a class, id or role stands for something beside the article."""
    names = (set(re.findall("[a-z]+", name)) for name in value.lower().split())
    return any(not ASIDE_NAMES.isdisjoint(words) and words <= ASIDE_NAMES | LAYOUT for words in names)


class Block:
    """A block element: its parts (texts and blocks, in page order), tags and characters."""

    __slots__ = ("density", "parent", "parts", "chars", "link_chars", "tags", "link_tags", "tag", "skipped")

    def __init__(self, tag: str, parent: Block | None, skipped: bool):
        self.tag, self.parent, self.skipped = tag, parent, skipped
        self.parts: list[str | Block] = []
        self.chars = self.link_chars = self.link_tags = 0
        self.tags, self.density = 1, 0.0

    def blocks(self) -> list[Block]:
        return [p for p in self.parts if isinstance(p, Block) and not p.skipped]


class Page(HTMLParser):
    """The blocks of one page, in the order in which they begin."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Block("root", None, False)
        self.order, self.links = [self.root], 0
        self.head: Block | None = None
        self.headers: list[Block] = []
        self.feed(html)
        self.close()
        for header in self.headers:  # right above paragraphs it is the text's own, not the site's
            header.skipped = not any(isinstance(b, Block) and b.tag == "p" for b in header.parent.parts)
        for block in self.order[1:]:
            block.skipped = block.skipped or block.parent.skipped

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.at.tags += 1
            if tag == "a":
                self.at.link_tags += 1
                self.links += 1
            elif tag == "br":
                self.at.parts.append(" ")
            return
        if self.at.tag == "title":
            self.at = self.at.parent
        if self.head and tag not in HEAD_PARTS:
            self.at, self.head = self.head.parent, None
        self._close_implied(tag)
        self.links = 0
        inner = self.at.tag in ("article", "main", "section")
        named = any(k in ("class", "id", "role") and v and _names_aside(v) for k, v in attrs)
        aside = tag in ASIDE or named and tag not in ("html", "body", "article", "main")
        header = tag == "header" and not inner and not aside
        block = Block(tag, self.at, aside or header)
        if header and self.at.tag == "div":
            self.headers.append(block)
        if tag == "head":
            self.head = block
        self.at.parts.append(block)
        self.order.append(block)
        if tag not in VOID:
            self.at = block

    def _close_implied(self, tag: str) -> None:
        ends = CLOSES.get(tag, {"p"})
        node = self.at
        while node.parent and node.tag not in HOLDERS:
            if node.tag in ends or node.tag == "p":
                self.at = node.parent
            node = node.parent

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE:
            return
        node = self.at
        while node.parent and node.tag != tag:
            node = node.parent
        if node.parent:
            self.at, self.links = node.parent, 0
            if node is self.head:
                self.head = None

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)
        n = len(data) - data.count(" ")
        self.at.chars += n
        if self.links:
            self.at.link_chars += n


def _weigh(page: Page) -> None:
    """Sum characters and tags up the tree, then give every block its density."""
    shown = [b for b in page.order if not b.skipped]
    for b in reversed(shown):
        if b.parent:
            for name in ("chars", "link_chars", "tags", "link_tags"):
                setattr(b.parent, name, getattr(b.parent, name) + getattr(b, name))
    share = page.root.link_chars / max(page.root.chars, 1)
    for b in shown:
        if b.chars:
            plain, links = max(b.chars - b.link_chars, 1), max(b.link_chars, 1)
            base = math.log(b.chars / plain * b.link_chars + share * b.chars + math.e)
            b.density = b.chars / b.tags * max(math.log(b.chars / links * b.tags / max(b.link_tags, 1)), 0) / max(math.log(base), 1)


def _texts(block: Block, out: list[list[str]], keep: dict[Block, float]) -> None:
    """Append the text of each block below ``block``; beside the path to the core, lists of links only if dense enough."""
    stack: list[tuple[Block, Iterator]] = [(block, iter(block.parts))]
    out.append([])
    while stack:
        node, parts = stack[-1]
        for part in parts:
            if isinstance(part, str):
                out[-1].append(part)
            elif not part.skipped and (node not in keep or part in keep or 2 * part.link_chars <= part.chars or part.density >= keep[node]):
                out.append([])
                stack.append((part, iter(part.parts)))
                break
        else:
            stack.pop()
            out.append([])


def main_text(html: str) -> str:
    """The article of a page: one line for each block, white space turned into single spaces."""
    page = Page(html)
    _weigh(page)
    core = max(page.order, key=lambda b: -1 if b.skipped else sum(c.density for c in b.blocks()))
    path, node = [], core
    while node.parent:
        node = node.parent
        path.append(node)
    inner = [b.density for b in [core, *path] if b.tag not in ("root", "html")]
    least = min(inner, default=0.0)
    lines: list[list[str]] = []
    _texts(page.root, lines, {b: least for b in path} | ({core: 0.0} if path else {}))
    return "\n".join(t for line in lines if (t := SPACE.sub(" ", "".join(line)).strip()))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each row of ``pages`` (page_id, url, html).

    Null or empty html, and a page without an article, give an empty text. Broken markup is
    read as far as it goes. Rows are read one by one, so repeated rows give repeated results;
    other columns are not read.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 500):
                part = batch.slice(lo, 500)
                texts = [main_text(h or "") for h in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every row of the ``pages`` table, and its length in characters."""
    return extract(spark.read.parquet(f"{base}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
