"""The main text of web pages, by a tree-structured graphical model.

The block elements of a page form a tree. Every block is article text or not,
which shows in its tag, the words of its class, id and role, and the length, links
and punctuation of its own text; and a block tends to be what its parent is.
These chances are learned by counting over labelled pages. For each page, messages
pass from the leaves to the root and back (sum-product), which gives every block
its exact chance given the whole page. Blocks over one half are kept.

Text between two block borders is one line: character references are decoded and
white space is turned into single spaces. Scripts, styles, forms' controls and
comments in the markup never count as text. Of these, only raw text (RAW) and
comments run to the end of the page if their end is missing; the start tag of any
other one is then passed over, so that the text after it stays. Markup that is cut
off at the end of a page is left out.

A head has no text of its own: all that may stand in it is raw text, skipped or
void. It therefore ends by itself, with or without an end tag.

Defined results: a null or empty page has an empty text; repeated rows give equal
texts.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.page_samples import labelled_pages
from concord.llm.texts import text_function
from concord.sources.tables import read_table

SAMPLES = 600
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q "
                   "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = "script style textarea title".split()
SKIPPED = frozenset("noscript template iframe object svg math canvas select button".split())
ADVERTS = frozenset("ad ads advert advertisement promo promoted sponsor sponsored".split())  # words of class, id or role
PAGE = frozenset("html body".split())
HEAD = frozenset("head meta link base".split())
CLOSES = {  # a start tag that ends an open element, which it can't be inside
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("td", "th", "tr"), "td": ("td", "th"),
    "th": ("td", "th"), "option": ("option",),
}
SCOPES = frozenset("ul ol dl table article section main aside div body".split())
# A comment, raw text up to its end tag, a tag, a tag that the page's end cuts off, or text.
_PARTS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + "|".join(RAW) + r")(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/a-zA-Z][^>]*(?:>|\Z)|([^<]+|<)", re.S | re.I)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile("[a-z]+")


def marks_of(attributes: str) -> set[str]:
    """The words of an element's class, id and role."""
    return {w for m in _MARKS.findall(attributes) for w in _WORDS.findall("".join(m).lower())}


def without_skipped(parts: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """The parts of a page without skipped elements, from each start tag to the end tag that belongs to it.

    Adverts within a line are skipped too; those that are blocks are left to the model.
    """
    opened: dict[str, list[tuple[int, bool]]] = {}
    ends: dict[int, int] = {}
    for i, (_, closing, tag, attributes, _) in enumerate(parts):
        if tag and ((tag := tag.lower()) in SKIPPED or tag in INLINE and tag not in VOID):
            if not closing:
                if tag not in ("svg", "math") or not attributes.endswith("/"):
                    skipped = tag in SKIPPED or bool(attributes) and not ADVERTS.isdisjoint(marks_of(attributes))
                    opened.setdefault(tag, []).append((i, skipped))
            elif opened.get(tag):
                start, skipped = opened[tag].pop()
                if skipped:
                    ends[start] = i
    if not ends:
        return parts
    kept, at = [], 0
    for start in sorted(ends):
        if start >= at:
            kept += parts[at:start]
            at = ends[start] + 1
    return kept + parts[at:]


class Block:
    """A block element: its parent's number, its tag and marks, and the lines of its own text."""

    __slots__ = ("parent", "tag", "marks", "lines", "size", "linked", "ended")

    def __init__(self, parent: int, tag: str, attributes: str):
        self.parent, self.tag = parent, tag
        self.marks = marks_of(attributes) if attributes else ()
        self.lines: list[int] = []
        self.size = self.linked = self.ended = 0


class Page:
    """Blocks in the order of their start tags, and all lines of text."""

    def __init__(self) -> None:
        self.blocks = [Block(-1, "", "")]
        self.lines: list[str] = []
        self.open = [0]
        self.links = 0
        self.words: list[str] = []

    def end_line(self) -> None:
        """Gives the text since the last border to the innermost open block."""
        if self.words:
            line = " ".join("".join(self.words).split())
            self.words.clear()
            if line:
                block = self.blocks[self.open[-1]]
                block.lines.append(len(self.lines))
                block.size += len(line)
                block.ended += line[-1] in ".!?:;\"»"
                self.lines.append(line)

    def close(self, tags: Iterable[str], scopes: frozenset[str] = frozenset()) -> None:
        """Ends the innermost open block with one of these tags, and all in it."""
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.blocks[self.open[i]].tag
            if tag in tags:
                del self.open[i:]
                return
            if tag in scopes:
                return

    def read(self, source: str) -> Page:
        for raw, closing, tag, attributes, text in without_skipped(_PARTS.findall(source)):
            if text:
                decoded = html.unescape(text) if "&" in text else text
                self.words.append(decoded)
                if self.links:
                    self.blocks[self.open[-1]].linked += len(decoded)
                continue
            tag = tag.lower()
            if raw or not tag or tag in SKIPPED:
                continue
            if tag in INLINE:
                if tag == "a":
                    self.links = 0 if closing else 1
                elif tag == "br":
                    self.words.append(" ")
                continue
            self.end_line()
            self.links = 0
            if tag in HEAD:
                continue
            if closing:
                self.close((tag,))
                continue
            self.close(("p", "h1", "h2", "h3", "h4", "h5", "h6"), SCOPES | {"li", "td", "th", "dd", "blockquote"})
            if tag in CLOSES:
                self.close(CLOSES[tag], SCOPES - {"div"})
            self.blocks.append(Block(self.open[-1], tag, attributes))
            if tag not in VOID:
                self.open.append(len(self.blocks) - 1)
        self.end_line()
        return self


def traits(block: Block) -> list[str]:
    """What a block shows of itself, as names of independent observations."""
    size = min(5, int(math.log(block.size + 1, 4)))
    linked = round(2 * min(1.0, block.linked / block.size)) if block.size else 0
    return [f"tag {block.tag}", f"size {size}", f"linked {size > 0} {linked}", f"ended {size} {bool(block.ended)}",
            *(f"mark {mark}" for mark in block.marks)]


class TreeModel:
    """Odds of traits, and of a block's label given its parent's, from labelled pages."""

    def __init__(self, samples: int = SAMPLES):
        seen = [Counter(), Counter()]
        totals = [1.0, 1.0]
        pairs = defaultdict(lambda: 1.0)
        for parts in labelled_pages(samples):
            page, labels = Page(), [False]
            for source, label in parts:
                page.read(source)
                labels += [bool(label)] * (len(page.blocks) - len(labels))
            for block, label in zip(page.blocks[1:], labels[1:]):
                totals[label] += 1
                seen[label].update(traits(block))
                pairs[labels[block.parent], label] += 1
        self.odds = {trait: (seen[1][trait] + 0.5) / totals[1] / ((seen[0][trait] + 0.5) / totals[0])
                     for trait in seen[0] | seen[1]}
        # chance of label c for a child of a block with label p
        self.chance = [[pairs[p, c] / (pairs[p, False] + pairs[p, True]) for c in (False, True)]
                       for p in (False, True)]

    def marginals(self, blocks: list[Block], whole: bool = False) -> list[float]:
        """The odds that each block is article text, given all blocks of the page.

        With ``whole``, the page as such is an article, and its blocks are judged as parts of it.
        """
        (stay_out, enter), (leave, stay_in) = self.chance
        known = self.odds
        own = [1e6 if whole else 1e-6]
        for block in blocks[1:]:
            if whole and block.tag in PAGE:
                own.append(1e6)
                continue
            value = 1.0
            for trait in traits(block):
                value *= known.get(trait, 1.0)
            own.append(min(max(value, 1e-12), 1e12))
        up = [1.0] * len(blocks)  # what a block tells its parent, as odds
        for i in range(len(blocks) - 1, 0, -1):
            up[i] = (leave + stay_in * own[i]) / (stay_out + enter * own[i])
            parent = blocks[i].parent
            own[parent] = min(max(own[parent] * up[i], 1e-200), 1e200)
        # ``own`` now holds all that is known from below; the parent's answer leaves out what the child told it.
        for i in range(1, len(blocks)):
            other = own[blocks[i].parent] / up[i]
            own[i] = min(max(own[i] * (enter + stay_in * other) / (stay_out + leave * other), 1e-200), 1e200)
        return own

    def main_text(self, source: str | None) -> str:
        """The lines of all blocks that are rather article than not, in page order."""
        if not source:
            return ""
        page = Page().read(source)
        for whole in (False, True):  # a page in which no block is an article may be one itself
            odds = self.marginals(page.blocks, whole)
            kept = sorted(line for block, value in zip(page.blocks, odds) if value > 1 for line in block.lines)
            if kept:
                break
        return "\n".join(page.lines[i] for i in kept)


def main_text(spark: SparkSession, source: Column) -> Column:
    """The main text of a column of pages."""
    model = spark.sparkContext.broadcast(TreeModel())

    return text_function(lambda: model.value.main_text, "string")(source)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", main_text(spark, F.col("html")).alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))
