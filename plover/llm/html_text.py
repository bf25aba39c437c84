"""Main text of web pages by two-pass block rules.

A page is cut into blocks at block-level tags.  The first pass judges each block
by itself: blocks inside page furniture or full of links are boilerplate, long
ones with many stop words are content, and the rest stays open.  On a page in a
language without listed stop words, length alone decides.  In the second pass
open blocks take the label of the nearest decided neighbours, of which page
furniture is none: it says nothing about the text beside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

MIN_CHARS = 70
MAX_LINK_SHARE = 0.4
MIN_STOP_SHARE = 0.1

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a about all an and are as at be been but by can for from had has have he her his i if in is it its my no not of
    on one or our she so that the their them there they this to was we were what when which who will with you your
    aber als am auch auf aus bei bis da das dass dem den der des die durch ein eine einem einen einer er es für hat ich
    ihr im ist kann mit nach nicht noch nur oder sich sie sind so über um und uns von vor war wenn wie wir zu zum zur
    au aux avec ce ces cette comme dans de des du elle en est et il ils je la le les leur lui mais ne nous on ou par pas
    plus pour qu que qui sa se ses son sont sur un une vous
    al como con cuando del el ella en entre era es esta este están fue ha hay las lo los más me mi muy para pero por
    que se ser si sin sobre son su sus también una uno y ya
    """.split()
)
# Elements whose content is never text.
SILENT = frozenset("script style noscript template svg math iframe object canvas head select option textarea button".split())
# Elements that hold page furniture.
FURNITURE = frozenset("nav footer aside form dialog menu".split())
# Elements that hold the article.
ARTICLE = frozenset("article main".split())
INLINE = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span
    strike strong sub sup time tt u var wbr br""".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in class, id or role that mark page furniture, except where a name says whether there is any, as "has-sidebar" does.
FURNITURE_NAME = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|copyright|"
    r"disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|"
    r"respond|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|tags|toolbar|widgets?)(?:$|[\s_\d-])",
    re.I,
)
# Class names that say an element holds the text, and endings that make a name tell how the page is laid out.
TEXT_NAME = re.compile(r"(?:^|[_-])(?:article|body|content|entry|main|post|story|text)(?:$|[_-])", re.I)
LAYOUT_NAME = re.compile(r"[_-](?:left|right|both|none|open|closed|enabled|disabled|on|off|visible|active)$", re.I)
# Characters of scripts that write a word in one or two of them.
DENSE = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/<>]*+)(?P<rest>(?>[^>\"']+|\"[^\"]*\"|'[^']*'|[\"'])*+)>", re.S
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
# What surrounds a text, from weak to strong: an element named like furniture, an element for furniture, a hidden one.
NAMED_LEVEL, FURNITURE_LEVEL, HIDDEN_LEVEL = 1, 2, 3


def names_furniture(names: str) -> bool:
    """Whether class, id and role mark an element as page furniture.

    Beside a name for the text, a name such as ``comments-open`` or
    ``sidebar-right`` only tells how the page is laid out.
    """
    if not FURNITURE_NAME.search(names):
        return False
    marks = [n for n in names.split() if FURNITURE_NAME.search(n)]
    holds_text = any(TEXT_NAME.search(n) for n in names.split() if n not in marks)
    return not holds_text or not all(LAYOUT_NAME.search(n) for n in marks)


@dataclass
class Block:
    text: str
    linked: int
    furniture: bool
    article: int


@dataclass(slots=True)
class Element:
    """An open element: its own level and the highest one around a text in it, as a whole and up to its block."""

    tag: str = ""
    own: int = 0
    level: int = 0
    block_level: int = 0
    article: int = 0
    wrappers: int = 0  # elements named like furniture around it
    resets: bool = False  # an article, which the names around it do not make furniture

    def place(self, around: Element) -> None:
        self.level = self.own if self.resets else max(self.own, around.level)
        self.block_level = around.block_level if self.tag in INLINE else self.level


def blocks_of(html: str, wrappers: int = 0) -> tuple[list[Block], int | None]:
    """Text blocks in page order, with the characters in links and the kind of element around them.

    An article in more than ``wrappers`` elements that are named like furniture
    is taken for furniture too, such as a comment or a teaser.  The second value
    is the smallest number of wrappers around such an article.  ``main`` is
    never furniture by the names around it.
    """
    blocks: list[Block] = []
    stack = [Element()]
    parts: list[str] = []
    aside: list[str] = []  # text of inline furniture in the block
    linked = links = articles = at = 0
    refused: int | None = None

    def add(piece: str) -> None:
        nonlocal linked
        if stack[-1].level == stack[-1].block_level:
            parts.append(piece)
            linked += len(piece) * (links > 0)
        elif stack[-1].level < HIDDEN_LEVEL:
            aside.append(piece)

    def close() -> None:
        nonlocal linked
        level, article = stack[-1].block_level, stack[-1].article
        text = " ".join(unescape("".join(parts)).split())
        if not text and aside:
            text, level = " ".join(unescape("".join(aside)).split()), max(level, NAMED_LEVEL)
        if text and level < HIDDEN_LEVEL:
            blocks.append(Block(text, linked, bool(level), article))
        parts.clear()
        aside.clear()
        linked = 0

    def end(tag: str) -> None:
        depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), None)
        inner = stack[depth + 1 :] if depth and tag in INLINE else []
        if any(e.tag not in INLINE for e in inner):
            close()  # blocks opened in an inline element outlast it
        else:
            inner = []
        if depth:
            del stack[depth:]
        for element in inner:
            element.place(stack[-1])
            stack.append(element)

    while m := TOKEN.search(html, at):
        add(html[at : m.start()])
        at = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if m["end"]:
            if tag == "a":
                links = 0
            if tag not in INLINE:
                close()
            end(tag)
            continue
        if tag in SILENT:
            if not m["rest"].endswith("/"):
                close()
                closing = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                if closing:
                    at = closing.end()
                elif tag != "head":
                    at = len(html)
            continue
        if tag == "a":
            links = 1
        if tag == "br":
            add(" ")
        if tag not in INLINE:
            close()
        if tag in VOID:
            continue
        if tag in ("p", "li"):  # these may be left open
            block = next(i for i in range(len(stack) - 1, -1, -1) if stack[i].tag not in INLINE)
            if stack[block].tag == tag:
                del stack[block:]
        named = bool(m["rest"]) and names_furniture(" ".join(x for y in NAMED.findall(m["rest"]) for x in y))
        around = stack[-1]
        element = Element(tag, article=around.article, wrappers=around.wrappers)
        if tag in ARTICLE and around.level <= NAMED_LEVEL:
            if not around.level or tag == "main" or around.wrappers <= wrappers:
                articles += 1
                element.article, element.resets, named = articles, True, False
            else:
                refused = min(refused or around.wrappers, around.wrappers)
        if m["rest"] and HIDDEN.search(m["rest"]):
            element.own = HIDDEN_LEVEL
        elif tag in FURNITURE or tag == "header" and not element.article:
            element.own = FURNITURE_LEVEL
        elif named and tag not in ("html", "body"):
            element.own = NAMED_LEVEL
            element.wrappers += 1
        element.place(around)
        stack.append(element)
    add(html[at:])
    close()
    return blocks, refused


def is_long(text: str) -> bool:
    return len(text) + 2 * len(DENSE.findall(text)) >= MIN_CHARS


def has_stop_words(text: str) -> bool:
    words = text.lower().split()
    return sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= MIN_STOP_SHARE * len(words)


def first_pass(blocks: list[Block]) -> list[bool | None]:
    """True for content, False for boilerplate, None where the block alone does not tell."""
    labels: list[bool | None] = [False if b.furniture or b.linked > MAX_LINK_SHARE * len(b.text) else None for b in blocks]
    long = [i for i, b in enumerate(blocks) if labels[i] is None and is_long(b.text)]
    known = [i for i in long if has_stop_words(blocks[i].text)]
    for i in known or long:
        labels[i] = True
    return labels


def main_text(html: str | None) -> str:
    """The article's text; blocks are joined by one blank.

    On a page without any other text, articles count though an element around
    them is named like furniture.
    """
    text, wrappers = "", 0
    while not text and wrappers is not None:
        blocks, wrappers = blocks_of(html or "", wrappers)
        text = second_pass(blocks)
    return text


def second_pass(blocks: list[Block]) -> str:
    """The text of the blocks that are content, by themselves or by their neighbours."""
    if any(b.article and not b.furniture for b in blocks):
        blocks = [b for b in blocks if b.article]
    labels = first_pass(blocks)
    # distance to and label of the nearest decided block on either side
    sides = []
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        near: list[tuple[int, bool] | None] = [None] * len(blocks)
        last = None
        for i in order:
            if labels[i] is not None and not blocks[i].furniture:
                last = i
            elif last is not None:
                near[i] = (abs(i - last), labels[last])
        sides.append(near)
    kept = []
    for block, label, *near in zip(blocks, labels, *sides, strict=True):
        if label is None:
            found = [x for x in near if x]
            label = max(found, key=lambda x: (-x[0], x[1]))[1] if found else bool(block.article)
        if label:
            kept.append(block.text)
    return " ".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    Null and empty pages, and pages without an article, give an empty text.
    Every row is returned, repeated ones too; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(2)]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"]
            )

    columns = [pages["page_id"].cast("long").alias("page_id"), pages["url"].cast("string").alias("url"), pages["html"].cast("string").alias("html")]
    return pages.select(*columns).mapInArrow(run, "page_id long, url string, text string, n_chars long")
