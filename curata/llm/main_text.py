"""Main text of web pages by the distribution of their text over blocks.

A page becomes lines, one for each block of text. Blocks inside menus, footers,
adverts and the like weigh nothing, nor do links. The weights, summed over a
sliding window of lines, surge where text begins and dive to nothing where it
ends; each stretch between them is a candidate, and the heaviest one shows where
the article is. An article element is one stretch as a whole, whatever its windows
sum to, and a main element bounds the stretches inside it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.common import map_rows

#: Lines in a window; where all of them are weightless, the text has ended.
WINDOW = 3
#: A stretch of text counts when its weight is at least this share of the heaviest one's.
MAIN_SHARE = 0.2

#: Elements that never hold article text.
NOISE_ELEMENTS = {"nav", "footer", "aside", "form", "button", "select", "noscript", "iframe", "template", "svg", "dialog", "menu", "head"}
#: Names in class, id or role that mark such elements, alone or joined with each other and with words for a place.
NOISE_WORDS = {"ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner", "cookie", "cookies", "consent", "notice", "alert",
               "popup", "modal", "newsletter", "subscribe", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "sidebar",
               "footer", "complementary", "contentinfo", "comment", "comments", "share", "sharing", "social", "related", "widget"}
PLACE_WORDS = {"site", "page", "main", "top", "bottom", "left", "right", "box", "bar", "block", "container", "wrapper", "area", "section", "list"}
#: Elements that do not end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea)\b.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^>"'])*+)(?:>|\Z)|<[!?/a-z][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL)
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_HEADING = re.compile(r"h[1-6]")
#: How a line begins that only states who owns the page.
_OWNER = re.compile(r"(?:copyright\s*)?(?:©|\(c\)\s*\d{4})", re.IGNORECASE)

#: What a block can stand in, the stronger evidence of an article the higher.
PAGE, MAIN, ARTICLE = range(3)
#: How many times the weight of text counts there.
EVIDENCE = (1, 2, 4)


def _is_marked(name: str, attributes: str) -> bool:
    """Whether class, id or role say that the element holds no article text."""
    if not attributes or name in VOID or name in ("html", "body", "article", "main"):
        return False
    for label in _LABELS.findall(attributes):
        for token in "".join(label).lower().split():
            words = set(_WORD.findall(token))
            if words & NOISE_WORDS and words <= NOISE_WORDS | PLACE_WORDS:
                return True
    return False


def _large_elements(page: str) -> set[int]:
    """Where marked elements begin that hold more than half of the page's text outside links and menus."""
    opened: dict[str, list[tuple[int, int]]] = {}  # by name: where a marked element begins (or -1), and the text before it
    held: list[tuple[int, int]] = []
    total = at = hidden = 0
    for found in _MARKUP.finditer(page):
        if not hidden:
            total += len(page[at:found.start()].strip())
        at = found.end()
        name = (found["name"] or "").lower()
        if not name or name in VOID:
            continue
        if name == "a" or name in NOISE_ELEMENTS:
            hidden = max(hidden + (-1 if found["end"] else 1), 0)
        elif not found["end"]:
            opened.setdefault(name, []).append((found.start() if _is_marked(name, found["attributes"]) else -1, total))
        elif opened.get(name):
            start, before = opened[name].pop()
            if start >= 0:
                held.append((start, total - before))
    held += [(start, total - before) for rest in opened.values() for start, before in rest if start >= 0]
    return {start for start, size in held if 2 * size > total}


def text_blocks(page: str) -> list[tuple[str, int, int, int]]:
    """The page's blocks in order as (text, weight, PAGE, MAIN or ARTICLE, number of the article element).

    Text that is no article text is an empty block of weight 0.
    """
    blocks: list[tuple[str, int, int, int]] = []
    large = _large_elements(page)
    parts: list[str] = []
    aside: set[int] = set()  # parts inside inline elements that are marked as no article text
    linked = 0  # characters of links in the block
    noise, depth = "", 0  # the outermost element that holds no article text, and how many of its name are open
    inline, inline_depth = "", 0  # the same for an inline element, whose text stays if it belongs to a sentence
    opened = {"main": 0, "article": 0}  # how many are open
    number = 0
    in_link = in_heading = marked = False

    def add(text: str) -> None:
        nonlocal linked
        if inline:
            aside.add(len(parts))
        parts.append(text)
        linked += in_link * (not in_heading) * len(text)

    def is_sentence() -> bool:
        return any(html.unescape(part).strip() for i, part in enumerate(parts) if i not in aside)

    def put(text: str, weight: int) -> None:
        blocks.append((text, weight, *((ARTICLE, number) if opened["article"] else (MAIN, 0) if opened["main"] else (PAGE, 0))))

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text and aside and not is_sentence():
                put("", 0)
            elif text:
                put(text, max(len(text) - linked, 0))
            parts.clear()
            aside.clear()
        linked = 0

    at = 0
    for found in _MARKUP.finditer(page):
        if not noise and found.start() > at:
            add(page[at:found.start()])
        at = found.end()
        name = (found["name"] or "").lower()
        if not name:
            continue
        if name in opened and not (noise and marked):
            close()
            number += not found["end"] and not opened["article"]
            opened[name], noise = max(opened[name] + (-1 if found["end"] else 1), 0), ""
        elif noise:
            if name == noise:
                depth += -1 if found["end"] else 1
                if not depth:
                    noise = ""
                    put("", 0)
        elif not found["end"] and (name in NOISE_ELEMENTS or name == "header" and not any(opened.values())
                                   or name not in INLINE and found.start() not in large and _is_marked(name, found["attributes"])):
            close()
            noise, depth, marked = name, 1, name not in NOISE_ELEMENTS
        elif name == "br":
            add(" ")
        elif name in INLINE:
            if name == "a":
                in_link = not found["end"]
            if name == inline:
                inline_depth += -1 if found["end"] else 1
                inline = inline if inline_depth else ""
            elif not inline and not found["end"] and found.start() not in large and _is_marked(name, found["attributes"]):
                inline, inline_depth = name, 1
        else:
            if inline and not found["end"] and not is_sentence():  # the inline element holds whole blocks
                noise, depth, marked = inline, inline_depth, True
            close()
            inline = ""
            if _HEADING.fullmatch(name):
                in_heading = not found["end"]
            if name == "hr":
                put("", 0)
    if not noise and at < len(page):
        add(page[at:])
    close()
    return blocks


def _stretches(weights: list[int]) -> list[tuple[int, int]]:
    """First and last weighted line of each stretch between a surge and a dive of the window sums."""
    sums = list(accumulate(weights, initial=0))
    found: list[tuple[int, int]] = []
    start = last = -1
    for line, weight in enumerate(weights):
        if weight:
            start, last = (line if start < 0 else start), line
        elif start >= 0 and sums[line + 1] == sums[max(line + 1 - WINDOW, 0)]:
            found.append((start, last))
            start = -1
    return found + ([(start, last)] if start >= 0 else [])


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by an empty line; an empty text where there is none.

    Stretches with at least MAIN_SHARE of the heaviest one's weight are kept, if the
    evidence for them is as strong. Inside a main element, lighter ones stay too; runs of
    links between them and lines that state who owns the page go. An article element
    loses nothing.
    """
    stretches: list[tuple[int, int, list[str]]] = []  # weight, place and texts
    for (place, _), group in groupby(text_blocks(page or ""), key=lambda block: block[2:]):
        lines = [(text, 0 if place != ARTICLE and _OWNER.match(text) else weight) for text, weight, *_ in group]
        weights = [weight for _, weight in lines]
        for first, last in [(0, len(lines) - 1)] if place == ARTICLE else _stretches(weights):
            texts = [text for text, weight in lines[first:last + 1] if text and (weight or not _OWNER.match(text) or place == ARTICLE)]
            stretches.append((EVIDENCE[place] * sum(weights[first:last + 1]), place, texts))
    heaviest, best, _ = max(stretches, key=lambda stretch: stretch[:2], default=(0, PAGE, []))
    return "\n\n".join(text for weight, place, texts in stretches for text in texts
                       if place >= best and (weight >= MAIN_SHARE * heaviest or place == best == MAIN))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """All columns of pages with text, the main text of the html column.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out, character references are decoded and
    white space in a block becomes one space. A null or empty page, or one without
    article text, gives an empty text. A column of pages named text is replaced.
    """

    def extract(batches: Iterator[list[pa.Array]]) -> Iterator[list[pa.Array]]:
        for (pages_html,) in batches:
            yield [pa.array([main_text(page.as_py()) for page in pages_html], pa.string())]

    return map_rows(pages, [F.col("html")], extract, "text string")
