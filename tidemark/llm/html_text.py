"""Main text of web pages by the text ratios of their tag paths.

A page is cut into blocks of text, each with the path of block tags from the
root.  Text length and punctuation are summed per path; both are smoothed
with the paths that stand next to it in the page, fused into one weight, and
the paths above a share of the page's heaviest path are content.  Headings
and short blocks inside the element that holds the content belong to it.

Elements named like menus, adverts or comments are left out, unless the
page's main text lies in them: layouts often carry such names too.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose content is no text to read and has no tags: without an end tag they reach to the end of the page.
RAW = {"script", "style", "textarea", "title", "iframe"}
#: Elements whose content is no text to read, if they have an end tag.
CLOSED = {"noscript", "template", "svg", "object", "select", "button"}
#: Elements that surround the article.
AROUND = {"nav", "footer", "aside", "dialog", "menu", "head"}
#: Words in class, id or role that mark the same, if the main text is elsewhere; so does a form.
AROUND_WORDS = {
    "ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "promoted", "related", "replies", "respond", "share", "sharing", "sidebar",
    "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Those of them that mark what readers wrote, which can be longer than the article.
REPLIES = {"comment", "comments", "disqus", "replies", "respond"}
#: Words that ids of such elements have beside these.
PLAIN_WORDS = {
    "area", "bar", "block", "body", "bottom", "box", "container", "content", "global", "holder", "inner", "left", "list", "main", "outer",
    "page", "panel", "post", "primary", "right", "secondary", "section", "site", "slot", "top", "unit", "wrap", "wrapper",
}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements inside a line of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
#: Elements that end an open paragraph of the same kind when they start.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that are a part of a text and never hold all of it.
PARTS = {
    "address", "blockquote", "caption", "dd", "details", "dl", "dt", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6",
    "li", "ol", "p", "pre", "section", "span", "summary", "table", "tbody", "tfoot", "th", "thead", "tr", "ul",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|<[a-zA-Z/!?][^<>]*\Z", re.S)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
WORD = re.compile(r"[a-z]+")
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")

#: Share of the heaviest path's weight from which a path is content.
THRESHOLD = 0.1


class Block(NamedTuple):
    """A text with the names and the numbers of the elements around it, from the root."""

    path: tuple[str, ...]
    elements: tuple[int, ...]
    text: str


def _marks(name: str, attributes: str, inside: bool) -> frozenset[str]:
    """Words that mark an element as part of the page around the article; ``inside``: it lies in an article.

    Ids of headings, paragraphs and sections are often made from a heading of
    the text.  An id counts if it has no other words, but not on headings and
    paragraphs, and on sections of an article only if it says who wrote them.
    """
    if name == "form":
        return frozenset({name})
    if not attributes or name in {"html", "body", "article", "main"}:
        return frozenset()
    words: set[str] = set()
    for m in NAMES.finditer(attributes):
        found = set(WORD.findall((m[2] or m[3] or m[4] or "").lower()))
        if m[1].lower() == "id":
            if name in HEADINGS or name == "p" or not found <= AROUND_WORDS | PLAIN_WORDS:
                continue
            if name == "section" and inside:
                found &= REPLIES
        words |= found
    return frozenset(words & AROUND_WORDS)


def _without_surroundings(found: list[Block], marked: dict[int, tuple[int, str, frozenset[str]]]) -> list[Block]:
    """The blocks outside ``marked`` elements, except for those that hold the page's main text.

    Blocks with the same innermost marked element or article form a part.  The
    heaviest part is the main text; one in an article counts ten times, one
    among replies a tenth.  ``marked`` has the parent, name and words of each
    element; siblings alike in all three are parts of one text.
    """
    if not any(e in marked for block in found for e in block.elements):
        return found
    weights: dict[tuple[int, ...], float] = defaultdict(float)
    for path, elements, text in found:
        inner = max((i for i, e in enumerate(elements) if e in marked or path[i] in ("article", "main")), default=-1)
        chain = elements[:inner + 1]
        replies = sum(not REPLIES.isdisjoint(marked[e][2]) for e in chain if e in marked)
        article = inner >= 0 and chain[-1] not in marked and not replies
        # menus are long too, but have no sentences
        weights[chain] += len(text) * (1 if PUNCTUATION.search(text) else 0.1) * 10.0 ** (article - replies)
    shown = {marked[e] for e in max(weights, key=weights.__getitem__) if e in marked}
    return [block for block in found if all(marked[e] in shown for e in block.elements if e in marked)]


def _ends(page: str, name: str) -> dict[int, int]:
    """Where each element of a name ends, by the place after its start tag; those without an end tag are left out."""
    ends, starts = {}, []
    for tag in re.finditer(rf"<(/?){name}(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*>", page, re.I):
        if not tag[1]:
            if name in ("select", "button"):  # never inside each other
                starts.clear()
            if name != "svg" or not tag[0].endswith("/>"):
                starts.append(tag.end())
        elif starts:
            ends[starts.pop()] = tag.end()
    return ends


def blocks(page: str) -> list[Block]:
    """Each block of text outside menus, adverts and the like, in page order.

    White space in a text is one blank; character references are decoded.
    """
    out: list[Block] = []
    path: list[str] = []
    elements: list[int] = []
    marked: dict[int, tuple[int, str, frozenset[str]]] = {}
    ends: dict[str, dict[int, int]] = {}
    opened = 0
    hidden = 0  # length of the path at which the surrounding part began, plus 1
    parts: list[str] = []
    at = 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text and not hidden:
            out.append(Block(tuple(path), tuple(elements), text))

    def leave(depth: int) -> None:
        nonlocal hidden
        close_block()
        del path[depth:], elements[depth:]
        if hidden > depth:
            hidden = 0

    while True:
        tag = TAG.search(page, at)
        parts.append(page[at:tag.start() if tag else len(page)])
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name or name in INLINE and not (name == "span" and tag[3] and not tag[1] and _marks(name, tag[3], False)):
            continue
        if name in VOID:
            parts.append(" ")
        elif tag[1]:
            if name in path:
                leave(len(path) - 1 - path[::-1].index(name))
            else:
                close_block()
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name in CLOSED:
            if name not in ends:
                ends[name] = _ends(page, name)
            at = ends[name].get(at, at)
        elif not tag[3].endswith("/"):
            if path and (path[-1] == "p" or path[-1] in CLOSES.get(name, ())):
                leave(len(path) - 1)
            close_block()
            inside = "article" in path or "main" in path
            opened += 1
            if words := _marks(name, tag[3], inside):
                marked[opened] = (elements[-1] if elements else 0, name, words)
            path.append(name)
            elements.append(opened)
            if not hidden and (name in AROUND or name == "header" and not inside):
                hidden = len(path)
    close_block()
    return _without_surroundings(out, marked)


def _holder(found: list[Block], heaviest: tuple[str, ...]) -> int | None:
    """Number of the innermost element around all blocks of the heaviest path that can hold a whole text."""
    rows = [block.elements for block in found if block.path == heaviest]
    first, last = min(rows), max(rows)
    depth = next((i for i, (a, b) in enumerate(zip(first, last)) if a != b), len(heaviest))
    while depth and heaviest[depth - 1] in PARTS:
        depth -= 1
    return first[depth - 1] if depth else None


def main_text(page: str | None) -> str:
    """The content blocks of a page, joined by one blank; empty if it has none."""
    found = blocks(page) if page else []
    if not found:
        return ""
    order = list(dict.fromkeys(block.path for block in found))
    place = {path: i for i, path in enumerate(order)}
    length, marks, count = (np.zeros(len(order)) for _ in range(3))
    for path, _, text in found:
        length[place[path]] += len(text)
        marks[place[path]] += len(PUNCTUATION.findall(text))
        count[place[path]] += 1
    smooth = lambda v: np.convolve(np.pad(v, 1, mode="edge"), [0.1, 0.8, 0.1], "valid")
    weight = smooth(length) * (1 + smooth(marks / count))
    content = [path for path, w in zip(order, weight) if w >= THRESHOLD * weight.max()]
    heaviest = order[int(weight.argmax())]
    # all blocks of the element that holds the content belong to it: the article if there is one
    holders = [i for i, tag in enumerate(heaviest) if tag in ("article", "main")]
    if holders:
        holder = heaviest[:holders[-1] + 1]
        chosen = set(content) | {p for p in order if p[:len(holder)] == holder}
        return " ".join(block.text for block in found if block.path in chosen)
    around, element = heaviest[:-1], _holder(found, heaviest)
    chosen = set(content) | {p for p in order if around and p[:len(around)] == around and p[-1] in HEADINGS}
    return " ".join(b.text for b in found if b.path in chosen or element is None or element in b.elements)


def extract(page: Column) -> Column:
    """Main text of a column of pages; empty for null and empty pages and those without text."""

    @F.pandas_udf("string")
    def run(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype="object")

    return run(page.cast("string"))
