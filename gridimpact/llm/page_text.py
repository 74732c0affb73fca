"""Main text of web pages by scoring the element tree.

Paragraphs give points for their length and commas to the elements around them, less the share of
their text that is links. The element with most points holds the article; siblings that score
well, or are long paragraphs themselves, belong to it too. Parts that are never the article
(menus, forms, adverts, notices, comments and the like) are left out by tag or by name beforehand.
A name alone does not do it: an element that holds the article, or most of the page's text, stays.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html import unescape
from itertools import islice
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

T = TypeVar("T")

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|</?[a-zA-Z][^>]*>|<[!?/][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

# Elements whose content is text to the parser, not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "noframes", "noembed", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that never hold article text.
LEFT_OUT = {"head", "nav", "footer", "aside", "template", "button", "label", "select", "svg", "canvas", "object", "audio", "video", "dialog", "menu", "map"}
# Words of class, id or role that mark parts beside the article.
BESIDE = {
    "ad", "ads", "advert", "advertisement", "adverts", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner",
    "cookie", "cookies", "consent", "notice", "alert", "popup", "modal", "overlay", "newsletter", "subscribe", "subscription", "signup", "paywall",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "toc", "header", "masthead", "footer",
    "sidebar", "aside", "widget", "related", "recommended", "share", "sharing", "social", "search", "login", "form",
    "comment", "comments", "disqus", "replies", "respond", "complementary", "contentinfo",
}
# Those of them that tell what the text is, not where it stands: however long, it is not the article.
NEVER_MAIN = {
    "ad", "ads", "advert", "advertisement", "adverts", "advertising", "sponsor", "sponsored", "cookie", "cookies", "consent", "newsletter",
    "comment", "comments", "disqus", "replies", "respond",
}
# Names like has-sidebar and no-sidebar tell of another element.
_OF_OTHERS = re.compile(r"(?<![a-z])(?:has|no|with|without|hide)[-_]+[a-z]+")
_OWN_HEADER = re.compile(r"(?<![a-z])(?:article|post|entry|story)[-_]+header(?![a-z])")
BLOCKS = {
    "address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6",
    "form", "header", "hgroup", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
} | LEFT_OUT
PARAGRAPHS = {"p", "pre", "blockquote", "li", "dd", "dt", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6", "figcaption"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LEVELS = 50
"""A paragraph gives points to so many elements around it."""
OTHER_ARTICLE = 0.1
"""Another article beside the best one stays if it has this share of its points."""
ITEMS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}}


def _is_left_out(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is left out whatever it holds."""
    if tag in LEFT_OUT or (tag == "header" and not in_article):
        return True
    return tag not in ("html", "body", "article", "main") and bool(_HIDDEN.search(attributes))


def _names(attributes: str) -> str:
    return " ".join(m.strip("\"'").lower() for m in _NAMES.findall(attributes)) if attributes else ""


def _beside_words(names: str, in_article: bool) -> set[str]:
    """Words of an element's names that mark it as a part beside the article."""
    if not names:
        return set()
    words = BESIDE.intersection(re.split(r"[^a-z]+", _OWN_HEADER.sub(" ", _OF_OTHERS.sub(" ", names))))
    return words - {"header"} if in_article else words


class _Tree:
    """Elements with their parents, and blocks of text in page order."""

    def __init__(self, html: str):
        self.parent, self.tag = [-1], [""]
        self.blocks: list[tuple[int, str, float]] = []
        self.headers: set[int] = set()  # elements named as the article's header
        beside: dict[int, set[str]] = {}  # elements named like parts beside the article
        around: set[int] = set()  # elements around the first article or a main element
        first_article = True
        open_: list[tuple[str, int]] = [("", 0)]
        depths: dict[str, list[int]] = {}  # where in open_ each tag is
        open_blocks = [0]  # where in open_ the blocks are
        out_at = 0  # depth of the outermost open element that is left out
        text: list[str] = []
        linked = at = links = articles = 0

        def close(depth: int) -> None:
            nonlocal out_at, links, articles
            for tag, _ in open_[depth:]:
                depths[tag].pop()
                if tag in BLOCKS:
                    open_blocks.pop()
                links -= tag == "a"
                articles -= tag in ("article", "main")
            del open_[depth:]
            if out_at >= depth:
                out_at = 0

        def end_block() -> None:
            nonlocal linked
            if text:
                joined = " ".join(unescape("".join(text)).split())
                if joined:
                    self.blocks.append((open_[open_blocks[-1]][1], joined, min(1.0, linked / len(joined))))
                text.clear()
            linked = 0

        # No tag ends behind the last bracket.
        for found in _TOKEN.finditer(html, 0, html.rfind(">") + 1):
            if found.start() < at:
                continue
            if found.start() > at and not out_at:
                text.append(html[at : found.start()])
                linked += (found.start() - at) * (links > 0)
            at = found.end()
            if found[2] is None:
                continue
            tag = found[2].lower()
            if found[1]:
                if tag in BLOCKS:
                    end_block()
                if depths.get(tag):
                    close(depths[tag][-1])
                continue
            if tag in RAW:
                end = re.compile(rf"</{tag}[\s/>]", re.I).search(html, at)
                at = html.find(">", end.start()) + 1 if end else len(html)
                at = at or len(html)
                continue
            if tag in VOID:
                if tag == "br" and not out_at:
                    text.append(" ")
                elif tag in BLOCKS:
                    end_block()
                continue
            if tag in BLOCKS:
                end_block()
                # An open paragraph ends here, and so does an item of the same list or table.
                near = max((depths[t][-1] for t in ("p", tag, *ITEMS[tag]) if depths.get(t)), default=0) if tag in ITEMS else open_blocks[-1]
                if near and open_[near][0] in ("p", tag if tag in ITEMS else "p"):
                    close(near)
            self.parent.append(open_[-1][1])
            self.tag.append(tag)
            if not out_at:
                names, node = _names(found[3]), len(self.tag) - 1
                words = _beside_words(names, articles > 0)
                if tag in HEADINGS and articles or tag not in BLOCKS and (articles or open_[open_blocks[-1]][0] in HEADINGS | {"p"}):
                    words &= NEVER_MAIN  # part of a sentence or title, whatever its name
                if tag == "form":
                    words = words | {"form"}
                if _is_left_out(tag, found[3], articles > 0):
                    out_at = len(open_)
                elif tag == "main" or tag == "article" and first_article and not words:
                    self._add_above(node, around)
                    first_article = first_article and tag == "main"
                elif words and tag in BLOCKS and tag not in ("html", "body", "article"):
                    beside[node] = words
                elif words and tag not in BLOCKS:
                    out_at = len(open_)
                elif _OWN_HEADER.search(names):
                    self.headers.add(node)
            depths.setdefault(tag, []).append(len(open_))
            if tag in BLOCKS:
                open_blocks.append(len(open_))
            open_.append((tag, len(self.tag) - 1))
            links += tag == "a"
            articles += tag in ("article", "main")
        if at < len(html) and not out_at:
            text.append(html[at:])
        end_block()
        if beside:
            self._leave_out(beside, around)

    def _leave_out(self, beside: dict[int, set[str]], around: set[int]) -> None:
        """Drops the blocks in elements ``beside`` the article, but for those that hold the article or most of the text."""
        inside, never = self.inherited(lambda n: n if n in beside else 0), self.inherited(lambda n: bool(NEVER_MAIN & beside.get(n, set())))
        if not around:
            sizes: dict[int, float] = {}
            for owner, text, linked in self.blocks:
                sizes[inside[owner]] = sizes.get(inside[owner], 0.0) + len(text) * (1 - linked)
            whole = sum(sizes.values())
            for node, size in sizes.items():
                if node and 2 * size >= whole and not never[node]:
                    self._add_above(node, around)
        out = self.inherited(lambda n: n in beside and n not in around)
        self.blocks = [block for block in self.blocks if not out[block[0]]]

    def inherited(self, value: Callable[[int], T]) -> list[T]:
        """For every element its own value, or else that of the nearest element around it that has one."""
        found = [value(0)]
        for node in range(1, len(self.parent)):
            found.append(value(node) or found[self.parent[node]])
        return found

    def _add_above(self, node: int, around: set[int]) -> None:
        """Adds an element and all around it to a set that is closed in this way."""
        while node > 0 and node not in around:
            around.add(node)
            node = self.parent[node]

    def above(self, node: int) -> Iterator[int]:
        while node > 0:
            yield node
            node = self.parent[node]


def main_text(html: str | None) -> str:
    """The article's blocks of text, one a line; empty if the page has none."""
    if not html:
        return ""
    tree = _Tree(html)
    score: dict[int, float] = {}
    for owner, text, linked in tree.blocks:
        points = (1 + text.count(",") + min(3.0, len(text) / 100)) * (1 - linked)
        outside = tree.parent[owner] if tree.tag[owner] in PARAGRAPHS else owner
        for level, node in enumerate(islice(tree.above(outside), LEVELS)):
            score[node] = score.get(node, 0.0) + points / (level + 1)
    if not score:
        return "\n".join(text for _, text, linked in tree.blocks if linked < 0.5)
    best = max(score, key=lambda n: (score[n], -n))
    # A section of an article stands for the whole article.
    best = next((n for n in tree.above(best) if tree.tag[n] in ("article", "main")), best)
    least = max(10.0, 0.2 * score.get(best, 0.0))
    whole = tree.tag[best] in ("article", "main")
    # The element at the level of the best one that a block lies in.
    places = tree.inherited(lambda n: n if n and tree.parent[n] == tree.parent[best] else 0)
    kept = []
    for owner, text, linked in tree.blocks:
        beside = places[owner]
        if beside != best and beside not in tree.headers:
            long_paragraph = beside == owner and tree.tag[owner] == "p" and len(text) > 80 and linked < 0.25
            points = score.get(beside, 0.0)
            other_article = tree.tag[beside] == "article" and points >= OTHER_ARTICLE * score[best]
            if not beside or not other_article and (whole or not (points >= least or long_paragraph)):
                continue
        kept.append(text)
    return "\n".join(kept)


@F.arrow_udf(StringType())
def _main_texts(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in pages:
        yield pa.array([main_text(html.as_py()) for html in column], pa.string())


def extract_text(pages: DataFrame, html_col: str = "html", into: str = "text") -> DataFrame:
    """Adds the page's main text (``into``) and its length in characters (``n_chars``).

    Character references are decoded, white space inside a block is one space, and blocks are lines
    in page order. Null and empty pages, and those without text, give an empty string. Other
    columns stay; columns named like the new ones are replaced.
    """
    return pages.withColumn(into, _main_texts(html_col)).withColumn("n_chars", F.length(into).cast("long"))
