"""Main-text extraction from web pages by scoring the containers of their paragraphs."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that never hold article text.
SKIPPED = frozenset(("script style noscript template head title nav footer aside form button select option textarea "
                     "input label iframe object embed svg canvas dialog menu").split())
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that stay inside a line of text. All others start a block of their own.
INLINE = frozenset(("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s "
                    "samp small span strike strong sub sup time tt u var wbr").split())
#: Block elements that end an open paragraph.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote li dd dt td th figcaption".split())
#: Words in class, id or role that mark what surrounds an article.
AROUND = frozenset(("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                    "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo "
                    "related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar "
                    "widget").split())
#: Words that mark an element as the article's own, whatever else it is called.
ARTICLE = frozenset("article content main".split())
#: Elements by which a page marks its article.
MARKED = ("article", "main")
COMMENTS = frozenset("comment comments disqus replies respond".split())
SIBLING_SHARE = 0.2


@dataclass(eq=False)
class Node:
    """An element of the page. ``parts`` holds texts and elements in page order.

    ``line`` is the block whose line of text the element stands in, ``linked`` says whether a link holds it
    there, and ``article`` is the nearest element by which the page marks an article.
    """

    tag: str
    parent: Node | None = None
    skipped: bool = False
    parts: list = field(default_factory=list)
    score: float = 0.0

    def __post_init__(self) -> None:
        inline = self.tag in INLINE and self.parent is not None
        self.line: Node = self.parent.line if inline else self
        self.linked: bool = inline and (self.tag == "a" or self.parent.linked)
        self.article: Node | None = self if self.tag in MARKED else self.parent and self.parent.article

    def children(self) -> Iterator[Node]:
        return (x for x in self.parts if isinstance(x, Node))


class _Page(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html")
        self.open: dict[str, list[Node]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body"):
            if tag == "body":
                self.at = self.root  # even if the page's head was never closed
                self.open.clear()
            return
        if tag not in INLINE:
            self._end_paragraph(tag)
        node = Node(tag, self.at, self.at.skipped or tag in SKIPPED or _is_around(tag, attrs, self.at))
        self.at.parts.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag].append(node)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("html", "body"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        last = self.open[tag][-1] if self.open[tag] else None
        if last is not None and (tag not in INLINE or last.line is self.at.line):  # else a stray end tag
            self._close(last)

    def _close(self, node: Node) -> None:
        """End an open element and all that are open inside it."""
        while self.at is not node.parent:
            self.open[self.at.tag].pop()
            self.at = self.at.parent

    def handle_data(self, data: str) -> None:
        if not self.at.skipped:
            self.at.parts.append(data)

    def _end_paragraph(self, tag: str) -> None:
        """A block ends an open ``<p>``; list items and table cells end the one before them."""
        ends = {"p"} | ({tag} if tag in ("li", "dt", "dd", "td", "th", "tr", "option") else set())
        if self.at.line.tag in ends:
            self._close(self.at.line)


def _is_around(tag: str, attrs: list, parent: Node) -> bool:
    """Whether an element's tag or names say that it surrounds the article."""
    if tag in MARKED:
        return False
    if tag == "header":  # a page header; an article's own header holds its title
        return parent.article is None
    given = dict(attrs)
    names = set(re.split(r"[^a-z]+", " ".join(given.get(k) or "" for k in ("class", "id", "role")).lower()))
    return "hidden" in given or bool(names & COMMENTS) or bool(names & AROUND) and not names & ARTICLE


def _walk(top: Node) -> Iterator[Node]:
    """All elements under ``top`` that may hold article text, in page order."""
    todo = [top]
    while todo:
        node = todo.pop()
        if not node.skipped:
            yield node
            todo.extend(reversed(list(node.children())))


def _sizes(top: Node) -> dict[Node, tuple[int, int, int]]:
    """Characters, characters inside links and commas of each element's own line of text."""
    sizes: dict[Node, list[int]] = {}
    for node in _walk(top):
        own = sizes.setdefault(node.line, [0, 0, 0])
        for text in (x for x in node.parts if isinstance(x, str)):
            n = len(text.strip())
            own[0] += n
            own[1] += n * node.linked
            own[2] += text.count(",")
    return {k: tuple(v) for k, v in sizes.items()}


def _is_text(part: Node | str, parent: Node, sizes: dict[Node, tuple[int, int, int]]) -> bool:
    """Whether a part of ``parent`` is text rather than a list of links."""
    inside = [] if isinstance(part, str) else [sizes[x] for x in _walk(part) if x in sizes]
    if not inside and (isinstance(part, str) or part.tag in INLINE):
        inside = [sizes.get(parent, (0, 0, 0))]  # it belongs to the parent's own line of text
    chars, links = sum(x[0] for x in inside), sum(x[1] for x in inside)
    return 2 * links <= chars or isinstance(part, Node) and part.tag in PARAGRAPHS and not part.skipped


def _best(root: Node) -> Node:
    """The page with its best container and what stands beside that or beside what holds it, without blocks
    that are mostly links.

    If the page marks an article, only other articles, headings, paragraphs and blocks that read like it are kept.
    Each paragraph gives one point, one for each comma and up to three for its length, less
    its share of link text, to its container, and half as many to the container's parent.
    """
    sizes = _sizes(root)
    linked: dict[Node, list[int]] = {}
    for node, (chars, links, commas) in sizes.items():
        if not chars:
            continue
        points = (1 + commas + min(chars / 100, 3)) * (1 - links / chars)
        above = node.parent if node.tag in PARAGRAPHS and node.parent else node
        for share in (1.0, 0.5):
            if above is None:
                break
            above.score += share * points
            total = linked.setdefault(above, [0, 0])
            total[0] += chars
            total[1] += links
            above = above.parent
    if not linked:
        return root
    for node, (chars, links) in linked.items():
        node.score *= 1 - links / chars
    best = max(linked, key=lambda n: n.score)
    enough = best.score * SIBLING_SHARE

    def beside(part: Node | str, parent: Node) -> list:
        """What is kept of a part of the page that doesn't hold the best container."""
        if best.article is None:
            return [part] if _is_text(part, parent, sizes) else []
        if isinstance(part, str) or part.skipped:
            return []
        if part.score >= enough and part.score > 0 or part.tag in PARAGRAPHS and sizes.get(part, (0, 0, 0))[0] > 0:
            return [part]
        return [x for x in _walk(part) if x.tag in MARKED and x.parent.article is part.parent.article
                and _is_text(x, x.parent, sizes)]

    node = kept = best.article or best  # the page itself may say where the article begins and ends
    while node.parent is not None:
        above = node.parent
        kept = Node(above.tag, parts=[y for x in above.parts for y in ([kept] if x is node else beside(x, above))])
        node = above
    return kept


def _blocks(top: Node) -> Iterator[str]:
    """The lines of text under an element in page order, white space as single spaces."""
    line: list[str] = []
    todo: list = [top]
    while todo:
        x = todo.pop()
        if isinstance(x, str):
            line.append(x)
        elif x is None:  # a block begins or ends
            if text := " ".join("".join(line).split()):
                yield text
            line = []
        elif x.tag == "br":
            line.append(" ")
        elif not x.skipped:
            edge = [] if x.tag in INLINE else [None]
            todo += [*edge, *reversed(x.parts), *edge]
    if text := " ".join("".join(line).split()):
        yield text


def main_text(html: str | None) -> str:
    """The article of one page; blocks of text are joined by line breaks."""
    page = _Page()
    page.feed(html or "")
    page.close()
    return "\n".join(_blocks(_best(page.root)))


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the column ``text``: the main text of each page's whole HTML.

    Menus, page headers, footers, sidebars, notices, adverts, forms, reader comments, scripts
    and styles are left out. NULL and empty pages, and pages without an article, give an
    empty text. An input column named like ``text`` is replaced. Pages are never shuffled.
    """
    @F.pandas_udf("string")
    def extracted(column: pd.Series) -> pd.Series:
        return column.map(main_text, na_action=None)

    return pages.withColumn(text, extracted(F.col(html)))
