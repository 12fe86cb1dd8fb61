"""Main text of web pages by tree scoring.

Every paragraph scores by its length and commas and passes its points to the
elements around it, fewer the further out; links discount them. The element
with most points is the article's container, and all other parts of the page that
are not mostly links join it, within <main> if there is one. An <article> around
the container is kept whole, with the articles beside it. Page furniture, such as
menus and comments, is left out beforehand. All steps take time linear in the page.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.sources.tables import read_table

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img br".split()
)
#: Elements that never hold article text.
FURNITURE = set(
    "nav header footer aside form head title script style noscript template button select textarea iframe object svg canvas audio video dialog menu".split()
)
#: Last words of class names and ids, and roles, that mark furniture.
FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement alert banner banners breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies dialog disclaimer disqus footer header masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup "
    "promo promotion related replies reply search share sharing sidebar signup social sponsor sponsored sponsors subscribe toolbar widget".split()
)
#: Those that layouts also give to the element around the whole page.
LAYOUT_NAMES = set("banner banners breadcrumb breadcrumbs footer header masthead menu nav navbar navigation search sidebar toolbar widget".split())
#: Those of reader comments, which may be articles of their own.
COMMENT_NAMES = {"comment", "comments", "disqus", "replies", "reply"}
#: Elements around the article that such names must not remove.
LANDMARKS = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LISTS = {"ul", "ol", "dl"}
#: Elements whose text earns points for the element around them.
PARAGRAPHS = {"p", "pre", "li", "td", *HEADINGS}
#: Characters from which a text outside <p> counts as a paragraph.
PARAGRAPH = 40


class Element:
    """A node of the page tree; ``parts`` holds child elements and text in order."""

    __slots__ = ("tag", "parent", "parts", "removed", "points", "landmark", "comment", "size", "linked", "kept")

    def __init__(self, tag: str, parent: Element | None) -> None:
        self.tag, self.parent, self.removed = tag, parent, tag in FURNITURE
        self.parts: list[Element | str] = []
        self.points, self.landmark, self.kept = 0.0, False, False
        self.comment = parent is not None and parent.comment
        #: Characters of the text within, and of those in links.
        self.size = self.linked = 0


def _furniture_name(attributes: list[tuple[str, str | None]]) -> str | None:
    """The word that marks an element as furniture, if any."""
    for name, value in attributes:
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return "hidden"
        if name in ("class", "id", "role"):
            for word in (value or "").split():
                parts = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", word).lower())
                if parts and parts[-1] in FURNITURE_NAMES and parts[0] not in ("has", "with", "no"):
                    return parts[-1]
    return None


class _Tree(HTMLParser):
    """Builds the tree; unclosed and stray tags are tolerated as browsers do."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html", None)
        self.elements = [self.root]
        self.open = [self.root]
        #: Where the open elements of each tag stand in ``open``.
        self._places: defaultdict[str, list[int]] = defaultdict(list)
        self.named: list[Element] = []
        #: Forms and elements with layout names: kept if they hold most of the page.
        self.wrappers: list[Element] = []

    def _close(self, tag: str, within: set[str]) -> None:
        """Close the last open element of this tag, unless one of those in ``within`` was opened after it."""
        last = lambda x: self._places[x][-1] if self._places[x] else 0
        at = last(tag)
        if at and all(last(x) < at for x in within):
            while len(self.open) > at:
                self._places[self.open.pop().tag].pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self._close("p", {"table", "td", "th", "button", "object"})
        if tag in ("li", "td", "th", "tr", "dt", "dd", "option"):
            self._close("dd" if tag == "dt" else "dt" if tag == "dd" else tag, {"ul", "ol", "dl", "table"})
            if tag in ("dt", "dd"):
                self._close(tag, {"dl"})
        element = Element(tag, self.open[-1])
        self.open[-1].parts.append(element)
        self.elements.append(element)
        name = _furniture_name(attrs) if attrs else None
        element.comment |= name in COMMENT_NAMES
        if tag in LANDMARKS and not element.comment:
            at: Element | None = element
            while at is not None and not at.landmark:
                at.landmark, at = True, at.parent
        elif name in LAYOUT_NAMES and not element.removed or tag == "form" and name is None:
            self.wrappers.append(element)
        elif name is not None:
            self.named.append(element)
        elif tag == "header" and self._places["article"]:
            # An article's own header holds its title.
            element.removed = False
        elif tag == "label" and self._places["form"]:
            element.removed = True
        if tag not in VOID:
            self._places[tag].append(len(self.open))
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._close(tag, set())

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def _blocks(root: Element) -> list[tuple[Element, str, int]]:
    """The texts between block borders, in page order: element, text, characters in links."""
    found: list[tuple[Element, str, int]] = []
    run: list[str] = []
    state = {"owner": root, "links": 0}

    def end(owner: Element) -> None:
        text = " ".join("".join(run).split())
        if text:
            found.append((state["owner"], text, state["links"]))
        run.clear()
        state.update(owner=owner, links=0)

    todo: list[tuple[Element | str | None, Element, bool]] = [(root, root, False)]
    while todo:
        node, owner, linked = todo.pop()
        if node is None:
            end(owner)
        elif isinstance(node, str):
            run.append(node)
            state["links"] += len(node) * linked
        elif node.tag == "br":
            run.append(" ")
        elif not node.removed:
            inline = node.tag in INLINE
            if not inline:
                end(node)
                todo.append((None, owner, linked))
            inside = owner if inline else node
            todo += [(part, inside, linked or node.tag == "a") for part in reversed(node.parts)]
        elif node.tag not in INLINE:
            end(owner)
    end(root)
    return found


def _keep_wrappers(tree: _Tree) -> None:
    """Keep forms and named elements around an article or most of the page's paragraphs."""
    for element in tree.wrappers:
        element.removed = False
    inside: defaultdict[int, int] = defaultdict(int)
    for owner, text, links in _blocks(tree.root):
        if owner.tag == "p" or len(text) >= PARAGRAPH:
            inside[id(owner)] += len(text) - links
    for element in reversed(tree.elements[1:]):
        inside[id(element.parent)] += inside[id(element)]
    for element in tree.wrappers:
        element.removed = not element.landmark and 2 * inside[id(element)] <= inside[id(tree.root)]


def _score(tree: _Tree, blocks: list[tuple[Element, str, int]]) -> None:
    """Give every element its points, half of them passed on outwards, and its amounts of text."""
    for owner, text, links in blocks:
        owner.size += len(text)
        owner.linked += links
        at = owner.parent if owner.tag in PARAGRAPHS and owner.parent is not None else owner
        at.points += (1 + text.count(",") + min(len(text) / 100, 3)) * max(0.0, 1 - links / len(text))
    for element in reversed(tree.elements[1:]):
        element.parent.points += element.points / 2
        element.parent.size += element.size
        element.parent.linked += element.linked


def _keep(tree: _Tree, outer: list[Element]) -> set[int]:
    """Mark the elements whose text belongs to the article; ``outer`` leads from the container outwards.

    Returns the elements around the container, whose own text is judged by itself.
    """
    bounds = next((x for x in reversed(outer) if x.tag in LANDMARKS and x.landmark), outer[-1])
    articles = {id(x) for x in outer if x.tag == "article"}
    if bounds.tag == "article":
        articles |= {id(x) for x in bounds.parent.parts if isinstance(x, Element) and x.tag == "article" and x.landmark}
        outer = []
    else:
        outer = outer[: outer.index(bounds) + 1]
    path = {id(x) for x in outer[1:]}
    within, whole = {id(bounds)} if outer else set(), set(articles)
    for element in tree.elements:
        parent = element.parent
        if id(element) in whole or id(parent) in whole:
            whole.add(id(element))
            element.kept = True
        elif id(element) in within or id(parent) in within:
            within.add(id(element))
            prose = 2 * element.linked < element.size
            if id(element) in path:
                continue
            if outer and element is outer[0]:
                element.kept = True
            elif id(parent) in path:
                element.kept = prose
            else:
                # A heading within a part belongs to what follows it there, and a list of links is a menu.
                menu = element.tag in LISTS and element.linked == element.size
                element.kept = not menu and (parent.kept or prose and element.tag not in HEADINGS)
    return path & within


def main_text(html: str | None) -> str:
    """The article's blocks, one per line; empty if the page has none.

    Character references are decoded and white space within a block becomes one
    space. Null and empty pages give an empty text.
    """
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    for element in tree.named:
        element.removed = not element.landmark
    if tree.wrappers:
        _keep_wrappers(tree)
    blocks = _blocks(tree.root)
    if not blocks:
        return ""
    _score(tree, blocks)
    around: dict[int, Element] = {}
    for owner, _, _ in blocks:
        at: Element | None = owner
        while at is not None and id(at) not in around:
            around[id(at)], at = at, at.parent
    outer = [max(around.values(), key=lambda x: x.points)]
    while outer[-1].parent is not None:
        outer.append(outer[-1].parent)
    path = _keep(tree, outer)
    return "\n".join(text for owner, text, links in blocks if owner.kept or id(owner) in path and 2 * links < len(text))


def with_main_text(pages: DataFrame, html: Column, name: str = "text") -> DataFrame:
    """Add the main text of each page; repeated pages are treated alike."""

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    extract.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return pages.withColumn(name, F.pandas_udf(extract, "string")(html))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all ``pages`` and its length in characters."""
    pages = read_table(spark, folder, "pages")
    return with_main_text(pages, F.coalesce("html", F.lit(""))).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
