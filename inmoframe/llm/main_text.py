"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered for
text inside links. The sum of its children's densities is greatest at the
element that holds the article's paragraphs. What lies beside the way from
there up to the page's body belongs to the article, too, if it is at least as
dense as the sparsest element on this way.
Elements that never belong to an article (menus, forms, scripts, adverts...)
are set aside first, but not a form or a marked element around the article itself.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inmoframe.llm.batches import arrow_schema, record_batch

# Elements that are never part of an article.
ASIDE_TAGS = frozenset(
    "script style noscript template head title nav footer aside form button select textarea input iframe svg canvas object dialog menu".split()
)
# Words of a class, id or role that mark such parts whatever their element is...
ASIDE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent notice
    alert popup modal newsletter subscribe signup login nav navbar navigation menu breadcrumb breadcrumbs pagination pager
    sidebar aside widget related recommended share sharing social footer comment comments disqus respond replies reply
    copyright disclaimer skip toolbar complementary contentinfo search""".split()
)
# ...if all its other words only say what kind of box it is: "site-footer" marks a part, "share-price" does not.
BOX_WORDS = frozenset(
    """site page main post article section region area box block bar panel group list item items wrapper wrap container holder
    inner outer top bottom left right center primary secondary global content body title text link links button buttons icon
    icons form slot unit overlay message thread js""".split()
)
BLOCK_TAGS = frozenset(
    """html body article section main header footer nav aside div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead
    tbody tfoot tr td th blockquote pre figure figcaption address details summary fieldset form hr""".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 header hgroup".split())
# An element that an opening tag ends, by that tag; paragraphs end at any block.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

# The words of a name such as "site-footer" or "siteFooter".
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_EXTRACTED = T.StructType().add("page_id", "long").add("url", "string").add("text", "string")


class Element:
    """An element of a page with the counts that its density needs."""

    __slots__ = ("tag", "parent", "parts", "aside", "marked", "chars", "tags", "link_chars", "link_tags", "density", "child_sum")

    def __init__(self, tag: str, parent: Element | None, aside: bool = False, marked: bool = False):
        # A marked element is set aside by its class, id or role or as a form, so it may yet hold the article.
        self.tag, self.parent, self.aside, self.marked = tag, parent, aside, marked
        self.parts: list[Element | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.child_sum = 0.0

    def elements(self) -> Iterator[Element]:
        return (part for part in self.parts if isinstance(part, Element))


def _marks_aside(name: str) -> bool:
    """Whether a class, id or role as a whole says that its element is no part of an article."""
    words = {word.lower() for word in _WORDS.findall(name)}
    return not words.isdisjoint(ASIDE_WORDS) and words <= ASIDE_WORDS | BOX_WORDS


class PageTree(HTMLParser):
    """Builds the element tree of a page, with tags that authors leave out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.current = Element("html", None)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            # A page has one of each; a second tag only adds attributes.
            if tag == "html" or any(part.tag == "body" for part in self.root.elements()):
                return
            self.current = self.root
        elif self.current.tag == "head" and tag in BLOCK_TAGS:
            self.current = self.root
        if tag in BLOCK_TAGS:
            self._end({"p"}, BLOCK_TAGS - {"p"})
        if tag in ENDED_BY:
            self._end(ENDED_BY[tag], {"ul", "ol", "dl", "table", "select"})
        marks = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
        marked = tag == "form" or any(map(_marks_aside, marks.split()))
        aside = tag in ASIDE_TAGS - {"form"}
        page_header = tag == "header" and self.current.tag not in ("article", "main", "section")
        hidden = any(name == "hidden" or (name == "aria-hidden" and value == "true") for name, value in attrs)
        aside = aside or page_header or hidden
        marked = marked and not aside
        element = Element(tag, self.current, aside or (marked and tag not in ("body", "article", "main", "td")), marked)
        self.current.parts.append(element)
        if tag not in VOID_TAGS:
            self.current = element

    def _end(self, tags: set[str], limits: set[str] | frozenset[str]) -> None:
        """Close the nearest open element of ``tags``, unless one of ``limits`` is open inside it."""
        element = self.current
        while element.parent is not None and element.tag not in tags and element.tag not in limits:
            element = element.parent
        if element.parent is not None and element.tag in tags:
            self.current = element.parent

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # HTML ignores the slash: <div/> opens a div.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("html", "body"):
            return
        element = self.current
        while element.parent is not None and element.tag != tag:
            element = element.parent
        if element.parent is not None:
            self.current = element.parent

    def handle_data(self, data: str) -> None:
        self.current.parts.append(data)

    def unknown_decl(self, data: str) -> None:
        """Marked sections such as CDATA are no text in HTML."""


def read_page(html: str) -> Element:
    """The element tree of a page; broken markup gives the tree of what can be read."""
    tree = PageTree()
    try:
        tree.feed(html)
        tree.close()
    except AssertionError:
        # The standard parser stops at some malformed declarations; read on without them.
        return read_page(re.sub(r"<!\[", "<!-- -->", html))
    take_back_wrappers(tree.root)
    return tree.root


def take_back_wrappers(root: Element) -> None:
    """Set no marked element aside that is a wrapper around the article.

    That is one with all articles of the page that are not around it. If the
    most paragraph text (any text, on a page without paragraphs) then still
    lies in a marked element, that one and those around it are wrappers, too.
    Text in a marked element inside another counts for the inner one only, so
    a list of marked comments stays aside however long it is.
    """
    elements, waiting = [], [root]
    while waiting:
        element = waiting.pop()
        if not element.aside or element.marked:
            elements.append(element)
            waiting.extend(element.elements())
    if not any(element.aside for element in elements):
        return
    around, articles = {root: 0}, dict.fromkeys(elements, 0)
    for element in elements[1:]:
        around[element] = around[element.parent] + _is_article(element.parent)
    all_articles = sum(map(_is_article, elements))
    for element in reversed(elements):
        if 0 < articles[element] == all_articles - around[element]:
            element.aside = False
        if element.parent:
            articles[element.parent] += articles[element] + _is_article(element)
    # The marked element that each text belongs to, and how much text each has outside links.
    holder, counts, chars = {root: root}, {root: all(element.tag != "p" for element in elements)}, {root: 0}
    for element in elements:
        if element.parent:
            holder[element] = element if element.aside else holder[element.parent]
            counts[element] = (counts[element.parent] or element.tag == "p") and element.tag != "a"
        if counts[element]:
            text = sum(len(part.strip()) for part in element.parts if isinstance(part, str))
            chars[holder[element]] = chars.get(holder[element], 0) + text
    fullest = max(chars, key=chars.get)
    if articles[fullest] or around[fullest] == all_articles:
        while fullest is not root:
            fullest.aside = False
            fullest = holder[fullest.parent]


def _is_article(element: Element) -> bool:
    return element.tag in ("article", "main") and not element.marked


def _in_order(root: Element) -> list[Element]:
    """Elements outside set-aside parts, parents before children."""
    found, waiting = [], [root]
    while waiting:
        element = waiting.pop()
        if not element.aside:
            found.append(element)
            waiting.extend(element.elements())
    return found


def measure_density(root: Element) -> list[Element]:
    """Fill in the counts and densities of all elements that may hold the article."""
    elements = _in_order(root)
    for element in reversed(elements):
        element.chars += sum(len("".join(part.split())) for part in element.parts if isinstance(part, str))
        if element.tag == "a":
            element.link_chars, element.link_tags = element.chars, element.link_tags + 1
        if parent := element.parent:
            parent.chars += element.chars
            parent.tags += element.tags + 1
            parent.link_chars += element.link_chars
            parent.link_tags += element.link_tags
    link_share = root.link_chars / max(root.chars, 1)
    for element in reversed(elements):
        chars, tags = element.chars, max(element.tags, 1)
        links, link_tags = max(element.link_chars, 1), max(element.link_tags, 1)
        if chars:
            base = math.log(chars / max(chars - element.link_chars, 1) * element.link_chars + link_share * chars + math.e)
            element.density = chars / tags * math.log(max(chars / links * tags / link_tags, 1.0) + 1e-9) / base
        if element.parent:
            element.parent.child_sum += element.density
    return elements


def choose_article(root: Element) -> Element | None:
    """The element that holds the page's article, or None for a page without text.

    Sets aside those parts of it that lie beside the densest one and are sparse.
    """
    elements = [element for element in measure_density(root) if element.chars]
    if not elements:
        return None
    densest = max(elements, key=lambda element: (element.child_sum, element.density))
    way = _way_up(densest)
    # An article of one or two paragraphs can be less dense than the frame around it and its neighbours.
    articles = [element for element in elements if element.tag == "article" and 2 * element.chars > densest.chars]
    if articles and densest in (inner := _way_up(articles[-1])):
        way = inner
    threshold = min(element.density for element in way)
    articles = [place for place, element in enumerate(way) if element.tag == "article"]
    frames = [place for place, element in enumerate(way) if element.tag in ("article", "main")]
    # Nothing inside an article element is set aside, and nothing outside the outermost frame is looked at.
    first, top = max(articles, default=0), max(frames, default=len(way) - 1)
    for element in way[first:top]:
        _set_sparse_aside(element, threshold)
    return way[top]


def _way_up(element: Element) -> list[Element]:
    """The element and those around it, up to the page's body."""
    way = [element]
    while way[-1].parent is not None and way[-1].tag != "body":
        way.append(way[-1].parent)
    return way


def _set_sparse_aside(element: Element, threshold: float) -> None:
    """Set aside the element's sparse neighbours. A heading goes with what follows it."""
    keep = False
    for part in reversed(list(element.parent.elements())):
        if part.tag not in HEADINGS:
            if part.chars and not part.aside:
                keep = part is element or part.density >= threshold
                part.aside = not keep
        elif part is not element:
            part.aside = part.aside or not keep
        else:
            keep = True


def text_of(article: Element) -> str:
    """The element's text: white space inside a block as one space, blocks on lines of their own."""
    lines, line = [], []
    waiting: list[Element | str | None] = [article]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            line.append(part)
        elif part is None:
            lines.append(" ".join("".join(line).split()))
            line = []
        elif not part.aside:
            if part.tag == "br":
                line.append(" ")
            edge = [None] if part.tag in BLOCK_TAGS else []
            waiting.extend([*edge, *reversed(part.parts), *edge])
    lines.append(" ".join("".join(line).split()))
    return "\n".join(filter(None, lines))


def main_text(html: str) -> str:
    """The main text of one page; empty if it has none."""
    article = choose_article(read_page(html))
    return text_of(article) if article else ""


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page. Null or empty HTML gives an empty text."""
    result = arrow_schema(_EXTRACTED)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*[column.to_pylist() for column in batch.columns])
            yield record_batch([(page_id, url, main_text(html or "")) for page_id, url, html in rows], result)

    extracted = pages.select("page_id", "url", F.col("html").cast("string")).mapInArrow(extract, _EXTRACTED)
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
