"""Reading listing pages: a small tag-stack walker over Python's ``html.parser``.

This is the per-row helper behind the extraction operators; Spark hands it
whole Arrow batches of pages (see ``operators.extract``), and the module is
shipped to the executors by value, so it imports nothing from this package. No HTML parser or
CSS selector engine is available on the JVM side, and Spark's ``xpath``
rejects ordinary HTML, so this is the one place where Python runs per page.

Rules it follows:

- elements are matched by tag name and class *token*;
- text inside ``script`` and ``style`` and inside comments is not markup, so
  card markup quoted there is not a card;
- void tags (``br``, ``img``...) never open an element;
- "direct text" of an element is each text node whose parent is that
  element (a nested ``span`` splits it); "all text" is every descendant text;
- character references are decoded; nothing is trimmed.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import islice
from urllib.parse import urljoin

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(["script", "style"])

CARD_CLASS = "item-info-container"
NEXT_LINK_CLASS = "icon-arrow-right-after"


@dataclass
class Card:
    url: str | None = None
    title: str | None = None
    price_text: str | None = None
    details: list[str] = field(default_factory=list)
    description: str = ""
    # Elements whose texts the card is still collecting.
    _link: object = None
    _price: object = None
    _desc: object = None
    _saw_link: bool = False
    _saw_price: bool = False
    _saw_desc: bool = False


@dataclass
class DetailFields:
    nombre: str | None = None
    precio: str | None = None
    metros: str | None = None
    town: str | None = None


class _Element:
    __slots__ = ("tag", "classes", "attrs", "collect")

    def __init__(self, tag: str, attrs: list[tuple[str, str | None]]):
        self.tag = tag
        self.attrs = attrs
        cls = next((v for k, v in attrs if k == "class" and v is not None), "")
        self.classes = frozenset(cls.split())
        self.collect: list[str] | None = None

    def attr(self, name: str) -> str | None:
        for k, v in self.attrs:
            if k == name:
                return v
        return None


class PageReader(HTMLParser):
    """One pass over a page collecting cards, the next link and detail fields."""

    def __init__(self, want_cards=True, want_next=True, want_detail=False):
        super().__init__(convert_charrefs=True)
        self.want_cards = want_cards
        self.want_next = want_next
        self.want_detail = want_detail
        self.stack: list[_Element] = []
        self.pending: list[str] = []
        self.raw_depth = 0
        self.cards: list[Card] = []
        # Cards still open, innermost last: one may begin inside another that was not closed.
        self.open_cards: list[tuple[Card, _Element]] = []
        self.next_href: str | None = None
        self.detail = DetailFields()
        self._detail_seen: set[str] = set()
        self._features_el: _Element | None = None
        self._features_span_done = False
        # Elements collecting all descendant text, with the setter to call.
        self.collectors: list[tuple[_Element, object]] = []

    @property
    def card(self) -> Card | None:
        """The innermost open card."""
        return self.open_cards[-1][0] if self.open_cards else None

    # -- text ---------------------------------------------------------------

    def handle_data(self, data):
        if self.raw_depth:
            return
        self.pending.append(data)

    def _flush(self):
        if not self.pending:
            return
        text = "".join(self.pending)
        self.pending = []
        for el, _ in self.collectors:
            el.collect.append(text)
        card = self.card
        if card is None or not self.stack:
            return
        parent = self.stack[-1]
        if parent is card._link and card.title is None:
            card.title = text
        if parent is card._price and card.price_text is None:
            card.price_text = text
        if parent.tag == "span" and "item-detail" in parent.classes:
            card.details.append(text)
        if parent is card._desc and card._desc is not None and not card.description:
            card.description = text
            card._desc = None

    # -- tags ---------------------------------------------------------------

    def handle_starttag(self, tag, attrs):
        self._flush()
        if self.raw_depth:
            return
        el = _Element(tag, attrs)
        if tag in RAW_TEXT_TAGS:
            self.raw_depth += 1
            self.stack.append(el)
            return
        self._open(el)
        if tag not in VOID_TAGS:
            self.stack.append(el)
        else:
            self._close(el)

    def handle_startendtag(self, tag, attrs):
        self._flush()
        if self.raw_depth:
            return
        el = _Element(tag, attrs)
        self._open(el)
        self._close(el)

    def handle_endtag(self, tag):
        self._flush()
        if self.raw_depth and tag not in RAW_TEXT_TAGS:
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                closing = self.stack[i:]
                del self.stack[i:]
                for el in reversed(closing):
                    if el.tag in RAW_TEXT_TAGS:
                        self.raw_depth = max(0, self.raw_depth - 1)
                    else:
                        self._close(el)
                return

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def close(self):
        super().close()
        self._flush()
        while self.stack:
            el = self.stack.pop()
            if el.tag not in RAW_TEXT_TAGS:
                self._close(el)

    # -- element hooks ------------------------------------------------------

    def _collect(self, el: _Element, setter):
        el.collect = []
        self.collectors.append((el, setter))

    def _open(self, el: _Element):
        tag, classes = el.tag, el.classes
        if self.want_next and self.next_href is None and tag == "a" and NEXT_LINK_CLASS in classes:
            href = el.attr("href")
            if href is not None:
                self.next_href = href
        if self.want_cards:
            if tag == "div" and CARD_CLASS in classes:
                self.cards.append(Card())
                self.open_cards.append((self.cards[-1], el))
            elif self.card is not None:
                card = self.card
                if tag == "a" and "item-link" in classes and not card._saw_link:
                    card._saw_link = True
                    card._link = el
                    card.url = el.attr("href")
                elif tag == "span" and "item-price" in classes and not card._saw_price:
                    card._saw_price = True
                    card._price = el
                elif tag == "p" and "ellipsis" in classes and not card._saw_desc:
                    card._saw_desc = True
                    card._desc = el
        if self.want_detail:
            self._open_detail(el)

    def _open_detail(self, el: _Element):
        tag, classes = el.tag, el.classes
        d = self.detail
        seen = self._detail_seen
        if tag == "span":
            for cls, attr in (
                ("main-info__title-main", "nombre"),
                ("info-data-price", "precio"),
                ("main-info__title-minor", "town"),
            ):
                if cls in classes and attr not in seen:
                    seen.add(attr)
                    self._collect(el, lambda text, a=attr: setattr(d, a, text))
            if (
                self._features_el is not None
                and not self._features_span_done
                and any(x is self._features_el for x in self.stack)
            ):
                self._features_span_done = True
                self._collect(el, lambda text: setattr(d, "metros", text))
        elif tag == "div" and "info-features" in classes and "features" not in seen:
            seen.add("features")
            self._features_el = el

    def _close(self, el: _Element):
        if el.collect is not None:
            for i, (c, setter) in enumerate(self.collectors):
                if c is el:
                    setter("".join(el.collect))
                    del self.collectors[i]
                    break
            el.collect = None
        card = self.card
        if card is not None:
            if el is card._link:
                card._link = None
            elif el is card._price:
                card._price = None
            elif el is card._desc:
                card._desc = None
            if el is self.open_cards[-1][1]:
                self.open_cards.pop()


def read_page(html: str | None, want_cards=True, want_next=True, want_detail=False) -> PageReader:
    reader = PageReader(want_cards=want_cards, want_next=want_next, want_detail=want_detail)
    if html:
        reader.feed(html)
        reader.close()
    return reader


def page_cards(page_url: str | None, html: str | None) -> list[Card]:
    """Listing cards of a result page in document order, links made absolute."""
    if not html:
        return []
    cards = read_page(html, want_cards=True, want_next=False).cards
    for card in cards:
        if card.url is not None:
            card.url = urljoin(page_url or "", card.url)
    return cards


def page_next_url(page_url: str | None, html: str | None) -> str | None:
    """The page's first next-page link, resolved against the page URL."""
    if not html:
        return None
    href = read_page(html, want_cards=False, want_next=True).next_href
    return None if href is None else urljoin(page_url or "", href)


def page_detail(html: str | None) -> DetailFields:
    """Raw texts of a single-listing page: title, price, first feature, town line."""
    if not html:
        return DetailFields()
    return read_page(html, want_cards=False, want_next=False, want_detail=True).detail


# -- Arrow batch functions (run on the executors) -------------------------------

# Result rows that a task gathers before it hands them on.
BATCH_ROWS = 1000


def _stored_pages(batches, names):
    """The named columns of each page. Only one page at a time is held as Python text."""
    for batch in batches:
        columns = [batch.column(batch.schema.get_field_index(name)) for name in names]
        for at in range(batch.num_rows):
            yield [column[at].as_py() for column in columns]


def _in_batches(rows, fields):
    """Rows as Arrow batches of at most ``BATCH_ROWS``."""
    import pyarrow as pa

    while part := list(islice(rows, BATCH_ROWS)):
        arrays = [pa.array(values, kind) for values, (_, kind) in zip(zip(*part), fields)]
        yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema(fields))


def cards_from_batches(batches):
    """Arrow batches of pages -> Arrow batches of raw cards (one row per card)."""
    import pyarrow as pa

    rows = (
        (page_id, pos, fetched_at, card.url, card.title, card.price_text, card.details, card.description)
        for page_id, url, html, fetched_at in _stored_pages(batches, ["page_id", "url", "html", "fetched_at"])
        for pos, card in enumerate(page_cards(url, html))
    )
    fields = [
        ("page_id", pa.int64()),
        ("card_pos", pa.int32()),
        ("fetched_at", pa.timestamp("us")),
        ("url", pa.string()),
        ("title", pa.string()),
        ("price_text", pa.string()),
        ("details", pa.list_(pa.string())),
        ("description", pa.string()),
    ]
    yield from _in_batches(rows, fields)


def links_from_batches(batches):
    """Arrow batches of pages -> Arrow batches of ``(page_id, url, next_url)``."""
    import pyarrow as pa

    rows = (
        (page_id, url, next_url)
        for page_id, url, html in _stored_pages(batches, ["page_id", "url", "html"])
        if (next_url := page_next_url(url, html)) is not None
    )
    yield from _in_batches(rows, [("page_id", pa.int64()), ("url", pa.string()), ("next_url", pa.string())])


def details_from_batches(batches):
    """Arrow batches of pages -> Arrow batches of raw detail texts."""
    import pyarrow as pa

    rows = (
        (page_id, url, fetched_at, detail.nombre, detail.precio, detail.metros, detail.town)
        for page_id, url, html, fetched_at in _stored_pages(batches, ["page_id", "url", "html", "fetched_at"])
        for detail in [page_detail(html)]
    )
    fields = [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("fetched_at", pa.timestamp("us")),
        ("nombre_text", pa.string()),
        ("precio_text", pa.string()),
        ("metros_text", pa.string()),
        ("town_text", pa.string()),
    ]
    yield from _in_batches(rows, fields)
