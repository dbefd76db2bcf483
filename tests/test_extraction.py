"""Round trips: render known cards into page markup, extract, compare."""

from __future__ import annotations

import html

from inmoframe.functions.html_pages import page_cards, page_detail, page_next_url
from inmoframe.operators import extract

PAGE_URL = "https://www.portal-pisos.example/venta-viviendas/mataro/"


def render_card(href, title, price, details, description):
    detail_html = "".join(f'<span class="item-detail">{d}</span>' for d in details)
    return (
        '<article><div class="item-info-container extra">'
        f'<a class="item-link" href="{html.escape(href)}">{html.escape(title)}</a>'
        f'<div><span class="item-price h2">{price}<span class="c">€</span></span></div>'
        f"<div>{detail_html}</div>"
        f'<p class="ellipsis">{html.escape(description)}<br>segunda línea</p>'
        "</div></article>"
    )


# Made-up listings for the round trips; the portal host and ids are invented.
CARDS = [
    ("/inmueble/100000001/", "Piso en venta en calle Mayor, Centre, Mataró", "100.000", ["3 hab.", "70 m²"], "Piso luminoso & amplio."),
    ("https://m.portal-pisos.example/inmueble/100000002/", "Ático <de> lujo", "A consultar", [], "\n  Texto  \n"),
    ("/inmueble/100000003/?ref=x", "Casa EN Argentona", "250.000", ["Planta 4ª"], "Con 'comillas' y “tipográficas”"),
]


def test_every_card_is_found_when_one_opens_inside_another():
    whole = [render_card(*card) for card in CARDS]
    unclosed = whole[0].replace("</div></article>", "</article>")
    nested = whole[0].replace("</div></article>", whole[1] + "</div></article>")
    for page, links in ((unclosed + whole[1] + whole[2], [0, 1, 2]), (nested + whole[2], [0, 1, 2])):
        found = page_cards(PAGE_URL, page)
        assert [card.title for card in found] == [CARDS[k][1] for k in links]
        assert [card.price_text for card in found] == [CARDS[k][2] for k in links]


def test_cards_round_trip():
    # Card markup quoted in a script and inside a comment is not a card.
    page = (
        "<html><head><script>var t = '<div class=\"item-info-container\">x</div>';</script></head><body>"
        "<!-- <div class=\"item-info-container\"><a class=\"item-link\" href=\"/inmueble/9/\">old</a></div> -->"
        + "".join(render_card(*c) for c in CARDS)
        + '<a class="icon-arrow-right-after next" href="pagina-2.htm">Siguiente</a></body></html>'
    )
    cards = page_cards(PAGE_URL, page)
    assert [c.url for c in cards] == [
        "https://www.portal-pisos.example/inmueble/100000001/",
        "https://m.portal-pisos.example/inmueble/100000002/",
        "https://www.portal-pisos.example/inmueble/100000003/?ref=x",
    ]
    assert [c.title for c in cards] == [c[1] for c in CARDS]
    assert [c.price_text for c in cards] == ["100.000", "A consultar", "250.000"]
    assert [c.details for c in cards] == [c[3] for c in CARDS]
    assert [c.description for c in cards] == [c[4] for c in CARDS]
    assert page_next_url(PAGE_URL, page) == PAGE_URL + "pagina-2.htm"


def test_nested_span_splits_detail_text():
    page = (
        '<div class="item-info-container"><a class="item-link" href="/inmueble/1/">T</a>'
        '<span class="item-detail">Planta 4ª<span>exterior</span> con ascensor</span></div>'
    )
    (card,) = page_cards(PAGE_URL, page)
    assert card.details == ["Planta 4ª", " con ascensor"]
    assert card.description == "" and card.price_text is None


def test_next_link_forms():
    base = "https://www.portal-pisos.example/venta-viviendas/mataro/pagina-3.htm"
    def link(href):
        return page_next_url(base, f'<a class="icon-arrow-right-after" href="{href}">›</a>')
    assert link("pagina-4.htm") == "https://www.portal-pisos.example/venta-viviendas/mataro/pagina-4.htm"
    assert link("/venta-viviendas/mataro/pagina-4.htm") == "https://www.portal-pisos.example/venta-viviendas/mataro/pagina-4.htm"
    assert link("https://otro.example/x/") == "https://otro.example/x/"
    assert page_next_url(base, "<a class='icon-arrow-right-after'>sin enlace</a>") is None
    assert page_next_url(base, None) is None


def test_detail_page():
    page = (
        '<span class="main-info__title-main">Piso en calle Mayor</span>'
        '<span class="main-info__title-minor">Centre, Mataró</span>'
        '<span class="info-data-price"><span>100.000</span> €</span>'
        '<div class="info-features"><span><span>70</span> m²</span><span>3 hab.</span></div>'
    )
    d = page_detail(page)
    assert (d.nombre, d.precio, d.metros, d.town) == ("Piso en calle Mayor", "100.000 €", "70 m²", "Centre, Mataró")
    assert page_detail("<html>bot check</html>").nombre is None


def test_extraction_on_spark(spark):
    pages = spark.createDataFrame(
        [
            (1, PAGE_URL, "".join(render_card(*c) for c in CARDS), None, None),
            (1, PAGE_URL, "".join(render_card(*c) for c in CARDS), None, None),
            (2, PAGE_URL, None, None, None),
            (3, PAGE_URL, "", None, None),
            (4, "https://www.portal-pisos.example/inmueble/100000001/",
             '<span class="main-info__title-main">X</span><span class="info-data-price">95.000 €</span>'
             '<div class="info-features"><span>\n85 m²</span></div><span class="main-info__title-minor">Mataró</span>', None, None),
        ],
        "page_id long, url string, html string, fetched_at timestamp_ntz, landed_at timestamp_ntz",
    )
    cards = extract.dedupe_cards(extract.extract_cards(pages)).orderBy("page_id", "card_pos").collect()
    assert [(c.page_id, c.card_pos) for c in cards] == [(1, 0), (1, 1), (1, 2)]
    detail = extract.extract_detail(pages).collect()
    assert [(d.page_id, d.nombre, d.precio, d.metros, d.town_key) for d in detail] == [(4, "X", 95000, 85, "mataro")]
