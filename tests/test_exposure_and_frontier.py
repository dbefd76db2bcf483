"""Sponsored slots per page and pages to fetch per town, against plain counting."""

from __future__ import annotations

from collections import Counter
from urllib.parse import urlsplit

from inmoframe.plans import history
from inmoframe.sources.tables import read_table


def test_sponsored_exposure_by_page(spark, odd_dir):
    slots = {}
    for card in read_table(spark, odd_dir, "card_sightings").collect():
        last = (card.url or "").rstrip("/").split("/")[-1]
        slots[card.page_id, card.card_pos] = int(last) if last.isascii() and last.isdigit() else None
    shown = Counter(p_id for p_id in slots.values() if p_id is not None)
    leader = min(shown, key=lambda p_id: (-shown[p_id], p_id))
    cards = Counter(page for page, _ in slots)
    sponsored = Counter(page for (page, _), p_id in slots.items() if p_id == leader)
    got = history.sponsored_exposure_by_page(spark, odd_dir).collect()
    assert {(row.page_id, row.p_id, row.cards, row.sponsored_cards, row.share) for row in got} == {
        (page, leader, count, sponsored[page], sponsored[page] / count) for page, count in cards.items()
    }
    assert len(got) == len(cards)


def slug(url):
    path = urlsplit(url).path.split("/")
    return path[2] if len(path) > 2 and path[1] == "venta-viviendas" and path[2] else None
