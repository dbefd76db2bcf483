"""What the listing text rules should give, in plain Python."""

from __future__ import annotations

import re

NO_TOWN = "Ubicación no especificada"
NO_NAME = "Propiedad sin título"

# Detail texts: what to look for, whether case matters, the class it means. The first hit decides.
DETAIL_CLASSES = [("m²", True, "area"), ("hab.", True, "rooms"), ("planta", False, "floor"), ("con ascensor", False, "lift")]

# Phrases in a lower-case description and the legal status they mean, strongest first.
STATUS_PHRASES = {
    "ocupado por persona": "Ocupado",
    "inmueble sin posesi": "Ocupado",
    "ocupada por": "Ocupado",
    "subasta": "Subasta",
    "arrendado a tercero": "Arrendado",
}

# Raw titles with the name and town they hold.
TITLES = {
    "Piso en venta en Argelet": ("Piso", "venta en Argelet"),
    "Ático de Premià del Bosc": ("Ático", "Premià del Bosc"),
    "Piso en calle Mar, 3, Centro, Vilanou": ("Piso en calle Mar, 3, Centro", "Vilanou"),
    "Casa EN  Montblau": ("Casa", "Montblau"),
    "Andén viejo": ("Andén viejo", ""),
    "\n Dúplex ": ("Dúplex", ""),
    "": ("", ""),
    None: ("", ""),
}


def whole_number(text):
    """A signed run of ASCII digits that fits 64 bits, white space around it allowed."""
    text = (text or "").strip()
    if not re.fullmatch("[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


def name_and_town(title):
    text = (title or "").strip()
    pieces = text.split(",")
    if len(pieces) > 1:
        return ",".join(pieces[:-1]).strip(), pieces[-1].strip()
    for link in ("en", "de"):
        for word in re.finditer(r"\w+", text):
            after = text[word.end() :]
            town = after.lstrip()
            if word.group().lower() == link and town and town != after and "\n" not in town:
                return text[: word.start()].strip(), town
    return text, ""


def sentence_case(text):
    return text[:1].upper() + text[1:].lower()


def tidy_name(name):
    if name is None:
        return NO_NAME
    phrase = "en venta en "
    tidy = sentence_case(name)
    if phrase in name and phrase in tidy:
        tidy = sentence_case(tidy[tidy.index(phrase) + len(phrase) :])
    return tidy


def sorted_details(details):
    """The last text of each class: area, rooms and floor texts, and 1 if a lift is named."""
    last = dict.fromkeys(("area", "rooms", "floor", "lift"), "")
    for text in filter(None, details or []):
        hits = [(needle, kind) for needle, exact, kind in DETAIL_CLASSES if needle in (text if exact else text.lower())]
        if hits:
            needle, kind = hits[0]
            last[kind] = (text.replace(needle, "") if kind in ("area", "rooms") else text).strip()
    return last["area"], last["rooms"], last["floor"], int(last["lift"] != "")


def one_line(text):
    return " ".join((text or "").replace("\n", "").split())


def status_of(description):
    found = [status for phrase, status in STATUS_PHRASES.items() if phrase in description.lower()]
    return found[0] if found else ""


def first_digits(text):
    """The first run of ASCII digits as a number, 0 if there is none."""
    digits = re.search("[0-9]+", text)
    return int(digits.group()) if digits else 0


def cleaned_row(card):
    """The cleaned listing row that one raw card should give."""
    name, town = name_and_town(card.title)
    area, rooms, floor, lift = sorted_details(card.details)
    description = one_line(card.description)
    last_segment = (card.url or "").rstrip("/").split("/")[-1]
    price = (card.price_text or "").replace("$", "").replace(".", "")
    return (
        card.page_id,
        card.card_pos,
        whole_number(last_segment),
        tidy_name(name),
        card.fetched_at.replace(microsecond=0),
        whole_number(price),
        whole_number(area.replace("\n", "")),
        whole_number(rooms.replace("\n", "")),
        first_digits(floor),
        lift,
        town or NO_TOWN,
        card.url,
        description,
        status_of(description),
    )
