"""Text rules on generated awkward strings against the plain-Python statements."""

from __future__ import annotations

import random

from listing_rules import TITLES, name_and_town, one_line, status_of, tidy_name, whole_number
from pyspark.sql import functions as F

from inmoframe.functions import text as X

# Pieces the generator draws from: words the rules look for, Unicode and
# ASCII white space, line breaks, separators, digits, signs and accents.
PIECES = [
    "en", "EN", "En", "de", "De", "venta", "en venta en ", "Piso", "Ático", "Mataró", "l'Om", "d’Espiga",
    ",", ", ", ".", "$", "€", "+", "-", "0", "7", "42", "95.000", "m²", "hab.", "planta",
    " ", "  ", "\t", "\n", "\r\n", "\x0b", "\x0c", "\x1c", "\x1f", "\x85", "\xa0", " ", " ", "　",
    "ocupado por persona", "SUBASTA", "arrendado a tercero", "x", "é", "_", "2",
]


def generated(n=3000, seed=11):
    rnd = random.Random(seed)
    out = [None, ""]
    for _ in range(n):
        out.append("".join(rnd.choice(PIECES) for _ in range(rnd.randint(1, 8))))
    return out


def test_rules_match_python_statements(spark):
    strings = generated()
    df = spark.createDataFrame([(i, s) for i, s in enumerate(strings)], "i long, s string")
    rows = df.select(
        "i",
        X.split_title(F.col("s")).alias("t"),
        X.smooth_text(F.col("s")).alias("smooth"),
        X.parse_int(F.col("s")).alias("int"),
        X.parse_price(F.col("s")).alias("price"),
        X.legal_status(X.smooth_text(F.col("s"))).alias("status"),
        X.strip(F.col("s")).alias("strip"),
    ).collect()
    mismatches = []
    for r in rows:
        s = strings[r.i]
        name, town = name_and_town(s)
        expected = (
            (name, town),
            one_line(s),
            whole_number(s),
            None if s is None else whole_number(s.replace("$", "").replace(".", "")),
            status_of(one_line(s)),
            None if s is None else s.strip(),
        )
        got = ((r.t.nombre, r.t.poblacion), r.smooth, r.int, r.price, r.status, r.strip)
        if got != expected:
            mismatches.append((s, got, expected))
    assert not mismatches[:3]


def test_clean_name_matches_python_statement(spark):
    strings = [s for s in generated(1500, seed=5) if s is not None]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(strings)], "i long, s string")
    got = {r.i: r.n for r in df.select("i", X.clean_name(F.col("s")).alias("n")).collect()}
    bad = [(s, got[i], tidy_name(s)) for i, s in enumerate(strings) if got[i] != tidy_name(s)]
    assert not bad[:3]


def test_detail_rules_match_python_statements(spark):
    from listing_rules import sorted_details

    rnd = random.Random(23)
    lists = [None, []]
    for _ in range(1500):
        lists.append([rnd.choice(generated(40, seed=rnd.randint(0, 10**6))[2:]) for _ in range(rnd.randint(0, 5))])
    df = spark.createDataFrame([(i, d) for i, d in enumerate(lists)], "i long, d array<string>")
    rows = df.select(
        "i",
        X.classify_details(F.col("d")).alias("c"),
        X.parse_area(X.area_text(F.col("d"))).alias("area"),
        X.parse_rooms(X.rooms_text(F.col("d"))).alias("rooms"),
        X.parse_floor(X.floor_text(F.col("d"))).alias("floor"),
    ).collect()
    bad = []
    for r in rows:
        area, rooms, floor, lift = sorted_details(lists[r.i])
        import re

        m = re.search(r"[0-9]+", floor)
        expected = (
            (area, rooms, floor, lift),
            None if area == "" else whole_number(area.replace("\n", "").replace(" m²", "")),
            None if rooms == "" else whole_number(rooms.replace("\n", "").replace("hab.", "")),
            int(m.group()) if m else 0,
        )
        got = (tuple(r.c), r.area, r.rooms, r.floor)
        if got != expected:
            bad.append((lists[r.i], got, expected))
    assert not bad[:3]


def test_listing_ids_match_python_statement(spark):
    rnd = random.Random(31)
    segments = ["inmueble", "123456789", "12345678901", "?a=1", "", " 42 ", "x", "-7", "fotos", "99999999999999999999"]
    urls = [None] + ["https://h/" + "/".join(rnd.choice(segments) for _ in range(rnd.randint(1, 4))) + rnd.choice(["", "/", "//"]) for _ in range(800)]
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i long, u string")
    got = {r.i: (r.a, r.b) for r in df.select("i", X.listing_id(F.col("u")).alias("a"), X.listing_id_penultimate(F.col("u")).alias("b")).collect()}
    for i, u in enumerate(urls):
        if u is None:
            assert got[i] == (None, None)
            continue
        parts = u.split("/")
        expected = (whole_number(u.rstrip("/").split("/")[-1]), whole_number(parts[-2]) if len(parts) >= 2 else None)
        assert got[i] == expected, u


def test_title_examples():
    assert {title: name_and_town(title) for title in TITLES} == TITLES
