"""Column rules against hand-worked cases, including awkward inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from inmoframe.functions import text as X


def values(spark, fn, inputs, ddl="string"):
    df = spark.createDataFrame([(v,) for v in inputs], f"v {ddl}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_listing_id(spark):
    got = values(
        spark,
        X.listing_id,
        [
            "https://h/inmueble/123456789/",
            "https://h/inmueble/123456789/?a=1",
            "https://h/inmueble/123456789",
            "https://h/inmueble/12345678901//",
            "https://h/inmueble/abc/",
            None,
        ],
    )
    assert got == [123456789, None, 123456789, 12345678901, None, None]


def test_listing_id_penultimate(spark):
    got = values(
        spark,
        X.listing_id_penultimate,
        ["https://h/inmueble/123456789/", "https://h/inmueble/123456789", "https://h/inmueble/123456789/?a=1", "x"],
    )
    assert got == [123456789, None, 123456789, None]


@pytest.mark.parametrize(
    "title,expected",
    [
        ("Piso en calle Mayor, 5, Mataró", ("Piso en calle Mayor, 5", "Mataró")),
        ("Piso en venta en Mataró", ("Piso", "venta en Mataró")),
        ("\n Casa de pueblo EN Argentona \n", ("Casa de pueblo", "Argentona")),
        ("Ático de Premià de Mar", ("Ático", "Premià de Mar")),
        ("Estudio", ("Estudio", "")),
        (None, ("", "")),
        ("", ("", "")),
        ("Casa Menor Mataró en", ("Casa Menor Mataró en", "")),
        ("Piso en\nMataró", ("Piso", "Mataró")),
        ("　Dúplex en  Vilaserena ", ("Dúplex", "Vilaserena")),
    ],
)
def test_split_title(spark, title, expected):
    row = values(spark, X.split_title, [title])[0]
    assert (row.nombre, row.poblacion) == expected


def test_classify_details(spark):
    rows = values(
        spark,
        X.classify_details,
        [
            ["3 hab.", "70 m²", "Planta 4ª", " con ascensor"],
            ["Planta 4ª exterior con ascensor"],
            ["70 m²", "90 m²", "Bajo"],
            ["Con Ascensor"],
            [],
            None,
            [None, "2 hab."],
        ],
        "array<string>",
    )
    assert [tuple(r) for r in rows] == [
        ("70", "3", "Planta 4ª", 1),
        ("", "", "Planta 4ª exterior con ascensor", 0),
        ("90", "", "", 0),
        ("", "", "", 1),
        ("", "", "", 0),
        ("", "", "", 0),
        ("", "2", "", 0),
    ]


def test_clean_name(spark):
    got = values(spark, X.clean_name, ["Piso en venta en calle MAYOR", "Piso EN VENTA EN Mar", "en venta en Mar", None, ""])
    assert got == ["Calle mayor", "Piso en venta en mar", "En venta en mar", "Propiedad sin título", ""]


def test_numbers(spark):
    assert values(spark, X.parse_price, [" 95.000 ", "95.000€", "95,000", "A consultar", None, "99.999.999.999", "\n120.000\n"]) == [
        95000, None, None, None, None, 99999999999, 120000
    ]
    assert values(spark, X.parse_area, ["\n85 m²", "1.200", "", None, "85"]) == [85, None, None, None, 85]
    assert values(spark, X.parse_rooms, ["3 hab.", "", None, "3hab."]) == [3, None, None, 3]
    assert values(spark, X.parse_floor, ["Planta -1", "Entreplanta", "", None, "Planta 4ª", "Bajo"]) == [1, 0, 0, 0, 4, 0]


def test_updated_date(spark):
    got = values(
        spark,
        lambda c: X.parse_updated_date(c, 2024),
        ["Anuncio actualizado el 5 de Marzo", "Anuncio actualizado el 31 de abril", "x. Anuncio actualizado el 29 de febrero.", "Anuncio actualizado el 3 de brumario"],
    )
    assert [str(d) if d else None for d in got] == ["2024-03-05", None, "2024-02-29", None]
    assert values(spark, lambda c: X.parse_updated_date(c, 2023), ["Anuncio actualizado el 29 de febrero"]) == [None]


def test_lift_state(spark):
    df = spark.createDataFrame(
        [(["sin ascensor"], "finca con ascensor"), (None, "finca con ascensor"), (["Con ascensor"], ""), ([], "sin ascensor"), (None, None)],
        "d array<string>, s string",
    )
    assert [r[0] for r in df.select(X.lift_state("d", "s")).collect()] == [0, 1, 2, 0, 2]


def test_town_and_text(spark):
    assert values(spark, X.default_town, [" \n", None, " Mataró "]) == ["Ubicación no especificada"] * 2 + ["Mataró"]
    assert values(spark, X.smooth_text, [" muy\nluminoso \t y amplio ", None, "a\x1cb\r\nc  d"]) == [
        "muyluminoso y amplio", "", "a b c d"
    ]
    statuses = values(
        spark,
        lambda c: X.legal_status(X.smooth_text(c)),
        ["Vivienda OCUPADA POR terceros, en subasta", "Inmueble sin posesión", "No es una subasta", "Arrendado a terceros", "Piso ocupado", None],
    )
    assert statuses == ["Ocupado", "Ocupado", "Subasta", "Arrendado", "", ""]


def test_town_key(spark):
    got = values(spark, X.town_key, ["Centre, Premià de Mar", "Caldes d'Estrac", "Caldes d’Estrac", "Òdena Nova", "ÀREA, Sant Ponç"])
    assert got == ["premiademar", "caldesdestrac", "caldesd'estrac", "odenanova", "santponc"]


def test_valid_listing_url(spark):
    host = "www.portal-pisos.example"
    got = values(
        spark,
        lambda c: X.valid_listing_url_id(c, host),
        [
            f"https://{host}/inmueble/123456789/",
            f"https://{host}/inmueble/123456789",
            f"https://{host}/inmueble/1234567890/",
            f"https://{host}/inmueble/123456789/fotos/?x=1",
            f"http://{host}/inmueble/123456789/",
            f" https://{host}/inmueble/123456789/",
            "https://WWW.PORTAL-PISOS.EXAMPLE/inmueble/123456789/",
        ],
    )
    assert got == [123456789, None, None, 123456789, None, None, None]


def test_strip_matches_python(spark):
    samples = ["  x 　", "\x1c\x1dy\x1e\x1f", "​ z", "\x85a\xa0"]
    assert values(spark, X.strip, samples) == [s.strip() for s in samples]


def test_truncation_ignores_session_time_zone(spark):
    import datetime as dt

    from inmoframe.functions.timestamps import truncate_to_second

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        # 02:30 on this day does not exist in Madrid (clocks jump to 03:00).
        df = spark.createDataFrame([(dt.datetime(2026, 3, 29, 2, 30, 0, 750000),)], "t timestamp_ntz")
        assert df.select(truncate_to_second(F.col("t"))).first()[0] == dt.datetime(2026, 3, 29, 2, 30, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
