"""Column expressions for the listing text rules.

Everything here is a plain ``Column -> Column`` function built from Spark's
own expressions, so it runs inside whole-stage codegen with no Python on the
executors.

White space follows Python's definition (the one the stored data was cleaned
with): Unicode white space plus the separators U+001C..U+001F, which Java's
``\\s`` leaves out. Spark's ``trim`` only removes spaces, so ``strip`` below
(a trim over that exact character set) is used wherever "strip" is meant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character, Python's definition, as a Java regex class.
WS = r"[\s\x1c-\x1f]"
# The same set spelled out: the 29 code points Python's str.strip() removes.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_INT_RE = r"^[+-]?[0-9]+\z"

TOWN_SENTINEL = "Ubicación no especificada"
UNTITLED = "Propiedad sin título"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove white space (Python's definition) from both ends.

    A character-set trim, not a regex: it runs several times faster.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def parse_int(c) -> Column:
    """Read an integer: optional sign and ASCII digits after stripping, within 64 bits.

    Anything else (words, dots, commas, currency signs, empty text) is NULL.
    """
    s = strip(c)
    return F.when(s.rlike(_INT_RE), s).try_cast("long")


def cap(c) -> Column:
    """Upper-case the first character and lower-case the rest (not ``initcap``)."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


# -- ids from links -------------------------------------------------------------


def listing_id(url) -> Column:
    """Listing id from a link: drop trailing slashes, read the last path segment."""
    trimmed = F.regexp_replace(_col(url), r"/+\z", "")
    return parse_int(F.substring_index(trimmed, "/", -1))


def listing_id_penultimate(url) -> Column:
    """Listing id from the second-to-last '/'-separated piece of a URL."""
    return parse_int(F.try_element_at(F.split(_col(url), "/"), F.lit(-2)))


def valid_listing_url_digits(url, host: str) -> Column:
    """The nine id digits of a portal listing URL, or NULL when the URL has another form.

    The whole text must be ``https://<host>/inmueble/<9 digits>/<anything>``;
    the test is case-sensitive and nothing is trimmed.
    """
    pattern = r"^https://\Q" + host + r"\E/inmueble/([0-9]{9})/[\s\S]*\z"
    u = _col(url)
    return F.when(u.rlike(pattern), F.regexp_extract(u, pattern, 1))


def valid_listing_url_id(url, host: str) -> Column:
    """The id of a portal listing URL as a number (see ``valid_listing_url_digits``)."""
    return valid_listing_url_digits(url, host).cast("long")


# -- titles ---------------------------------------------------------------------

_COMMA_RE = r"(?s)^(.*),(.*)\z"


# Characters Python counts as word characters: letters, numbers (including
# superscripts such as '²') and '_'. Java's \w differs (it leaves out '²'
# and counts combining marks), so word starts are spelled out.
_WORD_CHAR = r"[\p{L}\p{N}_]"


def _word_split_re(word: str) -> str:
    # First whole-word occurrence (case-insensitive) that is followed by
    # white space and then at least one character with no line feed up to
    # the end. The white space after the word already ends it, so only its
    # start needs a boundary. (?d) makes '.' and '$' treat only '\n' as a
    # line end.
    return rf"(?iUd)^([\s\S]*?)(?<!{_WORD_CHAR}){word}{WS}+(.+?)$"


def split_title(title) -> Column:
    """Split a raw card title into ``struct(nombre, poblacion)``.

    On the stripped title: split at the last comma; else at the first word
    'en' followed by text; else at the first such word 'de'; else the whole
    title is the name and the town is empty. Both parts are stripped. A NULL
    or empty title gives two empty texts.
    """
    return split_stripped_title(strip(title))


def split_stripped_title(s) -> Column:
    """``split_title`` for a title that is already stripped (computed once upstream)."""
    s = _col(s)
    return F.struct(
        title_name_part(s).alias("nombre"), title_town_part(s).alias("poblacion")
    )


def _title_part(s, group: int, otherwise) -> Column:
    s = _col(s)
    en_re, de_re = _word_split_re("en"), _word_split_re("de")
    part = (
        F.when(s.isNull(), F.lit(""))
        .when(s.contains(","), F.regexp_extract(s, _COMMA_RE, group))
        .when(s.rlike(en_re), F.regexp_extract(s, en_re, group))
        .when(s.rlike(de_re), F.regexp_extract(s, de_re, group))
        .otherwise(otherwise)
    )
    return strip(part)


def title_name_part(stripped_title) -> Column:
    """Name part of a stripped title (see ``split_title``)."""
    return _title_part(stripped_title, 1, _col(stripped_title))


def title_town_part(stripped_title) -> Column:
    """Town part of a stripped title (see ``split_title``)."""
    return _title_part(stripped_title, 2, F.lit(""))


def clean_name(name) -> Column:
    """Drop a leading '... en venta en ' phrase and capitalise.

    If the name contains 'en venta en ' (case-sensitive), the text after the
    first such phrase of the capitalised name is kept and capitalised again.
    NULL gives the untitled placeholder.
    """
    n = _col(name)
    after = F.element_at(F.split(cap(n), "en venta en ", 2), -1)
    return (
        F.when(n.isNull(), F.lit(UNTITLED))
        .when(n.contains("en venta en "), cap(after))
        .otherwise(cap(n))
    )


def default_town(town) -> Column:
    """The stripped town text, or the sentinel when NULL or blank."""
    return F.coalesce(F.nullif(strip(town), F.lit("")), F.lit(TOWN_SENTINEL))


# -- detail texts ---------------------------------------------------------------


def _has(x: Column, needle: str) -> Column:
    return F.coalesce(x.contains(needle), F.lit(False))


def _has_ci(x: Column, needle: str) -> Column:
    return F.coalesce(F.lower(x).contains(needle), F.lit(False))


def _is_area(x):
    return _has(x, "m²")


def _is_rooms(x):
    return ~_has(x, "m²") & _has(x, "hab.")


def _is_floor(x):
    return ~_has(x, "m²") & ~_has(x, "hab.") & _has_ci(x, "planta")


def _is_lift(x):
    return ~_has(x, "m²") & ~_has(x, "hab.") & ~_has_ci(x, "planta") & _has_ci(x, "con ascensor")


def _last_of_class(details, pred) -> Column:
    return F.try_element_at(F.filter(_col(details), pred), F.lit(-1))


def area_text(details) -> Column:
    """Last area text ('m²') with 'm²' removed and stripped; '' when none."""
    return F.coalesce(strip(F.replace(_last_of_class(details, _is_area), F.lit("m²"), F.lit(""))), F.lit(""))


def rooms_text(details) -> Column:
    """Last rooms text ('hab.') with 'hab.' removed and stripped; '' when none."""
    return F.coalesce(strip(F.replace(_last_of_class(details, _is_rooms), F.lit("hab."), F.lit(""))), F.lit(""))


def floor_text(details) -> Column:
    """Last floor text ('planta', any case), stripped; '' when none."""
    return F.coalesce(strip(_last_of_class(details, _is_floor)), F.lit(""))


def has_lift_text(details) -> Column:
    """1 when some text is a lift text ('con ascensor', any case), else 0."""
    found = F.coalesce(F.exists(_col(details), _is_lift), F.lit(False))
    return F.when(found, 1).otherwise(0).cast("int")


def classify_details(details) -> Column:
    """Sort detail texts into ``struct(metros_text, habitaciones_text, planta_text, ascensor)``.

    Each text goes to the first class it matches: 'm²', 'hab.' (both
    case-sensitive), 'planta', 'con ascensor' (both any case). Per class the
    last text wins. A text holding both a floor and a lift is a floor text.
    """
    return F.struct(
        area_text(details).alias("metros_text"),
        rooms_text(details).alias("habitaciones_text"),
        floor_text(details).alias("planta_text"),
        has_lift_text(details).alias("ascensor"),
    )


def _remove_all(c: Column, *needles: str) -> Column:
    for needle in needles:
        c = F.replace(c, F.lit(needle), F.lit(""))
    return c


def parse_price(text) -> Column:
    """Euro price: remove every '$' and '.', then read an integer."""
    return parse_int(F.translate(_col(text), "$.", ""))


def parse_area(text) -> Column:
    """Area: NULL or '' is NULL; remove line feeds and ' m²', then read an integer."""
    t = _col(text)
    return F.when(t != "", parse_int(_remove_all(t, "\n", " m²")))


def parse_rooms(text) -> Column:
    """Rooms: NULL or '' is NULL; remove line feeds and 'hab.', then read an integer."""
    t = _col(text)
    return F.when(t != "", parse_int(_remove_all(t, "\n", "hab.")))


def parse_floor(text) -> Column:
    """Floor: the first run of ASCII digits; none (or NULL) gives 0, so the sign is lost."""
    digits = F.regexp_extract(F.coalesce(_col(text), F.lit("")), r"[0-9]+", 0)
    return F.when(digits == "", F.lit(0).cast("long")).otherwise(digits.try_cast("long"))


def lift_state(details, description) -> Column:
    """Three-valued lift flag: 1 with lift, 0 without, 2 unknown.

    Case-sensitive tests, detail texts (joined by spaces) first, then the
    description.
    """
    d = _col(details)
    joined = F.when(F.size(d) > 0, F.array_join(d, " "))
    desc = _col(description)
    return (
        F.when(_has(joined, "con ascensor"), 1)
        .when(_has(joined, "sin ascensor"), 0)
        .when(_has(desc, "con ascensor"), 1)
        .when(_has(desc, "sin ascensor"), 0)
        .otherwise(2)
        .cast("int")
    )


# -- descriptions ---------------------------------------------------------------


def smooth_text(text) -> Column:
    """NULL gives ''; delete line feeds, collapse other white space, strip."""
    t = F.replace(F.coalesce(_col(text), F.lit("")), F.lit("\n"), F.lit(""))
    return strip(F.regexp_replace(t, rf"(?U){WS}+", " "))


# Legal-status phrases, searched in the lower-cased description in this order.
OCCUPIED_PHRASES = ["ocupado por persona", "inmueble sin posesi", "ocupada por"]
AUCTION_PHRASES = ["subasta"]
LET_PHRASES = ["arrendado a tercero"]


def legal_status(description) -> Column:
    """'Ocupado', 'Subasta', 'Arrendado' or '' from plain substrings of the text."""
    d = F.lower(_col(description))

    def any_of(phrases):
        cond = F.lit(False)
        for p in phrases:
            cond = cond | _has(d, p)
        return cond

    return (
        F.when(any_of(OCCUPIED_PHRASES), "Ocupado")
        .when(any_of(AUCTION_PHRASES), "Subasta")
        .when(any_of(LET_PHRASES), "Arrendado")
        .otherwise("")
    )


# Spanish month names, January to December.
MONTHS_ES = [
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
]

_UPDATED_RE = r"(?U)Anuncio actualizado el ([0-9]{1,2}) de (\w+)"


def has_updated_date(description) -> Column:
    return F.coalesce(_col(description).rlike(_UPDATED_RE), F.lit(False))


def parse_updated_date(description, year: int) -> Column:
    """Date of the first 'Anuncio actualizado el D de mes' phrase, in ``year``.

    An unknown month name or an impossible day gives NULL.
    """
    d = _col(description)
    day = F.regexp_extract(d, _UPDATED_RE, 1)
    month_name = F.lower(F.regexp_extract(d, _UPDATED_RE, 2))
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS_ES]), month_name)
    text = F.concat_ws("-", F.lit(str(year)), month.cast("string"), day)
    return F.when(
        has_updated_date(d) & (month > 0), F.try_to_date(text, "yyyy-M-d")
    )


# -- towns ----------------------------------------------------------------------

# Accented Latin letters and their base letters (lower and upper case), and
# the typographic apostrophe, which becomes an ASCII one.
ACCENTED = "àáâäãèéêëìíîïòóôöõùúûüçñÀÁÂÄÃÈÉÊËÌÍÎÏÒÓÔÖÕÙÚÛÜÇÑ’"
BASE_LETTERS = "aaaaaeeeeiiiiooooouuuucnAAAAAEEEEIIIIOOOOOUUUUCN'"


def town_key(poblacion) -> Column:
    """Key joining a town to the rent rates.

    Lower-case, keep the text after the last ', ', remove spaces and ASCII
    apostrophes, then replace accented letters by base letters (the
    typographic apostrophe becomes an ASCII one and stays).
    """
    s = F.substring_index(F.lower(_col(poblacion)), ", ", -1)
    s = F.translate(s, " '", "")
    return F.translate(s, ACCENTED, BASE_LETTERS)
