"""Declared schemas of every table the jobs read or write.

Readers always pass these schemas, so a job never infers types from data and
a CSV export of a table reads back with the same types as its Parquet copy.
"""

from pyspark.sql import types as T

LISTING_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

CARD_SIGHTINGS = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("card_pos", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price_text", T.StringType()),
        T.StructField("details", T.ArrayType(T.StringType())),
        T.StructField("description", T.StringType()),
    ]
)

# Raw cards as extraction produces them: the same shape as the sightings feed.
RAW_CARDS = T.StructType(list(CARD_SIGHTINGS.fields))

LISTING_SNAPSHOT = T.StructType(
    [
        T.StructField("p_id", T.LongType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("fecha_crawl", T.TimestampNTZType()),
        T.StructField("precio", T.IntegerType()),
        T.StructField("metros", T.IntegerType()),
        T.StructField("habitaciones", T.IntegerType()),
        T.StructField("planta", T.IntegerType()),
        T.StructField("ascensor", T.IntegerType()),
        T.StructField("poblacion", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("descripcion", T.StringType()),
        T.StructField("estatus", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("card_pos", T.IntegerType()),
    ]
)

SNAPSHOT_COLUMNS = [f.name for f in LISTING_SNAPSHOT.fields]
# Columns a merge overwrites; p_id is the key.
SNAPSHOT_VALUE_COLUMNS = [c for c in SNAPSHOT_COLUMNS if c != "p_id"]

URL_SUBMISSIONS = T.StructType(
    [
        T.StructField("submission_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("url", T.StringType()),
    ]
)

MUNICIPALITY_REQUESTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

ACTIVATION_REQUESTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("municipio_id", T.LongType()),
        T.StructField("spider_name", T.StringType()),
    ]
)

MUNICIPIOS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("spider_name", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

START_URLS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("municipio_id", T.LongType()),
        T.StructField("spider_name", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

RENT_RATES = T.StructType(
    [
        T.StructField("town_key", T.StringType()),
        T.StructField("rate", T.DoubleType()),
    ]
)

SCENARIOS = T.StructType(
    [
        T.StructField("scenario_id", T.LongType()),
        T.StructField("p_compra", T.LongType()),
        T.StructField("alquiler", T.LongType()),
        T.StructField("reforma", T.LongType()),
        T.StructField("notaria", T.LongType()),
        T.StructField("registro", T.LongType()),
        T.StructField("agencia", T.LongType()),
        T.StructField("tasacion", T.LongType()),
        T.StructField("ibi", T.LongType()),
        T.StructField("basuras", T.LongType()),
        T.StructField("comunidad", T.LongType()),
        T.StructField("seguros", T.LongType()),
        T.StructField("plazo", T.LongType()),
        T.StructField("itp_rate", T.DoubleType()),
        T.StructField("financiado", T.DoubleType()),
        T.StructField("intereses_anuales", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "listing_pages": LISTING_PAGES,
    "card_sightings": CARD_SIGHTINGS,
    "listing_snapshot": LISTING_SNAPSHOT,
    "url_submissions": URL_SUBMISSIONS,
    "municipality_requests": MUNICIPALITY_REQUESTS,
    "activation_requests": ACTIVATION_REQUESTS,
    "municipios": MUNICIPIOS,
    "start_urls": START_URLS,
    "rent_rates": RENT_RATES,
    "scenarios": SCENARIOS,
}

# Cleaned listing rows, before they are cast to the stored types.
CLEANED_COLUMNS = [
    "page_id",
    "card_pos",
    "p_id",
    "nombre",
    "fecha_crawl",
    "precio",
    "metros",
    "habitaciones",
    "planta",
    "ascensor",
    "poblacion",
    "url",
    "descripcion",
    "estatus",
]

# Text columns of the snapshot that are never NULL.
SNAPSHOT_TEXTS = ["nombre", "poblacion", "url", "descripcion", "estatus"]
