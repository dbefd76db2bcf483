"""Registry maintenance and crawl reachability on small hand-made tables."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from inmoframe.operators import registry

T = dt.datetime(2024, 1, 1)
MUNI_DDL = "id long, nombre string, url string, spider_name string, created_at timestamp_ntz"
START_DDL = "id long, municipio_id long, spider_name string, created_at timestamp_ntz"


def test_register_renames_known_and_numbers_new(spark):
    munis = spark.createDataFrame([(1, "Mataró", "u/a/", "propiedades", T), (2, None, "u/b/", "propiedades_alquiler", T)], MUNI_DDL)
    reqs = spark.createDataFrame(
        [(5, "MATARÓ ", "u/a/"), (9, "", "u/a/"), (3, "Nueva", "u/c/"), (4, "Otra", "u/b"), (8, "Nueva2", "u/c/")],
        "seq long, nombre string, url string",
    )
    out = {r.url: r for r in registry.register_municipalities(munis, reqs).collect()}
    assert out["u/a/"].id == 1 and out["u/a/"].nombre == "" and out["u/a/"].created_at == T
    assert out["u/b/"].nombre is None and out["u/b/"].spider_name == "propiedades_alquiler"
    # New URLs numbered after the largest id, in order of their first request.
    assert (out["u/c/"].id, out["u/c/"].nombre, out["u/c/"].spider_name) == (3, "Nueva2", "propiedades")
    assert out["u/b"].id == 4


def test_activate(spark):
    munis = spark.createDataFrame([(1, "A", "u1", "propiedades", T), (2, "B", "u2", "propiedades", T)], MUNI_DDL)
    starts = spark.createDataFrame([(1, 1, "propiedades", T)], START_DDL)
    reqs = spark.createDataFrame(
        [(10, 1, None), (11, 2, "Propiedades"), (12, 99, None), (13, 2, "Propiedades"), (14, 2, None)],
        "seq long, municipio_id long, spider_name string",
    )
    out = {(r.municipio_id, r.spider_name): r.id for r in registry.activate_municipalities(starts, munis, reqs).collect()}
    assert out == {(1, "propiedades"): 1, (2, "Propiedades"): 2, (2, "propiedades"): 3}
    refused = [r.seq for r in registry.refused_activations(reqs, munis).collect()]
    assert refused == [12]


def test_insert_and_delete(spark):
    munis = spark.createDataFrame([(4, "A", "u1", "propiedades", T)], MUNI_DDL)
    urls = spark.createDataFrame([("u9",), ("u1",), ("u2",), ("u2",), (None,)], "url string")
    out = {r.url: (r.id, r.nombre) for r in registry.insert_new_urls(munis, urls).collect()}
    assert out == {"u1": (4, "A"), "u2": (5, None), "u9": (6, None)}
    starts = spark.createDataFrame([(1, 4, "p", T), (2, 5, "p", T)], START_DDL)
    ids = spark.createDataFrame([(4,), (77,)], "id long")
    towns, acts = registry.delete_municipalities(munis, starts, ids)
    assert towns.count() == 0 and [r.id for r in acts.collect()] == [2]


def fewest_links(edges, seeds):
    """Depths by a plain search, one link at a time."""
    onward = {}
    for url, next_url in edges:
        onward.setdefault(url, set()).add(next_url)
    depths = {}
    for seed in seeds:
        frontier, depth = {seed}, 0
        while frontier:
            depths |= {(seed, url): depth for url in frontier}
            frontier = {after for url in frontier for after in onward.get(url, ()) if (seed, after) not in depths}
            depth += 1
    return depths
