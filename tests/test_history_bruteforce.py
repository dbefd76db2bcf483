"""Sightings-history, merge and report jobs against brute-force Python over the same rows."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from listing_rules import cleaned_row

from inmoframe.plans import cards as card_jobs
from inmoframe.plans import history, reports, store
from inmoframe.sources.tables import read_table

INT32 = (-(2**31), 2**31 - 1)
COLS = ["page_id", "card_pos", "p_id", "nombre", "fecha_crawl", "precio", "metros", "habitaciones",
        "planta", "ascensor", "poblacion", "url", "descripcion", "estatus"]


def reason(r):
    if r["p_id"] is None:
        return "bad_id"
    for c in ("p_id", "precio", "metros", "habitaciones", "planta"):
        if r[c] is not None and not INT32[0] <= r[c] <= INT32[1]:
            return "int_range"
    if any(r[c] is not None and len(r[c]) > 255 for c in ("nombre", "poblacion", "url", "estatus")) or len(r["descripcion"]) > 4000:
        return "too_long"
    return None


def walkup(r):
    return (r["planta"] or 0) > 3 and (r["ascensor"] or 0) == 0


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    raw = read_table(spark, data_dir, "card_sightings").collect()
    rows = [dict(zip(COLS, cleaned_row(c))) for c in raw]
    distinct = {(r["page_id"], r["card_pos"]): r for r in rows}.values()
    valid = [r for r in distinct if reason(r) is None]
    return data_dir, rows, valid


def key(r):
    return (r["fecha_crawl"], r["page_id"], r["card_pos"])


def test_reject_summary(spark, case):
    data_dir, rows, _ = case
    counts = defaultdict(int)
    for r in rows:
        counts["bad_id" if r["p_id"] is None else "excluded_walkup" if walkup(r) else reason(r) or "valid"] += 1
    got = {r.outcome: (r.n, r.share) for r in card_jobs.reject_summary(spark, data_dir).collect()}
    assert got == {k: (v, v / len(rows)) for k, v in counts.items()}


def test_sighting_history(spark, case):
    data_dir, _, valid = case
    by_id = defaultdict(list)
    for r in valid:
        by_id[r["p_id"]].append(r)
    expected = {}
    for p, rs in by_id.items():
        rs.sort(key=key)
        expected[p] = (rs[0]["fecha_crawl"], rs[-1]["fecha_crawl"], len(rs), rs[0]["precio"], rs[-1]["precio"],
                       len({r["precio"] for r in rs if r["precio"] is not None}))
    got = {r.p_id: tuple(r)[1:] for r in history.listing_sighting_history(spark, data_dir).collect()}
    assert got == expected


def test_price_changes(spark, case):
    data_dir, _, valid = case
    by_id = defaultdict(list)
    for r in valid:
        if r["precio"] is not None:
            by_id[r["p_id"]].append(r)
    expected = set()
    for p, rs in by_id.items():
        rs.sort(key=key)
        for a, b in zip(rs, rs[1:]):
            if a["precio"] != b["precio"]:
                d = b["precio"] - a["precio"]
                expected.add((p, b["fecha_crawl"], b["page_id"], b["card_pos"], a["precio"], b["precio"], d, d < 0))
    assert {tuple(r) for r in history.price_changes(spark, data_dir).collect()} == expected


def test_monthly_and_new_listings(spark, case):
    data_dir, _, valid = case
    latest, first = {}, {}
    for r in valid:
        k = (r["p_id"], r["fecha_crawl"].strftime("%Y-%m"))
        if k not in latest or key(r) > key(latest[k]):
            latest[k] = r
        if r["p_id"] not in first or key(r) < key(first[r["p_id"]]):
            first[r["p_id"]] = r
    groups = defaultdict(list)
    for (p, month), r in latest.items():
        if r["precio"] is not None and r["metros"] is not None and r["metros"] > 0:
            groups[(r["poblacion"], month)].append(r["precio"] / r["metros"])
    got = {(r.poblacion, r.month): (r.n, r.avg_precio_m2) for r in history.monthly_price_m2_by_town(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for k, vs in groups.items():
        assert got[k][0] == len(vs) and math.isclose(got[k][1], sum(vs) / len(vs), rel_tol=1e-12)
    new = defaultdict(int)
    for r in first.values():
        new[(r["fecha_crawl"].date(), r["poblacion"])] += 1
    assert {(r.day, r.poblacion): r.n for r in history.new_listings_by_day(spark, data_dir).collect()} == dict(new)
    approx = {r.poblacion: r.approx_listings for r in history.approx_distinct_listings_by_town(spark, data_dir).collect()}
    exact = defaultdict(set)
    for r in valid:
        exact[r["poblacion"]].add(r["p_id"])
    assert set(approx) == set(exact)
    assert all(abs(approx[t] - len(ids)) <= 0.05 * len(ids) for t, ids in exact.items())


def test_upsert_matches_dictionary_merge(spark, case):
    data_dir, rows, _ = case
    snap = read_table(spark, data_dir, "listing_snapshot").collect()
    state = {s.p_id: (key(s.asDict()), tuple(s)) for s in snap}
    for r in rows:
        if r["p_id"] is None or walkup(r) or reason(r) is not None:
            continue
        t = (r["p_id"], r["nombre"], r["fecha_crawl"], r["precio"], r["metros"], r["habitaciones"], r["planta"],
             r["ascensor"], r["poblacion"], r["url"], r["descripcion"], r["estatus"], r["page_id"], r["card_pos"])
        if r["p_id"] not in state or key(r) >= state[r["p_id"]][0]:
            state[r["p_id"]] = (key(r), t)
    got = {r.p_id: tuple(r) for r in store.upsert_listings(spark, data_dir).collect()}
    assert got == {p: v[1] for p, v in state.items()}


def test_town_medians_and_underpriced(spark, case):
    data_dir = case[0]
    snap = read_table(spark, data_dir, "listing_snapshot").collect()
    vals = defaultdict(list)
    for s in snap:
        if s.precio is not None and s.metros is not None and s.metros > 0:
            vals[s.poblacion].append((s.p_id, s.precio / s.metros))
    med = {t: sorted(v for _, v in xs)[math.ceil(len(xs) / 2) - 1] for t, xs in vals.items()}
    summary = {r.poblacion: r.median_precio_m2 for r in reports.town_market_summary(spark, data_dir).collect()}
    assert {t: m for t, m in summary.items() if m is not None} == med
    expected = {p for t, xs in vals.items() for p, v in xs if v < 0.8 * med[t]}
    assert {r.p_id for r in reports.underpriced_listings(spark, data_dir).collect()} == expected


def test_price_drift_by_town(spark, case):
    data_dir, _, valid = case
    by_id = defaultdict(list)
    for r in valid:
        if r["precio"] is not None:
            by_id[r["p_id"]].append(r)
    groups = defaultdict(list)
    for rs in by_id.values():
        rs.sort(key=key)
        for a, b in zip(rs, rs[1:]):
            if a["precio"] != b["precio"]:
                rel = (b["precio"] - a["precio"]) / a["precio"] if a["precio"] != 0 else None
                groups[(b["poblacion"], b["fecha_crawl"].strftime("%Y-%m"))].append((rel, b["precio"] < a["precio"]))
    expected = {}
    for k, xs in groups.items():
        rels = sorted(r for r, _ in xs if r is not None)
        med = rels[math.ceil(len(rels) / 2) - 1] if rels else None
        expected[k] = (len(xs), sum(d for _, d in xs), med)
    got = {(r.poblacion, r.month): (r.changes, r.drops, r.median_change) for r in history.price_drift_by_town(spark, data_dir).collect()}
    assert got == expected
