"""Result pages decoded by Spark must equal a plain-Python decoding of the same rows."""

import json
import os
import re

import pyarrow.parquet as pq
import pytest

from rinkgraph.plans import catalogue

CONTROL = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f]")


def decode(body):
    try:
        doc = json.loads(CONTROL.sub(" ", body))
    except ValueError:
        return None
    bindings = doc.get("results", {}).get("bindings") if isinstance(doc, dict) else None
    return bindings if isinstance(bindings, list) else None


def expected(path):
    rows = pq.read_table(path).to_pylist()
    best = {}
    for r in rows:
        b = decode(r["body"]) if r["http_status"] == 200 else None
        if b is None:
            continue
        key = (r["query_name"], r["page_offset"])
        rank = (r["fetched_at"], r["page_id"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, b)
    out = []
    for (q, off), (_, bindings) in best.items():
        for i, binding in enumerate(bindings):
            for var, term in binding.items():
                out.append((q, off, i, var, term.get("value")))
    return sorted(out, key=repr), rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_result_pages_matches_python(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    want, rows = expected(os.path.join(tables, "kb_pages.parquet"))
    got = sorted((tuple(r) for r in catalogue.parse_result_pages(spark, tables).collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_health_matches_python(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    rows = pq.read_table(os.path.join(tables, "kb_pages.parquet")).to_pylist()
    stats = {}
    for r in rows:
        ok = r["http_status"] == 200 and decode(r["body"]) is not None
        q = stats.setdefault(r["query_name"], {})
        f = q.setdefault(r["page_offset"], [0, 0])
        f[0] += 1
        f[1] += ok
    want = sorted((q, sum(f[0] for f in o.values()), sum(f[1] for f in o.values()),
                   sum(f[0] - f[1] for f in o.values()), len(o), sum(f[1] == 0 for f in o.values()),
                   sum(f[0] > 1 for f in o.values())) for q, o in stats.items())
    got = sorted(tuple(r) for r in catalogue.page_health(spark, tables).collect())
    assert got == want


WIKI = "https://en.encyclopedia.example.org/wiki/"


def py_date(raw):
    if raw is None:
        return None
    t = raw.lstrip("+")[:10]
    return t if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t) else None


def py_id(raw):
    if raw is None:
        return None
    t = raw.strip()
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        t = str(int(float(t))) if not re.fullmatch(r"[+-]?[0-9]+", t) else str(int(t))
    return t or None


def smallest(values):
    values = [v for v in values if v]
    return min(values) if values else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_entity_cache_from_pages_matches_python(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    rows, _ = expected(os.path.join(tables, "kb_pages.parquet"))
    solutions = {}
    for q, off, i, var, value in rows:
        solutions.setdefault((q, off, i), {})[var] = value
    per = {}
    for (q, _, _), sol in solutions.items():
        per.setdefault(q, []).append(sol)
    items = {}
    for sol in per.get("base", []):
        if sol.get("item") is not None and sol.get("label"):
            items.setdefault(sol["item"], []).append(sol)
    got = {r["wikidata_uri"]: r for r in catalogue.build_entity_cache_from_pages(spark, tables).collect()}
    assert set(got) == set(items)

    def values(q, var, item):
        return [s.get(var) for s in per.get(q, []) if s.get("item") == item]

    for item, sols in items.items():
        r = got[item]
        assert r["label"] == min(s["label"] for s in sols)
        assert r["birthdate"] == smallest(py_date(s.get("birthDate") or None) for s in sols)
        assert r["ep_id"] == smallest(py_id(s.get("epid")) for s in sols)
        assert r["nationality"] == smallest(values("nationality", "nationalityLabel", item))
        wp = smallest(values("media", "wpName", item))
        assert r["wikipedia_en"] == (WIKI + wp.replace(" ", "_") if wp else None)
        assert r["photo"] == smallest(values("media", "photo", item))
        assert r["alt_labels"] == sorted({a for a in values("aliases", "altLabel", item) if a})
        teams = {tuple((x[:10] if x else None) if k else (x or None) for k, x in enumerate(
            (s.get("teamLabel"), s.get("teamStart"), s.get("teamEnd")))) for s in per.get("teams", [])
            if s.get("item") == item}
        assert [tuple(t) for t in r["teams"]] == sorted(teams, key=lambda t: tuple((x is not None, x or "") for x in t))
