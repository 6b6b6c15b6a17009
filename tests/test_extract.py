"""Knowledge-base extraction checked against a plain-Python reading of the same statements."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from rinkgraph.plans import catalogue

KB = "http://kb.example.org/"
LABEL = "http://www.w3.org/2000/01/rdf-schema#label"


def statements(tables):
    rows = pq.read_table(os.path.join(tables, "kb_triples.parquet")).to_pylist()
    return {(r["s"], r["p"], r["o"], r["datatype"], r["lang"]) for r in rows}


def items_of(triples):
    iri = {(s, p, o) for s, p, o, d, lang in triples if d is None and lang is None}
    human = {s for s, p, o in iri if p == KB + "prop/direct/P31" and o == KB + "entity/Q5"}
    sport = {s for s, p, o in iri if p == KB + "prop/direct/P641" and o == KB + "entity/Q41466"}
    return human & sport, iri


def memberships(triples):
    items, iri = items_of(triples)
    labels = defaultdict(set)
    for s, p, o, d, lang in triples:
        if p == LABEL and lang == "en":
            labels[s].add(o)
    starts, ends = defaultdict(set), defaultdict(set)
    for s, p, o, d, lang in triples:
        if p == KB + "prop/qualifier/P580":
            starts[s].add(o[:10])
        if p == KB + "prop/qualifier/P582":
            ends[s].add(o[:10])
    claims = defaultdict(set)
    values = defaultdict(set)
    for s, p, o in iri:
        if p == KB + "prop/P54":
            claims[s].add(o)
        if p == KB + "prop/statement/P54":
            values[s].add(o)
    out = defaultdict(set)
    for s, p, club in iri:
        if p != KB + "prop/direct/P54" or s not in items:
            continue
        sts = [st for st in claims[s] if club in values[st]]
        for name in labels[club]:
            if not sts:
                out[s].add((name, None, None))
            for st in sts:
                for a in starts[st] or {None}:
                    for b in ends[st] or {None}:
                        out[s].add((name, a, b))

    return {s: sorted(v, key=order) for s, v in out.items()}


def order(t):
    """Ascending with NULL first, field by field."""
    return tuple((x is not None, x or "") for x in t)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_memberships_match_python(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    want = memberships(statements(tables))
    got = {r["item"]: [tuple(t) for t in r["teams"]] for r in catalogue.extract_memberships(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_entity_records_from_statements(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    triples = statements(tables)
    items, _ = items_of(triples)
    english = {s for s, p, o, d, lang in triples if p == LABEL and lang == "en" and s in items}
    records = {r["wikidata_uri"]: r for r in catalogue.build_entity_cache_from_triples(spark, tables).collect()}
    assert set(records) == english
    teams = memberships(triples)
    for item, r in records.items():
        cleaned = {tuple(x if x != "" else None for x in t) for t in teams.get(item, [])}
        assert [tuple(t) for t in r["teams"]] == sorted(cleaned, key=order)
        assert r["alt_labels"] == sorted(r["alt_labels"])
        assert r["label"] is None or r["label"] == min(
            o for s, p, o, d, lang in triples if s == item and p == LABEL and lang == "en" and o != "")


def test_cache_from_pages_and_refresh(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    new = catalogue.build_entity_cache_from_pages(spark, tables)
    old = catalogue.read_entity_cache(spark, tables)
    merged = catalogue.refresh_entity_cache(spark, tables)
    keys = {r[0] for r in new.select("wikidata_uri").collect()} | {r[0] for r in old.select("wikidata_uri").collect()}
    assert merged.count() == len(keys) == merged.select("wikidata_uri").distinct().count()
    fresh = {r["wikidata_uri"]: r for r in new.collect()}
    for r in merged.collect():
        if r["wikidata_uri"] in fresh:
            assert r == fresh[r["wikidata_uri"]]
    from rinkgraph.sources.entity_cache import upsert_records
    again = upsert_records(merged, new)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_entity_fields_from_statements(spark, data_dir, folder):
    from test_pages import py_date, py_id, smallest

    tables = os.path.join(data_dir, folder)
    triples = statements(tables)
    items, iri = items_of(triples)
    by = defaultdict(lambda: defaultdict(list))
    for s, p, o, d, lang in triples:
        by[p][s].append((o, d, lang))
    english = {s: [o for o, d, lang in v if lang == "en"] for s, v in by[LABEL].items()}
    site = "https://en.encyclopedia.example.org/"
    pages = {s for s, p, o in iri if p == "http://schema.org/isPartOf" and o == site}
    about = defaultdict(list)
    for s, p, o in iri:
        if p == "http://schema.org/about" and s in pages:
            about[o].append(s)
    got = {r["wikidata_uri"]: r for r in catalogue.build_entity_cache_from_triples(spark, tables).collect()}
    for item, r in got.items():
        assert r["birthdate"] == smallest(py_date(o) for o, _, _ in by[KB + "prop/direct/P569"].get(item, []))
        assert r["ep_id"] == smallest(py_id(o) for o, _, _ in by[KB + "prop/direct/P2481"].get(item, []))
        countries = [o for o, d, lang in by[KB + "prop/direct/P27"].get(item, []) if d is None and lang is None]
        assert r["nationality"] == smallest(n for c in countries for n in english.get(c, []))
        titles = [o for w in about.get(item, []) for o, _, _ in by["http://schema.org/name"].get(w, [])]
        title = smallest(titles)
        assert r["wikipedia_en"] == (site + "wiki/" + title.replace(" ", "_") if title else None)
        assert r["photo"] == smallest(o for o, _, _ in by[KB + "prop/direct/P18"].get(item, []))
