"""Profiles: sketch error bounds, and graph counts against a plain-Python pass over the triples."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from rinkgraph.plans import catalogue
from rinkgraph.plans.workspace import workspace_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_player_estimates_within_bounds(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    exact = {r["league"]: (r["rows"], r["d"]) for r in catalogue.read_season_records(spark, tables).groupBy(
        "league").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("player_id").alias("d")).collect()}
    got = catalogue.approx_distinct_players_by_league(spark, tables).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, d = exact[r["league"]]
        assert r["rows"] == rows
        assert abs(r["players_est"] - d) <= max(0.05 * d, 10 if d < 1000 else 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_have_ranks_close_to_target(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    values = defaultdict(list)
    for r in catalogue.read_season_records(spark, tables).where("ppg is not null").select("league", "ppg").collect():
        values[r["league"]].append(float(r["ppg"]))
    for r in catalogue.ppg_quantiles_by_league(spark, tables).collect():
        v = sorted(values[r["league"]])
        n = len(v)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_graph_summary_matches_python(spark, data_dir):
    g = workspace_for(spark, os.path.join(data_dir, "sf0.01")).merged_graph
    triples = [tuple(r) for r in g.collect()]
    typed = {s for s, p, *_ in triples if p == "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"}
    by_p = defaultdict(list)
    for t in triples:
        by_p[t[1]].append(t)
    want = sorted((p, len(ts), len({t[0] for t in ts}), len({t[2:] for t in ts}), len({t[0] for t in ts} & typed))
                  for p, ts in by_p.items())
    got = sorted(tuple(r) for r in catalogue.graph_summary(spark, os.path.join(data_dir, "sf0.01")).collect())
    assert got == want


def test_conflicting_stat_nodes_match_python(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    measures = {"gamesPlayed", "goals", "assists", "points", "penaltyMinutes", "plusMinus", "pointsPerGame"}
    vals = defaultdict(set)
    for s, p, o, *_ in catalogue.stats_triples(spark, tables).collect():
        local = p.rsplit("#", 1)[-1]
        if local in measures:
            vals[(s, local)].add(float(o))
    want = sorted((s, m, sorted(v)) for (s, m), v in vals.items() if len(v) >= 2)
    got = sorted((r["node"], r["measure"], r["values"]) for r in catalogue.conflicting_stat_nodes(spark, tables).collect())
    assert got == want
    assert all(r["player_id"] is not None for r in catalogue.conflicting_stat_nodes(spark, tables).collect())
