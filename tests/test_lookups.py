"""Look-up questions with parameters that hit the tables, against their reference SQL."""

import os

import pytest
from pyspark.sql import functions as F

import oracle
from rinkgraph.operators import analytics as A
from rinkgraph.plans.workspace import workspace_for


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def setup(request, spark, data_dir):
    tables = os.path.join(data_dir, request.param)
    g = workspace_for(spark, tables).merged_graph
    name = A.most_teams(g).first()["name"].lower()
    team = (g.where(F.col("p") == "http://www.w3.org/2000/01/rdf-schema#label")
            .where(F.col("s").contains("wdteam_")).orderBy("o").first()["o"].lower())
    return g, oracle.connect(tables), name, team


def test_team_history(setup):
    g, con, name, _ = setup
    df = A.team_history(g, name)
    assert df.count() > 0
    assert oracle.diff(df, con, A.team_history_sql(name)) == ""
    rows = df.collect()
    keys = [(r["from"] is not None, r["from"] or "", r["teamLabel"], r["until"] is not None, r["until"] or "")
            for r in rows]
    assert keys == sorted(keys)


def test_team_history_confidence(setup):
    g, con, name, _ = setup
    assert oracle.diff(A.team_history_confidence(g, name), con, A.team_history_confidence_sql(name)) == ""


def test_team_roster(setup):
    g, con, _, team = setup
    df = A.team_roster(g, team)
    assert df.count() > 0
    assert oracle.diff(df, con, A.team_roster_sql(team)) == ""


def test_external_links(setup):
    g, con, name, _ = setup
    assert oracle.diff(A.external_links(g, name), con, A.external_links_sql(name)) == ""


def test_link_completeness(setup):
    g, con, name, _ = setup
    fragments = (name.split()[-1][:3], "ab")
    df = A.link_completeness(g, fragments)
    assert df.count() > 0
    assert oracle.diff(df, con, A.link_completeness_sql(fragments)) == ""


def test_linked_top_seasons(setup):
    g, con, _, _ = setup
    df = A.linked_top_seasons(g, "NHL", 0.5)
    assert df.count() == 20
    assert oracle.diff(df, con, A.linked_top_seasons_sql("NHL", 0.5)) == ""


def test_linked_top_seasons_keeps_only_high_averages(setup, spark, scratch_dir):
    g, con, _, _ = setup
    kept = {}

    def keep(table, name):
        table.write.parquet(f"{scratch_dir}/{name}")
        kept[name] = spark.read.parquet(f"{scratch_dir}/{name}")
        return kept[name]

    df = A.linked_top_seasons(g, "NHL", 0.5, keep=keep)
    assert oracle.diff(df, con, A.linked_top_seasons_sql("NHL", 0.5)) == ""
    assert len(kept) == 2 and all(t.count() > 0 == t.where("ppg <= 0.5").count() for t in kept.values())


def test_find_players(setup):
    g, _, name, _ = setup
    fragment = name.split()[0][:2].upper()
    found = A.find_players(g, fragment, limit=5).collect()
    everyone = A.find_players(g, fragment, limit=100000).collect()
    assert len(found) == min(5, len(everyone))
    assert all(fragment.lower() in r["name"].lower() for r in everyone)
    assert set(found) <= set(everyone)
