"""Graph rules, player profiles and graph changes on small hand-made graphs.  All names are made up."""

from rinkgraph.functions.rdf import TRIPLE_SCHEMA
from rinkgraph.operators.serving import player_profiles
from rinkgraph.operators.triples import graph_changes
from rinkgraph.vocab import DEFAULT_VOCAB, FOAF_NAME, OWL_SAME_AS, RDF_TYPE, RDFS_LABEL, XSD_DATE, XSD_DECIMAL, XSD_STRING

R, O = DEFAULT_VOCAB.r, DEFAULT_VOCAB.o


def iri(s, p, o):
    return (s, p, o, None, None)


def text(s, p, o, kind=XSD_STRING):
    return (s, p, o, kind, None)


def graph(spark, rows):
    return spark.createDataFrame(rows, TRIPLE_SCHEMA).repartition(3)


def player(name, *names):
    return [iri(R(name), RDF_TYPE, O("Player")), *(text(R(name), FOAF_NAME, n) for n in names)]


def test_profiles_nest_without_multiplying(spark):
    rows = player("a", "Zoe", "Ann") + player("empty") + [
        text(R("a"), O("nationality"), "X"), iri(R("a"), OWL_SAME_AS, "http://kb.example/1"), text(R("a"), O("matchConfidence"), "HIGH"),
        text("untyped", FOAF_NAME, "Nobody")]
    for i, (club, start) in enumerate([("B", None), ("A", "2001-01-01"), ("A", None), ("A", None)]):
        rows += [iri(R("a"), O("playsFor"), R(f"t{i}")), text(R(f"t{i}"), RDFS_LABEL, club)]
        rows += [text(R(f"t{i}"), O("memberFrom"), start, XSD_DATE)] if start else []
    for i, (league, season, ppg) in enumerate([("L", "s1", "0.5"), ("L", "s2", "10"), ("M", "s1", "9.5")]):
        rows += [iri(R("a"), O("hasStats"), R(f"n{i}")), iri(R(f"n{i}"), O("inLeague"), R(league)), iri(R(f"n{i}"), O("inSeason"), R(season)),
                 text(R(f"n{i}"), O("pointsPerGame"), ppg, XSD_DECIMAL)]
    rows += [text(R("L"), O("leagueName"), "L 1"), text(R("L"), O("leagueName"), "L-1"), text(R("M"), O("leagueName"), "M"),
             text(R("s1"), O("seasonYear"), "2001-2002"), text(R("s2"), O("seasonYear"), "1999-2000")]
    got = {r.player: r for r in player_profiles(graph(spark, rows)).collect()}
    a, empty = got.pop(R("a")), got.pop(R("empty"))
    assert not got
    assert (a.names, a.birth_dates, a.nationalities) == (["Ann", "Zoe"], [], ["X"])
    assert (a.wikidata, a.wikipedia, a.photo, a.confidence) == ("http://kb.example/1", None, None, "HIGH")
    assert [tuple(s) for s in a.stints] == [("A", None, None), ("A", None, None), ("A", "2001-01-01", None), ("B", None, None)]
    assert (a.stat_nodes, a.leagues, a.first_season, a.last_season, a.best_ppg) == (3, ["L 1", "L-1", "M"], "1999-2000", "2001-2002", 10.0)
    assert (empty.names, empty.stints, empty.leagues, empty.stat_nodes, empty.best_ppg) == ([], [], [], 0, None)


def test_changes_turn_the_old_graph_into_the_new_one(spark):
    old = [iri("a", "p", "b"), text("a", "p", "b"), iri("x", "p", "y")]
    new = [iri("a", "p", "b"), ("a", "p", "b", None, "en"), iri("x", "p", "y")]
    got = {tuple(r) for r in graph_changes(graph(spark, old), graph(spark, new)).collect()}
    assert got == {(*old[1], "removed"), (*new[1], "added")}
    assert graph_changes(graph(spark, old), graph(spark, old)).count() == 0
