"""One record with everything the graph says about a player, for look-ups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkgraph.operators.patterns import edges, numbers, subjects_of_type, values
from rinkgraph.vocab import DEFAULT_VOCAB, FOAF_NAME, OWL_SAME_AS, RDFS_LABEL, SCHEMA_IMAGE, Vocabulary

STINT = "struct<club: string, start: string, end: string>"


def _facts(rows: DataFrame, kind: str, text: Column | None = None, number: Column | None = None, stint: Column | None = None) -> DataFrame:
    """Facts in one layout: player, kind, and a text, number or stint."""
    given = {"text": (text, "string"), "number": (number, "double"), "stint": (stint, STINT)}
    return rows.select("player", F.lit(kind).alias("kind"), *(
        (F.lit(None) if value is None else value).cast(of).alias(name) for name, (value, of) in given.items()))


def player_profiles(g: DataFrame, v: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """One row per player: names, links, club stints, leagues and career figures.

    Every statement about a player becomes one fact row, and a single grouping
    nests them, so values of one kind never multiply those of another.  Lists
    are sorted; what is absent gives an empty list, 0 or NULL.  Of several links
    of one kind the smallest is shown.
    """
    texts = {FOAF_NAME: "name", v.o("birthDate"): "birth date", v.o("nationality"): "nationality", OWL_SAME_AS: "wikidata",
             v.o("wikipediaEN"): "wikipedia", SCHEMA_IMAGE: "photo", v.o("matchConfidence"): "confidence"}
    stints = edges(g, v.o("playsFor"), "player", "team")
    told = g.where(F.col("p").isin(RDFS_LABEL, v.o("memberFrom"), v.o("memberUntil"))).groupBy(F.col("s").alias("team")).agg(
        *(F.min(F.when(F.col("p") == prop, F.col("o"))).alias(name)
          for prop, name in ((RDFS_LABEL, "club"), (v.o("memberFrom"), "start"), (v.o("memberUntil"), "end"))))
    nodes = edges(g, v.o("hasStats"), "player", "stats")
    leagues = nodes.join(edges(g, v.o("inLeague"), "stats", "league"), "stats").select("player", "league").distinct().join(
        values(g, v.o("leagueName"), "league", "text"), "league")
    years = nodes.join(edges(g, v.o("inSeason"), "stats", "season"), "stats").select("player", "season").distinct().join(
        values(g, v.o("seasonYear"), "season", "text"), "season")
    facts = [
        _facts(subjects_of_type(g, v.o("Player"), "player"), "player"),
        *(_facts(g.where(F.col("p") == prop).select(F.col("s").alias("player"), "o"), kind, F.col("o")) for prop, kind in texts.items()),
        _facts(stints.join(told, "team", "left"), "stint", stint=F.struct("club", "start", "end")),
        _facts(nodes, "stats"),
        _facts(leagues, "league", F.col("text")),
        _facts(years, "year", F.col("text")),
        _facts(nodes.join(numbers(g, v.o("pointsPerGame"), "stats", "ppg", "double"), "stats"), "ppg", number=F.col("ppg")),
    ]

    def of(kind: str, column: str = "text") -> Column:
        return F.when(F.col("kind") == kind, F.col(column))

    def every(kind: str) -> Column:
        return F.sort_array(F.collect_set(of(kind)))

    return reduce(DataFrame.union, facts).groupBy("player").agg(
        every("name").alias("names"), every("birth date").alias("birth_dates"), every("nationality").alias("nationalities"),
        *(F.min(of(kind)).alias(kind) for kind in ("wikidata", "wikipedia", "photo", "confidence")),
        F.sort_array(F.collect_list(of("stint", "stint"))).alias("stints"), F.count_if(F.col("kind") == "stats").alias("stat_nodes"),
        every("league").alias("leagues"), F.min(of("year")).alias("first_season"), F.max(of("year")).alias("last_season"),
        F.max("number").alias("best_ppg"), F.count_if(F.col("kind") == "player").alias("typed"),
    ).where("typed > 0").drop("typed")
