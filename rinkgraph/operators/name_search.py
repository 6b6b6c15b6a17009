"""Linking by name alone, for players and entities whose birth dates cannot be compared.

Names are sets of letter pairs, ordered from rare to frequent.  Two names as
similar as asked share one of their first few pairs, so only those meet, and no
name is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkgraph.functions.names import fold, player_name_key
from rinkgraph.functions.similarity import sorted_token_ratio, token_sort
from rinkgraph.functions.text import present, standard_date, to_integer
from rinkgraph.operators.identities import Stage
from rinkgraph.operators.linking import country_agreement, expand_nationalities, salted_join

#: Below this similarity two names need not share any of the pairs looked at.
LOWEST_THRESHOLD = 80.0


def letter_pairs(name: str) -> Column:
    """Neighbouring letters of a name, its ends included, each with the number of equal ones before it."""
    edged = F.concat(F.lit("\u0002"), F.col(name), F.lit("\u0003"))
    pairs = F.transform(F.sequence(F.lit(1), F.length(name) + 1), lambda i: F.substr(edged, i, F.lit(2)))
    return F.transform(pairs, lambda x, i: F.concat(x, F.size(F.filter(F.slice(pairs, F.lit(1), i), lambda y: y == x)).cast("string")))


def similar_names(names: DataFrame, others: DataFrame, threshold: float, stage: Stage) -> DataFrame:
    """(name, other, name_score) of names at least as similar as ``threshold``, if either one is undated.

    Both tables have distinct ``name`` and ``undated``.  For a similarity of t,
    at most 2 (1 - t) / t letters of a name's length are inserted or deleted,
    and each of them changes two letter pairs.  ``stage`` writes an intermediate
    table that is read several times.
    """
    if threshold < LOWEST_THRESHOLD:
        raise ValueError(f"the threshold must be at least {LOWEST_THRESHOLD}")
    share = threshold / 100
    both = names.select("name").union(others.select("name")).distinct().withColumn("sorted", token_sort("name"))
    pairs = both.select("name", "sorted", F.length("sorted").alias("length"), F.explode(letter_pairs("sorted")).alias("pair"))
    common = pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    changed = F.floor(F.col("length") * (2 * (1 - share) / share) + 1e-9)
    fronts = stage(pairs.join(common, "pair").groupBy("name", "sorted", "length").agg(F.sort_array(F.collect_list(F.struct("n", "pair"))).alias("all")).select(
        "name", "sorted", "length", F.explode(F.slice("all", F.lit(1), (2 * changed + 1).cast("int"))).alias("x")).select("name", "sorted", "length", F.col("x.pair").alias("pair")), "name_fronts")
    left = fronts.join(names, "name").select("pair", "name", "sorted", "length", "undated")
    right = fronts.join(others, "name").select("pair", F.col("name").alias("other"), F.col("sorted").alias("other_sorted"), F.col("length").alias("other_length"), F.col("undated").alias("other_undated"))
    # An edit distance, which replaces letters too, is never above the number of letters inserted or deleted.
    allowed = f"cast({1 - share} * (length + other_length) + 1e-9 as int)"
    near = F.expr(f"abs(length - other_length) <= {allowed} and levenshtein(sorted, other_sorted, {allowed}) >= 0")
    met = salted_join(left, right, "pair").where((F.col("undated") | F.col("other_undated")) & near).select("name", "other").distinct()
    return met.withColumn("name_score", sorted_token_ratio("name", "other")).where(F.col("name_score") >= threshold)


def link_undated_players(raw_players: DataFrame, matched: DataFrame, entities: DataFrame, stage: Stage, threshold: float = 95.0) -> DataFrame:
    """Unmatched players and entities with similar names, of which one has no birth date: player_id, wikidata_uri, name_score, agrees."""
    records = raw_players.select(
        to_integer("PLAYER_ID").alias("player_id"), player_name_key(F.col("FIRST_NAME"), F.col("LAST_NAME")).alias("name"),
        standard_date(present(F.col("DATE_OF_BIRTH").cast("string"))).alias("date")).where("player_id is not null")
    dated = records.where("date is not null").select("player_id").distinct().withColumn("dated", F.lit(True))
    players = records.select("player_id", "name").distinct().join(matched.select("player_id"), "player_id", "left_anti").join(
        dated, "player_id", "left").select("player_id", "name", F.col("dated").isNull().alias("undated"))
    every = F.concat(F.array("label"), F.coalesce("alt_labels", F.array().cast("array<string>")))
    named = entities.select("wikidata_uri", F.col("birthdate").isNull().alias("other_undated"), F.explode(every).alias("name")).select(
        "wikidata_uri", "other_undated", fold("name").alias("other")).where("other != ''").distinct()
    scored = similar_names(players.groupBy("name").agg(F.max("undated").alias("undated")),
                           named.groupBy(F.col("other").alias("name")).agg(F.max("other_undated").alias("undated")), threshold, stage)
    found = stage(scored.join(players, "name").join(named, "other").where("undated or other_undated").groupBy("player_id", "wikidata_uri").agg(
        F.max("name_score").alias("name_score")), "undated_matches")
    agreement = country_agreement(found, expand_nationalities(raw_players), entities)
    return found.join(agreement, ["player_id", "wikidata_uri"])
