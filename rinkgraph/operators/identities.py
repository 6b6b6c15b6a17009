"""Duplicate resolution: which player ids and external entities describe the same person.

Ids and entities are nodes, every agreement between two of them is a link, and
all nodes that links connect form one cluster, however long the chain.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkgraph.functions.similarity import sorted_token_ratio, token_sort
from rinkgraph.operators import linking

#: Name similarity from which two records of one birthday are the same person.
SAME_NAME = 95.0

Stage = Callable[[DataFrame, str], DataFrame]


def identity_links(players: DataFrame, raw_players: DataFrame, entities: DataFrame, threshold: float = SAME_NAME) -> DataFrame:
    """Distinct (player_id, wikidata_uri) that share the source id, or a birth date and a name.

    ``players`` are typed player records, ``raw_players`` the raw table they
    come from and ``entities`` typed entity records.
    """
    ids = linking.entities_with_ids(entities).select("wikidata_uri", "ep_id_norm")
    by_id = players.select("player_id", F.col("player_id").cast("string").alias("ep_id_norm")).distinct().join(ids, "ep_id_norm")
    pairs = linking.block_candidates(raw_players, players.select("player_id").limit(0), entities)
    a, b = F.length(token_sort("player_name")), F.length(token_sort("candidate"))
    near = pairs.where(200.0 * F.least(a, b) >= F.lit(threshold) * (a + b)).where(
        sorted_token_ratio("player_name", "candidate") >= threshold)
    return by_id.select("player_id", "wikidata_uri").union(near.select("player_id", "wikidata_uri")).where(
        "wikidata_uri is not null").distinct()


def connected(edges: DataFrame, stage: Stage) -> DataFrame:
    """(node, root): a common root for all nodes that the links of ``edges`` (a, b) connect.

    In each round every node joins the neighbour, itself included, with the
    smallest hash, and links are redrawn between the nodes joined.  Hashes are
    drawn anew, so a chain or star of n nodes shrinks to one in about log n
    rounds.  ``stage`` writes an intermediate table and reads it back.
    """
    links = stage(edges.where("a != b").select("a", "b"), "links")
    roots = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("root", F.col("node"))
    turns = count()
    while not links.isEmpty():
        turn = next(turns)
        both = links.union(links.select("b", "a"))
        drawn = [F.struct(F.xxhash64(F.lit(turn), side).alias("hash"), F.col(side).alias("node")) for side in "ab"]
        joined = stage(both.groupBy("a").agg(F.min(drawn[1]).alias("least")).select(
            "a", F.least("least", drawn[0])["node"].alias("to")), "joined")
        moved = joined.select(F.col("a").alias("root"), "to")
        roots = stage(roots.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root")), "roots")
        other = joined.select(F.col("a").alias("b"), F.col("to").alias("b_to"))
        links = stage(links.join(joined, "a").join(other, "b").where("to != b_to").select(
            F.least("to", "b_to").alias("a"), F.greatest("to", "b_to").alias("b")).distinct(), "links")
    return roots


def resolve_identities(links: DataFrame, stage: Stage) -> DataFrame:
    """One row per linked player id and entity, with its cluster and the cluster's size by kind.

    A cluster is named after its smallest entity IRI.
    """
    player = F.concat(F.lit("player "), F.col("player_id").cast("string"))
    edges = stage(links.select(player.alias("a"), F.concat(F.lit("entity "), F.col("wikidata_uri")).alias("b")), "identity-links")
    members = connected(edges, stage).select(
        "root", F.substring_index("node", " ", 1).alias("kind"), F.expr("substring(node, 8)").alias("member"))
    is_entity = F.col("kind") == "entity"
    clusters = members.groupBy("root").agg(
        F.min(F.when(is_entity, F.col("member"))).alias("cluster"),
        F.count_if(~is_entity).alias("players"), F.count_if(is_entity).alias("entities"))
    return members.join(clusters, "root").select("kind", "member", "cluster", "players", "entities")
