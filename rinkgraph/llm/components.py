"""Connected components of an edge table, by rounds of small joins and no step that gathers a component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkgraph.llm.common import stage


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Links each node's larger (or smaller) neighbours to the smallest node among it and its neighbours."""
    seen = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger else edges
    least = stage(seen.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low")), "star-centres")
    moved = seen.join(least, "u").where(F.col("v") > F.col("u") if larger else F.lit(True)).select(F.col("v").alias("u"), F.col("low").alias("v"))
    if not larger:
        moved = moved.union(least.select("u", F.col("low").alias("v")))
    return moved.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component): the smallest node that each node of ``edges`` reaches.

    Alternating large-star and small-star steps shrink every component to a
    star around its smallest node; a chain of n nodes takes about log n rounds.
    Nodes without an edge do not appear.  Self-links and repeats are harmless.
    """
    now = stage(edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    before = mark(now)
    while before[0]:
        now = stage(_star(stage(_star(now, True), "large-star"), False), "small-star")
        after = mark(now)
        if after == before:
            break
        before = after
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(now.select("v", "v")).distinct()
