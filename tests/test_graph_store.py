"""How much the graph and its exports write.  All triples are made up."""

import os

from pyspark.sql import functions as F

from rinkgraph.operators.triples import player_triples
from rinkgraph.plans.workspace import Workspace
from test_workspace import inputs


def test_merging_adds_to_the_base_graph_without_copying_it(spark, data_dir):
    ws = Workspace(spark, inputs=inputs(data_dir, "player_dim", "player_stats", "entity_cache"))
    base, merged = set(ws.base_graph.inputFiles()), set(ws.merged_graph.inputFiles())
    assert base and base < merged
    assert set(ws.base_graph.inputFiles()) == base


def test_nodes_of_a_player_are_written_side_by_side(spark, data_dir):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        graph = Workspace(spark, inputs=inputs(data_dir, "player_dim", "player_stats")).base_graph
    finally:
        spark.conf.set(name, before)
    nodes = graph.where("p like '%#hasStats'").select("s", F.input_file_name().alias("file"))
    assert nodes.select("file").distinct().count() > 1
    assert nodes.groupBy("s").agg(F.countDistinct("file").alias("files")).where("files > 1").count() == 0


def test_player_triples_lose_repeats_before_they_expand(spark, data_dir):
    found = player_triples(Workspace(spark, inputs=inputs(data_dir, "player_dim")).players)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")
    assert found.count() == found.distinct().count() > 0
