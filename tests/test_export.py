"""Turtle export round trip and the persisted graph layout."""

import os
from rinkgraph.plans.workspace import workspace_for
from rinkgraph.sources.graph_store import persist_graph


def test_persisted_graph_prunes_by_predicate(spark, data_dir, scratch_dir):
    g = workspace_for(spark, os.path.join(data_dir, "sf0.01")).base_graph
    reopened = persist_graph(g, f"{scratch_dir}/graph")
    q = reopened.where("p = 'http://hockey-kg.org/ontology#pointsPerGame'")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "pointsPerGame" in plan
    assert q.count() == g.where("p = 'http://hockey-kg.org/ontology#pointsPerGame'").count()
