"""A renewed entity cache and the graph that follows it."""

import os

from rinkgraph.functions.rdf import TRIPLE_COLUMNS
from rinkgraph.operators.triples import graph_changes
from rinkgraph.plans.workspace import Workspace


def rows(df):
    return {tuple(r) for r in df.select(*TRIPLE_COLUMNS).collect()}


def test_refresh_replaces_the_cache_that_linking_reads(spark, data_dir, scratch_dir):
    names = ("player_dim", "player_stats", "entity_cache", "kb_pages")
    ws = Workspace(spark, inputs={n: os.path.join(data_dir, "odd", f"{n}.parquet") for n in names}, cache_dir=f"{scratch_dir}/cache")
    new = ws.refreshed
    changes = graph_changes(ws.enrichment_graph, new.enrichment_graph)
    removed, added = (rows(changes.where(f"change = '{side}'")) for side in ("removed", "added"))
    assert removed and added
    assert rows(ws.enrichment_graph) - removed | added == rows(new.enrichment_graph)
    assert rows(new.merged_graph) == rows(ws.base_graph) | rows(new.enrichment_graph)
    assert graph_changes(new.enrichment_graph, new.refreshed.enrichment_graph).count() == 0
    later = Workspace(spark, inputs=ws.inputs, cache_dir=f"{scratch_dir}/cache")
    assert rows(later.enrichment_graph) == rows(new.enrichment_graph)


def test_refreshing_the_cache_builds_no_graph(spark, data_dir):
    ws = Workspace(spark, os.path.join(data_dir, "odd"))
    assert ws.refreshed.entities.count() > 0
    assert not {"players", "seasons", "graph_path"} & set(vars(ws))
    assert ws.refreshed.graph_path == ws.graph_path
