"""Stages over folders that hold only some of the tables, and the entity cache of an earlier run."""

import os

from rinkgraph.functions.rdf import TRIPLE_COLUMNS
from rinkgraph.plans.workspace import Workspace


def inputs(data_dir, *names):
    return {n: os.path.join(data_dir, "sf0.001", f"{n}.parquet") for n in names}


def rows(df, columns=TRIPLE_COLUMNS):
    return sorted(map(repr, df.select(*columns).collect()))


def test_a_later_run_links_against_the_saved_cache(spark, data_dir, scratch_dir):
    first = Workspace(spark, inputs=inputs(data_dir, "player_dim", "kb_triples"), cache_dir=f"{scratch_dir}/cache")
    built = first.entities.select("wikidata_uri", "ep_id")
    later = Workspace(spark, inputs=inputs(data_dir, "player_dim"), cache_dir=f"{scratch_dir}/cache")
    assert rows(later.entities, built.columns) == rows(built, built.columns)
    assert rows(later.merged_graph) == rows(later.enrichment_graph) == rows(first.enrichment_graph) != []


def test_merged_graph_is_the_union_or_the_only_graph(spark, data_dir):
    whole = Workspace(spark, inputs=inputs(data_dir, "player_dim", "player_stats", "entity_cache"))
    assert rows(whole.merged_graph) == rows(whole.base_graph.union(whole.enrichment_graph.select(*whole.base_graph.columns)).distinct())
    alone = Workspace(spark, inputs=inputs(data_dir, "player_dim", "player_stats"))
    assert alone.merged_graph is alone.base_graph


def test_unreadable_fetches_are_reported(spark, data_dir, caplog):
    pages = Workspace(spark, inputs=inputs(data_dir, "kb_pages"))
    assert pages.page_bindings.count() > 0
    assert "unreadable" in caplog.text
