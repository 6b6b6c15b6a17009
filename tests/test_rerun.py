"""Jobs can be repeated in one session, and see tables that have changed."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from rinkgraph.functions.rdf import TRIPLE_COLUMNS
from rinkgraph.operators.triples import stats_triples
from rinkgraph.plans import catalogue
from rinkgraph.sources.raw import season_records


def test_jobs_run_twice(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    for job in (catalogue.build_base_graph, catalogue.enrich_player_graph):
        assert job(spark, tables).collect() == job(spark, tables).collect()


def test_appended_rows_are_seen(spark, data_dir, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    os.makedirs(tables)
    source = spark.read.parquet(os.path.join(data_dir, "sf0.001", "player_stats.parquet"))
    source.limit(20).write.parquet(f"{tables}/player_stats.parquet")
    shutil.copy(os.path.join(data_dir, "sf0.001", "player_dim.parquet"), tables)
    before = catalogue.read_season_records(spark, tables).count()
    source.where("PLAYER_ID is not null and LEAGUE is not null").limit(30).write.mode("append").parquet(f"{tables}/player_stats.parquet")
    assert catalogue.read_season_records(spark, tables).count() > before


def test_leagues_and_years_that_share_a_node_give_a_set(spark):
    row = {"PLAYER_URL": "u", "TEAM_NAME": "t", "PRIMARY_POS": "C", "GP": "1", "G": "2", "A": "1", "P": "3", "PPG": "3.00", "PIM": "0", "PLUS_MINUS": "1"}
    raw = spark.createDataFrame([{"PLAYER_ID": 7, "LEAGUE": a, "LEAGUE_YEAR": b, **row} for a, b in (("Cup 2011", "2012"), ("Cup", "2011 2012"))])
    triples = stats_triples(season_records(raw))
    assert triples.count() == triples.distinct().count()
    assert {r.o.rsplit("league_", 1)[1] for r in triples.where(F.col("p").endswith("inLeague")).collect()} == {"Cup_2011", "Cup"}
