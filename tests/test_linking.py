"""Linking: the name passes against a plain-Python scoring of the same candidates."""

import os

import pytest
from pyspark.sql import functions as F

from rinkgraph.operators import linking
from rinkgraph.plans import catalogue
from rinkgraph.plans.workspace import Workspace


def lcs(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def ratio(a, b):
    a, b = " ".join(sorted(a.split())), " ".join(sorted(b.split()))
    return 200.0 * lcs(a, b) / (len(a) + len(b)) if a or b else 0.0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_best_name_match_matches_python(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    cands = catalogue.block_candidates(spark, tables).collect()
    best = {}
    for r in cands:
        s = ratio(r["player_name"], r["candidate"])
        cur = best.get(r["player_id"])
        if cur is None or (-s, r["wikidata_uri"]) < (-cur[1], cur[0]):
            best[r["player_id"]] = (r["wikidata_uri"], s)
    want = {k: v for k, v in best.items() if v[1] >= 65}
    got = {r["player_id"]: (r["wikidata_uri"], r["name_score"]) for r in catalogue.best_name_match(spark, tables).collect()}
    assert set(got) == set(want)
    for k, (uri, score) in want.items():
        assert got[k][0] == uri and got[k][1] == pytest.approx(score)


def test_grades_follow_the_points_table(spark):
    # Made-up name scores and agreement flags.
    best = spark.createDataFrame([(1, "e1", 96.0), (2, "e2", 96.0), (3, "e3", 85.0), (4, "e4", 85.0),
                                  (5, "e5", 70.0), (6, "e6", 70.0)], "player_id long, wikidata_uri string, name_score double")
    agree = spark.createDataFrame([(1, True), (2, False), (3, True), (4, False), (5, True), (6, False)],
                                  "player_id long, agrees boolean")
    got = {r["player_id"]: (r["points"], r["confidence"]) for r in linking.grade_matches(best, agree).collect()}
    assert got == {1: (100, "MEDIUM"), 2: (80, "MEDIUM"), 3: (85, "MEDIUM"), 4: (65, "LOW"), 5: (70, "LOW")}


def test_country_agreement_by_containment(spark):
    # Made-up nationality texts for one name-matched pair each.
    players = spark.createDataFrame([("1", "UK"), ("2", "USA"), ("3", "Canada/"), ("4", None)],
                                    "PLAYER_ID string, NATIONALITY string")
    entities = spark.createDataFrame([("e1", "Ukraine"), ("e2", "Canada"), ("e3", "Sweden"), ("e4", "Sweden")],
                                     "wikidata_uri string, nationality string")
    best = spark.createDataFrame([(1, "e1"), (2, "e2"), (3, "e3"), (4, "e4")], "player_id long, wikidata_uri string")
    got = {r["player_id"]: r["agrees"] for r in linking.country_agreement(
        best, linking.expand_nationalities(players), entities).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False}


def test_cascade_keeps_id_matches(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    fuzzy = catalogue.link_entities_fuzzy(spark, tables)
    by_id = catalogue.link_by_id(spark, tables)
    assert fuzzy.select("player_id").distinct().count() == fuzzy.count()
    ids = fuzzy.where("pass = 'id'").drop("pass")
    assert ids.exceptAll(by_id).count() == 0 and by_id.exceptAll(ids).count() == 0
    named = fuzzy.where("pass = 'name'")
    assert named.join(by_id, "player_id", "left_semi").count() == 0
    assert named.where(F.col("confidence").isin("MEDIUM", "LOW")).count() == named.count()


def test_salted_join_equals_plain_join_on_a_hot_key(spark):
    left = spark.range(3000).select(
        F.when(F.col("id") < 2000, F.lit("hot")).otherwise((F.col("id") % 37).cast("string")).alias("k"),
        F.col("id").alias("l"))
    right = spark.range(400).select(
        F.when(F.col("id") < 100, F.lit("hot")).otherwise((F.col("id") % 41).cast("string")).alias("k"),
        F.col("id").alias("r"))
    got = linking.salted_join(left, right, "k", pairs_per_task=50)
    want = left.join(right, "k")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_pairs_of_small_tables_are_spread_over_tasks(spark):
    rows = spark.range(400).coalesce(1)
    left, right = (rows.select(F.when(F.col("id") >= 0, "hot").otherwise("cold").alias("k"), F.col("id").alias(name)) for name in ("l", "r"))
    pairs = linking.salted_join(left, right, "k", pairs_per_task=1000)
    per_task = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 160_000 and len(per_task) > 4 and max(per_task) < 80_000


def test_names_are_sorted_before_they_are_paired(spark, data_dir):
    ws = Workspace(spark, os.path.join(data_dir, "odd"))
    pairs = linking.birthday_pairs(ws.raw("player_dim"), ws.players.limit(0), ws.entities)
    plan = linking.best_name_match(pairs)._jdf.queryExecution().optimizedPlan().toString()
    assert "array_sort" not in plan[:plan.index("Join")]
    assert "array_sort" in plan
