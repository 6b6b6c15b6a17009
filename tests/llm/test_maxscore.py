import math
import random

from pyspark.sql import functions as F

from rinkgraph.llm import maxscore


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(maxscore, "SHARD", 150)  # several shards and blocks
    monkeypatch.setattr(maxscore, "QUERIES", 30)
    rng = random.Random(6)
    rows = [(i, [rng.choice([0.0, 0.0, rng.uniform(-1, 1)]) if i % 3 else rng.gauss(0, 0.2) for _ in range(40)]) for i in range(500)]
    rows += [(500 + i, rows[5][1]) for i in range(30)]  # ties
    odd = [(900, None), (905, [None] * 40), (910, [math.nan] * 40), (915, [math.inf] * 40), (None, rows[0][1])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, score string")
    got = sorted(tuple(r) for r in maxscore.top_k(table, F.col("vec_id") % 5 == 0).collect())
    whole = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in table.where("vec_id < 900").collect()}
    want = []
    for q, a in whole.items():
        if q % 5 == 0:
            best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole.items() if i != q)[:5]
            want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == sorted(want)


def test_few_candidates(spark):
    table = spark.createDataFrame([(0, [0.5, -0.5]), (1, [1.0, 0.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in maxscore.top_k(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 128 * 256)]
    assert maxscore.top_k(table.limit(0), F.lit(True)).count() == 0
