from collections import Counter

import pytest
from pyspark.sql import functions as F
from texts import table

from rinkgraph.llm.sharding import assign_shards, rendezvous


def test_slots_are_gapless_and_growth_only_fills_the_new_shard(spark):
    rows = assign_shards(table(spark, [(i, "é" * (i % 7)) for i in range(3000)] + [(None, None), (5, "x"), (5, "x")]), [1.0] * 4).collect()
    assert len(rows) == 3003
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert all(r.grown_shard in (r.shard, 4) for r in rows)
    assert 450 < sum(r.grown_shard == 4 for r in rows) < 750  # a fifth of the rows moves
    assert {r.size for r in rows if r.doc_id == 3} == {7}
    assert len({r.shard for r in rows if r.doc_id == 5}) == 1
    assert assign_shards(table(spark, []), [1.0]).count() == 0


def test_shares_follow_the_weights(spark):
    got = Counter(r[0] for r in spark.range(20000).select(rendezvous(F.col("id"), [1.0, 3.0, 0.0])).collect())
    assert set(got) == {0, 1} and 0.72 < got[1] / 20000 < 0.78
    with pytest.raises(ValueError):
        rendezvous(F.lit(1), [0.0])
