"""Names of undated players against every pair of names."""

import os
import random

import pytest
from test_identities import ratio

from rinkgraph.operators.name_search import link_undated_players, similar_names
from rinkgraph.plans.workspace import Workspace


@pytest.mark.parametrize("threshold", [80.0, 87.5, 95.0])
def test_all_similar_names_are_found(spark, scratch_dir, threshold):
    rng = random.Random(9)
    base = ["".join(rng.choice("abcé ") for _ in range(rng.randrange(1, 30))) for _ in range(40)] + ["", " ", "a", "aa aa aa"]
    names = {n: rng.random() < 0.5 for n in base}
    others = {}
    for name in base * 3:
        letters = list(name)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(letters) + 1)
            letters[at:at + rng.randrange(2)] = rng.choice(["", "a", "x"])
        others["".join(letters)] = rng.random() < 0.5
    got = similar_names(*(spark.createDataFrame(list(t.items()), "name string, undated boolean") for t in (names, others)), threshold,
                        Workspace(spark, work_dir=f"{scratch_dir}/run").materialize)
    wanted = {(a, b) for a in names for b in others if (names[a] or others[b]) and a.split() and b.split() and ratio(a, b) >= threshold}
    assert {(r.name, r.other) for r in got.collect() if r.name.split()} == wanted != set()


def test_odd_tables(spark, data_dir):
    ws = Workspace(spark, os.path.join(data_dir, "odd"))
    raw, entities = ws.raw("player_dim"), ws.entities
    got = link_undated_players(raw, ws.matches, entities, ws.materialize)
    rows = got.collect()
    assert rows and len(rows) == len({(r.player_id, r.wikidata_uri) for r in rows})
    assert not {r.player_id for r in rows} & {r.player_id for r in ws.matches.collect()}
    again = link_undated_players(raw.union(raw).repartition(5), ws.matches, entities, ws.materialize)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    with pytest.raises(ValueError, match="threshold"):
        link_undated_players(raw, ws.matches, entities, ws.materialize, 60.0)
