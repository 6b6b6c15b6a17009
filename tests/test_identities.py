"""Duplicate resolution against plain Python."""

import os
import random
from collections import defaultdict

import pytest

from rinkgraph.operators import linking
from rinkgraph.operators.identities import connected, identity_links, resolve_identities
from rinkgraph.plans.workspace import Workspace


def groups(pairs):
    """{node: all nodes it reaches}, by walking the links."""
    near = defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in near:
        if start not in found:
            reached, todo = {start}, [start]
            while todo:
                new = near[todo.pop()] - reached
                reached |= new
                todo.extend(new)
            found |= dict.fromkeys(reached, frozenset(reached))
    return found


@pytest.fixture
def staged(spark, scratch_dir):
    return Workspace(spark, work_dir=f"{scratch_dir}/run").materialize


def test_long_chains_and_stars_become_one(spark, staged):
    rng = random.Random(2)
    pairs = [(f"c{i}", f"c{i + 1}") for i in range(700)] + [("hub", f"s{i}") for i in range(500)] + [("x", "x"), ("y", "z"), ("z", "y")]
    pairs += [(f"r{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(200)]
    got = defaultdict(set)
    for node, root in connected(spark.createDataFrame(pairs, "a string, b string"), staged).collect():
        got[root].add(node)
    assert {frozenset(nodes) for nodes in got.values()} == set(groups(pairs).values())
    assert connected(spark.createDataFrame([], "a string, b string"), staged).count() == 0


def ratio(a, b):
    """200 times the longest common subsequence of the sorted words, by the lengths."""
    a, b = (" ".join(sorted(x.split())) for x in (a, b))
    row = [0] * (len(b) + 1)
    for x in a:
        before = row
        row = [0]
        for j, y in enumerate(b):
            row.append(before[j] + 1 if x == y else max(row[j], before[j + 1]))
    return 200 * row[-1] / (len(a) + len(b)) if a or b else 0


def test_clusters_of_odd_tables_match_a_plain_search(spark, data_dir, staged):
    ws = Workspace(spark, os.path.join(data_dir, "odd"))
    links = identity_links(ws.players, ws.raw("player_dim"), ws.entities)
    ids = {str(r.player_id): r.player_id for r in ws.players.select("player_id").distinct().collect()}
    wanted = {(ids[r.ep_id_norm], r.wikidata_uri) for r in linking.entity_ids(ws.raw("entity_cache")).collect() if r.ep_id_norm in ids}
    by_id = len(wanted)
    nobody = ws.players.select("player_id").limit(0)
    wanted |= {(r.player_id, r.wikidata_uri) for r in linking.block_candidates(ws.raw("player_dim"), nobody, ws.entities).collect()
               if ratio(r.player_name, r.candidate) >= 95}
    assert {tuple(r) for r in links.collect()} == wanted and len(wanted) > by_id > 0
    reached = groups((("player", str(p)), ("entity", e)) for p, e in wanted)
    expected = {(*node, min(m for kind, m in group if kind == "entity"), sum(kind == "player" for kind, _ in group),
                 sum(kind == "entity" for kind, _ in group)) for node, group in reached.items()}
    assert sorted(map(tuple, resolve_identities(links, staged).collect())) == sorted(expected)
