import hashlib
import random
import re
import sys

import numpy as np

from rinkgraph.llm.prefix_trie import NodeTable, conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, position string, size string, x string"


def brute(conversations):
    """The trie by plain dictionaries, from {conv_id: [(role, text)]}."""
    nodes, children = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    for prefix in nodes:
        if prefix:
            children.setdefault(prefix[:-1], []).append(prefix)
    totals = {}
    for prefix in sorted(nodes, key=len, reverse=True):
        below = [totals[c] for c in children.get(prefix, [])]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        totals[prefix] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(nodes[prefix]) - 1) * words)
    for prefix, members in nodes.items():
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(prefix))
        yield (min(members), len(prefix), min(nodes[prefix[:-1]]) if prefix else None, len(members),
               len(children.get(prefix, [])), *totals[prefix], hashlib.sha256(ends.encode()).hexdigest())


def rows_of(conversations):
    """Table rows in no order, with columns whose names the operator uses itself."""
    rows = [(conv, at, role, text, "a", "b", "c") for conv, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return rows


def check(spark, conversations, **options):
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = conversation_trie(spark.createDataFrame(rows_of(conversations), SCHEMA), ids, **options).collect()
    assert sorted(map(tuple, got), key=str) == sorted(brute(conversations), key=str)


def test_shared_beginnings_match_brute_force(spark):
    rng = random.Random(3)
    turns = [("user", "hi there"), ("assistant", "hi"), ("user", ""), ("", "user"), ("user", "one two  three\n")]
    few = {c: [rng.choice(turns) for _ in range(rng.randrange(6))] for c in range(-3, 120)}
    check(spark, few | {70000 + c: few[c % 7] for c in range(300)})


def test_long_conversations_are_cut_and_put_together(spark):
    sys.setrecursionlimit(10000)
    rng = random.Random(4)
    long = [("user", f"turn {rng.randrange(5)}") for _ in range(1700)]
    check(spark, {5: long, 3: long[:1100] + [("user", "other")], 9: long[:600], 8: long, 7: long[:1], 1: []})


def test_colliding_digests_are_drawn_anew(spark):
    check(spark, {1: [("u", "a"), ("u", "b")], 2: [("u", "a"), ("u", "c")], 3: [("u", "d")]}, bits=2)


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(1, None, None, "x"), (1, None, None, "x"), (1, 0, "user", None), (None, 1, "user", "lost"), (2, 5, None, "x")]
    got = conversation_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(brute({1: [("", "x"), ("", "x"), ("user", "")], 2: [("", "x")]}), key=str)
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_node_table_is_minimal_and_knows_its_keys():
    rng = np.random.default_rng(5)
    keys = rng.integers(0, 2**63, (2, 5000), dtype=np.uint64)
    table = NodeTable(keys[0], keys[1])
    assert sorted(table.find(keys[0], keys[1])) == list(range(5000))
    assert (table.find(keys[1], keys[0]) == -1).all()
