import math
from collections import Counter, defaultdict

import pytest
from texts import table

from rinkgraph.llm.mixing import mix_documents, mixture, source_weights


def shares(spark, *tokens):
    return spark.createDataFrame(list(zip("abcdef", tokens)), "source string, tokens long")


def test_weights_meet_the_repetition_limit(spark):
    rows = source_weights(shares(spark, 8000, 1000, 100), max_repeats=3.0).collect()
    passes = {r.source: r.passes for r in rows}
    assert passes["a"] == pytest.approx(1) and passes["c"] == pytest.approx(3, rel=1e-3)
    assert sum(r.weight for r in rows) == pytest.approx(1)
    assert all(r.passes == pytest.approx(1) for r in source_weights(shares(spark, 900, 10), max_repeats=1.0).collect())


def test_weights_meet_the_entropy(spark):
    def entropy(target):
        return -sum(r.weight * math.log(r.weight) for r in source_weights(shares(spark, 8000, 1000, 100), target).collect())
    assert entropy(0.9) == pytest.approx(0.9, abs=1e-3)
    assert entropy(99) == pytest.approx(math.log(3))
    with pytest.raises(ValueError):
        source_weights(shares(spark, 1))


def test_blocks_hold_the_mixture(spark):
    rows = [(i, "w " * 9, "en", "big") for i in range(2000)] + [(5000 + i, "w " * 9, "en", "small") for i in range(200)]
    rows += [(9000, None, "en", None), (9001, "", "en", None), (9001, "", "en", None)]
    plan = mixture(table(spark, rows), max_repeats=4.0, block_tokens=2000).collect()
    assert {r.doc_id for r in plan} == {r[0] for r in rows}  # every document is drawn
    drawn = Counter((r.doc_id, r.source) for r in plan)
    assert max(drawn.values()) <= 8
    by_block = defaultdict(Counter)
    for r in plan:
        by_block[r.block][r.source] += r.tokens
    weight = {r.source: r.weight for r in plan}
    for block in sorted(by_block)[:-1]:
        assert abs(by_block[block]["small"] - 2000 * weight["small"]) <= 20
        slots = sorted(r.slot for r in plan if r.block == block)
        assert slots == list(range(len(slots)))


def test_mixed_documents_keep_their_columns(spark):
    docs = table(spark, [(i, f"t {i}", "en", "ab"[i % 10 == 0]) for i in range(100)] + [(None, None)] * 2)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert {r.doc_id for r in mixed.collect()} == {*range(100), None}
    assert mix_documents(docs.limit(0)).count() == 0
