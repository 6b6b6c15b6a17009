import random
from fractions import Fraction

import pytest
from texts import sentence, table

from rinkgraph.llm.components import components
from rinkgraph.llm.ngram_join import drop_near_duplicates, near_duplicates


def ngrams(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, least):
    sets = [ngrams(t, size) for _, t in rows]
    label = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if both and both >= least * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return sorted((i, len(s), c) for (i, _), s, c in zip(rows, sets, label, strict=True))


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("size", "least"), [(4, Fraction(85, 100)), (5, Fraction(4, 5))])
def test_components_match_brute_force(spark, size, least):
    rng = random.Random(size)
    base, other, shared = sentence(rng, 120), sentence(rng, 90), sentence(rng, 40)
    rows = [(i + 10, edited(rng, base, rng.randrange(5))) for i in range(60)]  # a group of near copies
    rows += [(i + 100, edited(rng, other, i % 3)) for i in range(20)]
    rows += [(i + 200, f"{sentence(rng, 60)} {shared} {sentence(rng, 20)}") for i in range(40)]  # a passage that many share
    rows += [(1, None), (2, " \n"), (3, "One two"), (4, "one  TWO"), (5, "two one"), (6, "a b c d"), (7, "A b\tc d"), (8, "É b c d"), (9, "é b c d")]
    got = near_duplicates(table(spark, rows), size, least).collect()
    assert sorted(tuple(r) for r in got) == brute_force(rows, size, least)


def test_one_document_of_a_group_stays(spark):
    rng = random.Random(3)
    text = sentence(rng, 200)
    docs = table(spark, [(4, text), (2, text + " end"), (3, None), (None, None), (7, "else"), (7, "else")])
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in left.collect()) == [-1, 2, 3, 7, 7]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_other_texts_of_an_id_stay(spark):
    rng = random.Random(4)
    text, other = sentence(rng, 200), sentence(rng, 50)
    docs = table(spark, [(1, text), (2, text + " end"), (2, other), (None, text + " more"), (None, "else")])
    assert {(r.doc_id, r.text) for r in drop_near_duplicates(docs).collect()} == {(1, text), (2, other), (None, "else")}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (300, 200), (200, 300)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()))
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 300: 200}
