import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from texts import table

from rinkgraph.llm import language_model as lm


def test_forward_recursion_sums_all_paths():
    rng = np.random.default_rng(1)
    model = lm.Model(np.array([0.3, 0.7]), np.array([[0.9, 0.1], [0.4, 0.6]]), rng.dirichlet(np.ones(5), 2).T)
    texts = [[0, 3, 1, 4], [2], [4, 4, 0]]

    def probability(text):
        total = 0
        for path in itertools.product(range(2), repeat=len(text)):
            p = model.start[path[0]] * model.emit[text[0], path[0]]
            for a, b, s in zip(path, path[1:], text[1:]):
                p *= model.move[a, b] * model.emit[s, b]
            total += p
        return math.log10(total)

    lengths = np.array([len(t) for t in texts])
    got = lm.log10_likelihood(model, np.concatenate(texts), np.r_[0, np.cumsum(lengths)[:-1]], lengths)
    assert got == pytest.approx([probability(t) for t in texts])


def test_expected_counts_add_up():
    rng = np.random.default_rng(2)
    model = lm.Model(np.array([0.5, 0.5]), np.array([[0.8, 0.2], [0.3, 0.7]]), rng.dirichlet(np.ones(6), 2).T)
    symbols, lengths = rng.integers(0, 6, (4, 7)), np.array([7, 1, 3, 7])
    starts, moves, emits = lm.expected_counts(model, symbols, lengths)
    assert starts.sum() == pytest.approx(4) and moves.sum() == pytest.approx(14) and emits.sum() == pytest.approx(18)
    seen = Counter(s for row, n in zip(symbols.tolist(), lengths) for s in row[:n])
    assert emits.sum(axis=1) == pytest.approx([seen[i] for i in range(6)])


def test_long_texts_start_once():
    rng = np.random.default_rng(4)
    model = lm.Model(np.array([0.9, 0.1]), np.array([[0.8, 0.2], [0.3, 0.7]]), rng.dirichlet(np.ones(6), 2).T)
    lengths = np.array([3 * lm.STRETCH + 1, 5, lm.STRETCH, 2 * lm.STRETCH - 3])
    symbols = rng.integers(0, 6, lengths.sum())
    first = np.r_[0, np.cumsum(lengths)[:-1]]
    starts, moves, emits = np.split(lm.text_counts(model, symbols, first, lengths), [2, 6])
    assert starts.sum() == pytest.approx(4) and moves.sum() == pytest.approx(lengths.sum() - 4)
    assert emits.reshape(6, 2).sum(axis=1) == pytest.approx(np.bincount(symbols, minlength=6))
    whole = np.stack([np.resize(symbols[a:a + n], lengths.max()) for a, n in zip(first, lengths)])
    exact = lm.expected_counts(model, whole, lengths)
    assert starts == pytest.approx(exact[0], abs=1e-6) and moves == pytest.approx(exact[1].ravel(), rel=0.01)


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT", 50)  # so that the rare words' path is taken too
    monkeypatch.setattr(lm, "WORDS", 30)
    monkeypatch.setattr(lm, "END", 30 + lm.CLASSES)
    monkeypatch.setattr(lm, "SYMBOLS", 31 + lm.CLASSES)
    rng = random.Random(3)
    # Two topics, which a model with states can tell apart.
    rows = [(i, " ".join(f"{'ab'[i % 2]}{int(rng.expovariate(0.05))}" for _ in range(rng.randrange(5, 60)))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, "Never SEEN"), (303, "never seen"), (None, "a1"), (5, rows[5][1])]
    docs = table(spark, rows)
    got = lm.score_texts(docs, F.col("doc_id") % 7 == 2, states=3).collect()
    assert len(got) == len(rows)
    tokens = {(i, t): [*(t or "").lower().split(), None] for i, t in rows}
    counts = Counter(w for i, t in rows if i is None or i % 7 != 2 for w in tokens[i, t])
    total = sum(counts.values())
    want = sorted((i or -1, len(tokens[i, t]), sum(w in counts for w in tokens[i, t]), total,
                   round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[i, t]), 6)) for i, t in rows)
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)  # better than single words on unseen texts
    assert lm.score_texts(docs.limit(0), F.lit(False)).count() == 0
