import random

from texts import sentence, table

from rinkgraph.llm.toxicity import learn_toxicity, score_toxicity

#: Made-up words for the test; "toxic" texts hold some of the second list.
INSULTS, MISSPELLED = ["blorgnak", "vexmurdle"], ["blorgnaks", "bloorgnak", "vexmurdles", "vexmurdl3"]


def corpus(rng, insults, size=400):
    rows, labels = [], []
    for i in range(size):
        words = sentence(rng, rng.randrange(5, 200)).split()
        if i % 4 == 0:
            for _ in range(1 + len(words) // 60):
                words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    return rows, labels


def test_unseen_misspellings_and_odd_texts(spark):
    rng = random.Random(6)
    rows, labels = corpus(rng, INSULTS)
    odd = [(None, 1), (0, 1), (5, None), (7, 9), (9999, 1)]
    model = learn_toxicity(table(spark, [*rows, (5000, None), (None, "x")]), spark.createDataFrame(labels + odd, "doc_id long, toxic int"))
    unseen, wanted = corpus(rng, MISSPELLED, 200)
    long = sentence(rng, 30000)
    extra = [(900, None), (901, ""), (902, " .,! "), (903, long), (904, long + " " + MISSPELLED[0] + " " + long), (905, long), (905, long)]
    got = score_toxicity(table(spark, unseen + extra), model)
    assert "score" in got.columns and got.count() == len(unseen) + len(extra)
    found = {r.doc_id: r for r in got.collect()}
    hits = [found[i].predicted == toxic for i, toxic in wanted]
    assert sum(hits) >= 0.95 * len(hits)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    assert found[900].score == found[901].score == found[902].score < 0.5
    assert (found[903].predicted, found[904].predicted) == (0, 1)


def test_without_labels_or_rows(spark):
    rows = table(spark, [(1, "a b c")])
    model = learn_toxicity(rows, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score for r in score_toxicity(rows, model).collect()] == [0.5]
    assert score_toxicity(rows.limit(0), model).count() == 0
