import random

import corpus_pipeline
from texts import SCHEMA, sentence, table


def run(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, folder)


def test_all_stages_on_odd_rows(spark, scratch_dir):
    rng = random.Random(8)
    plain = [(i, sentence(rng, 60), "en", f"s{i % 2}") for i in range(40)]
    long = sentence(rng, 20000)
    near = plain[0][1] + " more"
    odd = [(100, None), (101, ""), (102, " 12 "), (103, plain[1][1], None, None), (104, near), (None, near), (None, sentence(rng, 30), None, None),
           (105, long), (105, long), (105, sentence(rng, 30))]
    got = run(spark, table(spark, plain + odd), scratch_dir)
    assert {"doc_id", "lang", "source", "n_chars", "score", "row", "digest", "ids", "decoded"} <= set(got.columns)
    kept = got.select("doc_id", "lang", "decoded").distinct().collect()
    ids = sorted(r.doc_id for r in kept if r.doc_id is not None)
    assert ids == [*range(40), 105, 105]
    assert [r.lang for r in kept if r.doc_id is None] == ["en"]
    assert {r.decoded for r in kept} >= {p[1] for p in plain} | {long}


def test_empty_table(spark, scratch_dir):
    got = run(spark, spark.createDataFrame([], SCHEMA), scratch_dir)
    assert got.count() == 0 and "ids" in got.columns
