"""Cohort split laws, exact reports given scored rows, and a planted signal the forest must learn."""

import math
import os

import pytest
from pyspark.sql import functions as F

from rinkgraph.operators import predict
from rinkgraph.plans import catalogue
from rinkgraph.plans.workspace import workspace_for


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_split_sizes_and_order_independence(spark, tables):
    cohort = catalogue.career_feature_table(spark, tables)
    split = predict.stratified_split(cohort)
    n = cohort.count()
    test = split.where("split = 'test'")
    assert test.count() == math.ceil(0.2 * n)
    per_label = {r["label"]: (r["n"], r["t"]) for r in split.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect()}
    for n_label, t_label in per_label.values():
        assert abs(t_label - 0.2 * n_label) < 1
    shuffled = predict.stratified_split(cohort.repartition(7, "name").sortWithinPartitions(F.rand(5)))
    key = list(predict.GROUP)
    assert sorted(split.select(*key, "split").collect()) == sorted(shuffled.select(*key, "split").collect())


@pytest.mark.parametrize("counts", [{0: 1, 1: 1}, {0: 7, 1: 3}, {0: 5, 1: 0}, {0: 13, 1: 11}, {0: 1000, 1: 1}])
def test_quotas(counts):
    q = predict.test_quotas(counts, 0.2)
    assert sum(q.values()) == math.ceil(0.2 * sum(counts.values()))
    assert all(abs(q[k] - 0.2 * counts[k]) < 1 for k in counts)


def test_reports_are_exact_for_given_scores(spark):
    # Made-up scored rows: label, predicted.
    rows = [(0, 0)] * 5 + [(0, 1)] * 2 + [(1, 1)] * 3 + [(1, 0)] * 1
    scored = spark.createDataFrame(
        [(f"p{i}", f"n{i}", 0.9 if p else 0.1, p, lab, int(p == lab)) for i, (lab, p) in enumerate(rows)],
        "pid string, name string, prob_continue double, predicted int, label int, correct int")
    report = {r["row"]: r for r in predict.classification_report(scored).collect()}
    p0, r0, p1, r1 = 5 / 6, 5 / 7, 3 / 5, 3 / 4
    f0, f1 = 2 * p0 * r0 / (p0 + r0), 2 * p1 * r1 / (p1 + r1)
    assert report["0"]["precision"] == pytest.approx(p0) and report["0"]["recall"] == pytest.approx(r0)
    assert report["1"]["f1"] == pytest.approx(f1) and report["1"]["support"] == 4
    assert report["accuracy"]["f1"] == pytest.approx(8 / 11) and report["accuracy"]["support"] == 11
    assert report["macro avg"]["f1"] == pytest.approx((f0 + f1) / 2)
    assert report["weighted avg"]["precision"] == pytest.approx((p0 * 7 + p1 * 4) / 11)
    cells = {(r["label"], r["predicted"]): r["count"] for r in predict.confusion_matrix(scored).collect()}
    assert cells == {(0, 0): 5, (0, 1): 2, (1, 0): 1, (1, 1): 3}
    empty = predict.confusion_matrix(scored.where("label = 0"))
    assert {(r["label"], r["predicted"]): r["count"] for r in empty.collect()}[(1, 1)] == 0


def test_forest_learns_a_planted_rule(spark, tables):
    cohort = catalogue.career_feature_table(spark, tables).withColumn(
        "label", (F.col("ageAtCutoff") < 30).cast("int"))
    split = predict.stratified_split(cohort)
    model = predict.train_classifier(split.where("split = 'train'"), trees=20)
    scored = predict.score_players(model, split.where("split = 'test'"))
    accuracy = scored.agg(F.avg("correct")).first()[0]
    assert accuracy > 0.95
    importance = predict.feature_importance(model, spark)
    rows = importance.orderBy("rank").collect()
    assert rows[0]["feature"] == "ageAtCutoff"
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0, abs=1e-6)


def test_whole_prediction_job(spark, tables):
    out = catalogue.predict_career_continuation(spark, tables)
    ws = workspace_for(spark, tables)
    n = ws.cohort.count()
    rows = out.collect()
    assert len(rows) == math.ceil(0.2 * n)
    probs = [r["prob_continue"] for r in rows]
    assert probs == sorted(probs, reverse=True) and all(0 <= p <= 1 for p in probs)
    majority = max(sum(r["label"] for r in rows), len(rows) - sum(r["label"] for r in rows)) / len(rows)
    assert sum(r["correct"] for r in rows) / len(rows) >= majority
