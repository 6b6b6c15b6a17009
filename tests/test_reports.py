"""Prediction reports and their CSV files against rows sorted and picked in plain Python."""

import csv
import os
from pathlib import Path

from rinkgraph.operators import predict

COLUMNS = ["pid", "name", "ageAtCutoff", "playedNHL", "maxPPG", "prob_continue", "predicted", "label", "correct"]
# Made-up players: ties in probability and name, right and wrong predictions, a name with a comma and quotes.
ROWS = [(str(i), name, 20.0 + i, i % 2, i / 10, prob, int(prob >= 0.5), label, int(int(prob >= 0.5) == label)) for i, (name, prob, label) in enumerate([
    ("Berg", 0.9, 1), ("Aho", 0.9, 0), ("Aho", 0.9, 0), ('Cole, "CJ"', 0.4, 1), ("Dahl", 0.7, 0), ("Ek", 0.1, 0), ("Øst", 0.95, 0)])]


def ranked(rows):
    return sorted(rows, key=lambda r: (-r[5], r[1], r[0]))


def picked(rows, names):
    return [tuple(r[COLUMNS.index(n)] for n in names) for r in rows]


def test_top_predictions(spark):
    got = predict.top_predictions(spark.createDataFrame(ROWS, COLUMNS), 4)
    assert [tuple(r) for r in got.collect()] == picked(ranked(ROWS)[:4], got.columns)


def test_surprises_are_the_most_confident_mistakes(spark):
    got = predict.surprises(spark.createDataFrame(ROWS, COLUMNS), 3)
    assert [tuple(r) for r in got.collect()] == picked([r for r in ranked(ROWS) if not r[8]][:3], got.columns)
