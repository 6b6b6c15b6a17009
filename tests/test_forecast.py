"""Forecasts for active players: who is scored, with which features and codes."""

import os

import pytest

from rinkgraph.operators import predict
from rinkgraph.plans.workspace import Workspace


@pytest.fixture(scope="module")
def ws(spark, data_dir):
    return Workspace(spark, os.path.join(data_dir, "sf0.01"))


def test_features_equal_those_of_the_training_table(ws):
    cutoff = predict.FORECAST_CUTOFF
    features = [c for c in predict.COHORT_COLUMNS if c not in ("nationalityEnc", "label")]
    rows = predict.career_feature_rows(ws.base_graph, cutoff)
    codes = predict.nationality_codes(ws.feature_rows)
    got = predict.active_players(rows, codes, cutoff).collect()
    table = predict.career_feature_table(ws.base_graph, cutoff, check=False)
    last = {tuple(r)[:4]: r.lastSeason for r in predict.career_aggregates(ws.base_graph, cutoff).select(*predict.GROUP, "lastSeason").collect()}
    wanted = {tuple(r) for r in table.select(*features).collect()
              if last.get(tuple(r)[:4], last.get((*tuple(r)[:3], None), ""))[:4] == str(cutoff - 1)}
    assert {tuple(r[c] for c in features) for r in got} == wanted != set()
    known = {r.nationality: r.nationalityEnc for r in codes.collect()}
    trained = {r.nationality: r.nationalityEnc for r in ws.cohort.select("nationality", "nationalityEnc").distinct().collect()}
    assert all(known[n] == code for n, code in trained.items())
    assert all(r.nationalityEnc == known.get(r.nationality, -1) for r in got)


def test_unseen_nationality_and_row_order(ws):
    rows = ws.feature_rows.where("lastSeason like '2012%'")
    codes = predict.nationality_codes(rows).where("nationality != 'Canada'")
    one, two = (sorted(map(tuple, predict.active_players(r, codes, 2013).collect())) for r in (rows, rows.orderBy("maxPPG").repartition(5)))
    assert one == two and -1 in {r[-1] for r in one}


def test_forecasts_are_probabilities(ws):
    got = ws.forecasts().collect()
    assert got and all(0 <= r.prob_continue <= 1 and r.predicted == (r.prob_continue > 0.5) for r in got)
    assert "label" not in got[0] and "nationalityEnc" not in got[0]


def test_top_predictions_and_surprises(ws):
    """The most likely test players, and the wrong ones with the highest probability, by plain Python."""
    scored = ws.scored.collect()
    best = sorted(scored, key=lambda r: -r.prob_continue)
    top = predict.top_predictions(ws.scored).collect()
    assert [r.prob_continue for r in top] == [r.prob_continue for r in best[:len(top)]]
    wrong = predict.surprises(ws.scored).collect()
    missed = [r.prob_continue for r in best if r.predicted != r.label]
    assert wrong and [r.prob_continue for r in wrong] == missed[:len(wrong)]


def test_calibration_is_the_closest_rising_function(ws):
    rows = ws.calibrated.collect()
    held = sorted((r for r in rows if r.part == "calibration"), key=lambda r: r.prob_continue)
    # Pool neighbours as long as a later group's mean label is not above the one before.
    pools = []
    for r in held:
        pools.append([r.label, 1, {r.prob_continue}])
        while len(pools) > 1 and (pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1] or pools[-2][2] & pools[-1][2]):
            total, n, probabilities = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + n, pools[-1][2] | probabilities]
    wanted = {p: total / n for total, n, probabilities in pools for p in probabilities}
    assert all(abs(r.calibrated - wanted[r.prob_continue]) < 1e-9 for r in held)
    test = [r for r in rows if r.part == "test"]
    assert {tuple(r[:4]) for r in test} == {tuple(r) for r in ws.cohort.where("split = 'test'").select(*predict.GROUP).collect()}
    for r in test:
        below = max((p for p in wanted if p <= r.prob_continue), default=min(wanted))
        above = min((p for p in wanted if p >= r.prob_continue), default=max(wanted))
        assert wanted[below] - 1e-9 <= r.calibrated <= wanted[above] + 1e-9
    assert sum(r.rows for r in predict.reliability(ws.calibrated.where("part = 'test'")).collect()) == 2 * len(test)


def test_every_cutoff_reads_the_same_table_of_stat_nodes(ws):
    for cutoff in (predict.DEFAULT_CUTOFF, predict.FORECAST_CUTOFF):
        shared = predict.career_feature_rows(ws.base_graph, cutoff, nodes=ws.career_nodes)
        assert "hasStats" not in shared._jdf.queryExecution().optimizedPlan().toString()
        assert set(map(tuple, shared.collect())) == set(map(tuple, predict.career_feature_rows(ws.base_graph, cutoff).collect())) != set()
