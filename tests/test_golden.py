"""Whole-pipeline results on the tiny hand-checked tables."""

import pytest

import golden
from rinkgraph.operators.predict import CohortTooSmallError
from rinkgraph.plans import catalogue as C


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return golden.write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_base_graph_counts(spark, tables):
    assert rows(C.build_base_graph(spark, tables)) == [(111, 3, 5, 5, 7)]


def test_player_names_keep_suffix_and_missing_text(spark, tables):
    names = {r.o for r in C.player_triples(spark, tables).where("p = 'http://xmlns.com/foaf/0.1/name'").collect()}
    assert names == {"Ada Orr", "Léo Morris (C)", "nan Kim"}


def test_link_completeness_takes_fragments(spark, tables):
    linked = {r.name for r in C.link_completeness(spark, tables, ("",)).collect()}
    assert linked
    for name in linked:
        assert name in {r.name for r in C.link_completeness(spark, tables, (name.lower(),)).collect()}
    assert C.link_completeness(spark, tables, ("no such name",)).count() == 0


def test_league_average_pools_names_sharing_a_node(spark, tables):
    assert rows(C.league_average_ppg(spark, tables)) == [
        ("NHL", 1.833), ("AHL", 0.5), ("Liga A", 0.15), ("Liga-A", 0.15)]


def test_link_by_id_repairs_the_external_id(spark, tables):
    got = rows(C.link_by_id(spark, tables).select("player_id", "confidence", "name_score", "teams_count"))
    assert got == [(1, "HIGH", 100.0, 2)]


def test_stints_and_combined_games(spark, tables):
    assert rows(C.most_teams(spark, tables)) == [("Ada Orr", 2)]
    assert rows(C.journeyman_stats(spark, tables)) == [("Ada Orr", 2, 310, 2.0)]


def test_team_history_lists_undated_stint_first(spark, tables):
    from rinkgraph.operators import analytics
    from rinkgraph.plans.workspace import workspace_for
    g = workspace_for(spark, tables).merged_graph
    assert rows(analytics.team_history(g, "ada orr")) == [
        ("Ada Orr", "North Club", None, None), ("Ada Orr", "North Club", "2011-09-01", None)]
    found = {r.name for r in analytics.find_players(g, "orr").collect()}
    assert found == {"Ada Orr", "Léo Morris (C)"}


def test_career_aggregates_count_every_value_combination(spark, tables):
    got = {r.pid: r for r in C.career_aggregates(spark, tables).collect()}
    assert (got["1"].numSeasons, got["1"].totalGP, got["1"].maxPPG) == (2, 290, 2.0)
    assert (got["2"].numSeasons, got["2"].totalGP, got["2"].maxPPG) == (2, 40, 0.2)


def test_small_cohort_is_an_error(spark, tables):
    with pytest.raises(CohortTooSmallError):
        C.career_feature_table(spark, tables).collect()


def test_missing_input_is_a_clear_error(spark, tmp_path):
    from rinkgraph.sources.raw import MissingInputError
    folder = str(tmp_path / "only_stats")
    spark.createDataFrame(golden.STATS, golden.STAT_COLUMNS).write.parquet(f"{folder}/player_stats.parquet")
    with pytest.raises(MissingInputError, match="player_dim"):
        C.build_base_graph(spark, folder)
