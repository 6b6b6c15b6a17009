"""The query catalogue: every job and question as a function of (spark, tables_dir).

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``
(``player_dim``, ``player_stats``, ``kb_triples``, ``kb_pages``,
``entity_cache``).  Functions that need a built graph, the link result or the
trained model share one ``Workspace`` per session and folder, so each stage is
computed and written once however many questions read it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkgraph.functions.text import present
from rinkgraph.operators import analytics, careers, extract, identities, linking, match_weights, name_search, predict, profiles, serving, triples, validation
from rinkgraph.plans.workspace import Workspace, workspace_for
from rinkgraph.session import new_run_dir
from rinkgraph.sources import entity_cache as ec
from rinkgraph.sources import pages as pg
from rinkgraph.sources.exports import column_profile
from rinkgraph.sources.raw import read_export, read_table
from rinkgraph.sources.reports import write_report
from rinkgraph.sources.turtle import write_turtle
from rinkgraph.streaming import jobs as streams
from rinkgraph.vocab import DEFAULT_KB

log = logging.getLogger("rinkgraph")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")


def _players(spark, tables_dir):
    return workspace_for(spark, tables_dir).players


def _seasons(spark, tables_dir):
    return workspace_for(spark, tables_dir).seasons


def _entities(spark, tables_dir):
    return ec.entity_records(_table(spark, tables_dir, "entity_cache"))


# ------------------------------------------------------------------ readers

def read_player_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _players(spark, tables_dir)


def read_season_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _seasons(spark, tables_dir)


def read_entity_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _entities(spark, tables_dir)


def parse_result_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workspace_for(spark, tables_dir).page_bindings


def page_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.page_health(_table(spark, tables_dir, "kb_pages"))


# ------------------------------------------------------------------ cleaning

def standardize_player_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linking.player_name_keys(_table(spark, tables_dir, "player_dim"))


def standardize_entity_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linking.entity_ids(_table(spark, tables_dir, "entity_cache"))


def standardize_entity_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linking.entity_dates(_table(spark, tables_dir, "kb_triples"), DEFAULT_KB.wdt("P569"))


def expand_nationalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linking.expand_nationalities(_table(spark, tables_dir, "player_dim"))


# ------------------------------------------------------------------ graph construction

def player_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triples.player_triples(_players(spark, tables_dir))


def league_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triples.league_triples(_table(spark, tables_dir, "player_stats")).distinct()


def season_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triples.season_triples(_table(spark, tables_dir, "player_stats")).distinct()


def stats_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triples.stats_triples(_seasons(spark, tables_dir))


def link_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triples.link_triples(workspace_for(spark, tables_dir).matches)


def membership_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triples.membership_triples(workspace_for(spark, tables_dir).matches)


def build_base_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, write and export the base graph; one row of counts."""
    ws = workspace_for(spark, tables_dir)
    g = ws.base_graph
    write_turtle(g, ws.attempt_path("base_graph_turtle"), distinct=False)
    raw = ws.raw("player_stats")
    keys = raw.select(present(F.col("LEAGUE").cast("string")).alias("league"),
                      present(F.col("LEAGUE_YEAR").cast("string")).alias("year")).where(F.col("league").isNotNull())
    counts = keys.agg(F.countDistinct("league").alias("leagues"),
                      F.countDistinct("league", "year").alias("seasons")).first()
    n = g.count()
    return spark.createDataFrame(
        [(n, ws.player_obs.get["rows"] - ws.player_obs.get["rejected"], counts["leagues"], counts["seasons"],
          ws.season_obs.get["rows"] - ws.season_obs.get["rejected"])],
        "triples bigint, players bigint, leagues bigint, seasons bigint, stat_rows bigint")


def graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.graph_summary(workspace_for(spark, tables_dir).merged_graph)


def export_graph_turtle(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace_for(spark, tables_dir)
    path = new_run_dir(spark, "turtle")
    n = write_turtle(ws.merged_graph, path, distinct=False)
    return spark.createDataFrame([(n,)], "triples_written bigint")


# ------------------------------------------------------------------ extraction

def _kb(spark, tables_dir):
    return _table(spark, tables_dir, "kb_triples")


def extract_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_entities(_kb(spark, tables_dir))


def extract_nationality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_nationality(_kb(spark, tables_dir))


def extract_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_media(_kb(spark, tables_dir))


def extract_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_aliases(_kb(spark, tables_dir))


def extract_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_memberships(_kb(spark, tables_dir))


def build_entity_cache_from_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace_for(spark, tables_dir)
    records = ws.entities_from_triples
    coverage = profiles.coverage_profile(records, ws.players).first()
    log.info("entity cache from statements: %s", coverage.asDict())
    return records


def build_entity_cache_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workspace_for(spark, tables_dir).entities_from_pages


def refresh_entity_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renew the cached entities from the saved result pages; later linking reads the renewed cache."""
    return workspace_for(spark, tables_dir).refreshed.entities


def coverage_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.coverage_profile(_table(spark, tables_dir, "entity_cache"), _players(spark, tables_dir))


# ------------------------------------------------------------------ linking

def shared_external_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linking.shared_external_ids(linking.entity_ids(_table(spark, tables_dir, "entity_cache")))


def link_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workspace_for(spark, tables_dir).matches.select(*linking.MATCH_COLUMNS)


def block_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace_for(spark, tables_dir)
    return linking.block_candidates(ws.raw("player_dim"), ws.matches, ws.entities)


def best_name_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workspace_for(spark, tables_dir, fuzzy=True).best_names


def country_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace_for(spark, tables_dir, fuzzy=True)
    return linking.country_agreement(ws.best_names, linking.expand_nationalities(ws.raw("player_dim")), ws.entities)


def grade_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linking.grade_matches(workspace_for(spark, tables_dir, fuzzy=True).best_names, country_agreement(spark, tables_dir))


def link_entities_fuzzy(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace_for(spark, tables_dir, fuzzy=True)
    return ws.matches.select(*linking.MATCH_COLUMNS, "pass")


def match_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace_for(spark, tables_dir)
    return linking.match_report(ws.matches, linking.player_display_names(ws.raw("player_dim")))


def match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link counts per pass and grade with the name passes on."""
    ws = workspace_for(spark, tables_dir, fuzzy=True)
    return linking.match_summary(ws.matches, ws.players)


def enrich_player_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link, write the enrichment graph, the match report and the merged graph; one row of counts."""
    ws = workspace_for(spark, tables_dir)
    report = linking.match_report(ws.matches, linking.player_display_names(ws.raw("player_dim")))
    write_report(report, ws.attempt_path("match_report_csv"), linking.REPORT_ORDER)
    ws.merged_graph  # written on first use
    return linking.match_summary(ws.matches, ws.players).select(
        "players", "by_id", "by_name", "high", "medium", "low", "unmatched")


def refresh_enrichment_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renew the entity cache, relink the players, rewrite the merged graph and return every enrichment triple that changed."""
    ws = workspace_for(spark, tables_dir)
    ws.refreshed.merged_graph  # written on first use
    return triples.graph_changes(ws.enrichment_graph, ws.refreshed.enrichment_graph)


def resolve_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player ids and entities that describe the same person, as clusters over any number of links."""
    ws = workspace_for(spark, tables_dir)
    links = identities.identity_links(ws.players, ws.raw("player_dim"), ws.entities)
    return identities.resolve_identities(links, ws.materialize)


def link_entities_learned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link by probabilities estimated from the data, write the estimated rates, and show the fixed grades beside them."""
    ws = workspace_for(spark, tables_dir)
    pairs = ws.materialize(match_weights.compared_pairs(ws.players, ws.raw("player_dim"), ws.entities), "compared_pairs")
    weights = ws.materialize(match_weights.estimate(pairs), "match_weights")
    return match_weights.link_by_weights(pairs, weights)


def link_undated_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely entities, by name alone, of players whom the comparison of birth dates leaves out."""
    ws = workspace_for(spark, tables_dir)
    return name_search.link_undated_players(ws.raw("player_dim"), ws.matches, ws.entities, ws.materialize)


def player_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one record per player with names, links, stints and career figures, for look-ups."""
    ws = workspace_for(spark, tables_dir)
    return ws.materialize(serving.player_profiles(ws.merged_graph, ws.vocab), "player_profiles")


def validate_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node of the merged graph that breaks a rule of the graph model."""
    ws = workspace_for(spark, tables_dir)
    return validation.validate_graph(ws.merged_graph, ws.vocab)


def ingest_csv_exports(spark: SparkSession, player_export: str, season_export: str) -> DataFrame:
    """Load both CSV exports into typed tables, log rejected rows, and return what each column holds."""
    ws = Workspace(spark, inputs={"player_dim": player_export, "player_stats": season_export})
    exports = {name: read_export(spark, ws.path(name)) for name in ("player_dim", "player_stats")}
    for records, counts in ((ws.players, ws.player_obs), (ws.seasons, ws.season_obs)):
        log.info("typed columns %s; %s", records.columns, counts.get)
    return column_profile(exports["player_dim"], "player_dim").union(column_profile(exports["player_stats"], "player_stats"))


# ------------------------------------------------------------------ profiles

def league_slug_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.league_slug_collisions(_table(spark, tables_dir, "player_stats"))


def conflicting_stat_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.conflicting_stat_nodes(workspace_for(spark, tables_dir).base_graph)


def orphan_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.orphan_stats(_seasons(spark, tables_dir), _players(spark, tables_dir))


def player_record_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.player_record_conflicts(_players(spark, tables_dir))


def approx_distinct_players_by_league(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.approx_distinct_players_by_league(_seasons(spark, tables_dir))


def season_coverage_by_league(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.season_coverage_by_league(_seasons(spark, tables_dir))


def career_trajectory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return careers.career_trajectory(_seasons(spark, tables_dir))


def league_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return careers.league_transitions(_seasons(spark, tables_dir))


def career_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many careers outlast each number of years, by league of debut."""
    return careers.career_survival(_seasons(spark, tables_dir))


def team_mates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked players who were at the same club at the same time, and when."""
    return careers.team_mates(workspace_for(spark, tables_dir).matches)


def stint_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return careers.stint_coverage(_seasons(spark, tables_dir), workspace_for(spark, tables_dir).matches)


def ppg_quantiles_by_league(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.ppg_quantiles_by_league(_seasons(spark, tables_dir))


# ------------------------------------------------------------------ graph questions

def _merged(spark, tables_dir):
    return workspace_for(spark, tables_dir).merged_graph


def find_players(spark: SparkSession, tables_dir: str, fragment: str = "gretzky") -> DataFrame:
    return analytics.find_players(_merged(spark, tables_dir), fragment)


def team_history(spark: SparkSession, tables_dir: str, name: str = "wayne gretzky") -> DataFrame:
    return analytics.team_history(_merged(spark, tables_dir), name)


def team_roster(spark: SparkSession, tables_dir: str, team: str = "edmonton oilers") -> DataFrame:
    return analytics.team_roster(_merged(spark, tables_dir), team)


def external_links(spark: SparkSession, tables_dir: str, name: str = "wayne gretzky") -> DataFrame:
    return analytics.external_links(_merged(spark, tables_dir), name)


def team_history_confidence(spark: SparkSession, tables_dir: str, name: str = "wayne gretzky") -> DataFrame:
    return analytics.team_history_confidence(_merged(spark, tables_dir), name)


def top_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_seasons(_merged(spark, tables_dir))


def most_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.most_teams(_merged(spark, tables_dir))


def league_average_ppg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.league_average_ppg(workspace_for(spark, tables_dir).base_graph)


def linked_top_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace_for(spark, tables_dir)
    return analytics.linked_top_seasons(ws.merged_graph, v=ws.vocab, keep=ws.materialize)


def photo_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.photo_count(_merged(spark, tables_dir))


def journeyman_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.journeyman_stats(_merged(spark, tables_dir))


def nationality_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.nationality_distribution(_merged(spark, tables_dir))


def link_completeness(spark: SparkSession, tables_dir: str,
                      fragments: tuple[str, ...] = ("gretzky", "lemieux", "orr")) -> DataFrame:
    return analytics.link_completeness(_merged(spark, tables_dir), fragments)


# ------------------------------------------------------------------ prediction

def career_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = workspace_for(spark, tables_dir)
    return predict.career_aggregates(ws.base_graph, nodes=ws.career_nodes)


def career_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workspace_for(spark, tables_dir).cohort.select(*predict.COHORT_COLUMNS)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workspace_for(spark, tables_dir).cohort.select(*predict.GROUP, "label", "split")


def score_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workspace_for(spark, tables_dir).scored.select(
        *predict.GROUP, "label", "prob_continue", "predicted", "correct")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predict.feature_importance(workspace_for(spark, tables_dir).model, spark)


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predict.classification_report(workspace_for(spark, tables_dir).scored)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predict.confusion_matrix(workspace_for(spark, tables_dir).scored)


def top_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predict.top_predictions(workspace_for(spark, tables_dir).scored)


def surprises(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predict.surprises(workspace_for(spark, tables_dir).scored)


PREDICTION_COLUMNS = ("name", "ageAtCutoff", "playedNHL", "maxPPG", "avgPPG", "numSeasons", "totalGP",
                      "prob_continue", "predicted", "label", "correct")


def predict_career_continuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole prediction job: reports printed, predictions written as CSV, test rows returned."""
    ws = workspace_for(spark, tables_dir)
    scored = ws.scored
    for title, report in (("Classification report", predict.classification_report(scored)),
                          ("Confusion matrix", predict.confusion_matrix(scored).orderBy("label", "predicted")),
                          ("Feature importance", predict.feature_importance(ws.model, spark).orderBy("rank"))):
        print(title)
        report.show(truncate=False)
    out = scored.select(*PREDICTION_COLUMNS)
    write_report(out, ws.attempt_path("predictions_csv"), [F.col("prob_continue").desc(), "name"])
    return out.orderBy(F.col("prob_continue").desc(), "name")


def forecast_active_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether today's active players continue: forecasts written as CSV, most likely first, and returned."""
    ws = workspace_for(spark, tables_dir)
    found = ws.forecasts()
    write_report(found, ws.attempt_path("forecasts_csv"), [F.col("prob_continue").desc(), "name"])
    return found


def calibrate_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct the probabilities on held-out players, and write how reliable those of the test rows are before and after."""
    ws = workspace_for(spark, tables_dir)
    write_report(predict.reliability(ws.calibrated.where("part = 'test'")), ws.attempt_path("reliability_csv"), ["probability", "bin"])
    return ws.calibrated


# ------------------------------------------------------------------ streaming

def stream_stats_to_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_graph")
    streams.stream_stats_to_graph(spark, f"{tables_dir.rstrip('/')}/player_stats.parquet", f"{run}/graph",
                                  f"{run}/checkpoint")
    return streams.read_streamed_graph(spark, f"{run}/graph")


def stream_page_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_pages")
    streams.stream_page_ingest(spark, f"{tables_dir.rstrip('/')}/kb_pages.parquet", f"{run}/out",
                               f"{run}/checkpoint")
    return streams.latest_ingested_pages(spark, f"{run}/out")


def stream_league_ppg(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_ppg")
    streams.stream_league_ppg(spark, f"{tables_dir.rstrip('/')}/player_stats.parquet", f"{run}/out",
                              f"{run}/checkpoint")
    return streams.current_league_ppg(spark, f"{run}/out")
