"""Career and team questions over the merged graph.

Each question is a join of triple patterns (``operators.patterns``).  Where a
question sums over every combination of multi-valued properties, the counts
are pre-aggregated per node and multiplied, which gives the same totals as the
plain join without materializing its fan-out.  Ordering ties are broken by the
remaining output columns so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkgraph.functions import sqltext
from rinkgraph.operators import linking, triples
from rinkgraph.operators.patterns import edges, named_players, numbers, subjects_of_type, values, with_text
from rinkgraph.vocab import DEFAULT_VOCAB, OWL_SAME_AS, RDFS_LABEL, SCHEMA_IMAGE, Vocabulary


def _players(g, v):
    return named_players(g, v.o("Player"))


def find_players(g: DataFrame, fragment: str = "gretzky", limit: int = 20, v: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """(player, name) whose lowercased name contains the fragment; at most ``limit``."""
    hits = _players(g, v).where(F.lower("name").contains(fragment.lower())).distinct()
    return hits.orderBy("player", "name").limit(limit)


def _stints(g, v, typed: bool):
    teams = edges(g, v.o("playsFor"), "player", "team")
    if typed:
        teams = teams.join(subjects_of_type(g, v.o("Team"), "team"), "team", "left_semi")
    labels = values(g, RDFS_LABEL, "team", "teamLabel")
    dates_from = values(g, v.o("memberFrom"), "team", "from")
    dates_until = values(g, v.o("memberUntil"), "team", "until")
    return teams.join(labels, "team").join(dates_from, "team", "left").join(dates_until, "team", "left")


def team_history(g: DataFrame, name: str = "wayne gretzky", v: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """Club stints of players with this exact (lowercased) name, undated first."""
    who = _players(g, v).where(F.lower("name") == name)
    rows = who.join(_stints(g, v, typed=True), "player").select(
        "player", "name", "team", "teamLabel", "from", "until").distinct()
    return rows.select("name", "teamLabel", "from", "until").orderBy(
        F.col("from").asc_nulls_first(), "teamLabel", F.col("until").asc_nulls_first())


def team_roster(g: DataFrame, team: str = "edmonton oilers", limit: int = 200, v: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """Distinct names of players with a stint at a club of this (lowercased) label."""
    clubs = values(g, RDFS_LABEL, "team", "label").where(F.lower("label") == team).select("team").distinct()
    players = edges(g, v.o("playsFor"), "player", "team").join(clubs, "team", "left_semi").select("player").distinct()
    return _players(g, v).join(players, "player", "left_semi").select("name").distinct().orderBy("name").limit(limit)


def external_links(g: DataFrame, name: str = "wayne gretzky", v: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """Entity and encyclopedia links of players with this exact name; unlinked ones too."""
    who = _players(g, v).where(F.lower("name") == name)
    rows = (
        who.join(edges(g, OWL_SAME_AS, "player", "wikidata"), "player", "left")
        .join(values(g, v.o("wikipediaEN"), "player", "wiki"), "player", "left")
        .select("player", "name", "wikidata", "wiki").distinct()
    )
    return rows.select("name", "wikidata", "wiki").orderBy("name", "wikidata", "wiki")


def team_history_confidence(g: DataFrame, name: str = "wayne gretzky", v: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """A linked player's club stints with the confidence of the player's link."""
    who = _players(g, v).where(F.lower("name") == name).join(
        values(g, v.o("matchConfidence"), "player", "confidence"), "player")
    rows = who.join(_stints(g, v, typed=False), "player").select(
        "player", "name", "confidence", "team", "teamLabel", "from", "until").distinct()
    return rows.select("name", "confidence", "teamLabel", "from", "until").orderBy(
        F.col("from").asc_nulls_first(), "name", "confidence", "teamLabel", F.col("until").asc_nulls_first())


def _league_stats(g, v, league):
    """(stats) nodes in leagues named exactly ``league``."""
    leagues = with_text(g, v.o("leagueName"), league, "league").distinct()
    return edges(g, v.o("inLeague"), "stats", "league").join(leagues, "league", "left_semi").select("stats")


def top_seasons(g: DataFrame, league: str = "NHL", limit: int = 20, v: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """Best points per game per (season label, player name) in one league."""
    stats = _league_stats(g, v, league)
    best = numbers(g, v.o("pointsPerGame"), "stats", "ppg").join(stats, "stats", "left_semi") \
        .groupBy("stats").agg(F.max("ppg").alias("ppg"))
    rows = (
        best.join(edges(g, v.o("inSeason"), "stats", "season"), "stats")
        .join(values(g, RDFS_LABEL, "season", "seasonLabel"), "season")
        .join(edges(g, v.o("hasStats"), "player", "stats"), "stats")
        .join(_players(g, v), "player")
    )
    out = rows.groupBy("seasonLabel", "name").agg(F.max("ppg").cast("double").alias("maxPPG"))
    return out.orderBy(F.col("maxPPG").desc(), "seasonLabel", "name").limit(limit)


def most_teams(g: DataFrame, limit: int = 20, v: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """Names ranked by distinct stint nodes; a return to a club counts again."""
    rows = _players(g, v).join(edges(g, v.o("playsFor"), "player", "team"), "player")
    out = rows.groupBy("name").agg(F.countDistinct("team").alias("teamCount"))
    return out.orderBy(F.col("teamCount").desc(), "name").limit(limit)


def rounded_mean_of_micros(micro: F.Column, n: F.Column) -> F.Column:
    """Mean of ``n`` values whose sum in millionths is ``micro``, rounded half up to three decimals.

    Integer arithmetic on the exact sum: floor((micro / n) / 1000 + 0.5) / 1000
    equals floor((micro + 500 n) / (1000 n)) / 1000.
    """
    return (F.floor((micro + F.lit(500) * n) / (F.lit(1000) * n)) / F.lit(1000.0)).cast("double")


def league_average_ppg(g: DataFrame, low: float = 0, high: float = 4, limit: int | None = 30,
                       v: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """Leagues by mean points per game over distinct (stat node, value), within (low, high).

    The mean is rounded half up to three decimals with exact integer arithmetic
    on millionths, so no binary rounding can move a value across a half.
    """
    ppg = numbers(g, v.o("pointsPerGame"), "stats", "ppg").where(
        (F.col("ppg") > F.lit(low)) & (F.col("ppg") < F.lit(high)))
    has = edges(g, v.o("hasStats"), "owner", "stats").select("stats").distinct()
    per_league = (
        ppg.join(has, "stats", "left_semi")
        .join(edges(g, v.o("inLeague"), "stats", "league"), "stats")
        .select("league", "stats", "ppg").distinct()
        .groupBy("league").agg(
            F.sum((F.col("ppg") * 1000000).cast("decimal(38,0)")).alias("micro"),
            F.count(F.lit(1)).alias("n"))
    )
    out = (
        per_league.join(values(g, v.o("leagueName"), "league", "leagueName"), "league")
        .select("leagueName", rounded_mean_of_micros(F.col("micro"), F.col("n")).alias("avgPPG"))
    )
    out = out.orderBy(F.col("avgPPG").desc(), "leagueName")
    return out.limit(limit) if limit is not None else out


def linked_top_seasons(g: DataFrame, league: str = "NHL", min_ppg: float = 1.5, limit: int = 20,
                       v: Vocabulary = DEFAULT_VOCAB, keep: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """Best single seasons in one league of players with an encyclopedia link.

    High averages are few beside all stat nodes.  ``keep`` writes a table under
    a name and reads it back: with it Spark knows how few they are before it
    looks up their seasons and players, and need not shuffle those of all nodes.
    """
    stats = _league_stats(g, v, league)
    ppg = numbers(g, v.o("pointsPerGame"), "stats", "ppg").where(F.col("ppg") > F.lit(min_ppg)).join(
        stats, "stats", "left_semi")
    keep = keep or (lambda table, name: table)
    owned = keep(keep(ppg, "high_averages").join(edges(g, v.o("hasStats"), "player", "stats"), "stats"), "high_averages_of_players")
    rows = (
        owned.join(edges(g, v.o("inSeason"), "stats", "season"), "stats")
        .join(values(g, RDFS_LABEL, "season", "seasonLabel"), "season")
        .join(values(g, v.o("wikipediaEN"), "player", "wiki"), "player")
        .join(_players(g, v), "player")
    )
    out = rows.select("name", "wiki", "seasonLabel", F.col("ppg").cast("double").alias("ppg"))
    return out.orderBy(F.col("ppg").desc(), "name", "wiki", "seasonLabel").limit(limit)


def photo_count(g: DataFrame, v: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """One row: distinct (player, image) pairs of typed players."""
    images = values(g, SCHEMA_IMAGE, "player", "image").join(
        subjects_of_type(g, v.o("Player"), "player"), "player", "left_semi")
    return images.select("player", "image").distinct().agg(F.count(F.lit(1)).alias("mitFoto"))


def journeyman_stats(g: DataFrame, limit: int = 20, v: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """Names by stints, with games summed over every stint x value combination.

    A solution is (player, name, stint, stat node, ppg value, games value), so
    a games value counts once per stint and per ppg value of its node.  Per
    node the sum is n_ppg * sum(games); per player it is multiplied by the
    number of stints.
    """
    ppg = numbers(g, v.o("pointsPerGame"), "stats", "ppg").groupBy("stats").agg(
        F.count(F.lit(1)).alias("n_ppg"), F.max("ppg").alias("best"))
    gp = numbers(g, v.o("gamesPlayed"), "stats", "gp", "bigint").groupBy("stats").agg(F.sum("gp").alias("sum_gp"))
    per_player = (
        ppg.join(gp, "stats").join(edges(g, v.o("hasStats"), "player", "stats"), "stats")
        .groupBy("player").agg(F.sum(F.col("n_ppg") * F.col("sum_gp")).alias("games"), F.max("best").alias("best"))
    )
    stints = edges(g, v.o("playsFor"), "player", "team")
    n_stints = stints.groupBy("player").agg(F.count(F.lit(1)).alias("n_teams"))
    qualified = per_player.join(n_stints, "player")
    named = _players(g, v).join(qualified, "player")
    teams = named.select("player", "name").join(stints, "player").groupBy("name").agg(
        F.countDistinct("team").alias("wdTeams"))
    totals = named.groupBy("name").agg(
        F.sum(F.col("n_teams") * F.col("games")).cast("bigint").alias("totalGames"),
        F.max("best").cast("double").alias("bestPPG"))
    out = teams.join(totals, "name").select("name", "wdTeams", "totalGames", "bestPPG")
    return out.orderBy(F.col("wdTeams").desc(), "name").limit(limit)


def nationality_distribution(g: DataFrame, limit: int = 20, v: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """Count of (player, nationality, entity) solutions per exact nationality text."""
    links = edges(g, OWL_SAME_AS, "player", "e").groupBy("player").agg(F.count(F.lit(1)).alias("n_links"))
    nat = values(g, v.o("nationality"), "player", "nationality").join(
        subjects_of_type(g, v.o("Player"), "player"), "player", "left_semi")
    out = nat.join(links, "player").groupBy("nationality").agg(F.sum("n_links").cast("bigint").alias("count"))
    return out.orderBy(F.col("count").desc(), "nationality").limit(limit)


def link_completeness(g: DataFrame, fragments=("gretzky", "lemieux", "orr"), v: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """Which links linked players matching any name fragment have."""
    hit = F.lit(False)
    for frag in fragments:
        hit = hit | F.lower("name").contains(frag.lower())
    rows = (
        _players(g, v).where(hit)
        .join(edges(g, OWL_SAME_AS, "player", "wikidata"), "player")
        .join(values(g, v.o("wikipediaEN"), "player", "wiki"), "player", "left")
        .join(values(g, SCHEMA_IMAGE, "player", "photo"), "player", "left")
        .select("player", "name", "wikidata", "wiki", "photo").distinct()
    )
    return rows.select("name", "wikidata", "wiki", "photo").orderBy("name", "wikidata", "wiki", "photo")


# Reference SQL (DuckDB, over the raw tables as views): each question answered
# straight from the player, season and entity tables, without the graph.
_L, _Y = sqltext.present("LEAGUE"), sqltext.present("LEAGUE_YEAR")
_RAW_KEYS = f"(SELECT {_L} AS L, {_Y} AS Y FROM player_stats)"
_NAMES = f"""names AS (
  SELECT DISTINCT player_id, coalesce(first_name, 'nan') || ' ' || coalesce(last_name, 'nan') AS name
  FROM {sqltext.player_rows()} WHERE coalesce(first_name, 'nan') <> '' AND coalesce(last_name, 'nan') <> '')"""
_STINTS = f"stints AS (SELECT player_id, teams_count FROM ({linking.ID_MATCH_SQL}) WHERE teams_count > 0)"
_NODE_PPG = f"""node_ppg AS (
  SELECT DISTINCT player_id, {sqltext.slug('league')} AS lk, {sqltext.slug('league_year')} AS yk, ppg
  FROM {sqltext.season_rows()} WHERE ppg IS NOT NULL)"""

LEAGUE_AVERAGE_PPG_SQL = f"""
WITH {_NODE_PPG},
sums AS (SELECT lk, CAST(sum(ppg) * 1000000 AS HUGEINT) AS micro, count(*) AS n FROM node_ppg
         WHERE ppg > 0 AND ppg < 4 GROUP BY lk),
names AS (SELECT DISTINCT L AS leagueName, {sqltext.slug('L')} AS lk FROM {_RAW_KEYS} WHERE L IS NOT NULL)
SELECT leagueName, CAST((micro + 500 * n) // (1000 * n) AS DOUBLE) / 1000.0 AS avgPPG
FROM sums JOIN names USING (lk) ORDER BY avgPPG DESC, leagueName LIMIT 30
"""

TOP_SEASONS_SQL = f"""
WITH {_NODE_PPG}, {_NAMES},
labels AS (SELECT DISTINCT {sqltext.slug('L')} AS lk, {sqltext.slug('Y')} AS yk, L || ' ' || Y AS seasonLabel
           FROM {_RAW_KEYS} WHERE L IS NOT NULL AND Y IS NOT NULL),
league AS (SELECT DISTINCT {sqltext.slug('L')} AS lk FROM {_RAW_KEYS} WHERE L = 'NHL')
SELECT seasonLabel, name, CAST(max(ppg) AS DOUBLE) AS maxPPG
FROM node_ppg JOIN league USING (lk) JOIN labels USING (lk, yk) JOIN names USING (player_id)
GROUP BY seasonLabel, name ORDER BY maxPPG DESC, seasonLabel, name LIMIT 20
"""

MOST_TEAMS_SQL = f"""
WITH {_NAMES}, {_STINTS}
SELECT name, CAST(sum(teams_count) AS BIGINT) AS teamCount FROM stints JOIN names USING (player_id)
GROUP BY name ORDER BY teamCount DESC, name LIMIT 20
"""

PHOTO_COUNT_SQL = f"SELECT count(*) AS mitFoto FROM ({linking.ID_MATCH_SQL}) WHERE photo IS NOT NULL"

NATIONALITY_DISTRIBUTION_SQL = f"""
WITH nat AS (SELECT DISTINCT player_id, nationality FROM {sqltext.player_rows()} WHERE nationality IS NOT NULL),
linked AS (SELECT player_id FROM ({linking.ID_MATCH_SQL}) WHERE wikidata_uri IS NOT NULL)
SELECT nationality, count(*) AS count FROM nat JOIN linked USING (player_id)
GROUP BY nationality ORDER BY count DESC, nationality LIMIT 20
"""

JOURNEYMAN_STATS_SQL = f"""
WITH {_NODE_PPG}, {_NAMES}, {_STINTS},
node_gp AS (SELECT DISTINCT player_id, {sqltext.slug('league')} AS lk, {sqltext.slug('league_year')} AS yk, gp
            FROM {sqltext.season_rows()} WHERE gp IS NOT NULL),
pn AS (SELECT player_id, lk, yk, count(*) AS n_ppg, max(ppg) AS best FROM node_ppg GROUP BY ALL),
gn AS (SELECT player_id, lk, yk, sum(gp) AS sum_gp FROM node_gp GROUP BY ALL),
per_player AS (SELECT player_id, sum(n_ppg * sum_gp) AS games, max(best) AS best
               FROM pn JOIN gn USING (player_id, lk, yk) GROUP BY player_id)
SELECT name, CAST(sum(teams_count) AS BIGINT) AS wdTeams, CAST(sum(teams_count * games) AS BIGINT) AS totalGames,
       CAST(max(best) AS DOUBLE) AS bestPPG
FROM per_player JOIN stints USING (player_id) JOIN names USING (player_id)
GROUP BY name ORDER BY wdTeams DESC, name LIMIT 20
"""

_LINKS = f"""links AS (SELECT player_id, wikidata_uri, wikipedia_en, photo FROM ({linking.ID_MATCH_SQL})
                    WHERE wikidata_uri IS NOT NULL)"""


def _quoted(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def team_history_sql(name: str = "wayne gretzky") -> str:
    """Reference SQL of ``team_history`` (rows only; the order is checked separately)."""
    return f"""
WITH {_NAMES}, stints AS ({triples.sql_stints()})
SELECT name, label AS teamLabel, start AS "from", finish AS until
FROM (SELECT DISTINCT player_id, names.name, i, stints.name AS label, start, finish
      FROM names JOIN stints USING (player_id) WHERE lower(names.name) = {_quoted(name)} AND stints.name IS NOT NULL)
"""


def team_history_confidence_sql(name: str = "wayne gretzky") -> str:
    return f"""
WITH {_NAMES}, {_LINKS}, stints AS ({triples.sql_stints()})
SELECT name, 'HIGH' AS confidence, label AS teamLabel, start AS "from", finish AS until
FROM (SELECT DISTINCT player_id, names.name, i, stints.name AS label, start, finish
      FROM names JOIN links USING (player_id) JOIN stints USING (player_id)
      WHERE lower(names.name) = {_quoted(name)} AND stints.name IS NOT NULL)
"""


def team_roster_sql(team: str = "edmonton oilers", limit: int = 200) -> str:
    return f"""
WITH {_NAMES}, stints AS ({triples.sql_stints()})
SELECT DISTINCT names.name AS name FROM names JOIN stints USING (player_id) WHERE lower(stints.name) = {_quoted(team)}
ORDER BY name LIMIT {limit}
"""


def external_links_sql(name: str = "wayne gretzky") -> str:
    return f"""
WITH {_NAMES}, {_LINKS}
SELECT name, wikidata_uri AS wikidata, wikipedia_en AS wiki
FROM (SELECT DISTINCT player_id, name, wikidata_uri, wikipedia_en
      FROM names LEFT JOIN links USING (player_id) WHERE lower(name) = {_quoted(name)})
"""


def link_completeness_sql(fragments=("gretzky", "lemieux", "orr")) -> str:
    hit = " OR ".join(f"contains(lower(name), {_quoted(f.lower())})" for f in fragments)
    return f"""
WITH {_NAMES}, {_LINKS}
SELECT name, wikidata_uri AS wikidata, wikipedia_en AS wiki, photo
FROM (SELECT DISTINCT player_id, name, wikidata_uri, wikipedia_en, photo FROM names JOIN links USING (player_id)
      WHERE {hit})
"""


def linked_top_seasons_sql(league: str = "NHL", min_ppg: float = 1.5, limit: int = 20) -> str:
    return f"""
WITH {_NODE_PPG}, {_NAMES}, {_LINKS},
labels AS (SELECT DISTINCT {sqltext.slug('L')} AS lk, {sqltext.slug('Y')} AS yk, L || ' ' || Y AS seasonLabel
           FROM {_RAW_KEYS} WHERE L IS NOT NULL AND Y IS NOT NULL),
league AS (SELECT DISTINCT {sqltext.slug('L')} AS lk FROM {_RAW_KEYS} WHERE L = {_quoted(league)})
SELECT name, wikipedia_en AS wiki, seasonLabel, CAST(ppg AS DOUBLE) AS ppg
FROM node_ppg JOIN league USING (lk) JOIN labels USING (lk, yk) JOIN names USING (player_id)
JOIN links USING (player_id)
WHERE ppg > {min_ppg} AND wikipedia_en IS NOT NULL
ORDER BY ppg DESC, name, wiki, seasonLabel LIMIT {limit}
"""


TEAM_HISTORY_SQL = team_history_sql()
TEAM_HISTORY_CONFIDENCE_SQL = team_history_confidence_sql()
TEAM_ROSTER_SQL = team_roster_sql()
EXTERNAL_LINKS_SQL = external_links_sql()
LINK_COMPLETENESS_SQL = link_completeness_sql()
LINKED_TOP_SEASONS_SQL = linked_top_seasons_sql()
