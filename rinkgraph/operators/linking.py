"""Entity linking: players to external entities.

The cascade first matches by the entity's normalized source id, which is
always graded HIGH.  The optional name pass pairs each remaining player with
the entities born the same day, scores token-sorted name similarity and grades
the best candidate with country agreement.  All passes are joins and
aggregations; a birth date shared by very many records is salted so that its
pairs spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkgraph.functions import sqltext
from rinkgraph.functions.names import display_name, fold, player_name_key
from rinkgraph.functions.similarity import may_reach, text_ratio, token_sort
from rinkgraph.functions.text import present, standard_date, standard_id, strip_ws, to_integer

# Country synonyms added after each nationality part, by folded part.
COUNTRY_SYNONYMS = {
    "usa": ["united states", "united states of america"],
    "ussr": ["soviet union"],
    "cis": ["russia", "soviet union"],
    "czech republic": ["czech republic", "czechia"],
    "czechia": ["czech republic", "czechia"],
    "slovak republic": ["slovakia"],
    "great britain": ["united kingdom"],
    "uk": ["united kingdom"],
    "belorussia": ["belarus"],
    "byelorussia": ["belarus"],
    "west germany": ["germany"],
    "east germany": ["germany"],
}
# Nationality texts that carry no country.
NO_COUNTRY = ("", "nan", "none")

# Grading: base points, name-score steps and the country bonus; grade floors.
BASE_POINTS = 40
NAME_POINTS = ((95, 40), (80, 25), (65, 10))
COUNTRY_POINTS = 20
GRADE_FLOORS = (("HIGH", 140), ("MEDIUM", 80), ("LOW", 55))
DEFAULT_THRESHOLD = 65.0

# Target number of candidate pairs per join task when a birth date is salted.
PAIRS_PER_TASK = 200_000

MATCH_COLUMNS = ("player_id", "wikidata_uri", "matched_label", "wikipedia_en", "photo", "confidence",
                 "name_score", "teams_count")


# --------------------------------------------------------------- keys

def player_name_keys(raw_players: DataFrame) -> DataFrame:
    """Distinct (player_id, name_norm) of player rows whose id converts."""
    return (
        raw_players.select(to_integer("PLAYER_ID").alias("player_id"),
                           player_name_key(F.col("FIRST_NAME"), F.col("LAST_NAME")).alias("name_norm"))
        .where("player_id is not null").distinct()
    )


def player_display_names(raw_players: DataFrame) -> DataFrame:
    """One reported name per player id: the smallest 'first last' of its rows."""
    return (
        raw_players.select(to_integer("PLAYER_ID").alias("player_id"),
                           display_name(F.col("FIRST_NAME"), F.col("LAST_NAME")).alias("our_name"))
        .where("player_id is not null")
        .groupBy("player_id").agg(F.min("our_name").alias("our_name"))
    )


def entity_ids(raw_cache: DataFrame) -> DataFrame:
    """Stored and repaired source ids of each cached entity."""
    return raw_cache.select(
        "wikidata_uri",
        F.col("ep_id").cast("string").alias("ep_id_raw"),
        standard_id(F.col("ep_id").cast("string")).alias("ep_id_norm"),
    )


def entity_dates(kb: DataFrame, birth_prop: str) -> DataFrame:
    """Distinct (item, raw, birthdate) of the knowledge base's birth-date statements."""
    return (
        kb.where(F.col("p") == birth_prop).select(F.col("s").alias("item"), F.col("o").alias("raw")).distinct()
        .withColumn("birthdate", standard_date("raw"))
    )


def shared_external_ids(ids: DataFrame) -> DataFrame:
    """Repaired ids held by two or more entities, and the entity the id match keeps."""
    return (
        ids.where("ep_id_norm is not null").groupBy("ep_id_norm")
        .agg(F.sort_array(F.collect_set("wikidata_uri")).alias("entities"), F.min("wikidata_uri").alias("winner"))
        .where(F.size("entities") >= 2)
    )


def _synonym_map():
    return F.create_map(*[x for k, vs in COUNTRY_SYNONYMS.items() for x in (F.lit(k), F.array(*[F.lit(v) for v in vs]))])


def nationality_tokens(c) -> F.Column:
    """Folded '/'-separated parts, each followed by its synonyms, first occurrences kept."""
    c = F.col(c) if isinstance(c, str) else c
    empty = c.isNull() | F.lower(strip_ws(c)).isin(*NO_COUNTRY)
    parts = F.transform(F.split(c, "/", -1), lambda x: fold(x))
    syn = _synonym_map()
    expanded = F.flatten(F.transform(parts, lambda x: F.concat(F.array(x), F.coalesce(syn[x], F.array().cast("array<string>")))))
    return F.when(empty, F.array().cast("array<string>")).otherwise(F.array_distinct(expanded))


def expand_nationalities(raw_players: DataFrame) -> DataFrame:
    """Distinct (player_id, raw nationality text) with the country tokens used for comparison."""
    return (
        raw_players.select(to_integer("PLAYER_ID").alias("player_id"),
                           F.col("NATIONALITY").cast("string").alias("nationality"))
        .where("player_id is not null").distinct()
        .withColumn("tokens", nationality_tokens("nationality"))
    )


# --------------------------------------------------------------- id pass

def stint_count(teams: str) -> F.Column:
    """Number of club stints of an entity; a missing list counts 0 (whatever the session's size-of-NULL rule)."""
    return F.when(F.col(teams).isNull(), F.lit(0)).otherwise(F.size(teams)).cast("int")


def entities_with_ids(entities: DataFrame) -> DataFrame:
    return entities.withColumn("ep_id_norm", standard_id("ep_id"))


def id_matches(players: DataFrame, entities: DataFrame) -> DataFrame:
    """Id-pass matches with the matched entity's teams (for stint triples).

    ``entities`` are typed records; a shared id goes to the smallest entity IRI,
    found by a partial aggregation per id, so a popular id never gathers all
    its entities in one task.
    """
    keyed = entities_with_ids(entities).withColumn("ep_key", F.col("ep_id_norm").try_cast("bigint"))
    winners = (
        keyed.where("ep_key is not null").groupBy("ep_key")
        .agg(F.min_by(F.struct("wikidata_uri", "label", "wikipedia_en", "photo", "teams"), F.col("wikidata_uri")).alias("e"))
    )
    ids = players.select("player_id").distinct()
    return ids.join(winners, ids["player_id"] == winners["ep_key"], "inner").select(
        "player_id",
        F.col("e.wikidata_uri").alias("wikidata_uri"),
        F.col("e.label").alias("matched_label"),
        F.col("e.wikipedia_en").alias("wikipedia_en"),
        F.col("e.photo").alias("photo"),
        F.lit("HIGH").alias("confidence"),
        F.lit(100.0).alias("name_score"),
        stint_count("e.teams").alias("teams_count"),
        F.col("e.teams").alias("teams"),
    )


def link_by_id(players: DataFrame, entities: DataFrame) -> DataFrame:
    return id_matches(players, entities).select(*MATCH_COLUMNS)


# --------------------------------------------------------------- name pass

def salted_join(left: DataFrame, right: DataFrame, key: str, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Equi-join on ``key`` where a key with many pairs is split over a grid of tasks.

    The pair count of each key comes from two small per-key counts.  A key
    with more than ``pairs_per_task`` pairs gets an a x b grid: each left row
    takes one row of the grid by hash and is copied to its b cells, each right
    row takes one column and is copied to its a cells, so every pair meets in
    exactly one cell.  The grid shape follows the side sizes (a / b close to
    n_left / n_right), which keeps the copies near sqrt(pairs) per side instead
    of copying a whole side once per task.  The result is exactly the plain
    join; keys with few pairs get a 1 x 1 grid and are not copied.

    Both sides are small beside their pairs, so the number of tasks is fixed
    and neither side is broadcast: by size alone all pairs would fall to a few
    tasks, and the copies to the memory of the driver.
    """
    lc = left.groupBy(key).agg(F.count(F.lit(1)).alias("nl"))
    rc = right.groupBy(key).agg(F.count(F.lit(1)).alias("nr"))
    cells = F.greatest(F.lit(1.0), F.ceil(F.col("nl") * F.col("nr") / F.lit(pairs_per_task)))
    a = F.least(F.col("nl"), F.greatest(F.lit(1), F.ceil(F.sqrt(cells * F.col("nl") / F.col("nr")))))
    grid = (
        lc.join(rc, key)
        .select(key, "nl", "nr", cells.alias("cells"))
        .select(key, "cells", "nr", a.cast("int").alias("a"))
        .select(key, "a", F.least(F.col("nr"), F.greatest(F.lit(1), F.ceil(F.col("cells") / F.col("a"))))
                .cast("int").alias("b"))
    )
    lsalted = (
        left.join(grid, key)
        .withColumn("_row", F.pmod(F.xxhash64(*left.columns), F.col("a")).cast("int"))
        .withColumn("_col", F.explode(F.sequence(F.lit(0), F.col("b") - 1)))
        .drop("a", "b")
    )
    rsalted = (
        right.join(grid, key)
        .withColumn("_col", F.pmod(F.xxhash64(*right.columns), F.col("b")).cast("int"))
        .withColumn("_row", F.explode(F.sequence(F.lit(0), F.col("a") - 1)))
        .drop("a", "b")
    )
    cell = [key, "_row", "_col"]
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lsalted.repartition(tasks, *cell).join(rsalted.repartition(tasks, *cell).hint("merge"), cell).drop("_row", "_col")


def birthday_pairs(raw_players: DataFrame, matched: DataFrame, entities: DataFrame) -> DataFrame:
    """Player records unmatched by id, paired with same-birthday entity names.

    Each record brings its own birth date and name key; ``matched`` holds the
    id-pass matches and ``entities`` typed entity records.  A pair that shares
    several birth dates comes once for each.  ``player_tokens`` and
    ``candidate_tokens`` are the token-sorted names, made before the pairs are,
    which are many more than the names.
    """
    open_players = (
        raw_players.select(
            to_integer("PLAYER_ID").alias("player_id"),
            standard_date(present(F.col("DATE_OF_BIRTH").cast("string"))).alias("birthdate"),
            player_name_key(F.col("FIRST_NAME"), F.col("LAST_NAME")).alias("player_name"))
        .where("player_id is not null and birthdate is not null").distinct()
        .join(matched.select("player_id"), "player_id", "left_anti")
        .withColumn("player_tokens", token_sort("player_name"))
    )
    names = (
        entities.where("birthdate is not null")
        .select("wikidata_uri", "birthdate",
                F.explode(F.concat(F.array("label"), F.coalesce("alt_labels", F.array().cast("array<string>")))).alias("name"))
        .select("wikidata_uri", "birthdate", fold("name").alias("candidate"))
        .where("candidate is not null and candidate != ''").distinct()
        .withColumn("candidate_tokens", token_sort("candidate"))
    )
    return salted_join(open_players, names, "birthdate").drop("birthdate")


def block_candidates(raw_players: DataFrame, matched: DataFrame, entities: DataFrame) -> DataFrame:
    """The distinct pairs of ``birthday_pairs``."""
    return birthday_pairs(raw_players, matched, entities).select("player_id", "player_name", "wikidata_uri", "candidate").distinct()


def best_name_match(candidates: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Each player's best token-sorted similarity, if it reaches ``threshold``.

    Pairs whose lengths or edit distance alone bound the score below the
    threshold are skipped before any scoring; ties go to the smallest entity
    IRI.  Repeated pairs change nothing.
    """
    scored = candidates.where(may_reach("player_tokens", "candidate_tokens", threshold)).withColumn(
        "name_score", text_ratio("player_tokens", "candidate_tokens"))
    return scored.groupBy("player_id").agg(
        F.min_by("wikidata_uri", F.struct((-F.col("name_score")).alias("neg"), F.col("wikidata_uri"))).alias("wikidata_uri"),
        F.max("name_score").alias("name_score"),
    ).where(F.col("name_score") >= F.lit(threshold))  # after the grouping, so that each pair is scored once


def country_agreement(best: DataFrame, nationalities: DataFrame, entities: DataFrame) -> DataFrame:
    """Whether a name-matched pair's nationalities agree by containment."""
    tokens = nationalities.groupBy("player_id").agg(F.array_distinct(F.flatten(F.collect_list("tokens"))).alias("tokens"))
    w = entities.select("wikidata_uri", fold("nationality").alias("w"))
    agrees = F.coalesce(
        F.exists(F.col("tokens"), lambda t: F.contains(F.col("w"), t) | F.contains(t, F.col("w"))), F.lit(False)
    )
    return (
        best.join(w, "wikidata_uri", "left").join(tokens, "player_id", "left")
        .select("player_id", "wikidata_uri", (F.col("w").isNotNull() & agrees).alias("agrees"))
    )


def grade_matches(best: DataFrame, agreement: DataFrame) -> DataFrame:
    """Points for name similarity and country agreement; NO_MATCH rows dropped."""
    score = F.col("name_score")
    name_pts = F.lit(0)
    for floor, pts in reversed(NAME_POINTS):
        name_pts = F.when(score >= floor, F.lit(pts)).otherwise(name_pts)
    points = (F.lit(BASE_POINTS) + name_pts + F.when(F.col("agrees"), F.lit(COUNTRY_POINTS)).otherwise(F.lit(0))).cast("int")
    grade = F.lit("NO_MATCH")
    for label, floor in reversed(GRADE_FLOORS):
        grade = F.when(F.col("points") >= floor, F.lit(label)).otherwise(grade)
    return (
        best.join(agreement.select("player_id", "agrees"), "player_id")
        .withColumn("points", points).withColumn("confidence", grade)
        .where(F.col("confidence") != "NO_MATCH")
        .select("player_id", "wikidata_uri", "name_score", "agrees", "points", "confidence")
    )


def name_matches(graded: DataFrame, entities: DataFrame) -> DataFrame:
    """Graded name-pass rows in the match layout, entity fields looked up by IRI."""
    e = entities.select("wikidata_uri", F.col("label").alias("matched_label"), "wikipedia_en", "photo", "teams")
    return graded.join(e, "wikidata_uri").select(
        "player_id", "wikidata_uri", "matched_label", "wikipedia_en", "photo", "confidence", "name_score",
        stint_count("teams").alias("teams_count"), "teams")


def link_entities(players: DataFrame, raw_players: DataFrame, entities: DataFrame, best: DataFrame | None = None) -> DataFrame:
    """The cascade: id matches, then graded name matches for the rest, if ``best`` is given.

    ``players`` are typed player records and ``raw_players`` the raw table
    they come from (name keys and nationality tokens are built from raw
    cells).  ``best`` is the result of `best_name_match`; it is read twice, so
    pass a written table.  At most one row per player; the ``pass`` column tells
    which pass matched.  Includes the matched entity's ``teams`` for stint triples.
    """
    by_id = id_matches(players, entities).withColumn("pass", F.lit("id"))
    if best is None:
        return by_id
    agreement = country_agreement(best, expand_nationalities(raw_players), entities)
    by_name = name_matches(grade_matches(best, agreement), entities).withColumn("pass", F.lit("name"))
    return by_id.unionByName(by_name)


# --------------------------------------------------------------- reports

def match_report(matches: DataFrame, display_names: DataFrame) -> DataFrame:
    """Each linked player with our name, the matched label, grade, links and photo flag."""
    return matches.join(display_names, "player_id", "left").select(
        "player_id", "our_name", "matched_label", "name_score", "confidence", "wikidata_uri", "wikipedia_en",
        "teams_count", F.col("photo").isNotNull().alias("has_photo"))


REPORT_ORDER = ["confidence", "player_id"]


def match_summary(matches: DataFrame, players: DataFrame) -> DataFrame:
    """One row of linking counts: by pass, by grade (zeros included) and unmatched."""
    ids = players.select("player_id").distinct()
    m = matches.select("player_id", "confidence", F.col("pass").alias("via"))
    return ids.join(m, "player_id", "left").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("via") == "id").alias("by_id"),
        F.count_if(F.col("via") == "name").alias("by_name"),
        F.count_if(F.col("confidence") == "HIGH").alias("high"),
        F.count_if(F.col("confidence") == "MEDIUM").alias("medium"),
        F.count_if(F.col("confidence") == "LOW").alias("low"),
        F.count_if(F.col("via").isNull()).alias("unmatched"),
    )


# Reference SQL (DuckDB, over the raw tables as views) of the linking steps.
_EP_NORM = sqltext.standard_id("CAST(ep_id AS VARCHAR)")

STANDARDIZE_ENTITY_IDS_SQL = f"SELECT wikidata_uri, ep_id AS ep_id_raw, {_EP_NORM} AS ep_id_norm FROM entity_cache"

STANDARDIZE_ENTITY_DATES_SQL = f"""
SELECT item, raw, {sqltext.standard_date('raw')} AS birthdate
FROM (SELECT DISTINCT s AS item, o AS raw FROM kb_triples WHERE p = 'http://kb.example.org/prop/direct/P569')
"""

SHARED_EXTERNAL_IDS_SQL = f"""
SELECT ep_id_norm, list_sort(list(DISTINCT wikidata_uri)) AS entities, min(wikidata_uri) AS winner
FROM (SELECT wikidata_uri, {_EP_NORM} AS ep_id_norm FROM entity_cache) WHERE ep_id_norm IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT wikidata_uri) >= 2
"""

# One row per player id that converts, with its id-matched entity (NULL columns when unmatched).
ID_MATCH_SQL = f"""
SELECT p.player_id, e.wikidata_uri, nullif(e.label, '') AS matched_label, nullif(e.wikipedia_en, '') AS wikipedia_en,
       nullif(e.photo, '') AS photo, coalesce(json_array_length(e.teams), 0) AS teams_count
FROM (SELECT DISTINCT player_id FROM {sqltext.player_rows()}) p
LEFT JOIN (SELECT CAST(ep_id_norm AS BIGINT) AS k, min(wikidata_uri) AS uri
           FROM (SELECT wikidata_uri, {_EP_NORM} AS ep_id_norm FROM entity_cache)
           WHERE TRY_CAST(ep_id_norm AS BIGINT) IS NOT NULL GROUP BY 1) w ON w.k = p.player_id
LEFT JOIN entity_cache e ON e.wikidata_uri = w.uri
"""

LINK_BY_ID_SQL = f"""
SELECT player_id, wikidata_uri, matched_label, wikipedia_en, photo, 'HIGH' AS confidence, 100.0 AS name_score,
       CAST(teams_count AS INTEGER) AS teams_count
FROM ({ID_MATCH_SQL}) WHERE wikidata_uri IS NOT NULL
"""

_OUR_NAME = sqltext.strip(
    f"coalesce({sqltext.present('FIRST_NAME')}, 'nan') || ' ' || coalesce({sqltext.present('LAST_NAME')}, 'nan')")

MATCH_REPORT_SQL = f"""
WITH names AS (SELECT player_id, min(our_name) AS our_name
               FROM (SELECT {sqltext.to_integer('PLAYER_ID')} AS player_id, {_OUR_NAME} AS our_name FROM player_dim)
               WHERE player_id IS NOT NULL GROUP BY player_id)
SELECT player_id, our_name, matched_label, 100.0 AS name_score, 'HIGH' AS confidence, wikidata_uri, wikipedia_en,
       CAST(teams_count AS INTEGER) AS teams_count, photo IS NOT NULL AS has_photo
FROM ({ID_MATCH_SQL}) JOIN names USING (player_id) WHERE wikidata_uri IS NOT NULL
"""

ENRICH_PLAYER_GRAPH_SQL = f"""
SELECT count(*) AS players, count(wikidata_uri) AS by_id, CAST(0 AS BIGINT) AS by_name, count(wikidata_uri) AS high,
       CAST(0 AS BIGINT) AS medium, CAST(0 AS BIGINT) AS low, count(*) - count(wikidata_uri) AS unmatched
FROM ({ID_MATCH_SQL})
"""

STANDARDIZE_PLAYER_NAMES_SQL = f"""
SELECT DISTINCT player_id, name_norm FROM (
  SELECT {sqltext.to_integer('PLAYER_ID')} AS player_id, {sqltext.name_key('FIRST_NAME', 'LAST_NAME')} AS name_norm
  FROM player_dim) WHERE player_id IS NOT NULL
"""

BLOCK_CANDIDATES_SQL = f"""
WITH matched AS (SELECT player_id FROM ({ID_MATCH_SQL}) WHERE wikidata_uri IS NOT NULL),
players AS (
  SELECT DISTINCT * FROM (
    SELECT {sqltext.to_integer('PLAYER_ID')} AS player_id,
           {sqltext.standard_date(sqltext.present('DATE_OF_BIRTH'))} AS birthdate,
           {sqltext.name_key('FIRST_NAME', 'LAST_NAME')} AS player_name
    FROM player_dim)
  WHERE player_id IS NOT NULL AND birthdate IS NOT NULL AND player_id NOT IN (SELECT player_id FROM matched)),
names AS (
  SELECT DISTINCT wikidata_uri, birthdate, {sqltext.fold('name')} AS candidate
  FROM (SELECT wikidata_uri, nullif(birthdate, '') AS birthdate,
               unnest(list_concat([nullif(label, '')], coalesce(from_json(alt_labels, '["VARCHAR"]'), []))) AS name
        FROM entity_cache)
  WHERE birthdate IS NOT NULL)
SELECT DISTINCT player_id, player_name, wikidata_uri, candidate
FROM players JOIN names USING (birthdate) WHERE candidate IS NOT NULL AND candidate <> ''
"""


def _sql_nationality_tokens(x: str) -> str:
    synonyms = " ".join(
        f"WHEN '{k}' THEN [{', '.join(repr(v) for v in vs)}]" for k, vs in COUNTRY_SYNONYMS.items())
    parts = f"list_transform(string_split({x}, '/'), lambda t: {sqltext.fold('t')})"
    expanded = f"flatten(list_transform({parts}, lambda t: list_concat([t], CASE t {synonyms} ELSE [] END)))"
    first_seen = f"list_filter({expanded}, lambda t, i: NOT list_contains(({expanded})[1:i - 1], t))"
    empty = f"({x}) IS NULL OR lower({sqltext.strip(x)}) IN ('', 'nan', 'none')"
    return f"CASE WHEN {empty} THEN CAST([] AS VARCHAR[]) ELSE {first_seen} END"


EXPAND_NATIONALITIES_SQL = f"""
SELECT player_id, nationality, {_sql_nationality_tokens('nationality')} AS tokens FROM (
  SELECT DISTINCT {sqltext.to_integer('PLAYER_ID')} AS player_id, NATIONALITY AS nationality FROM player_dim)
WHERE player_id IS NOT NULL
"""


def _sql_token_sort(x: str) -> str:
    ws = sqltext.WS_CLASS
    parts = f"list_filter(regexp_split_to_array({sqltext.strip(x)}, '{ws}+'), lambda t: t <> '')"
    return f"array_to_string(list_sort({parts}), ' ')"


def _sql_lcs(a: str, b: str) -> str:
    """Longest common subsequence length, one dynamic-programming row per character of ``a``."""
    return f"""list_reduce(string_split({a}, ''),
       lambda prev, ch: list_transform(range(1, length({b}) + 2), lambda k:
           CASE WHEN k = 1 THEN 0 ELSE list_max(list_transform(range(2, k + 1), lambda j:
               greatest(prev[j], prev[j - 1] + CASE WHEN substr({b}, j - 1, 1) = ch THEN 1 ELSE 0 END))) END),
       list_transform(range(0, length({b}) + 1), lambda x: 0))[length({b}) + 1]"""


def best_name_match_sql(threshold: float = DEFAULT_THRESHOLD) -> str:
    return f"""
WITH c AS ({BLOCK_CANDIDATES_SQL}),
s AS (SELECT player_id, wikidata_uri, {_sql_token_sort('player_name')} AS a, {_sql_token_sort('candidate')} AS b FROM c),
scored AS (SELECT player_id, wikidata_uri,
                  CASE WHEN length(a) + length(b) > 0
                       THEN 200.0 * coalesce({_sql_lcs('a', 'b')}, 0) / (length(a) + length(b)) ELSE 0.0 END AS score
           FROM s)
SELECT player_id, arg_min(wikidata_uri, (-score, wikidata_uri)) AS wikidata_uri, max(score) AS name_score
FROM scored WHERE score >= {threshold} GROUP BY player_id
"""


BEST_NAME_MATCH_SQL = best_name_match_sql()

COUNTRY_AGREEMENT_SQL = f"""
WITH best AS ({BEST_NAME_MATCH_SQL}),
tok AS (SELECT player_id, flatten(list(tokens)) AS t FROM ({EXPAND_NATIONALITIES_SQL}) GROUP BY player_id),
w AS (SELECT wikidata_uri, {sqltext.fold("nullif(nationality, '')")} AS w FROM entity_cache)
SELECT best.player_id, best.wikidata_uri,
       coalesce(w.w IS NOT NULL AND len(list_filter(t, lambda x: contains(w.w, x) OR contains(x, w.w))) > 0, false)
         AS agrees
FROM best LEFT JOIN w USING (wikidata_uri) LEFT JOIN tok USING (player_id)
"""

GRADE_MATCHES_SQL = f"""
WITH best AS ({BEST_NAME_MATCH_SQL}), agree AS ({COUNTRY_AGREEMENT_SQL}),
pts AS (SELECT best.player_id, best.wikidata_uri, name_score, agrees,
               CAST(40 + CASE WHEN name_score >= 95 THEN 40 WHEN name_score >= 80 THEN 25
                              WHEN name_score >= 65 THEN 10 ELSE 0 END
                       + CASE WHEN agrees THEN 20 ELSE 0 END AS INTEGER) AS points
        FROM best JOIN agree USING (player_id))
SELECT player_id, wikidata_uri, name_score, agrees, points,
       CASE WHEN points >= 140 THEN 'HIGH' WHEN points >= 80 THEN 'MEDIUM' WHEN points >= 55 THEN 'LOW' END
         AS confidence
FROM pts WHERE points >= 55
"""

LINK_ENTITIES_FUZZY_SQL = f"""
SELECT *, 'id' AS pass FROM ({LINK_BY_ID_SQL})
UNION ALL
SELECT g.player_id, g.wikidata_uri, nullif(e.label, '') AS matched_label, nullif(e.wikipedia_en, '') AS wikipedia_en,
       nullif(e.photo, '') AS photo, g.confidence, g.name_score,
       CAST(coalesce(json_array_length(e.teams), 0) AS INTEGER) AS teams_count, 'name' AS pass
FROM ({GRADE_MATCHES_SQL}) g JOIN entity_cache e USING (wikidata_uri)
"""
