"""Mapping tables to triples: the base graph and the enrichment graph.

Every mapping is a projection to an array of (p, o, datatype, lang) structs per
row, flattened with ``inline``; NULL objects emit nothing.  The graph is a set,
so one ``distinct`` over the union replaces per-row membership checks, and
tables with few distinct keys (leagues, seasons) are de-duplicated before they
are expanded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkgraph.functions import rdf, sqltext
from rinkgraph.functions.text import present, slug
from rinkgraph.vocab import (
    CLASSES, DEFAULT_VOCAB, FOAF_NAME, OWL_CLASS, OWL_SAME_AS, RDF_TYPE, RDFS_LABEL, SCHEMA_IMAGE,
    SCHEMA_URL, STAT_MEASURES, Vocabulary,
)


def player_node(v: Vocabulary, player_id) -> F.Column:
    return F.concat(F.lit(v.r("player_")), F.col(player_id).cast("string") if isinstance(player_id, str) else player_id.cast("string"))


def league_node(v: Vocabulary, league) -> F.Column:
    return F.concat(F.lit(v.r("league_")), slug(league))


def season_node(v: Vocabulary, league, year) -> F.Column:
    return F.concat(F.lit(v.r("season_")), slug(league), F.lit("_"), slug(year))


def stats_node(v: Vocabulary, player_id, league, year) -> F.Column:
    return F.concat(F.lit(v.r("stats_")), F.col(player_id).cast("string"), F.lit("_"), slug(league), F.lit("_"), slug(year))


def ontology_triples(spark: SparkSession, v: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """Each class typed owl:Class and labelled with its name (ten triples)."""
    classes = spark.createDataFrame([(c,) for c in CLASSES], "name string")
    node = F.concat(F.lit(v.ont), F.col("name"))
    return rdf.emit(classes, node, [rdf.iri(RDF_TYPE, F.lit(OWL_CLASS)), rdf.text(RDFS_LABEL, F.col("name"))])


def player_triples(players: DataFrame, v: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """Triples of typed player records (see ``sources.raw.player_records``), as a set.

    The records are brought together by player and the distinct values of each
    property are collected, so the triples, many times larger, need neither a
    shuffle nor a table of their own to lose their repeats.
    """
    first = F.coalesce(F.col("first_name"), F.lit("nan"))
    last = F.coalesce(F.col("last_name"), F.lit("nan"))
    named = (first != "") & (last != "")
    terms = [
        rdf.iri(RDF_TYPE, F.lit(v.o("Player"))),
        rdf.text(FOAF_NAME, F.when(named, F.concat(first, F.lit(" "), last))),
        rdf.text(v.o("firstName"), F.when(named, first)),
        rdf.text(v.o("lastName"), F.when(named, last)),
        rdf.date(v.o("birthDate"), F.col("date_of_birth")),
        rdf.text(v.o("birthPlace"), F.col("place_of_birth")),
        rdf.text(v.o("nationality"), F.col("nationality")),
        rdf.text(v.o("shoots"), F.col("shoots")),
        rdf.integer(v.o("heightCm"), F.col("height_cm")),
        rdf.integer(v.o("weightKg"), F.col("weight_kg")),
        rdf.integer(v.o("draftYear"), F.col("draft_year")),
        rdf.integer(v.o("draftRound"), F.col("draft_round")),
        rdf.integer(v.o("draftOverall"), F.col("draft_overall")),
    ]
    told = [F.collect_set(F.when(term["o"].isNotNull(), term)).alias(f"terms_{i}") for i, term in enumerate(terms)]
    people = players.repartition("player_id").groupBy("player_id").agg(*told)
    return (
        people.where("player_id is not null")
        .select(player_node(v, "player_id").alias("s"), F.inline(F.concat(*(f"terms_{i}" for i in range(len(terms))))))
        .select(*rdf.TRIPLE_COLUMNS)
    )


def league_triples(raw_stats: DataFrame, v: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """One node per league key; every distinct raw league text names it."""
    leagues = raw_stats.select(present(F.col("LEAGUE").cast("string")).alias("league")).where("league is not null").distinct()
    terms = [
        rdf.iri(RDF_TYPE, F.lit(v.o("League"))),
        rdf.text(v.o("leagueName"), F.col("league")),
        rdf.text(RDFS_LABEL, F.col("league")),
    ]
    return rdf.emit(leagues, league_node(v, F.col("league")), terms)


def season_triples(raw_stats: DataFrame, v: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """One node per (league key, season key) with year text, league edge and label."""
    seasons = (
        raw_stats.select(present(F.col("LEAGUE").cast("string")).alias("league"),
                         present(F.col("LEAGUE_YEAR").cast("string")).alias("year"))
        .where("league is not null and year is not null").distinct()
    )
    terms = [
        rdf.iri(RDF_TYPE, F.lit(v.o("Season"))),
        rdf.text(v.o("seasonYear"), F.col("year")),
        rdf.iri(v.o("inLeague"), league_node(v, F.col("league"))),
        rdf.text(RDFS_LABEL, F.concat(F.col("league"), F.lit(" "), F.col("year"))),
    ]
    return rdf.emit(seasons, season_node(v, F.col("league"), F.col("year")), terms)


def _term(make, prop: str):
    """A one-argument function mapping an array element to a (p, o, datatype, lang) term."""
    def term(x):
        return make(prop, x)
    return term


def stats_triples(seasons: DataFrame, v: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """Career-stat nodes of typed season lines (``sources.raw.season_records``), as a set.

    Lines of one player, league and season share a node: equal values
    collapse, different values all stay.  Two leagues and years whose keys join
    to the same text share a node too.  The lines are brought together by player
    as they are, which shuffles less than lists of values would and keeps the
    nodes of a player side by side, where their long names pack well.  The
    distinct values of each measure are collected per node; each node then
    expands to triples that are already distinct, so no shuffle of the much
    larger triple rows is needed.  The player's URL triples are the one piece
    keyed by player, de-duplicated on their own.
    """
    league_key, year_key = slug("league"), slug("league_year")
    measures = [(column, prop, dtype) for column, prop, dtype in STAT_MEASURES]
    columns = ["primary_pos", *(column for column, _, _ in measures)]
    lines = seasons.select("player_id", "league", "league_year", *columns).repartition("player_id").select(
        "player_id", F.concat(league_key, F.lit("_"), year_key).alias("key"), league_key.alias("league_key"), *columns)
    nodes = lines.groupBy("player_id", "key").agg(
        F.collect_set("league_key").alias("leagues"), F.collect_set("primary_pos").alias("positions"),
        *[F.collect_set(column).alias(column) for column, _, _ in measures],
    )
    node = F.concat(F.lit(v.r("stats_")), F.col("player_id").cast("string"), F.lit("_"), F.col("key"))
    fixed = F.array(
        rdf.iri(RDF_TYPE, F.lit(v.o("CareerStats"))),
        rdf.iri(v.o("inSeason"), F.concat(F.lit(v.r("season_")), F.col("key"))),
        rdf.iri(v.o("hasStats"), node),
    )
    many = [F.transform("leagues", lambda k: rdf.iri(v.o("inLeague"), F.concat(F.lit(v.r("league_")), k))),
            F.transform("positions", _term(rdf.text, v.o("position")))]
    for column, prop, dtype in measures:
        make = rdf.decimal if dtype.endswith("decimal") else rdf.integer
        many.append(F.transform(column, _term(make, v.o(prop))))
    subject = F.when(F.col("p") == v.o("hasStats"), F.col("player")).otherwise(F.col("node"))
    node_triples = (
        nodes.select(node.alias("node"), player_node(v, "player_id").alias("player"), F.inline(F.concat(fixed, *many)))
        .select(subject.alias("s"), *rdf.TRIPLE_COLUMNS[1:])
    )
    urls = rdf.emit(seasons.select("player_id", "player_url").distinct(), player_node(v, "player_id"),
                    [rdf.text(SCHEMA_URL, F.col("player_url"))])
    return node_triples.unionByName(urls)


def base_graph(spark: SparkSession, players: DataFrame, raw_stats: DataFrame, seasons: DataFrame,
               v: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """The base graph: ontology, player, league, season and stat triples, as a set.

    The pieces have disjoint (subject, predicate) spaces (ontology, player,
    league, season and stat-node subjects; the player edges of the stat piece
    use predicates the player piece never emits), so each piece is made a set
    on its own and their union needs no further de-duplication.
    """
    return (
        ontology_triples(spark, v)
        .unionByName(player_triples(players, v))
        .unionByName(league_triples(raw_stats, v).distinct())
        .unionByName(season_triples(raw_stats, v).distinct())
        .unionByName(stats_triples(seasons, v))
    )


def may_be_enrichment(v: Vocabulary = DEFAULT_VOCAB) -> F.Column:
    """Whether a triple has a predicate and a kind of subject that ``link_triples`` and ``membership_triples`` emit."""
    subjects = F.col("s").startswith(v.r("player_")) | F.col("s").startswith(v.r("wdteam_"))
    return subjects & F.col("p").isin([OWL_SAME_AS, v.o("wikidataURI"), v.o("matchConfidence"), v.o("nameMatchScore"), SCHEMA_URL,
            v.o("wikipediaEN"), SCHEMA_IMAGE, RDF_TYPE, RDFS_LABEL, v.o("playsFor"), v.o("memberFrom"),
            v.o("memberUntil")])


def link_triples(matches: DataFrame, v: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """Statements tying each matched player to its entity and external links."""
    terms = [
        rdf.iri(OWL_SAME_AS, F.col("wikidata_uri")),
        rdf.text(v.o("wikidataURI"), F.col("wikidata_uri")),
        rdf.text(v.o("matchConfidence"), F.col("confidence")),
        rdf.decimal(v.o("nameMatchScore"), F.col("name_score")),
        rdf.text(SCHEMA_URL, F.col("wikipedia_en")),
        rdf.text(v.o("wikipediaEN"), F.col("wikipedia_en")),
        rdf.text(SCHEMA_IMAGE, F.col("photo")),
    ]
    return rdf.emit(matches, player_node(v, "player_id"), terms).distinct()


def membership_triples(matches: DataFrame, v: Vocabulary = DEFAULT_VOCAB) -> DataFrame:
    """One club-stint node per element of the matched entity's ``teams``.

    Stints are sorted by (name, start, end), NULL first, and numbered from 0, so
    a return to the same club is a second node with a stable key.
    """
    stints = matches.select(
        "player_id", F.posexplode(F.sort_array(F.coalesce(F.col("teams"), F.array()))).alias("i", "t")
    )
    node = F.concat(
        F.lit(v.r("wdteam_")), F.col("player_id").cast("string"), F.lit("_"),
        F.coalesce(slug(F.col("t.name")), F.lit("")), F.lit("_"), F.col("i").cast("string"),
    )
    own = F.struct(node.alias("s"), F.array(
        rdf.iri(RDF_TYPE, F.lit(v.o("Team"))),
        rdf.text(RDFS_LABEL, F.col("t.name")),
        rdf.date(v.o("memberFrom"), F.col("t.start")),
        rdf.date(v.o("memberUntil"), F.col("t.end")),
    ).alias("terms"))
    edge = F.struct(player_node(v, "player_id").alias("s"), F.array(rdf.iri(v.o("playsFor"), node)).alias("terms"))
    return (
        stints.select(F.explode(F.array(own, edge)).alias("x"))
        .select(F.col("x.s").alias("s"), F.inline("x.terms"))
        .where(F.col("o").isNotNull())
        .select(*rdf.TRIPLE_COLUMNS)
        .distinct()
    )


def graph_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Triples of exactly one of two graphs, with change 'removed' (only in ``old``) or 'added' (only in ``new``)."""
    both = old.select(*rdf.TRIPLE_COLUMNS, F.lit(1).alias("side")).unionByName(new.select(*rdf.TRIPLE_COLUMNS, F.lit(2).alias("side")))
    return both.groupBy(*rdf.TRIPLE_COLUMNS).agg(F.bit_or("side").alias("side")).where("side < 3").select(
        *rdf.TRIPLE_COLUMNS, F.when(F.col("side") == 1, "removed").otherwise("added").alias("change"))


# Reference SQL (DuckDB, over the raw tables as views) of the graph mappings,
# with the default namespaces.  Numbers are written in the same canonical text.
_RES, _ONT = DEFAULT_VOCAB.res, DEFAULT_VOCAB.ont
_XSD = "http://www.w3.org/2001/XMLSchema#"


def _sql_decimal(x: str) -> str:
    t = f"CAST(CAST(({x}) AS DECIMAL(38,6)) AS VARCHAR)"
    return f"regexp_replace(regexp_replace({t}, '0+$', ''), '\\.$', '.0')"


def _sql_player_triples() -> str:
    named = "coalesce(first_name, 'nan') <> '' AND coalesce(last_name, 'nan') <> ''"
    node = f"'{_RES}player_' || CAST(player_id AS VARCHAR)"
    parts = [
        f"SELECT {node}, '{RDF_TYPE}', '{_ONT}Player', NULL, NULL FROM p",
        f"SELECT {node}, '{FOAF_NAME}', coalesce(first_name, 'nan') || ' ' || coalesce(last_name, 'nan'), "
        f"'{_XSD}string', NULL FROM p WHERE {named}",
        f"SELECT {node}, '{_ONT}firstName', coalesce(first_name, 'nan'), '{_XSD}string', NULL FROM p WHERE {named}",
        f"SELECT {node}, '{_ONT}lastName', coalesce(last_name, 'nan'), '{_XSD}string', NULL FROM p WHERE {named}",
        f"SELECT {node}, '{_ONT}birthDate', date_of_birth, '{_XSD}date', NULL FROM p WHERE date_of_birth IS NOT NULL",
    ]
    for column, prop in (("place_of_birth", "birthPlace"), ("nationality", "nationality"), ("shoots", "shoots")):
        parts.append(f"SELECT {node}, '{_ONT}{prop}', {column}, '{_XSD}string', NULL FROM p WHERE {column} IS NOT NULL")
    for column, prop in (("height_cm", "heightCm"), ("weight_kg", "weightKg"), ("draft_year", "draftYear"),
                         ("draft_round", "draftRound"), ("draft_overall", "draftOverall")):
        parts.append(f"SELECT {node}, '{_ONT}{prop}', CAST({column} AS VARCHAR), '{_XSD}integer', NULL FROM p "
                     f"WHERE {column} IS NOT NULL")
    body = " UNION ALL ".join(parts)
    return f"WITH p AS (SELECT * FROM {sqltext.player_rows()}) SELECT DISTINCT * FROM ({body}) AS t(s, p, o, datatype, lang)"


def _sql_league_triples() -> str:
    node = f"'{_RES}league_' || {sqltext.slug('L')}"
    keys = f"(SELECT DISTINCT {sqltext.present('LEAGUE')} AS L FROM player_stats) WHERE L IS NOT NULL"
    return (
        f"SELECT DISTINCT * FROM ("
        f"SELECT {node}, '{RDF_TYPE}', '{_ONT}League', NULL, NULL FROM {keys} UNION ALL "
        f"SELECT {node}, '{_ONT}leagueName', L, '{_XSD}string', NULL FROM {keys} UNION ALL "
        f"SELECT {node}, '{RDFS_LABEL}', L, '{_XSD}string', NULL FROM {keys}) AS t(s, p, o, datatype, lang)"
    )


def _sql_season_triples() -> str:
    node = f"'{_RES}season_' || {sqltext.slug('L')} || '_' || {sqltext.slug('Y')}"
    keys = (f"(SELECT DISTINCT {sqltext.present('LEAGUE')} AS L, {sqltext.present('LEAGUE_YEAR')} AS Y "
            f"FROM player_stats) WHERE L IS NOT NULL AND Y IS NOT NULL")
    return (
        f"SELECT DISTINCT * FROM ("
        f"SELECT {node}, '{RDF_TYPE}', '{_ONT}Season', NULL, NULL FROM {keys} UNION ALL "
        f"SELECT {node}, '{_ONT}seasonYear', Y, '{_XSD}string', NULL FROM {keys} UNION ALL "
        f"SELECT {node}, '{_ONT}inLeague', '{_RES}league_' || {sqltext.slug('L')}, NULL, NULL FROM {keys} UNION ALL "
        f"SELECT {node}, '{RDFS_LABEL}', L || ' ' || Y, '{_XSD}string', NULL FROM {keys}"
        f") AS t(s, p, o, datatype, lang)"
    )


def _sql_stats_triples() -> str:
    lk, yk = sqltext.slug("league"), sqltext.slug("league_year")
    node = f"'{_RES}stats_' || CAST(player_id AS VARCHAR) || '_' || {lk} || '_' || {yk}"
    player = f"'{_RES}player_' || CAST(player_id AS VARCHAR)"
    parts = [
        f"SELECT {node}, '{RDF_TYPE}', '{_ONT}CareerStats', NULL, NULL FROM s",
        f"SELECT {player}, '{_ONT}hasStats', {node}, NULL, NULL FROM s",
        f"SELECT {node}, '{_ONT}inLeague', '{_RES}league_' || {lk}, NULL, NULL FROM s",
        f"SELECT {node}, '{_ONT}inSeason', '{_RES}season_' || {lk} || '_' || {yk}, NULL, NULL FROM s",
        f"SELECT {node}, '{_ONT}position', primary_pos, '{_XSD}string', NULL FROM s WHERE primary_pos IS NOT NULL",
        f"SELECT {player}, '{SCHEMA_URL}', player_url, '{_XSD}string', NULL FROM s WHERE player_url IS NOT NULL",
    ]
    for column, prop, dtype in STAT_MEASURES:
        value = _sql_decimal(column) if dtype.endswith("decimal") else f"CAST({column} AS VARCHAR)"
        parts.append(f"SELECT {node}, '{_ONT}{prop}', {value}, '{dtype}', NULL FROM s WHERE {column} IS NOT NULL")
    body = " UNION ALL ".join(parts)
    return f"WITH s AS (SELECT * FROM {sqltext.season_rows()}) SELECT DISTINCT * FROM ({body}) AS t(s, p, o, datatype, lang)"


PLAYER_TRIPLES_SQL = _sql_player_triples()
LEAGUE_TRIPLES_SQL = _sql_league_triples()
SEASON_TRIPLES_SQL = _sql_season_triples()
STATS_TRIPLES_SQL = _sql_stats_triples()


def _sql_link_triples() -> str:
    from rinkgraph.operators.linking import ID_MATCH_SQL

    node = f"'{_RES}player_' || CAST(player_id AS VARCHAR)"
    parts = [
        f"SELECT {node}, '{OWL_SAME_AS}', wikidata_uri, NULL, NULL FROM m",
        f"SELECT {node}, '{_ONT}wikidataURI', wikidata_uri, '{_XSD}string', NULL FROM m",
        f"SELECT {node}, '{_ONT}matchConfidence', 'HIGH', '{_XSD}string', NULL FROM m",
        f"SELECT {node}, '{_ONT}nameMatchScore', '100.0', '{_XSD}decimal', NULL FROM m",
        f"SELECT {node}, '{SCHEMA_URL}', wikipedia_en, '{_XSD}string', NULL FROM m WHERE wikipedia_en IS NOT NULL",
        f"SELECT {node}, '{_ONT}wikipediaEN', wikipedia_en, '{_XSD}string', NULL FROM m WHERE wikipedia_en IS NOT NULL",
        f"SELECT {node}, '{SCHEMA_IMAGE}', photo, '{_XSD}string', NULL FROM m WHERE photo IS NOT NULL",
    ]
    body = " UNION ALL ".join(parts)
    return (f"WITH m AS (SELECT * FROM ({ID_MATCH_SQL}) WHERE wikidata_uri IS NOT NULL) "
            f"SELECT DISTINCT * FROM ({body}) AS t(s, p, o, datatype, lang)")


def sql_stints() -> str:
    """SQL of the club stints of id-matched players: (player_id, i, name, start, finish), numbered from 0."""
    from rinkgraph.operators.linking import ID_MATCH_SQL

    teams = ("from_json(e.teams, '[{\"name\": \"VARCHAR\", \"start\": \"VARCHAR\", \"end\": \"VARCHAR\"}]')")
    return f"""
      SELECT m.player_id, t.i - 1 AS i, t.x.name AS name, t.x.start AS start, t.x."end" AS finish
      FROM (SELECT * FROM ({ID_MATCH_SQL}) WHERE wikidata_uri IS NOT NULL) m
      JOIN entity_cache e USING (wikidata_uri),
      LATERAL (SELECT x, row_number() OVER (ORDER BY x.name NULLS FIRST, x.start NULLS FIRST, x."end" NULLS FIRST) AS i
               FROM (SELECT {{'name': nullif(y.name, ''), 'start': nullif(y.start, ''), 'end': nullif(y."end", '')}} AS x
                     FROM (SELECT unnest({teams}) AS y))) t"""


def _sql_membership_triples() -> str:
    node = f"'{_RES}wdteam_' || CAST(player_id AS VARCHAR) || '_' || coalesce({sqltext.slug('name')}, '') || '_' || CAST(i AS VARCHAR)"
    parts = [
        f"SELECT {node}, '{RDF_TYPE}', '{_ONT}Team', NULL, NULL FROM stints",
        f"SELECT {node}, '{RDFS_LABEL}', name, '{_XSD}string', NULL FROM stints WHERE name IS NOT NULL",
        f"SELECT '{_RES}player_' || CAST(player_id AS VARCHAR), '{_ONT}playsFor', {node}, NULL, NULL FROM stints",
        f"SELECT {node}, '{_ONT}memberFrom', start, '{_XSD}date', NULL FROM stints WHERE start IS NOT NULL",
        f"SELECT {node}, '{_ONT}memberUntil', finish, '{_XSD}date', NULL FROM stints WHERE finish IS NOT NULL",
    ]
    body = " UNION ALL ".join(parts)
    return f"WITH stints AS ({sql_stints()}) SELECT DISTINCT * FROM ({body}) AS t(s, p, o, datatype, lang)"


LINK_TRIPLES_SQL = _sql_link_triples()
MEMBERSHIP_TRIPLES_SQL = _sql_membership_triples()


def _sql_base_graph_counts() -> str:
    ontology = " UNION ALL ".join(
        f"SELECT '{_ONT}{c}', '{RDF_TYPE}', '{OWL_CLASS}', NULL, NULL UNION ALL "
        f"SELECT '{_ONT}{c}', '{RDFS_LABEL}', '{c}', '{_XSD}string', NULL" for c in CLASSES)
    graph = " UNION ".join(f"({q})" for q in (ontology, PLAYER_TRIPLES_SQL, LEAGUE_TRIPLES_SQL, SEASON_TRIPLES_SQL,
                                              STATS_TRIPLES_SQL))
    league, year = sqltext.present("LEAGUE"), sqltext.present("LEAGUE_YEAR")
    return f"""
SELECT (SELECT count(*) FROM ({graph})) AS triples,
       (SELECT count(*) FROM {sqltext.player_rows()}) AS players,
       (SELECT count(DISTINCT {league}) FROM player_stats) AS leagues,
       (SELECT count(*) FROM (SELECT DISTINCT {league} AS L, {year} AS Y FROM player_stats)
         WHERE L IS NOT NULL AND Y IS NOT NULL) AS seasons,
       (SELECT count(*) FROM {sqltext.season_rows()}) AS stat_rows
"""


BUILD_BASE_GRAPH_SQL = _sql_base_graph_counts()


def _sql_merged_graph() -> str:
    ontology = " UNION ALL ".join(
        f"SELECT '{_ONT}{c}' AS s, '{RDF_TYPE}' AS p, '{OWL_CLASS}' AS o, NULL AS datatype, NULL AS lang UNION ALL "
        f"SELECT '{_ONT}{c}', '{RDFS_LABEL}', '{c}', '{_XSD}string', NULL" for c in CLASSES)
    pieces = (ontology, PLAYER_TRIPLES_SQL, LEAGUE_TRIPLES_SQL, SEASON_TRIPLES_SQL, STATS_TRIPLES_SQL,
              LINK_TRIPLES_SQL, MEMBERSHIP_TRIPLES_SQL)
    return " UNION ".join(f"(SELECT s, p, o, datatype, lang FROM ({q}))" for q in pieces)


MERGED_GRAPH_SQL = _sql_merged_graph()

GRAPH_SUMMARY_SQL = f"""
WITH g AS ({MERGED_GRAPH_SQL}),
typed AS (SELECT DISTINCT s FROM g WHERE p = '{RDF_TYPE}')
SELECT p, count(*) AS triples, count(DISTINCT s) AS subjects, count(DISTINCT (o, datatype, lang)) AS objects,
       count(DISTINCT CASE WHEN s IN (SELECT s FROM typed) THEN s END) AS typed_subjects
FROM g GROUP BY p
"""

EXPORT_GRAPH_TURTLE_SQL = f"SELECT count(*) AS triples_written FROM ({MERGED_GRAPH_SQL})"
