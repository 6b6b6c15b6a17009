"""Entity extraction: knowledge-base statements to one record per player item.

The knowledge base is a triples table ``s, p, o, datatype, lang``.  Each
question selects a few predicates (a pruned scan when the table is partitioned
or sorted by predicate) and joins them on the item.  Multi-valued attributes
are reduced per item *before* they meet, so no join multiplies rows, and every
reduction is an ordinary partial-then-final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkgraph.functions import sqltext
from rinkgraph.functions.names import fold
from rinkgraph.functions.text import empty_to_null, standard_date, standard_id
from rinkgraph.sources.entity_cache import ENTITY_COLUMNS, TEAMS
from rinkgraph.vocab import DEFAULT_KB, RDFS_LABEL, SCHEMA_ABOUT, SCHEMA_IS_PART_OF, SCHEMA_NAME, SKOS_ALT_LABEL, \
    KnowledgeBaseVocabulary

ENGLISH = "en"


def _iri_objects(kb: DataFrame, p: str, s: str, o: str) -> DataFrame:
    return kb.where((F.col("p") == p) & F.col("datatype").isNull() & F.col("lang").isNull()).select(
        F.col("s").alias(s), F.col("o").alias(o))


def _objects(kb: DataFrame, p: str, s: str, o: str) -> DataFrame:
    return kb.where(F.col("p") == p).select(F.col("s").alias(s), F.col("o").alias(o))


def _english(kb: DataFrame, p: str, s: str, o: str) -> DataFrame:
    return kb.where((F.col("p") == p) & (F.col("lang") == ENGLISH)).select(F.col("s").alias(s), F.col("o").alias(o))


def player_items(kb: DataFrame, v: KnowledgeBaseVocabulary = DEFAULT_KB) -> DataFrame:
    """Distinct items that are humans playing the sport (two semi-joined patterns)."""
    human = kb.where((F.col("p") == v.wdt("P31")) & (F.col("o") == v.wd(v.human))
                     & F.col("datatype").isNull() & F.col("lang").isNull()).select(F.col("s").alias("item"))
    sport = kb.where((F.col("p") == v.wdt("P641")) & (F.col("o") == v.wd(v.sport))
                     & F.col("datatype").isNull() & F.col("lang").isNull()).select(F.col("s").alias("item"))
    return human.distinct().join(sport, "item", "left_semi")


def extract_entities(kb: DataFrame, v: KnowledgeBaseVocabulary = DEFAULT_KB) -> DataFrame:
    """Distinct (item, English label, birth date or NULL, source id or NULL)."""
    items = player_items(kb, v)
    labels = _english(kb, RDFS_LABEL, "item", "label").distinct().join(items, "item", "left_semi")
    births = _objects(kb, v.wdt("P569"), "item", "birth_date").distinct()
    ids = _objects(kb, v.wdt("P2481"), "item", "ep_id").distinct()
    return (
        labels.join(births, "item", "left").join(ids, "item", "left")
        .select("item", "label", "birth_date", "ep_id").distinct()
    )


def _labels_in_use(kb: DataFrame, rows: DataFrame, node: str) -> DataFrame:
    """English labels of the nodes that ``rows`` name.

    There are few of them however many rows share one, so Spark can broadcast
    the labels and a popular node gathers no rows in one task.
    """
    return _english(kb, RDFS_LABEL, node, "name").join(rows.select(node).distinct(), node, "left_semi")


def extract_nationality(kb: DataFrame, v: KnowledgeBaseVocabulary = DEFAULT_KB) -> DataFrame:
    """Smallest non-empty English label over each item's citizenship countries."""
    items = player_items(kb, v)
    countries = _iri_objects(kb, v.wdt("P27"), "item", "country").join(items, "item", "left_semi").distinct()
    names = _labels_in_use(kb, countries, "country").where(F.col("name") != "").groupBy("country").agg(
        F.min("name").alias("name"))
    return countries.join(names, "country").groupBy("item").agg(F.min("name").alias("nationality"))


def extract_media(kb: DataFrame, v: KnowledgeBaseVocabulary = DEFAULT_KB) -> DataFrame:
    """English encyclopedia address and photo of each item that has either."""
    items = player_items(kb, v)
    pages = (
        _iri_objects(kb, SCHEMA_ABOUT, "page", "item")
        .join(_iri_objects(kb, SCHEMA_IS_PART_OF, "page", "site").where(F.col("site") == v.site), "page", "left_semi")
        .join(items, "item", "left_semi")
    )
    titles = _objects(kb, SCHEMA_NAME, "page", "title").where(F.col("title") != "")
    wiki = pages.join(titles, "page").groupBy("item").agg(F.min("title").alias("title")).select(
        "item", F.concat(F.lit(v.site + "wiki/"), F.replace("title", F.lit(" "), F.lit("_"))).alias("wikipedia_en"))
    photos = _objects(kb, v.wdt("P18"), "item", "photo").join(items, "item", "left_semi").groupBy("item").agg(
        F.min("photo").alias("photo"))
    return wiki.join(photos, "item", "full").select("item", "wikipedia_en", "photo")


def extract_aliases(kb: DataFrame, v: KnowledgeBaseVocabulary = DEFAULT_KB) -> DataFrame:
    """Sorted distinct non-empty English alternative names per item."""
    items = player_items(kb, v)
    return (
        _english(kb, SKOS_ALT_LABEL, "item", "alias").where(F.col("alias") != "").join(items, "item", "left_semi")
        .groupBy("item").agg(F.sort_array(F.collect_set("alias")).alias("aliases"))
    )


def extract_memberships(kb: DataFrame, v: KnowledgeBaseVocabulary = DEFAULT_KB) -> DataFrame:
    """Club memberships per item: (English club label, start, end), sorted, NULL first.

    Dates come from the qualifiers of the membership statements whose value is
    the club; a club without such a statement still gives an undated record.
    """
    items = player_items(kb, v)
    clubs = _iri_objects(kb, v.wdt("P54"), "item", "club").join(items, "item", "left_semi").distinct()
    labels = _labels_in_use(kb, clubs, "club").distinct()
    statements = (
        _iri_objects(kb, v.p("P54"), "item", "st").join(items, "item", "left_semi")
        .join(_iri_objects(kb, v.ps("P54"), "st", "club"), "st")
        .distinct()
    )
    starts = _objects(kb, v.pq("P580"), "st", "start").select("st", F.substring("start", 1, 10).alias("start"))
    ends = _objects(kb, v.pq("P582"), "st", "end").select("st", F.substring("end", 1, 10).alias("end"))
    dated = statements.join(starts, "st", "left").join(ends, "st", "left")
    records = (
        clubs.join(dated, ["item", "club"], "left")
        .join(labels, "club")
        .select("item", F.struct("name", "start", "end").alias("t"))
    )
    return records.groupBy("item").agg(F.sort_array(F.collect_set("t")).cast(TEAMS).alias("teams"))


def consolidate_entities(entities: DataFrame, nationality: DataFrame, media: DataFrame, aliases: DataFrame,
                         memberships: DataFrame) -> DataFrame:
    """One record per extracted item, in the entity cache layout.

    ``entities`` has one row per (item, label, birth_date, ep_id) combination;
    label, birth date and id reduce to their smallest usable value.
    """
    base = entities.groupBy("item").agg(
        F.min(empty_to_null("label")).alias("label"),
        F.min(standard_date("birth_date")).alias("birthdate"),
        F.min(standard_id("ep_id")).alias("ep_id"),
    )
    out = (
        base.join(nationality, "item", "left")
        .join(media, "item", "left")
        .join(aliases, "item", "left")
        .join(memberships, "item", "left")
    )
    return out.select(
        F.col("item").alias("wikidata_uri"),
        "label",
        empty_to_null(fold("label")).alias("label_norm"),
        "birthdate",
        "ep_id",
        empty_to_null("nationality").alias("nationality"),
        empty_to_null("photo").alias("photo"),
        empty_to_null("wikipedia_en").alias("wikipedia_en"),
        F.coalesce("aliases", F.array().cast("array<string>")).alias("alt_labels"),
        F.coalesce(_blank_team_fields("teams"), F.array().cast(TEAMS)).alias("teams"),
    ).select(*ENTITY_COLUMNS)


def _blank_team_fields(teams: str) -> F.Column:
    """Empty names and dates become NULL; records that then coincide merge."""
    cleaned = F.transform(F.col(teams), lambda t: F.struct(
        empty_to_null(t["name"]).alias("name"), empty_to_null(t["start"]).alias("start"),
        empty_to_null(t["end"]).alias("end")))
    return F.sort_array(F.array_distinct(cleaned))


def entity_records_from_triples(kb: DataFrame, v: KnowledgeBaseVocabulary = DEFAULT_KB) -> DataFrame:
    """The entity cache records built from knowledge-base statements."""
    kb = kb.select("s", "p", "o", "datatype", "lang")
    return consolidate_entities(
        extract_entities(kb, v), extract_nationality(kb, v), extract_media(kb, v),
        extract_aliases(kb, v), extract_memberships(kb, v),
    )


# Reference SQL (DuckDB, over kb_triples as a view) of the extraction questions.
_ITEMS = (
    "items AS (SELECT DISTINCT s AS item FROM kb_triples "
    "WHERE p = 'http://kb.example.org/prop/direct/P31' AND o = 'http://kb.example.org/entity/Q5' "
    "AND datatype IS NULL AND lang IS NULL "
    "INTERSECT SELECT s FROM kb_triples WHERE p = 'http://kb.example.org/prop/direct/P641' "
    "AND o = 'http://kb.example.org/entity/Q41466' AND datatype IS NULL AND lang IS NULL)"
)
_LABEL = "'http://www.w3.org/2000/01/rdf-schema#label'"

EXTRACT_ENTITIES_SQL = f"""
WITH {_ITEMS},
labels AS (SELECT DISTINCT s AS item, o AS label FROM kb_triples WHERE p = {_LABEL} AND lang = 'en'),
births AS (SELECT DISTINCT s AS item, o AS birth_date FROM kb_triples WHERE p = 'http://kb.example.org/prop/direct/P569'),
ids AS (SELECT DISTINCT s AS item, o AS ep_id FROM kb_triples WHERE p = 'http://kb.example.org/prop/direct/P2481')
SELECT DISTINCT item, label, birth_date, ep_id
FROM items JOIN labels USING (item) LEFT JOIN births USING (item) LEFT JOIN ids USING (item)
"""

EXTRACT_NATIONALITY_SQL = f"""
WITH {_ITEMS}
SELECT c.s AS item, min(l.o) AS nationality
FROM kb_triples c JOIN items i ON i.item = c.s
JOIN kb_triples l ON l.s = c.o AND l.p = {_LABEL} AND l.lang = 'en' AND l.o <> ''
WHERE c.p = 'http://kb.example.org/prop/direct/P27' AND c.datatype IS NULL AND c.lang IS NULL
GROUP BY c.s
"""

EXTRACT_ALIASES_SQL = f"""
WITH {_ITEMS}
SELECT s AS item, list_sort(list(DISTINCT o)) AS aliases FROM kb_triples JOIN items ON item = s
WHERE p = 'http://www.w3.org/2004/02/skos/core#altLabel' AND lang = 'en' AND o <> '' GROUP BY s
"""

EXTRACT_MEDIA_SQL = f"""
WITH {_ITEMS},
pages AS (SELECT a.s AS page, a.o AS item FROM kb_triples a
          JOIN kb_triples b ON b.s = a.s AND b.p = 'http://schema.org/isPartOf'
            AND b.o = 'https://en.encyclopedia.example.org/' AND b.datatype IS NULL AND b.lang IS NULL
          WHERE a.p = 'http://schema.org/about' AND a.datatype IS NULL AND a.lang IS NULL),
wiki AS (SELECT item, 'https://en.encyclopedia.example.org/wiki/' || replace(min(n.o), ' ', '_') AS wikipedia_en
         FROM pages JOIN items USING (item)
         JOIN kb_triples n ON n.s = pages.page AND n.p = 'http://schema.org/name' AND n.o <> '' GROUP BY item),
photo AS (SELECT s AS item, min(o) AS photo FROM kb_triples JOIN items ON item = s
          WHERE p = 'http://kb.example.org/prop/direct/P18' GROUP BY s)
SELECT item, wikipedia_en, photo FROM wiki FULL JOIN photo USING (item)
"""

EXTRACT_MEMBERSHIPS_SQL = f"""
WITH {_ITEMS},
iri AS (SELECT DISTINCT s, p, o FROM kb_triples WHERE datatype IS NULL AND lang IS NULL),
clubs AS (SELECT DISTINCT s AS item, o AS club FROM iri JOIN items ON item = s
          WHERE p = 'http://kb.example.org/prop/direct/P54'),
labels AS (SELECT DISTINCT s AS club, o AS name FROM kb_triples WHERE p = {_LABEL} AND lang = 'en'),
statements AS (SELECT DISTINCT a.s AS item, a.o AS st, b.o AS club FROM iri a JOIN iri b ON b.s = a.o
               WHERE a.p = 'http://kb.example.org/prop/P54' AND b.p = 'http://kb.example.org/prop/statement/P54'),
starts AS (SELECT s AS st, substr(o, 1, 10) AS start FROM kb_triples
           WHERE p = 'http://kb.example.org/prop/qualifier/P580'),
ends AS (SELECT s AS st, substr(o, 1, 10) AS finish FROM kb_triples
         WHERE p = 'http://kb.example.org/prop/qualifier/P582'),
dated AS (SELECT item, club, start, finish FROM statements LEFT JOIN starts USING (st) LEFT JOIN ends USING (st)),
records AS (SELECT DISTINCT clubs.item, labels.name, dated.start, dated.finish
            FROM clubs LEFT JOIN dated ON dated.item = clubs.item AND dated.club = clubs.club
            JOIN labels ON labels.club = clubs.club)
SELECT item, list({{'name': name, 'start': start, 'end': finish}}
                  ORDER BY name NULLS FIRST, start NULLS FIRST, finish NULLS FIRST) AS teams
FROM records GROUP BY item
"""

BUILD_ENTITY_CACHE_FROM_TRIPLES_SQL = f"""
WITH e AS ({EXTRACT_ENTITIES_SQL}),
n AS ({EXTRACT_NATIONALITY_SQL}),
m AS ({EXTRACT_MEDIA_SQL}),
a AS ({EXTRACT_ALIASES_SQL}),
t AS (SELECT item, list(DISTINCT {{'name': nullif(x.name, ''), 'start': nullif(x.start, ''), 'end': nullif(x."end", '')}})
             AS raw_teams
      FROM (SELECT item, unnest(teams) AS x FROM ({EXTRACT_MEMBERSHIPS_SQL})) GROUP BY item),
ts AS (SELECT item, list(y ORDER BY y.name NULLS FIRST, y.start NULLS FIRST, y."end" NULLS FIRST) AS teams
       FROM (SELECT item, unnest(raw_teams) AS y FROM t) GROUP BY item),
base AS (SELECT item, min(nullif(label, '')) AS label, min({sqltext.standard_date('birth_date')}) AS birthdate,
                min({sqltext.standard_id('ep_id')}) AS ep_id
         FROM e GROUP BY item)
SELECT base.item AS wikidata_uri, label, nullif({sqltext.fold('label')}, '') AS label_norm, birthdate, ep_id,
       nullif(n.nationality, '') AS nationality, nullif(m.photo, '') AS photo,
       nullif(m.wikipedia_en, '') AS wikipedia_en, coalesce(a.aliases, []) AS alt_labels,
       coalesce(ts.teams, []) AS teams
FROM base LEFT JOIN n USING (item) LEFT JOIN m USING (item) LEFT JOIN a USING (item) LEFT JOIN ts USING (item)
"""
