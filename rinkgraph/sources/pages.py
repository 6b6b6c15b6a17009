"""Saved result pages of the knowledge-base questions.

A page is one fetched response body (SPARQL JSON results) with its question
name, offset, fetch time and HTTP status.  Pages may be cut short, fetched
again later, or stored out of order.  ``readable_fetches`` decodes every body
with ``from_json`` on the JVM; ``latest_pages`` keeps, per (question, offset),
the newest readable fetch with one aggregation (no window, no sort), and
``page_bindings`` flattens that page to one row per (binding, variable).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkgraph.functions.names import fold
from rinkgraph.functions.text import empty_to_null, standard_date, standard_id
from rinkgraph.sources.entity_cache import ENTITY_COLUMNS, TEAMS
from rinkgraph.vocab import DEFAULT_KB, KnowledgeBaseVocabulary

# Only the 'value' of each bound term is read; type and language are ignored.
TERM = T.StructType([T.StructField("value", T.StringType(), True)])
RESULT = T.StructType([
    T.StructField("results", T.StructType([
        T.StructField("bindings", T.ArrayType(T.MapType(T.StringType(), TERM)), True),
    ]), True),
])

# Control characters other than tab, line feed and carriage return.
CONTROL = r"[\x{00}-\x{08}\x{0B}\x{0C}\x{0E}-\x{1F}]"

PAGE_KEY = ("query_name", "page_offset")


def decoded_bindings(body: F.Column) -> F.Column:
    """The bindings list of a body, or NULL when the body does not decode."""
    cleaned = F.regexp_replace(body, CONTROL, " ")
    return F.from_json(cleaned, RESULT, {"mode": "PERMISSIVE"})["results"]["bindings"]


def readable_fetches(pages: DataFrame) -> DataFrame:
    """Every fetch with ``bindings`` decoded and a ``readable`` flag."""
    bindings = decoded_bindings(F.col("body"))
    return pages.select(
        "page_id", "query_name", "page_offset", "fetched_at", "http_status",
        F.when(F.col("http_status") == 200, bindings).alias("bindings"),
    ).withColumn("readable", F.col("bindings").isNotNull())


def latest_pages(pages: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Per (question, offset) the readable fetch with the latest time (ties: largest id)."""
    fetches = readable_fetches(pages)
    if observation is not None:
        fetches = fetches.observe(observation, F.count(F.lit(1)).alias("fetches"),
                                  F.count_if(~F.col("readable")).alias("unreadable"))
    return (
        fetches.where("readable")
        .groupBy(*PAGE_KEY)
        .agg(F.max_by(F.struct("page_id", "fetched_at", "bindings"), F.struct("fetched_at", "page_id")).alias("f"))
        .select(*PAGE_KEY, "f.page_id", "f.fetched_at", "f.bindings")
    )


def page_bindings(latest: DataFrame) -> DataFrame:
    """One row per (binding, variable) of the chosen pages; unbound variables give none."""
    return (
        latest.select(*PAGE_KEY, F.posexplode("bindings").alias("binding_index", "b"))
        .select(*PAGE_KEY, "binding_index", F.explode("b").alias("variable", "term"))
        .where(F.col("term").isNotNull())
        .select(*PAGE_KEY, F.col("binding_index").cast("int"), "variable", F.col("term.value").alias("value"))
    )


def parse_result_pages(pages: DataFrame, observation: Observation | None = None) -> DataFrame:
    return page_bindings(latest_pages(pages, observation))


def page_health(pages: DataFrame) -> DataFrame:
    """Per question: fetches, readable ones, offsets, offsets lost and offsets retried."""
    per_offset = readable_fetches(pages).groupBy("query_name", "page_offset").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if("readable").alias("readable"))
    return per_offset.groupBy("query_name").agg(
        F.sum("fetches").cast("bigint").alias("fetches"),
        F.sum("readable").cast("bigint").alias("readable"),
        (F.sum("fetches") - F.sum("readable")).cast("bigint").alias("unreadable"),
        F.count(F.lit(1)).alias("offsets"),
        F.count_if(F.col("readable") == 0).alias("lost_offsets"),
        F.count_if(F.col("fetches") > 1).alias("retried_offsets"),
    )


def solutions(bindings: DataFrame, question: str, variables: tuple[str, ...]) -> DataFrame:
    """The solution rows of one question: one column per variable, NULL when unbound."""
    rows = bindings.where(F.col("query_name") == question)
    return rows.groupBy(*PAGE_KEY, "binding_index").agg(
        *[F.max(F.when(F.col("variable") == v, F.col("value"))).alias(v) for v in variables])


def entity_records_from_pages(bindings: DataFrame, kb: KnowledgeBaseVocabulary = DEFAULT_KB) -> DataFrame:
    """Entity cache records from decoded page bindings (one row per base item)."""
    base = solutions(bindings, "base", ("item", "label", "birthDate", "epid")).where(
        F.col("item").isNotNull() & (F.col("label") != ""))
    per_item = base.groupBy("item").agg(
        F.min("label").alias("label"),
        F.min(standard_date(empty_to_null("birthDate"))).alias("birthdate"),
        F.min(standard_id("epid")).alias("ep_id"),
    )
    nationality = solutions(bindings, "nationality", ("item", "nationalityLabel")).groupBy("item").agg(
        F.min(empty_to_null("nationalityLabel")).alias("nationality"))
    media = solutions(bindings, "media", ("item", "wpName", "photo")).groupBy("item").agg(
        F.min(empty_to_null("wpName")).alias("wp_name"), F.min(empty_to_null("photo")).alias("photo"))
    aliases = solutions(bindings, "aliases", ("item", "altLabel")).where(F.col("altLabel") != "").groupBy("item").agg(
        F.sort_array(F.collect_set("altLabel")).alias("alt_labels"))
    team = F.struct(
        empty_to_null("teamLabel").alias("name"),
        empty_to_null(F.substring("teamStart", 1, 10)).alias("start"),
        empty_to_null(F.substring("teamEnd", 1, 10)).alias("end"),
    )
    teams = solutions(bindings, "teams", ("item", "teamLabel", "teamStart", "teamEnd")).groupBy("item").agg(
        F.sort_array(F.collect_set(team)).alias("teams"))
    site = kb.site + "wiki/"
    return (
        per_item.join(nationality, "item", "left").join(media, "item", "left")
        .join(aliases, "item", "left").join(teams, "item", "left")
        .select(
            F.col("item").alias("wikidata_uri"),
            "label",
            empty_to_null(fold("label")).alias("label_norm"),
            "birthdate",
            "ep_id",
            "nationality",
            "photo",
            F.when(F.col("wp_name").isNotNull(),
                   F.concat(F.lit(site), F.replace("wp_name", F.lit(" "), F.lit("_")))).alias("wikipedia_en"),
            F.coalesce("alt_labels", F.array().cast("array<string>")).alias("alt_labels"),
            F.coalesce(F.col("teams").cast(TEAMS), F.array().cast(TEAMS)).alias("teams"),
        )
        .select(*ENTITY_COLUMNS)
    )


# Reference SQL (DuckDB, over kb_pages as a view) of the page decoding.
_READABLE_SQL = r"""
WITH f AS (SELECT *, regexp_replace(body, '[\x00-\x08\x0B\x0C\x0E-\x1F]', ' ', 'g') AS clean FROM kb_pages),
r AS (SELECT *, CASE WHEN http_status = 200 AND json_valid(clean)
                     THEN coalesce(json_type(clean, '$.results.bindings') = 'ARRAY', false) ELSE false END AS readable
      FROM f)"""

PARSE_RESULT_PAGES_SQL = _READABLE_SQL + r""",
latest AS (SELECT query_name, page_offset, arg_max(clean, (fetched_at, page_id)) AS body FROM r WHERE readable
           GROUP BY query_name, page_offset),
b AS (SELECT query_name, page_offset, body, unnest(range(CAST(json_array_length(body, '$.results.bindings') AS BIGINT))) AS i
      FROM latest),
e AS (SELECT query_name, page_offset, i, json_extract(body, '$.results.bindings[' || i || ']') AS elem FROM b),
k AS (SELECT query_name, page_offset, i, elem, unnest(json_keys(elem)) AS variable FROM e)
SELECT query_name, page_offset, CAST(i AS INTEGER) AS binding_index, variable,
       json_extract_string(elem, '$."' || variable || '".value') AS value
FROM k WHERE json_type(elem, '$."' || variable || '"') <> 'NULL'
"""

PAGE_HEALTH_SQL = _READABLE_SQL + """,
o AS (SELECT query_name, page_offset, count(*) AS fetches, count(*) FILTER (WHERE readable) AS readable
      FROM r GROUP BY query_name, page_offset)
SELECT query_name, CAST(sum(fetches) AS BIGINT) AS fetches, CAST(sum(readable) AS BIGINT) AS readable,
       CAST(sum(fetches) - sum(readable) AS BIGINT) AS unreadable, count(*) AS offsets,
       count(*) FILTER (WHERE readable = 0) AS lost_offsets, count(*) FILTER (WHERE fetches > 1) AS retried_offsets
FROM o GROUP BY query_name
"""

STREAM_PAGE_INGEST_SQL = _READABLE_SQL + """
SELECT query_name, page_offset, arg_max(page_id, (fetched_at, page_id)) AS page_id,
       max(fetched_at) AT TIME ZONE 'UTC' AS fetched_at,
       CAST(arg_max(json_array_length(clean, '$.results.bindings'), (fetched_at, page_id)) AS BIGINT) AS bindings
FROM r WHERE readable GROUP BY query_name, page_offset
"""


def _sql_cache_from_pages() -> str:
    from rinkgraph.functions import sqltext

    def sol(q: str, variables: tuple[str, ...]) -> str:
        cols = ", ".join(f"max(CASE WHEN variable = '{v}' THEN value END) AS \"{v}\"" for v in variables)
        return (f"(SELECT {cols} FROM bindings WHERE query_name = '{q}' "
                f"GROUP BY query_name, page_offset, binding_index)")

    site = DEFAULT_KB.site + "wiki/"
    birth = sqltext.standard_date("nullif(\"birthDate\", '')")
    return f"""
WITH bindings AS ({PARSE_RESULT_PAGES_SQL}),
base AS (SELECT item, min(label) AS label, min({birth}) AS birthdate,
                min({sqltext.standard_id('epid')}) AS ep_id
         FROM {sol('base', ('item', 'label', 'birthDate', 'epid'))} WHERE item IS NOT NULL AND label <> ''
         GROUP BY item),
nat AS (SELECT item, min(nullif("nationalityLabel", '')) AS nationality
        FROM {sol('nationality', ('item', 'nationalityLabel'))} GROUP BY item),
media AS (SELECT item, min(nullif("wpName", '')) AS wp_name, min(nullif(photo, '')) AS photo
          FROM {sol('media', ('item', 'wpName', 'photo'))} GROUP BY item),
al AS (SELECT item, list(DISTINCT "altLabel" ORDER BY "altLabel") AS alt_labels
       FROM {sol('aliases', ('item', 'altLabel'))} WHERE "altLabel" <> '' GROUP BY item),
tm AS (SELECT item, list(t ORDER BY t.name NULLS FIRST, t.start NULLS FIRST, t."end" NULLS FIRST) AS teams
       FROM (SELECT DISTINCT item, {{'name': nullif("teamLabel", ''), 'start': nullif(substr("teamStart", 1, 10), ''),
                                    'end': nullif(substr("teamEnd", 1, 10), '')}} AS t
             FROM {sol('teams', ('item', 'teamLabel', 'teamStart', 'teamEnd'))})
       GROUP BY item)
SELECT base.item AS wikidata_uri, label, nullif({sqltext.fold('label')}, '') AS label_norm, birthdate, ep_id,
       nationality, photo, CASE WHEN wp_name IS NOT NULL THEN '{site}' || replace(wp_name, ' ', '_') END AS wikipedia_en,
       coalesce(alt_labels, []) AS alt_labels, coalesce(teams, []) AS teams
FROM base LEFT JOIN nat USING (item) LEFT JOIN media USING (item) LEFT JOIN al USING (item) LEFT JOIN tm USING (item)
"""


BUILD_ENTITY_CACHE_FROM_PAGES_SQL = _sql_cache_from_pages()


def _sql_refresh() -> str:
    from rinkgraph.functions import sqltext
    from rinkgraph.sources.entity_cache import ENTITY_COLUMNS, READ_ENTITY_CACHE_SQL

    kept = ", ".join(f"nullif({sqltext.fold('label')}, '') AS label_norm" if c == "label_norm" else c
                     for c in ENTITY_COLUMNS)
    return f"""
WITH new AS ({BUILD_ENTITY_CACHE_FROM_PAGES_SQL}), old AS ({READ_ENTITY_CACHE_SQL})
SELECT * FROM new
UNION ALL
SELECT {kept} FROM old WHERE wikidata_uri NOT IN (SELECT wikidata_uri FROM new)
"""


REFRESH_ENTITY_CACHE_SQL = _sql_refresh()
