"""The entity cache: one record per external entity, saved as Parquet.

A cache written by other tools stores lists as JSON text and marks a missing
value with empty text; ``entity_records`` decodes both into typed columns.
Saved caches are versioned: each save writes a new snapshot folder and then
appends one row to a small manifest, so a reader sees either the old or the
new snapshot, never a half-written one, and nothing is overwritten in place.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEAM = T.StructType([T.StructField(n, T.StringType(), True) for n in ("name", "start", "end")])
TEAMS = T.ArrayType(TEAM)
ALIASES = T.ArrayType(T.StringType())
TEXT_COLUMNS = ("wikidata_uri", "label", "label_norm", "birthdate", "ep_id", "nationality", "photo", "wikipedia_en")
ENTITY_COLUMNS = TEXT_COLUMNS + ("alt_labels", "teams")
ENTITY_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in TEXT_COLUMNS]
    + [T.StructField("alt_labels", ALIASES, True), T.StructField("teams", TEAMS, True)]
)


def _blank_to_null(c):
    return F.when(c != "", c)


def entity_records(cache: DataFrame) -> DataFrame:
    """Typed entity records: lists decoded, empty text as NULL, order kept."""
    types = dict(cache.dtypes)
    aliases = F.col("alt_labels")
    if types.get("alt_labels") == "string":
        aliases = F.from_json(aliases, ALIASES)
    teams = F.col("teams")
    if types.get("teams") == "string":
        teams = F.from_json(teams, TEAMS)
    teams = F.transform(teams, lambda t: F.struct(
        _blank_to_null(t["name"]).alias("name"), _blank_to_null(t["start"]).alias("start"),
        _blank_to_null(t["end"]).alias("end")))
    return cache.select(
        *[_blank_to_null(F.col(c).cast("string")).alias(c) for c in TEXT_COLUMNS],
        aliases.alias("alt_labels"),
        teams.alias("teams"),
    )


def read_entity_cache(spark: SparkSession, path: str) -> DataFrame:
    """Read a cache file or folder written by any tool, as typed records."""
    return entity_records(spark.read.parquet(path))


class EntityCacheStore:
    """A versioned entity cache under one root folder.

    ``root/snapshots/<version>`` holds the records; ``root/manifest`` lists the
    committed versions.  ``save`` writes the snapshot first and commits it by
    appending its manifest row, which is the atomic step.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/manifest")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def current_path(self) -> str | None:
        manifest = self._manifest()
        if manifest is None:
            return None
        row = manifest.orderBy(F.col("version").desc()).select("path").first()
        return None if row is None else row["path"]

    def exists(self) -> bool:
        return self.current_path() is not None

    def load(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"no entity cache saved under {self.root}")
        return read_entity_cache(self.spark, path)

    def save(self, records: DataFrame) -> str:
        version = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
        path = f"{self.root}/snapshots/{version}"
        records.select(*ENTITY_COLUMNS).write.parquet(path)
        row = self.spark.createDataFrame([(version, path)], "version string, path string")
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/manifest")
        return path


def upsert_records(old: DataFrame, new: DataFrame) -> DataFrame:
    """One record per item of either snapshot; an item in ``new`` takes all of its new values.

    Items only in ``old`` keep their values, with ``label_norm`` recomputed
    from the label by the current normalizer.  Item IRIs compare exactly.
    """
    from rinkgraph.functions.names import fold

    kept = old.join(new.select("wikidata_uri"), "wikidata_uri", "left_anti").withColumn(
        "label_norm", F.when(fold("label") != "", fold("label")))
    return new.select(*ENTITY_COLUMNS).unionByName(kept.select(*ENTITY_COLUMNS))


def refresh(store: EntityCacheStore, old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` into ``old`` and commit the result as the store's current snapshot."""
    store.save(upsert_records(old, new))
    return store.load()


def _sql_list(column: str, element: str) -> str:
    return f"CASE WHEN json_valid({column}) THEN from_json({column}, '[{element}]') END"


# Reference SQL (DuckDB, over entity_cache as a view) of the typed reader.
READ_ENTITY_CACHE_SQL = f"""
SELECT {", ".join(f"nullif({c}, '') AS {c}" for c in TEXT_COLUMNS)},
       {_sql_list("alt_labels", '"VARCHAR"')} AS alt_labels,
       list_transform({_sql_list("teams", '{"name": "VARCHAR", "start": "VARCHAR", "end": "VARCHAR"}')},
                      lambda t: {{'name': nullif(t.name, ''), 'start': nullif(t.start, ''),
                                  'end': nullif(t."end", '')}}) AS teams
FROM entity_cache
"""
