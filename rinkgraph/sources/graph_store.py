"""The persisted graph: Parquet partitioned by predicate, in one or more parts.

Each triple pattern of a query selects one predicate, so partitioning by ``p``
turns a pattern into a pruned scan of one folder.  Each task keeps one file open
per predicate instead of sorting its triples, which are many times larger than
the records they come from; rows keep their order within each file, and text is
stored as its difference from the row before.  A part is added beside those
already written, so a graph grows without being copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rinkgraph.functions.rdf import TRIPLE_COLUMNS, TRIPLE_SCHEMA

# Files that a task keeps open at once; with more predicates than that Spark sorts the rest.
OPEN_FILES = 64
# Small row groups bound the memory of the open files.
ROW_GROUP_BYTES = 16 * 1024 * 1024
BASE_PART = "base"
# Settings while a graph is written.  Lists of values are collected from sorted records, so that neighbours in a file
# have similar names and no task fills its memory with open lists.
WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES),
    "spark.sql.execution.useObjectHashAggregateExec": "false",
}


def write_by_predicate(g: DataFrame, path: str, mode: str = "errorifexists", below: tuple[str, ...] = ()) -> None:
    """Write triples partitioned by predicate, and below it by the columns ``below``; "overwrite" replaces just the folders written to."""
    conf = g.sparkSession.conf
    before = {name: conf.get(name) for name in WRITE_SETTINGS}
    for name, value in WRITE_SETTINGS.items():
        conf.set(name, value)
    try:
        (
            g.write.mode(mode).partitionBy("p", *below).option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd").option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.writer.version", "v2")
            .parquet(path)
        )
    finally:
        for name, value in before.items():
            conf.set(name, value)


def write_graph(g: DataFrame, path: str, part: str = BASE_PART) -> None:
    """Write a set of triples as one part of the graph at ``path``."""
    write_by_predicate(g.select(*TRIPLE_COLUMNS), f"{path}/part={part}")


def read_graph(spark: SparkSession, path: str, parts: tuple[str, ...] = (BASE_PART,)) -> DataFrame:
    """Reopen the named parts of a written graph with their five string columns."""
    folders = [f"{path}/part={part}" for part in parts]
    return spark.read.schema(TRIPLE_SCHEMA).option("basePath", path).parquet(*folders).select(*TRIPLE_COLUMNS)


def persist_graph(g: DataFrame, path: str) -> DataFrame:
    """Write the graph and reopen it, cutting the lineage of its build."""
    write_graph(g, path)
    return read_graph(g.sparkSession, path)
