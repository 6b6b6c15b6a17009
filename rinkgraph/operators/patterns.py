"""Triple patterns as DataFrame scans.

A pattern selects one predicate, so over a graph partitioned by predicate it
is a pruned scan; joining two patterns on a shared variable is an equi-join.
An object that is joined as a node must be an IRI (datatype NULL), so that a
literal with the same text never joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkgraph.vocab import FOAF_NAME, RDF_TYPE, XSD_STRING


def edges(g: DataFrame, p: str, s: str, o: str) -> DataFrame:
    """(s, o) of triples with predicate ``p`` whose object is an IRI."""
    return g.where((F.col("p") == p) & F.col("datatype").isNull() & F.col("lang").isNull()).select(
        F.col("s").alias(s), F.col("o").alias(o))


def values(g: DataFrame, p: str, s: str, o: str) -> DataFrame:
    """(s, o) of triples with predicate ``p`` whose object is a literal."""
    return g.where((F.col("p") == p) & (F.col("datatype").isNotNull() | F.col("lang").isNotNull())).select(
        F.col("s").alias(s), F.col("o").alias(o))


def numbers(g: DataFrame, p: str, s: str, o: str, cast: str = "decimal(18,6)") -> DataFrame:
    """Numeric literal values of predicate ``p``, typed."""
    return values(g, p, s, o).select(s, F.col(o).try_cast(cast).alias(o)).where(F.col(o).isNotNull())


def subjects_of_type(g: DataFrame, cls: str, s: str) -> DataFrame:
    return g.where((F.col("p") == RDF_TYPE) & (F.col("o") == cls) & F.col("datatype").isNull()).select(
        F.col("s").alias(s))


def with_text(g: DataFrame, p: str, text: str, s: str) -> DataFrame:
    """Subjects having plain-text value ``text`` for ``p``."""
    return g.where((F.col("p") == p) & (F.col("o") == text) & (F.col("datatype") == XSD_STRING)).select(
        F.col("s").alias(s))


def named_players(g: DataFrame, player_class: str, player: str = "player", name: str = "name") -> DataFrame:
    """(player, name): typed players with a foaf:name; two names give two rows."""
    return values(g, FOAF_NAME, player, name).join(subjects_of_type(g, player_class, player), player, "left_semi")
