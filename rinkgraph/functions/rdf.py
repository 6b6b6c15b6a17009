"""RDF terms as DataFrame columns.

A graph is a DataFrame ``s, p, o, datatype, lang`` of strings.  ``datatype`` is
NULL for an IRI object and ``xsd:string`` for plain text; numbers are written in
a canonical lexical form so that equal values collapse under set semantics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkgraph.vocab import XSD_DATE, XSD_DECIMAL, XSD_INTEGER, XSD_STRING

TRIPLE_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in ("s", "p", "o", "datatype", "lang")]
)
TRIPLE_COLUMNS = ("s", "p", "o", "datatype", "lang")


def _obj(p: str | Column, o: Column, datatype: str | None) -> Column:
    p = F.lit(p) if isinstance(p, str) else p
    dt = F.lit(datatype).cast("string") if datatype else F.lit(None).cast("string")
    return F.struct(p.alias("p"), o.cast("string").alias("o"), dt.alias("datatype"), F.lit(None).cast("string").alias("lang"))


def iri(p: str | Column, o: Column) -> Column:
    return _obj(p, o, None)


def text(p: str | Column, o: Column) -> Column:
    return _obj(p, o, XSD_STRING)


def integer(p: str | Column, o: Column) -> Column:
    return _obj(p, o.cast("bigint").cast("string"), XSD_INTEGER)


def decimal(p: str | Column, o: Column) -> Column:
    return _obj(p, decimal_text(o), XSD_DECIMAL)


def date(p: str | Column, o: Column) -> Column:
    return _obj(p, o, XSD_DATE)


def decimal_text(c: Column) -> Column:
    """Canonical xsd:decimal text: no trailing zeros, at least one fraction digit."""
    t = c.cast("decimal(38,6)").cast("string")
    t = F.regexp_replace(t, "0+$", "")
    return F.regexp_replace(t, r"\.$", ".0")


def emit(df: DataFrame, subject: Column, terms: list[Column]) -> DataFrame:
    """Wide rows to triples: one triple per non-NULL term of each row."""
    return (
        df.select(subject.alias("s"), F.inline(F.array(*terms)))
        .where(F.col("s").isNotNull() & F.col("o").isNotNull())
        .select(*TRIPLE_COLUMNS)
    )


def empty_graph(spark) -> DataFrame:
    return spark.createDataFrame([], TRIPLE_SCHEMA)
