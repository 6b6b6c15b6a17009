"""CSV exports of the source system: what each column holds, before anything is built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkgraph.functions.text import present, to_decimal, to_integer
from rinkgraph.sources.raw import COLUMN_ALIASES, PLAYER_NUMBERS, SEASON_NUMBERS

WHOLE_NUMBERS = {"PLAYER_ID", *PLAYER_NUMBERS, *SEASON_NUMBERS, *COLUMN_ALIASES}
DECIMALS = {"PPG"}


def _number(column: Column, value: str) -> Column:
    """The number that the typed readers make of a cell; text columns give 0, as nothing in them is unreadable."""
    return F.when(column.isin(*WHOLE_NUMBERS), to_integer(value).cast("double")).when(
        column.isin(*DECIMALS), to_decimal(value).cast("double")).otherwise(0.0)


def column_profile(export: DataFrame, name: str) -> DataFrame:
    """One row per column: export, column_name, rows, filled, distinct_values, unreadable.

    Cells are counted per column and text in one pass, so each distinct text is
    looked at once.  A filled cell is unreadable if its column is numeric and it
    does not convert.
    """
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in export.columns))
    texts = export.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).select(
        "column_name", "n", present("value").isNotNull().alias("filled"), _number(F.col("column_name"), "value").isNull().alias("bad"))
    found = texts.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("filled"), F.col("n"))).alias("filled"), F.count_if("filled").alias("distinct_values"),
        F.sum(F.when(F.col("filled") & F.col("bad"), F.col("n"))).alias("unreadable"))
    columns = export.sparkSession.createDataFrame([(c,) for c in export.columns], "column_name string")
    return columns.join(found, "column_name", "left").fillna(0).select(
        F.lit(name).alias("export"), "column_name", "rows", "filled", "distinct_values", "unreadable")
