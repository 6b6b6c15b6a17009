"""Pieces the text operators share: staging in the shared folder, text clean-up, prefix offsets."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkgraph.session import new_run_dir

WHITESPACE = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


#: The folders staged in each open `short_lived` block.
_open_blocks: list[list[str]] = []


@contextmanager
def passing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of a query run inside the block go when the query ends, not when the driver next collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def stage(df: DataFrame, label: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later steps start from files that every executor can read, so a lost
    executor costs one task and not the whole lineage.  A ``lasting`` table
    outlives the innermost `short_lived` block.
    """
    path = f"{new_run_dir(df.sparkSession, label)}"
    with passing_shuffles(df.sparkSession):
        df.write.parquet(path)
    for block in _open_blocks[:len(_open_blocks) - lasting][-1:]:
        block.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Deletes the tables staged inside the block when it ends, but for lasting ones."""
    _open_blocks.append([])
    try:
        yield
    finally:
        for folder in _open_blocks.pop():
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def one_space(column: str) -> Column:
    """The text with every run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(text_or_empty(column), WHITESPACE, " ")


def remainder(column: str, divisor: int) -> Column:
    """crc32 of the value written as text, modulo ``divisor``: a split that any tool can repeat."""
    return F.pmod(F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")), F.lit(divisor))


def running_totals(rows: DataFrame, group: list[str], part: str, amount: Column, name: str) -> DataFrame:
    """For each (group, part), the sum of ``amount`` over the group's earlier parts, as ``name``.

    With the running sum inside a part this gives a running sum over a whole
    group without putting the group into one task.
    """
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.groupBy(*group, part).agg(F.sum(amount).alias("part_total"))
            .select(*group, part, F.coalesce(F.sum("part_total").over(before), F.lit(0)).alias(name)))


def number_rows(rows: DataFrame, group: str, order: list[str], drop: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with position (from 0, in ``order``, nulls first) and size of their group; no task holds a whole group.

    Rows are dealt out by ranges of group and order and numbered where they
    lie; counts per range then tell where each range begins.  ``group`` must
    not be null.  The result lies in the shared folder, without the columns of ``drop``.
    """
    keys = [group, *order]
    lying = stage(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop(*drop)
                  .withColumn("_at", F.monotonically_increasing_id()), "numbered").withColumn("_part", F.shiftright("_at", 33))
    whole = Window.partitionBy(group)
    starts = lying.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n")).select(
        group, "_part", "_first", F.sum("_n").over(whole).alias("size"),
        (F.sum("_n").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_before"))
    return lying.join(starts, [group, "_part"]).withColumn(
        "position", F.col("_at") - F.col("_first") + F.col("_before")).drop("_at", "_part", "_first", "_before")
