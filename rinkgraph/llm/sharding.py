"""Sharding by weighted rendezvous hashing: a record's shard depends on its key and the shards alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkgraph.llm.common import read, running_totals, text_or_empty

SHARDS = 8
PARTS = 1024


def rendezvous(key: Column, weights: list[float]) -> Column:
    """The shard (0 to len(weights) - 1) that wins the key.

    Each shard draws an exponential waiting time for the key, at a rate equal
    to its weight, and the shortest wins.  A shard therefore gets keys in
    proportion to its weight, and a new shard only takes keys into itself.
    A shard of weight 0 gets none.
    """
    def wait(shard: int, weight: float) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / F.lit(float(1 << 53))
        return F.struct((-F.log(draw) / F.lit(float(weight))).alias("wait"), F.lit(shard).alias("shard"))

    bids = [wait(i, w) for i, w in enumerate(weights) if w > 0]
    if not bids:
        raise ValueError("at least one shard needs a positive weight")
    return F.array_min(F.array(*bids))["shard"]


def assign_shards(docs: DataFrame, weights: list[float], added: float = 1.0, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 length plus 1, so a null or empty text counts
    1.  ``slot`` numbers a shard's rows from 0 without gaps.  ``grown_shard``
    is the shard after one more of weight ``added`` joins.  Rows that repeat a
    key, null keys included, share a shard and get slots of their own.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).select(
        "doc_id", (F.octet_length(text_or_empty("text")) + 1).cast("long").alias("size"),
        F.crc32(text_or_empty("text").cast("binary")).alias("text_crc32"),
        rendezvous(F.col("doc_id"), weights).alias("shard"),
        rendezvous(F.col("doc_id"), [*weights, added]).alias("grown_shard"),
    ).withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(PARTS)))
    # len(weights) * PARTS rows at most, whatever the input.
    starts = F.broadcast(running_totals(rows, ["shard"], "part", F.lit(1), "start"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    return rows.withColumn("nth", within).join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("start") + F.col("nth") - 1).cast("long").alias("slot"), "grown_shard")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents over eight equal shards, with the shard each would have if a ninth joined."""
    return assign_shards(read(spark, tables_dir, "documents"), [1.0] * SHARDS)
