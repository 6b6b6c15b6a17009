"""Exact deduplication by a 128-bit content hash, with a comparison of the bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkgraph.llm.common import one_space, read, stage


def _keyed(docs: DataFrame, text: str, digest: Callable[[Column], Column]) -> DataFrame:
    """Adds ``_text`` (white space evened out) and ``_key``, equal exactly for equal texts.

    The key is the content hash.  Grouping by hash and text compares the bytes
    of all texts that share a hash, each distinct text once; a hash found with
    two texts gets the text appended to its key.
    """
    hashed = docs.withColumn("_text", one_space(text)).withColumn("_hash", digest(F.col("_text")))
    texts = hashed.select("_hash", "_text").groupBy("_hash", "_text").agg(F.count(F.lit(1)).alias("_rows"))
    shared = stage(texts.groupBy("_hash").agg(F.count(F.lit(1)).alias("_texts")).where("_texts > 1")
                   .select("_hash", F.lit(True).alias("_shared")), "hash-collisions")
    if shared.isEmpty():
        return hashed.withColumn("_key", F.col("_hash"))
    return hashed.join(shared, "_hash", "left").withColumn(
        "_key", F.when(F.col("_shared"), F.concat("_hash", "_text")).otherwise(F.col("_hash"))).drop("_shared")


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after every run of white space
    becomes one space; a null text counts as empty.  Of equal texts the row
    with the smallest id stays; a null id loses to any other.  Of rows that
    repeat the smallest id exactly one is marked as kept.  Extra columns are
    ignored and an empty table gives an empty result.  ``digest`` maps a text
    column to its hash; any function gives right groups, a good one is fast.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    members = stage(
        _keyed(source, "text", digest)
        .select("doc_id", "_key", F.sha2("_text", 256).alias("text_sha256"),
                F.monotonically_increasing_id().alias("_row")), "content-hashes")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    groups = stage(members.groupBy("_key").agg(first.alias("_first"), F.count(F.lit(1)).alias("group_size")),
                   "content-groups")
    return members.join(groups, "_key").select(
        "doc_id", F.col("_first.doc_id").alias("keep_id"), "group_size",
        (F.col("_row") == F.col("_first._row")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """The rows that stay, with all their columns: one for each distinct text, chosen as in `duplicate_groups`."""
    row = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_raw"), F.struct(*docs.columns).alias("_doc"))
    best = F.min_by("_doc", F.struct(F.col("_id").isNull().alias("no_id"), "_id"))
    kept = _keyed(row, "_raw", digest).groupBy("_key").agg(best.alias("_doc"))
    return kept.select("_doc.*")


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat an earlier text, and which one of each group stays."""
    return duplicate_groups(read(spark, tables_dir, "documents"))
