"""From raw documents to token ids: five stages, each written as Parquet before the next one reads it.

Run it with `run(spark, folder)`; the folder holds `documents.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rinkgraph.llm import bpe, exact_dedup, language_id, mixing, ngram_join
from rinkgraph.llm.common import read, stage


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without recognisable language go; those that name none get the predicted one."""
    return language_id.keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of equal texts one stays."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of texts that share four fifths of their five-word sequences one stays."""
    return ngram_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents mixed by source, in training order inside each file; those of small sources come up to twice."""
    return mixing.mix_documents(docs)


def encode_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids beside the text decoded from them."""
    return bpe.encode(docs, bpe.read_vocabulary()).drop("text")


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mixture", mix_sources),
    ("encoding", encode_text),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read(spark, tables_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
