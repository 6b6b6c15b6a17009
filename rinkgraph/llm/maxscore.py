"""Exact top-k search by inner product with MaxScore, over shards of a postings index.

A dimension is a term and a vector's component its score in that term's
postings.  For each query the terms are ordered by the most they can add.  The
essential terms are traversed for the whole shard; the others are probed only
for the candidates that can still reach the query's k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkgraph.llm.common import read, stage

SCALE = 256
#: Vectors in one shard, and queries that one task holds against it.
SHARD = 8192
QUERIES = 1024
#: Terms traversed together before the bounds are looked at again.
STEP = 16


def search_shard(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    """For each query its k best of a shard: (query, ids, scores), ties to the smaller id, without the query's own row.

    Components are whole numbers held as float64, exact as long as every score
    stays below 2**53.
    """
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    high, low = vectors.max(axis=0), vectors.min(axis=0)
    index = np.ascontiguousarray(vectors.T)
    for query, own in zip(queries, query_ids, strict=True):
        most = np.maximum(query * high, query * low)
        terms = np.argsort(-(most - np.minimum(query * high, query * low)), kind="stable")
        rest = np.r_[np.cumsum(most[terms][::-1])[::-1], 0.0]  # what the terms from here on can add at most
        least = np.r_[np.cumsum(np.minimum(query * high, query * low)[terms][::-1])[::-1], 0.0]
        alive = np.flatnonzero(ids != own)
        scores = np.zeros(len(alive))
        for at in range(0, len(terms), STEP):
            part = terms[at:at + STEP]
            scores += (query[part] @ index[part])[alive] if 2 * len(alive) > len(ids) else query[part] @ index[np.ix_(part, alive)]
            after = min(at + STEP, len(terms))
            if len(alive) > k:
                reached = np.partition(scores, len(scores) - k)[len(scores) - k] + least[after]
                keep = scores + rest[after] >= reached
                if keep.mean() < 0.7:
                    alive, scores = alive[keep], scores[keep]
        best = np.lexsort((ids[alive], -scores))[:k]
        yield own, ids[alive][best], scores[best]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", embedding: str = "embedding",
          scale: int = SCALE) -> DataFrame:
    """For each query row its k best other rows: query_id, rank (from 1), vec_id, score.

    Components become floor(scale * x); the score is the inner product of these
    whole numbers and ties go to the smaller id.  Rows without an id, without a
    vector, or with a null, NaN or infinite component take no part.  A query
    gets fewer rows if there are fewer candidates.  Rows that repeat an id are
    candidates of their own, but never of a query with that id.  Vectors of
    another length than the query's are no candidates of it.
    """
    parts = F.transform(F.col(embedding), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    whole = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("raw"), parts.alias("parts"),
                           is_query.alias("is_query"))
    sound = F.forall("raw", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = stage(whole.where(sound & F.col("vec_id").isNotNull()).select(
        "vec_id", "parts", F.size("parts").alias("width"), F.coalesce("is_query", F.lit(False)).alias("is_query"),
        F.monotonically_increasing_id().alias("row")), "search-vectors")
    count = rows.count()
    asked = rows.where("is_query")
    shards, blocks = -(-count // SHARD) or 1, -(-asked.count() // QUERIES) or 1

    def scan(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query": [], "vec_id": [], "score": []}
        if queries.num_rows and candidates.num_rows:
            matrix = [t.column("parts").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (queries, candidates)]
            found = search_shard(matrix[0], queries.column("vec_id").to_numpy(), matrix[1], candidates.column("vec_id").to_numpy(), k)
            for row, (_, ids, scores) in zip(queries.column("row").to_pylist(), found, strict=True):
                out["query"] += [row] * len(ids)
                out["vec_id"] += ids.tolist()
                out["score"] += scores.astype(np.int64).tolist()
        return pa.table(out, schema=pa.schema([("query", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]))

    # Every block of queries meets every shard once: a grid of bounded cells.
    left = asked.select("width", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"),
                        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "row", "vec_id", "parts")
    right = rows.select("width", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                        F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"), "vec_id", "parts")
    cell = ["width", "block", "shard"]
    best = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(scan, "query long, vec_id long, score long")
    merged = best.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))).where(F.col("rank") <= k)
    return merged.join(asked.select(F.col("row").alias("query"), F.col("vec_id").alias("query_id")), "query").select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all the others."""
    return top_k(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
