"""Removing lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words, ordered from rare to frequent.  Two sets as
similar as asked share a word among the first few of that order.  Lengths and the
shared word's places rule most pairs out, the rest are compared in full, and a
line with an earlier match goes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkgraph.llm.common import read, short_lived, stage, text_or_empty
from rinkgraph.llm.marks import BUCKETS, key_bucket, taken_buckets
from rinkgraph.llm.sketch import bucket, frequency_sketch
from rinkgraph.llm.words import U64, column_bytes, word_spans, words

SIMILARITY = Fraction(4, 5)
SKETCH_BITS = 24
PARTS = 2


def _digest(words_: np.ndarray) -> bytes:
    return hashlib.blake2b(words_.tobytes(), digest_size=16).digest()


def _bucket(digest: bytes) -> int:
    return int.from_bytes(digest[:3], "big") % BUCKETS


def _bucket_of(column: str) -> Column:
    """The same bucket, of a digest column."""
    return F.pmod(F.conv(F.hex(F.substring(column, 1, 3)), 16, 10).cast("int"), F.lit(BUCKETS))


def _order(hashes: np.ndarray, common: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Sorts words by line, then from rare to common, then by hash."""
    if len(line) and line[-1] < 1 << 24:  # lines ascend, so one number can hold a word's place
        place = line.astype(U64) << U64(40) | common.astype(U64) << U64(32) | hashes >> U64(32)
        order = np.argsort(place)
        place, found = place[order], hashes[order]
        if not ((place[1:] == place[:-1]) & (found[1:] != found[:-1])).any():
            return order
    return np.lexsort((hashes, common, line))


def _word_sets(batch: pa.RecordBatch, codes: np.ndarray) -> tuple[np.ndarray, ...]:
    """The word sets of a batch's lines, one after the other in the global order.

    Returns the words, how common each is, and for each line its first word,
    its size, its row and its number in the row.
    """
    data, bounds = column_bytes(batch.column("text"))
    starts, _, hashes = word_spans(data, bounds)
    feeds = np.flatnonzero(data == 10)
    row = np.searchsorted(bounds, starts, "right") - 1
    line = np.searchsorted(feeds, starts) + row  # a row's end ends its last line
    common = codes[bucket(hashes, codes)]
    order = _order(hashes, common, line)
    hashes, line = hashes[order], line[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (line[1:] != line[:-1])][:len(line)]
    hashes, line, row, common = hashes[new], line[new], row[order][new], common[order][new]
    first = np.flatnonzero(np.r_[True, line[1:] != line[:-1]][:len(line)])
    number = line[first] - row[first] - np.searchsorted(feeds, bounds)[row[first]]
    return hashes, common, first, np.diff(np.r_[first, len(line)]), row[first], number


def _lines(sketch, least: Fraction) -> object:
    """The lines that may have a match: place, size, digest and parities of the set, and its first words in the global order.

    A word that occurs once in the corpus leads to no other line and is left
    out; a line whose first words are all of that kind has no match.  Half a
    word's hash is enough to find candidates, which are compared in full later.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                hashes, common, first, size, row, number = _word_sets(batch, sketch.value)
                last = first + size - -(-size * least.numerator // least.denominator) + 1
                once = np.r_[0, np.cumsum(common <= 1)]
                begin = first + once[last] - once[first]  # single words come first in the order
                kept = np.flatnonzero(begin < last)
                digests = [_digest(hashes[a:a + n]) for a, n in zip(first[kept].tolist(), size[kept].tolist(), strict=True)]
                # 64 parities: two sets differ in at least as many words as they do in parities.
                parity = np.bitwise_xor.reduceat(U64(1) << (hashes >> U64(58)), first)[kept] if len(first) else hashes
                halves = (hashes & U64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
                rows = pa.array(row[kept])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(rows), batch.column("text_hash").take(rows), pa.array(number[kept].astype(np.int32)),
                    pa.array(digests, pa.binary()), pa.array(size[kept].astype(np.int32)), pa.array((begin - first)[kept].astype(np.int32)),
                    pa.array(parity.view(np.int64)),
                    pa.array([halves[a:b] for a, b in zip(begin[kept].tolist(), last[kept].tolist(), strict=True)], pa.list_(pa.int32())),
                ], ["doc_id", "text_hash", "line", "digest", "n", "single", "parity", "front"])
    return run


def _asked_sets(sketch, asked_docs, asked_lines) -> object:
    """The whole word sets of lines whose document and digest fall in asked buckets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            whole = whole.filter(pa.array(asked_docs.value[whole.column("bucket").to_numpy()]))
            found: dict[bytes, np.ndarray] = {}
            for at in range(0, whole.num_rows, 500):
                hashes, _, first, size, _, _ = _word_sets(whole.slice(at, 500), sketch.value)
                for a, n in zip(first.tolist(), size.tolist(), strict=True):
                    digest = _digest(hashes[a:a + n])
                    if asked_lines.value[_bucket(digest)]:
                        found[digest] = hashes[a:a + n].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([*found], pa.binary()), pa.array([*found.values()], pa.list_(pa.int64()))], ["digest", "words"])
    return run


def repeated_lines(docs: DataFrame, similarity: Fraction = SIMILARITY) -> DataFrame:
    """The lines to remove: doc_id, text_hash (xxhash64 of the text), line (from 0).

    ``docs`` has doc_id, text and text_hash.
    """
    p, q = similarity.numerator, similarity.denominator
    sc = docs.sparkSession.sparkContext
    sketch = sc.broadcast(frequency_sketch(docs, lambda column: words(column)[0], SKETCH_BITS))
    with short_lived(docs.sparkSession):
        lines = stage(docs.select("doc_id", "text_hash", "text").mapInArrow(
            _lines(sketch, similarity), "doc_id long, text_hash long, line int, digest binary, n int, single int, parity long, front array<int>"), "lines")
        place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "line")
        # One row for each distinct set of words, with the place where it comes first.
        sets = stage(lines.groupBy("digest").agg(
            F.min(place).alias("first"), F.count(F.lit(1)).alias("copies"), F.min(F.struct("n", "single", "parity", "front")).alias("set"),
        ).select("digest", "first", "copies", "set.*").withColumn("node", F.monotonically_increasing_id()), "line-sets")

        def allowed(overlap: Column, a: Column, b: Column) -> Column:
            """Whether an overlap bound still allows the similarity."""
            return (p + q) * overlap >= p * (a + b)

        def postings(some: DataFrame) -> DataFrame:
            """A row for each first word of a set; ``born`` is its document, with those without an id last."""
            return some.select("node", "n", "single", "parity", F.coalesce("first.doc_id", F.lit(2**63 - 1)).alias("born"),
                               F.posexplode("front").alias("at", "word")).select(
                "word", "born", "node", "n", "parity", (F.col("n") - F.col("single") - F.col("at")).alias("left"))

        possible = (F.col("a.born") <= F.col("b.born")) & (F.col("a.node") != F.col("b.node")) & allowed(
            F.least("a.left", "b.left"), F.col("a.n"), F.col("b.n")) & (
            (p + q) * F.bit_count(F.col("a.parity").bitwiseXOR(F.col("b.parity"))) <= (q - p) * (F.col("a.n") + F.col("b.n")))

        def later(earlier: DataFrame, some: DataFrame) -> DataFrame:
            """The nodes of ``some`` that match an earlier one of ``earlier``, both given as postings."""
            with short_lived(docs.sparkSession):
                # A part of the words at a time, so that only that part's postings lie on disk.
                found = [stage(earlier.where(part).alias("a").join(some.where(part).alias("b"), F.col("a.word") == F.col("b.word")).where(
                    possible).select(F.col("a.node").alias("other"), F.col("b.node").alias("node")).distinct(), "line-pairs")
                    for part in (F.pmod("word", F.lit(PARTS)) == i for i in range(PARTS))]
                pairs = stage(reduce(DataFrame.union, found).distinct(), "line-pairs")
                asked = stage(pairs.select(F.explode(F.array("node", "other")).alias("node")).distinct().join(
                    sets.select("node", "digest", "first"), "node"), "asked-lines")
                asked_docs = sc.broadcast(taken_buckets(asked.select(key_bucket("first.doc_id", "first.text_hash"))))
                asked_lines = sc.broadcast(taken_buckets(asked.select(_bucket_of("digest"))))
                full = stage(docs.select("text", key_bucket("doc_id", "text_hash").alias("bucket")).mapInArrow(
                    _asked_sets(sketch, asked_docs, asked_lines), "digest binary, words array<long>")
                    .join(asked, "digest").dropDuplicates(["node"]).select("node", "first", "words"), "asked-words")
                other = full.select(*(F.col(c).alias(f"other_{c}") for c in full.columns)).withColumnRenamed("other_node", "other")
                return stage(pairs.join(full, "node").join(other, "other").where(F.col("other_first") < F.col("first")).where(
                    allowed(F.size(F.array_intersect("words", "other_words")), F.size("words"), F.size("other_words")))
                    .select("node").distinct(), "late-lines", lasting=True)

        # One earlier match is enough.  Most lines of a large group match the first line that has their word,
        # so only the others are compared with every earlier line.
        every = postings(sets)
        heads = stage(every.groupBy("word").agg(F.min("born").alias("born"), F.count(F.lit(1)).alias("sets"), *(
            F.min_by(c, "born").alias(c) for c in ("node", "n", "parity", "left"))).where("sets > 1").drop("sets"), "first-with-word")
        soon = later(heads.hint("shuffle_hash"), every)
        late = soon.union(later(every, postings(sets.join(soon, "node", "left_anti")))).withColumn("late", F.lit(True))
        marked = stage(sets.select("node", "digest", "first", "copies").join(late, "node", "left").where("late or copies > 1")
                       .select("digest", "first", "late"), "marked-lines")
        return stage(lines.select("digest", place.alias("place")).join(marked, "digest").where(
            F.col("late") | (F.col("place") != F.col("first"))).select("place.doc_id", "place.text_hash", "place.line"), "repeated-lines", lasting=True)


def drop_repeated_lines(docs: DataFrame, similarity: Fraction = SIMILARITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, text without the removed lines, n_lines, n_removed.

    Lines end at line feeds and are compared as sets of lower-cased words.  A
    line goes if an earlier one (by doc_id, then place) has a Jaccard similarity
    of at least ``similarity``, whether that one stays or not.  Lines without
    words stay.  A null text stays null, with no lines.  Rows that repeat both
    id and text count as one document and lose the same lines.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).withColumn("text_hash", F.xxhash64(text_or_empty("text")))
    gone = repeated_lines(source, similarity).groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("gone")).select(
        F.col("doc_id").alias("of"), F.col("text_hash").alias("of_text"), "gone")
    every = F.split("text", "\n", -1)
    kept = F.filter(F.transform(every, lambda x, i: F.struct(i.alias("i"), x.alias("x"))), lambda s: ~F.array_contains("gone", s["i"]))
    return source.join(gone, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_text")), "left").select(
        "doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda s: s["x"]), "\n")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(every)).cast("long").alias("n_lines"), F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_removed"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that nearly repeat an earlier one."""
    return drop_repeated_lines(read(spark, tables_dir, "documents"))
