"""Exact Jaccard self-join on word n-grams, with overlaps counted by vertical partitions.

All n-grams get one global order, rare ones first.  A document's rarest n-grams
find its candidates: two sets as similar as asked must share one of them.  For
the candidates the order is cut into fragments; each fragment counts the n-grams
a pair shares in it, and the sum over the fragments is the exact overlap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkgraph.llm.common import read, short_lived, stage, text_or_empty
from rinkgraph.llm.components import components
from rinkgraph.llm.marks import key_bucket, taken_buckets
from rinkgraph.llm.sketch import bucket, frequency_sketch
from rinkgraph.llm.words import U64, shingles

SKETCH_BITS = 20
FRAGMENTS = 4
#: Counters of a set's profile.  What two profiles have in common bounds the sets' overlap from above.
PROFILE = 256
#: Centres tried in each list before its remaining pairs are compared outright.
CENTRES = 2


def _prefixes(size: int, least: Fraction, order) -> object:
    """Per document: the size and digest of its n-gram set, and its rarest n-grams that must hold a common one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = order.value
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                hashes, bounds = shingles(batch.column("text"), size)
                sizes, digests, prefixes, profiles = [], [], [], []
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    own = np.unique(hashes[a:b])
                    n = len(own)
                    keep = n - -(-n * least.numerator // least.denominator) + 1 if n else 0
                    places = rank[bucket(own, rank)]
                    if keep < n:
                        near = places <= np.partition(places, keep - 1)[keep - 1]
                        front, places = own[near], places[near]
                    else:
                        front = own
                    front = front[np.lexsort((front, places))][:keep]
                    sizes.append(n)
                    digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if n else None)
                    prefixes.append(front.view(np.int64))
                    profiles.append(np.bincount((own % U64(PROFILE)).astype(np.int64), minlength=PROFILE).astype(np.int32) if n else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                     pa.array(prefixes, pa.list_(pa.int64())), pa.array(profiles, pa.list_(pa.int32()))], ["doc_id", "text_hash", "n", "digest", "prefix", "profile"])
    return run


def _segments(size: int, order, asked) -> object:
    """Per document in an asked bucket and fragment of the global order: its n-grams in that fragment."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = order.value
        cuts = np.arange(1, FRAGMENTS) * (len(rank) // FRAGMENTS)
        for whole in batches:
            whole = whole.filter(pa.array(asked.value[whole.column("bucket").to_numpy()]))
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                hashes, bounds = shingles(batch.column("text"), size)
                digests, fragments, grams = [], [], []
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    own = np.unique(hashes[a:b])
                    digest = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
                    place = np.searchsorted(cuts, rank[bucket(own, rank)], "right")
                    for f in np.unique(place):
                        digests.append(digest)
                        fragments.append(int(f))
                        grams.append(own[place == f].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests, pa.binary()), pa.array(fragments, pa.int32()), pa.array(grams, pa.list_(pa.int64()))],
                    ["digest", "fragment", "grams"])
    return run


class NgramJoin:
    """The join over one table of texts.

    ``documents`` has a row per document (doc_id, text_hash, n, digest), and ``sets`` a
    row per distinct n-gram set (node, n, digest, one doc_id that has it, and
    its prefix).  Documents with equal sets are one node; they are linked by
    definition and never compared.
    """

    def __init__(self, docs: DataFrame, size: int, similarity: Fraction, doc_id: str = "doc_id", text: str = "text"):
        self.size, self.similarity = size, similarity
        self.texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text_or_empty(text)).alias("text_hash"))
        rank = np.empty(1 << SKETCH_BITS, np.int32)
        rank[np.argsort(frequency_sketch(self.texts, lambda column: shingles(column, size)[0], SKETCH_BITS), kind="stable")] = np.arange(1 << SKETCH_BITS, dtype=np.int32)
        self.order = docs.sparkSession.sparkContext.broadcast(rank)
        found = stage(self.texts.mapInArrow(_prefixes(size, similarity, self.order),
                                            "doc_id long, text_hash long, n long, digest binary, prefix array<long>, profile array<int>"), "ngram-prefixes")
        self.documents = found.select("doc_id", "text_hash", "n", "digest")
        self.sets = stage(found.where("n > 0").dropDuplicates(["digest"])
                          .withColumn("node", F.monotonically_increasing_id()), "ngram-sets")

    def _needed(self, a: str, b: str):
        """Whether an overlap bound allows the similarity: overlap / (a + b - overlap) >= p / q, in whole numbers."""
        p, q = self.similarity.numerator, self.similarity.denominator
        return f"(({p + q}) * {{overlap}} >= {p} * ({a} + {b}))"

    def lists(self) -> DataFrame:
        """Documents that share a prefix n-gram: gram, node, n, left (n-grams from this one on in the order)."""
        postings = self.sets.select("node", "n", F.posexplode("prefix").alias("pos", "gram")).select(
            "gram", "node", "n", (F.col("n") - F.col("pos")).alias("left"))
        shared = stage(postings.groupBy("gram").agg(F.count(F.lit(1)).alias("nodes")).where("nodes > 1").select("gram"), "shared-ngrams")
        return stage(postings.join(shared, "gram"), "ngram-lists")

    def verify(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b, na, nb) that are similar enough, by exact overlap."""
        sets = self.sets.select("node", "doc_id", "digest", "profile")
        one, two = (sets.select(*(F.col(c).alias(f"{side}_{c}") for c in sets.columns)) for side in "ab")
        both = F.aggregate(F.zip_with("a_profile", "b_profile", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
        pairs = stage(pairs.join(one, F.col("a") == F.col("a_node")).join(two, F.col("b") == F.col("b_node"))
                      .withColumn("most", both).where(self._needed("na", "nb").format(overlap="most"))
                      .select("a", "b", "na", "nb", "a_doc_id", "b_doc_id", "a_digest", "b_digest"), "likely-pairs")
        taken = pairs.sparkSession.sparkContext.broadcast(taken_buckets(
            pairs.select(key_bucket("a_doc_id").alias("bucket")).union(pairs.select(key_bucket("b_doc_id")))))
        segments = stage(self.texts.withColumn("bucket", key_bucket("doc_id")).mapInArrow(
            _segments(self.size, self.order, taken), "digest binary, fragment int, grams array<long>"), "ngram-segments")
        one = segments.select(F.col("digest").alias("a_digest"), "fragment", F.col("grams").alias("a_grams"))
        two = segments.select(F.col("digest").alias("b_digest"), "fragment", F.col("grams").alias("b_grams"))
        # Documents with one set give a fragment more than once, with the same count.
        partial = pairs.select("a", "b", "na", "nb", "a_digest", "b_digest").join(one, "a_digest").join(two, ["b_digest", "fragment"]).select(
            "a", "b", "na", "nb", "fragment", F.size(F.array_intersect("a_grams", "b_grams")).alias("common")).distinct()
        return partial.groupBy("a", "b", "na", "nb").agg(F.sum("common").alias("overlap")).where(
            self._needed("na", "nb").format(overlap="overlap"))

    def groups(self) -> DataFrame:
        """(node, component) for every set that is similar to another one.

        Each list first compares its members with one centre, the member with
        the fewest rarer n-grams.  Members that end up in one component need no
        further comparison; any two of different components are compared, unless
        their sizes and places in the order rule the similarity out.
        """
        found, done = None, None
        live = self.lists().withColumn("component", F.col("node"))
        for _ in range(CENTRES):
            centre = F.max(F.struct("left", "node", "n", "component"))
            centres = stage(live.groupBy("gram").agg(centre.alias("c")), "list-centres")
            pairs = live.join(centres, "gram").where("component != c.component").where(
                self._needed("n", "c.n").format(overlap="least(left, c.left)"))
            found, done = self._compare(pairs.select(
                "node", "n", F.col("c.node").alias("other"), F.col("c.n").alias("other_n")), found, done)
            live = self._live(live, found)
        other = live.select("gram", *(F.col(c).alias(f"other_{c}") for c in ("node", "n", "left", "component")))
        other = other.withColumnRenamed("other_node", "other")
        pairs = live.join(other, "gram").where("node < other and component != other_component").where(
            self._needed("n", "other_n").format(overlap="least(left, other_left)"))
        return self._compare(pairs.select("node", "n", "other", "other_n"), found, done)[0]

    def _compare(self, pairs: DataFrame, found: DataFrame | None, done: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        """The components so far joined by the similar ones among ``pairs``, and all pairs compared so far."""
        swap = F.col("node") > F.col("other")
        new = pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"),
                           F.when(swap, F.col("other_n")).otherwise(F.col("n")).alias("na"),
                           F.when(swap, F.col("n")).otherwise(F.col("other_n")).alias("nb")).distinct()
        new = stage(new if done is None else new.join(done, ["a", "b"], "left_anti"), "ngram-pairs")
        links = self.verify(new).select("a", "b")
        found = components(links if found is None else links.union(found), "a", "b")
        return found, new.select("a", "b") if done is None else done.union(new.select("a", "b"))

    def _live(self, lists: DataFrame, found: DataFrame) -> DataFrame:
        """The list members that may still link to another component of their list."""
        labelled = stage(lists.drop("component").join(found, "node", "left").select(
            "gram", "node", "n", "left", F.coalesce("component", "node").alias("component")), "ngram-lists")
        # A member can only link to one at least p/q its size, and no list has one smaller than its smallest.
        p, q = self.similarity.numerator, self.similarity.denominator
        mixed = F.min("component") < F.max("component")
        open_lists = stage(labelled.groupBy("gram").agg(F.min("n").alias("least_n"), mixed.alias("mixed"))
                           .where("mixed").drop("mixed"), "open-lists")
        able = stage(labelled.join(open_lists, "gram").where(
            f"({p + q}) * left >= {p} * (n + greatest(least_n, ceil({p} * n / {q})))").drop("least_n"), "able-members")
        still = stage(able.groupBy("gram").agg(mixed.alias("mixed")).where("mixed").select("gram"), "mixed-lists")
        return stage(able.join(still, "gram"), "live-lists")


def _members(join: NgramJoin) -> DataFrame:
    """Every document with its component, null for an empty set: doc_id, text_hash, n, component."""
    nodes = join.sets.select("node", "digest").join(join.groups(), "node", "left").select(
        F.col("digest").alias("of"), F.coalesce("component", "node").alias("component"))
    return stage(join.documents.join(nodes, F.col("digest") == F.col("of"), "left").select(
        "doc_id", "text_hash", "n", "component"), "ngram-members")


def near_duplicates(docs: DataFrame, size: int = 5, similarity: Fraction = Fraction(4, 5), doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    A document's set holds its distinct n-grams of ``size`` words; with fewer
    words the whole sequence is one.  Two documents link when their sets' Jaccard
    similarity is at least ``similarity``; component_id is the smallest doc_id
    that links reach.  A null or blank text has an empty set and links with
    nothing.  Repeated rows stay, and extra columns are ignored.
    """
    members = _members(NgramJoin(docs, size, similarity, doc_id, text))
    first = stage(members.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id")), "ngram-components")
    return members.join(first, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, similarity: Fraction = Fraction(4, 5)) -> DataFrame:
    """Of each component of near duplicates the document with the smallest doc_id, with all columns.

    Documents are told apart by id and text, so an id's other texts stay.  Rows
    without an id come last, and rows that repeat the chosen one stay.
    """
    with short_lived(docs.sparkSession):
        members = _members(NgramJoin(docs, size, similarity)).where("component is not null").select(
            "component", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash").alias("place"))
        first = members.groupBy("component").agg(F.min("place").alias("first"))
        later = stage(members.join(first, "component").where("place != first").select(
            F.col("place.doc_id").alias("_id"), F.col("place.text_hash").alias("_hash")).distinct(), "later-copies", lasting=True)
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(text_or_empty("text")) == F.col("_hash"))
    return docs.join(later, same, "left_anti")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents: four-word n-grams, similarity 0.85 or more."""
    return near_duplicates(read(spark, tables_dir, "documents"), 4, Fraction(85, 100))
