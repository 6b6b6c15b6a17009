"""A trie of conversation prefixes: what conversations share, and what sharing saves.

Every prefix of a conversation has a 128-bit digest, and equal prefixes are one
node.  The nodes are counted first.  Then each task takes a shard of
conversations, gives their distinct prefixes slots by a minimal perfect hash and
adds subtree totals up through an array of parent slots, from the deepest level
to the first.  A node's totals are summed over the shards that know it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkgraph.llm.common import number_rows, stage, text_or_empty
from rinkgraph.llm.words import U64, mixed

WORD = r"[^\x20\x09-\x0D]+"
#: Turns of one conversation that a shard takes together; longer conversations are cut at these depths.
STRETCH = 512
#: Turns in a shard, about.
SHARD_TURNS = 250_000
#: Conversation ids joined into one text at a time, by their range.
ID_RANGE = 1 << 16


class NodeTable:
    """Slots 0 to n-1 for n distinct 128-bit keys, by a minimal perfect hash.

    On each level the keys left over are hashed into twice as many places;
    those alone in their place keep it, the others go on to the next level.  A
    slot is the rank of its place.  Each slot's key is kept, so that a foreign
    key is found to be one.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.starts, self.taken, left, size = [], [], np.arange(len(high)), 0
        while len(left):
            place = self._place(high[left], low[left], len(self.taken), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            self.starts.append(np.cumsum(alone) - alone + size)
            self.taken.append(alone)
            size += int(alone.sum())
            left = left[~alone[place]]
        self.high, self.low = np.zeros(size, U64), np.zeros(size, U64)
        slots = self._slots(high, low)
        self.high[slots], self.low[slots] = high, low

    @staticmethod
    def _place(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(high ^ mixed(low + U64(level))) % U64(size)).astype(np.int64)

    def _slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(high), -1), np.arange(len(high))
        for level, (start, taken) in enumerate(zip(self.starts, self.taken, strict=True)):
            place = self._place(high[left], low[left], level, len(taken))
            found = taken[place]
            slots[left[found]] = start[place[found]]
            left = left[~found]
        return slots

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Each key's slot; -1 for a key that is not in the table."""
        slots = self._slots(high, low)
        return np.where((slots >= 0) & (self.high[slots] == high) & (self.low[slots] == low), slots, -1) if len(self.high) else slots


def _subtree_totals(_: tuple, shard: pa.Table) -> pa.Table:
    """Adds the leaves and savings of a shard's nodes to all nodes above them, down to the stretch's first depth."""
    high, low, up_high, up_low = (shard.column(c).to_numpy().view(U64) for c in ("x", "y", "px", "py"))
    place = shard.column("position").to_numpy()
    table = NodeTable(high, low)
    slot = table.find(high, low)
    parent, depth = np.full(len(slot), -1), np.zeros(len(slot), np.int64)
    parent[slot] = np.where(place % STRETCH > 0, table.find(up_high, up_low), -1)
    depth[slot] = place
    totals = np.zeros((2, len(slot)), np.int64)
    totals[:, slot] = shard.column("leaves").to_numpy(), shard.column("saved").to_numpy()
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        for total in totals:
            np.add.at(total, parent[level], total[level])
    return pa.table({"x": table.high.view(np.int64), "y": table.low.view(np.int64), "leaves": totals[0], "saved": totals[1]})


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, which arrive in order and in pieces."""
    now, digest = None, hashlib.sha256()
    for batch in batches:
        done: list[tuple[int, int, str]] = []
        for x, y, ids in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "ids")), strict=True):
            if (x, y) == now:
                digest.update(b",")
            else:
                if now:
                    done.append((*now, digest.hexdigest()))
                now, digest = (x, y), hashlib.sha256()
            digest.update(ids.encode())
        yield _ends(done)
    yield _ends([(*now, digest.hexdigest())] if now else [])


def _ends(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    types = {"x": pa.int64(), "y": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], list(types))


def _prefixes(turns: DataFrame, seed: int, bits: int) -> DataFrame:
    """``turns`` with the digest of the prefix that each ends (x, y) and of the one before it (px, py).

    A prefix's digest is the exclusive or of its turns' digests, each mixed with
    its place.  Long conversations are summed up in stretches.
    """
    part = {name: F.shiftrightunsigned(F.xxhash64(F.lit(2 * seed + i), "position", "turn_digest"), 64 - bits) for i, name in enumerate(("a", "b"))}
    rows = turns.select("*", F.floor(F.col("position") / STRETCH).alias("stretch"), *(c.alias(n) for n, c in part.items()))
    whole = Window.partitionBy("conv_id").orderBy("stretch")
    before = rows.where(F.col("size") > STRETCH).groupBy("conv_id", "stretch").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")).select(
        "conv_id", (F.col("stretch") + 1).alias("stretch"), F.bit_xor("a").over(whole).alias("before_a"), F.bit_xor("b").over(whole).alias("before_b"))
    inside = Window.partitionBy("conv_id", "stretch").orderBy("position")

    def digest(name: str) -> Column:
        return F.bit_xor(name).over(inside).bitwiseXOR(F.coalesce(f"before_{name}", F.lit(0).cast("long")))

    found = rows.join(before, ["conv_id", "stretch"], "left").withColumns({"x": digest("a"), "y": digest("b")})
    return found.withColumns({"px": F.col("x").bitwiseXOR(F.col("a")), "py": F.col("y").bitwiseXOR(F.col("b"))}).drop("before_a", "before_b", "a", "b")


def _count_nodes(turns: DataFrame, bits: int) -> tuple[DataFrame, DataFrame]:
    """The turns with their prefixes' digests, and the distinct prefixes; digests are drawn anew until no two prefixes share one."""
    clash, seeds = True, count()
    while clash:
        rows = stage(_prefixes(turns, next(seeds), bits), "prefixes")
        same = F.struct("position", "px", "py", "turn_digest")
        nodes = stage(rows.groupBy("x", "y").agg(
            F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min(same).alias("first"), F.max(same).alias("last"), F.min("words").alias("words"),
        ).select("x", "y", "n_convs", "conv_id", "words", "first.position", "first.px", "first.py", (F.col("first") != F.col("last")).alias("mixed")), "trie-nodes")
        clash = not nodes.where("mixed or (x = 0 and y = 0)").isEmpty()
    return rows, nodes.drop("mixed")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, bits: int = 64) -> DataFrame:
    """One row for each distinct prefix of the conversations in ``turns`` (conv_id, turn, role, text), the empty one included.

    conv_id is the smallest member, a conversation that begins with the prefix;
    depth its turns; parent_conv_id the conv_id of the prefix without its last
    turn; n_convs the members; n_children the prefixes one turn longer; n_leaves
    the prefixes in the subtree that no other one continues; saved_tokens the
    words that members beyond the first need not store, over the subtree;
    ends_sha256 the hash of the comma-joined ids of conversations that end there.

    Turns are ordered by turn (null first), then role, then text.  Null roles
    and texts count as empty, a repeated row is a turn of its own, and rows
    without conv_id are left out.  ``conversations`` (conv_id) adds
    conversations that may have no turns.  Without any conversation the result
    is empty.  ``bits`` is the length of each half of a prefix's digest.
    """
    given = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("turn"), text_or_empty("role").alias("role"), text_or_empty("text").alias("text"))
    # Equal texts of role and text joined could stem from different turns, so the role's length comes first.
    told = given.withColumn("turn_digest", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    ordered = number_rows(told.withColumn("words", F.regexp_count("text", F.lit(WORD)).cast("long")), "conv_id", ["turn", "role", "text"], drop=("turn", "role", "text"))
    rows, nodes = _count_nodes(ordered, bits)
    children = nodes.groupBy(F.col("px").alias("x"), F.col("py").alias("y")).agg(F.count(F.lit(1)).alias("n_children"))
    facts = stage(nodes.join(children, ["x", "y"], "left").fillna(0, ["n_children"]).withColumns({
        "leaf": (F.col("n_children") == 0).cast("long"), "saving": (F.col("n_convs") - 1) * F.col("words")}), "trie-facts")

    # Each node's own numbers enter once, in the shard of its smallest member.  That member's later stretches
    # lie in other shards, so their sums enter at the last turn before each cut.
    owned = rows.join(facts.select("conv_id", "position", "leaf", "saving"), ["conv_id", "position"], "left").select(
        "conv_id", "position", "size", "stretch", "x", "y", "px", "py", F.coalesce("leaf", F.lit(0)).alias("leaves"), F.coalesce("saving", F.lit(0)).alias("saved"))
    later = Window.partitionBy("conv_id").orderBy(F.desc("stretch"))
    beyond = owned.where(F.col("size") > STRETCH).groupBy("conv_id", "stretch").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")).select(
        "conv_id", (F.col("stretch") * STRETCH - 1).alias("position"), F.sum("leaves").over(later).alias("more_leaves"), F.sum("saved").over(later).alias("more_saved"))
    shards = max(turns.sparkSession.sparkContext.defaultParallelism, rows.count() // SHARD_TURNS)
    local = owned.join(beyond, ["conv_id", "position"], "left").groupBy(
        F.pmod(F.xxhash64("conv_id", "stretch"), F.lit(shards)).alias("shard"), "x", "y", "px", "py", "position").agg(
        F.sum(F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"), F.sum(F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"))
    totals = local.groupBy("shard").applyInArrow(_subtree_totals, "x long, y long, leaves long, saved long").groupBy("x", "y").agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    every = given.select("conv_id")
    if conversations is not None:
        every = every.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    zero = F.lit(0).cast("long")
    ended = rows.where(F.col("position") == F.col("size") - 1).select("conv_id", "x", "y")
    turnless = every.distinct().join(ended.select("conv_id"), "conv_id", "left_anti").select("conv_id", zero.alias("x"), zero.alias("y"))
    pieces = ended.union(turnless).groupBy("x", "y", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = pieces.repartition("x", "y").sortWithinPartitions("x", "y", "range").select("x", "y", "ids").mapInArrow(_end_digests, "x long, y long, ends_sha256 string")

    top = every.agg(F.min("conv_id").alias("conv_id"), F.count_distinct("conv_id").alias("n_convs")).where("n_convs > 0").join(
        facts.agg(F.count_if((F.col("px") == 0) & (F.col("py") == 0)).alias("n_children"), F.coalesce(F.sum("leaf"), zero).alias("n_leaves"), F.coalesce(F.sum("saving"), zero).alias("saved_tokens")),
        F.lit(True)).select(zero.alias("x"), zero.alias("y"), "conv_id", zero.alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
                            "n_convs", "n_children", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), "saved_tokens")
    # A node may have very many children; they ask for its conv_id in 64 groups.
    group = F.pmod(F.xxhash64("x", "y"), F.lit(64)).alias("group")
    known = facts.select(F.col("x").alias("px"), F.col("y").alias("py"), F.col("conv_id").alias("parent_conv_id")).union(top.select("x", "y", "conv_id"))
    parents = facts.select("px", "py", group).distinct().join(known, ["px", "py"])
    below = facts.withColumn("group", group).join(parents, ["px", "py", "group"]).join(totals, ["x", "y"]).select(
        "x", "y", "conv_id", (F.col("position") + 1).alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    nobody = hashlib.sha256().hexdigest()
    return below.union(top).join(ends, ["x", "y"], "left").drop("x", "y").fillna(nobody, ["ends_sha256"])
