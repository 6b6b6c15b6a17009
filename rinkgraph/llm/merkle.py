"""A Merkle manifest of a dataset, with a witness for every record.

Records are leaves of one tree per source, whose roots are the leaves of a last
tree.  A tree grows by appending.  A new node gets a partial witness, the
siblings before it, and each later sibling extends the witnesses of its run.
Trees are cut into aligned blocks that tasks grow on their own; the blocks'
roots are then appended like leaves.
"""

from __future__ import annotations

import hashlib
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkgraph.llm.common import number_rows, stage

#: Nodes that share a parent, levels that a block closes, and so leaves in a block.
RUN, LEVELS = 16, 3
BLOCK = RUN**LEVELS
PATH = "array<struct<left: string, right: string>>"


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record: each value's length in bytes, a colon and the value; `-` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its witness lead to."""
    return F.aggregate(path, digest, lambda low, step: F.sha2(F.concat(step["left"], low, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a witness, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


class GrowingTree:
    """A tree that grows by appended nodes, with a witness for each of them."""

    def __init__(self) -> None:
        #: For every level its nodes: siblings to the left, own digest, siblings to the right as far as they have come.
        self.levels: list[list[list[str]]] = [[]]

    def append(self, digest: str, level: int = 0) -> None:
        """Adds a node; a run that is full becomes a node of the next level."""
        if level == len(self.levels):
            self.levels.append([])
        nodes = self.levels[level]
        run = nodes[len(nodes) // RUN * RUN:]
        for node in run:
            node[2] += digest
        nodes.append([run[-1][0] + run[-1][1] if run else "", digest, ""])
        if len(nodes) % RUN == 0:
            self._close(level)

    def _close(self, level: int) -> None:
        left, digest, _ = self.levels[level][-1]
        self.append(hashlib.sha256((left + digest).encode()).hexdigest(), level + 1)

    def root(self, least: int = 0) -> str:
        """Closes what is open, up to a single node on level ``least`` or higher."""
        for level in count():
            if len(self.levels[level]) == 1 and level >= least:
                self.levels = self.levels[:level + 1]
                return self.levels[level][0][1]
            if len(self.levels[level]) % RUN:
                self._close(level)

    def witness(self, leaf: int) -> list[dict[str, str]]:
        """The siblings on the way from a leaf to the root."""
        return [{"left": nodes[leaf // RUN**level][0], "right": nodes[leaf // RUN**level][2]}
                for level, nodes in enumerate(self.levels[:-1])]


def _grown(block: pa.Table) -> tuple[GrowingTree, str]:
    """The tree of a block's nodes, given in order; a block among others always closes the same number of levels."""
    tree = GrowingTree()
    for digest in block.column("digest").to_pylist():
        tree.append(digest)
    return tree, tree.root(LEVELS if block.column("size")[0].as_py() > BLOCK else 0)


def _block_roots(nodes: DataFrame) -> DataFrame:
    """Each block's root as a node of the tree above: tree, position, size, digest."""
    def close(key: tuple, block: pa.Table) -> pa.Table:
        size = -(-block.column("size")[0].as_py() // BLOCK)
        return pa.table({"tree": pa.array([key[0].as_py()], pa.string()), "position": pa.array([key[1].as_py()], pa.int64()),
                         "size": pa.array([size], pa.int64()), "digest": pa.array([_grown(block.sort_by("position"))[1]], pa.string())})

    return stage(nodes.select("tree", F.floor(F.col("position") / BLOCK).alias("block"), "position", "size", "digest")
                 .groupBy("tree", "block").applyInArrow(close, "tree string, position long, size long, digest string"), "block-roots")


def _extended(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with their witness and top, from those of the block roots in ``above``."""
    kept = [f for f in nodes.schema if f.name not in ("size", "digest")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "digest string", f"path {PATH}", "top string"])

    def extend(key: tuple, block: pa.Table, root: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        tree, _ = _grown(block)
        rest = root.column("path")[0].as_py()
        paths = pa.array([tree.witness(i) + rest for i in range(len(block))], pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))
        top = pa.array([root.column("top")[0].as_py()] * len(block), pa.string())
        return block.select([*(f.name for f in kept), "digest"]).append_column("path", paths).append_column("top", top)

    block = F.floor(F.col("position") / BLOCK)
    return nodes.groupBy("tree", block.alias("block")).cogroup(
        above.select("tree", F.col("position").alias("block"), "path", "top").groupBy("tree", "block")).applyInArrow(extend, schema)


def _witnesses(nodes: DataFrame) -> DataFrame:
    """tree, position, path and top (the tree's root) of the nodes of any number of trees."""
    if nodes.where("size > 1").isEmpty():
        return nodes.select("tree", "position", F.array().cast(PATH).alias("path"), F.col("digest").alias("top"))
    return _extended(nodes, _witnesses(_block_roots(nodes))).select("tree", "position", "path", "top")


def manifest(records: DataFrame, digest: str = "digest", order: str = "doc_id", source: str = "source") -> DataFrame:
    """``records`` with subroot, root and path, the witness that leads from the record's digest to the root.

    ``digest`` names the column of hexadecimal digests, see `record_digest`.
    Leaves stand in the order of ``order`` (null first, then by digest), sources
    in the order of their bytes (null first, a source of its own).  Repeated
    rows are leaves of their own.  ``fold(digest, path)`` gives the root, and any
    other value shows a changed record.  An empty table gives an empty result.
    Other columns stay, so leave out texts: rows are moved three times.
    """
    names = [f"_{i}" for i in range(len(records.columns))]  # so that no column clashes with those used here
    rows = stage(records.select(
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("tree"), F.col(order).alias("order"),
        F.col(digest).alias("digest"), *(F.col(f"`{c}`").alias(n) for c, n in zip(records.columns, names, strict=True))), "records")
    leaves = number_rows(rows, "tree", ["order", "digest"], drop=("order",))
    upper = stage(_witnesses(_block_roots(leaves)), "upper-witnesses")
    roots = number_rows(upper.groupBy("tree").agg(F.min("top").alias("digest")).select(
        F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), "tree", ["of"])
    tops = _witnesses(roots).join(roots.select("position", "of", F.col("digest").alias("subroot")), "position").select(
        F.col("of").alias("tree"), "subroot", F.col("path").alias("last"), F.col("top").alias("root"))
    above = stage(upper.join(tops, "tree").select("tree", "position", F.concat("path", "last").alias("path"),
                                                  F.concat("subroot", "root").alias("top")), "block-witnesses")
    kept = [F.col(n).alias(c) for c, n in zip(records.columns, names, strict=True) if c not in ("subroot", "root", "path")]
    return _extended(leaves, above).select(*kept, F.substring("top", 1, 64).alias("subroot"), F.substring("top", 65, 64).alias("root"), "path")
