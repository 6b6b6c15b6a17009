import hashlib

from pyspark.sql import functions as F

from rinkgraph.llm.merkle import BLOCK, GrowingTree, fold, manifest, path_digest, record_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """Root and witnesses by hashing level after level."""
    level, own, paths = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for leaf, at in enumerate(own):
            run = at // 16 * 16
            paths[leaf].append(("".join(level[run:at]), "".join(level[at + 1:run + 16])))
        level = [sha("".join(level[i:i + 16])) for i in range(0, len(level), 16)]
        own = [at // 16 for at in own]
    return level[0], paths


def test_growing_tree_equals_plain_tree():
    for size in (1, 2, 15, 16, 17, 256, 257, 300):
        leaves = [sha(str(i)) for i in range(size)]
        tree = GrowingTree()
        for leaf in leaves:
            tree.append(leaf)
        root, paths = plain_tree(leaves)
        assert tree.root() == root
        assert [[(s["left"], s["right"]) for s in tree.witness(i)] for i in range(size)] == paths


def test_manifest_of_large_small_and_missing_sources(spark):
    sources = {"big": 2 * BLOCK + 5, "é": 17, "b": 1, None: 3, "": 2}
    rows = [(n, s, "x", "y") for s, size in sources.items() for n in range(size)] + [(None, "b", "x", "y"), (0, "b", "x", "y")]
    records = spark.createDataFrame(rows, "doc_id long, source string, root string, position string").repartition(7)
    got = manifest(records.withColumn("digest", record_digest(F.col("doc_id"), F.col("source"))), "digest")
    assert got.columns == ["doc_id", "source", "position", "digest", "subroot", "root", "path"]
    seen = {}
    for r in got.select("*", path_digest(F.col("path")).alias("proof"), fold(F.col("digest"), F.col("path")).alias("folded"),
                        fold(F.lit("0" * 64), F.col("path")).alias("wrong")).collect():
        assert r.folded == r.root != r.wrong and r.position == "y"
        seen.setdefault(r.source, []).append((r.doc_id is not None, r.doc_id, r.digest, r.subroot, r.proof, r.root))
    order = sorted(seen, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf[2] for leaf in sorted(seen[s])]) for s in order}
    root, tops = plain_tree([trees[s][0] for s in order])
    for s, top in zip(order, tops, strict=True):
        proofs = [sha("".join(a + b for a, b in path + top)) for path in trees[s][1]]
        assert [leaf[3:] for leaf in sorted(seen[s])] == [(trees[s][0], proof, root) for proof in proofs]


def test_record_digest_tells_nulls_and_lengths_apart(spark):
    rows = spark.createDataFrame([("é", None), ("", "-"), (None, "")], "a string, b string")
    assert [r[0] for r in rows.select(record_digest(F.col("a"), F.col("b"))).collect()] == [sha("2:é-"), sha("0:1:-"), sha("-0:")]


def test_empty_table(spark):
    assert manifest(spark.createDataFrame([], "doc_id long, source string, digest string")).count() == 0
