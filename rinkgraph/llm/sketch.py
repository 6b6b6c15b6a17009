"""A frequency sketch of one size for any corpus: how common a hash is, as one byte for each of its buckets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkgraph.llm.common import passing_shuffles
from rinkgraph.llm.words import U64

#: The sketch is packed in this many pieces, so that no task sums all of it.
PIECES = 64


def bucket(hashes: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Each hash's place in the sketch."""
    return (hashes >> U64(65 - len(sketch).bit_length())).astype(np.int64)


def frequency_sketch(texts: DataFrame, hashes: Callable[[pa.Array], np.ndarray], bits: int) -> np.ndarray:
    """Logarithmic counts of all hashes of all texts, for 2**bits buckets.

    0 stands for none, 1 for a bucket that one occurrence fell into, and each
    doubling beyond adds 6.  Every bucket's count is at least that of any hash
    in it, so a 1 proves that a hash occurs once.
    """
    width = (1 << bits) // PIECES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.int32)
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                found = (hashes(whole.column("text").slice(at, 2000)) >> U64(64 - bits)).astype(np.int64)
                place, n = np.unique(found, return_counts=True) if len(found) < len(total) // 4 else (
                    slice(None), np.bincount(found, minlength=len(total)))
                total[place] += n.astype(np.int32)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array(total[full])], ["bucket", "n"])

    def pack(key: tuple, part: pa.Table) -> pa.Table:
        codes = np.zeros(width, np.uint8)
        codes[part.column("bucket").to_numpy() % width] = np.minimum(255, 1 + 6 * np.log2(part.column("n").to_numpy()))
        return pa.table({"piece": pa.array([key[0].as_py()], pa.int32()), "codes": pa.array([codes.tobytes()], pa.binary())})

    counts = texts.select("text").mapInArrow(count, "bucket int, n int").groupBy("bucket").agg(F.sum("n").alias("n"))
    packed = counts.withColumn("piece", F.floor(F.col("bucket") / width).cast("int")).groupBy("piece").applyInArrow(pack, "piece int, codes binary")
    sketch = np.zeros((PIECES, width), np.uint8)
    with passing_shuffles(texts.sparkSession):
        for row in packed.collect():
            sketch[row.piece] = np.frombuffer(row.codes, np.uint8)
    return sketch.ravel()
