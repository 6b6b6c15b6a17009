"""Toxicity by subword embeddings: words share vectors with their misspellings.

A word is the average of its character n-grams' vectors, a passage the average
of its words, and a linear softmax over that average tells how toxic it is.  A
document is as toxic as its worst passage, so a long text hides nothing.  The
vectors and the softmax are trained together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkgraph.llm.common import read, remainder
from rinkgraph.llm.words import column_bytes

#: Lengths of the character n-grams in bytes, a word's edges included; the shortest suits every word.
GRAMS = (3, 5, 7)
BUCKETS = 1 << 17
DIMENSIONS = 8
#: Words averaged at a time.
PASSAGE = 3
#: The model is fitted on at most this many labelled texts, drawn by a hash of their ids, and on at most this many bytes.
SAMPLE_ROWS, SAMPLE_BYTES = 6_000, 16_000_000
#: Longer texts are scored, but the model isn't fitted on them.
LONGEST_FITTED = 100_000
FOLDS = 5
#: Texts of one training step, passes over the sample, and sizes of the steps.
BATCH, PASSES, VECTOR_STEP, SOFTMAX_STEP = 64, 10, 0.3, 0.1
#: Bytes scored at a time.
SLICE = 1 << 20


def _folded() -> np.ndarray:
    """Each byte in lower case; 0 for ASCII characters that separate words."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = [ord(chr(b).lower()) if chr(b).isalnum() else 0 for b in range(128)]
    return table


_FOLDED = _folded()


class Words:
    """The words of a text column: where each row's begin, and the buckets of their n-grams."""

    def __init__(self, column: pa.Array):
        data, bounds = column_bytes(column)
        padded = np.insert(_FOLDED[data], bounds, 0)  # a separator before each row and after the last
        inside = padded > 0
        self.start = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        self.end = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        self.rows = np.searchsorted(self.start, bounds + np.arange(len(bounds)))
        length = self.end - self.start
        self.counts = [np.maximum(0, length + 3 - n) for n in GRAMS]
        self.total = np.sum(self.counts, axis=0)
        self.buckets = []
        code = np.zeros(len(padded), np.uint64)
        for place in range(max(GRAMS)):
            code[:len(padded) - place] = code[:len(padded) - place] * np.uint64(257) + padded[place:]
            if place + 1 in GRAMS:
                spread = (code + np.uint64(place)) * np.uint64(0x9E3779B97F4A7C15)
                self.buckets.append((spread >> np.uint64(65 - BUCKETS.bit_length())).astype(np.int32))

    def averages(self, values: np.ndarray) -> np.ndarray:
        """Each word's average of a number that every bucket has."""
        total = np.zeros(len(self.start))
        for buckets, count in zip(self.buckets, self.counts, strict=True):
            sums = np.r_[0.0, np.cumsum(values[buckets], dtype=np.float64)]
            total += np.where(count > 0, sums[self.start - 1 + count] - sums[self.start - 1], 0)
        return total / self.total

    def worst_passages(self, values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each row the passage of ``size`` words (all, if fewer) with the highest average: first word, end, average.

        A row without words has an empty passage and the average 0.
        """
        first, stop = self.rows[:-1], self.rows[1:]
        sums = np.r_[0.0, np.cumsum(self.averages(values))]
        at = np.arange(len(self.start))
        row_end = np.repeat(stop, stop - first)
        end = np.minimum(at + size, row_end)
        mean = (sums[end] - sums[at]) / (end - at)
        mean[(at + size > row_end) & (at != np.repeat(first, stop - first))] = -np.inf
        best, top = first.copy(), np.zeros(len(first))
        filled = np.flatnonzero(stop > first)
        if len(filled):
            top[filled] = np.maximum.reduceat(mean, first[filled])
            hits = np.flatnonzero(mean == np.repeat(top, stop - first))
            best[filled] = hits[np.searchsorted(hits, first[filled])]
        return best, np.minimum(best + size, stop), top

    def grams(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All n-gram buckets of some words, and for each which of ``words`` it belongs to."""
        found, owner = [], []
        for buckets, count in zip(self.buckets, self.counts, strict=True):
            n = count[words]
            of = np.repeat(np.arange(len(words)), n)
            found.append(buckets[self.start[words][of] - 1 + np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)])
            owner.append(of)
        return np.concatenate(found), np.concatenate(owner)


@dataclass
class ToxicityModel:
    """A vector for each n-gram bucket, and the softmax weights of the two labels."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def margins(self) -> np.ndarray:
        """What each bucket adds to label 1 against label 0; averaging them is the same as averaging the vectors first."""
        return self.vectors @ (self.weights[:, 1] - self.weights[:, 0])


def train(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Fits vectors and softmax together on the worst passage of each text, as the model sees it at that step.

    Step sizes follow the recent slopes of all vectors at once, not each vector's
    own, so an n-gram that only a few texts have moves little.
    """
    random = np.random.default_rng(seed)
    model = ToxicityModel(random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32),
                          random.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2))
    order = random.permutation(len(labels))
    batches = [(Words(texts.take(pa.array(rows))), np.eye(2)[labels[rows]])
               for rows in (order[i:i + BATCH] for i in range(0, len(order), BATCH))]
    steep, past = 0.0, [np.full(part.shape, 1e-8) for part in (model.weights, model.bias)]
    for _ in range(PASSES):
        for i in random.permutation(len(batches)):
            words, wanted = batches[i]
            first, end, _ = words.worst_passages(model.margins(), PASSAGE)
            count = end - first
            row = np.repeat(np.arange(len(first)), count)
            chosen = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(len(row))
            buckets, owner = words.grams(chosen)
            share, row = (1 / (words.total[chosen] * count[row]))[owner], row[owner]
            average = np.stack([np.bincount(row, share * model.vectors[buckets, d], len(first)) for d in range(DIMENSIONS)], axis=1)
            raw = average @ model.weights + model.bias
            chance = np.exp(raw - raw.max(axis=1, keepdims=True))
            error = (chance / chance.sum(axis=1, keepdims=True) - wanted) / len(first)
            back = error @ model.weights.T
            used, place = np.unique(buckets, return_inverse=True)
            slope = np.stack([np.bincount(place, share * back[row, d], len(used)) for d in range(DIMENSIONS)], axis=1)
            steep = 0.9 * steep + 0.1 * (slope**2).max(initial=0)
            model.vectors[used] -= VECTOR_STEP * slope / np.sqrt(steep + 1e-12)
            for part, change, seen in zip((model.weights, model.bias), (average.T @ error, error.sum(axis=0)), past, strict=True):
                seen += change**2
                part -= SOFTMAX_STEP * change / np.sqrt(seen)
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic") -> ToxicityModel:
    """A model from the documents that ``labels`` marks 0 or 1.

    A document labelled both ways counts as toxic.  Null ids, texts and labels
    are left out.  Of many labels a sample is used, see SAMPLE_ROWS; only its
    texts leave the executors.  Without labelled texts every score is 0.5.
    """
    order = F.xxhash64("id")
    chosen = (labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
              .where("id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
              .orderBy(order, "id").limit(SAMPLE_ROWS))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where(F.octet_length("text") <= LONGEST_FITTED).join(
        F.broadcast(chosen), "id").orderBy(order, "id", "text")
    texts, found, size = [], [], 0
    for row in rows.toLocalIterator():
        size += len(row.text.encode())
        if size > SAMPLE_BYTES:
            break
        texts.append(row.text)
        found.append(row.label)
    if not texts:
        return ToxicityModel(np.zeros((BUCKETS, DIMENSIONS), np.float32), np.zeros((DIMENSIONS, 2)), np.zeros(2))
    return train(pa.array(texts, pa.large_string()), np.array(found))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with score, the probability that the text is toxic, and predicted (1 from 0.5 on).

    Texts are scored whole.  A text without words, null included, gets what the
    softmax says about an average of nothing.  All rows and columns stay;
    columns named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.margins(), float(model.bias[1] - model.bias[0])))
    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    if text not in kept:
        raise ValueError("the new columns must not replace the text that is scored")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margins, bias = shared.value
        for batch in batches:
            _, bounds = column_bytes(batch.column(text))
            cuts = np.unique(np.r_[0, np.searchsorted(bounds, np.arange(SLICE, max(bounds[-1], 1), SLICE)), batch.num_rows])
            top = [Words(batch.column(text).slice(a, b - a)).worst_passages(margins, PASSAGE)[2] for a, b in zip(cuts, cuts[1:])]
            score = 1 / (1 + np.exp(-np.clip(np.concatenate([*top, np.zeros(0)]) + bias, -500, 500)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], [*kept, "score", "predicted"])

    schema = docs.select(*kept, F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).schema
    return docs.select(*kept).mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, by a model of the labels of four fifths of the documents."""
    docs = read(spark, tables_dir, "documents")
    held_out = remainder("doc_id", FOLDS) == 0
    model = learn_toxicity(docs.where(~held_out), read(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select("doc_id", "held_out", "score", "predicted")
