"""Scoring texts with a hidden Markov language model trained by Baum-Welch.

Tokens are lower-cased words and one end mark per text.  The states emit
symbols: each of the most frequent words is one, and every other word belongs to
a class set by its last two bytes, inside which it has its smoothed share of the
corpus counts.  So every word of the corpus has its own probability while the
model that the tasks hold keeps one size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkgraph.llm.common import read, remainder, stage
from rinkgraph.llm.words import column_bytes, word_spans

STATES = 8
ITERATIONS = 6
#: Words with a symbol of their own, word classes, and the end mark's symbol.
WORDS, CLASSES = 16_384, 1024
END, SYMBOLS = WORDS + CLASSES, WORDS + CLASSES + 1
#: At most so many words can hold more than this fraction of all tokens; their counts go to every task.
FREQUENT = 1 << 20
#: Training cuts texts into stretches of this many tokens; each goes on from the last one's forward state.
STRETCH = 256
HELD_OUT = 2


def _classes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    last = data[ends - 1].astype(np.int64)
    before = np.where(ends - starts > 1, data[np.maximum(ends - 2, 0)], 0)
    return (last & 31) * 32 + (before & 31)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = column_bytes(batch.column("text"))
        starts, ends, hashes = word_spans(data, bounds)
        word, first, n = np.unique(hashes, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(word.view(np.int64)), pa.array(_classes(data, starts[first], ends[first]).astype(np.int32)), pa.array(n.astype(np.int64))],
            ["word", "class", "n"])


@dataclass
class Counts:
    """What tasks need of the corpus counts: the frequent words, sorted by hash, and each class's total."""

    words: np.ndarray
    log_count: np.ndarray
    symbol: np.ndarray
    class_log_total: np.ndarray
    end_log_count: float


def _encode(counts) -> object:
    """Per text: its symbols, its sums over frequent words, and the hashes of its other words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c: Counts = counts.value
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                data, bounds = column_bytes(batch.column("text"))
                starts, ends, hashes = word_spans(data, bounds)
                rows = batch.num_rows
                first = np.searchsorted(starts, bounds)
                row = np.repeat(np.arange(rows), np.diff(first))
                place = np.searchsorted(c.words, hashes)
                place[place == len(c.words)] = 0
                known = c.words[place] == hashes if len(c.words) else np.zeros(len(hashes), bool)
                kind = _classes(data, starts, ends)
                own = np.where(known, c.symbol[place], -1) if len(c.words) else np.full(len(hashes), -1)
                symbol = np.where(own >= 0, own, WORDS + kind)
                log_count = np.where(known, c.log_count[place], 0.0) if len(c.words) else np.zeros(len(hashes))
                within = np.where(own >= 0, 0.0, log_count - c.class_log_total[kind])
                tokens = np.insert(symbol, first[1:], END).astype("<u2")
                spans = (first + np.arange(rows + 1)) * 2
                rare = ~known
                rare_first = np.r_[0, np.cumsum(np.bincount(row[rare], minlength=rows))]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(first) + 1),
                    pa.array(np.bincount(row, known, rows).astype(np.int64)), pa.array(np.bincount(row, log_count, rows) + c.end_log_count), pa.array(np.bincount(row, within, rows)),
                    pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(spans.astype(np.int32)), pa.py_buffer(tokens)]),
                    pa.ListArray.from_arrays(pa.array(rare_first.astype(np.int32)), pa.array(hashes[rare].view(np.int64))),
                ], ["doc_id", "held_out", "n_tokens", "known", "base", "within", "symbols", "rare"])
    return run


@dataclass
class Model:
    """Start, transition and emission probabilities; emissions by symbol, then state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def expected_counts(model: Model, symbols: np.ndarray, lengths: np.ndarray, before: np.ndarray | None = None,
                    after: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch's expected starts, moves and emissions of sequences (one per row, padded on the right).

    With ``before``, the forward states that the rows go on from, the rows have
    no starts but a move to their first symbol.  ``after`` receives their last
    forward states.
    """
    rows, steps = symbols.shape
    states = len(model.start)
    valid = np.arange(steps)[:, None] < lengths
    seen = model.emit[symbols.T]
    seen[~valid] = 1.0
    forward, scale = np.empty((steps, rows, states)), np.empty((steps, rows, 1))
    now = (model.start if before is None else before @ model.move) * seen[0]
    for t in range(steps):
        if t:
            now = forward[t - 1] @ model.move * seen[t]
        scale[t] = now.sum(axis=1, keepdims=True)
        np.divide(now, scale[t], out=forward[t])
    if after is not None:
        after[:] = forward[lengths - 1, np.arange(rows)]
    moves = np.zeros((states, states))
    back, posterior = np.ones((rows, states)), np.empty_like(forward)
    posterior[-1] = forward[-1]
    for t in range(steps - 1, 0, -1):
        ahead = seen[t] * back / scale[t]
        moves += forward[t - 1].T @ (ahead * valid[t][:, None])
        back = ahead @ model.move.T
        np.multiply(forward[t - 1], back, out=posterior[t - 1])
    if before is not None:
        moves += before.T @ (seen[0] * back / scale[0])
    at = symbols.T[valid]
    weight = posterior[valid]
    emits = np.stack([np.bincount(at, weight[:, k], len(model.emit)) for k in range(states)], axis=1)
    return posterior[0].sum(axis=0) * (before is None), moves * model.move, emits


def text_counts(model: Model, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The expected starts, moves and emissions of whole texts, flat and in this order, one stretch after the other."""
    sums = np.zeros(model.start.size + model.move.size + model.emit.size)
    states = np.empty((len(lengths), len(model.start)))
    for done in range(0, int(lengths.max(initial=0)), STRETCH):
        left = np.flatnonzero(lengths > done)
        left = left[np.argsort(np.minimum(lengths[left] - done, STRETCH), kind="stable")]
        for at in range(0, len(left), 512):
            part = left[at:at + 512]
            length = np.minimum(lengths[part] - done, STRETCH)
            grid = starts[part][:, None] + done + np.arange(length.max())
            after = np.empty((len(part), len(model.start)))
            sums += np.concatenate([x.ravel() for x in expected_counts(
                model, symbols[np.minimum(grid, len(symbols) - 1)], length, states[part] if done else None, after)])
            states[part] = after
    return sums


def log10_likelihood(model: Model, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Exact log10 probability of each sequence by the scaled forward recursion; sequences have at least one symbol."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    total = np.zeros(len(order))
    now = np.tile(model.start, (len(order), 1))
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")  # longer than t
    for t, n in enumerate(active.tolist()):
        now = (now[:n] @ model.move if t else now[:n]) * model.emit[symbols[starts[:n] + t]]
        scale = now.sum(axis=1)
        now /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty_like(total)
    out[order] = total
    return out


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All symbols of a batch, and where each row's start and how many it has."""
    lengths = np.array([len(v.as_buffer()) for v in column], np.int64) // 2
    data = b"".join(v.as_buffer() for v in column)
    return np.frombuffer(data, "<u2").astype(np.int64), np.r_[0, np.cumsum(lengths)[:-1]].astype(np.int64), lengths


def train(coded: DataFrame, share: np.ndarray, states: int = STATES, iterations: int = ITERATIONS, seed: int = 0) -> Model:
    """Baum-Welch over all rows of ``coded`` (symbols: binary); ``share`` is the symbols' share of the corpus.

    Every task sums the expected counts of its rows, Spark adds them up per
    parameter, and the new model goes back to the tasks.  The first model has
    the corpus shares with noise, and states that tend to stay.
    """
    rng = np.random.default_rng(seed)
    emit = share[:, None] * rng.gamma(2.0, size=(len(share), states))
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + np.eye(states) * 0.9, emit / emit.sum(axis=0))
    sizes = [states, states * states, len(share) * states]
    for _ in range(iterations):
        current = coded.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], current=current) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(sum(sizes))
            for batch in batches:
                sums += text_counts(current.value, *_flat(batch.column("symbols")))
            full = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array(sums[full])], ["parameter", "value"])

        table = coded.select("symbols").mapInArrow(expect, "parameter int, value double").groupBy("parameter").agg(
            F.sum("value").alias("value")).toArrow()  # one row per parameter of the model
        sums = np.zeros(sum(sizes))
        sums[table.column("parameter").to_numpy()] = table.column("value").to_numpy()
        starts, moves, emits = np.split(sums, np.cumsum(sizes)[:-1])
        moves = moves.reshape(states, states) + 0.1
        emits = emits.reshape(-1, states) + 10 * share[:, None]
        model = Model((starts + 1) / (starts + 1).sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))
        current.unpersist()
    return model


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", states: int = STATES,
                iterations: int = ITERATIONS) -> DataFrame:
    """One row per text: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from the rows where ``held_out`` is false.  ``score`` is
    its log10 probability of the whole text, ``base_score`` that of single
    words with one added to each count and one unseen word.  A null text counts
    as empty and has the end mark alone.  Without training rows nothing is known
    and all symbols are equally likely.  Repeated rows are scored each, and
    extra columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    training = texts.where("not held_out")
    words = stage(training.select("text").mapInArrow(_count_words, "word long, class int, n long").groupBy("word").agg(
        F.sum("n").alias("n"), F.min("class").alias("class")), "word-counts")
    texts_seen = training.count()
    per_class = words.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    train_tokens = sum(r.n for r in per_class) + texts_seen
    vocabulary = sum(r.words for r in per_class) + (texts_seen > 0)
    own = words.orderBy(F.desc("n"), "word").limit(WORDS).toArrow()
    frequent = words.where(F.col("n") * FREQUENT >= train_tokens).select("word", "n").toArrow()

    # The frequent words and the WORDS most frequent ones, which may be rarer than that in a small corpus.
    hashes, first = np.unique(np.concatenate([t.column("word").to_numpy() for t in (own, frequent)]).view(np.uint64), return_index=True)
    n = np.concatenate([t.column("n").to_numpy() for t in (own, frequent)])[first]
    symbol = np.where(first < own.num_rows, first, -1)
    class_n, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in per_class:
        class_n[r["class"]], class_words[r["class"]] = r.n, r.words
    np.subtract.at(class_n, own.column("class").to_numpy(), own.column("n").to_numpy())
    np.subtract.at(class_words, own.column("class").to_numpy(), 1)
    counts = sc.broadcast(Counts(hashes, np.log10(n + 1), symbol, np.log10(class_n + class_words + 1), float(np.log10(texts_seen + 1))))
    share = np.ones(SYMBOLS)  # one is added to every symbol
    share[:own.num_rows] += own.column("n").to_numpy()
    share[WORDS:END] += class_n
    share[own.num_rows:WORDS] = 0
    share[END] += texts_seen

    coded = stage(texts.mapInArrow(_encode(counts), f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, held_out boolean"
                                   ", n_tokens long, known long, base double, within double, symbols binary, rare array<long>")
                  .withColumn("row", F.monotonically_increasing_id()), "coded-texts")
    model = sc.broadcast(train(coded.where("not held_out"), share / share.sum(), states, iterations))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(log10_likelihood(model.value, *_flat(batch.column("symbols"))))], ["of", "likelihood"])

    likelihood = coded.select("row", "symbols").mapInArrow(score, "of long, likelihood double")
    rare = coded.select("row", F.explode("rare").alias("word")).join(words.select("word", "n"), "word").groupBy("row").agg(
        F.sum(F.log10(F.col("n") + 1)).alias("rare"), F.count(F.lit(1)).alias("rare_known"))
    texts_ = coded.drop("rare", "symbols").join(likelihood, F.col("row") == F.col("of")).join(rare, "row", "left").na.fill(0, ["rare", "rare_known"])
    total = float(np.log10(train_tokens + vocabulary + 1))
    return texts_.select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.col("rare_known") + int(texts_seen > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("rare") - F.col("n_tokens") * total).alias("base_score"),
        (F.col("likelihood") + F.col("within") + F.col("rare")).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a model that saw six sevenths of them."""
    return score_texts(read(spark, tables_dir, "documents"), remainder("doc_id", 7) == HELD_OUT)
