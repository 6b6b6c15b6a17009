"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A three-letter sequence binds
the vectors of its letters, each permuted by its place, into one vector by
multiplication.  A text is the sum of its sequences' vectors, a language the sum
of its texts, and a text gets the language whose profile has the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkgraph.llm.common import read, remainder

DIMENSIONS = 512
LETTERS = 64
UNKNOWN = "und"
FOLDS = 5


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """The symbol of each code point: 0 for anything but letters, 1-26 for a-z, and the rest shared by other letters."""
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + low * 2654435761 % 2**32 % (LETTERS - 27)
    return table


@lru_cache(maxsize=1)
def _vectors() -> list[np.ndarray]:
    """For each place in a sequence, all letters' vectors, permuted once more for each place."""
    base = np.random.default_rng(1).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
    return [np.ascontiguousarray(np.roll(base, place, axis=1)) for place in range(3)]


def _bind(sequences: np.ndarray) -> np.ndarray:
    first, second, third = _vectors()
    return first[sequences // LETTERS**2] * second[sequences // LETTERS % LETTERS] * third[sequences % LETTERS]


def letter_sequences(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct three-letter sequences and their counts; a word's edge counts as a letter."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _symbols()[points]
    if not letters.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    letters = np.r_[0, letters, 0].astype(np.int32)
    letters = letters[np.r_[True, (letters[1:] > 0) | (letters[:-1] > 0)]]  # one edge between words
    codes = (letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:] if len(letters) > 2 else letters[:1]
    return np.unique(codes, return_counts=True)


class LanguageProfiles:
    """Language names and their unit vectors; centred, so that what all languages share does not count."""

    def __init__(self, names: list[str], profiles: np.ndarray):
        """``profiles`` has the summed vectors of each language's texts."""
        self.names = names
        unit = profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-12)
        self.common = unit.mean(axis=0) if len(names) > 1 else np.zeros(profiles.shape[1])
        rest = unit - self.common
        self.profiles = (rest / np.maximum(np.linalg.norm(rest, axis=1, keepdims=True), 1e-12)).astype(np.float32)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its cosine, from 0 to 1; `und` and 0 for a text without letters or if nothing was learned."""
        sequences, counts = letter_sequences(text or "")
        if not len(sequences) or not self.names:
            return UNKNOWN, 0.0
        vector = np.zeros(DIMENSIONS, np.float32)
        for at in range(0, len(sequences), 2048):
            vector += counts[at:at + 2048].astype(np.float32) @ _bind(sequences[at:at + 2048]).astype(np.float32)
        vector = vector / max(float(np.linalg.norm(vector)), 1e-12) - self.common
        cosines = self.profiles @ vector.astype(np.float32) / max(float(np.linalg.norm(vector)), 1e-12)
        best = int(np.argmax(cosines))
        return self.names[best], float(min(1.0, max(0.0, cosines[best])))


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageProfiles:
    """Profiles from all rows with a language.

    The tasks count three-letter sequences, of which there are at most 64**3,
    and Spark sums them per language; the profile is the counts' weighted sum.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text_, lang_ in zip(batch.column("text"), batch.column("lang"), strict=True):
                sequences, counts = letter_sequences(text_.as_py() or "")
                total = totals.setdefault(lang_.as_py(), np.zeros(LETTERS**3, np.int64))
                total[sequences] += counts
        for lang_, total in totals.items():
            vector = np.zeros(DIMENSIONS)
            found = np.flatnonzero(total)
            for at in range(0, len(found), 4096):
                vector += total[found[at:at + 4096]] @ _bind(found[at:at + 4096]).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang_] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()), pa.array(vector)], ["lang", "place", "value"])

    known = docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).where("lang is not null")
    sums = known.mapInArrow(count, "lang string, place int, value double").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    profiles: dict[str, np.ndarray] = {}
    for row in sums.toLocalIterator():  # one vector per language
        profiles.setdefault(row.lang, np.zeros(DIMENSIONS))[row.place] = row.value
    names = sorted(profiles)
    return LanguageProfiles(names, np.array([profiles[n] for n in names]).reshape(len(names), DIMENSIONS))


def identify(docs: DataFrame, profiles: LanguageProfiles, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score.  All rows and columns stay; columns of these names are replaced."""
    model = docs.sparkSession.sparkContext.broadcast(profiles)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.value.predict(t.as_py()) for t in batch.column(text)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [*kept, "lang_pred", "score"])

    rows = docs.select(*kept, *([] if text in kept else [text]))
    return rows.mapInArrow(run, docs.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents in a recognisable language, learned from those that name theirs; all columns stay.

    A document without a language gets the predicted one.  A document goes if
    its text is null or has no letters.  If no document
    names a language, every document with letters stays.
    """
    if not docs.where("lang is not null").isEmpty():
        named = identify(docs, learn_profiles(docs))
        return named.where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)
    return docs.where(F.col("text").rlike(r"\p{L}"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language by profiles learned from four fifths of the documents."""
    docs = read(spark, tables_dir, "documents")
    held_out = remainder("doc_id", FOLDS) == 0
    profiles = learn_profiles(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles).select("doc_id", "held_out", "lang_pred", "score")
