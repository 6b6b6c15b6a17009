"""Byte-level BPE encoding and decoding in fragments that no vocabulary token can cross.

Two neighbouring bytes that stand together in no vocabulary token can never be
merged, so a text may be cut between them, the fragments encoded on their own
and the ids joined.  Fragments repeat a lot, so each is encoded once and then
looked up; a text of any length costs memory for its ids only.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rinkgraph.llm.common import read

VOCABULARY = "byte_bpe_50k.json"
#: Bytes that a task may use to remember encoded fragments, and the longest one it remembers.  Frequent ones come early;
#: what doesn't fit any more is encoded again for each batch.
REMEMBERED, LONGEST_REMEMBERED = 24_000_000, 64
#: What a remembered fragment takes besides its own bytes and those of its ids.
ENTRY = 170
#: New fragments put into one call of the encoder.
TOGETHER = 100


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}


class FragmentCodec:
    """Encoder and decoder for one byte-level BPE vocabulary in the tokenizers library's JSON format."""

    def __init__(self, vocabulary: str):
        """``vocabulary`` is the JSON text."""
        # A task has one core, and each thread of the encoder's own would hold on to memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        letters, tokens = _byte_letters(), json.loads(vocabulary)
        of_id = {i: bytes(letters[c] for c in token) for token, i in tokens["model"]["vocab"].items()}
        of_id |= {t["id"]: t["content"].encode() for t in tokens["added_tokens"]}
        self.of_id = [of_id.get(i, b"") for i in range(max(of_id) + 1)]
        self.length = np.array([len(t) for t in self.of_id])
        joined = np.zeros((256, 256), bool)
        for token in self.of_id:
            for a, b in zip(token, token[1:]):
                joined[a, b] = True
        # The splitting into words, which comes before the merges, must see the same words on both sides of a cut.
        # That holds before white space that follows a visible character, and inside a run of letters or of digits.
        kind = np.zeros(256, np.int8)
        kind[0x21:0x7F] = 1
        letter = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B)])
        digit = np.isin(np.arange(256), [*range(0x30, 0x3A)])
        blank = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
        safe = (kind[:, None] == 1) & blank | letter[:, None] & letter | digit[:, None] & digit
        self.cut = (safe & ~joined).ravel()
        self.known: dict[bytes, bytes] = {}
        self.room = REMEMBERED

    def fragments(self, text: bytes) -> list[bytes]:
        """The text cut at every certain boundary."""
        data = np.frombuffer(text, np.uint8)
        at = np.flatnonzero(self.cut[data[:-1].astype(np.uint16) << 8 | data[1:]]) + 1 if len(data) > 1 else []
        ends = [*map(int, at), len(text)]
        return [text[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def _encode_new(self, new: list[bytes]) -> dict[bytes, bytes]:
        """Ids of fragments not seen before.

        Those that may stand side by side with a certain cut between them go to
        the encoder together; the tokens' lengths tell where each one ends.
        """
        joins = [f for f in new if f[0] == 0x20 and self.cut[f[-1] << 8 | 0x20]]
        alone = {*new}.difference(joins)
        calls = [joins[i:i + TOGETHER] for i in range(0, len(joins), TOGETHER)] + [[f] for f in alone]
        coded = self.tokenizer.encode_batch_fast([b"".join(c).decode() for c in calls], add_special_tokens=False)
        found = {}
        for call, code in zip(calls, coded, strict=True):
            ids = np.array(code.ids, "<u4")
            ends = np.searchsorted(np.cumsum(self.length[ids]), np.cumsum([len(f) for f in call])) + 1
            data, start = ids.tobytes(), 0
            for fragment, end in zip(call, (ends * 4).tolist(), strict=True):
                found[fragment] = data[start:end]
                start = end
        return found

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        cut = [self.fragments(t) if t else [] for t in texts]
        known = self.known
        found = self._encode_new(list({f for own in cut for f in own if f not in known}))
        coded = [b"".join([known[f] if f in known else found[f] for f in own]) for own in cut]
        if self.room > 0:
            for fragment, ids in found.items():
                if len(fragment) <= LONGEST_REMEMBERED and self.room > 0:
                    known[fragment] = ids
                    self.room -= len(fragment) + len(ids) + ENTRY
        return coded

    def decode(self, ids: bytes) -> str:
        """The text of the ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.of_id.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the text's token ids (binary, little-endian 32-bit) and the text decoded from them.

    The ids equal those of the tokenizers library for the whole text.  A null
    text counts as empty and has no ids.  All rows and columns stay; columns
    named like the new ones are replaced.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [f for f in docs.schema if f.name not in (ids, decoded)]
    if text in (ids, decoded):
        raise ValueError("the new columns must not replace the text they are made from")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = FragmentCodec(broadcast.value)  # one for each task: Spark keeps the worker, which must not keep this
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                coded = codec.encode([(t or "").encode() for t in batch.column(text).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(f.name) for f in kept), pa.array(coded, pa.binary()),
                     pa.array([codec.decode(c) for c in coded], pa.string())], [*(f.name for f in kept), ids, decoded])

    schema = docs.select(*(f.name for f in kept), F.lit(b"").alias(ids), F.lit("").alias(decoded)).schema
    return docs.select(*(f.name for f in kept)).mapInArrow(run, schema)


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The vocabulary file's text, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document: doc_id, n_tokens, and hashes of its ids and of the decoded text."""
    broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = FragmentCodec(broadcast.value)  # one for each task: Spark keeps the worker, which must not keep this
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                coded = codec.encode([(t or "").encode() for t in batch.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([len(c) // 4 for c in coded], pa.int64()),
                     pa.array([hashlib.sha256(c).hexdigest() for c in coded]),
                     pa.array([hashlib.sha256(codec.decode(c).encode()).hexdigest() for c in coded])],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and round-trip digests of all documents."""
    return encoding_digests(read(spark, tables_dir, "documents"), read_vocabulary())
