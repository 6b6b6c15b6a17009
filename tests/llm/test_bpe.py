import os
import random

import numpy as np
from texts import table
from tokenizers import Tokenizer

from rinkgraph.llm.bpe import FragmentCodec, encode, encoding_digests, read_vocabulary

PIECES = ["a", "b ", "'s", "'S", " 'll", "don't", "  ", "\n", "\t", "\x1c", "\x85", " ", "　", "é", "漢", "🙂", "0x", "qz", "QJ",
          "12", "<|endoftext|>", "<|", "!?", ".", "—", "word", " Word", "\r\n"]


def test_same_ids_as_whole_texts():
    vocabulary = read_vocabulary(os.environ["TOKENIZER_DIR"])
    codec, whole = FragmentCodec(vocabulary), Tokenizer.from_str(vocabulary)
    rng = random.Random(1)
    texts = ["", *("".join(rng.choices(PIECES, k=rng.randrange(30))) for _ in range(5000)), "x" * 20000, "ab qz" * 20000]
    for text, got in zip(texts, codec.encode([t.encode() for t in texts]), strict=True):
        ids = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(got, "<u4").tolist() == ids, repr(text[:50])
        assert codec.decode(got) == whole.decode(ids, skip_special_tokens=False)
    assert len(codec.fragments(b"one two qzj")) > 3


def test_columns_and_empty_texts(spark):
    docs = table(spark, [(1, None), (2, ""), (None, "hello world"), (4, "hello world")])
    got = encode(docs, read_vocabulary()).collect()
    assert [r.decoded for r in got] == ["", "", "hello world", "hello world"] and got[0].text is None
    assert encode(docs, read_vocabulary()).columns == [*docs.columns, "ids", "decoded"]
    assert [r.n_tokens for r in encoding_digests(docs, read_vocabulary()).collect()] == [0, 0, 2, 2]
    assert encoding_digests(docs.limit(0), read_vocabulary()).count() == 0
