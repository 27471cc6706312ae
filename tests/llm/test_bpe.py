"""The batched encoder against the tokenizers library."""

from __future__ import annotations

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fundscope.llm import bpe
from fundscope.llm.common import tokenizer_file

PATH = bpe.VOCABULARY


def check(texts):
    path = tokenizer_file(PATH)
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        own = bpe.codec(file.read())
    ids, sizes = own.encode(texts)
    start = 0
    for text, n in zip(texts, sizes):
        got = ids[start:start + n].tolist()
        want = library.encode(text, add_special_tokens=False).ids
        assert got == want, text
        assert own.decode(got) == library.decode(want, skip_special_tokens=False) == text
        start += n


def test_odd_texts():
    rng = random.Random(1)
    texts = ["", " ", "a", "aaaaaaa aaaaaaaaaaaaaaaaaaaa", "Hello  world\n\n\t x 's I'll 12,345.6",
             "x<|endoftext|>y <|endoftext|><|endoftext|>", "<|endoftext|", "é ß ñ 漢字 😀👍🏽 ‍",
             "a\x1c\x1db\x85c\xa0d e　f᠎g​h﻿i\x0b\x0c", "ab" * 30_000]
    texts += ["".join(rng.choice(["th", "e ", "ing", " ", "\n", "ö", "1", "!", "Ġ", "\0"])
                      for _ in range(200)) for _ in range(50)]
    check(texts)


def test_long_words():
    rng = random.Random(2)
    long = bpe.LONG_WORD + 1
    texts = ["".join(rng.choices(letters, k=long + rng.randrange(3000))) for letters in
             ("abcdefghijklmnopqrstuvwxyz", "acgt", "aab", "漢字仮名", "ételn", "a")]
    check([texts[0] + " and " + texts[1] + " " + texts[0], *texts, "short", "ab" * long, " " * long + "x"])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(), max_size=8))
def test_any_text(texts):
    check(texts)


def test_documents(spark):
    texts = ["one two", None, "", "one two", "x" * 50_000]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)],
                                 "doc_id BIGINT, text STRING, decoded STRING")
    path = tokenizer_file(PATH)
    tokens = bpe.encode(docs, path)
    assert tokens.columns == [*docs.columns, "ids"]
    back = bpe.decode(tokens, path, output="back").collect()
    assert {r.doc_id: r.back for r in back} == {i: t or "" for i, t in enumerate(texts)}
    assert bpe.round_trip(docs.limit(0)).count() == 0
    stored = {r.doc_id: r for r in tokens.collect()}
    for r in bpe.round_trip(docs).collect():
        assert (r.n_tokens, r.ids) == (len(stored[r.doc_id].ids), stored[r.doc_id].ids)
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
