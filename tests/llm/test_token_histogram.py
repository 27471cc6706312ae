"""The length histogram against direct counting."""

from __future__ import annotations

import random

from fundscope.llm import token_histogram as th
from fundscope.llm.common import text_ids, tokenizer_file


def test_every_limit(spark):
    rng = random.Random(2)
    lengths = [rng.choice([0, 1, 5, rng.randrange(20_000)]) for _ in range(500)]
    table = spark.createDataFrame([(n,) for n in lengths], "n_tokens BIGINT")
    histogram = th.length_histogram(table)
    rows = histogram.collect()
    assert sorted(r.length for r in rows) == sorted(set(lengths))
    for r in rows:
        assert (r.docs, r.docs_from) == (lengths.count(r.length),
                                         sum(n >= r.length for n in lengths))
        assert r.tokens_from == sum(n for n in lengths if n >= r.length)
        assert (r.total_docs, r.total_tokens) == (500, sum(lengths))
        assert r.tokens_cut == sum(min(n, r.length) for n in lengths)
        assert abs(r.share_within - sum(n <= r.length for n in lengths) / 500) < 1e-9
    for r in th.at_limits(histogram, [0, 3, 10_000, 50_000]).collect():
        assert (r.docs_cut, r.tokens_kept) == (sum(n > r.limit for n in lengths),
                                               sum(min(n, r.limit) for n in lengths))
    assert th.quantile(histogram, 0.5) == sorted(lengths)[249]
    assert th.length_histogram(table.limit(0)).count() == 0


def test_white_space_of_any_length():
    with open(tokenizer_file(th.RANKS), encoding="ascii") as file:
        own = th.encoding(file.read())
    for text in ("a" + " " * 150_000 + "b c", "\n" * 150_000, " " * 150_000 + "\tx" + " " * 120_000):
        assert text_ids(own, text) == own.encode_ordinary(text)
    assert own.decode(text_ids(own, " " * 2_000_000 + "a")) == " " * 2_000_000 + "a"


def test_lengths_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None), (3, ""), (3, "<|endoftext|>")],
                                 "doc_id BIGINT, text STRING")
    found = th.encoded_length(docs, tokenizer_file(th.RANKS)).collect()
    assert [r.n_tokens for r in found][:3] == [2, 0, 0]
    assert found[3].n_tokens > 1
