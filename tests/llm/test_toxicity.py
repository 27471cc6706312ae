"""The subsequence kernel by definition, held-out accuracy, and odd rows."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from fundscope.llm import toxicity as tx

# The insults below are made up for these tests.
INSULTS = ["grumbletoad", "mudwhistle", "snortbucket"]


def plain_kernel(a, b):
    def weights(word):
        letters, found = f" {word} ", {}
        for i, j, k in combinations(range(len(letters)), 3):
            if k - i <= 4:
                key = letters[i] + letters[j] + letters[k]
                found[key] = found.get(key, 0) + tx.DECAY ** (k - i - 2)
        return found

    x, y = weights(a), weights(b)
    dot = sum(v * y.get(u, 0) for u, v in x.items())
    return dot / np.sqrt(sum(v * v for v in x.values()) * sum(v * v for v in y.values()))


def test_kernel():
    words = ["banana", "bandana", "a", "cab", "banana"]
    got = tx.kernel(words, words)
    want = [[plain_kernel(a, b) for b in words] for a in words]
    assert np.allclose(got, want, atol=1e-5)
    assert np.allclose(tx.kernel(["ba-na!na"], ["banana"]), 1, atol=1e-5)


def test_letters_apart_are_one_word():
    assert tx.words_of("You i d i o t now") == tx.words_of("you i.d.i.o.t now".replace(".", " "))
    assert "idiot" in tx.words_of("You i d i o t now")
    assert tx.words_of("a b and c") == ["a", "b", "and", "c"]


def test_changed_insults_are_found():
    rng = np.random.default_rng(0)
    plain = ["".join(rng.choice(list("aeioulmnrst"), rng.integers(2, 9))) for _ in range(2000)]
    texts, toxic = [], []
    for i in range(900):
        words = set(rng.choice(plain, 20))
        if i % 9 == 0:
            words |= set(rng.choice(INSULTS, 2))
        texts.append(sorted(words))
        toxic.append(i % 9 == 0)
    model = tx.fit(texts, np.array(toxic))
    changed = ["grumbletoad", "grumble-toad!", "grumbbletoad", "mudwhistl", "snort.bucket"]
    assert (model.margins(changed) > 0).all()
    assert (model.margins(plain[:200]) > 0).mean() < 0.02


def test_few_labelled_texts_suffice():
    rng = np.random.default_rng(5)
    plain = ["".join(rng.choice(list("aeioulmnrst"), rng.integers(2, 9))) for _ in range(2000)]
    texts = [sorted({*rng.choice(plain, 30), *(INSULTS[:1] if i < 6 else [])}) for i in range(60)]
    toxic = np.arange(60) < 6
    assert set(tx.telling_words(texts, toxic)) == {INSULTS[0]}
    model = tx.fit(texts, toxic)
    scores = [model.score(tx.evidence(model.margins([*rng.choice(plain, 30), *extra])))
              for extra in ([INSULTS[0]], [])]
    assert scores[0] > scores[1]


def test_held_out_documents(spark, small_root, mid_root):
    model = tx.corpus_model(spark, mid_root)
    labels = tx.read_documents(spark, mid_root, "labels")
    found = (tx.score_texts(tx.read_documents(spark, mid_root), model).join(labels, "doc_id")
             .where(tx.held_out("doc_id", 4, 2)).select("toxic", "toxicity.*").collect())
    clean = [r for r in found if r.toxic == 0]
    assert sum(r.predicted for r in clean) <= 0.03 * len(clean)
    assert sum(r.predicted for r in found if r.toxic) >= 0.5 * sum(r.toxic for r in found)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "fine words", 0), (2, None, 1), (3, "", 0), (1, "fine words", 0), (4, "?!", None),
         (5, "word " * 100_000, 0)], "doc_id BIGINT, text STRING, toxic INT")
    for labelled in (docs, docs.limit(0), docs.withColumn("toxic", F.lit(1))):
        model = tx.train(labelled)
        rows = tx.score_texts(docs, model).collect()
        assert len(rows) == 6 and all(0 <= r.toxicity.score <= 1 for r in rows)
    assert tx.drop_toxic(docs, tx.constant_model(False)).columns == docs.columns
    assert tx.drop_toxic(docs, tx.constant_model(False)).count() == 6
    assert tx.drop_toxic(docs.limit(0), tx.constant_model(True)).count() == 0
